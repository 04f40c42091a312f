"""Batch jobs over the certificate events received after the initial load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passoire.operators import events as ev
from passoire.operators.backlog import backlog_by_day
from passoire.operators.scoring import score_dwellings
from passoire.plans.common import clean_from_source, departments_in_scope
from passoire.plans.load import run_load
from passoire.session import checkpoint_root, new_work_dir
from passoire.sources.storage import conform, read_clean, write_parquet
from passoire.schema import CLEAN_SCHEMA
from passoire.sources.tables import read_events, read_extract


def late_events(spark: SparkSession, source_dir: str, threshold_us: int = 3_600_000_000) -> DataFrame:
    """Events received more than an hour (by default) after they happened."""
    return ev.late_events(read_events(spark, source_dir), threshold_us)


def events_per_certificate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event traffic per certificate, exposing heavily revised ones."""
    return ev.events_per_certificate(read_events(spark, source_dir))


def orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes to certificates that were never loaded or created before."""
    return ev.orphan_events(read_events(spark, source_dir), clean_from_source(spark, source_dir))


def upsert_certificate_events(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Load the clean table, merge every received event into it and write both
    the merged table and the quarantined events; returns the merged table."""
    work = work or new_work_dir(spark, "upsert")
    departments = departments_in_scope(spark, source_dir)
    base = run_load(spark, read_extract(spark, source_dir), departments, f"{work}/base")
    merged, quarantined = ev.merge_events(read_clean(spark, base.clean_path), read_events(spark, source_dir), departments)
    write_parquet(conform(merged, CLEAN_SCHEMA), f"{work}/merged")
    write_parquet(quarantined, f"{work}/quarantined_events")
    return read_clean(spark, f"{work}/merged")


def certificate_history(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Write every version of every certificate, from the load and each event."""
    work = work or new_work_dir(spark, "history")
    history = ev.certificate_history(clean_from_source(spark, source_dir), read_events(spark, source_dir))
    write_parquet(history, f"{work}/history")
    return spark.read.parquet(f"{work}/history")


def view_changes_from_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored dwellings the event stream adds, removes or re-scores.

    Only certificates that an event names can change, so only they are compared.
    """
    events = read_events(spark, source_dir)
    checkpoint_root(spark)
    clean = clean_from_source(spark, source_dir).join(events.select("numero_dpe").distinct(), "numero_dpe", "left_semi").checkpoint()
    merged, _ = ev.merge_events(clean, events, departments_in_scope(spark, source_dir))
    return ev.view_changes(score_dwellings(clean), score_dwellings(merged))


def renovation_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard KPIs at the end of each day on which certificate events took effect."""
    return backlog_by_day(clean_from_source(spark, source_dir), read_events(spark, source_dir), departments_in_scope(spark, source_dir))
