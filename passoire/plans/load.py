"""Loading the clean certificate table, appending to it, and publishing the view.

``load_clean_table`` is the batch load: stage the scoped extract as text,
deduplicate and type it, write the typed table with its declared schema, set
contract-breaking survivors aside in a quarantine table, and drop the staging
copy only once both writes succeeded.  Later steps read the written table,
not the plan built on staging.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passoire.operators.cleaning import consolidated_certificates
from passoire.operators.cleaning import lot_line_ledger as ledger_of_lines
from passoire.operators.contract import broken_rules
from passoire.operators.conversion import to_typed
from passoire.operators.dedup import deduplicate
from passoire.operators.reports import lot_completeness, priority_table
from passoire.operators.scope import scope_and_columns
from passoire.operators.scoring import scoring_select
from passoire.plans.common import departments_in_scope
from passoire.schema import CLEAN_SCHEMA, POSITION_COLUMNS, STAGING_SCHEMA, TARGET_LABELS, TEXT_WIDTHS
from passoire.session import new_work_dir
from passoire.sources.storage import (
    conform,
    create_view,
    export_snapshot,
    list_children,
    read_clean,
    remove_tree,
    write_parquet,
)
from passoire.sources.tables import read_extract, read_lots


log = logging.getLogger(__name__)


class ContractError(RuntimeError):
    """A batch would break the clean table's contract; nothing was written."""


@dataclass(frozen=True)
class LoadResult:
    clean_path: str
    quarantine_path: str


def _prepare(staging: DataFrame) -> DataFrame:
    """Deduplicate staged text, type it and list the rules each survivor breaks."""
    typed = to_typed(deduplicate(staging), keep=POSITION_COLUMNS)
    return typed.withColumn("regles", broken_rules(typed))


def stage(extract: DataFrame, departments: Iterable[str], path: str, labels: Iterable[str] = TARGET_LABELS) -> None:
    """Write the scoped extract, every field as text, as the staging copy."""
    write_parquet(scope_and_columns(extract, departments, labels), path)


def drop_staging(spark: SparkSession, staging_path: str) -> None:
    """Remove the staging copy this job wrote; call only after a successful write."""
    remove_tree(spark, staging_path)


def run_load(spark: SparkSession, extract: DataFrame, departments: Iterable[str], work: str,
             labels: Iterable[str] = TARGET_LABELS) -> LoadResult:
    """Stage, type, split by contract, write both tables, then drop staging."""
    staging_path, result = f"{work}/staging", LoadResult(f"{work}/clean", f"{work}/quarantine")
    stage(extract, departments, staging_path, labels)
    flagged = _prepare(spark.read.schema(STAGING_SCHEMA).parquet(staging_path)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        write_parquet(conform(flagged.where(F.size("regles") == 0), CLEAN_SCHEMA), result.clean_path)
        write_parquet(flagged.where(F.size("regles") > 0), result.quarantine_path)
    finally:
        flagged.unpersist()
    drop_staging(spark, staging_path)
    return result


def load_clean_table(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Load the raw extract into the typed clean table; returns the written table."""
    work = work or new_work_dir(spark, "load")
    result = run_load(spark, read_extract(spark, source_dir), departments_in_scope(spark, source_dir), work)
    return read_clean(spark, result.clean_path)


def append_clean(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Append staged rows to a clean table, all or nothing.

    Rows are deduplicated and typed without quarantine.  A NULL or over-long
    key, a text wider than declared, or a key already in the target fails the
    whole batch before anything is written; staging is dropped only after
    the append succeeded.
    """
    prepared = _prepare(spark.read.schema(STAGING_SCHEMA).parquet(staging_path)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        broken = prepared.where(F.size("regles") > 0).limit(1).count()
        # The batch's keys are the small side: the target's keys are filtered
        # against them where they are read.
        batch_keys = prepared.select("numero_dpe").where(F.col("numero_dpe").isNotNull()).distinct()
        clashing = (
            read_clean(spark, target_path).select("numero_dpe").join(batch_keys, "numero_dpe", "left_semi")
            .limit(1).count()
        )
        if broken or clashing:
            raise ContractError(
                "append refused: " + ", ".join(
                    m for m, bad in (("rows break the contract", broken), ("keys already loaded", clashing)) if bad
                )
            )
        write_parquet(conform(prepared, CLEAN_SCHEMA), target_path, mode="append")
    finally:
        prepared.unpersist()
    drop_staging(spark, staging_path)


def strict_append_clean(spark: SparkSession, source_dir: str, already_loaded: Iterable[int] | None = None,
                        to_append: Iterable[int] | None = None, work: str | None = None) -> DataFrame:
    """Load lots ``already_loaded``, then append lots ``to_append`` all or nothing.

    By default every lot but the last is loaded and the last one appended.
    Returns the target after the append.  A refused append raises ``ContractError``
    and leaves the target as it was loaded.
    """
    if (already_loaded is None) != (to_append is None):
        raise ValueError("give both lot sets or neither")
    if already_loaded is None:
        last = read_lots(spark, source_dir).agg(F.max("lot_id")).first()[0]
        in_a, in_b = F.col("lot_id") < F.lit(last), F.col("lot_id") == F.lit(last)
    else:
        a, b = sorted(set(already_loaded)), sorted(set(to_append))
        if set(a) & set(b):
            raise ValueError("the lot sets must be disjoint")
        in_a, in_b = F.col("lot_id").isin(a), F.col("lot_id").isin(b)
    work = work or new_work_dir(spark, "append")
    extract = read_extract(spark, source_dir)
    departments = departments_in_scope(spark, source_dir)
    target = run_load(spark, extract.where(in_a), departments, f"{work}/target")
    staging_path = f"{work}/staging_append"
    stage(extract.where(in_b), departments, staging_path)
    append_clean(spark, staging_path, target.clean_path)
    return read_clean(spark, target.clean_path)


def append_last_lot(spark: SparkSession, source_dir: str, already_loaded: Iterable[int] | None = None,
                    to_append: Iterable[int] | None = None) -> DataFrame:
    """The clean table after ``strict_append_clean``, or as it was loaded if the append was refused."""
    work = new_work_dir(spark, "append")
    try:
        return strict_append_clean(spark, source_dir, already_loaded, to_append, work)
    except ContractError as refusal:
        log.warning("%s; the target stays as it was loaded", refusal)
        return read_clean(spark, f"{work}/target/clean")


def incremental_lot_load(spark: SparkSession, source_dir: str, target: str | None = None,
                         lots_per_batch: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Load import lots in ascending order, each exactly once, resuming after a stop.

    Each batch of lots is prepared like a full load, minus the keys already
    seen in earlier batches (loaded or quarantined: the first occurrence
    wins).  Its rows go to a fresh folder; only then is a ledger entry naming
    the lots, their completeness check against the announced line counts,
    and the folder written.  The table is the union of folders named in the
    ledger, so a batch interrupted before its entry is simply redone.
    All pending lots are one batch unless ``lots_per_batch`` asks for smaller ones.
    """
    target = target or new_work_dir(spark, "incremental")
    departments = departments_in_scope(spark, source_dir)
    extract = read_extract(spark, source_dir)
    lots = read_lots(spark, source_dir).where(F.col("lot_id").isNotNull())
    lot_ids = lots.select("lot_id").distinct()
    done = 0
    while max_batches is None or done < max_batches:
        ledger = _read_ledger(spark, target)
        batch = lot_ids.join(ledger.select("lot_id"), "lot_id", "left_anti") if ledger else lot_ids
        if lots_per_batch is not None:
            batch = batch.orderBy("lot_id").limit(lots_per_batch)
        first, last = batch.agg(F.min("lot_id"), F.max("lot_id")).first()
        if first is None:
            break
        # The range reaches the scan; the join leaves out lots inside it that are already done.
        delivered = extract.where(F.col("lot_id").between(first, last)).join(batch, "lot_id", "left_semi")
        name = f"b-{first:020d}-{uuid.uuid4().hex[:8]}"
        seen = _seen_keys(spark, target, ledger)
        flagged = _prepare(scope_and_columns(delivered, departments))
        if seen is not None:
            # Narrow the committed keys to this batch's keys first: the batch
            # side is small, so adaptive execution broadcasts it and the
            # committed keys are filtered where they are read, not shuffled.
            batch_keys = flagged.select("numero_dpe").where(F.col("numero_dpe").isNotNull()).distinct()
            seen_here = seen.join(batch_keys, "numero_dpe", "left_semi")
            flagged = flagged.join(seen_here, "numero_dpe", "left_anti")
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_parquet(conform(flagged.where(F.size("regles") == 0), CLEAN_SCHEMA), f"{target}/rows/{name}")
            write_parquet(flagged.where(F.size("regles") > 0), f"{target}/quarantine/{name}")
        finally:
            flagged.unpersist()
        # Each lot's completeness check goes into the ledger with the commit.
        checks = lot_completeness(lots.join(batch, "lot_id", "left_semi"), delivered).select(
            "lot_id", F.lit(name).alias("folder"), "lignes_annoncees", "lignes_distinctes", "conforme"
        )
        checks.coalesce(1).write.mode("errorifexists").json(f"{target}/ledger/{name}")
        done += 1
    return read_incremental(spark, target)


def _read_ledger(spark: SparkSession, target: str):
    if not list_children(spark, f"{target}/ledger"):
        return None
    return spark.read.schema(
        "lot_id long, folder string, lignes_annoncees long, lignes_distinctes long, conforme boolean"
    ).json(f"{target}/ledger/*")


def _committed_folders(ledger) -> list[str]:
    return sorted(r[0] for r in ledger.select("folder").distinct().collect())


def _seen_keys(spark: SparkSession, target: str, ledger):
    if ledger is None:
        return None
    folders = _committed_folders(ledger)
    rows = read_clean(spark, *[f"{target}/rows/{f}" for f in folders]).select("numero_dpe")
    quarantined = spark.read.parquet(*[f"{target}/quarantine/{f}" for f in folders]).select("numero_dpe")
    return rows.unionByName(quarantined).where(F.col("numero_dpe").isNotNull())


def read_incremental(spark: SparkSession, target: str) -> DataFrame:
    """The clean table made of every committed batch."""
    ledger = _read_ledger(spark, target)
    if ledger is None:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return read_clean(spark, *[f"{target}/rows/{f}" for f in _committed_folders(ledger)])


def publish_view(spark: SparkSession, clean_path: str, view_name: str, snapshot_path: str | None = None) -> DataFrame:
    """(Re)define the lasting scoring view over the clean table at ``clean_path`` and export it.

    The view reads the table's folder anew each time, so every session sees the
    table as it is when it reads.  The snapshot holds the view's columns only and
    a new export replaces the previous one.
    """
    create_view(spark, view_name, scoring_select(f"parquet.`{clean_path}`"))
    if snapshot_path is not None:
        export_snapshot(spark.table(view_name), snapshot_path)
    return spark.table(view_name)


def publish_priority_view(spark: SparkSession, source_dir: str, view_name: str = "vue_priorite_renovation",
                          work: str | None = None) -> DataFrame:
    """Load, publish the renovation-priority view and export its snapshot."""
    work = work or new_work_dir(spark, "publish")
    result = run_load(spark, read_extract(spark, source_dir), departments_in_scope(spark, source_dir), work)
    return publish_view(spark, result.clean_path, view_name, f"{work}/snapshot")


def renovation_priority_report(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """From the raw extract to the priority table sorted by yearly rent."""
    view = publish_priority_view(spark, source_dir, work=work)
    return priority_table(view, "gain_financier")



def quarantine_report(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Run the load, then count the survivors it set aside per rule and lot.

    A survivor breaking several rules counts once under each, so senders can
    be asked to correct exactly what failed.
    """
    work = work or new_work_dir(spark, "quarantine")
    result = run_load(spark, read_extract(spark, source_dir), departments_in_scope(spark, source_dir), work)
    quarantined = spark.read.parquet(result.quarantine_path)
    return quarantined.select("lot_id", F.explode("regles").alias("regle")).groupBy("regle", "lot_id").agg(
        F.count(F.lit(1)).alias("n_lignes")
    )


def lot_line_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lot's delivered lines, from delivery to scoring, so that none is lost unnoticed."""
    return ledger_of_lines(read_extract(spark, source_dir), read_lots(spark, source_dir), departments_in_scope(spark, source_dir))


def consolidate_certificates(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Write the certificates with their gaps filled from other copies; rows without a valid key are set aside."""
    work = work or new_work_dir(spark, "consolidation")
    rows = consolidated_certificates(read_extract(spark, source_dir), departments_in_scope(spark, source_dir))
    write_parquet(rows.withColumn("accepte", F.coalesce(F.length("numero_dpe") <= TEXT_WIDTHS["numero_dpe"], F.lit(False))), f"{work}/all")
    written = spark.read.parquet(f"{work}/all")
    write_parquet(written.where("accepte").drop("accepte"), f"{work}/certificates")
    write_parquet(written.where("not accepte").drop("accepte"), f"{work}/quarantine")
    return spark.read.parquet(f"{work}/certificates")
