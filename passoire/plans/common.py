"""Shared inputs of the jobs: the clean certificates and the scoring view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passoire.operators.cleaning import clean_certificates, prepared_certificates
from passoire.operators.scope import target_departments
from passoire.operators.scoring import score_dwellings
from passoire.schema import Assumptions
from passoire.sources.storage import read_clean
from passoire.sources.tables import read_departements, read_extract


def departments_in_scope(spark: SparkSession, source_dir: str) -> list[str]:
    return target_departments(read_departements(spark, source_dir))


def clean_from_source(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = (), clean_path: str | None = None) -> DataFrame:
    """The clean certificate rows that a load would write, computed lazily.

    With ``clean_path``, the clean table that a load has written there is read
    instead, so nothing is deduplicated or converted again.
    """
    if clean_path is not None:
        return read_clean(spark, clean_path)
    return clean_certificates(read_extract(spark, source_dir), departments_in_scope(spark, source_dir), keep=keep)


def prepared_from_source(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return prepared_certificates(read_extract(spark, source_dir), departments_in_scope(spark, source_dir), keep=keep)


def view_from_source(spark: SparkSession, source_dir: str, p: Assumptions = Assumptions(),
                     keep: tuple[str, ...] = (), clean_path: str | None = None) -> DataFrame:
    """The scoring view over the clean rows, computed lazily."""
    return score_dwellings(clean_from_source(spark, source_dir, clean_path=clean_path), p, keep=keep)
