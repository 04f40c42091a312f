"""Readers of the project's Parquet tables, each with its declared schema.

Reading with a declared schema keeps every extract field as text, whatever
the writer inferred, and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passoire.schema import (
    DEPARTEMENTS_SCHEMA,
    EVENT_SCHEMA,
    EXTRACT_SCHEMA,
    HYPOTHESES_SCHEMA,
    LOTS_SCHEMA,
)

_SCHEMAS = {
    "dpe_extrait": EXTRACT_SCHEMA,
    "dpe_arrivees": EVENT_SCHEMA,
    "lots_import": LOTS_SCHEMA,
    "hypotheses": HYPOTHESES_SCHEMA,
    "departements": DEPARTEMENTS_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one project table from ``source_dir`` with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


def read_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw certificate extract, every field as text."""
    return read_table(spark, source_dir, "dpe_extrait")


def read_departements(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "departements")


def read_hypotheses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "hypotheses")


def read_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "lots_import")


def read_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "dpe_arrivees")
