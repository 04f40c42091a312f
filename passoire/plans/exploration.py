"""Extract-quality and exploratory jobs over the raw extract and clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passoire.operators import reports
from passoire.operators.contract import violation_counts
from passoire.operators.conversion import conversion_failures as conversion_failure_counts
from passoire.operators.conversion import to_typed
from passoire.operators.dedup import deduplicate, duplicate_key_report as duplicate_keys
from passoire.operators.scope import out_of_scope_counts as dropped_by_scope
from passoire.operators.scope import scope_and_columns as scoped_columns
from passoire.operators.scoring import hidden_valid_duplicates as hidden_duplicates
from passoire.plans.common import clean_from_source, departments_in_scope
from passoire.schema import POSITION_COLUMNS, TARGET_LABELS
from passoire.sources.tables import read_extract, read_lots


def scope_and_columns(spark: SparkSession, source_dir: str, labels=TARGET_LABELS, departments=None) -> DataFrame:
    """F/G rows in the target departments, as lot, line and eleven text fields."""
    if departments is None:
        departments = departments_in_scope(spark, source_dir)
    return scoped_columns(read_extract(spark, source_dir), departments, labels)


def out_of_scope_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the scope filter drops, per raw label and department."""
    return dropped_by_scope(read_extract(spark, source_dir), departments_in_scope(spark, source_dir))


def deduplicate_certificates(spark: SparkSession, source_dir: str) -> DataFrame:
    """First occurrence per certificate id of the scoped staging rows."""
    return deduplicate(scope_and_columns(spark, source_dir))


def typed_certificates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every extract row with its text leniently converted to the clean types."""
    return to_typed(read_extract(spark, source_dir), keep=POSITION_COLUMNS)


def conversion_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per converted column, values present and values failing conversion."""
    return conversion_failure_counts(read_extract(spark, source_dir))


def contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table rule, staging rows that would break the clean table's contract."""
    return violation_counts(scope_and_columns(spark, source_dir))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificate ids delivered more than once, with copies, variants and lots."""
    return duplicate_keys(read_extract(spark, source_dir))


def hidden_valid_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates whose surviving copy cannot be scored but another copy can."""
    return hidden_duplicates(to_typed(scope_and_columns(spark, source_dir), keep=POSITION_COLUMNS))


def lot_completeness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered against announced lines, per import lot."""
    return reports.lot_completeness(read_lots(spark, source_dir), read_extract(spark, source_dir))


def count_by_label(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    return reports.count_by_label(clean_from_source(spark, source_dir, clean_path=clean_path))


def count_by_commune(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    return reports.count_by_commune(clean_from_source(spark, source_dir, clean_path=clean_path))


def count_by_building_type_period(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    return reports.count_by_building_type_period(clean_from_source(spark, source_dir, clean_path=clean_path))


def energy_bill_by_label(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    return reports.energy_bill_by_label(clean_from_source(spark, source_dir, clean_path=clean_path))


def label_grid_consistency(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    """Stored labels against the label the energy-use grid gives."""
    return reports.label_grid_consistency(clean_from_source(spark, source_dir, clean_path=clean_path))
