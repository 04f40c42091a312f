"""The scoring view and the dashboard's KPIs and breakdowns, from the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passoire.operators import reports
from passoire.operators.estimation import EMISSIONS, comparable_certificates, estimate_energy_use, score_with_estimates
from passoire.operators.scoring import expired_certificates as expired
from passoire.operators.scoring import expiring_certificates as expiring
from passoire.operators.scoring import filter_eligible
from passoire.plans.common import clean_from_source, view_from_source
from passoire.schema import Assumptions
from passoire.session import checkpoint_root


def eligible_dwellings(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    """Clean certificates with a positive area and a known energy use."""
    return filter_eligible(clean_from_source(spark, source_dir, clean_path=clean_path))


def score_dwellings(spark: SparkSession, source_dir: str, p: Assumptions = Assumptions(), clean_path: str | None = None) -> DataFrame:
    """Cost, yearly rent, energy gain and rounded priority score per dwelling."""
    return view_from_source(spark, source_dir, p, clean_path=clean_path)


def kpis(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    return reports.kpis(view_from_source(spark, source_dir, clean_path=clean_path))


def kpis_sliced(spark: SparkSession, source_dir: str, labels=None, departments=None, clean_path: str | None = None) -> DataFrame:
    return reports.kpis_sliced(view_from_source(spark, source_dir, clean_path=clean_path), labels, departments)


def kpis_all_slicer_states(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    return reports.kpis_all_slicer_states(view_from_source(spark, source_dir, clean_path=clean_path))


def count_by_department_label(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    return reports.count_by_department_label(view_from_source(spark, source_dir, clean_path=clean_path))


def count_by_postcode_label(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    return reports.count_by_postcode_label(view_from_source(spark, source_dir, clean_path=clean_path))


def priority_by_rent(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    return reports.priority_table(view_from_source(spark, source_dir, clean_path=clean_path), "gain_financier")


def priority_by_score(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    return reports.priority_table(view_from_source(spark, source_dir, clean_path=clean_path), "score_priorite")


def score_histogram(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    return reports.score_histogram(view_from_source(spark, source_dir, clean_path=clean_path))


def expired_certificates(spark: SparkSession, source_dir: str, reference_date: str = "2027-01-01", clean_path: str | None = None) -> DataFrame:
    return expired(clean_from_source(spark, source_dir, clean_path=clean_path), reference_date)


def expiring_certificates(spark: SparkSession, source_dir: str, reference_date: str = "2027-01-01",
                          months: int = 60, clean_path: str | None = None) -> DataFrame:
    """Scored dwellings whose certificate expires during the programme's horizon."""
    return expiring(clean_from_source(spark, source_dir, clean_path=clean_path), reference_date, months)


def rent_at_risk_by_deadline(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    """Yearly rent lost or at risk per department, label and rental-ban year."""
    return reports.rent_at_risk_by_deadline(view_from_source(spark, source_dir, clean_path=clean_path))


def top_dwellings_per_department(spark: SparkSession, source_dir: str, k: int = 100, clean_path: str | None = None) -> DataFrame:
    return reports.top_dwellings_per_department(view_from_source(spark, source_dir, clean_path=clean_path), k)


def estimate_missing_energy_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dwelling with a living area, scored with an estimate where its energy use is missing."""
    checkpoint_root(spark)
    certificates = comparable_certificates(clean_from_source(spark, source_dir, keep=(EMISSIONS,))).checkpoint()
    return score_with_estimates(estimate_energy_use(certificates))
