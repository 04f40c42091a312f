"""Renovation ranking, budget selections and scenario comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passoire.operators import ranking, scenarios, tranches
from passoire.operators.scoring import filter_eligible
from passoire.plans.common import clean_from_source, view_from_source
from passoire.schema import HYPOTHESES_SCHEMA
from passoire.session import checkpoint_root, new_work_dir
from passoire.sources.storage import write_parquet
from passoire.sources.tables import read_hypotheses

_TYPES = {f.name: f.dataType.simpleString() for f in HYPOTHESES_SCHEMA.fields}


def _baseline_budget(spark: SparkSession, source_dir: str) -> float:
    """The budget of scenario 1, the baseline assumptions."""
    row = read_hypotheses(spark, source_dir).where(F.col("scenario_id") == 1).select("budget_total").first()
    if row is None or row[0] is None:
        raise ValueError("scenario 1 has no budget; pass one explicitly")
    return float(row[0])


def renovation_order(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    """Every scored dwelling ranked by priority score with the running cost."""
    return ranking.renovation_order(view_from_source(spark, source_dir, clean_path=clean_path))


def select_within_budget(spark: SparkSession, source_dir: str, budget: float | None = None, clean_path: str | None = None) -> DataFrame:
    """The top of the ranking whose running cost fits the budget (greedy)."""
    if budget is None:
        budget = _baseline_budget(spark, source_dir)
    view = view_from_source(spark, source_dir, clean_path=clean_path).select("numero_dpe", "score_priorite", "cout_travaux")
    return ranking.select_within_budget(view, budget).select(*ranking.RANKING_COLUMNS)


def max_dwellings_within_budget(spark: SparkSession, source_dir: str, budget: float | None = None, clean_path: str | None = None) -> DataFrame:
    """Most dwellings one budget can renovate, cheapest first."""
    if budget is None:
        budget = _baseline_budget(spark, source_dir)
    return ranking.max_dwellings_within_budget(view_from_source(spark, source_dir, clean_path=clean_path), budget)


def budget_selection_by_department(spark: SparkSession, source_dir: str, budget: float | None = None, clean_path: str | None = None) -> DataFrame:
    """Where the greedy budget selection's dwellings and money go, per department."""
    if budget is None:
        budget = _baseline_budget(spark, source_dir)
    return ranking.budget_selection_by_department(view_from_source(spark, source_dir, clean_path=clean_path), budget)


def renovation_plan_by_year(spark: SparkSession, source_dir: str, budget: float | None = None, work: str | None = None, clean_path: str | None = None) -> DataFrame:
    """Write the list of dwellings with the year each is renovated in; returns the totals per year."""
    if budget is None:
        budget = _baseline_budget(spark, source_dir)
    work = work or new_work_dir(spark, "plan")
    write_parquet(tranches.yearly_tranches(view_from_source(spark, source_dir, clean_path=clean_path), budget, f"{work}/ranking"), f"{work}/dwellings")
    return tranches.totals_by_year(spark.read.parquet(f"{work}/dwellings"))


def _scored_by_scenario(spark: SparkSession, source_dir: str, clean_path: str | None, complete_only: bool = False):
    rows = scenarios.scenario_rows(read_hypotheses(spark, source_dir), complete_only)
    eligible = filter_eligible(clean_from_source(spark, source_dir, clean_path=clean_path))
    if complete_only:
        # The selection reads the scored rows several times; keep one written copy.
        checkpoint_root(spark)
        eligible = eligible.checkpoint(eager=True)
    return scenarios.score_by_scenario(eligible, rows, _TYPES), rows


def score_by_scenario(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    """Every eligible dwelling scored under every assumption scenario."""
    scored, _ = _scored_by_scenario(spark, source_dir, clean_path)
    return scored.drop("budget_total")


def kpis_by_scenario(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    """The five dashboard KPIs per assumption scenario."""
    scored, rows = _scored_by_scenario(spark, source_dir, clean_path)
    return scenarios.kpis_by_scenario(scored, [r["scenario_id"] for r in rows])


def budget_selection_by_scenario(spark: SparkSession, source_dir: str, clean_path: str | None = None) -> DataFrame:
    """Greedy budget selection per complete scenario, summarised."""
    scored, rows = _scored_by_scenario(spark, source_dir, clean_path, complete_only=True)
    return scenarios.budget_selection_by_scenario(scored, [r["scenario_id"] for r in rows])


def selection_robustness(spark: SparkSession, source_dir: str, budget: float | None = None, clean_path: str | None = None) -> DataFrame:
    """How many complete scenarios would renovate each dwelling with the same budget."""
    if budget is None:
        budget = _baseline_budget(spark, source_dir)
    scored, _ = _scored_by_scenario(spark, source_dir, clean_path, complete_only=True)
    return scenarios.selection_robustness(scored, budget)
