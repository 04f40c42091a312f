"""Totals, budgets, rounding and chains at values worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from passoire.functions.scoring import round_half_away
from passoire.operators.components import connected_components
from passoire.operators.ranking import greedy_prefix, max_dwellings_within_budget, renovation_order, select_within_budget
from passoire.operators.reports import exact_mean, exact_sum
from passoire.operators.scenarios import kpis_by_scenario
from passoire.operators.sequence import number_within_groups


def test_sums_keep_large_values_and_six_decimals(spark):
    bills = spark.createDataFrame([(1e35,), (10.0,), (None,)], "bill double")
    total, mean = bills.agg(exact_sum("bill"), exact_mean("bill")).first()
    assert total == 1e35 + 10 and mean == total / 2
    assert spark.createDataFrame([(0.523669,)], "score double").agg(exact_mean("score")).first()[0] == 0.523669
    assert bills.where("bill is null").agg(exact_sum("bill")).first()[0] is None


def test_budget_met_exactly_selects_all_three_dwellings(spark):
    # G dwellings of 32.2, 32.7 and 33.2 m2 at 800 euros each cost 78,480 together.
    view = spark.createDataFrame(
        [("a", 3.0, 32.2 * 800), ("b", 2.0, 32.7 * 800), ("c", 1.0, 33.2 * 800)], "numero_dpe string, score_priorite double, cout_travaux double"
    )
    assert greedy_prefix(renovation_order(view), 78_480).count() == 3
    assert greedy_prefix(renovation_order(view), 78_479.99).count() == 2
    assert select_within_budget(view, 78_480).count() == 3
    assert select_within_budget(view, 78_479.99).count() == 2
    assert max_dwellings_within_budget(view, 78_480).first()["nombre_logements"] == 3


def test_selection_stops_inside_a_score_and_before_cheaper_dwellings(spark):
    rows = [("a", 3.0, 50.0), ("c", 2.0, 40.0), ("b", 2.0, 30.0), ("d", 1.0, 1.0), ("e", None, 5.0)]
    view = spark.createDataFrame(rows, "numero_dpe string, score_priorite double, cout_travaux double")
    chosen = lambda budget: [(r.numero_dpe, r.rang, r.cumul_cout) for r in select_within_budget(view, budget).orderBy("rang").collect()]
    assert chosen(100) == [("a", 1, 50.0), ("b", 2, 80.0)]
    assert chosen(10) == []
    assert [c[0] for c in chosen(125)] == ["a", "b", "c", "d"] and len(chosen(126)) == 5


def test_rounding_without_digits_is_null(spark):
    rows = spark.createDataFrame([(0.52205, 4), (0.52205, None), (None, 4), (1e300, 4)], "x double, digits int")
    assert [r[0] for r in rows.select(round_half_away(F.col("x"), F.col("digits"))).collect()] == [0.5221, None, None, 1e300]


def test_scenarios_without_dwellings_have_a_row(spark):
    scored = spark.createDataFrame(
        [], "scenario_id int, numero_dpe string, cout_travaux double, gain_financier double, gain_ecologique_euros double, score_priorite double"
    )
    assert [(r.scenario_id, r.nombre_logements, r.budget_total) for r in kpis_by_scenario(scored, [1, 2]).orderBy("scenario_id").collect()] == [(1, 0, None), (2, 0, None)]


def test_long_chain_is_one_component(spark):
    # Neighbours in a chain of 2,000 nodes whose numbers are shuffled by a multiplication.
    node = lambda c: F.pmod(c * 7919, F.lit(2003))
    edges = spark.range(1999).select(node(F.col("id")).alias("a"), node(F.col("id") + 1).alias("b"))
    found = connected_components(edges)
    assert found.count() == 2000 and found.select("component").distinct().count() == 1
    assert found.where("node = component").count() == 1


def test_numbering_keeps_large_nullable_ids(spark):
    rows = spark.createDataFrame([("k", 1, 9007199254740993), ("k", 2, None)], "key string, at long, event_id long")
    out = number_within_groups(rows, "key", [F.col("at")]).orderBy("at").collect()
    assert [r.event_id for r in out] == [9007199254740993, None]
