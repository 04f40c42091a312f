"""Yearly tranches, the backlog over time and the dwelling register, worked out by hand or row by row.

All dwellings, certificates and events are made up.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from passoire.operators.geography import dwelling_register
from passoire.operators.tranches import totals_by_year, yearly_tranches
from passoire.session import new_work_dir

VIEW = "numero_dpe string, score_priorite double, cout_travaux double, gain_financier double"


def years_of(spark, rows: list[tuple], budget: float) -> dict:
    found = yearly_tranches(spark.createDataFrame(rows, VIEW), budget, new_work_dir(spark, "t-tranches"))
    return {r.numero_dpe: r.annee for r in found.collect()}


def test_a_budget_met_exactly_is_not_exceeded(spark):
    rows = [("a", 0.9, 60.0, 1.0), ("b", 0.8, 40.0, 1.0), ("c", 0.7, 100.01, 1.0), ("d", 0.6, 100.0, 1.0), ("e", 0.6, 0.005, 1.0), ("f", None, None, 1.0)]
    assert years_of(spark, rows, 100.0) == {"a": 1, "b": 1, "c": None, "d": 2, "e": 3, "f": 3}


@pytest.mark.parametrize("budget", [30.0, 1000.0, 1e9, 0.5])
def test_tranches_match_a_walk_through_all_rows(spark, budget):
    draw = random.Random(3)
    rows = [(f"n{i:04d}", draw.randint(0, 50) / 100, draw.randint(100, 4000) / 100, 1.0) for i in range(1500)]
    expected, year, spent = {}, 1, 0
    for key, _, cost, _ in sorted(rows, key=lambda r: (-r[1], r[0])):
        cents = round(cost * 100)
        if cents > budget * 100:
            expected[key] = None
            continue
        if spent + cents > budget * 100:
            year, spent = year + 1, 0
        spent += cents
        expected[key] = year
    assert years_of(spark, rows, budget) == expected


def test_totals_by_year(spark):
    rows = [("a", 1, 10.0, 1.0), ("b", 1, 5.0, None), ("c", None, 99.0, 2.0)]
    found = totals_by_year(spark.createDataFrame(rows, "numero_dpe string, annee int, cout_travaux double, gain_financier double"))
    assert {tuple(r) for r in found.collect()} == {(1, 2, 15.0, 1.0), (None, 1, 99.0, 2.0)}


def test_register_joins_both_kinds_of_links(spark):
    certificates = [
        ("a", "b", "2020-01-01"), ("b", "gone", "2021-02-31"), ("c", None, "2019-12-31"), ("d", "d", None),
        ("e", "f", "2020-1-01"), ("f", "e", "20200101"), ("g", None, "2022-02-02"), ("h", "c", "2020-01-01"),
    ]
    table = spark.createDataFrame(certificates, "numero_dpe string, numero_dpe_remplace string, date_etablissement_dpe string")
    same = spark.createDataFrame([("b", "b", 2), ("c", "b", 2)], "numero_dpe string, groupe string, n_certificats long")
    view = spark.createDataFrame([("h", 5.0, 6.0), ("a", 1.0, 1.0)], "numero_dpe string, cout_travaux double, gain_financier double")
    found = {tuple(r) for r in dwelling_register(table, same, view).collect()}
    assert found == {("h", 4, 5.0, 6.0), ("d", 1, None, None), ("f", 2, None, None), ("g", 1, None, None)}
