"""Estimates of missing energy use.  The small certificates are made up."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from passoire.operators.estimation import EMISSIONS, comparable_certificates, estimate_energy_use, score_with_estimates
from passoire.operators.scoring import score_dwellings
from passoire.plans import common, dashboard
from tests.conftest import data_dir

COLUMNS = f"numero_dpe string, etiquette_dpe string, surface_habitable_logement double, conso_5_usages_par_m2_ep double, cout_total_5_usages double, {EMISSIONS} string"


def estimates(spark, rows: list[tuple]) -> dict:
    found = score_with_estimates(estimate_energy_use(comparable_certificates(spark.createDataFrame(rows, COLUMNS))))
    return {r.numero_dpe: r for r in found.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_closer_than_the_median_of_the_label(spark, scale):
    found = dashboard.estimate_missing_energy_use(spark, data_dir(scale)).collect()
    clean = common.clean_from_source(spark, data_dir(scale)).where("surface_habitable_logement > 0")
    labels = {r.numero_dpe: r.etiquette_dpe for r in clean.select("numero_dpe", "etiquette_dpe").collect()}
    assert sorted(r.numero_dpe for r in found) == sorted(labels)
    assert all(math.isfinite(r.conso_estimee) and r.score_priorite is not None for r in found)
    known = [(labels[r.numero_dpe], r.conso_5_usages_par_m2_ep, r.conso_estimee) for r in found if r.conso_5_usages_par_m2_ep is not None]
    middle = {label: statistics.median(k for own, k, _ in known if own == label) for label in {k[0] for k in known}}
    assert sum(abs(k - e) for _, k, e in known) <= 0.85 * sum(abs(k - middle[label]) for label, k, _ in known)
    scores = {r.numero_dpe: r.score_priorite for r in score_dwellings(common.clean_from_source(spark, data_dir(scale))).collect()}
    assert {r.numero_dpe: r.score_priorite for r in found if r.conso_5_usages_par_m2_ep is not None} == scores


def test_own_energy_use_never_counts(spark):
    draw = random.Random(1)
    rows = [(f"n{i}", draw.choice("FG"), draw.uniform(10, 90), draw.uniform(100, 800), draw.choice([None, 0.0, 900.0, 1500.0]), draw.choice(["NC", "12,5", "60"])) for i in range(40)]
    before = estimates(spark, rows)
    for own in (None, 0.0, 1e300, 333.3):
        changed = [(*rows[7][:3], own, *rows[7][4:])]
        after = estimates(spark, rows[:7] + changed + rows[8:])
        assert after["n7"].conso_estimee == before["n7"].conso_estimee
        assert after["n8"].conso_estimee != before["n8"].conso_estimee


def test_few_known_certificates(spark):
    rows = [("a", "G", 50.0, 449.0, 900.0, "1"), ("b", "F", 40.0, None, None, None), ("c", "G", 0.0, 300.0, None, None)]
    found = estimates(spark, rows)
    assert set(found) == {"a", "b"}
    assert found["a"].conso_estimee is None and found["a"].score_priorite == pytest.approx(0.5452, abs=1e-4)
    assert found["b"].conso_estimee == pytest.approx(449.0)
    assert found["b"].score_priorite == pytest.approx(round((216 + 299 * 0.25) / 500, 4))
    assert estimates(spark, [rows[1]])["b"].score_priorite is None
    assert estimates(spark, []) == {}
