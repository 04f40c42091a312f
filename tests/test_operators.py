"""Golden values, conversion cases, properties and plan shapes of the operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from passoire.functions.parsing import parse_date_dmy, parse_decimal, parse_smallint
from passoire.operators import reports
from passoire.operators.contract import violation_counts
from passoire.operators.dedup import deduplicate
from passoire.operators.scoring import score_dwellings
from passoire.plans import dashboard, exploration, load
from passoire.plans.common import clean_from_source, view_from_source
from passoire.schema import CLEAN_SCHEMA, Assumptions
from passoire.session import new_work_dir
from passoire.sources.storage import create_clean_table
from passoire.sources.lot_files import read_staging
from tests.fixtures import write_source

DATES = [
    ("31/12/2031", dt.date(2031, 12, 31)), ("1/2/2031", dt.date(2031, 2, 1)),
    (" 31/12/2031 ", dt.date(2031, 12, 31)), ("31/02/2031", None), ("2031-12-31", None),
    ("31/12/31", None), ("", None), (None, None), ("31/12/2031\n", None),
]
SHORTS = [(" 1975 ", 1975), ("1975.6", None), ("1e3", None), ("40000", None), ("", None), ("-32768", -32768),
          ("+12", 12), ("inconnue", None), ("avant 1948", None)]
DOUBLES = [("45,5", 45.5), (",5", 0.5), ("1e2", 100.0), ("1 234,5", None), ("1.234,5", None), ("NaN", None),
           ("1e999", None), ("12d", None), ("1_000", None), ("", None), ("5.730e+01", 57.3), ("  0 ", 0.0),
           ("Infinity", None), ("-3,", -3.0)]


@pytest.mark.parametrize("parse,cases", [(parse_date_dmy, DATES), (parse_smallint, SHORTS), (parse_decimal, DOUBLES)])
def test_conversion_cases(spark, parse, cases):
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(parse("v")).collect()]
    assert got == [e for _, e in cases]


def test_worked_example(spark):
    row = [("X", None, "G", None, None, 50.0, "Paris", "75011", "75", 450.0, None)]
    view = score_dwellings(spark.createDataFrame(row, CLEAN_SCHEMA)).collect()[0]
    assert (view["cout_travaux"], view["gain_financier"], view["gain_ecologique_euros"]) == (40000.0, 10800.0, 3750.0)
    assert view["score_priorite"] == 0.5456


GOLDEN = {
    "D01": (40000.0, 10800.0, 3750.0, 0.5456),
    "D02": (22750.0, 9828.0, 2279.55, 0.5322),
    "D03": (25000.0, 10800.0, 3125.0, 0.5570),
    "D04": (20000.0, 8640.0, -300.0, 0.4170),
    "D09": (30000.0, 12960.0, 2701.5, 0.5221),
}


def test_fixture_view_golden(spark):
    src = write_source(spark)
    view = {r["numero_dpe"]: r for r in dashboard.score_dwellings(spark, src).collect()}
    assert sorted(view) == sorted(GOLDEN)
    for key, (cost, rent, gain, score) in GOLDEN.items():
        r = view[key]
        assert math.isclose(r["cout_travaux"], cost, abs_tol=1e-6)
        assert math.isclose(r["gain_financier"], rent, abs_tol=1e-6)
        assert math.isclose(r["gain_ecologique_euros"], gain, abs_tol=1e-6)
        assert r["score_priorite"] == score


def test_other_label_scores_without_cost(spark):
    row = [("X", None, "E", None, None, 30.0, "Meaux", "77100", "77", 300.0, None),
           ("Y", None, None, None, None, 30.0, "Meaux", "77100", "77", 300.0, None)]
    view = score_dwellings(spark.createDataFrame(row, CLEAN_SCHEMA)).collect()
    assert [(r["cout_travaux"], r["score_priorite"]) for r in view] == [(None, 0.507), (None, 0.507)]


def test_custom_assumptions(spark):
    row = [("X", None, "G", None, None, 50.0, "Paris", "75011", "75", 450.0, None)]
    p = Assumptions(cost_per_m2_g=1000.0, bonus_g=2.0, score_digits=2)
    r = score_dwellings(spark.createDataFrame(row, CLEAN_SCHEMA), p).collect()[0]
    assert r["cout_travaux"] == 50000.0 and r["score_priorite"] == round(14550 * 2 / 50000, 2)


def test_score_depends_on_label_and_energy_only(spark, sf001):
    rows = view_from_source(spark, sf001).select("etiquette_dpe", "conso_5_usages_par_m2_ep", "score_priorite").collect()
    for label, kwh, score in rows:
        raw = 0.3346875 + 0.00046875 * kwh if label == "G" else 0.357 + 0.0005 * kwh
        assert abs(score - raw) <= 0.00005 + 1e-9


def test_deduplicate_idempotent_and_partition_independent(spark, sf001):
    staged = exploration.scope_and_columns(spark, sf001)
    once = deduplicate(staged)
    twice = deduplicate(once)
    shuffled = deduplicate(staged.repartition(13))
    a = sorted(map(tuple, once.collect()), key=repr)
    assert a == sorted(map(tuple, twice.collect()), key=repr)
    assert a == sorted(map(tuple, shuffled.collect()), key=repr)


def test_counts_add_up(spark, sf001):
    clean = clean_from_source(spark, sf001)
    n = clean.count()
    assert reports.count_by_label(clean).agg(F.sum("nombre_logements")).first()[0] == n
    assert reports.count_by_commune(clean).agg(F.sum("nombre_logements")).first()[0] == n
    view = view_from_source(spark, sf001)
    k = reports.kpis(view).first()["nombre_logements"]
    assert reports.count_by_department_label(view).agg(F.sum("nombre_logements")).first()[0] == k
    assert reports.count_by_postcode_label(view).agg(F.sum("nombre_logements")).first()[0] == k


def test_count_by_commune_order(spark, sf001):
    rows = exploration.count_by_commune(spark, sf001).collect()
    keys = [(-r[1], r[0] is None, r[0] or "") for r in rows]
    assert keys == sorted(keys) and len(rows) > 1


def test_kpis_on_empty_view(spark):
    empty = spark.createDataFrame([], CLEAN_SCHEMA)
    row = reports.kpis(score_dwellings(empty)).collect()
    assert [tuple(r) for r in row] == [(0, None, None, None, None)]
    states = reports.kpis_all_slicer_states(score_dwellings(empty)).collect()
    assert [tuple(r) for r in states] == [(True, True, None, None, 0, None, None, None, None)]


def test_slicers(spark, sf001):
    view = view_from_source(spark, sf001)
    g93 = reports.kpis_sliced(view, ["G"], ["93"]).first()["nombre_logements"]
    assert g93 == view.where("etiquette_dpe = 'G' AND code_departement_ban = '93'").count()
    both = reports.kpis_sliced(view, ["F", "G"], None).first()["nombre_logements"]
    assert both == view.where("etiquette_dpe IN ('F', 'G')").count()


def test_scoring_plan_has_no_shuffle_or_python(spark):
    work = new_work_dir(spark, "t-plan")
    table = create_clean_table(spark, "plan_check_table", f"{work}/clean")
    plan = score_dwellings(table)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert "PushedFilters" in plan and "GreaterThan(surface_habitable_logement,0.0)" in plan


def test_clean_plan_shuffles_once_and_pushes_scope(spark, sf001):
    plan = clean_from_source(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "In(etiquette_dpe, [F,G])" in plan
    assert "WindowGroupLimit" in plan


def test_violations_with_existing_keys(spark, sf001):
    staged = exploration.scope_and_columns(spark, sf001)
    existing = clean_from_source(spark, sf001)
    rows = dict(violation_counts(staged, existing=existing).collect())
    assert rows["cle_existante"] > 0 and len(rows) == 9


def test_read_staging_keeps_text(spark, tmp_path):
    path = tmp_path / "lot.csv"
    # Made-up lines in the extract's French formats, with padding, quotes and a line break.
    path.write_text('numero_dpe;surface;commune\n"D1";" 45,5 ";"Saint-Ouen; ""centre""\nnord"\nD2;;Paris\n',
                    encoding="utf-8")
    rows = read_staging(spark, str(path), sep=";").collect()
    assert [tuple(r) for r in rows] == [("D1", " 45,5 ", 'Saint-Ouen; "centre"\nnord'), ("D2", None, "Paris")]


def test_publish_replaces_snapshot(spark):
    src = write_source(spark)
    work = new_work_dir(spark, "t-snap")
    first = load.publish_priority_view(spark, src, view_name="vue_snap", work=work)
    assert first.count() == spark.read.parquet(f"{work}/snapshot").count() == len(GOLDEN)
    again = load.publish_view(spark, f"{work}/clean", "vue_snap", f"{work}/snapshot")
    assert again.count() == spark.read.parquet(f"{work}/snapshot").count() == len(GOLDEN)
    # Loading the same work folder twice is refused rather than mixing two loads.
    with pytest.raises(Exception):
        load.load_clean_table(spark, src, work=work)


def test_global_rankings_never_gather_one_partition(spark, sf001):
    from passoire.plans import budget

    for job in (budget.renovation_order, budget.select_within_budget, budget.budget_selection_by_scenario,
                budget.max_dwellings_within_budget):
        lines = job(spark, sf001)._jdf.queryExecution().executedPlan().toString().splitlines()
        # No window runs in the final plan, and a single-partition exchange only
        # ever gathers one partial aggregate row per task.
        assert not any("Window [" in line for line in lines), job.__name__
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "partial_" in lines[i + 1], job.__name__


def test_slicer_states_keep_null_values_apart_from_open_slicers(spark):
    rows = [
        ("A", None, "G", None, None, 50.0, "Paris", "75011", None, 450.0, None),
        ("B", None, "F", None, None, 40.0, "Paris", "75011", "75", 400.0, None),
    ]
    view = score_dwellings(spark.createDataFrame(rows, CLEAN_SCHEMA))
    states = {(r[0], r[1], r[2], r[3]): r[4] for r in reports.kpis_all_slicer_states(view).collect()}
    assert states[(False, False, "G", None)] == 1
    assert states[(False, True, "G", None)] == 1
    assert states[(True, False, None, None)] == 1
    assert states[(True, True, None, None)] == 2
    assert len(states) == 2 + 2 + 2 + 1


def test_score_histogram_bands_negative_scores(spark):
    # Made-up rows with very low energy use, giving negative scores.
    rows = [
        ("A", None, "F", None, None, 50.0, "X", "1", "75", -2000.0, None),
        ("B", None, "F", None, None, 50.0, "X", "1", "75", 450.0, None),
    ]
    view = score_dwellings(spark.createDataFrame(rows, CLEAN_SCHEMA))
    scores = {r[0]: r[1] for r in view.select("numero_dpe", "score_priorite").collect()}
    bands = {(r[0], r[1]): r[2] for r in reports.score_histogram(view).collect()}
    expected = {}
    for s in scores.values():
        band = math.floor(round(s * 10000) / 500)
        expected[("F", band)] = expected.get(("F", band), 0) + 1
    assert bands == expected and min(b for _, b in bands) < 0
