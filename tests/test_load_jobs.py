"""The load, append, incremental and publish jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from passoire.plans import budget, dashboard, exploration, load
from passoire.session import new_work_dir
from passoire.sources.storage import list_children, path_exists
from tests.conftest import assert_same_rows, rows_of_spark
from tests.fixtures import CERTIFICATES, write_source


def test_load_on_fixture(spark):
    src = write_source(spark)
    work = new_work_dir(spark, "t-load-fixture")
    table = {r["numero_dpe"]: r for r in load.load_clean_table(spark, src, work=work).collect()}
    # D01's later copy loses; D11 (lower case), D12 (department 60) are out of scope.
    assert sorted(table) == ["D01", "D02", "D03", "D04", "D06", "D07", "D08", "D09", "D10"]
    assert table["D01"]["surface_habitable_logement"] == 50.0
    assert table["D03"]["date_fin_validite_dpe"] is None and table["D03"]["annee_construction"] is None
    assert table["D02"]["surface_habitable_logement"] == 45.5
    quarantine = spark.read.parquet(f"{work}/quarantine").collect()
    assert sorted((r["numero_dpe"] or "", tuple(r["regles"])) for r in quarantine) == [
        ("", ("cle_nulle",)),
        ("D13", ("code_postal_trop_long",)),
    ]


def test_strict_append_all_or_nothing(spark):
    good = [r for r in CERTIFICATES if r[2] not in (None, "D13")]
    src = write_source(spark, rows=good)
    ok = load.strict_append_clean(spark, src, already_loaded=[1], to_append=[2])
    assert sorted(r[0] for r in ok.select("numero_dpe").collect()) == [
        "D01", "D02", "D03", "D04", "D06", "D07", "D08", "D09", "D10"]
    refused = load.append_last_lot(spark, write_source(spark), already_loaded=[1], to_append=[2])
    assert sorted(r[0] for r in refused.select("numero_dpe").collect()) == ["D01", "D02", "D03", "D04", "D06", "D07"]
    clash = [*good, (2, 10, "D01", "1/1/2030", "F", "maison", "1990", "10", "X", "75001", "75", "300", "1")]
    kept = load.append_last_lot(spark, write_source(spark, rows=clash), already_loaded=[1], to_append=[2])
    assert kept.count() == 6
    with pytest.raises(load.ContractError):
        load.strict_append_clean(spark, write_source(spark, rows=clash), already_loaded=[1], to_append=[2])


def test_append_keeps_staging_on_failure(spark):
    src = write_source(spark)
    work = new_work_dir(spark, "t-append")
    with pytest.raises(load.ContractError):
        load.strict_append_clean(spark, src, already_loaded=[1], to_append=[2], work=work)
    assert path_exists(spark, f"{work}/staging_append")


def test_incremental_resumes_and_equals_full_load(spark, sf001):
    target = new_work_dir(spark, "t-incr")
    first = load.incremental_lot_load(spark, sf001, target=target, lots_per_batch=4, max_batches=1)
    assert len(list_children(spark, f"{target}/ledger")) == 1
    assert first.count() > 0
    final = load.incremental_lot_load(spark, sf001, target=target)
    again = load.incremental_lot_load(spark, sf001, target=target)
    ledger = spark.read.json(f"{target}/ledger/*")
    assert ledger.count() == spark.read.parquet(f"{sf001}/lots_import.parquet").count()
    assert "conforme" in ledger.columns
    full = load.load_clean_table(spark, sf001)
    assert_same_rows(rows_of_spark(final), rows_of_spark(full))
    assert again.count() == final.count()


def test_incremental_redoes_an_uncommitted_batch(spark):
    src = write_source(spark)
    target = new_work_dir(spark, "t-incr-crash")
    load.incremental_lot_load(spark, src, target=target, lots_per_batch=1, max_batches=1)
    # A batch that wrote rows but no ledger entry is ignored and redone.
    spark.createDataFrame([("D99",)], "numero_dpe string").write.parquet(f"{target}/rows/b-orphan")
    final = load.incremental_lot_load(spark, src, target=target)
    full = load.load_clean_table(spark, src)
    assert_same_rows(rows_of_spark(final), rows_of_spark(full))


@pytest.mark.parametrize("rows", [CERTIFICATES[:0]])
def test_load_of_empty_extract(spark, rows):
    src = write_source(spark, rows=rows, lots=[])
    assert load.load_clean_table(spark, src).count() == 0


def test_reports_read_a_stored_clean_table(spark, sf001):
    work = new_work_dir(spark, "t-stored")
    load.load_clean_table(spark, sf001, work=work)
    for report in (dashboard.kpis, dashboard.count_by_postcode_label, exploration.count_by_commune, budget.score_by_scenario):
        stored = report(spark, sf001, clean_path=f"{work}/clean")
        assert_same_rows(rows_of_spark(stored), rows_of_spark(report(spark, sf001)))
        assert "Window" not in stored._jdf.queryExecution().toString()
