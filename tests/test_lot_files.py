"""Reading per-lot delimited files with each lot's separator, every field as text."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from passoire.sources.lot_files import LOT_FILE_COLUMNS, csv_options, read_lot_files
from passoire.streaming import lot_files as lot_stream
from tests.fixtures import extract_rows
from passoire.schema import EXTRACT_SCHEMA

# Made-up certificate rows with separators, quotes, padding and a line break inside values.
ODD_ROWS = [
    (7, 2, "X1", "1/2/2031", "F", "maison", " 1975 ", "45,5", 'Saint-Ouen; "centre"', "93400", "93", "330,1", "1 200,5"),
    (7, 3, "X2", None, "G", "appartement", "", "NaN", "Lutèce\nnord", "75001", "75", "500", ""),
    (8, 2, "X3", "31/02/2031", "F", "maison", "inconnue", "50", "Paris, centre", "75011", "75", "400", "1e3"),
    (8, 2, "X3", "31/02/2031", "F", "maison", "inconnue", "50", "Paris, centre", "75011", "75", "400", "1e3"),
]


def _write_lots(spark, folder):
    rows = spark.createDataFrame(extract_rows(ODD_ROWS), EXTRACT_SCHEMA)
    for lot, sep in ((7, ";"), (8, ",")):
        options = csv_options(sep, "UTF-8")
        options.pop("multiLine")
        options.pop("mode")
        rows.where(F.col("lot_id") == lot).select(
            "lot_id", *[F.col(c).cast("string") for c in LOT_FILE_COLUMNS]
        ).repartition(1).write.mode("append").partitionBy("lot_id").options(**options).csv(folder)
    return spark.createDataFrame([(7, ";", "UTF-8"), (8, ",", "UTF-8")], "lot_id long, separateur string, encodage string")


def test_lot_files_round_trip_and_prune(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="passoire-lots-"), "landing")
    manifest = _write_lots(spark, folder)
    staged = read_lot_files(spark, folder, manifest)
    got = sorted(tuple(r) for r in staged.collect())
    expected = sorted(
        (lot, line, key, exp, label, typ, year or None, area or None, town, post, dept, kwh, bill or None)
        for lot, line, key, exp, label, typ, year, area, town, post, dept, kwh, bill in ODD_ROWS
    )
    assert got == expected
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan


def test_unreadable_line_fails_the_read(spark):
    import pytest

    folder = os.path.join(tempfile.mkdtemp(prefix="passoire-lots-"), "landing")
    manifest = _write_lots(spark, folder)
    # A made-up damaged file: one line with fewer fields than the header.
    bad_dir = os.path.join(folder, "lot_id=9")
    os.makedirs(bad_dir)
    header = ";".join(LOT_FILE_COLUMNS)
    with open(os.path.join(bad_dir, "part-bad.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n2;X9;1/1/2030\n")
    manifest = manifest.unionByName(spark.createDataFrame([(9, ";", "UTF-8")], manifest.schema))
    with pytest.raises(Exception, match="unreadable line in lot 9"):
        read_lot_files(spark, folder, manifest).collect()
    # The check doesn't depend on the columns used.
    with pytest.raises(Exception, match="unreadable line in lot 9"):
        read_lot_files(spark, folder, manifest).select("numero_dpe", "etiquette_dpe").collect()
    with pytest.raises(Exception, match="unreadable line in lot 9"):
        read_lot_files(spark, folder, manifest).count()
    # Files of a lot that the manifest doesn't list are reported, not left out.
    with pytest.raises(ValueError, match="missing from the manifest"):
        read_lot_files(spark, folder, manifest.where("lot_id <> 9"))


def test_lot_stream_lists_its_notes_once_per_run(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="passoire-lots-")
    landing, work = os.path.join(root, "landing"), os.path.join(root, "work")
    manifest = _write_lots(spark, landing)
    listed, list_children = [], lot_stream.list_children
    monkeypatch.setattr(lot_stream, "list_children", lambda spark, path: listed.append(path) or list_children(spark, path))
    first = lot_stream.stage_landing_folder(spark, landing, manifest, work, max_files_per_trigger=1)
    assert first.staged().count() == len(ODD_ROWS) and len(first.committed()) == 2
    assert listed == [f"{work}/commits"]
    # After a restart, a batch that is replayed is skipped.
    again = lot_stream.stage_landing_folder(spark, landing, manifest, work)
    again(spark.createDataFrame([(f"{landing}/lot_id=7/none.csv",)], "path string"), 0)
    assert sorted(again.staged().collect()) == sorted(read_lot_files(spark, landing, manifest).collect())
