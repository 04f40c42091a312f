"""Fingerprints against whole shingle sets, on small made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from passoire.llm import fingerprints


def shingle_set(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def share(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdé", k=4))
    long = " ".join(word() for _ in range(3000))
    return {1: " ".join(word() for _ in range(90)), 2: None, 3: "", 4: "Ab cd", 5: "ab  CD\n", 6: long, 9: long + " " + long[:9000], 12: "x" * 50_000}


def test_sketches_estimate_whole_sets(spark, texts):
    pairs = [(i, texts[i], j, texts[j]) for i in texts for j in texts]
    rows = spark.createDataFrame(pairs, "i long, a string, j long, b string").select(
        "i", "j", fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b")
    )
    found = rows.select(
        "i", "j", fingerprints.resemblance(F.col("a"), F.col("b")).alias("near"), fingerprints.containment(F.col("a"), F.col("b")).alias("inside"),
        fingerprints.distinct_shingles(F.col("a")).alias("n"), (fingerprints.as_text(F.col("a")) == fingerprints.as_text(F.col("b"))).alias("equal"),
    )
    for r in found.collect():
        a, b = shingle_set(texts[r.i]), shingle_set(texts[r.j])
        assert r.near == pytest.approx(share(a, b), abs=0.2)
        assert r.equal or a != b
        assert r.n == pytest.approx(len(a), rel=0.3)
        if not a:
            assert r.inside is None
        elif 2 * len(a) > len(b):
            assert r.inside == pytest.approx(len(a & b) / len(a), abs=0.2)


def test_merged_sketches_equal_the_sketch_of_all(spark, texts):
    rows = spark.createDataFrame([(i % 2, t) for i, t in texts.items()] + [(None, None)], "part long, text string").withColumn("sketch", fingerprints.sketch(F.col("text")))
    merged = {r.part: r.sketch for r in fingerprints.merged_by(rows, ["part"]).collect()}
    for part in (0, 1, None):
        own = [r.sketch for r in rows.where(F.col("part").eqNullSafe(part)).collect()]
        assert merged[part] == sorted({h for s in own for h in s})[: fingerprints.SIZE]


def test_each_text_gets_half_of_the_next(spark, texts):
    rows = [*texts.items(), (4, "Ab cd"), (4, "zz"), (None, "first of all")]
    found = fingerprints.with_next_half(spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(1))).collect()
    edited = {(r.doc_id, r.text): r.edited for r in found}
    assert len(found) == len(rows) and len(edited) == len(rows) - 1
    plain = {i: t or "" for i, t in texts.items()}
    for i, j in ((5, 6), (6, 9), (9, 12)):
        half = len(plain[i]) // 2
        assert edited[i, plain[i]] == plain[i][: len(plain[i]) - half] + plain[j][:half]
    assert edited[12, plain[12]] == "x" * 25_000 + "first of all"
    assert fingerprints.with_next_half(spark.createDataFrame([], "doc_id long, text string")).count() == 0
