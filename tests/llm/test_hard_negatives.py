"""Hard negatives against a search through all pairs, on small made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from passoire.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string"


def plain(rows: list[tuple]) -> list[tuple]:
    rows = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[2])]
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 1))
    vectors = np.zeros((len(rows), max(len(r[2]) for r in rows)))
    for i, r in enumerate(rows):
        vectors[i, : len(r[2])] = np.floor(256 * np.array(r[2], np.float32).astype(float))
    out = []
    for i in np.flatnonzero(ids % 5 == 0):
        score = (vectors @ vectors[i]).astype(int)
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and ids[j] != ids[i]][:5]:
            near = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            out += [(ids[i], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(near[:3], 1)]
    return sorted(out)


def test_curve_moves_one_step_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    places = hard_negatives.hilbert(cells, 3)
    assert sorted(places) == list(range(512))
    assert (abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_bounds_hold_for_every_row():
    draw = np.random.RandomState(1)
    vectors, block = draw.randn(20, 6), draw.randn(50, 6)
    anchors = hard_negatives.Anchors(np.arange(20), np.zeros(20), vectors, np.zeros((20, 1)), np.ones((20, 1)))
    low, high = anchors.bounds(block.min(0)[None], block.max(0)[None])
    scores = vectors @ block.T
    assert (low[:, 0] <= scores.min(1)).all() and (high[:, 0] >= scores.max(1)).all()


def test_matches_a_search_through_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "GROUP", 37)
    draw = np.random.RandomState(2)
    centres = draw.randn(4, 6)
    rows = [(i, int(draw.randint(4)), (centres[draw.randint(4)] + draw.randn(6) / 3).tolist(), "x") for i in range(400)]
    rows += [(i, i % 3, rows[0][2], "tie") for i in range(400, 440)]
    rows += [(440, None, [1.0], ""), (441, 1, None, ""), (445, 1, [1.0, None], ""), (450, 1, [float("nan")], ""), (455, 1, [float("inf")], ""), (460, 2, [2.0, 1.0], ""), (465, 2, [], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows)


def test_small_tables(spark):
    def mined(rows):
        return [tuple(r) for r in hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()]

    assert mined([]) == []
    assert mined([(0, 1, [1.0], "")]) == []
    assert mined([(0, 1, [1.0], ""), (1, 1, [1.0], ""), (2, 2, [0.75], ""), (None, 2, [0.75], "")]) == [(0, 1, 1, 2, 65536, 49152)]
