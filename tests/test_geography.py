"""Sketches against exact counts, and graph jobs against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from passoire.plans import geography
from passoire.plans.common import clean_from_source, view_from_source
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def source(request):
    """The regular tables and the small ones with NULLs and repeated keys."""
    return data_dir(request.param)


def test_quantiles_within_rank_bound(spark, source):
    view = view_from_source(spark, source).select("etiquette_dpe", "score_priorite").collect()
    scores = defaultdict(list)
    for label, score in view:
        scores[label].append(score)
    result = geography.approx_score_quantiles(spark, source).collect()
    assert len(result) == 5 * len(scores)
    for label, p, value in result:
        ordered = sorted(scores[label])
        n = len(ordered)
        target = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_distinct_postcodes_within_five_percent(spark, source):
    view = view_from_source(spark, source).select("code_departement_ban", "code_postal_ban").collect()
    exact = defaultdict(set)
    for dept, post in view:
        exact[dept]
        if post is not None:
            exact[dept].add(post)
    result = {d: n for d, n in geography.approx_distinct_postcodes_by_department(spark, source).collect()}
    assert set(result) == set(exact)
    for dept, posts in exact.items():
        assert abs(result[dept] - len(posts)) <= round(0.05 * len(posts))


def test_heavy_hitters_bounds(spark, source):
    names = [r[0] for r in view_from_source(spark, source).select("nom_commune_ban").collect()]
    n = len(names)
    exact = Counter(x for x in names if x is not None)
    result = dict(geography.approx_commune_heavy_hitters(spark, source).collect())
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in result
        if c < 0.009 * n:
            assert name not in result
    for name, est in result.items():
        assert exact[name] - 0.001 * n <= est <= exact[name]


def test_heavy_hitters_small_counters_still_bounded(spark):
    # Skewed made-up items: one item holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"item{i % 500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "nom_commune_ban string").repartition(8)
    from passoire.operators.sketches import heavy_hitters

    result = dict(heavy_hitters(df, "nom_commune_ban", support=0.01, error=0.001).collect())
    assert set(result) == {"hot"}
    assert 3000 - 9 <= result["hot"] <= 3000


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for name, post in pairs:
        parent[find(("n", name))] = find(("p", post))
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        posts = sorted(v for k, v in members if k == "p")
        names = [v for k, v in members if k == "n"]
        for name in names:
            out[name] = (posts[0], len(posts), len(names))
    return out


def test_components_match_union_find(spark, source):
    clean = clean_from_source(spark, source).select("nom_commune_ban", "code_postal_ban").collect()
    pairs = {(a, b) for a, b in clean if a is not None and b is not None}
    expected = _components(pairs)
    actual = {r[0]: (r[1], r[2], r[3]) for r in geography.commune_postcode_components(spark, source).collect()}
    assert actual == expected
