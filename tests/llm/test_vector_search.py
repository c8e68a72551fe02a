"""Vector searches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakefeeds.llm import curve_search, pivot_search


@pytest.fixture(scope="module")
def table(spark):
    """Clustered vectors with copies, a repeated row and unusable rows."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 16))
    vectors = centres[rng.integers(0, 5, 900)] + rng.normal(size=(900, 16))
    vectors[100:160] = vectors[50]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2100, [float("nan")] * 16, 0), (2200, [None] * 16, 0),
           (2300, [1.0], 0), (None, [1.0] * 16, 0), rows[3]]
    return vectors, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, "
                                                      "rank int")


def test_curve_search_recall(table):
    vectors, rows = table
    found = curve_search.nearest(rows, F.col("vec_id") % 100 == 0, k=10).toPandas()
    hits = 0
    for query in range(0, 900, 100):
        gaps = np.linalg.norm(vectors - vectors[query], axis=1)
        gaps[query] = np.inf
        best = np.lexsort((np.arange(900), gaps))[:10]
        mine = found[found.query_id == query].sort_values("rank")
        assert np.allclose(mine.score, gaps[mine.vec_id])
        hits += len(set(best) & set(mine.vec_id))
    assert len(found) == 90 and hits >= 81
    assert curve_search.nearest(rows.limit(0), F.lit(True), k=3).count() == 0


def recall(spark, vectors, queries, k=10, curves=curve_search.CURVES):
    """Share of the true nearest rows that the curves find for the given rows."""
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<double>")
    found = curve_search.nearest(rows, F.col("vec_id").isin(queries), k, curves).toPandas()
    hits = 0
    for query in queries:
        gaps = np.linalg.norm(vectors - vectors[query], axis=1)
        gaps[query] = np.inf
        hits += len(set(np.argsort(gaps)[:k]) & set(found[found.query_id == query].vec_id))
    return hits / k / len(queries)


def test_curve_search_within_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16))
    vectors[::3] = vectors[0] + rng.normal(size=(1000, 16)) * 1e-6
    assert recall(spark, vectors, list(range(0, 3000, 60))) >= 0.9


def test_curve_search_finds_as_much_in_more_blocks(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(4000, 64))
    queries = list(range(0, 4000, 40))
    few = recall(spark, vectors, queries, curves=8)
    monkeypatch.setattr(curve_search, "BLOCK_ROWS", 25)
    many = recall(spark, vectors, queries, curves=8)
    assert many >= few - 0.03


def test_pivot_search_is_exact(table):
    vectors, rows = table
    found = pivot_search.largest_products(rows, F.col("vec_id") % 50 == 0, k=5).toPandas()
    whole = np.floor(vectors * 256)
    for query in range(0, 900, 50):
        products = whole @ whole[query]
        products[query] = -np.inf
        best = np.lexsort((np.arange(900), -products))[:5]
        mine = found[found.query_id == query].sort_values("rank")
        assert list(mine.vec_id) == list(best) and list(mine.score) == list(products[best])
    assert pivot_search.largest_products(rows.limit(0), F.lit(True), k=3).count() == 0


def test_large_numbers_and_mixed_lengths(spark):
    """Products beyond the whole numbers of doubles, and vectors of three lengths."""
    rng = np.random.default_rng(7)
    vectors = [rng.normal(size=n) * 1e6 + 3e6 for n in [8] * 150 + [3] * 80 + [1] * 4]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<double>")
    whole = [[int(np.floor(x * 256)) for x in v] for v in vectors]
    products, gaps = {}, {}
    for i, v in enumerate(vectors):
        if i % 10 == 0:
            others = [j for j, w in enumerate(vectors) if len(w) == len(v) and j != i]
            products[i] = sorted((-sum(a * b for a, b in zip(whole[i], whole[j], strict=True)), j)
                                 for j in others)[:5]
            gaps[i] = sorted((float(np.linalg.norm(v - vectors[j])), j) for j in others)[:3]
    found = pivot_search.largest_products(rows, F.col("vec_id") % 10 == 0, k=5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [
        (i, n, j, -score) for i, best in products.items() for n, (score, j) in enumerate(best, 1)]
    near = curve_search.nearest(rows, F.col("vec_id") % 10 == 0, k=3).collect()
    expected = {(i, j) for i, best in gaps.items() for _, j in best}
    assert len(near) == len(expected)
    assert len(expected & {(r.query_id, r.vec_id) for r in near}) >= 0.9 * len(expected)
