import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.pivot_search import PivotTable, quantize
from tests.llm.support import to_multiset, documents

SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(rows: list[tuple], queries: list[tuple], k: int) -> Counter:
    hits = Counter()
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        hits.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )
    return hits


@pytest.mark.parametrize("dimensions, largest", [(2, 3), (3, 10**9), (24, 100)])
def test_top_k_matches_brute_force_with_ties_and_edge_cases(spark, dimensions, largest):
    vectors = (
        np.random.default_rng(0)
        .integers(-largest, largest + 1, (900, dimensions))
        .tolist()
    )
    rows = [
        *enumerate(vectors),
        (1, vectors[1]),
        (950, [0] * dimensions),
        (1000, [5]),
        (1050, []),
    ]
    rows += [(vec_id, vectors[0]) for vec_id in range(2000, 2300)]
    invalid_rows = [
        (None, vectors[0]),
        (3000, None),
        (3050, [1, None]),
        (3100, [2**62, 2**62]),
    ]
    vectors_df = documents(spark, rows + invalid_rows, SCHEMA)
    index = PivotTable.build(vectors_df, pivots=8, block_rows=400)
    hits_df = index.top_k(
        vectors_df.union(vectors_df).where("vec_id % 50 = 0"), k=5, queries_per_task=10
    )
    queries = [row for row in rows if row[0] % 50 == 0]
    assert to_multiset(
        hits_df, "query_id", "rank", "vec_id", "score"
    ) == brute_force_knn(rows, queries, 5)


def test_bounds_prune_most_candidates_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (40, 16)).repeat(50, axis=0) + rng.integers(
        -10, 10, (2000, 16)
    )
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    hits_df = PivotTable.build(vectors_df).block_hits(
        vectors_df.where("vec_id % 50 = 0"), k=5
    )
    assert hits_df.agg(F.avg("scored")).first()[0] < 0.25 * len(vectors)


@pytest.mark.parametrize(
    "rows, hits", [([], 0), ([(0, [1])], 0), ([(0, [1]), (1, [2]), (2, [3])], 6)]
)
def test_top_k_returns_all_candidates_when_fewer_than_k(spark, rows, hits):
    vectors_df = documents(spark, rows, SCHEMA)
    assert len(PivotTable.build(vectors_df).top_k(vectors_df, k=5).collect()) == hits


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = spark.createDataFrame(
        [([0.5, -0.001, None, math.nan, math.inf, -math.inf],)], "x array<float>"
    )
    assert vectors_df.select(quantize(F.col("x"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]
