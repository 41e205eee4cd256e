"""Exact top-k inner product search with pivot-based pruning (LAESA; Micó, Oncina and Vidal, 1994).

Each vector stores its distances to its block's pivots. By the triangle inequality, the distance between a query and
a vector is at least the difference of their distances to any pivot. The largest such difference gives an upper bound on
their inner product, since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``. Candidates are scored by descending upper bound until
it falls below the k-th best score. The search runs block by block; neither side is broadcast or collected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_binary_array, concat_ranges
from tallyhouse.llm.blocks import (
    assign_partitions,
    apply_per_partition,
    cogroup_per_partition,
)
from tallyhouse.llm.rows import stage_to_storage

# Upper bounds are float32; this relative margin prevents rounding errors from pruning a true neighbour.
_ROUNDING_MARGIN = 1e-5
_INITIAL_STRIDE = 64

_TABLE_SCHEMA = "block long, vec_id long, vector array<long>, pivot_number long, pivot_distances binary"
_HIT_SCHEMA = "query_id long, query_hash long, vec_id long, score long, scored long"


def quantize(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``. Null and non-finite components become null."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale)),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with no null id, vector or component, and a norm small enough for inner products to fit in a long."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.where(F.col("vec_id").isNotNull() & (squared_norm < 9.2e18))


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    list_arrays = [column.combine_chunks() for column in columns]
    lengths_by_column = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    matrices = [
        np.zeros(
            (
                len(vectors),
                max(lengths.max(initial=1) for lengths in lengths_by_column),
            ),
            np.int64,
        )
        for vectors in list_arrays
    ]
    for matrix, vectors, lengths in zip(matrices, list_arrays, lengths_by_column):
        matrix.ravel()[
            concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
        ] = vectors.flatten().to_numpy()
    return matrices


def _euclidean_distances(points: np.ndarray, point: np.ndarray | int) -> np.ndarray:
    differences = (points - point).astype(np.float64)
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _build_pivot_index(block: int, rows: pa.Table, pivots: int) -> pa.Table:
    """Select pivots by farthest-first traversal and record each vector's distance to every pivot."""
    rows = rows.sort_by("vec_id")
    (points,) = _to_padded_matrices(rows["vector"])
    pivot_numbers = np.full(len(points), -1)
    min_distances = np.full(len(points), np.inf)
    columns = []
    while len(columns) < pivots and min_distances.max() > 0:
        pivot = min_distances.argmax()
        pivot_numbers[pivot] = len(columns)
        columns.append(_euclidean_distances(points, points[pivot]))
        min_distances = np.minimum(min_distances, columns[-1])
    pivot_distances = np.stack(columns, axis=1, dtype=np.float32)
    return pa.table(
        {
            "block": np.full(len(points), block),
            "vec_id": rows["vec_id"],
            "vector": rows["vector"],
            "pivot_number": pivot_numbers,
            "pivot_distances": to_binary_array(
                pivot_distances.ravel(), np.arange(len(points) + 1) * len(columns)
            ),
        }
    )


def _select_exact_dtype(max_squared_norm: float) -> type:
    """Return the fastest dtype that keeps all inner product partial sums exact, given ``max_squared_norm``."""
    return (
        np.float32
        if max_squared_norm < 2**23
        else np.float64 if max_squared_norm < 2**52 else np.int64
    )


def _search_top_k(
    query: np.ndarray, points: np.ndarray, upper_bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top-k row indices, their scores and the number of rows scored. A bound of -inf excludes a row."""
    order = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds > -np.inf)]
    top_rows = order[:0]
    scores = np.zeros(0, points.dtype)
    num_scored = 0
    stride = _INITIAL_STRIDE
    while num_scored < len(order) and (
        len(top_rows) < k or upper_bounds[order[num_scored]] >= scores[-1]
    ):
        rows = order[num_scored : num_scored + stride]
        num_scored = num_scored + len(rows)
        stride = 3 * stride
        batch_scores = points.take(rows, 0) @ query
        if len(top_rows) == k:
            candidates = np.flatnonzero(batch_scores >= scores[-1])
            rows = rows[candidates]
            batch_scores = batch_scores[candidates]
        top_rows = np.concatenate([top_rows, rows])
        scores = np.concatenate([scores, batch_scores])
        ranking = np.lexsort((top_rows, -scores))[:k]
        top_rows = top_rows[ranking]
        scores = scores[ranking]
    return top_rows, scores.astype(np.int64), num_scored


def _search_block(rows: pa.Table, query_rows: pa.Table, k: int) -> pa.Table:
    hits = []
    if len(rows):
        rows = rows.sort_by("vec_id")
        ids, (points, queries) = rows["vec_id"].to_numpy(), _to_padded_matrices(
            rows["vector"], query_rows["vector"]
        )
        pivot_distances = (
            np.frombuffer(b"".join(rows["pivot_distances"].to_numpy()), np.float32)
            .reshape(len(rows), -1)
            .T.copy()
        )
        pivots = points[
            np.argsort(rows["pivot_number"].to_numpy())[-len(pivot_distances) :]
        ]
        differences = np.empty_like(pivot_distances)
        squared_norms, query_squared_norms = (
            np.square(_euclidean_distances(vectors, 0)) for vectors in (points, queries)
        )
        dtype = _select_exact_dtype(
            query_squared_norms.max(initial=squared_norms.max())
        )
        points, half_squared_norms = points.astype(dtype), (
            squared_norms / 2 + _ROUNDING_MARGIN * squared_norms.max()
        ).astype(np.float32)
        query_keys = zip(
            query_rows["vec_id"].to_pylist(), query_rows["hash"].to_pylist()
        )
        for (query_id, query_hash), query, query_squared_norm in zip(
            query_keys, queries, query_squared_norms.tolist()
        ):
            np.subtract(
                pivot_distances,
                _euclidean_distances(pivots, query).astype(np.float32)[:, None],
                out=differences,
            )
            distance_lower_bounds = np.abs(differences, out=differences).max(axis=0)
            upper_bounds = (
                half_squared_norms
                - distance_lower_bounds**2 / 2
                + (0.5 + _ROUNDING_MARGIN) * query_squared_norm
            )
            upper_bounds[ids == query_id] = -np.inf
            top_rows, scores, num_scored = _search_top_k(
                query.astype(dtype), points, upper_bounds, k
            )
            hits += [
                (query_id, query_hash, *hit, num_scored)
                for hit in zip(ids[top_rows].tolist(), scores.tolist())
            ]
    columns = np.array(hits, np.int64).reshape(-1, 5).T
    return pa.table(
        list(columns), ["query_id", "query_hash", "vec_id", "score", "scored"]
    )


def _partition_vectors(
    vectors: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, int]:
    return assign_partitions(
        vectors, ["vec_id", "vector"], F.lit(1), rows_per_partition
    )


@dataclass(frozen=True)
class PivotTable:
    """A reusable search index of integer vectors and their pivot distances, partitioned into ``blocks``.

    Vectors and queries need ``vec_id`` and ``vector`` columns; others are ignored. Rows are dropped if their id,
    vector or any component is null, or if their squared norm overflows a long. Shorter vectors are zero-padded.
    Duplicate vectors remain separate candidates, while queries are deduplicated. Empty input returns no hits.
    """

    rows: DataFrame
    blocks: int

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 32, block_rows: int = 4096
    ) -> "PivotTable":
        partitioned, num_blocks = _partition_vectors(
            _filter_valid_vectors(vectors), block_rows
        )
        return cls(
            stage_to_storage(
                apply_per_partition(
                    partitioned,
                    lambda block, rows: _build_pivot_index(block, rows, pivots),
                    _TABLE_SCHEMA,
                )
            ),
            num_blocks,
        )

    def block_hits(
        self, queries: DataFrame, k: int, queries_per_task: int = 4096
    ) -> DataFrame:
        """Return each query's top-k vectors per block, with the number of candidates ``scored`` in that block."""
        query_df, num_batches = _partition_vectors(
            _filter_valid_vectors(queries).distinct(), queries_per_task
        )

        def explode_range(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

        partition_id = F.col("batch") * self.blocks + F.col("block")
        index_df = self.rows.withColumn("batch", explode_range(num_batches)).withColumn(
            "part", partition_id
        )
        query_df = query_df.withColumnRenamed("part", "batch").withColumn(
            "block", explode_range(self.blocks)
        )
        query_df = query_df.withColumns(
            {"part": partition_id, "hash": F.xxhash64("vector")}
        )
        return cogroup_per_partition(
            index_df,
            query_df,
            lambda _, index_rows, query_rows: _search_block(index_rows, query_rows, k),
            _HIT_SCHEMA,
        )

    def top_k(
        self, queries: DataFrame, k: int, queries_per_task: int = 4096
    ) -> DataFrame:
        """Return ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score`` for each query's top-k inner products.

        Ties are broken by ascending id. Vectors with the same id as the query are excluded.
        """
        if k < 1:
            raise ValueError("k must be positive")
        rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
            F.desc("score"), "vec_id"
        )
        ranked = self.block_hits(queries, k, queries_per_task).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        return ranked.where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )
