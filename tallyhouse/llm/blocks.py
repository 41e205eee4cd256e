"""Partition a corpus into blocks of a few megabytes and count key frequencies across all blocks.

Deduplication derives a key from nearly every word, and most keys occur once. Each block therefore pre-aggregates
its keys and shuffles them as packed arrays, at a few bytes per key. Even for a hot key, the target bucket receives
only one entry per block.
"""

import math
from collections.abc import Callable, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_binary_array, find, run_offsets
from tallyhouse.llm.rows import (
    select_id_and_text,
    get_shuffle_partitions,
    stage_to_storage,
)
from tallyhouse.llm.texts import PORTION_BYTES
from tallyhouse.operators.joins import repartition_for_fanout

_NULL_ID_SENTINEL = np.iinfo(np.int64).max


class Block:
    """One block of documents, in deterministic order. In ``ids``, nulls are replaced with the maximum int64."""

    def __init__(self, block_id: int, rows: pa.Table):
        self.number = block_id
        self.rows = rows.sort_by(
            [("doc_id", "ascending"), ("text_hash", "ascending")]
        ).combine_chunks()
        self.ids = self.rows["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Assign each duplicate row a ``copy`` index by counting duplicates and re-exploding them across many tasks."""
    num_tasks = get_shuffle_partitions(rows.sparkSession)
    counts = stage_to_storage(
        rows.groupBy(*rows.columns).agg((F.count("*") - 1).alias("last_copy"))
    )
    shards = counts.withColumn(
        "first_copy",
        F.explode(F.sequence(F.lit(0), F.least("last_copy", F.lit(num_tasks - 1)))),
    )
    copy_index = F.explode(F.sequence("first_copy", "last_copy", F.lit(num_tasks)))
    return repartition_for_fanout(shards, "lot", "first_copy").select(
        *rows.columns, copy_index.alias("copy")
    )


def assign_partitions(
    rows: DataFrame,
    key_cols: Sequence[str],
    weight: Column,
    target_weight: int,
    min_partitions: int = 1,
) -> tuple[DataFrame, int]:
    """Add a ``part`` column with about ``target_weight`` per partition; return the rows and the partition count.

    Rows are hash-partitioned on ``key_cols``, so the assignment is deterministic across passes and retries. A key
    duplicated often enough to fill a partition on its own is salted across all partitions.
    """
    hashed = rows.withColumn("lot", F.xxhash64(*key_cols))
    key_stats = hashed.groupBy("lot").agg(
        F.sum(weight).alias("weight"), F.count("*").alias("copies")
    )
    is_hot_key = (F.col("weight") > target_weight) & (F.col("copies") > 1)
    total_weight, has_hot_keys = key_stats.agg(
        F.sum("weight"), F.bool_or(is_hot_key)
    ).first()
    if has_hot_keys:
        hot_keys = stage_to_storage(key_stats.where(is_hot_key).select("lot"))
        duplicates = _number_duplicates(hashed.join(hot_keys, "lot", "left_semi"))
        salted = duplicates.withColumn("lot", F.xxhash64("lot", "copy")).drop("copy")
        hashed = hashed.join(hot_keys, "lot", "left_anti").unionByName(salted)
    num_partitions = max(math.ceil((total_weight or 0) / target_weight), min_partitions)
    return (
        hashed.select(
            *rows.columns, F.pmod("lot", F.lit(num_partitions)).alias("part")
        ),
        num_partitions,
    )


def apply_per_partition(
    rows: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``part`` and call ``func`` with each partition's id and rows."""
    result = rows.groupBy("part").applyInArrow(
        lambda key, table: func(key[0].as_py(), table), schema
    )
    return result.toDF(*result.columns)


def cogroup_per_partition(
    rows: DataFrame,
    other_rows: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like :func:`apply_per_partition`, but pass the ``other_rows`` with the same ``part`` as a third argument."""
    cogrouped = rows.groupBy(F.col("part")).cogroup(other_rows.groupBy(F.col("part")))
    result = cogrouped.applyInArrow(
        lambda key, left, right: func(key[0].as_py(), left, right), schema
    )
    return result.toDF(*result.columns)


class Blocks:
    """Documents hash-partitioned evenly by id and text, so duplicates are spread across blocks.

    All passes in a query reuse one shuffle. ``docs`` is evaluated more than once and must be deterministic.
    """

    def __init__(self, docs: DataFrame):
        docs = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
        row_bytes = F.octet_length("text") + 32
        num_tasks = get_shuffle_partitions(docs.sparkSession)
        self._rows, self.count = assign_partitions(
            docs, ["doc_id", "text_hash"], row_bytes, PORTION_BYTES, num_tasks
        )

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        return apply_per_partition(
            self._rows, lambda block_id, rows: func(Block(block_id, rows)), schema
        )

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and the ``side_input`` rows whose ``part`` matches the block number."""
        return cogroup_per_partition(
            self._rows,
            side_input,
            lambda block_id, rows, side_rows: func(Block(block_id, rows), side_rows),
            schema,
        )


class PackedLayout:
    """A shuffle format that packs all records for a (``sender``, ``part``) pair into one row of binary columns."""

    def __init__(self, **fields: type):
        self._fields = fields
        self.schema = "part long, sender long, " + ", ".join(
            f"{name} binary" for name in fields
        )

    def pack(
        self, sender: int, partition_ids: np.ndarray, **values: np.ndarray
    ) -> pa.Table:
        order = np.argsort(partition_ids, kind="stable")
        partition_ids = partition_ids[order].astype(np.int64)
        offsets = run_offsets(partition_ids)
        fields = {
            name: to_binary_array(values[name][order].astype(dtype), offsets)
            for name, dtype in self._fields.items()
        }
        return pa.table(
            {
                "part": partition_ids[offsets[:-1]],
                "sender": np.full(len(offsets) - 1, sender),
                **fields,
            }
        )

    def unpack(self, rows: pa.Table) -> SimpleNamespace:
        """Unpack rows into one array per field, plus an array with each record's ``sender``."""
        fields = {
            name: np.frombuffer(b"".join(rows[name].to_numpy()), dtype)
            for name, dtype in self._fields.items()
        }
        name = next(iter(fields))
        counts = pc.binary_length(rows[name]).to_numpy() // fields[name].itemsize
        return SimpleNamespace(
            sender=np.repeat(rows["sender"].to_numpy(), counts), **fields
        )


_LOCAL_COUNTS = PackedLayout(key=np.uint32, count=np.uint32)
_TOTAL_COUNTS = PackedLayout(key=np.uint32, count=np.float32)


def _to_bucketed_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace the high 32 bits of each key with its bucket id."""
    return ((keys >> 32) * np.uint64(num_buckets) >> 32 << 32) | (keys & 0xFFFFFFFF)


def count_repeated_keys(
    blocks: Blocks, extract_keys: Callable[[Block], np.ndarray]
) -> DataFrame:
    """Return corpus-wide counts of each block's non-unique 64-bit keys; see :func:`lookup_frequencies`."""
    num_buckets = blocks.count

    def count_locally(block: Block) -> pa.Table:
        keys = np.sort(_to_bucketed_keys(extract_keys(block), num_buckets))
        offsets = run_offsets(keys)
        keys = keys[offsets[:-1]]
        return _LOCAL_COUNTS.pack(
            block.number, keys >> 32, key=keys, count=np.diff(offsets)
        )

    def merge_counts(bucket_id: int, rows: pa.Table) -> pa.Table:
        local = _LOCAL_COUNTS.unpack(rows)
        group_ids = pc.dictionary_encode(pa.array(local.key)).indices.to_numpy()
        totals = np.bincount(group_ids, local.count)[group_ids]
        repeated = np.flatnonzero(totals > 1)
        return _TOTAL_COUNTS.pack(
            bucket_id,
            local.sender[repeated],
            key=local.key[repeated],
            count=totals[repeated],
        )

    return apply_per_partition(
        blocks.map(count_locally, _LOCAL_COUNTS.schema),
        merge_counts,
        _TOTAL_COUNTS.schema,
    )


def lookup_frequencies(
    keys: np.ndarray, repeated_counts: pa.Table, num_buckets: int
) -> np.ndarray:
    """Look up the corpus-wide frequencies of a block's keys in its rows from :func:`count_repeated_keys`.

    A key gets the same count in every block. Keys are truncated, so rare collisions can inflate a count; a count
    of 1 is always exact.
    """
    totals = _TOTAL_COUNTS.unpack(repeated_counts)
    repeated_keys = totals.sender.astype(np.uint64) << 32 | totals.key
    return np.append(totals.count.astype(np.int64), 1)[
        find(_to_bucketed_keys(keys, num_buckets), repeated_keys)
    ]
