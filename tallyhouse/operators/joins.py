"""Join helpers that handle data skew.

Only the size-bounded Bloom filter is explicitly broadcast. Spark broadcasts any other side that is below its size
threshold; otherwise it shuffles, and adaptive query execution (AQE) splits the skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import floor_div

# Time bucket width as a multiple of the join range. About one right row in four spans a second bucket.
_BUCKET_RANGES = 4
# Each key sets four bits of one 64-bit word. At four keys per word, the false positive rate is about 1 in 200.
_BLOOM_BITS_PER_KEY = 4
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_MAX_WORDS = 1 << 19


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_aggregate(
    df: DataFrame,
    aggregate_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` with an aggregate that has one row per join key.

    Spark would run the final aggregation in the join's stage, which prevents it from splitting skewed partitions.
    Rebalancing the aggregate first costs one shuffle of the small side and keeps skew handling available.
    """
    return df.join(
        aggregate_df.hint("rebalance"),
        on if isinstance(on, str | Column) else list(on),
        how,
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint that the next join with ``df`` should be a sort-merge join, regardless of its estimated size.

    Spark estimates size from compressed bytes and ignores the fan-out of ``explode``, so it would otherwise
    broadcast millions of narrow rows.
    """
    return df.hint("merge")


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input ahead of a large fan-out. AQE sees only the input size and would not spread it."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def having_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys``."""
    distinct_keys = keys.distinct().toDF(*(f"_wanted_{name}" for name in keys.columns))
    join_condition = reduce(
        and_,
        (F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns),
    )
    return join_aggregate(df, distinct_keys, join_condition, "left_semi")


def bloom_prefilter(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return the rows that :func:`having_keys` would, plus some false positives, without shuffling ``df``.

    The Bloom filter is sized for ``key_count``, an approximate upper bound on the number of keys. Its size is
    capped, so the false positive rate rises beyond two million distinct keys.
    """
    num_words = min(key_count // _BLOOM_KEYS_PER_WORD + 1, _BLOOM_MAX_WORDS)
    # Cast first, because equal values of different types have different hashes.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_index = F.shiftrightunsigned(key_hash, 6 * _BLOOM_BITS_PER_KEY) % num_words
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def join_in_range(
    left: DataFrame,
    right: DataFrame,
    on: Column,
    time_cols: tuple[str, str],
    range_seconds: tuple[int, int],
    how: Literal["inner", "left"] = "inner",
    num_salts: int = 1,
) -> DataFrame:
    """Join rows where the right time minus the left time is within ``range_seconds``, inclusive.

    ``time_cols`` names the timestamp column of each side; the right one is dropped. A time bucket is added to the
    join key, which spreads a hot key over time and compares only nearby rows. On streams with watermarks, the
    range condition also lets Spark evict state.

    AQE cannot split streaming state, so streaming joins are salted: each left row gets one of ``num_salts``
    salts, and each right row is replicated to all of them.
    """
    left_time, right_time = map(F.col, time_cols)
    min_offset, max_offset = range_seconds
    bucket_width, num_salts = _BUCKET_RANGES * (max_offset - min_offset + 1), (
        num_salts if left.isStreaming else 1
    )
    first_bucket, last_bucket = (
        floor_div(F.unix_seconds(right_time) - offset, bucket_width) * num_salts
        for offset in (max_offset, min_offset)
    )
    salt = (
        F.pmod(F.xxhash64(*left.columns), F.lit(num_salts))
        if num_salts > 1
        else F.lit(0)
    )
    left = left.withColumn(
        "_bucket", floor_div(F.unix_seconds(left_time), bucket_width) * num_salts + salt
    )
    right = right.withColumn(
        "_reached", F.explode(F.sequence(first_bucket, last_bucket + (num_salts - 1)))
    )
    in_range = right_time.between(
        *(left_time + F.expr(f"interval {offset} seconds") for offset in range_seconds)
    )
    joined_df = left.join(
        right, on & (F.col("_bucket") == F.col("_reached")) & in_range, how
    )
    return joined_df.drop("_bucket", "_reached", time_cols[1])
