import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.timeline import Timeline, greatest, nearest_non_null, total
from tests.support.compare import assert_rows_equal


@pytest.fixture(scope="module")
def events(spark):
    """Return events with two hot keys (one null), tied and extreme timestamps, and long runs of null values."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"key {rng.randrange(40)}"]),
            rng.choice([None, -(2**63) + 1, 2**63 - 1, 5, 5, 5, rng.randrange(100)]),
            index,
            rng.randrange(-50, 50) if rng.random() < 0.05 else None,
        )
        for index in range(1500)
    ]
    return spark.createDataFrame(
        rows, "key string, at bigint, number bigint, value int"
    ).cache()


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("slice_rows", [7, 200, None])
def test_timeline_matches_window_functions_for_any_slice_size(events, keys, slice_rows):
    timeline = Timeline.of(events, keys, ["at", "number"], slice_rows)
    result = timeline.look_back(
        last=nearest_non_null("value"), top=greatest("value"), sum=total("value")
    )
    result = result.where(F.col("number") % 3 != 0).look_ahead(
        next=nearest_non_null("sum")
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("at", "number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = events.select(
        "*",
        F.last("value", ignorenulls=True).over(preceding_window),
        F.max("value").over(preceding_window),
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)).alias("sum"),
    ).where(F.col("number") % 3 != 0)
    next_sum = F.lead("sum").over(Window.partitionBy(*keys).orderBy("at", "number"))
    assert_rows_equal(result.rows, expected_df.withColumn("next", next_sum))


def test_rows_with_same_key_and_timestamp_are_distributed_across_partitions(spark):
    skewed_df = spark.range(400_000).select(
        F.lit("hot").alias("key"),
        F.lit(5).alias("at"),
        "id",
        F.xxhash64("id").alias("value"),
    )
    result_df = (
        Timeline.of(skewed_df, ["key"], ["at", "id"])
        .look_back(last=nearest_non_null("value"))
        .rows
    )
    partition_counts_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("last").alias("rows")
    )
    partition_sizes = [partition.rows for partition in partition_counts_df.collect()]
    assert sum(partition_sizes) == 399_999 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


def test_hot_key_slice_boundaries_are_deterministic(spark):
    df = spark.range(50_000)
    first_run_df, second_run_df = (
        Timeline.of(df, [], ["id"])._rows.groupBy("_slice").count() for _ in range(2)
    )
    assert_rows_equal(first_run_df, second_run_df)


def test_empty_input_returns_empty_result(events):
    assert (
        Timeline.of(events.limit(0), ["key"], ["number"])
        .look_back(last=nearest_non_null("value"))
        .rows.isEmpty()
    )
