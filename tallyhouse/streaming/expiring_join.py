"""Stream-stream joins with a state TTL based on processing or arrival time rather than event time."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_in_range


def join_with_ttl(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    ttl_seconds: int,
    arrival_time: Column | None = None,
    how: Literal["inner", "left"] = "inner",
    salts: int = 1,
) -> DataFrame:
    """Join two streams on ``join_key``, expiring each row from state after ``ttl_seconds``.

    The TTL starts at ``arrival_time``, which defaults to processing time. Pass a recorded arrival time so that
    a replay produces the same matches as a live run.
    If both sides have a column with the same name, the left one is kept.
    """
    arrival_time = F.current_timestamp() if arrival_time is None else arrival_time
    # The one-second watermark delay avoids dropping rows that share the previous batch's latest timestamp.
    left = left.withColumn("_left_since", arrival_time).withWatermark(
        "_left_since", "1 second"
    )
    right = right.withColumn("_right_since", arrival_time).withWatermark(
        "_right_since", "1 second"
    )
    right = right.withColumnRenamed(join_key, "_right_key").drop(*left.columns)
    condition = F.col(join_key) == F.col("_right_key")
    joined = join_in_range(
        left,
        right,
        condition,
        ("_left_since", "_right_since"),
        (-ttl_seconds, ttl_seconds),
        how,
        salts,
    )
    return joined.drop("_left_since", "_right_key")
