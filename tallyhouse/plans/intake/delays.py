"""Message arrival delays and event-time gaps between related changes, for tuning allowed lateness and join retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import materialize
from tallyhouse.functions.times import day_of, millis_to_date
from tallyhouse.operators.joins import join_aggregate, union_all
from tallyhouse.plans.trade.order_lines import OrderLines
from tallyhouse.plans.trade.settlements import CancelledLines, PaidLines
from tallyhouse.sources.changes import (
    ORDER_CANCELLED,
    has_data,
    is_insert,
    order_id,
    order_status_changed_to,
)
from tallyhouse.sources.inputs import CHANGE_TOPIC, LINE_TOPIC, LOG_TOPIC, Inputs
from tallyhouse.sources.messages import decode_json

_MILLIS_PER_TS_UNIT = {LOG_TOPIC: 1, CHANGE_TOPIC: 1000, LINE_TOPIC: 1000}
_QUANTILE_ACCURACY = 10_000


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from event time to arrival, in milliseconds, by topic and arrival day.

    Quantiles are approximated with mergeable sketches and have a relative rank error of at most 1/10,000.
    """
    inputs = Inputs(spark, data_dir)
    arrival_ms = F.unix_millis("msg_time")
    delays = union_all(
        decode_json(inputs.messages(topic), "ts bigint")
        .where(F.col("body.ts").isNotNull())
        .select(
            F.lit(topic).alias("topic"),
            millis_to_date(arrival_ms).alias("day"),
            F.try_subtract(
                arrival_ms, F.try_multiply("body.ts", F.lit(ms_per_unit))
            ).alias("delay"),
        )
        for topic, ms_per_unit in _MILLIS_PER_TS_UNIT.items()
    )
    quantiles = F.percentile_approx("delay", [0.5, 0.99], _QUANTILE_ACCURACY)
    return delays.groupBy("topic", "day").agg(
        F.count("*").alias("message_ct"),
        F.count_if(F.col("delay") > 3000).alias("over_3s_ct"),
        F.max("delay").alias("max_delay"),
        quantiles[0].alias("p50"),
        quantiles[1].alias("p99"),
    )


def join_retention_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily order lines, payments and cancellations that fall within or outside their join's time limit."""
    limits = {
        "line": OrderLines.within_seconds,
        "payment": PaidLines.within_seconds,
        "cancel": CancelledLines.within_seconds,
    }
    kind = (
        F.when(is_insert("order_info"), "order")
        .when(is_insert("order_detail"), "line")
        .when(is_insert("payment_info"), "payment")
        .when(order_status_changed_to(ORDER_CANCELLED), "cancel")
    )
    changes = (
        Inputs(spark, data_dir)
        .timed_changes("order_info", "order_detail", "payment_info")
        .where(has_data())
    )
    events = materialize(
        changes.select(kind.alias("kind"), order_id(), "ts").dropna(subset="kind")
    )

    orders = (
        events.where(F.col("kind") == "order")
        .groupBy("order_id")
        .agg(F.min("ts").alias("order_ts"))
    )
    gap_seconds = F.abs(F.try_subtract("ts", "order_ts"))
    limit_seconds = F.map_from_arrays(
        F.lit(list(limits)), F.lit(list(limits.values()))
    )[F.col("kind")]
    return (
        join_aggregate(events.where(F.col("kind") != "order"), orders, "order_id")
        .groupBy("kind", day_of("ts").alias("day"))
        .agg(
            F.count_if(gap_seconds <= limit_seconds).alias("within_ct"),
            F.count_if(gap_seconds > limit_seconds).alias("beyond_ct"),
            F.count_if(F.col("order_ts").isNull()).alias("no_order_ct"),
            F.max(gap_seconds).alias("max_gap"),
        )
    )
