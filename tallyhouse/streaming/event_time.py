"""Watermarking and event-time windowing."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import seconds_to_timestamp
from tallyhouse.functions.values import ColumnOrName
from tallyhouse.streaming.heartbeats import Heartbeats

# With heartbeats enabled, how long an input can be idle before it stops holding back the watermark.
IDLE_TIMEOUT_SECONDS = 20
# Name prefix for the metrics observed on watermarked inputs.
EVENT_METRIC_PREFIX = "events of "

PartialAggregates = Mapping[str, Callable[[str], Column]]


def post_watermark_filter(condition: Column) -> Column:
    """Wrap ``condition`` so that filtered-out rows still advance the watermark.

    Spark pushes a predicate below the watermark unless it references the event-time column.
    """
    return F.when(condition, F.col("event_time")).isNotNull()


def watermarked(
    events: DataFrame,
    epoch_seconds: ColumnOrName,
    delay_seconds: int,
    input_name: str,
    heartbeats: Heartbeats | None = None,
) -> DataFrame:
    """Add ``event_time`` with a watermark ``delay_seconds`` behind the latest event or heartbeat.

    Events more than ``delay_seconds`` ahead of the wall clock would close windows prematurely. They are dropped
    before the watermark is applied and counted in the observed metrics for ``input_name``.
    """
    timestamped = events.withColumns(
        {
            "event_time": seconds_to_timestamp(epoch_seconds),
            "_heartbeat": F.lit(None).cast("bigint"),
        }
    )
    if heartbeats:
        timestamped = timestamped.unionByName(
            heartbeats.stream(events.sparkSession, input_name), allowMissingColumns=True
        )
    seconds_ahead = F.unix_seconds("event_time") - F.unix_seconds(F.current_timestamp())
    observed = timestamped.withColumn(
        "_from_future", seconds_ahead > delay_seconds
    ).observe(
        EVENT_METRIC_PREFIX + input_name,
        F.count_if(F.col("_heartbeat").isNull()).alias("events"),
        F.count_if("_from_future").alias("from_future"),
        F.count("_heartbeat").alias("heartbeats"),
    )
    with_watermark = observed.where("not _from_future").withWatermark(
        "event_time", f"{delay_seconds} seconds"
    )
    return with_watermark.where(
        post_watermark_filter(F.col("_heartbeat").isNull())
    ).drop("_heartbeat", "_from_future")


def emit_on_window_close(
    events: DataFrame,
    partial_aggs: PartialAggregates,
    window_seconds: int,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Buffer watermarked events and emit them once, with ``window_start``, when their window closes.

    Buffered events are pre-aggregated with ``partial_aggs``, grouped by window and all other columns.
    """
    window = F.window(
        "event_time",
        f"{window_seconds} seconds",
        f"{slide_seconds or window_seconds} seconds",
    )
    group_keys = [
        name
        for name in events.columns
        if name != "event_time" and name not in partial_aggs
    ]
    agg_exprs = [
        aggregate(name).alias(name) for name, aggregate in partial_aggs.items()
    ]
    aggregated = events.groupBy(window, *group_keys).agg(*agg_exprs or [F.count("*")])
    return aggregated.select(
        F.unix_seconds("window.start").alias("window_start"), *group_keys, *partial_aggs
    )


def emit_in_event_time_order(events: DataFrame) -> DataFrame:
    """Deduplicate watermarked rows and emit them in event-time order, to the second, across micro-batches."""
    return emit_on_window_close(events, {}, 1).drop("window_start")
