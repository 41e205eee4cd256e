"""App and page quality metrics: stability, view duration and placement click-through rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import materialize
from tallyhouse.functions.times import millis_to_date, floor_div
from tallyhouse.functions.values import ratio, sum_if
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.logs import COMMON_FIELD, START_FIELD, explode_elements

CLICK_WINDOW_MILLIS = 60_000

_QUANTILE_ACCURACY = 2_000


def app_version_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return launches, loading time, errors and the most frequent error code per day and app version."""
    records = Inputs(spark, data_dir).log_records(
        f"ts bigint, {COMMON_FIELD}, {START_FIELD}, err struct<error_code bigint>"
    )
    partial_aggregates = records.groupBy(
        F.struct(millis_to_date("ts").alias("day"), "common.vc").alias("release_day"),
        F.when(F.col("err").isNotNull(), F.col("common.mid")).alias("failing_device"),
        "err.error_code",
    ).agg(
        F.count("*").alias("records"),
        F.count("start").alias("starts"),
        F.count("start.loading_time").alias("loads"),
        F.sum(F.col("start.loading_time").cast("double")).alias("loading_time"),
    )
    partial_aggregates = materialize(partial_aggregates)
    error_count = sum_if(F.col("failing_device").isNotNull(), "records")
    health_metrics = partial_aggregates.groupBy("release_day").agg(
        F.sum("records").alias("record_ct"),
        F.sum("starts").alias("start_ct"),
        ratio(F.sum("loading_time"), F.sum("loads")).alias("avg_loading_time"),
        error_count.alias("error_ct"),
        F.count_distinct("failing_device").alias("error_device_ct"),
        ratio(error_count, F.sum("records")).alias("error_rate"),
    )
    error_code_counts = (
        partial_aggregates.dropna(subset="error_code")
        .groupBy("release_day", "error_code")
        .agg(F.sum("records").alias("records"))
    )
    top_error_code = F.min_by(
        "error_code", F.struct(-F.col("records"), "error_code")
    ).alias("top_error_code")
    joined = health_metrics.join(
        error_code_counts.groupBy("release_day").agg(top_error_code),
        "release_day",
        "left",
    )
    return joined.select("release_day.*", "*").drop("release_day")


def page_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 view durations per day and page, with a rank error of at most 0.0005."""
    views = Inputs(spark, data_dir).page_views().dropna(subset="during_time")
    quantiles = F.percentile_approx("during_time", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return views.groupBy(millis_to_date("ts").alias("day"), "page_id").agg(
        F.count("*").alias("view_ct"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
    )


def display_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product click-through rate per day, display type and position, with a one-minute attribution window.

    Impressions are joined to pre-aggregated views. Attribution needs only the last view in the impression's
    minute and the first view in the next, so each impression matches at most one row.
    """
    inputs = Inputs(spark, data_dir)
    minute = floor_div("ts", CLICK_WINDOW_MILLIS)
    records = inputs.log_records(
        f"ts bigint, {COMMON_FIELD}, {START_FIELD}, displays array<string>",
        having=("displays",),
    )
    product_displays = explode_elements(records, "displays").where(
        F.col("element.item_type") == "sku_id"
    )
    placement_columns = (
        F.col("element")[name].alias(name)
        for name in ("item", "display_type", "pos_id")
    )
    # Pre-aggregate duplicate messages to avoid skew, since they would all land in the same join task.
    impressions = product_displays.groupBy("common.mid", "ts", *placement_columns).agg(
        F.count("*").alias("copies")
    )
    impressions = impressions.dropna(subset="item").withColumn("minute", minute)

    views = inputs.product_page_views().withColumn(
        "minute", F.explode(F.array(minute, minute - 1))
    )
    views_by_minute = views.groupBy("mid", "item", "minute").agg(
        F.max(F.when(minute == F.col("minute"), F.col("ts"))).alias("last_this_minute"),
        F.min(F.when(minute > F.col("minute"), F.col("ts"))).alias("first_next_minute"),
    )
    is_clicked = (F.col("last_this_minute") > F.col("ts")) | (
        F.col("first_next_minute") - F.col("ts") <= CLICK_WINDOW_MILLIS
    )
    return (
        join_aggregate(impressions, views_by_minute, ["mid", "item", "minute"])
        .groupBy(millis_to_date("ts").alias("day"), "display_type", "pos_id")
        .agg(
            F.sum("copies").alias("exposure_ct"),
            sum_if(is_clicked, "copies").alias("click_ct"),
        )
        .withColumn("click_rate", ratio("click_ct", "exposure_ct"))
    )
