"""Sessionization of page views by device, and page path analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.folders import materialize
from tallyhouse.functions.times import millis_to_date
from tallyhouse.functions.values import ratio, safe_sum
from tallyhouse.operators.timeline import Timeline, nearest_non_null
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.logs import is_entry

SESSION_GAP_MILLIS = 30 * 60 * 1000


def sessionize(
    page_views: DataFrame, gap_millis: int = SESSION_GAP_MILLIS
) -> DataFrame:
    """Return one row per session. Sessions start at a device's first view, an entry, or after an inactivity gap."""
    views = materialize(
        page_views.select(
            "mid",
            "ts",
            "msg_id",
            "ch",
            "page_id",
            "during_time",
            is_entry().alias("is_entry"),
        )
    )
    is_session_start = (
        F.col("is_entry")
        | F.col("last_ts").isNull()
        | (F.try_subtract("ts", "last_ts") > gap_millis)
    )
    sessionized_df = (
        Timeline.of(views, ["mid"], ["ts", "msg_id"])
        .look_back(last_ts=nearest_non_null("ts"))
        .look_back(
            running_session=nearest_non_null(F.when(is_session_start, F.col("msg_id")))
        )
        .rows.withColumn(
            "session_id",
            F.when(is_session_start, F.col("msg_id")).otherwise(
                F.col("running_session")
            ),
        )
    )
    return sessionized_df.groupBy("session_id", "mid").agg(
        F.max(F.when(is_session_start, F.col("ch"))).alias("ch"),
        F.max(F.when(is_session_start, F.col("page_id"))).alias("entry_page"),
        F.max_by("page_id", F.struct("ts", "msg_id")).alias("exit_page"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("page_ct"),
        safe_sum("during_time").alias("dur_sum"),
    )


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with its entry page, exit page, page depth and duration."""
    return sessionize(Inputs(spark, data_dir).page_views())


def channel_traffic_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions, unique visitors, average page depth and duration, and bounce rate per day and channel."""
    return (
        visit_sessions(spark, data_dir)
        .groupBy(millis_to_date("start_ts").alias("day"), "ch")
        .agg(
            F.count("*").alias("session_ct"),
            F.count_distinct("mid").alias("device_ct"),
            F.avg("page_ct").alias("avg_pages"),
            F.avg("dur_sum").alias("avg_duration"),
            F.avg((F.col("page_ct") == 1).cast("int")).alias("bounce_rate"),
        )
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily page transitions with their share of the source page's total. A null source marks an entry."""
    views = Inputs(spark, data_dir).page_views().dropna(subset="page_id")
    transitions = views.groupBy(
        millis_to_date("ts").alias("day"),
        F.when(~is_entry(), F.col("last_page_id")).alias("from_page"),
        F.col("page_id").alias("to_page"),
    ).agg(F.count("*").alias("move_ct"), F.count_distinct("mid").alias("device_ct"))
    return transitions.withColumn(
        "share",
        ratio("move_ct", F.sum("move_ct").over(Window.partitionBy("day", "from_page"))),
    )
