"""Restart recovery and late-data backfills for traffic metrics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import Folder, materialize, create_temp_folder
from tallyhouse.functions.times import day_number, millis_to_date
from tallyhouse.functions.values import zero_if_null
from tallyhouse.operators.joins import having_keys
from tallyhouse.plans.traffic.windows import TrafficWindows
from tallyhouse.sinks.tables import StoredTable, Table
from tallyhouse.sinks.topics import append_messages
from tallyhouse.sources.inputs import LOG_TOPIC, Inputs
from tallyhouse.warehouse import Warehouse

DEFAULT_CUTOFF = datetime(2024, 3, 1, 12, tzinfo=UTC)

DAILY_TRAFFIC = Table(
    "dws_traffic_channel_day",
    "ch string, pv bigint, uv bigint, load bigint, dt int",
    partition_by=("dt",),
    key=("dt", "ch"),
    version=("load",),
)


def _select_daily_views(views: DataFrame) -> DataFrame:
    return views.select(day_number(millis_to_date("ts")).alias("dt"), "ch", "mid")


class DailyTraffic:
    """Page views and distinct devices per day and channel, in a table partitioned by day.

    Loads are numbered from 0. Each load is idempotent and atomically replaces the days it covers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(Folder(spark, path), DAILY_TRAFFIC)

    def first_load(self, views: DataFrame) -> None:
        """Create the table from the page views that have arrived so far."""
        self._write_days(_select_daily_views(views), load=0)

    def backfill(
        self, all_views: DataFrame, new_views: DataFrame, load: int = 1
    ) -> None:
        """Replace only the days that have new page views.

        Distinct device counts are not additive, so each affected day is recomputed from all of its views.
        """
        self._write_days(
            having_keys(
                _select_daily_views(all_views),
                _select_daily_views(new_views).select("dt"),
            ),
            load,
        )

    def read(self) -> DataFrame:
        """Return the current rows with their initial-load view count and a flag for backfilled rows."""
        join_key = F.struct("dt", "ch")
        initial_df = self._table.batch(0).select(
            join_key.alias("row"), F.col("pv").alias("first_pv")
        )
        current_df = self._table.read().join(
            initial_df, join_key == F.col("row"), "left"
        )
        is_rebuilt = (F.col("load") > 0).alias("rebuilt")
        return current_df.select(
            "dt",
            "ch",
            "pv",
            "uv",
            zero_if_null("first_pv").alias("first_load_pv"),
            is_rebuilt,
        )

    def _write_days(self, views: DataFrame, load: int) -> None:
        daily_df = views.groupBy("dt", "ch").agg(
            F.count("*").alias("pv"), F.count_distinct("mid").alias("uv")
        )
        self._table.write(
            daily_df.withColumn("load", F.lit(load)).hint("rebalance", "dt"), load
        )


def summary_day_backfill(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load the views that arrived before ``cutoff``, backfill the rest, and return the daily traffic table."""
    views = materialize(
        Inputs(spark, data_dir).page_views().select("msg_time", "ts", "ch", "mid")
    )
    table = DailyTraffic(
        spark, (create_temp_folder(spark, "warehouse") / DAILY_TRAFFIC.name).path
    )
    table.first_load(views.where(F.col("msg_time") < cutoff))
    table.backfill(views, views.where(F.col("msg_time") >= cutoff))
    return table.read()


def traffic_restart_recovery(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Simulate a restart of the log jobs at ``cutoff`` and return daily traffic per visitor type.

    The log is replayed unchanged and in order into an input folder in two chunks. After each, new job instances
    start from only the checkpoints and persisted state. The result must match that of an uninterrupted run.
    """
    messages = Inputs(spark, data_dir).messages(LOG_TOPIC)
    warehouse = Warehouse.scratch(spark, create_temp_folder(spark, "inbox").path)
    for arrival_filter in (F.col("msg_time") < cutoff, F.col("msg_time") >= cutoff):
        append_messages(
            messages.where(arrival_filter), warehouse.inputs.path(LOG_TOPIC)
        )
        TrafficWindows(warehouse).catch_up()
    metric_columns = {"uv": "uv_ct", "sv": "sv_ct", "pv": "pv_ct", "dur_sum": "dur_sum"}
    windows = TrafficWindows(warehouse).table().appended()
    return windows.groupBy("dt", "is_new").agg(
        *(F.try_sum(column).alias(name) for name, column in metric_columns.items())
    )
