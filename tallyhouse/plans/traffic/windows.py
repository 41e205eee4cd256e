"""Unique visitors, sessions and page views in tumbling windows.

Each device is counted once per day, in the window of its first view, so a day's windows sum to its
distinct device count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import day_of, second_of
from tallyhouse.functions.values import safe_sum, sum_if
from tallyhouse.plans.logs.page_readers import PageViewReader
from tallyhouse.plans.logs.split import LogSplit
from tallyhouse.sources.logs import is_entry
from tallyhouse.streaming.event_time import IDLE_TIMEOUT_SECONDS
from tallyhouse.streaming.memory import first_seen_table, upsert_and_diff
from tallyhouse.streaming.window_job import WindowJob, summary_table
from tallyhouse.warehouse import Warehouse

TRAFFIC_DIMENSIONS = ("vc", "ch", "ar", "is_new")
TRAFFIC_METRICS = ("uv_ct", "sv_ct", "pv_ct", "dur_sum")

FIRST_VIEWS = first_seen_table(
    "first_views",
    """day date, mid string, position struct<ts bigint, msg_id bigint>, window_start bigint,
    vc string, ch string, ar string, is_new string""",
    key=("day", "mid"),
    order=("position",),
)
FIRST_PAGE_VISITS = first_seen_table(
    "first_page_visits",
    "day date, mid string, page_id string, window_start bigint",
    key=("day", "mid", "page_id"),
    order=("window_start",),
)


class TrafficWindows(WindowJob, PageViewReader):
    """Aggregates unique visitors, sessions, page views and duration by app version, channel, area and visitor type."""

    name = "traffic_window"
    output = summary_table(
        "dws_traffic_vc_ch_ar_is_new_page_view_window",
        TRAFFIC_DIMENSIONS,
        counts=TRAFFIC_METRICS,
    )
    uses_new_flag = True
    partials = {"position": F.min, "sv_ct": F.sum, "pv_ct": F.sum, "dur_sum": safe_sum}

    @property
    def rereads_rows(self) -> bool:
        """Whether to cache the views, which are scanned twice. Caching helps for JSON lines but not typed facts."""
        return LogSplit in self.needs

    def events(self) -> DataFrame:
        return self.page_views().select(
            second_of("ts").alias("second"),
            "mid",
            *TRAFFIC_DIMENSIONS,
            F.struct("ts", "msg_id").alias("position"),
            is_entry().cast("int").alias("sv_ct"),
            F.lit(1).alias("pv_ct"),
            F.col("during_time").alias("dur_sum"),
        )

    def summarise(self, events: DataFrame, batch_id: int) -> DataFrame:
        uv_deltas = upsert_and_diff(
            self.state(FIRST_VIEWS),
            events.withColumn("day", day_of("window_start")),
            batch_id,
        )
        combined_df = events.unionByName(
            uv_deltas.withColumnRenamed("sign", "uv_ct"), allowMissingColumns=True
        )
        return combined_df.groupBy("window_start", *TRAFFIC_DIMENSIONS).agg(
            *(safe_sum(name).alias(name) for name in TRAFFIC_METRICS)
        )


class HomeDetailWindows(WindowJob, PageViewReader):
    """Counts daily unique visitors to the home page and product detail pages."""

    name = "home_detail_uv_window"
    output = summary_table(
        "dws_traffic_page_view_window", counts=("home_uv_ct", "good_detail_uv_ct")
    )
    pages = ("home", "good_detail")

    def events(self) -> DataFrame:
        views = self.page_views(having=self.pages).where(
            F.col("page_id").isin(*self.pages)
        )
        return views.select(second_of("ts").alias("second"), "mid", "page_id")

    def summarise(self, events: DataFrame, batch_id: int) -> DataFrame:
        uv_deltas = upsert_and_diff(
            self.state(FIRST_PAGE_VISITS),
            events.withColumn("day", day_of("window_start")),
            batch_id,
        )
        uv_aggs = (
            sum_if(F.col("page_id") == page, "sign").alias(f"{page}_uv_ct")
            for page in self.pages
        )
        return uv_deltas.groupBy("window_start").agg(*uv_aggs)


def traffic_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unique visitors, sessions, page views and duration by traffic dimensions and five-second window."""
    return TrafficWindows.run_once(spark, data_dir).result()


def traffic_window_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic windows in live mode, where they stay in the state store until the watermark closes them.

    The job starts with the full log, so no row is late. Heartbeats close the final windows once the source is idle.
    """
    return (
        TrafficWindows(
            Warehouse.scratch(
                spark, data_dir, live=True, idle_seconds=IDLE_TIMEOUT_SECONDS
            )
        )
        .catch_up()
        .result()
    )


def home_detail_uv_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home and product detail page visitors per five-second window, deduplicated by day."""
    return HomeDetailWindows.run_once(spark, data_dir).result()
