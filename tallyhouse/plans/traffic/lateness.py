"""Windowed page-view counts that measure late data and handle idle sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import floor_to, second_of
from tallyhouse.functions.values import zero_if_null
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.timeline import Timeline, greatest
from tallyhouse.session import cached
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.inputs import LOG_TOPIC
from tallyhouse.streaming.event_time import IDLE_TIMEOUT_SECONDS, emit_on_window_close
from tallyhouse.streaming.job import Job
from tallyhouse.streaming.window_job import WindowJob, summary_table, window_bounds
from tallyhouse.warehouse import Warehouse

LATE_VIEWS = Table(
    "dws_traffic_late_view_window", "stt string, edt string, late_ct bigint"
)
OPEN_WINDOWS = Table(
    "open_windows", "window_start bigint, pv_ct bigint, newest_second bigint"
)


def _max_event_second(windows: DataFrame) -> Column:
    return F.lit(windows.agg(F.max("newest_second")).first()[0])


class LateViewWindows(Job):
    """Counts page views per window, separating those that arrived after their window closed.

    Spark's watermark advances once per micro-batch, so which rows it drops depends on batch sizes. This job
    instead checks each view against the maximum event time of all preceding views, making the split deterministic.
    """

    name = "late_drop_window"
    rereads_rows = True
    output = Table(
        "dws_traffic_on_time_view_window", "stt string, edt string, pv_ct bigint"
    )

    def source(self) -> DataFrame:
        views = self.streams.page_views()
        return views.select(
            F.lit(LOG_TOPIC).alias("topic"), "msg_id", second_of("ts").alias("second")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        open_windows = self.handover(OPEN_WINDOWS).load(before=batch_id)
        # The latest view is always in an open window, so this state also holds the maximum event time so far.
        classified = self._judged(batch_df, _max_event_second(open_windows))
        windows = (
            classified.unionByName(open_windows, allowMissingColumns=True)
            .groupBy("window_start")
            .agg(
                *(F.sum(name).alias(name) for name in ("pv_ct", "late_ct")),
                F.max("newest_second").alias("newest_second"),
            )
        )
        with cached(
            windows.withColumns(window_bounds(self.settings.window_seconds))
        ) as windows:
            is_closed = self._closing_second() <= _max_event_second(windows)
            self.publish(windows.where(is_closed & (F.col("pv_ct") > 0)), batch_id)
            self.publish(windows.where(F.col("late_ct") > 0), batch_id, LATE_VIEWS)
            self.handover(OPEN_WINDOWS).save(windows.where(~is_closed), batch_id)

    def outputs(self) -> dict[str, DataFrame]:
        return {**super().outputs(), LATE_VIEWS.name: self.table(LATE_VIEWS).read()}

    def result(self) -> DataFrame:
        """Return counts for all windows, including open ones, as if the input had ended."""
        open_windows = (
            self.handover(OPEN_WINDOWS)
            .load()
            .withColumns(window_bounds(self.settings.window_seconds))
        )
        counts = (
            zero_if_null(F.sum(name)).alias(name) for name in ("pv_ct", "late_ct")
        )
        return (
            union_all([*self.outputs().values(), open_windows])
            .groupBy("stt", "edt")
            .agg(*counts)
        )

    def _closing_second(self) -> Column:
        return F.col("window_start") + (
            self.settings.window_seconds + self.settings.disorder_seconds
        )

    def _judged(self, views: DataFrame, previous_max_second: Column) -> DataFrame:
        """Assign each view a window and 0/1 on-time and late counts.

        The whole topic is a single hot key, which ``Timeline`` splits into slices.
        """
        with_running_max = (
            Timeline.of(views, ["topic"], ["msg_id"])
            .look_back(clock=greatest("second"))
            .rows
        )
        is_late = F.coalesce(
            F.greatest("clock", previous_max_second) >= self._closing_second(),
            F.lit(False),
        )
        return with_running_max.withColumn(
            "window_start", floor_to("second", self.settings.window_seconds)
        ).select(
            "window_start",
            (~is_late).cast("bigint").alias("pv_ct"),
            is_late.cast("bigint").alias("late_ct"),
            F.col("second").alias("newest_second"),
        )


class IdleSafeWindows(WindowJob):
    """Counts app and web page views per window, and keeps closing windows while either input is idle.

    In live mode each input has its own watermark and the minimum applies, so a lagging input loses no data.
    Heartbeats limit how long an idle input can hold back the global watermark.
    """

    name = "idle_source_window_close"
    output = summary_table(
        "dws_traffic_platform_view_window", counts=("app_pv_ct", "web_pv_ct")
    )
    partials = {"app_pv_ct": F.sum, "web_pv_ct": F.sum}

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse.with_settings(
                idle_seconds=warehouse.settings.idle_seconds or IDLE_TIMEOUT_SECONDS
            )
        )

    def events(self) -> DataFrame:
        is_web = F.lower("ch").eqNullSafe("web")
        return self.streams.page_views().select(
            second_of("ts").alias("second"),
            (~is_web).cast("int").alias("app_pv_ct"),
            is_web.cast("int").alias("web_pv_ct"),
        )

    def source(self) -> DataFrame:
        if not self.settings.live:
            return super().source()
        inputs = [
            self.watermarked(self.events().where(F.col(name) == 1), "second", name)
            for name in self.partials
        ]
        return emit_on_window_close(
            union_all(inputs).drop("second"),
            self.partials,
            self.settings.window_seconds,
        )

    def summarise(self, events: DataFrame, batch_id: int) -> DataFrame:
        return events.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in self.partials)
        )


def late_drop_window(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = 5,
    disorder_seconds: int = 3,
) -> DataFrame:
    """Count on-time and late page views per window, for a given window duration and watermark delay."""
    warehouse = Warehouse.scratch(
        spark,
        data_dir,
        window_seconds=window_seconds,
        disorder_seconds=disorder_seconds,
    )
    return LateViewWindows(warehouse).catch_up().result()


def idle_source_window_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app and web page views per five-second window, including windows after an input goes idle."""
    return (
        IdleSafeWindows(Warehouse.scratch(spark, data_dir, live=True))
        .catch_up()
        .result()
    )
