"""Bounce detection: visits that end on their entry page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import floor_div, second_of
from tallyhouse.operators.joins import bloom_prefilter
from tallyhouse.operators.timeline import Timeline, nearest_non_null
from tallyhouse.operators.versions import latest
from tallyhouse.plans.logs.page_readers import PageViewReader
from tallyhouse.session import cached
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.logs import is_entry
from tallyhouse.streaming.event_time import emit_on_window_close

BOUNCE_SECONDS = 10

# Stored views are looked up by device and period, so a whole visit needs only one or two lookup keys.
_BUCKETS_PER_PERIOD = 30
_VIEW_SCHEMA = "msg_id bigint, mid string, ch string, page_id string, ts bigint"
SEEN_VIEWS = Table("seen_views", f"{_VIEW_SCHEMA}, is_entry boolean, span bigint")


def _judged(views: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return all entry views with the device's ``next`` view and the bounce ``reason``, if any."""
    timeline = Timeline.of(views, ["mid"], ["ts", "msg_id", *tie_breakers])
    with_next = timeline.look_ahead(
        next=nearest_non_null(F.struct("ts", "msg_id", "is_entry", *tie_breakers))
    )
    next_within_timeout = F.coalesce(
        F.try_subtract("next.ts", "ts") <= BOUNCE_SECONDS * 1000, F.lit(False)
    )
    reason = F.when(~next_within_timeout, "timeout").when(
        F.col("next.is_entry"), "new_entry"
    )
    return with_next.rows.where("is_entry").withColumn("reason", reason)


def classify_bounces(views: DataFrame) -> DataFrame:
    """Return entry views marked ``due`` with their bounce ``reason``, which is null if the visit continued."""
    return _judged(views).where("due")


def _get_bounce_updates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming entry views that bounce, and existing ones now followed by a new view within the timeout.

    ``existing`` must include all stored views within ten seconds of an incoming view from the same device.
    Extra rows do not affect the result.
    """
    views = incoming.withColumn("is_known", F.lit(False)).unionByName(
        existing.withColumn("is_known", F.lit(True))
    )
    entries = _judged(views, "is_known").where(
        ~F.col("next.msg_id").eqNullSafe(F.col("msg_id"))
    )
    has_new_successor = ~F.col("next.is_known") & ~F.col("reason").eqNullSafe("timeout")
    return entries.where(
        F.when(F.col("is_known"), has_new_successor).otherwise(
            F.col("reason").isNotNull()
        )
    )


def _filter_adjacent_views(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return existing views within one time bucket of an incoming view from the same device.

    The filter is approximate, so the result may include false positives.
    """
    bucket = F.col("span")
    min_bucket, max_bucket, row_count = incoming.agg(
        F.min(bucket - 1), F.max(bucket + 1), F.count("*")
    ).first()
    periods = F.array_distinct(
        F.array(
            *(floor_div(bucket + offset, _BUCKETS_PER_PERIOD) for offset in (-1, 1))
        )
    )
    in_range = existing.where(bucket.between(min_bucket, max_bucket)).withColumn(
        "period", floor_div(bucket, _BUCKETS_PER_PERIOD)
    )
    return bloom_prefilter(
        in_range, incoming.select("mid", F.explode(periods).alias("period")), row_count
    ).drop("period")


class Bounces(PageViewReader):
    """Detects entry views with no further page view in the same visit within ten seconds.

    Views are assigned to ten-second buckets (``span``), so classifying an entry needs only its bucket and the next.
    In live mode, the job waits for the watermark to pass both. In backlog mode, it classifies entries immediately
    and retracts a bounce if the follow-up view arrives in a later batch.
    """

    name = "bounce_visits"
    output = Table(
        "dwd_traffic_bounce",
        f"{_VIEW_SCHEMA}, reason string, present boolean, revision bigint",
        key=("msg_id",),
        version=("revision",),
    )
    bookkeeping = ("revision",)

    def holds_rows(self) -> bool:
        return self.settings.live

    def source(self) -> DataFrame:
        bucket = floor_div("ts", BOUNCE_SECONDS * 1000)
        views = SEEN_VIEWS.conform(
            self.page_views().withColumns({"is_entry": is_entry(), "span": bucket})
        )
        if not self.settings.live:
            return views
        return emit_on_window_close(
            self.watermarked(views, second_of("ts")),
            {},
            2 * BOUNCE_SECONDS,
            BOUNCE_SECONDS,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.settings.live:
            in_first_bucket = F.col("span") * BOUNCE_SECONDS == F.col("window_start")
            views = latest(
                batch_df.withColumn("due", in_first_bucket), ["msg_id"], ["due"]
            )
            self._publish_verdicts(
                classify_bounces(views).dropna(subset="reason"), batch_id
            )
            return
        view_state = self.state(SEEN_VIEWS)
        view_state.write(batch_df, batch_id)
        incoming = view_state.batch(batch_id)
        if not view_state.has_batches(before=batch_id):
            self._publish_verdicts(_judged(incoming).dropna(subset="reason"), batch_id)
            return
        with cached(
            _filter_adjacent_views(view_state.appended(before=batch_id), incoming)
        ) as existing:
            self._publish_verdicts(_get_bounce_updates(incoming, existing), batch_id)

    def _publish_verdicts(self, classified_entries: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "present": F.col("reason").isNotNull(),
            "revision": F.lit(batch_id),
        }
        self.publish(classified_entries.withColumns(metadata_columns), batch_id)


def bounce_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry views that bounced, either by timeout or because the device started a new visit."""
    return Bounces.run_once(spark, data_dir).result()
