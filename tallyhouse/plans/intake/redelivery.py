"""Deduplicate redelivered log messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.timeline import Timeline, nearest_non_null
from tallyhouse.operators.versions import latest
from tallyhouse.session import cached
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.inputs import LOG_TOPIC
from tallyhouse.sources.messages import MESSAGE_SCHEMA
from tallyhouse.streaming.job import Job
from tallyhouse.warehouse import Warehouse

RECENT_DIGESTS = Table("recent_values", "digest binary, msg_id bigint, micros bigint")
DROPPED_DUPLICATES = Table("dropped_copies", "msg_id bigint")


class RedeliveryDedupe(Job):
    """Drops log messages whose exact payload was last seen within the deduplication window (ten minutes by default).

    Unlike with ``dropDuplicatesWithinWatermark``, every occurrence resets the window, even one that is dropped.
    """

    name = "redelivery_dedupe"
    output = Table("ods_log_deduplicated", MESSAGE_SCHEMA)
    bookkeeping = ("msg_value",)

    def __init__(self, warehouse: Warehouse, within_seconds: int = 600):
        super().__init__(warehouse)
        self.within_micros = within_seconds * 1_000_000

    def source(self) -> DataFrame:
        return self.streams.messages(LOG_TOPIC).where(F.col("msg_value").isNotNull())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        digest_state = self.handover(RECENT_DIGESTS)
        batch_digests = batch_df.select(
            F.unhex(F.sha2("msg_value", 256)).alias("digest"),
            "msg_id",
            F.unix_micros("msg_time").alias("micros"),
        )
        with cached(
            batch_digests.unionByName(digest_state.load(before=batch_id))
        ) as digests:
            with_last_seen = (
                Timeline.of(digests, ["digest"], ["msg_id"])
                .look_back(last_seen=nearest_non_null("micros"))
                .rows
            )
            duplicates = with_last_seen.where(
                F.abs(F.col("micros") - F.col("last_seen")) <= self.within_micros
            )
            # Write duplicates first so Spark knows their size and can broadcast a small set to avoid shuffling the batch.
            duplicates_table = self.report(DROPPED_DUPLICATES)
            duplicates_table.write(duplicates, batch_id)
            self.publish(
                batch_df.join(duplicates_table.batch(batch_id), "msg_id", "left_anti"),
                batch_id,
            )

            max_micros = F.lit(digests.agg(F.max("micros")).first()[0])
            unexpired_digests = digests.where(
                F.col("micros") >= max_micros - self.within_micros
            )
            digest_state.save(
                latest(unexpired_digests, ["digest"], ["msg_id"]), batch_id
            )


def redelivery_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log messages with redeliveries removed."""
    return RedeliveryDedupe.run_once(spark, data_dir).result()
