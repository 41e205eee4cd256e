"""Two low-latency views of new order lines that do not wait for event time to advance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sinks.tables import Table
from tallyhouse.sources.changes import field, fields, is_insert, order_id
from tallyhouse.streaming.expiring_join import join_with_ttl
from tallyhouse.streaming.job import Job
from tallyhouse.streaming.memory import upsert_and_diff
from tallyhouse.warehouse import Warehouse

FIRST_MESSAGES = Table(
    "first_messages",
    "id string, line struct<msg_id bigint, sku_id string>, activity struct<msg_id bigint, activity_id string>",
    key=("id",),
    merge=lambda df: df.groupBy("id").agg(
        F.min("line").alias("line"), F.min("activity").alias("activity")
    ),
)


def _build_changelog_messages(first_messages: DataFrame) -> DataFrame:
    """Build the full changelog for each line, based on whether the line or its activity arrived first."""

    def serialize_row(activity_id: Column) -> Column:
        return F.to_json(
            F.struct("id", "line.sku_id", activity_id.alias("activity_id")),
            {"ignoreNullFields": "false"},
        )

    tombstone = F.lit(None).cast("string")
    unmatched_json = serialize_row(tombstone)
    matched_json = serialize_row(F.col("activity.activity_id"))
    values = (
        F.when(F.col("activity").isNull(), F.array(unmatched_json))
        .when(F.col("activity.msg_id") < F.col("line.msg_id"), F.array(matched_json))
        .otherwise(F.array(unmatched_json, tombstone, matched_json))
    )
    messages = first_messages.dropna(subset="line").select(
        "id", F.posexplode(values).alias("seq", "value")
    )
    return messages.withColumn("seq", F.col("seq") + 1)


class LineActivityChangelog(Job):
    """Emits each order line immediately, then retracts it and emits the joined row when its activity arrives."""

    name = "left_join_upsert_log"
    output = Table(
        "dwd_trade_line_activity_changelog",
        "id string, seq int, value string",
        key=("id",),
    )

    def source(self) -> DataFrame:
        is_line = F.col("table") == "order_detail"
        inserts = self.streams.changes("order_detail", "order_detail_activity").where(
            F.col("type") == "insert"
        )
        return inserts.select(
            F.when(is_line, field("id"))
            .otherwise(field("order_detail_id"))
            .alias("id"),
            F.when(is_line, F.struct("msg_id", *fields("sku_id"))).alias("line"),
            F.when(~is_line, F.struct("msg_id", *fields("activity_id"))).alias(
                "activity"
            ),
        ).dropna(subset="id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        message_diff = upsert_and_diff(
            self.state(FIRST_MESSAGES),
            batch_df,
            batch_id,
            describe=_build_changelog_messages,
        )
        self.publish(message_diff.where(F.col("sign") > 0), batch_id)

    def result(self) -> DataFrame:
        messages = (
            self.table()
            .read()
            .withColumn(
                "row", F.from_json("value", "sku_id string, activity_id string")
            )
        )
        return messages.select(
            "id", "seq", F.col("value").isNull().alias("is_tombstone"), "row.*"
        )


class LinesWithBuyers(Job):
    """Joins order lines to orders ingested within the state TTL (20 seconds by default), evicting expired rows.

    A live job uses processing time. A backlog replay uses the recorded arrival times.
    """

    name = "join_state_expiry"
    output = Table(
        "dwd_trade_line_buyer",
        """line_msg_id bigint, order_msg_id bigint, order_id string, id string, sku_id string, user_id string,
        province_id string""",
    )

    def __init__(self, warehouse: Warehouse, idle_seconds: int = 20):
        super().__init__(warehouse)
        self.expiry_seconds = idle_seconds

    def holds_rows(self) -> bool:
        return True

    def lasting_settings(self) -> dict:
        return super().lasting_settings() | {"join_salts": self.settings.join_salts}

    def source(self) -> DataFrame:
        def read_inserts(table: str, msg_id_alias: str, *field_names: str) -> DataFrame:
            changes = self.streams.changes(table).where(is_insert(table))
            return changes.select(
                F.col("msg_id").alias(msg_id_alias),
                "msg_time",
                order_id(),
                *fields(*field_names)
            )

        lines = read_inserts("order_detail", "line_msg_id", "id", "sku_id")
        orders = read_inserts("order_info", "order_msg_id", "user_id", "province_id")
        arrival_time = (
            F.current_timestamp() if self.settings.live else F.col("msg_time")
        )
        return join_with_ttl(
            lines,
            orders,
            "order_id",
            self.expiry_seconds,
            arrival_time,
            salts=self.settings.join_salts,
        )


def left_join_upsert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserts and tombstones published for each order line, with their sequence numbers."""
    return LineActivityChangelog.run_once(spark, data_dir).result()


def join_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines joined to orders, with join state expiring after 20 idle seconds of processing time."""
    return (
        LinesWithBuyers(Warehouse.scratch(spark, data_dir, live=True))
        .catch_up()
        .result()
    )
