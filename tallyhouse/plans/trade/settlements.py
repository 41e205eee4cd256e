"""Fact tables for order lines that are paid or cancelled within about 30 minutes."""

from abc import abstractmethod
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import clock_date
from tallyhouse.operators.enrich import lookup_code_name
from tallyhouse.plans.trade.order_lines import LINE_VERSION_COLUMNS, OrderLines
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.changes import (
    ORDER_CANCELLED,
    changed,
    field,
    fields,
    is_insert,
    old_field,
    order_id,
    order_status_changed_to,
)
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming.join_job import (
    JoinJob,
    SideLookup,
    JoinSides,
    filter_by_keys,
    side,
    thinned,
    with_join_sides,
)
from tallyhouse.warehouse import Warehouse

# A fact inherits its line's version. Its tombstone has the same line version and a higher ``revision`` (batch ID).
FACT_VERSION_COLUMNS = (*LINE_VERSION_COLUMNS, "revision")
FACT_VERSION_SCHEMA = ", ".join(f"{name} bigint" for name in FACT_VERSION_COLUMNS)

_LINE_SORT_COLUMNS = [f"line.{name}" for name in LINE_VERSION_COLUMNS]


def is_payment_callback() -> Column:
    """Return a predicate matching updates that set or change a payment's callback time."""
    return changed("payment_info", "callback_time")


class _LineEventJoin(JoinJob):
    """Joins order events to the order's lines, producing one fact per event and line.

    A line update upserts the line's facts and deletes those that no longer match.
    """

    needs = (OrderLines,)
    bookkeeping = FACT_VERSION_COLUMNS

    @abstractmethod
    def events(self) -> DataFrame:
        """Return the ``event`` side of the join, including the ``order_id`` join key."""

    def inputs_by_stream(self) -> list[DataFrame]:
        return [
            self.events(),
            self.stream_from(OrderLines).select(F.struct("*").alias("line")),
        ]

    def filed_under(self, side_name: str) -> tuple[str, ...]:
        return ("order_id", "id") if side_name == "line" else ("order_id",)

    def related(self, lookup: SideLookup, incoming: JoinSides) -> JoinSides:
        """Return all versions of the affected lines, since ``order_id`` can change, and their orders' events."""
        order_ids = incoming["event"].select("event.order_id")
        affected = filter_by_keys(
            lookup(order_ids)["line"], "line.order_id", order_ids
        ).unionByName(incoming["line"])
        lines = filter_by_keys(
            lookup(affected.select("line.id"))["line"],
            "line.id",
            affected.select("line.id"),
        )
        return {
            "line": lines,
            "event": lookup(
                lines.unionByName(incoming["line"]).select("line.order_id")
            )["event"],
        }

    def pair(self, event: DataFrame, line: DataFrame) -> DataFrame:
        # A stream has already joined the previous version, so keep deleted lines to propagate deletes to their facts.
        current_lines = (
            line
            if line.isStreaming
            else thinned(line, ["line.id"], _LINE_SORT_COLUMNS).where("line.present")
        )
        return self.join_close(
            current_lines, event, ("line.order_id", "event.order_id")
        )

    def changed_pairs(self, existing: JoinSides, incoming: JoinSides) -> DataFrame:
        """Return new join results, plus tombstones for those whose line version is superseded in this batch."""
        versions = (
            incoming["line"]
            .unionByName(existing["line"])
            .withColumn("known", ~F.col("line.is_fresh"))
        )
        updated_ids = (
            thinned(versions, ["line.id"], [*_LINE_SORT_COLUMNS, "known"])
            .where("not known")
            .select("line.id")
        )
        superseded = self.pair(
            existing["event"], filter_by_keys(existing["line"], "line.id", updated_ids)
        )
        tombstones = superseded.withColumn(
            "line", F.col("line").withField("present", F.lit(False))
        )
        return super().changed_pairs(existing, incoming).unionByName(tombstones)

    def finish(self, joined: DataFrame, batch_id: int) -> DataFrame:
        event_columns = joined.select("event.*").columns
        line_columns = [
            name
            for name in joined.select("line.*").columns
            if name not in event_columns
        ]
        facts = joined.select(
            "event.*",
            *(f"line.{name}" for name in line_columns),
            F.lit(batch_id).alias("revision"),
        )
        return facts.withColumnRenamed("source_type", "source_type_code")


class CancelledLines(_LineEventJoin):
    """Builds one cancellation fact for each line of an order cancelled within 1810 seconds."""

    name = "trade_cancel_detail"
    within_seconds = 1810
    output = Table(
        "dwd_trade_cancel_detail",
        f"""msg_id bigint, id string, order_id string, user_id string, sku_id string, sku_name string,
        province_id string, activity_id string, activity_rule_id string, coupon_id string, date_id string,
        cancel_time string, source_id string, source_type_code string, source_type_name string, sku_num int,
        split_original_amount decimal(38,2), split_activity_amount decimal(16,2), split_coupon_amount decimal(16,2),
        split_total_amount decimal(16,2), ts bigint, present boolean, {FACT_VERSION_SCHEMA}""",
        format="json",
        key=("msg_id", "id"),
        version=FACT_VERSION_COLUMNS,
    )

    def events(self) -> DataFrame:
        cancellation = side(
            order_status_changed_to(ORDER_CANCELLED),
            order_id(),
            *fields("user_id", "province_id"),
            field("operate_time").alias("cancel_time"),
            clock_date(field("operate_time")).alias("date_id"),
        )
        return with_join_sides(
            self.streams.timed_changes("order_info"), event=cancellation
        )


class PaidLines(_LineEventJoin):
    """Builds one payment fact for each line of an order paid within 1820 seconds.

    A payment is considered successful on insert or, with ``success_on="callback"``, on the provider's callback.
    """

    name = "trade_pay_detail"
    within_seconds = 1820
    output = Table(
        "dwd_trade_pay_detail_suc",
        f"""msg_id bigint, order_detail_id string, order_id string, user_id string, sku_id string, sku_name string,
        province_id string, activity_id string, activity_rule_id string, coupon_id string, payment_type_code string,
        payment_type_name string, callback_time string, source_id string, source_type_code string,
        source_type_name string, sku_num int, split_original_amount decimal(38,2),
        split_activity_amount decimal(16,2), split_coupon_amount decimal(16,2), split_payment_amount decimal(16,2),
        ts bigint, present boolean, {FACT_VERSION_SCHEMA}""",
        format="json",
        key=("msg_id", "order_detail_id"),
        version=FACT_VERSION_COLUMNS,
    )

    def __init__(
        self, warehouse: Warehouse, success_on: Literal["insert", "callback"] = "insert"
    ):
        super().__init__(warehouse)
        self.success_on = success_on

    def lasting_settings(self) -> dict:
        return {**super().lasting_settings(), "success_on": self.success_on}

    def events(self) -> DataFrame:
        is_successful = {
            "insert": is_insert("payment_info"),
            "callback": is_payment_callback(),
        }[self.success_on]
        payment = side(
            is_successful,
            order_id(),
            *fields("callback_time"),
            field("payment_type").alias("payment_type_code"),
        )
        return with_join_sides(
            self.streams.timed_changes("payment_info"), event=payment
        )

    def finish(self, joined: DataFrame, batch_id: int) -> DataFrame:
        facts = super().finish(joined, batch_id)
        facts = facts.withColumnsRenamed(
            {"id": "order_detail_id", "split_total_amount": "split_payment_amount"}
        )
        return lookup_code_name(
            facts, self.inputs.dictionary(), "payment_type_code", "payment_type_name"
        )


def trade_cancel_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact per cancellation message and line of the cancelled order."""
    return CancelledLines.run_once(spark, data_dir).result()


def trade_pay_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact per payment message and line of the paid order."""
    return PaidLines.run_once(spark, data_dir).result()


def trade_pay_detail_on_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment facts, treating a payment as successful only on the provider's callback."""
    return PaidLines.run_once(spark, data_dir, success_on="callback").result()


def payment_callback_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment updates that changed the callback time, including initial callbacks."""
    callbacks = (
        Inputs(spark, data_dir).changes("payment_info").where(is_payment_callback())
    )
    return callbacks.select(
        "msg_id",
        *fields("user_id", "order_id", "payment_type", "callback_time"),
        old_field("callback_time").alias("old_callback_time"),
        "ts",
    )
