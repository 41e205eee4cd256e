"""Order lifecycle milestones and unpaid order alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import money
from tallyhouse.operators.versions import earliest
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.changes import (
    ORDER_CANCELLED,
    ORDER_COMPLETED,
    ORDER_PAID,
    ORDER_REFUND_OPEN,
    ORDER_REFUNDED,
    field,
    fields,
    is_insert,
    order_id,
    order_status_changed_to,
)
from tallyhouse.streaming.job import Job
from tallyhouse.streaming.join_job import JoinJob, side, thinned, with_join_sides
from tallyhouse.streaming.memory import first_seen_table, upsert_and_diff

_MILESTONES = {
    "paid_ts": ORDER_PAID,
    "cancelled_ts": ORDER_CANCELLED,
    "completed_ts": ORDER_COMPLETED,
    "refund_opened_ts": ORDER_REFUND_OPEN,
    "refund_closed_ts": ORDER_REFUNDED,
}

# An order's first insert sets its deadline. For that insert, a settled row takes precedence over an unsettled one.
PAYMENT_CHECKS = first_seen_table(
    "verdicts",
    "order_id string, msg_id bigint, unsettled boolean, user_id string, total_amount decimal(16,2), ts bigint",
    key=("order_id",),
    order=("msg_id", "unsettled"),
)


def _is_order_insert() -> Column:
    return is_insert("order_info") & field("id").isNotNull()


def _order_columns() -> list[Column]:
    return [
        order_id(),
        *fields("user_id"),
        money(field("total_amount")).alias("total_amount"),
    ]


def placed_orders(changes: DataFrame) -> DataFrame:
    """Deduplicate order inserts, keeping the earliest message for each order."""
    return earliest(
        changes.where(_is_order_insert()).select("msg_id", "ts", *_order_columns()),
        ["order_id"],
        ["msg_id"],
    )


def _merge_milestones(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("order_id").agg(
        F.max(F.struct("ts", "msg_id", "user_id", "order_status")).alias("last"),
        *(F.min(name).alias(name) for name in ("created_ts", *_MILESTONES)),
    )
    return merged.select("*", "last.*").drop("last")


class OrderLifecycle(Job):
    """Maintains one row per order with its current status and the earliest timestamp of each milestone."""

    name = "order_lifecycle"
    output = Table(
        "dwd_trade_order_lifecycle",
        """order_id string, user_id string, order_status string, created_ts bigint, paid_ts bigint,
        cancelled_ts bigint, completed_ts bigint, refund_opened_ts bigint, refund_closed_ts bigint,
        ts bigint, msg_id bigint""",
        key=("order_id",),
        merge=_merge_milestones,
    )
    bookkeeping = ("ts", "msg_id")

    def source(self) -> DataFrame:
        changes = self.streams.timed_changes("order_info").where(
            F.col("type").isin("insert", "update") & field("id").isNotNull()
        )
        return changes.select(
            order_id(),
            *fields("user_id", "order_status"),
            F.when(is_insert("order_info"), F.col("ts")).alias("created_ts"),
            *(
                F.when(order_status_changed_to(status), F.col("ts")).alias(name)
                for name, status in _MILESTONES.items()
            ),
            "ts",
            "msg_id",
        )


class UnpaidOrderAlerts(JoinJob):
    """Emits one alert for each order that is neither paid nor cancelled within thirty minutes.

    A live job waits until the watermark has passed the deadline. In a backlog run, pending deadlines expire
    at the end of the input. A payment made after the deadline does not retract an alert; only an on-time
    payment that arrives in a later backlog does.
    """

    name = "unpaid_order_alerts"
    within_seconds = 1800
    output = Table(
        "dwd_trade_unpaid_order_alert",
        """order_id string, user_id string, total_amount decimal(16,2), deadline_ts bigint, present boolean,
        revision bigint""",
        key=("order_id",),
        version=("revision", "present"),
    )
    bookkeeping = ("revision",)

    def time_limits(self) -> tuple[int, int]:
        return 0, self.within_seconds

    def lateness_seconds(self) -> int:
        return self.settings.disorder_seconds

    def inputs_by_stream(self) -> list[DataFrame]:
        sides = with_join_sides(
            self.streams.timed_changes("order_info", "payment_info"),
            order=side(_is_order_insert(), *_order_columns()),
            settlement=side(
                is_insert("payment_info") | order_status_changed_to(ORDER_CANCELLED),
                order_id(),
            ),
        )
        return [sides]

    def pair(self, order: DataFrame, settlement: DataFrame) -> DataFrame:
        order = thinned(order, ["order.order_id"], ["order.msg_id"], earliest)
        settlement = thinned(
            settlement, ["settlement.order_id", "settlement.ts"], ["settlement.msg_id"]
        )
        return self.join_close(
            order, settlement, ("order.order_id", "settlement.order_id"), "left"
        )

    def finish(self, joined: DataFrame, batch_id: int) -> DataFrame:
        payment_checks = joined.select(
            "order.*", F.col("settlement").isNull().alias("unsettled")
        )
        alerts = upsert_and_diff(
            self.state(PAYMENT_CHECKS),
            payment_checks,
            batch_id,
            describe=lambda orders: orders.where("unsettled"),
        )
        deadline = F.try_add("ts", F.lit(self.within_seconds))
        return alerts.withColumns(
            {
                "deadline_ts": deadline,
                "present": F.col("sign") > 0,
                "revision": F.lit(batch_id),
            }
        )


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its current status and milestone timestamps."""
    return OrderLifecycle.run_once(spark, data_dir).result()


def unpaid_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that were neither paid nor cancelled by their deadline."""
    return UnpaidOrderAlerts.run_once(spark, data_dir).result()
