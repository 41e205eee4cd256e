"""Tumbling-window user counts for registrations, logins, cart adds and payments.

Except for registrations, each user is counted once per day, in the window of their first event that day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    MAX_DATETIME_EPOCH_SECONDS,
    clock_second,
    day_of,
    second_of,
)
from tallyhouse.functions.values import sum_if
from tallyhouse.operators.changelog import retract_and_add
from tallyhouse.plans.intake.routing import ROUTED_SCHEMA, RoutedFacts
from tallyhouse.plans.logs.page_readers import PageViewReader
from tallyhouse.plans.trade.carts import CartAdds
from tallyhouse.plans.trade.order_lines import OrderLines
from tallyhouse.plans.trade.settlements import (
    FACT_VERSION_COLUMNS,
    FACT_VERSION_SCHEMA,
    PaidLines,
)
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.changes import field
from tallyhouse.sources.logs import is_login
from tallyhouse.streaming.memory import (
    first_seen_table,
    upsert_and_diff,
    counter_table,
    with_previous_version,
)
from tallyhouse.streaming.window_job import WindowJob, summary_table
from tallyhouse.warehouse import Warehouse

ABSENCE_DAYS = 7

ACTIVE_DAYS = first_seen_table(
    "active_days",
    "user_id string, day date, window_start bigint",
    key=("user_id", "day"),
    order=("window_start",),
)
COUNTED_PAYMENTS = Table(
    "counted_payments",
    f"msg_id bigint, order_detail_id string, {FACT_VERSION_SCHEMA}, window_start bigint, user_id string, facts int",
    key=("msg_id", "order_detail_id"),
    version=FACT_VERSION_COLUMNS,
)
USER_PAYMENTS = counter_table(
    "user_payments", "user_id string, window_start bigint", "facts"
)


def _with_previous_active_day(active_days: DataFrame) -> DataFrame:
    """Add each user's previous active day. One row per user and day keeps partitions small, even for hot keys."""
    return active_days.withColumn(
        "last_active", F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    )


class _DailyUsers(WindowJob):
    """Base class for jobs that count the first event per ``user_id`` and day."""

    def first_events(
        self, events: DataFrame, batch_id: int, with_last_active: bool = False
    ) -> DataFrame:
        """Return added (``sign`` 1) and retracted (-1) first events, optionally with the user's previous active day."""
        dated_events = events.withColumn("day", day_of("window_start"))
        if with_last_active:
            return upsert_and_diff(
                self.state(ACTIVE_DAYS),
                dated_events,
                batch_id,
                ["user_id"],
                _with_previous_active_day,
            )
        return upsert_and_diff(self.state(ACTIVE_DAYS), dated_events, batch_id)


class LoginWindows(_DailyUsers, PageViewReader):
    """Counts daily unique logged-in users and users returning after more than seven days."""

    name = "user_login_window"
    output = summary_table("dws_user_user_login_window", counts=("back_ct", "uu_ct"))

    def events(self) -> DataFrame:
        logins = self.page_views(having=("uid",)).where(is_login())
        return logins.select(
            second_of("ts").alias("second"), F.col("uid").alias("user_id")
        )

    def summarise(self, events: DataFrame, batch_id: int) -> DataFrame:
        is_returning = F.datediff("day", "last_active") > ABSENCE_DAYS
        first_logins = self.first_events(events, batch_id, with_last_active=True)
        return first_logins.groupBy("window_start").agg(
            sum_if(is_returning, "sign").alias("back_ct"), F.sum("sign").alias("uu_ct")
        )


class CartUserWindows(_DailyUsers):
    """Counts daily unique users who add to their cart."""

    name = "cart_add_user_window"
    output = summary_table("dws_trade_cart_add_uu_window", counts=("cart_add_uu_ct",))
    needs = (CartAdds,)

    def events(self) -> DataFrame:
        return (
            self.stream_from(CartAdds)
            .select(F.col("ts").alias("second"), "user_id")
            .dropna()
        )

    def summarise(self, events: DataFrame, batch_id: int) -> DataFrame:
        return (
            self.first_events(events, batch_id)
            .groupBy("window_start")
            .agg(F.sum("sign").alias("cart_add_uu_ct"))
        )


def _get_first_daily_payments(payments: DataFrame) -> DataFrame:
    """Return the first payment window per user and day, with the user's previous payment day."""
    by_user_day = payments.where("facts > 0").groupBy(
        "user_id", day_of("window_start").alias("day")
    )
    return _with_previous_active_day(
        by_user_day.agg(F.min("window_start").alias("window_start"))
    )


class PayingUserWindows(WindowJob):
    """Counts daily unique paying users and first-time payers.

    An updated or deleted payment fact is retracted, so a different payment may become the user's first.
    """

    name = "payment_user_window"
    output = summary_table(
        "dws_trade_payment_suc_window",
        counts=("payment_suc_unique_user_count", "payment_suc_new_user_count"),
    )
    needs = (PaidLines,)

    def lateness_seconds(self) -> int:
        """Extend the allowed lateness by the order line delay, since a payment fact must wait for its order line."""
        lines_job = OrderLines(self.warehouse)
        propagation_delay = 2 * self.settings.trigger_seconds
        return (
            super().lateness_seconds()
            + lines_job.lateness_seconds()
            + lines_job.holdback_seconds()
            + propagation_delay
        )

    def events(self) -> DataFrame:
        event_cols = (
            F.col("ts").alias("second"),
            "user_id",
            F.col("present").cast("int").alias("facts"),
        )
        return self.stream_from(PaidLines).select(
            *COUNTED_PAYMENTS.key, *FACT_VERSION_COLUMNS, *event_cols
        )

    def summarise(self, events: DataFrame, batch_id: int) -> DataFrame:
        versions = with_previous_version(self.state(COUNTED_PAYMENTS), events, batch_id)
        deltas = retract_and_add(
            versions, ["facts"], ["user_id", "window_start"], FACT_VERSION_COLUMNS
        ).dropna(subset="user_id")
        first_payments = upsert_and_diff(
            self.state(USER_PAYMENTS),
            deltas,
            batch_id,
            ["user_id"],
            _get_first_daily_payments,
        )
        return first_payments.groupBy("window_start").agg(
            F.sum("sign").alias("payment_suc_unique_user_count"),
            sum_if(F.col("last_active").isNull(), "sign").alias(
                "payment_suc_new_user_count"
            ),
        )


def _parse_creation_seconds(create_time: Column) -> Column:
    """Parse an account creation time, given as epoch milliseconds or a datetime string, into epoch seconds."""
    seconds = F.when(
        create_time.rlike(r"\A[0-9]+\z"), second_of(create_time.try_cast("bigint"))
    ).otherwise(clock_second(create_time))
    return F.when(seconds <= MAX_DATETIME_EPOCH_SECONDS, seconds)


class RegistrationWindows(WindowJob):
    """Counts registrations per window, using the account creation time as event time.

    Reads ``routed_table`` from the ``routed_facts`` job if given, and the database change stream otherwise.
    """

    name = "user_register_window"
    output = summary_table("dws_user_user_register_window", counts=("register_ct",))
    partials = {"register_ct": F.sum}

    def __init__(self, warehouse: Warehouse, routed_table: str | None = None):
        super().__init__(warehouse)
        self.routed_table = routed_table
        self.needs = (RoutedFacts,) if routed_table else ()

    def lasting_settings(self) -> dict:
        return super().lasting_settings() | (
            {"routed_table": self.routed_table} if self.routed_table else {}
        )

    def events(self) -> DataFrame:
        if self.routed_table:
            routed = (
                RoutedFacts(self.warehouse)
                .fan_out()
                .records(self.routed_table, ROUTED_SCHEMA)
            )
            registrations = self.stream_from(RoutedFacts, routed)
        else:
            registrations = self.streams.changes("user_info").where(
                F.col("type").isin("insert", "bootstrap-insert")
            )
        creation_times = registrations.select(
            _parse_creation_seconds(field("create_time")).alias("second")
        ).dropna()
        return creation_times.withColumn("register_ct", F.lit(1))

    def summarise(self, events: DataFrame, batch_id: int) -> DataFrame:
        return events.groupBy("window_start").agg(
            F.sum("register_ct").alias("register_ct")
        )


def user_login_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users' first logins of the day, and the returning users among them, per five-second window."""
    return LoginWindows.run_once(spark, data_dir).result()


def user_register_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per five-second window."""
    return RegistrationWindows.run_once(spark, data_dir).result()


def cart_add_user_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users making their first cart add of the day, per five-second window."""
    return CartUserWindows.run_once(spark, data_dir).result()


def payment_user_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users making their first payment of the day, and first-time payers, per five-second window."""
    return PayingUserWindows.run_once(spark, data_dir).result()
