"""Current customer profiles, built from the user dimension and the page view, order, payment and refund facts.

Facts are pre-aggregated in a ledger table keyed by customer, kind and day. When a fact is updated or deleted, its
previous version is retracted first. Each batch recomputes only the affected profiles from these aggregates, so even
for the most active customer the number of rows read grows with days rather than orders.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import day_of, millis_to_date
from tallyhouse.functions.values import ColumnOrName, to_column, money_sum, zero_if_null
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.versions import earliest
from tallyhouse.plans.dimensions.sync import DimensionSync
from tallyhouse.plans.logs.new_visitors import PageViewFacts
from tallyhouse.plans.trade.order_lines import OrderLines
from tallyhouse.plans.trade.refunds import SettledRefunds
from tallyhouse.plans.trade.settlements import PaidLines
from tallyhouse.session import create_empty_df
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.logs import is_login
from tallyhouse.streaming.job import Job
from tallyhouse.streaming.launcher import catch_up
from tallyhouse.streaming.memory import upsert_and_diff, counter_table
from tallyhouse.warehouse import Warehouse

USER_DIMENSION = "dim_user_info"

_LEDGER_KEY = ("user_id", "kind", "day")

APPLIED_FACTS = Table(
    "booked_facts",
    """id string, kind string, payment_msg_id bigint, version array<bigint>, holds boolean,
    user_id string, order_id string, day date, amount decimal(16,2)""",
    key=("id", "kind", "payment_msg_id"),
    version=("version",),
)
ORDER_FACT_COUNTS = counter_table(
    "order_sizes", "order_id string, user_id string", "facts"
)
LEDGER = Table(
    "ledger",
    "user_id string, kind string, day date, facts bigint, amount decimal(38,2)",
    key=_LEDGER_KEY,
    merge=lambda df: df.groupBy(*_LEDGER_KEY).agg(
        F.sum("facts").alias("facts"), money_sum("amount").alias("amount")
    ),
)


def _filter_countable_facts(facts: DataFrame) -> DataFrame:
    """Return non-deleted facts that have a user ID, keeping only the first payment for each order line."""
    deduplicated = earliest(facts.where("holds"), ["id", "kind"], ["payment_msg_id"])
    return deduplicated.select(*_LEDGER_KEY, "order_id", "amount").dropna(
        subset="user_id"
    )


def _build_profiles(entries: DataFrame) -> DataFrame:
    """Aggregate entries into one row per customer. ``present`` is false if no entry has a non-null ``kind``."""

    def when_kind(kind: str, value: ColumnOrName) -> Column:
        return F.when(F.col("kind") == kind, to_column(value))

    return entries.groupBy("user_id").agg(
        F.max("user_level").alias("user_level"),
        F.count(when_kind("login", "day")).alias("login_days"),
        F.max(when_kind("login", "day")).alias("last_login_day"),
        zero_if_null(F.sum(when_kind("order", "facts"))).alias("order_count"),
        F.min(when_kind("line", "day")).alias("first_order_day"),
        F.max(when_kind("line", "day")).alias("last_order_day"),
        money_sum(when_kind("line", "amount")).alias("ordered_amount"),
        money_sum(when_kind("payment", "amount")).alias("paid_amount"),
        money_sum(when_kind("refund", "amount")).alias("refunded_amount"),
        (F.count("kind") > 0).alias("present"),
    )


class CustomerProfiles(Job):
    """Maintains one row per customer with their level and login, order, payment and refund metrics.

    If the user dimension is dropped, a profile keeps its level until the customer's next fact arrives.
    """

    name = "customer_profile"
    output = Table(
        "dwt_user_profile",
        """user_id string, user_level string, login_days bigint, last_login_day date, order_count bigint,
        first_order_day date, last_order_day date, ordered_amount decimal(38,2), paid_amount decimal(38,2),
        refunded_amount decimal(38,2), present boolean, revision bigint""",
        key=("user_id",),
        version=("revision",),
    )
    bookkeeping = ("revision",)
    needs = (DimensionSync, PageViewFacts, OrderLines, PaidLines, SettledRefunds)
    rereads_rows = True

    def source(self) -> DataFrame:
        changed_users = self.warehouse.dimension_store().changed_keys(
            USER_DIMENSION, self.inputs.batch_limit()
        )
        logins = (
            self.stream_from(PageViewFacts)
            .where(is_login())
            .withColumn("day", millis_to_date("ts"))
        )
        return union_all(
            [
                changed_users.toDF("user_id"),
                logins.selectExpr("uid as user_id", "'login' as kind", "day"),
                self._facts(
                    OrderLines,
                    "line",
                    "id",
                    "split_total_amount",
                    order_id="order_id",
                    day=day_of("ts"),
                ),
                self._facts(
                    PaidLines,
                    "payment",
                    "order_detail_id",
                    "split_payment_amount",
                    payment_msg_id="msg_id",
                ),
                self._facts(SettledRefunds, "refund", "id", "refund_amount"),
            ]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger = self.state(LEDGER)
        ledger.upsert(self._bookings(batch_df, batch_id), batch_id)
        changed_users = (
            ledger.batch(batch_id)
            .select("user_id")
            .union(batch_df.where("kind is null").select("user_id"))
        )
        entries = ledger.read(before=batch_id + 1, keys=changed_users).where(
            "facts > 0"
        )
        profiles = _build_profiles(
            union_all([entries, self._accounts(changed_users), changed_users])
        )
        self.publish(profiles.withColumn("revision", F.lit(batch_id)), batch_id)

    def _facts(
        self,
        job: type[Job],
        kind: str,
        id_col: str,
        amount_col: str,
        **extra_cols: ColumnOrName
    ) -> DataFrame:
        """Stream a job's fact versions, mapped to the ``APPLIED_FACTS`` schema."""
        columns = {
            "id": id_col,
            "kind": F.lit(kind),
            "version": F.array(*job.output.version),
            "holds": "present",
        }
        columns |= {"user_id": "user_id", "amount": amount_col, **extra_cols}
        return self.stream_from(job).select(
            *(to_column(value).alias(name) for name, value in columns.items())
        )

    def _bookings(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the fact and order state and return the batch's ledger deltas, negative for retractions."""

        def get_nonempty_orders(orders: DataFrame) -> DataFrame:
            return orders.where("facts > 0").selectExpr("user_id", "'order' as kind")

        versions = batch_df.where("version is not null")
        deltas = upsert_and_diff(
            self.state(APPLIED_FACTS),
            versions,
            batch_id,
            ["id", "kind"],
            _filter_countable_facts,
        )
        deltas = deltas.withColumn(
            "amount", F.col("amount") * F.col("sign")
        ).withColumnRenamed("sign", "facts")
        order_deltas = upsert_and_diff(
            self.state(ORDER_FACT_COUNTS),
            deltas.dropna(subset="order_id"),
            batch_id,
            describe=get_nonempty_orders,
        )
        logins = batch_df.where("kind = 'login'").select(
            *_LEDGER_KEY, F.lit(1).alias("facts")
        )
        return union_all(
            [deltas, order_deltas.withColumnRenamed("sign", "facts"), logins]
        )

    def _accounts(self, users: DataFrame) -> DataFrame:
        """Return an account entry with the ``user_level`` for each given user found in the user dimension."""
        dimension = self.warehouse.dimension_store().find(USER_DIMENSION)
        if dimension is None:
            return create_empty_df(self.spark, "user_id string, user_level string")
        records = dimension.records(keys=users)
        return records.selectExpr(
            "pk as user_id", "'account' as kind", "data['user_level'] as user_level"
        )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's level, login days, order count, and ordered, paid and refunded amounts."""
    job = CustomerProfiles(Warehouse.scratch(spark, data_dir))
    catch_up([job])
    return job.result()
