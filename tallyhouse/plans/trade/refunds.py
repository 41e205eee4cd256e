"""Refund fact tables, covering claims and payouts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import clock_date
from tallyhouse.functions.values import money, quantity
from tallyhouse.operators.enrich import lookup_code_name
from tallyhouse.operators.joins import join_aggregate, repartition_for_fanout, union_all
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.changes import (
    ORDER_REFUND_OPEN,
    ORDER_REFUNDED,
    REFUND_SETTLED,
    field,
    fields,
    is_insert,
    order_id,
    order_status_changed_to,
    field_changed_to,
)
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming.join_job import JoinJob, side, thinned, with_join_sides

_PAYOUT_MSG_ID_COLUMNS = ("msg_id", "claim_msg_id", "order_msg_id")
_PAIRS_PER_TASK = 100_000


class RefundClaims(JoinJob):
    """Builds refund-claim facts with the order's province and the names of the refund type and reason."""

    name = "trade_order_refund"
    within_seconds = 5
    output = Table(
        "dwd_trade_order_refund",
        """msg_id bigint, order_msg_id bigint, id string, user_id string, order_id string, sku_id string,
        province_id string, date_id string, create_time string, refund_type_code string, refund_type_name string,
        refund_reason_type_code string, refund_reason_type_name string, refund_reason_txt string, refund_num int,
        refund_amount decimal(16,2), ts bigint""",
        format="json",
    )

    def inputs_by_stream(self) -> list[DataFrame]:
        claim = side(
            is_insert("order_refund_info"),
            *fields(
                "id",
                "user_id",
                "order_id",
                "sku_id",
                "create_time",
                "refund_reason_txt",
            ),
            clock_date(field("create_time")).alias("date_id"),
            field("refund_type").alias("refund_type_code"),
            field("refund_reason_type").alias("refund_reason_type_code"),
            quantity(field("refund_num")).alias("refund_num"),
            money(field("refund_amount")).alias("refund_amount"),
        )
        opening = side(
            order_status_changed_to(ORDER_REFUND_OPEN),
            order_id(),
            *fields("province_id"),
        )
        return [
            with_join_sides(
                self.streams.timed_changes("order_refund_info", "order_info"),
                claim=claim,
                opening=opening,
            )
        ]

    def pair(self, claim: DataFrame, opening: DataFrame) -> DataFrame:
        return self.join_close(claim, opening, ("claim.order_id", "opening.order_id"))

    def finish(self, joined: DataFrame, batch_id: int) -> DataFrame:
        facts = joined.select(
            "claim.*",
            F.col("opening.msg_id").alias("order_msg_id"),
            "opening.province_id",
        )
        for prefix in ("refund_type", "refund_reason_type"):
            facts = lookup_code_name(
                facts, self.inputs.dictionary(), f"{prefix}_code", f"{prefix}_name"
            )
        return facts


def _payout_sides(streams: Inputs, is_payout: Column, is_claim: Column) -> DataFrame:
    return with_join_sides(
        streams.timed_changes("refund_payment", "order_refund_info", "order_info"),
        payout=side(
            is_payout,
            *fields("id", "order_id", "sku_id", "callback_time"),
            clock_date(field("callback_time")).alias("date_id"),
            field("payment_type").alias("payment_type_code"),
            money(field("total_amount")).alias("refund_amount"),
        ),
        claim=side(
            is_claim,
            *fields("order_id", "sku_id"),
            quantity(field("refund_num")).alias("refund_num"),
        ),
        closing=side(
            order_status_changed_to(ORDER_REFUNDED),
            order_id(),
            *fields("user_id", "province_id"),
        ),
    )


def _join_all_versions(
    payout: DataFrame, claim: DataFrame, closing: DataFrame
) -> DataFrame:
    """Join each payout message to all matching claim and order-closing messages.

    The join yields up to a Cartesian product of an order's messages. To limit skew, payouts are salted, with the
    number of salts based on the order's estimated output size.
    """
    sides = {"payout": payout, "claim": claim, "closing": closing}
    sides = {name: df.select(name, f"{name}.order_id") for name, df in sides.items()}
    estimated_rows = (
        F.count("payout").cast("double") * F.count("claim") * F.count("closing")
    )
    num_salts = F.least(
        F.ceil(estimated_rows / _PAIRS_PER_TASK), F.count("payout")
    ).alias("salts")
    salt_counts = (
        union_all(sides.values()).groupBy("order_id").agg(num_salts).where("salts > 0")
    )

    def add_salt(name: str, salt: Column) -> DataFrame:
        df = join_aggregate(sides[name], salt_counts, "order_id", "inner").select(
            name, "order_id", salt.alias("salt")
        )
        return repartition_for_fanout(df, "order_id", "salt")

    payout = add_salt("payout", F.pmod(F.xxhash64("payout.msg_id"), "salts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    claim = add_salt("claim", all_salts)
    closing = add_salt("closing", all_salts)
    payouts_with_claims = payout.join(claim, ["order_id", "salt"]).where(
        "payout.sku_id = claim.sku_id"
    )
    return payouts_with_claims.join(closing, ["order_id", "salt"]).drop(
        "order_id", "salt"
    )


def _build_payout_facts(joined: DataFrame) -> DataFrame:
    return joined.select(
        "payout.*",
        F.col("claim.msg_id").alias("claim_msg_id"),
        "claim.refund_num",
        F.col("closing.msg_id").alias("order_msg_id"),
        "closing.user_id",
        "closing.province_id",
    )


class RefundPayouts(JoinJob):
    """Joins every payout change event to all change events for its claim and closing events for its order.

    The output is a full version history; use :class:`SettledRefunds` to aggregate refund amounts.
    """

    name = "trade_refund_pay"
    output = Table(
        "dwd_trade_refund_pay_suc",
        """msg_id bigint, claim_msg_id bigint, order_msg_id bigint, id string, user_id string, order_id string,
        sku_id string, province_id string, payment_type_code string, payment_type_name string, date_id string,
        callback_time string, refund_num int, refund_amount decimal(16,2), ts bigint""",
        format="json",
    )

    def inputs_by_stream(self) -> list[DataFrame]:
        return [
            _payout_sides(
                self.streams,
                F.col("table") == "refund_payment",
                F.col("table") == "order_refund_info",
            )
        ]

    def pair(
        self, payout: DataFrame, claim: DataFrame, closing: DataFrame
    ) -> DataFrame:
        return _join_all_versions(payout, claim, closing)

    def finish(self, joined: DataFrame, batch_id: int) -> DataFrame:
        return lookup_code_name(
            _build_payout_facts(joined),
            self.inputs.dictionary(),
            "payment_type_code",
            "payment_type_name",
        )


class SettledRefunds(JoinJob):
    """Maintains exactly one fact per settled payout whose claim is settled and whose order is marked refunded."""

    name = "refund_pay_confirmed"
    output = Table(
        "dwd_trade_refund_settled",
        """id string, user_id string, order_id string, sku_id string, province_id string, payment_type_name string,
        callback_time string, refund_num int, refund_amount decimal(16,2), ts bigint, present boolean,
        msg_id bigint, claim_msg_id bigint, order_msg_id bigint""",
        key=("id",),
        version=_PAYOUT_MSG_ID_COLUMNS,
    )
    bookkeeping = _PAYOUT_MSG_ID_COLUMNS

    def inputs_by_stream(self) -> list[DataFrame]:
        is_payout = (
            field_changed_to("refund_payment", "refund_status", REFUND_SETTLED)
            & field("id").isNotNull()
        )
        return [
            _payout_sides(
                self.streams,
                is_payout,
                field_changed_to("order_refund_info", "refund_status", REFUND_SETTLED),
            )
        ]

    def pair(
        self, payout: DataFrame, claim: DataFrame, closing: DataFrame
    ) -> DataFrame:
        payout = thinned(payout, ["payout.id"], ["payout.msg_id"])
        claim = thinned(claim, ["claim.order_id", "claim.sku_id"], ["claim.msg_id"])
        closing = thinned(closing, ["closing.order_id"], ["closing.msg_id"])
        join_condition = F.expr(
            "payout.order_id = claim.order_id and payout.sku_id = claim.sku_id"
        )
        return payout.join(claim, join_condition, "left").join(
            closing, F.expr("payout.order_id = closing.order_id"), "left"
        )

    def finish(self, joined: DataFrame, batch_id: int) -> DataFrame:
        facts = lookup_code_name(
            _build_payout_facts(joined),
            self.inputs.dictionary(),
            "payment_type_code",
            "payment_type_name",
            known="known_type",
        )
        return facts.withColumn(
            "present",
            F.col("known_type")
            & F.col("claim_msg_id").isNotNull()
            & F.col("order_msg_id").isNotNull(),
        )


def trade_order_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact per claim and refund-opening status change within five seconds of it."""
    return RefundClaims.run_once(spark, data_dir).result()


def trade_refund_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact per combination of a refund's payout, claim and closing messages, with no time bound."""
    return RefundPayouts.run_once(spark, data_dir).result()


def refund_pay_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact per settled payout."""
    return SettledRefunds.run_once(spark, data_dir).result()
