"""Revenue, refund and coupon reports built from CDC events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import day_of
from tallyhouse.functions.values import (
    MONEY_TOTAL,
    money,
    money_sum,
    zero_if_null,
    ratio,
)
from tallyhouse.operators.enrich import PRODUCT, TRADEMARK, enrich
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.versions import earliest, latest
from tallyhouse.plans.trade.order_lines import OrderLines
from tallyhouse.plans.trade.refunds import RefundClaims, SettledRefunds
from tallyhouse.plans.trade.settlements import CancelledLines, PaidLines
from tallyhouse.sources.changes import (
    is_coupon_applied,
    is_coupon_spent,
    field,
    fields,
    order_id,
)
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming.launcher import catch_up
from tallyhouse.warehouse import Warehouse


def _deduplicate_lines(
    facts: DataFrame, line_id_column: str, amount: Column
) -> DataFrame:
    return earliest(
        facts.select(line_id_column, "msg_id", "ts", amount),
        [line_id_column],
        ["msg_id"],
    )


def daily_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ordered, cancelled, paid, refunded and net amounts. Duplicate messages are counted once."""
    warehouse = Warehouse.scratch(spark, data_dir)
    jobs = [
        job_class(warehouse)
        for job_class in (OrderLines, CancelledLines, PaidLines, SettledRefunds)
    ]
    catch_up(jobs)
    lines, cancelled, paid, refunds = (job.result() for job in jobs)
    facts = union_all(
        [
            lines.select(
                "ts", "order_id", F.col("split_total_amount").alias("ordered")
            ),
            _deduplicate_lines(
                cancelled, "id", F.col("split_total_amount").alias("cancelled")
            ),
            _deduplicate_lines(
                paid, "order_detail_id", F.col("split_payment_amount").alias("paid")
            ),
            refunds.select("ts", F.col("refund_amount").alias("refunded")),
        ]
    )
    return facts.groupBy(day_of("ts").alias("day")).agg(
        F.count_distinct("order_id").alias("order_count"),
        *(
            money_sum(metric).alias(f"{metric}_amount")
            for metric in ("ordered", "cancelled", "paid", "refunded")
        ),
        money_sum(zero_if_null("paid") - zero_if_null("refunded")).alias("net_amount"),
    )


def trademark_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each trademark's orders with a refund claim for one of its products."""
    warehouse = Warehouse.scratch(spark, data_dir)
    lines_job = OrderLines(warehouse)
    claims_job = RefundClaims(warehouse)
    catch_up([lines_job, claims_job])
    facts = union_all(
        job.result().select(
            "order_id", "sku_id", F.lit(job is claims_job).alias("is_claim")
        )
        for job in (lines_job, claims_job)
    )
    orders = (
        enrich(facts, [PRODUCT], warehouse.dimension)
        .groupBy("trademark_id", "order_id")
        .agg(
            F.bool_or(~F.col("is_claim")).alias("ordered"),
            F.bool_or("is_claim").alias("claimed"),
        )
    )
    counts = (
        orders.where("ordered")
        .groupBy("trademark_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("claimed").alias("refund_order_count"),
        )
    )
    return enrich(counts, [TRADEMARK], warehouse.dimension).select(
        "trademark_id",
        "trademark_name",
        "order_count",
        "refund_order_count",
        ratio("refund_order_count", "order_count").alias("refund_rate"),
    )


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no header, no lines, an unparseable amount, or mismatched header and line totals."""
    changes = Inputs(spark, data_dir).changes("order_info", "order_detail")
    is_line = F.col("table") == "order_detail"
    amount = money(
        F.when(is_line, field("split_total_amount")).otherwise(field("total_amount"))
    )
    inserts = changes.where(F.col("type") == "insert").select(
        "table", *fields("id"), "msg_id", order_id(), amount.alias("amount")
    )
    deduplicated = latest(
        inserts.dropna(subset="id"), ["table", "id"], ["msg_id"]
    ).dropna(subset="order_id")
    orders = deduplicated.groupBy("order_id").agg(
        F.max(F.when(~is_line, F.col("amount"))).alias("header_amount"),
        F.sum(F.when(is_line, F.col("amount"))).cast(MONEY_TOTAL).alias("line_amount"),
        F.count_if(is_line).alias("line_count"),
        F.bool_and(is_line).alias("no_header"),
        F.bool_or(F.col("amount").isNull()).alias("unreadable"),
    )
    problem = (
        F.when(F.col("no_header"), "no_header")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.col("unreadable"), "unreadable_amount")
        .when(F.col("header_amount") != F.col("line_amount"), "mismatch")
    )
    reconciliation = orders.select(
        "order_id",
        problem.alias("problem"),
        "header_amount",
        "line_amount",
        "line_count",
    )
    return reconciliation.dropna(subset="problem")


def coupon_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coupons issued, applied to an order and redeemed, per issue date and coupon ID."""
    changes = (
        Inputs(spark, data_dir)
        .timed_changes("coupon_use")
        .where(field("id").isNotNull())
    )
    issue_event = F.when(
        F.col("type") == "insert", F.struct("msg_id", "ts", *fields("coupon_id"))
    )
    coupons = changes.groupBy(*fields("id")).agg(
        F.min(issue_event).alias("issue"),
        F.bool_or(is_coupon_applied()).alias("ordered"),
        F.bool_or(is_coupon_spent()).alias("paid"),
    )
    return (
        coupons.dropna(subset="issue")
        .groupBy(day_of("issue.ts").alias("day"), "issue.coupon_id")
        .agg(
            F.count("*").alias("got_ct"),
            F.count_if("ordered").alias("ordered_ct"),
            F.count_if("paid").alias("paid_ct"),
        )
        .withColumn("paid_rate", ratio("paid_ct", "got_ct"))
    )
