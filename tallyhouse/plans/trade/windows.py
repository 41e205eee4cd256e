"""Windowed aggregations of order-line and refund facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import money_sum, zero_if_null
from tallyhouse.operators.changelog import retract_and_add
from tallyhouse.operators.enrich import (
    CATEGORY1,
    CATEGORY2,
    CATEGORY3,
    MISSING_REPORT_SCHEMA,
    PRODUCT,
    PRODUCT_CHAIN,
    PROVINCE,
    TRADEMARK,
    enrich,
)
from tallyhouse.plans.dimensions.sync import DimensionSync
from tallyhouse.plans.sales.windows import CATEGORY_LABELS, PRODUCT_LABELS
from tallyhouse.plans.trade.order_lines import LINE_VERSION_COLUMNS, OrderLines
from tallyhouse.plans.trade.refunds import RefundClaims
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.line_changelog import AMOUNT_COLUMNS
from tallyhouse.streaming.launcher import catch_up
from tallyhouse.streaming.memory import (
    distinct_table,
    upsert_and_diff,
    counter_table,
    with_previous_version,
)
from tallyhouse.streaming.window_job import WindowJob, summary_table
from tallyhouse.warehouse import Warehouse

_REFUND_GROUP_KEYS = ("trademark_id", "category3_id", "user_id")
_LINE_FOREIGN_KEYS = ("sku_id", "order_id", "province_id")

MISSING_PRODUCTS = Table("missing_products", MISSING_REPORT_SCHEMA)
REFUNDED_ORDERS = distinct_table(
    "refunded_orders",
    "window_start bigint, trademark_id string, category3_id string, user_id string, order_id string",
)
COUNTED_FACTS = Table(
    "counted_facts",
    """id string, line_msg_id bigint, order_msg_id bigint, activity_msg_id bigint, coupon_msg_id bigint,
    counts boolean, window_start bigint, sku_id string, order_id string, province_id string,
    original_amount decimal(38,2), activity_amount decimal(16,2), coupon_amount decimal(16,2),
    order_amount decimal(16,2)""",
    key=("id",),
    version=LINE_VERSION_COLUMNS,
)
ORDER_LINE_COUNTS = counter_table(
    "order_sizes",
    "window_start bigint, province_id string, order_id string",
    "line_count",
)


class RefundWindows(WindowJob):
    """Counts the orders with refund claims per trademark, category and user."""

    name = "trademark_category_user_refund_window"
    output = summary_table(
        "dws_trade_trademark_category_user_refund_window",
        _REFUND_GROUP_KEYS,
        texts=("trademark_id", "trademark_name", *CATEGORY_LABELS, "user_id"),
        counts=("refund_count",),
    )
    needs = (RefundClaims,)
    lookups = (TRADEMARK, CATEGORY3, CATEGORY2, CATEGORY1)

    def events(self) -> DataFrame:
        claims = self.stream_from(RefundClaims)
        return claims.select(
            F.col("ts").alias("second"), "sku_id", "user_id", "order_id"
        )

    def summarise(self, events: DataFrame, batch_id: int) -> DataFrame:
        claims = enrich(events, [PRODUCT], self.warehouse.dimension)
        self.report_missing(claims, batch_id, MISSING_PRODUCTS)
        new_orders = upsert_and_diff(self.state(REFUNDED_ORDERS), claims, batch_id)
        return new_orders.groupBy("window_start", *_REFUND_GROUP_KEYS).agg(
            F.count("*").alias("refund_count")
        )


class _OrderLineSummary(WindowJob):
    """Base class for order-line aggregations enriched with the dimensions that ``dim_sync`` maintains.

    When a fact is updated or deleted, its previous version is retracted first to avoid double counting.
    """

    needs = (DimensionSync, OrderLines)
    bookkeeping = (*WindowJob.bookkeeping, "line_count")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.with_settings(synced_dimensions=True))

    def events(self) -> DataFrame:
        return self.stream_from(OrderLines).select(
            F.col("ts").alias("second"),
            "id",
            *LINE_VERSION_COLUMNS,
            F.col("present").alias("counts"),
            *_LINE_FOREIGN_KEYS,
            *(
                zero_if_null(source).alias(name)
                for name, source in AMOUNT_COLUMNS.items()
            ),
        )

    def moves(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Return line deltas: additions with ``sign`` 1, and retractions with ``sign`` -1 and negated amounts."""
        versions = with_previous_version(self.state(COUNTED_FACTS), events, batch_id)
        attributes = ["counts", "window_start", *_LINE_FOREIGN_KEYS]
        return retract_and_add(
            versions, AMOUNT_COLUMNS, attributes, LINE_VERSION_COLUMNS
        ).where("counts")


class OrderLineWindows(_OrderLineSummary):
    """Aggregates order-line facts per product and enriches them with the six product dimensions."""

    name = "order_line_window"
    output = summary_table(
        "dws_trade_order_line_sku_window",
        ("sku_id",),
        PRODUCT_LABELS,
        ("line_count",),
        tuple(AMOUNT_COLUMNS),
        "line_count",
    )
    lookups = PRODUCT_CHAIN

    def summarise(self, events: DataFrame, batch_id: int) -> DataFrame:
        totals = (
            F.sum("sign").alias("line_count"),
            *(money_sum(name).alias(name) for name in AMOUNT_COLUMNS),
        )
        return (
            self.moves(events, batch_id).groupBy("window_start", "sku_id").agg(*totals)
        )


class OrderLineProvinceWindows(_OrderLineSummary):
    """Aggregates order-line facts per province, counting distinct orders within each window."""

    name = "order_line_province_window"
    output = summary_table(
        "dws_trade_order_line_province_window",
        ("province_id",),
        texts=("province_id", "province_name"),
        counts=("order_count", "line_count"),
        amounts=("order_amount",),
        members="line_count",
    )
    lookups = (PROVINCE,)

    def summarise(self, events: DataFrame, batch_id: int) -> DataFrame:
        def filter_nonempty_orders(orders: DataFrame) -> DataFrame:
            return orders.where("line_count > 0").drop("line_count")

        line_deltas = self.moves(events, batch_id).withColumnRenamed(
            "sign", "line_count"
        )
        order_deltas = upsert_and_diff(
            self.state(ORDER_LINE_COUNTS),
            line_deltas.dropna(subset="order_id"),
            batch_id,
            describe=filter_nonempty_orders,
        )
        return (
            line_deltas.unionByName(order_deltas, allowMissingColumns=True)
            .groupBy("window_start", "province_id")
            .agg(
                zero_if_null(F.sum("sign")).alias("order_count"),
                F.sum("line_count").alias("line_count"),
                money_sum("order_amount").alias("order_amount"),
            )
        )


def _run_end_to_end(
    job_class: type[WindowJob], spark: SparkSession, data_dir: str
) -> WindowJob:
    job = job_class(Warehouse.scratch(spark, data_dir))
    catch_up([job])
    return job


def trademark_category_user_refund_window(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count orders with refund claims per trademark, category, user and five-second window."""
    return RefundWindows.run_once(spark, data_dir).result()


def order_line_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order-line totals per product and five-second window, enriched with the synced dimensions."""
    return _run_end_to_end(OrderLineWindows, spark, data_dir).result()


def order_line_province_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and amounts from the order-line facts, per province and five-second window."""
    return _run_end_to_end(OrderLineProvinceWindows, spark, data_dir).result()


def trade_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per trademark from raw CDC events, via dimensions, facts and windowed aggregations."""
    windows = _run_end_to_end(OrderLineWindows, spark, data_dir).table().appended()
    totals = (
        money_sum(name).alias(name) for name in ("original_amount", "order_amount")
    )
    return windows.groupBy("dt", "trademark_name").agg(*totals)
