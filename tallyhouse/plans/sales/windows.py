"""Sales per product and per province in tumbling windows.

Each order line version contributes its delta from the previous version, so updated lines are not double-counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import money_sum
from tallyhouse.operators.enrich import PRODUCT_CHAIN, PROVINCE
from tallyhouse.plans.sales.changelog import VersionReader
from tallyhouse.sources.line_changelog import AMOUNT_COLUMNS
from tallyhouse.streaming.memory import distinct_table, upsert_and_diff
from tallyhouse.streaming.window_job import WindowJob, summary_table

CATEGORY_LABELS = (
    "category1_id",
    "category1_name",
    "category2_id",
    "category2_name",
    "category3_id",
    "category3_name",
)
PRODUCT_LABELS = (
    "sku_id",
    "sku_name",
    "spu_id",
    "spu_name",
    "trademark_id",
    "trademark_name",
    *CATEGORY_LABELS,
)

COUNTED_ORDERS = distinct_table(
    "counted_orders", "window_start bigint, province_id string, order_id string"
)


class ProductSalesWindows(WindowJob, VersionReader):
    """Sums order amounts per SKU and enriches them with the six product dimensions."""

    name = "sku_order_window"
    output = summary_table(
        "dws_trade_sku_order_window",
        ("sku_id",),
        PRODUCT_LABELS,
        amounts=tuple(AMOUNT_COLUMNS),
    )
    lookups = PRODUCT_CHAIN

    def events(self) -> DataFrame:
        return (
            self.streams.line_versions()
            .drop("order_id", "province_id")
            .withColumn("second", F.col("ts"))
        )

    def summarise(self, events: DataFrame, batch_id: int) -> DataFrame:
        deltas = self.added_amounts(events, batch_id)
        return deltas.groupBy("window_start", "sku_id").agg(
            *(money_sum(name).alias(name) for name in AMOUNT_COLUMNS)
        )


class ProvinceSalesWindows(WindowJob, VersionReader):
    """Counts distinct orders and sums their amounts per province.

    Orders are deduplicated per window, so an order updated in another window is counted again in that window.
    """

    name = "province_order_window"
    output = summary_table(
        "dws_trade_province_order_window",
        ("province_id",),
        texts=("province_id", "province_name"),
        counts=("order_count",),
        amounts=("order_amount",),
    )
    lookups = (PROVINCE,)

    def events(self) -> DataFrame:
        return self.streams.line_versions().withColumn("second", F.col("ts"))

    def summarise(self, events: DataFrame, batch_id: int) -> DataFrame:
        new_orders = upsert_and_diff(
            self.state(COUNTED_ORDERS), events.dropna(subset="order_id"), batch_id
        )
        return (
            self.added_amounts(events, batch_id)
            .unionByName(new_orders, allowMissingColumns=True)
            .groupBy("window_start", "province_id")
            .agg(
                F.count("sign").alias("order_count"),
                money_sum("order_amount").alias("order_amount"),
            )
        )


def sku_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list price, discount and order totals per SKU and five-second window."""
    return ProductSalesWindows.run_once(spark, data_dir).result()


def province_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and amount per province and five-second window."""
    return ProvinceSalesWindows.run_once(spark, data_dir).result()
