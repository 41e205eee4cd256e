"""Product lookups: enrichment through the full dimension chain, point-in-time lookups and SQL queries."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import money
from tallyhouse.operators.enrich import PRODUCT_CHAIN, OnMissing, enrich
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.changes import (
    field,
    fields,
    has_data,
    is_insert,
    normalized_change_type,
)
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.store import query_tables
from tallyhouse.streaming.job import Job
from tallyhouse.streaming.memory import with_previous_version

CHANGED_PRODUCTS = Table(
    "changed_products",
    "sku_id string, msg_id bigint, sku_name string, tm_id string, price string",
    key=("sku_id",),
    version=("msg_id",),
)


class RefreshedProductLookup(Job):
    """Enriches each order line with its product's attributes as of the line's arrival."""

    name = "dim_lookup_refresh"
    rereads_rows = True
    output = Table(
        "dwd_trade_order_line_product",
        """msg_id bigint, id string, sku_id string, origin string, dim_msg_id bigint, sku_name string,
        tm_id string, price decimal(16,2)""",
    )

    def source(self) -> DataFrame:
        is_product = (
            (F.col("table") == "sku_info")
            & normalized_change_type().isin("insert", "update")
            & field("id").isNotNull()
        )
        changes = self.streams.changes("sku_info", "order_detail").where(
            has_data() & (is_product | is_insert("order_detail"))
        )
        return changes.select(
            "msg_id",
            is_product.alias("is_product"),
            F.when(is_product, field("id")).otherwise(field("sku_id")).alias("sku_id"),
            *fields("id", "sku_name", "tm_id", "price"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        attributes = ("sku_name", "tm_id", "price")
        snapshot = self.inputs.stored("dim_sku_info").select(
            F.col("id").alias("sku_id"), F.struct(*attributes).alias("stored")
        )
        product = F.coalesce(F.col("previous").dropFields("msg_id"), "stored")
        origin = F.when(F.col("previous").isNotNull(), "change").when(
            F.col("stored").isNotNull(), "stored"
        )
        with_previous = with_previous_version(
            self.state(CHANGED_PRODUCTS), batch_df, batch_id, is_version="is_product"
        )
        lines = with_previous.where(~F.col("is_product")).join(
            snapshot, "sku_id", "left"
        )
        enriched = lines.select(
            "msg_id",
            "id",
            "sku_id",
            origin.otherwise("missing").alias("origin"),
            F.col("previous.msg_id").alias("dim_msg_id"),
            product["sku_name"].alias("sku_name"),
            product["tm_id"].alias("tm_id"),
            money(product["price"]).alias("price"),
        )
        self.publish(enriched, batch_id)


def dim_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with the product record that was current when it arrived, and that record's origin."""
    return RefreshedProductLookup.run_once(spark, data_dir).result()


def sku_dimension_chain(
    spark: SparkSession, data_dir: str, on_missing: OnMissing = "keep"
) -> DataFrame:
    """Enrich current order lines with names from all six product dimensions and report the first failed lookup."""
    inputs = Inputs(spark, data_dir)
    lines = enrich(
        inputs.current_lines("sku_id"), PRODUCT_CHAIN, inputs.stored, on_missing
    )
    name_cols = (
        "sku_name",
        "spu_name",
        "trademark_name",
        "category3_name",
        "category2_name",
        "category1_name",
    )
    return lines.select(
        "id",
        "sku_id",
        *name_cols,
        F.get("missing", 0)["dimension"].alias("first_missing"),
    )


def store_query_camel(
    spark: SparkSession, data_dir: str, min_price: Decimal = Decimal("100.00")
) -> DataFrame:
    """Return products priced at or above ``min_price`` as typed rows with camelCase column names."""
    return query_tables(
        {"products": Inputs(spark, data_dir).stored("dim_sku_info")},
        "select * from {products} where try_cast(price as decimal(16,2)) >= :min_price",
        {"min_price": min_price},
        row_type="id string, skuName string, spuId string, tmId string, category3Id string, price decimal(16,2)",
        camel_case=True,
    )
