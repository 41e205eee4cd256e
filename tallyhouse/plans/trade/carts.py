"""Add-to-cart facts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.enrich import lookup_code_name
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.changes import (
    field,
    fields,
    has_data,
    is_insert,
    old_field,
    is_update,
)
from tallyhouse.streaming.job import Job


def _quantity_added() -> Column:
    new_quantity = field("sku_num").try_cast("bigint")
    old_quantity = old_field("sku_num").try_cast("bigint")
    return F.when(F.col("type") == "insert", new_quantity).otherwise(
        F.try_subtract(new_quantity, old_quantity)
    )


def is_cart_add() -> Column:
    """Return a predicate matching CDC events that insert a cart item or increase its quantity."""
    return has_data() & (
        is_insert("cart_info") | (is_update("cart_info") & (_quantity_added() > 0))
    )


class CartAdds(Job):
    """Converts cart CDC events into add-to-cart facts with the quantity added and the source type name."""

    name = "trade_cart_add"
    output = Table(
        "dwd_trade_cart_add",
        """msg_id bigint, id string, user_id string, sku_id string, source_id string, source_type_code string,
        source_type_name string, sku_num int, ts bigint""",
        format="json",
    )

    def source(self) -> DataFrame:
        cart_adds = self.streams.timed_changes("cart_info").where(is_cart_add())
        return cart_adds.select(
            "msg_id",
            *fields("id", "user_id", "sku_id", "source_id"),
            field("source_type").alias("source_type_code"),
            _quantity_added().try_cast("int").alias("sku_num"),
            "ts",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        dictionary = self.inputs.dictionary()
        self.publish(
            lookup_code_name(
                batch_df,
                dictionary,
                "source_type_code",
                "source_type_name",
                known="is_known",
            ),
            batch_id,
        )


def trade_cart_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact per add-to-cart event; inserting quantity 2 and updating it to 6 yields quantities 2 and 4."""
    return CartAdds.run_once(spark, data_dir).result()
