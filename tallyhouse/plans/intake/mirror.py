"""Replicate the current state of any table in the shop's database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import money, quantity
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.changes import is_row_change, field, fields
from tallyhouse.streaming.job import Job
from tallyhouse.warehouse import Warehouse


class TableMirror(Job):
    """Mirrors a source table (the cart by default) by applying its inserts, updates and deletes.

    The change with the latest commit time takes precedence. Deletes are kept as tombstones, so a late-arriving
    older change cannot restore a deleted row.
    """

    name = "cdc_table_mirror"
    output = Table(
        "ods_db_mirror",
        "pk string, present boolean, data map<string,string>, ts bigint, msg_id bigint",
        key=("pk",),
        version=("ts", "msg_id"),
    )

    def __init__(
        self,
        warehouse: Warehouse,
        source_table: str = "cart_info",
        key: str = "id",
        name: str | None = None,
    ):
        """To mirror several tables into one warehouse, give each mirror a unique ``name``."""
        super().__init__(warehouse)
        self.name = name or self.name
        self.source_table = source_table
        self.key = key

    def lasting_settings(self) -> dict:
        return {
            **super().lasting_settings(),
            "source_table": self.source_table,
            "key": self.key,
        }

    def source(self) -> DataFrame:
        changes = self.streams.timed_changes(self.source_table).where(
            is_row_change() & field(self.key).isNotNull()
        )
        return changes.select(
            field(self.key).alias("pk"),
            (F.col("type") != "delete").alias("present"),
            "data",
            "ts",
            "msg_id",
        )


def cdc_table_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current cart rows after applying all CDC events."""
    carts = TableMirror.run_once(
        spark, data_dir, source_table="cart_info", key="id"
    ).result()
    return carts.select(
        *fields("id", "user_id", "sku_id"),
        quantity(field("sku_num")).alias("sku_num"),
        money(field("cart_price")).alias("cart_price"),
        "ts",
        "msg_id",
    )
