"""Per-minute sales with a daily running total."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import clock_text, day_of, floor_to
from tallyhouse.plans.sales.changelog import LATEST_VERSIONS, VersionReader
from tallyhouse.sinks.tables import Table


class SalesTicker(VersionReader):
    """Maintains per-minute sales and the running total since midnight; late data also updates subsequent minutes."""

    name = "running_gmv"
    output = Table(
        "dws_trade_gmv_ticker",
        "day date, stt string, amount decimal(38,2), running_amount decimal(38,2), revision bigint",
        key=("day", "stt"),
        version=("revision",),
    )
    bookkeeping = ("day", "revision")

    def source(self) -> DataFrame:
        return LATEST_VERSIONS.conform(self.streams.line_versions())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = self.added_amounts(batch_df, batch_id).select(
            day_of("ts").alias("day"),
            clock_text(floor_to("ts", 60)).alias("stt"),
            F.col("order_amount").alias("amount"),
            F.lit(True).alias("touched"),
        )
        existing_totals = self.table().read(
            before=batch_id, keys=batch_df.select(day_of("ts").alias("day"))
        )
        minute_totals = (
            deltas.unionByName(existing_totals, allowMissingColumns=True)
            .groupBy("day", "stt")
            .agg(F.sum("amount").alias("amount"), F.bool_or("touched").alias("touched"))
        )
        # Each window partition has at most 1440 rows (one per minute), regardless of order line volume.
        running_window = Window.partitionBy("day").orderBy("stt")
        running_totals = minute_totals.withColumns(
            {
                "running_amount": F.sum("amount").over(running_window),
                "changed": F.bool_or("touched").over(running_window),
                "revision": F.lit(batch_id),
            }
        )
        self.publish(running_totals.where("changed"), batch_id)


def running_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales amount and daily running total for each minute with sales."""
    return SalesTicker.run_once(spark, data_dir).result()
