"""Approximate distinct visitor counts over any date range, from daily HyperLogLog sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import millis_to_date
from tallyhouse.plans.logs.page_readers import PageViewReader
from tallyhouse.sinks.tables import Table

# 2**15 registers: at most 32 kB per sketch, with a standard error of 0.6 percent.
_HLL_LG_CONFIG_K = 15


def _merge_sketches(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("day", "ch").agg(
        F.sum("pv").alias("pv"), F.hll_union_agg("devices").alias("devices")
    )


class VisitorSketches(PageViewReader):
    """Stores the page-view count and a HyperLogLog sketch of device IDs per day and channel."""

    name = "approx_rolling_visitors"
    output = Table(
        "dws_traffic_visitor_sketch",
        "day date, ch string, pv bigint, devices binary",
        key=("day", "ch"),
        merge=_merge_sketches,
    )

    def source(self) -> DataFrame:
        return self.page_views().select(
            millis_to_date("ts").alias("day"), "ch", F.xxhash64("mid").alias("device")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        device_sketch = F.hll_sketch_agg("device", _HLL_LG_CONFIG_K).alias("devices")
        self.publish(
            batch_df.groupBy("day", "ch").agg(F.count("*").alias("pv"), device_sketch),
            batch_id,
        )


def estimate_visitors_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return page views and estimated distinct devices per channel over an inclusive date range."""
    in_range = summaries.where(F.col("day").between(start_date, end_date))
    return in_range.groupBy("ch").agg(
        F.sum("pv").alias("pv"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("uv"),
    )


def estimate_rolling_visitors(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Return page views and estimated daily and rolling distinct devices for each day and channel with traffic.

    The rolling window covers ``days`` days, up to and including the reported day.
    """
    exploded = summaries.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    is_same_day = F.col("age") == 0
    rolling_counts = exploded.groupBy(F.date_add("day", "age").alias("day"), "ch").agg(
        F.sum(F.when(is_same_day, F.col("pv"))).alias("pv"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("devices"))).alias("uv_day"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias(f"uv_{days}d"),
    )
    return rolling_counts.dropna(subset="pv")


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct devices per channel using only the stored sketches."""
    return estimate_rolling_visitors(VisitorSketches.run_once(spark, data_dir).result())
