"""Dashboard queries. Summary tables are partitioned by day, so a single-day query reads only that day's files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import money_sum, zero_if_null, safe_sum
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.customers.windows import LoginWindows, RegistrationWindows
from tallyhouse.plans.sales.windows import ProductSalesWindows, ProvinceSalesWindows
from tallyhouse.plans.search.keywords import KeywordWindows
from tallyhouse.plans.trade.windows import OrderLineProvinceWindows, OrderLineWindows
from tallyhouse.plans.traffic.windows import HomeDetailWindows, TrafficWindows
from tallyhouse.sinks.tables import StoredTable
from tallyhouse.streaming.launcher import catch_up
from tallyhouse.streaming.window_job import WindowJob
from tallyhouse.warehouse import Warehouse, tables_folder

# The product and province summary jobs for each sales source. No order appears in both sources.
SALES_SOURCES = {
    "shop": (OrderLineWindows, OrderLineProvinceWindows),
    "storefront": (ProductSalesWindows, ProvinceSalesWindows),
}
PAGE_SUMMARIES = (TrafficWindows, HomeDetailWindows, LoginWindows, KeywordWindows)

_AUDIENCE_COUNTS = """uv_ct new_uv_ct sv_ct pv_ct dur_sum home_uv_ct good_detail_uv_ct uu_ct back_ct keyword_count
    register_ct""".split()


class Dashboard:
    """Queries metrics for one ``day`` (yyyyMMdd; today in UTC by default) or, with ``all_days``, every day with data.

    Sales metrics cover all sources with summary tables in the warehouse, unless ``sales_from`` selects one.
    """

    QUESTIONS = (
        "gmv",
        "gmv_by_spu",
        "gmv_by_trademark",
        "orders_by_province",
        "sales_panels",
        "traffic_by_hour",
        "keyword_cloud",
        "audience",
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        day: int | None = None,
        all_days: bool = False,
        sales_from: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.day = (
            None if all_days else day or int(datetime.now(UTC).strftime("%Y%m%d"))
        )
        sources = [SALES_SOURCES[sales_from]] if sales_from else SALES_SOURCES.values()
        self._by_product, self._by_province = zip(*sources)

    def gmv(self) -> DataFrame:
        """Return gross merchandise value (GMV), which is null if the requested day has no sales."""
        windows = self._windows(*self._by_product)
        total = F.sum("order_amount").alias("gmv")
        if self.day is None:
            return windows.groupBy("dt").agg(total)
        return windows.select(F.lit(self.day).alias("dt"), total)

    def gmv_by_spu(self) -> DataFrame:
        """Return GMV by SPU (product family) name."""
        return self._sales_by("spu_name")

    def gmv_by_trademark(self) -> DataFrame:
        """Return GMV by trademark name."""
        return self._sales_by("trademark_name")

    def traffic_by_hour(self) -> DataFrame:
        """Return visitor, session and page view counts for all 24 hours, zero-filling hours without traffic."""
        windows = self._windows(TrafficWindows)
        if self.day is None:
            days = windows.select("dt").distinct()
        else:
            days = self.spark.range(1).select(F.lit(self.day).alias("dt"))
        hours = days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        traffic = windows.withColumn("hour", F.substring("stt", -8, 2).cast("int"))
        totals = (
            zero_if_null(F.sum(f"{name}_ct")).alias(name) for name in ("uv", "sv", "pv")
        )
        return (
            traffic.unionByName(hours, allowMissingColumns=True)
            .groupBy("dt", "hour")
            .agg(*totals)
        )

    def orders_by_province(self) -> DataFrame:
        """Return the order amount and order count by province name."""
        return (
            self._windows(*self._by_province)
            .groupBy("dt", "province_name")
            .agg(
                money_sum("order_amount").alias("order_amount"),
                F.sum("order_count").alias("order_count"),
            )
        )

    def keyword_cloud(self) -> DataFrame:
        """Return search counts by keyword."""
        return (
            self._windows(KeywordWindows)
            .groupBy("dt", "keyword")
            .agg(F.sum("keyword_count").alias("ct"))
        )

    def sales_panels(self) -> DataFrame:
        """Union the results of the four sales queries, labeled by ``panel`` and ``name``."""
        panels = {
            "gmv": self.gmv().toDF("dt", "amount"),
            "spu": self.gmv_by_spu().toDF("dt", "name", "amount"),
            "trademark": self.gmv_by_trademark().toDF("dt", "name", "amount"),
            "province": self.orders_by_province().toDF(
                "dt", "name", "amount", "order_count"
            ),
        }
        results = union_all(
            df.withColumn("panel", F.lit(panel)) for panel, df in panels.items()
        )
        return results.select("dt", "panel", "name", "amount", "order_count")

    def audience(self) -> DataFrame:
        """Return visitor, session, view, login, search keyword and registration metrics in one row per day."""
        windows = self._windows(*PAGE_SUMMARIES, RegistrationWindows)
        metrics = windows.withColumn(
            "new_uv_ct", F.when(F.col("is_new") == "1", F.col("uv_ct"))
        )
        return metrics.groupBy("dt").agg(
            *(safe_sum(name).alias(name) for name in _AUDIENCE_COUNTS)
        )

    def _sales_by(self, group_col: str) -> DataFrame:
        return (
            self._windows(*self._by_product)
            .groupBy("dt", group_col)
            .agg(money_sum("order_amount").alias("amount"))
        )

    def _windows(self, *jobs: type[WindowJob]) -> DataFrame:
        """Read the jobs' window aggregates with corrections applied, so retractions leave no empty groups."""
        folders = {
            job: tables_folder(self.spark, self.root, job.name) / job.output.name
            for job in jobs
        }
        windows = union_all(
            StoredTable(folder, job.output).read() for job, folder in folders.items()
        )
        return windows if self.day is None else windows.where(F.col("dt") == self.day)


def _run_and_open_dashboard(
    job: type[WindowJob], spark: SparkSession, data_dir: str
) -> Dashboard:
    return Dashboard(spark, job.run_once(spark, data_dir).warehouse.root, all_days=True)


def gmv_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily GMV."""
    return _run_and_open_dashboard(ProductSalesWindows, spark, data_dir).gmv()


def gmv_by_spu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily GMV by SPU (product family) name."""
    return _run_and_open_dashboard(ProductSalesWindows, spark, data_dir).gmv_by_spu()


def gmv_by_trademark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily GMV by trademark name."""
    return _run_and_open_dashboard(
        ProductSalesWindows, spark, data_dir
    ).gmv_by_trademark()


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitor, session and page view counts for all 24 hours of each day."""
    return _run_and_open_dashboard(TrafficWindows, spark, data_dir).traffic_by_hour()


def orders_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily order amount and order count by province name."""
    return _run_and_open_dashboard(
        ProvinceSalesWindows, spark, data_dir
    ).orders_by_province()


def keyword_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily search counts by keyword."""
    return _run_and_open_dashboard(KeywordWindows, spark, data_dir).keyword_cloud()


def shop_sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dimension, fact and summary jobs on the shop's change events and return the four daily sales panels."""
    warehouse = Warehouse.scratch(spark, data_dir)
    catch_up(job_cls(warehouse) for job_cls in SALES_SOURCES["shop"])
    return Dashboard(
        spark, warehouse.root, all_days=True, sales_from="shop"
    ).sales_panels()


def audience_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily audience metrics from summary jobs that read only the split log and routed registrations."""
    warehouse = Warehouse.scratch(spark, data_dir, split_page_views=True)
    catch_up(
        [
            *(job_cls(warehouse) for job_cls in PAGE_SUMMARIES),
            RegistrationWindows(warehouse, "dwd_user_register"),
        ]
    )
    return Dashboard(spark, warehouse.root, all_days=True).audience()
