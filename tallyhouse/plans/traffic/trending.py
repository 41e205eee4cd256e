"""The most viewed products over a one-hour sliding window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import second_of
from tallyhouse.operators.joins import having_keys
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.plans.logs.page_readers import PageViewReader
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.logs import is_product_view
from tallyhouse.streaming.memory import counter_table
from tallyhouse.streaming.window_job import window_bounds

WINDOW_SECONDS = 3600
PANE_SECONDS = 600
TOP_K = 10

PANE_VIEW_COUNTS = counter_table("pane_views", "pane bigint, sku_id string", "view_ct")


def _explode_panes(start: Column) -> Column:
    return F.explode(
        F.sequence(start, start + (WINDOW_SECONDS - PANE_SECONDS), F.lit(PANE_SECONDS))
    )


class TrendingProducts(PageViewReader):
    """Ranks the ten most viewed products in one-hour windows that slide every ten minutes.

    Views are pre-aggregated into ten-minute panes. Only windows that contain an updated pane are re-ranked.
    """

    name = "trending_skus_sliding"
    output = Table(
        "dws_traffic_trending_sku",
        "stt string, edt string, place int, sku_id string, view_ct bigint, revision bigint",
        key=("stt", "place"),
        version=("revision",),
    )
    bookkeeping = ("revision",)

    def holds_rows(self) -> bool:
        return self.settings.live

    def source(self) -> DataFrame:
        views = self.page_views(having=("good_detail",)).where(is_product_view())
        events = views.select(
            second_of("ts").alias("second"),
            F.col("item").alias("sku_id"),
            F.lit(1).alias("view_ct"),
        )
        panes = self.in_windows(events, {"view_ct": F.sum}, PANE_SECONDS)
        return panes.withColumnRenamed("window_start", "pane")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pane_state = self.state(PANE_VIEW_COUNTS)
        pane_state.upsert(batch_df, batch_id)
        window_start = _explode_panes(
            F.col("pane") - (WINDOW_SECONDS - PANE_SECONDS)
        ).alias("window_start")
        views = pane_state.batch(batch_id).select(window_start, "sku_id", "view_ct")
        if pane_state.has_batches(before=batch_id):
            affected_windows = views.select("window_start").distinct()
            pane_keys = affected_windows.select(
                _explode_panes(F.col("window_start")).alias("pane")
            )
            views = having_keys(
                pane_state.read(batch_id + 1, pane_keys).select(
                    window_start, "sku_id", "view_ct"
                ),
                affected_windows,
            )
        counts = views.groupBy("window_start", "sku_id").agg(
            F.sum("view_ct").alias("view_ct")
        )
        rankings = top_per_group(
            counts, ["window_start"], [F.desc("view_ct"), "sku_id"], TOP_K
        )
        self.publish(
            rankings.withColumns(
                {**window_bounds(WINDOW_SECONDS), "revision": F.lit(batch_id)}
            ),
            batch_id,
        )


def trending_skus_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed products per one-hour window, sliding every ten minutes."""
    return TrendingProducts.run_once(spark, data_dir).result()
