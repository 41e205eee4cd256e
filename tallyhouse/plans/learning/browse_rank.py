"""Rank products with PageRank over product-to-product browsing transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import materialize
from tallyhouse.functions.values import sum_if
from tallyhouse.operators.graphs import page_rank
from tallyhouse.operators.timeline import Timeline, nearest_non_null
from tallyhouse.plans.traffic.visits import SESSION_GAP_MILLIS
from tallyhouse.sources.inputs import Inputs


def sku_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbound transition count and PageRank score of every viewed product.

    A transition is two consecutive views of different products on the same device, at most 30 minutes apart.
    """
    views = materialize(
        Inputs(spark, data_dir).product_views().select("mid", "ts", "msg_id", "sku_id")
    )
    view_pairs = (
        Timeline.of(views, ["mid"], ["ts", "msg_id"])
        .look_back(last=nearest_non_null(F.struct("ts", "sku_id")))
        .rows
    )
    is_transition = (F.col("last.sku_id") != F.col("sku_id")) & (
        F.try_subtract("ts", "last.ts") <= SESSION_GAP_MILLIS
    )
    edges = view_pairs.groupBy(
        F.when(is_transition, F.col("last.sku_id")).alias("source"),
        F.col("sku_id").alias("target"),
    )
    edges = materialize(edges.agg(F.count("*").alias("weight")))

    products = edges.groupBy(F.col("target").alias("node")).agg(
        sum_if(F.col("source").isNotNull(), "weight").alias("in_moves")
    )
    scores = page_rank(products, edges.dropna())
    return products.join(scores, "node").withColumnRenamed("node", "sku_id")
