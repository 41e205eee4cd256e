"""Recommend unseen products based on each user's view history.

Implicit matrix factorisation (Hu, Koren and Volinsky, 2008) over all views gives similar embeddings to products that
share viewers, and k-means groups them into clusters (the ``taste`` column). A product's score is the probability that
the user picks its cluster, times its share of that cluster's viewers. The ranking within a cluster is the same for
all users, so a user's exact top-k comes from the top of a few ranked lists, at a cost proportional to their views.
"""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import materialize, create_temp_folder
from tallyhouse.functions.values import zero_if_null
from tallyhouse.operators.joins import join_aggregate, hint_shuffle_join
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.timeline import Timeline, total
from tallyhouse.plans.learning import DEFAULT_HOLDOUT_START
from tallyhouse.sources.inputs import Inputs

TOP_K = 10
NUM_FACTORS = 32
NUM_CLUSTERS = 256
# Pseudo-count that smooths each user towards global popularity, so a few views shift their ranking only slightly.
PRIOR_VIEWS = 30

# Minimum average cluster size; small catalogues get fewer clusters.
_PRODUCTS_PER_CLUSTER = 8


def cluster_products(
    interactions: DataFrame, max_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return the ``viewers`` count and cluster (``taste``) of each ``sku_id``, given distinct user-product pairs."""
    viewer_counts = interactions.groupBy("sku_id").agg(F.count("*").alias("viewers"))
    num_clusters = min(max_clusters, viewer_counts.count() // _PRODUCTS_PER_CLUSTER)
    if num_clusters < 2:
        return viewer_counts.withColumn("taste", F.lit(0))
    # ALS requires 32-bit IDs. A hash collision only puts the two products in the same cluster.
    ratings = interactions.selectExpr(
        "hash(user_id) as user", "hash(sku_id) as item", "1 as rating"
    )
    als = ALS(
        rank=NUM_FACTORS,
        maxIter=4,
        regParam=1.0,
        implicitPrefs=True,
        alpha=20.0,
        seed=0,
    )
    als.setNumBlocks(interactions.sparkSession.sparkContext.defaultParallelism)
    item_factors = als.fit(ratings).itemFactors.select(
        "id", array_to_vector(F.col("features")).alias("factors")
    )
    unit_vectors = Normalizer(inputCol="factors", outputCol="features").transform(
        item_factors
    )
    if unit_vectors.select("features").distinct().count() <= num_clusters:
        clustered = unit_vectors.withColumn("taste", F.hash("features"))
    else:
        clustered = (
            KMeans(k=num_clusters, maxIter=5, seed=0, predictionCol="taste")
            .fit(unit_vectors)
            .transform(unit_vectors)
        )
    return viewer_counts.join(
        hint_shuffle_join(clustered), F.hash("sku_id") == F.col("id")
    ).select(*viewer_counts.columns, "taste")


def _rank_products_by_cluster(products: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` by viewer count within each cluster. A null ``taste`` holds the global ranking."""
    sort_keys = {"descending": -F.col("viewers"), "tie": F.xxhash64("sku_id")}
    entries = products.withColumn(
        "taste", F.explode(F.array("taste", F.lit(None)))
    ).withColumns(sort_keys)
    return (
        Timeline.of(entries, ["taste"], list(sort_keys))
        .look_back(rank=total(F.lit(1)))
        .rows.drop(*sort_keys)
    )


def recommend(
    views: DataFrame, places: int = TOP_K, max_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return the top ``places`` products for each ``user_id``, among those viewed only by other users."""
    interactions = materialize(views.select("user_id", "sku_id").distinct())
    products = materialize(cluster_products(interactions, max_clusters))
    with_clusters = interactions.join(hint_shuffle_join(products), "sku_id")
    with_global_cluster = with_clusters.withColumn(
        "taste", F.explode(F.array("taste", F.lit(None)))
    )
    seen_counts = materialize(
        with_global_cluster.groupBy("user_id", "taste").agg(F.count("*").alias("seen"))
    )
    user_clusters = join_aggregate(
        seen_counts,
        products.groupBy("taste").agg(F.sum("viewers").alias("taste_viewers")),
        "taste",
    )
    weight_per_viewer = zero_if_null(
        F.col("seen") / F.col("taste_viewers")
    ) + PRIOR_VIEWS / max(interactions.count(), 1)

    # Only ``seen`` products are excluded from each ranking, so its top ``seen + places`` cover every possible result.
    candidate_ranks = user_clusters.withColumn(
        "rank", F.explode(F.sequence(F.lit(0), F.col("seen") + (places - 1)))
    )
    join_key = F.struct("taste", "rank").alias("entry")
    candidates = candidate_ranks.select(
        "user_id", join_key, weight_per_viewer.alias("per_viewer")
    ).join(
        hint_shuffle_join(
            _rank_products_by_cluster(products).select(join_key, "sku_id", "viewers")
        ),
        "entry",
    )
    weighted = candidates.groupBy("user_id", "sku_id").agg(
        F.max(F.col("viewers") * F.col("per_viewer")).alias("weight")
    )
    unseen = weighted.join(
        hint_shuffle_join(interactions), ["user_id", "sku_id"], "left_anti"
    )
    top_products = top_per_group(
        unseen, ["user_id"], [F.desc("weight"), F.xxhash64("sku_id")], places
    )
    score = F.col("weight") / (F.col("seen") + PRIOR_VIEWS)
    with_seen_counts = top_products.join(
        hint_shuffle_join(seen_counts.where("taste is null")), "user_id"
    )
    return with_seen_counts.select("user_id", "place", "sku_id", score.alias("score"))


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    holdout: datetime = DEFAULT_HOLDOUT_START,
    table_path: str | None = None,
) -> DataFrame:
    """Write and return the top ten recommendations per signed-in user, trained on product views before ``holdout``."""
    table_path = (
        table_path
        or (create_temp_folder(spark, "warehouse") / "sku_recommendations").path
    )
    views = (
        Inputs(spark, data_dir)
        .product_page_views()
        .where(F.col("ts") < int(holdout.timestamp() * 1000))
    )
    views = views.select(
        F.col("uid").alias("user_id"), F.col("item").alias("sku_id")
    ).dropna()
    recommend(views).write.parquet(table_path)
    return spark.read.parquet(table_path)
