"""Segment buyers by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import materialize, create_temp_folder
from tallyhouse.functions.times import SECONDS_PER_DAY, floor_div
from tallyhouse.functions.values import money_sum
from tallyhouse.sources.inputs import Inputs

NUM_SEGMENTS = 5

_RFM_COLUMNS = ("recency_days", "order_count", "order_amount")


def build_rfm_features(order_lines: DataFrame) -> DataFrame:
    """Return recency (days before the shop's latest order), order count and total spend per ``user_id``."""
    buyers = (
        order_lines.dropna(subset=["user_id", "order_id", "ts"])
        .groupBy("user_id")
        .agg(
            floor_div(F.max("ts"), SECONDS_PER_DAY).alias("last_day"),
            F.count_distinct("order_id").alias("order_count"),
            money_sum("split_total_amount").alias("order_amount"),
        )
    )
    buyers = materialize(buyers)
    recency = F.lit(buyers.agg(F.max("last_day")).first()[0]) - F.col("last_day")
    return buyers.withColumn("recency_days", recency.try_cast("int")).select(
        "user_id", *_RFM_COLUMNS
    )


def _with_log_features(buyers: DataFrame) -> DataFrame:
    """Add a log-transformed RFM vector, so a few large outliers do not form their own segments."""
    return buyers.withColumn(
        "point",
        array_to_vector(
            F.array(*(F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS))
        ),
    )


def train(buyers: DataFrame, num_segments: int = NUM_SEGMENTS) -> PipelineModel:
    """Fit a scaling and k-means pipeline on the RFM features."""
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", seed=1, maxIter=100, tol=0.01),
    ]
    return Pipeline(stages=stages).fit(_with_log_features(buyers))


def assign_segments(model_path: str, buyers: DataFrame) -> DataFrame:
    """Add the ``segment`` predicted by a saved model to the output of :func:`build_rfm_features`."""
    return (
        PipelineModel.load(model_path)
        .transform(_with_log_features(buyers))
        .select(*buyers.columns, "segment")
    )


def buyer_segments(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a segmentation model, then return every buyer's RFM features and segment.

    If all buyers have identical features, they are assigned to one segment and no model is saved.
    """
    buyers = build_rfm_features(
        Inputs(spark, data_dir).current_lines(
            "user_id", "order_id", "ts", "split_total_amount"
        )
    )
    if _with_log_features(buyers).select("point").distinct().limit(2).count() < 2:
        return buyers.withColumn("segment", F.lit(0))
    model_path = (
        model_path or (create_temp_folder(spark, "model") / "buyer_segments").path
    )
    train(buyers).save(model_path)
    return assign_segments(model_path, buyers)
