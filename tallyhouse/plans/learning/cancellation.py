"""Predict whether an order will be cancelled, seconds after it is placed."""

import math
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import materialize, create_temp_folder
from tallyhouse.functions.times import SECONDS_PER_DAY
from tallyhouse.functions.values import money
from tallyhouse.plans.learning import DEFAULT_HOLDOUT_START
from tallyhouse.plans.trade.order_lines import OrderLines
from tallyhouse.plans.trade.settlements import CancelledLines
from tallyhouse.sources.changes import (
    ORDER_CANCELLED,
    field,
    is_insert,
    order_id,
    order_status_changed_to,
)
from tallyhouse.sources.inputs import Inputs

FEATURES = (
    "log_amount",
    "amount_unknown",
    "has_coupon",
    "has_activity",
    "day_sine",
    "day_cosine",
    "half_day_sine",
    "half_day_cosine",
)

_L2_REG_PARAM = 0.005
_PRIOR_WEIGHT = 0.1


def build_order_features(inputs: Inputs) -> DataFrame:
    """Return one row per order with its ``FEATURES`` (available five seconds after placement) and ``cancelled_ts``."""

    def min_ts_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("ts")))

    def is_within_order_window(ts_col: str) -> Column:
        return F.coalesce(
            F.try_subtract(ts_col, "ts") <= OrderLines.within_seconds, F.lit(False)
        ).cast("double")

    changes = inputs.timed_changes(
        "order_info", "order_detail_coupon", "order_detail_activity"
    )
    placement = F.struct("msg_id", "ts", money(field("total_amount")).alias("amount"))
    orders = changes.groupBy(order_id()).agg(
        F.min(F.when(is_insert("order_info"), placement)).alias("placement"),
        min_ts_where(is_insert("order_detail_coupon")).alias("coupon_ts"),
        min_ts_where(is_insert("order_detail_activity")).alias("activity_ts"),
        min_ts_where(order_status_changed_to(ORDER_CANCELLED)).alias("cancelled_ts"),
    )
    angle = F.pmod("ts", F.lit(SECONDS_PER_DAY)) * (2 * math.pi / SECONDS_PER_DAY)
    return (
        orders.dropna(subset=["order_id", "placement"])
        .select("*", "placement.*")
        .select(
            "order_id",
            "ts",
            "cancelled_ts",
            F.log1p(F.greatest("amount", F.lit(0))).alias("log_amount"),
            F.col("amount").isNull().cast("double").alias("amount_unknown"),
            is_within_order_window("coupon_ts").alias("has_coupon"),
            is_within_order_window("activity_ts").alias("has_activity"),
            F.sin(angle).alias("day_sine"),
            F.cos(angle).alias("day_cosine"),
            F.sin(2 * angle).alias("half_day_sine"),
            F.cos(2 * angle).alias("half_day_cosine"),
        )
    )


def train(orders: DataFrame, cutoff_ts: int) -> PipelineModel:
    """Fit a logistic regression on the data available before ``cutoff_ts`` (epoch seconds).

    Orders from the last 30 minutes are excluded because many of their cancellations have not happened yet.
    """
    mature_orders = orders.where(
        F.col("ts") < cutoff_ts - CancelledLines.within_seconds
    )
    label = F.coalesce(F.col("cancelled_ts") < cutoff_ts, F.lit(False)).cast("double")
    training_df = mature_orders.select(
        *FEATURES, label.alias("label"), F.lit(1.0).alias("weight")
    )
    # Add one low-weight synthetic example per class so the model still fits with no cancellations or no orders.
    prior_df = orders.sparkSession.range(0, 2, numPartitions=1).select(
        *(F.lit(0.0).alias(name) for name in FEATURES),
        F.col("id").cast("double"),
        F.lit(_PRIOR_WEIGHT)
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=_L2_REG_PARAM, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(training_df.union(prior_df))


def score(model_path: str, orders: DataFrame) -> DataFrame:
    """Add ``score``, a saved model's cancellation probability, to the output of :func:`build_order_features`."""
    predictions = PipelineModel.load(model_path).transform(orders)
    return predictions.select(
        *orders.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def order_cancel_model(
    spark: SparkSession,
    data_dir: str,
    holdout: datetime = DEFAULT_HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Train on orders before ``holdout``, save the model, and return every order's score and actual outcome."""
    model_path = (
        model_path or (create_temp_folder(spark, "model") / "order_cancellation").path
    )
    holdout_ts = int(holdout.timestamp())
    orders = materialize(build_order_features(Inputs(spark, data_dir)))
    train(orders, holdout_ts).save(model_path)
    return score(model_path, orders).select(
        "order_id",
        (F.col("ts") >= holdout_ts).alias("is_test"),
        F.col("cancelled_ts").isNotNull().alias("cancelled"),
        "score",
    )
