"""Last-touch attribution of orders to searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import materialize
from tallyhouse.functions.times import SECONDS_PER_DAY, second_of
from tallyhouse.operators.timeline import Timeline, nearest_non_null
from tallyhouse.plans.trade.orders import placed_orders
from tallyhouse.sources.inputs import Inputs

_AFTER_ALL_MILLISECONDS = 1000


def search_order_attribution(
    spark: SparkSession, data_dir: str, within_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return each order with the buyer's latest search in the preceding ``within_seconds``, if any.

    Searches and orders are unioned into one timeline per user, so each order matches at most one search.
    """
    inputs = Inputs(spark, data_dir)
    searches = (
        inputs.searches().dropna(subset="uid").withColumn("second", second_of("ts"))
    )
    searches = searches.select(
        F.col("uid").alias("user_id"),
        "second",
        F.pmod("ts", F.lit(1000)).alias("millisecond"),
        "msg_id",
        F.struct("msg_id", "phrase", "second").alias("search"),
    )
    orders = placed_orders(inputs.timed_changes("order_info")).withColumnRenamed(
        "ts", "second"
    )
    orders = orders.withColumn("millisecond", F.lit(_AFTER_ALL_MILLISECONDS))
    events = materialize(searches.unionByName(orders, allowMissingColumns=True))

    timeline = Timeline.of(events, ["user_id"], ["second", "millisecond", "msg_id"])
    with_last_search = timeline.look_back(last=nearest_non_null("search")).rows
    attributed_search = F.when(
        F.try_subtract("second", "last.second") <= within_seconds, F.col("last")
    )
    return with_last_search.dropna(subset="order_id").select(
        "order_id",
        "user_id",
        "total_amount",
        attributed_search["msg_id"].alias("search_msg_id"),
        attributed_search["phrase"].alias("phrase"),
        (F.col("second") - attributed_search["second"]).alias("lag_seconds"),
    )
