"""Identity resolution across devices and accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import materialize
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import join_aggregate, union_all
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.logs import PLACEHOLDER_DEVICE_ID


def device_groups(events: DataFrame) -> DataFrame:
    """Assign each ``mid`` to the group of devices transitively linked to it by shared ``uid`` values."""
    device_user_pairs = materialize(events.select("mid", "uid").distinct())
    # Represent each user by one of their devices, so that the graph contains only devices.
    users = materialize(
        device_user_pairs.dropna().groupBy("uid").agg(F.min("mid").alias("home"))
    )
    components = connected_components(
        device_user_pairs.join(users, "uid").selectExpr("mid as a", "home as b")
    )
    device_records = union_all(
        [device_user_pairs.select("mid"), users.withColumnRenamed("home", "mid")]
    )
    devices = device_records.groupBy("mid").agg(F.count("uid").alias("users"))
    devices = devices.join(components.toDF("mid", "component"), "mid", "left")
    devices = materialize(
        devices.withColumn("component", F.coalesce("component", "mid"))
    )
    groups = devices.groupBy("component").agg(
        F.min("mid").alias("group_id"),
        F.count("*").alias("device_ct"),
        F.sum("users").alias("user_ct"),
    )
    return join_aggregate(devices, groups, "component").select(
        "mid", "group_id", "device_ct", "user_ct"
    )


def device_user_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device with its identity group. The placeholder id is excluded because it is not a real device."""
    records = Inputs(spark, data_dir).log_records(
        "ts bigint, common struct<mid string, uid string>"
    )
    return device_groups(
        records.select("common.*").where(F.col("mid") != PLACEHOLDER_DEVICE_ID)
    )
