"""User behavior analytics across the app logs and database change events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import materialize
from tallyhouse.functions.times import day_of, millis_to_date, second_of
from tallyhouse.functions.values import zero_if_null, ratio
from tallyhouse.operators.enrich import PRODUCT, enrich
from tallyhouse.operators.versions import latest
from tallyhouse.plans.trade.carts import is_cart_add
from tallyhouse.sources.changes import GOOD_REVIEW, field, fields, is_insert
from tallyhouse.sources.inputs import Inputs

RETENTION_DAYS = 7

_ENGAGEMENT_TABLES = {
    "favor_ct": "favor_info",
    "cart_ct": "cart_info",
    "order_line_ct": "order_detail",
    "comment_ct": "comment_info",
}


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each step of the ordered funnel: product view, cart add, order, payment."""
    inputs = Inputs(spark, data_dir)
    views = inputs.product_page_views().select(
        F.col("uid").alias("user_id"),
        second_of("ts").alias("ts"),
        F.lit("view").alias("step"),
    )
    step = (
        F.when(is_cart_add(), "cart")
        .when(is_insert("order_info"), "order")
        .when(is_insert("payment_info"), "pay")
    )
    conversion_events = inputs.timed_changes(
        "cart_info", "order_info", "payment_info"
    ).select(*fields("user_id"), "ts", step.alias("step"))

    def get_step_ts(step_name: str) -> Column:
        return F.when(F.col("step") == step_name, F.col("ts"))

    def get_first_ts_since(timestamps_col: str, start_col: str) -> Column:
        return F.array_min(F.filter(timestamps_col, lambda ts: ts >= F.col(start_col)))

    # Each set holds distinct seconds within one day, so it has at most 86,400 entries even for a hot key.
    user_days = (
        views.unionByName(conversion_events)
        .dropna()
        .groupBy(day_of("ts").alias("day"), "user_id")
        .agg(
            F.min(get_step_ts("view")).alias("viewed"),
            F.collect_set(get_step_ts("cart")).alias("cart_times"),
            F.collect_set(get_step_ts("order")).alias("order_times"),
            F.max(get_step_ts("pay")).alias("last_paid"),
        )
    )
    return (
        user_days.dropna(subset="viewed")
        .withColumn("carted", get_first_ts_since("cart_times", "viewed"))
        .withColumn("ordered", get_first_ts_since("order_times", "carted"))
        .groupBy("day")
        .agg(
            F.count("*").alias("view_users"),
            F.count("carted").alias("cart_users"),
            F.count("ordered").alias("order_users"),
            F.count_if(F.col("last_paid") >= F.col("ordered")).alias("pay_users"),
        )
    )


def user_retention_cohorts(
    spark: SparkSession, data_dir: str, days: int = RETENTION_DAYS
) -> DataFrame:
    """Count the users in each daily registration cohort who view a page on each of the next ``days`` days."""
    inputs = Inputs(spark, data_dir)
    registrations = inputs.timed_changes("user_info").where(
        is_insert("user_info") & field("id").isNotNull()
    )
    users = materialize(
        registrations.groupBy(field("id").alias("uid")).agg(
            day_of(F.min("ts")).alias("cohort_day")
        )
    )
    active_days = (
        inputs.page_views(having=("uid",))
        .select("uid", millis_to_date("ts").alias("day"))
        .distinct()
    )
    retained = (
        active_days.join(users, "uid")
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("retained_ct"))
    )
    cohorts = users.groupBy("cohort_day").agg(F.count("*").alias("cohort_size"))
    spine = cohorts.withColumn(
        "day_offset", F.explode(F.sequence(F.lit(1), F.lit(days)))
    )
    counts = spine.join(retained, ["cohort_day", "day_offset"], "left").withColumn(
        "retained_ct", zero_if_null("retained_ct")
    )
    return counts.withColumn("retention_rate", ratio("retained_ct", "cohort_size"))


def sku_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's view, favorite, cart insert, order line and review counts, and positive review rate."""
    inputs = Inputs(spark, data_dir)
    inserts = inputs.changes(*_ENGAGEMENT_TABLES.values()).where(
        (F.col("type") == "insert") & field("id").isNotNull()
    )
    facts = latest(
        inserts.select("table", "msg_id", *fields("id", "sku_id", "appraise")),
        ["table", "id"],
        ["msg_id"],
    )
    events = facts.unionByName(
        inputs.product_views().select("sku_id"), allowMissingColumns=True
    )
    is_good_review = F.when(
        F.col("table") == "comment_info", F.col("appraise").eqNullSafe(GOOD_REVIEW)
    )
    counts = (
        events.dropna(subset="sku_id")
        .groupBy("sku_id")
        .agg(
            F.count_if(F.col("table").isNull()).alias("view_ct"),
            *(
                F.count_if(F.col("table") == table).alias(name)
                for name, table in _ENGAGEMENT_TABLES.items()
            ),
            F.avg(is_good_review.cast("int")).alias("good_rate"),
        )
    )
    return enrich(counts, [PRODUCT], inputs.stored).select(
        "sku_id", "sku_name", "view_ct", *_ENGAGEMENT_TABLES, "good_rate"
    )
