"""Reports on the current order lines: by category, trademark, promotion and basket."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import materialize
from tallyhouse.functions.times import day_of
from tallyhouse.functions.values import money_sum, zero_if_null, ratio
from tallyhouse.operators.baskets import frequent_pairs
from tallyhouse.operators.enrich import CATEGORY2, CATEGORY3, PRODUCT, TRADEMARK, enrich
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.sources.inputs import Inputs

_CATEGORY_LOOKUPS = (PRODUCT, CATEGORY3, CATEGORY2)
_CATEGORY_LEVELS = ("category1_id", "category2_id", "category3_id")


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, distinct orders and distinct buyers by category level; ``depth`` 0 is the grand total."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.current_lines("sku_id", "order_id", "user_id", "split_total_amount")
    totals = (
        enrich(lines, _CATEGORY_LOOKUPS, inputs.stored)
        .rollup(*_CATEGORY_LEVELS)
        .agg(
            (len(_CATEGORY_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            money_sum("split_total_amount").alias("order_amount"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("user_id").alias("buyer_count"),
        )
    )
    return totals.select(
        "depth", *_CATEGORY_LEVELS, "order_amount", "order_count", "buyer_count"
    )


def top_skus_per_category(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top SKUs by order amount for each day and top-level category."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.current_lines(
        "sku_id", "ts", "split_total_amount", "sku_num"
    ).dropna(subset=["sku_id", "ts"])
    sales = lines.groupBy(day_of("ts").alias("day"), "sku_id").agg(
        money_sum("split_total_amount").alias("order_amount"),
        zero_if_null(F.sum("sku_num")).alias("quantity"),
    )
    enriched_sales = enrich(sales, _CATEGORY_LOOKUPS, inputs.stored)
    top_skus = top_per_group(
        enriched_sales,
        ["day", "category1_id"],
        [F.desc("order_amount"), "sku_id"],
        places,
    )
    return top_skus.select(
        "day", "category1_id", "place", "sku_id", "sku_name", "order_amount", "quantity"
    )


def trademark_repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each trademark's buyers who bought it in more than one order."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.current_lines("sku_id", "order_id", "user_id").dropna(
        subset=["order_id", "user_id"]
    )
    buyers = (
        enrich(lines, [PRODUCT], inputs.stored)
        .groupBy("trademark_id", "user_id")
        .agg((F.min("order_id") != F.max("order_id")).alias("came_back"))
    )
    counts = buyers.groupBy("trademark_id").agg(
        F.count("*").alias("buyer_count"),
        F.count_if("came_back").alias("repeat_buyer_count"),
    )
    return enrich(counts, [TRADEMARK], inputs.stored).select(
        "trademark_id",
        "trademark_name",
        "buyer_count",
        "repeat_buyer_count",
        ratio("repeat_buyer_count", "buyer_count").alias("repurchase_rate"),
    )


def promotion_subsidy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount as a share of the list price for each activity and coupon."""

    def build_promotion_struct(kind: str) -> Column:
        discount = F.col(f"split_{kind}_amount").alias("discount")
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("promotion_id"),
            discount,
        )

    lines = Inputs(spark, data_dir).current_lines(
        "order_id",
        "activity_id",
        "coupon_id",
        "split_original_amount",
        "split_activity_amount",
        "split_coupon_amount",
    )
    line_promotions = lines.select(
        "*",
        F.inline(
            F.array(
                build_promotion_struct("activity"), build_promotion_struct("coupon")
            )
        ),
    )
    totals = (
        line_promotions.dropna(subset="promotion_id")
        .groupBy("kind", "promotion_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            money_sum("split_original_amount").alias("original_amount"),
            money_sum("discount").alias("discount_amount"),
        )
    )
    return totals.withColumn(
        "subsidy_rate", ratio("discount_amount", "original_amount")
    )


def sku_basket_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return SKU pairs that co-occur in at least ``min_baskets`` orders, in both directions, with confidence and lift."""
    lines = Inputs(spark, data_dir).current_lines("order_id", "sku_id")
    basket_items = materialize(
        lines.select(F.col("order_id").alias("basket"), F.col("sku_id").alias("item"))
        .dropna()
        .distinct()
    )
    total_baskets = basket_items.select("basket").distinct().count()
    item_counts = basket_items.groupBy("item").count()

    both_directions = F.stack(F.lit(2), "item", "other", "other", "item").alias(
        "sku_id", "other_sku_id"
    )
    pairs = frequent_pairs(basket_items, min_baskets).select(
        both_directions, "pair_count"
    )
    pairs = join_aggregate(pairs, item_counts.toDF("sku_id", "own_baskets"), "sku_id")
    pairs = join_aggregate(
        pairs, item_counts.toDF("other_sku_id", "other_baskets"), "other_sku_id"
    )
    confidence = ratio("pair_count", "own_baskets")
    lift = ratio(confidence * total_baskets, "other_baskets")
    return pairs.select(
        "sku_id",
        "other_sku_id",
        "pair_count",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )
