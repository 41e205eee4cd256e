"""Exact co-occurrence counts of frequent item pairs in baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.folders import materialize
from tallyhouse.operators.joins import join_aggregate, repartition_for_fanout
from tallyhouse.operators.ranking import top_per_group

_BLOCK_ITEMS = 128


def basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate all pairs ``item`` < ``other`` within each basket, from (``basket``, ``item``, ``size``) rows.

    Baskets are split into blocks of items and shuffled by block pair, so large baskets are expanded across tasks.
    """
    num_blocks = F.ceil(F.col("size") / _BLOCK_ITEMS)
    item_blocks = basket_items.groupBy(
        "basket",
        num_blocks.alias("blocks"),
        F.pmod(F.xxhash64("item"), num_blocks).alias("block"),
    ).agg(F.collect_list("item").alias("items"))
    replicated = item_blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    keyed_blocks = replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    agg_exprs = (
        F.expr(f"max(items) filter (where block = {side}) as {side}_items")
        for side in ("low", "high")
    )
    block_pairs = (
        repartition_for_fanout(keyed_blocks, "basket", "low", "high")
        .groupBy("basket", "low", "high")
        .agg(*agg_exprs)
    )
    pairs = block_pairs.withColumn("one", F.explode("low_items")).withColumn(
        "two", F.explode("high_items")
    )
    return pairs.where("low < high or one < two").selectExpr(
        "least(one, two) as item", "greatest(one, two) as other"
    )


def frequent_pairs(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return pairs ``item`` < ``other`` with ``pair_count`` >= ``min_count``, given distinct (basket, item) rows.

    Uses prefix filtering (Chaudhuri et al., 2006) to avoid generating every pair. Each item's ``min_count - 1``
    largest baskets are excluded from candidate generation, since a frequent pair must still co-occur in one of the
    remaining baskets. An oversized basket therefore generates no candidates, and is only probed for candidates from
    smaller baskets.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .where(F.col("count") >= min_count)
        .select("item")
    )
    basket_items = join_aggregate(basket_items, frequent_items, "item", "left_semi")
    basket_sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    basket_items = materialize(
        join_aggregate(basket_items, basket_sizes, "basket", "inner")
    )

    largest_baskets = top_per_group(
        basket_items, ["item"], [F.desc("size"), "basket"], min_count - 1
    )
    excluded = materialize(largest_baskets.select("item", "basket"))
    remaining = basket_items.join(excluded, ["item", "basket"], "left_anti")
    candidates = (
        basket_pairs(remaining)
        .groupBy("item", "other")
        .agg(F.count("*").alias("pair_count"))
    )

    def probe_excluded_baskets(item_col: str, other_col: str) -> DataFrame:
        probes = candidates.join(excluded.toDF(item_col, "basket"), item_col)
        return probes.join(
            basket_items.select(F.col("item").alias(other_col), "basket"),
            [other_col, "basket"],
            "left_semi",
        )

    excluded_matches = probe_excluded_baskets("item", "other").unionByName(
        probe_excluded_baskets("other", "item")
    )
    pair_counts = (
        candidates.unionByName(excluded_matches, allowMissingColumns=True)
        .groupBy("item", "other")
        .agg(
            (F.max("pair_count") + F.size(F.collect_set("basket"))).alias("pair_count")
        )
    )
    return pair_counts.where(F.col("pair_count") >= min_count)
