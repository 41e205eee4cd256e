import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse import Inputs
from tallyhouse.operators.baskets import basket_pairs, frequent_pairs
from tallyhouse.operators.enrich import PRODUCT_CHAIN, enrich, count_missing_lookups
from tallyhouse.operators.graphs import connected_components, page_rank
from tallyhouse.operators.joins import join_aggregate, join_in_range
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.session import configured
from tests.support.brute_force import exact_page_rank, find_connected_components
from tests.support.compare import assert_rows_equal


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("limits", [(-5, 5), (0, 30), (0, 0)])
def test_range_join_returns_each_matching_pair_once(spark, limits):
    seconds = range(-130, 130)
    left_df, right_df = (
        spark.range(seconds.start, seconds.stop).select(
            F.col("id").alias(name), F.timestamp_seconds("id").alias(f"{name}_time")
        )
        for name in "ab"
    )
    joined_df = join_in_range(
        left_df, right_df, F.lit(True), ("a_time", "b_time"), limits
    )
    assert_rows_equal(
        joined_df.select("a", "b"),
        [(a, b) for a in seconds for b in seconds if limits[0] <= b - a <= limits[1]],
    )


def test_join_aggregate_uses_skew_join_for_hot_key(spark, capsys):
    skewed_df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"),
        F.xxhash64("id").alias("load"),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with configured(spark, skew_join_conf):
        joined_df = join_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        ).agg(F.max("load"), F.sum("count"))
        assert "skew=true" in get_executed_plan(joined_df, capsys)


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    top_df = top_per_group(
        spark.range(1000).withColumn("group", F.col("id") % 2),
        ["group"],
        [F.desc("id")],
        2,
    )
    assert_rows_equal(top_df, [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])
    assert "Partial" in get_executed_plan(top_df, capsys)


def test_enrich_applies_missing_dimension_policy(spark, shop):
    lines_df = spark.createDataFrame([("1",), ("2",), ("2",)], "sku_id string")

    def enrich_lines(policy):
        return enrich(
            lines_df, PRODUCT_CHAIN, Inputs(spark, shop.folder).stored, policy
        )

    assert_rows_equal(
        enrich_lines("keep").select("category2_name", "category1_name"),
        [("cooking", "home"), *[("phones", None)] * 2],
    )
    assert_rows_equal(
        count_missing_lookups(enrich_lines("keep")), [("dim_base_category1", "9", 2)]
    )
    assert_rows_equal(enrich_lines("drop").select("sku_id"), [("1",)])
    with pytest.raises(SparkRuntimeException, match="dim_base_category1"):
        enrich_lines("fail").select("sku_id").collect()
    with pytest.raises(ValueError, match="on_missing"):
        enrich_lines("ignore")


@pytest.mark.parametrize("min_count", [1, 3, 5])
def test_frequent_pairs_match_brute_force_counts(spark, min_count):
    rng = random.Random(min_count)
    baskets = [
        sorted(rng.sample(range(25), rng.choice([1, 2, 2, 3, 6, 20])))
        for _ in range(30)
    ]
    basket_items_df = spark.createDataFrame(
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
        ["basket", "item"],
    )
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert_rows_equal(
        frequent_pairs(basket_items_df, min_count),
        [(*pair, count) for pair, count in counts.items() if count >= min_count],
    )


def test_frequent_pairs_avoids_pair_explosion_for_oversized_baskets(spark):
    items_df = spark.range(100_000).toDF("item")
    large_baskets_df = items_df.withColumn("basket", F.explode(F.lit([-1, -2])))
    small_baskets_df = items_df.withColumn("basket", F.floor(F.col("item") / 2))
    assert_rows_equal(
        frequent_pairs(large_baskets_df.unionByName(small_baskets_df), 3)
        .groupBy("pair_count")
        .count(),
        [(3, 50_000)],
    )


def test_large_basket_pairs_are_distributed_across_partitions(spark):
    basket_items_df = spark.range(900).selectExpr(
        "id as item", "explode(array(1, 2, 3)) as basket"
    )
    pairs_df = basket_pairs(basket_items_df.withColumn("size", F.lit(900)))
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 3 * 900 * 899 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
    assert_rows_equal(
        frequent_pairs(basket_items_df.where("item < 300"), 3)
        .groupBy("pair_count")
        .count(),
        [(3, 300 * 299 // 2)],
    )


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, 1001 + leaf) for leaf in range(300)
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(140)]
    components_df = connected_components(
        spark.createDataFrame(edges + edges[:9], ["a", "b"])
    )
    components = (
        components_df.groupBy("component")
        .agg(F.collect_list("node").alias("nodes"))
        .collect()
    )
    assert {
        frozenset(component.nodes) for component in components
    } == find_connected_components(edges)


def test_page_rank_is_within_tolerance_with_rank_sinks_and_dangling_nodes(spark):
    edges = [
        (0, 1, 1),
        (1, 0, 1),
        (2, 0, 5),
        (2, 3, 1),
        *((leaf, 2, 1) for leaf in range(5, 30)),
    ]
    scores_df = page_rank(
        spark.range(30).toDF("node"),
        spark.createDataFrame(edges, ["source", "target", "weight"]),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        exact_page_rank(list(range(30)), edges), rel=1e-3
    )


def test_graph_operators_handle_empty_input(spark):
    empty_df = spark.range(0)
    assert connected_components(empty_df.selectExpr("id as a", "id as b")).isEmpty()
    assert page_rank(
        empty_df.toDF("node"),
        empty_df.selectExpr("id as source", "id as target", "id as weight"),
    ).isEmpty()
