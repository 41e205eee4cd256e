"""Tests for ML models and graph algorithms, using brute-force references or holdout data."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse import Inputs
from tallyhouse.folders import materialize
from tallyhouse.plans.customers.identity import device_user_identity
from tallyhouse.plans.learning import (
    DEFAULT_HOLDOUT_START,
    cancellation,
    recommendations,
    segments,
)
from tallyhouse.plans.learning.browse_rank import sku_browse_rank
from tallyhouse.plans.learning.recommendations import recommend, sku_recommendations
from tests.support.brute_force import (
    area_under_roc,
    exact_page_rank,
    find_connected_components,
)
from tests.support.compare import assert_rows_equal, query_reference_rows
from tests.support.shop import SECONDS_PER_DAY


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_device_identity_matches_connected_components(spark, data_dir):
    device_user_pairs = query_reference_rows(
        data_dir, "log_records", "distinct mid, uid", "where mid <> 'mid_00000000'"
    )
    expected = []
    for component in find_connected_components(
        (("device", mid), ("device", mid) if uid is None else ("user", uid))
        for mid, uid in device_user_pairs
    ):
        devices = [node_id for node_type, node_id in component if node_type == "device"]
        expected += [
            (mid, min(devices), len(devices), len(component) - len(devices))
            for mid in devices
        ]
    assert_rows_equal(device_user_identity(spark, data_dir), expected)


def test_browse_rank_matches_exact_page_rank(spark, data_dir):
    views = query_reference_rows(
        data_dir, "product_views", "mid, ts, sku_id", "order by mid, ts, msg_id"
    )
    edges = [
        (a[2], b[2], 1)
        for a, b in pairwise(views)
        if a[0] == b[0] and b[1] - a[1] <= 1_800_000 and a[2] != b[2]
    ]
    ranked_rows = sku_browse_rank(spark, data_dir).collect()
    expected_scores = exact_page_rank(sorted({view[2] for view in views}), edges)
    assert {row.sku_id: row.score for row in ranked_rows} == pytest.approx(
        expected_scores, rel=1e-3
    )
    assert +Counter({row.sku_id: row.in_moves for row in ranked_rows}) == Counter(
        edge[1] for edge in edges
    )


def test_cancellation_model_beats_amount_baseline_on_holdout(spark, large_dir):
    amounts = dict(
        query_reference_rows(
            large_dir, "placed_orders", "order_id, coalesce(total_amount, 0)::double"
        )
    )
    orders = cancellation.order_cancel_model(spark, large_dir).collect()
    holdout = [order for order in orders if order.is_test]
    scores = [order.score for order in holdout]
    labels = [order.cancelled for order in holdout]
    assert len(holdout) >= 1000
    assert area_under_roc(scores, labels) > area_under_roc(
        [amounts[order.order_id] for order in holdout], labels
    )
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.05)


def test_every_order_is_labeled_and_scored(spark, awkward_dir):
    cancelled_ids = {
        row[0]
        for row in query_reference_rows(
            awkward_dir, "timed_changes", "data['id']", "where status = '1003'"
        )
    }
    placed_orders = query_reference_rows(awkward_dir, "placed_orders", "order_id, ts")
    orders = cancellation.order_cancel_model(spark, awkward_dir).collect()
    assert all(0 <= order.score <= 1 for order in orders)
    assert_rows_equal(
        [order[:3] for order in orders],
        [
            (
                order_id,
                ts >= DEFAULT_HOLDOUT_START.timestamp(),
                order_id in cancelled_ids,
            )
            for order_id, ts in placed_orders
        ],
    )


def test_later_changes_do_not_leak_into_saved_model(spark, shop, tmp_path):
    def cancel_order(offset, order_id):
        shop.change(
            offset,
            "order_info",
            "update",
            {"order_status": "1001"},
            id=order_id,
            order_status="1003",
        )

    for order_id in range(20):
        shop.order(order_id * SECONDS_PER_DAY // 4, order_id, f"{order_id + 1}.00")
    cancel_order(SECONDS_PER_DAY + 60, 4)
    shop.deliver()
    cancellation.order_cancel_model(
        spark, shop.folder, model_path=str(tmp_path / "model")
    )

    for order_id in (1, 15, 16):
        cancel_order(5 * SECONDS_PER_DAY, order_id)
    shop.change(SECONDS_PER_DAY + 6, "order_detail_coupon", order_id=4)
    shop.order(6 * SECONDS_PER_DAY, 99)
    shop.deliver()
    saved_model_scores_df = cancellation.score(
        str(tmp_path / "model"),
        cancellation.build_order_features(Inputs(spark, shop.folder)),
    )
    retrained_scores_df = cancellation.order_cancel_model(spark, shop.folder)
    assert dict(
        retrained_scores_df.select("order_id", "score").collect()
    ) == pytest.approx(
        dict(saved_model_scores_df.select("order_id", "score").collect())
    )


def get_viewed_products(data_dir: str, comparison_op: str) -> dict[str, set[str]]:
    view_filter = "page_id = 'good_detail' and uid is not null and item is not null"
    clauses = f"where {view_filter} and day {comparison_op} '2024-03-04' group by uid"
    return {
        user: set(items)
        for user, items in query_reference_rows(
            data_dir, "page_views", "uid, list(item)", clauses
        )
    }


def get_validated_recommendations(spark, data_dir: str) -> dict[str, list]:
    train_views = get_viewed_products(data_dir, "<")
    all_skus = set().union(*train_views.values())
    recs_by_user = defaultdict(list)
    for row in sorted(sku_recommendations(spark, data_dir).collect()):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() <= train_views.keys()
    for user, viewed_skus in train_views.items():
        rows = recs_by_user[user]
        assert [row.place for row in rows] == list(
            range(1, 1 + min(10, len(all_skus) - len(viewed_skus)))
        )
        assert len({row.sku_id for row in rows} & all_skus - viewed_skus) == len(rows)
        assert all(prev.score >= curr.score for prev, curr in pairwise(rows))
    return recs_by_user


def test_recommendations_are_limited_to_remaining_unseen_products(spark, awkward_dir):
    assert any(
        len(rows) < 10
        for rows in get_validated_recommendations(spark, awkward_dir).values()
    )


def test_recommendation_hit_rate_is_at_least_popularity_baseline(spark, large_dir):
    train_views = get_viewed_products(large_dir, "<")
    holdout_views = get_viewed_products(large_dir, ">=")
    viewer_counts = Counter(item for items in train_views.values() for item in items)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    recs_by_user = get_validated_recommendations(spark, large_dir)
    returning_users = train_views.keys() & holdout_views.keys()
    hits = sum(
        any(row.sku_id in holdout_views[user] for row in recs_by_user[user])
        for user in returning_users
    )
    baseline_hits = sum(
        bool(
            holdout_views[user].intersection(
                [item for item in popular_items if item not in train_views[user]][:10]
            )
        )
        for user in returning_users
    )
    assert hits >= baseline_hits


def test_recommendations_use_full_view_history(spark):
    niche_views = [
        (f"{category} fan {i}", f"{category} {item}")
        for category in ("tea", "ski")
        for i in range(30)
        for item in "ab"
    ]
    shared_views = [
        (user, f"common {item}") for user in ("one", "two") for item in range(20)
    ] * 2
    views_df = spark.createDataFrame(
        [*niche_views, *shared_views, ("one", "tea a"), ("two", "ski a")],
        ["user_id", "sku_id"],
    )
    top_recs_df = (
        recommend(views_df, places=1)
        .where("user_id in ('one', 'two')")
        .select("user_id", "sku_id")
    )
    assert_rows_equal(top_recs_df, [("one", "tea b"), ("two", "ski b")])


def test_recommend_does_not_broadcast_tables_that_scale_with_users_or_products(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.collect()
        df.explain()
        return materialize(df)

    monkeypatch.setattr(recommendations, "materialize", explain_and_materialize)
    views_df = spark.range(200).selectExpr(
        "string(id % 41) as user_id", "string(id % 23) as sku_id"
    )
    assert explain_and_materialize(recommend(views_df)).count() == 41 * 10
    broadcast_keys = re.findall(r"BroadcastHashJoin \[(.*?)\]", capsys.readouterr().out)
    assert {
        name for keys in broadcast_keys for name in re.findall(r"(\w+)#", keys)
    } == {"taste"}


def test_buyer_segments_are_compact_and_reproducible_from_saved_model(
    spark, sample_dir, tmp_path
):
    buyers_df = segments.buyer_segments(spark, sample_dir, str(tmp_path / "model"))
    rows = buyers_df.collect()
    features = np.log1p(
        np.maximum(0, np.array([row[1:4] for row in rows], dtype=float))
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((features - features[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.95
    assert distances[labels, np.arange(len(rows))].sum() <= (features**2).sum() / 2
    assert_rows_equal(
        segments.assign_segments(str(tmp_path / "model"), buyers_df.drop("segment")),
        rows,
    )


def test_rfm_features_match_reference(spark, data_dir):
    recency_expr = "max(max(ts) // 86400) over () - max(ts) // 86400"
    rfm_columns = f"user_id, {recency_expr}, count(distinct order_id), sum(coalesce(split_total_amount, 0))"
    clauses = "where user_id is not null and order_id is not null and ts is not null group by user_id"
    assert_rows_equal(
        segments.buyer_segments(spark, data_dir).drop("segment"),
        query_reference_rows(data_dir, "changelog_latest", rfm_columns, clauses),
    )


def test_single_buyer_is_assigned_a_segment(spark, shop):
    shop.version(0, "1", user_id="u", order_id="o")
    shop.deliver()
    assert_rows_equal(segments.buyer_segments(spark, shop.folder), [("u", 0, 1, 0, 0)])


@pytest.mark.parametrize(
    "query",
    [
        device_user_identity,
        sku_browse_rank,
        cancellation.order_cancel_model,
        sku_recommendations,
        segments.buyer_segments,
    ],
)
def test_empty_input_returns_empty_result(spark, shop, query):
    shop.deliver()
    assert query(spark, shop.folder).isEmpty()
