"""Tests for live jobs: watermarked windows that emit once, join state eviction and timeouts."""

import time
from dataclasses import replace

import pytest

from tallyhouse import Inputs
from tallyhouse.plans.catalog import JOBS
from tallyhouse.plans.customers.windows import LoginWindows, PayingUserWindows
from tallyhouse.plans.trade.early_lines import LinesWithBuyers
from tallyhouse.plans.trade.order_lines import OrderLines
from tallyhouse.plans.trade.orders import UnpaidOrderAlerts
from tallyhouse.plans.trade.settlements import PaidLines
from tallyhouse.plans.traffic.bounces import Bounces
from tallyhouse.plans.traffic.lateness import IdleSafeWindows, LateViewWindows
from tallyhouse.plans.traffic.windows import HomeDetailWindows
from tallyhouse.session import configured
from tallyhouse.streaming.launcher import catch_up, launch, stop, with_dependencies
from tests.support.awkward import make_edge_case_shop
from tests.support.compare import assert_rows_equal, to_multiset, query_reference_rows
from tests.support.shop import SECONDS_PER_DAY, BASE_EPOCH_SECONDS, clock

END_OFFSET_SECONDS = 40 * SECONDS_PER_DAY
WINDOW_JOBS = [name for name in JOBS if name.endswith("_window")]
EVENT_MATCHING_JOBS = [
    "trade_order_detail",
    "trade_cancel_detail",
    "trade_pay_detail",
    "trade_order_refund",
    "bounce_visits",
]


def send_all_event_types(shop, offset: int) -> None:
    shop.search(offset, "end")
    shop.view(offset, "end", common={"uid": "end"})
    shop.version(offset, f"end {offset}")
    shop.order(offset, offset)
    shop.change(offset, "payment_info", order_id=offset, payment_type="1101")
    shop.change(offset, "cart_info", user_id="end")
    shop.change(offset, "user_info", create_time=clock(offset))
    shop.change(
        offset,
        "order_refund_info",
        order_id=offset,
        refund_type="1501",
        refund_reason_type="1301",
    )
    shop.change(
        offset,
        "order_info",
        "update",
        {"order_status": "1002"},
        id=offset,
        order_status="1005",
    )


def count_state_rows(job) -> int:
    """Process all available input and return the number of rows in Spark's state store."""
    query = job.start(until_caught_up=True)
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


@pytest.fixture(scope="module", autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def live_warehouse(spark, tmp_path_factory):
    """Return a warehouse whose live jobs processed a backlog and later events that advance every watermark past it."""
    shop = make_edge_case_shop(tmp_path_factory.mktemp("live"), seed=3, size=400)
    for offset in (END_OFFSET_SECONDS, END_OFFSET_SECONDS + SECONDS_PER_DAY):
        send_all_event_types(shop, offset)
    shop.deliver()
    warehouse = shop.warehouse(spark, live=True, shared_page_views=True, join_salts=3)
    catch_up(JOBS[name](warehouse) for name in WINDOW_JOBS + EVENT_MATCHING_JOBS)
    return warehouse


@pytest.mark.parametrize("name", WINDOW_JOBS)
def test_closed_live_windows_match_batch_reference(live_warehouse, name):
    # Spark's watermark starts at the Unix epoch, so live jobs drop any earlier events.
    closed_filter = f"stt between '1970' and '{clock(END_OFFSET_SECONDS - 1)}'"
    expected = query_reference_rows(
        live_warehouse.inputs.folder, name, rest=f"where {closed_filter}"
    )
    assert expected
    assert_rows_equal(
        JOBS[name](live_warehouse).result().where(closed_filter), expected
    )


@pytest.mark.parametrize("name", EVENT_MATCHING_JOBS)
def test_live_joins_match_batch_reference(live_warehouse, name):
    ts_scale = 1000 if name == "bounce_visits" else 1
    expected = query_reference_rows(
        live_warehouse.inputs.folder,
        name,
        rest=f"where ts < {(BASE_EPOCH_SECONDS + END_OFFSET_SECONDS) * ts_scale}",
    )
    assert expected
    assert_rows_equal(
        JOBS[name](live_warehouse)
        .result()
        .where(f"ts < {(BASE_EPOCH_SECONDS + END_OFFSET_SECONDS) * ts_scale}"),
        expected,
    )


def test_window_emits_once_after_three_second_watermark_delay(spark, shop):
    def run_job():
        return shop.run(spark, HomeDetailWindows, live=True).table().appended()

    shop.view(1, "first")
    shop.view(7.999, "almost closes it")
    assert run_job().isEmpty()

    shop.view(2, "straggler")
    shop.view(8, "closes it")
    start_time = time.time()
    (window,) = run_job().collect()
    assert (window.stt, window.edt, window.home_uv_ct) == (clock(0), clock(5), 2)
    assert start_time <= window.ts / 1000 <= time.time()

    shop.view(3, "too late")
    shop.view(9, "first")
    shop.view(60, "closes the next")
    assert_rows_equal(
        run_job().select("stt", "home_uv_ct"), [(clock(0), 2), (clock(5), 2)]
    )
    assert HomeDetailWindows(shop.warehouse(spark)).dropped_rows() == {"late": 1}


def test_future_dated_view_is_dropped_without_advancing_watermark(spark, shop):
    def run_job():
        return shop.run(
            spark, HomeDetailWindows, live=True, window_seconds=1, disorder_seconds=0
        )

    shop.view(time.time() - BASE_EPOCH_SECONDS + 3650 * SECONDS_PER_DAY, "wrong clock")
    run_job()
    for mid in ("on time", "closes it"):
        time.sleep(1)
        shop.view(time.time() - BASE_EPOCH_SECONDS, mid)
        job = run_job()
    assert sum(window.home_uv_ct for window in job.result().collect()) == 1
    assert job.dropped_rows() == {"stamped_in_the_future": 1}


def test_window_duration_and_watermark_delay_are_configurable(spark, shop):
    for offset, mid in ((1, "a"), (59, "b"), (61, "c"), (149, "d")):
        shop.view(offset, mid)
    job = shop.run(
        spark, HomeDetailWindows, live=True, window_seconds=60, disorder_seconds=30
    )
    assert_rows_equal(job.result(), [(clock(0), clock(60), 2, 0)])


def test_last_login_state_is_retained_past_watermark(spark, shop):
    for day, users in ((0, "ab"), (7, "a"), (8, "b")):
        for user in users:
            shop.view(day * SECONDS_PER_DAY, common={"uid": user})
        shop.view(day * SECONDS_PER_DAY + 60, common={"uid": users[0]})
        job = shop.run(spark, LoginWindows, live=True)
    assert_rows_equal(
        job.result().drop("edt"),
        [
            (clock(0), 0, 2),
            (clock(7 * SECONDS_PER_DAY), 0, 1),
            (clock(8 * SECONDS_PER_DAY), 1, 1),
        ],
    )


def test_live_join_matches_across_restarts_and_evicts_expired_state(spark, shop):
    for order_id in range(1, 21):
        shop.order(0, order_id)
    shop.deliver()
    job = OrderLines(shop.warehouse(spark, live=True))
    assert count_state_rows(job) >= 40

    shop.change(5, "order_detail_activity", order_detail_id=1, activity_id=7)
    shop.change(600, "order_info", id=99)
    shop.deliver()
    # Only the latest order remains in state, replicated once per salt.
    assert count_state_rows(job) == job.settings.join_salts
    assert to_multiset(job.result().select("activity_id")) == {("7",): 1, (None,): 19}

    shop.change(1820, "payment_info", order_id=1, payment_type="1101")
    shop.change(1821, "payment_info", order_id=2, payment_type="1101")
    assert_rows_equal(
        shop.run(spark, PaidLines, live=True)
        .result()
        .select("order_id", "activity_id"),
        [("1", "7")],
    )


def test_live_order_lines_emit_in_event_time_order_to_avoid_late_data_downstream(
    spark, shop
):
    # The first order line waits for activity and coupon rows that never arrive; the others match immediately.
    shop.order(4, 4)
    for offset in (3600, 7200):
        shop.order(offset, offset)
        for table in ("order_detail_activity", "order_detail_coupon"):
            shop.change(offset, table, order_detail_id=offset)
    lines_table = shop.run(spark, OrderLines, live=True).table()
    batches = (
        sorted(
            line.ts - BASE_EPOCH_SECONDS
            for line in lines_table.appended(end_batch_id).collect()
        )
        for end_batch_id in range(1, 6)
    )
    assert {tuple(offsets) for offsets in batches} - {(), (4,)} == {(4, 3600)}


def test_unpaid_order_alert_fires_once_after_timeout(spark, shop):
    def run_alert_job():
        return [
            alert.order_id
            for alert in shop.run(spark, UnpaidOrderAlerts, live=True)
            .result()
            .collect()
        ]

    shop.order(0, 1)
    shop.order(0, 2)
    shop.order(1700, 3)
    assert run_alert_job() == []

    shop.change(1800, "payment_info", order_id=1)
    shop.change(1900, "payment_info", order_id=3)
    assert run_alert_job() == ["2"]

    shop.order(2000, 2)
    shop.change(9000, "payment_info", order_id=2)
    assert run_alert_job() == ["2"]


def test_bounce_is_emitted_on_timeout_for_inactive_device(spark, shop):
    shop.view(9, "leaves")
    shop.view(9, "stays")
    assert shop.run(spark, Bounces, live=True).result().isEmpty()

    shop.view(19, "stays", last_page_id="home")
    shop.view(60, "someone else")
    assert_rows_equal(
        shop.run(spark, Bounces, live=True).result().select("mid", "reason"),
        [("leaves", "timeout")],
    )


def test_late_views_do_not_update_closed_window(spark, shop):
    for batch_offsets in ((1, 7), (2, 8, 3), (4,)):
        for offset in batch_offsets:
            shop.view(offset)
        job = shop.run(spark, LateViewWindows)
    assert_rows_equal(job.table().appended(), [(clock(0), clock(5), 2)])
    assert_rows_equal(job.result().drop("edt"), [(clock(0), 2, 2), (clock(5), 2, 0)])


def test_idle_source_holds_windows_open_only_until_idle_timeout(spark, shop):
    start = int(time.time() - BASE_EPOCH_SECONDS) // 5 * 5 - 600
    shop.view(start, common={"ch": "web"})
    for offset in (1, 100, 200):
        shop.view(start + offset, common={"ch": "store"})
    assert (
        shop.run(spark, IdleSafeWindows, live=True, idle_seconds=3600)
        .result()
        .isEmpty()
    )

    shop.view(start + 2, common={"ch": "web"})
    closed_windows_df = shop.run(spark, IdleSafeWindows, live=True).result().drop("edt")
    assert_rows_equal(
        closed_windows_df,
        [(clock(start), 1, 2), (clock(start + 100), 1, 0), (clock(start + 200), 1, 0)],
    )


def test_heartbeats_flush_final_window_and_join_output(spark, shop):
    shop.view(1)
    shop.order(1, 1)
    assert (
        shop.run(spark, HomeDetailWindows, live=True, idle_seconds=20).result().count()
        == 1
    )
    assert shop.run(spark, OrderLines, live=True, idle_seconds=20).result().count() == 1


def run_until_row_count(job, row_count: int):
    """Run the job and its dependencies with no new input until it writes `row_count` rows or times out."""
    queries = launch(with_dependencies([job]))
    deadline = time.time() + 180
    try:
        while job.result().count() < row_count and time.time() < deadline:
            assert all(query.isActive for query in queries.values())
            time.sleep(1)
    finally:
        stop(queries.values())
    return job.result()


def test_running_job_closes_window_after_wall_clock_idle_timeout(spark, shop):
    shop.view(time.time() - BASE_EPOCH_SECONDS)
    shop.deliver()
    job = IdleSafeWindows(
        shop.warehouse(spark, live=True, idle_seconds=2, trigger_seconds=1)
    )
    assert_rows_equal(
        run_until_row_count(job, 1).select("app_pv_ct", "web_pv_ct"), [(1, 0)]
    )


def test_heartbeats_do_not_advance_watermark_past_backlog_or_upstream_job(spark, shop):
    for day in range(3):
        shop.order(day * SECONDS_PER_DAY, day)
        shop.change(
            day * SECONDS_PER_DAY + 10,
            "payment_info",
            order_id=day,
            payment_type="1101",
        )
        shop.view(day * SECONDS_PER_DAY)
        shop.deliver()
        time.sleep(0.01)
    warehouse = shop.warehouse(
        spark, live=True, idle_seconds=1, trigger_seconds=0, join_salts=1
    )
    warehouse = replace(warehouse, inputs=Inputs(spark, shop.folder, batch_bytes=1))
    assert IdleSafeWindows(warehouse).catch_up().result().count() == 3
    windows_df = run_until_row_count(PayingUserWindows(warehouse), 3)
    assert_rows_equal(
        windows_df.select("stt"),
        [(clock(day * SECONDS_PER_DAY + 10),) for day in range(3)],
    )


def test_payment_waiting_for_order_line_is_not_dropped_as_late(spark, shop):
    shop.order(0, 1, user_id=1)
    shop.order(100, 2, user_id=2)
    shop.change(102, "payment_info", order_id=2, payment_type="1101")
    shop.change(110, "payment_info", order_id=1, payment_type="1101")
    shop.run(spark, PayingUserWindows, live=True)
    for offset in (600, 1200):
        send_all_event_types(shop, offset)
    assert_rows_equal(
        shop.run(spark, PayingUserWindows, live=True).result().select("stt"),
        [(clock(100),), (clock(110),)],
    )


def test_backlog_replay_expires_state_by_arrival_time(spark, shop):
    for order_id, delay_seconds in ((1, 20), (2, 21)):
        shop.change(0, "order_info", id=order_id)
        shop.change(delay_seconds, "order_detail", id=order_id, order_id=order_id)
    assert_rows_equal(
        shop.run(spark, LinesWithBuyers).result().select("order_id"), [("1",)]
    )


def test_idle_state_expires_after_processing_time_ttl(spark, shop):
    def get_matched_order_ids(idle_seconds: int, subdir: str) -> list[str]:
        warehouse = shop.warehouse(spark, live=True)
        job = LinesWithBuyers(
            replace(warehouse, root=f"{warehouse.root}/{subdir}"), idle_seconds
        ).catch_up()
        return sorted(row.order_id for row in job.result().collect())

    shop.order(0, 1)
    shop.change(0, "order_info", id=2)
    shop.deliver()
    assert (
        get_matched_order_ids(1, "brief")
        == get_matched_order_ids(3600, "patient")
        == ["1"]
    )

    time.sleep(1.1)
    shop.change(0, "order_detail", id=2, order_id=2)
    shop.deliver()
    assert (
        get_matched_order_ids(1, "brief"),
        get_matched_order_ids(3600, "patient"),
    ) == (["1"], ["1", "2"])
