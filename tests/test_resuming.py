"""Test that jobs resumed after a stop or crash produce the same result as an uninterrupted run."""

import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse import Inputs, Warehouse
from tallyhouse.plans.catalog import JOBS
from tallyhouse.plans.traffic.reach import estimate_rolling_visitors
from tallyhouse.streaming.job import REJECTED, Job
from tallyhouse.streaming.launcher import catch_up, group_into_stages, launch
from tests.support.awkward import make_edge_case_shop
from tests.support.compare import (
    STATEMENTS,
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    query_reference_rows,
)
from tests.support.shop import clock

# join_state_expiry depends on wall-clock or arrival time, so it is tested separately.
JOB_NAMES = [name for name in JOBS if name != "join_state_expiry"]
# These results are approximate, differ in schema from their reference query, or use dimensions as of processing time.
CHECKED_SEPARATELY = {
    "log_validation",
    "cdc_validation",
    "cdc_table_mirror",
    "routed_facts",
    "route_by_live_config",
    "approx_rolling_visitors",
    "frequent_search_phrases",
    "order_line_window",
}


def crash_after_writing(jobs: list[Job]) -> None:
    """Fail each job after it fully writes its next batch, but before Spark commits the batch to the checkpoint."""
    original_run_batch = Job._run_batch

    def run_and_crash(job, batch_df, batch_id):
        original_run_batch(job, batch_df, batch_id)
        raise RuntimeError("crash made up for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Job, "_run_batch", run_and_crash)
        for stage in group_into_stages(jobs):
            for query in launch(stage, until_caught_up=True).values():
                with pytest.raises(
                    StreamingQueryException, match="crash made up for the test"
                ):
                    query.awaitTermination()


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    shop = make_edge_case_shop(tmp_path_factory.mktemp("resumed"), seed=2)
    warehouse = shop.warehouse(spark)
    for fraction, should_crash in ((1 / 3, False), (1 / 2, True), (1, False)):
        shop.deliver(fraction)
        (crash_after_writing if should_crash else catch_up)(
            [JOBS[name](warehouse) for name in JOB_NAMES]
        )
    return warehouse


@pytest.mark.parametrize(
    "name", [name for name in JOB_NAMES if name not in CHECKED_SEPARATELY]
)
def test_result_matches_reference_sql_after_restarts(warehouse, name):
    assert (
        assert_matches_sql(
            JOBS[name](warehouse).result(), warehouse.inputs.folder, STATEMENTS[name]
        )
        > 0
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("cdc_table_mirror", "msg_id, ts"),
        ("route_by_live_config", "msg_id, change_id, sink_table, op_type"),
    ],
)
def test_messages_are_written_exactly_once(warehouse, name, columns):
    written_df = JOBS[name](warehouse).result().select(*columns.split(", "))
    assert_rows_equal(
        written_df, query_reference_rows(warehouse.inputs.folder, name, columns)
    )


def test_routed_fields_are_written_exactly_once(warehouse):
    written_df = (
        JOBS["routed_facts"](warehouse)
        .result()
        .select("msg_id", "sink_table", F.explode("data"))
    )
    assert_rows_equal(
        written_df, query_reference_rows(warehouse.inputs.folder, "routed_facts")
    )


@pytest.mark.parametrize(
    ("name", "verdicts"),
    [
        ("log_validation", "log_validation"),
        ("log_split", "log_validation"),
        ("page_view_facts", "log_validation"),
        ("cdc_validation", "cdc_validation"),
        ("dim_sync", "cdc_validation"),
        ("routed_facts", "cdc_validation"),
    ],
)
def test_invalid_messages_are_reported_exactly_once(warehouse, name, verdicts):
    rejected_df = (
        JOBS[name](warehouse).report(REJECTED).read().select("msg_id", "verdict")
    )
    assert_rows_equal(
        rejected_df,
        query_reference_rows(
            warehouse.inputs.folder,
            verdicts,
            "msg_id, verdict",
            "where verdict <> 'ok'",
        ),
    )


def test_payment_is_retracted_with_order_line_regardless_of_batch_size(spark, shop):
    for order_time in (0, 60):
        shop.order(order_time, order_time)
        shop.change(
            order_time + 10, "payment_info", order_id=order_time, payment_type="1101"
        )
    shop.deliver()
    time.sleep(0.01)
    shop.change(600, "order_detail", id=0, order_id=0, source_type="2401")
    shop.deliver()
    for batch_bytes in (None, 1):
        batched_warehouse = Warehouse(
            Inputs(spark, shop.folder, batch_bytes=batch_bytes),
            str(shop.root / str(batch_bytes)),
        )
        assert_rows_equal(
            JOBS["payment_user_window"](batched_warehouse)
            .catch_up()
            .result()
            .drop("edt"),
            [(clock(70), 1, 1)],
        )
        assert_rows_equal(
            JOBS["trade_pay_detail"](batched_warehouse).result().select("order_id"),
            [("60",)],
        )


def test_alerts_are_not_duplicated(warehouse):
    alerts_df = (
        JOBS["unpaid_order_alerts"](warehouse)
        .table()
        .appended()
        .where("present")
        .select("order_id")
    )
    assert set(to_multiset(alerts_df).values()) == {1}


def test_updated_order_lines_are_counted_once_in_window_aggregates(warehouse):
    columns = [
        "stt",
        "sku_id",
        "original_amount",
        "activity_amount",
        "coupon_amount",
        "order_amount",
    ]
    windows_df = JOBS["order_line_window"](warehouse).result().select(*columns)
    assert_rows_equal(
        windows_df,
        query_reference_rows(
            warehouse.inputs.folder, "order_line_window", ", ".join(columns)
        ),
    )


def test_sketches_count_each_view_once(warehouse):
    rolling_visitors_df = estimate_rolling_visitors(
        JOBS["approx_rolling_visitors"](warehouse).result()
    )
    assert_rows_equal(
        rolling_visitors_df,
        query_reference_rows(warehouse.inputs.folder, "exact_rolling_visitors"),
    )
    phrases_df = JOBS["frequent_search_phrases"](warehouse).result().drop("total_ct")
    assert_rows_equal(
        phrases_df, query_reference_rows(warehouse.inputs.folder, "exact_phrase_counts")
    )
