"""Tests for multi-job pipelines, checked against hand-computed results across restarts."""

from datetime import date

from tallyhouse import Inputs
from tallyhouse.plans.customers.profiles import CustomerProfiles
from tallyhouse.plans.customers.windows import RegistrationWindows
from tallyhouse.plans.dashboard.daily import PAGE_SUMMARIES, Dashboard
from tallyhouse.plans.intake.gaps import cdc_gap_audit
from tallyhouse.streaming.launcher import catch_up
from tests.support.compare import assert_rows_equal
from tests.support.shop import SECONDS_PER_DAY, clock

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


def test_profiles_reflect_level_updates_and_facts_reassigned_to_another_customer(
    spark, shop
):
    def refresh_profiles():
        shop.deliver()
        job = CustomerProfiles(shop.warehouse(spark))
        catch_up([job])
        return job.result()

    shop.rule("r", "user_info", "ALL", "dim_user_info", "dim", "id,user_level")
    shop.change(0, "user_info", id=3, user_level=1)
    shop.order(0, 1, "10.00", user_id=1)
    for offset in (5, 6):
        shop.change(offset, "payment_info", order_id=1, payment_type="1101")
        shop.view(offset, common={"uid": 2})
    empty_order_stats = (0, None, None, 0, 0, 0)
    assert_rows_equal(
        refresh_profiles(),
        [
            ("1", None, 0, None, 1, FIRST, FIRST, 10, 10, 0),
            ("2", None, 1, FIRST, *empty_order_stats),
            ("3", "1", 0, None, *empty_order_stats),
        ],
    )

    shop.change(SECONDS_PER_DAY, "user_info", "update", id=3, user_level=2)
    shop.order(SECONDS_PER_DAY, 1, "4.00", user_id=2)
    shop.view(SECONDS_PER_DAY, common={"uid": 2})
    assert_rows_equal(
        refresh_profiles(),
        [
            ("2", None, 2, SECOND, 1, SECOND, SECOND, 4, 0, 0),
            ("3", "2", 0, None, *empty_order_stats),
        ],
    )


def test_audience_metrics_use_split_log_and_routed_registrations(spark, shop):
    shop.rule("r", "user_info", "insert", "dwd_user_register", "dwd", "id,create_time")
    warehouse = shop.warehouse(spark, split_page_views=True)
    for offset in (60, 0):
        shop.view(offset, common={"uid": 1, "is_new": "1"}, during_time=7)
        shop.search(offset + 1, "red kettle", is_new="1")
        shop.change(offset, "user_info", id=offset, create_time=clock(offset))
        shop.deliver()
        catch_up(
            [
                *(job_cls(warehouse) for job_cls in PAGE_SUMMARIES),
                RegistrationWindows(warehouse, "dwd_user_register"),
            ]
        )
    assert_rows_equal(
        Dashboard(spark, warehouse.root, 20240301).audience(),
        [(20240301, 1, 1, 2, 4, 14, 1, 0, 1, 0, 4, 2)],
    )
    assert (shop.root / "log_split").exists() and not (
        shop.root / "page_view_facts"
    ).exists()


def test_day_without_sales_returns_only_null_gmv_panel(spark, shop):
    assert_rows_equal(
        Dashboard(spark, str(shop.root), 20240301).sales_panels(),
        [(20240301, "gmv", None, None, None)],
    )


def test_cdc_audit_detects_gaps_and_ignores_duplicates_reordering_and_null_fields(
    spark, shop
):
    shop.change(0, "cart_info", "update", {"n": 1, "note": None}, id=1, n=2, note="new")
    shop.change(0, "cart_info", id=1, n=1)
    shop.change(1, "cart_info", "update", {"n": 2}, id=1, n=3, note="new", unused=None)
    pre_gap_msg_id = shop.change(
        2, "cart_info", "update", {"n": 3}, id=1, n=4, note="new"
    )
    shop.change(2, "cart_info", "update", {"n": 3}, note="new", n="4", id=1)
    delete_msg_id = shop.change(3, "cart_info", "delete", id=1, n=5)
    post_delete_msg_id = shop.change(4, "cart_info", "update", id=1, n=5)
    orphan_msg_id = shop.change(
        4, "ware_stock", "update", {"stock": 2}, sku_id=1, stock=1
    )
    shop.deliver()
    assert_rows_equal(
        cdc_gap_audit(spark, shop.folder),
        [
            (delete_msg_id, "cart_info", "1", "mismatch", pre_gap_msg_id, 2),
            (post_delete_msg_id, "cart_info", "1", "after_delete", delete_msg_id, None),
            (orphan_msg_id, "ware_stock", "1", "no_history", None, None),
        ],
    )


def test_only_strings_and_integers_are_valid_device_ids(spark, shop):
    for mid in ("", "1.5", 7, 1.5, 2.0, 1e30, True):
        shop.view(0, common={"mid": mid})
    shop.deliver()
    inputs = Inputs(spark, shop.folder)
    assert_rows_equal(
        inputs.log_records().select("common.mid"), [("",), ("1.5",), ("7",)]
    )
    assert_rows_equal(
        inputs.checked_logs().groupBy("verdict").count(), [("ok", 3), ("no_device", 4)]
    )
