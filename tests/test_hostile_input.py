"""Tests that no single malformed or extreme message can fail a job or report. All messages are synthetic."""

import json

import pytest

from tallyhouse.plans.catalog import JOBS, REPORTS
from tallyhouse.session import run_concurrently
from tallyhouse.streaming.launcher import catch_up
from tests.support.shop import BASE_EPOCH_SECONDS, Shop, clock

EXTREME_VALUES = (2**63 - 1, -(2**63), 10**13, 8 * 10**12, -1, 0)


def to_json_with_duplicate_keys(record: dict) -> str:
    """Serialize the record to JSON, duplicating the leading ``mid``, ``id`` or ``item`` field of test objects."""
    payload = json.dumps(record)
    for first_field in ('"mid": "m"', '"id": 1', '"item": "1"'):
        payload = payload.replace(f"{{{first_field}", f"{{{first_field}, {first_field}")
    return payload


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> Shop:
    shop = Shop(tmp_path_factory.mktemp("hostile"))
    shop.rule("r", "sku_info", "ALL", "dim_sku_info", "dim", "id,id,,price")
    shop.rule("r", "cart_info", "insert", "dwd_cart", "dwd", "id")
    tables = (
        "order_info",
        "order_detail",
        "payment_info",
        "order_refund_info",
        "cart_info",
        "user_info",
        "sku_info",
    )
    for extreme in EXTREME_VALUES * 2:
        for ts in (extreme, BASE_EPOCH_SECONDS):
            item = {"item": "1", "item_type": "sku_id", "order": extreme}
            page = {
                **item,
                "page_id": "good_detail",
                "last_page_id": "home",
                "during_time": extreme,
            }
            record = {
                "common": {"mid": "m", "uid": 1, "is_new": "0"},
                "page": page,
                "displays": [item],
                "ts": ts,
            }
            shop.send("ods_log", to_json_with_duplicate_keys(record))
            shop.send(
                "ods_log",
                {
                    "common": {"mid": str(ts)},
                    "start": {"loading_time": extreme},
                    "ts": ts,
                },
            )
            row = {
                **dict.fromkeys(("id", "order_id", "user_id", "sku_id"), 1),
                **dict.fromkeys(
                    ("order_price", "total_amount", "split_total_amount"),
                    "99999999999999.99",
                ),
                **{
                    "sku_num": extreme,
                    "create_time": extreme,
                    "price": "1e999999999",
                    "order_status": "1005",
                },
                **{
                    "source_type": "2401",
                    "payment_type": "1101",
                    "refund_type": "1501",
                    "refund_reason_type": "1301",
                },
            }
            shop.send(
                "order_detail_changelog",
                to_json_with_duplicate_keys({**row, "ts": ts}),
                str(extreme),
            )
            for table in tables:
                for change_type in ("insert", "update"):
                    change = {
                        "database": "shop",
                        "table": table,
                        "type": change_type,
                        "ts": ts,
                        "data": row,
                    }
                    shop.send(
                        "ods_db",
                        to_json_with_duplicate_keys(
                            {**change, "old": {"sku_num": -5, "order_status": "1001"}}
                        ),
                    )
    shop.view(0, "ordinary", during_time=7)
    shop.deliver()
    return shop


def test_all_jobs_tolerate_malformed_input(spark, shop):
    jobs = {name: job_type(shop.warehouse(spark)) for name, job_type in JOBS.items()}
    catch_up(jobs.values())
    run_concurrently(
        spark,
        lambda job: job.result().write.format("noop").mode("append").save(),
        jobs.values(),
    )
    valid_row = jobs["traffic_window"].result().where(f"stt = '{clock(0)}'").first()
    assert (valid_row.uv_ct, valid_row.dur_sum) == (1, 7)


def test_all_reports_tolerate_malformed_input(spark, shop):
    def capture_report_error(name: str) -> str | None:
        try:
            REPORTS[name](spark, shop.folder).write.format("noop").mode("append").save()
        except Exception as error:
            return f"{name}: {str(error)[:150]}"
        return None

    assert (
        list(filter(None, run_concurrently(spark, capture_report_error, REPORTS))) == []
    )
