"""End-to-end job examples and checks on the output that jobs write to disk."""

import gzip
import json
import time
from datetime import UTC, datetime
from pathlib import Path

from tallyhouse import Inputs, Warehouse
from tallyhouse.plans.customers.windows import RegistrationWindows
from tallyhouse.plans.dashboard.daily import Dashboard
from tallyhouse.plans.intake.redelivery import RECENT_DIGESTS, RedeliveryDedupe
from tallyhouse.plans.intake.routing import RoutingOnArrival
from tallyhouse.plans.logs.split import LogSplit
from tallyhouse.plans.sales.changelog import LineDeltas
from tallyhouse.plans.sales.ticker import SalesTicker
from tallyhouse.plans.sales.windows import ProductSalesWindows
from tallyhouse.plans.trade.carts import CartAdds
from tallyhouse.plans.trade.windows import OrderLineProvinceWindows, OrderLineWindows
from tallyhouse.plans.traffic.recovery import DailyTraffic
from tallyhouse.plans.traffic.windows import TrafficWindows
from tallyhouse.sources.inputs import STORED_DIMENSIONS
from tallyhouse.streaming.launcher import catch_up
from tests.support.compare import assert_rows_equal
from tests.support.shop import SECONDS_PER_DAY, BASE_EPOCH_SECONDS, clock


def get_file_mtimes(directory: Path, pattern: str = "**/*.parquet") -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.glob(pattern)}


def read_json_lines(shop, job, table: str) -> list[dict]:
    files = (shop.root / job.name / "tables" / table).glob("*/part-*")
    return [
        json.loads(line)
        for path in files
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]


def test_cart_quantity_increase_emits_delta(spark, shop):
    shop.change(0, "cart_info", id=1, sku_num=2, source_type="2401")
    shop.change(
        1, "cart_info", "update", {"sku_num": 2}, id=1, sku_num=6, source_type="2409"
    )
    shop.change(2, "cart_info", "update", {"sku_num": 6}, id=1, sku_num=5)
    facts = read_json_lines(shop, shop.run(spark, CartAdds), "dwd_trade_cart_add")
    assert [(fact["sku_num"], fact.get("source_type_name")) for fact in facts] == [
        (2, "search"),
        (4, None),
    ]


def test_log_split_records_match_output_schemas(spark, shop):
    common = {"mid": "m1", "is_new": "1", "undeclared": "kept"}
    ts = BASE_EPOCH_SECONDS * 1000
    page = {"page_id": "home", "during_time": 5, "item": None}
    err = {"error_code": 3, "msg": ',"ts":"1"'}
    array_fields = {
        "displays": [{"item": "9", "pos_id": 2}],
        "actions": [{"action_id": "like", "ts": 7}],
    }
    shop.log(0, common=common, start={"entry": "icon"}, err=err, **array_fields)
    shop.log(SECONDS_PER_DAY, common=common, page=page, err=err, **array_fields)
    job = shop.run(spark, LogSplit)

    corrected_common = {**common, "is_new": "0"}
    next_day_ts = ts + SECONDS_PER_DAY * 1000
    assert {
        name: [line["record"] for line in read_json_lines(shop, job, name)]
        for name in job.outputs()
    } == {
        "dwd_traffic_start": [
            {
                "common": common,
                "start": {"entry": "icon"},
                "err": err,
                **array_fields,
                "ts": ts,
            }
        ],
        "dwd_traffic_err": [
            {"common": corrected_common, "page": page, "err": err, "ts": next_day_ts}
        ],
        "dwd_traffic_page": [
            {"common": corrected_common, "page": page, "ts": next_day_ts}
        ],
        "dwd_traffic_display": [
            {"pos_id": 2, **corrected_common, "ts": next_day_ts, **page}
        ],
        "dwd_traffic_action": [
            {"action_id": "like", "ts": 7, **corrected_common, **page}
        ],
    }


def test_log_split_preserves_unknown_fields_and_value_types(spark, shop):
    extra_fields = {
        "open_ad_ms": 1200,
        "muted": True,
        "ratio": 1.5,
        "screen": {"size": [1, None]},
        "order": "7",
    }
    shop.log(0, start=extra_fields, experiment=extra_fields)
    shop.log(0, page=extra_fields, actions=[{"ts": "123"}], build=9)
    job = shop.run(spark, LogSplit)
    records = {
        name: [line["record"] for line in read_json_lines(shop, job, name)]
        for name in job.outputs()
    }
    envelope = {"common": {"mid": "m1"}, "ts": BASE_EPOCH_SECONDS * 1000}
    assert records["dwd_traffic_start"] == [
        {**envelope, "start": extra_fields, "experiment": extra_fields}
    ]
    assert records["dwd_traffic_page"] == [
        {**envelope, "page": extra_fields, "build": 9}
    ]
    assert records["dwd_traffic_action"] == [{"ts": "123", "mid": "m1", **extra_fields}]
    assert job.result().where("kind = 'action'").first().ts is None


def test_registration_windows_read_routed_facts(spark, shop):
    shop.rule("r", "user_info", "insert", "dwd_user_register", "dwd", "id,create_time")
    shop.change(0, "user_info", id=1, create_time=clock(6))
    shop.deliver()
    windows_df = (
        RegistrationWindows(shop.warehouse(spark), routed_table="dwd_user_register")
        .catch_up()
        .result()
    )
    assert_rows_equal(windows_df, [(clock(5), clock(10), 1)])


def test_dashboard_computes_sales_metrics_from_order_lines(spark, shop):
    for table, columns in STORED_DIMENSIONS.items():
        shop.rule(
            "r", table.removeprefix("dim_"), "ALL", table, "dim", ",".join(columns)
        )
    shop.order(0, 1, "10.00")
    shop.order(1, 2, "2.00")
    shop.deliver()
    catch_up(
        job_cls(shop.warehouse(spark))
        for job_cls in (OrderLineWindows, OrderLineProvinceWindows)
    )
    dashboard = Dashboard(spark, str(shop.root), 20240301)
    assert_rows_equal(dashboard.gmv(), [(20240301, 12)])
    assert_rows_equal(dashboard.gmv_by_spu(), [(20240301, "kitchen", 12)])
    assert_rows_equal(dashboard.gmv_by_trademark(), [(20240301, "Acme", 12)])
    assert_rows_equal(dashboard.orders_by_province(), [(20240301, "North", 12, 2)])
    assert (
        Dashboard(spark, str(shop.root), 20240301, sales_from="storefront")
        .gmv_by_spu()
        .isEmpty()
    )


def test_new_routing_rule_applies_without_restart(spark, shop):
    job = RoutingOnArrival(shop.warehouse(spark, live=True, trigger_seconds=0))
    query = job.start()
    try:
        for offset in (0, 10):
            shop.change(offset, "favor_info", id=offset, sku_id=1)
            shop.deliver()
            query.processAllAvailable()
            shop.rule(
                "c", "favor_info", "ALL", "dim_favor", "dim", "id", at=offset + 10
            )
    finally:
        query.stop()
    assert [
        (line["op_type"], line["data"])
        for line in read_json_lines(shop, job, "dim_favor")
    ] == [("insert", {"id": "10"})]


def test_dedupe_refreshes_ttl_on_duplicates_and_evicts_expired_digests(spark, shop):
    msg_ids = []
    for arrival, payload in (
        (0, "once"),
        (0, "again"),
        (600, "again"),
        (1200, "again"),
        (1800.001, "again"),
    ):
        msg_ids.append(shop.send("ods_log", payload, arrival=arrival))
        job = shop.run(spark, RedeliveryDedupe)
    assert_rows_equal(
        job.table().read().select("msg_id", "msg_value"),
        [(msg_ids[0], "once"), (msg_ids[1], "again"), (msg_ids[4], "again")],
    )
    assert job.handover(RECENT_DIGESTS).load().count() == 1


def test_stale_version_produces_zero_delta(spark, shop):
    for amount in ("100", "80"):
        shop.version(0, "1", split_total_amount=amount)
    stale_version = shop.pending["order_detail_changelog"].pop(0)
    shop.run(spark, LineDeltas)
    shop.pending["order_detail_changelog"].append(stale_version)
    assert_rows_equal(
        shop.run(spark, LineDeltas).result().select("order_amount"), [(80,), (0,)]
    )


def test_late_version_rewrites_only_subsequent_totals_for_same_day(spark, shop):
    for line_id, offset in enumerate((0, 120, SECONDS_PER_DAY)):
        shop.version(offset, str(line_id), split_total_amount="10")
    shop.run(spark, SalesTicker)
    shop.version(60, "late", split_total_amount="1")
    totals_table = shop.run(spark, SalesTicker).table()
    assert_rows_equal(
        totals_table.batch(1).select("stt", "running_amount"),
        [(clock(60), 11), (clock(120), 21)],
    )


def test_resumed_job_reads_incrementally_and_reassigns_visitor_to_earlier_window(
    spark, shop
):
    for _ in range(3):
        shop.view(100, common={"is_new": "1"})
    shop.run(spark, TrafficWindows)
    shop.view(50, common={"is_new": "1"})
    shop.deliver()
    for job_cls in (*TrafficWindows.needs, TrafficWindows):
        query = job_cls(shop.warehouse(spark)).start()
        query.awaitTermination()
        assert query.lastProgress.batchId == 1
    assert TrafficWindows.needs[0](shop.warehouse(spark)).table().batch(1).count() == 1
    windows_df = TrafficWindows(shop.warehouse(spark)).result()
    assert_rows_equal(
        windows_df.select("stt", "uv_ct", "pv_ct"),
        [(clock(50), 1, 1), (clock(100), 0, 3)],
    )


def test_backlog_is_committed_in_bounded_batches(spark, shop):
    for amount in ("100", "80", "95"):
        shop.version(0, "1", split_total_amount=amount)
        shop.deliver()
        time.sleep(0.01)
    warehouse = Warehouse(Inputs(spark, shop.folder, batch_bytes=1), str(shop.root))
    deltas_table = LineDeltas(warehouse).catch_up().table()
    assert [
        deltas_table.batch(batch_id).first().order_amount for batch_id in range(3)
    ] == [100, -20, 15]


def test_rerunning_all_layers_is_idempotent(spark, shop):
    shop.rule("r", "sku_info", "ALL", "dim_sku_info", "dim", "id,sku_name")
    shop.change(0, "sku_info", "update", id=1, sku_name="renamed")
    shop.order(0, 1)
    assert_rows_equal(
        shop.run(spark, OrderLineWindows).result().select("sku_name", "order_amount"),
        [("renamed", 10)],
    )
    mtimes_before = get_file_mtimes(shop.root)
    OrderLineWindows(shop.warehouse(spark)).catch_up()
    assert get_file_mtimes(shop.root) == mtimes_before


def test_backfill_overwrites_only_affected_partitions_and_is_idempotent(
    spark, shop, tmp_path
):
    shop.view(0, "a")
    shop.view(SECONDS_PER_DAY, "a")
    first_late_id = shop.view(SECONDS_PER_DAY + 1, "a")
    shop.view(SECONDS_PER_DAY + 2, "b", common={"ch": "web"})
    shop.deliver()
    views_df = Inputs(spark, shop.folder).page_views()
    table = DailyTraffic(spark, str(tmp_path / "days"))
    table.first_load(views_df.where(views_df.msg_id < first_late_id))
    mtimes_before = get_file_mtimes(tmp_path / "days", "*/dt=20240301/*.parquet")
    for _ in range(2):
        table.backfill(views_df, views_df.where(views_df.msg_id >= first_late_id))
        assert (
            mtimes_before
            and get_file_mtimes(tmp_path / "days", "*/dt=20240301/*.parquet")
            == mtimes_before
        )
        assert_rows_equal(
            table.read(),
            [
                (20240301, None, 1, 1, 1, False),
                (20240302, None, 2, 1, 1, True),
                (20240302, "web", 1, 1, 0, True),
            ],
        )


def test_dashboard_prunes_partitions_by_day_and_defaults_to_today(spark, shop, capsys):
    now = datetime.now(UTC)
    shop.version(0, "1", sku_id="1", split_total_amount="7")
    shop.version(
        int(now.timestamp()) - BASE_EPOCH_SECONDS,
        "2",
        sku_id="2",
        split_total_amount="9",
    )
    root = shop.run(spark, ProductSalesWindows).warehouse.root

    assert_rows_equal(Dashboard(spark, root).gmv(), [(int(now.strftime("%Y%m%d")), 9)])
    assert_rows_equal(
        Dashboard(spark, root, 20240301).gmv_by_trademark(), [(20240301, "Acme", 7)]
    )
    Dashboard(spark, root, 20240301).gmv_by_spu().explain("formatted")
    assert (
        "= 20240301"
        in capsys.readouterr().out.partition("PartitionFilters")[2].splitlines()[0]
    )


def test_empty_day_has_null_gmv_and_zero_hourly_traffic(spark, shop):
    dashboard = Dashboard(spark, str(shop.root), 20200101)
    assert_rows_equal(dashboard.gmv(), [(20200101, None)])
    assert_rows_equal(
        dashboard.traffic_by_hour(), [(20200101, hour, 0, 0, 0) for hour in range(24)]
    )
    assert (
        dashboard.orders_by_province().isEmpty() and dashboard.keyword_cloud().isEmpty()
    )
