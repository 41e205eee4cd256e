import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.dimensions.history import ProductHistory
from tallyhouse.plans.dimensions.schema_changes import (
    apply_schema_changes,
    copy_stored_dimensions,
)
from tallyhouse.plans.dimensions.sync import DimensionSync
from tallyhouse.plans.intake.mirror import TableMirror
from tallyhouse.plans.sales.windows import ProvinceSalesWindows
from tallyhouse.streaming.window_job import MISSING_DIMENSIONS
from tests.support.compare import assert_rows_equal
from tests.support.shop import BASE_EPOCH_SECONDS

PROVINCE_RULE = ("base_province", "ALL", "dim_base_province", "dim")


def test_running_sync_applies_row_and_rule_changes(spark, shop):
    warehouse = shop.warehouse(
        spark, live=True, trigger_seconds=0, synced_dimensions=True
    )
    shop.rule("r", *PROVINCE_RULE, "id,name")
    shop.rule("r", "coupon_info", "ALL", "dim_coupon_info", "dim", "id")
    query = DimensionSync(warehouse).start()
    try:
        assert warehouse.dimension("dim_base_province").count() == 3

        shop.rule("u", *PROVINCE_RULE, "id,name,area_code")
        shop.rule("d", "coupon_info", "ALL", "dim_coupon_info", "dim", "id")
        shop.change(0, "base_province", "update", id=2, name="South", area_code="222")
        shop.change(0, "base_province", "delete", id=1)
        shop.deliver()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        warehouse.dimension("dim_base_province"),
        [("1", "North", None), ("2", "South", "222"), ("3", None, None)],
    )
    assert list(DimensionSync(warehouse).outputs()) == ["dim_base_province"]


def test_dimensions_written_together_keep_separate_schemas(spark, shop):
    shop.rule("r", "coupon_info", "ALL", "dim_coupon_info", "dim", "id,name,sink_table")
    shop.rule(
        "r", "ware_stock", "ALL", "dim_ware_stock", "dim", "sku_id,Name,part", "sku_id"
    )
    for name in ("old", "new"):
        shop.change(0, "coupon_info", id=1, name=name, sink_table="a", part="b")
        shop.change(
            0, "ware_stock", sku_id=1, Name=name.upper(), sink_table="c", part="d"
        )
        tables = shop.run(spark, DimensionSync).outputs()
    assert_rows_equal(tables["dim_coupon_info"], [("1", "new", "a")])
    assert_rows_equal(tables["dim_ware_stock"], [("1", "NEW", "d")])


def test_schema_changes_preserve_values_without_restoring_dropped_column_data(
    spark, shop
):
    shop.rule("u", *PROVINCE_RULE, "name,id")
    shop.rule("u", *PROVINCE_RULE, "name,area_code,id")
    shop.rule("d", "spu_info", "ALL", "dim_spu_info", "dim", "id")
    warehouse = shop.warehouse(spark)
    store = warehouse.dimension_store()
    copy_stored_dimensions(warehouse.inputs, store)
    apply_schema_changes(store, warehouse.inputs.rule_history())
    assert_rows_equal(
        store.find("dim_base_province").read(),
        [("North", None, "1"), ("North", None, "2"), (None, None, "3")],
    )
    assert (
        store.find("dim_spu_info") is None
        and warehouse.inputs.stored("dim_spu_info").count() == 2
    )


def test_missing_dimension_rows_are_reported(spark, shop):
    shop.version(0, "1", province_id="9")
    job = shop.run(spark, ProvinceSalesWindows)
    assert_rows_equal(
        job.report(MISSING_DIMENSIONS).read(), [("dim_base_province", "9", 1)]
    )
    assert_rows_equal(
        job.result().select("province_id", "province_name"), [("9", None)]
    )


def test_strict_aggregation_fails_on_missing_dimension_row_and_resumes_once_added(
    spark, shop
):
    shop.version(0, "1", province_id="9", order_id="1", split_total_amount="5")
    with pytest.raises(StreamingQueryException, match="dim_base_province has no row 9"):
        shop.run(spark, ProvinceSalesWindows, fail_on_missing_dimension=True)

    shop.store("dim_base_province", [("9", "East", None)])
    job = shop.run(spark, ProvinceSalesWindows, fail_on_missing_dimension=True)
    assert_rows_equal(
        job.result().select("province_name", "order_count", "order_amount"),
        [("East", 1, 5)],
    )


def test_history_ignores_duplicates_and_removes_overwritten_versions(spark, shop):
    def apply_price_change(price: str) -> list[tuple]:
        shop.change(
            10, "sku_info", "update", id=1, sku_name="kettle", tm_id=1, price=price
        )
        versions_df = shop.run(spark, ProductHistory).result().where("sku_id = '1'")
        return sorted(
            map(
                tuple,
                versions_df.select(
                    "version", "price", "valid_from", "valid_to"
                ).collect(),
            )
        )

    assert (
        apply_price_change("99.00")
        == apply_price_change("99.00")
        == [
            (1, "120.00", None, BASE_EPOCH_SECONDS + 10),
            (2, "99.00", BASE_EPOCH_SECONDS + 10, None),
        ]
    )
    assert apply_price_change("120.00") == [(1, "120.00", None, None)]


def test_table_mirror_ignores_late_changes_to_updated_and_deleted_rows(spark, shop):
    def run_mirror():
        shop.deliver()
        return (
            TableMirror(shop.warehouse(spark), "ware_stock", "sku_id")
            .catch_up()
            .result()
            .select("pk", "data.stock")
        )

    shop.change(5, "ware_stock", "update", sku_id=1, stock=50)
    shop.change(5, "ware_stock", "delete", sku_id=2)
    assert_rows_equal(run_mirror(), [("1", "50")])
    for sku_id in (1, 2):
        shop.change(4, "ware_stock", "insert", sku_id=sku_id, stock=40)
    assert_rows_equal(run_mirror(), [("1", "50")])
