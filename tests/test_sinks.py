import json
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.folders import Folder, folder_name, create_temp_folder, table_name
from tallyhouse.plans.sales.changelog import CurrentLines
from tallyhouse.plans.trade.early_lines import LineActivityChangelog
from tallyhouse.plans.traffic.windows import HomeDetailWindows
from tallyhouse.session import configured
from tallyhouse.sinks import tables
from tallyhouse.sinks.external import ExternalSink, JdbcSink, to_kafka_records
from tallyhouse.sinks.fan_out import FanOutSink
from tallyhouse.sinks.handover import SnapshotState
from tallyhouse.sinks.tables import StoredTable, Table
from tests.support.compare import assert_rows_equal

KEYED_TABLE = Table(
    "keyed", "id bigint, at bigint, present boolean", key=("id",), version=("at",)
)
UNKEYED_TABLE = Table("plain", "id bigint")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "table")


def row(spark, **values):
    return spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def inject_rename_failures(
    monkeypatch, num_failures: int, after_moving: bool = False
) -> None:
    """Make the next `num_failures` renames raise a simulated storage error."""
    original_move = Folder.move_to
    failures = iter(range(num_failures))

    def flaky_move(source, target):
        should_fail = next(failures, None) is not None
        if after_moving or not should_fail:
            original_move(source, target)
        if should_fail:
            raise OSError("storage is unavailable")

    monkeypatch.setattr(Folder, "move_to", flaky_move)


def test_batch_writes_are_idempotent(spark, folder):
    table = StoredTable(folder, UNKEYED_TABLE)
    assert table.read().isEmpty()
    for batch_id, value in ((0, 1), (0, 2), (1, 3)):
        table.write(row(spark, id=value), batch_id)
    assert_rows_equal(table.read(), [(1,), (3,)])
    assert_rows_equal(table.read(before=1), [(1,)])


@pytest.mark.parametrize("after_moving", [False, True])
def test_failed_write_is_retried_three_times_without_duplicates(
    spark, folder, monkeypatch, after_moving
):
    inject_rename_failures(monkeypatch, 3, after_moving)
    StoredTable(folder, UNKEYED_TABLE).write(row(spark, id=1), 0)
    assert_rows_equal(StoredTable(folder, UNKEYED_TABLE).read(), [(1,)])
    assert [path.name for path in Path(folder.path).iterdir()] == ["part=batch_0"]


def test_write_raises_and_cleans_up_when_retries_are_exhausted(
    spark, folder, monkeypatch
):
    inject_rename_failures(monkeypatch, 4)
    with pytest.raises(OSError, match="unavailable"):
        StoredTable(folder, UNKEYED_TABLE).write(row(spark, id=1), 0)
    assert list(Path(folder.path).iterdir()) == []


def test_compaction_preserves_versions_deletes_and_change_stream(
    spark, folder, monkeypatch, tmp_path
):
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    table = StoredTable(folder, KEYED_TABLE)
    changes = {
        0: (1, 5, True),
        1: (2, 9, False),
        2: (1, 6, True),
        5: (2, 8, True),
        6: (3, 1, True),
        9: (1, 4, False),
    }
    for batch_id, (key, version, present) in changes.items():
        table.upsert(row(spark, id=key, at=version, present=present), batch_id)
    assert_rows_equal(table.read(), [(1, 6), (3, 1)])
    assert_rows_equal(table.read(keys=row(spark, id=3)), [(3, 1)])
    assert (
        len(folder.names()) - len(tables.list_superseded_parts(Folder(spark, tmp_path)))
        == 2
    )

    writer = table.stream().writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.trigger(availableNow=True).start(str(tmp_path / "copy")).awaitTermination()
    assert_rows_equal(spark.read.parquet(str(tmp_path / "copy")), changes.values())


def test_lookup_pushes_down_key_range_filter(spark, folder, capsys):
    table = StoredTable(folder, UNKEYED_TABLE)
    table.write(spark.range(100).union(row(spark, id=None)), 0)
    matched_df = table.read(
        keys=spark.createDataFrame([(9,), (12,), (None,)], "id bigint")
    )
    assert_rows_equal(matched_df, [(9,), (12,), (None,)])
    matched_df.explain("formatted")
    assert (
        "And(GreaterThanOrEqual(id,9),LessThanOrEqual(id,12))"
        in capsys.readouterr().out
    )


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and return the output row count of its only file scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_sparse_key_lookup_scan_stays_bounded_as_table_grows(spark, folder):
    table_spec = Table("devices", "id string", key=("id",), clustered=True)
    keys_df = spark.createDataFrame([("1",), ("99999",)], "id string")
    for num_rows in (100_000, 1_000_000):
        table = StoredTable(folder / str(num_rows), table_spec)
        table.write(spark.range(0, num_rows, 1, 1).selectExpr("cast(id as string)"), 0)
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            assert count_scanned_rows(table.read(keys=keys_df)) <= 60_000
        assert_rows_equal(table.read(keys=keys_df), keys_df)


def test_private_state_deletes_compacted_parts_from_current_run_only(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    StoredTable(folder, UNKEYED_TABLE, {}).write(row(spark, id=0), 0)
    resumed_table = StoredTable(folder, UNKEYED_TABLE, {})
    for batch_id in range(1, 5):
        resumed_table.write(row(spark, id=batch_id), batch_id)
    assert folder.names() == ["part=batch_0", "part=batch_4", "part=merged_0_3"]
    assert_rows_equal(resumed_table.read(), spark.range(5))


def test_fan_out_completes_partially_written_batch(spark, folder, monkeypatch):
    routed_df = spark.createDataFrame(
        [("a", '{"n":1}'), ("../b", '{"n":2}'), (None, '{"n":3}')],
        ["sink_table", "value"],
    )
    inject_rename_failures(monkeypatch, 1, after_moving=True)
    assert FanOutSink(folder).write(routed_df, 0) == ["", "../b", "a"]
    assert_rows_equal(FanOutSink(folder).read_all("n int"), [(1,), (2,), (3,)])
    assert [path.name for path in Path(folder.path).parent.iterdir()] == ["table"]


@pytest.mark.parametrize(
    "name", ["dim_sku_info", "", "..", "_hidden", "a/b", "50%", "云 *"]
)
def test_folder_name_is_reversible_path_safe_and_not_hidden(name):
    assert table_name(folder_name(name)) == name
    assert not set(folder_name(name)) & set("./* ") and not folder_name(
        name
    ).startswith("_")


def test_snapshot_state_deletes_old_snapshots_from_current_run_only(spark, folder):
    SnapshotState(folder, UNKEYED_TABLE, {}).save(row(spark, id=0), 0)
    resumed_state = SnapshotState(folder, UNKEYED_TABLE, {})
    for batch_id in (1, 2, 10):
        resumed_state.save(row(spark, id=batch_id), batch_id)
    assert (
        resumed_state.load().first().id,
        resumed_state.load(before=10).first().id,
    ) == (10, 2)
    assert [name.partition("-")[0] for name in folder.names()] == ["0", "10", "2"]


def test_temp_folder_is_created_in_shared_checkpoint_dir(spark):
    temp_folder = create_temp_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert temp_folder.exists() and str(Path(temp_folder.path).parent) in checkpoint_dir


class FakeKafkaTopics(ExternalSink):
    """Fake Kafka sink that collects records in memory."""

    def __init__(self, tables: str = "dwd_*"):
        self.tables = tables
        self.records = []

    def send(self, table, df):
        self.records += to_kafka_records(table, df).collect()


def test_keyed_tables_are_exported_as_upserts_and_tombstones(spark, shop):
    detail_sink = FakeKafkaTopics()
    summary_sink = FakeKafkaTopics("dws_*")
    shop.version(0, "7", sku_id="1")
    shop.run(spark, CurrentLines, copy_to=(detail_sink, summary_sink))
    shop.send("order_detail_changelog", None, "7")
    shop.run(spark, CurrentLines, copy_to=(detail_sink, summary_sink))
    upsert, tombstone = detail_sink.records
    assert (upsert.topic, upsert.key, json.loads(upsert.value)["sku_id"]) == (
        CurrentLines.output.name,
        "7",
        "1",
    )
    assert (tombstone.key, tombstone.value, summary_sink.records) == ("7", None, [])


def test_changelog_is_exported_in_order(spark, shop):
    sink = FakeKafkaTopics()
    shop.change(0, "order_detail", id=1, sku_id=2)
    shop.change(0, "order_detail_activity", order_detail_id=1, activity_id=3)
    shop.run(spark, LineActivityChangelog, copy_to=(sink,))
    order_line = {"id": "1", "sku_id": "2"}
    values = [record.value and json.loads(record.value) for record in sink.records]
    assert values == [
        {**order_line, "activity_id": None},
        None,
        {**order_line, "activity_id": "3"},
    ]


@dataclass(frozen=True)
class FlakyDatabase(JdbcSink):
    """Fake JDBC sink whose first write of each batch stores the rows and then raises a simulated error."""

    rows: list = field(default_factory=list)
    failed: set = field(default_factory=set)

    def execute(self, spark, statement):
        self.rows[:] = [
            record
            for record in self.rows
            if not statement.endswith(f"WHERE batch_id = {record.batch_id}")
        ]

    def send(self, table, df):
        self.rows.extend(df.collect())
        if new_batch_ids := {record.batch_id for record in self.rows} - self.failed:
            self.failed.update(new_batch_ids)
            raise OSError("connection lost")


def test_jdbc_sink_writes_each_batch_exactly_once_despite_mid_write_failures(
    spark, shop
):
    database = FlakyDatabase("jdbc:example://db.invalid")
    for device_ids in ("a", "bc"):
        for device_id in device_ids:
            shop.view(0, device_id)
        shop.run(spark, HomeDetailWindows, copy_to=(database,))
    assert [(window.batch_id, window.home_uv_ct) for window in database.rows] == [
        (0, 1),
        (1, 2),
    ]
    with pytest.raises(ValueError, match="plain table name"):
        database.withdrawal(Table("a; b", "id int"), 0)


def test_jdbc_sink_converts_names_to_snake_case_and_drops_skipped_columns(spark):
    # Dummy JDBC URL.
    sink = JdbcSink("jdbc:example://db.invalid")
    assert sink.shape(row(spark, skuId="1", dt=20240301)).columns == ["sku_id"]
    assert sink.writer_options(UNKEYED_TABLE) == {
        "url": sink.url,
        "dbtable": "plain",
        "batchsize": "1024",
    }
