"""Tests that per-batch work scales with batch size and that a multi-batch backlog matches a single-batch run."""

import json
import random

from pyspark.sql import functions as F

from tallyhouse import Inputs
from tallyhouse.folders import Folder
from tallyhouse.operators import joins
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.logs.split import LogSplit, split_page_views, get_sink_table
from tallyhouse.plans.traffic.bounces import Bounces
from tallyhouse.plans.traffic.recovery import traffic_restart_recovery
from tallyhouse.plans.traffic.windows import TrafficWindows
from tallyhouse.sinks import tables
from tallyhouse.sinks.tables import StoredTable, Table
from tests.support.compare import STATEMENTS, assert_matches_sql, assert_rows_equal
from tests.support.shop import SECONDS_PER_DAY


def test_late_views_recompute_only_affected_bounces(spark, shop, monkeypatch):
    for device in range(200):
        shop.view(300, f"bystander {device}")
    continued_msg_id = shop.view(295, "continued")
    first_entry_msg_id = shop.view(290, "entered anew")
    shop.view(289.5, "too long ago")
    shop.view(305, "went on", last_page_id="home")
    shop.run(spark, Bounces)

    input_row_counts = []
    original_timeline_of = Timeline.of
    monkeypatch.setattr(
        Timeline,
        "of",
        lambda df, *args: input_row_counts.append(df.count())
        or original_timeline_of(df, *args),
    )
    for device in ("continued", "too long ago"):
        shop.view(300, device, last_page_id="home")
    second_entry_msg_id = shop.view(300, "entered anew")
    shop.view(295, "went on")
    job = shop.run(spark, Bounces)
    assert_matches_sql(job.result(), shop.folder, STATEMENTS["bounce_visits"])
    written_df = job.table().batch(1).select("msg_id", "reason")
    assert_rows_equal(
        written_df,
        [
            (continued_msg_id, None),
            (first_entry_msg_id, "new_entry"),
            (second_entry_msg_id, "timeout"),
        ],
    )
    assert input_row_counts[0] < 20


def test_large_key_lookup_prefilters_rows_before_join(spark, tmp_path, monkeypatch):
    def spy_having_keys(df, keys_df):
        join_input_counts.append(df.count())
        return joins.having_keys(df, keys_df)

    join_input_counts = []
    monkeypatch.setattr(tables, "having_keys", spy_having_keys)
    table = StoredTable(
        Folder(spark, tmp_path), Table("ids", "id string", key=("id",), clustered=True)
    )
    id_col = F.nullif("id", F.lit(0)).cast("string").alias("id")
    table.write(spark.range(500_000).select(id_col), 0)
    keys_df = spark.range(0, 500_000, 10).select(id_col)
    assert_rows_equal(table.read(keys=keys_df), keys_df)
    assert join_input_counts[0] < 60_000


def test_saturated_bloom_filter_has_no_false_negatives_across_key_types(spark):
    df = spark.range(-500, 500).selectExpr("id", "nullif(id % 3, 0) as kind")
    keys_df = df.where("id % 7 = 0").selectExpr("int(id) as id", "kind")
    for key_count in (0, 143):
        assert keys_df.exceptAll(
            joins.bloom_prefilter(df, keys_df, key_count)
        ).isEmpty()
    assert joins.bloom_prefilter(df, keys_df.limit(0), 0).isEmpty()


def test_multi_batch_recovery_replays_log_in_order(spark, shop, monkeypatch):
    for day in (-2, -1):
        # Pad the first file with synthetic data so that it takes longer to copy.
        padding = random.Random(0).randbytes(4_000_000 if day == -2 else 0).hex()
        shop.view(day * SECONDS_PER_DAY, common={"is_new": "1"}, filler=padding)
        shop.deliver()
    monkeypatch.setattr(Inputs, "batch_limit", lambda _: 1)
    assert_rows_equal(
        traffic_restart_recovery(spark, shop.folder),
        [(20240228, "1", 1, 1, 1, 0), (20240229, "0", 1, 1, 1, 0)],
    )


def test_log_split_passes_plain_records_through_and_serializes_others_as_single_lines(
    spark, shop
):
    plain_record = {"ts": 1, "page": {"page_id": "home"}, "common": {"mid": "m1"}}
    shop.send("ods_log", plain_record)
    shop.send("ods_log", json.dumps(plain_record, indent=1))
    shop.send(
        "ods_log",
        json.dumps({**plain_record, "err": {"error_code": 3}}).replace(
            "err", "\\u0065rr"
        ),
    )
    shop.send("ods_log", {**plain_record, "displays": None})
    shop.send("ods_log", {**plain_record, "page": "no object"})
    lines = sorted(
        row.value
        for row in shop.run(spark, LogSplit)
        .fan_out()
        .lines(get_sink_table("page"))
        .read()
        .collect()
    )
    assert [json.loads(line)["record"] for line in lines] == [plain_record] * 4
    assert json.dumps(plain_record) in lines[0]


def test_aggregations_cache_and_prefilter_split_page_records(spark, shop, monkeypatch):
    def spy_summarise(job, events_df, batch_id):
        cached_flags.append(events_df.is_cached)
        return original_summarise(job, events_df, batch_id)

    cached_flags = []
    original_summarise = TrafficWindows.summarise
    monkeypatch.setattr(TrafficWindows, "summarise", spy_summarise)
    shop.view(0)
    search_msg_id = shop.search(1, "kettle", uid={"not": "a text"})
    warehouse = shop.run(spark, TrafficWindows, split_page_views=True).warehouse
    assert cached_flags == [True]
    lines_df = LogSplit(warehouse).fan_out().lines(get_sink_table("page")).read()
    assert_rows_equal(
        split_page_views(lines_df, having=("keyword",)).select("msg_id", "uid"),
        [(search_msg_id, None)],
    )
