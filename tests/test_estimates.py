"""Tests that sketch estimates stay within their documented error bounds."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse import Warehouse
from tallyhouse.plans.intake.delays import arrival_delay_quantiles
from tallyhouse.plans.search.frequent import FrequentPhrases, frequent_search_phrases
from tallyhouse.plans.traffic.quality import page_duration_quantiles
from tallyhouse.plans.traffic.reach import (
    VisitorSketches,
    approx_rolling_visitors,
    estimate_visitors_between,
)
from tests.support.brute_force import is_quantile
from tests.support.compare import query_reference_rows
from tests.support.shop import BASE_EPOCH_SECONDS


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory) -> str:
    """Write synthetic search logs with high enough cardinality to force the sketches to approximate."""
    output_dir = tmp_path_factory.mktemp("busy")
    row_id = F.col("id")
    phrase = F.when(row_id % 1000 < 45, F.floor(F.sqrt(row_id % 1000))).otherwise(
        row_id + 1000
    )
    record = F.format_string(
        '{"common":{"mid":"m%d"},"ts":%d,'
        '"page":{"last_page_id":"home","item_type":"keyword","item":"%d","during_time":%d}}',
        row_id % 200_003,
        BASE_EPOCH_SECONDS * 1000 + row_id * 1500,
        phrase,
        F.pmod(F.xxhash64(row_id), F.lit(10**7)),
    )
    messages_df = spark.range(600_000).select(
        row_id.alias("msg_id"),
        F.current_timestamp().alias("msg_time"),
        record.alias("msg_value"),
    )
    messages_df.write.parquet(str(output_dir / "ods_log.parquet"))
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "busy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_rolling_visitors(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in query_reference_rows(data_dir, "exact_rolling_visitors")
    }
    estimated = {
        row[:2]: row[2:] for row in approx_rolling_visitors(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, (views, *visitors) in exact.items():
        assert estimated[key] == (
            views,
            *(pytest.approx(count, rel=0.05, abs=2) for count in visitors),
        )


def test_sketches_estimate_visitors_for_arbitrary_date_range(spark, sample_dir):
    sketches_df = VisitorSketches.run_once(spark, sample_dir).result()
    estimated = estimate_visitors_between(
        sketches_df, date(2024, 2, 25), date(2024, 3, 5)
    ).collect()
    date_range_sql = "where day between '2024-02-25' and '2024-03-05' group by ch"
    exact = dict(
        query_reference_rows(
            sample_dir, "page_views", "ch, count(distinct mid)", date_range_sql
        )
    )
    assert {row.ch: row.uv for row in estimated} == pytest.approx(
        exact, rel=0.05, abs=2
    )


def test_page_duration_quantiles(spark, data_dir):
    groups = query_reference_rows(
        data_dir,
        "page_views",
        "day, page_id, list(during_time)",
        "where during_time is not null group by all",
    )
    estimated = {
        row[:2]: row for row in page_duration_quantiles(spark, data_dir).collect()
    }
    assert len(estimated) == len(groups)
    for day, page_id, durations in groups:
        row = estimated[day, page_id]
        assert row.view_ct == len(durations) and row.p50 <= row.p90 <= row.p99
        assert all(
            is_quantile(row[f"p{percentile}"], durations, percentile / 100, 0.005)
            for percentile in (50, 90, 99)
        )


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"], indirect=True)
def test_arrival_delay_quantiles(spark, data_dir):
    groups = query_reference_rows(
        data_dir, "arrival_delays", "topic, day, list(delay)", "group by all"
    )
    estimated = {
        row[:2]: row for row in arrival_delay_quantiles(spark, data_dir).collect()
    }
    assert len(estimated) == len(groups)
    for topic, day, delays in groups:
        row = estimated[topic, day]
        assert row[2:5] == (
            len(delays),
            sum(delay > 3000 for delay in delays),
            max(delays),
        )
        assert is_quantile(row.p50, delays, 0.5, 0.001) and is_quantile(
            row.p99, delays, 0.99, 0.001
        )


def test_frequent_phrases(spark, data_dir):
    exact = dict(query_reference_rows(data_dir, "exact_phrase_counts"))
    total = sum(exact.values())
    estimated = frequent_search_phrases(spark, data_dir).collect()
    frequent = {phrase for phrase, count in exact.items() if count >= 0.005 * total}
    assert frequent and frequent <= {row.phrase for row in estimated}
    for row in estimated:
        assert row.total_ct == total and exact[row.phrase] >= 0.004 * total
        assert abs(row.search_ct - exact[row.phrase]) <= 0.001 * total


def test_phrase_state_does_not_grow_with_distinct_phrases(spark, busy_dir):
    query = FrequentPhrases(Warehouse.scratch(spark, busy_dir)).start()
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 64
