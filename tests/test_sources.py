import json
from decimal import Decimal

import pytest

from tallyhouse import Inputs
from tallyhouse.operators.routing import get_active_rules
from tallyhouse.plans.intake.csv_lookup import CsvCodeLookup
from tallyhouse.sources.csv_records import CSV_DIALECT
from tallyhouse.sources.kafka import KafkaTopics, to_messages
from tallyhouse.sources.messages import decode_json, prefilter_messages
from tallyhouse.sources.store import JdbcTables, query_tables
from tests.support.compare import assert_rows_equal
from tests.support.shop import timestamp_at


def messages(spark, payloads):
    return spark.createDataFrame(
        [(payload,) for payload in payloads], "msg_value string"
    )


def decode_messages(spark, payloads) -> list:
    decoded_rows = decode_json(
        messages(spark, payloads), "n bigint, inner struct<id string>, s string"
    ).collect()
    return [
        row.body and (row.body.n, row.body.inner and row.body.inner.id, row.body.s)
        for row in decoded_rows
    ]


def test_decode_json_requires_single_well_formed_object(spark):
    # Synthetic payloads that are malformed or are not a single JSON object.
    invalid_payloads = [
        None,
        "",
        " ",
        "null",
        "42",
        '"ping"',
        "[]",
        '[{"n":1}]',
        '{"n":1',
        '{"n":1}}',
        '{"n":1} x',
        "{'n':1}",
    ]
    invalid_payloads += [
        '{"n":1}{"n":2}',
        '{"n":1},{"n":2}',
        '{"n":1}]}',
        '{"n":NaN}',
        '{"inner":{"id":tru},"n":1}',
        '{"n":1,}',
    ]
    assert decode_messages(spark, invalid_payloads) == [None] * len(invalid_payloads)


def test_decode_json_nulls_only_fields_with_type_mismatch(spark):
    cases = {
        ' {\n"s" : "\\u4e91", "n":1, "inner":{"id":7}, "other":[{}]} ': (1, "7", "云"),
        '{"n":"1","inner":[{"id":1}],"s":"kept"}': (None, None, "kept"),
        '{"n":1.0,"inner":"","s":"kept"}': (None, None, "kept"),
        '{"n":99999999999999999999,"S":"other case"}': (None, None, None),
        '{"n":1,"inner":{"id":{"a":1}},"s":false}': (1, None, None),
        '{"n":1,"inner":{"id":[7]},"s":"{true}"}': (1, None, "{true}"),
        '{"inner":{"id":"false"},"s":true}': (None, "false", None),
        "{}": (None, None, None),
    }
    assert decode_messages(spark, cases) == list(cases.values())


def test_prefilter_keeps_unicode_escaped_matches(spark):
    payloads = [
        '{"table":"cart_info"}',
        '{"table":"cart\\u005finfo"}',
        '{"table":"cart_info_old"}',
        None,
    ]
    assert [
        row.msg_value
        for row in prefilter_messages(messages(spark, payloads), "cart_info").collect()
    ] == payloads[:2]


def test_kafka_records_convert_to_messages_in_partition_order(spark):
    records_df = spark.createDataFrame(
        [
            (b"k", "云".encode(), 1, 5, timestamp_at(0)),
            (b"k", None, 1, 6, timestamp_at(1)),
            (None, b"{}", 2, 5, timestamp_at(0)),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    upsert, tombstone, other = to_messages(records_df).collect()
    assert (upsert.msg_key, upsert.msg_value, tombstone.msg_value) == ("k", "云", None)
    assert upsert.msg_id < tombstone.msg_id and other.msg_id not in (
        upsert.msg_id,
        tombstone.msg_id,
    )


def test_message_ids_follow_timestamp_order_across_skewed_partitions(spark):
    ordered_records = [
        (0, 5_000_000, 0),
        (1, 3, 1),
        (0, 5_000_001, 2),
        (0, 5_000_002, 2),
    ]
    records_df = spark.createDataFrame(
        [
            (None, None, partition, offset, timestamp_at(seconds))
            for partition, offset, seconds in ordered_records
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    message_ids = [message.msg_id for message in to_messages(records_df).collect()]
    assert message_ids == sorted(set(message_ids))


def test_external_source_options_request_committed_and_complete_data():
    # Dummy addresses and credentials.
    kafka = KafkaTopics("broker.invalid:9092", "latest")
    assert (
        kafka.reader_options("ods_db", streaming=True)["kafka.isolation.level"]
        == "read_committed"
    )
    assert kafka.reader_options("ods_db", streaming=True)["startingOffsets"] == "latest"
    assert (
        kafka.reader_options("ods_db", streaming=False)["startingOffsets"] == "earliest"
    )
    assert (
        kafka.reader_options("ods_db", streaming=True, batch_records=9)[
            "maxOffsetsPerTrigger"
        ]
        == "9"
    )
    jdbc = JdbcTables("jdbc:example://db.invalid", options={"password": "made-up"})
    assert jdbc.reader_options("base_dic")["dbtable"] == "base_dic"
    assert jdbc.query_options("select 1")["dbtable"] == "(select 1) answer"
    assert "made-up" not in repr(jdbc)


def test_routing_rules_load_from_cdc_messages(spark, shop):
    def make_rule(table):
        return {
            "source_table": table,
            "source_type": "ALL",
            "sink_table": f"dim_{table}",
            "sink_type": "dim",
        }

    cdc_events = [
        {"op": "r", "after": make_rule("a")},
        {"op": "c", "after": make_rule("b")},
        {"op": "d", "before": make_rule("a")},
    ]
    for payload in [*map(json.dumps, cdc_events), None]:
        shop.send("ods_db", payload)
    shop.deliver()
    history_df = Inputs(spark, shop.folder, rule_topic="ods_db").rule_history()
    assert [rule.sink_table for rule in get_active_rules(history_df).collect()] == [
        "dim_b"
    ]


def test_csv_lookup_preserves_special_characters_and_joins_current_dictionary(
    spark, shop, tmp_path
):
    schema = "n int, code string, note string"
    csv_dir = str(tmp_path / "csv")
    notes = ['a,"b" \\', " two\nlines\r\n ", "\r", '""', "#云😀", "\\"]

    def append_and_run(records):
        spark.createDataFrame(records, schema).coalesce(1).write.options(
            **CSV_DIALECT
        ).mode("append").csv(csv_dir)
        return CsvCodeLookup(shop.warehouse(spark), csv_dir, schema).catch_up().result()

    append_and_run(
        [
            *((1, "1301", note) for note in notes),
            (2, "1309", "unknown yet"),
            (3, None, "no code"),
        ]
    )
    shop.store("base_dic", [("1309", "late")])
    assert_rows_equal(
        append_and_run([(4, "1309", "")]),
        [*((1, "1301", note, "broken") for note in notes), (4, "1309", None, "late")],
    )


@pytest.mark.parametrize(
    ("name", "found"), [("kettle", [("1", Decimal("120.00"))]), ("x' or '1' = '1", [])]
)
def test_query_parameters_prevent_sql_injection(spark, shop, name, found):
    tables = {"products": Inputs(spark, shop.folder).stored("dim_sku_info")}
    result_df = query_tables(
        tables,
        "select * from {products} where sku_name = ?",
        [name],
        "id string, price decimal(16,2)",
    )
    assert_rows_equal(result_df, found)


def test_query_columns_use_camel_case_only_when_enabled(spark, shop):
    tables = {"products": Inputs(spark, shop.folder).stored("dim_sku_info")}
    assert query_tables(tables, "select tm_id from {products}").columns == ["tm_id"]
    assert query_tables(
        tables, "select tm_id from {products}", camel_case=True
    ).columns == ["tmId"]
