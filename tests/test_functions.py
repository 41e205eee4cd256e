from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import text, times, values


def apply(spark, function, data_type: str, inputs) -> list:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            times.second_of,
            "bigint",
            {
                999: 0,
                1000: 1,
                -1: -1,
                -1000: -1,
                -(2**63): -(2**63) // 1000,
                None: None,
            },
        ),
        (
            times.day_of,
            "bigint",
            {86_399: date(1970, 1, 1), -1: date(1969, 12, 31), 2**62: None},
        ),
        (times.day_number, "date", {date(2024, 2, 29): 20240229}),
        # The first timestamp falls in a daylight saving time gap in the session time zone.
        (
            times.clock_text,
            "bigint",
            {
                1_710_037_800: "2024-03-10 02:30:00",
                -5: "1969-12-31 23:59:55",
                2**62: None,
            },
        ),
        (
            times.clock_second,
            "string",
            {"2024-03-10 02:30:00": 1_710_037_800, "2024-03-10": None, "": None},
        ),
        (
            times.clock_date,
            "string",
            {"2024-02-29 23:59:59": "2024-02-29", "2023-02-29 00:00:00": None},
        ),
        (
            values.money,
            "string",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                " 7 ": 7,
                "n/a": None,
            },
        ),
        (
            values.quantity,
            "string",
            {"3": 3, "3.5": None, "": None, "9999999999": None},
        ),
        (text.ascii_lower, "string", {"ÀBÇ İＡZ": "ÀbÇ İＡz"}),
    ],
)
def test_column_function(spark, function, kind, cases):
    assert apply(spark, function, kind, cases) == list(cases.values())


def test_merged_field_prefers_last_map_even_when_value_is_null(spark):
    maps_df = spark.sql(
        "select map('a', '1', 'b', '1') as low, map('a', cast(null as string)) as high"
    )
    row = maps_df.select(
        *(text.get_merged_field(name, F.col("low"), F.col("high")) for name in "abc")
    ).first()
    assert tuple(row) == (None, "1", None)


def test_converts_column_names_between_snake_and_camel_case(spark):
    df = spark.sql("select 1 as id, 2 as category3_id, 3 as SKU_NAME")
    camel_case_df = text.camel_case_columns(df)
    assert camel_case_df.columns == ["id", "category3Id", "skuName"]
    assert text.snake_case_columns(camel_case_df).columns == [
        "id",
        "category3_id",
        "sku_name",
    ]
