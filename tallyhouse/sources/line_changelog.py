"""The storefront's upsert changelog of order lines. Each message is a keyed version; null values are tombstones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import money, zero_if_null, quantity
from tallyhouse.operators.versions import latest
from tallyhouse.sources.messages import decode_json

# Maps each amount column in the summaries to its source field on the order line.
AMOUNT_COLUMNS = {
    "original_amount": "split_original_amount",
    "activity_amount": "split_activity_amount",
    "coupon_amount": "split_coupon_amount",
    "order_amount": "split_total_amount",
}

_TEXT_FIELDS = (
    "id",
    "order_id",
    "user_id",
    "sku_id",
    "sku_name",
    "province_id",
    "activity_id",
    "coupon_id",
)
_LINE_SCHEMA = (
    ", ".join(
        f"{name} string"
        for name in (*_TEXT_FIELDS, "sku_num", *AMOUNT_COLUMNS.values())
    )
    + ", ts bigint"
)


def line_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into typed columns. ``present`` is false for tombstones and malformed values."""
    body = F.col("body")
    return decode_json(messages, _LINE_SCHEMA).select(
        "msg_id",
        "msg_key",
        body.isNotNull().alias("present"),
        *(body[name].alias(name) for name in (*_TEXT_FIELDS, "ts")),
        quantity(body["sku_num"]).alias("sku_num"),
        *(money(body[name]).alias(name) for name in AMOUNT_COLUMNS.values()),
    )


def line_versions(messages: DataFrame) -> DataFrame:
    """Return timestamped line versions with the message key as ``id``. Missing or invalid amounts become zero."""
    versions = line_messages(messages.where(F.col("msg_value").isNotNull())).where(
        F.col("ts").isNotNull()
    )
    amounts = (
        zero_if_null(source).alias(name) for name, source in AMOUNT_COLUMNS.items()
    )
    return versions.select(
        "msg_id",
        F.col("msg_key").alias("id"),
        "order_id",
        "sku_id",
        "province_id",
        "ts",
        *amounts,
    )


def current_lines(messages: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and ``columns`` from the latest version of each order line, excluding deleted lines."""
    projected = line_messages(messages).select(
        F.col("msg_key").alias("id"), "msg_id", "present", *columns
    )
    return latest(projected, ["id"], ["msg_id"]).where("present").select("id", *columns)
