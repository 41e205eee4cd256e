"""Change data capture (CDC) events from the shop database. ``ts`` is the commit time in epoch seconds.

``data`` is the full row after the change and ``old`` holds the previous values of the changed fields, both
as string maps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.messages import decode_json, prefilter_messages

CHANGE_FIELDS = "database string, table string, type string, ts bigint, data map<string,string>, old map<string,string>"

# Status codes for orders, coupons and refunds, and the rating code for a positive review.
ORDER_PAID = "1002"
ORDER_CANCELLED = "1003"
ORDER_COMPLETED = "1004"
ORDER_REFUND_OPEN = "1005"
ORDER_REFUNDED = "1006"
COUPON_HELD = "1401"
COUPON_ON_ORDER = "1402"
COUPON_SPENT = "1403"
REFUND_SETTLED = "0705"
GOOD_REVIEW = "1201"


def _decode_changes(messages: DataFrame) -> DataFrame:
    return decode_json(messages, CHANGE_FIELDS).select("*", "body.*").drop("_length")


def filter_table_changes(messages: DataFrame, database: str, *tables: str) -> DataFrame:
    """Return CDC events of any type for ``tables``, or for all tables in ``database`` if none are given."""
    changes = _decode_changes(
        prefilter_messages(messages, *tables) if tables else messages
    ).drop("msg_key", "msg_value", "body")
    table_filter = (
        F.col("table").isin(*tables) if tables else F.col("table").isNotNull()
    )
    return changes.where((F.col("database") == database) & table_filter)


def validate_changes(messages: DataFrame, database: str) -> DataFrame:
    """Decode each message and add a ``verdict``: ``ok`` for a valid insert or update, else the rejection reason.

    Bootstrap events are normalized to their base change type.
    """
    verdict = (
        F.when(F.col("msg_value").isNull(), "no_value")
        .when(F.col("body").isNull(), "not_json_object")
        .when(~F.col("database").eqNullSafe(database), "other_database")
        .when(F.col("table").isNull(), "no_table")
        .when(
            F.col("type").isNull() | ~F.col("type").isin("insert", "update"),
            "other_type",
        )
        .when(~has_data(), "no_data")
        .otherwise("ok")
    )
    return (
        _decode_changes(messages)
        .withColumn("type", normalized_change_type())
        .withColumn("verdict", verdict)
        .drop("body")
    )


def normalized_change_type() -> Column:
    """Return the change type without its ``bootstrap-`` prefix."""
    return F.regexp_replace("type", "^bootstrap-", "")


def has_data() -> Column:
    """Check whether ``data`` contains at least one field."""
    return F.col("data").isNotNull() & (F.size("data") > 0)


def is_row_change() -> Column:
    """Check whether the event is an insert, bootstrap insert, update or delete rather than a bootstrap marker."""
    return F.col("type").isin("insert", "bootstrap-insert", "update", "delete")


def field(name: str) -> Column:
    """Return a field of the changed row."""
    return F.col("data")[name]


def fields(*names: str) -> list[Column]:
    """Return fields of the changed row, each aliased to its field name."""
    return [field(name).alias(name) for name in names]


def row_id() -> Column:
    """Return the primary key of the changed row. ``ware_stock`` has no ``id`` and is keyed by ``sku_id``."""
    return F.when(F.col("table") == "ware_stock", field("sku_id")).otherwise(
        field("id")
    )


def order_id() -> Column:
    """Return the order ID of the changed row: ``id`` for ``order_info``, otherwise ``order_id``."""
    return (
        F.when(F.col("table") == "order_info", field("id"))
        .otherwise(field("order_id"))
        .alias("order_id")
    )


def old_field(name: str) -> Column:
    """Return the value of a changed field before the update."""
    return F.col("old")[name]


def is_insert(table: str) -> Column:
    """Check whether the event is an insert into ``table``, excluding bootstrap inserts."""
    return (F.col("table") == table) & (F.col("type") == "insert")


def is_update(table: str) -> Column:
    """Check whether the event is an update to ``table``, excluding bootstrap events."""
    return (F.col("table") == table) & (F.col("type") == "update")


def changed(table: str, name: str) -> Column:
    """Check whether an update changed the field, including from null."""
    return is_update(table) & F.map_contains_key("old", name)


def field_changed_to(
    table: str, name: str, value: str, coming_from: str | None = None
) -> Column:
    """Check whether an update changed the field to ``value`` from ``coming_from`` (default: any non-null value)."""
    old_value_matches = (
        old_field(name).isNotNull()
        if coming_from is None
        else old_field(name) == coming_from
    )
    return is_update(table) & old_value_matches & (field(name) == value)


def order_status_changed_to(status: str) -> Column:
    """Check whether an update changed an order's status to ``status``."""
    return field_changed_to("order_info", "order_status", status)


def is_coupon_applied() -> Column:
    """Check whether an update applied a held coupon to an order."""
    return field_changed_to(
        "coupon_use", "coupon_status", COUPON_ON_ORDER, coming_from=COUPON_HELD
    )


def is_coupon_spent() -> Column:
    """Check whether an update marked an applied coupon as spent."""
    return field_changed_to(
        "coupon_use", "coupon_status", COUPON_SPENT, coming_from=COUPON_ON_ORDER
    )
