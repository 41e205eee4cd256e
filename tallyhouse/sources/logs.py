"""Parsing and validation of app and web logs. ``ts`` is in epoch milliseconds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import pushdown_barrier
from tallyhouse.sources.messages import decode_json

PLACEHOLDER_DEVICE_ID = "mid_00000000"

COMMON_FIELD = "common struct<mid string, uid string, vc string, ch string, ar string, md string, is_new string>"
START_FIELD = "start struct<entry string, loading_time bigint>"
PAGE_FIELD = "page struct<page_id string, last_page_id string, item string, item_type string, during_time bigint>"
ERR_FIELD = "err struct<error_code bigint, msg string>"
# Keep array elements as JSON strings until they are exploded, so a malformed element cannot invalidate its record.
ARRAY_FIELDS = "displays array<string>, actions array<string>"

BASIC_FIELDS = f"ts bigint, {COMMON_FIELD}, {START_FIELD}, {PAGE_FIELD}"
ALL_FIELDS = f"{BASIC_FIELDS}, {ERR_FIELD}, {ARRAY_FIELDS}"
# Nested objects as maps, for jobs that must preserve undeclared fields or distinguish null from missing fields.
MAP_TYPED_FIELDS = (
    "ts bigint, common map<string,string>, start map<string,string>, page map<string,string>, "
    f"err map<string,string>, {ARRAY_FIELDS}"
)

PAGE_VIEW_SCHEMA = """
    msg_id bigint, ts bigint, mid string, uid string, vc string, ch string, ar string, md string, is_new string,
    page_id string, last_page_id string, item string, item_type string, during_time bigint"""


def _has_device_id() -> Column:
    """Check whether a decoded message has a string or integer device ID. Other numeric values are rejected."""
    device_id = F.col("body.common.mid")
    json_type = F.schema_of_variant(
        F.try_variant_get(F.try_parse_json("msg_value"), "$.common.mid", "variant")
    )
    return F.when(
        device_id.rlike(r"\A-?\d+[.eE]"), json_type.eqNullSafe("STRING")
    ).otherwise(device_id.isNotNull())


def validate_logs(messages: DataFrame, fields: str = BASIC_FIELDS) -> DataFrame:
    """Decode ``fields`` from each message and add a ``verdict``: ``ok`` or the first validation failure."""
    verdict = (
        F.when(F.col("msg_value").isNull(), "no_value")
        .when(F.col("body").isNull(), "not_json_object")
        .when(F.col("body.ts").isNull(), "no_ts")
        .when(~_has_device_id(), "no_device")
        .otherwise("ok")
    )
    return (
        decode_json(messages, fields)
        .select(*messages.columns, "body.*", verdict.alias("verdict"))
        .drop("_length")
    )


def log_records(messages: DataFrame, fields: str = BASIC_FIELDS) -> DataFrame:
    """Return valid log records: JSON objects with an integer ``ts`` and a device ID."""
    valid = decode_json(messages, fields).where(
        F.col("body.ts").isNotNull() & _has_device_id()
    )
    return valid.select("msg_id", "msg_time", "body.*").drop("_length")


def page_views(records: DataFrame) -> DataFrame:
    """Return page views with their fields flattened into columns, excluding app launches."""
    views = records.where(F.col("page").isNotNull() & F.col("start").isNull())
    return views.select("msg_id", "msg_time", "ts", "common.*", "page.*")


def parse_element_fields(element: Column) -> Column:
    """Parse a ``displays`` or ``actions`` element into a string map. Non-objects produce an empty map."""
    return F.coalesce(F.from_json(element, "map<string,string>"), F.create_map())


def explode_elements(records: DataFrame, array_column: str) -> DataFrame:
    """Explode ``array_column`` into one row per ``element`` with a 1-based ``pos``, excluding app launches."""
    exploded = records.where(F.col("start").isNull()).select(
        "*", F.posexplode(array_column).alias("pos", "element_text")
    )
    parsed = exploded.withColumn(
        "element", pushdown_barrier(parse_element_fields(F.col("element_text")))
    )
    return parsed.withColumn("pos", F.col("pos") + 1)


def is_entry() -> Column:
    """Check whether a page view has no referring page."""
    return F.col("last_page_id").isNull() | (F.col("last_page_id") == "")


def is_login() -> Column:
    """Check whether a page view is from a user who arrived logged in or has just logged in."""
    return F.col("uid").isNotNull() & (
        F.col("last_page_id").isNull() | (F.col("last_page_id") == "login")
    )


def is_search() -> Column:
    """Check whether a page view shows search results for the phrase in ``item``."""
    from_search_box = F.col("last_page_id").isin("search", "home")
    return (
        from_search_box & (F.col("item_type") == "keyword") & F.col("item").isNotNull()
    )


def is_product_page() -> Column:
    """Check whether a page view is for a product detail page."""
    return F.col("page_id") == "good_detail"


def is_product_view() -> Column:
    """Check whether a page view is for a product detail page and has a SKU ID in ``item``."""
    return (
        is_product_page() & (F.col("item_type") == "sku_id") & F.col("item").isNotNull()
    )
