"""Read raw messages and strictly decode their JSON values.

Every topic has the same four columns: ``msg_id`` (position in the stream), ``msg_time`` (arrival time),
``msg_key`` and ``msg_value``.
"""

import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

from tallyhouse.folders import Folder
from tallyhouse.functions.values import pushdown_barrier

MESSAGE_SCHEMA = "msg_id bigint, msg_time timestamp, msg_key string, msg_value string"
# Name prefix for the metrics observed on topics.
ARRIVAL_METRIC_PREFIX = "arrivals "

_MIN_BYTES_PER_TASK = 1 << 17
_MIN_SPLIT_BYTES = 1 << 22
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}
# Prefixes produced when the parser coerces an object, array or boolean to a string.
_NON_STRING_PREFIXES = ("{", "[", "true", "false")


def read_messages(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read a topic from a single Parquet file or a directory of Parquet files added in stream order."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"there is no topic at {path}")
    if streaming:
        options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        # The streaming file source accepts a single file only if its path is a glob pattern.
        messages = (
            spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**options)
            .parquet(f"{path[:-1]}[{path[-1]}]")
        )
    else:
        messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    # Compressed JSON costs far more to parse than to shuffle, so repartition files with fewer splits than cores.
    size_bytes = Folder(spark, path).file_size()
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        messages.repartition(num_tasks, "msg_id")
        if num_tasks > 1 + size_bytes // _MIN_SPLIT_BYTES
        else messages
    )


def observe_arrivals(messages: DataFrame) -> DataFrame:
    """Report each micro-batch's latest arrival time, in epoch seconds, as the ``newest`` metric."""
    return messages.observe(
        ARRIVAL_METRIC_PREFIX + uuid.uuid4().hex,
        F.max(F.unix_seconds("msg_time")).alias("newest"),
    )


def may_contain_any(json_column: str, *terms: str) -> Column:
    """Check whether a JSON column may contain any of the ASCII ``terms`` as a key or string value.

    A substring search is far cheaper than parsing. Unicode escapes that could encode a term count as a match.
    """
    condition = F.col(json_column).contains("\\u00")
    for term in terms:
        condition = F.col(json_column).contains(f'{term}"') | condition
    return condition


def prefilter_messages(messages: DataFrame, *terms: str) -> DataFrame:
    """Drop messages whose JSON cannot contain any of the ASCII ``terms`` as a key or string value."""
    return messages.where(may_contain_any("msg_value", *terms))


def _string_field_exprs(expr: str, dtype: DataType) -> list[str]:
    """Return a SQL expression for each string field and each map's array of values nested in ``expr``."""
    if isinstance(dtype, StructType):
        return [
            sql
            for field in dtype
            for sql in _string_field_exprs(f"{expr}.`{field.name}`", field.dataType)
        ]
    return {StringType: [expr], MapType: [f"map_values({expr})"]}.get(type(dtype), [])


def _nullify_non_strings_sql(expr: str, dtype: DataType, variant: str) -> str:
    """Build SQL that nulls each string in ``expr`` whose value in ``variant`` is an object, array or boolean."""
    members = f"try_cast({variant} as map<string,variant>)"
    if isinstance(dtype, StringType):
        return f"if(schema_of_variant({variant}) rlike '^(OBJECT|ARRAY|BOOLEAN)', null, {expr})"
    if isinstance(dtype, MapType):
        validated = _nullify_non_strings_sql("text", dtype.valueType, f"{members}[key]")
        return f"transform_values({expr}, (key, text) -> {validated})"
    if isinstance(dtype, StructType):
        children = (
            (
                field.name,
                f"{expr}.`{field.name}`",
                field.dataType,
                f"{members}['{field.name}']",
            )
            for field in dtype
        )
        validated = ", ".join(
            f"'{name}', {_nullify_non_strings_sql(*args)}" for name, *args in children
        )
        return f"if({expr} is null, null, named_struct({validated}))"
    return expr


@cache
def _validated_body_sql(fields: str) -> str:
    """Build SQL that nulls mistyped string values in ``body``, reparsing only rows with a possible type mismatch."""
    schema = StructType.fromDDL(fields)
    joined_strings = f"concat_ws(chr(1), '', {', '.join(_string_field_exprs('body', schema) or ['null'])})"
    prefix_checks = " or ".join(
        f"contains(texts, chr(1) || '{prefix}')" for prefix in _NON_STRING_PREFIXES
    )
    needs_reparse = f"exists(array({joined_strings}), texts -> {prefix_checks})"
    validated = f"transform(array(try_parse_json(msg_value)), json -> {_nullify_non_strings_sql('body', schema, 'json')})[0]"
    return f"transform(array(body), body -> if({needs_reparse}, {validated}, body))[0]"


def decode_json(messages: DataFrame, fields: str) -> DataFrame:
    """Parse ``fields`` into a ``body`` struct, which is null unless the value is exactly one JSON object.

    A field with the wrong type becomes null without affecting the others. String fields and map values accept
    JSON strings and numbers.
    """
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the payload in an array
    # followed by a sentinel, and accept it only if the sentinel is parsed as the second element.
    length = F.octet_length("msg_value")
    wrapped = F.concat(
        F.lit('{"items":['),
        "msg_value",
        F.lit(',{"_length":'),
        length.cast("string"),
        F.lit("}]}"),
    )
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{fields}, _length int>>, complaint string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_body(envelope: Column) -> Column:
        has_sentinel = F.get(envelope["items"], 1)["_length"] == length
        # A corrupt record means either a syntax error or a type mismatch; only these few rows are reparsed.
        is_well_formed = F.isnull(envelope["complaint"]) | F.isnotnull(
            F.try_parse_json(wrapped)
        )
        return F.when(has_sentinel & is_well_formed, F.get(envelope["items"], 0))

    decoded = messages.withColumn("body", F.transform(F.array(parsed), extract_body)[0])
    return decoded.withColumn(
        "body", pushdown_barrier(F.expr(_validated_body_sql(f"{fields}, _length int")))
    )


def decode_trusted_json(messages: DataFrame, fields: str) -> DataFrame:
    """Decode values written by a job and known to be JSON objects. Cheaper than :func:`decode_json`."""
    decoded = messages.withColumn("body", F.from_json("msg_value", fields))
    return decoded.withColumn(
        "body", pushdown_barrier(F.expr(_validated_body_sql(fields)))
    )
