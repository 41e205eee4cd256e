"""Split app logs into launches, page views, impressions, actions and errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import pushdown_barrier
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.logs.new_visitors import (
    track_first_seen_days,
    correct_new_visitor_flags,
)
from tallyhouse.sources.logs import BASIC_FIELDS, MAP_TYPED_FIELDS, START_FIELD
from tallyhouse.sources.messages import (
    decode_trusted_json,
    may_contain_any,
    prefilter_messages,
)
from tallyhouse.streaming.job import Job

KINDS = ("start", "page", "display", "action", "err")

_VARIANT_MAP_SCHEMA = "map<string,variant>"
_FLAT_KINDS = ("display", "action")
_NESTED_RECORD_SCHEMA = f"struct<{MAP_TYPED_FIELDS}>"
_FLAT_RECORD_SCHEMA = "map<string,string>"
# Matches values with more than one JSON representation: floats, arrays, and objects nested within a section.
_COMPLEX_JSON_PATTERN = r":[ \t]*+(?:-?\d++[.eE]|\[|\{[^{}]*+\{)"
# Overview fields, covering both the flat and nested record layouts.
_OVERVIEW_RECORD_SCHEMA = """struct<
    ts bigint, mid string, uid string, is_new string, page_id string,
    common struct<mid string, uid string, is_new string>, page struct<page_id string>, err struct<error_code string>>"""


def get_sink_table(kind: str) -> str:
    return f"dwd_traffic_{kind}"


def _build_output_record(kind: str, record: Column, pos: Column | int = 0) -> Column:
    payload = F.to_json(
        F.struct("msg_id", F.lit(pos).alias("pos"), record.alias("record"))
    )
    return F.struct(
        F.lit(get_sink_table(kind)).alias("sink_table"), payload.alias("value")
    )


def _fields(value: Column) -> Column:
    """Cast a JSON object to a map of variants, preserving value types. Return null for non-objects."""
    return value.try_cast(_VARIANT_MAP_SCHEMA)


def _passthrough_record() -> Column:
    """Build the output from raw JSON if the record is simple and goes to one sink unchanged; otherwise return null."""
    raw_json = F.col("json")
    is_page_only = F.col("has_page") & ~may_contain_any(
        "json", "displays", "actions", "err"
    )
    is_unchanged = F.col("is_new").eqNullSafe(F.col("is_new_sent")) & (
        F.col("is_launch") | is_page_only
    )
    # A payload with multiple JSON objects can only pass validation by spoofing the decoder's end marker.
    is_single_json_line = ~(
        raw_json.contains("\n")
        | raw_json.contains("\r")
        | may_contain_any("json", "_length")
    )
    sink_table = F.when(F.col("is_launch"), get_sink_table("start")).otherwise(
        get_sink_table("page")
    )
    line = F.concat(
        F.lit('{"msg_id":'),
        F.col("msg_id").cast("string"),
        F.lit(',"pos":0,"record":'),
        raw_json,
        F.lit("}"),
    )
    passthrough = F.struct(sink_table.alias("sink_table"), line.alias("value"))
    return F.when(
        is_unchanged
        & F.col("msg_id").isNotNull()
        & is_single_json_line
        & ~raw_json.rlike(_COMPLEX_JSON_PATTERN),
        passthrough,
    )


def _split_records(records: DataFrame) -> DataFrame:
    """Split log records into JSON lines (``value``), each tagged with its ``sink_table``.

    Launch records go to their sink intact. For other records, array elements are flattened and merged with the
    ``common`` and ``page`` fields, which take precedence; the remaining fields form the error and page view records.
    All values keep their JSON types, and only ``is_new`` changes, where it has been corrected.
    """
    parsed = F.when(F.col("whole_line").isNull(), _fields(F.try_parse_json("json")))
    parsed_df = records.withColumn(
        "whole_line", pushdown_barrier(_passthrough_record())
    ).withColumn("sent", pushdown_barrier(parsed))
    corrected_common = F.map_concat(
        _fields(F.col("sent.common")),
        F.create_map(F.lit("is_new"), F.col("is_new").cast("variant")),
    )
    replacement = F.create_map(F.lit("common"), F.to_variant_object(corrected_common))
    record = F.when(
        F.col("is_new") != F.col("is_new_sent"), F.map_concat("sent", replacement)
    ).otherwise(F.col("sent"))
    corrected_df = parsed_df.select(
        "msg_id", "is_launch", "whole_line", pushdown_barrier(record).alias("record")
    )
    sections = {
        name: _fields(F.col("record")[name]) for name in ("common", "page", "err")
    }

    empty_map = F.create_map().cast(_VARIANT_MAP_SCHEMA)
    page = F.coalesce("page", empty_map)
    record_time = F.create_map(F.lit("ts"), F.col("record.ts"))

    def flatten_array(kind: str, *overrides: Column) -> Column:
        def flatten_element(element: Column, index: Column) -> Column:
            return _build_output_record(
                kind,
                F.map_concat(F.coalesce(_fields(element), empty_map), *overrides),
                index + 1,
            )

        return F.coalesce(
            F.transform(
                F.col("record")[f"{kind}s"].try_cast("array<variant>"), flatten_element
            ),
            F.array(),
        )

    def build_nested_record(kind: str, *excluded_keys: str) -> Column:
        return F.when(
            F.col(kind).isNotNull(),
            _build_output_record(
                kind, F.map_filter("record", lambda key, _: ~key.isin(*excluded_keys))
            ),
        )

    split_outputs = F.concat(
        flatten_array("display", F.col("common"), record_time, page),
        flatten_array("action", F.col("common"), page),
        F.array(
            build_nested_record("err", "displays", "actions"),
            build_nested_record("page", "displays", "actions", "err"),
        ),
    )
    rewritten = F.when(
        F.col("is_launch"), F.array(_build_output_record("start", F.col("record")))
    ).otherwise(split_outputs)
    lines = F.when(F.col("whole_line").isNull(), rewritten).otherwise(
        F.array("whole_line")
    )
    return corrected_df.withColumns(sections).select(F.inline(lines)).dropna()


def split_page_views(lines: DataFrame, having: tuple[str, ...] = ()) -> DataFrame:
    """Parse the JSON lines of the page output into page views with flat, typed columns.

    Lines containing none of the keywords in ``having`` may be skipped without parsing.
    """
    messages = lines.toDF("msg_value")
    filtered = prefilter_messages(messages, *having) if having else messages
    decoded = decode_trusted_json(
        filtered, f"msg_id bigint, record struct<{BASIC_FIELDS}>"
    )
    return decoded.select(
        "body.msg_id", "body.record.ts", "body.record.common.*", "body.record.page.*"
    )


class LogSplit(Job):
    """Validates app logs, corrects the new-visitor flag and splits the records into five traffic outputs."""

    name = "log_split"

    def source(self) -> DataFrame:
        sections = f"common struct<mid string, is_new string>, {START_FIELD}, page struct<during_time bigint>"
        validated_df = self.streams.checked_logs(f"ts bigint, {sections}")
        return validated_df.withColumn("json", F.col("msg_value"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.accepted(batch_df, batch_id) as records:
            kind_flags = (
                "start is not null as is_launch",
                "page is not null as has_page",
            )
            flagged = records.selectExpr(
                "msg_id",
                "ts",
                "common.*",
                "common.is_new as is_new_sent",
                *kind_flags,
                "json",
            )
            self.publish_routed(
                _split_records(
                    correct_new_visitor_flags(
                        flagged, track_first_seen_days(self, records, batch_id)
                    )
                ),
                batch_id,
            )

    def records(self, kind: str, record_schema: str | None = None) -> DataFrame:
        """Read one output as ``msg_id``, ``pos`` (one-based array position, otherwise 0) and ``record``."""
        record_schema = record_schema or (
            _FLAT_RECORD_SCHEMA if kind in _FLAT_KINDS else _NESTED_RECORD_SCHEMA
        )
        return (
            self.fan_out()
            .records(
                get_sink_table(kind), f"msg_id bigint, pos int, record {record_schema}"
            )
            .read()
        )

    def outputs(self) -> dict[str, DataFrame]:
        return {get_sink_table(kind): self.records(kind) for kind in KINDS}

    def result(self) -> DataFrame:
        return union_all(self._overview(kind) for kind in KINDS)

    def _overview(self, kind: str) -> DataFrame:
        common_path, page_path = (
            ("record", "record")
            if kind in _FLAT_KINDS
            else ("record.common", "record.page")
        )
        error_code = (
            F.col("record.err.error_code")
            if kind in ("start", "err")
            else F.lit(None).cast("string")
        )
        return self.records(kind, _OVERVIEW_RECORD_SCHEMA).select(
            "msg_id",
            F.lit(kind).alias("kind"),
            "pos",
            *(
                F.col(common_path)[name].alias(name)
                for name in ("mid", "uid", "is_new")
            ),
            F.col(page_path)["page_id"].alias("page_id"),
            error_code.alias("error_code"),
            "record.ts",
        )


def log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record written to the five traffic outputs, with ``kind`` identifying the output."""
    return LogSplit.run_once(spark, data_dir).result()
