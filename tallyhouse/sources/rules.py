"""CDC history of the routing configuration: a snapshot (op ``r``) followed by creates, updates and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.messages import decode_json

RULE_FIELDS = (
    "source_table",
    "source_type",
    "sink_table",
    "sink_type",
    "sink_columns",
    "sink_pk",
    "sink_extend",
)

_RULE_SCHEMA = "struct<" + ", ".join(f"{name} string" for name in RULE_FIELDS) + ">"
RULE_HISTORY_SCHEMA = f"change_id bigint, change_time timestamp, op string, before_row {_RULE_SCHEMA}, after_row {_RULE_SCHEMA}"


def decode_rule_history(messages: DataFrame) -> DataFrame:
    """Decode the rule history from CDC messages of the form ``{"op": ..., "before": ..., "after": ...}``."""
    decoded = decode_json(
        messages, f"op string, before {_RULE_SCHEMA}, after {_RULE_SCHEMA}"
    )
    return decoded.where(F.col("body.op").isin("r", "c", "u", "d")).select(
        F.col("msg_id").alias("change_id"),
        F.col("msg_time").alias("change_time"),
        "body.op",
        F.col("body.before").alias("before_row"),
        F.col("body.after").alias("after_row"),
    )
