"""Validate raw messages and quarantine invalid ones with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import day_of
from tallyhouse.functions.values import ratio
from tallyhouse.operators.joins import union_all
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.changes import CHANGE_FIELDS
from tallyhouse.sources.inputs import CHANGE_TOPIC, LOG_TOPIC, Inputs
from tallyhouse.sources.logs import ALL_FIELDS
from tallyhouse.streaming.job import REJECTED, Job


class _ValidationJob(Job):
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.accepted(batch_df, batch_id) as valid_df:
            self.publish(valid_df, batch_id)

    def verdicts(self, *detail_cols) -> DataFrame:
        """Return the validation result for every message; ``detail_cols`` are null for rejected messages."""
        valid_df = self.result().select(
            "msg_id", F.lit("ok").alias("verdict"), *detail_cols
        )
        return valid_df.unionByName(
            self.report(REJECTED).read().select("msg_id", "verdict"),
            allowMissingColumns=True,
        )


class LogValidation(_ValidationJob):
    """Writes valid app log records as typed columns and quarantines the rest with their raw payload."""

    name = "log_validation"
    output = Table("ods_log_valid", f"msg_id bigint, msg_time timestamp, {ALL_FIELDS}")

    def source(self) -> DataFrame:
        return self.streams.checked_logs(ALL_FIELDS)


class ChangeValidation(_ValidationJob):
    """Writes valid CDC events as typed columns and quarantines the rest with their raw payload."""

    name = "cdc_validation"
    output = Table(
        "ods_db_valid", f"msg_id bigint, msg_time timestamp, {CHANGE_FIELDS}"
    )

    def source(self) -> DataFrame:
        return self.streams.checked_changes()


def log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every log message, with the device ID and timestamp of valid ones."""
    return LogValidation.run_once(spark, data_dir).verdicts("common.mid", "ts")


def cdc_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every CDC message, with the table, operation and field count of valid ones."""
    return ChangeValidation.run_once(spark, data_dir).verdicts(
        F.col("table").alias("source_table"),
        F.col("type").alias("op_type"),
        F.size("data").alias("field_count"),
    )


def rejected_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections by topic, arrival day and reason, with their share of daily messages and a sample message ID."""
    inputs = Inputs(spark, data_dir)
    validation_results = union_all(
        validated_df.select(
            F.lit(topic).alias("topic"),
            day_of(F.unix_seconds("msg_time")).alias("day"),
            "verdict",
            "msg_id",
        )
        for topic, validated_df in (
            (LOG_TOPIC, inputs.checked_logs()),
            (CHANGE_TOPIC, inputs.checked_changes()),
        )
    )
    counts = validation_results.groupBy("topic", "day", "verdict").agg(
        F.count("*").alias("message_ct"), F.min("msg_id").alias("first_msg_id")
    )
    share = ratio(
        "message_ct", F.sum("message_ct").over(Window.partitionBy("topic", "day"))
    )
    return counts.withColumn("share", share).where(F.col("verdict") != "ok")
