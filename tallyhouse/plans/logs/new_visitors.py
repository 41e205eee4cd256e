"""Correct the new-visitor flag.

A reinstalled app reports its device as new again, so a device's first record permanently sets its first-seen date:
the record's date if it is flagged as new, otherwise the day before. A device can only be new on that date.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import millis_to_date
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.logs import PAGE_VIEW_SCHEMA, page_views
from tallyhouse.streaming.job import Job
from tallyhouse.streaming.memory import first_seen_table, upsert_and_fetch

DEVICES = first_seen_table(
    "devices",
    "mid string, msg_id bigint, first_day date",
    key=("mid",),
    order=("msg_id",),
)


def track_first_seen_days(job: Job, records: DataFrame, batch_id: int) -> DataFrame:
    """Upsert the batch's devices into the job's state and return their ``mid`` and ``first_day``."""
    event_date = millis_to_date("ts")
    device_records = records.select(
        F.col("common.mid").alias("mid"),
        "msg_id",
        F.when(F.col("common.is_new") == "1", event_date)
        .otherwise(F.date_sub(event_date, 1))
        .alias("first_day"),
    )
    return upsert_and_fetch(job.state(DEVICES), device_records, batch_id).select(
        "mid", "first_day"
    )


def corrected_is_new() -> Column:
    """Return ``is_new``, reset from "1" to "0" when the event date is not ``first_day``."""
    is_wrongly_new = (F.col("is_new") == "1") & (
        millis_to_date("ts") != F.col("first_day")
    )
    return F.when(is_wrongly_new, "0").otherwise(F.col("is_new"))


def correct_new_visitor_flags(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Correct ``is_new`` in a DataFrame with ``mid`` and ``ts``. Only rows flagged as new are shuffled."""
    is_flagged_new = F.col("is_new").eqNullSafe("1")
    corrected_df = join_aggregate(df.where(is_flagged_new), devices, "mid").withColumn(
        "is_new", corrected_is_new()
    )
    return df.where(~is_flagged_new).unionByName(corrected_df.drop("first_day"))


class NewVisitorAudit(Job):
    """Writes the original and corrected new-visitor flag for every log record."""

    name = "is_new_repair"
    output = Table(
        "dwd_traffic_visitor_flag",
        "msg_id bigint, mid string, first_day date, is_new_sent string, is_new string",
    )

    def source(self) -> DataFrame:
        return self.streams.checked_logs(
            "ts bigint, common struct<mid string, is_new string>"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.accepted(batch_df, batch_id) as records:
            with_first_day = join_aggregate(
                records.select("msg_id", "ts", "common.*"),
                track_first_seen_days(self, records, batch_id),
                "mid",
            )
            self.publish(
                with_first_day.withColumn("is_new_sent", F.col("is_new")).withColumn(
                    "is_new", corrected_is_new()
                ),
                batch_id,
            )


class PageViewFacts(Job):
    """Writes valid page views as typed columns, with the new-visitor flag corrected, for downstream aggregations."""

    name = "page_view_facts"
    output = Table("dwd_traffic_page_view", PAGE_VIEW_SCHEMA)

    def source(self) -> DataFrame:
        return self.streams.checked_logs()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.accepted(batch_df, batch_id) as records:
            self.publish(
                correct_new_visitor_flags(
                    page_views(records), track_first_seen_days(self, records, batch_id)
                ),
                batch_id,
            )


def is_new_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log record's original and corrected new-visitor flag, with its device's first-seen date."""
    return NewVisitorAudit.run_once(spark, data_dir).result()


def page_view_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid page views as typed columns, with the new-visitor flag corrected."""
    return PageViewFacts.run_once(spark, data_dir).result()
