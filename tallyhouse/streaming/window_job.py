"""Base class and helpers for jobs that aggregate events over tumbling windows."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import clock_text, day_number, day_of
from tallyhouse.operators.enrich import (
    MISSING_REPORT_SCHEMA,
    Lookup,
    enrich,
    count_missing_lookups,
)
from tallyhouse.session import cached
from tallyhouse.sinks.tables import Table
from tallyhouse.streaming.event_time import PartialAggregates
from tallyhouse.streaming.job import Job

MISSING_DIMENSIONS = Table("missing_dimension_rows", MISSING_REPORT_SCHEMA)


class MissingDimensionError(LookupError):
    """Raised when a summary references a dimension row that does not exist."""


def window_bounds(window_seconds: int) -> dict[str, Column]:
    """Derive the window's start (``stt``) and exclusive end (``edt``) from ``window_start``, as UTC strings."""
    return {
        "stt": clock_text("window_start"),
        "edt": clock_text(F.try_add("window_start", F.lit(window_seconds))),
    }


def summary_table(
    name: str,
    keys: Sequence[str] = (),
    texts: Sequence[str] = (),
    counts: Sequence[str] = (),
    amounts: Sequence[str] = (),
    members: str | None = None,
) -> Table:
    """Define a window aggregate table, partitioned by day (``dt``), with processing time in ``ts`` (milliseconds).

    ``keys`` identify a row within its window; ``texts`` lists all string columns if there are any besides the keys.
    Late data in a subsequent backlog run adds a delta row for its window, which is summed with the original on
    read. For tables that support retractions, ``members`` names the column counting a window's remaining rows.
    """
    key_cols = ("dt", "stt", "edt", *keys)
    label_cols = [column for column in texts if column not in keys]

    def sum_rows(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*key_cols).agg(
            *(F.max_by(label, "ts").alias(label) for label in label_cols),
            *(F.try_sum(measure).alias(measure) for measure in (*counts, *amounts)),
            F.max("ts").alias("ts"),
        )
        if members:
            return totals_df.where(F.col(members) != 0)
        # Drop windows left empty because their only counted event moved to an earlier window.
        return (
            totals_df
            if amounts
            else totals_df.where(" or ".join(f"{column} != 0" for column in counts))
        )

    fields = [
        *(f"{column} string" for column in ("stt", "edt", *(texts or keys))),
        *(f"{column} bigint" for column in counts),
        *(f"{column} decimal(38,2)" for column in amounts),
    ]
    return Table(
        name,
        ", ".join([*fields, "ts bigint", "dt int"]),
        partition_by=("dt",),
        key=key_cols,
        merge=sum_rows,
    )


class WindowJob(Job):
    """A job that writes each window to a :func:`summary_table` once, when the window closes.

    Attributes:
        partials: Partial aggregations applied while a window is open, grouped by all remaining columns.
        lookups: Dimension lookups that enrich the output. They run after aggregation to minimize the rows joined.
    """

    bookkeeping = ("dt", "ts")
    partials: PartialAggregates = {}
    lookups: Sequence[Lookup] = ()

    @abstractmethod
    def events(self) -> DataFrame:
        """Return the stream to aggregate, with the epoch event time in ``second`` and only the required columns."""

    @abstractmethod
    def summarise(self, events_df: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate complete windows of events into output rows. Both input and output include ``window_start``."""

    def source(self) -> DataFrame:
        return self.in_windows(
            self.events(), self.partials, self.settings.window_seconds
        )

    def holds_rows(self) -> bool:
        return self.settings.live

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        summary_df = self.summarise(batch_df, batch_id)
        if not self.lookups:
            self._publish_windows(summary_df, batch_id)
            return
        with cached(
            enrich(summary_df, self.lookups, self.warehouse.dimension)
        ) as enriched_df:
            self.report_missing(enriched_df, batch_id)
            self._publish_windows(enriched_df, batch_id)

    def report_missing(
        self, enriched_df: DataFrame, batch_id: int, table: Table = MISSING_DIMENSIONS
    ) -> None:
        """Report missing dimension rows, and raise if there are any and ``fail_on_missing_dimension`` is set."""
        report = self.report(table)
        report.write(count_missing_lookups(enriched_df), batch_id)
        if self.settings.fail_on_missing_dimension and (
            example := count_missing_lookups(enriched_df).first()
        ):
            raise MissingDimensionError(
                f"{example.dimension} has no row {example.id}; see {report.folder.path}"
            )

    def _publish_windows(self, summary_df: DataFrame, batch_id: int) -> None:
        partitioned_df = summary_df.withColumn(
            "dt", day_number(day_of("window_start"))
        ).hint("rebalance", "dt")
        time_cols = {
            **window_bounds(self.settings.window_seconds),
            "ts": F.unix_millis(F.current_timestamp()),
        }
        self.publish(partitioned_df.withColumns(time_cols), batch_id)
