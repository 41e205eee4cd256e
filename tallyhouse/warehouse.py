"""Warehouse configuration: inputs, storage location and job settings."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.folders import Folder, create_temp_folder
from tallyhouse.functions.times import SECONDS_PER_DAY
from tallyhouse.sinks.dimension_store import DimensionStore
from tallyhouse.sinks.external import ExternalSink
from tallyhouse.sources.inputs import STORED_DIMENSIONS, Inputs

DIMENSION_JOB = "dim_sync"


def tables_folder(spark: SparkSession, root: str, job_name: str) -> Folder:
    """Return the folder containing a job's output tables in the warehouse at ``root``."""
    return Folder(spark, root) / job_name / "tables"


@dataclass(frozen=True)
class Settings:
    """Runtime settings for jobs.

    Attributes:
        live: Run until stopped, with watermarks closing windows and expiring join state. Otherwise run in backlog
            mode: process all new input, including late rows, close every window, and terminate.
            The mode and window length cannot change after a job's first run.
        trigger_seconds: The micro-batch trigger interval in live mode.
        window_seconds: The length of summary windows; it must divide a day evenly.
        disorder_seconds: How long a live window waits for out-of-order rows (the watermark delay).
        idle_seconds: If set, the timeout after which an idle live input no longer keeps windows open.
        join_salts: The number of salt buckets per key in a live join, at the cost of replicating the other side's
            state that many times. Backlog mode needs no salting because AQE handles skewed keys.
        fail_on_missing_dimension: Fail a summary job when a dimension row is missing, after reporting it.
        synced_dimensions: Read dimensions from the tables maintained by ``dim_sync`` instead of the stored inputs.
        shared_page_views: Have all page summaries read the output of the ``page_view_facts`` job, so that the
            raw log is parsed once. Summaries launched together always do this; a single one is faster without it.
        split_page_views: Have page summaries read the page records from the ``log_split`` job instead. If that job
            is running anyway, it becomes the only reader of the raw log.
    """

    live: bool = False
    trigger_seconds: int = 3
    window_seconds: int = 5
    disorder_seconds: int = 3
    idle_seconds: int | None = None
    join_salts: int = 4
    fail_on_missing_dimension: bool = False
    synced_dimensions: bool = False
    shared_page_views: bool = False
    split_page_views: bool = False

    def __post_init__(self) -> None:
        if self.window_seconds <= 0 or SECONDS_PER_DAY % self.window_seconds:
            raise ValueError(
                f"a window of {self.window_seconds} seconds does not divide a day"
            )
        if self.disorder_seconds < 0:
            raise ValueError("disorder_seconds must not be negative")
        if self.join_salts < 1:
            raise ValueError("join_salts must be at least 1")


@dataclass(frozen=True)
class Warehouse:
    """Shared context for jobs. Each job stores its tables, state and checkpoint under ``<root>/<job name>``."""

    inputs: Inputs
    root: str
    settings: Settings = Settings()
    copy_to: tuple[ExternalSink, ...] = ()

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str, **settings) -> "Warehouse":
        """Create an empty temporary warehouse that reads from ``data_dir`` and lasts until the application exits."""
        return cls(
            Inputs(spark, data_dir),
            create_temp_folder(spark, "warehouse").path,
            Settings(**settings),
        )

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    def with_settings(self, **overrides) -> "Warehouse":
        return replace(self, settings=replace(self.settings, **overrides))

    def in_session(self, spark: SparkSession) -> "Warehouse":
        return replace(self, inputs=replace(self.inputs, spark=spark))

    def job_folder(self, job_name: str) -> Folder:
        return Folder(self.spark, self.root) / job_name

    def dimension_store(self) -> DimensionStore:
        return DimensionStore(tables_folder(self.spark, self.root, DIMENSION_JOB))

    def dimension(self, name: str) -> DataFrame:
        """Return the current snapshot of a dimension table."""
        if not self.settings.synced_dimensions:
            return self.inputs.stored(name)
        synced_table = self.dimension_store().find(name)
        return (
            synced_table.read(STORED_DIMENSIONS.get(name))
            if synced_table
            else self.inputs.stored(name).limit(0)
        )
