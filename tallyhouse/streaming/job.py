"""Base class and shared lifecycle for streaming jobs."""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext
from copy import copy
from dataclasses import replace
from datetime import UTC, datetime
from functools import cached_property, partial
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from tallyhouse.folders import Folder, OwnFolder
from tallyhouse.functions.times import floor_to
from tallyhouse.functions.values import ColumnOrName
from tallyhouse.session import cached, configured
from tallyhouse.sinks.fan_out import FanOutSink
from tallyhouse.sinks.handover import SnapshotState
from tallyhouse.sinks.retry import with_retries
from tallyhouse.sinks.tables import StoredTable, Table, list_superseded_parts
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.messages import MESSAGE_SCHEMA
from tallyhouse.streaming.event_time import (
    PartialAggregates,
    watermarked,
    emit_on_window_close,
)
from tallyhouse.streaming.heartbeats import Heartbeats
from tallyhouse.streaming.lease import is_held_elsewhere, hold_while_active
from tallyhouse.streaming.watch import QueryMonitor
from tallyhouse.warehouse import Warehouse, tables_folder

REJECTED = Table("rejected_messages", f"{MESSAGE_SCHEMA}, verdict string")

# Default to off-heap RocksDB state with incremental changelog checkpoints, unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BATCH_CONF = {
    # Spark disables AQE in stateful streams, but the queries inside foreachBatch need its skew handling.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A cached micro-batch is only read two or three times, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Concurrent writers avoid a full sort in tasks that write to only a few tables or date partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Records are merged by concatenating field maps, so later values must overwrite earlier ones.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
_SCAN_TASKS_PER_CORE = 3
# A query copies the session config on startup, so starts that override the config must be serialized.
_START_LOCK = Lock()


def _scan_conf(spark: SparkSession) -> dict[str, str]:
    """Return the file scan parallelism config.

    By default Spark packs a batch's files into slightly more tasks than cores, leaving most idle in the second wave.
    """
    key = "spark.sql.files.minPartitionNum"
    return {
        key: spark.conf.get(key, None)
        or str(_SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    }


def _stream_conf(spark: SparkSession) -> dict[str, str]:
    conf = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        # Spark's default would open hundreds of state stores on a single machine.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return conf


class Job(ABC):
    """A named streaming query that writes its micro-batches to tables.

    Spark replays an interrupted batch from the checkpoint with the same rows and batch id, and tables skip batch
    ids they have already committed. Together these let every job resume without data loss or duplicates.

    Attributes:
        name: The name used to launch the job, and the name of its folder.
        output: The main output table.
        bookkeeping: Metadata columns of the output table that are excluded from the job's result.
        needs: Upstream jobs whose tables this job reads.
        feeds: The upstream jobs that are read as streams; populated on start.
        rereads_rows: Whether :meth:`process` scans each batch more than once, making it worth caching.
        output_mode: The output mode of the streaming query.
    """

    name: str
    output: Table
    bookkeeping: tuple[str, ...] = ()
    needs: tuple[type["Job"], ...] = ()
    rereads_rows = False
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.settings = warehouse.settings
        self.feeds: list[Job] = []
        self._input_names: list[str] = []
        self._watch: QueryMonitor | None = None
        self._own_folders: dict[str, OwnFolder] = {}

    # Subclass hooks

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the input stream. Parse and filter here so that Spark can prune the scan."""

    def holds_rows(self) -> bool:
        """Return whether :meth:`source` buffers rows in Spark's state store."""
        return False

    def lateness_seconds(self) -> int:
        """Return the watermark delay in seconds."""
        return self.settings.disorder_seconds

    def holdback_seconds(self) -> int:
        """Return the maximum time by which a live job's unwritten rows can lag the watermark."""
        return 0

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        self.publish_merged(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""
        return self.table().read().drop(*self.bookkeeping)

    def outputs(self) -> dict[str, DataFrame]:
        """Return the current contents of each output table, keyed by table name."""
        return {self.output.name: self.table().read()}

    def lasting_settings(self) -> dict:
        """Return the settings that the job's state depends on, which must not change between runs."""
        return {
            "live": self.settings.live,
            "window_seconds": self.settings.window_seconds,
        }

    # Execution

    @classmethod
    def run_once(cls, spark: SparkSession, data_dir: str, **kwargs) -> Self:
        """Run the job over all of ``data_dir`` in a temporary warehouse."""
        return cls(Warehouse.scratch(spark, data_dir), **kwargs).catch_up()

    def catch_up(self) -> Self:
        """Process all available input, running upstream jobs first."""
        for upstream_cls in self.needs:
            upstream_cls(self.warehouse).catch_up()
        self.await_caught_up(self.start(until_caught_up=True))
        return self

    def await_caught_up(self, query: StreamingQuery) -> None:
        """Wait for an ``availableNow`` query to finish, then run again if a heartbeat is pending.

        The input only counts as idle once the query has finished, so the heartbeat cannot be sent earlier.
        """
        query.awaitTermination()
        if self._watch and self._watch.wind_up():
            self.start(until_caught_up=True).awaitTermination()
            self._watch.join()

    def start(self, until_caught_up: bool = False) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        checkpoint = self.folder / "checkpoint"
        self._check_resumable(checkpoint)
        self.feeds, self._input_names = [], []
        continuous = self.settings.live and not until_caught_up
        writer = (
            self.source()
            .writeStream.queryName(self._query_name)
            .outputMode(self.output_mode)
        )
        writer = writer.option("checkpointLocation", checkpoint.path).foreachBatch(
            self._run_batch
        )
        if continuous:
            writer = writer.trigger(
                processingTime=f"{self.settings.trigger_seconds} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        with _START_LOCK:
            conf = _scan_conf(self.spark) | (
                _stream_conf(self.spark) if self.holds_rows() else {}
            )
            with configured(self.spark, conf):
                query = writer.start()
        hold_while_active(self.folder / "leases", query)
        if self.holds_rows() or self.idle_seconds is not None:
            self._watch = QueryMonitor(self, query, self._input_names, continuous)
        return query

    def is_running(self) -> bool:
        """Return whether this or another application is running the job on this warehouse."""
        running_here = any(
            query.name == self._query_name for query in self.spark.streams.active
        )
        return running_here or is_held_elsewhere(self.folder / "leases")

    def last_batch(self) -> tuple[int, datetime] | None:
        """Return the id and commit time of the last committed micro-batch, or None if there is none."""
        commits = self.folder / "checkpoint" / "commits"
        batch_id = max(
            (int(name) for name in commits.names() if name.isdecimal()), default=None
        )
        if batch_id is None:
            return None
        return batch_id, datetime.fromtimestamp(
            (commits / str(batch_id)).modified_second(), UTC
        )

    def first_settings(self) -> dict:
        """Return the :meth:`lasting_settings` saved on the first run, or an empty dict if the job has never run."""
        settings_file = self.folder / "checkpoint" / "settings.json"
        return settings_file.read_json() if settings_file.exists() else {}

    # Event time

    @property
    def idle_seconds(self) -> int | None:
        """The idle timeout after which an input receives heartbeats, or None if heartbeats are disabled."""
        return self.settings.idle_seconds if self.settings.live else None

    @cached_property
    def heartbeats(self) -> Heartbeats:
        return Heartbeats(self.folder / "heartbeats")

    def watermarked(
        self, events_df: DataFrame, time_col: ColumnOrName, input_name: str = "input"
    ) -> DataFrame:
        """Register an input of a live job, adding ``event_time`` and a per-input watermark."""
        self._input_names.append(input_name)
        heartbeats = None if self.idle_seconds is None else self.heartbeats
        return watermarked(
            events_df, time_col, self.lateness_seconds(), input_name, heartbeats
        )

    def in_windows(
        self, events_df: DataFrame, partials: PartialAggregates, window_seconds: int
    ) -> DataFrame:
        """Assign events to tumbling windows, replacing the epoch ``second`` column with ``window_start``.

        Each resulting micro-batch contains complete windows. Live mode waits for the watermark, while backlog mode
        does not need to wait and bypasses the state store.
        """
        if not self.settings.live:
            return events_df.withColumn(
                "window_start", floor_to("second", window_seconds)
            ).drop("second")
        return emit_on_window_close(
            self.watermarked(events_df, "second").drop("second"),
            partials,
            window_seconds,
        )

    def declare_complete_until(self, epoch_seconds: float) -> None:
        """Signal to downstream jobs that all rows with an event time before ``epoch_seconds`` have been written."""
        marker = self.folder / "complete_until"
        if marker.exists():
            marker.touch(max(epoch_seconds, marker.modified_second()))
        else:
            # Stage the marker first: until its mtime is set, a new folder would signal completeness up to now.
            staged_marker = OwnFolder(self.folder, "_complete_until")
            staged_marker.touch(max(epoch_seconds, 0))
            staged_marker.move_to(marker)

    def complete_until(self) -> float:
        return (self.folder / "complete_until").modified_second()

    def record_dropped(self, batch_id: int, counts: Mapping[str, int]) -> None:
        """Record a batch's dropped row counts by reason."""
        counts_file = self.folder / "dropped_rows" / f"{batch_id}.json"
        if not counts_file.exists():
            counts_file.write_json({"batch_id": batch_id, "rows": dict(counts)})

    def dropped_rows(self) -> Counter:
        """Count the rows dropped by watermarking so far, by reason. Pre-aggregated late events count as one row."""
        counts_folder = self.folder / "dropped_rows"
        if not counts_folder.exists():
            return Counter()
        counts_df = self.spark.read.schema("rows map<string,bigint>").json(
            counts_folder.path, pathGlobFilter="*.json"
        )
        return Counter(
            dict(
                counts_df.select(F.explode("rows"))
                .groupBy("key")
                .sum("value")
                .collect()
            )
        )

    # Inputs and storage

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def inputs(self) -> Inputs:
        return self.warehouse.inputs

    @property
    def streams(self) -> Inputs:
        return self.warehouse.inputs.as_streams(observed=self.idle_seconds is not None)

    def stream_from(
        self, upstream_cls: type["Job"], table: StoredTable | None = None
    ) -> DataFrame:
        """Stream the rows that an upstream job appends to a table, by default its main output.

        Backlog mode limits the batch size. Live mode reads whole upstream batches, which are already bounded,
        because a partial batch would advance the watermark past its remaining rows.
        """
        self.feeds.append(upstream_cls(self.warehouse))
        return (table or self.feeds[-1].table()).stream(
            None if self.settings.live else self.inputs.batch_limit()
        )

    @property
    def folder(self) -> Folder:
        return self.warehouse.job_folder(self.name)

    @property
    def tables_folder(self) -> Folder:
        return tables_folder(self.spark, self.warehouse.root, self.name)

    def table(self, table: Table | None = None) -> StoredTable:
        """Return one of the job's output tables, by default the main one."""
        table = table or self.output
        return StoredTable(self.tables_folder / table.name, table)

    def fan_out(self) -> FanOutSink:
        """Return a sink that routes each row to the output table it specifies."""
        return FanOutSink(self.tables_folder)

    def report(self, table: Table) -> StoredTable:
        """Return a table for reporting data quality issues in the job's input."""
        return StoredTable(self.folder / "reports" / table.name, table)

    def state(self, table: Table) -> StoredTable:
        """Return a private state table with no TTL. String ids need clustering, whereas time keys do not."""
        by_id = bool(table.key) and isinstance(
            StructType.fromDDL(table.schema)[table.key[0]].dataType, StringType
        )
        return StoredTable(
            self.folder / "state" / table.name,
            replace(table, clustered=by_id),
            self._own_folders,
        )

    def handover(self, table: Table, published: bool = False) -> SnapshotState:
        """Return snapshot state that the job overwrites in every batch."""
        parent = self.tables_folder if published else self.folder / "state"
        return SnapshotState(parent / table.name, table, self._own_folders)

    def superseded(self) -> list[str]:
        """List the job's obsolete folders. They can be deleted once downstream jobs have read them."""
        return [
            path
            for name in ("tables", "reports", "state")
            for path in list_superseded_parts(self.folder / name)
        ]

    # Writing

    def publish(self, df: DataFrame, batch_id: int, table: Table | None = None) -> None:
        """Commit a batch and copy it to the external sinks. ``df`` must have at most one row per key."""
        target = self.table(table)
        target.write(df, batch_id)
        self._copy_out(target, batch_id)

    def publish_merged(self, df: DataFrame, batch_id: int) -> None:
        """Like :meth:`publish`, but upsert into the main table, so ``df`` may contain duplicate keys."""
        self.table().upsert(df, batch_id)
        self._copy_out(self.table(), batch_id)

    def publish_routed(self, routed_df: DataFrame, batch_id: int) -> None:
        """Commit each JSON ``value`` to the table named in ``sink_table``, and copy it to the external sinks."""
        for name in self.fan_out().write(routed_df, batch_id):
            self._copy_out(self.fan_out().lines(name), batch_id)

    @contextmanager
    def accepted(self, validated_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Quarantine messages whose verdict is not ``ok``, and yield the valid messages from the cached batch."""
        is_rejected = F.col("verdict") != "ok"
        raw_if_rejected = {
            name: F.when(is_rejected, F.col(name)) for name in ("msg_key", "msg_value")
        }
        with cached(validated_df.withColumns(raw_if_rejected)) as messages_df:
            self.report(REJECTED).write(messages_df.where(is_rejected), batch_id)
            yield messages_df.where(~is_rejected).drop("verdict", *raw_if_rejected)

    @property
    def _query_name(self) -> str:
        return f"{self.name}@{self.warehouse.root}"

    def _check_resumable(self, checkpoint: Folder) -> None:
        """Raise if the checkpoint is lost or was created with different settings. Save the settings on first run."""
        current = self.lasting_settings()
        settings_file = checkpoint / "settings.json"
        start_marker = self.folder / "started.json"
        if not settings_file.exists():
            if start_marker.exists():
                # Batch ids would restart from zero, and the tables would skip the new batches as replays.
                raise ValueError(
                    f"{self.name} has lost its checkpoint; remove {self.folder.path} to start afresh"
                )
            settings_file.write_json(current)
            start_marker.write_json(
                {"application": self.spark.sparkContext.applicationId}
            )
        elif (saved := settings_file.read_json()) != current:
            raise ValueError(
                f"{self.name} was first started with {saved}; {current} needs a new warehouse folder"
            )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Use the streaming query's own session so that config overrides do not affect the caller's.
        batch_job = copy(self)
        batch_job.warehouse = self.warehouse.in_session(batch_df.sparkSession)
        with configured(batch_df.sparkSession, _BATCH_CONF):
            with (
                cached(batch_df)
                if self.rereads_rows or self.holds_rows()
                else nullcontext()
            ):
                # The state store commits as rows are consumed, so fully materialize the batch once, even on replay.
                if not self.holds_rows() or batch_df.count():
                    batch_job.process(batch_df, batch_id)

    def _copy_out(self, stored_table: StoredTable, batch_id: int) -> None:
        for sink in self.warehouse.copy_to:
            if sink.accepts(stored_table.table):
                with_retries(
                    partial(
                        sink.send_batch,
                        stored_table.table,
                        stored_table.batch(batch_id),
                        batch_id,
                    )
                )
