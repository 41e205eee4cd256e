"""Dynamic routing of rows to multiple sink tables in a single write."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.folders import Folder, OwnFolder, folder_name, table_name
from tallyhouse.operators.joins import union_all
from tallyhouse.sinks.retry import with_retries
from tallyhouse.sinks.tables import TEXT_OPTIONS, StoredTable, Table

_PARTITION_PREFIX = "sink_table=x"


def write_routed(
    rows: DataFrame,
    get_table: Callable[[str], StoredTable],
    staging_root: Folder,
    batch_id: int,
    **options: str
) -> list[str]:
    """Route each row to its ``sink_table`` in a single write, and return the names of the tables that received rows.

    Files are staged under ``staging_root``. ``options``, including the tables' ``format``, are passed to the writer.
    """
    # Hex-encode table names so that any name is safe in a partition path.
    encoded_df = rows.withColumn(
        "sink_table", F.concat_ws("", F.lit("x"), F.hex("sink_table"))
    )
    written_tables = set()

    def stage_and_commit() -> None:
        with OwnFolder(staging_root, "_staging") as staging:
            encoded_df.write.partitionBy("sink_table").save(staging.path, **options)
            for partition in staging.names():
                name = bytes.fromhex(partition.removeprefix(_PARTITION_PREFIX)).decode()
                get_table(name).adopt(staging / partition, batch_id)
                written_tables.add(name)

    with_retries(stage_and_commit)
    return sorted(written_tables)


class FanOutSink:
    """A dynamic set of append-only JSON lines tables under one folder, with exactly-once batch writes."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def write(self, lines: DataFrame, batch_id: int) -> list[str]:
        """Append each row's ``value`` to its ``sink_table``, and return the names of the tables that received rows."""
        df = lines.select("sink_table", "value")
        return write_routed(
            df, self.lines, self._folder, batch_id, format="text", **TEXT_OPTIONS
        )

    def names(self) -> list[str]:
        return [table_name(name) for name in self._folder.names()]

    def lines(self, name: str) -> StoredTable:
        """Return the named table as raw text lines."""
        return StoredTable(
            self._folder / folder_name(name), Table(name, "value string", "text")
        )

    def records(self, name: str, schema: str) -> StoredTable:
        """Return the named table, parsed as JSON with the given schema."""
        return StoredTable(
            self._folder / folder_name(name), Table(name, schema, "json")
        )

    def read_all(self, schema: str) -> DataFrame:
        return union_all(
            self.records(name, schema).read() for name in self.names() or [""]
        )
