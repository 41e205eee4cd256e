"""Dimension tables with a configurable schema and primary key."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.folders import Folder, folder_name, table_name
from tallyhouse.sinks.fan_out import write_routed
from tallyhouse.sinks.tables import StoredTable, Table

_INITIAL_BATCH_ID = -1
_DEFINITION_FILE = "_definition.json"


@dataclass(frozen=True)
class Shape:
    """The schema of a dimension table: its string columns and primary key."""

    columns: list[str]
    key: str = "id"

    @classmethod
    def of_rule(cls, rule: Row) -> "Shape":
        columns = list(dict.fromkeys(rule.sink_columns.split(",")))
        return cls(columns, "id" if rule.sink_pk is None else rule.sink_pk)


def _escape_column_name(column: str) -> str:
    """Escape reserved names and unsafe characters, since Spark is case-insensitive and treats dots specially."""
    escaped = re.sub(
        r"[^a-z0-9_]|^_|^p(?=art$)|^s(?=ink_table$)",
        lambda match: f"%{ord(match[0]):x}%",
        column,
    )
    return escaped or "%"


def _stored_columns(columns: Iterable[str]) -> list[Column]:
    """Build the expressions that project ``pk``, ``msg_id`` and ``data`` onto the storage schema."""
    values = (
        F.col("data")[F.lit(column)].alias(_escape_column_name(column))
        for column in columns
    )
    return [*values, F.col("pk").alias("_pk"), F.col("msg_id").alias("_msg_id")]


class Dimension:
    """A dimension table. Records are read and written as ``pk`` and ``data``, a map of column name to value."""

    def __init__(self, name: str, folder: Folder, schema: Shape):
        self.name = name
        self.shape = schema
        columns_ddl = ", ".join(
            f"`{_escape_column_name(column)}` string" for column in schema.columns
        )
        table = Table(
            name,
            f"{columns_ddl}, _pk string, _msg_id bigint",
            key=("_pk",),
            version=("_msg_id",),
        )
        self.table = StoredTable(folder, table)

    def upsert(self, records: DataFrame, batch_id: int) -> None:
        """Upsert full rows, at most one per ``pk``. Across batches, the highest ``msg_id`` takes precedence."""
        self.table.write(records.select(_stored_columns(self.shape.columns)), batch_id)

    def records(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current records, optionally filtered by ``keys``, a single-column DataFrame of primary keys."""
        df = self.table.read(keys=None if keys is None else keys.toDF("_pk"))
        values = F.array(
            *(f"`{_escape_column_name(column)}`" for column in self.shape.columns)
        )
        data = F.map_from_arrays(F.lit(self.shape.columns), values)
        return df.select(
            F.col("_pk").alias("pk"),
            F.col("_msg_id").alias("msg_id"),
            data.alias("data"),
        )

    def read(self, columns: tuple[str, ...] | None = None) -> DataFrame:
        """Return the current rows, with nulls for requested columns that are not in the schema."""
        columns_by_name = {
            name: F.col(f"`{_escape_column_name(name)}`") for name in self.shape.columns
        }
        null_column = F.lit(None).cast("string")
        return self.table.read().select(
            *(
                columns_by_name.get(name, null_column).alias(name)
                for name in columns or columns_by_name
            )
        )


class DimensionStore:
    """Creates, alters and drops dimensions. Each schema version is a numbered folder; the latest is active."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def dimensions(self) -> list[Dimension]:
        return list(
            filter(None, (self.find(table_name(name)) for name in self._folder.names()))
        )

    def find(self, name: str) -> Dimension | None:
        table_folder = self._folder / folder_name(name)
        for version in sorted(table_folder.names(), key=int, reverse=True):
            definition_file = table_folder / version / _DEFINITION_FILE
            if definition_file.exists():
                return Dimension(
                    name, table_folder / version, Shape(**definition_file.read_json())
                )
        return None

    def define(
        self, name: str, schema: Shape, initial_df: DataFrame | None = None
    ) -> Dimension:
        """Create a table with the given schema, or migrate an existing table to it.

        An existing table keeps all its rows, with nulls in added columns. A new table is seeded from
        ``initial_df``, keyed by ``id``, or starts empty.
        """
        table_folder = self._folder / folder_name(name)
        existing = self.find(name)
        version_folder = table_folder / str(
            1 + max(map(int, table_folder.names()), default=0)
        )
        dimension = Dimension(name, version_folder, schema)
        if existing:
            dimension.upsert(existing.records(), _INITIAL_BATCH_ID)
        elif initial_df is not None:
            data = F.map_from_arrays(
                F.lit(initial_df.columns), F.array(*initial_df.columns)
            )
            records = initial_df.select(
                F.col("id").alias("pk"), F.lit(None).alias("msg_id"), data.alias("data")
            )
            dimension.upsert(records, _INITIAL_BATCH_ID)
        # Write the definition last: readers use the previous schema version until it exists.
        (version_folder / _DEFINITION_FILE).write_json(vars(schema))
        return dimension

    def upsert(
        self, dimensions: Mapping[str, Dimension], records: DataFrame, batch_id: int
    ) -> None:
        """Like :meth:`Dimension.upsert`, but route each record to its ``sink_table`` in a single write.

        Each file has the columns of all dimensions. Those belonging to other dimensions are null and never read.
        """
        columns = dict.fromkeys(
            column
            for dimension in dimensions.values()
            for column in dimension.shape.columns
        )
        df = records.select("sink_table", *_stored_columns(columns))
        write_routed(
            df,
            lambda name: dimensions[name].table,
            self._folder,
            batch_id,
            format="parquet",
        )

    def changed_keys(self, name: str, batch_bytes: int | None = None) -> DataFrame:
        """Stream the key of every row written to a dimension. The stream survives schema changes and drops."""
        all_versions = StoredTable(
            self._folder / folder_name(name) / "*", Table(name, "_pk string")
        )
        return all_versions.stream(batch_bytes, ignoreMissingFiles="true")

    def drop(self, name: str) -> None:
        """Soft-delete a table by moving its files to ``_dropped``, so an accidental drop can be undone."""
        table_folder = self._folder / folder_name(name)
        if table_folder.exists():
            archive_folder = self._folder / "_dropped" / folder_name(name)
            table_folder.move_to(archive_folder / str(1 + len(archive_folder.names())))
