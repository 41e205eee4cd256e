"""Tables of plain Parquet or JSON files with exactly-once micro-batch writes.

A batch is written to a hidden staging folder and committed by renaming it to ``part=batch_<id>``. A retried or
replayed batch is skipped if that folder exists. Keyed tables are merge-on-read: upserts append new rows and reads
reduce them to one row per key, so write cost scales with batch size rather than table size.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.folders import Folder, OwnFolder
from tallyhouse.operators.joins import having_keys, hint_shuffle_join, bloom_prefilter
from tallyhouse.operators.versions import latest
from tallyhouse.session import create_empty_df
from tallyhouse.sinks.retry import with_retries

COMPACTION_FAN_IN = 16
# Uncompressed JSON would be many times the input size. The fastest gzip level removes most of that cheaply.
# Gzip files are not splittable, so cap the number of records per file.
TEXT_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "1000000",
}
# A lookup pushes its keys' hash buckets down to the scan, so this also bounds what is collected to the driver.
LOOKUP_BUCKETS = 1 << 14

_PREFILTER_MIN_ROWS_PER_KEY = 4
_PART_NAME_PATTERN = re.compile(r"part=(?:batch|merged)_(-?\d+)(?:_(\d+))?")


@dataclass(frozen=True)
class Table:
    """A table definition: schema, storage layout and merge behavior.

    Rows are deduplicated by ``key``, keeping the highest ``version``, unless a custom ``merge`` is given.
    A merged row whose ``present`` column is false is a tombstone that deletes its key.

    ``clustered`` files are sorted by a hash of the first key column. Lookups can then skip most pages using
    Parquet statistics, even when the keys are scattered.
    """

    name: str
    schema: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    clustered: bool = False

    def merged(self, rows: DataFrame) -> DataFrame:
        """Merge to one row per key. Merging incrementally must give the same result as merging all rows at once."""
        if self.merge:
            return self.merge(rows)
        return latest(rows, self.key, self.version) if self.version else rows

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, order and cast columns to match the table schema."""
        schema = StructType.fromDDL(self.schema)
        return rows.selectExpr(*(f"`{name}`" for name in schema.names)).to(schema)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    """Remove tombstones and the ``present`` column from merged rows."""
    return rows.where("present").drop("present") if "present" in rows.columns else rows


def _approx_key_count(keys: DataFrame) -> Column:
    return F.approx_count_distinct(F.xxhash64(*keys.columns), rsd=0.15)


def _build_range_filter(keys: DataFrame) -> tuple[Column, int]:
    """Return a range predicate on the first key column and the approximate key count.

    If that column increases over time, the scan can skip old files using min/max statistics.
    """
    leading_key = F.col(keys.columns[0])
    *bounds, key_count = keys.agg(
        F.min(leading_key).cast("string"),
        F.max(leading_key).cast("string"),
        _approx_key_count(keys),
    ).first()
    return (
        leading_key.isNull()
        | leading_key.between(
            *(F.lit(bound).cast(keys.dtypes[0][1]) for bound in bounds)
        ),
        key_count,
    )


def _bucket(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(LOOKUP_BUCKETS))


def _build_bucket_filter(keys: DataFrame) -> tuple[Column, int]:
    """Return a hash bucket predicate and the approximate key count. Rows written without a bucket always match."""
    buckets, key_count = keys.agg(
        F.array_join(F.collect_set(_bucket(keys.columns[0])), ", "),
        _approx_key_count(keys),
    ).first()
    return F.expr(f"_bucket is null or _bucket in ({buckets or -1})"), key_count


class _Part(NamedTuple):
    first: int
    last: int
    name: str


def _get_active_parts(names: list[str], before: int | None = None) -> list[_Part]:
    """Return the parts not superseded by compaction, oldest first."""
    matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, names))
    all_parts = (
        _Part(int(match[1]), int(match[2] or match[1]), match[0]) for match in matches
    )
    active_parts: list[_Part] = []
    for part in sorted(all_parts, key=lambda part: (part.first, -part.last)):
        if (before is None or part.last < before) and not (
            active_parts and part.last <= active_parts[-1].last
        ):
            active_parts.append(part)
    return active_parts


def list_superseded_parts(folder: Folder) -> list[str]:
    """Recursively list the paths of parts under ``folder`` that compaction has replaced."""
    names = folder.names()
    active_names = {part.name for part in _get_active_parts(names)}
    if not active_names:
        return [path for name in names for path in list_superseded_parts(folder / name)]
    return [
        (folder / name).path
        for name in names
        if _PART_NAME_PATTERN.fullmatch(name) and name not in active_names
    ]


class StoredTable:
    """A table stored in a folder. It has a single writer: the job whose batch ids identify its parts.

    If no other job reads the table, pass ``owned_folders`` to track the parts written in this run.
    Those parts are deleted once compaction has replaced them.
    """

    def __init__(
        self,
        folder: Folder,
        table: Table,
        owned_folders: dict[str, OwnFolder] | None = None,
    ):
        self.folder = folder
        self.table = table
        self._own_folders = owned_folders

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed. Expects at most one row per key."""
        self._compact(batch_id)
        self._commit(rows, f"part=batch_{batch_id}")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Like :meth:`write`, but merge rows with duplicate keys first."""
        self.write(
            self.table.merged(self.table.conform(rows)) if self.table.key else rows,
            batch_id,
        )

    def adopt(self, staging: Folder, batch_id: int) -> None:
        """Like :meth:`write`, but commit files that are already staged."""
        self._compact(batch_id)
        target = self.folder / f"part=batch_{batch_id}"
        if not target.exists():
            staging.move_to(target)

    def has_batches(self, before: int | None = None) -> bool:
        return bool(self._parts(before))

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        return self._load([f"part=batch_{batch_id}"])

    def appended(self, before: int | None = None) -> DataFrame:
        """Read the stored rows without merging. ``before`` excludes that batch and later ones, for replay."""
        return self._load([part.name for part in self._parts(before)])

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``keys``, whose columns must be a subset of the table key."""
        parts = self._parts(before)
        part_names = [part.name for part in parts]
        df = (
            self._load(part_names)
            if not parts or keys is None
            else self._look_up(part_names, keys)
        )
        return _drop_tombstones(
            self.table.merged(df).select(*df.columns) if len(parts) > 1 else df
        )

    def stream(self, batch_bytes: int | None = None, **options: str) -> DataFrame:
        """Stream all appended rows for downstream jobs. ``options`` are passed to the reader."""
        rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        reader = (
            self.folder.spark.readStream.format(self.table.format)
            .schema(self.table.schema)
            .options(**rate_limit)
        )
        return reader.load((self.folder / "part=batch_*").path, **options)

    def _parts(self, before: int | None = None) -> list[_Part]:
        return _get_active_parts(self.folder.names(), before)

    def _load(
        self, part_names: list[str], bucket_filter: Column | None = None
    ) -> DataFrame:
        spark = self.folder.spark
        if not part_names:
            return create_empty_df(spark, self.table.schema)
        schema = (
            self.table.schema
            if bucket_filter is None
            else f"{self.table.schema}, _bucket int"
        )
        reader = (
            spark.read.format(self.table.format)
            .schema(schema)
            .option("basePath", self.folder.path)
        )
        df = reader.load([(self.folder / name).path for name in part_names]).drop(
            "part"
        )
        return df if bucket_filter is None else df.where(bucket_filter).drop("_bucket")

    def _look_up(self, part_names: list[str], keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys``.

        A large key set hits every bucket and is too big to broadcast. If the table is much larger than the key set,
        a Bloom filter is applied on read; otherwise each batch would shuffle all previously stored rows.
        """
        use_buckets = self.table.clustered and keys.columns[0] == self.table.key[0]
        predicate, key_count = (
            _build_bucket_filter(keys) if use_buckets else _build_range_filter(keys)
        )
        is_small_lookup = key_count <= LOOKUP_BUCKETS
        df = (
            self._load(part_names, predicate if is_small_lookup else None)
            if use_buckets
            else self._load(part_names).where(predicate)
        )
        if is_small_lookup:
            return having_keys(df, keys)
        if self._load(part_names).count() > _PREFILTER_MIN_ROWS_PER_KEY * key_count:
            df = bloom_prefilter(df, keys, key_count)
        return having_keys(hint_shuffle_join(df), keys)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        rows = self.table.conform(rows)
        if not self.table.clustered:
            return rows
        return rows.withColumn(
            "_bucket", _bucket(self.table.key[0])
        ).sortWithinPartitions("_bucket")

    def _commit(self, rows: DataFrame, name: str) -> None:
        def stage_and_commit() -> None:
            if (self.folder / name).exists():
                return
            with OwnFolder(self.folder, "_staging") as staging:
                options = {} if self.table.format == "parquet" else TEXT_OPTIONS
                writer = (
                    self._laid_out(rows)
                    .write.format(self.table.format)
                    .options(**options)
                )
                writer.partitionBy(*self.table.partition_by).save(staging.path)
                part = staging.commit_as(self.folder / name)
            if self._own_folders is not None:
                self._own_folders[part.path] = part

        with_retries(stage_and_commit)

    def _compact(self, batch_id: int) -> None:
        """Compact each completed block of 16, 256, ... batches to reduce the number of folders a read opens."""
        blocks = defaultdict(list)
        for part in self._parts(before=batch_id):
            first_batch_id, block_size = max(part.first, 0), 1
            while first_batch_id // (block_size * COMPACTION_FAN_IN) < batch_id // (
                block_size * COMPACTION_FAN_IN
            ):
                block_size *= COMPACTION_FAN_IN
            if block_size > 1:
                blocks[block_size, first_batch_id // block_size].append(part)
        for block in blocks.values():
            if len(block) > 1:
                self._replace_by_one(block)

    def _replace_by_one(self, parts: list[_Part]) -> None:
        merged_df = self.table.merged(self._load([part.name for part in parts]))
        self._commit(
            merged_df.hint("rebalance", *self.table.partition_by),
            f"part=merged_{parts[0].first}_{parts[-1].last}",
        )
        for part in parts:
            if self._own_folders and (
                owned_folder := self._own_folders.pop(
                    (self.folder / part.name).path, None
                )
            ):
                owned_folder.remove()
