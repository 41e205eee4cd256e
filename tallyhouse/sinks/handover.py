"""Short-lived state persisted as snapshots between micro-batches."""

from pyspark.sql import DataFrame

from tallyhouse.folders import Folder, OwnFolder
from tallyhouse.sinks.tables import StoredTable, Table


class SnapshotState:
    """State that each batch replaces with a full snapshot, dropping any rows it does not save again.

    The previous snapshot is retained for replay. Older snapshots are deleted if this run wrote them.
    """

    def __init__(
        self, folder: Folder, table: Table, owned_folders: dict[str, OwnFolder]
    ):
        self._folder = folder
        self._table = table
        self._own_folders = owned_folders

    def save(self, rows: DataFrame, batch_id: int) -> None:
        snapshot = OwnFolder(self._folder, str(batch_id))
        StoredTable(snapshot, self._table).write(rows, batch_id)
        self._own_folders[snapshot.path] = snapshot
        for expired in self._copies(before=batch_id)[1:]:
            if expired.path in self._own_folders:
                self._own_folders.pop(expired.path).remove()

    def load(self, before: int | None = None) -> DataFrame:
        """Load the latest snapshot with a batch id below ``before``, or an empty DataFrame if there is none."""
        return StoredTable(
            next(iter(self._copies(before)), self._folder), self._table
        ).read()

    def _copies(self, before: int | None) -> list[Folder]:
        """List the committed snapshots, newest first."""
        names = sorted(
            self._folder.names(),
            key=lambda name: int(name.partition("-")[0]),
            reverse=True,
        )
        snapshots = (self._folder / name for name in names)
        return [
            snapshot
            for snapshot in snapshots
            if StoredTable(snapshot, self._table).has_batches(before)
        ]
