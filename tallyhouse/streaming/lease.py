"""Filesystem leases that let separate Spark applications detect which jobs are running."""

import time
from threading import Thread

from pyspark.sql.streaming import StreamingQuery

from tallyhouse.folders import Folder, OwnFolder

EXPIRY_SECONDS = 60

_RENEWAL_SECONDS = 5


def _get_holder_id(folder: Folder) -> str:
    return folder.spark.sparkContext.applicationId


def is_held_elsewhere(folder: Folder) -> bool:
    """Return whether another application holds an unexpired lease. A crashed application's lease times out."""
    other_leases = (
        folder / name
        for name in folder.names()
        if not name.startswith(f"{_get_holder_id(folder)}-")
    )
    return any(
        time.time() - lease.modified_second() < EXPIRY_SECONDS for lease in other_leases
    )


def hold_while_active(folder: Folder, query: StreamingQuery) -> None:
    """Acquire a lease and renew it in a background thread until the query terminates."""
    lease = OwnFolder(folder, _get_holder_id(folder)).keep_until_exit()

    def renew_lease() -> None:
        with lease:
            while query.isActive:
                lease.touch()
                time.sleep(_RENEWAL_SECONDS)

    Thread(target=renew_lease, name=f"lease of {query.name}", daemon=True).start()
