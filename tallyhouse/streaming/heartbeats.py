"""Heartbeats that advance the watermark of idle inputs."""

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import Folder, OwnFolder
from tallyhouse.functions.times import seconds_to_timestamp

# Older heartbeats belong to committed batches, which are never replayed.
_RETAINED_FOR_REPLAY = 3


class Heartbeats:
    """File-based heartbeats, each signalling that the listed inputs have no more events before a timestamp.

    The files are a regular streaming source, so a replayed batch sees the same heartbeats and a job runs no
    batches without new data.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._sent: deque[OwnFolder] = deque()

    def stream(self, spark: SparkSession, input_name: str) -> DataFrame:
        """Return the heartbeat stream for one input, with ``event_time`` and a non-null ``_heartbeat``."""
        heartbeats = spark.readStream.schema(
            "inputs array<string>, second bigint"
        ).json(f"{self._folder.path}/*/beat.json")
        matching = heartbeats.where(F.array_contains("inputs", input_name))
        return matching.select(
            seconds_to_timestamp("second").alias("event_time"),
            F.col("second").alias("_heartbeat"),
        )

    def send(self, input_names: Sequence[str], epoch_seconds: int) -> None:
        """Write a heartbeat. The previous heartbeat must already have been consumed."""
        self._sent.append(OwnFolder(self._folder, str(epoch_seconds)))
        (self._sent[-1] / "beat.json").write_json(
            {"inputs": list(input_names), "second": epoch_seconds}
        )
        if len(self._sent) > _RETAINED_FOR_REPLAY:
            self._sent.popleft().remove()
