"""Writer for file-backed message topics."""

import math
import time

from pyspark.sql import DataFrame

from tallyhouse.folders import Folder, OwnFolder

# A few megabytes per file, so a micro-batch has several files per core. A larger file would go to a single task.
MESSAGES_PER_FILE = 100_000

_FILE_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_SECONDS_BETWEEN_FILES = 0.01


def append_messages(messages: DataFrame, path: str) -> None:
    """Append messages to the topic at ``path`` so that a stream reads them in ``msg_id`` order.

    The file source orders by modification time, which is set explicitly so it does not depend on task completion.
    """
    spark = messages.sparkSession
    topic = Folder(spark, path)
    num_files = max(
        math.ceil(messages.count() / MESSAGES_PER_FILE),
        spark.sparkContext.defaultParallelism,
    )
    with OwnFolder(topic, "_staging") as staging:
        messages.repartitionByRange(num_files, "msg_id").write.options(
            **_FILE_OPTIONS
        ).parquet(staging.path)
        base_mtime = max(
            [time.time(), *((topic / name).modified_second() for name in topic.names())]
        )
        file_names = sorted(staging.names(), key=lambda name: int(name.split("-")[1]))
        for index, name in enumerate(file_names, start=1):
            (staging / name).set_modified(base_mtime + index * _SECONDS_BETWEEN_FILES)
            (staging / name).move_to(topic / name)
