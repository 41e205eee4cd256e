"""Read and write a tokenised corpus as binary Simple-8b files, sorted by ascending document id.

    <folder>/shard-<number>-<attempt>.s8b   concatenated frames
    <folder>/manifest/                      Parquet, one row per frame: file, offset, checksum and token count

A frame holds a few megabytes of whole documents, stored as little-endian 64-bit integers: ``MAGIC``, the lengths of
seven arrays, then the arrays. These are the document ids, the indices of rows with a null id, the documents' token
offsets, and the four fields of :class:`tallyhouse.llm.simple8b.EncodedIds`.

Each task attempt writes its own file, and Spark commits the manifest rows of only one attempt. Executor loss can
therefore leave an orphaned file, but cannot corrupt the corpus.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.folders import Folder
from tallyhouse.llm.arrays import to_binary_array, lengths_to_offsets
from tallyhouse.llm.rows import select_id_and_text, get_shuffle_partitions
from tallyhouse.llm.simple8b import EncodedIds, decode, encode
from tallyhouse.llm.tokens import broadcast_encoder

MAGIC = b"S8BIDS01"
_ARRAYS_PER_FRAME = 7
_SHARD_BOUND_CHARACTERS = 32

_MANIFEST_SCHEMA = "shard long, file string, position long, size long, crc32 long, tokens_before long, tokens long"


def _encode_frame(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> bytes:
    null_indices = np.flatnonzero(doc_ids.is_null().to_numpy(zero_copy_only=False))
    arrays = [
        doc_ids.fill_null(0).to_numpy(),
        null_indices,
        offsets,
        *encode(token_ids),
    ]
    sizes = np.array([len(array) for array in arrays])
    return MAGIC + b"".join(array.astype("<u8").tobytes() for array in (sizes, *arrays))


def _decode_frame(frame: bytes, tokens_before: int) -> pa.RecordBatch:
    payload = np.frombuffer(frame, "<u8", offset=len(MAGIC))
    bounds = _ARRAYS_PER_FRAME + lengths_to_offsets(
        payload[:_ARRAYS_PER_FRAME].view(np.int64)
    )
    doc_ids, null_indices, offsets, *encoded = (
        payload[start:end] for start, end in pairwise(bounds)
    )
    offsets = offsets.view(np.int64)
    return pa.record_batch(
        {
            "doc_id": pa.array(
                doc_ids.view(np.int64),
                mask=np.isin(np.arange(len(doc_ids)), null_indices),
            ),
            "start": tokens_before + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(
                decode(EncodedIds(*encoded), 0, int(offsets[-1])), offsets
            ),
        }
    )


def _to_arrow_uri(folder: Folder) -> str:
    return re.sub(r"^s3[an]:", "s3:", folder.uri())


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, eos_token_id: int
) -> None:
    """Tokenise documents, append ``eos_token_id`` to each, and write them as a new corpus under ``path``.

    The path must be on a file system accessible to both Spark and Arrow from every executor.

    Null or empty text is encoded as just the EOS token. Every row is written: rows with the same id are ordered by
    text, and null ids sort last. Other columns are ignored, and empty input produces an empty corpus.
    """
    folder = Folder(docs.sparkSession, path)
    uri = _to_arrow_uri(folder)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, eos_token_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        fs, root = FileSystem.from_uri(uri)
        file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.s8b"
        manifest_rows = []
        with fs.open_output_stream(f"{root}/{file_name}") as file:
            for doc_ids, token_ids, offsets in encoder.value.encode_batches(
                chain([first_batch], batches)
            ):
                frame = _encode_frame(doc_ids, token_ids, offsets)
                location = {
                    "shard": shard_id,
                    "file": file_name,
                    "position": file.tell(),
                    "size": len(frame),
                }
                manifest_rows.append(
                    location
                    | {
                        "crc32": zlib.crc32(frame),
                        "tokens_before": tokens_written,
                        "tokens": len(token_ids),
                    }
                )
                file.write(frame)
                tokens_written += len(token_ids)
        yield pa.RecordBatch.from_pylist(manifest_rows)

    id_order = F.col("doc_id").asc_nulls_last()
    # Also partition on a text prefix, so that rows sharing a placeholder id do not skew a single shard.
    sharded = select_id_and_text(docs).repartitionByRange(
        id_order, F.left("text", F.lit(_SHARD_BOUND_CHARACTERS))
    )
    sorted_docs = sharded.sortWithinPartitions(id_order, "text")
    sorted_docs.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        (folder / "manifest").path
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus written by :func:`write_token_files`. A corrupt frame raises an error.

    Returns ``doc_id``, ``start`` (the total token count of all preceding documents), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers).
    """
    folder = Folder(spark, path)
    uri = _to_arrow_uri(folder)

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                frame = file.read_at(entry["size"], entry["position"])
            if not frame.startswith(MAGIC) or zlib.crc32(frame) != entry["crc32"]:
                raise OSError(
                    f"{entry['file']} is damaged in the frame at byte {entry['position']}"
                )
            yield _decode_frame(frame, entry["shard_start"] + entry["tokens_before"])

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet((folder / "manifest").path)
    shard_totals = manifest.groupBy("shard").agg(F.sum("tokens").alias("total"))
    # The unpartitioned window is safe: it has one row per shard, bounded by the number of shuffle partitions.
    shard_starts = shard_totals.withColumn(
        "shard_start", F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    )
    partitioned = manifest.join(shard_starts, "shard").repartition(
        get_shuffle_partitions(spark), "shard", "position"
    )
    return partitioned.mapInArrow(
        read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )
