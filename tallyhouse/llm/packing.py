"""Packing documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Pieces of the same length are interchangeable, so packing patterns are computed from the length histogram, whose
size is bounded by the sequence capacity. Spark then ranks the pieces within each length and joins them to their
slots. The packing is therefore global and independent of how the corpus is partitioned.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_binary_array, concat_ranges
from tallyhouse.llm.rows import (
    select_id_and_text,
    get_shuffle_partitions,
    unique_column_name,
    stage_to_storage,
)
from tallyhouse.llm.tokens import broadcast_encoder

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and split them into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).

    Null or empty text yields only ``end_id``. Each row is a separate document, even if its id is null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encoder.value.encode_batches(batches):
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            rows = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            starts = np.maximum(
                doc_lengths[rows] - (piece_counts[rows] - piece_indices) * capacity, 0
            )
            piece_offsets = np.append(offsets[rows] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _subset_sums(
    available: Mapping[int, int], room: int, lengths: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Add pieces one at a time, yielding each length with a bitset of the reachable subset sums up to ``room``."""
    sums, capacity_mask = 1, (2 << room) - 1
    yield 0, sums
    for length in lengths:
        for _ in range(min(available[length], room // length)):
            sums |= (sums << length) & capacity_mask
            yield length, sums


def _backtrack_subset(
    states: list[tuple[int, int]], prefer_late_offers: bool
) -> Counter:
    selected = Counter()
    remaining = states[-1][1].bit_length() - 1
    for (length, _), (_, prev_sums) in pairwise(reversed(states)):
        is_feasible = length <= remaining and prev_sums >> (remaining - length) & 1
        is_required = not prev_sums >> remaining & 1
        if is_required or (is_feasible and prefer_late_offers):
            selected[length] += 1
            remaining -= length
    return selected


def fullest_sparing_short(
    available: Mapping[int, int], room: int, slack: int = 0
) -> Counter:
    """Return the subset that fills ``room`` best, or to within ``slack``, maximising its shortest piece's length."""
    states = []
    for length, sums in _subset_sums(available, room, sorted(available, reverse=True)):
        states.append((length, sums))
        if sums.bit_length() > room - slack:
            break
    return _backtrack_subset(states, prefer_late_offers=False)


def fullest_using_long(available: Mapping[int, int], room: int) -> Counter:
    """Return the subset that fills ``room`` best, breaking ties in favour of the longest pieces."""
    return _backtrack_subset(
        list(_subset_sums(available, room, sorted(available))), prefer_late_offers=True
    )


def _generate_patterns(
    histogram: Mapping[int, int], capacity: int, select_subset: Callable
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, bin count)`` pairs, combining the longest remaining piece with the best-fitting subset.

    A pattern remains the best choice until one of its lengths runs out, so all its bins are allocated in one step.
    """
    available = Counter(histogram)
    while available:
        longest = max(available)
        available[longest] -= 1
        pattern = select_subset(available, capacity - longest) + Counter([longest])
        available[longest] += 1
        num_bins = min(available[length] // count for length, count in pattern.items())
        available -= Counter(
            {length: count * num_bins for length, count in pattern.items()}
        )
        yield pattern, num_bins


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return ``(pattern, bin count)`` pairs that pack every piece in the length histogram.

    The pieces left for the last bins depend on how ties are broken and on how much slack is allowed (Fleszar and
    Hindi, 2002). No heuristic is always best, so four are tried and the plan with the fewest bins is returned.
    """
    heuristics = [
        partial(fullest_sparing_short, slack=slack)
        for slack in (0, capacity // 512, capacity // 128)
    ]
    plans = (
        list(_generate_patterns(histogram, capacity, heuristic))
        for heuristic in (fullest_using_long, *heuristics)
    )
    return min(plans, key=lambda plan: sum(num_bins for _, num_bins in plan))


def _assign_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_SCHEMA`` rows that map each length's rank ranges to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_bins in minimum_slack_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_bins, count, sequence_id, offset
            next_rank[length] += count * num_bins
            offset += count * length
        sequence_id += num_bins


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by ``length`` into sequences of ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    Sequences are numbered from 0 and have no gaps. Duplicate rows are separate pieces, and pieces of equal length are
    interchangeable. The two output columns are overwritten if present; others are preserved. Empty input returns no
    rows. Rows whose length is null or not between 1 and ``capacity`` cannot be packed and get nulls.
    """
    spark = pieces.sparkSession
    row_id_col = unique_column_name(pieces, "serial")
    pieces = stage_to_storage(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    # Salt the ranking window to avoid skew, since most pieces of long documents have the same length.
    salted = pieces.where(F.col("length").between(1, capacity)).select(
        row_id_col,
        "length",
        F.pmod(F.xxhash64(row_id_col), F.lit(get_shuffle_partitions(spark))).alias(
            "salt"
        ),
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    bucket_counts = stage_to_storage(
        salted.groupBy("length", "salt").count().withColumn("before", rank_offset)
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy(row_id_col))
        - 1
    )
    ranked = salted.join(bucket_counts, ["length", "salt"]).withColumn(
        "rank", F.col("before") + rank_in_bucket
    )

    # The sizes of the histogram and slot table are bounded by the capacity, not the corpus size.
    histogram = dict(bucket_counts.groupBy("length").agg(F.sum("count")).collect())
    slots = F.broadcast(
        spark.createDataFrame(list(_assign_slots(histogram, capacity)), _SLOT_SCHEMA)
    )
    assignments = ranked.join(slots, "length").where(
        "first_rank <= rank and rank < end_rank"
    )
    assignments = assignments.selectExpr(
        row_id_col,
        "first_sequence + (rank - first_rank) div per_sequence as sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length as offset",
    )
    return pieces.join(assignments, row_id_col, "left").drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' start ``offsets`` for building attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = (
        packed.where("sequence_id is not null")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )
