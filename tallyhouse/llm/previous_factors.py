"""Substring deduplication using suffix arrays and longest previous factors (Crochemore and Ilie, 2008).

The longest previous factor (LPF) of a position is its longest match with any earlier position. In suffix order the
best earlier match is the nearest smaller position on either side.

Only matches of at least ``width`` bytes matter, and suffixes with a common prefix that long have the same minimizer.
The suffix array can therefore be split into one small array per minimizer and distributed across Spark tasks, and
suffixes with a unique minimizer are never sorted. Adjacent suffixes are shuffled together as one *segment* of text
and are truncated at the end of that segment.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    merge_spans,
    minimizer_runs,
    mix64,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
    to_struct_lists,
    find_run_indices,
    run_offsets,
)
from tallyhouse.llm.blocks import (
    Block,
    Blocks,
    lookup_frequencies,
    apply_per_partition,
    count_repeated_keys,
)
from tallyhouse.llm.rows import get_shuffle_partitions, stage_to_storage
from tallyhouse.llm.texts import Texts
from tallyhouse.operators.joins import union_all

_SUFFIXES_PER_BATCH = 1 << 14
_SEGMENTS_PER_PARTITION = 1 << 15

# ``place`` packs the block number (high 32 bits) and byte offset (low 32 bits). A row with ``content`` is a segment
# still to be sorted, in one of its group's ``shares`` salt buckets; a row without it is a confirmed duplicate span.
_MATCH_SCHEMA = (
    "place long, length long, doc_id long, group long, shares long, content binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary"


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's match length with its nearest predecessor in suffix order that starts earlier in the corpus.

    ``lcp`` is the longest common prefix array. The search is vectorised with pointer jumping, and stops for a suffix
    once its match is shorter than ``min_length``.
    """
    candidates = np.arange(len(positions)) - 1
    match_lengths = np.append(0, lcp)
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[candidates[active]] > positions[active]]):
        skipped = candidates[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        candidates[active] = candidates[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute the LPF array of the suffixes ``data[start:start + length]``, which must be in corpus order.

    Factors shorter than ``min_length`` are reported as 0.
    """
    factors = np.zeros(len(starts), np.int64)
    if len(starts) < 2:
        return factors
    key_size = int(lengths.max()) + 1
    min_start = starts.min()
    padded = np.append(
        data[min_start : starts.max() + key_size], np.zeros(key_size, np.uint8)
    )
    suffixes = sliding_window_view(padded, key_size)[starts - min_start]
    # UTF-8 never uses byte 255, so adding one frees 0 as the end-of-suffix sentinel.
    suffixes += 1
    suffixes *= sliding_window_view(np.repeat(np.uint8([1, 0]), key_size), key_size)[
        key_size - lengths
    ]
    suffix_array = np.argsort(suffixes.view(f"S{key_size}").ravel(), kind="stable")
    suffixes = suffixes[suffix_array]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), lengths[suffix_array[1:]])
    left_matches = _match_with_previous_smaller(suffix_array, lcp, min_length)
    right_matches = _match_with_previous_smaller(
        suffix_array[::-1], lcp[::-1], min_length
    )[::-1]
    factors[suffix_array] = np.maximum(left_matches, right_matches)
    return factors


@dataclass(frozen=True)
class _Suffixes:
    """Suffixes backed by ``texts``, with their corpus positions and sort groups."""

    texts: Texts
    starts: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    ids: np.ndarray
    groups: np.ndarray
    shares: np.ndarray

    def __getitem__(self, index) -> "_Suffixes":
        arrays = (
            self.starts,
            self.lengths,
            self.places,
            self.ids,
            self.groups,
            self.shares,
        )
        return _Suffixes(self.texts, *(values[index] for values in arrays))

    def with_inner_suffixes(self, width: int) -> "_Suffixes":
        """Expand each entry into all of its suffixes of at least ``width`` bytes."""
        counts = self.lengths - width + 1
        parents = self[np.repeat(np.arange(len(counts)), counts)]
        shifts = concat_ranges(0, counts)
        shifted = (
            parents.starts + shifts,
            parents.lengths - shifts,
            parents.places + shifts,
        )
        return _Suffixes(
            self.texts, *shifted, parents.ids, parents.groups, parents.shares
        )

    def regrouped_by_prefix(self, width: int, group_size: int) -> "_Suffixes":
        """Truncate to ``width`` bytes and regroup by that prefix, which each old salt bucket emits at most once."""
        lengths = np.full_like(self.lengths, width)
        groups = self.texts.hashes(self.starts, lengths)
        salt_counts = -(-self.shares // group_size)
        return _Suffixes(
            self.texts, self.starts, lengths, self.places, self.ids, groups, salt_counts
        )

    def factors(self, min_length: int) -> np.ndarray:
        order = np.lexsort((self.places, self.ids))
        factors = np.empty_like(order)
        factors[order] = longest_previous_factors(
            self.texts.data, self.starts[order], self.lengths[order], min_length
        )
        return factors

    def as_segments(self) -> pa.Table:
        salt = mix64(self.places) % self.shares.astype(np.uint64)
        return pa.table(
            {
                "place": self.places,
                "length": self.lengths,
                "doc_id": self.ids,
                "group": mix64(self.groups + salt).view(np.int64),
                "shares": self.shares,
                "content": to_binary_array(
                    self.texts.data[concat_ranges(self.starts, self.lengths)],
                    lengths_to_offsets(self.lengths),
                ),
            }
        )


def _copies(positions: np.ndarray, lengths: np.ndarray) -> pa.Table:
    starts, ends = merge_spans(positions, positions + lengths)
    return pa.table({"place": starts, "length": ends - starts})


def _resolve_whole_segments(
    segments: _Suffixes, width: int
) -> tuple[pa.Table, _Suffixes]:
    """Return the spans of fully duplicated segments, and the segments that remain unresolved.

    Only the first suffix of each segment is sorted. If its LPF covers the segment, the other suffixes can be skipped.
    """
    is_duplicate = segments.factors(width) == segments.lengths
    return (
        _copies(segments.places[is_duplicate], segments.lengths[is_duplicate]),
        segments[~is_duplicate],
    )


def _anchored_runs(
    texts: Texts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    minimizer_length = (width + 2) // 3
    rank_keys = texts.octets if minimizer_length >= 8 else texts.data
    run_starts, counts, minimizer_starts = minimizer_runs(
        rank_keys, texts.starts, texts.ends, width, minimizer_length
    )
    return (
        run_starts,
        counts,
        texts.hashes(
            minimizer_starts, np.full_like(minimizer_starts, minimizer_length)
        ),
    )


def _find_initial_matches(blocks: Blocks, width: int, group_size: int) -> DataFrame:
    """Find segments with a repeated minimizer, resolving duplicates within a batch before they are shuffled."""
    num_buckets = blocks.count
    minimizer_counts = count_repeated_keys(
        blocks, lambda block: _anchored_runs(Texts(block.rows["text"]), width)[2]
    )

    def extract_segments(block: Block, repeated_keys: pa.Table) -> pa.Table:
        texts = Texts(block.rows["text"])
        starts, counts, minimizers = _anchored_runs(texts, width)
        frequency = lookup_frequencies(minimizers, repeated_keys, num_buckets)
        origins = (
            block.number << 32 | starts,
            block.ids[find_run_indices(texts.offsets, starts)],
        )
        segments = _Suffixes(
            texts,
            starts,
            counts + width - 1,
            *origins,
            minimizers,
            -(-frequency // group_size),
        )
        segments = segments[frequency > 1]
        results = [segments[:0].as_segments()]
        for offset in range(0, len(segments.starts), _SUFFIXES_PER_BATCH):
            copies, unresolved = _resolve_whole_segments(
                segments[offset : offset + _SUFFIXES_PER_BATCH], width
            )
            results += [copies, unresolved.as_segments()]
        return pa.concat_tables(results, promote_options="default").combine_chunks()

    return blocks.map_with(minimizer_counts, extract_segments, _MATCH_SCHEMA)


def _batch_by_group(segments: _Suffixes, weights: np.ndarray) -> list[_Suffixes]:
    """Batch segments by weight without splitting any group. The input must be sorted by group."""
    offsets = run_offsets(segments.groups)
    totals = np.diff(lengths_to_offsets(weights)[offsets])
    return [
        segments[offsets[batch.start] : offsets[batch.stop]]
        for batch in split_by_weight(totals, _SUFFIXES_PER_BATCH)
    ]


def _find_repeats_in_groups(table: pa.Table, width: int, group_size: int) -> pa.Table:
    """Find the duplicate spans in each group.

    First occurrences in a salted group are re-emitted so that the next pass can compare them across salt buckets.
    """
    table = table.sort_by("group")
    texts = Texts(table["content"], b"")
    lengths, positions, doc_ids, groups, salt_counts = (
        table[name].to_numpy()
        for name in ("length", "place", "doc_id", "group", "shares")
    )
    input_segments = _Suffixes(
        texts,
        texts.starts,
        lengths,
        positions,
        doc_ids,
        groups.view(np.uint64),
        salt_counts,
    )
    results = [input_segments[:0].as_segments()]
    for segments in _batch_by_group(input_segments, np.ones_like(lengths)):
        copies, segments = _resolve_whole_segments(segments, width)
        results.append(copies)
        segment_counts = np.diff(run_offsets(segments.groups))
        # Suffixes of the same segment have their minimizer at different offsets, so they cannot match each other.
        segments = segments[
            np.repeat(segment_counts > 1, segment_counts) | (segments.shares > 1)
        ]
        for batch in _batch_by_group(segments, segments.lengths - width + 1):
            suffixes = batch.with_inner_suffixes(width)
            factors = suffixes.factors(width)
            results.append(_copies(suffixes.places[factors > 0], factors[factors > 0]))
            first_occurrences = suffixes[(factors == 0) & (suffixes.shares > 1)]
            results.append(
                first_occurrences.regrouped_by_prefix(width, group_size).as_segments()
            )
    return pa.concat_tables(results, promote_options="default").combine_chunks()


def _remove_spans(block: Block, copies: pa.Table) -> pa.Table:
    texts = Texts(block.rows["text"])
    starts = copies["place"].to_numpy() & 0xFFFFFFFF
    starts, ends = merge_spans(starts, starts + copies["length"].to_numpy())
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[texts.ends] = keep_mask[concat_ranges(starts, ends - starts)] = False
    span_offsets = np.searchsorted(starts, texts.offsets)
    doc_starts = texts.starts[find_run_indices(texts.offsets, starts)]
    n_bytes = texts.ends - texts.starts
    n_removed = np.diff(lengths_to_offsets(ends - starts)[span_offsets])
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "removed": to_struct_lists(
                span_offsets, start=starts - doc_starts, end=ends - doc_starts
            ),
            "kept": to_binary_array(
                texts.data[keep_mask], lengths_to_offsets(n_bytes - n_removed)
            ),
        }
    )


def remove_repeated_bytes(
    docs: DataFrame, width: int = 100, group_size: int = 2000
) -> DataFrame:
    """Remove every substring of ``width`` UTF-8 bytes that also occurs earlier, keeping the first occurrence.

    Occurrences are ordered by document id, then by start offset. Matches never cross documents, may overlap, and are
    evaluated against the original input. Each input row yields ``doc_id``, ``n_bytes``, ``n_removed``, ``removed``
    (maximal half-open byte ranges) and ``kept`` (the remaining bytes; a multi-byte character may be split).

    A minimizer with more than ``group_size`` segments is salted into separately sorted buckets, whose unmatched
    suffixes are compared in a later pass. This bounds the work per task and does not affect the result.

    Null text is treated as empty, and null ids sort last. Rows that share an id are separate documents in a
    deterministic order, so one of a set of duplicate rows keeps its text. Other columns are ignored, and empty input
    returns no rows.
    """
    if width < 1 or group_size < 2:
        raise ValueError("width must be positive and group_size at least 2")
    blocks = Blocks(docs)
    passes = [stage_to_storage(_find_initial_matches(blocks, width, group_size))]
    while pending_count := (segments := passes[-1].where("shares is not null")).count():
        num_partitions = max(
            pending_count // _SEGMENTS_PER_PARTITION,
            get_shuffle_partitions(docs.sparkSession),
        )
        partitioned = segments.withColumn(
            "part", F.pmod("group", F.lit(num_partitions))
        )
        passes.append(
            stage_to_storage(
                apply_per_partition(
                    partitioned,
                    lambda _, table: _find_repeats_in_groups(table, width, group_size),
                    _MATCH_SCHEMA,
                )
            )
        )
    copies = (
        union_all(passes)
        .where("shares is null")
        .selectExpr("place >> 32 as part", "place", "length")
    )
    return blocks.map_with(copies, _remove_spans, _RESULT_SCHEMA)
