"""Cross-document passage deduplication using a compacted word-level de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a walk through
that graph. A unitig is a repeated path with no walk starting, ending, entering or leaving partway, so a document
that contains its first edge contains the whole path. A passage of any length therefore compacts to one row, which
is then verified against the actual text.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    find,
    merge_spans,
    minimizer_runs,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
    to_struct_lists,
    find_run_indices,
    run_offsets,
    window_hashes,
)
from tallyhouse.llm.blocks import (
    Block,
    Blocks,
    PackedLayout,
    lookup_frequencies,
    apply_per_partition,
    cogroup_per_partition,
    count_repeated_keys,
)
from tallyhouse.llm.rows import stage_to_storage
from tallyhouse.llm.texts import Words

# ``follower`` is a hash of the word after the edge, or _BRANCH_SENTINEL if walks end or diverge there.
_BLOCK_EDGES = PackedLayout(
    fingerprint=np.int64, position=np.uint32, follower=np.uint32, walks=np.uint32
)
_BRANCH_SENTINEL = 0
_WORDS_PER_BATCH = 1 << 20

_EDGE_SCHEMA = "source long, fingerprint long, walks long, branches boolean"
_SPAN_SCHEMA = (
    "part long, digest binary, length long, first_id long, positions array<long>"
)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, text string"


def _fingerprints(words: Words, window_words: int) -> np.ndarray:
    return window_hashes(words.hashes, window_words).view(np.int64)


def _anchored_runs(
    words: Words, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and minimizer hash of each edge run. An edge can repeat only if its minimizer does."""
    ngram_size = (2 * window_words + 2) // 3
    hashes = window_hashes(words.hashes, ngram_size)
    starts, lengths, minimizers = minimizer_runs(
        hashes, words.offsets[:-1], words.offsets[1:], window_words, ngram_size
    )
    return starts, lengths, hashes[minimizers]


def _merge_edges(
    fingerprints: np.ndarray,
    positions: np.ndarray,
    successors: np.ndarray,
    walks: np.ndarray,
) -> tuple:
    """Aggregate edges by fingerprint: minimum position, unique successor (or the branch sentinel) and total walks."""
    order = np.argsort(fingerprints)
    starts = run_offsets(fingerprints[order])[:-1]
    min_hash = np.minimum.reduceat(successors[order], starts)
    max_hash = np.maximum.reduceat(successors[order], starts)
    return (
        fingerprints[order[starts]],
        np.minimum.reduceat(positions[order], starts),
        np.where(min_hash == max_hash, min_hash, _BRANCH_SENTINEL),
        np.add.reduceat(walks[order], starts, dtype=np.int64),
    )


def _edges_by_block(blocks: Blocks, window_words: int) -> DataFrame:
    """Return candidate repeated edges, pre-aggregated within each block and bucketed by fingerprint."""
    n_buckets = blocks.count
    minimizer_counts = count_repeated_keys(
        blocks, lambda block: _anchored_runs(Words(block.rows["text"]), window_words)[2]
    )

    def extract_edges(block: Block, repeated_keys: pa.Table) -> pa.Table:
        words = Words(block.rows["text"])
        run_starts, run_lengths, minimizers = _anchored_runs(words, window_words)
        is_repeated = lookup_frequencies(minimizers, repeated_keys, n_buckets) > 1
        starts = concat_ranges(run_starts[is_repeated], run_lengths[is_repeated])
        successors = np.append(
            words.hashes.astype(np.uint32) | 1, np.uint32(_BRANCH_SENTINEL)
        )
        successors[words.offsets] = _BRANCH_SENTINEL
        fingerprint, position, successor, walks = _merge_edges(
            _fingerprints(words, window_words)[starts],
            starts,
            successors[starts + window_words],
            np.ones_like(starts),
        )
        fields = {
            "fingerprint": fingerprint,
            "position": position,
            "follower": successor,
            "walks": walks,
        }
        return _BLOCK_EDGES.pack(block.number, fingerprint % n_buckets, **fields)

    return blocks.map_with(minimizer_counts, extract_edges, _BLOCK_EDGES.schema)


def _find_repeated_edges(_: int, rows: pa.Table) -> pa.Table:
    """Return a bucket's repeated edges, keyed by ``source``: the block and word position of their first occurrence."""
    unpacked = _BLOCK_EDGES.unpack(rows)
    fingerprint, source, successor, walks = _merge_edges(
        unpacked.fingerprint,
        unpacked.sender << 32 | unpacked.position,
        unpacked.follower,
        unpacked.walks,
    )
    edges = pa.table(
        {
            "source": source,
            "fingerprint": fingerprint,
            "walks": walks,
            "branches": successor == _BRANCH_SENTINEL,
        }
    )
    return edges.filter(walks > 1)


def compact_to_unitigs(edges: DataFrame, window_words: int) -> DataFrame:
    """Compact repeated edges into unitigs, each with its first edge's ``fingerprint`` and its ``length`` in words.

    Incoming and outgoing edges are joined on their node. They match if the incoming edge does not branch and both
    have the same walk count, so unmatched rows are unitig endpoints. The edges of a unitig have consecutive
    sources, so each start pairs with the next end, and a single join handles paths of any length.
    """
    continuing_walks = F.when(F.col("branches"), 0).otherwise(F.col("walks"))
    incoming = edges.select(
        (F.col("source") + 1).alias("node"),
        continuing_walks.alias("walks"),
        F.lit(True).alias("arrives"),
    )
    outgoing = edges.select(F.col("source").alias("node"), "walks", "fingerprint")
    endpoints = outgoing.join(incoming, ["node", "walks"], "full").where(
        "fingerprint is null or arrives is null"
    )
    block_window = Window.partitionBy(F.shiftright("node", 32)).orderBy(
        "node", F.col("arrives").isNull()
    )
    n_edges = F.lead("node").over(block_window) - F.col("node")
    return endpoints.select(
        "fingerprint", (n_edges + window_words - 1).alias("length")
    ).where("fingerprint is not null")


def _assign_unitigs_to_blocks(_: int, rows: pa.Table, unitigs: pa.Table) -> pa.Table:
    """Emit each of a bucket's unitigs once per block that contains its first edge."""
    edges = _BLOCK_EDGES.unpack(rows)
    matches = find(edges.fingerprint, unitigs["fingerprint"].to_numpy())
    matched_unitigs = unitigs.select(["fingerprint", "length"]).take(
        matches[matches >= 0]
    )
    return matched_unitigs.append_column("part", pa.array(edges.sender[matches >= 0]))


def _read_spans(block: Block, unitigs: pa.Table, window_words: int) -> pa.Table:
    """Find the unitig occurrences in a block and group them by the SHA-256 of their actual text."""
    words = Words(block.rows["text"])
    matches = find(
        _fingerprints(words, window_words), unitigs["fingerprint"].to_numpy()
    )
    starts = np.flatnonzero(matches >= 0)
    lengths = unitigs["length"].to_numpy()[matches[starts]]
    rows = find_run_indices(words.offsets, starts)
    # Discard accidental matches that cross a document boundary.
    in_bounds = starts + lengths <= words.offsets[rows + 1]
    starts = starts[in_bounds]
    lengths = lengths[in_bounds]
    doc_ids = block.ids[rows[in_bounds]]
    digests = []
    for batch in split_by_weight(lengths, _WORDS_PER_BATCH):
        passages = words.joined(
            concat_ranges(starts[batch], lengths[batch]),
            lengths_to_offsets(lengths[batch]),
        )
        digests += [
            hashlib.sha256(passage).digest()
            for passage in passages.cast(pa.binary()).to_pylist()
        ]
    spans = pa.table(
        {
            "digest": pa.array(digests, pa.binary()),
            "length": lengths,
            "id": doc_ids,
            "start": starts,
        }
    )
    grouped = spans.group_by(["digest", "length"], use_threads=False).aggregate(
        [("id", "min"), ("start", "list")]
    )
    renamed = grouped.rename_columns({"id_min": "first_id", "start_list": "positions"})
    return renamed.add_column(0, "part", pa.array(np.full(len(renamed), block.number)))


def _remove_spans(block: Block, spans: pa.Table) -> pa.Table:
    words = Words(block.rows["text"])
    positions = spans["positions"].combine_chunks()
    starts = positions.flatten().to_numpy()
    span_indices = positions.value_parent_indices().to_numpy()
    rows = find_run_indices(words.offsets, starts)
    is_duplicate = block.ids[rows] > spans["first_id"].to_numpy()[span_indices]
    # Leave a one-position gap between documents so that spans in adjacent documents are not merged.
    padded_offsets = words.offsets + np.arange(len(words.offsets))
    starts = (starts + rows)[is_duplicate]
    starts, ends = merge_spans(
        starts, starts + spans["length"].to_numpy()[span_indices[is_duplicate]]
    )
    rows = find_run_indices(padded_offsets, starts)
    kept_indices = np.delete(
        np.arange(len(words)), concat_ranges(starts - rows, ends - starts)
    )
    kept_offsets = np.searchsorted(kept_indices, words.offsets)
    doc_starts = padded_offsets[rows]
    removed = to_struct_lists(
        np.searchsorted(starts, padded_offsets),
        start=starts - doc_starts,
        end=ends - doc_starts,
    )
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(words.offsets - kept_offsets),
            "removed": removed,
            "text": words.joined(kept_indices, kept_offsets),
        }
    )


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and windows are matched against the original input. Returns one row per
    input row with ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (half-open word ranges) and ``text`` (the
    remaining words, joined by spaces).

    A null text has no words, and null ids sort last. Passages are not deduplicated within a document or between
    rows that share an id, including duplicate rows. Other columns are ignored, and empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    blocks = Blocks(docs)
    edges = _edges_by_block(blocks, window_words)
    unitigs = compact_to_unitigs(
        apply_per_partition(edges, _find_repeated_edges, _EDGE_SCHEMA), window_words
    )
    bucketed = unitigs.withColumn("part", F.pmod("fingerprint", F.lit(blocks.count)))
    assigned = cogroup_per_partition(
        edges,
        bucketed,
        _assign_unitigs_to_blocks,
        "fingerprint long, length long, part long",
    )
    spans = stage_to_storage(
        blocks.map_with(
            assigned,
            lambda block, block_unitigs: _read_spans(
                block, block_unitigs, window_words
            ),
            _SPAN_SCHEMA,
        )
    )
    first_ids = stage_to_storage(
        spans.groupBy("digest").agg(F.min("first_id").alias("first_id"))
    )
    verified_spans = spans.drop("first_id").join(first_ids, "digest").drop("digest")
    return blocks.map_with(verified_spans, _remove_spans, _RESULT_SCHEMA)
