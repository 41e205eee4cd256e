"""An exact Jaccard self-join on word shingles that returns either near-duplicate groups or all similar pairs.

Candidates come from PartEnum signatures and are never materialized as pairs. The first document with a signature is
its *leader*, and all documents that have a signature with the same leader form a *candidate group*. Any two similar
documents share a candidate group, and near duplicates, which share most signatures, belong to only a few. Each group
is verified against the shingles and yields its similar pairs, or just a spanning forest of them when grouping.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from tallyhouse.llm.blocks import (
    Block,
    Blocks,
    lookup_frequencies,
    apply_per_partition,
    count_repeated_keys,
)
from tallyhouse.llm.part_enum import PartEnum, ShingleSets
from tallyhouse.llm.rows import (
    filter_kept_rows,
    get_shuffle_partitions,
    stage_to_storage,
)
from tallyhouse.operators.graphs import connected_components

# Fixed per-member overhead added to the shingle count, so that chunks of tiny sets are also bounded in size.
_MEMBER_WEIGHT = 256

_SET_SCHEMA = """
    node long, doc_id long, text_hash long, n_shingles long, signatures array<long>, digest binary, text string"""
_PAIR_SCHEMA = "class_a long, class_b long, n_shared long, jaccard double"
_PAIR_DIRECTIONS = (("class_a", "class_b"), ("class_b", "class_a"))


def _compute_signatures(docs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return one row per document with the signatures selected for candidate lookup.

    Documents with at least one signature also get a ``digest`` of their shingle set and their lowercased ``text``,
    which is much smaller than the set.
    """
    blocks = Blocks(docs)
    n_buckets = blocks.count

    def build_shingle_sets(block: Block) -> ShingleSets:
        return ShingleSets.of(pc.ascii_lower(block.rows["text"]), scheme.shingle_words)

    def generate_signatures(block: Block) -> np.ndarray:
        return np.concatenate(
            [band.values for band in scheme.signatures(build_shingle_sets(block))]
        )

    def select_signatures(block: Block, repeated_keys: pa.Table) -> pa.Table:
        sets = build_shingle_sets(block)
        rarest = [
            band.rarest(lookup_frequencies(band.values, repeated_keys, n_buckets))
            for band in scheme.signatures(sets)
        ]
        rows, signatures = map(np.concatenate, zip(*rarest))
        signatures = signatures[np.argsort(rows, kind="stable")].view(np.int64)
        counts = np.bincount(rows, minlength=len(block.ids))
        digests = [
            hashlib.sha256(shingles).digest() if count else None
            for shingles, count in zip(sets.each(), counts)
        ]
        return pa.table(
            {
                "node": block.number << 32 | np.arange(len(block.ids)),
                "doc_id": block.rows["doc_id"],
                "text_hash": block.rows["text_hash"],
                "n_shingles": np.diff(sets.offsets),
                "signatures": pa.ListArray.from_arrays(
                    lengths_to_offsets(counts), signatures
                ),
                "digest": pa.array(digests, pa.binary()),
                "text": pc.ascii_lower(
                    block.rows["text"].take(
                        pa.array(np.arange(len(counts)), mask=counts == 0)
                    )
                ),
            }
        )

    return blocks.map_with(
        count_repeated_keys(blocks, generate_signatures), select_signatures, _SET_SCHEMA
    )


def _build_deviation_index(
    sets: list[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build an inverted index from each shingle to the sets that differ from the majority on it.

    Returns the concatenated posting lists and their lengths. Near duplicates share most shingles, so storing the
    complement for majority shingles keeps all posting lists short.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    counts = np.diff(run_offsets(shingles[order]))
    is_majority = 2 * counts > len(sets)
    is_majority_posting = np.repeat(is_majority, counts)
    is_missing = np.ones((np.count_nonzero(is_majority), len(sets)), bool)
    is_missing[
        np.repeat(np.arange(len(is_missing)), counts[is_majority]),
        set_ids[is_majority_posting],
    ] = False
    postings = np.concatenate(
        [set_ids[~is_majority_posting], np.nonzero(is_missing)[1]]
    )
    return postings, np.concatenate(
        [counts[~is_majority], len(sets) - counts[is_majority]]
    )


def _iter_similar_predecessors(
    sets: list[np.ndarray], scheme: PartEnum
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each set that is similar to earlier sets, yield its index, their indices and the intersection sizes."""
    sizes = np.array([len(shingles) for shingles in sets])
    postings, lengths = _build_deviation_index(sets, sizes)
    order_by_set = np.argsort(postings)
    deviations = np.bincount(postings, minlength=len(sets))
    n_preceding = concat_ranges(0, lengths)
    offsets = lengths_to_offsets(deviations)
    for i in range(1, len(sets)):
        entries = order_by_set[offsets[i] : offsets[i + 1]]
        shared_deviations = np.bincount(
            postings[
                concat_ranges(entries - n_preceding[entries], n_preceding[entries])
            ],
            minlength=i,
        )
        differences = deviations[:i] + deviations[i] - 2 * shared_deviations
        size_sums = sizes[:i] + sizes[i]
        if len(
            matches := np.flatnonzero(
                differences <= scheme.allowed_differences(size_sums)
            )
        ):
            yield i, matches, (size_sums - differences)[matches] // 2


def _find_component_roots(sets: list[np.ndarray], scheme: PartEnum) -> np.ndarray:
    """Return, for each set, the smallest index in its connected component of the similarity graph."""
    roots = np.arange(len(sets))
    for i, matches, _ in _iter_similar_predecessors(sets, scheme):
        root_mapping = np.arange(len(sets))
        matched_roots = roots[matches]
        root_mapping[matched_roots] = root_mapping[i] = matched_roots.min()
        roots = root_mapping[roots]
    return roots


def _split_into_tiles(
    rows: pa.Table, scheme: PartEnum
) -> tuple[pa.Table, list[tuple[int, list[np.ndarray]]]]:
    """Return the rows sorted by ``tile`` and ``node``, along with each tile's start offset and shingle sets."""
    rows = rows.sort_by([("tile", "ascending"), ("node", "ascending")])
    sets = ShingleSets.of(rows["text"], scheme.shingle_words).each()
    return rows, [
        (start, sets[start:end])
        for start, end in pairwise(run_offsets(rows["tile"].to_numpy()).tolist())
    ]


def _verify_tiles(tiled: DataFrame, sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Compute each member's ``root``: the smallest node in its connected component within its ``tile``."""

    def verify_partition(_: int, rows: pa.Table) -> pa.Table:
        rows, tiles = _split_into_tiles(rows, scheme)
        roots = np.concatenate(
            [
                start + _find_component_roots(tile_sets, scheme)
                for start, tile_sets in tiles
            ]
        )
        return rows.select(["leader", "node"]).append_column(
            "root", rows["node"].take(roots)
        )

    with_text = tiled.select("part", "tile", "leader", "node").join(
        sets.select("node", "text"), "node"
    )
    return apply_per_partition(
        with_text, verify_partition, "leader long, node long, root long"
    )


def _build_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return the ``leader``, ``node`` and ``weight`` of every member of every candidate group."""
    weight = (F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
    postings = sets.select("node", weight, F.explode("signatures").alias("signature"))
    leaders = postings.groupBy("signature").agg(
        F.min("node").alias("leader"), F.count("*").alias("holders")
    )
    shared_signatures = stage_to_storage(leaders.where("holders > 1").drop("holders"))
    return (
        postings.join(shared_signatures, "signature")
        .select("leader", "node", "weight")
        .distinct()
    )


def _node_chunk_id(chunk_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(chunk_count_col))


def _chunk_pair_tile_id() -> Column:
    """Return the tile id for an unordered (``chunk``, ``partner``) pair within a candidate group."""
    return F.xxhash64(
        "leader", F.least("chunk", "partner"), F.greatest("chunk", "partner")
    )


def _find_cross_chunk_edges(
    members: DataFrame, sets: DataFrame, scheme: PartEnum, chunk_shingles: int
) -> DataFrame:
    """Find the edges missed by splitting candidate groups into chunks.

    Identical sets are linked directly and deduplicated. Members already connected to their leader need not be
    compared with each other, so a large group of near duplicates takes linear time. Only the unconnected
    (``loose``) members are compared against every chunk.
    """
    with_digest = members.join(sets.select("node", "n_shingles", "digest"), "node")
    distinct_sets = stage_to_storage(
        with_digest.groupBy("leader", "digest").agg(
            F.min("node").alias("node"),
            (F.max("n_shingles") + _MEMBER_WEIGHT).alias("weight"),
            F.bool_and(F.col("root") != F.col("leader")).alias("loose"),
        )
    )
    exact_edges = with_digest.drop("root").join(
        distinct_sets.selectExpr("leader", "digest", "node as root"),
        ["leader", "digest"],
    )

    def count_chunks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / chunk_shingles
        )

    is_unconnected = F.col("loose")
    unconnected_chunks = F.col("loose_chunks")
    chunk_counts = distinct_sets.groupBy("leader").agg(
        count_chunks(is_unconnected).alias("loose_chunks"),
        count_chunks(~is_unconnected).alias("led_chunks"),
    )
    chunk = F.when(is_unconnected, _node_chunk_id("loose_chunks")).otherwise(
        unconnected_chunks + _node_chunk_id("led_chunks")
    )
    last_partner = (
        unconnected_chunks
        + F.when(is_unconnected, F.col("led_chunks")).otherwise(0)
        - 1
    )
    chunk_pairs = distinct_sets.join(
        stage_to_storage(chunk_counts.where(unconnected_chunks > 0)), "leader"
    ).select(
        "leader",
        "node",
        chunk.alias("chunk"),
        F.explode(F.sequence(F.lit(0), last_partner)).alias("partner"),
    )
    cross_edges = _verify_tiles(
        chunk_pairs.withColumns(
            {"tile": _chunk_pair_tile_id(), "part": _chunk_pair_tile_id()}
        ),
        sets,
        scheme,
    )
    return cross_edges.select("node", "root").union(exact_edges.select("node", "root"))


def _find_connecting_edges(
    sets: DataFrame, scheme: PartEnum, chunk_shingles: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full similarity graph."""
    members = stage_to_storage(_build_candidate_groups(sets))
    group_loads = stage_to_storage(
        members.groupBy("leader").agg((F.sum("weight") / chunk_shingles).alias("load"))
    )
    total_load, max_load = (
        load or 0 for load in group_loads.agg(F.sum("load"), F.max("load")).first()
    )
    n_partitions = max(int(total_load), get_shuffle_partitions(sets.sparkSession))

    with_chunk_count = members.join(
        group_loads.select("leader", F.ceil("load").alias("chunks")), "leader"
    )
    all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
    chunk_ids = F.when(F.col("node") == F.col("leader"), all_chunks).otherwise(
        F.array(_node_chunk_id("chunks"))
    )
    tiled = with_chunk_count.withColumn("chunk", F.explode(chunk_ids)).withColumn(
        "tile", F.xxhash64("leader", "chunk")
    )
    local_roots = stage_to_storage(
        _verify_tiles(
            tiled.withColumn("part", F.pmod("tile", F.lit(n_partitions))), sets, scheme
        )
    )
    edges = local_roots.select("node", "root")
    if max_load > 1:
        split_group_members = local_roots.join(
            group_loads.where("load > 1"), "leader", "left_semi"
        )
        edges = edges.union(
            _find_cross_chunk_edges(split_group_members, sets, scheme, chunk_shingles)
        )
    return edges.toDF("a", "b")


def _representative_document() -> Column:
    """Return an aggregate expression selecting the ``doc_id`` and ``node`` of a group's representative document."""
    return F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "node")
    ).alias("first")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_shingles: int = 200_000,
) -> DataFrame:
    """Group documents into connected components of pairs with a shingle Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, only A to Z are lowercased, and shingles are compared by 64-bit hashes.
    A text with fewer than ``shingle_words`` words is a single shingle. Returns one row per input row with
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group), ``group_size``, ``kept`` (true for
    exactly one row per group, which has that id) and ``row_key``. ``chunk_shingles`` limits the verification batch
    size and does not affect the result.

    A null or blank text has no shingles and matches nothing. Rows that share an id, including duplicate rows, are
    separate documents. Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    scheme = PartEnum(shingle_words, threshold)
    sets = stage_to_storage(_compute_signatures(docs, scheme))
    components = connected_components(
        _find_connecting_edges(sets, scheme, chunk_shingles)
    )
    labelled = sets.drop("signatures", "digest", "text").join(
        components, "node", "left"
    )
    labelled = stage_to_storage(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    groups = labelled.groupBy("component").agg(
        _representative_document(), F.count("*").alias("group_size")
    )
    return labelled.join(stage_to_storage(groups), "component").select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        (F.col("node") == F.col("first.node")).alias("kept"),
        F.struct("doc_id", "text_hash").alias("row_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicate_groups` with all their columns. Duplicate rows appear once."""
    return filter_kept_rows(docs, near_duplicate_groups(docs, shingle_words, threshold))


def _find_all_similar_pairs(
    sets: DataFrame, scheme: PartEnum, chunk_shingles: int
) -> DataFrame:
    """Return distinct similar node pairs (``class_a``, ``class_b``), verifying candidate groups by chunk pair."""

    def verify_partition(_: int, rows: pa.Table) -> pa.Table:
        rows, tiles = _split_into_tiles(rows, scheme)
        pairs = [
            np.stack([start + matches, np.full(len(matches), start + i), overlaps])
            for start, tile_sets in tiles
            for i, matches, overlaps in _iter_similar_predecessors(tile_sets, scheme)
        ]
        a, b, overlaps = np.concatenate([np.zeros((3, 0), np.int64), *pairs], axis=1)
        nodes = rows["node"].to_numpy()
        sizes = rows["n_shingles"].to_numpy()
        jaccard = overlaps / (sizes[a] + sizes[b] - overlaps)
        return pa.table(
            {
                "class_a": nodes[a],
                "class_b": nodes[b],
                "n_shared": overlaps,
                "jaccard": jaccard,
            }
        )

    members = stage_to_storage(_build_candidate_groups(sets))
    group_loads = stage_to_storage(
        members.groupBy("leader").agg((F.sum("weight") / chunk_shingles).alias("load"))
    )
    n_partitions = max(
        int(group_loads.agg(F.sum(F.col("load") * F.ceil("load"))).first()[0] or 0), 1
    )
    with_chunk_count = members.join(
        group_loads.select("leader", F.ceil("load").alias("chunks")), "leader"
    )
    chunk_pairs = with_chunk_count.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    tiled = chunk_pairs.withColumn("chunk", _node_chunk_id("chunks")).select(
        "node", _chunk_pair_tile_id().alias("tile")
    )
    with_text = tiled.join(sets.select("node", "n_shingles", "text"), "node")
    return apply_per_partition(
        with_text.withColumn("part", F.pmod("tile", F.lit(n_partitions))),
        verify_partition,
        _PAIR_SCHEMA,
    ).distinct()


@dataclass(frozen=True)
class JaccardJoin:
    """All similar pairs in a corpus.

    Documents with identical shingle sets form an equivalence class and are not expanded into pairs.

    Attributes:
        members: One row per input row with ``doc_id``, ``n_shingles``, ``class_id`` (valid only within this
            result), ``representative_id`` (the smallest id in the class) and ``class_size``.
        links: One row per pair of similar classes: ``class_a``, ``class_b``, ``n_shared`` shingles and ``jaccard``.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return the members with ``n_links``, the number of other documents similar to each, including duplicates."""
        edges = F.array(
            *(
                F.struct(F.col(a).alias("class_id"), F.col(b).alias("other"))
                for a, b in _PAIR_DIRECTIONS
            )
        )
        class_sizes = stage_to_storage(
            self.members.select(
                F.col("class_id").alias("other"), "class_size"
            ).distinct()
        )
        neighbours = self.links.select(F.inline(edges)).join(class_sizes, "other")
        link_totals = stage_to_storage(
            neighbours.groupBy("class_id").agg(F.sum("class_size").alias("n_links"))
        )
        with_totals = self.members.join(link_totals, "class_id", "left")
        return with_totals.withColumn(
            "n_links", F.coalesce("n_links", F.lit(0)) + F.col("class_size") - 1
        )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_shingles: int = 200_000,
) -> JaccardJoin:
    """Find all similar pairs, with the same shingling, parameters and edge cases as :func:`near_duplicate_groups`.

    Use this to inspect matches or tune the threshold. Many distinct but mutually similar texts produce a quadratic
    number of pairs, a cost that grouping alone avoids. A text with no shingles forms a singleton class.
    """
    scheme = PartEnum(shingle_words, threshold)
    sets = stage_to_storage(_compute_signatures(docs, scheme))
    candidates = sets.where("digest is not null")
    singletons = sets.where("digest is null")
    classes = stage_to_storage(
        candidates.groupBy("digest").agg(
            _representative_document(), F.count("*").alias("class_size")
        )
    )
    class_assignments = candidates.join(classes, "digest").selectExpr(
        "doc_id",
        "n_shingles",
        "first.node as class_id",
        "first.doc_id as representative_id",
        "class_size",
    )
    members = class_assignments.union(
        singletons.select("doc_id", "n_shingles", "node", "doc_id", F.lit(1))
    )
    representatives = stage_to_storage(
        candidates.join(classes.select("first.node"), "node", "left_semi")
    )
    return JaccardJoin(
        stage_to_storage(members),
        stage_to_storage(
            _find_all_similar_pairs(representatives, scheme, chunk_shingles)
        ),
    )
