import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.de_bruijn import compact_to_unitigs, remove_repeated_passages
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tallyhouse.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tallyhouse.llm.part_enum import PartEnum, ShingleSets
from tallyhouse.llm.previous_factors import (
    longest_previous_factors,
    remove_repeated_bytes,
)
from tallyhouse.session import configured
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    apply_random_edits,
    id_sort_key,
    make_text,
)


def make_overlapping_corpus() -> list[tuple]:
    """Build a corpus with exact and near duplicates, a shared passage, small-vocabulary texts and edge cases."""
    rng, passage = random.Random(1), make_text(2, 64)
    texts = [make_text(seed, rng.randrange(1, 200)) for seed in range(10, 40)]
    texts += [
        apply_random_edits(make_text(3, 220), seed, seed % 7) for seed in range(60)
    ]
    texts += [
        f"{make_text(seed, seed % 40)}\n{passage}\t {make_text(-seed, seed % 9)}"
        for seed in range(100, 140)
    ]
    texts += [make_text(seed, 150, vocabulary=2) for seed in range(200, 210)]
    texts += [
        texts[3] + " " + texts[3],
        texts[4].upper(),
        "ab " * 90,
        "ab " * 60,
        "one",
        "One",
        "one two",
        "two one",
    ]
    ids = rng.sample(range(800), len(texts))
    return list(zip(ids, texts)) + EDGE_CASE_ROWS


def find_contiguous_ranges(mask: list[bool]) -> tuple:
    groups = [
        list(group)
        for is_set, group in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return tuple((group[0], group[-1] + 1) for group in groups)


@pytest.mark.parametrize("prefix_bytes", [2, 256])
def test_exact_dedup_ignores_whitespace_and_keeps_longest_text_then_lowest_id(
    spark, prefix_bytes
):
    rows = [
        (5, "a b"),
        (3, "ab"),
        (4, "a\tb"),
        (6, "ba"),
        (7, "abc"),
        (8, "abd"),
        (9, "a b"),
        *EDGE_CASE_ROWS,
    ]
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), id_sort_key(row[0]))
    ):
        groups[b"".join((text or "").encode().split())].append(doc_id)
    expected = Counter(
        (member_id, ids[0], len(ids), rank == 0)
        for ids in groups.values()
        for rank, member_id in enumerate(ids)
    )
    groups_df = exact_duplicate_groups(documents(spark, rows), prefix_bytes)
    assert to_multiset(groups_df, "doc_id", "keep_id", "group_size", "kept") == expected


@pytest.mark.parametrize(
    "drop, blank_texts_left", [(drop_exact_duplicates, 1), (drop_near_duplicates, 3)]
)
def test_dedup_preserves_columns_and_keeps_one_row_per_group(
    spark, drop, blank_texts_left
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [900, 901, 902][-blank_texts_left:] + [903, 904, 905, 905, -7, 2**62]
    assert to_multiset(deduped_df, "doc_id", "row_key", "place") == Counter(
        (doc_id, "extra", "extra") for doc_id in expected_ids
    )


@pytest.mark.parametrize("width", [1, 8, 50])
def test_repeated_passages_match_brute_force(spark, width):
    rows = sorted(make_overlapping_corpus(), key=lambda row: id_sort_key(row[0]))
    first_id_by_ngram, expected = {}, Counter()
    for doc_id, text in rows:
        words = (text or "").encode().split()
        removed = [False] * len(words)
        for start in range(len(words) - width + 1):
            if (
                first_id_by_ngram.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                != doc_id
            ):
                removed[start : start + width] = [True] * width
        deduped_text = b" ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        ).decode()
        expected[
            doc_id,
            len(words),
            sum(removed),
            find_contiguous_ranges(removed),
            deduped_text,
        ] += 1
    actual = remove_repeated_passages(documents(spark, rows), width).collect()
    assert (
        Counter((*row[:3], tuple(map(tuple, row.removed)), row.text) for row in actual)
        == expected
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_matches_do_not_cross_document_boundaries(spark, remove):
    words = random.Random(0).choices("abcdefgh", k=60)
    rows = list(
        enumerate(
            " ".join(part)
            for part in (words[:30], words[30:], words, words, words[:30], words[30:55])
        )
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert to_multiset(
            remove(documents(spark, rows)).where("n_removed > 0"), "doc_id"
        ) == {(3,): 1}


def test_unitig_compaction_stops_at_branches_and_merges(spark):
    walk_counts = {0: 2, 1: 2, 2: 3, 3: 3, 4: 3, 9: 2}
    edges = [
        (source, 10 + source, count, source in (3, 4, 9))
        for source, count in walk_counts.items()
    ]
    unitigs_df = compact_to_unitigs(
        spark.createDataFrame(
            edges, "source long, fingerprint long, walks long, branches boolean"
        ),
        5,
    )
    assert dict(unitigs_df.collect()) == {10: 6, 12: 6, 14: 5, 19: 5}


@pytest.mark.parametrize("least", [1, 4])
def test_longest_previous_factors_match_brute_force(least):
    text = bytes(random.Random(least).choices(b"\x00ab", k=300)) + b"ab" * 20
    starts = np.arange(len(text))
    match_lengths = [
        max(
            (len(commonprefix([text[pos:], text[prev:]])) for prev in range(pos)),
            default=0,
        )
        for pos in starts
    ]
    actual = longest_previous_factors(
        np.frombuffer(text, np.uint8), starts, len(text) - starts, least
    )
    assert actual.tolist() == [
        length if length >= least else 0 for length in match_lengths
    ]


@pytest.mark.parametrize("width, group_size", [(100, 2000), (100, 3), (20, 2000)])
def test_repeated_bytes_match_brute_force_for_any_group_size(spark, width, group_size):
    rows = sorted(make_overlapping_corpus(), key=lambda row: id_sort_key(row[0]))
    seen, expected = set(), Counter()
    for doc_id, text in rows:
        data = (text or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed[start : start + width] = [True] * width
            seen.add(data[start : start + width])
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        expected[
            doc_id,
            len(data),
            sum(removed),
            find_contiguous_ranges(removed),
            deduped_bytes,
        ] += 1
    actual = remove_repeated_bytes(documents(spark, rows), width, group_size).collect()
    assert (
        Counter(
            (*row[:3], tuple(map(tuple, row.removed)), bytes(row.kept))
            for row in actual
        )
        == expected
    )


def get_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left: set, right: set, threshold: float) -> bool:
    overlap = len(left & right)
    return bool(left) and Fraction(
        overlap, len(left) + len(right) - overlap
    ) >= Fraction(str(threshold))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_similar_sets_of_any_size_share_a_signature(threshold):
    words = make_text(5, 90, vocabulary=10**6).split()
    texts = [
        " ".join(words[start : start + size])
        for size in range(1, 80)
        for start in range(4)
    ] + [words[0]]
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    bands = PartEnum(1, threshold).signatures(shingle_sets)
    frequency = Counter(value for band in bands for value in band.values)
    signatures_by_row = defaultdict(set)
    for band in bands:
        for row, value in zip(
            *band.rarest(np.array([frequency[value] for value in band.values]))
        ):
            signatures_by_row[row].add(value)
    reference_sets = [get_shingles(text, 1) for text in texts]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if meets_jaccard_threshold(reference_sets[a], reference_sets[b], threshold)
    ]
    assert pairs and all(signatures_by_row[a] & signatures_by_row[b] for a, b in pairs)


@pytest.mark.parametrize(
    "width, threshold, chunk_shingles",
    [(3, 0.9, 200_000), (3, 0.9, 1500), (5, 0.8, 3000)],
)
def test_near_duplicate_groups_match_brute_force_for_any_chunk_size(
    spark, width, threshold, chunk_shingles
):
    rows = sorted(make_overlapping_corpus(), key=lambda row: id_sort_key(row[0]))
    shingle_sets, roots = [get_shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], threshold):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    expected = Counter(
        (rows[i][0], len(shingle_sets[i]), rows[root][0], roots.count(root), i == root)
        for i, root in enumerate(roots)
    )
    groups_df = near_duplicate_groups(
        documents(spark, rows), width, threshold, chunk_shingles
    )
    assert (
        to_multiset(
            groups_df, "doc_id", "n_shingles", "component_id", "group_size", "kept"
        )
        == expected
    )


@pytest.mark.parametrize(
    "width, threshold, chunk_shingles", [(3, 0.9, 200_000), (5, 0.8, 3000)]
)
def test_jaccard_join_returns_each_similar_pair_of_distinct_sets_once(
    spark, width, threshold, chunk_shingles
):
    rows = sorted(make_overlapping_corpus(), key=lambda row: id_sort_key(row[0]))
    shingle_sets = [frozenset(get_shingles(text, width)) for _, text in rows]
    first_id_by_set = {
        shingles: doc_id
        for (doc_id, _), shingles in reversed(list(zip(rows, shingle_sets)))
    }
    join_result = jaccard_join(documents(spark, rows), width, threshold, chunk_shingles)

    ids = dict(join_result.members.select("class_id", "representative_id").collect())
    assert Counter(
        (frozenset((ids[a], ids[b])), *scores)
        for a, b, *scores in join_result.links.collect()
    ) == Counter(
        (
            frozenset((first_id_by_set[a], first_id_by_set[b])),
            len(a & b),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(first_id_by_set, 2)
        if meets_jaccard_threshold(a, b, threshold)
    )
    assert to_multiset(join_result.link_counts(), "doc_id", "n_links") == Counter(
        (
            doc_id,
            sum(
                meets_jaccard_threshold(shingles, other, threshold)
                for other in shingle_sets
            )
            - bool(shingles),
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    )


@pytest.mark.parametrize("rows", [[], [(None, None), (1, "")]])
def test_jaccard_join_returns_no_pairs_for_empty_texts(spark, rows):
    join_result = jaccard_join(documents(spark, rows))
    assert join_result.links.isEmpty()
    assert to_multiset(join_result.link_counts(), "doc_id", "n_links") == Counter(
        (doc_id, 0) for doc_id, _ in rows
    )


@pytest.mark.parametrize(
    "operator",
    [
        exact_duplicate_groups,
        near_duplicate_groups,
        remove_repeated_passages,
        remove_repeated_bytes,
    ],
)
@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_row_count_is_preserved_for_empty_or_null_input(spark, operator, rows):
    assert len(operator(documents(spark, rows)).collect()) == len(rows)
