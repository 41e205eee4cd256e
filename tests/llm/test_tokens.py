import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyhouse.llm import simple8b
from tallyhouse.llm.packing import (
    assemble_sequences,
    fullest_sparing_short,
    fullest_using_long,
    minimum_slack_patterns,
    pack_pieces,
    tokenize_into_pieces,
)
from tallyhouse.llm.queries import tokenizer_file
from tallyhouse.llm.rows import get_shuffle_partitions
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokens import Encoder
from tallyhouse.session import configured
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    id_sort_key,
    make_text,
)

EOS_TOKEN_ID = 2
ROWS = [
    (doc_id, make_text(doc_id, doc_id % 90)) for doc_id in range(0, 800, 3)
] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_chunk_encoding_matches_full_text_tokenization(vocabulary):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )
    fragments = [
        *" \n\t\r.,'!1aZé×ß中🙂 \u0085 \x00\x1f",
        " ",
        "\n",
        "'s",
        "'ll",
        "the",
        "...",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)
    ] + [None]
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]
    encoder = Encoder(tokenizer.to_str(), EOS_TOKEN_ID)
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


def test_each_selector_fills_one_word():
    for selector, (slots, bits) in enumerate(
        zip(simple8b.SLOTS.tolist(), simple8b.BITS.tolist())
    ):
        values = np.full(slots, (1 << min(bits, 32)) - 1, np.uint32)
        words, _ = simple8b.pack(values, np.array([0, slots]))
        assert (words >> 60).tolist() == [selector] and np.array_equal(
            simple8b.unpack(words), values
        )


@pytest.mark.parametrize("size", [0, 1, 239, 1024, 1025, 20_000])
def test_simple8b_supports_random_access_decoding(size):
    rng = np.random.default_rng(size)
    bit_widths = np.repeat(rng.integers(0, 33, size), rng.integers(1, 80, size))[:size]
    ids = rng.integers(0, 1 << bit_widths).astype(np.uint32)
    ids[:3] = [2**32 - 1, simple8b.FIRST_ESCAPED_ID, simple8b.FIRST_ESCAPED_ID - 1][
        :size
    ]
    encoded = simple8b.encode(ids)
    for start, stop in [
        (0, size),
        *np.sort(rng.integers(0, size + 1, (20, 2))).tolist(),
    ]:
        assert np.array_equal(simple8b.decode(encoded, start, stop), ids[start:stop])


@pytest.mark.parametrize("rows", [ROWS, []])
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, ids_of, rows):
    output_dir = str(tmp_path / "a corpus")
    write_token_files(
        documents(spark, rows[::-1]), output_dir, tokenizer_file(), EOS_TOKEN_ID
    )
    sorted_rows = sorted(rows, key=lambda row: (id_sort_key(row[0]), row[1] or ""))
    ids = [ids_of(text) for _, text in sorted_rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = Counter(
        (row[0], start, len(tokens), as_bytes(tokens))
        for row, start, tokens in zip(sorted_rows, starts, ids)
    )
    assert (
        to_multiset(
            read_token_files(spark, output_dir), "doc_id", "start", "n_tokens", "ids"
        )
        == expected
    )


def test_documents_with_same_id_are_sharded_in_text_order(spark, tmp_path, ids_of):
    texts = [make_text(seed, 20) for seed in range(400)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            documents(spark, [(None, text) for text in texts]),
            str(tmp_path),
            tokenizer_file(),
            EOS_TOKEN_ID,
        )
    assert len(list(tmp_path.glob("*.s8b"))) == get_shuffle_partitions(spark)
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.ids for row in actual] == [
        as_bytes(ids_of(text)) for text in sorted(texts)
    ]


def test_reader_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    write_token_files(
        documents(spark, ROWS[:20]), str(tmp_path), tokenizer_file(), EOS_TOKEN_ID
    )
    shard = min(tmp_path.glob("*.s8b"))
    # Simulate an orphan file from a failed task, then a corrupted byte.
    (tmp_path / "shard-000000-lost.s8b").write_bytes(shard.read_bytes()[:100])
    assert read_token_files(spark, str(tmp_path)).count() == 20
    shard.write_bytes(shard.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("fullest", [fullest_sparing_short, fullest_using_long])
def test_subset_sum_matches_brute_force(fullest):
    rng = random.Random(0)
    for _ in range(200):
        lengths, capacity = rng.choices(range(1, 30), k=8), rng.randrange(60)
        sums = (
            sum(subset) for count in range(9) for subset in combinations(lengths, count)
        )
        selected = fullest(Counter(lengths), capacity)
        assert selected <= Counter(lengths) and sum(selected.elements()) == max(
            total for total in sums if total <= capacity
        )


def test_minimum_slack_needs_fewer_bins_than_best_fit_decreasing():
    # Best-fit decreasing would start with 5 + 4 and need a third bin for each set of these six items.
    patterns = minimum_slack_patterns({5: 10**9, 4: 10**9, 3: 3 * 10**9, 2: 10**9}, 10)
    assert sum(num_bins for _, num_bins in patterns) == 2 * 10**9


def test_packed_sequences_contain_every_token_once_with_high_utilization(spark, ids_of):
    capacity, expected = 128, Counter()
    for doc_id, text in ROWS:
        ids = ids_of(text)
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece, end in enumerate(ends):
            expected[
                doc_id,
                piece,
                max(end - capacity, 0),
                as_bytes(ids[max(end - capacity, 0) : end]),
            ] += 1
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, ROWS), tokenizer_file(), EOS_TOKEN_ID, capacity
        ),
        capacity,
    )
    assert to_multiset(packed_df, "doc_id", "piece", "start", "ids") == expected

    sequences = defaultdict(bytes)
    for piece in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert 4 * piece.offset == len(
            sequences[piece.sequence_id]
        ) and 4 * piece.length == len(piece.ids)
        sequences[piece.sequence_id] += piece.ids
    sizes = [len(ids) // 4 for ids in sequences.values()]
    assert max(sizes) <= capacity and len(sizes) <= 1.01 * sum(sizes) / capacity
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )


def test_packing_leaves_invalid_lengths_unassigned_and_preserves_other_columns(spark):
    rows = [(length, "extra", "extra", "old") for length in (None, 0, 11, 10)]
    packed_df = pack_pieces(
        spark.createDataFrame(
            rows, "length long, serial string, rank string, offset string"
        ),
        10,
    )
    expected = [(length, "extra", "extra", None, None) for length in (None, 0, 11)] + [
        (10, "extra", "extra", 0, 0)
    ]
    assert to_multiset(
        packed_df, "length", "serial", "rank", "sequence_id", "offset"
    ) == Counter(expected)


def test_packing_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), tokenizer_file(), EOS_TOKEN_ID, 16
            ),
            16,
        ).collect()
        == []
    )
