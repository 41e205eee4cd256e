"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from tallyhouse.llm.rows import broadcast_to_workers
from tallyhouse.llm.texts import Texts, split_text_batches

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 160 << 20
_CACHE_ENTRY_BYTES = 130
_CHUNKS_PER_CALL = 4096
_WORDS_PER_TEXT = 128


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether tokens map exactly to the input bytes and only the byte-level regex limits what they can span."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsupported_options = any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    has_unsafe_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"[^!-~]|[.,]", token["content"])
        for token in config["added_tokens"]
    )
    covers_all_bytes = model.get("type") == "BPE" and model["vocab"].keys() >= set(
        ByteLevel.alphabet()
    )
    return (
        is_byte_level
        and covers_all_bytes
        and not (has_unsupported_options or has_unsafe_tokens or config["normalizer"])
    )


def _chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes where the byte-level regex starts a new match regardless of the rest of the text."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    ends_visible_char = is_visible.copy()
    ends_visible_char[1:] |= is_two_byte_lead[:-1]
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_line_feed = data == ord("\n")
    is_start = np.zeros(len(data), bool)
    is_start[1:] = ends_visible_char[:-1] & ((data[1:] == ord(" ")) | is_line_feed[1:])
    is_start[1:] |= is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_start[2:] |= (
        ends_visible_char[:-2]
        & is_line_feed[1:-1]
        & (is_visible | is_two_byte_lead)[2:]
    )
    return is_start


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` that appends ``eos_token_id``.

    Most words in a corpus repeat, so texts are split into chunks at boundaries that no token can span, and only
    chunks missing from a bounded cache are sent to the tokenizer. If no safe boundaries are known for a tokenizer,
    it receives whole texts.
    """

    def __init__(self, tokenizer_json: str, eos_token_id: int):
        self._definition = tokenizer_json
        self._end_id = eos_token_id
        self._cuts = _is_plain_byte_level(json.loads(tokenizer_json))
        self._known: dict[str, bytes] = {}
        self._room = _MAX_CACHE_BYTES

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, as Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _one_by_one(self, chunks: list[str]) -> list[bytes]:
        return [np.array(ids, ID_TYPE).tobytes() for ids in self._library_ids(chunks)]

    def _strung_together(self, words: list[str]) -> np.ndarray:
        """Encode words in concatenated batches, at a third of the cost of encoding them individually.

        Each word has a leading space, so tokens never span two words.
        """
        texts = [
            "".join(words[start : start + _WORDS_PER_TEXT])
            for start in range(0, len(words), _WORDS_PER_TEXT)
        ]
        ids = np.fromiter(chain.from_iterable(self._library_ids(texts)), ID_TYPE)
        word_offsets = lengths_to_offsets(pc.binary_length(pa.array(words)).to_numpy())
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return to_binary_array(ids, offsets).to_numpy(zero_copy_only=False)

    def _learn(self, chunks: np.ndarray) -> np.ndarray:
        is_word = np.array(
            [self._cuts and chunk[0] == " " and chunk[-1].isalnum() for chunk in chunks]
        )
        encoded = np.empty(len(chunks), object)
        for mask, encode_fn in (
            (is_word, self._strung_together),
            (~is_word, self._one_by_one),
        ):
            if mask.any():
                encoded[mask] = np.fromiter(encode_fn(chunks[mask].tolist()), object)
        if self._room > 0:
            self._known.update(zip(chunks, encoded))
            self._room -= (
                _CACHE_ENTRY_BYTES * len(chunks)
                + sum(map(len, chunks))
                + sum(map(len, encoded))
            )
        return encoded

    def _ids_of(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        encoded = np.fromiter(map(self._known.get, chunks), object, len(chunks))
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            batch_indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            encoded[batch_indices] = self._learn(chunks[batch_indices])
        joined = Texts(pa.array(encoded, pa.binary()), b"")
        return joined.data.view(ID_TYPE), joined.offsets // ID_TYPE.itemsize

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. Null text is treated as empty."""
        texts = Texts(column, b"")
        is_boundary = np.append(_chunk_starts(texts.data) & self._cuts, True)
        is_boundary[texts.offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = (
            to_binary_array(texts.data, chunk_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        dict_token_ids, dict_offsets = self._ids_of(
            chunks.dictionary.to_numpy(zero_copy_only=False)
        )
        dict_indices = chunks.indices.to_numpy()
        counts = np.diff(dict_offsets)[dict_indices]
        offsets = lengths_to_offsets(counts)[
            np.searchsorted(chunk_offsets, texts.offsets)
        ]
        ids = np.insert(
            dict_token_ids[concat_ranges(dict_offsets[dict_indices], counts)],
            offsets[1:],
            self._end_id,
        )
        return ids, offsets + np.arange(len(offsets))

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document ids, token ids and offsets for a task's documents, a few megabytes at a time."""
        for batch in batches:
            for row_slice in split_text_batches(batch["text"]):
                yield batch["doc_id"][row_slice], *self.encode(batch["text"][row_slice])


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, eos_token_id: int
) -> Broadcast:
    """Broadcast an :class:`Encoder` so that workers do not need their own copy of the tokenizer file."""
    return broadcast_to_workers(
        spark, Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), eos_token_id)
    )
