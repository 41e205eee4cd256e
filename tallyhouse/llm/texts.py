"""Batches of texts and their words backed by a single byte array, avoiding a Python object per word."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
)

PORTION_BYTES = 4 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_text_batches(texts: pa.Array) -> list[slice]:
    """Return slices that group whole texts into batches of roughly ``PORTION_BYTES``."""
    return split_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), PORTION_BYTES
    )


class Texts:
    """UTF-8 texts concatenated in ``data``.

    Text ``i`` spans ``starts[i]:ends[i]`` and is followed by ``separator``. Nulls are treated as empty.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, separator: bytes = b" "):
        empty = pa.scalar(b"", pa.large_binary())
        delimiter = pa.scalar(separator, pa.large_binary())
        joined = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, delimiter
        )
        if isinstance(joined, pa.ChunkedArray):
            joined = joined.combine_chunks()
        self.offsets = lengths_to_offsets(pc.binary_length(joined).to_numpy())
        self.starts, self.ends = self.offsets[:-1], self.offsets[1:] - len(separator)
        size = self.offsets[-1]
        padded = np.zeros(size + 8, np.uint8)
        padded[:size] = np.frombuffer(joined.buffers()[2] or b"", np.uint8, size)
        self.data = padded[:size]
        # Overlapping view of the eight bytes starting at each position, as a little-endian uint64.
        self.octets = np.ndarray(size + 1, "<u8", padded, strides=1)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span."""
        hashes = self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
        long_spans = np.flatnonzero(lengths > 8)
        counts = (lengths[long_spans] - 1) // 8
        offsets = concat_ranges(1, counts) * 8
        span_ids = np.repeat(long_spans, counts)
        chunks = (
            self.octets[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        np.add.at(
            hashes,
            span_ids,
            mix64(chunks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return mix64(hashes)


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of all bytes except space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class Words:
    """Words as maximal runs of bytes matching ``is_word_byte``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    def __init__(
        self,
        column: pa.Array | pa.ChunkedArray,
        is_word_byte: Callable = not_white_space,
    ):
        self.texts = Texts(column)
        self._edges = np.flatnonzero(
            np.diff(is_word_byte(self.texts.data), prepend=False)
        )
        self.starts = self._edges[::2].copy()
        self.lengths = self._edges[1::2] - self.starts
        self.offsets = np.searchsorted(self.starts, self.texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.lengths)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        bounds = np.append(self._edges, len(self.texts.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.texts.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        return words_and_gaps.take(2 * indices).cast(pa.string())

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with spaces, producing one string per group delimited by ``offsets``."""
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.take(indices)), " "
        )
