"""Word shingles and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes, so sets are grouped into size bands and each pair is matched in its larger set's band.
Within a band, the Jaccard threshold bounds the number of differing shingles. The shingle domain is split into
partitions and each partition into cells; a signature hashes a set's content in all but one cell of a partition. Two
sets with d differences in a partition share at least 2 - d of its signatures, so sets with at most k differences
share at least ``2 * partitions - k``. The partition count is chosen so that this is always positive.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_indices,
    window_hashes,
)
from tallyhouse.llm.texts import Words

CELLS = 3
# Fraction of extra partitions above the minimum. These let each set skip its most frequent signatures, such as
# those containing only boilerplate, without missing any similar pair.
_SPARE_PARTITIONS = 0.25
_LARGEST_SET = 1 << 31


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingle hashes for a batch of texts; text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> "ShingleSets":
        """Build sets of ``width``-word shingles. Shorter texts yield one shingle, and texts with no words yield none."""
        words = Words(texts)
        starts = words.offsets[:-1]
        word_counts = np.diff(words.offsets)
        shingles = np.zeros(len(words), np.uint64)
        ngram_hashes = window_hashes(words.hashes, width)
        shingles[: len(ngram_hashes)] = ngram_hashes
        is_short = (word_counts > 0) & (word_counts < width)
        positional_hashes = mix64(
            words.hashes[concat_ranges(starts[is_short], word_counts[is_short])]
            + mix64(concat_ranges(1, word_counts[is_short]))
        )
        shingles[starts[is_short]] = np.add.reduceat(
            positional_hashes, lengths_to_offsets(word_counts[is_short])[:-1]
        )

        counts = np.maximum(word_counts - width + 1, is_short)
        values = shingles[concat_ranges(starts, counts)] * GOLDEN_RATIO_64
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        distinct_mask = np.ones(len(values) + 1, bool)
        distinct_mask[1:-1] = values[1:] != values[:-1]
        distinct_mask[offsets] = True
        return cls(
            values[distinct_mask[:-1]], lengths_to_offsets(distinct_mask)[offsets]
        )

    def each(self) -> list[np.ndarray]:
        return np.split(self.values, self.offsets[1:-1])


@dataclass(frozen=True)
class Signatures:
    """Signatures of the sets in ``rows``, one band per set. A similar set shares at least ``guaranteed`` of them."""

    rows: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    guaranteed: np.ndarray

    def rarest(self, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Prefix-filter signatures by corpus ``frequency``, returning the set index and value of each one kept.

        Signatures that occur once cannot match and are dropped. Each set also drops its ``guaranteed - 1`` most
        frequent ones, which is safe because two similar sets both still keep their rarest shared signature.
        """
        shared_indices = np.flatnonzero(frequency > 1)
        set_indices = find_run_indices(self.offsets, shared_indices)
        shared_indices = shared_indices[
            np.lexsort(
                (self.values[shared_indices], frequency[shared_indices], set_indices)
            )
        ]
        counts = np.bincount(set_indices, minlength=len(self.rows))
        selected = concat_ranges(
            lengths_to_offsets(counts)[:-1], np.maximum(counts - self.guaranteed + 1, 0)
        )
        return self.rows[set_indices[selected]], self.values[shared_indices[selected]]


class PartEnum:
    """Computes size bands and signatures for a Jaccard ``threshold``. All bounds use integer arithmetic."""

    def __init__(self, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        self.shingle_words = shingle_words
        self._shared, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        upper_bounds = [0]
        while upper_bounds[-1] < _LARGEST_SET:
            upper_bounds.append(
                max(
                    self._largest_partner(upper_bounds[-1] + 1),
                    upper_bounds[-1] * 21 // 20,
                )
            )
        self._band_tops = np.array(upper_bounds)

    def _largest_partner(self, sizes):
        return sizes * self._whole // self._shared

    def allowed_differences(self, size_sums):
        """Return the maximum symmetric difference size for two similar sets whose sizes sum to ``size_sums``."""
        return size_sums * (self._whole - self._shared) // (self._whole + self._shared)

    def _in_bands(
        self, sets: ShingleSets, rows: np.ndarray, bands: np.ndarray
    ) -> Signatures:
        sizes = np.diff(sets.offsets)[rows]
        upper_bounds = self._band_tops[bands]
        partition_counts = (
            (self.allowed_differences(2 * upper_bounds) + 1)
            * (1 + _SPARE_PARTITIONS)
            / 2
        ).astype(np.int64) + 2
        cell_counts = CELLS * partition_counts
        offsets = lengths_to_offsets(cell_counts)
        shingles = sets.values[concat_ranges(sets.offsets[rows], sizes)]
        cell_indices = (
            (shingles >> 33).view(np.int64) * np.repeat(cell_counts, sizes) >> 31
        ) + np.repeat(offsets[:-1], sizes)
        cell_hashes = np.zeros(offsets[-1], np.uint64)
        np.add.at(cell_hashes, cell_indices, shingles)
        leave_one_out = (
            np.repeat(sum(cell_hashes[cell::CELLS] for cell in range(CELLS)), CELLS)
            - cell_hashes
        )
        values = mix64(
            leave_one_out
            + concat_ranges(bands << 32, cell_counts).view(np.uint64) * GOLDEN_RATIO_64
        )
        max_differences = self.allowed_differences(
            sizes + np.minimum(self._largest_partner(sizes), upper_bounds)
        )
        return Signatures(rows, values, offsets, 2 * partition_counts - max_differences)

    def signatures(self, sets: ShingleSets) -> list[Signatures]:
        """Compute each non-empty set's signatures in its own band, and in the next if a similar set could fall there."""
        sizes = np.diff(sets.offsets)
        bands = np.searchsorted(self._band_tops, sizes)
        non_empty_rows = np.flatnonzero(sizes)
        next_band_rows = np.flatnonzero(
            self._largest_partner(sizes) > self._band_tops[bands]
        )
        return [
            self._in_bands(sets, non_empty_rows, bands[non_empty_rows]),
            self._in_bands(sets, next_band_rows, bands[next_band_rows] + 1),
        ]
