"""Vectorised helpers for ragged arrays and 64-bit hashes, used inside tasks."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_CACHE_CHUNK_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def find_run_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The run in which each position lies."""
    return np.searchsorted(offsets, positions, "right") - 1


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices that weigh less than ``limit`` without their last item."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
        )
    ]


def find(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The index of each value in ``among``, or -1."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(among))
        .fill_null(-1)
        .to_numpy()
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that the half-open spans cover, in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each run of values, without copying them."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_struct_lists(offsets: np.ndarray, **fields) -> pa.Array:
    """A list of structs for each run."""
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, built by doubling the width."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        hashes ^= hashes >> 29
        reached += step
    return hashes


def _minimizer_changes(
    values: np.ndarray, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """The windows of ``choices`` values at which the place of the least scrambled value changes, and that place."""
    windows = [np.zeros(0, np.int64)]
    places = [np.zeros(0, np.int64)]
    for first in range(0, len(values) - choices + 1, _CACHE_CHUNK_SIZE):
        least = (
            values[first : first + _CACHE_CHUNK_SIZE + choices - 1] * GOLDEN_RATIO_64
        )
        least.view("<u4")[::2] = np.arange(len(least))
        reached = 1
        while reached < choices:
            step = min(reached, choices - reached)
            least = np.minimum(least[:-step], least[step:])
            reached += step
        changes = run_offsets(least)[:-1]
        windows.append(first + changes)
        places.append(first + (least[changes] & 0xFFFFFFFF).astype(np.int64))
    return np.concatenate(windows), np.concatenate(places)


def minimizer_runs(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, core: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group all windows of ``width`` items inside the rows ``starts`` to ``ends`` by their anchor.

    A window's anchor is the stretch of ``core`` items within it whose entry in ``values`` is least when
    scrambled (winnowing; Schleimer et al., 2003). Equal windows have equal anchors, and neighbours mostly share
    one. Returns the first window, the number of windows and the anchor's position for each run of neighbours.
    """
    changes, anchors = _minimizer_changes(values, width - core + 1)
    stops = np.maximum(ends - width + 1, starts)
    cuts = np.sort(np.concatenate([changes, starts, stops]))
    firsts, counts = cuts[:-1], np.diff(cuts)
    inside = (counts > 0) & (firsts < stops[find_run_indices(starts, firsts)])
    return (
        firsts[inside],
        counts[inside],
        anchors[find_run_indices(changes, firsts[inside])],
    )
