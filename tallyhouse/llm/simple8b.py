"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of token ids, vectorised across blocks.

The top 4 bits of each 64-bit word are a selector that determines how the other 60 are divided into equal slots.
Every block of ids starts on a new word, so blocks can be encoded in parallel and decoded independently.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets

# Slots per word and bits per slot, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // SLOTS

BLOCK_IDS = 1024
# Slots store id + 1, with 0 reserved as an escape marker. Ids at or above this threshold would widen every slot in
# their word, so they are stored in a separate stream.
FIRST_ESCAPED_ID = (1 << 15) - 1

# Lookup tables indexed by value count: the densest selector that those values can fill, and its slot count.
_SELECTOR_BY_MAX_SLOTS = np.searchsorted(-SLOTS, -np.arange(SLOTS[0] + 1)).astype(
    np.uint8
)
_SLOTS_BY_MAX_SLOTS = np.append(SLOTS, 0)[_SELECTOR_BY_MAX_SLOTS]


def _group_by_selector(selectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for selector in range(len(SLOTS)):
        if len(indices := np.flatnonzero(selectors == selector)):
            yield selector, indices


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector with the most slots that can hold the values starting there."""
    selectors = np.full(len(values), len(SLOTS) - 1, np.uint8)
    window_max = values
    for selector in range(len(SLOTS) - 2, -1, -1):
        step = SLOTS[selector] - SLOTS[selector + 1]
        window_max = np.maximum(window_max[:-step], window_max[step:])
        fits = window_max < 1 << int(BITS[selector])
        if not fits.any():
            break
        selectors[: len(fits)] -= fits.view(np.uint8)
    return selectors


def _word_starts(selectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the start index of each greedily packed word. All blocks advance in lockstep; no word spans two blocks."""
    cursors, ends, steps = bounds[:-1], bounds[1:], []
    while (remaining := ends - cursors).any():
        steps.append(cursors)
        cursors = cursors + np.minimum(
            SLOTS.take(selectors.take(cursors, mode="clip")),
            _SLOTS_BY_MAX_SLOTS.take(remaining, mode="clip"),
        )
    starts_by_block = np.stack([*steps, cursors]).T
    return starts_by_block[starts_by_block < ends[:, None]]


def pack(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack the blocks delimited by ``bounds``, and return the words and each block's word offset."""
    starts = _word_starts(_densest_selectors(values), bounds)
    selectors = _SELECTOR_BY_MAX_SLOTS.take(np.diff(starts, append=len(values)))
    words = np.empty(len(starts), np.uint64)
    for selector, indices in _group_by_selector(selectors):
        group_words = np.full(len(indices), selector << 60, np.uint64)
        group_starts = starts.take(indices)
        for slot in range(SLOTS[selector]):
            group_words |= values[slot:].take(group_starts).astype(
                np.uint64
            ) << slot * int(BITS[selector])
        words[indices] = group_words
    return words, np.searchsorted(starts, bounds)


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack words into 32-bit values, decoding all words with the same selector together."""
    selectors = (words >> 60).astype(np.uint8)
    offsets = lengths_to_offsets(SLOTS.take(selectors))
    values = np.empty(offsets[-1], np.uint32)
    for selector, indices in _group_by_selector(selectors):
        group_words = words.take(indices)
        group_starts = offsets.take(indices)
        bits = int(BITS[selector])
        for slot in range(SLOTS[selector]):
            values[slot:][group_starts] = (
                group_words.astype(np.uint32) & (1 << min(bits, 32)) - 1
            )
            group_words >>= bits
    return values


class EncodedIds(NamedTuple):
    """Token ids encoded as a main stream and an escape stream of words, each with per-block offsets."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit token ids."""
    bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    escaped = np.flatnonzero(ids >= FIRST_ESCAPED_ID)
    slots = ids + 1
    slots[escaped] = 0
    return EncodedIds(
        *pack(slots, bounds),
        *pack(ids[escaped] - FIRST_ESCAPED_ID, np.searchsorted(escaped, bounds)),
    )


def decode(encoded: EncodedIds, start: int, stop: int) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)``, reading only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    end_block = -(-stop // BLOCK_IDS)
    ids = unpack(
        encoded.words[
            encoded.word_offsets[start_block] : encoded.word_offsets[end_block]
        ]
    )
    escaped = np.flatnonzero(ids == 0)
    ids -= 1
    ids[escaped] = (
        unpack(
            encoded.escapes[
                encoded.escape_offsets[start_block] : encoded.escape_offsets[end_block]
            ]
        )
        + FIRST_ESCAPED_ID
    )
    return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]
