"""A linear-chain conditional random field (Lafferty et al., 2001) for word-level language identification.

There is one state per language plus a boundary state. Texts are batched by concatenating them with boundary tokens,
which keeps them independent and lets the transitions from and to the boundary serve as start and end weights.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    find,
    lengths_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.texts import Texts, Words

GRAM_BYTES = (2, 3, 4)
AFFIX_BYTES = (3, 5)
HASH_BITS = 18
LEXICON_MIN_COUNT = 3

# Lower bound on a score relative to the word's best score. Clipping prevents underflow in float32 products.
_MIN_SCORE = -20.0
_SPANS_PER_STEP = 256
_MEAN_SPAN_WORDS = 16
_WEIGHT_RATE, _TRANSITION_RATE = 0.05, 0.5


def lower_case_words(texts: pa.Array) -> Words:
    """Lowercase the texts and tokenize them into runs of ASCII letters and non-ASCII characters."""
    return Words(
        pc.utf8_lower(texts),
        lambda data: (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z"))),
    )


class _Features:
    """N-gram, affix and lexicon feature indices for a batch of words, computed once per distinct word."""

    def __init__(self, words: pa.Array, lexicon: np.ndarray):
        encoded = words.dictionary_encode()
        self._kinds = encoded.indices.to_numpy()
        padded = Texts(
            pc.binary_join_element_wise("", encoded.dictionary, " "),
            b" " * max(GRAM_BYTES),
        )
        lengths = padded.ends - padded.starts
        self._gram_counts = lengths
        self._gram_starts = lengths_to_offsets(lengths)[:-1]
        octets = padded.octets[concat_ranges(padded.starts, lengths)]
        self._per_byte = [
            self._rows(octets << (64 - 8 * size), size) for size in GRAM_BYTES
        ]
        self._per_word = []
        for size in AFFIX_BYTES:
            sizes = np.minimum(lengths - 1, size)
            unused_bits = (64 - 8 * sizes).astype(np.uint64)
            self._per_word.append(
                self._rows(padded.octets[padded.starts + 1] << unused_bits, 10 + size)
            )
            self._per_word.append(
                self._rows(padded.octets[padded.ends - sizes] << unused_bits, 20 + size)
            )
        # The hashed weight rows are followed by one out-of-vocabulary row and one row per lexicon word.
        self._per_word.append(
            (1 << HASH_BITS)
            + 1
            + find(padded.hashes(padded.starts + 1, lengths - 1), lexicon)
        )

    @staticmethod
    def _rows(high_bytes: np.ndarray, template_id: int) -> np.ndarray:
        return (
            ((high_bytes >> 16) + template_id) * GOLDEN_RATIO_64 >> (64 - HASH_BITS)
        ).view(np.int64)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score of each word for each language."""
        ngram_scores = sum(weights.take(rows, axis=0) for rows in self._per_byte)
        word_scores = sum(weights.take(rows, axis=0) for rows in self._per_word)
        return (word_scores + np.add.reduceat(ngram_scores, self._gram_starts)).take(
            self._kinds, axis=0
        )

    def gradient(self, score_grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate the score gradient, returning the active weight row indices and their gradients."""
        active = pa.array(
            np.concatenate(self._per_byte + self._per_word)
        ).dictionary_encode()
        vocab_ids = np.arange(len(self._gram_counts))
        word_ids = [np.repeat(vocab_ids, self._gram_counts)] * len(self._per_byte) + [
            vocab_ids
        ] * len(self._per_word)
        rows, word_ids = active.indices.to_numpy(), np.concatenate(word_ids)
        columns = [
            np.bincount(rows, np.bincount(self._kinds, column)[word_ids])
            for column in score_grad.T
        ]
        return active.dictionary.to_numpy(), np.stack(columns, axis=1)


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward and backward vectors, each up to a scale factor, of a chain that ends in its last state.

    The chain is split into segments that are processed together in vectorized steps. A first pass computes each
    segment's transfer matrix, which gives the exact vectors at the segment boundaries, so one long text is as fast
    as many short ones.
    """
    n_tokens, n_states = potentials.shape
    n_steps = math.isqrt(n_tokens // 4) + 1
    n_segments = -(-n_tokens // n_steps)
    padded = np.concatenate(
        [
            potentials,
            np.repeat(potentials[-1:], n_steps * n_segments - n_tokens, axis=0),
        ]
    )
    segmented = np.ascontiguousarray(
        padded.reshape(n_segments, n_steps, n_states).transpose(1, 2, 0)
    )
    transitions_t = np.ascontiguousarray(transitions.T)

    transfer = np.repeat(
        np.eye(n_states, dtype=np.float32)[:, :, None], n_segments, axis=2
    )
    for step in segmented:
        transfer = (transitions_t @ transfer) * step
        transfer /= transfer.sum(axis=(0, 1))
    alpha, beta = np.ones((2, n_states, n_segments), np.float32)
    for i in range(1, n_segments):
        next_alpha = alpha[:, i - 1] @ transfer[:, :, i - 1]
        prev_beta = transfer[:, :, -i] @ beta[:, -i]
        alpha[:, i], beta[:, -i - 1] = (
            next_alpha / next_alpha.sum(),
            prev_beta / prev_beta.sum(),
        )

    forward = np.empty_like(segmented)
    backward = np.empty_like(segmented)
    for step in range(n_steps):
        alpha = (transitions_t @ alpha) * segmented[step]
        forward[step] = alpha = alpha / alpha.sum(axis=0)
        backward[-step - 1] = beta = beta / beta.sum(axis=0)
        beta = transitions @ (beta * segmented[-step - 1])
    return tuple(
        vectors.transpose(2, 0, 1).reshape(-1, n_states)[:n_tokens]
        for vectors in (forward, backward)
    )


def _build_chain(
    scores: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts between boundary tokens and return the chain's potentials and word positions."""
    positions = concat_ranges(lengths_to_offsets(word_counts + 1)[:-1] + 1, word_counts)
    language_scores = np.ascontiguousarray(scores.T)
    potentials = np.zeros(
        (scores.shape[1] + 1, len(scores) + len(word_counts) + 1), np.float32
    )
    potentials[-1] = 1
    potentials[-1, positions] = 0
    potentials[:-1, positions] = np.exp(
        np.maximum(language_scores - language_scores.max(axis=0), _MIN_SCORE)
    )
    return potentials.T, positions


def _normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.einsum("ij->i", vectors)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: emission weights per feature and language, and log transition weights between all states."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability for each language, conditioned on its entire text."""
        scores = _Features(words.take(np.arange(len(words))), self.lexicon).scores(
            self.weights
        )
        potentials, positions = _build_chain(scores, np.diff(words.offsets))
        forward, backward = forward_backward(potentials, np.exp(self.transitions))
        return _normalise((forward * backward).take(positions, axis=0)[:, :-1])


def _compute_gradients(
    model: LanguageModel, words: pa.Array, labels: np.ndarray, word_counts: np.ndarray
) -> tuple:
    """Return the active weight rows and the weight and transition gradients (observed minus expected counts)."""
    features = _Features(words, model.lexicon)
    transitions = np.exp(model.transitions)
    potentials, positions = _build_chain(features.scores(model.weights), word_counts)
    forward, backward = forward_backward(potentials, transitions)
    states = np.full(len(potentials), len(model.languages))
    states[positions] = labels
    observed = np.eye(len(transitions), dtype=np.float32)[states]
    weighted_backward = (potentials * backward)[1:]
    weighted_backward /= np.einsum(
        "ij,ij->i", forward[:-1] @ transitions, weighted_backward
    )[:, None]
    transition_grad = (
        observed[:-1].T @ observed[1:]
        - (forward[:-1].T @ weighted_backward) * transitions
    )
    return (
        *features.gradient((observed - _normalise(forward * backward))[positions, :-1]),
        transition_grad,
    )


def _sample_code_switched_texts(
    offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample texts from spans within the per-language ``offsets``; return word indices, labels and words per text."""
    labels = rng.integers(len(offsets) - 1, size=_SPANS_PER_STEP)
    starts = rng.integers(offsets[labels], offsets[labels + 1])
    lengths = np.minimum(
        rng.geometric(1 / _MEAN_SPAN_WORDS, _SPANS_PER_STEP),
        offsets[labels + 1] - starts,
    )
    text_ids = np.cumsum(rng.random(_SPANS_PER_STEP) < 0.5)
    return (
        concat_ranges(starts, lengths),
        np.repeat(labels, lengths),
        np.bincount(text_ids, lengths).astype(np.int64),
    )


def train(examples: dict[str, str], steps: int = 100, seed: int = 0) -> LanguageModel:
    """Fit a model to one text per language, using AdaGrad on the conditional log-likelihood.

    Labels are document-level, so language switches are learned from synthetic code-switched texts. Languages with
    no words are excluded.
    """
    names = sorted(examples)
    words = lower_case_words(
        pa.array([examples[name] for name in names], pa.large_string())
    )
    languages = tuple(
        name for name, count in zip(names, np.diff(words.offsets)) if count
    )
    hashes, counts = np.unique(words.hashes, return_counts=True)
    lexicon = hashes[counts >= LEXICON_MIN_COUNT]
    n_states = len(languages) + 1
    weights = np.zeros(
        ((1 << HASH_BITS) + 1 + len(lexicon), len(languages)), np.float32
    )
    transitions = np.zeros((n_states, n_states), np.float32)
    model = LanguageModel(languages, lexicon, weights, transitions)
    weight_grad_sq_sum = np.ones_like(weights)
    transition_grad_sq_sum = np.ones_like(transitions)
    language_offsets = np.unique(words.offsets)
    rng = np.random.default_rng(seed)
    for _ in range(steps if len(languages) > 1 else 0):
        word_indices, labels, word_counts = _sample_code_switched_texts(
            language_offsets, rng
        )
        rows, weight_grad, transition_grad = _compute_gradients(
            model, words.take(word_indices), labels, word_counts
        )
        weight_grad_sq_sum[rows] += weight_grad**2
        weights[rows] += _WEIGHT_RATE * weight_grad / np.sqrt(weight_grad_sq_sum[rows])
        transition_grad_sq_sum += transition_grad**2
        transitions += (
            _TRANSITION_RATE * transition_grad / np.sqrt(transition_grad_sq_sum)
        )
    return model
