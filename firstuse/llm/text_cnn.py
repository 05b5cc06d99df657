"""A convolutional classifier over hashed word embeddings (Kim, 2014), in numpy.

A word's vector is the sum of several rows of one embedding table: two hashed from the whole word,
so that a single collision cannot make one word look like another, and one from each of its stems,
so that unseen inflections resemble seen ones. Filters of several widths are convolved over the
whole text, max-pooled, and fed to a logistic output unit.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np

from firstuse.llm.texts import to_padded_lowercase_chars, mix_hash64

TABLE_BITS = 19
DIMENSIONS = 8
STEM_LENGTHS = (4, 6)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
STEPS = 16_000
LEARNING_RATE = 0.03
EMBEDDING_RATE = 0.02

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOWS_PER_STEP = 65_536
# Most words are rare, so a word's label rate is significant only beyond this many standard errors.
_WILSON_Z = 4.0


class TextCNN(NamedTuple):
    """Model weights. ``filters`` has shape (tap, filter, dimension), zero past a filter's width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    readout: np.ndarray
    bias: np.ndarray


def embedding_indices(text: bytes) -> np.ndarray:
    """Return the embedding indices of each lower-cased alphanumeric word, with shape (hash, word)."""
    characters = to_padded_lowercase_chars(text)
    in_word = np.strings.isalnum(characters)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    lengths = boundaries[1::2] - boundaries[::2]
    starts = np.cumsum(lengths) - lengths
    codes = characters.view(np.uint32)[in_word]
    offsets = np.arange(len(codes)) - np.repeat(starts, lengths)
    sums = np.append(
        np.uint64(0), np.cumsum(mix_hash64((offsets << 21 | codes).view(np.uint64)))
    )
    prefix_lengths = np.array(
        [[len(codes)], [len(codes)], *([length] for length in STEM_LENGTHS)]
    )
    hashes = sums[starts + np.minimum(lengths, prefix_lengths)] - sums[starts]
    salted = mix_hash64(
        hashes + np.arange(len(prefix_lengths), dtype=np.uint64)[:, None]
    )
    return (salted >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def _convolve(model: TextCNN, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-padded word vectors and each filter's feature map, with one window per word.

    A text without words is treated as a single window of padding.
    """
    num_words = rows.shape[1]
    num_windows = max(num_words, 1)
    vectors = np.zeros((num_windows + _MAX_FILTER_WIDTH - 1, DIMENSIONS), np.float32)
    model.embeddings.take(rows, axis=0).sum(axis=0, out=vectors[:num_words])
    tap_outputs = (
        weights @ vectors[tap : tap + num_windows].T
        for tap, weights in enumerate(model.filters)
    )
    return vectors, sum(tap_outputs)


def _apply_output_layers(
    model: TextCNN, pooled: np.ndarray
) -> tuple[np.ndarray, float]:
    hidden = np.maximum(pooled + model.filter_bias, 0)
    return (
        hidden,
        (1 + math.tanh(float(hidden @ model.readout + model.bias[0]) / 2)) / 2,
    )


def predict(model: TextCNN, text: bytes) -> float:
    """Return the probability of label 1 for the whole text."""
    rows = embedding_indices(text)
    pooled = -np.inf
    for start in range(0, max(rows.shape[1], 1), _WINDOWS_PER_STEP):
        _, feature_maps = _convolve(
            model, rows[:, start : start + _WINDOWS_PER_STEP + _MAX_FILTER_WIDTH - 1]
        )
        pooled = np.maximum(pooled, feature_maps[:, :_WINDOWS_PER_STEP].max(axis=1))
    return _apply_output_layers(model, pooled)[1]


def _document_frequencies(examples: Iterable[np.ndarray]) -> np.ndarray:
    counts = np.zeros(1 << TABLE_BITS)
    for rows in examples:
        counts[rows] += 1
    return counts


def _wilson_label_scores(doc_freq: np.ndarray, positive_freq: np.ndarray) -> np.ndarray:
    """Score each embedding row from 0 to 1 by how far its Wilson lower bound exceeds the base rate.

    Max pooling passes gradients only to the argmax words, so a rare predictive word would seldom be
    learned from random initialisation. One embedding dimension is initialised from these scores.
    """
    doc_freq = np.maximum(doc_freq, 1e-9)
    z_squared = _WILSON_Z**2
    margin = _WILSON_Z * np.sqrt(
        positive_freq * (1 - positive_freq / doc_freq) + z_squared / 4
    )
    lower_bound = (positive_freq + z_squared / 2 - margin) / (doc_freq + z_squared)
    excess = np.maximum(lower_bound - positive_freq.sum() / doc_freq.sum(), 0)
    return excess / max(excess.max(), 0.01)


def _init_network(label_scores: np.ndarray, rng: np.random.Generator) -> TextCNN:
    embeddings = rng.standard_normal((1 << TABLE_BITS, DIMENSIONS), np.float32) * 0.01
    embeddings[:, 0] = label_scores
    num_filters = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
    filters = (
        rng.standard_normal((_MAX_FILTER_WIDTH, num_filters, DIMENSIONS), np.float32)
        * 0.1
    )
    filters[:, :, 0] = rng.uniform(0.2, 1.0, (_MAX_FILTER_WIDTH, num_filters))
    readout = np.full(num_filters, 0.2, np.float32)
    return TextCNN(
        embeddings,
        filters * _filter_mask(),
        np.zeros_like(readout),
        readout,
        np.zeros(1),
    )


def _filter_mask() -> np.ndarray:
    """Return a mask of the taps that lie within each filter's width."""
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return (np.arange(_MAX_FILTER_WIDTH)[:, None] < widths)[:, :, None]


def train(texts: Sequence[bytes], labels: Sequence[int], steps: int = STEPS) -> TextCNN:
    """Fit the model to labels 0 and 1 by stochastic gradient descent, one whole text per step.

    Embedding rows used by only one text are frozen, as they could only memorise that text.
    """
    rng = np.random.default_rng(0)
    filter_mask = _filter_mask()
    examples = [embedding_indices(text) for text in texts]
    doc_freq = _document_frequencies(examples)
    model = _init_network(
        _wilson_label_scores(
            doc_freq, _document_frequencies(compress(examples, labels))
        ),
        rng,
    )
    embedding_rates = np.where(doc_freq > 1, EMBEDDING_RATE, 0).astype(np.float32)[
        :, None
    ]
    filter_ids = np.arange(len(model.readout))
    tap_offsets = np.arange(_MAX_FILTER_WIDTH)[:, None]
    for step, index in enumerate(rng.integers(len(texts), size=steps) if texts else ()):
        rows = examples[index]
        vectors, feature_maps = _convolve(model, rows)
        max_positions = feature_maps.argmax(axis=1)
        hidden, probability = _apply_output_layers(
            model, feature_maps[filter_ids, max_positions]
        )
        error = (probability - labels[index]) * (1 - step / steps)
        pooled_grad = error * model.readout * (hidden > 0)
        positions = max_positions + tap_offsets
        word_grad = model.filters * pooled_grad[:, None]
        is_word = positions < rows.shape[1]
        active_rows = rows[:, positions[is_word]]
        np.subtract.at(
            model.embeddings,
            active_rows,
            embedding_rates[active_rows] * word_grad[is_word],
        )
        model.filters[:] -= (
            LEARNING_RATE * filter_mask * vectors[positions] * pooled_grad[:, None]
        )
        model.filter_bias[:] -= LEARNING_RATE * pooled_grad
        model.readout[:] -= LEARNING_RATE * error * hidden
        model.bias[:] -= LEARNING_RATE * error
    return model
