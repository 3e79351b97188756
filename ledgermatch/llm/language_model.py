"""A conditional random field (CRF) for word-level language identification in code-switched text.

Word features are character n-grams, prefixes, suffixes and lexicon membership, hashed into a fixed-size table. Each
document has a single label, so training concatenates word spans from different documents into synthetic
code-switched sequences with known word labels.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermatch.llm.batches import sizes_to_offsets, get_utf8_buffers, split_words
from ledgermatch.llm.crf import forward_backward

FEATURE_BITS = 17
MAX_GRAM = 3
MAX_AFFIX = 4
LEXICON_WORDS = 2000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX, _SUFFIX, _LEXICON = (np.uint64(kind << 32) for kind in (1, 2, 3))


@cache
def _get_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


class WordFeatures:
    """Hashed features for distinct words, computed after lowercasing and removing non-letter characters."""

    def __init__(self, words: pa.Array):
        lowercased = pc.utf8_lower(words)
        code_points = np.frombuffer(
            get_utf8_buffers(lowercased)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        is_letter = _get_letter_mask()[code_points]
        self._letters = code_points[is_letter].astype(np.uint64)
        self._word = np.repeat(
            np.arange(len(words)), pc.utf8_length(lowercased).to_numpy()
        )[is_letter]
        self.lengths = np.bincount(self._word, minlength=len(words))
        self._limits = sizes_to_offsets(self.lengths)

    def identities(self) -> np.ndarray:
        """Return a polynomial hash of each whole word."""
        positions = np.arange(len(self._word)) - self._limits[self._word]
        powers = np.cumprod(np.full(self.lengths.max(initial=0), _HASH_MULTIPLIER))
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self._letters * powers[positions])]
        )
        return np.diff(prefix_sums[self._limits])

    def grams_and_affixes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return n-gram and affix features as pairs of parallel arrays: word indices and feature hashes."""
        features = []
        ngrams = np.zeros(len(self._letters) + 1, np.uint64)
        for size in range(1, MAX_AFFIX + 1):
            ngrams = (ngrams[:-1] + self._letters[size - 1 :]) * _HASH_MULTIPLIER
            if size <= MAX_GRAM:
                within_word = self._word[: len(ngrams)] == self._word[size - 1 :]
                features.append(
                    (self._word[size - 1 :][within_word], ngrams[within_word])
                )
            word_ids = np.flatnonzero(self.lengths >= size)
            features.append(
                (
                    word_ids,
                    (ngrams[self._limits[word_ids]] + _PREFIX) * _HASH_MULTIPLIER,
                )
            )
            features.append(
                (
                    word_ids,
                    (ngrams[self._limits[word_ids + 1] - size] + _SUFFIX)
                    * _HASH_MULTIPLIER,
                )
            )
        return features


@dataclass
class LanguageModel:
    """A CRF with one ``weights`` row and one set of word hashes in ``lexicons`` per language. Scores are log-scale."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def label(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Return the words that contain a letter, their source text indices and their per-language probabilities."""
        words, text_indices, word_features = extract_word_features(texts)
        if not self.languages:
            return words, text_indices, np.zeros((0, len(words)))
        potentials = self._potentials(
            self._features(word_features), len(words.dictionary)
        )
        is_start = np.diff(text_indices, prepend=-1) != 0
        emissions = potentials.take(words.indices.to_numpy(), axis=1)
        return (
            words,
            text_indices,
            forward_backward(emissions, is_start, np.exp(self.transitions))[0],
        )

    def gradients(
        self, words: pa.Array, labels: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihood gradients for ``weights`` and ``transitions``: observed minus expected counts."""
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        features = self._features(WordFeatures(encoded.dictionary))
        emissions = self._potentials(features, len(encoded.dictionary))[:, codes]
        marginals, expected_transitions = forward_backward(
            emissions, is_start, np.exp(self.transitions)
        )
        one_hot = labels == np.arange(len(self.languages))[:, None]
        word_ids, feature_ids = map(np.concatenate, zip(*features))
        weight_grads = [
            np.bincount(
                feature_ids, np.bincount(codes, row)[word_ids], 1 << FEATURE_BITS
            )
            for row in one_hot - marginals
        ]
        observed_transitions = (one_hot[:, :-1] & ~is_start[1:]).astype(
            np.float32
        ) @ one_hot[:, 1:].T
        return (
            np.array(weight_grads, np.float32),
            observed_transitions - expected_transitions,
        )

    def _features(
        self, word_features: WordFeatures
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        features = word_features.grams_and_affixes()
        word_hashes = pa.array(word_features.identities())
        for lang_idx, lexicon in enumerate(self.lexicons):
            matched_ids = np.flatnonzero(
                pc.is_in(word_hashes, lexicon).to_numpy(zero_copy_only=False)
            )
            features.append(
                (
                    matched_ids,
                    (np.full(len(matched_ids), lang_idx, np.uint64) + _LEXICON)
                    * _HASH_MULTIPLIER,
                )
            )
        return [
            (word_ids, (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64))
            for word_ids, hashes in features
        ]

    def _potentials(
        self, features: list[tuple[np.ndarray, np.ndarray]], n_words: int
    ) -> np.ndarray:
        scores = np.zeros((len(self.languages), n_words), np.float32)
        for row, weights in zip(scores, self.weights):
            for word_ids, feature_ids in features:
                row += np.bincount(word_ids, weights.take(feature_ids), n_words)
        return np.exp(np.maximum(scores - scores.max(axis=0), -30))


def extract_word_features(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, WordFeatures]:
    """Return the words that contain a letter, their source text indices and the features of their vocabulary."""
    words, text_indices = split_words(texts)
    words = words.dictionary_encode()
    word_features = WordFeatures(words.dictionary)
    has_letter = (word_features.lengths > 0)[words.indices.to_numpy()]
    return words.filter(has_letter), text_indices[has_letter], word_features


def train(
    texts: list[str],
    langs: list[str],
    n_steps: int = 60,
    spans_per_step: int = 500,
    mean_span_len: int = 12,
    lr: float = 0.3,
) -> LanguageModel:
    """Maximize the conditional likelihood of synthetic sequences with AdaGrad. Training is deterministic."""
    words, text_indices, word_features = extract_word_features(
        pa.array(texts, pa.string())
    )
    languages = sorted({langs[text_idx] for text_idx in np.unique(text_indices)})
    labels = np.searchsorted(languages, langs)[text_indices]
    word_hashes = word_features.identities()[words.indices.to_numpy()]
    lexicons = []
    for lang_idx in range(len(languages)):
        hashes, counts = np.unique(word_hashes[labels == lang_idx], return_counts=True)
        top_indices = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        lexicons.append(pa.array(hashes[top_indices[counts[top_indices] > 2]]))
    weights = np.zeros((len(languages), 1 << FEATURE_BITS), np.float32)
    model = LanguageModel(
        languages, lexicons, weights, np.zeros((len(languages),) * 2, np.float32)
    )
    if not languages:
        return model
    words = words.dictionary_decode()
    rng = np.random.default_rng(0)
    optimizer_state = [
        (param, np.ones_like(param)) for param in (model.weights, model.transitions)
    ]
    for _ in range(n_steps):
        span_lengths = rng.geometric(1 / mean_span_len, spans_per_step)
        span_starts = sizes_to_offsets(span_lengths)[:-1]
        shifts = np.repeat(
            rng.integers(len(words), size=spans_per_step) - span_starts, span_lengths
        )
        batch = (shifts + np.arange(len(shifts))) % len(words)
        is_start = np.isin(np.arange(len(batch)), span_starts[::3])
        for (param, sum_sq), grad in zip(
            optimizer_state, model.gradients(words.take(batch), labels[batch], is_start)
        ):
            sum_sq += grad**2
            param += lr * grad / np.sqrt(sum_sq)
    return model
