"""Input features for the toxicity model: hashed words and character n-grams in sliding windows."""

from __future__ import annotations

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimlake.llm.batches import (
    HASH_MULTIPLIER,
    EncodedWords,
    to_list_array,
    sizes_to_offsets,
    hash_strings,
    concat_ranges,
    words_to_bytes,
    split_words,
)

SLOT_BITS = 22
GRAM_BYTES = np.array([8, 6, 4])

# Each word is in the core of exactly one window and may be context for an adjacent window.
CORE_WORDS = 24
CONTEXT_WORDS = 4

# Word code for window positions that fall outside the text.
PADDING = -1

_MAX_WORD_LENGTH = 32
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def tokenize_words(texts: pa.StringArray) -> EncodedWords:
    """Split texts into lowercase words, stripping leading and trailing punctuation.

    Long runs without spaces, such as Chinese text or URLs, are split into several words.
    """
    words = EncodedWords.of(texts)
    normalized = pc.ascii_trim(pc.utf8_lower(words.vocabulary), punctuation)
    is_long = pc.greater(pc.utf8_length(normalized), _MAX_WORD_LENGTH)
    chunked = pc.replace_substring_regex(
        normalized.filter(is_long), f".{{{_MAX_WORD_LENGTH}}}", r"\0 "
    )
    tokens = split_words(pc.replace_with_mask(normalized, is_long, chunked))
    encoded = tokens.flatten().dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        *words.expand(to_list_array(tokens.offsets, encoded.indices)),
    )


@dataclass(frozen=True)
class HashSlots:
    """Feature hashing slots for a vocabulary's words and their character n-grams.

    Word ``i`` has the slot ``words[i]`` and the n-gram slots ``grams[bounds[i]:bounds[i + 1]]``.
    """

    words: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.StringArray) -> HashSlots:
        word_bytes, offsets = words_to_bytes(vocabulary, " ", " ")
        padded = np.concatenate([word_bytes, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(word_bytes), "<u8", padded, strides=1)
        starts_per_word = np.maximum(1, np.diff(offsets) - GRAM_BYTES.min() + 1)
        starts = concat_ranges(offsets[:-1], starts_per_word)
        remaining_bytes = np.repeat(offsets[1:], starts_per_word) - starts
        ngrams = (
            uint64_view[starts, None]
            & _BYTE_MASKS[np.minimum(remaining_bytes[:, None], GRAM_BYTES)]
        )
        return cls(
            _hash_to_slots(hash_strings(vocabulary)),
            _hash_to_slots(ngrams.ravel()),
            sizes_to_offsets(starts_per_word) * len(GRAM_BYTES),
        )

    def pool(self, ngram_values: np.ndarray) -> np.ndarray:
        """Max-pool each word's n-gram values along the last axis."""
        return np.maximum.reduceat(ngram_values, self.bounds[:-1], axis=-1)

    def pool_per_length(self, ngram_values: np.ndarray) -> np.ndarray:
        """Max-pool each word's n-gram values per n-gram length, with shape (lengths, words)."""
        values_by_start = ngram_values.reshape(-1, len(GRAM_BYTES))
        return np.maximum.reduceat(
            values_by_start.T, self.bounds[:-1] // len(GRAM_BYTES), axis=1
        )

    def of_entries(self, word_ids: np.ndarray) -> np.ndarray:
        """Return all word and n-gram slots for the given vocabulary entries."""
        ngram_idx = concat_ranges(
            self.bounds[word_ids], self.bounds[word_ids + 1] - self.bounds[word_ids]
        )
        return np.concatenate([self.words[word_ids], self.grams[ngram_idx]])


@dataclass(frozen=True)
class Windows:
    """Overlapping windows over full texts: word ``codes`` per window, window ``counts`` per text."""

    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: EncodedWords) -> Windows:
        counts = -(-words.counts // CORE_WORDS)
        text_start = np.repeat(words.bounds[:-1], counts)[:, None]
        text_end = np.repeat(words.bounds[1:], counts)[:, None]
        offsets = np.arange(-CONTEXT_WORDS, CORE_WORDS + CONTEXT_WORDS)
        positions = (
            text_start + CORE_WORDS * concat_ranges(0, counts)[:, None] + offsets
        )
        in_bounds = (text_start <= positions) & (positions < text_end)
        return cls(
            np.where(
                in_bounds, words.codes[np.where(in_bounds, positions, 0)], PADDING
            ),
            counts,
        )

    def strongest(self, scores: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of each text's top ``k`` windows by score, padded with -1."""
        text_idx = np.repeat(np.arange(len(self.counts)), self.counts)
        order = np.lexsort([-scores, text_idx])
        rank = concat_ranges(0, self.counts)
        top_k = np.full((len(self.counts), k), -1)
        top_k[text_idx[rank < k], rank[rank < k]] = order[rank < k]
        return top_k


def core_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the core word positions in each window, excluding context and padding."""
    is_core = codes != PADDING
    is_core[..., :CONTEXT_WORDS] = is_core[..., -CONTEXT_WORDS:] = False
    return is_core


def _hash_to_slots(values: np.ndarray) -> np.ndarray:
    return ((values ^ values >> 29) * HASH_MULTIPLIER >> (64 - SLOT_BITS)).view(
        np.int64
    )
