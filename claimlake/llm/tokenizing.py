"""Encode chunks of texts as token ids using a ``tokenizers`` definition."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from claimlake.llm.batches import (
    EncodedWords,
    to_list_array,
    sizes_to_offsets,
    words_to_bytes,
)

# A task clears its cache of encoded words once the cache exceeds this size.
_MAX_REMEMBERED_BYTES = 48 * 2**20

_WORDS_PER_CALL = 256


class TextEncoder:
    """Encodes every text in full. Works with any tokenizer."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and each text's offsets."""
        token_ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        offsets = sizes_to_offsets(np.fromiter(map(len, token_ids), np.int64))
        return (
            np.fromiter(chain.from_iterable(token_ids), np.int32, offsets[-1]),
            offsets,
        )


class WordEncoder(TextEncoder):
    """Caches the token ids of each distinct word, which is several times faster on prose.

    The ids match those of ``TextEncoder`` if the tokenizer drops whitespace and never merges a
    letter with a full stop or comma.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        # Words never contain a newline, so it is a safe separator token when batching them.
        self._tokenizer.add_special_tokens(["\n"])
        ids = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._divider = ids["\n"]
        self._word_ends = np.array(
            [ids[token] for token in ids if suffix and token.endswith(suffix)]
        )
        self._forget()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        words = EncodedWords.of(_separate_punctuation(texts))
        # Arrow hashes the value set on every call, so use the smaller side as the value set.
        vocab_indices = (
            pc.index_in(self._words, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        is_alpha = pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alpha, self._encode_letters),
            (~is_alpha, self._encode_divided),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            new_words = words.vocabulary.take(cache_misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, encode(new_words)])
        return words.expand(self._ids.take(cache_indices))

    def _encode_letters(self, words: pa.StringArray) -> pa.ListArray:
        """Encode alphabetic words, splitting on end-of-word tokens to avoid costly separators.

        Falls back to separators unless there are exactly as many end-of-word tokens as words.
        """
        if len(self._word_ends):
            ids = self._encode_joined(words, " ")
            ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
            if len(ends) == len(words):
                return to_list_array(np.append(0, ends), ids)
        return self._encode_divided(words)

    def _encode_divided(self, words: pa.StringArray) -> pa.ListArray:
        ids = self._encode_joined(words, "\n")
        is_separator = ids == self._divider
        sizes = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return to_list_array(sizes_to_offsets(sizes), ids[~is_separator])

    def _encode_joined(self, words: pa.StringArray, separator: str) -> np.ndarray:
        batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        delimited_words = pc.binary_join_element_wise(words, separator, "")
        return super().encode(
            pc.binary_join(to_list_array(batch_offsets, delimited_words), "")
        )[0]

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))


def _separate_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space between a-z and a following full stop or comma to shrink the vocabulary."""
    text_bytes, offsets = words_to_bytes(texts, " ", "")
    before, after = text_bytes[:-1], text_bytes[1:]
    is_punctuation = (after == ord(".")) | (after == ord(","))
    positions = (
        np.flatnonzero(is_punctuation & (before >= ord("a")) & (before <= ord("z"))) + 1
    )
    new_offsets = (offsets + np.searchsorted(positions, offsets)).astype(np.int32)
    spaced = np.insert(text_bytes, positions, ord(" "))
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(spaced)
    )
