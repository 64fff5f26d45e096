"""NumPy implementation of the toxicity classifier and its training loop.

Each word's features are its embedding, its max-pooled character n-gram embeddings, and the
between-class log-count ratios of both the word and its n-grams (Wang and Manning, 2012). The ratios
let the network find a few discriminative words in long texts with little training data.

Labels are per document, although only a few words make a document toxic. So the network gives each
window a non-negative score (its strength), and the top k are summed into the document's log-odds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from statistics import median

import numpy as np
import pyarrow as pa

from claimlake.llm.batches import EncodedWords, hash_ngrams, hash_strings, chunk_texts
from claimlake.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from claimlake.llm.word_features import (
    GRAM_BYTES,
    PADDING,
    SLOT_BITS,
    HashSlots,
    Windows,
    core_mask,
    tokenize_words,
)

_HIDDEN_UNITS = 8
_VECTOR_SIZE = 3
_VECTOR_SLOTS = 2**18
_TOP_K_WINDOWS = 4
_WINDOWS_PER_BATCH = 512
_TRAINING_CHUNK_BYTES = 2**19

# The log-odds of a document whose window scores are all zero.
_CLEAN_LOGIT = -6.0

# Longer texts have more windows that score highly by chance, so each window's logit is reduced by
# this coefficient times the log of the window count.
_LENGTH_PENALTY = 0.25

# Additive smoothing shrinks log-count ratios towards zero, as if each word appeared in this many
# extra average documents.
_RATIO_SMOOTHING = 4

# Near-duplicates are detected with bottom-k MinHash sketches of word shingles.
_SKETCH_SIZE = 9
_SHINGLE_WORDS = 5

# The assumed fraction of clean texts mislabelled as toxic. Modelling this noise keeps the network
# from learning their ordinary words as toxic.
_LABEL_NOISE_RATE = 0.01

# The fraction of words per training step whose whole-word and longest n-gram ratios are zeroed,
# to simulate unseen forms of the same stem.
_WORD_DROPOUT = 0.3

# The number of clean and toxic documents per training step.
_BATCH_SIZES = (48, 16)
_NETWORK_LEARNING_RATE = 0.03
_VECTOR_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """The ``network`` weights, and log-count ``ratios`` and embedding ``vectors`` per hash slot."""

    network: Weights
    ratios: np.ndarray
    vectors: np.ndarray

    @classmethod
    def untrained(cls, ratios: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
        network = init_weights(
            2 * _VECTOR_SIZE + 1 + len(GRAM_BYTES), _HIDDEN_UNITS, rng
        )
        vectors = rng.normal(0, 0.01, (_VECTOR_SIZE, _VECTOR_SLOTS)).astype(np.float32)
        return cls(network, ratios, vectors)

    def score(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability that each text is toxic, evaluating all of its windows."""
        words = tokenize_words(texts)
        slots = HashSlots.of(words.vocabulary)
        windows = Windows.of(words)
        scores = self.strengths(
            self.inputs(slots, _word_ratios(self.ratios, slots)), windows
        )
        top_scores = np.append(scores, 0)[windows.strongest(scores, _TOP_K_WINDOWS)]
        return sigmoid(_CLEAN_LOGIT + top_scores.sum(axis=1))

    def inputs(self, slots: HashSlots, word_ratios: np.ndarray) -> np.ndarray:
        """Build a feature matrix with a column per word and a final zero column for ``PADDING``."""
        word_vecs, ngram_vecs = (
            self.vectors.take(ids % _VECTOR_SLOTS, axis=1)
            for ids in (slots.words, slots.grams)
        )
        return np.pad(
            np.vstack([word_vecs, slots.pool(ngram_vecs), word_ratios]),
            [(0, 0), (0, 1)],
        )

    def run(self, inputs: np.ndarray, codes: np.ndarray) -> ForwardPass:
        sequences = inputs.take(codes.T, axis=1).transpose(1, 0, 2)
        return ForwardPass(self.network, sequences, core_mask(codes).T)

    def strengths(self, inputs: np.ndarray, windows: Windows) -> np.ndarray:
        logits = np.zeros(len(windows.codes))
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            logits[batch] = self.run(inputs, windows.codes[batch]).logits
        return np.logaddexp(
            0, logits - np.repeat(_length_penalties(windows.counts), windows.counts)
        )


@dataclass(frozen=True)
class _TrainingExamples:
    """The top-k windows of each training document, as ``codes`` into a shared ``vocabulary``.

    Attributes:
        lengths: the total number of windows in each document.
    """

    vocabulary: pa.StringArray
    word_ratios: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray


def train(clean: pa.StringArray, toxic: pa.StringArray, steps: int) -> ToxicityModel:
    """Train a model deterministically. Requires at least one text of each class.

    The first half of the steps use the windows with the highest log-count ratios. The second half
    use those the network scores highest at the midpoint, which include hard negatives.
    """
    rng = np.random.default_rng(0)
    sample = [
        [
            tokenize_words(texts[chunk])
            for chunk in chunk_texts(texts, _TRAINING_CHUNK_BYTES)
        ]
        for texts in (clean, toxic)
    ]
    weights = [_near_duplicate_weights(chunks) for chunks in sample]
    ratios, *loo_ratios = _log_count_ratios(
        *map(_weighted_document_frequencies, sample, weights)
    )
    model = ToxicityModel.untrained(ratios, rng)

    # Train on leave-one-out ratios, since at inference the ratios won't include the scored text.
    chunks = [(words, loo_ratios[label]) for label in (0, 1) for words in sample[label]]
    labels = np.repeat([0, 1], _BATCH_SIZES)
    optimiser = Adam(model.network)
    for step in range(steps):
        if step in (0, steps // 2):
            examples = _select_top_windows(chunks, model if step else None)
        doc_indices = [
            offset
            + rng.choice(len(doc_weights), size, p=doc_weights / doc_weights.sum())
            for offset, doc_weights, size in zip((0, len(clean)), weights, _BATCH_SIZES)
        ]
        lr_scale = min(1, 2 * (1 - step / steps))
        _train_step(
            model,
            optimiser,
            examples,
            np.concatenate(doc_indices),
            labels,
            lr_scale,
            rng,
        )
    return model


def _near_duplicate_weights(chunks: list[EncodedWords]) -> np.ndarray:
    """Weight each text by the inverse size of its near-duplicate group, so a group counts once."""
    sketches = []
    for words in chunks:
        hashes = hash_strings(words.vocabulary)[words.codes]
        for start, end in pairwise(words.bounds):
            shingles = hash_ngrams(hashes[start:end], min(_SHINGLE_WORDS, end - start))
            sketches.append(set(np.sort(shingles)[:_SKETCH_SIZE].tolist()))
    doc_counts = Counter(shingle for sketch in sketches for shingle in sketch)
    return np.array(
        [1 / median(doc_counts[shingle] for shingle in sketch) for sketch in sketches]
    )


def _weighted_document_frequencies(
    chunks: list[EncodedWords], weights: np.ndarray
) -> np.ndarray:
    """Return the total weight of the texts containing each hash slot."""
    counts = np.zeros(2**SLOT_BITS, np.float32)
    weight_iter = iter(weights)
    for words in chunks:
        slots = HashSlots.of(words.vocabulary)
        for start, end in pairwise(words.bounds):
            # Fancy indexing adds only once for duplicate indices, so a slot counts once per text.
            counts[slots.of_entries(words.codes[start:end])] += next(weight_iter)
    return counts


def _log_count_ratios(clean: np.ndarray, toxic: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the toxic-to-clean log-count ratios per slot, clipped at zero.

    The three arrays use all texts, leave out one clean text, and leave out one toxic text.
    """
    used = np.flatnonzero(toxic)
    toxic_share = (toxic.sum() + 1) / (clean.sum() + toxic.sum() + 2)
    for omit_clean, omit_toxic in ((0, 0), (1, 0), (0, 1)):
        clean_freq = (
            np.maximum(0, clean[used] - omit_clean) / (1 - toxic_share)
            + _RATIO_SMOOTHING
        )
        toxic_freq = (
            np.maximum(0, toxic[used] - omit_toxic) / toxic_share + _RATIO_SMOOTHING
        )
        ratios = np.zeros(len(toxic), np.float16)
        ratios[used] = np.maximum(0, np.log(toxic_freq / clean_freq))
        yield ratios


def _word_ratios(ratios: np.ndarray, slots: HashSlots) -> np.ndarray:
    """Return a row of whole-word ratios, followed by a row of maximum ratios per n-gram length."""
    per_word, per_ngram = (
        ratios[ids].astype(np.float32) for ids in (slots.words, slots.grams)
    )
    return np.vstack([per_word, slots.pool_per_length(per_ngram)])


def _length_penalties(window_counts: np.ndarray) -> np.ndarray:
    return _LENGTH_PENALTY * np.log(np.maximum(1, window_counts), dtype=np.float32)


def _select_top_windows(
    chunks: list[tuple[EncodedWords, np.ndarray]], model: ToxicityModel | None
) -> _TrainingExamples:
    """Select each document's top-k windows by model score, or by ratio if there is no model."""
    vocabularies = []
    word_ratios = []
    codes = []
    lengths = []
    for words, ratios in chunks:
        slots = HashSlots.of(words.vocabulary)
        windows = Windows.of(words)
        chunk_ratios = _word_ratios(ratios, slots)
        if model:
            scores = model.strengths(model.inputs(slots, chunk_ratios), windows)
        else:
            word_scores = np.append(chunk_ratios.sum(axis=0), 0)
            scores = (word_scores[windows.codes] * core_mask(windows.codes)).max(axis=1)
        padded_codes = np.pad(windows.codes, [(0, 1), (0, 0)], constant_values=PADDING)
        top_windows = padded_codes[windows.strongest(scores, _TOP_K_WINDOWS)]
        vocab_indices = _reindex_codes(top_windows, first=sum(map(len, vocabularies)))
        vocabularies.append(words.vocabulary.take(vocab_indices))
        word_ratios.append(chunk_ratios[:, vocab_indices])
        codes.append(top_windows)
        lengths.append(windows.counts)
    vocabulary = pa.concat_arrays(vocabularies)
    return _TrainingExamples(
        vocabulary, np.hstack(word_ratios), np.vstack(codes), np.hstack(lengths)
    )


def _reindex_codes(codes: np.ndarray, first: int = 0) -> np.ndarray:
    """Renumber word codes in place, consecutively from ``first``, and return the old codes."""
    is_word = codes != PADDING
    old_codes, inverse = np.unique(codes[is_word], return_inverse=True)
    codes[is_word] = first + inverse
    return old_codes


def _train_step(
    model: ToxicityModel,
    optimiser: Adam,
    examples: _TrainingExamples,
    doc_indices: np.ndarray,
    labels: np.ndarray,
    lr_scale: float,
    rng: np.random.Generator,
) -> None:
    """Take one gradient descent step on the cross-entropy loss of a batch of documents."""
    windows = examples.codes[doc_indices]
    doc_pos, window_pos = np.nonzero((windows != PADDING).any(axis=2))
    codes = windows[doc_pos, window_pos]
    vocab_indices = _reindex_codes(codes)
    slots = HashSlots.of(examples.vocabulary.take(vocab_indices))
    word_ratios = examples.word_ratios[:, vocab_indices]
    word_ratios[:2] *= rng.random(len(vocab_indices)) >= _WORD_DROPOUT
    inputs = model.inputs(slots, word_ratios)
    output = model.run(inputs, codes)

    logits = output.logits - _length_penalties(examples.lengths[doc_indices])[doc_pos]
    totals = np.bincount(doc_pos, np.logaddexp(0, logits), len(doc_indices))
    probs = sigmoid(_CLEAN_LOGIT + totals)
    toxic_posterior = labels * probs / (probs + _LABEL_NOISE_RATE * (1 - probs))
    d_totals = (probs - toxic_posterior) / len(doc_indices)
    gradients, d_positions = output.backward(
        d_totals[doc_pos].astype(np.float32) * sigmoid(logits)
    )
    optimiser.step(gradients, _NETWORK_LEARNING_RATE * lr_scale)

    # With plain SGD, an embedding changes little unless its word often contributes to an error.
    d_inputs = np.zeros_like(inputs)
    for d_feature, d_position in zip(d_inputs, d_positions.transpose(1, 2, 0)):
        np.add.at(d_feature, codes.ravel(), d_position.ravel())
    updates = -_VECTOR_LEARNING_RATE * lr_scale * d_inputs[:, :-1]
    ngram_to_word = np.repeat(np.arange(len(vocab_indices)), np.diff(slots.bounds))
    ngram_slots = slots.grams % _VECTOR_SLOTS
    for dim, vector in enumerate(model.vectors):
        pooled_dim = _VECTOR_SIZE + dim
        is_maximum = vector[ngram_slots] == inputs[pooled_dim, ngram_to_word]
        np.add.at(
            vector,
            ngram_slots[is_maximum],
            updates[pooled_dim, ngram_to_word[is_maximum]],
        )
        np.add.at(vector, slots.words % _VECTOR_SLOTS, updates[dim])
