"""Compute word probabilities under a unigram subword model, summed over all segmentations.

A word's lattice has a node at each byte boundary and an arc for each matching piece. The forward
algorithm sums the products of the piece probabilities along all paths in log space, as in Kudo,
"Subword regularization" (2018). It is vectorised across all words in a chunk, one byte per step.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from claimlake.llm.batches import concat_ranges, words_to_bytes

# Under Zipf's law, the probability of the piece at rank r is proportional to 1 / (r + _RANK_SHIFT).
_RANK_SHIFT = 10


@dataclass(frozen=True)
class PieceModel:
    """Unigram model of distinct UTF-8 ``pieces`` and their natural-log probabilities, ``scores``.

    A leading space marks the start of a word. Every byte is a piece, so any word can be segmented.
    """

    pieces: list[bytes]
    scores: np.ndarray

    @classmethod
    def of(cls, weighted_pieces: list[tuple[bytes, float]]) -> PieceModel:
        """Build a model from pieces with positive weights. Missing bytes get the minimum weight."""
        weights: dict[bytes, float] = {}
        for piece, weight in weighted_pieces:
            weights[piece] = weights.get(piece, 0) + weight
        weights = (
            dict.fromkeys((bytes([b]) for b in range(256)), min(weights.values()))
            | weights
        )
        values = np.array(list(weights.values()))
        return cls(list(weights), np.log(values / values.sum()))

    @classmethod
    def load(cls, path: Path) -> PieceModel:
        """Load a SentencePiece model file, excluding pieces that span whitespace.

        Unigram scores are log probabilities and are used directly. BPE scores are integers that
        only rank the pieces, so they are converted to weights using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        piece_ids = [
            i
            for i in range(len(processor))
            if not processor.is_control(i) and not processor.is_unknown(i)
        ]
        scores = np.array([processor.get_score(i) for i in piece_ids])
        is_fallback = np.array([processor.is_byte(i) for i in piece_ids])
        scores[is_fallback] = scores.min()
        if (scores == scores.round()).all():
            weights = 1 / (np.searchsorted(np.sort(-scores), -scores) + _RANK_SHIFT)
        else:
            weights = np.exp(scores)
        encoded_pieces = [
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
            for piece, is_byte in zip(processor.id_to_piece(piece_ids), is_fallback)
        ]
        return cls.of(
            [pair for pair in zip(encoded_pieces, weights) if b" " not in pair[0][1:]]
        )


class PieceTrie:
    """Byte-level trie for vectorised lookup of all pieces that start at each position."""

    def __init__(self, pieces: list[bytes]) -> None:
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(256 * node + byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def lattice(self, words: pa.StringArray) -> Lattice:
        # The trailing byte is padding that gives each word's final node its own index.
        word_bytes, offsets = words_to_bytes(words, " ", " ")
        sizes = np.diff(offsets)
        depths = concat_ranges(0, sizes)
        final_nodes = np.repeat(offsets[1:] - 1, sizes)
        start = end = np.arange(len(word_bytes))
        node = np.zeros(len(word_bytes), np.int64)
        arcs = [np.empty((3, 0), np.int64)]
        is_active = end < final_nodes
        while is_active.any():
            start, end = start[is_active], end[is_active] + 1
            node = (
                self._edges.get_indexer(256 * node[is_active] + word_bytes[end - 1]) + 1
            )
            piece = self._piece_at[node]
            arcs.append(
                np.stack([column[piece >= 0] for column in (start, end, piece)])
            )
            is_active = (node > 0) & (end < final_nodes[start])
        return Lattice(*np.hstack(arcs), depths, offsets)


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch of words.

    Each ``piece`` is an arc from node ``start`` to node ``end``.

    Attributes:
        depths: Byte offset of each node within its word.
        bounds: Node offsets. Word ``i`` spans nodes ``bounds[i]`` to ``bounds[i + 1] - 1``.
    """

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    depths: np.ndarray
    bounds: np.ndarray

    def log_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over its segmentations."""
        return self._forward(scores[self.piece])[self.bounds[1:] - 1]

    def expected_counts(
        self, scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over segmentations, weighted by ``word_counts``."""
        log_weights = scores[self.piece]
        final_nodes = self.bounds[1:] - 1
        forward = self._forward(log_weights)
        backward = self._sum_paths(
            final_nodes, self.end, self.start, log_weights, -self.depths[self.end]
        )
        word_indices = np.repeat(np.arange(len(final_nodes)), np.diff(self.bounds))[
            self.start
        ]
        posteriors = np.exp(
            forward[self.start]
            + log_weights
            + backward[self.end]
            - forward[final_nodes][word_indices]
        )
        return np.bincount(
            self.piece, posteriors * word_counts[word_indices], len(scores)
        )

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        initial_nodes = self.bounds[:-1]
        return self._sum_paths(
            initial_nodes, self.start, self.end, log_weights, self.depths[self.start]
        )

    def _sum_paths(
        self,
        origins: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        log_weights: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total path weight to each node from its word's origin.

        Arcs are processed in ascending order of ``steps``. Within a step, all arcs of a word leave
        the same node, so no two of them have the same target.
        """
        log_sums = np.full(len(self.depths), -np.inf)
        log_sums[origins] = 0
        order = np.argsort(steps, kind="stable")
        source = source[order]
        target = target[order]
        log_weights = log_weights[order]
        step_offsets = [
            0,
            *(np.flatnonzero(np.diff(steps[order])) + 1).tolist(),
            len(order),
        ]
        for low, high in pairwise(step_offsets):
            step_targets = target[low:high]
            log_sums[step_targets] = np.logaddexp(
                log_sums[step_targets],
                log_sums[source[low:high]] + log_weights[low:high],
            )
        return log_sums
