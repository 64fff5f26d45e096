"""Greedy string tiling, based on Wise, "String similarity via greedy string tiling and running
Karp-Rabin matching" (1993)."""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from claimlake.llm.batches import HASH_MULTIPLIER, sizes_to_offsets

_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


class Tile(NamedTuple):
    """A span of ``length`` tokens that occurs in both sequences."""

    item_start: int
    doc_start: int
    length: int


class MarkedTokens:
    """Unsigned 64-bit token hashes, with a ``marked`` mask that excludes tokens from new tiles."""

    def __init__(self, tokens: np.ndarray, marked: np.ndarray | None = None) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool) if marked is None else marked
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.full(len(tokens), HASH_MULTIPLIER).cumprod(), out=self._sums[1:]
        )
        self._inverse_powers = np.full(len(tokens), _HASH_MULTIPLIER_INVERSE).cumprod()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and Karp-Rabin hash of each window of ``length`` unmarked tokens."""
        cumulative_marks = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        sums = self._sums[starts + length] - self._sums[starts]
        return starts, sums * self._inverse_powers[starts]


def greedy_string_tiling(
    item: MarkedTokens, doc: MarkedTokens, min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common span of at least ``min_length`` unmarked tokens.

    Ties are broken by earliest position in the item, then in the document. Tiles never overlap
    in either sequence, but may appear in any order.
    """

    def has_no_match(length: int) -> bool:
        return not np.isin(item.windows(length)[1], doc.windows(length)[1]).any()

    tiles: list[Tile] = []
    length = min(len(item.tokens), len(doc.tokens))
    while length >= min_length and not has_no_match(min_length):
        if has_no_match(length):
            length = (
                min_length
                - 1
                + bisect_left(range(min_length, length), True, key=has_no_match)
            )
        tiles += _mark_matches(item, doc, length)
        length -= 1
    return tiles


def _mark_matches(item: MarkedTokens, doc: MarkedTokens, length: int) -> list[Tile]:
    """Mark and return tiles for matching hashes, skipping marked tokens and hash collisions."""
    doc_starts, doc_hashes = doc.windows(length)
    tiles = []
    for item_start, item_hash in zip(*item.windows(length)):
        item_span = slice(item_start, item_start + length)
        if item.marked[item_span].any():
            continue
        for doc_start in doc_starts[doc_hashes == item_hash]:
            doc_span = slice(doc_start, doc_start + length)
            if (
                not doc.marked[doc_span].any()
                and (item.tokens[item_span] == doc.tokens[doc_span]).all()
            ):
                item.marked[item_span] = doc.marked[doc_span] = True
                tiles.append(Tile(int(item_start), int(doc_start), length))
                break
    return tiles
