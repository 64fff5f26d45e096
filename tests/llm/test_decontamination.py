"""Tests for benchmark decontamination, checked against brute-force tiling of every pair."""

import random
import re
from itertools import takewhile
from operator import eq

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlake.llm import decontamination
from claimlake.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from claimlake.llm.tiling import MarkedTokens, greedy_string_tiling
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, collect_sorted_values


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(table(spark, "item_id bigint, text string", rows))


def brute_force_tiles(item, doc, min_length):
    item, doc, tiles = list(item), list(doc), []

    def match_sort_key(i, j):
        return -sum(takewhile(bool, map(eq, item[i:], doc[j:]))), i, j

    while True:
        neg_length, i, j = min(
            match_sort_key(i, j)
            for i in range(len(item) + 1)
            for j in range(len(doc) + 1)
        )
        if -neg_length < min_length:
            return tiles
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length], doc[j : j - neg_length] = [
            "used item"
        ] * -neg_length, [None] * -neg_length


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 2), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_tiling_matches_brute_force(item, doc, min_length):
    sequences = (MarkedTokens(np.array(tokens, np.uint64)) for tokens in (item, doc))
    assert greedy_string_tiling(*sequences, min_length) == brute_force_tiles(
        item, doc, min_length
    )


@pytest.mark.parametrize("filter_bits", [1, 2**20])
def test_find_contamination_matches_brute_force(spark, as_if_large, filter_bits):
    rng = random.Random(5)
    items, docs = (
        [rng.choices("abcd", k=rng.randint(0, max_length)) for _ in range(count)]
        for max_length, count in [(14, 15), (50, 40)]
    )
    expected = []
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            tiles = brute_force_tiles(item, doc, 3)
            if (
                tiles
                and (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.6
            ):
                expected.append((doc_id, item_id, coverage, tiles))
    result_df = find_contamination(
        documents(spark, enumerate(map(" ".join, docs))),
        create_benchmark_df(spark, enumerate(map(" ".join, items))),
        MatchSettings(min_tile=3, min_coverage=0.6, filter_bits=filter_bits),
    )
    assert len(expected) > 30
    assert (
        collect_sorted_rows(result_df.selectExpr("doc_id", "inline(matches)"))
        == expected
    )


def test_flags_reordered_and_reformatted_copies_but_not_partial_quotes(spark):
    words = generate_text(77, 40).split()
    item = " ".join(words)
    reordered = [*words[28:], "x", *words[:13], "y", *words[13:28]]
    rows = [
        (1, f"{generate_text(1, 30_000)}\n{item}"),
        (2, " ".join(reordered)),
        (3, re.sub(" ", ",\n", item.upper())),
        (4, f"{generate_text(2, 50)} {' '.join(words[:15])}"),
        (5, " ".join(reversed(words))),
        (6, "他说：北京是中国的首都。"),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = documents(spark, rows)
    items = [
        (7, item),
        (7, item),
        (None, item),
        (8, None),
        (9, "Word"),
        (10, "北京是中国的首都"),
    ]
    result_df = find_contamination(docs_df, create_benchmark_df(spark, items))
    flagged = collect_sorted_rows(
        result_df.filter("contaminated"), "doc_id", "coverage", "matches.item_id"
    )
    assert flagged == [
        (1, 1, [None, 7]),
        (2, 1, [None, 7]),
        (3, 1, [None, 7]),
        (6, 1, [10]),
    ]
    assert result_df.count() == len(rows)
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, items))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs_df.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 3, 6)")
    )


def test_common_phrase_counts_towards_coverage_but_creates_no_candidate_pairs(
    spark, monkeypatch
):
    pair_counts = []

    def shared_seeds_spy(*args, original=decontamination._shared_seeds):
        pair_counts.append((pairs_df := original(*args)).count())
        return pairs_df

    monkeypatch.setattr(decontamination, "_shared_seeds", shared_seeds_spy)
    phrase = "which one of the following statements is true"
    items = [(n, f"{phrase} {generate_text(n, 12)}") for n in range(50)]
    docs = [
        (0, f"{generate_text(7, 4)} and {phrase}"),
        *((n, f"{phrase} {n}") for n in range(1, 80)),
    ]
    result_df = find_contamination(
        documents(spark, docs), create_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(
        result_df.filter("contaminated"), "doc_id", "coverage"
    ) == [(0, 0.6)]
    assert pair_counts == [1]


def test_handles_empty_benchmark_or_corpus(spark):
    rows = [(1, generate_text(1, 20))]
    result_df = find_contamination(
        documents(spark, rows), create_benchmark_df(spark, [])
    )
    assert collect_sorted_values(result_df, "contaminated") == [False]
    assert (
        collect_sorted_rows(
            find_contamination(documents(spark, []), create_benchmark_df(spark, rows))
        )
        == []
    )
