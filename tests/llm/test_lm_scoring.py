"""Tests for lattice likelihoods against exhaustive segmentation, and baseline scores against token counts."""

import math
import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimlake.llm.corpus import resolve_tokenizer_path
from claimlake.llm.lattice import PieceModel, PieceTrie
from claimlake.llm.lm_scoring import document_likelihoods, score_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows

WEIGHTS = {" ": 9, "a": 8, "b": 5, "ab": 7, " a": 3, "bab": 2, "é": 1}
PIECE_MODEL = PieceModel.of(
    [(piece.encode(), weight) for piece, weight in WEIGHTS.items()]
)


def enumerate_segmentations(word_bytes):
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(PIECE_MODEL.pieces):
        if word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word_bytes[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    words = ["a", "abab", "ababé", "zebab"]
    counts = np.array([3, 1, 2, 5])
    probabilities = []
    expected_counts = np.zeros(len(PIECE_MODEL.pieces))
    for word, count in zip(words, counts):
        paths = [
            (p, math.exp(PIECE_MODEL.scores[p].sum()))
            for p in enumerate_segmentations(f" {word}".encode())
        ]
        probabilities.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected_counts, path, count * weight / probabilities[-1])
    lattice = PieceTrie(PIECE_MODEL.pieces).lattice(pa.array(words))
    assert lattice.log_probabilities(PIECE_MODEL.scores) == pytest.approx(
        np.log(probabilities)
    )
    assert lattice.expected_counts(PIECE_MODEL.scores, counts) == pytest.approx(
        expected_counts
    )


def test_loaded_vocabulary_is_normalized_and_preserves_score_order():
    model = PieceModel.load(resolve_tokenizer_path("piece_bpe_32k.model"))
    scores = dict(zip(model.pieces, model.scores))
    assert np.exp(model.scores).sum() == pytest.approx(1)
    assert scores[b" the"] > scores[b" theory"] > scores[b"\x00"]


def test_unigram_scores_are_loaded_as_log_probabilities(tmp_path):
    def serialize_piece(piece, score, piece_type=1):
        """Serialize a synthetic piece in the SentencePiece format. Type 2 is the unknown token."""
        piece_bytes = piece.encode()
        fields = (
            bytes([0x0A, len(piece_bytes)])
            + piece_bytes
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    raw_scores = {"▁": -1.25, "a": -2.5, "▁ab": -4.75, "a▁b": -3.5}
    path = tmp_path / "unigram.model"
    path.write_bytes(
        serialize_piece("<unk>", 0, piece_type=2)
        + b"".join(map(serialize_piece, raw_scores, raw_scores.values()))
    )
    model = PieceModel.load(path)
    scores = dict(zip(model.pieces, model.scores))
    assert scores[b"a"] - scores[b" "] == pytest.approx(-1.25)
    assert scores[b" ab"] - scores[b" "] == pytest.approx(-3.5)
    assert scores[b"z"] == scores[b" ab"] and b"a b" not in scores


@pytest.mark.parametrize("shared_words", [0, 30])
def test_document_score_is_sum_of_token_log_probabilities(
    spark, as_if_large, shared_words
):
    rows = [(n, generate_text(n, n).title()) for n in range(60)] + EDGE_CASE_DOCUMENTS
    train_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3 != 0
    ]
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = counts.total()
    eos_prob = (len(train_texts) + 1) / (counts.total() + 2)
    vocabulary = list({word for _, text in rows for word in split_words(text)})
    lattice = PieceTrie(PIECE_MODEL.pieces).lattice(pa.array(vocabulary))
    log_probs = dict(
        zip(
            vocabulary,
            lattice.log_probabilities(PIECE_MODEL.scores + math.log(1 - eos_prob)),
        )
    )

    def compute_expected_row(doc_id, text):
        tokens = [*split_words(text), None]
        smoothed_total = total + 0.5 * (len(counts) + 1)
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        score = sum(
            log_probs.get(token, math.log(eos_prob)) for token in tokens
        ) / math.log(10)
        return (
            doc_id,
            len(tokens),
            sum(counts[t] > 0 for t in tokens),
            total,
            base_score,
            score,
        )

    is_training = F.col("doc_id") % 3 != 0
    scored_df = score_documents(
        documents(spark, rows), PIECE_MODEL, is_training, 0, shared_words
    )
    actual = collect_sorted_rows(scored_df.drop("perplexity"))
    expected = sort_rows(compute_expected_row(*row) for row in rows)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]


def test_calibration_scores_unseen_text_above_scrambled_text(spark):
    unseen = generate_text(999, 200)
    scrambled = " ".join(
        "".join(random.Random(1).sample(w, len(w))) for w in unseen.split()
    )
    train_rows = [(n, generate_text(n, 300)) for n in range(40)]
    docs_df = documents(spark, [(-1, unseen), (-2, scrambled), *train_rows])
    model = PieceModel.load(resolve_tokenizer_path("piece_bpe_32k.model"))
    initial_scores, calibrated_scores = (
        dict(
            collect_sorted_rows(
                score_documents(docs_df, model, F.col("doc_id") >= 0, steps),
                "doc_id",
                "score",
            )
        )
        for steps in (0, 2)
    )
    assert calibrated_scores[-1] > initial_scores[-1] + 100
    assert calibrated_scores[-1] > calibrated_scores[-2] + 100


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_documents(
        documents(spark, [(1, "ab a")]), PIECE_MODEL, F.lit(False)
    )
    assert collect_sorted_rows(
        scored_df, "n_tokens", "n_known", "train_tokens", "base_score"
    ) == [(3, 0, 0, 0)]
    assert (
        collect_sorted_rows(
            score_documents(documents(spark, []), PIECE_MODEL, F.lit(True))
        )
        == []
    )


def test_training_tokens_exclude_held_out_documents(spark, tiny_data):
    scored_rows = document_likelihoods(spark, tiny_data).collect()
    train_rows = [row for row in scored_rows if not row.held_out]
    assert 0.7 < len(train_rows) / len(scored_rows) < 0.9
    assert {row.train_tokens for row in scored_rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens and row.score < 0 for row in train_rows)
