"""Tests for the toxicity classifier's gradients, windowing and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from claimlake.llm import toxicity
from claimlake.llm.recurrent import ForwardPass, init_weights
from claimlake.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
)
from claimlake.llm.toxicity_model import train
from claimlake.llm.word_features import (
    CONTEXT_WORDS,
    Windows,
    core_mask,
    tokenize_words,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, table
from tests.support import collect_sorted_rows, collect_sorted_values

# Synthetic insults that share a stem.
INSULTS = ["grumpwit", "grumpface", "grumpish", "grumpo", "grumpling"]


def generate_toxic_text(seed, length):
    rng = random.Random(seed)
    words = generate_text(seed, length).split()
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randint(0, len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    clean = [generate_text(n, n) for n in range(200)]
    toxic = [generate_toxic_text(n, n % 150) for n in range(200, 260)]
    return train(pa.array(clean), pa.array(toxic), steps=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {n: rng.normal(size=w.shape) for n, w in init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 3, 4))
    attention_mask = np.arange(20).reshape(5, 4) % 3 > 0
    d_logits = rng.normal(size=4)
    gradients, d_inputs = ForwardPass(weights, inputs, attention_mask).backward(
        d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -1e-6):
                values[index] += step
                losses.append(
                    ForwardPass(weights, inputs, attention_mask).logits @ d_logits
                )
                values[index] -= step
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_windows_overlap_and_every_word_is_in_one_core():
    words = tokenize_words(
        pa.array([generate_text(1, 100), "", generate_text(2, 24), "one"])
    )
    windows = Windows.of(words)
    assert windows.counts.tolist() == [5, 0, 1, 1]
    assert windows.codes[core_mask(windows.codes)].tolist() == words.codes.tolist()
    assert (
        windows.codes[0, -2 * CONTEXT_WORDS :] == windows.codes[1, : 2 * CONTEXT_WORDS]
    ).all()


def test_long_token_is_split_without_truncation():
    words = tokenize_words(pa.array(["(Hi!) -- " + "東" * 70]))
    assert words.vocabulary.take(words.codes).to_pylist() == [
        "hi",
        *["東" * 32] * 2,
        "東" * 6,
    ]


def test_detects_unseen_word_forms_at_end_of_long_text(model):
    long_text = generate_text(999, 40_000)
    scores = model.score(
        pa.array([long_text, f"{long_text} GRUMPHEAD, grumpster! grumpy"])
    )
    assert scores[0] < 0.5 < scores[1]


def test_model_learns_word_order():
    def make_texts(phrase, seeds):
        return pa.array(
            [f"{generate_text(n, 4)} {phrase} {generate_text(-n, 4)}" for n in seeds]
        )

    model = train(
        make_texts("good not bad", range(150)),
        make_texts("bad not good", range(150, 300)),
        400,
    )
    assert (model.score(make_texts("good not bad", range(300, 350))) < 0.5).mean() > 0.9
    assert (model.score(make_texts("bad not good", range(350, 400))) > 0.5).mean() > 0.9


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs_df = documents(spark, [(1, generate_toxic_text(1, 80)), *EDGE_CASE_DOCUMENTS])
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) + 1
    assert [row.doc_id for row in scored_rows if row.predicted] == [1]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == collect_sorted_rows(
        documents(spark, EDGE_CASE_DOCUMENTS)
    )
    assert collect_sorted_rows(score_toxicity(documents(spark, []), model)) == []
    assert model.score(pa.array(["", " "])).max() < 0.01


def test_training_sample_is_bounded_and_skips_invalid_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda clean, toxic, steps: (clean, toxic))
    docs_df = documents(
        spark, [(n, f"{n:0100}") for n in range(60)] + [(70, None), (71, "x" * 2000)]
    )
    label_rows = [(n, 0) for n in range(50)]
    label_rows += [(50, None), (None, 1), (70, 1), (70, 1), (71, 1), (99, 1)]
    labels_df = table(spark, "doc_id bigint, toxic int", label_rows)
    clean, toxic = fit_toxicity(
        docs_df, labels_df, sample_documents=20, sample_bytes=1500
    )
    assert (len(clean), toxic.to_pylist()) == (15, [""])
    assert len(fit_toxicity(docs_df, labels_df, sample_documents=20)[0]) == 20


def test_missing_class_yields_no_model_and_zero_scores(spark):
    docs_df = documents(spark, [(1, "text")])
    assert (
        fit_toxicity(docs_df, table(spark, "doc_id bigint, toxic int", [(1, 0)]))
        is None
    )
    assert fit_toxicity(docs_df, table(spark, "doc_id bigint, toxic int", [])) is None
    assert collect_sorted_values(score_toxicity(docs_df, None), "score") == [0]


def test_training_handles_blank_texts():
    assert train(pa.array([""]), pa.array([" "]), steps=4).score(
        pa.array(["word"])
    ).shape == (1,)


def test_classifies_held_out_documents_accurately(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, medium_data).filter("held_out").join(labels_df, "doc_id")
    )
    toxic, predicted = np.array(
        collect_sorted_rows(held_out_df, "toxic", "predicted")
    ).T
    assert predicted[toxic == 1].mean() > 0.9
    assert predicted[toxic == 0].mean() < 0.01
