"""Tests for language identification, covering held-out accuracy and edge cases."""

import pytest

from claimlake.llm import language_id
from claimlake.llm.language_id import (
    document_languages,
    identify_languages,
    train_dictionaries,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, table
from tests.support import collect_sorted_rows

SYLLABLES = {
    "aa": "ta ti to na ni no sa si".split(),
    "bb": "grö ül wex zy pf ach".split(),
}


def create_labelled_df(spark, rows):
    return table(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def dictionaries():
    return {
        lang: generate_text(0, 5000, syllables).encode()
        for lang, syllables in SYLLABLES.items()
    }


def test_accuracy_on_held_out_sample_documents(spark, small_data):
    labelled_df = spark.read.parquet(f"{small_data}/documents.parquet")
    held_out_df = (
        document_languages(spark, small_data)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    pairs = collect_sorted_rows(held_out_df, "lang", "lang_pred")
    assert len(pairs) > 200
    assert sum(lang == predicted for lang, predicted in pairs) / len(pairs) > 0.97


def test_uses_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    mostly_bb_text = f"{generate_text(1, 2000, SYLLABLES['aa'])} {generate_text(2, 9000, SYLLABLES['bb'])}"
    rows = [(1, generate_text(3, 30, SYLLABLES["aa"])), (2, mostly_bb_text), (3, "q")]
    result_df = identify_languages(documents(spark, rows), dictionaries)
    assert collect_sorted_rows(result_df, "doc_id", "language", "closest") == [
        (1, "aa", "aa"),
        (2, "bb", "bb"),
        (3, "und", "aa"),
    ]


def test_preserves_edge_case_rows(spark, dictionaries):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "12 + 3 = 15!")]
    predictions = identify_languages(documents(spark, rows), dictionaries).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row.closest == "und"} == {
        1,
        9001,
        9002,
        9003,
    }
    assert all(0 <= row.confidence <= 1 for row in predictions)


def test_dictionaries_are_size_limited_and_deduplicated(spark):
    rows = [
        (generate_text(n, 200, SYLLABLES[lang]), lang)
        for n in range(20)
        for lang in SYLLABLES
    ]
    rows += [("the copy", "bb")] * 500 + [
        (None, "cc"),
        ("123", "dd"),
        ("no language", None),
    ]
    trained_dicts = train_dictionaries(
        create_labelled_df(spark, rows), dictionary_bytes=8192
    )
    assert list(trained_dicts) == ["bb", "aa"]
    assert all(6000 < len(content) <= 8192 for content in trained_dicts.values())
    assert trained_dicts["bb"].count(b"the copy") == 1
    assert trained_dicts == train_dictionaries(
        create_labelled_df(spark, rows).repartition(5), dictionary_bytes=8192
    )


def test_handles_single_language_and_empty_inputs(spark, dictionaries):
    docs_df = documents(spark, [(1, generate_text(5, 40, SYLLABLES["aa"]))])
    assert train_dictionaries(create_labelled_df(spark, [])) == {}
    assert collect_sorted_rows(identify_languages(docs_df, {})) == [
        (1, "und", "und", 0, 0)
    ]
    assert collect_sorted_rows(
        identify_languages(docs_df, {"aa": dictionaries["aa"]}), "language"
    ) == [("aa",)]
    assert (
        collect_sorted_rows(identify_languages(documents(spark, []), dictionaries))
        == []
    )


def test_rejects_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_dictionaries(
            create_labelled_df(spark, [("text", lang) for lang in "abc"])
        )
