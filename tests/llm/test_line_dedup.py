"""Tests for line deduplication, checked against a pure Python reference implementation."""

from collections import Counter

from claimlake.llm import line_dedup
from claimlake.llm.line_dedup import dedup_lines, drop_common_lines
from claimlake.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    lower_ascii,
    generate_text,
    table,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def deduplicate_lines(rows, min_documents):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_freqs = Counter(
        key
        for _, text in set(rows)
        for key in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_freqs[normalize(line)] < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_removes_common_lines_and_preserves_line_order(spark, as_if_large, no_python):
    page_template = "{}\n  Accept COOKIES\r\n\n{}\naccept cookies"
    rows = [
        *(
            (n, page_template.format(generate_text(n, 5), generate_text(-n, 4)))
            for n in range(3)
        ),
        *((n, "in two documents\nin two documents") for n in (10, 11)),
        *(
            (n, line)
            for n, line in enumerate(["Ärger Hier", "ärger hier", "Ärger hier"], 20)
        ),
        *(
            (n, line)
            for n, line in enumerate(
                ["Öl Da", "Öl da\x0b", "\tÖl DA", "\u00a0Öl da"], 30
            )
        ),
        *[(40, "one row three times")] * 3,
        (50, "\n".join(f"line {n}\nAccept cookies" for n in range(30_000))),
        *EDGE_CASE_DOCUMENTS,
    ]
    result_df = materialize(dedup_lines(documents(spark, rows), min_documents=3))
    actual = collect_sorted_rows(
        result_df, "document.doc_id", "n_lines", "n_dropped", "kept_text"
    )
    assert actual == sort_rows(deduplicate_lines(rows, 3))


def test_drop_common_lines_preserves_rows_and_updates_n_chars(spark):
    rows = [(1, "menu\nfirst", 10), (2, "Menu", 4), (3, None, None), (4, "stays", 99)]
    docs_df = table(spark, "doc_id bigint, text string, n_chars bigint", rows)
    deduped_df = drop_common_lines(docs_df, min_documents=2)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df) == [
        (1, "first", 5),
        (2, "", 0),
        (3, None, None),
        (4, "stays", 99),
    ]


def test_preserves_lines_shorter_than_min_length(spark):
    docs_df = documents(spark, [(1, "}\nfooter"), (2, "}\nfooter")])
    assert collect_sorted_rows(drop_common_lines(docs_df, 2, min_length=2), "text") == [
        ("}",),
        ("}",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(dedup_lines(documents(spark, []))) == []


def test_sample_document_digests_match_reference_sql(spark, small_data):
    digests_df = line_dedup.line_dedup_digests(spark, small_data)
    assert_matches_sql(digests_df, small_data, line_dedup.LINE_DEDUP_DIGESTS_SQL)
