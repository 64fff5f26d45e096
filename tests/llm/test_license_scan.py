"""Tests for license scanning on a synthetic source tree, with a Python cosine similarity reference."""

import math
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from claimlake.llm.license_scan import UNKNOWN_LICENSE, scan_licenses
from claimlake.llm.license_templates import (
    LICENSE_HEADERS,
    LICENSE_NAMES,
    LICENSE_TITLES,
)
from claimlake.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def files(spark, rows):
    ddl = "doc_id bigint, repository string, path string, text string"
    return with_conflicting_columns(table(spark, ddl, rows))


def make_license_header(spdx):
    """Format the license header as a wrapped comment below a dummy copyright line."""
    lines = textwrap.wrap(" ".join(LICENSE_HEADERS[spdx].split()), 70)
    return "\n".join(
        f"# {line}" for line in ["Copyright 2020 Acme. All rights reserved.", *lines]
    )


def test_identifies_every_license_header_and_tag(spark, no_python):
    cases = [
        (spdx, f"{make_license_header(spdx)}\n\n{generate_text(1, 300)}")
        for spdx in LICENSE_HEADERS
    ]
    cases += [
        (spdx, f"// SPDX-License-Identifier: {spdx}\nint x;") for spdx in LICENSE_NAMES
    ]
    cases += [
        (
            spdx,
            f"{generate_text(2, 9000)}\nReleased under {LICENSE_NAMES[spdx][0]} licence.",
        )
        for spdx in LICENSE_NAMES
    ]
    cases += [(None, "You need a driving licence and a permit to rent the car.")]
    rows = [(n, "r", f"{n}.py", text) for n, (_, text) in enumerate(cases)]
    actual = collect_sorted_rows(
        materialize(scan_licenses(files(spark, rows))), "doc_id", "license"
    )
    assert actual == [(n, spdx) for n, (spdx, _) in enumerate(cases)]


def test_title_determines_version_despite_other_licenses_in_body(spark):
    body = f"{generate_text(1, 200)}\n\nyou may apply the GNU General Public License, version 2, instead"
    rows = [
        (n, spdx, "COPYING", f"{LICENSE_TITLES[spdx]}\n\n{body}")
        for n, spdx in enumerate(LICENSE_TITLES)
    ]
    actual = collect_sorted_rows(
        scan_licenses(files(spark, rows)), "repository", "license"
    )
    assert actual == sorted((spdx, spdx) for spdx in LICENSE_TITLES)


def test_bundled_licenses_do_not_override_first_notice(spark):
    bundled_notice = (
        "\n" * 6 + f"Bundled with it:\n{make_license_header('BSD-3-Clause')}"
    )
    rows = [
        (1, "a", "LICENSE", make_license_header("ISC") + bundled_notice),
        (2, "b", "LICENSE", LICENSE_TITLES["Apache-2.0"] + bundled_notice),
        (3, "c", "main.c", "// SPDX-License-Identifier: MIT" + bundled_notice),
        (4, "d", "main.c", "Copyright (c). All rights reserved." + bundled_notice),
    ]
    actual = collect_sorted_rows(scan_licenses(files(spark, rows)), "doc_id", "license")
    assert actual == [(1, "ISC"), (2, "Apache-2.0"), (3, "MIT"), (4, "BSD-3-Clause")]


def test_files_inherit_from_nearest_license_file(spark, as_if_large):
    source_tree = [
        ("a", "LICENSE", make_license_header("MIT"), "MIT", "license_file", "LICENSE"),
        ("a", "main.py", "x = 1", "MIT", "inherited", "LICENSE"),
        ("a", "./src//deep/license.py", None, "MIT", "inherited", "LICENSE"),
        (
            "a",
            "src/own.py",
            make_license_header("MPL-2.0"),
            "MPL-2.0",
            "header",
            "src/own.py",
        ),
        (
            "a",
            "lib/COPYING.txt",
            make_license_header("GPL-2.0"),
            "GPL-2.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        (
            "a",
            "lib/LICENSE-notes",
            "",
            UNKNOWN_LICENSE,
            "license_file",
            "lib/LICENSE-notes",
        ),
        ("a", "lib/x/y.c", "", "GPL-2.0", "inherited", "lib/COPYING.txt"),
        ("a", "library/y.c", "", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "odd/Licence.md",
            "Ask us.",
            UNKNOWN_LICENSE,
            "license_file",
            "odd/Licence.md",
        ),
        ("a", "odd/z.c", "", UNKNOWN_LICENSE, "inherited", "odd/Licence.md"),
        ("a", None, "", None, None, None),
        ("b", "main.py", "", None, None, None),
        (None, "LICENSE", make_license_header("ISC"), "ISC", "license_file", "LICENSE"),
        (None, "x/y", "", "ISC", "inherited", "LICENSE"),
        ("", "x/y", "", None, None, None),
    ]
    result_df = scan_licenses(
        files(spark, [(n, *row[:3]) for n, row in enumerate(source_tree)])
    )
    actual = collect_sorted_rows(
        result_df, "doc_id", "license", "origin", "license_path"
    )
    assert actual == [(n, *row[3:]) for n, row in enumerate(source_tree)]


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    templates = {
        "A": "software for all for good",
        "B": "software for none",
        "C": "no rights",
    }
    notice = "this software is for all for good good"

    def count_terms(text):
        return Counter([*text.split(), *map(" ".join, pairwise(text.split()))])

    def compute_tf_idf(text):
        doc_freqs = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(4 / (1 + doc_freqs[term])))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        w * compute_tf_idf(templates["A"]).get(term, 0)
        for term, w in compute_tf_idf(notice).items()
    )
    templates_df = table(
        spark, "license string, text string", [*templates.items(), (None, "x")]
    )
    result_df = scan_licenses(
        files(spark, [(1, "r", "f", notice)]), templates_df, min_similarity=0.1
    )
    assert collect_sorted_rows(result_df, "license", "similarity") == [
        ("A", pytest.approx(cosine))
    ]


def test_template_ties_resolve_to_greatest_license_name(spark):
    templates_df = table(
        spark, "license string, text string", zip("AB", ["my software"] * 2)
    )
    result_df = scan_licenses(
        files(spark, [(1, "r", "f", "my software")]), templates_df
    )
    assert collect_sorted_rows(result_df, "license", "similarity") == [("B", 1)]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    edge_cases_df = files(
        spark,
        [(doc_id, "r", "same/path", text) for doc_id, text in EDGE_CASE_DOCUMENTS],
    )
    empty_templates_df = table(spark, "license string, text string", [])
    assert collect_sorted_rows(
        scan_licenses(edge_cases_df, empty_templates_df), "license"
    ) == [(None,)] * len(EDGE_CASE_DOCUMENTS)
    assert collect_sorted_rows(scan_licenses(files(spark, []))) == []
