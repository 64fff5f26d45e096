"""Detect each file's license from its own notice or the nearest license file up the directory tree.

Notices and license files are matched to templates by the cosine similarity of sparse TF-IDF vectors
of word unigrams and bigrams. Most notices are duplicates, so each distinct one is scored only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.license_templates import RIGHTS_RESERVED, build_standard_templates
from claimlake.operators.joins import lookup_join
from claimlake.sources.scratch import materialize

# SPDX value for license terms that are present but not recognised.
UNKNOWN_LICENSE = "NOASSERTION"

# Matches LICENSE, COPYING.txt, LICENCE-MIT and similar, but not source files such as license.py.
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]*(\.\d+)?)?(\.(txt|md|rst))?$"
)

# A line with one of these stems may be part of a notice.
_LICENSE_KEYWORD_PATTERN = (
    "(?i)licen[cs]|copyright|rights|permi[st]|warrant|distribut|public domain|software"
)

# Keyword lines belong to the same header if they are at most this many lines apart.
_MAX_LINE_GAP = 4

_DIRECTORY_KEY = ["tree", "directory"]


def scan_licenses(
    files_df: DataFrame,
    templates_df: DataFrame | None = None,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return ``license``, ``similarity``, ``origin`` and ``license_path`` for each row.

    ``doc_id``, ``repository`` and ``path`` pass through unchanged. A header is a line or block of
    lines with license keywords anywhere in ``text``. License files are also matched by paragraph
    and, as a fallback, in full. The first notice that reaches ``min_similarity`` is used, since
    third-party terms come after a project's own. Among the passages that overlap there, the one
    with the highest term overlap with its template is selected, with ties broken by descending
    license name. ``origin`` is ``header`` or ``license_file``.

    A file that declares no license inherits one from the nearest directory in its repository, at or
    above its own, that has a license file, and its ``origin`` is ``inherited``. If that directory
    has several, the best match is used. An unmatched license file yields ``NOASSERTION``, so that
    unknown terms are not mistaken for those of a parent directory. If no license is found, all four
    columns are null.

    A null text is treated as empty, a null repository is treated as a separate repository, and a
    file with a null path inherits nothing. Null ids and duplicate rows are preserved, other columns
    are ignored, and either input may be empty.

    Args:
        templates_df: Templates with ``license`` and ``text`` columns. Defaults to the result of
            ``build_standard_templates``. IDF weights are computed from these licenses only, so a
            match never depends on other files.
    """
    if templates_df is None:
        templates_df = build_standard_templates(files_df.sparkSession)
    scanned_df = materialize(_find_passages(files_df))
    passages_df = scanned_df.select("file", F.inline("passages")).withColumn(
        "passage", F.md5("text")
    )
    matches_df = _match_passages(
        passages_df.select("passage", "text").distinct(), templates_df, min_similarity
    )
    best_match_df = _select_first_notice(
        lookup_join(passages_df.drop("text"), materialize(matches_df), ["passage"])
    )
    declared_df = materialize(
        scanned_df.join(best_match_df, "file", "left").select(
            "doc_id",
            "repository",
            "path",
            "is_license_file",
            *_DIRECTORY_KEY,
            F.coalesce(
                "best.license", F.when(F.col("is_license_file"), UNKNOWN_LICENSE)
            ).alias("own"),
            F.col("best.similarity").alias("own_similarity"),
        )
    )
    return lookup_join(
        declared_df,
        materialize(_resolve_inherited_licenses(declared_df)),
        _DIRECTORY_KEY,
        "left",
    ).selectExpr(
        "doc_id",
        "repository",
        "path",
        "coalesce(own, license) AS license",
        "IF(own IS NULL, similarity, own_similarity) AS similarity",
        """CASE
            WHEN is_license_file THEN 'license_file'
            WHEN own IS NOT NULL THEN 'header'
            WHEN license IS NOT NULL THEN 'inherited'
        END AS origin""",
        "IF(own IS NULL, license_path, path) AS license_path",
    )


def _find_passages(files_df: DataFrame) -> DataFrame:
    """Return each file with a surrogate key, its directory key and its candidate ``passages``."""
    keyword_line_indices = F.transform(
        "lines", lambda line, i: F.when(line.rlike(_LICENSE_KEYWORD_PATTERN), i)
    )
    text_line_indices = F.transform(
        "lines", lambda line, i: F.when(line.rlike(r"\p{L}"), i)
    )
    spans_sql = f"""concat(
        transform(legal, at -> struct(at AS first, at AS last)),
        filter({_merge_into_spans("legal", _MAX_LINE_GAP)}, block -> block.first < block.last),
        coalesce({_merge_into_spans("worded", max_gap=1)}, array())
    )"""
    text_sql = "array_join(slice(lines, span.first + 1, span.last - span.first + 1), ' ') AS text"
    passages_sql = f"transform({spans_sql}, span -> struct(span.first AS first, span.last AS last, {text_sql}))"
    # Position the full text after the last line so that any notice within it takes precedence.
    full_text_sql = "struct(size(lines) AS first, size(lines) AS last, array_join(lines, ' ') AS text)"
    file_name = F.substring_index("path", "/", -1)
    return (
        files_df.select(
            "doc_id",
            "repository",
            "path",
            file_name.rlike(_LICENSE_FILE_PATTERN)
            .eqNullSafe(True)
            .alias("is_license_file"),
            F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"),
            F.split("path", "/").alias("parts"),
        )
        .withColumn("legal", F.array_compact(keyword_line_indices))
        .withColumn(
            "worded",
            F.when(F.col("is_license_file"), F.array_compact(text_line_indices)),
        )
        .selectExpr(
            "monotonically_increasing_id() AS file",
            "doc_id",
            "repository",
            "path",
            "is_license_file",
            "coalesce('/' || repository, '') AS tree",
            """array_join(
                filter(parts, (part, i) -> i < size(parts) - 1 AND part NOT IN ('', '.')), '/'
            ) AS directory""",
            f"{passages_sql} || IF(is_license_file, array({full_text_sql}), array()) AS passages",
        )
    )


def _merge_into_spans(indices_col: str, max_gap: int) -> str:
    """Build SQL that merges sorted indices at most ``max_gap`` apart into (first, last) spans."""
    starts_sql = f"filter({indices_col}, (at, i) -> coalesce(at - get({indices_col}, i - 1) > {max_gap}, true))"
    ends_sql = f"filter({indices_col}, (at, i) -> coalesce(get({indices_col}, i + 1) - at > {max_gap}, true))"
    return f"zip_with({starts_sql}, {ends_sql}, (low, high) -> struct(low AS first, high AS last))"


def _select_first_notice(matches_df: DataFrame) -> DataFrame:
    """Select the ``best`` passage per ``file`` that contains the last line of its first notice."""
    first_notice_end = F.min(F.when(F.col("grants"), F.col("last"))).over(
        Window.partitionBy("file")
    )
    return (
        matches_df.withColumn("grants", F.col("license") != RIGHTS_RESERVED)
        .withColumn("opens", F.col("first") <= first_notice_end)
        .groupBy("file")
        .agg(
            F.max(
                F.struct("grants", "opens", "overlap", "license", "similarity")
            ).alias("best")
        )
    )


def _match_passages(
    passages_df: DataFrame, templates_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the most similar ``license`` for each ``passage`` that reaches ``min_similarity``.

    ``overlap`` is the dot product before division by the vector norms. Both ``overlap`` and
    ``similarity`` are rounded so that floating-point summation order does not affect tie-breaking.
    """
    distinct_templates_df = templates_df.select("license", "text").dropna().distinct()
    template_id = F.md5(F.concat_ws("\n", "license", "text"))
    template_tf_df = materialize(
        _compute_term_weights(distinct_templates_df.withColumn("template", template_id))
    )
    num_licenses = template_tf_df.select("license").distinct().count()

    def compute_idf(doc_freq: Column) -> Column:
        return 1 + F.log((1 + num_licenses) / (1 + doc_freq))

    doc_freq_df = materialize(
        template_tf_df.groupBy("term").agg(F.count_distinct("license").alias("users"))
    )
    tfidf = F.col("weight") * compute_idf(F.coalesce("users", F.lit(0)))
    template_tfidf_df = template_tf_df.join(doc_freq_df, "term").withColumn(
        "weight", tfidf
    )
    postings_df = template_tfidf_df.join(
        _compute_norms(template_tfidf_df, "template"), "template"
    ).selectExpr(
        "term",
        "template",
        "license",
        "weight AS template_weight",
        "length AS template_length",
    )
    passage_tfidf_df = materialize(
        lookup_join(
            _compute_term_weights(passages_df), doc_freq_df, ["term"], "left"
        ).select("passage", "term", tfidf.alias("weight"))
    )
    return (
        lookup_join(passage_tfidf_df, materialize(postings_df), ["term"])
        .groupBy("passage", "template", "license", "template_length")
        .agg(F.expr("sum(weight * template_weight) AS overlap"))
        .join(_compute_norms(passage_tfidf_df, "passage"), "passage")
        .withColumn(
            "similarity", F.expr("round(overlap / length / template_length, 9)")
        )
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(
            F.expr(
                "max(struct(similarity, license, round(overlap, 6) AS overlap)) AS best"
            )
        )
        .select("passage", "best.*")
    )


def _compute_term_weights(texts_df: DataFrame) -> DataFrame:
    """Explode ``text`` into word unigrams and bigrams, weighted by sublinear term frequency."""
    normalized_text = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    # Treat "Version 2.0" and "version 2" as equivalent.
    normalized_text = F.regexp_replace(normalized_text, r"(?<=\d)\.0\b", "")
    words = F.regexp_extract_all(normalized_text, F.lit(r"\p{L}+|\d+(\.\d+)?"), 0)
    bigrams_sql = (
        "array_compact(transform(words, (word, i) -> get(words, i - 1) || ' ' || word))"
    )
    key_cols = texts_df.drop("text").columns
    return (
        texts_df.select(*key_cols, words.alias("words"))
        .selectExpr(*key_cols, f"explode(concat(words, {bigrams_sql})) AS term")
        .groupBy(*key_cols, "term")
        .agg(F.expr("1 + ln(count(*)) AS weight"))
    )


def _compute_norms(terms_df: DataFrame, key_col: str) -> DataFrame:
    return terms_df.groupBy(key_col).agg(F.expr("sqrt(sum(weight * weight)) AS length"))


def _resolve_inherited_licenses(declared_df: DataFrame) -> DataFrame:
    """Resolve the nearest license file for each directory with a file that declares no license."""
    license_struct_sql = (
        "struct(own_similarity AS similarity, own AS license, path AS license_path)"
    )
    licensed_dirs_df = (
        declared_df.filter("is_license_file")
        .groupBy("tree", F.col("directory").alias("ancestor"))
        .agg(F.expr(f"max({license_struct_sql}) AS terms"))
        .select("tree", "ancestor", "terms.*")
    )
    ancestors_df = (
        declared_df.filter("own IS NULL AND directory IS NOT NULL")
        .select(*_DIRECTORY_KEY)
        .distinct()
        .withColumn("parts", F.array_remove(F.split("directory", "/"), ""))
        .withColumn("depth", F.explode(F.expr("sequence(0, size(parts))")))
        .selectExpr(
            *_DIRECTORY_KEY,
            "depth",
            "array_join(slice(parts, 1, depth), '/') AS ancestor",
        )
    )
    return (
        lookup_join(ancestors_df, materialize(licensed_dirs_df), ["tree", "ancestor"])
        .groupBy(*_DIRECTORY_KEY)
        .agg(
            F.expr(
                "max_by(struct(license, similarity, license_path), depth) AS nearest"
            )
        )
        .select(*_DIRECTORY_KEY, "nearest.*")
    )
