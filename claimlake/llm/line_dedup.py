"""Remove boilerplate lines shared by many documents, such as menus, footers and cookie notices.

Only line hashes and positions are aggregated and joined. Document text is shuffled once, to join
it with the positions of the lines to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.corpus import (
    DOCUMENT_KEY,
    wrap_documents,
    document_key,
    lower_ascii,
    read_corpus_table,
)
from claimlake.operators.joins import lookup_join
from claimlake.sources.scratch import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Use two hashes: at a trillion lines, 64-bit collisions would misclassify some lines as frequent.
_LINE_HASH_COLUMNS = ["line_high", "line_low"]

LINE_DEDUP_DIGESTS_SQL = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines),
    verdicts AS (
        SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS dropped FROM keyed GROUP BY key)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
            AS kept_sha256
    FROM keyed JOIN verdicts USING (key)
    GROUP BY doc_id"""


def line_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and the SHA-256 of its retained text."""
    deduplicated = dedup_lines(read_corpus_table(spark, folder, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("document.doc_id", "n_lines", "n_dropped", digest)


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Apply ``dedup_lines`` to ``text``, preserving all rows and columns of ``docs``.

    Rows with no dropped lines are unchanged, including those with null text. For all other rows,
    ``n_chars`` is recomputed if the column exists.
    """
    updates = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    document = F.col("document")
    for name in updates.keys() & docs.columns:
        value = F.when(
            F.col("n_dropped") > 0, updates[name].cast(docs.schema[name].dataType)
        )
        document = document.withField(name, value.otherwise(F.col("document")[name]))
    deduplicated = dedup_lines(docs, min_documents, min_length)
    return deduplicated.select(document.alias("document")).select("document.*")


def dedup_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Return each row as a ``document`` struct with ``n_lines``, ``n_dropped`` and ``kept_text``.

    Text is split on line feeds, and lines are normalized for comparison by trimming ASCII
    whitespace and lowercasing A-Z. If a normalized line has at least ``min_length`` characters and
    appears in at least ``min_documents`` documents, every occurrence is dropped. The remaining
    lines keep their original order and content.

    Null or empty text counts as one empty line, and text with all lines dropped becomes empty. Rows
    with the same ``doc_id`` and ``text`` count as one document but are all returned; null ids are
    treated like any other id. Text is never truncated, and empty input produces empty output.
    """
    line_hashes = materialize(_hash_lines(docs, min_length))
    frequent_hashes = (
        line_hashes.select(*_LINE_HASH_COLUMNS, *DOCUMENT_KEY)
        .distinct()
        .groupBy(*_LINE_HASH_COLUMNS)
        .count()
        .filter(F.col("count") >= min_documents)
        .select(*_LINE_HASH_COLUMNS)
    )
    dropped_positions = (
        lookup_join(
            line_hashes, materialize(frequent_hashes), _LINE_HASH_COLUMNS, "left_semi"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("position").alias("dropped"))
    )
    retained_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"
    )
    return (
        wrap_documents(docs)
        .join(dropped_positions, DOCUMENT_KEY, "left")
        .select(
            "document",
            _split_lines(F.col("document.text")).alias("lines"),
            F.coalesce("dropped", F.array()).alias("dropped"),
        )
        .selectExpr(
            "document",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(dropped)) AS n_dropped",
            f"array_join({retained_sql}, '\\n') AS kept_text",
        )
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the document key, position and hash of each normalized line meeting ``min_length``."""
    return (
        docs.select(*document_key(), _split_lines(F.col("text")).alias("lines"))
        .select(*DOCUMENT_KEY, F.posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", lower_ascii(F.col("line")))
        .select(
            *DOCUMENT_KEY,
            "position",
            *(
                F.xxhash64(F.lit(name), "line").alias(name)
                for name in _LINE_HASH_COLUMNS
            ),
        )
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")
