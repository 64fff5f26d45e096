"""Identify the language of a text by comparing compressed sizes across per-language dictionaries.

A zstandard raw-content dictionary is plain sample text that the compressor can back-reference, so a
text compresses best with the dictionary that shares its words and syllables. Both texts and
dictionaries are lowercased first.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.llm.batches import (
    ChunkFunction,
    to_struct_array,
    map_texts,
    sanitize_text,
)
from claimlake.llm.corpus import in_fold, read_corpus_table
from claimlake.sources.scratch import materialize

UNDETERMINED = "und"

# Every task loads all dictionaries. Exceeding this limit means the labels are not languages.
MAX_LANGUAGES = 500

_LETTER_PATTERN = r"\p{L}"
_PASSAGE_BYTES = 256
_COMPRESSION_LEVEL = 6

# Compress in blocks; otherwise a long text would back-reference itself instead of the dictionary.
_BLOCK_BYTES = 4096


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document in a corpus folder, training on three of four folds."""
    docs_df = read_corpus_table(spark, folder, "documents")
    is_held_out = in_fold(2, folds=4)
    return identify_languages(
        docs_df, train_dictionaries(docs_df.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("closest").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "margin",
        (F.col("language") == UNDETERMINED).alias("rejected"),
    )


def train_dictionaries(
    docs_df: DataFrame, dictionary_bytes: int = 2**17
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang``, ordered by descending document count.

    Rows with a null ``lang`` or no letters in ``text`` are skipped, and duplicate texts are sampled
    only once. Empty input produces no dictionaries.

    Args:
        dictionary_bytes: Maximum sample size per language. The sample consists of short passages
            from anywhere in pseudo-randomly selected texts, with the same number taken from each.
    """
    max_passages = max(1, dictionary_bytes // _PASSAGE_BYTES)
    labelled_df = (
        docs_df.select(
            F.col("lang").cast("string"), F.lower(sanitize_text()).alias("text")
        )
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
        .select(
            "lang", F.col("text").cast("binary"), F.xxhash64("text").alias("text_hash")
        )
    )
    lang_counts_df = materialize(
        labelled_df.groupBy("lang").agg(
            F.count("*").alias("documents"),
            F.approx_count_distinct("text_hash").alias("texts"),
        )
    )
    if lang_counts_df.count() > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds more than {MAX_LANGUAGES} different values"
        )
    starts_sql = f"sequence(1, length(text), {_PASSAGE_BYTES})"
    shuffled_starts_sql = f"array_sort(transform({starts_sql}, at -> struct(xxhash64(text_hash, at), at)))"
    round_robin_window = Window.partitionBy("lang").orderBy(
        "turn", F.xxhash64("passage")
    )
    sample_df = (
        labelled_df.join(F.broadcast(lang_counts_df), "lang")
        .filter(f"pmod(text_hash, greatest(texts, 1)) < {2 * max_passages}")
        .selectExpr(
            "*",
            f"posexplode(slice({shuffled_starts_sql}, 1, {max_passages})) AS (turn, start)",
        )
        .groupBy(
            "documents",
            "lang",
            F.expr(f"substr(text, start.at, {_PASSAGE_BYTES}) passage"),
        )
        .agg(F.min("turn").alias("turn"))
        .withColumn("place", F.row_number().over(round_robin_window))
        .filter(F.col("place") <= max_passages)
    )
    dictionaries: dict[str, bytes] = {}
    for row in sorted(
        sample_df.collect(), key=lambda row: (-row.documents, row.lang, row.place)
    ):
        dictionaries[row.lang] = dictionaries.get(row.lang, b"") + row.passage
    return dictionaries


def identify_languages(
    docs_df: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Return ``doc_id``, ``language``, ``closest``, ``margin`` and ``confidence`` for each row.

    ``closest`` is the language that compresses the full ``text`` best, with ties broken by the
    order of ``dictionaries``. ``margin`` is its size reduction relative to the runner-up; below
    ``min_margin``, ``language`` is set to ``und``. A single language is compared against
    compression without a dictionary. ``confidence`` is the closest language's probability under a
    softmax over the bytes saved.

    Texts that are null or contain no letters get ``und`` with zero margin and confidence, as do all
    texts if there are no dictionaries. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    broadcast_dictionaries = docs_df.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )
    prediction = map_texts(
        lambda: _build_classifier(broadcast_dictionaries.value),
        "closest string, margin double, confidence double",
    )
    language = F.when(F.col("guess.margin") >= min_margin, F.col("guess.closest"))
    return docs_df.select("doc_id", prediction.alias("guess")).select(
        "doc_id", language.otherwise(UNDETERMINED).alias("language"), "guess.*"
    )


def _build_classifier(dictionaries: Mapping[str, bytes]) -> ChunkFunction:
    languages = np.array(list(dictionaries) or [UNDETERMINED], object)
    contents = [*dictionaries.values(), b"", b""][: max(2, len(dictionaries))]
    compressors = [_build_compressor(content) for content in contents]

    def classify(texts: pa.StringArray) -> pa.StructArray:
        encoded_texts = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
        sizes = np.array(
            [
                [_size(text, compressor) for text in encoded_texts]
                for compressor in compressors
            ]
        ).T
        best_index = sizes[:, : len(languages)].argmin(axis=1)
        is_best = np.arange(len(compressors)) == best_index[:, None]
        best_size = sizes[is_best]
        runner_up_size = np.where(is_best, np.inf, sizes).min(axis=1)
        margin = np.maximum(0, runner_up_size - best_size) / np.maximum(
            1, runner_up_size
        )
        confidence = np.exp(
            -np.logaddexp.reduce(best_size[:, None] - sizes, axis=1, dtype=float)
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letter & bool(dictionaries)
        return to_struct_array(
            closest=np.where(is_classifiable, languages[best_index], UNDETERMINED),
            margin=margin * is_classifiable,
            confidence=confidence * is_classifiable,
        )

    return classify


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a dictionary compressor with a minimum match length short enough for syllables."""
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    blocks = (
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    )
    return sum(len(compressor.compress(block)) for block in blocks)
