"""Score documents by their probability under a unigram model of subword pieces.

Pieces never span whitespace, so a document's lattice is the concatenation of its word lattices, and
its marginal probability is the product of the word probabilities. Each distinct word is therefore
scored only once. The most frequent words are broadcast and the rest are joined, which supports any
vocabulary size and avoids skew from frequent words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.batches import (
    EncodedWords,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    limit_batch_bytes,
    map_texts,
    sanitize_text,
    chunk_texts,
)
from claimlake.llm.corpus import in_fold, read_corpus_table, resolve_tokenizer_path
from claimlake.llm.lattice import Lattice, PieceModel, PieceTrie
from claimlake.operators.joins import salted_join
from claimlake.sources.scratch import materialize

# Per-word metrics that are summed for each document.
_MEASURES = {"n_known": "bigint", "base_score": "double", "score": "double"}

# Weight of the vocabulary's original scores during calibration, as a pseudo-count of pieces.
_PRIOR_PIECES = 10_000

# Only words up to this length are broadcast, which bounds the broadcast in bytes as well as rows.
_MAX_SHARED_WORD_BYTES = 64

# A lattice uses about 300 times as much memory as its input words.
_LATTICE_BYTES = 2**17


@dataclass(frozen=True)
class _TrainingTotals:
    """Training set counts, including one end-of-document token per document."""

    documents: int
    tokens: int
    distinct_tokens: int

    def base_score(self, count: Column) -> Column:
        return F.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct_tokens + 1)))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document in a corpus folder, training on four of five folds."""
    model = PieceModel.load(resolve_tokenizer_path("piece_bpe_32k.model"))
    held_out = in_fold(1, folds=5)
    scored = score_documents(
        read_corpus_table(spark, folder, "documents"), model, ~held_out
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    is_training: Column,
    calibration_steps: int = 2,
    max_broadcast_words: int = 250_000,
) -> DataFrame:
    """Compute the log10 probability (``score``) of each full ``text`` and a word-level baseline.

    A text's tokens are its ASCII-lowercased words plus one end token. ``n_tokens`` is the token
    count, ``n_known`` the number seen in training and ``train_tokens`` the training token total.
    ``base_score`` is the log10 probability under token counts with add-0.5 smoothing.
    ``perplexity`` is derived from ``score`` per token, so it is comparable across text lengths.

    Null or empty text has only the end token. Null ids and duplicate rows are preserved and
    counted, other columns are ignored, and empty input produces empty output. With no training
    rows, the pieces keep their scores and all tokens are unknown.

    Args:
        is_training: predicate selecting the training rows. Null is treated as false.
        calibration_steps: number of expectation-maximization (EM) iterations over all training
            text. The piece vocabulary is fixed, and 0 also skips refitting its scores.
        max_broadcast_words: maximum number of frequent words to broadcast. Does not affect results.
    """
    counts = materialize(_count_tokens(docs, is_training))
    totals, min_broadcast_bucket = _summarize_counts(counts, max_broadcast_words)
    words = counts.where("word != ''")
    model, end_probability = _calibrate(model, words, totals, calibration_steps)
    lexicon = materialize(
        _with_lattice_score(words, model).select(
            "word",
            F.expr(f"{_frequency_bucket()} >= {min_broadcast_bucket} AS shared"),
            F.expr("bigint(in_training > 0) AS n_known"),
            totals.base_score(F.col("in_training")).alias("base_score"),
            "score",
        )
    )
    score = F.col("score") + math.log10(end_probability)
    return _sum_over_words(docs, lexicon).select(
        "doc_id",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(totals.documents > 0)).alias("n_known"),
        F.lit(totals.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + totals.base_score(F.lit(totals.documents))).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / (F.col("n_words") + 1)).alias("perplexity"),
    )


def _count_tokens(docs: DataFrame, is_training: Column) -> DataFrame:
    """Count each ``word`` in the corpus and the training set. The empty word is the end token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
        ):
            words = EncodedWords.of(pc.ascii_lower(rows["text"]))
            is_train = rows["training"].to_numpy(False)
            size = len(words.vocabulary)
            train_codes = words.codes[np.repeat(is_train, words.counts)]
            end_token = pa.array([""], words.vocabulary.type)
            yield pa.record_batch(
                {
                    "word": pa.concat_arrays([words.vocabulary, end_token]),
                    "in_corpus": np.append(
                        np.bincount(words.codes, minlength=size), len(rows)
                    ),
                    "in_training": np.append(
                        np.bincount(train_codes, minlength=size), is_train.sum()
                    ),
                }
            )

    limit_batch_bytes(docs.sparkSession)
    return (
        docs.select(
            sanitize_text().alias("text"),
            is_training.eqNullSafe(True).alias("training"),
        )
        .mapInArrow(
            count_partition, "word string, in_corpus bigint, in_training bigint"
        )
        .groupBy("word")
        .agg(
            F.sum("in_corpus").alias("in_corpus"),
            F.sum("in_training").alias("in_training"),
        )
    )


def _frequency_bucket() -> str:
    """Return SQL for a word's log-frequency bucket, or -1 if it is too long to broadcast."""
    return f"IF(octet_length(word) <= {_MAX_SHARED_WORD_BYTES}, int(4 * log2(in_corpus)), -1)"


def _summarize_counts(
    counts: DataFrame, max_broadcast_words: int
) -> tuple[_TrainingTotals, int]:
    """Return the training totals and the lowest bucket cutoff that fits the broadcast limit."""
    buckets = (
        counts.groupBy(F.expr(f"{_frequency_bucket()} AS size_class"))
        .agg(
            F.count("*").alias("words"),
            F.expr("sum(IF(word = '', in_training, 0)) AS documents"),
            F.sum("in_training").alias("tokens"),
            F.expr("count_if(in_training > 0) AS distinct_tokens"),
        )
        .toPandas()
        .sort_values("size_class", ascending=False)
    )
    buckets_over_limit = buckets["size_class"][
        buckets["words"].cumsum() > max_broadcast_words
    ]
    totals = (
        int(buckets[name].sum()) for name in ("documents", "tokens", "distinct_tokens")
    )
    return _TrainingTotals(*totals), max(buckets_over_limit, default=-1) + 1


def _calibrate(
    model: PieceModel, words: DataFrame, totals: _TrainingTotals, steps: int
) -> tuple[PieceModel, float]:
    """Fit piece scores to the training set with EM; return the model and end-token probability."""
    prior = _PRIOR_PIECES * np.exp(model.scores)
    n_pieces = totals.tokens - totals.documents
    for _ in range(steps):
        expected = _compute_expected_counts(model, words.where("in_training > 0"))
        n_pieces = expected.sum()
        model = replace(
            model, scores=np.log((expected + prior) / (n_pieces + _PRIOR_PIECES))
        )
    end_probability = (totals.documents + 1) / (totals.documents + n_pieces + 2)
    return (
        replace(model, scores=model.scores + math.log1p(-end_probability)),
        end_probability,
    )


def _compute_expected_counts(model: PieceModel, words: DataFrame) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model.pieces))
        for rows, lattice in _iter_lattices(batches, model):
            counts += lattice.expected_counts(
                model.scores, rows["in_training"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    per_task = words.select("word", "in_training").mapInArrow(
        run_e_step, "piece bigint, uses double"
    )
    totals = per_task.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.pieces)
    )


def _with_lattice_score(words: DataFrame, model: PieceModel) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, lattice in _iter_lattices(batches, model):
            scores = lattice.log_probabilities(model.scores) / math.log(10)
            yield rows.append_column("score", pa.array(scores))

    return words.mapInArrow(score_partition, f"{words.schema.toDDL()}, score double")


def _iter_lattices(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    trie = PieceTrie(model.pieces)
    for batch in batches:
        for chunk in chunk_texts(batch["word"], _LATTICE_BYTES):
            yield batch[chunk], trie.lattice(batch["word"][chunk].cast(pa.string()))


def _sum_over_words(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_words``, with each metric summed over its words."""
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
        lexicon.where("shared").select("word", *_MEASURES).toArrow().combine_chunks()
    )
    metrics_ddl = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _MEASURES.items()
    )
    sums = map_texts(
        lambda: partial(_sum_over_shared_words, broadcast_lexicon.value),
        f"n_words bigint, other_words array<string>, {metrics_ddl}",
    )
    partial_sums = materialize(
        docs.select("doc_id", sums.alias("sums")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
        )
    )
    unmatched_words = partial_sums.select("row", F.explode("other_words").alias("word"))
    remaining_sums = (
        salted_join(
            unmatched_words, lexicon.where("NOT shared"), ["word"], row_id="row"
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"more_{name}") for name in _MEASURES))
    )
    return partial_sums.join(remaining_sums, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        *(f"{name} + coalesce(more_{name}, 0) AS {name}" for name in _MEASURES),
    )


def _sum_over_shared_words(shared: pa.Table, texts: pa.StringArray) -> pa.StructArray:
    words = EncodedWords.of(pc.ascii_lower(texts))
    indices = pc.index_in(words.vocabulary, shared["word"])
    unmatched = indices.is_null().to_numpy(False)[words.codes]
    return to_struct_array(
        n_words=words.counts,
        other_words=to_list_array(
            sizes_to_offsets(unmatched)[words.bounds],
            words.vocabulary.take(words.codes[unmatched]),
        ),
        **{
            name: words.sum_per_text(shared[name].take(indices).fill_null(0).to_numpy())
            for name in _MEASURES
        },
    )
