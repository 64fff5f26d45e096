"""Train a toxicity classifier on labelled documents, and use it to score or filter texts.

The model is fitted to a bounded sample. It has a fixed size of about 12 MB, so it is broadcast to
every task and scoring takes one pass over the texts, without a shuffle.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.batches import ChunkFunction, map_texts, sanitize_text
from claimlake.llm.corpus import in_fold, read_corpus_table
from claimlake.llm.toxicity_model import ToxicityModel, train
from claimlake.sources.scratch import materialize

THRESHOLD = 0.5


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document in a corpus folder for toxicity and flag those in the holdout set."""
    docs = read_corpus_table(spark, folder, "documents")
    scored = score_toxicity(docs, fit_corpus_model(spark, folder))
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def fit_corpus_model(spark: SparkSession, folder: str) -> ToxicityModel | None:
    """Fit a model to a corpus folder's labels, holding out a fifth for evaluation."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~_is_holdout())
    return fit_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 6000,
    sample_bytes: int = 20 * 2**20,
    steps: int = 300,
) -> ToxicityModel | None:
    """Fit a model to the ``toxic`` label (0 or 1), joining ``labels`` to ``docs`` on ``doc_id``.

    Null and unmatched labels are ignored, and texts are deduplicated. Returns ``None`` unless the
    sample contains texts of both classes.

    Args:
        sample_documents: the maximum number of ids per label, sampled by hash.
        sample_bytes: the maximum total size of the sampled texts per label. Texts are never
            truncated.
        steps: the number of training batches.
    """
    labelled = labels.select("doc_id", F.col("toxic").cast("int")).dropna().distinct()
    clean_ids, toxic_ids = (
        labelled.filter(f"toxic = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_documents)
        for label in (0, 1)
    )
    sampled = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(clean_ids.union(toxic_ids)), "doc_id")
        .select("toxic", sanitize_text().alias("text"))
        .distinct()
        .selectExpr("*", "xxhash64(text) AS draw", "octet_length(text) AS size")
        .filter(F.col("size") <= sample_bytes)
    )
    clean, toxic = (
        _take_sample_texts(
            sampled.filter(f"toxic = {label}"), sample_documents, sample_bytes
        )
        for label in (0, 1)
    )
    return train(clean, toxic, steps) if len(clean) and len(toxic) else None


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` label (1 if toxic).

    The full ``text`` is scored without truncation, and the threshold is inclusive. A text that is
    null or has no words gets the minimum score. If ``model`` is ``None``, every score is 0.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input produces
    empty output.
    """
    scored = docs.select(
        "doc_id", _score_column(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, keeping all columns."""
    return docs.filter(_score_column(docs.sparkSession, model) < threshold)


def _take_sample_texts(df: DataFrame, max_texts: int, max_bytes: int) -> pa.StringArray:
    """Collect whole texts in ``draw`` order, up to ``max_texts`` and ``max_bytes``."""
    sizes = df.select("draw", "size").orderBy("draw").take(max_texts)
    cumulative_bytes = accumulate(row.size for row in sizes)
    sample_hashes = [
        row.draw for row, total in zip(sizes, cumulative_bytes) if total <= max_bytes
    ]
    sample = (
        df.filter(F.col("draw") <= max(sample_hashes, default=None))
        .toArrow()
        .sort_by("draw")
    )
    return sample["text"].combine_chunks().cast(pa.string())


def _score_column(spark: SparkSession, model: ToxicityModel | None) -> Column:
    if model is None:
        return F.lit(0.0)
    broadcast_params = spark.sparkContext.broadcast(vars(model))

    def make_scorer() -> ChunkFunction:
        return lambda texts: pa.array(
            ToxicityModel(**broadcast_params.value).score(texts)
        )

    return map_texts(make_scorer, "double")


def _is_holdout() -> Column:
    return in_fold(0, folds=5)
