"""Corpus table readers and column expressions shared by several operators."""

from __future__ import annotations

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.sizing import repartition_for_parallelism

# Documents use a composite key of ID and text so that null and duplicate IDs are handled safely.
DOCUMENT_KEY = ["id_hash", "text_hash"]


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder, with enough partitions to use the available cores."""
    return repartition_for_parallelism(
        spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` hash columns, which are never null."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def wrap_documents(docs_df: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct alongside its key to avoid column name collisions."""
    return docs_df.select(F.struct("*").alias("document"), *document_key())


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster ``lower`` when the text is pure ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
