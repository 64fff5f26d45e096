"""Turn the raw documents of a corpus folder into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema,
including extra columns. See each stage's operator for how it handles nulls, empty or very long
texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimlake.llm.corpus import read_corpus_table
from claimlake.llm.decontamination import drop_contaminated
from claimlake.llm.line_dedup import drop_common_lines
from claimlake.llm.packing import TokenizerSettings, assemble_sequences, pack_documents
from claimlake.llm.simhash import drop_near_duplicates
from claimlake.llm.toxicity import fit_corpus_model, drop_toxic
from claimlake.session import build_session
from claimlake.sources.filesystem import TempFolder
from claimlake.sources.scratch import get_scratch_root, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    return drop_toxic(docs, fit_corpus_model(spark, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. No rows are dropped."""
    return drop_common_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token IDs into segments that pack into full training sequences."""
    return pack_documents(docs, TokenizerSettings.standard())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents and return the segments of the packed sequences.

    Each stage's output is checkpointed as Parquet in the shared scratch folder, so executor loss
    only recomputes part of one stage. A stage's input and temporary tables are freed when it ends.
    """
    checkpoint_dir = TempFolder(spark, get_scratch_root(spark), "corpus")
    checkpoint_dir.remove_at_exit()
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_name = None
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir.path}/{name}")
        if previous_name:
            checkpoint_dir.remove_child(previous_name)
        docs = spark.read.parquet(f"{checkpoint_dir.path}/{name}")
        previous_name = name
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write one row per padded sequence."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences"
    )
    parser.add_argument(
        "corpus", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    assemble_sequences(run(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
