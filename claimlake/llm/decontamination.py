"""Detect documents that contain benchmark test items, even if their passages are reordered.

A seed is a token n-gram of the minimum tile length. Documents are joined to items on their seeds,
and greedy string tiling runs on each pair that shares enough of them. Every tile consists of shared
seeds, so tiling needs only their positions and no text is shuffled. A fixed-size bitmap filter
drops nearly all other seeds before the join; the benchmark itself may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.batches import (
    EncodedWords,
    to_list_array,
    to_struct_array,
    hash_ngrams,
    hash_strings,
    map_texts,
    split_words,
)
from claimlake.llm.corpus import (
    DOCUMENT_KEY,
    wrap_documents,
    document_key,
    read_corpus_table,
)
from claimlake.llm.tiling import MarkedTokens, Tile, greedy_string_tiling
from claimlake.operators.joins import lookup_join, salted_join
from claimlake.sources.scratch import materialize

# Matches token separators. Chinese characters are captured so that each becomes its own token.
_TOKEN_BOUNDARY_PATTERN = r"[^\p{L}\p{M}\p{N}]+|(\p{Han})"

_SEEDS_TYPE = "array<struct<seed: bigint, start: int>>"
_TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching documents to benchmark items.

    Attributes:
        min_tile: Minimum number of consecutive tokens that count as copied.
        min_coverage: Minimum fraction of the item's tokens that tiles must cover.
        filter_bits: Size of the seed filter broadcast to each task. It does not affect results,
            and performs best with at least 100 bits per benchmark token.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    filter_bits: int = 2**27


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contamination flag and best benchmark match per document in a corpus folder."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df).selectExpr(
        "doc_id",
        "contaminated",
        "coverage",
        "bigint(size(matches)) AS n_items",
        "get(matches, 0).item_id AS item_id",
        "bigint(coalesce(array_size(get(matches, 0).tiles), 0)) AS n_tiles",
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    matching: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the best ``coverage`` and ``matches`` for each row.

    ``matches`` lists the ``item_id``, ``coverage`` and ``tiles`` of each item for which the full
    ``text`` reaches the minimum coverage, sorted by descending coverage and then by id.
    ``coverage`` is 0 if there are no matches. Tokens are lowercased runs of letters and digits,
    and tile positions are zero-based token offsets.

    Documents and items whose text is null or shorter than one tile never match. Duplicate documents
    and null ids are preserved, duplicate items count once, other columns are ignored, and either
    input may be empty.
    """
    scanned_df, matches_df = _match_documents(docs_df, benchmark_df, matching)
    sorted_matches_sql = (
        "sort_array(collect_list(struct(-coverage, item_id, coverage, tiles)))"
    )
    doc_matches_df = matches_df.groupBy(*DOCUMENT_KEY).agg(
        F.expr(
            f"transform({sorted_matches_sql}, m -> struct(m.item_id, m.coverage, m.tiles)) AS matches"
        )
    )
    return scanned_df.join(doc_matches_df, DOCUMENT_KEY, "left").selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches[0].coverage, 0) AS coverage",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    matching: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    _, matches_df = _match_documents(docs_df, benchmark_df, matching)
    contaminated_df = materialize(matches_df.select(*DOCUMENT_KEY).distinct())
    return lookup_join(
        wrap_documents(docs_df), contaminated_df, DOCUMENT_KEY, "left_anti"
    ).select("document.*")


def _match_documents(
    docs_df: DataFrame, benchmark_df: DataFrame, matching: MatchSettings
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: all document ids and keys, and the matching document-item pairs."""
    items_df = materialize(_prepare_benchmark_items(benchmark_df, matching.min_tile))
    item_seeds = items_df.select(
        "item", F.size("tokens").alias("n_tokens"), F.inline("seeds")
    )
    seed_filter = _build_seed_filter(item_seeds, matching.filter_bits)
    broadcast_filter = docs_df.sparkSession.sparkContext.broadcast(seed_filter)
    seeds = map_texts(
        lambda: partial(_extract_candidate_seeds, broadcast_filter.value, matching),
        _SEEDS_TYPE,
    )
    scanned_df = materialize(
        docs_df.select("doc_id", *document_key(), seeds.alias("seeds"))
    )
    pairs_df = _shared_seeds(
        scanned_df.select(*DOCUMENT_KEY, F.inline("seeds")), item_seeds, matching
    )
    tiled_df = lookup_join(
        pairs_df, items_df.select("item", "item_id", "tokens"), ["item"]
    ).mapInArrow(
        partial(_tile_pairs, matching.min_tile),
        f"{scanned_df.select(*DOCUMENT_KEY).schema.toDDL()}, {items_df.select('item_id').schema.toDDL()},"
        f" coverage double, tiles {_TILES_TYPE}",
    )
    return scanned_df.drop("seeds"), tiled_df.filter(
        F.col("coverage") >= matching.min_coverage
    )


def _shared_seeds(
    doc_seeds: DataFrame, item_seeds: DataFrame, matching: MatchSettings
) -> DataFrame:
    """Collect the ``shared`` seeds of each document-item pair that could reach ``min_coverage``.

    Each pair has at most one shared seed per document token.
    """
    item_seeds = materialize(_flag_informative_seeds(item_seeds, doc_seeds, matching))
    informative_df = item_seeds.filter("telling").select("seed", "item")
    candidates_df = (
        lookup_join(doc_seeds, informative_df, ["seed"])
        .select(*DOCUMENT_KEY, "item")
        .distinct()
    )
    coverage_upper_bound = F.size("shared") * matching.min_tile / F.col("n_tokens")
    return (
        lookup_join(candidates_df, item_seeds, ["item"])
        .join(doc_seeds.distinct(), [*DOCUMENT_KEY, "seed"])
        .groupBy(*DOCUMENT_KEY, "item", "n_tokens")
        .agg(F.collect_list(F.struct("start", "item_start")).alias("shared"))
        .filter(coverage_upper_bound >= matching.min_coverage)
    )


def _flag_informative_seeds(
    item_seeds: DataFrame, doc_seeds: DataFrame, matching: MatchSettings
) -> DataFrame:
    """Return each item's distinct seeds with ``item_start`` and an informative flag, ``telling``.

    An item's most frequent seeds in the corpus are uninformative as long as their combined coverage
    stays below the minimum. Every match therefore has an informative seed, while a boilerplate
    phrase does not produce a cross product of all the documents and items that contain it.
    """
    seed_length = matching.min_tile
    covering_counts_sql = f"slice(seeds, greatest(1, token - {seed_length - 1}), least(token, {seed_length})).uses"
    token_max_counts_sql = (
        f"transform(sequence(1, n_tokens), token -> array_max({covering_counts_sql}))"
    )
    min_tokens_sql = f"greatest(1, int(n_tokens * {matching.min_coverage}D))"
    return (
        salted_join(item_seeds, doc_seeds.groupBy("seed").count(), ["seed"], "left")
        .groupBy("item", "n_tokens")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, seed, ifnull(count, 0) uses))) seeds"
            )
        )
        .selectExpr(
            "*",
            f"get(sort_array({token_max_counts_sql}, false), {min_tokens_sql} - 1) AS most_uses",
        )
        .select("item", "n_tokens", "most_uses", F.inline("seeds"))
        .groupBy("item", "n_tokens", "seed", F.expr("uses <= most_uses AS telling"))
        .agg(F.min("start").alias("item_start"))
    )


def _prepare_benchmark_items(benchmark_df: DataFrame, seed_length: int) -> DataFrame:
    """Deduplicate items and compute a surrogate key (``item``), ``tokens`` and ``seeds``."""

    def extract_tokens_and_seeds(texts: pa.StringArray) -> pa.StructArray:
        tokens, offsets = _tokenize(texts)
        seeds = hash_ngrams(tokens, seed_length)
        return to_struct_array(
            tokens=to_list_array(offsets, tokens.view(np.int64)),
            seeds=_group_seeds_by_text(
                seeds, np.arange(len(seeds)), offsets, seed_length
            ),
        )

    schema = f"tokens array<bigint>, seeds {_SEEDS_TYPE}"
    return (
        benchmark_df.select("item_id", "text")
        .distinct()
        .select(
            "item_id", map_texts(lambda: extract_tokens_and_seeds, schema).alias("read")
        )
        .select(F.monotonically_increasing_id().alias("item"), "item_id", "read.*")
    )


def _build_seed_filter(item_seeds: DataFrame, num_bits: int) -> np.ndarray:
    """Build a bitmap of 64-bit words with bit ``seed % num_bits`` set for each seed."""
    nonzero_words = (
        item_seeds.selectExpr(f"pmod(seed, {num_bits}) AS bit")
        .groupBy(F.expr("bit div 64 AS place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS word"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64 + 1, np.int64)
    bitmap[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return bitmap


def _extract_candidate_seeds(
    words: np.ndarray, matching: MatchSettings, texts: pa.StringArray
) -> pa.ListArray:
    tokens, offsets = _tokenize(texts)
    seeds = hash_ngrams(tokens, matching.min_tile)
    bit_indices = seeds.view(np.int64) % matching.filter_bits
    candidate_positions = np.flatnonzero(
        words[bit_indices >> 6] >> (bit_indices & 63) & 1
    )
    return _group_seeds_by_text(seeds, candidate_positions, offsets, matching.min_tile)


def _tokenize(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the offsets that delimit each text."""
    words = EncodedWords.of(texts)
    normalized_vocab = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), _TOKEN_BOUNDARY_PATTERN, r" \1 "
    )
    tokens = split_words(normalized_vocab)
    return words.expand(
        to_list_array(tokens.offsets.to_numpy(), hash_strings(tokens.flatten()))
    )


def _group_seeds_by_text(
    seeds: np.ndarray, positions: np.ndarray, offsets: np.ndarray, seed_length: int
) -> pa.ListArray:
    """Group the seeds at ``positions`` by text, dropping those that cross a text boundary."""
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    in_bounds = positions + seed_length <= offsets[text_indices + 1]
    positions, starts = (
        positions[in_bounds],
        (positions - offsets[text_indices])[in_bounds],
    )
    seed_structs = to_struct_array(
        seed=seeds[positions].view(np.int64), start=starts.astype(np.int32)
    )
    return to_list_array(np.searchsorted(positions, offsets), seed_structs)


def _tile_pairs(
    min_tile: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles_type = pa.list_(pa.struct({field: pa.int32() for field in Tile._fields}))
    for batch in batches:
        tilings = [
            _tile_pair(
                tokens.values.to_numpy().view(np.uint64), shared_seeds.values, min_tile
            )
            for tokens, shared_seeds in zip(batch["tokens"], batch["shared"])
        ]
        covered_counts = np.array(
            [sum(tile.length for tile in tiles) for tiles in tilings]
        )
        yield (
            batch.select([*DOCUMENT_KEY, "item_id"])
            .append_column(
                "coverage", pa.array(covered_counts / batch["n_tokens"].to_numpy())
            )
            .append_column("tiles", pa.array(tilings, tiles_type))
        )


def _tile_pair(
    item_tokens: np.ndarray, shared_seeds: pa.StructArray, min_tile: int
) -> list[Tile]:
    """Tile an item against the document spans reconstructed from their shared seeds.

    Each span is followed by a marked sentinel token so that no tile extends into the next span.
    """
    doc_positions = shared_seeds.field("start").to_numpy()[:, None] + np.arange(
        min_tile + 1
    )
    item_positions = shared_seeds.field("item_start").to_numpy()[:, None] + np.arange(
        min_tile
    )
    positions = np.unique(doc_positions)
    known_indices = np.searchsorted(positions, doc_positions[:, :-1])
    doc_tokens = np.zeros(len(positions), np.uint64)
    marked = np.ones(len(positions), bool)
    doc_tokens[known_indices], marked[known_indices] = (
        item_tokens[item_positions],
        False,
    )
    tiles = greedy_string_tiling(
        MarkedTokens(item_tokens), MarkedTokens(doc_tokens, marked), min_tile
    )
    return [tile._replace(doc_start=int(positions[tile.doc_start])) for tile in tiles]
