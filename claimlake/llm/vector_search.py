"""Vector similarity search using an inverted file index with product quantisation (IVF-PQ).

Each full vector is assigned to one inverted list, its home, where it is a ``resident``. Only its PQ
code is sent to the other lists that it probes as a ``visitor``. Lookup tables give the approximate
distance from each code to each resident vector. The error is bounded by the code's quantisation
error, so this filter drops no true neighbours. Full vectors are fetched only for the few remaining
candidates, which are reranked by exact cosine similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.batches import to_struct_array
from claimlake.llm.linking import build_spanning_forest, split_into_tiles
from claimlake.llm.quantizer import InvertedIndex
from claimlake.llm.vectors import (
    as_matrix,
    as_list_array,
    cosine_to_distance,
    map_vectors,
    normalize_vectors,
)
from claimlake.operators.joins import lookup_join
from claimlake.sources.scratch import materialize

FOREST_COLUMNS = "member bigint, root bigint, n_links bigint"

_LIST = ["label", "list_id"]
_LOOKUP_COLUMNS = ["embedding", "code", "error"]

# Tolerances for rounding error in single- and double-precision distances, respectively.
_LOOKUP_TOLERANCE = 1e-4
_EXACT_TOLERANCE = 1e-7


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. Every vector is searched regardless of these values.

    Attributes:
        recall: target recall for pairs at the similarity threshold. Recall is higher for more
            similar pairs.
        sample_rows: maximum number of vectors used to fit the quantisers.
        list_rows: target number of vectors per inverted list for the largest label.
        tile_rows: lists with more residents or visitors than this are split across tasks.
        bundle_rows: minimum number of near-identical vectors to search as a single vector.
    """

    recall: float = 0.99
    sample_rows: int = 20_000
    list_rows: int = 256
    tile_rows: int = 1024
    bundle_rows: int = 16


def search(vectors: DataFrame, min_cosine: float, settings: IndexSettings) -> DataFrame:
    """Return spanning forests of the similarity graph per ``label``, with edge counts by ``member``.

    Each input row represents ``copies`` vectors within ``radius`` of its ``embedding``. If the radii
    make it ambiguous whether all vectors of two rows match, the pair is returned with a null count
    and the member with the larger radius as the ``root``.
    """
    index = _fit_index(vectors, min_cosine, settings)

    def encode(unit_vectors: np.ndarray) -> pa.StructArray:
        probes = index.nearest_lists(unit_vectors)
        codes, errors = index.encode(unit_vectors, probes[:, 0])
        return to_struct_array(
            probes=as_list_array(probes), code=as_list_array(codes), error=errors
        )

    def select_candidates(tile: pa.Table) -> pa.Table:
        return _select_candidates(tile, index, min_cosine)

    def rerank(tile: pa.Table) -> pa.Table:
        return _rerank(tile, index.lists, min_cosine)

    encoded_schema = "probes array<bigint>, code array<tinyint>, error double"
    list_assignments = (
        vectors.withColumn("encoded", map_vectors(encode, encoded_schema, "embedding"))
        .select("label", "member", "radius", "embedding", "encoded.*")
        .selectExpr("*", "probes[0] AS home", "explode_outer(probes) AS list_id")
        .selectExpr("*", "list_id = home AS resident", "true AS visitor")
    )
    tiles = split_into_tiles(list_assignments, _LIST, settings.tile_rows).withColumns(
        {
            name: F.when(F.col("resident"), F.col(name))
            for name in ("embedding", "probes")
        }
    )
    candidates = tiles.groupBy(*_LIST, "tile").applyInArrow(
        select_candidates, tiles.drop(*_LOOKUP_COLUMNS).schema
    )
    candidate_vectors = lookup_join(
        vectors.select("member", "copies", "embedding"),
        materialize(candidates),
        ["member"],
    )
    return candidate_vectors.groupBy(*_LIST, "tile").applyInArrow(
        rerank, FOREST_COLUMNS
    )


def forest_of(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Build a spanning forest, as ``FOREST_COLUMNS``, from unique edges between a tile's rows."""
    member = tile["member"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    nodes, roots = build_spanning_forest(left, right)
    return pa.table(
        {"member": member[nodes], "root": member[roots], "n_links": n_links[nodes]}
    )


def compute_tile_cosines(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's resident and visitor row indices and their exact cosine similarity matrix."""
    resident_idx = np.flatnonzero(tile["resident"])
    visitor_idx = np.flatnonzero(tile["visitor"])
    unit_vectors = normalize_vectors(as_matrix(tile["embedding"]))
    return (
        resident_idx,
        visitor_idx,
        unit_vectors[resident_idx] @ unit_vectors[visitor_idx].T,
    )


def _fit_index(
    vectors: DataFrame, min_cosine: float, settings: IndexSettings
) -> InvertedIndex:
    """Fit an index on a hash-based sample, so the result is independent of partitioning."""
    total_rows, max_label_rows = (
        vectors.groupBy("label").count().selectExpr("sum(count)", "max(count)").first()
    )
    sample_key = F.xxhash64("embedding") / 2.0**64 + 0.5
    sample_df = (
        vectors.select("embedding")
        .filter(sample_key <= settings.sample_rows / total_rows)
        .orderBy(sample_key)
    )
    sample = normalize_vectors(
        as_matrix(sample_df.limit(settings.sample_rows).toArrow()["embedding"])
    )
    num_lists = math.ceil(max_label_rows / settings.list_rows)
    return InvertedIndex.fit(sample, num_lists, min_cosine, settings.recall)


def _select_candidates(
    tile: pa.Table, index: InvertedIndex, min_cosine: float
) -> pa.Table:
    """Keep the rows of a tile that could reach ``min_cosine`` with another, based on PQ distance."""
    resident_idx = np.flatnonzero(tile["resident"])
    visitor_idx = np.flatnonzero(tile["visitor"])
    home, error, radius = (
        tile[name].to_numpy() for name in ("home", "error", "radius")
    )
    is_candidate = np.zeros(len(tile), bool)
    if len(resident_idx):
        queries = normalize_vectors(as_matrix(tile["embedding"].take(resident_idx)))
        codes = as_matrix(tile["code"])[visitor_idx]
        squared_distances = index.squared_distances(home[visitor_idx], codes, queries)
        max_distance = (
            cosine_to_distance(min_cosine)
            + (error + radius)[visitor_idx, None]
            + radius[resident_idx]
        )
        in_range = (squared_distances <= max_distance**2 + _LOOKUP_TOLERANCE) & (
            visitor_idx[:, None] != resident_idx
        )
        is_candidate[visitor_idx[in_range.any(axis=1)]] = is_candidate[
            resident_idx[in_range.any(axis=0)]
        ] = True
    return tile.drop_columns(_LOOKUP_COLUMNS).filter(is_candidate)


def _rerank(tile: pa.Table, num_lists: int, min_cosine: float) -> pa.Table:
    """Link the candidate rows of a tile by exact cosine similarity."""
    member, home, radius = (
        tile[name].to_numpy() for name in ("member", "home", "radius")
    )
    resident_idx, visitor_idx, cosines = compute_tile_cosines(tile)
    radius_sum = radius[resident_idx, None] + radius[visitor_idx]
    threshold_margin = np.abs(
        np.sqrt(np.maximum(0, 2 - 2 * cosines)) - cosine_to_distance(min_cosine)
    )
    is_ambiguous = (radius_sum > 0) & (
        threshold_margin <= radius_sum + _EXACT_TOLERANCE
    )
    row_idx, col_idx = np.nonzero(is_ambiguous | (cosines >= min_cosine))
    left = resident_idx[row_idx]
    right = visitor_idx[col_idx]
    is_ambiguous = is_ambiguous[row_idx, col_idx]

    # Deduplicate pairs: if both vectors probe each other's list, use the smaller member's list.
    probe_keys = resident_idx[:, None] * num_lists + as_matrix(
        tile["probes"].take(resident_idx)
    )
    is_canonical = ~np.isin(left * num_lists + home[right], probe_keys) | (
        member[left] < member[right]
    )
    is_confirmed = is_canonical & ~is_ambiguous
    is_unresolved = is_canonical & is_ambiguous
    wider_idx, narrower_idx = np.where(
        radius[left] >= radius[right], [left, right], [right, left]
    )
    unresolved_pairs = pa.table(
        {
            "member": member[narrower_idx[is_unresolved]],
            "root": member[wider_idx[is_unresolved]],
        }
    )
    forest = forest_of(tile, left[is_confirmed], right[is_confirmed])
    return pa.concat_tables([forest, unresolved_pairs], promote_options="default")
