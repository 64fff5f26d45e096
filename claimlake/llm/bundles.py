"""Search each cluster of near-duplicate vectors as one vector to avoid quadratic comparisons.

A bundle is a cluster of vectors so close to their centroid that every pair is linked. By the
triangle inequality, almost any other vector is linked to either all of them or none. Only vectors
near the similarity threshold need to be compared with each member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.linking import split_into_tiles
from claimlake.llm.vector_search import (
    FOREST_COLUMNS,
    IndexSettings,
    compute_tile_cosines,
    forest_of,
    search,
)
from claimlake.llm.vectors import cosine_to_distance, map_vectors
from claimlake.operators.counting import union_by_name
from claimlake.operators.joins import lookup_join
from claimlake.sources.scratch import materialize

# Maximum bundle radius as a fraction of the link distance threshold. Must be less than 0.5.
_MAX_RADIUS = 0.4

# Dense clusters are detected by locality-sensitive hashing (LSH) with this many random hyperplanes.
_NUM_HYPERPLANES = 32
_BUCKET_KEY = ["label", "sides"]


def search_in_bundles(
    vectors_df: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return spanning forests and link counts for the similarity graph of the vectors.

    Args:
        vectors_df: materialized, distinct vectors of the same dimension, with columns ``member``,
            ``label``, ``embedding`` and ``copies`` (the number of occurrences).
    """
    hashed_df = vectors_df.withColumn(
        "sides", map_vectors(_compute_lsh_signatures, "bigint", "embedding")
    )
    dense_buckets_df = materialize(
        hashed_df.groupBy(*_BUCKET_KEY)
        .count()
        .filter(F.col("count") >= settings.bundle_rows)
        .drop("count")
    )
    if dense_buckets_df.isEmpty():
        return search(_with_zero_radius(vectors_df), min_cosine, settings)
    centroids_df = materialize(
        _compute_centroids(lookup_join(hashed_df, dense_buckets_df, _BUCKET_KEY))
    )
    assigned_df = materialize(
        _with_bundle(
            hashed_df, centroids_df, _MAX_RADIUS * cosine_to_distance(min_cosine)
        )
    )
    bundled_df = assigned_df.filter("bundle IS NOT NULL")
    unbundled_df = assigned_df.filter("bundle IS NULL")
    bundles_df = materialize(
        bundled_df.groupBy("bundle")
        .agg(F.sum("copies").alias("copies"), F.max("offset").alias("radius"))
        .join(centroids_df, "bundle")
        .selectExpr(
            "label", "bundle AS member", "centre AS embedding", "copies", "radius"
        )
    )
    matches_df = materialize(
        search(
            _with_zero_radius(unbundled_df).unionByName(bundles_df),
            min_cosine,
            settings,
        )
    )
    resolved_df = matches_df.filter("n_links IS NOT NULL")
    unresolved_df = matches_df.filter("n_links IS NULL")
    pairwise_df = _compare_pairwise(
        unresolved_df, assigned_df, min_cosine, settings.tile_rows
    )
    return union_by_name(
        [
            resolved_df,
            _expand_bundle_links(resolved_df, bundles_df, bundled_df),
            pairwise_df,
        ]
    )


def _compute_lsh_signatures(unit: np.ndarray) -> pa.Array:
    normals = np.random.default_rng(0).standard_normal(
        (unit.shape[1], _NUM_HYPERPLANES)
    )
    return pa.array((unit @ normals > 0) @ 2 ** np.arange(_NUM_HYPERPLANES))


def _with_zero_radius(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.selectExpr(
        "label", "member", "embedding", "copies", "0D AS radius"
    )


def _compute_centroids(vectors_df: DataFrame) -> DataFrame:
    """Compute each bucket's centroid (``centre``) and a ``bundle`` ID distinct from member IDs."""
    means = F.sort_array(F.collect_list(F.struct("dimension", "mean")))["mean"]
    return (
        vectors_df.select(
            *_BUCKET_KEY, F.posexplode("embedding").alias("dimension", "value")
        )
        .groupBy(*_BUCKET_KEY, "dimension")
        .agg(F.avg("value").alias("mean"))
        .groupBy(*_BUCKET_KEY)
        .agg(means.cast(dict(vectors_df.dtypes)["embedding"]).alias("centre"))
        .withColumn("bundle", -1 - F.monotonically_increasing_id())
    )


def _with_bundle(
    hashed_df: DataFrame, centroids_df: DataFrame, max_radius: float
) -> DataFrame:
    """Add each vector's centroid distance as ``offset``, and ``bundle`` if below ``max_radius``."""

    def compute_distances(unit: np.ndarray, centroids: np.ndarray) -> pa.Array:
        return pa.array(np.linalg.norm(unit - centroids, axis=1))

    distance = map_vectors(
        compute_distances, "double", "embedding", F.coalesce("centre", "embedding")
    )
    return (
        lookup_join(hashed_df, centroids_df, _BUCKET_KEY, "left")
        .withColumn("offset", distance)
        .withColumn("bundle", F.when(F.col("offset") < max_radius, F.col("bundle")))
        .drop("sides", "centre")
    )


def _expand_bundle_links(
    resolved_df: DataFrame, bundles_df: DataFrame, bundled_df: DataFrame
) -> DataFrame:
    """Link each bundled vector to the rest of its bundle and to the bundle's external matches."""
    external_links_df = resolved_df.groupBy("member").agg(
        F.sum("n_links").alias("outside")
    )
    totals_df = bundles_df.join(external_links_df, "member", "left").selectExpr(
        "member AS bundle", "copies AS inside", "coalesce(outside, 0) AS outside"
    )
    members_df = lookup_join(bundled_df, materialize(totals_df), ["bundle"]).selectExpr(
        "member", "bundle AS root", "inside - copies + outside AS n_links"
    )
    # Add each bundle to its own tree to connect that tree to the ones the search assigned it to.
    return members_df.union(
        bundles_df.selectExpr("member", "member AS root", "0L AS n_links")
    )


def _compare_pairwise(
    unresolved_df: DataFrame, assigned_df: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Expand unresolved (``root``, ``member``) pairs to their vectors and compare them pairwise."""

    def link_tile(tile: pa.Table) -> pa.Table:
        root_indices, member_indices, cosines = compute_tile_cosines(tile)
        row_indices, col_indices = np.nonzero(cosines >= min_cosine)
        return forest_of(tile, root_indices[row_indices], member_indices[col_indices])

    candidates_df = unresolved_df.selectExpr(
        "root", "explode(array(root, member)) AS party"
    ).distinct()
    vectors_df = assigned_df.withColumn("party", F.coalesce("bundle", "member"))
    candidate_vectors_df = lookup_join(
        vectors_df, materialize(candidates_df), ["party"]
    ).selectExpr("*", "party = root AS resident", "party <> root AS visitor")
    tiles_df = split_into_tiles(candidate_vectors_df, ["root"], tile_rows)
    return tiles_df.groupBy("root", "tile").applyInArrow(link_tile, FOREST_COLUMNS)
