"""Shared helpers for near-duplicate search: tiling skewed cells and finding connected components.

Both searches assign each distinct item (a bigint ``member``) to candidate cells as a ``resident``
(index side), a ``visitor`` (probe side) or both. Every resident is compared with every visitor in
its cell. Each task emits a spanning forest of its matches instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.components import connected_components
from claimlake.operators.joins import lookup_join, salted_join
from claimlake.sources.scratch import materialize

_SAMPLED_ROWS_PER_TILE = 64


def split_into_tiles(
    df: DataFrame, cell_cols: Sequence[str], tile_rows: int
) -> DataFrame:
    """Split skewed cells to bound task size, adding ``tile`` and scoping both role flags to it.

    A cell's comparisons form a resident-by-visitor grid, which is split into tiles of about
    ``tile_rows`` per side. Each resident-visitor pair in a cell falls in exactly one tile. Cell
    sizes are estimated from a sample, which affects only tile size, not correctness.
    """
    sample_weight = max(1, tile_rows // _SAMPLED_ROWS_PER_TILE)
    grid_shapes = (
        df.filter(f"pmod(xxhash64('sample', member), {sample_weight}) = 0")
        .groupBy(*cell_cols)
        .agg(
            F.expr(f"1 + count_if(resident) * {sample_weight} div {tile_rows} AS down"),
            F.expr(
                f"1 + count_if(visitor) * {sample_weight} div {tile_rows} AS across"
            ),
        )
        .filter("down * across > 1")
    )
    column_tiles = (
        "IF(visitor, sequence(grid_column, down * across - 1, across), array())"
    )
    row_tiles = "IF(resident, sequence(grid_row * across, (grid_row + 1) * across - 1), array())"
    tiles = (
        f"IF(down * across = 1, array(0L), array_union({column_tiles}, {row_tiles}))"
    )
    return (
        lookup_join(df, materialize(grid_shapes), cell_cols, "left")
        .fillna(1, ["down", "across"])
        .selectExpr(
            "*",
            "pmod(xxhash64('row', member), down) AS grid_row",
            "pmod(xxhash64('column', member), across) AS grid_column",
        )
        .withColumn("tile", F.explode(F.expr(tiles)))
        .withColumn("resident", F.expr("resident AND tile div across = grid_row"))
        .withColumn("visitor", F.expr("visitor AND tile % across = grid_column"))
        .select(*df.columns, "tile")
    )


def build_spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct members of an edge list and the smallest member of each's component."""
    members, edges = np.unique(np.stack([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(members))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return members, members[root]


def with_components(df: DataFrame, forests: DataFrame, row_id: str) -> DataFrame:
    """Add ``component``, a representative member of the row's component, and ``component_id``.

    Rows belong to the same connected component if they share a ``member`` or the forests connect
    their members. ``component_id`` is the minimum ``row_id`` in the component; a row with a null
    member is a singleton.

    Args:
        df: a materialized DataFrame.
        forests: materialized (``member``, ``root``) rows from the per-task spanning forests. Two
            trees are connected if they share a member.
    """
    duplicates = materialize(
        df.filter("member IS NOT NULL")
        .groupBy("member")
        .agg(F.min(row_id).alias("first_id"), F.count("*").alias("copies"))
        .join(connected_components(forests, "member", ["root"]), "member", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("member", "first_id", "coalesce(component, member) AS component")
    )
    component_ids = duplicates.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = salted_join(
        duplicates.drop("first_id"), component_ids, ["component"], row_id="member"
    )
    return lookup_join(df, materialize(labels), ["member"], "left").withColumns(
        {
            "component": F.coalesce("component", "member"),
            "component_id": F.coalesce("component_id", row_id),
        }
    )
