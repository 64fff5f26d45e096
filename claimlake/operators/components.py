"""Connected components of members linked by shared groups, over paths of any length.

Groups are never expanded into pairs. Instead each group elects a leader, and the graph contracts to
those leaders: two are connected if a member is assigned to both. Each iteration uses a new hash
seed, so a path loses about a third of its nodes per iteration regardless of their ids, and the
number of iterations is logarithmic in the length of the longest path. Based on the randomised
contraction of Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.joins import lookup_join
from claimlake.sources.book import create_empty_df
from claimlake.sources.scratch import materialize

# Number of Arrow batches (10,000 rows each by default) that a task buffers in memory.
_BATCHES_IN_MEMORY = 200

# Larger partitions allow more local merging, so coalesce into fewer tasks as the graph shrinks.
_ROWS_PER_TASK = 200_000


def connected_components(
    df: DataFrame, member_column: str, group_columns: Sequence[str]
) -> DataFrame:
    """Return one row per member that shares a group with another member, with its ``component``.

    ``member_column`` must be a bigint. ``component`` is the id of one representative member of the
    component. Rows with a null in the member column or any group column are ignored.
    """
    memberships = df.select(
        F.col(member_column).alias("member"), *group_columns
    ).dropna()
    levels = []
    while True:
        leaders = _elect_leaders(memberships, group_columns, seed=len(levels))
        if not (shared_row_count := leaders.agg(F.sum("rows")).first()[0]):
            break
        assignments = (
            lookup_join(memberships, leaders.drop("rows"), group_columns)
            .select("member", "leader")
            .distinct()
            .coalesce(math.ceil(shared_row_count / _ROWS_PER_TASK))
        )
        levels.append(materialize(_merge_nearby_leaders(assignments)))
        memberships = levels[-1].selectExpr("leader AS member", "member AS link")
        group_columns = ["link"]

    components = create_empty_df(df.sparkSession, "member bigint, component bigint")
    for assignments in reversed(levels):
        components = materialize(_propagate_components(assignments, components))
    return components.withColumnRenamed("member", member_column)


def _elect_leaders(
    memberships: DataFrame, group_columns: Sequence[str], seed: int
) -> DataFrame:
    """Pick a ``leader`` and count the ``rows`` of each group with at least two distinct members."""
    return materialize(
        memberships.groupBy(*group_columns)
        .agg(
            F.expr(f"min_by(member, xxhash64({seed}, member)) AS leader"),
            F.expr("min(member) < max(member) AS shared"),
            F.count("*").alias("rows"),
        )
        .filter("shared")
        .drop("shared")
    )


def _merge_nearby_leaders(assignments: DataFrame) -> DataFrame:
    """Merge leaders that are already connected within a partition.

    Each leader is also assigned to its local root, which links its roots across partitions. This
    preserves the components and avoids a long tail of iterations.
    """

    # Nested so that it is pickled by value and executors do not need the package installed.
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, _BATCHES_IN_MEMORY)):
            table = pa.Table.from_batches(buffered)
            leaders, leader_idx = np.unique(
                table["leader"].to_numpy(), return_inverse=True
            )
            members, first_row_idx, member_idx = np.unique(
                table["member"].to_numpy(), return_index=True, return_inverse=True
            )
            # Vectorised union-find: each row links its leader to its member's first leader.
            first_leader_idx = leader_idx[first_row_idx]
            edges = np.stack([leader_idx, first_leader_idx[member_idx]])
            root = np.arange(len(leaders))
            while (root[edges[0]] != root[edges[1]]).any():
                np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {"member": members, "leader": leaders[root[first_leader_idx]]}
            )
            yield pa.record_batch({"member": leaders, "leader": leaders[root]})

    return assignments.mapInArrow(merge_partition, "member bigint, leader bigint")


def _propagate_components(assignments: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each member its smallest leader's component, falling back to that leader's id."""
    min_leaders = assignments.groupBy("member").agg(F.min("leader").alias("leader"))
    leader_components = components.withColumnRenamed("member", "leader")
    return lookup_join(min_leaders, leader_components, ["leader"], "left").selectExpr(
        "member", "coalesce(component, leader) AS component"
    )
