"""Test connected components against a pure Python reference that merges overlapping sets."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from claimlake.operators.components import connected_components
from claimlake.session import overriding
from tests.support import LARGE_DATA_CONF, create_df


def group_pairs(pairs):
    groups = defaultdict(set)
    for member, group in pairs:
        if member is not None and group is not None:
            groups[group].add(member)
    return groups.values()


def brute_force_components(memberships):
    components = []
    for members in group_pairs(memberships):
        overlapping = [component for component in components if component & members]
        disjoint = [component for component in components if not component & members]
        components = [*disjoint, members.union(*overlapping)]
    return {frozenset(component) for component in components if len(component) > 1}


@pytest.mark.parametrize("rows_per_task", [1, 10_000])
def test_matches_brute_force_on_paths_stars_and_edge_cases(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr("claimlake.operators.components._ROWS_PER_TASK", rows_per_task)
    rng = random.Random(3)
    path_nodes = rng.sample(range(10_000, 20_000), 300)
    memberships = [
        *(
            (member, f"link {n}")
            for n, pair in enumerate(pairwise(path_nodes))
            for member in pair
        ),
        *((member, "one address for many") for member in range(500)),
        *(
            (member, f"hub {n}")
            for n in range(200)
            for member in (-(2**63), 30_000 + n)
        ),
        *((rng.randrange(1000, 1400), f"g{rng.randrange(400)}") for _ in range(400)),
        *[
            (7_000, "alone"),
            (7_000, "alone"),
            (7_001, None),
            (7_002, None),
            (None, "alone"),
        ],
    ]
    memberships_df = create_df(spark, "id bigint, place string", memberships)
    with overriding(spark, LARGE_DATA_CONF):
        rows = connected_components(memberships_df, "id", ["place"]).collect()
    assert len(rows) == len(dict(rows))
    assert set(map(frozenset, group_pairs(rows))) == brute_force_components(memberships)
