"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from claimlake.llm.linking import split_into_tiles
from claimlake.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    compute_component_ids,
    table,
    split_words,
)
from tests.support import collect_sorted_rows, collect_sorted_values


def compute_simhash(text):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        2**b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]


def test_groups_match_brute_force(spark, as_if_large):
    rows = [
        (n, f"{generate_text(n % 12, 500)} {generate_text(n, n // 12)}")
        for n in range(84)
    ]
    rows += [
        (100, "Two  WORDS"),
        (101, "two\nwords"),
        (102, "a b c d"),
        *EDGE_CASE_DOCUMENTS,
    ]
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [compute_simhash(text) for _, text in rows]
    component_ids = compute_component_ids(
        doc_ids, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert len(set(component_ids)) < len(set(fingerprints)) - 20
    expected = sort_rows(
        zip(doc_ids, map("{:016x}".format, fingerprints), component_ids)
    )
    assert (
        collect_sorted_rows(group_near_duplicates(documents(spark, rows))) == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(1, 4096), (3, 4096), (3, 8), (4, 64)]
)
def test_fingerprint_components_match_brute_force(
    spark, as_if_large, max_distance, tile_rows
):
    rng = random.Random(max_distance)

    def flip_bits(fingerprint, num_bits):
        return fingerprint ^ sum(2**bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(400)]
    neighbours = [
        flip_bits(centre, rng.randint(1, max_distance + 1)) for centre in centres
    ]
    cluster = [flip_bits(2**64 - 1, rng.randint(2, 5)) for _ in range(300)]
    fingerprints = list({*centres, *neighbours, *cluster})
    members = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    members_df = table(spark, "member bigint", zip(members))
    edges_df = link_fingerprints(members_df, max_distance, tile_rows)
    index_by_member = {member: index for index, member in enumerate(members)}
    edges = [
        (index_by_member[member], index_by_member[root])
        for member, root in edges_df.collect()
    ]
    expected = compute_component_ids(
        members, find_near_duplicate_pairs(fingerprints, max_distance)
    )
    assert compute_component_ids(members, edges) == expected


def test_skewed_cell_is_split_into_small_tiles_covering_each_pair_once(spark):
    role_exprs = ["id % 3 = 0 AS resident", "id < 300 AS visitor"]
    members_df = spark.range(360).selectExpr("0 AS cell", "id AS member", *role_exprs)
    tiles_df = split_into_tiles(members_df, ["cell"], tile_rows=20)
    assert max(collect_sorted_values(tiles_df.groupBy("tile").count(), "count")) < 70
    indexed_df = tiles_df.filter("resident").selectExpr("tile", "member AS host")
    candidate_pairs = collect_sorted_rows(
        indexed_df.join(tiles_df.filter("visitor"), "tile"), "host", "member"
    )
    assert candidate_pairs == [
        (indexed_id, probe_id)
        for indexed_id in range(0, 360, 3)
        for probe_id in range(300)
    ]


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 2000)
    docs_df = documents(
        spark, [(3, text), (2, f"{text} more"), (None, text), *EDGE_CASE_DOCUMENTS]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_values(deduped_df, "doc_id") == [
        None,
        -(2**63),
        2,
        9001,
        *range(9004, 9009),
        9008,
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(group_near_duplicates(documents(spark, []))) == []
