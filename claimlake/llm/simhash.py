"""Find near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Pairs are found with the anchor points algorithm (Afrati et al., "Fuzzy joins using MapReduce",
2012). The anchors are the codewords of the Hamming code of length 31, which covers every 31-bit
string within radius 1. Each string is replicated to all anchors within that radius plus the
threshold, which includes the nearest anchor of every string within the threshold, so no pair is
missed.

A code over all 64 bits would need about 10,000 replicas for a threshold of 3. But fingerprints that
close differ by at most one bit in one of their halves, so each half is covered separately, with
half the threshold. That takes 32 replicas, spread over 2**27 anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.llm.batches import (
    slice_by_size,
    sizes_to_offsets,
    map_texts,
    concat_ranges,
    words_to_bytes,
    split_words,
)
from claimlake.llm.corpus import (
    DOCUMENT_KEY,
    wrap_documents,
    document_key,
    read_corpus_table,
)
from claimlake.llm.linking import (
    build_spanning_forest,
    split_into_tiles,
    with_components,
)
from claimlake.sources.scratch import materialize

TILE_ROWS = 4096

_SHINGLE_SEED = 42
_CHECK_BITS = 5
_CODE_LENGTH = 2**_CHECK_BITS - 1
_COVERING_RADIUS = 1
_PAIRS_IN_MEMORY = 2**20


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fingerprint and near-duplicate group of each document in a corpus folder."""
    return group_near_duplicates(read_corpus_table(spark, folder, "documents"))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. A fingerprint bit is set if it
    is set in more than half of the XXH64 hashes of the full text's ASCII-lowercased shingles.

    A text with fewer than ``shingle_words`` words is a single shingle. A text that is null or has
    no words gets fingerprint zero and is linked like any other. Duplicate rows are preserved, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input produces empty output.
    """
    fingerprint = F.format_string("%016x", "member").alias("fingerprint")
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``group_near_duplicates``.

    The row with the smallest id is kept. Ties are broken by text hash.
    """
    representative_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .filter("doc_id <=> component_id")
        .groupBy("component", "id_hash")
        .agg(F.min("text_hash").alias("text_hash"))
    )
    dedup_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY)
    return (
        wrap_documents(docs)
        .join(representative_keys, DOCUMENT_KEY, "left_semi")
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .select("document.*")
    )


def link_fingerprints(
    df: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (``member``, ``root``) edges connecting near-duplicate fingerprints in ``member``."""
    replicas = _replicate_to_anchors(df.select("member").distinct(), max_distance // 2)
    return (
        split_into_tiles(replicas, ["anchor"], tile_rows)
        .repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile")
        .mapInArrow(
            partial(_compare_in_tiles, max_distance), "member bigint, root bigint"
        )
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = map_texts(
        lambda: partial(_compute_fingerprints, shingle_words), "bigint"
    )
    df = materialize(
        docs.select("doc_id", *document_key(), fingerprint.alias("member"))
    )
    return with_components(
        df, materialize(link_fingerprints(df, max_distance)), "doc_id"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.StringArray) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    word_offsets = words.offsets.to_numpy()
    n_words = np.diff(word_offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)

    # Append a space to each word so that every shingle is a slice of the same byte buffer.
    word_bytes, byte_offsets = words_to_bytes(words.flatten(), "", " ")
    first = concat_ranges(word_offsets[:-1], n_shingles)
    starts = byte_offsets[first]
    ends = byte_offsets[first + np.repeat(widths, n_shingles)] - 1
    buffer = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (
            digest(buffer[start:end], _SHINGLE_SEED)
            for start, end in zip(starts.data, ends.data)
        ),
        "<u8",
        len(first),
    )

    # Build a per-text histogram of each hash byte, then derive the counts for its eight bits.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_base = 256 * np.repeat(np.arange(len(texts)), n_shingles)
    bit_counts = np.hstack(
        [
            np.bincount(bin_base + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    fingerprint_bytes = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.array(fingerprint_bytes.view("<i8").ravel())


def _replicate_to_anchors(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """Replicate each ``member`` to every ``anchor`` within ``threshold`` + 1 bits of either half.

    The syndrome of a bit string is the XOR of the 1-based positions of its set bits, and is 0 for
    an anchor. A flip mask therefore yields an anchor when its syndrome equals the string's.
    """
    positions = range(1, _CODE_LENGTH + 1)
    flips: list[list[int]] = [[] for _ in range(2**_CHECK_BITS)]
    for distance in range(_COVERING_RADIUS + threshold + 1):
        for flipped in combinations(positions, distance):
            flips[reduce(xor, flipped, 0)].append(
                sum(2 ** (position - 1) for position in flipped)
            )
    parity_masks = [
        sum(2 ** (position - 1) for position in positions if position >> check & 1)
        for check in range(_CHECK_BITS)
    ]
    syndrome = " + ".join(
        f"bit_count(half & {bits}) % 2 * {2**check}"
        for check, bits in enumerate(parity_masks)
    )
    # Tag the upper half with an extra high bit so the anchors of the two halves cannot collide.
    mask = 2**_CODE_LENGTH - 1
    halves = f"array(member & {mask}, (shiftright(member, 32) & {mask}) | {mask + 1})"
    return (
        fingerprints.selectExpr("member", f"explode({halves}) AS half")
        .selectExpr(
            "*",
            f"explode(from_json('{flips}', 'array<array<bigint>>')[{syndrome}]) flip",
        )
        .selectExpr(
            "half ^ flip AS anchor",
            "member",
            f"bit_count(flip) <= {_COVERING_RADIUS} AS resident",
            "true AS visitor",
        )
    )


def _compare_in_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's ``resident`` rows with its ``visitor`` rows, vectorised across tiles."""
    for batch, tile in _rebatch_by_tile(batches):
        members = batch["member"].to_numpy()
        is_left, is_right = (
            batch[side].to_numpy(False) for side in ("resident", "visitor")
        )
        left_members = members[is_left]
        right_members = members[is_right]
        right_counts = np.bincount(tile[is_right], minlength=tile[-1] + 1)
        starts = sizes_to_offsets(right_counts)[tile[is_left]]
        counts = right_counts[tile[is_left]]
        for chunk in slice_by_size(counts, _PAIRS_IN_MEMORY):
            left = np.repeat(left_members[chunk], counts[chunk])
            right = right_members[concat_ranges(starts[chunk], counts[chunk])]
            distance = np.bitwise_count((left ^ right).view(np.uint64))
            if (is_match := (distance > 0) & (distance <= max_distance)).any():
                member, root = build_spanning_forest(left[is_match], right[is_match])
                yield pa.record_batch({"member": member, "root": root})


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch with its 0-based tile indices."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        anchor = rows["anchor"].to_numpy()
        tile = rows["tile"].to_numpy()
        tile_indices = sizes_to_offsets(
            (anchor[1:] != anchor[:-1]) | (tile[1:] != tile[:-1])
        )
        last_tile_start = int(np.searchsorted(tile_indices, tile_indices[-1]))
        if last_tile_start:
            yield rows[:last_tile_start], tile_indices[:last_tile_start]
        pending = [rows[last_tile_start:]]
    for rows in pending:
        yield rows, np.zeros(len(rows), np.int64)
