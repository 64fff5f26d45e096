"""Embedding columns as matrices inside a task."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.llm.batches import to_list_array

ROWS_PER_BLOCK = 1024


def map_vectors(
    compute: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """One value per row. ``compute`` gets the unit vectors of each column, a block at a time."""

    def apply(*lists: pa.Array) -> pa.Array:
        blocks = (
            [
                normalize_vectors(as_matrix(column.slice(start, ROWS_PER_BLOCK)))
                for column in lists
            ]
            for start in range(0, len(lists[0]), ROWS_PER_BLOCK)
        )
        return pa.concat_arrays([compute(*block) for block in blocks])

    return F.arrow_udf(apply, result_type)(*columns)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """The directions of non-zero rows in double precision, scaled first so as not to overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_to_distance(cosine: float) -> float:
    """How far apart two unit vectors with this cosine are."""
    return math.sqrt(2 - 2 * cosine)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
