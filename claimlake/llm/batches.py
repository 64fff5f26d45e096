"""Arrow and NumPy helpers for processing text within a task, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Target chunk size. A longer text is never split; it becomes the last text in its chunk.
CHUNK_BYTES = 2 * 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# An odd multiplier with good bit mixing: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

ChunkFunction = Callable[[pa.StringArray], pa.Array]


def sanitize_text() -> Column:
    """Return the ``text`` column, replacing nulls with ``""`` and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to the size of two chunks, unless the session already sets a limit.

    By default a batch holds 10,000 documents, and an executor keeps several copies of it. The
    setting is not restored afterwards, because Spark reads it only when an action runs.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(2 * CHUNK_BYTES))


def map_texts(make_chunk_fn: Callable[[], ChunkFunction], result_type: str) -> Column:
    """Compute one value per row of ``sanitize_text()`` using an Arrow UDF.

    Each task calls ``make_chunk_fn`` once and applies the returned function to every chunk.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = make_chunk_fn()
        for texts in batches:
            for chunk in chunk_texts(texts):
                yield chunk_fn(texts[chunk].cast(pa.string()))

    limit_batch_bytes(SparkSession.active())
    return F.arrow_udf(process_batches, result_type)(sanitize_text())


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices that each cover about ``chunk_bytes`` bytes of text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices that each sum to under ``target_size`` without their last item."""
    if not len(sizes):
        return []
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
    boundaries = [0, *starts.tolist(), len(sizes)]
    return list(map(slice, boundaries, boundaries[1:]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.StringArray) -> pa.ListArray:
    """Split texts on ASCII whitespace. An empty or whitespace-only text yields a null list."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def words_to_bytes(
    words: pa.StringArray, prefix: str, suffix: str
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in ``prefix`` and ``suffix``, and return the UTF-8 bytes and word offsets."""
    wrapped = pc.binary_join_element_wise(prefix, words, suffix, "")
    offsets = sizes_to_offsets(pc.binary_length(wrapped).to_numpy())
    return np.frombuffer(wrapped.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    as_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, as_bytes), np.uint64, len(as_bytes))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``ngram_size`` 64-bit hashes."""
    num_ngrams = max(0, len(hashes) - ngram_size + 1)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += hashes[shift : shift + num_ngrams]
    return ngram_hashes


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a text batch, so expensive work runs once per distinct word.

    Text ``i`` consists of the ``vocabulary`` entries ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> EncodedWords:
        word_lists = split_words(texts)
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds).astype(np.int64)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by vocabulary entry, over the words of each text."""
        sums = np.zeros(len(self.bounds) - 1, values.dtype)
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            values[self.codes], self.bounds[:-1][non_empty]
        )
        return sums

    def expand(self, value_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its vocabulary entry's list; return flat values and per-text offsets."""
        expanded = value_lists.take(self.codes)
        return expanded.flatten().to_numpy(), expanded.offsets.to_numpy()[self.bounds]
