"""Pack documents into fixed-length training sequences, keeping similar documents adjacent.

Each token id maps to a low-dimensional pseudo-random vector. A document is embedded as the
normalized sum of its token vectors, which is a random projection of its token counts. Documents are
sorted along a Hilbert curve through that space, and their token ids are concatenated and split into
sequences, so only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlake.llm.batches import (
    ChunkFunction,
    to_struct_array,
    sizes_to_offsets,
    map_texts,
    concat_ranges,
    chunk_texts,
)
from claimlake.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    read_corpus_table,
    resolve_tokenizer_path,
)
from claimlake.llm.hilbert import compute_hilbert_keys
from claimlake.llm.tokenizing import TextEncoder, WordEncoder
from claimlake.operators.ordering import running_total
from claimlake.sources.scratch import materialize

SEQUENCE_LENGTH = 2048

_DIMENSIONS = 4
_BITS_PER_DIMENSION = 15

_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class TokenizerSettings:
    """Configuration for encoding text as token ids.

    Attributes:
        path: a ``tokenizers`` JSON file, read only on the driver.
        end_id: the token id appended to every document.
        word_by_word: whether the tokenizer drops whitespace and splits off punctuation, so that
            a word's token ids can be reused regardless of context.
    """

    path: Path
    end_id: int
    word_by_word: bool = False

    @classmethod
    def standard(cls, folder: str | None = None) -> TokenizerSettings:
        """Return the settings for the word-level BPE tokenizer used to pack the corpus."""
        return cls(
            resolve_tokenizer_path("word_bpe_49k.json", folder),
            end_id=1,
            word_by_word=True,
        )


def packed_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Pack a corpus folder and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus_table(spark, folder, "documents"), TokenizerSettings.standard()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame, settings: TokenizerSettings, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    A piece covers ``length`` tokens from index ``start`` of document ``doc_id``, which has
    ``doc_tokens`` tokens in total. Its ``ids`` are little-endian 32-bit integers, placed at
    ``offset`` in sequence ``sequence_id``. Sequences are zero-indexed and all but the last are full.

    Null or empty ``text`` yields only the end token, and long documents span multiple sequences.
    Ties on the Hilbert key are broken by a hash of id and text, so the result does not depend on
    partitioning. Null ids and duplicate rows are packed normally, other columns are ignored, and
    empty input produces no pieces.
    """
    tokenizer_json = settings.path.read_text(encoding="utf-8")
    vocab_size = 1 + max(
        settings.end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    # Store and shuffle token ids as 16-bit integers if they fit, which saves a third of the bytes.
    id_dtype = "<u2" if vocab_size <= 2**16 else "<u4"
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    encoded = map_texts(
        lambda: _build_encoder(broadcast_json.value, settings, vocab_size, id_dtype),
        "curve_key bigint, doc_tokens bigint, ids binary",
    )
    tokenized = materialize(
        docs.select("doc_id", *document_key(), encoded.alias("encoded")).select(
            "doc_id",
            *DOCUMENT_KEY,
            "encoded.*",
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    sort_cols = ["curve_key", *DOCUMENT_KEY, "copy"]
    with_offsets = running_total(
        tokenized, sort_cols, "doc_tokens", "end", size="doc_tokens"
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["ids"]):
                yield _split_into_pieces(batch[chunk], id_dtype, sequence_length)

    return with_offsets.select("doc_id", "doc_tokens", "end", "ids").mapInArrow(
        split_documents, f"{tokenized.select('doc_id').schema.toDDL()}, {_PIECE_SCHEMA}"
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens`` and ``ids`` padded to full length."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded = F.rpad(ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def _build_encoder(
    tokenizer_json: str, settings: TokenizerSettings, vocab_size: int, id_dtype: str
) -> ChunkFunction:
    encoder = (WordEncoder if settings.word_by_word else TextEncoder)(tokenizer_json)
    # Integer sums are exact, so a document's key does not depend on how the input is chunked.
    projection = np.random.default_rng(0).integers(
        -127, 128, (_DIMENSIONS, vocab_size), np.int8
    )

    def encode(texts: pa.StringArray) -> pa.StructArray:
        ids, bounds = encoder.encode(texts)
        ids = np.insert(ids, bounds[1:], settings.end_id)
        bounds = bounds + np.arange(len(bounds))
        sums = np.add.reduceat(
            projection.take(ids, axis=1), bounds[:-1], axis=1, dtype=np.int64
        ).T
        embeddings = sums / np.maximum(1, np.linalg.norm(sums, axis=1, keepdims=True))
        grid_coords = np.rint((embeddings + 1) / 2 * (2**_BITS_PER_DIMENSION - 1))
        return to_struct_array(
            curve_key=compute_hilbert_keys(grid_coords, _BITS_PER_DIMENSION),
            doc_tokens=np.diff(bounds),
            ids=_to_binary_array(bounds, ids.astype(id_dtype)),
        )

    return encode


def _split_into_pieces(
    docs: pa.RecordBatch, id_dtype: str, sequence_length: int
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, using their ``end`` offsets in the token stream."""
    doc_tokens = docs["doc_tokens"].to_numpy()
    end = docs["end"].to_numpy()
    start = end - doc_tokens
    first_sequence = start // sequence_length
    last_sequence = (end - 1) // sequence_length
    doc_index = np.repeat(np.arange(len(docs)), last_sequence - first_sequence + 1)
    sequence_id = concat_ranges(first_sequence, last_sequence - first_sequence + 1)
    position = np.maximum(start[doc_index], sequence_id * sequence_length)
    length = np.minimum(end[doc_index], (sequence_id + 1) * sequence_length) - position
    ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), id_dtype)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_index),
            "start": position - start[doc_index],
            "length": length,
            "doc_tokens": doc_tokens[doc_index],
            "sequence_id": sequence_id,
            "offset": position % sequence_length,
            "ids": _to_binary_array(sizes_to_offsets(length), ids.astype("<u4")),
        }
    )


def _to_binary_array(bounds: np.ndarray, ids: np.ndarray) -> pa.BinaryArray:
    offsets = (bounds * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
