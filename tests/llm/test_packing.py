"""Tests for lossless sequence packing and the Hilbert curve used to order documents."""

import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimlake.llm import tokenizing
from claimlake.llm.corpus import resolve_tokenizer_path
from claimlake.llm.hilbert import compute_hilbert_keys
from claimlake.llm.packing import (
    TokenizerSettings,
    assemble_sequences,
    pack_documents,
    packed_piece_digests,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(TokenizerSettings.standard().path))


@pytest.fixture(scope="module")
def word_encoder(tokenizer):
    return tokenizing.WordEncoder(tokenizer.to_str())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


EDGE_CASE_FRAGMENTS = [
    *"aBsΣİé1.,'!<> \t\n\x0b\x1c\x85\u00a0\u0301",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_word_encoder_matches_full_text_tokenization(tokenizer, word_encoder, texts):
    token_ids, offsets = word_encoder.encode(pa.array(texts))
    actual = [token_ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(
    tokenizer, word_encoder, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 0)
    for text in (generate_text(1, 700), generate_text(2, 700)):
        assert word_encoder.encode(pa.array([text]))[0].tolist() == encode_text(
            tokenizer, text
        )


@pytest.mark.parametrize(
    ("file", "end_id", "word_by_word"),
    [("word_bpe_49k.json", 1, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_sequences_are_full_and_contain_each_token_once(
    spark, as_if_large, file, end_id, word_by_word
):
    tokenizer_settings = TokenizerSettings(
        resolve_tokenizer_path(file), end_id, word_by_word
    )
    rows = [
        (n, generate_text(n % 70, 3 * (n % 70))) for n in range(100)
    ] + EDGE_CASE_DOCUMENTS
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_settings, sequence_length=128
    )
    position = 0
    unpacked_docs = Counter()
    token_ids = []
    for piece in sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        assert (piece.sequence_id, piece.offset, piece.start) == (
            *divmod(position, 128),
            len(token_ids),
        )
        assert 0 < piece.length == len(piece.ids) / 4 <= 128 - piece.offset
        position += piece.length
        token_ids += np.frombuffer(piece.ids, "<u4").tolist()
        if len(token_ids) == piece.doc_tokens:
            unpacked_docs[piece.doc_id, *token_ids] += 1
            token_ids = []
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_settings.path))
    assert unpacked_docs == Counter(
        (doc_id, *encode_text(reference_tokenizer, text), end_id)
        for doc_id, text in rows
    )


def test_documents_are_clustered_by_topic_regardless_of_partitioning(spark):
    topics = ["red green blue".split(), "one two three".split(), "cat dog cow".split()]
    docs_df = documents(
        spark, [(n, generate_text(n, 300, topics[n % 3])) for n in range(90)]
    )
    order, repartitioned_order = (
        collect_sorted_rows(
            pack_documents(df, TokenizerSettings.standard()),
            "sequence_id",
            "offset",
            "doc_id",
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert order == repartitioned_order
    assert sum(left[2] % 3 != right[2] % 3 for left, right in pairwise(order)) <= 8


def test_only_the_last_sequence_is_padded(spark, tokenizer):
    text = generate_text(1, 12)
    token_ids = [*encode_text(tokenizer, text), 1]
    packed_df = pack_documents(
        documents(spark, [(1, text)]), TokenizerSettings.standard(), 8
    )
    sequences = collect_sorted_rows(assemble_sequences(packed_df, 8, pad_id=7))
    actual = np.frombuffer(b"".join(row[2] for row in sequences), "<u4").tolist()
    assert actual == token_ids + [7] * (-len(token_ids) % 8)
    assert sum(row[1] for row in sequences) == len(token_ids)


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_sorted_rows(
            pack_documents(documents(spark, []), TokenizerSettings.standard())
        )
        == []
    )


def test_sample_document_checksums_match_reference_tokenizer(
    spark, tiny_data, tokenizer
):
    source_rows = pq.read_table(f"{tiny_data}/documents.parquet").to_pylist()
    token_ids_by_doc = {
        row["doc_id"]: np.array([*encode_text(tokenizer, row["text"]), 1], "<u4")
        for row in source_rows
    }
    pieces = packed_piece_digests(spark, tiny_data).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
