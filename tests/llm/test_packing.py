"""Tests for sequence packing: token IDs match the tokenizer and round-trip exactly through pieces and sequences."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gaugeworks.llm.packing import (
    assemble_sequences,
    default_tokenizer_file,
    pack_documents,
)
from gaugeworks.llm.queries import packed_pieces
from gaugeworks.llm.tokens import TextEncoder
from tests.llm.texts import documents, generate_sentence
from tests.support import session_settings

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 ᠎   　,.!'séß×÷7٣😀",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer.to_str())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ]


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_splitting_texts_preserves_token_ids(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_alternate_tokenizer_and_special_tokens_as_text(tokenizer):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        "utf-8"
    )
    texts = ["Two Words, twice.", "Word", ""]
    assert encode_texts(TextEncoder(tokenizer_json), texts) == [
        reference_token_ids(Tokenizer.from_str(tokenizer_json), text) for text in texts
    ]
    assert (
        50256
        not in encode_texts(
            TextEncoder(tokenizer.to_str(), special_as_text=True), ["a <|endoftext|>"]
        )[0]
    )


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, corpus, tokenizer
):
    ids_by_doc = {
        key: np.array([*reference_token_ids(tokenizer, text), 1], "<u4")
        for key, text in corpus.texts.items()
    }
    position, packed_counts = 0, defaultdict(int)
    for piece in (
        packed_pieces(spark, corpus.folder).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert 0 < piece.length <= 2048 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length].tobytes()
        )
        position, packed_counts[piece.doc_id] = (
            position + piece.length,
            piece.start + piece.length,
        )
    assert packed_counts == {
        key: len(token_ids) for key, token_ids in ids_by_doc.items()
    }


def test_sequences_preserve_order_of_edge_case_rows_across_batches(
    spark, tokenizer, large_scale
):
    rows = [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, None),
        *((key, generate_sentence(9, key)) for key in range(3, 30)),
    ]
    docs = (
        documents(spark, rows)
        .withColumns({"ids": lit(0), "chunk": lit(0)})
        .repartitionByRange(4, "doc_id")
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        pieces = pack_documents(docs.sortWithinPartitions("doc_id"), length=16)
    sequences = assemble_sequences(pieces, 16).orderBy("sequence_id").collect()
    token_stream = [
        token for row in sequences for token in row.input_ids[: row.n_tokens]
    ]
    assert token_stream == [
        token
        for _, text in rows
        for token in [*reference_token_ids(tokenizer, text), 1]
    ]
    assert all(
        sum(piece.length for piece in row.boundaries) == row.n_tokens
        for row in sequences
    )


@pytest.mark.parametrize(
    ("count", "expected"),
    [(0, []), (3, [[1, 1, 1, 0, 0, 0, 0, 0]]), (4, [[1, 1, 1, 1]])],
)
def test_pads_only_when_length_is_not_power_of_two(spark, count, expected):
    sequences = assemble_sequences(
        pack_documents(documents(spark, [""] * count), length=8), 8
    )
    assert [row.input_ids for row in sequences.collect()] == expected
