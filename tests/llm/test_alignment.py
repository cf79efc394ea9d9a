"""Test token alignment against a reference that runs both tokenizers on whole texts and compares them byte by byte."""

import hashlib
import re
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gaugeworks.llm.alignment import align_tokens, with_link_support
from gaugeworks.llm.packing import default_tokenizer_file
from gaugeworks.llm.queries import linked_token_ids, token_alignment
from gaugeworks.llm.shared_cuts import leaf_groups, overlapping_tokens
from gaugeworks.llm.tokens import SentencePieceEncoder, vocabulary_path
from gaugeworks.workspace import BROADCAST_BYTES_CONF
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_sentence, write_corpus
from tests.support import session_settings

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0▁　,.'aé7😀한\x00�",
    "  ",
    "the",
    "<s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def encoder():
    return SentencePieceEncoder(
        Path(vocabulary_path("piece_bpe_32k.model")).read_bytes()
    )


@pytest.fixture(scope="module")
def aligned_plainly(pieces):
    """Return a reference aligner that maps a text to its groups (pairs of id lists) and links (pairs of ids)."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    tokenizer.encode_special_tokens = True

    def decode_piece(piece_id):
        piece = pieces.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        a, b = tokenizer.encode(f" {text}", add_special_tokens=False), pieces.encode(
            text or ""
        )
        if b"".join(map(decode_piece, b)) != f" {text}".encode():
            return [], []
        a, a_sizes, b_sizes = (
            a.ids,
            list(map(len, a.tokens)),
            [len(decode_piece(piece_id)) for piece_id in b],
        )
        a_index, b_index = (
            {end: n for n, end in enumerate(accumulate(sizes, initial=0))}
            for sizes in (a_sizes, b_sizes)
        )
        spans = pairwise(sorted(a_index.keys() & b_index.keys()))
        byte_to_token = (
            [n for n, size in enumerate(sizes) for _ in range(size)]
            for sizes in (a_sizes, b_sizes)
        )
        groups = [
            (a[a_index[start] : a_index[end]], b[b_index[start] : b_index[end]])
            for start, end in spans
        ]
        return groups, [(a[i], b[j]) for i, j in set(zip(*byte_to_token))]

    return align


def reference_alignment_report(rows, align):
    alignments = [(key, *align(text)) for key, text in rows]
    counts = Counter(link for _, _, links in alignments for link in links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    report = Counter()
    for key, groups, links in alignments:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        sizes = (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
        )
        support = sum(counts[a, b] == max_counts[b] for a, b in links), sum(
            map(counts.get, links)
        )
        report[
            key,
            *sizes,
            *support,
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        ] += 1
    return report, {
        (a, b, count, count == max_counts[b]) for (a, b), count in counts.items()
    }


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(pieces, encoder, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ]
    assert actual == [pieces.encode(text or "") for text in texts]


@settings(deadline=None, max_examples=300)
@given(*[st.sets(st.integers(1, 59))] * 2, st.lists(st.integers(0, 60), max_size=4))
def test_groups_end_exactly_at_shared_token_boundaries(
    a_boundaries, b_boundaries, text_boundaries
):
    text_offsets = sorted([0, *text_boundaries, 60])
    a, b = (
        np.array(sorted({*boundaries, *text_offsets}))
        for boundaries in (a_boundaries, b_boundaries)
    )
    groups = leaf_groups(
        a, b, np.searchsorted(a, text_offsets), np.searchsorted(b, text_offsets)
    )
    assert a[groups[0]].tolist() == b[groups[1]].tolist() == sorted(set(a) & set(b))
    expected_overlaps = {(sum(a <= byte) - 1, sum(b <= byte) - 1) for byte in range(60)}
    assert sorted(zip(*overlapping_tokens(a, b, *groups))) == sorted(expected_overlaps)


def test_long_span_without_shared_boundary_is_one_group():
    a = np.r_[0:2_000_001:2, 2_000_002]
    b = np.r_[0, 1:2_000_000:2, 2_000_000, 2_000_002]
    a_groups, _ = leaf_groups(
        a, b, np.array([0, len(a) - 1]), np.array([0, len(b) - 1])
    )
    assert a[a_groups].tolist() == [0, 2_000_000, 2_000_002]


def test_corpus_report_matches_reference(spark, corpus, aligned_plainly):
    expected, _ = reference_alignment_report(corpus.texts.items(), aligned_plainly)
    assert Counter(token_alignment(spark, corpus.folder).collect()) == expected


@pytest.mark.parametrize("limit", [0, 2000])
def test_edge_cases_match_reference_with_low_broadcast_threshold(
    spark, tmp_path, aligned_plainly, limit
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        "<s> <|endoftext|> ",
        *(generate_sentence(300, seed) for seed in range(9)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "none either"),
        (3, "x"),
        (3, "another text"),
    ]
    folder = write_corpus(spark, tmp_path, documents=rows)
    expected_report, expected_pairs = reference_alignment_report(rows, aligned_plainly)
    with session_settings(spark, {BROADCAST_BYTES_CONF: str(limit)}):
        assert Counter(token_alignment(spark, folder).collect()) == expected_report
    assert set(linked_token_ids(spark, folder).collect()) == expected_pairs
    assert expected_report[len(EDGE_CASE_TEXTS), 0, 0, 0, 0, 0, 0, ""] == 1


def test_ids_and_sizes_reconstruct_groups_despite_column_name_collisions(
    spark, aligned_plainly
):
    text = "Tokenizers 12345 disagree, naïvely 😀"
    docs_df = documents(spark, [text]).withColumns(
        {name: lit("mine") for name in ("groups", "pairs", "chunk")}
    )
    colliding_cols = {
        name: lit("mine") for name in ("_row", "pair", "count", "links", "n_best")
    }
    [row] = with_link_support(
        align_tokens(docs_df).withColumns(colliding_cols)
    ).collect()
    a, b = iter(row.a_ids), iter(row.b_ids)
    groups = [
        ([next(a) for _ in range(m)], [next(b) for _ in range(n)])
        for m, n in zip(row.a_sizes, row.b_sizes)
    ]
    assert groups == aligned_plainly(text)[0]
    assert row["_row"] == row["count"] == "mine" and 0 < row.n_best <= row.n_links
    assert with_link_support(align_tokens(docs_df.limit(0))).collect() == []
