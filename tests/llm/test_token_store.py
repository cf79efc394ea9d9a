"""Tests for the token store: lossless round trips and random access with a few small reads per token."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gaugeworks.llm import token_store
from gaugeworks.llm.addressable_codes import (
    RANK_BLOCK_BITS,
    DirectlyAddressableCodes,
    optimal_bit_widths,
    encode,
)
from gaugeworks.llm.packing import default_tokenizer_file
from gaugeworks.llm.queries import stored_tokens
from gaugeworks.llm.token_store import TokenStore, open_shard, write_token_store
from tests.llm.texts import documents, generate_sentence, table
from tests.support import collect_by_key, session_settings


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def open_codes(content, read_sizes):
    def read(offset, size):
        assert offset + size <= len(content)
        read_sizes.append(size)
        return content[offset : offset + size]

    return DirectlyAddressableCodes(read)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))),
    st.integers(1, 300),
    st.data(),
)
def test_encoded_values_round_trip_for_any_range(values, repeats, data):
    values *= repeats
    codes = open_codes(encode(np.array(values, np.uint32)), [])
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert codes.between(0, len(codes)).tolist() == values
    assert codes.between(start, end).tolist() == values[start:end]


def test_skewed_values_use_multiple_levels_and_random_access_reads_are_bounded():
    values = (
        np.random.default_rng(0)
        .zipf(1.3, 200 * RANK_BLOCK_BITS)
        .clip(0, 50_000)
        .astype(np.uint32)
    )
    content = encode(values)
    read_sizes = []
    n_levels = len(optimal_bit_widths(values))
    assert n_levels > 2 and len(content) < len(values)
    codes = open_codes(content, read_sizes)
    for index in [
        0,
        RANK_BLOCK_BITS - 1,
        RANK_BLOCK_BITS,
        len(values) - 1,
        *random.Random(0).sample(range(len(values)), 500),
    ]:
        read_sizes.clear()
        assert codes[index] == values[index]
        assert (
            len(read_sizes) < 3 * n_levels and max(read_sizes) <= RANK_BLOCK_BITS // 8
        )
    with pytest.raises(IndexError):
        codes[len(values)]


def test_corpus_round_trips_in_doc_id_order(spark, corpus, ids_of):
    ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text in sorted(corpus.texts.items())
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = {
        doc_id: (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    }
    assert collect_by_key(stored_tokens(spark, corpus.folder), "doc_id") == expected


def test_spans_are_read_across_documents_and_shards(
    spark, any_scale, tmp_path, ids_of, monkeypatch
):
    monkeypatch.setattr(token_store, "_STRETCH_TOKENS", 150)
    texts = {
        doc_id: generate_sentence(abs(doc_id) * 3, doc_id) for doc_id in range(-20, 20)
    }
    store_dir = str(tmp_path / "odd [name] 100%")
    write_token_store(documents(spark, texts.items()), store_dir, shard_tokens=200)
    store = TokenStore.open(spark, store_dir)
    all_tokens = [token_id for text in texts.values() for token_id in ids_of(text)]
    shards = sorted(store.manifest.collect())
    assert [shard.shard_no for shard in shards] == list(range(len(shards))) and len(
        shards
    ) > 10
    with open_shard(f"{store.folder}/{shards[3].file}") as shard:
        assert [shard.tokens[index] for index in range(50)] == all_tokens[
            shards[3].start :
        ][:50]

    valid_spans = [
        (start, length)
        for start in range(0, len(all_tokens), 97)
        for length in (1, 700)
    ] + [(len(all_tokens) - 1, 9)]
    invalid_spans = [(-1, 5), (len(all_tokens), 1), (3, 0), (None, 1), (1, None)]
    actual = store.spans(
        table(spark, valid_spans * 2 + invalid_spans, "start int, length int")
    ).collect()
    assert sorted(actual) == sorted(
        (start, length, all_tokens[start : start + length])
        for start, length in valid_spans
    )


def test_edge_case_rows_are_all_written_in_same_order_regardless_of_partitioning(
    spark, tmp_path, ids_of
):
    rows = [
        (None, "no id"),
        (None, None),
        (0, ""),
        (2, "<|endoftext|>"),
        *[(1, "copy")] * 30,
        (1, "other"),
        (-1, "é"),
    ]
    docs = documents(spark, rows).withColumns(
        {name: lit("mine") for name in ("ids", "tie", "origin", "start")}
    )

    def round_trip(docs):
        stored_rows = (
            write_token_store(docs, str(tmp_path), shard_tokens=7)
            .documents()
            .orderBy("start")
            .collect()
        )
        assert [row.start for row in stored_rows] == list(
            accumulate((row.n_tokens for row in stored_rows), initial=0)
        )[:-1]
        return [
            (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in stored_rows
        ]

    baseline = round_trip(docs)
    assert Counter(baseline) == Counter(
        (doc_id, tuple(ids_of(text))) for doc_id, text in rows
    )
    assert [doc_id for doc_id, _ in baseline] == [None, None, -1, 0, *[1] * 31, 2]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert round_trip(docs.repartition(7)) == baseline
    assert round_trip(docs.limit(0)) == []


def test_reading_truncated_shard_raises(spark, tmp_path):
    store = write_token_store(
        documents(spark, [generate_sentence(500, 0)]), str(tmp_path)
    )
    [shard_path] = tmp_path.glob("shards/*.dac")
    # Deliberately truncate the shard.
    shard_path.write_bytes(shard_path.read_bytes()[:200])
    with pytest.raises(Exception, match="cut short"):
        store.documents().collect()


def test_lookup_by_doc_id_prunes_unrelated_shards(spark, any_scale, tmp_path):
    rows = [
        (None, "no id"),
        (-7, None),
        *((doc_id, generate_sentence(9, doc_id)) for doc_id in range(0, 60, 2)),
        *[(21, "copy")] * 70,
    ]
    store = write_token_store(documents(spark, rows), str(tmp_path), shard_tokens=60)
    requested_ids = [-7, 0, 2, 2, 6, 21, 30, -100, 3, 1000, None]
    expected = sorted(
        row
        for row in store.documents().filter("doc_id IS NOT NULL").collect()
        if row.doc_id in requested_ids
    )
    for shard in store.manifest.filter("first_doc_id > 30").collect():
        # These shards contain none of the requested IDs. Empty them so that reading one would fail.
        (tmp_path / shard.file).write_bytes(b"")
    requests_df = table(
        spark,
        [(doc_id, "mine") for doc_id in requested_ids],
        "doc_id int, start string",
    )
    assert (
        sorted(store.lookup(requests_df).collect()) == expected and len(expected) == 75
    )
    assert store.lookup(requests_df.limit(0)).collect() == []


def test_verify_detects_corrupted_truncated_and_missing_shards(spark, tmp_path):
    store = write_token_store(
        documents(spark, [generate_sentence(50, seed) for seed in range(5)]),
        str(tmp_path),
        shard_tokens=1,
    )
    corrupted_path, truncated_path, missing_path, *_ = (
        tmp_path / shard.file for shard in sorted(store.manifest.collect())
    )
    # Deliberately flip a bit in one shard, truncate another and delete a third.
    content = corrupted_path.read_bytes()
    corrupted_path.write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    truncated_path.write_bytes(truncated_path.read_bytes()[:-1])
    missing_path.unlink()
    statuses = [shard.status for shard in sorted(store.verify().collect())]
    assert statuses == ["damaged", "damaged", "missing", "intact", "intact"]
