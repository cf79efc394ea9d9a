"""Tests for the five pipeline stages on a synthetic corpus. All toxic terms and credentials are fake."""

from collections import defaultdict

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeworks.llm.corpus import read_corpus_table
from gaugeworks.llm.packing import default_tokenizer_file
from gaugeworks.workspace import write_intermediate
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    PRIVATE_KEYS,
    generate_sentence,
    write_corpus,
)

BENCHMARK_ITEM = generate_sentence(25, "item")
CLEAN_DOCS = {key: generate_sentence(120, key) for key in range(60)} | dict(
    enumerate(EDGE_CASE_TEXTS, 70)
)
TOXIC_DOCS = {
    key: f"{generate_sentence(50, key)} grax vile grax {generate_sentence(50, -key)}"
    for key in range(100, 112)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: CLEAN_DOCS[2].upper() + " indeed"}
CONTAMINATED_DOCS = {300: f"{generate_sentence(80, 300)}. {BENCHMARK_ITEM}!"}
DOCS_WITH_SECRETS = {400: f"{generate_sentence(40, 400)} token = made-up-value"}
EXPECTED_DOCS = CLEAN_DOCS | {400: f"{generate_sentence(40, 400)} token = [REDACTED]"}
DOCS_WITH_SECRETS |= {
    key: f"{generate_sentence(40, key)} {text}"
    for key, text in enumerate(PRIVATE_KEYS, 401)
}
EXPECTED_DOCS |= {
    key: f"{generate_sentence(40, key)} {text}"
    for key, text in enumerate(PRIVATE_KEYS.values(), 401)
}


def write_synthetic_corpus(spark, folder, *extra_documents):
    labels = [
        (key, 1, int(key in TOXIC_DOCS)) for key in [*range(50), *range(100, 110)]
    ]
    documents = [
        *(
            CLEAN_DOCS
            | TOXIC_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | DOCS_WITH_SECRETS
        ).items(),
        *extra_documents,
    ]
    return write_corpus(
        spark,
        folder,
        documents=documents,
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_output_tokens_decode_to_expected_documents(spark, tmp_path):
    ids_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, write_synthetic_corpus(spark, tmp_path))
        .orderBy("start")
        .collect()
    ):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    decoded = {
        key: tokenizer.decode(token_ids[:-1]) for key, token_ids in ids_by_doc.items()
    }
    assert decoded == {key: text or "" for key, text in EXPECTED_DOCS.items()}


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    folder = write_synthetic_corpus(
        spark, tmp_path, (3, CLEAN_DOCS[3]), (None, "no id")
    )
    output_columns = ("score", "predicted", "kept", "segment", "spans", "ids", "a.b")
    internal_columns = (
        "row",
        "count",
        "chunk",
        "_right_0",
        "_computed",
        "_identity",
        "_proposed",
        "_masked",
    )
    colliding_columns = {
        name: lit("mine") for name in output_columns + internal_columns
    }
    docs = read_corpus_table(spark, folder, "documents").withColumns(colliding_columns)
    expected_dtypes = docs.dtypes
    remaining_ids = {
        None,
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
        *DOCS_WITH_SECRETS,
    }
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES, [TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}]
    ):
        docs, remaining_ids = write_intermediate(
            stage(spark, docs, folder), name
        ), remaining_ids - set(dropped)
        assert (docs.dtypes, {row.doc_id for row in docs.collect()}) == (
            expected_dtypes,
            remaining_ids,
        ), name
    rows = docs.collect()
    assert len(rows) == len(remaining_ids)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        and row.spans == "mine"
        for row in rows
    )
    assert {
        piece.doc_id for piece in corpus_pipeline.pack(spark, docs, folder).collect()
    } == remaining_ids
    assert corpus_pipeline.remove_secrets(
        spark, docs.select("doc_id", "text"), folder
    ).columns == ["doc_id", "text"]


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents=[], labels=[], benchmark=[])
        ).count()
        == 0
    )
