"""The sample corpus plus edge-case rows, shared by the text operator tests."""

from types import SimpleNamespace

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    read_sample_rows,
    generate_sentence,
    write_corpus,
)


@pytest.fixture(scope="session")
def corpus(spark, data_dir, tmp_path_factory):
    tables = {
        name: read_sample_rows(data_dir, name)
        for name in ("documents", "labels", "benchmark")
    }
    tables["documents"] += list(
        enumerate([*EDGE_CASE_TEXTS, generate_sentence(60_000, "long")], 10_000)
    )
    folder = write_corpus(spark, tmp_path_factory.mktemp("corpus"), **tables)
    return SimpleNamespace(
        folder=folder, texts={row[0]: row[1] for row in tables["documents"]}, **tables
    )
