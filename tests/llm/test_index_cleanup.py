"""Tests that filters clean up their temporary indexes. The credential is fake."""

from pathlib import Path
from urllib.parse import urlparse

from gaugeworks.llm.corpus import SCHEMAS
from gaugeworks.llm.decontamination import drop_contaminated
from gaugeworks.llm.secrets import redact_secrets, scan_secrets
from gaugeworks.llm.trigram_index import build_index
from gaugeworks.workspace import get_shared_folder
from tests.llm.texts import documents, table


def test_filters_delete_temporary_indexes_and_preserve_caller_index(spark):
    def list_index_paths():
        shared_folder = Path(urlparse(get_shared_folder(spark)).path)
        return {*shared_folder.glob("postings-*"), *shared_folder.glob("trigrams-*")}

    docs = documents(spark, ["a quoted item", "token=made-up-value"])
    index = build_index(docs)
    paths_before = list_index_paths()
    clean_df = redact_secrets(
        drop_contaminated(
            docs, table(spark, [(1, "quoted item")], SCHEMAS["benchmark"])
        )
    )
    assert scan_secrets(docs, index=index).filter("size(spans) > 0").count() == 1
    assert list_index_paths() == paths_before
    assert clean_df.collect() == [(1, "token=[REDACTED]")]
