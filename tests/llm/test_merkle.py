"""Tests for Merkle manifests and proofs against a pure-Python reference, and for audits of tampered rows."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from gaugeworks.llm.corpus import SCHEMAS, read_documents
from gaugeworks.llm.merkle import Layout, Manifest, write_manifest
from tests.llm.merkle_trees import folded, hash_leaf, build_expected_proofs
from tests.llm.texts import EDGE_CASE_TEXTS, table
from tests.support import collect_by_key

PROOF_COLUMNS = ["doc_id", "leaf", "subroot", "root", "proof"]


def documents(spark, rows):
    return table(spark, rows, SCHEMAS["documents"])


def count_proof_rows(rows):
    return Counter((*row[:4], tuple(map(tuple, row[4]))) for row in rows)


def test_reopened_manifest_verifies_every_row(spark, corpus, tmp_path):
    docs = read_documents(spark, corpus.folder)
    write_manifest(docs, str(tmp_path))
    audit_rows = Manifest.open(spark, str(tmp_path)).audit(docs).collect()
    assert count_proof_rows(audit_rows) == count_proof_rows(
        build_expected_proofs(corpus.documents)
    )
    assert all(row.verified and row.folded_root == row.root for row in audit_rows)


def make_edge_case_rows():
    """Build rows with varied tree heights, group keys whose byte and UTF-16 orders differ, and null and duplicate IDs."""
    group_sizes = {None: 3, "": 1, "B": 2, "a": 4, "b": 5, "é": 9, "￿": 17, "😀": 28}
    rows = [
        (key - 5, f"text {key}", lang, "web", key)
        for lang, size in group_sizes.items()
        for key in range(size)
    ]
    return [
        *rows,
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, "no id", "a"),
        (None, None, "a"),
        *[(7, "copy", "c")] * 40,
    ]


def test_edge_case_rows_in_multi_tier_trees_without_broadcast(
    spark, large_scale, tmp_path
):
    colliding_columns = {
        name: lit("mine")
        for name in ("digest", "tree", "rank", "origin", "size", "leaf")
    }
    docs = documents(spark, make_edge_case_rows()).withColumns(colliding_columns)
    manifest = write_manifest(docs, str(tmp_path), Layout(record_levels=3))
    assert count_proof_rows(
        manifest.prove(manifest.leaves).select(PROOF_COLUMNS).collect()
    ) == count_proof_rows(build_expected_proofs(make_edge_case_rows()))
    assert (
        manifest.records.count() == manifest.records.select("digest").distinct().count()
    )


def test_subset_proofs_with_higher_fan_out_preserve_request_columns(spark, tmp_path):
    manifest = write_manifest(
        documents(spark, make_edge_case_rows()),
        str(tmp_path),
        Layout(fan_out=3, record_levels=1),
    )
    requests = manifest.leaves.filter("doc_id = -3").withColumns(
        {"path": lit("mine"), "root": lit("mine")}
    )
    proof_rows = manifest.prove(requests).select(*PROOF_COLUMNS, "path").collect()
    assert count_proof_rows(proof_rows) == count_proof_rows(
        row for row in build_expected_proofs(make_edge_case_rows(), 3) if row[0] == -3
    )
    assert {row.path for row in proof_rows} == {"mine"}


def test_audit_detects_changed_added_and_missing_rows(spark, tmp_path):
    rows = [(key, f"text {key}", "en", "web", 6) for key in range(6)] + [
        (9, "one"),
        (9, "other"),
        (None, "no id"),
    ]
    manifest = write_manifest(documents(spark, rows), str(tmp_path))
    changed = [
        (0, "text 0!", "en", "web", 6),
        (1, "text 1", "de", "web", 6),
        (2, "text 2", "en", None, 6),
    ]
    modified_df = documents(spark, [*changed, *rows[4:], (50, "added")])
    audit_rows = manifest.audit(modified_df).collect()
    assert Counter(row.doc_id for row in audit_rows if row.verified) == {
        4: 1,
        5: 1,
        9: 2,
        None: 1,
    }
    failed = {row.doc_id: row for row in audit_rows if not row.verified}
    assert failed.pop(50)[1:] == (None, None, manifest.root, None, None, False)
    assert {key: (row.leaf, row.folded_root) for key, row in failed.items()} == {
        key: (
            hash_leaf(*rows[key]),
            folded(hash_leaf(*changed[key]), failed[key].proof),
        )
        for key in range(3)
    }
    assert collect_by_key(manifest.missing(modified_df), "doc_id").keys() == {3}


def test_single_leaf_is_root_and_empty_table_has_no_root(spark, tmp_path):
    single_row_df = documents(spark, [(1, None)])
    leaf = hash_leaf(1, None)
    assert write_manifest(single_row_df, str(tmp_path)).audit(
        single_row_df
    ).collect() == [(1, leaf, leaf, leaf, [], leaf, True)]
    empty_manifest = write_manifest(single_row_df.limit(0), str(tmp_path))
    assert empty_manifest.audit(single_row_df).collect() == [
        (1, None, None, None, None, None, False)
    ]
    assert empty_manifest.audit(single_row_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="two children"):
        Layout(fan_out=1)


def test_diffs_manifests_with_different_tree_heights(spark, tmp_path):
    layout = Layout(record_levels=2)
    unchanged = [(key, "same", "de") for key in range(100, 109)]
    before = [
        *unchanged,
        *((key, "text", "en") for key in range(12)),
        *[(50, "copy", "fr")] * 8,
        (None, "no id"),
    ]
    after = [
        *unchanged,
        *((key, "text", "en") for key in range(1, 10)),
        *[(50, "copy", "fr")] * 20,
        (None, None),
    ]
    after += [(10, "edited", "en"), (11, "text", "es"), (12, "new", "en")]
    write_manifest(documents(spark, before), f"{tmp_path}/earlier", layout)
    old_manifest = Manifest.open(spark, f"{tmp_path}/earlier")
    new_manifest = write_manifest(documents(spark, after), f"{tmp_path}/later", layout)
    assert Counter(new_manifest.changes_since(old_manifest).collect()) == Counter(
        [(0, "removed", 0, 1), (12, "added", 1, 0), (50, "added", 12, 0)]
        + [(key, "changed", 1, 1) for key in (None, 10, 11)]
    )
    empty_manifest = write_manifest(documents(spark, []), f"{tmp_path}/empty", layout)
    assert {
        row.doc_id: row.n_removed
        for row in empty_manifest.changes_since(old_manifest).collect()
    } == Counter(key for key, *_ in before)
    with pytest.raises(ValueError, match="one layout"):
        new_manifest.changes_since(replace(old_manifest, layout=Layout()))
