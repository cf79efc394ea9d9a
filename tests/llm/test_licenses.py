"""Tests for license scanning against a sliding-window reference, and for SPDX parsing. The notices are synthetic."""

import re

import pytest
from pyspark.sql.functions import lit

from gaugeworks.llm.licenses import (
    evaluate_license_expression,
    scan_licenses,
    to_postfix,
)
from gaugeworks.llm.queries import license_scan
from tests.llm.texts import documents, generate_sentence, write_corpus
from tests.support import collect_by_key

BASE_LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

NOTICES = [
    "MIT\n\nLicense; cc-by cc_by CC BY",
    "permit license, mit licenses, mit licenseé and mit license",
    f"é {generate_sentence(30_000, 1)} Apache--LICENSE",
    "gnu gnu general public license",
]


def reference_license_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [
        (phrase.split(), label) for phrase, label in BASE_LICENSE_PHRASES.items()
    ]
    matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_base_phrase_scan_matches_reference(spark, corpus, tmp_path):
    texts = corpus.texts | dict(enumerate(NOTICES, 20_000))
    rows = collect_by_key(
        license_scan(spark, write_corpus(spark, tmp_path, documents=texts.items())),
        "doc_id",
    )
    assert {key: row[1:6] for key, row in rows.items()} == {
        key: reference_license_scan(text) for key, text in texts.items()
    }
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in rows.values()
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
        for row in rows.values()
    )


def test_to_postfix_respects_operator_precedence():
    assert to_postfix("a OR b AND c WITH d OR e") == [
        "a",
        "b",
        "c",
        "d",
        "with",
        "and",
        "or",
        "e",
        "or",
    ]


@pytest.mark.parametrize(
    ("expression", "labels", "terms"),
    [
        ("MIT", ["mit"], "permissive"),
        ("MIT OR GPL-2.0+ AND CC-BY-NC-4.0", ["cc-by-nc", "gpl", "mit"], "permissive"),
        (
            "(MIT OR GPL-2.0+) AND CC-BY-NC-4.0",
            ["cc-by-nc", "gpl", "mit"],
            "restricted",
        ),
        (
            "GPL-2.0-only with Classpath-exception-2.0 and BSD-3-Clause",
            ["bsd", "gpl"],
            "weak-copyleft",
        ),
        ("GPL-2.0 WITH Foo", ["gpl"], "copyleft"),
        ("MITNFA", ["other"], "unknown"),
        pytest.param("(" * 5000 + "ISC" + ")" * 5000, ["isc"], "permissive", id="deep"),
    ],
)
def test_evaluates_valid_expressions(expression, labels, terms):
    assert evaluate_license_expression(expression) == (labels, terms)


@pytest.mark.parametrize(
    "expression",
    ["", "a b", "a OR", "AND a", "(a", "a)", "a) OR (b", "()", "(a OR b) WITH c"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate_license_expression(expression)


def test_labels_and_terms_of_common_headers(spark, tmp_path):
    headers = {
        "Copyright 2020 Nobody. All rights reserved.\nSPDX-License-Identifier: BSD-3-Clause": (
            "bsd",
            "permissive",
        ),
        "All rights reserved.\n\nRedistribution and use in source and binary forms": (
            "bsd",
            "permissive",
        ),
        "All Rights Reserved": ("proprietary", "restricted"),
        "All rights reserved. SPDX-License-Identifier: LicenseRef-Ours": (
            "other,proprietary",
            "restricted",
        ),
        "SPDX-License-Identifier: MIT. See the file COPYING": ("mit", "permissive"),
        "SPDX-License-Identifier: GPL-2.0. Or ask us": ("gpl", "copyleft"),
        "(SPDX-License-Identifier: (MIT OR ISC) AND MPL-2.0 as of today)": (
            "isc,mit,mpl",
            "weak-copyleft",
        ),
    }
    rows = sorted(
        license_scan(
            spark, write_corpus(spark, tmp_path, documents=enumerate(headers))
        ).collect()
    )
    assert [(row.labels, row.terms) for row in rows] == list(headers.values())


def test_spdx_tags_edge_case_rows_column_collisions_and_empty_table(spark):
    text = "é <!-- SPDX-License-Identifier: (MIT OR GPL-3.0) -->\nspdx-license-identifier: MIT AND\nCC BY-NC"
    docs = documents(spark, [(None, text), (1, None), (1, None)]).withColumn(
        "labels", lit(0)
    )
    tagged_row, *null_text_rows = scan_licenses(docs).orderBy("doc_id").collect()
    assert tagged_row.findings == [
        ("tag", 1, "(MIT OR GPL-3.0)", ["gpl", "mit"], "permissive"),
        ("broken-tag", 9, "MIT AND", ["other"], "unknown"),
        ("notice", 14, "cc by", ["cc-by"], "permissive"),
        ("notice", 14, "cc by nc", ["cc-by-nc"], "restricted"),
    ]
    assert (tagged_row.labels, tagged_row.terms) == (
        ["cc-by", "cc-by-nc", "gpl", "mit", "other"],
        "restricted",
    )
    assert [
        (row.n_words, row.labels, row.terms, row.score) for row in null_text_rows
    ] == [(0, [], None, 0.0)] * 2
    assert scan_licenses(docs.limit(0)).collect() == []
