"""Tests for secret scanning against a brute-force regex scan. All credentials are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import lit, size

from gaugeworks.llm.queries import secret_scan
from gaugeworks.llm.secrets import RULES, Rule, redact_secrets, scan_secrets
from gaugeworks.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    find_candidates,
    trigram_query,
)
from tests.llm.texts import PRIVATE_KEYS, documents, generate_sentence, write_corpus
from tests.support import collect_by_key

BASE_SECRET_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]

SYNTHETIC_SECRET_TEXTS = [
    "😀 'Api_Key' :  \"made-up/value\" and PASSWD=1234567",
    "token=abc secret=token=12345678 apikey:" + "0f" * 16,
    "AKIA" + "X" * 11 + " AKIA" + "X" * 12 + " akia" + "x" * 20 + " " + "a" * 31,
    "ſecret=made-up-value toKen=made-up-value",
    generate_sentence(50_000, 1) + " password = made-up-value",
]

OTHER_SECRET_TYPES = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
    "github_token": "ghp_" + "x" * 36,
    "slack_token": "xoxb-" + "x" * 12,
    "google_key": "AIza" + "x" * 35,
    "stripe_key": "sk_live_" + "x" * 16,
    "web_token": ".".join(["eyJ" + "x" * 8] * 3),
    "bearer": "Authorization: Bearer " + "x" * 16,
    "url_password": "https://user:made-up@example.org/",
}


def reference_secret_scan(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            BASE_SECRET_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (
        sum(rule_index == target_index for _, rule_index, _ in spans)
        for target_index in range(3)
    )
    return (
        *counts,
        hashlib.sha256(",".join(span for _, _, span in spans).encode()).hexdigest(),
    )


def test_base_spans_match_full_scan(spark, corpus, tmp_path):
    texts = corpus.texts | dict(enumerate(SYNTHETIC_SECRET_TEXTS, 20_000))
    rows = collect_by_key(
        secret_scan(spark, write_corpus(spark, tmp_path, documents=texts.items())),
        "doc_id",
    )
    assert {key: row[1:5] for key, row in rows.items()} == {
        key: reference_secret_scan(text) for key, text in texts.items()
    }
    assert rows[20_001].spans == "assign:10:31,assign:32:71,hex:39:71"


def test_reports_full_assignment_and_redacts_only_value(spark):
    [row] = scan_secrets(
        documents(spark, ["😀 Token = 'made-up-value' password=1234567"])
    ).collect()
    assert row.spans == [("assign", 2, 24)]
    assert row.redacted == "😀 Token = '[REDACTED]' password=1234567"


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_trigram_index_prunes_candidates_without_false_negatives(spark):
    rng = random.Random(0)
    atoms = [
        "a",
        "bc",
        "abc",
        "é",
        "B",
        "[ab]",
        "[^a]",
        ".",
        "(ca|b)",
        "(?i:Cab)",
        r"(?:\b)",
        "(?:(?!b))",
        "(a.|éb)",
    ]
    patterns = [
        "".join(
            rng.choice(atoms) + rng.choice(["", "", "", "?", "+", "*", "{2}"])
            for _ in range(4)
        )
        for _ in range(60)
    ]
    patterns = [
        "abc",
        *(pattern for pattern in patterns if trigram_query(pattern) != MATCH_ALL),
    ]
    texts = ["".join(rng.choices("aabbccBé ", k=rng.randrange(14))) for _ in range(500)]
    candidates = set(
        find_candidates(
            build_index(documents(spark, texts)), [*map(trigram_query, patterns)]
        ).collect()
    )
    matches = {
        (key, pattern_index)
        for key, text in enumerate(texts)
        for pattern_index, pattern in enumerate(patterns)
        if re.search(pattern, text, re.ASCII)
    }
    assert matches <= candidates
    assert {key for key, pattern_index in candidates if pattern_index == 0} == {
        key for key in range(500) if "abc" in texts[key].lower()
    }


def test_detects_other_secret_types_and_redacts_all_matches(spark, large_scale):
    texts = [*OTHER_SECRET_TYPES.values(), *SYNTHETIC_SECRET_TEXTS]
    rows = collect_by_key(scan_secrets(documents(spark, texts)), "doc_id")
    assert [
        [span.kind for span in rows[key].spans]
        for key in range(len(OTHER_SECRET_TYPES))
    ] == [[k] for k in OTHER_SECRET_TYPES]
    assert (
        rows[len(OTHER_SECRET_TYPES) + 1].redacted
        == "token=abc secret=[REDACTED] apikey:[REDACTED]"
    )
    rescanned_df = scan_secrets(
        documents(spark, [row.redacted for row in rows.values()])
    )
    assert rescanned_df.filter(size("spans") > 0).collect() == []


def test_fully_redacts_private_keys_across_formats(spark):
    redacted = sorted(redact_secrets(documents(spark, PRIVATE_KEYS)).collect())
    assert [row.text for row in redacted] == list(PRIVATE_KEYS.values())


def test_all_spans_match_full_scan(spark, corpus, tmp_path):
    texts = [
        *list(corpus.texts.values())[:300],
        *SYNTHETIC_SECRET_TEXTS,
        *PRIVATE_KEYS,
        " é ".join(OTHER_SECRET_TYPES.values()),
    ]
    for key, *_, actual_spans in secret_scan(
        spark, write_corpus(spark, tmp_path, documents=enumerate(texts))
    ).collect():
        expected_spans = sorted(
            (
                match.start(group),
                rule_index,
                f"{rule.kind}:{match.start(group)}:{match.end(group)}",
            )
            for rule_index, rule in enumerate(RULES)
            for group in [0 if rule.kind == "assign" else rule.group]
            for match in re.finditer(rule.pattern, texts[key] or "", re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        )
        assert actual_spans == ",".join(span for _, _, span in expected_spans)


def test_edge_case_rows_column_collisions_and_empty_table(spark):
    secret_text = "token=made-up-value"
    docs = documents(
        spark, [(None, secret_text), (1, secret_text), (1, "clean"), (2, None), (3, "")]
    )
    docs = docs.withColumns({"spans": lit(1), "_masked": lit(2), "_proposed": lit(3)})
    expected = [
        (None, "token=[REDACTED]"),
        (1, "clean"),
        (1, "token=[REDACTED]"),
        (2, None),
        (3, ""),
    ]
    assert redact_secrets(docs).orderBy("doc_id", "text").collect() == [
        (*row, 1, 2, 3) for row in expected
    ]
    assert (
        scan_secrets(docs, [Rule("any", "[a-z]{5}$")]).filter(size("spans") > 0).count()
        == 3
    )
    assert scan_secrets(docs.limit(0)).collect() == []
