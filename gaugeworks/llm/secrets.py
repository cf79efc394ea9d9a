"""Secret scanning: each rule's regex runs only on the candidate documents selected by a trigram index.

Rules with no required trigram, such as a long run of hex digits, run on every document.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set

from gaugeworks.llm.corpus import with_computed_columns
from gaugeworks.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    find_candidates,
    trigram_query,
)
from gaugeworks.operators.joins import (
    join_sparse_lookup,
    materialize_lookup,
    unique_column_name,
)
from gaugeworks.workspace import delete_intermediate

REDACTED = "[REDACTED]"


class Rule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    The secret is capture ``group`` of each leftmost, non-overlapping match, if it has at least ``min_length``
    characters. The reported span covers that group, or the whole match if ``spans_match`` is set. In both cases only
    the secret is redacted.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        spans_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Match a private key through its END line, regardless of quoting or escaping in between. If END is missing, match the
# headers and base64 body instead, where each base64 run must either be long or end its line.
_KEY_BEGIN = r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_TO_KEY_END = r"(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]{1,40}-----"
_KEY_LINE_SEPARATOR = r"""(?:[\s"',>#*]|\\+[nrt]|\+(?=[\s"']))*+"""
_KEY_HEADER = r"(?:Proc-Type|DEK-Info|Version|Comment|Charset): *+[^\r\n\\]*+"
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_KEY_LINE = rf"""{_KEY_HEADER}|{_BASE64}{{16,}}+|{_BASE64}++(?![^\r\n\\"'])"""

# Additional secret kinds, based on formats publicly documented by their issuers or in standards.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        f"{_KEY_BEGIN}(?:{_TO_KEY_END}|(?:{_KEY_LINE_SEPARATOR}(?:{_KEY_LINE}))*+)",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]+)", 1, 16),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@\[]++)@", 1),
)


def _masked(text: str, spans: list[tuple[int, int]]) -> str:
    """Merge overlapping spans and replace each merged span with a single ``REDACTED`` placeholder."""
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan(
    docs: DataFrame,
    rules: Sequence[Rule],
    index: DataFrame | None,
    spans_col: str,
    redacted_col: str,
) -> DataFrame:
    """Add secret spans as ``spans_col`` and redacted text as ``redacted_col``, which is null if nothing was found."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    full_scan_ids = [
        rule_id for rule_id, query in enumerate(queries) if query == MATCH_ALL
    ]
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def scan_text(
        text: str, rule_ids: list[int]
    ) -> tuple[list[tuple[str, int, int]], str | None]:
        findings, secret_spans = [], []
        for rule_id in rule_ids:
            rule = rules[rule_id]
            for match in patterns[rule_id].finditer(text):
                if match.end(rule.group) - match.start(rule.group) >= rule.min_length:
                    start, end = match.span(0 if rule.spans_match else rule.group)
                    findings.append((start, rule_id, end))
                    secret_spans.append(match.span(rule.group))
        sorted_spans = [
            (rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(findings)
        ]
        return sorted_spans, _masked(text, secret_spans) if secret_spans else None

    def scan_chunk(chunk: pa.RecordBatch) -> list:
        texts = chunk["text"].fill_null("").to_pylist()
        candidate_rules = chunk["proposed"].to_pylist()
        results = [
            scan_text(text, full_scan_ids + (rule_ids or []))
            for text, rule_ids in zip(texts, candidate_rules)
        ]
        return [[spans for spans, _ in results], [redacted for _, redacted in results]]

    temp_col = unique_column_name(docs, "_proposed")
    temp_index = build_index(docs) if index is None else None
    candidates = find_candidates(temp_index if index is None else index, queries)
    rules_by_doc, _ = materialize_lookup(
        candidates.groupBy("doc_id").agg(collect_set("query_no").alias(temp_col))
    )
    if temp_index is not None:
        delete_intermediate(temp_index)
    docs_with_rules = join_sparse_lookup(docs, rules_by_doc, "doc_id", "left")
    schema = f"{spans_col} array<struct<kind: string, start: bigint, end: bigint>>, {redacted_col} string"
    return with_computed_columns(
        docs_with_rules, scan_chunk, schema, col(temp_col).alias("proposed")
    ).drop(temp_col)


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``spans`` (each secret's ``kind``, and ``start`` and ``end`` in code points) and the ``redacted`` text.

    Spans are sorted by start, with ties broken by rule order. An assignment's span includes the variable name, which
    is not redacted. Pass a prebuilt trigram index of the same documents as ``index``; otherwise one is built.

    Texts are scanned in full. Null or empty text has no spans and is left unchanged. Each row is verified against its
    own text, even if its id is null or duplicated. Empty input produces empty output. Other columns are preserved
    unless an output column of the same name overwrites them.
    """
    return _scan(docs, rules, index, "spans", "redacted").withColumn(
        "redacted", coalesce("redacted", "text")
    )


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Redact the secrets that :func:`scan_secrets` finds in ``text``, preserving all rows and columns of ``docs``."""
    spans_col = unique_column_name(docs, "_spans")
    redacted_col = unique_column_name(docs, "_masked")
    return (
        _scan(docs, rules, None, spans_col, redacted_col)
        .withColumn("text", coalesce(redacted_col, "text"))
        .drop(spans_col, redacted_col)
    )
