"""License detection: an Aho-Corasick automaton finds notices and SPDX tags in one pass over each text.

The expression after an ``SPDX-License-Identifier`` tag is parsed by the shunting-yard algorithm and evaluated to
the least restrictive terms available to a user. Scanning requires no shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    col,
    create_map,
    flatten,
    lit,
    sort_array,
    try_element_at,
)

from gaugeworks.llm.corpus import with_computed_columns
from gaugeworks.llm.words import NOT_ALPHANUMERIC, build_translation_table, split_words

# Categories of license terms, from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "unknown",
    "restricted",
)

# Terms for each license family. Identifiers are assigned to a family by longest prefix match.
FAMILIES = {
    "cc0": "public-domain",
    "unlicense": "public-domain",
    "apache": "permissive",
    "bsd": "permissive",
    "cc-by": "permissive",
    "isc": "permissive",
    "mit": "permissive",
    "zlib": "permissive",
    "epl": "weak-copyleft",
    "lgpl": "weak-copyleft",
    "mpl": "weak-copyleft",
    "agpl": "copyleft",
    "cc-by-sa": "copyleft",
    "gfdl": "copyleft",
    "gpl": "copyleft",
    "other": "unknown",
    "cc-by-nc": "restricted",
    "cc-by-nd": "restricted",
    "proprietary": "restricted",
}

# SPDX identifier prefixes of exceptions that let other code use a copyleft work without adopting its license.
EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "ecos-exception",
    "font-exception",
    "freertos-exception",
    "gcc-exception",
    "gpl-3.0-linking",
    "libtool-exception",
    "linux-syscall-note",
    "openjdk-assembly-exception",
    "wxwindows-exception",
)

# This phrase also precedes most license grants, so it only applies when no known license is found.
_ALL_RIGHTS_RESERVED = "all rights reserved"

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Additional license names and opening phrases of standard notices, normalized to lowercase words.
PHRASES = BASE_PHRASES | {
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "attribution sharealike": "cc-by-sa",
    "attribution noncommercial": "cc-by-nc",
    "attribution noderivatives": "cc-by-nd",
    "cc0 1 0": "cc0",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "free and unencumbered software released into the public domain": "unlicense",
    _ALL_RIGHTS_RESERVED: "proprietary",
}

_SPDX_TAG = "spdx license identifier"
_SPDX_EXPRESSION_PATTERN = re.compile(
    rb"[ \t]*:?([A-Za-z0-9.+() \t-]*?)(?=[^A-Za-z0-9.+() \t-]|-->|spdx.license.id|\Z)",
    re.I,
)
_TOKEN_PATTERN = r"[()]|[^\s()]+"
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Confidence that a text declares its license, given a single finding of each kind.
_CONFIDENCE = {"tag": 0.99, "notice": 0.8, "broken-tag": 0.5}


class Finding(NamedTuple):
    """A detected license statement (``notice``, ``tag`` or ``broken-tag``) starting at a zero-based ``word`` offset."""

    kind: str
    word: int
    statement: str
    labels: list[str]
    terms: str


def to_postfix(expression: str) -> list[str]:
    """Convert a license expression to tokens in postfix order. Raises ValueError if it is malformed."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in re.findall(_TOKEN_PATTERN, f"({expression.lower()})"):
        if expects_operand == (token in _PRECEDENCE or token == ")") or (
            output and not operator_stack
        ):
            raise ValueError(
                f"Unexpected {token!r} in licence expression {expression!r}"
            )
        expects_operand = token in _PRECEDENCE or token == "("
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        elif token in _PRECEDENCE:
            while _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]:
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
    if operator_stack:
        raise ValueError(f"Unclosed bracket in licence expression {expression!r}")
    return output


def _get_license_family(identifier: str) -> str:
    return max(
        (name for name in FAMILIES if re.match(f"{name}(?![a-z])", identifier)),
        key=len,
        default="other",
    )


def evaluate_license_expression(expression: str) -> tuple[list[str], str]:
    """Return an expression's license families and effective terms. Raises ValueError if it is malformed.

    AND takes the more restrictive terms and OR the less restrictive. WITH downgrades copyleft to weak copyleft if
    the exception matches one of ``EXCEPTIONS``.
    """
    stack: list[tuple[set[str], str, str | None]] = []
    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            stack.append(
                (
                    {_get_license_family(token)},
                    FAMILIES[_get_license_family(token)],
                    token,
                )
            )
            continue
        (right, right_terms, right_name), (left, left_terms, left_name) = (
            stack.pop(),
            stack.pop(),
        )
        if token != "with":
            choose = max if token == "and" else min
            stack.append(
                (left | right, choose(left_terms, right_terms, key=TERMS.index), None)
            )
        elif left_name and right_name:
            exception_applies = left_terms == "copyleft" and right_name.startswith(
                EXCEPTIONS
            )
            stack.append(
                (left, "weak-copyleft" if exception_applies else left_terms, None)
            )
        else:
            raise ValueError(
                f"WITH must join one licence and one exception in {expression!r}"
            )
    [(labels, terms, _)] = stack
    return sorted(labels), terms


def _strip_trailing_prose(line: str) -> str:
    """Return a line's leading expression, stopping at the sentence end or once complete with no operator following."""
    sentence = re.split(r"\.(?:\s|\Z)", line, maxsplit=1)[0]
    depth = 0
    is_complete = False
    for token in re.finditer(_TOKEN_PATTERN, sentence.lower()):
        if is_complete and token[0] not in _PRECEDENCE:
            return sentence[: token.start()].strip()
        depth += (token[0] == "(") - (token[0] == ")")
        is_complete = depth == 0 and token[0] not in _PRECEDENCE
    return sentence.strip()


def _parse_spdx_tags(text: bytes, tag_offsets: list[int]) -> Iterator[Finding]:
    """Yield a finding for the SPDX tag at each of the given word offsets."""
    words = split_words(
        pa.array([text], pa.binary()).view(pa.string()), NOT_ALPHANUMERIC
    )
    for word_offset, end in zip(
        tag_offsets,
        words.ends[np.add(tag_offsets, _SPDX_TAG.count(" "))] - words.origins[0],
    ):
        expression = _strip_trailing_prose(
            _SPDX_EXPRESSION_PATTERN.match(text, end)[1].decode()
        )
        try:
            yield Finding(
                "tag", word_offset, expression, *evaluate_license_expression(expression)
            )
        except ValueError:
            yield Finding("broken-tag", word_offset, expression, ["other"], "unknown")


def _detect_licenses(
    text: bytes, words: list[bytes], automaton: ahocorasick.Automaton
) -> list[Finding]:
    normalized_text = f" {b' '.join(words).decode('latin-1')} "
    notices = []
    tag_offsets = []
    n_spaces = 0
    prev_end = 0
    for end, (phrase, label) in automaton.iter(normalized_text):
        n_spaces = n_spaces + normalized_text.count(" ", prev_end, end)
        prev_end = end
        word_offset = n_spaces - len(phrase.split(" "))
        if phrase == _SPDX_TAG:
            tag_offsets.append(word_offset)
        else:
            notices.append(
                Finding(
                    "notice",
                    word_offset,
                    phrase,
                    [label],
                    FAMILIES.get(label, "unknown"),
                )
            )
    findings = sorted(
        [*notices, *(_parse_spdx_tags(text, tag_offsets) if tag_offsets else ())],
        key=lambda finding: (finding.word, finding),
    )
    explicit_findings = [
        finding for finding in findings if finding.statement != _ALL_RIGHTS_RESERVED
    ]
    return (
        explicit_findings
        if any(finding.terms != "unknown" for finding in explicit_findings)
        else findings
    )


def distinct_labels(findings: Column) -> Column:
    """Return the sorted, distinct labels from an array of findings."""
    return sort_array(array_distinct(flatten(findings.labels)))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Add ``n_words``, ``findings`` in text order, their ``labels`` and most restrictive ``terms``, and a ``score``.

    ``phrases`` maps lowercase phrases to labels. Phrases match whole words, ignoring punctuation between them, and
    may overlap. The score, from 0 to 1, is the confidence that the text declares any license. "All rights reserved"
    is only reported when the text names no known license.

    Texts are not truncated. A text without findings, such as a null or empty one, has null terms and score 0. Each
    row is classified by its text alone, and empty input gives empty output. Existing columns are preserved unless an
    output column has the same name.
    """
    automaton = ahocorasick.Automaton()
    translation_table = build_translation_table(NOT_ALPHANUMERIC)
    for phrase, label in {**phrases, _SPDX_TAG: None}.items():
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), (phrase, label))
    automaton.make_automaton()

    def scan_chunk(chunk: pa.RecordBatch) -> list:
        word_counts, findings_per_doc = [], []
        for text in chunk["text"].fill_null("").cast(pa.binary()).to_pylist():
            words = text.translate(translation_table).split()
            word_counts.append(len(words))
            findings_per_doc.append(_detect_licenses(text, words, automaton))
        return [word_counts, findings_per_doc]

    finding_schema = "struct<kind: string, word: bigint, statement: string, labels: array<string>, terms: string>"
    findings = col("findings")
    terms = lit(list(TERMS))
    confidence = create_map(
        *(lit(part) for entry in _CONFIDENCE.items() for part in entry)
    )
    no_license_prob = aggregate(
        findings, lit(1.0), lambda acc, finding: acc * (1 - confidence[finding.kind])
    )
    strictest_terms = try_element_at(array_intersect(terms, findings.terms), lit(-1))
    scanned = with_computed_columns(
        docs, scan_chunk, f"n_words bigint, findings array<{finding_schema}>"
    )
    return scanned.withColumns(
        {
            "labels": distinct_labels(findings),
            "terms": strictest_terms,
            "score": 1 - no_license_prob,
        }
    )
