"""Regex rule matching for log lines, at a cost nearly independent of the number of rules.

Most patterns can only match lines that contain a required literal. A short byte n-gram of that literal is the
rule's *anchor*. Each line's n-grams are equi-joined to the anchors, and only the resulting candidate rules are
evaluated. A rule with no required literal gets the empty anchor, which matches every line.
"""

import re
from re import _constants as syntax
from re import _parser as parser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_set,
    concat,
    count,
    explode,
    expr,
    lead,
    length,
    lit,
    lower,
    regexp_replace,
    struct,
)

from gaugeworks.operators.batches import map_batches
from gaugeworks.operators.joins import join_lookup, materialize_lookup

RULE_SCHEMA = "rule_name string, pattern string, active_from timestamp"

_ANCHOR_BYTES = 4

# Detect syntax that Java, which evaluates the rules, parses differently from Python: numeric and \v escapes, nested
# character classes, and the comments and Unicode case flags.
_PLAIN_ESCAPE = re.compile(r"\\[^0-9v]")
_JAVA_ONLY = re.compile(r"\\|\[[^\]]*\[|\[\^?\]|\(\?[a-zA-Z-]*[uUx]")


def _required_literals(items: list) -> set[str]:
    candidates, literal = [], ""
    for opcode, operand in items:
        if opcode is syntax.LITERAL and operand < 128:
            literal += chr(operand).lower()
            continue
        candidates, literal = [*candidates, {literal}], ""
        if opcode is syntax.BRANCH:
            candidates.append(set().union(*map(_required_literals, operand[1])))
        elif (
            opcode is syntax.SUBPATTERN
            or opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
            and operand[0] > 0
        ):
            candidates.append(_required_literals(operand[-1]))
    return max(
        [*candidates, {literal}],
        key=lambda literals: (min(map(len, literals)), -len(literals)),
    )


def required_literals(pattern: str) -> list[str]:
    """Return lowercase ASCII literals such that every match contains one, ignoring case. Falls back to ``[""]``."""
    if _JAVA_ONLY.search(_PLAIN_ESCAPE.sub("_", pattern)):
        return [""]
    try:
        return sorted(_required_literals(parser.parse(pattern)))
    except re.error:
        return [""]


def _build_anchor_index(rules: DataFrame) -> DataFrame:
    """Return one row per rule and ``literal``, with its rarest ``anchor`` across rules and the anchor's ``offset``."""
    version_window = Window.partitionBy("rule_name").orderBy("active_from", "pattern")
    versions = rules.withColumn(
        "successor", lead(struct("active_from")).over(version_window)
    )
    versions = versions.filter(
        "pattern IS NOT NULL AND (successor IS NULL OR successor.active_from IS NOT NULL)"
    )
    versions = versions.selectExpr(
        "rule_name", "pattern", "active_from", "successor.active_from AS active_until"
    )

    def extract_literals(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            pa.array(
                map(required_literals, batch["pattern"].to_pylist()),
                pa.list_(pa.string()),
            )
        ]

    candidates = (
        map_batches(
            versions, extract_literals, "literals array<string>", versions.columns
        )
        .withColumn("literal", explode("literals"))
        .withColumn(
            "offset",
            expr(
                f"explode(sequence(0, greatest(length(literal) - {_ANCHOR_BYTES}, 0)))"
            ),
        )
        .withColumn(
            "anchor", expr(f"binary(substr(literal, offset + 1, {_ANCHOR_BYTES}))")
        )
        .withColumn("sharers", count("*").over(Window.partitionBy("anchor")))
    )
    rarest = candidates.groupBy(*versions.columns, "literal").agg(
        expr("min(struct(sharers, offset, anchor)) AS best")
    )
    return rarest.select(*versions.columns, "literal", "best.offset", "best.anchor")


def match_rules(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per ``log_id`` and matching rule, with ``device_id``, ``ts`` and the leftmost ``matched_text``.

    A rule's ``pattern`` is a Java regex in which '.' matches any character except a line feed. It applies to lines
    received at or after ``active_from``, or to all lines if that is null. A later version of the same ``rule_name``
    supersedes it from its own ``active_from``, and a null pattern deactivates the rule. Null messages never match,
    and matches are deduplicated. As long as the rules are small enough to broadcast, only matches are shuffled.
    """
    anchors, _ = materialize_lookup(_build_anchor_index(rules))
    [anchor_lengths] = anchors.agg(collect_set(length("anchor"))).first()
    # Normalize to one byte per character so substrings can be indexed directly instead of scanning from the start.
    normalized_message = lower(regexp_replace("message", r"[^\x00-\x7F]", "?"))
    ngrams = (
        logs.filter("message IS NOT NULL")
        .select(
            "log_id",
            "device_id",
            "ts",
            "received_at",
            "message",
            normalized_message.alias("folded"),
        )
        .withColumn("size", explode(lit(anchor_lengths).cast("array<int>")))
        .withColumn(
            "place",
            expr(
                "explode(sequence(1, IF(size = 0, 1, greatest(length(folded) - size + 1, 1))))"
            ),
        )
        .withColumn("anchor", expr("substr(binary(folded), place, size)"))
    )
    is_active = "coalesce(received_at >= active_from, true) AND coalesce(received_at < active_until, true)"
    is_first_occurrence = "place > offset AND place - offset = instr(folded, literal)"
    candidates = join_lookup(ngrams, anchors, ["anchor"]).withColumn(
        "pattern", concat(lit("(?d)"), "pattern")
    )
    matches = candidates.filter(
        f"IF({is_active} AND {is_first_occurrence}, regexp_like(message, pattern), false)"
    )
    matched_text_expr = "regexp_extract(message, pattern, 0) AS matched_text"
    return matches.selectExpr(
        "log_id", "rule_name", "device_id", "ts", matched_text_expr
    ).distinct()
