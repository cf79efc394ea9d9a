"""Check rule table matching against a brute-force match of every rule on every line. All log lines are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.rules import RULE_SCHEMA, match_rules, required_literals
from gaugeworks.sources.tables import SCHEMAS, stream_table
from gaugeworks.streaming.rule_table import add_rules, read_rules, rule_table_alerts
from tests.support import add_rows, timestamp_at, get_physical_plan

PATTERNS = [
    *(
        "Interface.*down",
        "(?i)INTERFACE.*Down",
        "came up|flaps",
        "(up|down)+ ?$",
        "^$",
        "",
        "x*",
        r"\d{2,}",
        "a|",
    ),
    *(
        r"sshd\[[0-9]+\]",
        "é+ up",
        "(?iu)K",
        "[a-z&&[^x]]p",
        r"\Qa.b\E",
        r"\p{L}+ up",
        r"\0141",
        r"up\vdown",
    ),
    *("(?x) u p", "up(?i) DOWN", "(?<!came )up", "(flaps)?down", "İ", "(?s)up.down"),
]
PATTERN_TEMPLATES = ["{}{}", "({}|{})", "({})*{}", "{}(?i:{})+"]
MESSAGE_TOKENS = [
    *"Interface interface came up down DOWN flaps sshd[12] é İ K a.b x 7".split(),
    " ",
    " ",
    "\n",
    "\r",
]


def line(log_id, message, received_seconds=0):
    return log_id, 1, None, timestamp_at(received_seconds), 3, message


def test_required_literals_returns_longest_required_substrings():
    expected = {
        "Interface Gigabit.*down": ["interface gigabit"],
        "(?i)(CAME up|flaps) x": ["came up", "flaps"],
        r"sshd\[[0-9]+\]": ["sshd["],
        "(long optional)?ab+": ["a"],
        "word|[0-9]": [""],
        "[a-z&&[^x]]": [""],
    }
    assert {pattern: required_literals(pattern) for pattern in expected} == expected


@settings(deadline=None, max_examples=300)
@given(
    st.recursive(
        st.sampled_from(["a", "Ab", "bca", ".", "[ab]", "é", ""]),
        lambda inner: st.builds(
            str.format, st.sampled_from(PATTERN_TEMPLATES), inner, inner
        ),
        max_leaves=6,
    ),
    st.text("aAbBcé", max_size=6),
)
def test_every_match_contains_a_required_literal(pattern, text):
    assert not re.search(pattern, text) or any(
        literal in text.lower() for literal in required_literals(pattern)
    )


def test_alerts_match_brute_force_without_cross_join(spark, any_scale):
    rng = random.Random(0)
    messages = [
        None,
        "",
        "up " * 3000,
        *("".join(rng.choices(MESSAGE_TOKENS, k=n % 9)) for n in range(4000)),
    ]
    logs_df = create_small_dataframe(
        spark,
        [line(n, text) for n, text in enumerate(messages)] * 2,
        SCHEMAS["device_logs"],
    )
    actual_df = match_rules(
        logs_df,
        create_small_dataframe(
            spark, [(pattern, pattern, None) for pattern in PATTERNS], RULE_SCHEMA
        ),
    )
    all_pairs_df = logs_df.distinct().withColumn("rule_name", explode(lit(PATTERNS)))
    expected_df = all_pairs_df.filter(
        "regexp_like(message, '(?d)' || rule_name)"
    ).selectExpr(
        "log_id",
        "rule_name",
        "device_id",
        "ts",
        "regexp_extract(message, '(?d)' || rule_name, 0)",
    )
    rows = actual_df.collect()
    assert sorted(rows) == sorted(expected_df.collect())
    assert {row.rule_name for row in rows} == set(PATTERNS)
    assert "NestedLoop" not in get_physical_plan(
        actual_df
    ) and "Cartesian" not in get_physical_plan(actual_df)


def test_prefilter_skips_rules_with_absent_literals_in_large_rule_set(spark):
    # Evaluating the last rule on any of these lines would hang due to catastrophic backtracking.
    patterns = [
        *(f"error code {n:05d}x?" for n in range(5000)),
        "(.*)(.*)(.*)(.*)(.*)(.*)(.*)(.*)absent",
    ]
    rules_df = create_small_dataframe(
        spark,
        [(str(n), pattern, None) for n, pattern in enumerate(patterns)],
        RULE_SCHEMA,
    )
    lines = [line(n, f"error code {n:05d} {'.' * 200}") for n in range(4000, 6000)]
    matches = match_rules(
        create_small_dataframe(spark, lines, SCHEMAS["device_logs"]), rules_df
    ).collect()
    assert sorted(row[:2] for row in matches) == [
        (n, str(n)) for n in range(4000, 5000)
    ]


def test_running_stream_applies_rule_changes_and_restart_does_not_duplicate_alerts(
    spark, tmp_path
):
    rules_path = f"{tmp_path}/rules"

    def create_job():
        return rule_table_alerts(
            stream_table(spark, str(tmp_path), "device_logs"),
            rules_path,
            f"{tmp_path}/out",
        )

    def read_alerts():
        return sorted(
            (row.log_id, row.rule_name, row.matched_text)
            for row in create_job().read("alerts").collect()
        )

    add_rules(spark, rules_path, {"FAN": "fan [0-9]", "OLD": "hot"})
    add_rows(tmp_path, "device_logs", [line(1, "fan 1 hot")])
    query = create_job().start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        add_rules(
            spark,
            rules_path,
            {"NEW": "[0-9] h", "FAN": "fan", "OLD": None},
            active_from=timestamp_at(100),
        )
        new_logs_df = create_small_dataframe(
            spark,
            [line(2, "fan 2 hot", 99), line(3, "fan 3 hot", 100)],
            SCHEMAS["device_logs"],
        )
        new_logs_df.write.mode("append").parquet(f"{tmp_path}/device_logs.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        (1, "FAN", "fan 1"),
        (1, "OLD", "hot"),
        (2, "FAN", "fan 2"),
        (2, "OLD", "hot"),
    ]
    expected += [(3, "FAN", "fan"), (3, "NEW", "3 h")]
    assert read_alerts() == expected

    add_rows(
        tmp_path,
        "device_logs",
        [line(1, "fan 1 hot"), line(3, "fan 3 hot", 100), line(4, "fan", 200)],
    )
    create_job().catch_up()
    assert read_alerts() == [*expected, (4, "FAN", "fan")]
    with pytest.raises(Exception, match="[uU]nclosed"):
        add_rules(spark, rules_path, {"BROKEN": "(unclosed"})
    assert read_rules(spark, rules_path).count() == 5
