"""Alert rules for device telemetry and forecasts. Each returns the same rows for batch and streaming input.

Results depend on event times and ids, never on arrival order, and redelivered rows are deduplicated.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    when,
    window,
)

from gaugeworks.functions.numeric import any_of, is_finite
from gaugeworks.operators.cleaning import drop_duplicate_rows
from gaugeworks.operators.policy import (
    ERROR_THRESHOLD,
    RUL_THRESHOLD,
    replacement_cause,
)

# Regex patterns for log messages that report an interface going down.
INTERFACE_RULES = {
    "INTF_DOWN": "Interface.*down",
    "INTF_RECOVERY": "Interface GigabitEthernet.*down",
}


def pattern_alerts(
    logs: DataFrame, rules: Mapping[str, str] = INTERFACE_RULES
) -> DataFrame:
    """Return one row per log line and matching rule. In a pattern, '.' matches anything except a line feed."""
    matches = {
        name: col("message").rlike(f"(?d){pattern}") for name, pattern in rules.items()
    }
    # Filter before deduplicating, so streaming state is kept only for matching lines.
    matched_df = drop_duplicate_rows(
        logs.filter(any_of(matches.values())).select(
            "log_id", "device_id", "ts", "message"
        ),
        "log_id",
    )
    rule_name = explode(
        array(*(when(match, name) for name, match in matches.items()))
    ).alias("rule_name")
    return matched_df.select("log_id", rule_name, "device_id", "ts", "message").filter(
        "rule_name IS NOT NULL"
    )


def threshold_alerts(
    polls: DataFrame,
    metric: str = "cpu_load",
    threshold: float = 80.0,
    window_duration: str = "5 seconds",
    lateness: str | None = None,
) -> DataFrame:
    """Return one row per device and time window in which any poll exceeds the threshold.

    A row is ``active`` if its latest poll exceeds the threshold; a stream retracts an alert by emitting an inactive
    row. By default, late polls are always included. ``lateness`` sets a watermark, so a stream drops polls that
    arrive later than that and can evict state for old windows.
    """
    valid_df = polls.filter(
        (col("metric") == metric) & isnotnull("ts") & is_finite("reading")
    )
    valid_df = valid_df.select("poll_id", "device_id", "ts", "reading")
    windowed_df = (
        drop_duplicate_rows(
            valid_df, "poll_id", watermark=("ts", lateness) if lateness else None
        )
        .groupBy("device_id", window("ts", window_duration))
        .agg(
            expr("max(struct(ts, poll_id, reading)) AS latest"),
            F.max("reading").alias("peak"),
            count("*").alias("n_polls"),
        )
    )
    return windowed_df.filter(col("peak") > threshold).select(
        "device_id",
        col("window.start").alias("interval_start"),
        "latest.poll_id",
        "latest.reading",
        "n_polls",
        (col("latest.reading") > threshold).alias("active"),
    )


def replacement_alerts(
    forecasts: DataFrame,
    rul_threshold: float = RUL_THRESHOLD,
    error_threshold: float = ERROR_THRESHOLD,
) -> DataFrame:
    """Return the earliest forecast that triggered replacement, and the trigger count, per model and tool."""
    cause = replacement_cause(rul_threshold, error_threshold).alias("cause")
    triggers = forecasts.select(
        "forecast_id", "experiment", "tool_serial", "issued_at", cause
    )
    alerts = (
        drop_duplicate_rows(triggers.filter("cause IS NOT NULL"), "forecast_id")
        .groupBy("experiment", "tool_serial")
        .agg(
            expr("min(struct(issued_at, forecast_id, cause)) AS first"),
            count("*").alias("n_triggers"),
        )
    )
    return alerts.select(
        "experiment",
        "tool_serial",
        "first.forecast_id",
        "first.issued_at",
        "first.cause",
        "n_triggers",
    )
