"""Alert rules stored in a table, so that operators can update them while the stream is running."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.rules import RULE_SCHEMA, match_rules
from gaugeworks.sources.storage import literal
from gaugeworks.streaming.sinks import StreamJob, unchanged


def add_rules(
    spark: SparkSession,
    path: str,
    patterns: Mapping[str, str | None],
    active_from: datetime | None = None,
) -> None:
    """Append named rules to a rule table in the format :func:`match_rules` expects. A None pattern disables a rule.

    Setting ``active_from`` makes the log lines a rule applies to independent of which batch first reads it. Invalid
    regex patterns are rejected here, before they can fail a running stream.
    """
    rules_df = create_small_dataframe(
        spark,
        [(name, pattern, active_from) for name, pattern in patterns.items()],
        RULE_SCHEMA,
    )
    rules_df.selectExpr("count_if(regexp_like('', pattern))").first()
    rules_df.write.mode("append").parquet(path)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of the rule table."""
    return spark.read.schema(RULE_SCHEMA).parquet(literal(path))


def rule_table_alerts(logs_df: DataFrame, rules_path: str, folder: str) -> StreamJob:
    """Upsert each matching (log line, rule) pair into ``alerts``, reloading the rule table for every batch.

    Alerts are upserted by key, so redelivered lines create no duplicates and the stream is stateless.
    """

    def match_current_rules(batch_df: DataFrame) -> DataFrame:
        return match_rules(batch_df, read_rules(batch_df.sparkSession, rules_path))

    return StreamJob(
        logs_df,
        folder,
        {"alerts": unchanged},
        ["log_id", "rule_name"],
        prepare=match_current_rules,
    )
