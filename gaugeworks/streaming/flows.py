"""Streaming validation of flow records. Records are validated independently, with no deduplication or clipping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gaugeworks.functions.clock import SECONDS_PER_HOUR, interval_start
from gaugeworks.operators.flows import (
    judge_records,
    raw_values,
    filter_valid_records,
    with_model_features,
)
from gaugeworks.streaming.sinks import StreamJob, unchanged


def flow_validation(records: DataFrame, folder: str) -> StreamJob:
    """Append normalised valid records with their features to ``accepted``, and raw invalid ones to ``quarantine``."""

    def get_accepted_records(validated_df: DataFrame) -> DataFrame:
        return with_model_features(filter_valid_records(validated_df))

    def get_quarantined_records(validated_df: DataFrame) -> DataFrame:
        return validated_df.filter("stage IS NOT NULL").select(
            *raw_values(records.columns), col("stage").alias("verdict")
        )

    return StreamJob(
        records,
        folder,
        {"accepted": get_accepted_records, "quarantine": get_quarantined_records},
        prepare=judge_records,
    )


def flow_quality_monitor(records: DataFrame, folder: str) -> StreamJob:
    """Maintain ``hourly`` record counts by validation result. State is one row per UTC hour, so it is never evicted."""
    stages = ("blank", "incomplete", "invalid", "inconsistent")
    by_hour = judge_records(records).groupBy(
        interval_start("loaded_at", SECONDS_PER_HOUR).alias("hour_start")
    )
    counts_df = by_hour.agg(
        expr("count(*) AS n_records"),
        *(expr(f"count_if(stage = '{stage}') AS n_{stage}") for stage in stages),
        expr("count_if(stage IS NULL) AS n_accepted"),
    )
    return StreamJob(counts_df, folder, {"hourly": unchanged}, keys=["hour_start"])
