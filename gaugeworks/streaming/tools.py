"""Streaming jobs for monitoring cutting tools: wear status, signal features and replacement alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gaugeworks.jobs.delivery import load_signals
from gaugeworks.operators.alerts import replacement_alerts
from gaugeworks.operators.runs import filter_valid_runs, wear_status
from gaugeworks.operators.signals import SAMPLE_LIMIT, named_features, row_statistics
from gaugeworks.sources.files import unreadable_files
from gaugeworks.sources.listing import list_folder
from gaugeworks.sources.signals import ingest_signals
from gaugeworks.streaming.folders import FolderJob
from gaugeworks.streaming.sinks import StreamJob, unchanged


def tool_wear(manifest: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest wear of each tool with a reported run into ``status``."""
    return StreamJob(
        wear_status(filter_valid_runs(manifest)),
        folder,
        {"status": unchanged},
        keys=["machine", "tool"],
    )


def signal_features(files: DataFrame, folder: str) -> StreamJob:
    """Append the features of incoming signal files to ``features``, and corrupt files to ``unreadable``."""

    def extract_features(stats_df: DataFrame) -> DataFrame:
        features_df = named_features(stats_df, ["filename", "modified_at"])
        return features_df.select("filename", "feature", "feature_value", "modified_at")

    tables = {"features": extract_features, "unreadable": unreadable_files}
    return StreamJob(
        files, folder, tables, prepare=lambda df: row_statistics(ingest_signals(df))
    )


def delivered_signals(
    spark: SparkSession, root: str, folder: str, limit: int | None = SAMPLE_LIMIT
) -> StreamJob:
    """Upsert one ``load_signals`` row into ``signals`` for each existing or new file under ``root``."""
    listing_df = list_folder(spark, root, stream=True)
    tables = {"signals": unchanged}
    return FolderJob(
        listing_df,
        folder,
        tables,
        ["filename"],
        prepare=lambda df: load_signals(df, root, limit),
    )


def delivered_features(
    spark: SparkSession, root: str, folder: str, limit: int | None = SAMPLE_LIMIT
) -> StreamJob:
    """Maintain the ``features`` and ``unreadable`` tables for all files under ``root``."""

    def compute_statistics(batch_df: DataFrame) -> DataFrame:
        signals_df = load_signals(batch_df, root, limit).selectExpr(
            "filename",
            "error",
            "inline_outer(arrays_zip(channels, samples)) AS (name, samples)",
        )
        name_exprs = (
            "split(name, '/', 2)[0] AS grp",
            "split(name, '/', 2)[1] AS channel",
        )
        return row_statistics(
            signals_df.selectExpr("filename", "error", *name_exprs, "samples"),
            limit=None,
        )

    def group_features_by_file(stats_df: DataFrame) -> DataFrame:
        features_df = named_features(stats_df).unionByName(
            stats_df.select("filename"), allowMissingColumns=True
        )
        entries = expr(
            "collect_list(struct(feature, feature_value)) FILTER (WHERE feature IS NOT NULL) AS entries"
        )
        return features_df.groupBy("filename").agg(entries)

    return FolderJob(
        list_folder(spark, root, stream=True),
        folder,
        tables={
            "features": group_features_by_file,
            "unreadable": lambda df: df.select("filename", "error").distinct(),
        },
        keys=["filename"],
        prepare=compute_statistics,
        views={
            "features": lambda df: df.selectExpr("filename", "inline(entries)"),
            "unreadable": unreadable_files,
        },
    )


def tool_replacements(forecasts: DataFrame, folder: str) -> StreamJob:
    """Upsert one alert per model and tool into ``alerts``. An earlier forecast that arrives late replaces it."""
    return StreamJob(
        replacement_alerts(forecasts),
        folder,
        {"alerts": unchanged},
        keys=["experiment", "tool_serial"],
    )
