"""Queries on the manifest of machining runs (``milling_runs``) and the modelling table built from it."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.jobs.feature_cache import FeatureCache
from gaugeworks.jobs.tool_dataset import (
    labelled_runs,
    run_tool_dataset,
    run_tool_holdout,
)
from gaugeworks.operators import runs
from gaugeworks.operators.dataset import build_dataset
from gaugeworks.operators.signals import signal_coverage
from gaugeworks.plans.inputs import load_run_features, read_run_manifest
from gaugeworks.sources.tables import read_table
from gaugeworks.workspace import new_scratch_path


def run_remaining_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid run with its tool's index, lifetime and remaining useful life (RUL)."""
    valid_runs = runs.filter_valid_runs(read_run_manifest(spark, data_dir))
    runs_with_rul = runs.with_remaining_life(
        valid_runs, runs.with_tool_index(runs.tool_lifetimes(valid_runs))
    )
    return runs_with_rul.select(
        "filename",
        "tool_key",
        "tool_index",
        "m",
        "t",
        "r",
        "c",
        "vb",
        "rul",
        "lifetime",
        "rul_share",
    )


def run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest's run, tool and machine counts and its RUL range."""
    return runs.profile_runs(read_run_manifest(spark, data_dir))


def tool_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of tool lifetimes, weighting each tool equally."""
    return runs.describe_lifetimes(
        runs.tool_lifetimes(runs.filter_valid_runs(read_run_manifest(spark, data_dir)))
    )


def tool_wear_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's wear in run order, flagging runs at or above the wear limit."""
    return runs.wear_curves(runs.filter_valid_runs(read_run_manifest(spark, data_dir)))


def tool_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tools into train and test sets stratified by lifetime, write each set's runs, and return the tools."""
    return run_tool_holdout(
        read_run_manifest(spark, data_dir), new_scratch_path(spark, "holdout")
    ).drop("last_c")


def run_signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest with the signal files to identify runs whose features would all be imputed."""
    return signal_coverage(
        read_table(spark, data_dir, "milling_runs"),
        read_table(spark, data_dir, "run_signals"),
    )


def tool_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the modelling table, and return it in long format with one row per run and feature."""
    features = load_run_features(spark, data_dir)
    dataset = run_tool_dataset(
        read_run_manifest(spark, data_dir),
        features,
        new_scratch_path(spark, "tool-dataset"),
    )
    return dataset.long().select(
        "filename", "feature", "tool_key", "c", "rul", "feature_value", "imputed"
    )


def run_features_colocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with its imputed feature vector, using a bucketed cache that the join does not shuffle."""
    cache = FeatureCache(spark, new_scratch_path(spark, "feature-cache"))
    cache.fill(read_table(spark, data_dir, "run_signals"))
    dataset = build_dataset(
        labelled_runs(read_run_manifest(spark, data_dir)), cache.colocated()
    )
    n_imputed_expr = "size(measured) - size(array_compact(measured)) AS n_imputed"
    return dataset.runs.selectExpr(
        "filename", "tool_key", "c", "rul", "features", n_imputed_expr
    )
