"""Loaders for the inputs shared by all tool queries: the run manifest and the signal features."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.jobs.tool_dataset import read_manifest
from gaugeworks.operators.signals import feature_table
from gaugeworks.sources.tables import read_table, table_path


def read_run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run manifest from ``data_dir`` and validate its columns."""
    return read_manifest(spark, table_path(data_dir, "milling_runs"))


def load_run_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide feature table from the run signals in ``data_dir``."""
    return feature_table(read_table(spark, data_dir, "run_signals"))
