"""Queries that turn runs into model inputs: scaling, windows, splits and anomaly scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugeworks.jobs.spectrum_anomaly import run_spectrum_anomaly
from gaugeworks.jobs.tool_dataset import ordered_dataset, ordered_runs
from gaugeworks.jobs.tool_life import prepare_life_data
from gaugeworks.models.encoding import with_anomaly_features
from gaugeworks.models.life import fit_anomaly_models, save_life_model
from gaugeworks.models.settings import WITH_ANOMALY
from gaugeworks.models.window_set import WindowSet
from gaugeworks.operators.dataset import RunDataset
from gaugeworks.operators.vectors import fit_scaling
from gaugeworks.operators.windows import (
    WINDOW_SIZE,
    select_healthy,
    sliding_windows,
    assign_window_splits,
)
from gaugeworks.plans.inputs import load_run_features, read_run_manifest
from gaugeworks.sources.storage import write_table
from gaugeworks.sources.tables import read_table
from gaugeworks.workspace import new_scratch_path

_SEED = 42


def _score_windows(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    data = prepare_life_data(
        read_run_manifest(spark, data_dir), load_run_features(spark, data_dir)
    )
    [model] = fit_anomaly_models(data.windows, [WITH_ANOMALY])
    save_life_model(
        spark, new_scratch_path(spark, "anomaly-model"), model, data.preprocessing
    )
    windows = data.windows.of_size(WINDOW_SIZE)
    return with_anomaly_features(
        windows, model.encoder, ["filename", "tool_key", "side", *keep]
    )


def run_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save scaling statistics on the training tools, and return each run's features as z-scores."""
    dataset = ordered_dataset(
        read_run_manifest(spark, data_dir), load_run_features(spark, data_dir), _SEED
    )
    scaler = fit_scaling(dataset.runs.filter("side = 'train'"), "features")
    write_table(
        scaler.to_frame(spark, list(dataset.medians)),
        new_scratch_path(spark, "feature-scaling"),
    )
    scaled_dataset = RunDataset(
        dataset.runs.withColumn("z", scaler.standardize("features")), dataset.medians
    )
    return scaled_dataset.long().selectExpr(
        "filename", "feature", "tool_key", "side", "feature_value", "z[position] AS z"
    )


def run_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows of ten consecutive runs per tool, with unscaled features and the RUL at the last run."""
    dataset = ordered_dataset(
        read_run_manifest(spark, data_dir), load_run_features(spark, data_dir)
    )
    return sliding_windows(dataset.runs).select(
        "filename", "tool_key", "x", "c", "vb", "rul", "lifetime", "rul_share"
    )


def window_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each window to the training, validation or test split."""
    return assign_window_splits(
        ordered_runs(read_run_manifest(spark, data_dir), _SEED)
    ).select("filename", "tool_key", "side")


def healthy_window_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the early-life windows used to train the anomaly model."""
    windows = ordered_runs(read_run_manifest(spark, data_dir)).filter(
        col("step_no") >= WINDOW_SIZE
    )
    return select_healthy(windows.select("filename", "tool_key", "rul_share"))


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on healthy windows, and return each window's latent vector and reconstruction error."""
    scored_windows = _score_windows(spark, data_dir, "rul_share")
    return scored_windows.select(
        "filename", "tool_key", "side", "rul_share", "latent", "recon_error"
    )


def window_anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window with its standardised reconstruction error and latent vector as RUL regressor inputs."""
    scored_windows = _score_windows(spark, data_dir, "x")
    return scored_windows.select(
        "filename", "tool_key", "side", "recon_error", "error_z", "latent_z", "x"
    )


def window_linear_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 32-dimensional subspace to all tools' healthy windows, and return each window's reconstruction error."""
    dataset = ordered_dataset(
        read_run_manifest(spark, data_dir), load_run_features(spark, data_dir)
    )
    scaled_runs = dataset.runs.withColumns(
        {
            "features": fit_scaling(dataset.runs, "features").standardize("features"),
            f"side_{WINDOW_SIZE}": lit("fit"),
        }
    )
    windows = WindowSet.build(scaled_runs, [WINDOW_SIZE], len(dataset.medians))
    [model] = fit_anomaly_models(windows, [WITH_ANOMALY])
    metadata_cols = ["filename", "tool_key", "rul_share"]
    is_training_window = col("rul_share") > windows.healthy(WINDOW_SIZE).above
    scored_windows = with_anomaly_features(
        windows.of_size(WINDOW_SIZE), model.encoder, metadata_cols
    )
    return scored_windows.select(
        *metadata_cols, is_training_window.alias("fitted"), "recon_error"
    )


def window_spectrum_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window by its distance from the healthy windows, using the full spectra of all channels."""
    runs = ordered_runs(read_run_manifest(spark, data_dir))
    signals = read_table(spark, data_dir, "run_signals")
    return run_spectrum_anomaly(
        runs, signals, new_scratch_path(spark, "spectrum-model")
    )
