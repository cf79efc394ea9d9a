"""Queries that train, compare and apply remaining useful life (RUL) models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.jobs.feature_cache import FeatureCache
from gaugeworks.jobs.tool_advice import advise, train_advisor
from gaugeworks.jobs.tool_boosting import boost_tool_life, rank_channels
from gaugeworks.jobs.tool_cross_validation import cross_validate, assign_folds
from gaugeworks.jobs.tool_life import (
    WINDOW_SIZES,
    compare_lifetime_scales,
    prepare_life_data,
    run_tool_life,
    score_fleet,
    tune_hyperparameters,
)
from gaugeworks.jobs.tool_validation import (
    run_validated_tool_life,
    split_train_validation_test,
)
from gaugeworks.jobs.tree_search import cross_validate_trees
from gaugeworks.models.settings import BASELINE, ROBUST, LifeModelConfig, Training
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.plans.inputs import load_run_features, read_run_manifest
from gaugeworks.sources.storage import write_table
from gaugeworks.sources.tables import read_table
from gaugeworks.workspace import materialize, new_scratch_path


def _predict_test_set(
    spark: SparkSession, data_dir: str, design: LifeModelConfig
) -> DataFrame:
    data = prepare_life_data(
        read_run_manifest(spark, data_dir), load_run_features(spark, data_dir)
    )
    model = data.fit_and_save({"model": design}, new_scratch_path(spark, "life"))[
        "model"
    ]
    return data.test_forecasts(model).select(
        "filename", "tool_key", "true_rul", "lifetime", "pred_share", "pred_rul"
    )


def tool_life_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, fit and compare five RUL models, and return the best model's predictions for the held-out tools."""
    _, predictions = run_tool_life(spark, data_dir, new_scratch_path(spark, "life"))
    return predictions


def tool_life_validated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five RUL models' predictions for the same runs, tuning and selecting on a tool-level validation split."""
    _, predictions = run_validated_tool_life(
        spark, data_dir, new_scratch_path(spark, "life")
    )
    return predictions


def tool_life_boosted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each window's RUL with boosted trees, using a tool-level validation split for early stopping."""
    runs = split_train_validation_test(read_run_manifest(spark, data_dir))
    _, predictions = boost_tool_life(
        runs,
        load_run_features(spark, data_dir),
        new_scratch_path(spark, "boosted-life"),
    )
    return predictions


def rul_channel_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal channel's permutation importance for boosted trees on held-out tools."""
    runs = split_train_validation_test(read_run_manifest(spark, data_dir))
    return rank_channels(
        runs,
        load_run_features(spark, data_dir),
        new_scratch_path(spark, "channel-importance"),
    )


def rul_cross_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold error per training tool for 50 configurations, with each trial's mean and spread."""
    runs = assign_folds(read_run_manifest(spark, data_dir))
    return cross_validate(
        runs,
        load_run_features(spark, data_dir),
        new_scratch_path(spark, "cross-validation"),
    ).by_tool


def rul_boosted_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate boosted tree depth and count on folds grouped by tool, and return the error's mean and spread."""
    runs = assign_folds(read_run_manifest(spark, data_dir))
    return cross_validate_trees(
        runs, load_run_features(spark, data_dir), new_scratch_path(spark, "tree-search")
    )


def tool_replacement_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an RUL model and its thresholds, then recommend for each incoming signal file whether to replace the tool."""
    output_dir = new_scratch_path(spark, "advice")
    manifest = read_run_manifest(spark, data_dir)
    cache = FeatureCache(spark, f"{output_dir}/feature_cache")
    train_advisor(
        manifest, cache.fill(read_table(spark, data_dir, "run_signals")), output_dir
    )
    return advise(
        output_dir,
        manifest,
        cache,
        read_table(spark, data_dir, "signal_files"),
        f"{output_dir}/advice",
    )


def rul_experiment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five RUL models' accuracy on the same held-out tools and their lowest-cost replacement thresholds."""
    results, _ = run_tool_life(spark, data_dir, new_scratch_path(spark, "life"))
    return results


def rul_baseline_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the RUL of held-out tools using only windowed signal features."""
    return _predict_test_set(spark, data_dir, BASELINE)


def rul_unknown_lifetime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline's error in seconds with and without knowing each tool's lifetime in advance."""
    data = prepare_life_data(
        read_run_manifest(spark, data_dir), load_run_features(spark, data_dir)
    )
    return compare_lifetime_scales(
        data,
        data.fit_and_save({"model": BASELINE}, new_scratch_path(spark, "life"))[
            "model"
        ],
    )


def rul_robust_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the RUL of held-out tools with added anomaly features, a robust loss and weight regularisation."""
    return _predict_test_set(spark, data_dir, ROBUST)


def rul_hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error for 50 combinations of window size, latent dimension and regularisation strength."""
    data = prepare_life_data(
        read_run_manifest(spark, data_dir),
        load_run_features(spark, data_dir),
        WINDOW_SIZES,
    )
    return tune_hyperparameters(data, new_scratch_path(spark, "life")).trials


def rul_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the baseline model, then reload it and predict the RUL of every tool in the fleet."""
    manifest = read_run_manifest(spark, data_dir)
    features = materialize(load_run_features(spark, data_dir))
    output_dir = new_scratch_path(spark, "life")
    prepare_life_data(manifest, features).fit_and_save({"model": BASELINE}, output_dir)
    return score_fleet(
        manifest, features, f"{output_dir}/model", f"{output_dir}/scores"
    )


def rul_recurrent_network_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recurrent autoencoder and the bidirectional attention regressor, and save their best weights.

    Returns one row per network and epoch with the RMSE monitored for early stopping: on the healthy
    windows for the autoencoder and on the validation windows for the regressor. ``is_best`` marks the
    saved epoch. Predictions for the held-out tools are written alongside the model.
    """
    data = prepare_life_data(
        read_run_manifest(spark, data_dir), load_run_features(spark, data_dir)
    )
    output_dir = new_scratch_path(spark, "life")
    model = data.fit_and_save(
        {"model": replace(ROBUST, attention=True)}, output_dir, Training("recurrent")
    )["model"]
    write_table(data.test_forecasts(model), f"{output_dir}/test_forecasts")
    history = [
        (network, epoch, rmse, epoch == fit_result.best_epoch)
        for network, fit_result in {
            "autoencoder": model.detector,
            "regressor": model.regressor,
        }.items()
        for epoch, rmse in enumerate(fit_result.losses, 1)
    ]
    return create_small_dataframe(
        spark, history, "network string, epoch_no int, rmse double, is_best boolean"
    )
