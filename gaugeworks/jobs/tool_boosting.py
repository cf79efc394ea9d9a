"""Predict remaining useful life (RUL) with gradient-boosted trees.

Data is split by tool: validation tools drive early stopping, and unseen test tools are used for evaluation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugeworks.jobs.tool_validation import SPLITS
from gaugeworks.models.boosting import (
    DEFAULT_BOOSTING_PARAMS,
    BoostedModel,
    Boosting,
    fit_gbt_regressor,
    build_window_features,
)
from gaugeworks.models.importance import SHUFFLES, channel_importance
from gaugeworks.operators.dataset import build_dataset
from gaugeworks.operators.metrics import regression_metrics
from gaugeworks.sources.csv import write_reports
from gaugeworks.workspace import materialize, materialize_with_metrics, run_concurrently


def _fit_boosted_model(
    runs: DataFrame, features: DataFrame, params: Boosting
) -> tuple[BoostedModel, DataFrame]:
    """Fit the model and return it with the materialized windows of all splits, including their ``inputs``."""
    spark = runs.sparkSession
    window_size = params.window_size
    count_exprs = [
        expr(f"count_if(side = '{split}' AND step_no >= {window_size})")
        for split in SPLITS
    ]
    (runs, *window_counts), features = run_concurrently(
        spark,
        lambda: materialize_with_metrics(runs, *count_exprs),
        lambda: materialize(features),
    )
    if empty_splits := [
        split for split, count in zip(SPLITS, window_counts) if not count
    ]:
        raise ValueError(
            f"The {' and '.join(empty_splits)} tools give no window of {window_size} runs"
        )
    if not (medians := build_dataset(runs.filter("side = 'fit'"), features).medians):
        raise ValueError("No run of the fit tools has any signal feature")

    run_metadata = runs.select(
        "filename", "tool_key", "step_no", "side", "rul", "lifetime", "rul_share"
    )
    windows = materialize(
        build_window_features(run_metadata, features, medians, window_size)
    )
    return (
        BoostedModel(fit_gbt_regressor(windows, params), window_size, medians),
        windows,
    )


def boost_tool_life(
    runs: DataFrame,
    features: DataFrame,
    output_dir: str,
    params: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> tuple[DataFrame, DataFrame]:
    """Fit boosted trees on the runs from ``split_train_validation_test`` and forecast every window in every split.

    Feature selection, medians and tree fitting use only the 'fit' tools; the 'validation' tools only determine
    ``n_trees``. Returns the 'test' metrics and all forecasts. Writes the ``model`` to ``output_dir``, along with
    ``test_metrics`` and ``test_predictions`` as CSV. Raises ``ValueError`` if any split has no windows.
    """
    spark = runs.sparkSession
    model, windows = _fit_boosted_model(runs, features, params)
    forecasts = model.trees.transform(windows).selectExpr(
        "filename",
        "tool_key",
        "side",
        "rul AS true_rul",
        "lifetime",
        "pred_share",
        "pred_share * lifetime AS pred_rul",
        f"{model.trees.getNumTrees} AS n_trees",
    )
    test_forecasts = forecasts.filter("side = 'test'")
    test_metrics = regression_metrics(test_forecasts, "true_rul", "pred_rul").select(
        "n", "mae", "rmse", "r2"
    )
    run_concurrently(
        spark,
        lambda: model.save(spark, f"{output_dir}/model"),
        lambda: write_reports(
            output_dir, test_metrics=test_metrics, test_predictions=test_forecasts
        ),
    )
    return test_metrics, forecasts


def rank_channels(
    runs: DataFrame,
    features: DataFrame,
    output_dir: str,
    params: Boosting = DEFAULT_BOOSTING_PARAMS,
    shuffles: int = SHUFFLES,
) -> DataFrame:
    """Fit a model as in :func:`boost_tool_life` and compute each channel's permutation importance on 'test' tools.

    This identifies the critical sensors. Writes the result to ``output_dir`` as the ``channel_importance`` CSV.
    """
    model, windows = _fit_boosted_model(runs, features, params)
    importance = materialize(
        channel_importance(
            model, windows.filter("side = 'test'"), shuffles, params.seed
        )
    )
    write_reports(output_dir, channel_importance=importance)
    return importance
