"""Tests for cross-validation grouped by tool: fold assignment, trial metrics and out-of-fold errors."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gaugeworks.jobs.tool_cross_validation import (
    CAPACITIES,
    cross_validate,
    assign_folds,
)
from gaugeworks.jobs.tool_life import load_settings
from gaugeworks.jobs.tool_validation import prepare_splits
from gaugeworks.models.life import fit_life_models
from gaugeworks.models.settings import LifeModelConfig
from gaugeworks.models.window_set import WindowSet
from gaugeworks.plans.inputs import load_run_features, read_run_manifest
from gaugeworks.plans.runs import tool_holdout_split
from gaugeworks.workspace import materialize
from tests.support import read_csv_rows

SETTINGS = ["window_size", "latent_size", "weight_decay", "capacity"]


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return materialize(assign_folds(read_run_manifest(spark, data_dir))), materialize(
        load_run_features(spark, data_dir)
    )


@pytest.fixture(scope="module")
def searched(inputs, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("search")
    return cross_validate(*inputs, str(output_dir)).by_tool.toPandas(), output_dir


def test_every_training_tool_is_in_one_fold_and_scored_on_the_same_runs_by_all_trials(
    spark, data_dir, searched
):
    results, _ = searched
    tools = (
        tool_holdout_split(spark, data_dir)
        .where("side = 'train' AND n_runs >= 10")
        .collect()
    )
    fold_assignments = (
        results[["tool_key", "fold", "n_scored"]]
        .drop_duplicates()
        .set_index("tool_key", verify_integrity=True)
    )
    assert dict(fold_assignments.n_scored) == {
        tool.tool_key: max(tool.n_runs - results.window_size.max() + 1, 0)
        for tool in tools
    }
    assert (
        set(fold_assignments.fold) == {0, 1, 2}
        and np.ptp(fold_assignments.fold.value_counts()) <= 1
    )
    assert len(results) == 50 * len(tools) and list(results.tool_rmse.isna()) == list(
        results.n_scored == 0
    )


def test_trials_report_mean_and_std_of_fold_rmse_and_best_config_is_saved(
    spark, searched
):
    results, output_dir = searched
    folds = results.assign(squares=results.tool_rmse**2 * results.n_scored).groupby(
        ["trial_no", "fold"]
    )
    fold_rmses = np.sqrt(folds.squares.sum() / folds.n_scored.sum()).unstack()
    trials = (
        results.drop(columns=["tool_key", "fold", "n_scored", "tool_rmse"])
        .drop_duplicates()
        .sort_values("trial_no")
    )
    np.testing.assert_allclose(
        [trials.mean_rmse, trials.std_rmse],
        [fold_rmses.mean(axis=1), fold_rmses.std(axis=1, ddof=0)],
    )
    assert not trials.duplicated(SETTINGS).any()
    assert set(trials.groupby(["window_size", "latent_size"]).capacity.nunique()) == {
        len(CAPACITIES)
    }
    [best_trial] = trials[trials.is_best].to_dict("records")
    assert best_trial["mean_rmse"] == trials.mean_rmse.min() < 0.2
    assert all(
        getattr(load_settings(spark, str(output_dir)), name) == best_trial[name]
        for name in SETTINGS
    )
    assert len(read_csv_rows(output_dir / "trials")) == 50


def test_tool_rmse_matches_model_fitted_on_other_folds(spark, inputs, searched):
    (runs, features), (results, output_dir) = inputs, searched
    best_config = load_settings(spark, str(output_dir))
    tool = results[results.is_best].sort_values("n_scored").iloc[-1]
    selected_runs = runs.where(f"fold != {tool.fold} OR tool_key = '{tool.tool_key}'")
    runs_with_split = selected_runs.withColumn(
        "side", expr(f"IF(fold = {tool.fold}, 'test', 'fit')")
    )
    splits = prepare_splits(runs_with_split, features, [best_config.window_size])
    [model] = fit_life_models(splits.windows, [best_config])
    scored = (
        splits.test_forecasts(model)
        .where(f"step_no >= {results.window_size.max()}")
        .toPandas()
    )
    assert np.sqrt(
        np.mean((scored.pred_share - scored.rul_share) ** 2)
    ) == pytest.approx(tool.tool_rmse, rel=1e-5)


def test_skips_window_sizes_missing_from_a_fold_and_rejects_empty_fold(
    inputs, tmp_path
):
    runs, features = inputs
    cv_result = cross_validate(
        runs.where("fold != 1 OR step_no < 15"), features, str(tmp_path), trials=7
    )
    assert {row.window_size for row in cv_result.trials.collect()} == {5, 10}
    with pytest.raises(ValueError, match="Fewer than 3 training tools"):
        cross_validate(runs.where("fold != 2"), features, str(tmp_path))


def test_higher_capacity_regressor_fits_nonlinear_target(spark):
    runs = spark.range(400).selectExpr(
        *(
            "string(id) AS filename",
            "string(id) AS tool_key",
            "1L AS step_no",
            "0D AS c",
            "0D AS rul",
        ),
        *(
            "1D AS lifetime",
            "array(id / 100 - 2) AS features",
            "pow(id / 200 - 1, 2) AS rul_share",
        ),
        "IF(id % 5 = 0, 'validation', 'fit') AS side_1",
    )
    linear_model, nonlinear_model = fit_life_models(
        WindowSet.build(runs, [1], 1),
        [LifeModelConfig(1), LifeModelConfig(1, capacity=32)],
    )
    assert nonlinear_model.validation_rmse < 0.03 < 0.25 < linear_model.validation_rmse
