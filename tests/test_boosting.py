"""Tests for gradient-boosted trees: held-out accuracy, early stopping, data leakage and model persistence."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from gaugeworks.jobs.tool_boosting import boost_tool_life
from gaugeworks.jobs.tool_cross_validation import assign_folds
from gaugeworks.jobs.tool_validation import split_train_validation_test
from gaugeworks.jobs.tree_search import cross_validate_trees
from gaugeworks.models.boosting import (
    BoostedModel,
    Boosting,
    fit_gbt_regressor,
    build_window_features,
)
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.dataset import build_dataset
from gaugeworks.plans.inputs import load_run_features, read_run_manifest
from gaugeworks.workspace import materialize
from tests import brute_force
from tests.support import read_csv_rows


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return materialize(
        split_train_validation_test(read_run_manifest(spark, data_dir))
    ), materialize(load_run_features(spark, data_dir))


def get_boosted_forecasts(runs, features, output_dir, *boosting_args):
    return (
        boost_tool_life(runs, features, str(output_dir), *boosting_args)[1]
        .toPandas()
        .set_index("filename")
        .sort_index()
    )


@pytest.fixture(scope="module")
def boosted(inputs, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("boosted")
    return get_boosted_forecasts(*inputs, output_dir), output_dir


def test_model_outperforms_mean_baseline_on_held_out_tools(boosted, data_dir):
    forecasts, output_dir = boosted
    runs, _, imputed = brute_force.dataset(data_dir)
    assert set(forecasts.index) == brute_force.windows(runs, imputed).keys()
    assert set(forecasts.groupby("tool_key").side.nunique()) == {1}
    np.testing.assert_array_equal(
        forecasts[["true_rul", "lifetime"]],
        runs.loc[forecasts.index, ["rul", "lifetime"]],
    )
    test_rows = forecasts[forecasts.side == "test"]
    targets = runs.rul_share[forecasts.index]
    predictions = test_rows.pred_share, targets[forecasts.side == "fit"].mean()
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((targets[test_rows.index] - prediction) ** 2))
        for prediction in predictions
    )
    assert model_rmse < 0.7 * baseline_rmse

    [metrics] = read_csv_rows(output_dir / "test_metrics")
    assert float(metrics["mae"]) == pytest.approx(
        np.abs(test_rows.pred_share * test_rows.lifetime - test_rows.true_rul).mean()
    )
    assert {
        row["filename"] for row in read_csv_rows(output_dir / "test_predictions")
    } == set(test_rows.index)


def test_saved_model_reproduces_predictions_and_validation_loss_never_increases(
    spark, boosted, inputs
):
    (forecasts, output_dir), (runs, features) = boosted, inputs
    model = BoostedModel.load(spark, f"{output_dir}/model")
    scored = (
        model.score(runs.select("filename", "tool_key", "step_no"), features)
        .toPandas()
        .sort_values("filename")
    )
    np.testing.assert_array_equal(scored.pred_share, forecasts.pred_share)
    validation_df = build_window_features(
        runs.where("side = 'validation'"), features, model.medians, model.window_size
    )
    losses = model.trees.evaluateEachIteration(validation_df, "squared")
    assert (
        set(forecasts.n_trees) == {len(losses)}
        and 1 < len(losses) < Boosting().max_trees
    )
    assert (np.diff(losses) <= 0).all()


def test_held_out_tools_do_not_leak_into_training(boosted, inputs, tmp_path):
    (forecasts, _), (runs, features) = boosted, inputs
    features_with_split = features.join(runs.select("filename", "side"), "filename")
    perturbed_forecasts = get_boosted_forecasts(
        runs.withColumn(
            "rul_share", expr("IF(side = 'test', 9, rul_share)")
        ).repartition(5),
        features_with_split.withColumns(
            {
                name: expr(f"IF(side = 'test', 99, {name})")
                for name in features.columns[1:]
            }
        )
        .withColumn("ch_new_rms", expr("IF(side = 'test', 1D, NULL)"))
        .drop("side"),
        tmp_path,
    )
    assert perturbed_forecasts[perturbed_forecasts.side != "test"].equals(
        forecasts[forecasts.side != "test"]
    )


def test_trees_learn_nonlinear_relationship(spark, tmp_path):
    values = np.random.default_rng(0).uniform(-1, 1, 600).tolist()
    rows = [
        (str(i), ("fit", "validation", "test")[i % 3], abs(value), value)
        for i, value in enumerate(values)
    ]
    df = create_small_dataframe(
        spark, rows, "filename string, side string, rul double, ch_x double"
    )
    runs = df.selectExpr(
        "*",
        "filename AS tool_key",
        "1 AS step_no",
        "1D AS lifetime",
        "rul AS rul_share",
    )
    params = Boosting(window_size=1, max_trees=12, input_share=1)
    metrics_df, _ = boost_tool_life(
        runs.drop("ch_x"), df.select("filename", "ch_x"), str(tmp_path), params
    )
    assert metrics_df.first().r2 > 0.85


def test_cross_validation_metrics_match_manual_per_fold_fits(
    spark, data_dir, inputs, tmp_path
):
    runs = materialize(assign_folds(read_run_manifest(spark, data_dir), folds=2))
    features = inputs[1]
    stump_params = Boosting(depth=1, max_trees=1)
    fold_rmses = []
    trials = cross_validate_trees(
        runs, features, str(tmp_path), [stump_params, Boosting(max_trees=4)], folds=2
    ).collect()
    for fold in range(2):
        train_runs = runs.where(f"fold != {fold}").withColumn("side", lit("fit"))
        medians = build_dataset(train_runs, features).medians
        model = BoostedModel(
            fit_gbt_regressor(
                build_window_features(train_runs, features, medians, 10), stump_params
            ),
            10,
            medians,
        )
        scored = model.score(runs.where(f"fold = {fold}"), features).toPandas()
        fold_rmses.append(np.sqrt(np.mean((scored.pred_share - scored.rul_share) ** 2)))
    assert (trials[0].mean_rmse, trials[0].std_rmse) == pytest.approx(
        (np.mean(fold_rmses), np.std(fold_rmses))
    )
    assert [trial.is_best for trial in trials] == [False, True]
    assert BoostedModel.load(spark, f"{tmp_path}/model").trees.getNumTrees == 4


def test_split_without_windows_raises(inputs, tmp_path):
    runs, features = inputs
    with pytest.raises(ValueError, match="The validation tools give no window of 10"):
        boost_tool_life(runs.where("side != 'validation'"), features, str(tmp_path))
    with pytest.raises(ValueError, match="fit and validation and test"):
        boost_tool_life(runs, features, str(tmp_path), Boosting(window_size=5000))
