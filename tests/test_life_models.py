"""Life models: held-out accuracy, gradient and optimum correctness, and model persistence."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, reverse, transform, when

from gaugeworks.jobs.tool_life import (
    compare_lifetime_scales,
    prepare_life_data,
    run_tool_life,
    score_fleet,
)
from gaugeworks.models import linear, recurrent
from gaugeworks.models.encoding import with_anomaly_features
from gaugeworks.models.life import fit_anomaly_models, fit_life_models, predict_all
from gaugeworks.models.settings import (
    BASELINE,
    ROBUST,
    WITH_ANOMALY,
    LifeModelConfig,
    Training,
)
from gaugeworks.models.sums import collect_sums
from gaugeworks.models.window_set import WindowSet
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.plans import life
from gaugeworks.plans import windows as window_queries
from gaugeworks.plans.inputs import load_run_features, read_run_manifest
from gaugeworks.workspace import materialize
from tests import brute_force
from tests.support import (
    assert_gradient,
    read_csv_rows,
    get_physical_plan,
    collect_by_key,
)


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return read_run_manifest(spark, data_dir), materialize(
        load_run_features(spark, data_dir)
    )


@pytest.fixture(scope="module")
def data(inputs):
    return prepare_life_data(*inputs)


@pytest.mark.parametrize(
    "training",
    [Training(), Training("recurrent", anomaly_epochs=6, regressor_epochs=15)],
)
def test_models_generalize_to_unseen_tools_and_match_after_reload(
    data, inputs, tmp_path, training
):
    models = data.fit_and_save(
        {"plain": BASELINE, "full": replace(ROBUST, attention=True)},
        str(tmp_path),
        training,
    )
    for name, model in models.items():
        forecasts = data.test_forecasts(model).toPandas()
        assert len(forecasts) == data.windows.counts[10].test
        assert forecasts.pred_share.rank().corr(forecasts.rul_share.rank()) > 0.8
        assert model.validation_rmse < 0.1
        fleet_scores = collect_by_key(
            score_fleet(*inputs, f"{tmp_path}/{name}", f"{tmp_path}/{name}-scores"),
            "filename",
        )
        reloaded = [fleet_scores[key] for key in forecasts.filename]
        np.testing.assert_allclose(
            [row.pred_share for row in reloaded], forecasts.pred_share, atol=1e-6
        )
        assert sum(row.is_latest for row in reloaded) == forecasts.tool_key.nunique()


def test_anomaly_errors_increase_with_wear_and_are_standardized_on_fit_windows(data):
    [model] = fit_anomaly_models(data.windows, [WITH_ANOMALY])
    scored = with_anomaly_features(
        data.windows.of_size(10), model.encoder, ["side", "rul_share", "x"]
    ).toPandas()
    worn = scored[scored.rul_share <= 0.1]
    healthy = scored[scored.rul_share > 0.5]
    assert worn.recon_error.median() > 2 * healthy.recon_error.median()
    fit_rows = scored[scored.side == "fit"]
    z_scores = np.column_stack([fit_rows.error_z, list(fit_rows.latent_z)])
    np.testing.assert_allclose(
        [z_scores.mean(axis=0), z_scores.std(axis=0)], [[0] * 33, [1] * 33], atol=1e-9
    )
    x = np.array(list(scored.x))
    assert x.shape[1:] == (10, data.windows.width + 1)
    np.testing.assert_array_equal(x[:, :, -1].T, [scored.error_z] * 10)


def test_held_out_windows_do_not_leak_into_training(data):
    def corrupt_test_run(run):
        corrupted_run = run.withField("features", reverse(run.features)).withField(
            "rul_share", lit(9.0)
        )
        return when(run.side_10 == "test", corrupted_run).otherwise(run)

    corrupted = replace(
        data.windows,
        blocks=data.windows.blocks.withColumn(
            "runs", transform("runs", corrupt_test_run)
        ),
    )
    models = [
        fit_life_models(windows, [ROBUST])[0] for windows in (data.windows, corrupted)
    ]
    np.testing.assert_equal(*(model.regressor.weights for model in models))


def test_scaling_by_true_lifetime_gives_lower_rmse_than_training_mean(data):
    scales = collect_by_key(
        compare_lifetime_scales(data, fit_life_models(data.windows, [BASELINE])[0]),
        "scale",
    )
    assert (
        scales["true_lifetime"].n
        == scales["training_mean"].n
        == data.windows.counts[10].test
    )
    assert scales["true_lifetime"].rmse < scales["training_mean"].rmse


def test_huber_loss_is_robust_to_target_outliers(spark):
    values = np.linspace(-2, 2, 400)
    targets = 0.5 + 0.4 * np.tanh(values / 2)
    targets_with_outliers = targets + 50 * (np.arange(400) % 100 == 1)
    rows = [
        (
            str(i),
            str(i),
            0.0,
            0.0,
            1.0,
            target,
            "fit" if i % 5 else "validation",
            1,
            [value],
        )
        for i, (value, target) in enumerate(zip(values, targets_with_outliers))
    ]
    schema = (
        "filename string, tool_key string, c double, rul double, lifetime double, rul_share double, "
        "side_1 string, step_no bigint, features array<double>"
    )
    windows = WindowSet.build(create_small_dataframe(spark, rows, schema), [1], 1)
    mse_model, huber_model = fit_life_models(
        windows, [LifeModelConfig(1), LifeModelConfig(1, huber=True)]
    )
    assert huber_model.validation_rmse < 0.02 < 0.5 < mse_model.validation_rmse
    x = values[::5].reshape(-1, 1, 1)
    errors = (
        linear.predict(huber_model.regressor.weights, x, x[:, 0, :0]) - targets[::5]
    )
    assert huber_model.validation_rmse == pytest.approx(np.sqrt(np.mean(errors**2)))


def test_recurrent_autoencoder_loss_matches_reconstruction_error(data):
    [model] = fit_anomaly_models(data.windows, [WITH_ANOMALY], Training("recurrent"))
    healthy_df = data.windows.of_size(10).where("side = 'fit' AND rul_share > 0.5")
    [mean_error] = (
        with_anomaly_features(healthy_df, model.encoder, [])
        .agg(avg("recon_error"))
        .first()
    )
    losses = model.detector.losses
    assert (
        losses[0]
        > losses[model.detector.best_epoch - 1]
        == pytest.approx(mean_error**0.5)
    )


def test_recurrent_early_stopping_waits_five_epochs_and_restores_best_weights(data):
    training = Training("recurrent", anomaly_epochs=3, regressor_epochs=100)
    [model] = fit_life_models(
        data.windows, [replace(ROBUST, attention=True, capacity=8)], training
    )
    losses, best_epoch = model.regressor.losses, 1
    for epoch, loss in enumerate(losses, 1):
        assert epoch <= best_epoch + 5
        best_epoch = epoch if losses[best_epoch - 1] - loss > 1e-4 else best_epoch
    assert (len(model.detector.losses), model.regressor.best_epoch, len(losses)) == (
        3,
        best_epoch,
        best_epoch + 5,
    )
    forecasts = data.forecasts({"model": model}, "validation").toPandas()
    assert np.sqrt(
        np.mean((forecasts.pred_share - forecasts.rul_share) ** 2)
    ) == pytest.approx(losses[best_epoch - 1])
    assert model.regressor.weights["focus"].any() and model.detector.weights[
        "coding"
    ].shape == (65, 32)

    without_validation = replace(
        data.windows, counts={10: replace(data.windows.counts[10], validation=0)}
    )
    with pytest.raises(ValueError, match="no validation window"):
        fit_life_models(without_validation, [BASELINE], training)


def test_recurrent_regressor_passes_gradient_check():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4, 6, 3))
    latent = rng.normal(size=(4, 2))
    reservoir = recurrent._init_reservoir(3, 5, 0)

    def compute_gradients(params):
        return dict(
            zip(
                params,
                np.split(
                    recurrent._jacobian_from_inputs(reservoir | params, x, latent).sum(
                        axis=0
                    ),
                    [23],
                ),
            )
        )

    params = {"coefficients": rng.normal(size=23), "focus": rng.normal(size=10)}
    assert_gradient(
        lambda weights: recurrent.predict(reservoir | weights, x, latent).sum(),
        compute_gradients,
        params,
    )


def test_long_tool_history_is_stored_with_minimal_overlap_and_scored_in_one_scan(spark):
    runs_df = spark.range(1, 1001).selectExpr(
        *(
            "string(id) AS filename",
            "'t' AS tool_key",
            "id AS step_no",
            "0D AS c",
            "0D AS rul",
            "1D AS lifetime",
        ),
        *("id / 1000 AS rul_share", "array(id / 1000) AS features"),
        *(f"IF(id >= {size}, 'fit', NULL) AS side_{size}" for size in (3, 20)),
    )
    windows = WindowSet.build(runs_df, [3, 20], 1)
    assert windows.blocks.agg(F.sum(F.size("runs"))).first()[0] == 1000 + 3 * 19
    actual = {row.step_no: row.x for row in windows.of_size(3).collect()}
    assert actual == {
        end: [[step / 1000] for step in range(end - 2, end + 1)]
        for end in range(3, 1001)
    }
    models = dict(
        zip("ab", fit_life_models(windows, [LifeModelConfig(3), LifeModelConfig(20)]))
    )
    scores_df = predict_all(windows, models, ["fit"])
    assert get_physical_plan(scores_df).count(") Scan ExistingRDD") == 1
    multi_model_scores = (
        scores_df.where("experiment = 'b'").toPandas().sort_values("step_no")
    )
    single_model_scores = (
        models["b"].predict(windows.of_size(20)).toPandas().sort_values("step_no")
    )
    np.testing.assert_allclose(
        multi_model_scores[["step_no", "pred_share"]],
        single_model_scores[["step_no", "pred_share"]],
    )


def test_named_model_queries_cover_held_out_windows(spark, tiny_dir):
    scored = collect_by_key(
        window_queries.window_anomaly_scores(spark, tiny_dir), "filename"
    )
    assert all(
        len(row.latent) == 32 and row.recon_error >= 0 for row in scored.values()
    )
    forecasts = collect_by_key(life.rul_robust_regression(spark, tiny_dir), "filename")
    assert forecasts.keys() == {
        name for name, row in scored.items() if row.side == "test"
    }
    assert all(
        row.pred_rul == row.pred_share * row.lifetime for row in forecasts.values()
    )
    trials = sorted(
        life.rul_hyperparameter_search(spark, tiny_dir).collect(),
        key=lambda trial: trial.validation_rmse,
    )
    assert [trial.is_best for trial in trials] == [True] + [False] * 49
    assert {trial.n_windows for trial in trials if trial.window_size == 10} == {
        len(scored) - len(forecasts)
    }


def test_array_sums_are_complete_across_multiple_merge_levels(spark):
    def sum_by_parity(batch):
        ids = batch["id"].to_numpy()
        return [
            (parity, {"sum": ids[ids % 2 == parity].sum(keepdims=True)})
            for parity in (0, 1)
        ]

    numbers_df = spark.range(1000, numPartitions=40)
    assert collect_sums(numbers_df, sum_by_parity) == {
        0: {"sum": 249_500},
        1: {"sum": 250_000},
    }
    assert collect_sums(
        numbers_df, sum_by_parity, lambda key, total: {"sum": total["sum"] + key}
    )[1] == {"sum": 250_001}


def test_job_compares_five_experiments_and_writes_outputs(spark, data_dir, tmp_path):
    results, forecasts = (
        df.toPandas() for df in run_tool_life(spark, data_dir, str(tmp_path))
    )
    results = results.sort_values("experiment_no").set_index("experiment")
    assert list(results.index) == ["baseline", "anomaly", "tuned", "huber", "attention"]
    assert list(results.use_huber) == [False, False, False, True, True]
    assert (
        list(results.best_cost.notna())
        == list(results.use_ae_error)
        == [False, True, True, True, True]
    )
    assert (
        list(results.index[results.is_best])
        == list(set(forecasts.experiment))
        == [results.r2.idxmax()]
    )
    runs, *_ = brute_force.dataset(data_dir)
    np.testing.assert_array_equal(forecasts.true_rul, runs.rul[forecasts.filename])
    r2 = 1 - np.mean(
        (forecasts.pred_rul - forecasts.true_rul) ** 2
    ) / forecasts.true_rul.var(ddof=0)
    assert 0.5 < r2 == pytest.approx(results.r2.max())

    trials = read_csv_rows(tmp_path / "trials")
    assert (
        len(
            {
                (trial["window_size"], trial["latent_size"], trial["weight_decay"])
                for trial in trials
            }
        )
        == 50
    )
    [best_trial] = [trial for trial in trials if trial["is_best"] == "true"]
    assert (
        float(best_trial["validation_rmse"])
        == min(float(trial["validation_rmse"]) for trial in trials)
        < 0.2
    )
    saved_config = json.loads((tmp_path / "best_settings.json").read_text())
    assert saved_config.keys() == {
        "window_size",
        "latent_size",
        "weight_decay",
        "anomaly",
        "huber",
        "attention",
        "capacity",
    }
    assert list(results.window_size) == [10, 10] + [saved_config["window_size"]] * 3
    assert len(read_csv_rows(tmp_path / "experiment_results")) == 5
    assert len(read_csv_rows(tmp_path / "best_predictions")) == len(forecasts)
    assert (
        len(list(tmp_path.glob("*/regressor.npz"))),
        len(list(tmp_path.glob("*/anomaly.npz"))),
    ) == (5, 4)


def test_job_fails_when_window_size_exceeds_tool_history(spark, tiny_dir, tmp_path):
    with pytest.raises(ValueError, match="no window of 500 runs"):
        run_tool_life(spark, tiny_dir, str(tmp_path), window_size=500)
