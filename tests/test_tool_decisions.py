"""Test leakage-free selection of remaining useful life (RUL) models and replacement advice from a saved model."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from gaugeworks.jobs.tool_dataset import labelled_runs
from gaugeworks.jobs.tool_life import read_tool_data
from gaugeworks.jobs.tool_validation import (
    tune_and_compare_experiments,
    split_train_validation_test,
)
from gaugeworks.operators.dataset import build_dataset
from gaugeworks.operators.policy import Costs
from gaugeworks.plans import life
from gaugeworks.plans.inputs import load_run_features, read_run_manifest
from gaugeworks.workspace import materialize
from tests import brute_force
from tests.media import npz_bytes, write_files
from tests.support import read_csv_rows, read_stored_rows


def test_model_selection_uses_validation_split_without_test_leakage(
    spark, data_dir, tmp_path
):
    runs_df = materialize(
        split_train_validation_test(read_run_manifest(spark, data_dir))
    )
    features_df = load_run_features(spark, data_dir)
    tool_counts = dict(runs_df.where("step_no = 10").groupBy("side").count().collect())
    assert tool_counts["validation"] == math.ceil(
        (tool_counts["fit"] + tool_counts["validation"]) / 5
    )

    def run_experiments(output_name, runs_df, features_df):
        _, preds_df = tune_and_compare_experiments(
            runs_df,
            materialize(features_df),
            str(tmp_path / output_name),
            costs=Costs(3, 1, 20),
            trials=12,
        )
        return preds_df.toPandas().sort_values(
            ["experiment", "filename"], ignore_index=True
        )

    preds = run_experiments("true", runs_df, features_df)
    assert set(preds.groupby("filename").size()) == {5} and set(
        preds.groupby("tool_key").side.nunique()
    ) == {1}
    mse = (
        ((preds.pred_rul - preds.true_rul) ** 2)
        .groupby([preds.side, preds.experiment])
        .mean()
    )
    assert set(preds.experiment[preds.is_best]) == {
        best_experiment := mse["validation"].idxmin()
    }
    assert mse["test", best_experiment] < preds.true_rul[preds.side == "test"].var() / 2

    policy = json.loads((tmp_path / "true/huber/policy.json").read_text())
    huber_preds = preds[(preds.experiment == "huber") & (preds.side == "test")]
    replaced = (huber_preds.pred_rul <= policy["rul_threshold"]) | (
        huber_preds.ae_error >= policy["error_threshold"]
    )
    needs_replacement = huber_preds.true_rul <= policy["rul_threshold"]
    reported_costs = {
        (row["experiment"], row["side"]): row["cost"]
        for row in read_csv_rows(tmp_path / "true/experiment_results")
    }
    assert float(reported_costs["huber", "test"]) == pytest.approx(
        np.where(replaced, 3 + ~needs_replacement, 20 * needs_replacement).mean()
    )
    assert (len(reported_costs), reported_costs["baseline", "test"]) == (10, "")

    split_features_df = features_df.join(runs_df.select("filename", "side"), "filename")
    perturbed_preds = run_experiments(
        "spoiled",
        runs_df.withColumns(
            {
                name: expr(f"IF(side = 'test', 1 - {name}, {name})")
                for name in ("rul", "rul_share")
            }
        ),
        split_features_df.withColumn(
            "ch_vibration_rms", expr("IF(side = 'test', 99, ch_vibration_rms)")
        ).drop("side"),
    )
    pd.testing.assert_frame_equal(
        perturbed_preds[perturbed_preds.side == "validation"],
        preds[preds.side == "validation"],
        rtol=1e-6,
    )


def test_advice_applies_saved_policy_and_predictions_correlate_with_true_rul(
    spark, data_dir
):
    advice = (
        life.tool_replacement_advice_job(spark, data_dir)
        .toPandas()
        .set_index("filename")
    )
    runs, *_ = brute_force.dataset(data_dir)
    assert sorted(advice.index) == sorted(
        row["filename"] for row in read_stored_rows(data_dir, "signal_files")
    )
    steps = (
        runs.sort_index().sort_values("c", kind="stable").groupby("tool_key").cumcount()
        + 1
    )
    for filename, status in advice.status[advice.status != "unreadable"].items():
        assert status == (
            "no_run"
            if filename not in steps
            else "too_early" if steps[filename] < 10 else "scored"
        )
    scored = advice[advice.status == "scored"]
    assert advice.drop(scored.index).iloc[:, 2:].isna().all(axis=None)
    np.testing.assert_allclose(
        scored.pred_rul, scored.pred_share * scored.assumed_lifetime
    )
    should_replace = (scored.pred_rul <= scored.rul_threshold) | (
        scored.ae_error >= scored.error_threshold
    )
    assert list(scored.advice) == list(np.where(should_replace, "replace", "keep"))
    assert (
        scored.pred_share.rank().corr((runs.rul / runs.lifetime)[scored.index].rank())
        > 0.7
    )


def test_read_tool_data_supports_manifest_features_and_sample_limit(spark, tmp_path):
    manifest = b"filename,machine,tool,run,cumulated_tool_contact_time,wear, Feed,rul,note\na.npz,1,1,1,5,9,0.25,3,x\n"
    signals = npz_bytes({"signals_sensor/x": [1.0, 7.0]})
    folder = write_files(tmp_path / "in", {"filelist.csv": manifest, "a.npz": signals})
    manifest, features_df = read_tool_data(
        spark, folder, f"{tmp_path}/cache", limit=1, manifest_features=True
    )
    medians = build_dataset(labelled_runs(manifest), features_df).medians
    assert (len(medians), medians["feed"], medians["ch_x_rms"]) == (7, 0.25, 1)
