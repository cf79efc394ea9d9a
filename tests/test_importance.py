"""Tests for channel permutation importance against a reference that predicts one window at a time."""

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector
from pyspark.sql.functions import lit, xxhash64

from gaugeworks.cli import main
from gaugeworks.models.boosting import (
    BoostedModel,
    Boosting,
    fit_gbt_regressor,
    build_window_features,
)
from gaugeworks.models.importance import channel_importance
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.workspace import materialize
from tests.support import read_csv_rows, collect_by_key

FEATURE_TO_CHANNEL = {
    "ch_force_x_rms": "force_x",
    "ch_idle_std": "idle",
    "ch_force_x_fft_energy": "force_x",
    "feed": "feed",
}


@pytest.fixture(scope="module")
def fitted(spark):
    """Fit a model on data where RUL depends strongly on two force features, weakly on feed, and not on the idle channel."""
    samples = enumerate(np.random.default_rng(0).uniform(size=(90, 3)).tolist())
    rows = [
        (str(n), rms + energy + feed / 2, rms, 1.0, energy, feed)
        for n, (rms, energy, feed) in samples
    ]
    df = create_small_dataframe(
        spark,
        rows,
        f"filename string, rul_share double, {' double, '.join(FEATURE_TO_CHANNEL)} double",
    )
    runs_df = df.selectExpr(
        "filename", "rul_share", "filename AS tool_key", "1 AS step_no", "'fit' AS side"
    )
    medians = dict.fromkeys(FEATURE_TO_CHANNEL, 0.0)
    windows_df = materialize(
        build_window_features(runs_df, df.drop("rul_share"), medians, 1)
    )
    return (
        BoostedModel(
            fit_gbt_regressor(windows_df, Boosting(1, max_trees=5, input_share=1)),
            1,
            medians,
        ),
        windows_df,
    )


def test_rmse_increases_match_manual_permutation(fitted, any_scale):
    model = fitted[0]
    windows_df = fitted[1].filter("int(filename) < 25")
    ordered_rows = windows_df.orderBy(xxhash64(lit(7), "filename")).collect()
    inputs = np.array([row.inputs.toArray() for row in ordered_rows])
    targets = np.array([row.rul_share for row in ordered_rows])

    def compute_rmse(channel, shift):
        is_permuted = [
            feature_channel == channel
            for feature_channel in FEATURE_TO_CHANNEL.values()
        ] * 3
        permuted_inputs = np.where(is_permuted, np.roll(inputs, -shift, axis=0), inputs)
        return np.sqrt(
            np.mean(
                (
                    [model.trees.predict(DenseVector(row)) for row in permuted_inputs]
                    - targets
                )
                ** 2
            )
        )

    actual = collect_by_key(
        channel_importance(model, windows_df, shuffles=2, seed=7), "channel"
    )
    baseline_rmse = compute_rmse(None, 0)
    assert {channel: row.n_features for channel, row in actual.items()} == {
        "force_x": 2,
        "feed": 1,
        "idle": 1,
    }
    for channel, row in actual.items():
        rmse_increases = [
            compute_rmse(channel, shift) - baseline_rmse for shift in (1, 2)
        ]
        assert row[3:] == pytest.approx(
            (baseline_rmse, np.mean(rmse_increases), np.std(rmse_increases))
        )
    assert (
        actual["force_x"].rmse_increase
        > actual["feed"].rmse_increase
        > actual["idle"].rmse_increase
        == 0
    )
    assert actual["force_x"].gain_share + actual["feed"].gain_share == pytest.approx(1)


def test_empty_input_returns_no_rows_and_zero_shuffles_raises(fitted):
    model, windows_df = fitted
    assert channel_importance(model, windows_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="one shuffle"):
        channel_importance(model, windows_df, shuffles=0)


def test_rank_channels_finds_important_channel_in_sample_data(
    spark, data_dir, tmp_path
):
    main(["rank-channels", data_dir, str(tmp_path), "--shuffles", "2"])
    rows = read_csv_rows(tmp_path / "channel_importance")
    assert {row["n_features"] for row in rows} == {"6"} and "vibration" in {
        row["channel"] for row in rows
    }
    assert max(float(row["rmse_increase"]) for row in rows) > 0.01
