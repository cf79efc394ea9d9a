"""Check evaluation metrics and the replacement policy against hand-computed and brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import isnull

from gaugeworks.jobs.leaderboard import run_leaderboard
from gaugeworks.operators import metrics, policy
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.plans import faults, faults_sql, forecasts
from tests.support import (
    read_csv_rows,
    pairwise_auc,
    collect_by_key,
    run_sql,
    read_stored_rows,
)

SCORES_SCHEMA = "grp string, label int, score double"
FORECASTS_SCHEMA = (
    "experiment string, true_rul double, pred_rul double, ae_error double"
)


def test_r_squared_can_be_negative_and_is_defined_for_constant_targets(spark):
    rows = [("far", 1, 2), ("far", 2, 4), ("far", 3, 6)] + [
        ("exact", 0.1, 0.1),
        ("off", 0.1, 0.2),
    ] * 3
    df = create_small_dataframe(spark, rows, "grp string, y double, p double")
    actual = collect_by_key(metrics.regression_metrics(df, "y", "p", ["grp"]), "grp")
    assert (
        actual["far"].mae,
        actual["far"].r2,
        actual["far"].huber_loss,
    ) == pytest.approx((2, -6, 1.5))
    assert (actual["exact"].r2, actual["off"].r2) == (1, 0)


def test_histogram_expands_zero_width_range(spark):
    constant_residual_df = create_small_dataframe(
        spark, [(1, 3)] * 2, "y double, p double"
    )
    bins = sorted(metrics.residual_histogram(constant_residual_df, "y", "p").collect())
    assert (len(bins), bins[0].bin_start, bins[-1].bin_end, bins[30].n) == (
        60,
        1.5,
        2.5,
        2,
    )


@pytest.mark.usefixtures("any_scale")
def test_auc_ties_count_half_and_f1_ties_select_lowest_threshold(spark):
    rows = [("plain", *pair) for pair in zip([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])]
    rows += [
        ("zeros", 0, -0.0),
        ("zeros", 1, 0.0),
        ("no faults", 0, 2.0),
        ("no faults", 0, 1.0),
    ]
    counts_df = metrics.threshold_counts(
        create_small_dataframe(spark, rows, SCORES_SCHEMA), "label", "score", ["grp"]
    )
    summary_df = metrics.detector_summary(counts_df, ["grp"])
    assert {
        row.grp: (row.auc, row.threshold, row.best_f1) for row in summary_df.collect()
    } == {
        "plain": (0.75, 0.35, pytest.approx(0.8)),
        "zeros": (0.5, 0, pytest.approx(2 / 3)),
        "no faults": (None, 1, 0),
    }


def test_log_loss_is_numerically_stable_for_extreme_logits(spark):
    scores_df = create_small_dataframe(
        spark,
        [("", 0, 1000), ("", 1, -1e300), ("", 1, 1000), ("", 1, 0)],
        SCORES_SCHEMA,
    )
    losses = [
        row[0]
        for row in scores_df.select(metrics.log_loss("label", "score", 0.8)).collect()
    ]
    assert losses == pytest.approx([1000, 0.8e300, 0, 0.8 * math.log(2)])


def test_approximate_fault_auc_is_close_to_exact_daily_auc(spark, data_dir):
    estimates = collect_by_key(
        faults.fault_auc_approx(spark, data_dir), "model", "score_day"
    )
    exact = run_sql(faults_sql.EXACT_DAILY_ROC_AUC, data_dir).to_pylist()
    assert len(estimates) == len(exact)
    for model, day, n_positive, n_negative, auc in (row.values() for row in exact):
        assert tuple(estimates[model, day])[2:] == (
            n_positive,
            n_negative,
            auc and pytest.approx(auc, abs=0.0022),
        )


def test_approximate_auc_handles_many_ties_and_extreme_scores(spark):
    scores_df = spark.range(24_000).selectExpr(
        "int(id % 2) AS grp",
        "int(pmod(hash(id), 10) = 0) AS label",
        "pmod(hash(id, 1), 1000) + 200 * label AS raw",
        "IF(grp = 0, double(raw DIV 500), exp(raw / 2)) AS score",
    )
    estimates = collect_by_key(
        metrics.approximate_auc(scores_df, "label", "score", ["grp"]), "grp"
    )
    for name, group in scores_df.toPandas().groupby("grp"):
        assert estimates[name].auc == pytest.approx(
            pairwise_auc(group.label, group.score), abs=0.0022
        )


def test_policy_assigns_outcomes_and_computes_cost(spark):
    rows = [
        ("", 5, 10, 0),
        ("", 50, 50, 1),
        ("", 10, 20, math.inf),
        ("", 50, 50, math.nan),
    ]
    decisions_df = policy.with_decisions(
        create_small_dataframe(spark, rows, FORECASTS_SCHEMA), rul_threshold=10
    )
    assert [row.outcome for row in decisions_df.collect()] == [
        "timely",
        "early",
        "late",
        "wait",
    ]
    assert policy.decision_costs(decisions_df).first().cost == 3.25


def test_threshold_search_trials_are_in_bounds_and_match_brute_force_costs(
    spark, data_dir
):
    forecast_log = pd.DataFrame(
        read_stored_rows(data_dir, "rul_forecasts")
    ).drop_duplicates("forecast_id")
    forecast_log = forecast_log[
        np.isfinite(forecast_log[["true_rul", "pred_rul", "ae_error"]]).all(axis=1)
    ]
    all_trials = forecasts.replacement_threshold_search(spark, data_dir).toPandas()
    assert set(all_trials.experiment) == set(forecast_log.experiment)
    for name, rows in forecast_log.groupby("experiment"):
        trials = (
            all_trials[all_trials.experiment == name].set_index("trial_no").sort_index()
        )
        assert list(trials.index) == list(range(100))
        assert list(trials.index[trials.is_best]) == [trials.cost.idxmin()]
        bounds = np.array(
            [rows.true_rul.quantile([0.05, 0.4]), rows.ae_error.quantile([0.6, 0.99])]
        )
        thresholds = trials[["rul_threshold", "error_threshold"]].to_numpy()
        np.testing.assert_allclose(thresholds, thresholds.clip(*bounds.T))
        assert np.isclose(thresholds, bounds.mean(axis=1)).all(axis=1).any()
        for (rul_threshold, error_threshold), cost in zip(thresholds, trials.cost):
            is_replaced = (rows.pred_rul <= rul_threshold) | (
                rows.ae_error >= error_threshold
            )
            is_due = rows.true_rul <= rul_threshold
            assert cost == pytest.approx(
                np.where(is_replaced, 3 - is_due, 8 * is_due).mean()
            )


def test_threshold_search_supports_single_model_without_grouping(spark):
    df = create_small_dataframe(
        spark,
        [("only", rul, rul + rul % 7, 1 / (1 + rul)) for rul in range(60)],
        FORECASTS_SCHEMA,
    )
    grouped_df = policy.threshold_search(df, ["experiment"], waves=2).drop("experiment")
    assert sorted(policy.threshold_search(df, waves=2).collect()) == sorted(
        grouped_df.collect()
    )


def test_leaderboard_best_policy_requires_a_timely_replacement(spark, tmp_path):
    rows = [("flat", 0, 0, 1)] * 2 + [("blind", 1, 1, None), ("blind", 2, 2, None)]
    rows += [("fair", 10, 11, 1), ("fair", 30, 29, 2)]
    leaderboard_df = run_leaderboard(
        create_small_dataframe(spark, rows, FORECASTS_SCHEMA), str(tmp_path)
    )
    flags_df = leaderboard_df.select(
        "experiment", isnull("best_cost"), "is_best", "is_best_policy"
    )
    assert sorted(flags_df.collect()) == [
        ("blind", True, True, False),
        ("fair", False, False, True),
        ("flat", False, False, False),
    ]
    assert len(read_csv_rows(tmp_path / "results")) == 3
    assert sorted(
        row["true_rul"] for row in read_csv_rows(tmp_path / "best_predictions")
    ) == ["1.0", "2.0"]
