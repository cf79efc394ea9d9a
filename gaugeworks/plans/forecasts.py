"""Accuracy and replacement policy queries on the remaining useful life (RUL) forecast log (``rul_forecasts``)."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions.numeric import finite_or_null, is_finite
from gaugeworks.jobs.leaderboard import run_leaderboard
from gaugeworks.operators import policy
from gaugeworks.operators.cleaning import drop_duplicate_rows
from gaugeworks.operators.metrics import regression_metrics, residual_histogram
from gaugeworks.operators.ranking import with_rank
from gaugeworks.sources.tables import read_table
from gaugeworks.workspace import materialize, new_scratch_path

_GROUP_COLS = ["experiment"]


def _read_valid_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the forecasts with finite true and predicted RUL."""
    forecasts_df = read_table(spark, data_dir, "rul_forecasts").filter(
        is_finite("true_rul") & is_finite("pred_rul")
    )
    return drop_duplicate_rows(
        forecasts_df.drop("issued_at").withColumn(
            "ae_error", finite_or_null("ae_error")
        ),
        "forecast_id",
    )


def rul_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for each model's forecasts."""
    return regression_metrics(
        _read_valid_forecasts(spark, data_dir), "true_rul", "pred_rul", _GROUP_COLS
    )


def rul_ranked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's forecasts by true RUL for the predicted vs. actual curve."""
    ranked_df = with_rank(
        materialize(_read_valid_forecasts(spark, data_dir)),
        ["true_rul", "forecast_id"],
        _GROUP_COLS,
    )
    return ranked_df.select(
        "forecast_id", "experiment", "rank_no", "true_rul", "pred_rul", "ae_error"
    )


def rul_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each model's residuals with 60 equal-width bins."""
    return residual_histogram(
        materialize(_read_valid_forecasts(spark, data_dir)),
        "true_rul",
        "pred_rul",
        _GROUP_COLS,
    )


def rul_error_by_life_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's forecast error and anomaly error by tool life stage."""
    return policy.error_by_life_stage(
        materialize(_read_valid_forecasts(spark, data_dir)), _GROUP_COLS
    )


def rul_experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export a leaderboard of model accuracy and lowest-cost thresholds, flagging the best models."""
    return run_leaderboard(
        materialize(_read_valid_forecasts(spark, data_dir)),
        new_scratch_path(spark, "leaderboard"),
    )


def replacement_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each forecast's outcome as a timely, early or late replacement, or a correct decision to wait."""
    decisions = policy.with_decisions(_read_valid_forecasts(spark, data_dir))
    return decisions.select(
        "forecast_id", "experiment", "tool_serial", "replaced", "outcome"
    )


def replacement_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome counts and mean cost of the default replacement policy for each model."""
    return policy.decision_costs(
        policy.with_decisions(_read_valid_forecasts(spark, data_dir)), _GROUP_COLS
    )


def replacement_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a 10 by 10 grid of threshold pairs for each model and flag the lowest-cost pair."""
    return policy.threshold_grid(
        materialize(_read_valid_forecasts(spark, data_dir)), _GROUP_COLS
    )


def replacement_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 100 adaptive search trials per model to find its lowest-cost threshold pair."""
    return policy.threshold_search(
        materialize(_read_valid_forecasts(spark, data_dir)), _GROUP_COLS
    )
