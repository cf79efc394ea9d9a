"""Rank the models in a forecast log by accuracy and by replacement policy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from gaugeworks.operators.joins import filter_by_entities
from gaugeworks.operators.policy import experiment_table, threshold_grid
from gaugeworks.operators.ranking import mark_best
from gaugeworks.sources.csv import write_csv
from gaugeworks.workspace import materialize


def run_leaderboard(forecasts: DataFrame, output_dir: str) -> DataFrame:
    """Write and return one row per experiment, and write the most accurate experiment's forecasts.

    ``is_best`` flags the highest R-squared. ``is_best_policy`` does the same among experiments with a non-null,
    nonzero cost-minimizing RUL threshold, since a threshold of 0 never replaces a tool before it fails.
    """
    results = materialize(
        experiment_table(forecasts, threshold_grid(forecasts, ["experiment"])).drop("n")
    )
    order_by = [desc("r2"), "experiment"]
    results = mark_best(results, "experiment", order_by)
    results = mark_best(
        results,
        "experiment",
        order_by,
        "is_best_policy",
        eligible=col("rul_threshold") != 0,
    )
    write_csv(results, f"{output_dir}/results")
    best_forecasts = filter_by_entities(
        forecasts, results.filter("is_best").select("experiment")
    )
    write_csv(
        best_forecasts.select("true_rul", "pred_rul", "ae_error"),
        f"{output_dir}/best_predictions",
    )
    return results
