"""Tune life model hyperparameters with k-fold cross-validation grouped by tool.

A single validation split can favour a configuration by chance. Holding out each training tool once gives every trial
a mean error and a standard deviation. Folds are fitted concurrently, and all trials within a fold share the same few
passes over the data.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_pop

from gaugeworks.jobs.tool_dataset import ordered_runs
from gaugeworks.jobs.tool_life import (
    LATENT_SIZES,
    TRIALS,
    WINDOW_SIZES,
    sample_trial_settings,
    save_settings,
)
from gaugeworks.jobs.tool_validation import prepare_splits
from gaugeworks.models.life import fit_life_models, predict_all
from gaugeworks.models.settings import LifeModelConfig, Training
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.joins import join_lookup, broadcast_join, shuffle_join
from gaugeworks.operators.ranking import mark_best
from gaugeworks.operators.splits import split_into_folds
from gaugeworks.operators.windows import WINDOW_SIZE
from gaugeworks.sources.csv import write_reports
from gaugeworks.workspace import materialize, materialize_with_metrics, run_concurrently

NUM_FOLDS = 3

# Candidate widths for the regressor's hidden layer.
CAPACITIES = (8, 32, 128)

_SETTINGS_SCHEMA = (
    "trial_no int, window_size int, latent_size int, weight_decay double, capacity int"
)


@dataclass(frozen=True)
class CrossValidationResult:
    """The best configuration, with metrics per trial and per (trial, tool) pair."""

    best: LifeModelConfig
    trials: DataFrame
    by_tool: DataFrame


def assign_folds(
    manifest: DataFrame, folds: int = NUM_FOLDS, seed: int = 42
) -> DataFrame:
    """Assign a ``fold`` to each training tool with at least one full window, and return those tools' ordered runs."""
    runs = ordered_runs(manifest, seed)
    tools = runs.filter(f"side = 'train' AND step_no = {WINDOW_SIZE}").select(
        "tool_key"
    )
    return join_lookup(
        runs, split_into_folds(tools, "tool_key", folds, seed + 2), ["tool_key"]
    )


def _build_trial_settings(
    window_sizes: Sequence[int], trials: int, seed: int
) -> list[LifeModelConfig]:
    """Build trial configurations, cycling to the next capacity each time a (window size, latent size) pair repeats."""
    num_pairs = len(window_sizes) * len(LATENT_SIZES)
    return [
        replace(
            config,
            huber=False,
            capacity=CAPACITIES[sum(divmod(trial, num_pairs)) % len(CAPACITIES)],
        )
        for trial, config in enumerate(
            sample_trial_settings(window_sizes, trials, seed)
        )
    ]


def _compute_fold_errors(
    runs: DataFrame,
    features: DataFrame,
    designs: Sequence[LifeModelConfig],
    seed: int,
    fold: int,
) -> DataFrame:
    """Train with ``fold`` held out and return its sum of squared errors per trial and tool."""
    window_sizes = sorted({config.window_size for config in designs})
    data = prepare_splits(
        runs.withColumn("side", expr(f"IF(fold = {fold}, 'test', 'fit')")),
        features,
        window_sizes,
    )
    models = fit_life_models(data.windows, designs, Training(seed=seed))
    eval_windows = data.windows.validating_from(window_sizes[-1], "test")
    scored = predict_all(
        eval_windows,
        {str(trial): model for trial, model in enumerate(models)},
        ["test"],
    )
    by_tool = scored.groupBy(
        col("experiment").cast("int").alias("trial_no"), "tool_key"
    )
    sum_squared_errors = F.sum((col("pred_share") - col("rul_share")) ** 2)
    return materialize(
        by_tool.agg(count("*").alias("n_scored"), sum_squared_errors.alias("squares"))
    )


def cross_validate(
    runs: DataFrame,
    features: DataFrame,
    output_dir: str,
    folds: int = NUM_FOLDS,
    trials: int = TRIALS,
    seed: int = 42,
) -> CrossValidationResult:
    """Search over window size, latent size, weight decay and capacity using the runs from :func:`assign_folds`.

    Errors are measured on the remaining life fraction, using only runs that end a window of every candidate size.
    Sizes that leave any fold without windows are skipped. ``mean_rmse`` and ``std_rmse`` summarize each trial across
    folds; the lowest mean is selected, with ties going to the earliest trial. Writes ``best_settings.json`` and the
    ``trials`` CSV to ``output_dir``.
    """
    spark = runs.sparkSession
    max_step_exprs = [
        expr(f"max(IF(fold = {fold}, step_no, 0))") for fold in range(folds)
    ]
    (runs, *max_steps), features = run_concurrently(
        spark,
        lambda: materialize_with_metrics(runs, *max_step_exprs),
        lambda: materialize(features),
    )
    if not all(max_steps):
        raise ValueError(
            f"Fewer than {folds} training tools give a window of {WINDOW_SIZE} runs"
        )
    configs = _build_trial_settings(
        [size for size in WINDOW_SIZES if size <= min(max_steps)], trials, seed
    )
    fold_tasks = (
        functools.partial(_compute_fold_errors, runs, features, configs, seed, fold)
        for fold in range(folds)
    )
    errors = functools.reduce(DataFrame.union, run_concurrently(spark, *fold_tasks))

    tools = runs.filter("step_no = 1").selectExpr(
        f"explode(sequence(0, {trials - 1})) AS trial_no", "tool_key", "fold"
    )
    by_tool = materialize(shuffle_join(tools, errors, ["trial_no", "tool_key"], "left"))
    by_fold = by_tool.groupBy("trial_no", "fold").agg(
        expr("sqrt(sum(squares) / sum(n_scored)) AS rmse")
    )
    by_trial = by_fold.groupBy("trial_no").agg(
        avg("rmse").alias("mean_rmse"), stddev_pop("rmse").alias("std_rmse")
    )
    config_rows = (
        (i, c.window_size, c.latent_size, c.weight_decay, c.capacity)
        for i, c in enumerate(configs)
    )
    config_df = create_small_dataframe(spark, config_rows, _SETTINGS_SCHEMA)
    results = mark_best(
        materialize(config_df.join(by_trial, "trial_no")),
        "trial_no",
        ["mean_rmse", "trial_no"],
    )

    best_config = configs[results.filter("is_best").first().trial_no]
    save_settings(spark, output_dir, best_config)
    write_reports(output_dir, trials=results)
    tool_results = broadcast_join(by_tool, results, ["trial_no"]).selectExpr(
        *tools.columns,
        *config_df.columns[1:],
        "coalesce(n_scored, 0) AS n_scored",
        "sqrt(squares / n_scored) AS tool_rmse",
        "mean_rmse",
        "std_rmse",
        "is_best",
    )
    return CrossValidationResult(best_config, results, tool_results)
