"""Compare tool life models without leakage: select on validation tools and use test tools only for evaluation.

A tool's overlapping windows are near-duplicates, so whole tools are held out. Shorter windows also cover a
tool's earliest runs, so models are evaluated only on the runs that end a window for all of them.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr

from gaugeworks.jobs.tool_dataset import ordered_runs
from gaugeworks.jobs.tool_life import (
    TRIALS,
    WINDOW_SIZES,
    LifeData,
    build_ablation_settings,
    read_tool_data,
    save_policy,
    tune_hyperparameters,
)
from gaugeworks.models.life import Preprocessing
from gaugeworks.models.settings import DEFAULT_TRAINING_CONFIG, Training
from gaugeworks.models.window_set import WindowSet
from gaugeworks.operators.dataset import apply_medians, build_dataset
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.metrics import regression_metrics
from gaugeworks.operators.policy import (
    DEFAULT_COSTS,
    Costs,
    threshold_search,
    with_decisions,
)
from gaugeworks.operators.signals import SAMPLE_LIMIT
from gaugeworks.operators.splits import split_random
from gaugeworks.operators.vectors import fit_scaling
from gaugeworks.operators.windows import WINDOW_SIZE
from gaugeworks.sources.csv import write_reports
from gaugeworks.workspace import materialize, run_concurrently

SPLITS = ("fit", "validation", "test")


def split_train_validation_test(manifest: DataFrame, seed: int = 42) -> DataFrame:
    """Split ordered runs into 'fit', 'validation' (20% of the training tools with a full window) and 'test'."""
    runs = ordered_runs(manifest, seed)
    train_tools = runs.filter(f"side = 'train' AND step_no = {WINDOW_SIZE}").select(
        "tool_key"
    )
    tool_splits = split_random(
        train_tools, "tool_key", seed=seed + 1
    ).withColumnRenamed("side", "drawn")
    split = expr("IF(side = 'test', side, coalesce(drawn, 'fit'))")
    return (
        join_lookup(runs, tool_splits, ["tool_key"], "left")
        .withColumn("side", split)
        .drop("drawn")
    )


def prepare_splits(
    runs: DataFrame, features: DataFrame, window_sizes: Sequence[int]
) -> LifeData:
    """Build windows for all splits, fitting feature selection, imputation and scaling on the 'fit' split only."""
    train_dataset = build_dataset(runs.filter("side = 'fit'"), features)
    scaling = fit_scaling(train_dataset.runs, "features")
    split_columns = {
        f"side_{size}": expr(f"IF(step_no >= {size}, side, NULL)")
        for size in window_sizes
    }
    imputed = apply_medians(runs, features, train_dataset.medians).runs
    scaled = imputed.withColumns(
        split_columns | {"features": scaling.standardize("features")}
    )
    windows = WindowSet.build(scaled, window_sizes, len(train_dataset.medians))
    return LifeData(windows, Preprocessing(train_dataset.medians, scaling), SPLITS)


def tune_and_compare_experiments(
    runs: DataFrame,
    features: DataFrame,
    output_dir: str,
    training_config: Training = DEFAULT_TRAINING_CONFIG,
    costs: Costs = DEFAULT_COSTS,
    trials: int = TRIALS,
) -> tuple[DataFrame, DataFrame]:
    """Tune and fit five experiments on the runs from :func:`split_train_validation_test`, and select the best.

    Returns the metrics, thresholds and cost per experiment and split, and the underlying predictions. ``is_best``
    marks the highest validation R-squared. Writes the metrics, trials, models and policies to ``output_dir``.
    """
    data = prepare_splits(runs, features, WINDOW_SIZES)
    data.usable_sizes([WINDOW_SIZE])

    def with_common_validation_runs(window_sizes: Sequence[int]) -> LifeData:
        return replace(data, windows=data.windows.validating_from(max(window_sizes)))

    search = tune_hyperparameters(
        with_common_validation_runs(data.usable_sizes(WINDOW_SIZES)),
        output_dir,
        training_config,
        trials,
    )
    configs = build_ablation_settings(WINDOW_SIZE, search.best)
    window_sizes = [config.window_size for config in configs.values()]
    models = with_common_validation_runs(window_sizes).fit_and_save(
        configs, output_dir, training_config, search.models
    )
    predictions = materialize(
        data.forecasts(models, "validation", "test").filter(
            f"step_no >= {max(window_sizes)}"
        )
    )

    has_ae_error = col("experiment").isin(
        [name for name, config in configs.items() if config.anomaly]
    )
    validation_predictions = predictions.filter("side = 'validation'").filter(
        has_ae_error
    )
    policies, metrics = run_concurrently(
        runs.sparkSession,
        lambda: materialize(
            threshold_search(
                validation_predictions, ["experiment"], costs=costs
            ).filter("is_best")
        ),
        lambda: materialize(
            regression_metrics(
                predictions, "true_rul", "pred_rul", ["experiment", "side"]
            )
        ),
    )
    policies = policies.select("experiment", "rul_threshold", "error_threshold")
    for policy in policies.collect():
        save_policy(
            runs.sparkSession, f"{output_dir}/{policy.experiment}", policy.asDict()
        )
    validation_r2 = dict(
        metrics.filter("side = 'validation'").select("experiment", "r2").collect()
    )
    is_best = (col("experiment") == max(configs, key=validation_r2.get)).alias(
        "is_best"
    )

    with_policy = join_lookup(predictions, policies, ["experiment"])
    decisions = with_decisions(
        with_policy, col("rul_threshold"), col("error_threshold")
    )
    mean_cost = avg(costs.of(col("replaced"), col("needed"))).alias("cost")
    policy_costs = decisions.groupBy(*policies.columns, "side").agg(mean_cost)
    report_metrics = metrics.select("experiment", "side", "n", "mae", "rmse", "r2")
    results = join_lookup(
        report_metrics, policy_costs, ["experiment", "side"], "left"
    ).select("*", is_best)
    write_reports(output_dir, trials=search.trials, experiment_results=results)
    columns = [
        "experiment",
        "filename",
        "tool_key",
        "side",
        "window_size",
        "true_rul",
        "pred_rul",
        "ae_error",
    ]
    return results, predictions.select(*columns, is_best)


def run_validated_tool_life(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    seed: int = 42,
    costs: Costs = DEFAULT_COSTS,
    limit: int | None = SAMPLE_LIMIT,
    manifest_features: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Load ``data_dir`` with :func:`read_tool_data`, split it, and run :func:`tune_and_compare_experiments`."""
    manifest, features = read_tool_data(
        spark, data_dir, f"{model_dir}/feature_cache", limit, manifest_features
    )
    return tune_and_compare_experiments(
        split_train_validation_test(manifest, seed),
        features,
        model_dir,
        Training(seed=seed),
        costs,
    )
