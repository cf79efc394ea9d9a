"""Predict the remaining useful life (RUL) of cutting tools and select replacement thresholds."""

import itertools
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, desc, expr, lit

from gaugeworks.jobs.feature_cache import FeatureCache
from gaugeworks.jobs.tool_dataset import (
    ordered_runs,
    read_manifest,
    with_manifest_features,
)
from gaugeworks.models.life import (
    LifeModel,
    Preprocessing,
    fit_life_models,
    load_life_model,
    predict_all,
    save_life_model,
)
from gaugeworks.models.settings import (
    DEFAULT_TRAINING_CONFIG,
    ROBUST,
    ROBUST_WEIGHT_DECAY,
    LifeModelConfig,
    Training,
)
from gaugeworks.models.window_set import WindowSet
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.dataset import apply_medians, build_dataset
from gaugeworks.operators.joins import shuffle_join
from gaugeworks.operators.metrics import regression_metrics
from gaugeworks.operators.policy import (
    DEFAULT_COSTS,
    Costs,
    experiment_table,
    threshold_search,
)
from gaugeworks.operators.ranking import mark_best
from gaugeworks.operators.signals import SAMPLE_LIMIT
from gaugeworks.operators.vectors import fit_scaling
from gaugeworks.operators.windows import (
    WINDOW_SIZE,
    sliding_windows,
    assign_window_splits,
)
from gaugeworks.sources.csv import write_reports
from gaugeworks.sources.files import read_folder
from gaugeworks.sources.storage import exists, read_bytes, write_bytes, write_table
from gaugeworks.sources.tables import read_table, table_path
from gaugeworks.workspace import materialize, run_concurrently

# Hyperparameter search space.
WINDOW_SIZES = (5, 10, 15, 20)
LATENT_SIZES = (16, 32, 64)
WEIGHT_DECAYS = (1e-6, 1e-3)

TRIALS = 50


@dataclass(frozen=True)
class LifeData:
    """Windows of standardised features, split by tool, with the preprocessing that produced them."""

    windows: WindowSet
    preprocessing: Preprocessing
    needed_sides: Sequence[str] = ("fit", "test")

    def usable_sizes(self, window_sizes: Sequence[int]) -> list[int]:
        """Return the sizes that yield windows in every required split. Raises ``ValueError`` if none do."""
        usable = [
            size
            for size in window_sizes
            if all(
                getattr(self.windows.counts[size], split) for split in self.needed_sides
            )
        ]
        if not usable:
            splits_text = " or ".join(self.needed_sides)
            sizes_text = " or ".join(map(str, window_sizes))
            raise ValueError(
                f"The {splits_text} tools give no window of {sizes_text} runs"
            )
        return usable

    def fit_and_save(
        self,
        configs: Mapping[str, LifeModelConfig],
        output_dir: str,
        training_config: Training = DEFAULT_TRAINING_CONFIG,
        previous_models: Sequence[LifeModel] = (),
    ) -> dict[str, LifeModel]:
        """Fit all configurations together and save each model in a subdirectory with its name."""
        models = dict(
            zip(
                configs,
                fit_life_models(
                    self.windows,
                    list(configs.values()),
                    training_config,
                    previous_models,
                ),
            )
        )
        for name, model in models.items():
            save_life_model(
                self.windows.blocks.sparkSession,
                f"{output_dir}/{name}",
                model,
                self.preprocessing,
            )
        return models

    def forecasts(self, models: Mapping[str, LifeModel], *splits: str) -> DataFrame:
        """Score the given splits with all models in one pass. ``pred_rul`` is ``pred_share`` times the tool's lifetime."""
        predictions = predict_all(self.windows, models, splits)
        return predictions.withColumnRenamed("rul", "true_rul").withColumn(
            "pred_rul", expr("pred_share * lifetime")
        )

    def test_forecasts(self, model: LifeModel) -> DataFrame:
        """Return one model's predictions for the test windows."""
        return self.forecasts({"model": model}, "test")

    def mean_lifetime(self, window_size: int) -> float:
        """Return the mean lifetime of the training tools that have a window of this size."""
        runs = self.windows.blocks.selectExpr("inline(runs)")
        return (
            runs.filter(f"step_no = {window_size} AND side_{window_size} <> 'test'")
            .agg(avg("lifetime"))
            .first()[0]
        )


def _build_split_columns(
    runs: DataFrame, window_sizes: Sequence[int], seed: int
) -> DataFrame:
    split_columns = (
        expr(f"max(side) FILTER (WHERE window_size = {size}) AS side_{size}")
        for size in window_sizes
    )
    return materialize(
        assign_window_splits(runs, window_sizes, seed)
        .groupBy("filename")
        .agg(*split_columns)
    )


def prepare_life_data(
    manifest: DataFrame,
    features: DataFrame,
    window_sizes: Sequence[int] = (WINDOW_SIZE,),
    seed: int = 42,
) -> LifeData:
    """Split by tool, impute and standardise features using training statistics, and build sliding windows."""
    spark = manifest.sparkSession
    runs, features = run_concurrently(
        spark, lambda: ordered_runs(manifest, seed), lambda: materialize(features)
    )
    dataset, splits = run_concurrently(
        spark,
        lambda: build_dataset(runs, features),
        lambda: _build_split_columns(runs, window_sizes, seed),
    )
    scaling = fit_scaling(dataset.runs.filter("side = 'train'"), "features")
    scaled = dataset.runs.withColumn("features", scaling.standardize("features"))
    windows = WindowSet.build(
        shuffle_join(scaled, splits, ["filename"], "left"),
        window_sizes,
        len(dataset.medians),
    )
    return LifeData(windows, Preprocessing(dataset.medians, scaling))


@dataclass(frozen=True)
class SearchResult:
    """Result of a hyperparameter search: the best configuration, one row per trial, and the fitted models."""

    best: LifeModelConfig
    trials: DataFrame
    models: list[LifeModel]


def sample_trial_settings(
    window_sizes: Sequence[int], n_trials: int, seed: int
) -> list[LifeModelConfig]:
    """Build trial configurations by cycling through (window size, latent size) pairs and sampling a weight decay.

    Trials with the same pair share one anomaly model.
    """
    rng = np.random.default_rng(seed)
    size_pairs = itertools.islice(
        itertools.cycle(itertools.product(window_sizes, LATENT_SIZES)), n_trials
    )
    weight_decays = np.exp(rng.uniform(*np.log(WEIGHT_DECAYS), n_trials)).tolist()
    return [
        replace(
            ROBUST,
            window_size=window_size,
            latent_size=latent_size,
            weight_decay=weight_decay,
        )
        for (window_size, latent_size), weight_decay in zip(size_pairs, weight_decays)
    ]


def save_settings(
    spark: SparkSession, model_dir: str, best_config: LifeModelConfig
) -> None:
    """Save the winner of a search as ``best_settings.json``."""
    write_bytes(
        spark,
        f"{model_dir}/best_settings.json",
        json.dumps(asdict(best_config), indent=1).encode(),
    )


def load_settings(spark: SparkSession, model_dir: str) -> LifeModelConfig:
    """Load the configuration written by :func:`save_settings`."""
    return LifeModelConfig(
        **json.loads(read_bytes(spark, f"{model_dir}/best_settings.json"))
    )


def tune_hyperparameters(
    data: LifeData,
    output_dir: str,
    training_config: Training = DEFAULT_TRAINING_CONFIG,
    trials: int = TRIALS,
) -> SearchResult:
    """Search hyperparameters on the training tools and save those with the lowest validation RMSE as JSON."""
    spark = data.windows.blocks.sparkSession
    configs = sample_trial_settings(
        data.usable_sizes(WINDOW_SIZES), trials, training_config.seed
    )
    models = fit_life_models(data.windows, configs, training_config)
    validation_rmses = [model.validation_rmse for model in models]
    best_trial = int(np.nanargmin(validation_rmses))
    save_settings(spark, output_dir, configs[best_trial])
    rows = [
        (
            trial,
            config.window_size,
            config.latent_size,
            config.weight_decay,
            data.windows.counts[config.window_size].training,
            rmse if math.isfinite(rmse) else None,
            trial == best_trial,
        )
        for trial, (config, rmse) in enumerate(zip(configs, validation_rmses))
    ]
    schema = (
        "trial_no int, window_size int, latent_size int, weight_decay double, n_windows bigint, "
        "validation_rmse double, is_best boolean"
    )
    return SearchResult(
        configs[best_trial], create_small_dataframe(spark, rows, schema), models
    )


def build_ablation_settings(
    window_size: int, best_config: LifeModelConfig
) -> dict[str, LifeModelConfig]:
    """Build five ablation configurations, each adding one technique to the previous one to isolate its effect."""
    tuned = replace(best_config, huber=False)
    huber = replace(tuned, huber=True, weight_decay=ROBUST_WEIGHT_DECAY)
    return {
        "baseline": LifeModelConfig(window_size),
        "anomaly": LifeModelConfig(window_size, anomaly=True),
        "tuned": tuned,
        "huber": huber,
        "attention": replace(huber, attention=True),
    }


def compare_experiments(
    data: LifeData, models: Mapping[str, LifeModel], costs: Costs = DEFAULT_COSTS
) -> tuple[DataFrame, DataFrame]:
    """Return test metrics per model, with thresholds for anomaly models, and the best model's predictions."""
    predictions = materialize(data.forecasts(models, "test").hint("rebalance"))
    experiments = create_small_dataframe(
        predictions.sparkSession,
        [
            (
                experiment_no,
                name,
                model.settings.anomaly,
                model.settings.huber,
                model.settings.window_size,
            )
            for experiment_no, (name, model) in enumerate(models.items(), 1)
        ],
        "experiment_no int, experiment string, use_ae_error boolean, use_huber boolean, window_size int",
    )
    has_ae_error = col("experiment").isin(
        [name for name, model in models.items() if model.settings.anomaly]
    )
    metrics = experiment_table(
        predictions,
        threshold_search(predictions.filter(has_ae_error), ["experiment"], costs=costs),
    )
    joined = experiments.join(metrics.withColumnRenamed("n", "n_test"), "experiment")
    results = materialize(
        joined.select("experiment_no", *joined.drop("experiment_no").columns)
    )
    results = mark_best(results, "experiment", [desc("r2"), "experiment_no"])
    best_experiment = results.filter("is_best").first().experiment
    columns = [
        "filename",
        "tool_key",
        "experiment",
        "window_size",
        "true_rul",
        "pred_rul",
        "ae_error",
    ]
    return results, predictions.filter(col("experiment") == best_experiment).select(
        columns
    )


def compare_lifetime_scales(data: LifeData, model: LifeModel) -> DataFrame:
    """Compute test metrics for two ways of converting the predicted RUL fraction to seconds.

    'true_lifetime' leaks the target and gives optimistic metrics. 'training_mean' uses the mean lifetime of the
    training tools, which is the only estimate available for a tool still in service.
    """
    mean_lifetime = lit(data.mean_lifetime(model.settings.window_size))
    scaled = (
        data.test_forecasts(model)
        .withColumn("typical", mean_lifetime)
        .selectExpr(
            "true_rul",
            "stack(2, 'true_lifetime', pred_rul, 'training_mean', pred_share * typical) AS (scale, pred_rul)",
        )
    )
    return regression_metrics(scaled, "true_rul", "pred_rul", ["scale"]).select(
        "scale", "n", "mae", "rmse", "r2"
    )


def read_signal_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the NPZ and HDF5 files under a directory, keyed by ``filename``."""
    return read_folder(spark, data_dir, "*.{npz,h5,hdf5}").withColumnRenamed(
        "filepath", "filename"
    )


def read_tool_data(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str,
    limit: int | None = SAMPLE_LIMIT,
    manifest_features: bool = False,
    buckets: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return the manifest and wide feature table for a data directory, extracting only uncached features.

    The directory holds either the ``milling_runs`` and ``run_signals`` tables, or ``filelist.csv`` and
    one NPZ or HDF5 file per run. Features use the first ``limit`` samples, or all samples if it is ``None``. With
    ``manifest_features``, extra numeric manifest columns are included as features. If ``buckets`` is set, the cache
    keeps a copy with that many buckets, which downstream jobs can join without shuffling it.
    """
    if exists(spark, f"{data_dir}/filelist.csv"):
        manifest_path = f"{data_dir}/filelist.csv"
        signals = read_signal_folder(spark, data_dir)
    else:
        manifest_path = table_path(data_dir, "milling_runs")
        signals = read_table(spark, data_dir, "run_signals")
    manifest = read_manifest(spark, manifest_path, with_extras=manifest_features)
    cache = FeatureCache(spark, cache_dir, limit)
    features = cache.fill(signals)
    return manifest, with_manifest_features(
        cache.colocated(buckets) if buckets else features, manifest
    )


def run_tool_life(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    window_size: int = WINDOW_SIZE,
    training_config: Training = DEFAULT_TRAINING_CONFIG,
    trials: int = TRIALS,
    costs: Costs = DEFAULT_COSTS,
    limit: int | None = SAMPLE_LIMIT,
    manifest_features: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Tune on the training tools, then fit five experiments and compare them on the held-out tools.

    Returns the experiment results and the best experiment's predictions. Both are written to ``model_dir`` as
    CSV, along with the trials, one model per experiment, and a feature cache for reruns.
    """
    manifest, features = read_tool_data(
        spark, data_dir, f"{model_dir}/feature_cache", limit, manifest_features
    )
    data = prepare_life_data(
        manifest, features, sorted({window_size, *WINDOW_SIZES}), training_config.seed
    )
    data.usable_sizes([window_size])
    search = tune_hyperparameters(data, model_dir, training_config, trials)
    models = data.fit_and_save(
        build_ablation_settings(window_size, search.best),
        model_dir,
        training_config,
        search.models,
    )
    results, predictions = compare_experiments(data, models, costs)
    write_reports(
        model_dir,
        trials=search.trials,
        experiment_results=results,
        best_predictions=predictions,
    )
    return results, predictions


def save_policy(spark: SparkSession, model_dir: str, policy: dict) -> None:
    """Save a model's replacement policy (decision thresholds and assumptions) as ``policy.json``."""
    write_bytes(
        spark, f"{model_dir}/policy.json", json.dumps(policy, indent=1).encode()
    )


def load_policy(spark: SparkSession, model_dir: str) -> dict:
    """Load the policy written by :func:`save_policy`."""
    return json.loads(read_bytes(spark, f"{model_dir}/policy.json"))


def score_runs(runs: DataFrame, features: DataFrame, model_dir: str) -> DataFrame:
    """Score the ordered runs that end a window, using a saved model and its preprocessing.

    Requires no fitting or known lifetime, so it also works for tools still in service.
    """
    model, preprocessing = load_life_model(runs.sparkSession, model_dir)
    imputed = apply_medians(runs, features, preprocessing.medians).runs.drop("measured")
    scaled = imputed.withColumn(
        "features", preprocessing.scaling.standardize("features")
    )
    return model.predict(sliding_windows(scaled, size=model.settings.window_size))


def score_fleet(
    manifest: DataFrame, features: DataFrame, model_dir: str, output_path: str
) -> DataFrame:
    """Score every window of every tool with a saved model, and write the scores."""
    runs = ordered_runs(manifest).selectExpr(
        "filename", "tool_key", "c", "step_no", "step_no = n_runs AS is_latest"
    )
    scores = score_runs(runs, features, model_dir)
    return write_table(
        scores.select("filename", "tool_key", "c", "pred_share", "is_latest"),
        output_path,
    )
