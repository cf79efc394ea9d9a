"""Run a job on your own files, or a named query on a folder of the standard tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.jobs import (
    defect_regions,
    delivery,
    fan_sound,
    fault_diagnosis,
    flow_quality,
    image_anomaly,
    spectrum_anomaly,
    tool_advice,
    tool_boosting,
    tool_cross_validation,
    tool_dataset,
    tool_life,
    tool_validation,
    tree_search,
)
from gaugeworks.jobs.feature_cache import FeatureCache
from gaugeworks.models.boosting import DEFAULT_BOOSTING_PARAMS, BoostedModel, Boosting
from gaugeworks.models.fault import EPOCHS
from gaugeworks.models.importance import SHUFFLES
from gaugeworks.models.life import MODEL_FAMILIES
from gaugeworks.models.settings import DEFAULT_TRAINING_CONFIG, Training
from gaugeworks.operators.images import photo_catalog
from gaugeworks.operators.policy import DEFAULT_COSTS, Costs
from gaugeworks.operators.runs import profile_runs
from gaugeworks.operators.signals import SAMPLE_LIMIT, unpivot_features
from gaugeworks.operators.sound import label_by_folder
from gaugeworks.operators.windows import WINDOW_SIZE
from gaugeworks.plans import (
    fans,
    faults,
    flows,
    forecasts,
    images,
    life,
    runs,
    signals,
    streams,
    windows,
)
from gaugeworks.session import build_session
from gaugeworks.sources.files import read_folder
from gaugeworks.sources.storage import write_table
from gaugeworks.sources.tables import read_table, stream_table, table_path
from gaugeworks.streaming import rule_table, tools
from gaugeworks.streaming.catalog import STREAMS
from gaugeworks.streaming.sinks import StreamJob

QUERIES = {
    name: function
    for module in (
        flows,
        runs,
        signals,
        windows,
        life,
        forecasts,
        faults,
        fans,
        images,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def clean_flow_log(
    spark: SparkSession, log: str, clean_output: str, model_output: str
) -> DataFrame:
    """Write cleaned and model-ready tables from a flow log (CSV or Parquet), and show the stage report."""
    return flow_quality.run_flow_quality(spark, log, clean_output, model_output).report


def clean_flow_exports(
    spark: SparkSession, exports: str, clean_output: str, model_output: str
) -> DataFrame:
    """Clean each CSV export under a folder using its own schema, and show a summary per file."""
    return flow_quality.run_export_cleaning(
        read_folder(spark, exports, "*.csv"), clean_output, model_output
    )


def build_tool_dataset(
    spark: SparkSession, data_dir: str, output: str, buckets: int = 0
) -> DataFrame:
    """Join a run manifest with signal features into the modelling table, and show the manifest's profile."""
    manifest, features = tool_life.read_tool_data(
        spark, data_dir, f"{output}/feature_cache", buckets=buckets
    )
    tool_dataset.run_tool_dataset(manifest, features, output)
    return profile_runs(manifest)


def train_tool_life(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    window: int = WINDOW_SIZE,
    family: str = DEFAULT_TRAINING_CONFIG.family,
    anomaly_epochs: int = DEFAULT_TRAINING_CONFIG.anomaly_epochs,
    regressor_epochs: int = DEFAULT_TRAINING_CONFIG.regressor_epochs,
    trials: int = tool_life.TRIALS,
    seed: int = DEFAULT_TRAINING_CONFIG.seed,
    action_cost: float = DEFAULT_COSTS.action,
    early_cost: float = DEFAULT_COSTS.early,
    late_cost: float = DEFAULT_COSTS.late,
    sample_limit: int = SAMPLE_LIMIT,
    manifest_features: bool = False,
) -> DataFrame:
    """Tune, fit and save five remaining-life models (family 'linear' or 'recurrent'), and show their results."""
    config = Training(family, anomaly_epochs, regressor_epochs, seed)
    costs = Costs(action_cost, early_cost, late_cost)
    results, _ = tool_life.run_tool_life(
        spark,
        data_dir,
        model_dir,
        window,
        config,
        trials,
        costs,
        sample_limit or None,
        manifest_features,
    )
    return results.orderBy("experiment_no")


def validate_tool_life(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    seed: int = DEFAULT_TRAINING_CONFIG.seed,
    action_cost: float = DEFAULT_COSTS.action,
    early_cost: float = DEFAULT_COSTS.early,
    late_cost: float = DEFAULT_COSTS.late,
    sample_limit: int = SAMPLE_LIMIT,
    manifest_features: bool = False,
) -> DataFrame:
    """Select hyperparameters, best model and thresholds on validation tools, and show all five models' test results."""
    costs = Costs(action_cost, early_cost, late_cost)
    results, _ = tool_validation.run_validated_tool_life(
        spark, data_dir, model_dir, seed, costs, sample_limit or None, manifest_features
    )
    return results.orderBy("side", "experiment")


def cross_validate_tool_life(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    folds: int = tool_cross_validation.NUM_FOLDS,
    trials: int = tool_life.TRIALS,
    seed: int = DEFAULT_TRAINING_CONFIG.seed,
    buckets: int = 0,
) -> DataFrame:
    """Tune hyperparameters on folds grouped by tool, save the best model as experiment 'best', and show the trials."""
    manifest, features = tool_life.read_tool_data(
        spark, data_dir, f"{model_dir}/feature_cache", buckets=buckets
    )
    runs_with_folds = tool_cross_validation.assign_folds(manifest, folds, seed)
    search = tool_cross_validation.cross_validate(
        runs_with_folds, features, model_dir, folds, trials, seed
    )
    data = tool_life.prepare_life_data(
        manifest, features, [search.best.window_size], seed
    )
    data.fit_and_save({"best": search.best}, model_dir, Training(seed=seed))
    return search.trials.orderBy("mean_rmse")


def boost_tool_life(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    window: int = WINDOW_SIZE,
    max_trees: int = DEFAULT_BOOSTING_PARAMS.max_trees,
    depth: int = DEFAULT_BOOSTING_PARAMS.depth,
    step: float = DEFAULT_BOOSTING_PARAMS.step,
    seed: int = DEFAULT_BOOSTING_PARAMS.seed,
    buckets: int = 0,
) -> DataFrame:
    """Fit and save boosted trees with early stopping on validation tools, and show their accuracy on test tools."""
    manifest, features = tool_life.read_tool_data(
        spark, data_dir, f"{model_dir}/feature_cache", buckets=buckets
    )
    runs_with_splits = tool_validation.split_train_validation_test(manifest, seed)
    params = Boosting(window, max_trees, depth, step, seed=seed)
    accuracy, _ = tool_boosting.boost_tool_life(
        runs_with_splits, features, model_dir, params
    )
    return accuracy


def rank_channels(
    spark: SparkSession, data_dir: str, output: str, shuffles: int = SHUFFLES
) -> DataFrame:
    """Rank signal channels by permutation importance for boosted-tree life predictions on held-out tools."""
    manifest, features = tool_life.read_tool_data(
        spark, data_dir, f"{output}/feature_cache"
    )
    runs_with_splits = tool_validation.split_train_validation_test(manifest)
    importances = tool_boosting.rank_channels(
        runs_with_splits, features, output, shuffles=shuffles
    )
    return importances.orderBy("rmse_increase", ascending=False)


def cross_validate_trees(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    folds: int = tool_cross_validation.NUM_FOLDS,
    buckets: int = 0,
) -> DataFrame:
    """Tune the depth and number of boosted trees on folds grouped by tool, save the best model, and show the trials."""
    manifest, features = tool_life.read_tool_data(
        spark, data_dir, f"{model_dir}/feature_cache", buckets=buckets
    )
    runs_with_folds = tool_cross_validation.assign_folds(manifest, folds)
    return tree_search.cross_validate_trees(
        runs_with_folds, features, model_dir, folds=folds
    )


def score_boosted_life(
    spark: SparkSession, data_dir: str, model_dir: str, output: str
) -> DataFrame:
    """Predict each tool's remaining life with the saved boosted trees."""
    manifest, features = tool_life.read_tool_data(
        spark, data_dir, f"{model_dir}/feature_cache"
    )
    scores = BoostedModel.load(spark, f"{model_dir}/model").score(
        tool_dataset.ordered_runs(manifest), features
    )
    columns = "filename", "tool_key", "c", "pred_share", "step_no = n_runs AS is_latest"
    return write_table(scores.selectExpr(*columns), output).filter("is_latest")


def score_spectra(
    spark: SparkSession, data_dir: str, model_dir: str, output: str, saved: bool = False
) -> DataFrame:
    """Score windows on their full spectra with a new model or the --saved one, and show the most anomalous."""
    sorted_runs = tool_dataset.ordered_runs(
        tool_dataset.read_manifest(spark, table_path(data_dir, "milling_runs"))
    )
    samples = read_table(spark, data_dir, "run_signals")
    if saved:
        scores = spectrum_anomaly.SpectrumModel.load(spark, model_dir).score(
            sorted_runs, samples
        )
    else:
        scores = spectrum_anomaly.run_spectrum_anomaly(sorted_runs, samples, model_dir)
    return write_table(scores, output).orderBy("recon_error", ascending=False)


def scan_delivery(
    spark: SparkSession, folder: str, output: str, sample_limit: int = SAMPLE_LIMIT
) -> DataFrame:
    """Load signals from every file under a delivery folder, and show file counts by status."""
    return (
        delivery.scan_delivery(spark, folder, output, sample_limit or None)
        .groupBy("status")
        .count()
    )


def check_drift(
    spark: SparkSession,
    cache_dir: str,
    folder: str,
    output: str,
    sample_limit: int = SAMPLE_LIMIT,
) -> DataFrame:
    """Compare a delivery folder against a feature cache, and show the features with the largest drift."""
    baseline = unpivot_features(
        FeatureCache(spark, cache_dir, sample_limit or None).read().drop("origin")
    )
    drift = delivery.feature_drift(
        baseline, tool_life.read_signal_folder(spark, folder), sample_limit or None
    )
    return write_table(drift, output).orderBy("distance", ascending=False)


def score_tool_life(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    experiment: str,
    output: str,
    sample_limit: int = SAMPLE_LIMIT,
) -> DataFrame:
    """Predict each tool's remaining life with the given experiment's saved model."""
    cache_dir = f"{model_dir}/feature_cache"
    limit = sample_limit or None
    manifest, features = tool_life.read_tool_data(
        spark, data_dir, cache_dir, limit, manifest_features=True
    )
    return tool_life.score_fleet(
        manifest, features, f"{model_dir}/{experiment}", output
    ).filter("is_latest")


def train_tool_advisor(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    action_cost: float = DEFAULT_COSTS.action,
    early_cost: float = DEFAULT_COSTS.early,
    late_cost: float = DEFAULT_COSTS.late,
    sample_limit: int = SAMPLE_LIMIT,
) -> DataFrame:
    """Train and save a remaining-life model with minimum-cost replacement thresholds, and show the manifest profile."""
    manifest, features = tool_life.read_tool_data(
        spark, data_dir, f"{model_dir}/feature_cache", sample_limit or None
    )
    tool_advice.train_advisor(
        manifest, features, model_dir, Costs(action_cost, early_cost, late_cost)
    )
    return profile_runs(manifest)


def advise_on_tools(
    spark: SparkSession,
    model_dir: str,
    manifest: str,
    cache_dir: str,
    delivery: str,
    output: str,
    sample_limit: int = SAMPLE_LIMIT,
) -> DataFrame:
    """Recommend whether to replace or keep the tool for each signal file in a delivery folder."""
    cache = FeatureCache(spark, cache_dir, sample_limit or None)
    files = tool_life.read_signal_folder(spark, delivery)
    return tool_advice.advise(
        model_dir, tool_dataset.read_manifest(spark, manifest), cache, files, output
    )


def train_fan_sound(
    spark: SparkSession, normal_dir: str, faulty_dir: str, output: str
) -> DataFrame:
    """Compare four classifiers on two folders of WAV recordings, and save the best."""
    return fan_sound.run_fan_sound(
        fan_sound.read_labelled_folders(spark, normal_dir, faulty_dir), output
    )


def score_fan_sound(
    spark: SparkSession, recordings: str, model_dir: str, output: str
) -> DataFrame:
    """Classify every recording under a folder with the saved model."""
    features = fan_sound.extract_features(
        label_by_folder(read_folder(spark, recordings)), output
    )
    return fan_sound.classify_recordings(
        features, f"{model_dir}/model", f"{output}/verdicts"
    )


def diagnose_faults(
    spark: SparkSession,
    vectors: str,
    output: str,
    sensors: int = fault_diagnosis.NUM_SENSORS,
    epochs: int = EPOCHS,
    seed: int = 42,
) -> DataFrame:
    """Train and evaluate the fault classifier on a Parquet table of sensor vectors, and show its metrics."""
    fault_diagnosis.run_fault_diagnosis(
        spark.read.parquet(vectors), output, epochs, seed, sensors
    )
    return spark.read.csv(f"{output}/metrics", header=True)


def inspect_images(
    spark: SparkSession, image_root: str, output: str, variants: int = 1, seed: int = 42
) -> DataFrame:
    """Train anomaly models on <category>/train/good, and score the photos under <category>/test."""
    files = read_folder(spark, image_root, "*.png")
    return image_anomaly.run_image_anomaly(files, output, variants=variants, seed=seed)


def inspect_patches(
    spark: SparkSession, image_root: str, output: str, variants: int = 0, seed: int = 42
) -> DataFrame:
    """Run a patch-based version of inspect-images, suited to textures and unaligned parts."""
    files = read_folder(spark, image_root, "*.png")
    return image_anomaly.run_patch_anomaly(files, output, variants=variants, seed=seed)


def judge_photos(
    spark: SparkSession, photos: str, model_dir: str, output: str
) -> DataFrame:
    """Score the unlabelled photos under <category>/ with the models and thresholds saved by an inspect command."""
    return image_anomaly.score_photos(
        read_folder(spark, photos, "*.png"), model_dir, output
    )


def learn_defect_limits(
    spark: SparkSession,
    image_root: str,
    output: str,
    false_alarms: float = defect_regions.FALSE_ALARM_RATE,
) -> DataFrame:
    """Fit patch models and error thresholds on defect-free photos only, and locate defects under <category>/test."""
    return defect_regions.run_defect_regions(
        read_folder(spark, image_root, "*.png"), output, false_alarms
    )


def locate_defects(
    spark: SparkSession, photos: str, model_dir: str, output: str
) -> DataFrame:
    """Find defect bounding boxes in unlabelled photos under <category>/, using the output of learn-defect-limits."""
    locator = defect_regions.DefectLocator.load(spark, model_dir)
    return write_table(
        locator.locate(photo_catalog(read_folder(spark, photos, "*.png"))), output
    )


def _follow(job: StreamJob, every: str) -> DataFrame:
    job.start(every).awaitTermination()
    return job.read(next(iter(job.tables)))


def watch(
    spark: SparkSession, stream: str, data_dir: str, output: str, every: str = ""
) -> DataFrame:
    """Run or resume a streaming job until all available data is processed, or indefinitely with --every '1 minute'."""
    table, build_job = STREAMS[stream]
    return _follow(build_job(stream_table(spark, data_dir, table), output), every)


def watch_delivery(
    spark: SparkSession,
    folder: str,
    output: str,
    every: str = "",
    sample_limit: int = SAMPLE_LIMIT,
    features: bool = False,
) -> DataFrame:
    """Stream files from a delivery folder into a signal table, or into a feature table with --features."""
    build_job = tools.delivered_features if features else tools.delivered_signals
    return _follow(build_job(spark, folder, output, sample_limit or None), every)


def watch_alert_rules(
    spark: SparkSession, data_dir: str, rules: str, output: str, every: str = ""
) -> DataFrame:
    """Match arriving log lines against a rule table, which add-alert-rule may change meanwhile."""
    return _follow(
        rule_table.rule_table_alerts(
            stream_table(spark, data_dir, "device_logs"), rules, output
        ),
        every,
    )


def add_alert_rule(
    spark: SparkSession, rules: str, rule_name: str, pattern: str, since: str = ""
) -> DataFrame:
    """Add or replace a rule, effective now or --since an ISO time, and show the table. An empty pattern disables it."""
    active_from = (
        datetime.fromisoformat(since).astimezone(UTC) if since else datetime.now(UTC)
    )
    rule_table.add_rules(spark, rules, {rule_name: pattern or None}, active_from)
    return rule_table.read_rules(spark, rules).orderBy("rule_name", "active_from")


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> DataFrame:
    """Run a named query on a folder of the standard tables, and optionally write its result as Parquet."""
    result = QUERIES[name](spark, data_dir)
    return write_table(result, output) if output else result


COMMANDS: tuple[Callable[..., DataFrame], ...] = (
    clean_flow_log,
    clean_flow_exports,
    build_tool_dataset,
    train_tool_life,
    validate_tool_life,
    cross_validate_tool_life,
    score_tool_life,
    boost_tool_life,
    rank_channels,
    cross_validate_trees,
    score_boosted_life,
    score_spectra,
    scan_delivery,
    check_drift,
    train_tool_advisor,
    advise_on_tools,
    train_fan_sound,
    score_fan_sound,
    diagnose_faults,
    inspect_images,
    inspect_patches,
    judge_photos,
    learn_defect_limits,
    locate_defects,
    watch,
    watch_delivery,
    watch_alert_rules,
    add_alert_rule,
    query,
)
_ARGUMENT_CHOICES = {"name": QUERIES, "stream": STREAMS, "family": MODEL_FAMILIES}


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function. Parameters with defaults become options."""
    parser = argparse.ArgumentParser("gaugeworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            option = f"--{name.replace('_', '-')}"
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(
                    name, metavar=name, choices=_ARGUMENT_CHOICES.get(name)
                )
            elif default is False:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option,
                    type=type(default),
                    default=default,
                    choices=_ARGUMENT_CHOICES.get(name),
                )
    subparsers.add_parser(
        "list-queries", help="Show what each named query computes."
    ).set_defaults(command=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = vars(_build_parser().parse_args(argv))
    if command := args.pop("command"):
        logging.basicConfig(format="%(levelname)s %(message)s")
        logging.getLogger("gaugeworks").setLevel(logging.INFO)
        command(SparkSession.getActiveSession() or build_session(), **args).show(
            truncate=60
        )
    else:
        for name, function in QUERIES.items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
