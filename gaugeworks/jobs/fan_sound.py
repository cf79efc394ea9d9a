"""Classify fans as normal or faulty from audio recordings."""

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
)

from gaugeworks.models.trees import (
    classify,
    decision_tree,
    fit_classifiers,
    random_forest,
)
from gaugeworks.operators.joins import shuffle_join
from gaugeworks.operators.metrics import classification_metrics
from gaugeworks.operators.ranking import mark_best
from gaugeworks.operators.sound import (
    SOUND_FEATURES,
    labelled_features,
    sound_features,
    union_labeled,
)
from gaugeworks.operators.splits import split_stratified
from gaugeworks.sources.audio import ingest_audio
from gaugeworks.sources.csv import read_written_csv, write_csv, write_reports
from gaugeworks.sources.files import read_folder, report_unreadable
from gaugeworks.sources.storage import (
    count_matches,
    read_bytes,
    write_bytes,
    write_table,
)
from gaugeworks.workspace import materialize, run_concurrently

# Columns of the three holdout outputs. Each also includes ``row_id`` and has the same row order.
_HOLDOUT_OUTPUT_COLUMNS = {
    "test_features": SOUND_FEATURES,
    "test_labels": ("label",),
    "test_filepaths": ("filepath",),
}


def tree_candidates() -> dict[str, Estimator]:
    """Return three candidate decision trees, ranging from shallow to deep and class-balanced."""
    return {
        "tree_depth3": decision_tree(3),
        "tree_depth5": decision_tree(5, min_leaf=2, balanced=True),
        "tree_depth7": decision_tree(7, min_leaf=2, balanced=True),
    }


def read_labelled_folders(
    spark: SparkSession, normal_dir: str, faulty_dir: str
) -> DataFrame:
    """Read recordings from both directories, non-recursively, as ``filepath``, ``label`` and ``content``."""

    def read_recordings(input_dir: str) -> DataFrame:
        files = read_folder(spark, input_dir).filter(~col("filepath").contains("/"))
        return files.select(
            concat(lit(input_dir.rstrip("/") + "/"), "filepath").alias("filepath"),
            "content",
        )

    return union_labeled(
        {0: read_recordings(normal_dir), 1: read_recordings(faulty_dir)}
    )


def extract_features(files: DataFrame, output_dir: str) -> DataFrame:
    """Extract and materialize audio features for each recording, reporting unreadable files in ``output_dir``."""
    features = materialize(sound_features(ingest_audio(files)))
    report_unreadable(features, f"{output_dir}/unreadable")
    return features


def split_clips(features: DataFrame) -> DataFrame:
    """Split labelled clips into 70% 'train' and 30% 'test' in the ``side`` column, stratified by label."""
    return materialize(
        split_stratified(labelled_features(features), "filepath", "label")
    )


def export_holdout(clips: DataFrame, output_dir: str) -> DataFrame:
    """Write the test features, labels and paths as three CSV outputs, then read them back and join them."""
    spark = clips.sparkSession
    test_df = materialize(
        clips.filter("side = 'test'").withColumn(
            "row_id", monotonically_increasing_id()
        )
    )
    outputs = {
        name: test_df.select("row_id", *columns)
        for name, columns in _HOLDOUT_OUTPUT_COLUMNS.items()
    }
    write_reports(output_dir, **outputs)
    features, labels, paths = (
        read_written_csv(spark, f"{output_dir}/{name}", df.schema)
        for name, df in outputs.items()
    )
    joined = shuffle_join(shuffle_join(paths, labels, ["row_id"]), features, ["row_id"])
    return joined.drop("row_id").withColumn("side", lit("test"))


def save_classifier(
    spark: SparkSession, model_dir: str, name: str, model: PipelineModel
) -> None:
    """Save a new classifier version, updating the ``current`` pointer only after the save succeeds."""
    version = f"{count_matches(spark, model_dir, '[0-9]*') + 1:04d}-{name}"
    model.save(f"{model_dir}/{version}")
    write_bytes(spark, f"{model_dir}/current", version.encode())


def load_classifier(spark: SparkSession, model_dir: str) -> tuple[str, PipelineModel]:
    """Load the current classifier version and return its name and model."""
    version = read_bytes(spark, f"{model_dir}/current").decode()
    return version.partition("-")[2], PipelineModel.load(f"{model_dir}/{version}")


def select_best_classifier(features: DataFrame, output_dir: str) -> DataFrame:
    """Evaluate three decision trees and a random forest on one split, and save the model with the highest F1.

    Ties go to the first candidate. Returns one row of metrics per model, and writes that comparison, the test set
    and the ``model`` to ``output_dir``.
    """
    spark = features.sparkSession
    clips = split_clips(features)
    train_df = clips.filter("side = 'train'")
    candidates = tree_candidates() | {"forest": random_forest()}
    models, _ = run_concurrently(
        spark,
        lambda: fit_classifiers(train_df, "filepath", SOUND_FEATURES, candidates),
        lambda: export_holdout(clips, output_dir),
    )
    metrics = classification_metrics(
        classify(clips.filter("side = 'test'"), models), "label", "predicted", ["model"]
    )
    count_cols = [
        lit(train_df.count()).cast("bigint").alias("n_train"),
        col("n").alias("n_test"),
    ]
    comparison = materialize(
        metrics.select(
            "model", *count_cols, *metrics.drop("model", "n", "n_predicted").columns
        )
    )
    candidate_order = array_position(lit(list(models)), col("model"))
    comparison = mark_best(comparison, "model", [desc("f1_score"), candidate_order])
    best_name = comparison.filter("is_best").first().model
    write_csv(comparison, f"{output_dir}/model_comparison")
    save_classifier(spark, f"{output_dir}/model", best_name, models[best_name])
    return comparison


def run_fan_sound(files: DataFrame, output_dir: str) -> DataFrame:
    """Extract features from the labelled recordings and run :func:`select_best_classifier` on them."""
    return select_best_classifier(
        extract_features(files.filter("label IS NOT NULL"), output_dir), output_dir
    )


def classify_recordings(features: DataFrame, model_dir: str, path: str) -> DataFrame:
    """Write and return the saved classifier's prediction for every clip with features, labelled or not."""
    name, model = load_classifier(features.sparkSession, model_dir)
    predictions = classify(features.filter("n_samples >= 2"), {name: model})
    return write_table(
        predictions.select("filepath", "label", "model", "predicted"), path
    )
