"""Queries on fault diagnosis: sensor vectors (``sensor_vectors``) and logged scores (``fault_scores``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from gaugeworks.functions.clock import utc_day
from gaugeworks.jobs.fault_diagnosis import (
    get_labelled_predictions,
    run_fault_diagnosis,
    run_standardization,
    run_training_curve,
)
from gaugeworks.models.fault import FAULT_WEIGHT
from gaugeworks.operators import metrics
from gaugeworks.sources.tables import read_table
from gaugeworks.workspace import new_scratch_path

_GROUP_COLUMNS = ["model"]


def _read_sensor_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_vectors")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_predictions(read_table(spark, data_dir, "fault_scores"))


def _threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_counts(
        _scores(spark, data_dir), "label", "logit", _GROUP_COLUMNS
    )


def fault_diagnosis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fault classifier, report its metrics, and return the scored test samples."""
    return run_fault_diagnosis(
        _read_sensor_vectors(spark, data_dir), new_scratch_path(spark, "faults")
    )


def fault_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fault classifier's losses and test F1 after each of 30 epochs."""
    return run_training_curve(
        _read_sensor_vectors(spark, data_dir), new_scratch_path(spark, "faults")
    )


def sensor_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaling statistics on the training rows, save them, and return the standardised sensor vectors."""
    return run_standardization(
        _read_sensor_vectors(spark, data_dir), new_scratch_path(spark, "sensor-scaling")
    )


def fault_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each logged classifier at the operating threshold."""
    metrics_df = metrics.classification_metrics(
        _scores(spark, data_dir), "label", "predicted", _GROUP_COLUMNS
    )
    return metrics_df.drop("tp", "fp", "fn", "tn")


def fault_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each logged classifier."""
    return metrics.confusion_matrix(
        _scores(spark, data_dir), "label", "predicted", _GROUP_COLUMNS
    )


def fault_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each logged classifier."""
    return metrics.roc_curve(_threshold_counts(spark, data_dir), _GROUP_COLUMNS)


def fault_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each logged classifier."""
    summary = metrics.detector_summary(
        _threshold_counts(spark, data_dir), _GROUP_COLUMNS
    )
    return summary.select("model", "n_positive", "n_negative", "auc")


def fault_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold for each logged classifier."""
    return metrics.pr_curve(_threshold_counts(spark, data_dir), _GROUP_COLUMNS)


def fault_best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises F1 on each classifier's logged scores."""
    summary = metrics.detector_summary(
        _threshold_counts(spark, data_dir), _GROUP_COLUMNS
    )
    return summary.select(
        "model", "threshold", "precision_score", "recall_score", "best_f1"
    )


def fault_weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged classifier's mean log loss, using the same fault class weight as in training."""
    loss = avg(metrics.log_loss("label", "logit", FAULT_WEIGHT))
    return (
        _scores(spark, data_dir)
        .groupBy(*_GROUP_COLUMNS)
        .agg(count("*").alias("n"), loss.alias("log_loss"))
    )


def fault_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per classifier and UTC day from sketches, for monitoring logs too large to rank."""
    scores_df = _scores(spark, data_dir).withColumn("score_day", utc_day("scored_at"))
    return metrics.approximate_auc(
        scores_df, "label", "logit", [*_GROUP_COLUMNS, "score_day"]
    )
