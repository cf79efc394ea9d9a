"""Diagnose equipment faults from labelled sensor vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, expr, lit, when

from gaugeworks.functions.numeric import is_finite, ratio_or_zero
from gaugeworks.models.fault import (
    EPOCHS,
    FAULT_WEIGHT,
    FaultModel,
    predicted_fault,
    train_fault_classifier,
    with_logits,
)
from gaugeworks.operators import metrics
from gaugeworks.operators.cleaning import drop_duplicate_rows
from gaugeworks.operators.vectors import fit_scaling, is_complete
from gaugeworks.sources.csv import write_reports
from gaugeworks.sources.storage import write_table
from gaugeworks.workspace import materialize

NUM_SENSORS = 16


def _is_labelled_in_splits(*splits: str) -> Column:
    return col("side").isin(*splits) & col("label").isin(0, 1)


def _filter_complete_vectors(vectors: DataFrame, num_sensors: int) -> DataFrame:
    complete_df = vectors.filter(is_complete("features", num_sensors)).select(
        "sample_id", "side", "label", "features"
    )
    return drop_duplicate_rows(complete_df, "sample_id")


def get_labelled_predictions(score_log: DataFrame) -> DataFrame:
    """Filter to scores with a finite logit and a binary label, deduplicate them and add ``predicted``.

    Supports both batch and streaming DataFrames.
    """
    valid_df = score_log.filter(is_finite("logit") & col("label").isin(0, 1))
    return drop_duplicate_rows(valid_df, "score_id").withColumn(
        "predicted", predicted_fault()
    )


def count_samples_by_split(
    vectors: DataFrame, num_sensors: int = NUM_SENSORS
) -> DataFrame:
    """Count distinct samples per split, reporting excluded samples as 'incomplete' or 'unassigned'."""
    split_col = (
        when(~is_complete("features", num_sensors), "incomplete")
        .when(_is_labelled_in_splits("train", "test"), col("side"))
        .otherwise("unassigned")
    )
    return vectors.groupBy(split_col.alias("use")).agg(
        count_distinct("sample_id").alias("n")
    )


def run_standardization(
    vectors: DataFrame, path: str, num_sensors: int = NUM_SENSORS
) -> DataFrame:
    """Convert complete vectors to z-scores ``z`` using training statistics, and write the statistics to ``path``."""
    valid_df = materialize(_filter_complete_vectors(vectors, num_sensors))
    scaler = fit_scaling(valid_df.filter(_is_labelled_in_splits("train")), "features")
    write_table(scaler.to_frame(vectors.sparkSession), path)
    scaled = valid_df.withColumn("z", scaler.standardize("features")).drop("features")
    return scaled.filter(lit(len(scaler.mean) > 0))


def train_and_save(
    vectors: DataFrame,
    model_dir: str,
    epochs: int = EPOCHS,
    seed: int = 42,
    num_sensors: int = NUM_SENSORS,
) -> tuple[DataFrame, list[FaultModel]]:
    """Train on the 'train' split, save the final model, and return the train and test rows and per-epoch models."""
    valid_df = materialize(
        _filter_complete_vectors(vectors, num_sensors).filter(
            _is_labelled_in_splits("train", "test")
        )
    )
    models = train_fault_classifier(valid_df.filter("side = 'train'"), epochs, seed)
    models[-1].save(vectors.sparkSession, model_dir)
    return valid_df, models


def run_fault_diagnosis(
    vectors: DataFrame,
    output_dir: str,
    epochs: int = EPOCHS,
    seed: int = 42,
    num_sensors: int = NUM_SENSORS,
) -> DataFrame:
    """Train on the 'train' split and return predictions for the 'test' split.

    Writes the ``model`` to ``output_dir``, along with CSV reports: the test ``metrics``, ``confusion_matrix`` and
    ``roc_curve``, and the counts of included and excluded samples (``census``).
    """
    valid_df, models = train_and_save(
        vectors, f"{output_dir}/model", epochs, seed, num_sensors
    )
    scored = materialize(models[-1].score(valid_df.filter("side = 'test'")))
    counts = metrics.threshold_counts(scored, "label", "probability")
    auc = metrics.detector_summary(counts).select("auc").scalar()
    write_reports(
        output_dir,
        metrics=metrics.classification_metrics(scored, "label", "predicted").withColumn(
            "auc", auc
        ),
        confusion_matrix=metrics.confusion_matrix(scored, "label", "predicted"),
        roc_curve=metrics.roc_curve(counts),
        census=count_samples_by_split(vectors, num_sensors),
    )
    return scored.select("sample_id", "label", "probability", "predicted")


def run_training_curve(
    vectors: DataFrame,
    output_dir: str,
    epochs: int = EPOCHS,
    seed: int = 42,
    num_sensors: int = NUM_SENSORS,
) -> DataFrame:
    """Train and save the fault classifier, and return its train loss, test loss and test F1 per epoch.

    The weights from every epoch are evaluated in a single pass after training, so test data cannot leak into it.
    """
    valid_df, models = train_and_save(
        vectors, f"{output_dir}/model", epochs, seed, num_sensors
    )
    logits = with_logits(valid_df, models).selectExpr(
        "side", "label", "posexplode(logits) AS (epoch, logit)"
    )
    scored = logits.withColumns(
        {
            "loss": metrics.log_loss("label", "logit", FAULT_WEIGHT),
            "predicted": predicted_fault(),
        }
    )
    test_filter = "FILTER (WHERE side = 'test')"
    return scored.groupBy(expr("epoch + 1 AS epoch_no")).agg(
        expr("count_if(side = 'train') AS n_train"),
        expr("count_if(side = 'test') AS n_test"),
        expr("avg(loss) FILTER (WHERE side = 'train') AS train_loss"),
        expr(f"avg(loss) {test_filter} AS test_loss"),
        ratio_or_zero(
            expr(f"sum(2 * label * predicted) {test_filter}"),
            expr(f"sum(label + predicted) {test_filter}"),
        ).alias("test_f1"),
    )
