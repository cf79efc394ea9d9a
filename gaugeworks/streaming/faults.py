"""Streaming inference and performance monitoring for fault classifiers."""

from pyspark.sql import DataFrame

from gaugeworks.functions.clock import SECONDS_PER_HOUR, interval_start
from gaugeworks.jobs.fault_diagnosis import get_labelled_predictions
from gaugeworks.models.fault import FaultModel
from gaugeworks.operators.cleaning import drop_duplicate_rows
from gaugeworks.operators.metrics import classification_metrics
from gaugeworks.streaming.sinks import StreamJob, unchanged


def fault_scoring(vectors: DataFrame, model_folder: str, folder: str) -> StreamJob:
    """Append the saved classifier's prediction for each new sample to ``scores``. Labels are never read."""
    model = FaultModel.load(vectors.sparkSession, model_folder)
    samples = drop_duplicate_rows(
        vectors.select("sample_id", "measured_at", "features"), "sample_id"
    )
    return StreamJob(model.score(samples).drop("logit"), folder, {"scores": unchanged})


def fault_metrics(scores: DataFrame, folder: str) -> StreamJob:
    """Upsert confusion matrix counts and F1 score per classifier and UTC hour into ``hourly``."""
    keys = ["model", "hour_start"]
    preds = get_labelled_predictions(scores).withColumn(
        "hour_start", interval_start("scored_at", SECONDS_PER_HOUR)
    )
    hourly = classification_metrics(preds, "label", "predicted", keys).select(
        *keys, "tp", "fp", "fn", "tn", "f1_score"
    )
    return StreamJob(hourly, folder, {"hourly": unchanged}, keys)
