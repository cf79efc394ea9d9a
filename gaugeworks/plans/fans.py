"""Queries on fan recordings (``fan_clips``)."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from gaugeworks.jobs import fan_sound
from gaugeworks.models.trees import classify, fit_classifiers, random_forest
from gaugeworks.operators import sound
from gaugeworks.sources.audio import ingest_audio
from gaugeworks.sources.files import report_unreadable
from gaugeworks.sources.tables import read_table
from gaugeworks.workspace import materialize, new_scratch_path


def _read_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sound.label_by_folder(read_table(spark, data_dir, "fan_clips"))


def _labelled_clip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sound.sound_features(
        ingest_audio(_read_recordings(spark, data_dir).filter("label IS NOT NULL"))
    )


def _predict_test_set(
    spark: SparkSession, data_dir: str, candidates: dict[str, Estimator]
) -> DataFrame:
    clips = fan_sound.split_clips(materialize(_labelled_clip_features(spark, data_dir)))
    models = fit_classifiers(
        clips.filter("side = 'train'"), "filepath", sound.SOUND_FEATURES, candidates
    )
    return classify(clips.filter("side = 'test'"), models).drop(
        "side", *sound.SOUND_FEATURES
    )


def fan_sound_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four classifiers on the labelled recordings, and save the best."""
    return fan_sound.run_fan_sound(
        _read_recordings(spark, data_dir), new_scratch_path(spark, "fans")
    )


def fan_audio_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each recording to a labelled mono waveform at 100 Hz. Unreadable ones are kept, flagged and reported."""
    clips = materialize(ingest_audio(_read_recordings(spark, data_dir)))
    report_unreadable(clips, new_scratch_path(spark, "unreadable-clips"))
    return clips.selectExpr(
        "filepath",
        "label",
        "error IS NULL AS readable",
        "native_rate",
        "n_samples",
        "samples",
    )


def fan_half_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the magnitude spectrum of each recording."""
    return sound.half_spectra(ingest_audio(_read_recordings(spark, data_dir)))


def fan_mfcc_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 13 mel-frequency cepstral coefficients (MFCCs) per frame of each recording."""
    return sound.mfcc_frames(ingest_audio(_read_recordings(spark, data_dir)))


def fan_sound_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled table of four audio features from the normal and faulty recordings."""
    return sound.labelled_features(_labelled_clip_features(spark, data_dir))


def fan_holdout_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified 70/30 split of the audio features, with the test set exported and read back."""
    clips = fan_sound.split_clips(materialize(_labelled_clip_features(spark, data_dir)))
    holdout_df = fan_sound.export_holdout(clips, new_scratch_path(spark, "fan-holdout"))
    combined_df = clips.filter("side = 'train'").unionByName(holdout_df)
    return combined_df.select("filepath", "label", "side", *sound.SOUND_FEATURES)


def fan_decision_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions from three decision trees."""
    return _predict_test_set(spark, data_dir, fan_sound.tree_candidates())


def fan_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions from a class-balanced random forest."""
    return _predict_test_set(spark, data_dir, {"forest": random_forest()}).drop("model")


def fan_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the best classifier, then reload it and score all recordings, including new ones."""
    output_dir = new_scratch_path(spark, "fans")
    features = fan_sound.extract_features(_read_recordings(spark, data_dir), output_dir)
    fan_sound.select_best_classifier(features, output_dir)
    return fan_sound.classify_recordings(
        features, f"{output_dir}/model", f"{output_dir}/verdicts"
    )
