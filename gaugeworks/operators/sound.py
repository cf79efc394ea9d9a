"""Labelling and spectral feature extraction for fan recordings."""

import functools
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_extract, when

from gaugeworks.functions.spectra import Cepstrum, half_spectrum
from gaugeworks.operators.batches import map_batches
from gaugeworks.sources.audio import SAMPLE_RATE

# Maps folder names to class labels: normal (0) or faulty (1).
FOLDER_LABELS = {"FAN_sound_OK": 0, "FAN_sound_error": 1}

SOUND_FEATURES = ("mfcc_min", "mfcc_max", "spectrum_min", "spectrum_max")


def label_by_folder(
    files: DataFrame, labels: Mapping[str, int] = FOLDER_LABELS
) -> DataFrame:
    """Return ``filepath``, ``label`` and ``content``. Files not directly in a ``labels`` folder get a null label."""
    folder = regexp_extract("filepath", r"\A([^/]*)/[^/]*\z", 1)
    label = coalesce(*(when(folder == name, value) for name, value in labels.items()))
    return files.select("filepath", label.alias("label"), "content")


def union_labeled(dfs_by_label: Mapping[int, DataFrame]) -> DataFrame:
    """Union the DataFrames by name, adding each one's key as ``label``. Duplicates are preserved."""
    return functools.reduce(
        DataFrame.unionByName,
        (df.withColumn("label", lit(label)) for label, df in dfs_by_label.items()),
    )


def _waveforms(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        clip.values.to_numpy() if clip.is_valid else np.zeros(0)
        for clip in batch["samples"]
    ]


def _spectra(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        half_spectrum(samples) if len(samples) else samples
        for samples in _waveforms(batch)
    ]


def _cepstra(batch: pa.RecordBatch, sample_rate: int) -> list[np.ndarray]:
    return list(map(Cepstrum(sample_rate), _waveforms(batch)))


def half_spectra(clips: DataFrame) -> DataFrame:
    """Return the spectral ``magnitude`` for each clip and ``bin_no`` below the Nyquist bin."""
    valid = clips.filter("n_samples >= 2").select("filepath", "samples")
    spectra = map_batches(
        valid, lambda batch: [_spectra(batch)], "spectrum array<double>", ["filepath"]
    )
    return spectra.selectExpr("filepath", "posexplode(spectrum) AS (bin_no, magnitude)")


def mfcc_frames(clips: DataFrame, sample_rate: int = SAMPLE_RATE) -> DataFrame:
    """Return one row per clip and ``frame_no``, with the frame's 13 cepstral coefficients as ``mfcc``."""
    valid = clips.filter("n_samples >= 1").select("filepath", "samples")
    frames = map_batches(
        valid,
        lambda batch: [_cepstra(batch, sample_rate)],
        "frames array<array<double>>",
        ["filepath"],
    )
    return frames.selectExpr("filepath", "posexplode(frames) AS (frame_no, mfcc)")


def sound_features(clips: DataFrame, sample_rate: int = SAMPLE_RATE) -> DataFrame:
    """Replace ``samples`` with the minimum and maximum of the MFCCs and of the spectrum.

    All rows are preserved; features are null for clips that are unreadable or have fewer than two samples.
    """
    passthrough_columns = clips.drop("samples").columns
    feature_arrays = map_batches(
        clips,
        lambda batch: [
            [frames.ravel() for frames in _cepstra(batch, sample_rate)],
            _spectra(batch),
        ],
        "mfcc array<double>, spectrum array<double>",
        passthrough_columns,
    )
    min_max_exprs = (
        f"IF(n_samples >= 2, array_{stat}({column}), NULL) AS {column}_{stat}"
        for column in ("mfcc", "spectrum")
        for stat in ("min", "max")
    )
    return feature_arrays.selectExpr(*passthrough_columns, *min_max_exprs)


def labelled_features(features: DataFrame) -> DataFrame:
    """Select training rows from :func:`sound_features` output: labelled clips with at least two samples."""
    return features.filter("label IS NOT NULL AND n_samples >= 2").select(
        "filepath", "label", *SOUND_FEATURES
    )
