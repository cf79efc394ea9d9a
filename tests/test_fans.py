"""Tests for fan audio decoding, spectral features (against reference implementations) and classifiers."""

import math

import numpy as np
import pytest

from gaugeworks.functions.spectra import mel_filters
from gaugeworks.jobs.fan_sound import (
    select_best_classifier,
    extract_features,
    classify_recordings,
)
from gaugeworks.operators.sound import SOUND_FEATURES, label_by_folder
from gaugeworks.plans import fans
from gaugeworks.sources.tables import read_table
from tests.brute_force import dft_magnitudes
from tests.media import wav_bytes
from tests.support import add_files, read_csv_rows, pairwise_auc, collect_by_key

NOISE = np.random.default_rng(0).integers(-20_000, 20_000, 1100)

# Synthetic recordings; those under broken/ are deliberately corrupt.
CLIPS = {
    "FAN_sound_OK/noise.wav": wav_bytes(NOISE),
    "FAN_sound_OK/silent.wav": wav_bytes([0] * 512),
    "FAN_sound_OK/empty.wav": wav_bytes([], rate=200),
    "FAN_sound_OK/deeper/one.wav": wav_bytes([16384]),
    "FAN_sound_error/stereo.wav": wav_bytes([[-128, 0], [64, 32]], width=1),
    "FAN_sound_error/fast.wav": wav_bytes(NOISE[:99], rate=250),
    "fan_sound_ok/slow.wav": wav_bytes(NOISE[:8], rate=30),
    "new/wide.wav": wav_bytes([-(2**23), 2**22], width=3),
    "broken/cut.wav": wav_bytes(NOISE)[:-1],
    "broken/header.wav": wav_bytes(NOISE)[:30],
    "broken/float.wav": wav_bytes(NOISE)[:20] + b"\x03" + wav_bytes(NOISE)[21:],
    "broken/nothing.wav": b"",
}


def reference_resample(samples, length):
    freqs = np.array(
        [k for k in range(-length, length) if abs(k) < min(len(samples), length) / 2]
    )
    amplitudes = (
        np.exp(-2j * np.pi * np.outer(freqs, range(len(samples))) / len(samples))
        @ samples
        / len(samples)
    )
    return (
        np.exp(2j * np.pi * np.outer(range(length), freqs) / length) @ amplitudes
    ).real


def reference_mfcc(samples):
    padded = np.concatenate([np.zeros(1024), samples, np.zeros(1024)])
    hann_window = np.sin(np.pi * np.arange(2048) / 2048) ** 2
    power = [
        dft_magnitudes(padded[start : start + 2048] * hann_window) ** 2
        for start in range(0, len(samples) + 1, 512)
    ]
    filterbank = [
        2.58 * np.maximum(0, 1 - abs(np.arange(1025) * 129 / 1024 - (band + 1)))
        for band in range(128)
    ]
    decibels = 10 * np.log10(np.inner(power, filterbank).clip(1e-10))
    dct_basis = [
        np.cos(np.pi * k * (np.arange(128) + 0.5) / 128)
        * math.sqrt((2 if k else 1) / 128)
        for k in range(13)
    ]
    return np.inner(decibels.clip(decibels.max() - 80), dct_basis)


@pytest.fixture(scope="module")
def clip_dir(spark, tmp_path_factory):
    return add_files(tmp_path_factory.mktemp("clips"), "fan_clips", CLIPS)


def test_ingest_labels_downmixes_and_resamples_clips(spark, clip_dir):
    clips = collect_by_key(fans.fan_audio_ingest(spark, clip_dir), "filepath")
    assert [clips[path].label for path in CLIPS] == [0, 0, 0, None, 1, 1] + [None] * 6
    assert {
        tuple(row)[2:] for path, row in clips.items() if path.startswith("broken")
    } == {(False, None, None, None)}
    assert tuple(clips["FAN_sound_OK/empty.wav"])[2:] == (True, 200, 0, [])
    assert clips["FAN_sound_OK/noise.wav"].samples == list(NOISE / 32768)
    assert clips["FAN_sound_error/stereo.wav"].samples == [-0.5, 0.375]
    assert clips["new/wide.wav"].samples == [-1, 0.5]
    np.testing.assert_allclose(
        clips["FAN_sound_error/fast.wav"].samples,
        reference_resample(NOISE[:99] / 32768, 40),
    )
    np.testing.assert_allclose(
        clips["fan_sound_ok/slow.wav"].samples,
        reference_resample(NOISE[:8] / 32768, 27),
    )


def test_spectra_mfccs_and_features_match_reference(spark, clip_dir):
    bins = sorted(fans.fan_half_spectrum(spark, clip_dir).collect())
    frames = sorted(fans.fan_mfcc_frames(spark, clip_dir).collect())
    features = collect_by_key(fans.fan_sound_features(spark, clip_dir), "filepath")
    clips = fans.fan_audio_ingest(spark, clip_dir).where("n_samples > 0").collect()
    assert {row.filepath for row in frames} == {clip.filepath for clip in clips}
    for clip in clips:
        spectrum = dft_magnitudes(np.array(clip.samples))[: clip.n_samples // 2]
        mfcc = reference_mfcc(clip.samples)
        np.testing.assert_allclose(
            [value for path, _, value in bins if path == clip.filepath],
            spectrum,
            atol=1e-9,
        )
        np.testing.assert_allclose(
            [values for path, _, values in frames if path == clip.filepath],
            mfcc,
            atol=1e-7,
        )
        if clip.label is not None:
            expected = (mfcc.min(), mfcc.max(), spectrum.min(), spectrum.max())
            assert tuple(features.pop(clip.filepath))[2:] == pytest.approx(
                expected, abs=1e-7
            )
    assert not features


def test_mel_bands_have_unit_area_and_widen_above_one_kilohertz():
    filters = mel_filters(16_000, 16_000, 40)
    np.testing.assert_allclose(filters.sum(axis=1), 1, atol=1e-3)
    peaks = filters.argmax(axis=1)
    assert np.ptp(np.diff(peaks[peaks < 1000])) <= 1
    assert np.ptp(np.diff(np.log(peaks[peaks > 1000]))) < 2e-3


def test_job_matches_standalone_queries_and_reuses_best_saved_classifier(
    spark, data_dir, tmp_path
):
    features_df = extract_features(
        label_by_folder(read_table(spark, data_dir, "fan_clips")), str(tmp_path)
    )
    comparison = collect_by_key(
        select_best_classifier(features_df, str(tmp_path)), "model"
    )
    clips = collect_by_key(fans.fan_holdout_export(spark, data_dir), "filepath")
    test_clips = {path: clip for path, clip in clips.items() if clip.side == "test"}
    assert len(test_clips) == math.ceil(3 * len(clips) / 10)
    n_faulty = sum(clip.label for clip in test_clips.values())
    assert (
        abs(
            n_faulty
            - len(test_clips) * np.mean([clip.label for clip in clips.values()])
        )
        < 1
    )

    exported = zip(
        *(
            read_csv_rows(tmp_path / f"test_{part}")
            for part in ("filepaths", "labels", "features")
        ),
        strict=True,
    )
    assert {
        path["filepath"]: (
            int(label["label"]),
            *(float(values[name]) for name in SOUND_FEATURES),
        )
        for path, label, values in exported
    } == {path: (clip.label, *clip[3:]) for path, clip in test_clips.items()}

    predictions = dict(
        list(fans.fan_decision_trees(spark, data_dir).toPandas().groupby("model"))
    )
    predictions["forest"] = fans.fan_random_forest(spark, data_dir).toPandas()
    assert predictions["tree_depth3"].probability.nunique() <= 8
    assert (
        pairwise_auc(predictions["forest"].label, predictions["forest"].probability)
        > 0.75
    )
    for name, rows in predictions.items():
        assert set(rows.filepath) == test_clips.keys()
        assert comparison[name].tp == rows.label @ rows.predicted
        assert comparison[name].fp == (1 - rows.label) @ rows.predicted
        assert comparison[name].f1_score > 2 * n_faulty / (n_faulty + len(test_clips))
    best_model = max(predictions, key=lambda name: comparison[name].f1_score)
    assert [name for name, row in comparison.items() if row.is_best] == [best_model]

    classified = collect_by_key(
        classify_recordings(features_df, f"{tmp_path}/model", f"{tmp_path}/verdicts"),
        "filepath",
    )
    assert {row.model for row in classified.values()} == {best_model}
    assert any(row.label is None for row in classified.values())
    assert [
        classified[path].predicted for path in predictions[best_model].filepath
    ] == list(predictions[best_model].predicted)


def test_decision_trees_fit_single_class_data(spark, tmp_path):
    normal_clips = {
        f"FAN_sound_OK/{length}.wav": wav_bytes(NOISE[:length])
        for length in range(4, 10)
    }
    predictions_df = fans.fan_decision_trees(
        spark, add_files(tmp_path, "fan_clips", normal_clips)
    )
    assert {(row.probability, row.predicted) for row in predictions_df.collect()} == {
        (0, 0)
    }
