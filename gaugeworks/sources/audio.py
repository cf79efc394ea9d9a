"""Decode WAV files to mono waveforms at a common sample rate."""

import io
import struct
import wave

import numpy as np
from pyspark.sql import DataFrame

from gaugeworks.functions.spectra import resample
from gaugeworks.sources.files import UnreadableFileError, decode_files

SAMPLE_RATE = 100


def read_wav(content: bytes) -> tuple[int, np.ndarray]:
    """Return an integer PCM file's sample rate and its samples, averaged to mono and scaled to [-1, 1]."""
    try:
        with wave.open(io.BytesIO(content)) as wav_file:
            n_channels, sample_width, sample_rate, n_frames = wav_file.getparams()[:4]
            data = wav_file.readframes(n_frames)
    except (wave.Error, EOFError, RuntimeError, struct.error) as exc:
        raise UnreadableFileError(f"not an integer PCM WAV file: {exc!r}") from exc
    if len(data) < n_frames * n_channels * sample_width:
        raise UnreadableFileError("the file holds fewer frames than it declares")
    if not 0 < sample_rate < 2**31 or sample_width > 8:
        raise UnreadableFileError("the sample rate or size is impossible")
    # Copy samples of any width into the high bytes of an int64. 8-bit PCM is unsigned, so flip its top bit.
    padded_samples = np.zeros((n_frames * n_channels, 8), np.uint8)
    padded_samples[:, -sample_width:] = np.frombuffer(data, np.uint8).reshape(
        -1, sample_width
    ) ^ (0x80 if sample_width == 1 else 0)
    return sample_rate, (padded_samples.view("<i8") / 2.0**63).reshape(
        n_frames, n_channels
    ).mean(axis=1)


def ingest_audio(files: DataFrame, target_rate: int = SAMPLE_RATE) -> DataFrame:
    """Decode WAV files and resample them to ``target_rate``.

    Returns one row per file with ``native_rate``, ``n_samples`` and ``samples``, or an ``error``.
    """

    def decode(file: dict) -> list[dict]:
        native_rate, samples = read_wav(file["content"])
        n_samples = -(-len(samples) * target_rate // native_rate)
        return [
            {
                "native_rate": native_rate,
                "n_samples": n_samples,
                "samples": resample(samples, n_samples),
            }
        ]

    return decode_files(
        files, decode, "native_rate int, n_samples int, samples array<double>"
    )
