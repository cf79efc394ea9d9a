"""Anomaly features: a window's reconstruction error and latent vector, standardised over the 'fit' split."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugeworks.models.sums import Arrays
from gaugeworks.models.window_set import WindowSelection, WindowSet, window_tensor
from gaugeworks.operators.batches import map_batches

# Maps model weights and windows to each window's latent vector and mean squared reconstruction error.
Reconstruct = Callable[[Arrays, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Windows are standardised, so a variance this small is rounding noise on a constant value.
_CONSTANT_VARIANCE = 1e-14


class EncodedWindows(NamedTuple):
    """Windows and their anomaly features. The feature matrices have zero columns if there is no anomaly model."""

    x: np.ndarray
    error: np.ndarray
    latent: np.ndarray
    error_z: np.ndarray
    latent_z: np.ndarray

    def inputs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the regressor inputs: the windows with ``error_z`` appended to each run, and ``latent_z``."""
        error_per_run = np.repeat(self.error_z[:, None], self.x.shape[1], axis=1)
        return np.concatenate([self.x, error_per_run], axis=2), self.latent_z


@dataclass(frozen=True, eq=False)
class Encoder:
    """An optional anomaly model with the ``code_mean`` and ``code_deviation`` used to standardise its outputs."""

    window_size: int
    reconstruct: Reconstruct | None = None
    weights: Arrays = field(default_factory=dict)

    def encode(self, x: np.ndarray) -> EncodedWindows:
        """Compute anomaly features for an array of shape (windows, runs, features)."""
        if self.reconstruct is None:
            empty = np.zeros((len(x), 0))
            return EncodedWindows(x, np.zeros(len(x)), empty, empty, empty)
        latent, error = self.reconstruct(self.weights, x)
        return EncodedWindows(x, error, latent, *self.standardize(latent, error))

    def standardize(
        self, latent: np.ndarray, error: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Standardise the anomaly model's outputs, returning ``error_z`` and ``latent_z``."""
        z = (
            np.column_stack([error, latent]) - self.weights["code_mean"]
        ) / self.weights["code_deviation"]
        return z[:, :1], z[:, 1:]

    def examples(
        self, batch: pa.RecordBatch, split: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the regressor inputs and targets for the batch's windows in the given split."""
        x, targets = WindowSelection(self.window_size, split).take(batch)
        return *self.encode(x).inputs(), targets


def fit_scaled_encoders(
    windows: WindowSet,
    reconstruct: Reconstruct,
    detectors: Sequence[tuple[int, Arrays]],
) -> list[Encoder]:
    """Build an encoder for each ``(window size, anomaly weights)`` pair, fitting all scaling statistics in one pass."""

    def summarize(batch: pa.RecordBatch) -> Iterator[tuple[int, Arrays]]:
        for index, (size, weights) in enumerate(detectors):
            latent, error = reconstruct(
                weights, WindowSelection(size, "fit").take(batch)[0]
            )
            outputs = np.column_stack([error, latent])
            yield index, {
                "n": np.array(len(outputs)),
                "sum": outputs.sum(axis=0),
                "squares": (outputs**2).sum(axis=0),
            }

    totals = windows.sums(summarize)
    encoders = []
    for index, (size, weights) in enumerate(detectors):
        mean = totals[index]["sum"] / totals[index]["n"]
        variance = totals[index]["squares"] / totals[index]["n"] - mean**2
        std = np.sqrt(
            np.where(variance > _CONSTANT_VARIANCE * (1 + mean**2), variance, 1.0)
        )
        encoders.append(
            Encoder(
                size, reconstruct, weights | {"code_mean": mean, "code_deviation": std}
            )
        )
    return encoders


def with_anomaly_features(
    windows: DataFrame, encoder: Encoder, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols`` plus ``recon_error``, ``latent``, ``error_z`` and ``latent_z``.

    If ``x`` is passed through, ``error_z`` is appended to each of its runs.
    """

    def encode_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        encoded = encoder.encode(window_tensor(batch["x"], encoder.window_size))
        return [encoded.error, encoded.latent, encoded.error_z[:, 0], encoded.latent_z]

    fields = "recon_error double, latent array<double>, error_z double, latent_z array<double>"
    scored = map_batches(windows, encode_batch, fields, passthrough_cols)
    if "x" not in passthrough_cols:
        return scored
    return scored.withColumn(
        "x", expr("transform(x, run -> array_append(run, error_z))")
    )
