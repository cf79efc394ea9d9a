"""Score anomalies on full spectra to detect new frequency components that six summary features per channel would miss.

The spectrum of a short signal is many times larger than the signal itself, so spectra are shuffled and stored in
compact form. They are expanded and standardized only within tasks, in small batches.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    from_json,
    lit,
    sort_array,
    struct,
    transform,
)

from gaugeworks.functions.spectra import SPECTRUM_POINTS, expand_spectra
from gaugeworks.models.sums import (
    Arrays,
    collect_sums,
    serialize_arrays,
    deserialize_arrays,
)
from gaugeworks.models.wide_subspace import fit_wide_subspace, subspace_errors
from gaugeworks.models.window_set import WindowSet
from gaugeworks.operators.signals import signal_spectra
from gaugeworks.operators.windows import WINDOW_SIZE
from gaugeworks.sources.storage import read_bytes, write_bytes
from gaugeworks.workspace import materialize

LATENT_SIZE = 32

_SPECTRA_BATCH_SIZE = 1024


def _index_spectra_by_channel(channels: Sequence[Sequence[str]]) -> Column:
    """Filter a run's ``spectra`` to ``channels``, replacing group and channel names with the channel index ``slot``."""
    known_channels = from_json(lit(json.dumps(channels)), "array<array<string>>")

    def index_entry(entry: Column) -> Column:
        channel_idx = (
            array_position(known_channels, array(entry.grp, entry.channel)) - 1
        )
        return struct(
            channel_idx.alias("slot"),
            entry.n_samples.alias("n_samples"),
            entry.spectrum.alias("spectrum"),
        )

    return F.filter(transform("spectra", index_entry), lambda entry: entry.slot >= 0)


def _expand_spectrum_entries(entries: pa.StructArray) -> np.ndarray:
    return expand_spectra(
        entries.field("spectrum").flatten().to_numpy(),
        entries.field("n_samples").to_numpy(),
    )


@dataclass(frozen=True)
class SpectrumScaling:
    """Standardization statistics: mean and standard deviation matrices, one row per ordered ``[grp, channel]`` pair."""

    channels: Sequence[Sequence[str]]
    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(cls, runs: DataFrame) -> "SpectrumScaling":
        """Compute statistics over the ``spectra`` of all runs, imputing missing spectra with the channel mean."""
        min_spectrum = F.min(struct("n_samples", "spectrum")).alias("origin")
        by_channel = (
            runs.selectExpr("inline(spectra)")
            .groupBy("grp", "channel")
            .agg(min_spectrum)
            .toArrow()
        )
        by_channel = by_channel.sort_by(
            [("grp", "ascending"), ("channel", "ascending")]
        )
        channels = [
            list(key)
            for key in zip(
                by_channel["grp"].to_pylist(), by_channel["channel"].to_pylist()
            )
        ]
        if not channels:
            return cls(channels, *np.zeros((2, 0, SPECTRUM_POINTS)))
        # Shift each channel by one of its spectra for numerical stability and so constant values get zero variance.
        offsets = _expand_spectrum_entries(by_channel["origin"].combine_chunks())

        def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[tuple[int, Arrays]]:
            entries = batch["spectra"].flatten()
            channel_indices = entries.field("slot").to_numpy()
            for idx in np.unique(channel_indices).tolist():
                channel_entries = entries.filter(channel_indices == idx)
                for start in range(0, len(channel_entries), _SPECTRA_BATCH_SIZE):
                    x = (
                        _expand_spectrum_entries(
                            channel_entries.slice(start, _SPECTRA_BATCH_SIZE)
                        )
                        - offsets[idx]
                    )
                    yield idx, {
                        "n": np.array([len(x)]),
                        "sum": x.sum(axis=0),
                        "squares": (x**2).sum(axis=0),
                    }

        totals = collect_sums(
            runs.select(_index_spectra_by_channel(channels).alias("spectra")),
            compute_partial_sums,
        )
        n, sums, sum_sq = (
            np.array([totals[idx][name] for idx in sorted(totals)])
            for name in ("n", "sum", "squares")
        )
        std = np.sqrt((sum_sq - sums**2 / n).clip(0) / runs.count())
        return cls(channels, offsets + sums / n, np.where(std == 0, 1.0, std))

    def windows(self, runs: DataFrame, size: int) -> WindowSet:
        """Build standardized windows from runs with a ``spectra`` column. Unknown channels are dropped."""
        mean, std = self.mean, self.deviation

        def standardize(spectra: pa.ListArray) -> np.ndarray:
            z = np.tile(mean, (len(spectra), 1, 1))
            entries = spectra.flatten()
            row_indices = np.repeat(
                np.arange(len(spectra)), spectra.value_lengths().fill_null(0)
            )
            z[row_indices, entries.field("slot").to_numpy()] = _expand_spectrum_entries(
                entries
            )
            z -= mean
            z /= std
            return z.reshape(len(spectra), -1)

        compact = runs.withColumns(
            {
                "features": _index_spectra_by_channel(self.channels),
                f"side_{size}": lit("fit"),
            }
        )
        return replace(
            WindowSet.build(compact.drop("spectra"), [size], self.mean.size),
            vectors=standardize,
        )


def _with_spectra(runs: DataFrame, signals: DataFrame) -> DataFrame:
    """Add ``spectra``, with one compact entry per channel of the run. Each join side is shuffled once, by filename."""
    entries = (
        signal_spectra(signals, compact=True)
        .groupBy("filename")
        .agg(
            sort_array(
                collect_set(struct("grp", "channel", "n_samples", "spectrum"))
            ).alias("found")
        )
    )
    # Spectra of duplicate rows may differ by floating-point error, so collect_set can keep several per channel.
    dedup_expr = "filter(found, (own, i) -> i = 0 OR own.grp != found[i - 1].grp OR own.channel != found[i - 1].channel)"
    return runs.join(
        entries.selectExpr("filename", f"{dedup_expr} AS spectra").hint("merge"),
        "filename",
        "left",
    )


@dataclass(frozen=True)
class SpectrumModel:
    """A subspace anomaly model fitted on the spectra of healthy windows."""

    window_size: int
    scaling: SpectrumScaling
    subspace: Arrays

    def score(self, runs: DataFrame, signals: DataFrame) -> DataFrame:
        """Compute the reconstruction error (``recon_error``) for every window of the ordered runs."""
        windows = self.scaling.windows(_with_spectra(runs, signals), self.window_size)
        return subspace_errors(windows, self.window_size, self.subspace)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as ``anomaly.npz`` and ``model.json``."""
        scaler_arrays = {
            "value_mean": self.scaling.mean,
            "value_deviation": self.scaling.deviation,
        }
        write_bytes(
            spark,
            f"{model_dir}/anomaly.npz",
            serialize_arrays(self.subspace | scaler_arrays),
        )
        metadata = {"window_size": self.window_size, "channels": self.scaling.channels}
        write_bytes(
            spark, f"{model_dir}/model.json", json.dumps(metadata, indent=1).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SpectrumModel":
        """Load a model written by :meth:`save`."""
        metadata = json.loads(read_bytes(spark, f"{model_dir}/model.json"))
        arrays = deserialize_arrays(read_bytes(spark, f"{model_dir}/anomaly.npz"))
        scaler = SpectrumScaling(
            metadata["channels"],
            arrays.pop("value_mean"),
            arrays.pop("value_deviation"),
        )
        return cls(metadata["window_size"], scaler, arrays)


def run_spectrum_anomaly(
    runs: DataFrame,
    signals: DataFrame,
    model_dir: str,
    size: int = WINDOW_SIZE,
    latent_size: int = LATENT_SIZE,
) -> DataFrame:
    """Fit a model on the healthy windows of the ordered runs, save it to ``model_dir``, and score every window.

    ``recon_error`` is a window's mean squared reconstruction error from the ``latent_size``-dimensional subspace that
    best fits the windows flagged as ``fitted``. Fails if there are no windows or no signals.
    """
    runs_with_spectra = materialize(_with_spectra(runs, signals))
    scaler = SpectrumScaling.fit(runs_with_spectra)
    windows = scaler.windows(runs_with_spectra, size)
    if not windows.counts[size].fit:
        raise ValueError(f"No tool has a window of {size} runs")
    model = SpectrumModel(size, scaler, fit_wide_subspace(windows, size, latent_size))
    model.save(runs.sparkSession, model_dir)
    is_fitted = (col("rul_share") > windows.healthy(size).above).alias("fitted")
    errors = subspace_errors(windows, size, model.subspace)
    return errors.select("filename", "tool_key", "rul_share", is_fitted, "recon_error")
