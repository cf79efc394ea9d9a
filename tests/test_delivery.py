"""Tests for batch and streaming ingestion of delivery folders and for feature drift. All corrupt files are synthetic."""

import io
import math
import os
import zipfile
from dataclasses import replace

import numpy as np
import pytest
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.drift import distribution_drift
from gaugeworks.sources.signals import SIGNAL_GROUPS, read_signal_file
from gaugeworks.sources.tables import read_table
from gaugeworks.streaming.tools import delivered_signals
from tests.media import npz_bytes, write_files
from tests.support import collect_by_key

VALID_NPZ = npz_bytes(
    {
        "signals_sensor/b": [1, math.nan, 2, 3],
        "signals_sensor/B/x": [4],
        "signals_sensor/time_s": [0],
    }
)
EXPECTED_SIGNALS = ("ok", ["signals_sensor/B/x", "signals_sensor/b"], [[4], [1, 2]])
FILES = {
    "a.npz": (VALID_NPZ, EXPECTED_SIGNALS),
    "_x.npz": (VALID_NPZ, EXPECTED_SIGNALS),
    "day 1/_deep/er/.é 100%.npz": (VALID_NPZ, EXPECTED_SIGNALS),
    "day 2/empty.npz": (b"", ("unreadable", [], [])),
    "day 2/cut.npz": (VALID_NPZ[:-9], ("unreadable", [], [])),
    ".day 3/axes.npz": (
        npz_bytes({"signals_sensor/time_s": [1], "other/a": [1]}),
        ("no_signals", [], []),
    ),
}


def deliver(folder, names):
    return write_files(folder, {name: FILES[name][0] for name in names})


def expected_rows(names):
    return sorted((name, len(FILES[name][0]), *FILES[name][1]) for name in names)


def test_reader_skips_time_axes_other_groups_and_samples_beyond_limit():
    class CountingBytesIO(io.BytesIO):
        total = 0

        def read(self, size=-1):
            content = super().read(size)
            self.total += len(content)
            return content

    signal = np.random.default_rng(0).normal(size=100_000)
    grid = np.asfortranarray(np.arange(600).reshape(20, 30))
    members = {
        "signals_sensor/time_s": signal,
        "other/a": signal,
        "signals_sensor/x": signal,
        "signals_machine/grid": grid,
    }
    file = CountingBytesIO(npz_bytes(members))
    actual = read_signal_file(file, SIGNAL_GROUPS, time_axes=False, limit=500)
    np.testing.assert_equal(
        actual,
        {
            ("signals_sensor", "x"): signal[:500],
            ("signals_machine", "grid"): np.arange(500),
        },
    )
    assert file.total < len(file.getvalue()) / 100


def reference_drift(baseline, current):
    samples = [
        sample[np.isfinite(sample)]
        for sample in (np.array(baseline, float), np.array(current, float))
    ]
    medians = [np.median(sample) if len(sample) else None for sample in samples]
    if not all(map(len, samples)):
        return *map(len, samples), *medians, None, None
    ecdf_pairs = (
        [np.mean(sample <= value + 1e-9 * abs(value)) for sample in samples]
        for value in np.concatenate(samples)
    )
    ks_statistic = max(
        abs(baseline_cdf - current_cdf) for baseline_cdf, current_cdf in ecdf_pairs
    )
    return (
        *map(len, samples),
        *medians,
        ks_statistic,
        bool(ks_statistic > 1.63 * sum(1 / len(sample) for sample in samples) ** 0.5),
    )


def test_drift_matches_reference_for_shifted_tied_and_missing_samples(spark, any_scale):
    rng = np.random.default_rng(0)
    groups = {
        "shifted": (rng.normal(0, 1, 200).tolist(), rng.normal(1, 1, 60).tolist()),
        "tied": (rng.integers(-2, 3, 90).tolist(), [-0.0, 0, 1, 1, -2, math.inf]),
        "rounded": ([-0.3, 0.3] * 20, [-0.1 - 0.2, 0.1 + 0.2] * 20),
        "gone": ([1, 2], [None, math.nan]),
        "new": ([], [5]),
    }
    datasets = (
        [(name, value) for name, samples in groups.items() for value in samples[index]]
        for index in (0, 1)
    )
    dfs = (
        create_small_dataframe(spark, rows, "name string, x double")
        for rows in datasets
    )
    actual = collect_by_key(distribution_drift(*dfs, "x", ["name"]), "name")
    assert {key: row[1:] for key, row in actual.items()} == {
        key: pytest.approx(reference_drift(*samples)) for key, samples in groups.items()
    }
    assert actual["shifted"].drifted and actual["rounded"].distance == 0
