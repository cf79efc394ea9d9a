"""Brute-force, single-machine reference implementations of the signal features and the tool dataset."""

import functools
import re

import numpy as np
import pandas as pd

from gaugeworks.operators.signals import STATISTICS
from tests.support import read_stored_rows


def dft_magnitudes(samples):
    """Compute discrete Fourier transform magnitudes directly from the definition, up to the Nyquist bin."""
    n = len(samples)
    roots = np.exp(-2j * np.pi * np.arange(n) / n)
    return np.array(
        [abs(roots[k * np.arange(n) % n] @ samples) for k in range(n // 2 + 1)]
    )


def compute_signal_statistics(samples):
    spectral = [0, 0, 0]
    if len(samples) >= 8 and len(set(samples)) > 1:
        m = dft_magnitudes(samples - samples.mean())
        spectral = [
            min(np.flatnonzero(np.isclose(m, m.max(), 1e-9, 0))),
            np.average(range(len(m)), weights=m),
            m @ m,
        ]
    return [
        np.sqrt(samples @ samples / len(samples)),
        samples.std(),
        max(samples) - min(samples),
        *spectral,
    ]


def summarize_signals(rows, limit=10_000):
    """Map ``(filename, group, channel)`` to ``[length, six statistics]`` for each valid measurement channel."""
    summaries = {}
    for row in rows:
        samples = np.array((row["samples"] or [])[:limit], float)
        samples = samples[np.isfinite(samples)]
        is_measurement = row["grp"] in (
            "signals_machine",
            "signals_sensor",
        ) and not row["channel"].startswith("time_")
        if is_measurement and len(samples):
            summaries[row["filename"], row["grp"], row["channel"]] = [
                len(samples),
                *compute_signal_statistics(samples),
            ]
    return summaries


def to_named_features(summaries):
    """Map ``(filename, feature)`` to its value. On a name collision, keep the last group and channel in sort order."""
    return {
        (filename, f"ch_{re.sub('[ /-]', '_', channel)}_{name}"): value
        for (filename, _, channel), (_, *values) in sorted(summaries.items())
        for name, value in zip(STATISTICS, values)
    }


@functools.cache
def stored_signals(data_dir):
    return summarize_signals(read_stored_rows(data_dir, "run_signals"))


@functools.cache
def dataset(data_dir):
    """Return runs sorted by tool and contact time, raw features and median-imputed features, indexed by filename."""
    raw_runs = pd.DataFrame(read_stored_rows(data_dir, "milling_runs")).rename(
        columns={"cumulated_tool_contact_time": "c"}
    )
    runs = (
        raw_runs[np.isfinite(raw_runs.c)]
        .dropna(subset=["machine", "tool"])
        .drop_duplicates()
    )
    runs["tool_key"] = [
        f"{int(machine)}_{int(tool)}" for machine, tool in zip(runs.machine, runs.tool)
    ]
    runs = runs.sort_values(["tool_key", "c", "filename"]).set_index("filename")
    runs["rul"] = runs.groupby("tool_key").c.transform("max") - runs.c
    runs["lifetime"] = runs.groupby("tool_key").rul.transform("max")
    runs["rul_share"] = (runs.rul / runs.lifetime).fillna(0)
    features = (
        pd.Series(to_named_features(stored_signals(data_dir)))
        .unstack()
        .reindex(runs.index)
        .dropna(axis=1, how="all")
    )
    return runs, features, features.fillna(features.median())


def windows(runs, features, size=10):
    """Map the last filename of each sliding window to the window's feature matrix."""
    return {
        filenames[end - 1]: features.loc[filenames[end - size : end]].to_numpy()
        for filenames in runs.groupby("tool_key").groups.values()
        for end in range(size, len(filenames) + 1)
    }
