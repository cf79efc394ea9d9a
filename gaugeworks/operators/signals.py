"""Feature extraction for sensor signals stored as rows of ``filename``, ``grp``, ``channel`` and ``samples``.

Sample arrays dominate the data volume, so they are reduced map-side. Rows are deduplicated
afterwards, when only a few values per row need to be shuffled.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    desc,
    exists,
    explode,
    get,
    isnull,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    when,
)

from gaugeworks.functions.numeric import is_finite
from gaugeworks.functions.spectra import (
    SPECTRUM_POINTS,
    amplitude_spectra,
    compact_spectra,
    spectral_statistics,
    time_statistics,
)
from gaugeworks.functions.text import quoted
from gaugeworks.operators.batches import map_batches
from gaugeworks.operators.joins import join_lookup, shuffle_join
from gaugeworks.operators.quantiles import sketch_points
from gaugeworks.sources.signals import SIGNAL_GROUPS, TIME_AXIS_PREFIX
from gaugeworks.workspace import materialize

# Features use this many samples from the start of a recording; pass ``limit=None`` to use all samples.
SAMPLE_LIMIT = 10_000

TIME_STATISTICS = ("rms", "std", "ptp")
SPECTRAL_STATISTICS = ("fft_peak_bin", "fft_centroid", "fft_energy")
STATISTICS = (*TIME_STATISTICS, *SPECTRAL_STATISTICS)

SIGNAL_KEY = ("filename", "grp", "channel")

# Map column that holds the remaining features when a caller limits how many channels are pivoted to columns.
RARE_FEATURES = "rare_features"

_CHANNEL_PREFIX_EXPR = "concat('ch_', translate(channel, ' /-', '___')) AS stem"
# When channel prefixes collide within a file, prefer the sensor group, then the channel name that sorts last.
_PREFERRED_STATISTICS_EXPR = (
    f"max_by(struct({', '.join(STATISTICS)}), struct(grp = 'signals_sensor', channel))"
)


def _is_measurement() -> Column:
    return col("grp").isin(*SIGNAL_GROUPS) & ~col("channel").startswith(
        TIME_AXIS_PREFIX
    )


def _truncate_samples(limit: int | None) -> Column:
    if limit is None:
        return col("samples")
    return F.expr(f"IF(size(samples) > {limit}, slice(samples, 1, {limit}), samples)")


def select_measurements(
    signals: DataFrame, limit: int | None = SAMPLE_LIMIT
) -> DataFrame:
    """Select machine and sensor channels, excluding time axes, and truncate them to ``limit`` samples."""
    return signals.filter(_is_measurement()).withColumn(
        "samples", _truncate_samples(limit)
    )


def clean_signals(signals: DataFrame, limit: int | None = SAMPLE_LIMIT) -> DataFrame:
    """Return each measurement's finite samples within the limit, with retained and removed sample counts.

    Duplicates are detected from the key columns, so only the samples of duplicate rows are shuffled.
    """
    measurements = select_measurements(signals, limit).select(*SIGNAL_KEY, "samples")
    duplicate_keys = materialize(
        measurements.groupBy(*SIGNAL_KEY).count().filter("count > 1").drop("count")
    )
    deduplicated = join_lookup(
        measurements, duplicate_keys, SIGNAL_KEY, "left_semi"
    ).dropDuplicates(list(SIGNAL_KEY))
    finite_samples = F.filter("samples", lambda value: is_finite(value)).alias(
        "samples"
    )
    return (
        join_lookup(measurements, duplicate_keys, SIGNAL_KEY, "left_anti")
        .union(deduplicated)
        .select(*SIGNAL_KEY, size("samples").alias("n_read"), finite_samples)
        .filter("size(samples) > 0")
        .selectExpr(
            *SIGNAL_KEY,
            "size(samples) AS n_samples",
            "n_read - size(samples) AS n_removed",
            "samples",
        )
    )


def _compute_statistics(
    arrays: pa.ListArray, kernels: Sequence[Callable], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each array's finite value count and its concatenated kernel outputs, zero-padded to ``width``.

    Arrays with the same finite count are processed as one vectorized batch.
    """
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    finite_mask = np.isfinite(values)
    offsets = np.append(0, np.cumsum(arrays.value_lengths().fill_null(0)))
    offsets -= np.searchsorted(np.flatnonzero(~finite_mask), offsets)
    values = values[finite_mask]
    lengths = np.diff(offsets)
    statistics = np.zeros((len(arrays), width))
    with np.errstate(all="ignore"):
        for length in np.unique(lengths[lengths > 0]):
            row_indices = np.flatnonzero(lengths == length)
            stacked = np.lib.stride_tricks.sliding_window_view(values, length)[
                offsets[row_indices]
            ]
            results = np.hstack([kernel(stacked) for kernel in kernels])
            statistics[row_indices, : results.shape[1]] = results
    return lengths, statistics


def row_statistics(
    signals: DataFrame, limit: int | None = SAMPLE_LIMIT, spectral: bool = True
) -> DataFrame:
    """Replace ``samples`` with ``n_samples`` and per-row statistics, without a shuffle.

    ``n_samples`` counts finite samples within the limit, and is 0 for non-measurement rows.
    """
    names = STATISTICS if spectral else TIME_STATISTICS
    kernels = [time_statistics, spectral_statistics] if spectral else [time_statistics]

    def compute_batch_statistics(batch: pa.RecordBatch) -> list[np.ndarray]:
        lengths, statistics = _compute_statistics(batch["samples"], kernels, len(names))
        return [lengths, *statistics.T]

    fields = ", ".join(f"{name} double" for name in names)
    return map_batches(
        signals.withColumn(
            "samples", when(_is_measurement(), _truncate_samples(limit))
        ),
        compute_batch_statistics,
        f"n_samples int, {fields}",
        keep=[name for name in signals.columns if name != "samples"],
    )


def signal_statistics(
    signals: DataFrame, limit: int | None = SAMPLE_LIMIT, spectral: bool = True
) -> DataFrame:
    """Return one row of time-domain and optional spectral statistics per measurement with a finite sample."""
    statistics = row_statistics(
        signals.filter(_is_measurement()).select(*SIGNAL_KEY, "samples"),
        limit,
        spectral,
    )
    deduplicated = statistics.filter("n_samples > 0").dropDuplicates(list(SIGNAL_KEY))
    return (
        deduplicated.withColumn("fft_peak_bin", F.expr("int(fft_peak_bin)"))
        if spectral
        else deduplicated
    )


def signal_spectra(signals: DataFrame, compact: bool = False) -> DataFrame:
    """Compute each measurement's ``spectrum`` on a common frequency grid from all finite samples, without a shuffle.

    With ``compact``, short signals keep only their native bins; ``expand_spectra`` reconstructs the full spectrum.
    """

    def compute_batch_spectra(batch: pa.RecordBatch) -> list:
        kernel = compact_spectra if compact else amplitude_spectra
        lengths, spectra = _compute_statistics(
            batch["samples"], [kernel], SPECTRUM_POINTS
        )
        return [
            lengths,
            (
                [row[:n_bins] for row, n_bins in zip(spectra, lengths // 2 + 1)]
                if compact
                else spectra
            ),
        ]

    spectra_df = map_batches(
        select_measurements(signals, limit=None).select(*SIGNAL_KEY, "samples"),
        compute_batch_spectra,
        "n_samples int, spectrum array<double>",
        SIGNAL_KEY,
    )
    return spectra_df.filter("n_samples > 0")


def named_features(
    statistics: DataFrame, keys: Sequence[str] = ("filename",)
) -> DataFrame:
    """Unpivot :func:`row_statistics` output to one row per file and ``feature``, named ``ch_<channel>_<statistic>``."""
    preferred = (
        statistics.filter("n_samples > 0")
        .groupBy(*keys, F.expr(_CHANNEL_PREFIX_EXPR))
        .agg(F.expr(f"{_PREFERRED_STATISTICS_EXPR} AS winner"))
    )
    stack_args = ", ".join(
        f"concat(stem, '_{name}'), winner.{name}" for name in STATISTICS
    )
    return preferred.selectExpr(
        *keys, f"stack({len(STATISTICS)}, {stack_args}) AS (feature, feature_value)"
    )


def select_channel_prefixes(
    signals: DataFrame,
    existing_columns: Sequence[str] = (),
    max_channels: int | None = None,
) -> tuple[list[str], bool]:
    """Return the ``ch_<channel>`` prefixes to pivot and whether any were excluded, without reading samples.

    All prefixes are selected unless ``max_channels`` limits them to the most frequent. Channels already in a
    stored table's ``existing_columns`` keep their columns regardless of the limit.
    """
    prefix_counts = (
        signals.filter(_is_measurement()).groupBy(F.expr(_CHANNEL_PREFIX_EXPR)).count()
    )
    if max_channels is None:
        return sorted(row.stem for row in prefix_counts.collect()), False
    stored_prefixes = [
        name.removesuffix("_rms")
        for name in map(feature_of, existing_columns)
        if name.endswith("_rms")
    ]
    ranked = prefix_counts.orderBy(
        ~col("stem").isin(stored_prefixes), desc("count"), "stem"
    )
    capacity = max(max_channels, len(stored_prefixes))
    candidates = [row.stem for row in ranked.take(capacity + 1)]
    capacity -= len(set(stored_prefixes) - set(candidates))
    return sorted(candidates[:capacity]), len(candidates) > capacity


def feature_of(column: str) -> str:
    """Return the feature name for a wide-table column by stripping any ``~<n>`` suffix."""
    return re.sub(r"~[0-9]+\Z", "", column)


def feature_columns(
    features: Iterable[str], existing_columns: Sequence[str] = ()
) -> dict[str, str]:
    """Map features to column names, appending ``~<n>`` to resolve case-insensitive collisions."""
    columns = {feature_of(column): column for column in existing_columns}
    name_counts = Counter(feature.lower() for feature in columns)
    for feature in features:
        if feature not in columns:
            n_collisions = name_counts[feature.lower()]
            columns[feature] = f"{feature}~{n_collisions}" if n_collisions else feature
            name_counts[feature.lower()] += 1
    return columns


def _pivot_to_columns(
    statistics: DataFrame, prefixes: Sequence[str], existing_columns: Sequence[str]
) -> DataFrame:
    if not prefixes:
        return statistics.select("filename").distinct()
    index = when(
        col("n_samples") > 0,
        array_position(lit(list(prefixes)), F.expr(_CHANNEL_PREFIX_EXPR)),
    )
    indices = list(range(1, len(prefixes) + 1))
    pivoted = (
        statistics.withColumn("slot", index)
        .groupBy("filename")
        .pivot("slot", indices)
        .agg(F.expr(_PREFERRED_STATISTICS_EXPR))
    )
    exprs = {
        f"{prefix}_{name}": f"`{index}`.{name}"
        for index, prefix in zip(indices, prefixes)
        for name in STATISTICS
    }
    columns = feature_columns(exprs, existing_columns)
    return pivoted.selectExpr(
        "filename", *(f"{expr} AS {quoted(columns[f])}" for f, expr in exprs.items())
    )


def pivot_features(
    statistics: DataFrame,
    prefixes: Sequence[str],
    has_rare: bool = False,
    existing_columns: Sequence[str] = (),
) -> DataFrame:
    """Pivot :func:`row_statistics` output to one row per file and a column per feature of ``prefixes``, in one shuffle.

    With ``has_rare``, all other features go in the ``RARE_FEATURES`` map. A file with no usable channel gets a
    row of nulls. ``existing_columns`` lists the columns of a stored table that the result must be compatible with.
    """
    if not has_rare:
        return _pivot_to_columns(statistics, prefixes, existing_columns)
    statistics = materialize(statistics)
    rare_features = named_features(
        statistics.filter(~F.expr(_CHANNEL_PREFIX_EXPR).isin(list(prefixes)))
    )
    map_expr = map_from_entries(
        sort_array(collect_list(struct("feature", "feature_value")))
    )
    rare_maps = rare_features.groupBy("filename").agg(map_expr.alias(RARE_FEATURES))
    return shuffle_join(
        _pivot_to_columns(statistics, prefixes, existing_columns),
        rare_maps,
        ["filename"],
        "left",
    )


def feature_table(
    signals: DataFrame,
    limit: int | None = SAMPLE_LIMIT,
    existing_columns: Sequence[str] = (),
    max_channels: int | None = None,
) -> DataFrame:
    """Build the wide feature table from signal rows, with six feature columns per channel.

    For thousands of sparse channels, set ``max_channels`` to pivot only that many and store the rest in a map.
    """
    stats = row_statistics(signals.select(*SIGNAL_KEY, "samples"), limit)
    return pivot_features(
        stats,
        *select_channel_prefixes(signals, existing_columns, max_channels),
        existing_columns,
    )


def unpivot_features(
    wide_df: DataFrame, keys: Sequence[str] = ("filename",)
) -> DataFrame:
    """Unpivot a wide table to one row of ``feature`` and ``feature_value`` per file and non-null feature."""
    columns = [name for name in wide_df.columns if name not in (*keys, RARE_FEATURES)]
    values = f"CAST(array({', '.join(map(quoted, columns))}) AS array<double>)"
    names = lit([feature_of(column) for column in columns]).cast("array<string>")
    exploded = wide_df.selectExpr(
        *keys, f"posexplode({values}) AS (position, feature_value)"
    )
    long_df = exploded.filter("feature_value IS NOT NULL").select(
        *keys, get(names, "position").alias("feature"), "feature_value"
    )
    return (
        long_df.union(wide_df.select(*keys, explode(RARE_FEATURES)))
        if RARE_FEATURES in wide_df.columns
        else long_df
    )


def approximate_medians(features: DataFrame, n_points: int = 500) -> DataFrame:
    """Return the exact count and approximate median of finite values per feature in :func:`named_features` output."""
    points = sketch_points(
        features.filter(is_finite("feature_value")),
        "feature_value",
        n_points,
        ["feature"],
    )
    return points.groupBy("feature").agg(
        F.expr(f"sum(weight) DIV {n_points} AS n"),
        F.expr("percentile(point, 0.5, weight) AS median_value"),
    )


def channel_catalog(signals: DataFrame, limit: int = SAMPLE_LIMIT) -> DataFrame:
    """Summarize file counts, signal lengths and non-finite samples per group and channel, including time axes."""
    finite_count = size(F.filter("samples", lambda value: is_finite(value)))
    sample_counts = signals.select(
        *SIGNAL_KEY,
        F.expr("coalesce(array_size(samples), 0) AS length"),
        when(isnull("samples"), 0).otherwise(finite_count).alias("n_finite"),
    )
    return (
        sample_counts.distinct()
        .groupBy("grp", "channel")
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("min(length) AS min_length"),
            F.expr("max(length) AS max_length"),
            F.expr("sum(length) AS total_samples"),
            F.expr("sum(length - n_finite) AS n_non_finite"),
            F.expr(f"count_if(length > {limit}) AS n_over_limit"),
        )
    )


def signal_coverage(
    manifest: DataFrame, signals: DataFrame, limit: int | None = SAMPLE_LIMIT
) -> DataFrame:
    """Classify each file in the manifest or the signals as 'ok', 'unusable', 'no_signals' or 'unlisted'."""
    is_usable = _is_measurement() & exists(
        _truncate_samples(limit), lambda value: is_finite(value)
    )
    channels = signals.select(*SIGNAL_KEY, is_usable.alias("usable")).distinct()
    combined = channels.selectExpr("filename", "false AS listed", "usable").union(
        manifest.selectExpr("filename", "true", "false")
    )
    files = combined.groupBy("filename").agg(
        F.expr("bool_or(listed) AS in_manifest"),
        F.expr("count_if(NOT listed) AS n_channels"),
        F.expr("count_if(usable) AS n_usable"),
    )
    status_expr = """CASE
        WHEN NOT in_manifest THEN 'unlisted' WHEN n_channels = 0 THEN 'no_signals'
        WHEN n_usable = 0 THEN 'unusable' ELSE 'ok' END"""
    return files.withColumn("status", F.expr(status_expr))
