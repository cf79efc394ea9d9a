"""Build the training dataset for life models from the run manifest and signal features."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions.text import quoted
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.cleaning import conform_schema, drop_junk_columns
from gaugeworks.operators.dataset import RunDataset, build_dataset
from gaugeworks.operators.runs import (
    MANIFEST_COLUMNS,
    split_tools,
    tool_lifetimes,
    filter_valid_runs,
    with_remaining_life,
    with_step_no,
)
from gaugeworks.operators.vectors import select_features
from gaugeworks.sources.csv import write_csv
from gaugeworks.sources.storage import write_output, write_table
from gaugeworks.sources.tables import read_csv_or_parquet
from gaugeworks.workspace import materialize, run_concurrently

_log = logging.getLogger(__name__)


def read_manifest(
    spark: SparkSession, path: str, with_extras: bool = False
) -> DataFrame:
    """Read the run manifest from Parquet or CSV with a header, raising an error that lists any missing columns.

    Set ``with_extras`` to keep additional numeric columns, such as feed or depth of cut.
    """
    manifest = drop_junk_columns(read_csv_or_parquet(spark, path))
    column_types = {name: dtype for name, (_, dtype) in MANIFEST_COLUMNS.items()}
    for name in select_features(manifest) if with_extras else ():
        column_types.setdefault(name.strip().lower(), "double")
    return conform_schema(
        manifest, {name: (quoted(name), dtype) for name, dtype in column_types.items()}
    )


def with_manifest_features(features: DataFrame, manifest: DataFrame) -> DataFrame:
    """Join any extra manifest columns to the wide feature table, using a full outer join on ``filename``."""
    extra_cols = [
        quoted(name) for name in manifest.columns if name not in MANIFEST_COLUMNS
    ]
    if not extra_cols:
        return features
    return features.join(
        manifest.select("filename", *extra_cols).distinct().hint("merge"),
        "filename",
        "full",
    )


def labelled_runs(manifest: DataFrame) -> DataFrame:
    """Return the manifest's valid runs labelled with their remaining useful life."""
    runs = filter_valid_runs(manifest)
    return with_remaining_life(runs, tool_lifetimes(runs))


def ordered_runs(manifest: DataFrame, split_seed: int | None = None) -> DataFrame:
    """Return labelled runs with ``step_no`` for windowing and, if a seed is given, their tool's split in ``side``."""
    runs = materialize(filter_valid_runs(manifest))
    numbered_runs, tools = run_concurrently(
        runs.sparkSession,
        lambda: with_step_no(runs),
        lambda: materialize(
            tool_lifetimes(runs)
            if split_seed is None
            else split_tools(runs, split_seed)
        ),
    )
    return materialize(with_remaining_life(numbered_runs, tools))


def ordered_dataset(
    manifest: DataFrame, features: DataFrame, split_seed: int | None = None
) -> RunDataset:
    """Build the modelling dataset from :func:`ordered_runs` and the signal features."""
    runs, features = run_concurrently(
        manifest.sparkSession,
        lambda: ordered_runs(manifest, split_seed),
        lambda: materialize(features),
    )
    return build_dataset(runs, features)


def run_tool_holdout(manifest: DataFrame, path: str, seed: int = 42) -> DataFrame:
    """Write runs to the ``side=train`` and ``side=test`` partitions under ``path``, and return each tool's split."""
    runs = materialize(filter_valid_runs(manifest))
    tools = materialize(split_tools(runs, seed))
    write_output(with_remaining_life(runs, tools), path, "parquet", ["side"])
    return tools


def run_tool_dataset(
    manifest: DataFrame, features: DataFrame, output_dir: str
) -> RunDataset:
    """Write the wide modelling table to ``dataset`` and its run and feature counts to ``report``."""
    dataset = build_dataset(labelled_runs(manifest), features)
    shape = (
        write_table(dataset.wide(), f"{output_dir}/dataset").count(),
        len(dataset.medians),
    )
    write_csv(
        create_small_dataframe(
            manifest.sparkSession, [shape], "n_runs bigint, n_features int"
        ),
        f"{output_dir}/report",
    )
    _log.info("The dataset has %d runs and %d features", *shape)
    return dataset
