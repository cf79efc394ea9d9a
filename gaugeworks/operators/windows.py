"""Sliding windows over each tool's runs, and their assignment to fit, validation and test splits.

A window is identified by its last run, whose ``step_no`` is therefore at least the window size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, explode, expr, lit

from gaugeworks.operators.splits import split_random
from gaugeworks.workspace import get_skew_threshold_rows

WINDOW_SIZE = 10

# A window is healthy if its remaining-life fraction exceeds HEALTHY_SHARE. Training falls back to all
# windows when there are too few healthy ones (at most HEALTHY_FALLBACK_THRESHOLD).
HEALTHY_SHARE = 0.5
HEALTHY_FALLBACK_THRESHOLD = 10

_BLOCK_ROWS = 256


def split_into_overlapping_blocks(df: DataFrame, step_col: str, size: int) -> DataFrame:
    """Split each entity's rows into overlapping blocks so window functions can run in parallel.

    ``step_col`` must number each entity's rows from 1. Adds ``_block`` and ``_lent``: the last ``size - 1``
    rows of each block are copied into the next, where ``_lent`` flags them as overlap rows.
    """
    block_size = max(min(_BLOCK_ROWS, get_skew_threshold_rows(df.sparkSession)), size)
    block_id_sql = f"({step_col} - 1) DIV {block_size}"
    blocks = df.withColumn(
        "_block",
        expr(
            f"explode(sequence({block_id_sql}, ({step_col} + {size - 2}) DIV {block_size}))"
        ),
    )
    return blocks.withColumn("_lent", expr(f"_block != {block_id_sql}"))


def trailing_rows(
    df: DataFrame,
    entity_col: str,
    step_col: str,
    value_col: str,
    size: int,
    output_col: str,
) -> DataFrame:
    """Collect ``value_col`` from the current and up to ``size - 1`` preceding rows into ``output_col``, oldest first."""
    window_spec = (
        Window.partitionBy(entity_col, "_block")
        .orderBy(step_col)
        .rowsBetween(1 - size, Window.currentRow)
    )
    windowed_df = split_into_overlapping_blocks(df, step_col, size).withColumn(
        output_col, collect_list(value_col).over(window_spec)
    )
    return windowed_df.filter("NOT _lent").drop("_block", "_lent")


def sliding_windows(
    runs: DataFrame, column: str = "features", size: int = WINDOW_SIZE
) -> DataFrame:
    """Return one row per full window at stride 1, with its last run's columns and its runs' vectors as ``x``."""
    return (
        trailing_rows(runs, "tool_key", "step_no", column, size, "x")
        .filter(f"step_no >= {size}")
        .drop(column)
    )


def assign_window_splits(
    runs: DataFrame, sizes: Sequence[int] = (WINDOW_SIZE,), seed: int = 42
) -> DataFrame:
    """Return one row per ``window_size`` and window, with its split in ``side``: 'fit', 'validation' or 'test'.

    Windows from test tools form the test set. Exactly 20% of the rest, rounded up, form the validation set.
    """
    window_ends = runs.select(
        "filename",
        "tool_key",
        "step_no",
        "rul_share",
        "side",
        explode(lit(list(sizes))).alias("window_size"),
    ).filter("step_no >= window_size")
    train_df = split_random(
        window_ends.filter("side = 'train'"), "filename", seed=seed, by=["window_size"]
    )
    return train_df.unionByName(window_ends.filter("side = 'test'"))


def select_healthy(
    windows: DataFrame,
    rul_share_threshold: float = HEALTHY_SHARE,
    fallback_threshold: int = HEALTHY_FALLBACK_THRESHOLD,
) -> DataFrame:
    """Select early-life windows for training an anomaly model.

    If at most ``fallback_threshold`` qualify, return all windows with ``fallback`` set to true.
    """
    healthy_df = windows.filter(col("rul_share") > rul_share_threshold)
    use_fallback = healthy_df.count() <= fallback_threshold
    return (windows if use_fallback else healthy_df).withColumn(
        "fallback", lit(use_fallback)
    )
