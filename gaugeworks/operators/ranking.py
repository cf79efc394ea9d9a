"""Skew-aware ranks and running sums within groups, plus top-N selection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from gaugeworks.operators.joins import broadcast_join
from gaugeworks.workspace import (
    get_skew_threshold_rows,
    materialize,
    get_shuffle_partitions,
)

Order = Sequence[Column | str]


def has_hot_group(df: DataFrame, by: Sequence[str]) -> bool:
    """Return whether any group exceeds the skew threshold, making it too large for a single task."""
    group_sizes = df.groupBy(*by).agg(count("*").alias("_rows"))
    return (group_sizes.agg(F.max("_rows")).first()[0] or 0) > get_skew_threshold_rows(
        df.sparkSession
    )


def window_sums(
    df: DataFrame, order: Order, sums: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Compute :func:`running_sums` with plain window functions, for groups known to be small."""
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in sums.items()}
        | {
            f"{name}_total": F.sum(value).over(full_window)
            for name, value in sums.items()
        }
    )


def _partitioned_running_sums(
    df: DataFrame, order: Order, sums: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows, sum within each partition, and add offsets from the other partitions."""
    keys = ["_slice", *by]
    # Range bounds are sampled, so materialize to give both downstream branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    subtotals = partitioned.groupBy(*keys).agg(
        *(F.sum(value).alias(f"_own_{name}") for name, value in sums.items())
    )
    subtotal_columns = {name: col(f"_own_{name}") for name in sums}
    offsets = (
        window_sums(subtotals, ["_slice"], subtotal_columns | {"_pieces": lit(1)}, by)
        .filter("_pieces_total > 1")
        .selectExpr(
            *keys,
            *(
                f"{name}{suffix} - _own_{name} AS _carry_{name}{suffix}"
                for name in sums
                for suffix in ("", "_total")
            ),
        )
    )
    local = window_sums(
        partitioned.repartitionById(get_shuffle_partitions(df.sparkSession), "_slice"),
        order,
        sums,
        keys,
    )
    # Safe to broadcast: only a partition's first and last groups can span partitions, so each has at most two offset rows.
    joined = broadcast_join(local, offsets, keys, "left")
    sum_columns = [name + suffix for name in sums for suffix in ("", "_total")]
    adjusted = joined.withColumns(
        {name: expr(f"{name} + coalesce(_carry_{name}, 0)") for name in sum_columns}
    )
    return adjusted.drop("_slice", *(f"_carry_{name}" for name in sum_columns))


def running_sums(
    df: DataFrame, order: Order, sums: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive running sum ``<name>`` and group total ``<name>_total`` for each entry in ``sums``.

    ``order`` must be unique within a group. Checking for skew costs one extra scan of ``df``. If any group
    is hot, the sums are distributed across range partitions instead of using one window partition per group.
    """
    compute_sums = _partitioned_running_sums if has_hot_group(df, by) else window_sums
    return compute_sums(df, order, sums, by)


def with_rank(
    df: DataFrame, order: Order, by: Sequence[str] = (), name: str = "rank_no"
) -> DataFrame:
    """Add the one-based row number within each group as ``<name>`` and the group size as ``<name>_total``."""
    return running_sums(df, order, {name: lit(1)}, by)


def top_n_per_group(
    df: DataFrame, order: Order, n: int, by: Sequence[str], name: str
) -> DataFrame:
    """Return each group's top ``n`` rows, numbered from 1. Spark pushes the limit below the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= n)


def mark_best(
    results: DataFrame,
    key: str,
    order: Order,
    name: str = "is_best",
    eligible: Column | None = None,
) -> DataFrame:
    """Flag the first row by ``order``, considering only rows that satisfy ``eligible`` if provided."""
    candidates = results if eligible is None else results.filter(eligible)
    best_row = candidates.orderBy(*order).select(key).first()
    return results.withColumn(
        name, col(key).eqNullSafe(best_row[key]) if best_row else lit(False)
    )
