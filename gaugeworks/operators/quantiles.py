"""Exact quantiles for groups of any size, plus outlier capping and equal-frequency binning.

Spark's built-in ``percentile`` holds all values of a group in one buffer. This module does so only after
checking that every group is small. Otherwise a quantile sketch first brackets each target position, and
values outside the brackets are clamped, leaving few distinct values to shuffle and rank.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    lit,
    percentile_approx,
)

from gaugeworks.functions.numeric import any_of
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.ranking import has_hot_group, running_sums
from gaugeworks.workspace import materialize

# The sketch's rank error is at most n / SKETCH_ACCURACY; brackets use three times that as a margin.
SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 3 / SKETCH_ACCURACY
_TASKS_PER_BAND = 1000
_CAP_POINTS = 2000

Levels = Mapping[str, Fraction | float]


def _estimate_brackets(
    values: DataFrame, levels: Sequence[Fraction], by: Sequence[str]
) -> DataFrame:
    """Return bounds ``_low_<k>`` and ``_high_<k>`` guaranteed to enclose the k-th quantile of each large group.

    Sketches are merged only within bands of partitions, so no single task has to merge all sketches of a group.
    The group's quantile lies between the minimum and maximum of the per-band quantiles.
    """
    percentages = [
        min(max(level + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for level in levels
        for sign in (-1, 1)
    ]
    band_quantiles = (
        values.withColumn("_band", expr(f"spark_partition_id() DIV {_TASKS_PER_BAND}"))
        .groupBy(*by, "_band")
        .agg(
            percentile_approx("value", percentages, SKETCH_ACCURACY).alias("edges"),
            count("*").alias("_rows"),
        )
    )
    bound_exprs = [
        expr(f"{agg_func}(edges[{2 * k + offset}]) AS _{name}_{k}")
        for k in range(len(levels))
        for offset, (agg_func, name) in enumerate([("min", "low"), ("max", "high")])
    ]
    # Skip smaller groups, where the margin could be less than one row.
    brackets = band_quantiles.groupBy(*by).agg(
        F.sum("_rows").alias("_rows"), *bound_exprs
    )
    return brackets.filter(f"_rows >= {SKETCH_ACCURACY}").drop("_rows")


def _clamp_to_brackets(
    values: DataFrame, levels: Sequence[Fraction], by: Sequence[str]
) -> DataFrame:
    """Clamp values outside all brackets to a bracket boundary, preserving ranks within each bracket."""
    cases = " ".join(
        f"WHEN value <= _high_{k} THEN greatest(value, _low_{k})"
        for k in range(len(levels))
    )
    clamp_expr = (
        f"CASE {cases} ELSE coalesce(_high_{len(levels) - 1}, value) END AS value"
    )
    return join_lookup(
        values, _estimate_brackets(values, sorted(levels), by), by, "left"
    ).selectExpr(*by, clamp_expr)


def _quantile_positions(levels: Mapping[str, Fraction], n: str) -> dict[str, str]:
    """Build SQL for the floor and ceiling of each quantile's zero-based position in a group of size ``n``."""
    return {
        f"{name}_{side}": f"(({n} - 1) * {level.numerator} + {ceil * (level.denominator - 1)}) DIV {level.denominator}"
        for name, level in levels.items()
        for ceil, side in enumerate(("lower", "upper"))
    }


def _small_group_order_statistics(
    values: DataFrame, levels: Mapping[str, Fraction], by: Sequence[str]
) -> DataFrame:
    groups = values.groupBy(*by).agg(
        expr("count(*) AS n"), expr("sort_array(collect_list(value)) AS sorted")
    )
    exprs = (
        f"get(sorted, int({position})) AS {name}"
        for name, position in _quantile_positions(levels, "n").items()
    )
    return groups.selectExpr(*by, "n", *exprs)


def _hot_group_order_statistics(
    values: DataFrame, levels: Mapping[str, Fraction], by: Sequence[str]
) -> DataFrame:
    value_counts = (
        _clamp_to_brackets(values, list(levels.values()), by)
        .groupBy(*by, "value")
        .count()
    )
    cumulative_counts = running_sums(
        materialize(value_counts), ["value"], {"_through": col("count")}, by
    )
    exprs = (
        expr(f"min(value) FILTER (WHERE _through > {position}) AS {name}")
        for name, position in _quantile_positions(levels, "_through_total").items()
    )
    return cumulative_counts.groupBy(*by).agg(expr("sum(count) AS n"), *exprs)


def order_statistics(
    df: DataFrame, column: str, levels: Levels, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's non-null count ``n`` and the values around zero-based position ``level * (n - 1)``.

    Each named level produces ``<name>_lower``, ``<name>_upper`` and ``<name>_weight`` (the fractional part
    of the position). Positions use integer arithmetic to avoid floating-point error.
    """
    rational_levels = {
        name: Fraction(level).limit_denominator(1_000_000)
        for name, level in levels.items()
    }
    values = df.selectExpr(*by, f"double({column}) AS value").filter(
        "value IS NOT NULL"
    )
    compute_statistics = (
        _hot_group_order_statistics
        if has_hot_group(values, by)
        else _small_group_order_statistics
    )
    weight_exprs = (
        f"(n - 1) * {level.numerator} % {level.denominator} / {level.denominator} AS {name}_weight"
        for name, level in rational_levels.items()
    )
    return compute_statistics(values, rational_levels, by).selectExpr(
        "*", *weight_exprs
    )


def quantiles(
    df: DataFrame, column: str, levels: Levels, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's non-null count ``n`` and exact, linearly interpolated quantile at each named level."""
    quantile_exprs = (
        f"IF({name}_lower = {name}_upper, {name}_lower, "
        f"{name}_lower + ({name}_upper - {name}_lower) * {name}_weight) AS {name}"
        for name in levels
    )
    return order_statistics(df, column, levels, by).selectExpr(
        *by, "n", *quantile_exprs
    )


def stack_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value`` so they can be processed in one pass."""
    numeric_df = df.selectExpr(*by, *(f"double({name}) AS {name}" for name in columns))
    return numeric_df.unpivot(list(by), list(columns), "column_name", "value")


def column_quantiles(
    df: DataFrame, specs: Mapping[str, tuple[str, float]], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with an exact quantile for each ``name: (column, level)`` in ``specs``."""
    columns = list(dict.fromkeys(column for column, _ in specs.values()))
    level_names = {
        level: f"level_{position}" for position, (_, level) in enumerate(specs.values())
    }
    quantiles_df = quantiles(
        stack_columns(df, columns, by),
        "value",
        {name: level for level, name in level_names.items()},
        [*by, "column_name"],
    )
    return quantiles_df.groupBy(*by).agg(
        *(
            expr(
                f"max({level_names[level]}) FILTER (WHERE column_name = '{column}') AS {name}"
            )
            for name, (column, level) in specs.items()
        )
    )


def sketch_points(
    df: DataFrame, value: str, n_points: int, by: Sequence[str] = ()
) -> DataFrame:
    """Approximate each group's distribution with weighted points in a single pass.

    Each band of partitions emits ``n_points`` evenly spaced quantiles as ``point`` and its value count as
    ``weight``, so no single task has to merge all sketches of a group. The relative rank error is at most
    1 / (2 * n_points) plus the sketch's error, and a group's weights sum to ``n_points`` times its exact count.
    """
    levels = f"array({', '.join(f'{(k + 0.5) / n_points}D' for k in range(n_points))})"
    return (
        df.withColumn("_band", expr(f"spark_partition_id() DIV {_TASKS_PER_BAND}"))
        .groupBy(*by, "_band")
        .agg(
            count(value).alias("weight"),
            expr(f"percentile_approx({value}, {levels}, {SKETCH_ACCURACY}) AS _all"),
        )
        .select(*by, "weight", explode_outer("_all").alias("point"))
    )


def fit_caps(
    df: DataFrame,
    columns: Sequence[str],
    level: float = 0.995,
    by: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Return one row per group with each column's upper clipping threshold as ``<column>_cap``.

    With ``exact=False``, caps come from a single-pass sketch with a rank error of at most 0.04%.
    """
    if exact:
        return column_quantiles(
            df, {f"{name}_cap": (name, level) for name in columns}, by
        )
    points = sketch_points(
        stack_columns(df, columns, by), "value", _CAP_POINTS, [*by, "column_name"]
    )
    cap_exprs = (
        f"percentile(point, {level}, weight) FILTER (WHERE column_name = '{c}') AS {c}_cap"
        for c in columns
    )
    return points.groupBy(*by).agg(*map(expr, cap_exprs))


def cap_outliers(
    df: DataFrame, columns: Sequence[str], level: float = 0.995, by: Sequence[str] = ()
) -> DataFrame:
    """Cap each column at its group's exact quantile, flagging changed rows as ``clipped``.

    All rows and nulls are preserved. ``df`` is scanned several times.
    """
    if not columns:
        return df.withColumn("clipped", lit(False))
    updates = {
        name: expr(f"IF({name} > {name}_cap, {name}_cap, double({name}))")
        for name in columns
    }
    updates["clipped"] = any_of(expr(f"{name} > {name}_cap") for name in columns)
    capped = join_lookup(df, fit_caps(df, columns, level, by), by, "left").withColumns(
        updates
    )
    return capped.drop(*(f"{name}_cap" for name in columns))


def summarize_clipping(
    df: DataFrame, columns: Sequence[str], level: float = 0.995, exact: bool = True
) -> DataFrame:
    """Return one row per column with its cap, the number of values above it, and their total excess."""
    summary_structs = ", ".join(
        f"""struct(
            '{c}' AS column_name, count({c}) AS n, max({c}_cap) AS cap, count_if({c} > {c}_cap) AS n_above,
            double(max({c})) AS max_value,
            coalesce(sum({c} - {c}_cap) FILTER (WHERE {c} > {c}_cap), 0) AS clipped_amount)"""
        for c in columns
    )
    with_caps = join_lookup(df, fit_caps(df, columns, level, exact=exact), ())
    return with_caps.selectExpr(f"array({summary_structs}) AS effects").selectExpr(
        "inline(effects)"
    )


def quantile_bins(
    df: DataFrame,
    column: str,
    n_bins: int = 3,
    by: Sequence[str] = (),
    name: str = "bin_no",
) -> DataFrame:
    """Add a zero-based equal-frequency bin index. Duplicate edges are dropped and bins are right-inclusive.

    No value lies between the two order statistics around an edge, so rows are compared with the lower one.
    This avoids rounding error from interpolating the edge.
    """
    edge_stats = order_statistics(
        df, column, {f"e{k}": Fraction(k, n_bins) for k in range(n_bins)}, by
    )
    edge_exprs = [
        f"IF(e{k}_lower < e{k}_upper OR e{k}_lower > e{k - 1}_lower, e{k}_lower, NULL) AS _limit_{k}"
        for k in range(1, n_bins)
    ]
    bin_expr = " + ".join(
        ["0", *(f"IF({column} > _limit_{k}, 1, 0)" for k in range(1, n_bins))]
    )
    binned = join_lookup(
        df, edge_stats.selectExpr(*by, *edge_exprs), by, "left"
    ).withColumn(name, expr(bin_expr))
    return binned.drop(*(f"_limit_{k}" for k in range(1, n_bins)))
