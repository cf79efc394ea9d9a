"""Random splits with exact sizes.

Rows are ranked by a seeded hash of their key, so splits are deterministic regardless of row order or
partitioning. Each operator adds a ``side`` or ``fold`` column and scans its input more than once.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from gaugeworks.functions.numeric import seeded_hash
from gaugeworks.operators.quantiles import quantile_bins
from gaugeworks.operators.ranking import with_rank

MAX_CLASSES = 1000


def _draw(df: DataFrame, key: str, seed: int, by: Sequence[str]) -> DataFrame:
    return with_rank(df, [seeded_hash(seed, key), key], by, "_draw")


def _to_fraction(value: float) -> Fraction:
    return Fraction(value).limit_denominator(1_000_000)


def split_random(
    df: DataFrame,
    key: str,
    fraction: float = 0.2,
    seed: int = 42,
    by: Sequence[str] = (),
    splits: tuple[str, str] = ("fit", "validation"),
) -> DataFrame:
    """Assign exactly ``ceil(n * fraction)`` of each group's n rows to ``splits[1]`` and the rest to ``splits[0]``."""
    ratio = _to_fraction(fraction)
    split_expr = f"IF((_draw - 1) * {ratio.denominator} < _draw_total * {ratio.numerator}, '{splits[1]}', '{splits[0]}')"
    return (
        _draw(df, key, seed, by)
        .withColumn("side", expr(split_expr))
        .drop("_draw", "_draw_total")
    )


def split_into_folds(
    df: DataFrame, key: str, n_folds: int, seed: int = 42
) -> DataFrame:
    """Assign rows to folds, numbered from 0, whose sizes differ by at most one."""
    with_folds = _draw(df, key, seed, ()).withColumn(
        "fold", expr(f"int((_draw - 1) % {n_folds})")
    )
    return with_folds.drop("_draw", "_draw_total")


def split_stratified(
    df: DataFrame, key: str, label: str, fraction: float = 0.3, seed: int = 34
) -> DataFrame:
    """Hold out ``ceil(n * fraction)`` rows as 'test', allocated across classes by the largest remainder method."""
    class_counts = dict(df.groupBy(label).count().orderBy(label).take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"{label} has over {MAX_CLASSES} values, so it is not a class label"
        )
    total = sum(class_counts.values())
    n_test = math.ceil(total * _to_fraction(fraction))
    quotas = {value: count * n_test // total for value, count in class_counts.items()}
    by_remainder = sorted(
        class_counts, key=lambda value: -(class_counts[value] * n_test % total)
    )
    for value in by_remainder[: n_test - sum(quotas.values())]:
        quotas[value] += 1
    quota = coalesce(
        *(when(col(label).eqNullSafe(value), n) for value, n in quotas.items()), lit(0)
    )
    split_expr = when(col("_draw") <= quota, "test").otherwise("train")
    return (
        _draw(df, key, seed, [label])
        .withColumn("side", split_expr)
        .drop("_draw", "_draw_total")
    )


def split_by_entity(
    entities: DataFrame,
    key: str,
    stratify_by: str,
    n_strata: int = 3,
    fraction: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Hold out entities as 'test', stratified by equal-frequency bins of ``stratify_by``.

    Adds ``stratum`` and ``n_held_out``: the stratum size times ``fraction``, rounded half to even, with a
    minimum of 1. A stratum with only one entity is always assigned to 'train'.
    """
    ratio = _to_fraction(fraction)
    quota = f"IF(_draw_total = 1, 0, greatest(1, bround(_draw_total * {ratio.numerator} / {ratio.denominator})))"
    return (
        _draw(
            quantile_bins(entities, stratify_by, n_strata, name="stratum"),
            key,
            seed,
            ["stratum"],
        )
        .withColumn("n_held_out", expr(f"bigint({quota})"))
        .withColumn("side", expr("IF(_draw <= n_held_out, 'test', 'train')"))
        .drop("_draw", "_draw_total")
    )
