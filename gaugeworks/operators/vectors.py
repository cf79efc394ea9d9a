"""Feature vector assembly, median imputation and standardisation.

Fit and transform are separate steps, so statistics fitted on training rows can be saved and applied to
other data. Fitted statistics have one value per feature and are inlined as literals in the query plan.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, forall, lit, size, transform
from pyspark.sql.types import BooleanType, NumericType

from gaugeworks.functions.numeric import finite_or_null, is_finite
from gaugeworks.functions.text import quoted
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.quantiles import quantiles


def _array_literal_sql(values: Iterable[float], element_type: str = "double") -> str:
    """Build a SQL array literal. Values are cast from strings to preserve full precision and support 'inf'."""
    return f"CAST(array({', '.join(repr(str(value)) for value in values)}) AS array<{element_type}>)"


def select_features(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric and boolean columns not in ``exclude``."""
    numeric_columns = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    )
    return [name for name in numeric_columns if name not in exclude]


def assemble_finite_vector(columns: Sequence[str | None]) -> Column:
    """Assemble columns into a vector, using null for non-finite values and for columns given as None."""
    elements_sql = ", ".join(
        f"double({quoted(name) if name else 'NULL'})" for name in columns
    )
    return transform(
        expr(f"CAST(array({elements_sql}) AS array<double>)"),
        lambda value: finite_or_null(value),
    )


def is_complete(column: str, width: int) -> Column:
    """Check that the vector has exactly ``width`` values, all finite. The result is never null."""
    all_finite = forall(column, lambda value: is_finite(value))
    return coalesce((size(column) == width) & all_finite, lit(False))


def _explode_vector(df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr(f"posexplode({column}) AS (position, value)")


def fit_medians(df: DataFrame, column: str) -> dict[int, float]:
    """Compute the exact median at each vector position, omitting positions that are always null."""
    medians = quantiles(
        _explode_vector(df, column), "value", {"median": 0.5}, ["position"]
    )
    return dict(sorted(medians.select("position", "median").collect()))


def select_positions(column: str, positions: Iterable[int]) -> Column:
    """Select the vector elements at the given positions."""
    return expr(
        f"transform({_array_literal_sql(positions, 'int')}, position -> {column}[position])"
    )


def impute(column: str, medians: Iterable[float]) -> Column:
    """Replace each null in the vector with the median for its position."""
    return expr(
        f"zip_with({column}, {_array_literal_sql(medians)}, (value, median) -> coalesce(value, median))"
    )


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation. Constant features use a deviation of 1."""

    mean: np.ndarray
    deviation: np.ndarray

    def standardize(self, column: str) -> Column:
        """Convert the vector to z-scores."""
        z_score_sql = f"(value - {_array_literal_sql(self.mean)}[i]) / {_array_literal_sql(self.deviation)}[i]"
        return expr(f"transform({column}, (value, i) -> {z_score_sql})")

    def to_frame(
        self, spark: SparkSession, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one row of ``feature``, ``mean`` and ``deviation`` per feature. Names default to positions."""
        names = list(map(str, range(len(self.mean)))) if names is None else names
        rows = zip(names, self.mean.tolist(), self.deviation.tolist())
        return create_small_dataframe(
            spark, rows, "feature string, mean double, deviation double"
        )


def fit_scaling(df: DataFrame, column: str) -> Scaling:
    """Fit a :class:`Scaling` on vectors without nulls. Empty input yields a scaling with no features."""
    stats_df = (
        _explode_vector(df, column)
        .groupBy("position")
        .agg(
            expr("IF(min(value) = max(value), min(value), avg(value)) AS mean"),
            expr(
                "IF(min(value) = max(value) OR stddev_pop(value) = 0, 1, stddev_pop(value)) AS deviation"
            ),
        )
    )
    rows = sorted(stats_df.collect())
    return Scaling(
        np.array([row.mean for row in rows]), np.array([row.deviation for row in rows])
    )
