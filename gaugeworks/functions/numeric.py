"""Numeric and boolean expressions that safely handle nulls, NaN, zeros and very large values."""

import functools
import math
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log1p,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite. False for NaN, which Spark orders above infinity, and null for null input."""
    value = col(value) if isinstance(value, str) else value
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, else null."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1.0 / (1.0 + exp(-logit))


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflowing on large values."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. A null result becomes false, so a negated filter keeps those rows."""
    return coalesce(functools.reduce(operator.or_, conditions, lit(False)), lit(False))


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a deterministic bigint, independent of partitioning and task retries."""
    return xxhash64(lit(seed), *keys)


def seeded_uniform(low: float, high: float, seed: int, *keys: Column | str) -> Column:
    """Return a uniform sample from [low, high) that depends only on the seed and keys."""
    return low + shiftrightunsigned(seeded_hash(seed, *keys), 11) * (
        (high - low) / 2**53
    )
