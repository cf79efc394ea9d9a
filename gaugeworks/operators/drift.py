"""Detect distribution drift with an exact two-sample Kolmogorov-Smirnov test per group.

Equal values are pre-aggregated before the shuffle, and a large group's running sums are distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from gaugeworks.functions.numeric import is_finite
from gaugeworks.operators.joins import shuffle_join
from gaugeworks.operators.quantiles import column_quantiles
from gaugeworks.operators.ranking import running_sums
from gaugeworks.workspace import materialize

# Kolmogorov-Smirnov critical value at the 1% significance level.
CRITICAL_VALUE = 1.63

# Values within this relative tolerance differ only by rounding and are treated as ties.
TIE_TOLERANCE = 1e-9


def distribution_drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    column: str,
    by: Sequence[str],
    critical_value: float = CRITICAL_VALUE,
) -> DataFrame:
    """Return each sample's count and exact median, and the KS statistic, per group with a finite ``column`` value.

    ``distance`` is the maximum difference between the two empirical CDFs. ``drifted`` is true if it exceeds the
    critical value scaled for the sample sizes. Both are null if either sample is empty.
    """
    value = col(column).cast("double").alias("value")
    union_df = reference_df.select(*by, value, lit(True).alias("old")).union(
        current_df.select(*by, value, lit(False))
    )
    finite_df = materialize(union_df.filter(is_finite("value")))
    samples_df = finite_df.selectExpr(
        *by, "IF(old, value, NULL) AS stored", "IF(old, NULL, value) AS delivered"
    )
    medians_df = column_quantiles(
        samples_df,
        {f"{sample}_median": (sample, 0.5) for sample in ("stored", "delivered")},
        by,
    )

    counts_df = finite_df.groupBy(*by, "value").agg(
        count_if("old").alias("olds"), expr("count_if(NOT old) AS news")
    )
    # Evaluate the CDFs just above each value, so that all of its ties are included.
    stack_expr = f"stack(2, value, false, olds, news, value + {TIE_TOLERANCE} * abs(value), true, 0L, 0L)"
    events_df = materialize(counts_df).selectExpr(
        *by, "value", f"{stack_expr} AS (place, is_reading, olds, news)"
    )
    cumulative_df = running_sums(
        events_df,
        ["place", "is_reading", "value"],
        {"a": col("olds"), "b": col("news")},
        by,
    )
    ks_stats_df = (
        cumulative_df.filter("is_reading")
        .groupBy(*by)
        .agg(
            F.max("a_total").alias("n_stored"),
            F.max("b_total").alias("n_delivered"),
            expr(
                "max(abs(try_divide(a, a_total) - try_divide(b, b_total))) AS distance"
            ),
        )
    )
    drifted_expr = f"distance > {critical_value}D * sqrt(try_divide(1, n_stored) + try_divide(1, n_delivered)) AS drifted"
    return shuffle_join(ks_stats_df, medians_df, by).selectExpr(
        *by,
        "n_stored",
        "n_delivered",
        "stored_median",
        "delivered_median",
        "distance",
        drifted_expr,
    )
