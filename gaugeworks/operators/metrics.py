"""Exact evaluation metrics for regressors, classifiers and detectors.

Every operator takes grouping columns ``by``, so one pass evaluates many models. Labels are 0 or 1, and
labels, scores and predictions must be finite. Operators that rank or bin read their input more than once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from gaugeworks.functions.numeric import ratio_or_zero, softplus
from gaugeworks.operators.joins import join_lookup, shuffle_join
from gaugeworks.operators.quantiles import sketch_points
from gaugeworks.operators.ranking import running_sums, window_sums
from gaugeworks.workspace import materialize

# Avoids division by zero in F1 when precision and recall are both 0.
F1_SMOOTHING = 1e-8

# Pairwise ROC AUC: for each negative, count the positives with a higher score plus half of those tied with it.
_AUC_EXPR = "try_divide(sum(negatives * (tp - positives / 2)), double(sum(positives)) * sum(negatives)) AS auc"


def regression_metrics(
    df: DataFrame,
    target: str,
    prediction: str,
    by: Sequence[str] = (),
    huber_delta: float = 1.0,
) -> DataFrame:
    """Compute ``n``, ``mean_residual``, ``mae``, ``mse``, ``rmse``, ``r2`` and ``huber_loss`` per group.

    If the target is constant, R-squared is 1 for an exact fit and 0 otherwise.
    """
    residual = col(prediction) - col(target)
    abs_error = F.abs(residual)
    mse = avg(residual * residual)
    r2 = when(
        F.min(target) == F.max(target), (F.max(abs_error) == 0).cast("double")
    ).otherwise(1 - try_divide(mse, var_pop(target)))
    huber = when(abs_error <= huber_delta, abs_error * abs_error / 2).otherwise(
        huber_delta * (abs_error - huber_delta / 2)
    )
    return df.groupBy(*by).agg(
        count("*").alias("n"),
        avg(residual).alias("mean_residual"),
        avg(abs_error).alias("mae"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        r2.alias("r2"),
        avg(huber).alias("huber_loss"),
    )


def residual_histogram(
    df: DataFrame, target: str, prediction: str, by: Sequence[str] = (), bins: int = 60
) -> DataFrame:
    """Count residuals (prediction minus target) in equal-width bins over each group's range, including empty bins.

    The last bin includes its upper edge, and a zero-width range is extended by 0.5 on each side.
    """
    residuals = df.selectExpr(*by, f"{prediction} - {target} AS residual")
    bounds = residuals.groupBy(*by).agg(
        F.min("residual").alias("low"), F.max("residual").alias("high")
    )
    ranges = materialize(
        bounds.selectExpr(
            *by,
            "IF(low = high, low - 0.5, low) AS low",
            "IF(low = high, high + 0.5, high) AS high",
        )
    )
    bin_no = expr(
        f"int(least(floor(try_divide(residual - low, high - low) * {bins}), {bins - 1})) AS bin_no"
    )
    counts = join_lookup(residuals, ranges, by).groupBy(*by, bin_no).count()
    all_bins = ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
    return shuffle_join(all_bins, counts, [*by, "bin_no"], "left").selectExpr(
        *by,
        "bin_no",
        f"low + (high - low) * bin_no / {bins} AS bin_start",
        f"low + (high - low) * (bin_no + 1) / {bins} AS bin_end",
        "coalesce(count, 0) AS n",
    )


def threshold_label(score: Column, threshold: Column | float) -> Column:
    """Return 1 where the score is at least the threshold, else 0."""
    return (score >= threshold).cast("int")


def confusion_counts(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group in a batch or streaming DataFrame."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return df.groupBy(*by).agg(
        *(
            expr(f"count_if({label} = {a} AND {prediction} = {p}) AS {name}")
            for name, (a, p) in cells.items()
        )
    )


def classification_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, and positive-class precision, recall and F1; undefined metrics are 0."""
    return confusion_counts(df, label, prediction, by).withColumns(
        {
            "n": expr("tp + fp + fn + tn"),
            "n_predicted": expr("tp + fp"),
            "accuracy": ratio_or_zero(expr("tp + tn"), expr("tp + fp + fn + tn")),
            "precision_score": ratio_or_zero("tp", expr("tp + fp")),
            "recall_score": ratio_or_zero("tp", expr("tp + fn")),
            "f1_score": ratio_or_zero(expr("2 * tp"), expr("2 * tp + fp + fn")),
        }
    )


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return four rows per group with ``actual``, ``predicted`` and the count ``n``, including zero counts."""
    cells = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
    return confusion_counts(df, label, prediction, by).selectExpr(*by, cells)


def log_loss(label: str, logit: str, positive_weight: float = 1.0) -> Column:
    """Compute per-row binary cross-entropy with weighted positives. Exact for any logit, with no clipping."""
    return when(col(label) == 1, positive_weight * softplus(-col(logit))).otherwise(
        softplus(col(logit))
    )


def _descending_sums() -> tuple[list[Column], dict[str, Column]]:
    return [desc("threshold")], {
        "tp": col("positives"),
        "fp": col("negatives"),
        "point_no": lit(1),
    }


def threshold_counts(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct score as ``threshold``, the input to the curves and summaries below.

    ``positives`` and ``negatives`` count the rows at that score; ``tp`` and ``fp`` count those at or above it.
    """
    class_counts = df.groupBy(*by, (col(score) + 0.0).alias("threshold")).agg(
        expr(f"count_if({label} = 1) AS positives"),
        expr(f"count_if({label} = 0) AS negatives"),
    )
    return running_sums(materialize(class_counts), *_descending_sums(), by)


def roc_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the full ROC curve from :func:`threshold_counts` output, with the origin as point 0."""
    point = "struct(point_no, threshold, tp, fp)"
    origin = "struct(0L AS point_no, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    points = counts.selectExpr(
        *by,
        f"inline(IF(point_no = 1, array({origin}, {point}), array({point})))",
        "tp_total",
        "fp_total",
    )
    rates = {"tpr": try_divide("tp", "tp_total"), "fpr": try_divide("fp", "fp_total")}
    return points.withColumns(rates).drop("tp_total", "fp_total")


def _with_precision_and_recall(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "n_flagged": expr("tp + fp"),
            "precision_score": expr("tp / (tp + fp)"),
            "recall_score": ratio_or_zero("tp", "tp_total"),
        }
    )


def pr_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall at every threshold in :func:`threshold_counts` output."""
    columns = ["threshold", "n_flagged", "tp", "precision_score", "recall_score"]
    return _with_precision_and_recall(counts).select(*by, *columns)


def detector_summary(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's exact ROC AUC and best-F1 threshold from :func:`threshold_counts` output.

    AUC gives tied scores half credit and is null if only one class is present. F1 ties go to the lowest threshold.
    """
    candidates = _with_precision_and_recall(counts).selectExpr(
        "*",
        f"2 * precision_score * recall_score / (precision_score + recall_score + {F1_SMOOTHING}) AS best_f1",
        "tp_total - tp AS n_missed",
    )
    metrics_struct = (
        "struct(threshold, precision_score, recall_score, best_f1, n_flagged, n_missed)"
    )
    summary = candidates.groupBy(*by).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        expr(_AUC_EXPR),
        expr(f"max_by({metrics_struct}, struct(best_f1, point_no)) AS best"),
    )
    return summary.select(*by, "n_positive", "n_negative", "auc", "best.*")


def approximate_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    n_quantiles: int = 500,
) -> DataFrame:
    """Compute exact class counts and an approximate ROC AUC in one aggregation, without ranking rows.

    Each class is summarised by ``n_quantiles`` evenly spaced quantiles. This shifts its CDF by at most
    1 / (2 * n_quantiles) plus the sketch error, regardless of ties or scale, so the AUC error is at
    most twice that: 0.0022 by default.
    """
    class_weights = (
        sketch_points(df, score, n_quantiles, [*by, label])
        .groupBy(*by, col("point").alias("threshold"))
        .agg(
            expr(f"sum(IF({label} = 1, weight, 0)) AS positives"),
            expr(f"sum(IF({label} = 0, weight, 0)) AS negatives"),
        )
    )
    counts = (
        expr(f"sum({name}s) DIV {n_quantiles} AS n_{name}")
        for name in ("positive", "negative")
    )
    return (
        window_sums(class_weights, *_descending_sums(), by)
        .groupBy(*by)
        .agg(*counts, expr(_AUC_EXPR))
    )
