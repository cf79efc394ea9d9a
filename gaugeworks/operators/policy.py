"""Tool replacement policy: decisions, costs and threshold optimisation.

Operators take forecasts with ``true_rul``, ``pred_rul`` and ``ae_error``. A tool is replaced when its predicted
remaining useful life (RUL) is at most the RUL threshold or its anomaly error is at least the error threshold.
Replacement is needed when its true RUL is at most the same RUL threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from gaugeworks.functions.numeric import finite_or_null, is_finite
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.metrics import regression_metrics
from gaugeworks.operators.quantiles import column_quantiles, quantile_bins
from gaugeworks.workspace import materialize

RUL_THRESHOLD = 100.0
ERROR_THRESHOLD = 1.0

# Quantiles that bound the search range for each threshold.
SEARCH_RANGES = {
    "rul_low": ("true_rul", 0.05),
    "rul_high": ("true_rul", 0.40),
    "error_low": ("ae_error", 0.60),
    "error_high": ("ae_error", 0.99),
}

_AXES = ("rul", "error")


@dataclass(frozen=True)
class Costs:
    """The base replacement cost, the added penalty for an early replacement, and the cost of a missed one."""

    action: float = 2.0
    early: float = 1.0
    late: float = 8.0

    def of(self, replaced: Column, needed: Column) -> Column:
        """Return the cost of a single replacement decision."""
        return (
            when(replaced & needed, self.action)
            .when(replaced, self.action + self.early)
            .when(needed, self.late)
            .otherwise(0.0)
        )


DEFAULT_COSTS = Costs()


def replacement_cause(
    rul_threshold: float | Column = RUL_THRESHOLD,
    error_threshold: float | Column = ERROR_THRESHOLD,
) -> Column:
    """Return the replacement reason: 'life', 'anomaly', 'both' or null. Non-finite values are ignored."""
    is_low_rul = finite_or_null("pred_rul") <= rul_threshold
    is_anomaly = finite_or_null("ae_error") >= error_threshold
    return (
        when(is_low_rul & is_anomaly, "both")
        .when(is_low_rul, "life")
        .when(is_anomaly, "anomaly")
    )


def with_decisions(
    forecasts: DataFrame,
    rul_threshold: float | Column = RUL_THRESHOLD,
    error_threshold: float | Column = ERROR_THRESHOLD,
) -> DataFrame:
    """Add ``replaced``, ``needed`` and the ``outcome``: 'timely', 'early', 'late' or 'wait'."""
    decisions = forecasts.withColumns(
        {
            "replaced": replacement_cause(rul_threshold, error_threshold).isNotNull(),
            "needed": col("true_rul") <= rul_threshold,
        }
    )
    outcome = "IF(replaced, IF(needed, 'timely', 'early'), IF(needed, 'late', 'wait'))"
    return decisions.withColumn("outcome", expr(outcome))


def decision_costs(
    decisions: DataFrame, by: Sequence[str] = (), costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compute outcome counts and the mean ``cost`` per group from :func:`with_decisions` output."""
    return decisions.groupBy(*by).agg(
        count("*").alias("n"),
        *(
            expr(f"count_if(outcome = '{o}') AS n_{o}")
            for o in ("timely", "early", "late", "wait")
        ),
        avg(costs.of(col("replaced"), col("needed"))).alias("cost"),
    )


def _filter_complete_forecasts(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    is_complete = is_finite("true_rul") & is_finite("pred_rul") & is_finite("ae_error")
    return forecasts.filter(is_complete).select(*by, "true_rul", "pred_rul", "ae_error")


def _with_grid_trials(
    forecasts: DataFrame, grids: DataFrame, steps: int, by: Sequence[str], costs: Costs
) -> DataFrame:
    """Add ``trials``: the exact mean cost of every pair from each group's ascending ``rul_grid`` and ``error_grid``.

    A row's cost depends only on the grid step at which each of its three comparisons changes, so rows are
    pre-aggregated into at most (steps + 1) ** 3 buckets per group before the candidate pairs are evaluated.
    """

    def count_matching_steps(grid: str, comparison: str) -> str:
        return " + ".join(f"int({grid}[{step}] {comparison})" for step in range(steps))

    grids = materialize(grids)
    buckets = join_lookup(forecasts, grids, by).groupBy(
        *by,
        expr(f"{count_matching_steps('rul_grid', '< pred_rul')} AS worn_from"),
        expr(f"{count_matching_steps('rul_grid', '< true_rul')} AS needed_from"),
        expr(f"{count_matching_steps('error_grid', '<= ae_error')} AS anomalous_until"),
    )
    rul_step = f"int(pair DIV {steps})"
    error_step = f"pair % {steps}"
    cost = costs.of(
        expr(f"{rul_step} >= worn_from OR {error_step} < anomalous_until"),
        expr(f"{rul_step} >= needed_from"),
    )
    pair_costs = (
        buckets.count()
        .selectExpr("*", f"explode(sequence(0, {steps * steps - 1})) AS pair")
        .groupBy(*by, "pair")
        .agg((F.sum(cost * col("count")) / F.sum("count")).alias("cost"))
        .groupBy(*by)
        .agg(expr("sort_array(collect_list(struct(pair, cost))).cost AS costs"))
    )
    trials = f"""transform(costs, (cost, pair) ->
        struct(rul_grid[{rul_step}] AS rul_threshold, error_grid[{error_step}] AS error_threshold, cost))"""
    joined = (
        join_lookup(pair_costs, grids, by) if by else join_lookup(grids, pair_costs, by)
    )
    return joined.withColumn("trials", expr(trials))


def _explode_and_flag_best(
    groups: DataFrame, by: Sequence[str], trials_col: str
) -> DataFrame:
    """Explode to one row per trial, setting ``is_best`` on each group's first lowest-cost trial."""
    exploded = groups.selectExpr(
        *by, trials_col, f"{_best_trial_index(trials_col)} AS best"
    ).selectExpr(*by, "best", f"posexplode({trials_col}) AS (trial_no, trial)")
    return exploded.selectExpr(*by, "trial_no", "trial.*", "trial_no = best AS is_best")


def _best_trial_index(trials_col: str) -> str:
    return f"int(array_position({trials_col}.cost, array_min({trials_col}.cost)) - 1)"


def threshold_grid(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    steps: int = 10,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Evaluate a uniform grid of threshold pairs, rounded to six decimals, and flag each group's lowest-cost pair."""
    complete_forecasts = _filter_complete_forecasts(forecasts, by)
    grids = column_quantiles(complete_forecasts, SEARCH_RANGES, by).selectExpr(
        *by,
        *(
            f"""transform(sequence(0, {steps - 1}),
                step -> round({axis}_low + ({axis}_high - {axis}_low) * step / {steps - 1}, 6)) AS {axis}_grid"""
            for axis in _AXES
        ),
    )
    return _explode_and_flag_best(
        _with_grid_trials(complete_forecasts, grids, steps, by, costs), by, "trials"
    ).selectExpr(
        *by,
        f"int(trial_no DIV {steps}) AS rul_step",
        f"trial_no % {steps} AS error_step",
        "rul_threshold",
        "error_threshold",
        "cost",
        "is_best",
    )


def threshold_search(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    waves: int = 4,
    steps: int = 5,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Run a coarse-to-fine grid search over both thresholds and flag each group's lowest-cost trial.

    Each of the ``waves`` iterations evaluates ``steps ** 2`` trials in one pass over the forecasts. The first
    covers the full ranges, including endpoints and midpoints. Each later iteration searches a window around
    the best trial so far, half as wide as the previous window.
    """
    complete_forecasts = _filter_complete_forecasts(forecasts, by)
    search_state = column_quantiles(complete_forecasts, SEARCH_RANGES, by)
    for iteration in range(waves):
        grids = search_state.selectExpr(
            "*", *(_search_grid(axis, iteration, steps) for axis in _AXES)
        )
        all_trials = "concat(tried, trials)" if iteration else "trials"
        search_state = _with_grid_trials(
            complete_forecasts, grids, steps, by, costs
        ).selectExpr(*by, *SEARCH_RANGES, f"{all_trials} AS tried")
    return _explode_and_flag_best(search_state, by, "tried")


def _search_grid(axis: str, iteration: int, steps: int) -> str:
    low = f"{axis}_low"
    high = f"{axis}_high"
    fraction = f"step / {steps - 1}"
    if iteration:
        best = f"get(tried, {_best_trial_index('tried')}).{axis}_threshold"
        radius = f"({high} - {low}) / {(steps - 1) * 2 ** (iteration - 1)}"
        low = f"greatest({low}, {best} - {radius})"
        high = f"least({high}, {best} + {radius})"
        # Offset the grid to avoid re-evaluating the best trial or the corners of the search window.
        fraction = f"(step + 0.4D) / {steps}"
    value = f"least({low} + ({high} - {low}) * {fraction}, {high})"
    return f"transform(sequence(0, {steps - 1}), step -> {value}) AS {axis}_grid"


def experiment_table(
    forecasts: DataFrame, candidates: DataFrame, key: str = "experiment"
) -> DataFrame:
    """Join each experiment's regression metrics to its best thresholds, which are null if it has no candidates."""
    best_thresholds = candidates.filter("is_best").selectExpr(
        key, "rul_threshold", "error_threshold", "cost AS best_cost"
    )
    metrics = regression_metrics(forecasts, "true_rul", "pred_rul", [key]).select(
        key, "n", "mae", "rmse", "r2"
    )
    return metrics.join(best_thresholds, key, "left")


def error_by_life_stage(
    forecasts: DataFrame, by: Sequence[str] = (), n_stages: int = 3
) -> DataFrame:
    """Aggregate forecast and anomaly error by quantile bin of true RUL; stage 0 is closest to end of life."""
    binned = quantile_bins(forecasts, "true_rul", n_stages, by, "stage_no")
    return binned.groupBy(*by, "stage_no").agg(
        count("*").alias("n"),
        F.min("true_rul").alias("min_rul"),
        F.max("true_rul").alias("max_rul"),
        expr("avg(abs(pred_rul - true_rul)) AS mae"),
        avg(finite_or_null("ae_error")).alias("mean_ae_error"),
    )
