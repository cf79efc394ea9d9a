"""Tune the depth and number of gradient-boosted trees with MLlib's cross-validator, using folds grouped by tool.

Early stopping on a few validation tools is noisy and can stop after one or two trees. This uses every training tool.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.param import Param
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gaugeworks.jobs.tool_cross_validation import NUM_FOLDS
from gaugeworks.models.boosting import (
    BoostedModel,
    Boosting,
    fit_gbt_regressor,
    build_window_features,
)
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.dataset import build_dataset
from gaugeworks.sources.csv import write_reports
from gaugeworks.workspace import materialize, run_concurrently

CANDIDATES = tuple(
    Boosting(depth=depth, max_trees=n_trees)
    for depth, n_trees in itertools.product((2, 4), (5, 20))
)

_MAX_PARALLEL_FITS = 8


class _ForecastTransformer(Model):
    """Transformer that scores ordered runs and keeps the windows ending at or after ``first_step``."""

    def __init__(self, model: BoostedModel, features: DataFrame, first_step: int):
        super().__init__()
        self.model = model
        self.features = features
        self.first_step = first_step

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.score(dataset, self.features).filter(
            col("step_no") >= self.first_step
        )


class _BoostedTreesEstimator(Estimator):
    """Estimator that takes ordered runs instead of feature vectors, so each fold fits its own imputation medians."""

    def __init__(self, features: DataFrame):
        super().__init__()
        self.features = features
        self.boosting = Param(self, "boosting", "how the trees are grown")

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, _ForecastTransformer]]:
        candidates = [param_map[self.boosting] for param_map in paramMaps]
        runs = dataset.withColumn("side", lit("fit"))
        medians = build_dataset(runs, self.features).medians
        window_sizes = {params.window_size for params in candidates}
        windows = {
            size: materialize(build_window_features(runs, self.features, medians, size))
            for size in window_sizes
        }

        def fit_trial(trial: int) -> tuple[int, _ForecastTransformer]:
            size = candidates[trial].window_size
            model = BoostedModel(
                fit_gbt_regressor(windows[size], candidates[trial]), size, medians
            )
            return trial, _ForecastTransformer(model, self.features, max(window_sizes))

        # Unlike a generator, a map iterator can be advanced by multiple threads concurrently.
        return map(fit_trial, range(len(candidates)))

    def _fit(self, dataset: DataFrame) -> _ForecastTransformer:
        [(_, transformer)] = self.fitMultiple(dataset, [self.extractParamMap()])
        return transformer


def cross_validate_trees(
    runs: DataFrame,
    features: DataFrame,
    output_dir: str,
    candidates: Sequence[Boosting] = CANDIDATES,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return the mean and standard deviation of each candidate's RMSE across the folds from ``assign_folds``.

    Early stopping is not used. RMSE is computed on the remaining life fraction, over the runs that end a window for
    every candidate. ``is_best`` marks the first candidate with the lowest mean. Writes ``trials`` as CSV and the best
    ``model``, refitted on all folds, to ``output_dir``. Fails if a fold is empty.
    """
    spark = runs.sparkSession
    runs, features = run_concurrently(
        spark, lambda: materialize(runs), lambda: materialize(features)
    )
    estimator = _BoostedTreesEstimator(features)
    cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(estimator.boosting, list(candidates))
        .build(),
        evaluator=RegressionEvaluator(
            predictionCol="pred_share", labelCol="rul_share", metricName="rmse"
        ),
        numFolds=folds,
        foldCol="fold",
        parallelism=_MAX_PARALLEL_FITS,
    ).fit(runs)
    cv_model.bestModel.model.save(spark, f"{output_dir}/model")

    best_trial = int(np.argmin(cv_model.avgMetrics))
    rows = (
        (
            trial,
            params.window_size,
            params.depth,
            params.max_trees,
            params.step,
            mean_rmse,
            std_rmse,
            trial == best_trial,
        )
        for trial, (params, mean_rmse, std_rmse) in enumerate(
            zip(candidates, cv_model.avgMetrics, cv_model.stdMetrics)
        )
    )
    params_schema = "trial_no int, window_size int, depth int, n_trees int, step double"
    trials = create_small_dataframe(
        spark,
        rows,
        f"{params_schema}, mean_rmse double, std_rmse double, is_best boolean",
    )
    write_reports(output_dir, trials=trials)
    return trials
