"""MLlib gradient-boosted regression trees that predict remaining useful life (RUL) as a fraction of lifetime.

Trees capture thresholds and interactions that a linear model cannot, and need no feature scaling. However, each split
tests one value, and single-run values are noisy, so each window is summarised by trailing means and a trend.
"""

import json
import math
import uuid
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr

from gaugeworks.operators.dataset import apply_medians
from gaugeworks.operators.windows import WINDOW_SIZE, sliding_windows
from gaugeworks.sources.storage import literal, read_bytes, write_bytes
from gaugeworks.workspace import materialize

_WINDOWS_PER_PARTITION = 20_000


@dataclass(frozen=True)
class Boosting:
    """GBT hyperparameters. ``step`` is the learning rate; ``input_share`` is the feature fraction sampled per split."""

    window_size: int = WINDOW_SIZE
    max_trees: int = 200
    depth: int = 3
    step: float = 0.3
    min_leaf: int = 10
    input_share: float = 0.5
    seed: int = 42


DEFAULT_BOOSTING_PARAMS = Boosting()


def _weighted_sum(weights: list[float]) -> Column:
    """Compute each feature's weighted sum over the last runs of window ``x``, with weights ordered oldest first."""
    terms = " + ".join(
        f"{weight}D * element_at(x, {offset})[i]"
        for offset, weight in enumerate(weights, -len(weights))
    )
    return expr(f"transform(x[0], (value, i) -> {terms})")


def build_window_features(
    runs: DataFrame, features: DataFrame, medians: dict[str, float], size: int
) -> DataFrame:
    """Return the ordered runs that end a window, with ``inputs``: each feature's recent mean, window mean and trend."""
    n_recent = math.ceil(size / 3)
    kernels = (
        [1 / n_recent] * n_recent,
        [1 / size] * size,
        [i - (size - 1) / 2 for i in range(size)],
    )
    windows = sliding_windows(
        apply_medians(runs, features, medians).runs.drop("measured"), size=size
    )
    return windows.withColumn(
        "inputs", array_to_vector(concat(*map(_weighted_sum, kernels)))
    ).drop("x")


def fit_gbt_regressor(
    windows: DataFrame, params: Boosting = DEFAULT_BOOSTING_PARAMS
) -> GBTRegressionModel:
    """Fit a GBT regressor on the 'fit' split of materialized :func:`build_window_features` output.

    If there is a 'validation' split, training stops early, before the first tree that does not reduce validation error.
    """
    n_fit, n_validation = windows.selectExpr(
        "count_if(side = 'fit')", "count_if(side = 'validation')"
    ).first()
    n_partitions = math.ceil(n_fit / _WINDOWS_PER_PARTITION)
    # Split candidates are sampled in row order, so that order must depend only on the keys.
    sorted_windows = (
        windows.filter("side != 'test'")
        .repartition(n_partitions, "filename")
        .sortWithinPartitions("filename")
    )
    regressor = GBTRegressor(
        featuresCol="inputs",
        labelCol="rul_share",
        predictionCol="pred_share",
        validationIndicatorCol="validates" if n_validation else "",
        validationTol=0.0,
        maxIter=params.max_trees,
        maxDepth=params.depth,
        # MLlib's trees fit the gradient of the squared error, which is twice the residual.
        stepSize=params.step / 2,
        minInstancesPerNode=params.min_leaf,
        featureSubsetStrategy=str(float(params.input_share)),
        seed=params.seed,
    )
    return regressor.fit(
        materialize(
            sorted_windows.selectExpr(
                "inputs", "rul_share", "side = 'validation' AS validates"
            )
        )
    )


@dataclass(frozen=True)
class BoostedModel:
    """A fitted GBT model with its window size, feature names and feature medians."""

    trees: GBTRegressionModel
    window_size: int
    medians: dict[str, float]

    def score(self, runs: DataFrame, features: DataFrame) -> DataFrame:
        """Predict ``pred_share`` for the ordered runs that end a window. Lifetimes are not used."""
        return self.trees.transform(
            build_window_features(runs, features, self.medians, self.window_size)
        ).drop("inputs")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees to a new subfolder, then write the ``model.json`` that references it."""
        metadata = {
            "trees": f"trees-{uuid.uuid4().hex}",
            "window_size": self.window_size,
            "medians": self.medians,
        }
        self.trees.save(f"{folder}/{metadata['trees']}")
        write_bytes(
            spark, f"{folder}/model.json", json.dumps(metadata, indent=1).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedModel":
        """Load the most recently saved model from a folder."""
        metadata = json.loads(read_bytes(spark, f"{folder}/model.json"))
        return cls(
            **metadata
            | {
                "trees": GBTRegressionModel.load(
                    literal(f"{folder}/{metadata['trees']}")
                )
            }
        )
