"""Fault classifier: a small class-weighted neural network over standardised sensor vectors.

MLlib's perceptron supports neither class weights nor per-epoch progress. Here each epoch sums the gradient and two
small curvature factors per layer in one pass over all rows, then takes one K-FAC step (Martens and Grosse, 2015).
The sums, and therefore the model, are independent of partitioning, and each task's cost depends only on its own rows.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, count, expr, lit, when

from gaugeworks.functions.numeric import sigmoid
from gaugeworks.models.sums import (
    Arrays,
    collect_sums,
    serialize_arrays,
    deserialize_arrays,
)
from gaugeworks.operators.batches import map_batches, to_matrix
from gaugeworks.operators.metrics import threshold_label
from gaugeworks.operators.vectors import Scaling, fit_scaling, is_complete
from gaugeworks.sources.storage import read_bytes, write_bytes
from gaugeworks.workspace import materialize_with_metrics

HIDDEN_UNITS = (32, 16)
EPOCHS = 30

# Precision of the Gaussian prior on the weights (L2 regularisation). Its effect shrinks as the row count grows.
PRIOR_PRECISION = 3.0

# Class weight of faults in the loss (normal rows have weight 1), and the minimum probability to predict a fault.
FAULT_WEIGHT = 0.8
FAULT_THRESHOLD = 0.92

# Damping is added to the curvature, and steps are scaled down to a trust region based on the predicted loss reduction.
_DAMPING = 1e-3
_MIN_GAIN_RATIO = 0.1


def predicted_fault(logit_col: str = "logit") -> Column:
    """Return 1 where the logit's probability is at or above the decision threshold, else 0."""
    return threshold_label(sigmoid(col(logit_col)), FAULT_THRESHOLD)


def _forward(
    weights: Arrays, z: np.ndarray, bias_scale: np.ndarray | float = 1.0
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the logits and each layer's inputs, whose last column is the bias multiplier ``bias_scale``."""
    inputs = []
    for matrix in weights.values():
        inputs.append(
            np.column_stack(
                [np.maximum(z, 0) if inputs else z, np.broadcast_to(bias_scale, len(z))]
            )
        )
        z = inputs[-1] @ matrix
    return z[:, 0], inputs


def compute_layer_statistics(
    weights: Arrays, z: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[int, Arrays]]:
    """Yield each layer's ``gradient`` and two curvature factors for the summed class-weighted cross-entropy."""
    logits, inputs = _forward(weights, z)
    probs = 0.5 + 0.5 * np.tanh(logits / 2)
    sample_weight = np.where(labels == 1, FAULT_WEIGHT, 1.0)
    logit_grad = (sample_weight * (probs - labels))[:, None]
    logit_hess = (sample_weight * probs * (1 - probs))[:, None]
    jacobian = np.ones((len(z), 1))
    for layer, (activations, matrix) in reversed(
        list(enumerate(zip(inputs, weights.values())))
    ):
        curvature = {
            "before": activations.T @ activations,
            "after": jacobian.T @ (jacobian * logit_hess),
        }
        yield layer, curvature | {"gradient": activations.T @ (jacobian * logit_grad)}
        jacobian = (jacobian @ matrix[:-1].T) * (activations[:, :-1] > 0)


@dataclass(frozen=True)
class FaultModel:
    """The network weights and the input scaling parameters."""

    weights: Arrays
    scaling: Scaling

    def score(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` with ``usable``, ``logit``, ``probability`` and ``predicted``.

        The last three are null for vectors that are too short or not finite. Supports batch and streaming input.
        """
        scored = with_logits(vectors, [self]).withColumn(
            "logit", expr("IF(usable, logits[0], NULL)")
        )
        prediction_cols = {
            "probability": sigmoid(col("logit")),
            "predicted": predicted_fault(),
        }
        return scored.withColumns(prediction_cols).drop("logits")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``network.npz`` and ``scaling.npz``."""
        write_bytes(spark, f"{folder}/network.npz", serialize_arrays(self.weights))
        write_bytes(
            spark, f"{folder}/scaling.npz", serialize_arrays(vars(self.scaling))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FaultModel":
        """Load a model written by :meth:`save`."""
        weights, scaling = (
            deserialize_arrays(read_bytes(spark, f"{folder}/{name}.npz"))
            for name in ("network", "scaling")
        )
        return cls(weights, Scaling(**scaling))


def with_logits(vectors: DataFrame, models: Sequence[FaultModel]) -> DataFrame:
    """Replace ``features`` with ``usable`` and the models' ``logits``. All models must share the same scaling."""
    scaling = models[0].scaling
    networks = [model.weights for model in models]
    n_features = len(scaling.mean)

    def compute_logits(batch: pa.RecordBatch) -> list[np.ndarray]:
        values = to_matrix(batch["features"])
        # Scale each row down to avoid overflow. Scaling the biases too changes the logit by that same factor.
        row_scale = 1 / np.maximum(np.abs(values).max(axis=1), 1)
        z = (
            values * row_scale[:, None] - scaling.mean * row_scale[:, None]
        ) / scaling.deviation
        with np.errstate(over="ignore"):
            return [
                np.column_stack(
                    [
                        _forward(weights, z, row_scale)[0] / row_scale
                        for weights in networks
                    ]
                )
            ]

    filled_features = when(col("usable"), col("features")).otherwise(
        array_repeat(lit(0.0), n_features)
    )
    validated = vectors.withColumn(
        "usable", is_complete("features", n_features)
    ).withColumn("features", filled_features)
    return map_batches(
        validated,
        compute_logits,
        "logits array<double>",
        validated.drop("features").columns,
    )


def _train_epoch(
    weights: Arrays, scaled: DataFrame, n_rows: int, rate: float
) -> Arrays:
    totals = collect_sums(
        scaled,
        lambda batch: compute_layer_statistics(
            weights, to_matrix(batch["z"]), batch["label"].to_numpy()
        ),
    )
    weight_decay = PRIOR_PRECISION / n_rows
    updates = {}
    predicted_reduction = 0.0

    def invert_with_damping(factor: np.ndarray) -> np.ndarray:
        return np.linalg.inv(
            factor / n_rows + math.sqrt(_DAMPING + weight_decay) * np.eye(len(factor))
        )

    for layer, (name, matrix) in enumerate(weights.items()):
        gradient = totals[layer]["gradient"] / n_rows + weight_decay * matrix
        updates[name] = (
            invert_with_damping(totals[layer]["before"])
            @ gradient
            @ invert_with_damping(totals[layer]["after"])
        )
        predicted_reduction += np.sum(updates[name] * gradient)
    rate *= math.sqrt(_MIN_GAIN_RATIO / max(predicted_reduction, _MIN_GAIN_RATIO))
    return {name: matrix - rate * updates[name] for name, matrix in weights.items()}


def train_fault_classifier(
    train_df: DataFrame, epochs: int = EPOCHS, seed: int = 42
) -> list[FaultModel]:
    """Train on rows with complete ``features`` and a ``label``, returning one model snapshot per epoch."""
    scaling = fit_scaling(train_df, "features")
    scaled = train_df.select("label", scaling.standardize("features").alias("z"))
    scaled, n_rows = materialize_with_metrics(scaled, count("*"))
    if not n_rows:
        raise ValueError("There are no usable training vectors")
    rng = np.random.default_rng(seed)
    layer_shapes = itertools.pairwise([len(scaling.mean), *HIDDEN_UNITS, 1])
    weights = {
        f"layer_{layer}": rng.uniform(-1, 1, (fan_in + 1, fan_out)) / math.sqrt(fan_in)
        for layer, (fan_in, fan_out) in enumerate(layer_shapes)
    }
    models = []
    for epoch in range(epochs):
        weights = _train_epoch(weights, scaled, n_rows, rate=1 - epoch / epochs)
        models.append(FaultModel(weights, scaling))
    return models
