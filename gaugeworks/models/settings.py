"""Model and training configuration for remaining-life models."""

from collections.abc import Sequence
from dataclasses import dataclass

from gaugeworks.models.sums import Arrays
from gaugeworks.operators.windows import WINDOW_SIZE


@dataclass(frozen=True)
class LifeModelConfig:
    """Hyperparameters for a single model.

    ``anomaly`` adds an anomaly detector's reconstruction error and latent vector to the regressor's inputs.
    ``attention`` adds attention pooling over the runs in a window. ``capacity`` is the number of non-linear units in
    the regressor; 0 means none for a linear model and the default number for a recurrent model.
    """

    window_size: int = WINDOW_SIZE
    anomaly: bool = False
    latent_size: int = 32
    huber: bool = False
    weight_decay: float = 0.0
    attention: bool = False
    capacity: int = 0


@dataclass(frozen=True)
class Training:
    """Training settings for a group of models. Recurrent epochs each scan the windows; linear epochs reuse moments."""

    family: str = "linear"
    anomaly_epochs: int = 25
    regressor_epochs: int = 35
    seed: int = 42


@dataclass(frozen=True)
class FitResult:
    """Fitted weights and, for an iterative fit, the evaluation RMSE per epoch and the selected epoch."""

    weights: Arrays
    losses: Sequence[float] = ()
    best_epoch: int = 0


HUBER_DELTA = 1.0
ROBUST_WEIGHT_DECAY = 1e-4

BASELINE = LifeModelConfig()
WITH_ANOMALY = LifeModelConfig(anomaly=True)
ROBUST = LifeModelConfig(anomaly=True, huber=True, weight_decay=ROBUST_WEIGHT_DECAY)
DEFAULT_TRAINING_CONFIG = Training()
