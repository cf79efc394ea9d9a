"""Recurrent remaining-life models: echo state networks (Jaeger, 2001) with trainable heads.

The reservoir weights are random and fixed, so there is no backpropagation through time. Only the heads are trained:
the autoencoder's encoding and readout layers, and the regressor's attention and readout layers. In each epoch, tasks
aggregate the normal equations over all windows at the current weights, and one task per model takes a damped
Gauss-Newton step. The result is therefore independent of how the windows are partitioned.

Because windows overlap, training computes each run's input projection once and reuses it across windows.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from gaugeworks.models.encoding import Encoder
from gaugeworks.models.settings import HUBER_DELTA, FitResult, LifeModelConfig, Training
from gaugeworks.models.sums import Arrays
from gaugeworks.models.window_set import WindowSelection, WindowSet

STATE_SIZE = 64

# Stop early after PATIENCE consecutive epochs that fail to improve the best loss by more than MIN_IMPROVEMENT.
PATIENCE = 5
MIN_IMPROVEMENT = 1e-4

_INPUT_GAIN = 0.5
_RECURRENT_GAIN = 0.5
_MIN_LEAK_RATE = 0.15
_MIN_DAMPING = 1e-4
# Limits the step size to avoid saturating the latent activations.
_ENCODER_DAMPING = 3e-3
# Chosen so that a batch's hidden states fit in the CPU cache.
_WINDOW_BATCH_SIZE = 96


def _init_reservoir(inputs: int, n_units: int, seed: int) -> Arrays:
    rng = np.random.default_rng([seed, inputs, n_units])
    return {
        "feed": rng.normal(0, _INPUT_GAIN / inputs**0.5, (inputs, n_units)),
        "echo": rng.normal(0, _RECURRENT_GAIN / n_units**0.5, (n_units, n_units)),
    }


def _fed(feed: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Soft-clip the inputs and project them onto the reservoir units using the input weights ``feed``."""
    clipped = 2 * np.tanh(inputs.reshape(-1, len(feed)) / 2)
    return (clipped @ feed).reshape(*inputs.shape[:-1], feed.shape[1])


def _compute_hidden_states(weights: Arrays, fed: np.ndarray) -> np.ndarray:
    """Compute the hidden state after each run, using a different leak rate for each unit.

    The states and the projected inputs ``fed`` have shape (runs, windows, units), so each step uses contiguous memory.
    """
    states = np.empty(fed.shape)
    state = np.zeros(fed.shape[1:])
    leak_rates = np.linspace(_MIN_LEAK_RATE, 1, fed.shape[2])
    for run, next_state in enumerate(states):
        np.tanh(fed[run] + state @ weights["echo"] if run else fed[run], out=next_state)
        next_state -= state
        next_state *= leak_rates
        next_state += state
        state = next_state
    return states


def _add_intercept(terms: np.ndarray) -> np.ndarray:
    return np.insert(terms, 0, 1.0, axis=1)


def _damped_inverse(curvature: np.ndarray, damping: np.ndarray | float) -> np.ndarray:
    return np.linalg.pinv(curvature + damping * np.eye(len(curvature)), hermitian=True)


def _autoencode(
    weights: Arrays, x: np.ndarray, fed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's final state and latent vector, both with a leading 1, and its reconstruction residuals."""
    state = _add_intercept(_compute_hidden_states(weights, fed)[-1])
    latent = _add_intercept(np.tanh(state @ weights["coding"]))
    return (
        state,
        latent,
        x.reshape(len(x), weights["readout"].shape[1]) - latent @ weights["readout"],
    )


def reconstruct(
    weights: Arrays, x: np.ndarray, fed: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's latent vector and reconstruction MSE."""
    _, latent, residuals = _autoencode(
        weights, x, _fed(weights["feed"], x.swapaxes(0, 1)) if fed is None else fed
    )
    return latent[:, 1:], np.mean(residuals**2, axis=1)


@dataclass(frozen=True)
class _Autoencoder:
    """An autoencoder trained on the selected windows and evaluated by its MSE on the same windows."""

    selection: WindowSelection

    def loss(self, rmse: float) -> float:
        return rmse**2

    def sums(self, weights: Arrays, blocks: pa.RecordBatch) -> Arrays:
        runs, run_indices, _ = self.selection.take_runs(blocks)
        state, latent, residuals = _autoencode(
            weights, runs[run_indices], _fed(weights["feed"], runs)[run_indices.T]
        )
        return {
            "states": state.T @ state,
            "codes": latent.T @ latent,
            "readout_pull": latent.T @ residuals,
            "coding_pull": state.T
            @ (residuals @ weights["readout"].T * (1 - latent**2))[:, 1:],
            "judged": np.array([np.sum(residuals**2), residuals.size]),
        }

    def step(self, weights: Arrays, total: Arrays, epoch: int) -> Arrays:
        mean = {name: values / total["states"][0, 0] for name, values in total.items()}
        readout_step = (
            _damped_inverse(mean["codes"], _MIN_DAMPING) @ mean["readout_pull"]
        )
        preconditioner = _damped_inverse(
            weights["readout"][1:] @ weights["readout"][1:].T, 1.0
        )
        encoder_step = (
            _damped_inverse(mean["states"], _ENCODER_DAMPING)
            @ mean["coding_pull"]
            @ preconditioner
        )
        # Both layers correct the same residuals, so taking a full step in each would overshoot.
        return {
            "readout": weights["readout"] + readout_step,
            "coding": weights["coding"] + encoder_step / 2,
        }


def _prediction_jacobian(
    weights: Arrays, fed: np.ndarray, latent: np.ndarray
) -> np.ndarray:
    """Compute each window's prediction gradient with respect to the readout coefficients, followed by ``focus``.

    The readout takes the latent vector and the final state. With attention, it also takes the final state of a reverse
    pass and a weighted mean of the states in both directions, using ``focus`` as the attention query.
    """
    forward = _compute_hidden_states(weights, fed)
    columns = [_add_intercept(2 * np.tanh(latent / 2)), forward[-1]]
    if len(weights["focus"]):
        backward = _compute_hidden_states(weights, fed[::-1])[::-1]
        n_units = forward.shape[2]
        scores, values = (
            forward @ head[-2 * n_units : -n_units] + backward @ head[-n_units:]
            for head in (weights["focus"], weights["coefficients"])
        )
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        score_gradients = attention * (values - np.sum(attention * values, axis=0))
        pooling_weights = np.ascontiguousarray(
            np.stack([attention.T, score_gradients.T], axis=1)
        )
        pooled_fwd = pooling_weights @ forward.swapaxes(0, 1)
        pooled_bwd = pooling_weights[:, :, ::-1].copy() @ backward[::-1].swapaxes(0, 1)
        columns += [
            backward[0],
            pooled_fwd[:, 0],
            pooled_bwd[:, 0],
            pooled_fwd[:, 1],
            pooled_bwd[:, 1],
        ]
    return np.hstack(columns)


def _jacobian_from_inputs(
    weights: Arrays, x: np.ndarray, latent: np.ndarray
) -> np.ndarray:
    return _prediction_jacobian(
        weights, _fed(weights["feed"], x.swapaxes(0, 1)), latent
    )


def _read_out(weights: Arrays, terms: np.ndarray) -> np.ndarray:
    return terms[:, : len(weights["coefficients"])] @ weights["coefficients"]


def predict(weights: Arrays, x: np.ndarray, latent: np.ndarray) -> np.ndarray:
    """Predict the remaining-life fraction for each window."""
    return _read_out(weights, _jacobian_from_inputs(weights, x, latent))


@dataclass(frozen=True)
class _Regressor:
    """A regressor trained on the 'fit' split and evaluated by its RMSE on the 'validation' split."""

    design: LifeModelConfig
    encoder: Encoder

    def loss(self, rmse: float) -> float:
        return rmse

    def _examples(
        self, weights: Arrays, blocks: pa.RecordBatch, side: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jacobian and prediction residuals for the windows in one split."""
        runs, run_indices, targets = WindowSelection(
            self.encoder.window_size, side
        ).take_runs(blocks)
        feature_weights, error_weights = np.split(weights["feed"], [runs.shape[1]])
        detector = self.encoder.weights
        projected = _fed(feature_weights, runs)
        detector_projected = _fed(detector["feed"], runs) if detector else None

        def compute_batch_jacobian(indices: np.ndarray) -> np.ndarray:
            if not detector:
                return _prediction_jacobian(
                    weights, projected[indices.T], np.zeros((len(indices), 0))
                )
            error_z, latent_z = self.encoder.standardize(
                *reconstruct(detector, runs[indices], detector_projected[indices.T])
            )
            return _prediction_jacobian(
                weights, projected[indices.T] + _fed(error_weights, error_z), latent_z
            )

        index_batches = np.split(
            run_indices, range(_WINDOW_BATCH_SIZE, len(run_indices), _WINDOW_BATCH_SIZE)
        )
        jacobian = np.vstack(
            [compute_batch_jacobian(indices) for indices in index_batches]
        )
        return jacobian, targets - _read_out(weights, jacobian)

    def sums(self, weights: Arrays, blocks: pa.RecordBatch) -> Arrays:
        jacobian, residuals = self._examples(weights, blocks, "fit")
        if self.design.huber:
            # Scale both factors by the square root of the Huber weights, so only half of the symmetric J.T @ J is computed.
            sqrt_weights = np.sqrt(
                HUBER_DELTA / np.maximum(np.abs(residuals), HUBER_DELTA)
            )
            jacobian *= sqrt_weights[:, None]
            residuals *= sqrt_weights
        _, validation_residuals = self._examples(weights, blocks, "validation")
        return {
            "curvature": jacobian.T @ jacobian,
            "pull": residuals @ jacobian,
            "n": np.array(len(jacobian)),
            "judged": np.array(
                [np.sum(validation_residuals**2), len(validation_residuals)]
            ),
        }

    def step(self, weights: Arrays, total: Arrays, epoch: int) -> Arrays:
        params = np.concatenate([weights["coefficients"], weights["focus"]])
        penalty_mask = np.arange(len(params)) > 0
        decay = self.design.weight_decay
        inverse = _damped_inverse(
            total["curvature"] / total["n"],
            penalty_mask * (decay + max(0.5**epoch, _MIN_DAMPING)),
        )
        params += inverse @ (total["pull"] / total["n"] - penalty_mask * decay * params)
        return dict(
            zip(
                ("coefficients", "focus"),
                np.split(params, [len(weights["coefficients"])]),
            )
        )


Network = _Autoencoder | _Regressor


def _train_epoch(
    windows: WindowSet,
    networks: Sequence[Network],
    weights: Mapping[int, Arrays],
    epoch: int,
) -> dict:
    """Run one pass for the networks indexed in ``weights``, returning their pre-update ``rmse`` and updated weights."""

    def summarize(blocks: pa.RecordBatch) -> Iterator[tuple[int, Arrays]]:
        return (
            (index, networks[index].sums(network_weights, blocks))
            for index, network_weights in weights.items()
        )

    def finalize(index: int, total: Arrays) -> Arrays:
        return networks[index].step(weights[index], total, epoch) | {
            "rmse": np.sqrt(np.divide(*total["judged"]))
        }

    return windows.sums(summarize, finalize)


def _record_epoch(
    fit: FitResult, weights: Arrays, rmse: float, loss: Callable[[float], float]
) -> FitResult:
    """Record an epoch's RMSE, keeping its weights if it is the first or lowers the best loss by over ``MIN_IMPROVEMENT``."""
    losses = [*fit.losses, rmse]
    if (
        not fit.losses
        or loss(fit.losses[fit.best_epoch - 1]) - loss(rmse) > MIN_IMPROVEMENT
    ):
        return FitResult(weights, losses, len(losses))
    return replace(fit, losses=losses)


def _train(
    windows: WindowSet,
    networks: Sequence[Network],
    initial_weights: Sequence[Arrays],
    epochs: int,
) -> list[FitResult]:
    """Train all networks in shared passes, with early stopping per network. Each pass evaluates the previous epoch."""
    windows = windows.for_training()
    active_weights = dict(enumerate(initial_weights))
    fits = [FitResult(w) for w in initial_weights]
    completed_epochs = 0
    while active_weights:
        for index, updates in _train_epoch(
            windows, networks, active_weights, completed_epochs + 1
        ).items():
            weights = active_weights.pop(index)
            rmse = float(updates.pop("rmse"))
            if completed_epochs:
                fits[index] = _record_epoch(
                    fits[index], weights, rmse, networks[index].loss
                )
            if completed_epochs < min(epochs, fits[index].best_epoch + PATIENCE):
                active_weights[index] = weights | updates
        completed_epochs += 1
    return fits


def fit_detectors(
    windows: WindowSet, designs: Sequence[LifeModelConfig], training: Training
) -> list[FitResult]:
    """Fit autoencoders on healthy windows, learning to compress the final hidden state into a latent vector."""

    def init_weights(config: LifeModelConfig) -> Arrays:
        encoder_weights = np.random.default_rng(training.seed).normal(
            0, STATE_SIZE**-0.5, (1 + STATE_SIZE, config.latent_size)
        )
        readout = np.zeros((1 + config.latent_size, config.window_size * windows.width))
        return _init_reservoir(windows.width, STATE_SIZE, training.seed) | {
            "coding": encoder_weights,
            "readout": readout,
        }

    networks = [_Autoencoder(windows.healthy(config.window_size)) for config in designs]
    return _train(
        windows,
        networks,
        [init_weights(config) for config in designs],
        training.anomaly_epochs,
    )


def fit_regressors(
    windows: WindowSet,
    models: Sequence[tuple[LifeModelConfig, Encoder]],
    training: Training,
) -> list[FitResult]:
    """Fit regressors with early stopping. Raises ``ValueError`` if any model has no validation windows."""
    if empty_sizes := [
        config.window_size
        for config, _ in models
        if not windows.counts[config.window_size].validation
    ]:
        raise ValueError(
            f"There is no validation window of {min(empty_sizes)} runs to stop by"
        )

    def init_weights(config: LifeModelConfig) -> Arrays:
        n_units = config.capacity or STATE_SIZE
        n_terms = (
            1
            + config.anomaly * config.latent_size
            + (4 if config.attention else 1) * n_units
        )
        heads = {
            "coefficients": np.zeros(n_terms),
            "focus": np.zeros(2 * n_units * config.attention),
        }
        return (
            _init_reservoir(windows.width + config.anomaly, n_units, training.seed)
            | heads
        )

    networks = [_Regressor(config, encoder) for config, encoder in models]
    return _train(
        windows,
        networks,
        [init_weights(config) for config, _ in models],
        training.regressor_epochs,
    )
