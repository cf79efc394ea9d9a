"""Linear remaining-life models, fitted from moment matrices so that many models share a few passes over the data.

The anomaly detector is the optimal linear autoencoder: the principal subspace of healthy windows (Baldi and
Hornik, 1989). The regressor is linear in exponentially weighted means of a window and, if ``capacity`` is set, in the
activations of a random hidden layer over those features (Huang, Zhu and Siew, 2006).
"""

import functools
import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from gaugeworks.models.encoding import Encoder
from gaugeworks.models.settings import HUBER_DELTA, FitResult, LifeModelConfig, Training
from gaugeworks.models.sums import Arrays, moment_matrix
from gaugeworks.models.window_set import WindowSet

# Per-run decay factors for the exponentially weighted means: last run only, recent runs, and all runs equally.
MEMORY_DECAYS = (0.0, 0.6, 1.0)

# Components with variance below this fraction of the mean squared norm contain only rounding noise.
_RANK_TOLERANCE = 1e-14
# Errors below this are rounding noise and are zeroed, so a window in the subspace scores exactly 0.
_EXACT_FIT_TOLERANCE = 1e-24

_HUBER_TOLERANCE = 1e-7
# Freeze the selected epoch after this many Huber iterations to prevent oscillation between two epochs.
_EPOCH_CHOICES = 10


def principal_subspace(
    moments: np.ndarray, n_components: int, tolerance: float = _RANK_TOLERANCE
) -> Arrays:
    """Compute the PCA ``mean`` and ``basis`` from a moment matrix. Basis rows beyond the numerical rank are zero."""
    mean = moments[0, 1:] / moments[0, 0]
    second_moment = moments[1:, 1:] / moments[0, 0]
    variances, eigenvectors = np.linalg.eigh(second_moment - np.outer(mean, mean))
    components = eigenvectors.T[variances > tolerance * np.trace(second_moment)][::-1][
        :n_components
    ]
    basis = np.zeros((n_components, len(mean)))
    # Eigenvector signs are arbitrary; normalize them so that latent vectors are reproducible.
    basis[: len(components)] = (
        components * np.copysign(1, components @ np.linspace(1, 2, len(mean)))[:, None]
    )
    return {"mean": mean, "basis": basis}


def reconstruct(weights: Arrays, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Project each window onto the subspace and return its latent vector and reconstruction MSE."""
    centred = x.reshape(len(x), len(weights["mean"])) - weights["mean"]
    latent = centred @ weights["basis"].T
    error = np.mean((centred - latent @ weights["basis"]) ** 2, axis=1)
    return latent, np.where(error < _EXACT_FIT_TOLERANCE, 0.0, error)


def fit_detectors(
    windows: WindowSet, designs: Sequence[LifeModelConfig], _: Training
) -> list[FitResult]:
    """Fit all PCA detectors in one pass, truncating the largest basis for smaller latent sizes."""
    selections = {
        config.window_size: windows.healthy(config.window_size) for config in designs
    }
    max_latent_size = max(config.latent_size for config in designs)

    def compute_moments(batch: pa.RecordBatch) -> Iterator[tuple[int, Arrays]]:
        for window_size, selection in selections.items():
            x, _ = selection.take(batch)
            if len(x):
                yield window_size, {"moments": moment_matrix(x.reshape(len(x), -1))}

    subspaces = windows.sums(
        compute_moments,
        lambda _, total: principal_subspace(total["moments"], max_latent_size),
    )
    return [
        FitResult(
            subspaces[c.window_size]
            | {"basis": subspaces[c.window_size]["basis"][: c.latent_size]}
        )
        for c in designs
    ]


def attention_pool(x: np.ndarray) -> np.ndarray:
    """Average each window's runs, weighted by proximity to the median to downweight outliers and gaps."""
    distance = np.mean((x - np.median(x, axis=1, keepdims=True)) ** 2, axis=2)
    weights = np.exp(-distance / (np.median(distance, axis=1, keepdims=True) + 1e-12))
    return np.einsum("wr,wrf->wf", weights / weights.sum(axis=1, keepdims=True), x)


def build_design_matrix(
    weights: Arrays, x: np.ndarray, latent: np.ndarray
) -> np.ndarray:
    """Build one feature row per window. Inputs are first soft-clipped so that one extreme feature cannot dominate."""
    x, latent = 2 * np.tanh(x / 2), 2 * np.tanh(latent / 2)
    decay_kernels = np.array(MEMORY_DECAYS)[:, None] ** np.arange(x.shape[1])[::-1]
    pooled = [kernel @ x / kernel.sum() for kernel in decay_kernels]
    if weights["attention"]:
        context = attention_pool(x)
        pooled += [context, context**2]
    features = np.hstack([*pooled, latent])
    if "hidden" not in weights:
        return features
    return np.hstack(
        [features, np.tanh(weights["hidden"][0] + features @ weights["hidden"][1:])]
    )


def _fixed_weights(config: LifeModelConfig, n_features: int, seed: int) -> Arrays:
    """Initialize the non-trainable parameters used by :func:`build_design_matrix`."""
    weights = {"attention": np.array(config.attention)}
    if config.capacity:
        terms_per_feature = len(MEMORY_DECAYS) + 2 * config.attention
        n_terms = terms_per_feature * n_features + config.anomaly * (
            terms_per_feature + config.latent_size
        )
        hidden_weights = np.random.default_rng(seed).normal(
            size=(config.capacity, 1 + n_terms)
        )
        weights["hidden"] = np.vstack(
            [hidden_weights[:, 0], hidden_weights[:, 1:].T * 2 / n_terms**0.5]
        )
    return weights


def predict(weights: Arrays, x: np.ndarray, latent: np.ndarray) -> np.ndarray:
    """Predict the remaining-life fraction for each window."""
    coefficients = weights["coefficients"]
    return coefficients[0] + build_design_matrix(weights, x, latent) @ coefficients[1:]


def _with_curvature(_: int, total: Arrays) -> Arrays:
    mean = total["fit"][0, 1:-1] / total["fit"][0, 0]
    eigenvalues, eigenvectors = np.linalg.eigh(
        total["fit"][1:-1, 1:-1] / total["fit"][0, 0] - np.outer(mean, mean)
    )
    return total | {"mean": mean, "curvature": eigenvalues, "axes": eigenvectors}


def _fit_damped_newton(
    moments: Arrays,
    correction: np.ndarray | float,
    config: LifeModelConfig,
    epochs: int,
    selected_epoch: int,
) -> FitResult:
    """Minimize the regularized loss using Newton steps with decreasing damping.

    Returns the fit at ``selected_epoch``, or at the best epoch if that is 0. ``correction`` is the contribution of
    residuals in excess of the Huber threshold, which is subtracted from the target moments.
    """
    train_moments = moments["fit"]
    mean = moments["mean"]
    eigenvectors = moments["axes"]
    eval_moments = moments.get("validation", train_moments)
    target_moments = (train_moments[:-1, -1] - correction) / train_moments[0, 0]
    rhs = eigenvectors.T @ (target_moments[1:] - target_moments[0] * mean)
    curvature = moments["curvature"] + config.weight_decay
    solution = np.zeros(len(mean))
    coef_path = []
    losses = []
    for damping in np.geomspace(30, 1e-4, epochs):
        solution = solution + (rhs - curvature * solution) / (curvature + damping)
        slopes = eigenvectors @ solution
        coef_path.append(np.append(target_moments[0] - slopes @ mean, slopes))
        residual_coefs = np.append(coef_path[-1], -1)
        losses.append(
            float(
                np.sqrt(
                    max(residual_coefs @ eval_moments @ residual_coefs, 0)
                    / eval_moments[0, 0]
                )
            )
        )
    selected_epoch = selected_epoch or int(np.argmin(losses)) + 1
    return FitResult(
        {"coefficients": coef_path[selected_epoch - 1]}, losses, selected_epoch
    )


def fit_regressors(
    windows: WindowSet,
    models: Sequence[tuple[LifeModelConfig, Encoder]],
    training: Training,
) -> list[FitResult]:
    """Fit all regressors with one pass to compute moments, plus one per Huber iteration until convergence.

    Each model selects its best epoch on the 'validation' split, falling back to the 'fit' split if that is empty. A
    Huber fit reselects the epoch in its first ten iterations and then freezes it to ensure convergence.
    """
    keys = [(encoder, config.attention, config.capacity) for config, encoder in models]
    encoders = list(dict.fromkeys(encoder for _, encoder in models))
    feature_sets = sorted(dict.fromkeys(keys), key=lambda key: encoders.index(key[0]))
    feature_set_ids = [feature_sets.index(key) for key in keys]
    fixed_weights = [
        _fixed_weights(config, windows.width, training.seed) for config, _ in models
    ]

    def make_row_builder(batch: pa.RecordBatch) -> Callable[[int, str], np.ndarray]:
        get_examples = functools.lru_cache(2)(
            lambda encoder, split: encoder.examples(batch, split)
        )

        def build_rows(set_id: int, split: str) -> np.ndarray:
            x, latent, targets = get_examples(feature_sets[set_id][0], split)
            return np.column_stack(
                [
                    build_design_matrix(
                        fixed_weights[feature_set_ids.index(set_id)], x, latent
                    ),
                    targets,
                ]
            )

        return build_rows

    def compute_moments(batch: pa.RecordBatch) -> Iterator[tuple[int, Arrays]]:
        build_rows = make_row_builder(batch)
        for set_id in range(len(feature_sets)):
            rows_by_split = {
                split: build_rows(set_id, split) for split in ("fit", "validation")
            }
            yield set_id, {
                split: moment_matrix(rows)
                for split, rows in rows_by_split.items()
                if len(rows)
            }

    moments = windows.sums(compute_moments, _with_curvature)
    corrections: list[np.ndarray | float] = [0.0] * len(models)

    def fit_model(model_id: int, selected_epoch: int = 0) -> FitResult:
        return _fit_damped_newton(
            moments[feature_set_ids[model_id]],
            corrections[model_id],
            models[model_id][0],
            training.regressor_epochs,
            selected_epoch,
        )

    fits = [fit_model(model_id) for model_id in range(len(models))]
    unconverged = [
        model_id for model_id, (config, _) in enumerate(models) if config.huber
    ]

    def compute_huber_corrections(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, Arrays]]:
        build_rows = make_row_builder(batch)
        for set_id in sorted({feature_set_ids[model_id] for model_id in unconverged}):
            rows = np.insert(build_rows(set_id, "fit"), 0, 1.0, axis=1)
            for model_id in (
                model_id
                for model_id in unconverged
                if feature_set_ids[model_id] == set_id
            ):
                residuals = (
                    rows[:, -1] - rows[:, :-1] @ fits[model_id].weights["coefficients"]
                )
                yield model_id, {
                    "excess": (residuals - residuals.clip(-HUBER_DELTA, HUBER_DELTA))
                    @ rows[:, :-1]
                }

    for iteration in itertools.count():
        if not unconverged:
            break
        for model_id, total in windows.sums(compute_huber_corrections).items():
            change = (
                np.abs(total["excess"] - corrections[model_id]).max()
                / moments[feature_set_ids[model_id]]["fit"][0, 0]
            )
            if change > _HUBER_TOLERANCE:
                corrections[model_id] = total["excess"]
                fits[model_id] = fit_model(
                    model_id,
                    fits[model_id].best_epoch if iteration >= _EPOCH_CHOICES else 0,
                )
            else:
                unconverged.remove(model_id)
    return [
        FitResult(fixed | fit.weights, fit.losses, fit.best_epoch)
        for fixed, fit in zip(fixed_weights, fits)
    ]
