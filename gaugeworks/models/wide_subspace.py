"""Fit the principal subspace of windows that are too wide for an explicit covariance matrix.

With 20,000 values per window, the covariance matrix would take 3 GB per task. Instead, each pass computes a
matrix-free product with a few dozen vectors, and the residuals of the current Ritz vectors form the next block. This
restarted block Krylov method needs far fewer passes than plain power iteration. The data broadcast or collected is
only a small multiple of the model size.
"""

import logging
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.models.linear import reconstruct
from gaugeworks.models.sums import Arrays, collect_sums
from gaugeworks.models.window_set import WindowSelection, WindowSet
from gaugeworks.workspace import materialize_with_metrics, get_shuffle_partitions

_log = logging.getLogger(__name__)

# Size limit for one pass's block of vectors. Each task holds the block and a partial sum of the same size.
MAX_BLOCK_BYTES = 256 << 20

# An eigenvector has converged once its error adds at most TOLERANCE ** 2 times the smallest retained variance.
TOLERANCE = 2e-3
MAX_PASSES = 100

_OVERSAMPLING = 1.5
_MAX_BASIS_BLOCKS = 3
_RUNS_PER_TASK = 1000
# Values below these fractions of a vector's length and of the windows' energy, respectively, are rounding noise.
_LINEAR_DEPENDENCE_TOLERANCE = 1e-10
_RANK_TOLERANCE = 1e-12


def _orthonormalize_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return orthonormal rows spanning the components of ``candidates`` orthogonal to an orthonormal ``basis``."""
    candidates = candidates / np.linalg.norm(candidates, axis=1, keepdims=True)
    for _ in range(2):
        candidates -= (candidates @ basis.T) @ basis
        eigvals, eigvecs = np.linalg.eigh(candidates @ candidates.T)
        candidates = (
            eigvecs[:, eigvals > _LINEAR_DEPENDENCE_TOLERANCE]
            / np.sqrt(eigvals[eigvals > _LINEAR_DEPENDENCE_TOLERANCE])
        ).T @ candidates
    return candidates


def find_top_eigenvectors(
    apply_covariance: Callable[[np.ndarray], np.ndarray],
    initial_block: np.ndarray,
    k: int,
    noise_floor: float,
) -> np.ndarray:
    """Return up to ``k`` leading eigenvectors, as rows, of a covariance matrix given only as a linear operator.

    Iteration starts from ``initial_block``, whose row count is also the maximum block size. Variances at or below
    ``noise_floor`` are treated as zero.
    """
    basis = products = initial_block[:0]
    block = _orthonormalize_against(initial_block, basis)
    for _ in range(MAX_PASSES):
        basis = np.vstack([basis, block])
        products = np.vstack([products, apply_covariance(block)])
        variances, eigvecs = np.linalg.eigh(products @ basis.T)
        rotation = eigvecs.T[::-1][: _MAX_BASIS_BLOCKS * len(initial_block)].copy()
        basis = rotation @ basis
        products = rotation @ products
        variances = variances[::-1][: len(initial_block)].clip(0)
        residuals = (
            products[: len(initial_block)]
            - variances[:, None] * basis[: len(initial_block)]
        )
        unconverged = (
            np.linalg.norm(residuals, axis=1)
            > TOLERANCE * np.sqrt(variances * variances[:k][-1]) + noise_floor
        )
        if not unconverged[:k].any() or not len(
            block := _orthonormalize_against(residuals[unconverged], basis)
        ):
            break
    else:
        _log.warning(
            "%d directions had not settled after %d passes",
            unconverged[:k].sum(),
            MAX_PASSES,
        )
    return basis[: np.count_nonzero(variances[:k] > noise_floor)]


def fit_wide_subspace(
    windows: WindowSet, size: int, n_components: int, seed: int = 42
) -> Arrays:
    """Fit an affine subspace to the healthy windows of the given size and return its ``mean`` and ``basis``."""
    spark = windows.blocks.sparkSession
    selection = windows.healthy(size)
    vectors = windows.vectors
    shape = math.ceil(_OVERSAMPLING * n_components), size * windows.width
    if 8 * math.prod(shape) > MAX_BLOCK_BYTES:
        raise ValueError(
            f"{n_components} directions of {shape[1]} values are too large a model to send to every task"
        )

    # Remaining useful life only decreases, so the runs of healthy windows form a prefix of each block.
    healthy_df = windows.blocks.select(
        F.filter("runs", lambda run: run.rul_share > selection.above).alias("runs")
    )
    blocks, n_runs = materialize_with_metrics(
        healthy_df.filter(F.size("runs") >= size), F.sum(F.size("runs"))
    )
    # Each task returns a partial sum as large as the block of vectors, so limit the number of tasks.
    max_tasks = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    blocks = blocks.coalesce(min(math.ceil(n_runs / _RUNS_PER_TASK), max_tasks))

    def sum_over_windows(summarize: Callable[[np.ndarray], Arrays]) -> Arrays:
        return collect_sums(
            blocks,
            lambda batch: (
                (0, summarize(x)) for _, x in selection.flat_lots(batch, vectors)
            ),
        )[0]

    stats = sum_over_windows(
        lambda x: {"n": np.array(len(x)), "sum": x.sum(axis=0), "energy": np.vdot(x, x)}
    )
    mean = stats["sum"] / stats["n"]

    def apply_covariance(directions: np.ndarray) -> np.ndarray:
        broadcast_directions = spark.sparkContext.broadcast(directions)

        def compute_partial_product(x: np.ndarray) -> Arrays:
            x -= mean
            return {"product": (broadcast_directions.value @ x.T) @ x}

        try:
            return sum_over_windows(compute_partial_product)["product"] / stats["n"]
        finally:
            broadcast_directions.destroy()

    initial_block = np.random.default_rng(seed).normal(size=shape)
    noise_floor = _RANK_TOLERANCE * stats["energy"] / stats["n"]
    return {
        "mean": mean,
        "basis": find_top_eigenvectors(
            apply_covariance, initial_block, n_components, noise_floor
        ),
    }


def subspace_errors(windows: WindowSet, size: int, subspace: Arrays) -> DataFrame:
    """Return ``filename``, ``tool_key``, ``rul_share`` and reconstruction MSE (``recon_error``) per 'fit' window."""
    selection = WindowSelection(size, "fit")
    vectors = windows.vectors
    metadata_cols = ["filename", "tool_key", "rul_share"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in batches:
            for end_indices, x in selection.flat_lots(blocks, vectors):
                metadata = {
                    name: blocks["runs"].flatten().field(name).take(end_indices)
                    for name in metadata_cols
                }
                yield pa.record_batch(
                    metadata | {"recon_error": reconstruct(subspace, x)[1]}
                )

    return windows.blocks.mapInArrow(
        score_batches,
        "filename string, tool_key string, rul_share double, recon_error double",
    )
