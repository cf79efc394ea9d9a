"""Position-independent PCA models of image patches from defect-free products.

Each category's model is the principal subspace of all patches in its training images. All positions share one basis,
as in a convolution whose stride equals its kernel size. Patches of a shifted part are therefore still reconstructed
well, while defects are not. The subspace is computed exactly, in one pass that aggregates a small moment matrix.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from gaugeworks.functions.pixels import IMAGE_SIZE
from gaugeworks.models.image_sums import fit_by_category
from gaugeworks.models.linear import principal_subspace
from gaugeworks.models.sums import Arrays

PATCH_SIZE = 8
PATCH_CODE_SIZE = 32

# Rounding error from summing millions of patches, relative to their mean squared norm.
_RANK_TOLERANCE = 1e-12

# Pixel rows reconstructed at a time, chosen to fit in the CPU cache.
_STRIP_LINES = 32


def _patch_view(image: np.ndarray, patch_size: int) -> np.ndarray:
    """Return a view of shape (patch rows, patch columns, 3, patch_size).

    Each pixel row of a patch is a single array element, so it can be copied in one operation.
    """
    pixel_rows = image.view(f"V{patch_size * image.itemsize}")
    return pixel_rows.reshape(3, -1, patch_size, pixel_rows.shape[2]).transpose(
        1, 3, 0, 2
    )


def patch_residual(model: Arrays, image: np.ndarray) -> np.ndarray:
    """Subtract from each patch its projection onto the model's subspace, modifying the image in place."""
    patch_size = int(model["patch_size"])
    patches = _patch_view(image, patch_size)
    rows_per_strip = max(_STRIP_LINES // patch_size, 1)
    projection = np.ascontiguousarray(model["basis"].T)
    for start in range(0, len(patches), rows_per_strip):
        strip = patches[start : start + rows_per_strip]
        centred = strip.copy().view(image.dtype).reshape(-1, 3 * patch_size**2)
        centred -= model["mean"]
        centred -= (centred @ projection) @ model["basis"]
        strip[:] = centred.view(strip.dtype).reshape(strip.shape)
    return image


def _truncate_by_explained_variance(
    subspace: Arrays, moments: np.ndarray, variance_ratio: float
) -> Arrays:
    """Keep the fewest leading components that explain ``variance_ratio`` of the patch variance."""
    mean, basis = subspace["mean"], subspace["basis"]
    covariance = moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
    variances = np.einsum("dv,dv->d", basis @ covariance, basis)
    return subspace | {
        "basis": basis[
            np.cumsum(variances) - variances < variance_ratio * np.trace(covariance)
        ]
    }


def fit_patch_models(
    catalog: DataFrame,
    patch_size: int = PATCH_SIZE,
    n_components: int = PATCH_CODE_SIZE,
    n_augmentations: int = 0,
    seed: int = 42,
    explained: float | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fit a PCA model per category on its 'train' images and ``n_augmentations`` augmented copies of each.

    Each model has ``n_components`` components, or fewer if they already span all patches or reach the ``explained``
    variance ratio. Set ``explained`` for small greyscale images: after upscaling, their patches have such low rank
    that a full-size basis also reconstructs defects.

    Returns the models, for use with ``score_images``, and the ``filepath`` and ``error`` of unreadable training images.
    """
    if IMAGE_SIZE % patch_size:
        raise ValueError(
            f"Patches of {patch_size} pixels do not tile an image of {IMAGE_SIZE}"
        )

    def make_summarizer() -> Callable[[np.ndarray], Arrays]:
        # One row per patch, with a leading 1 so that the moment matrix also contains the count and sums.
        patch_buffer = np.ones(((IMAGE_SIZE // patch_size) ** 2, 1 + 3 * patch_size**2))
        scales = np.append(1, np.full(3 * patch_size**2, 255))

        def compute_moments(image: np.ndarray) -> np.ndarray:
            patches = _patch_view(image, patch_size)
            patch_buffer[:, 1:].view(patches.dtype).reshape(patches.shape)[:] = patches
            return patch_buffer.T @ patch_buffer

        return lambda images: {
            "moments": sum(map(compute_moments, images)) / np.outer(scales, scales)
        }

    def finalize(_: str, total: Arrays) -> Arrays:
        model = principal_subspace(total["moments"], n_components, _RANK_TOLERANCE) | {
            "patch_size": np.array(patch_size)
        }
        return (
            model
            if explained is None
            else _truncate_by_explained_variance(model, total["moments"], explained)
        )

    return fit_by_category(
        catalog,
        make_summarizer,
        finalize,
        8 * (3 * patch_size**2 + 1) ** 2,
        n_augmentations,
        seed,
    )
