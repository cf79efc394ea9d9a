"""Image kernels that operators run inside tasks. Images have shape (3, height, width), error maps (height, width)."""

import math
from collections.abc import Callable

import numpy as np

IMAGE_SIZE = 256

# RGB weights for greyscale conversion.
GREY_WEIGHTS = np.array([0.299, 0.587, 0.114], np.float32)

# Error maps are Gaussian-blurred with this kernel size and sigma, then scored on their top fraction of pixels.
BLUR_KERNEL_SIZE = 15
BLUR_SIGMA = 2.6
TOP_FRACTION = 0.01

_ROWS_PER_BAND = 32
_BAND_CACHE_SIZE = 64

# A banded matrix stored as blocks of (row slice, slice of nonzero columns, values).
Bands = list[tuple[slice, slice, np.ndarray]]

# Use a plain dict: these functions are pickled by value for the executors, which ``lru_cache`` wrappers do not support.
_band_cache: dict[tuple, Bands] = {}


def _get_cached_bands(build_matrix: Callable[..., np.ndarray], *sizes: int) -> Bands:
    """Return the bands of ``build_matrix(*sizes)``, cached for reuse across images."""
    if bands := _band_cache.get((build_matrix.__name__, sizes)):
        return bands
    matrix, bands = build_matrix(*sizes), []
    for start_row in range(0, len(matrix), _ROWS_PER_BAND):
        rows = slice(start_row, start_row + _ROWS_PER_BAND)
        nonzero_columns = np.flatnonzero(matrix[rows].any(axis=0))
        columns = slice(nonzero_columns[0], nonzero_columns[-1] + 1)
        bands.append((rows, columns, matrix[rows, columns].copy(order="F")))
    if len(_band_cache) >= _BAND_CACHE_SIZE:
        _band_cache.clear()
    _band_cache[build_matrix.__name__, sizes] = bands
    return bands


def _apply_separable_filter(
    vertical: Bands, values: np.ndarray, horizontal: Bands, out: np.ndarray
) -> np.ndarray:
    """Compute ``vertical @ values @ horizontal.T``, skipping the zeros that make up most of both matrices."""
    intermediate = np.empty((*out.shape[:-1], values.shape[-1]))
    for rows, sources, weights in vertical:
        np.matmul(weights, values[..., sources, :], out=intermediate[..., rows, :])
    for columns, sources, weights in horizontal:
        np.matmul(intermediate[..., sources], weights.T, out=out[..., columns])
    return out


def _resize_weights(source: int, target: int) -> np.ndarray:
    scale = source / target
    distance = np.abs(
        np.arange(source) + 0.5 - (np.arange(target)[:, None] + 0.5) * scale
    )
    weights = np.maximum(0, 1 - distance / max(1, scale))
    return weights / weights.sum(axis=1, keepdims=True)


def resize(
    image: np.ndarray, size: int = IMAGE_SIZE, out: np.ndarray | None = None
) -> np.ndarray:
    """Resize the image to a square by bilinear interpolation, antialiasing when downscaling. Values are not rounded.

    Allocating the result costs more than the interpolation, so reuse an ``out`` buffer when calling this in a loop.
    """
    channels, height, width = image.shape
    y_bands = _get_cached_bands(_resize_weights, height, size)
    x_bands = _get_cached_bands(_resize_weights, width, size)
    out = np.empty((channels, size, size)) if out is None else out
    return _apply_separable_filter(
        y_bands, np.ascontiguousarray(image, float), x_bands, out
    )


def rotate(image: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate a square image anticlockwise about its centre, with nearest-neighbour sampling and black fill."""
    size = image.shape[1]
    offsets = np.arange(size, dtype=np.float32) + 0.5 - size / 2
    cos = math.cos(math.radians(degrees)) * offsets
    sin = math.sin(math.radians(degrees)) * offsets
    # Coordinates index a zero-padded copy, so out-of-bounds positions are clipped to its black border.
    centre = size / 2 + 1
    rows = (centre + sin + cos[:, None]).clip(0, size + 1).astype(np.int32)
    columns = (centre + cos - sin[:, None]).clip(0, size + 1).astype(np.int32)
    flat_indices = (rows * (size + 2) + columns).astype(np.intp).ravel()
    padded = np.zeros((size + 2, size + 2), image.dtype)
    rotated = np.empty(image.shape, image.dtype)
    for channel, target in zip(image, rotated):
        padded[1:-1, 1:-1] = channel
        padded.take(flat_indices, out=target.ravel(), mode="clip")
    return rotated


def augment(
    image: np.ndarray,
    flipped: bool,
    angle: float,
    brightness: float,
    contrast: float,
    saturation: float,
) -> np.ndarray:
    """Apply an optional horizontal flip, a rotation and colour jitter to a square image with values in [0, 255]."""
    augmented = rotate(
        (image[:, :, ::-1] if flipped else image).astype(np.float32), angle
    )

    def blend(base: np.ndarray | float, factor: float) -> None:
        np.multiply(augmented, factor, out=augmented)
        np.add(augmented, (1 - factor) * base, out=augmented)
        augmented.clip(0, 255, out=augmented)

    blend(0.0, brightness)
    blend(GREY_WEIGHTS @ augmented.mean(axis=(1, 2)), contrast)
    blend(np.tensordot(GREY_WEIGHTS, augmented, 1), saturation)
    return augmented


def to_bytes(image: np.ndarray) -> bytes:
    """Serialize an image with values in [0, 255] to row-major, interleaved RGB bytes."""
    return np.stack(np.rint(image).astype(np.uint8), axis=-1).tobytes()


def error_map(residual: np.ndarray) -> np.ndarray:
    """Compute the per-pixel squared reconstruction error, averaged over the colour channels."""
    return np.einsum("chw,chw->hw", residual, residual) / len(residual)


def blur_matrix(
    size: int = IMAGE_SIZE, width: int = BLUR_KERNEL_SIZE, sigma: float = BLUR_SIGMA
) -> np.ndarray:
    """Build ``B`` such that ``B @ map @ B.T`` is a Gaussian blur with reflect padding (edge pixels not repeated)."""
    kernel = np.exp(-0.5 * ((np.arange(width) - width // 2) / sigma) ** 2)
    sources = np.lib.stride_tricks.sliding_window_view(
        np.pad(np.arange(size), width // 2, "reflect"), width
    )
    matrix = np.zeros((size, size))
    np.add.at(matrix, (np.arange(size)[:, None], sources), kernel / kernel.sum())
    return matrix


def blur(errors: np.ndarray) -> np.ndarray:
    """Smooth a square error map with :func:`blur_matrix`."""
    weights = _get_cached_bands(blur_matrix, len(errors))
    return _apply_separable_filter(weights, errors, weights, np.empty(errors.shape))


def top_fraction_mean(values: np.ndarray, fraction: float = TOP_FRACTION) -> float:
    """Return the mean of the top ``fraction`` of values. The count is rounded down, with a minimum of one."""
    count = max(1, int(values.size * fraction))
    return float(np.sort(np.partition(values, -count, axis=None)[-count:]).mean())


def find_regions_above_threshold(errors: np.ndarray, threshold: float) -> list[dict]:
    """Find the 8-connected regions of an error map that exceed the threshold, sorted by descending peak error.

    Each region has a bounding box (``top``, ``left``, ``bottom``, ``right``) in normalized coordinates, an ``area``
    as a fraction of the map, and a ``peak_error``.
    """
    height, width = errors.shape
    # Pad one column on each side so that pixel runs cannot wrap across rows in the flattened array.
    padded = np.pad(errors, ((0, 0), (1, 1)), constant_values=-np.inf).ravel()
    stride = width + 2
    edges = np.flatnonzero(np.diff(padded > threshold)) + 1
    starts, ends = edges.reshape(-1, 2).T
    labels = np.arange(len(starts))
    adjacency = map(
        range,
        np.searchsorted(ends, starts + stride),
        np.searchsorted(starts, ends + stride, "right"),
    )
    for run, neighbours in enumerate(adjacency):
        for neighbour in neighbours:
            labels[labels == labels[neighbour]] = labels[run]

    def describe_region(runs: np.ndarray) -> dict:
        return {
            "top": starts[runs[0]] // stride / height,
            "left": ((starts[runs] % stride).min() - 1) / width,
            "bottom": (starts[runs[-1]] // stride + 1) / height,
            "right": ((ends[runs] % stride).max() - 1) / width,
            "area": (ends[runs] - starts[runs]).sum() / errors.size,
            "peak_error": max(padded[starts[run] : ends[run]].max() for run in runs),
        }

    regions = (
        describe_region(np.flatnonzero(labels == label)) for label in np.unique(labels)
    )
    return sorted(
        regions,
        key=lambda region: (-region["peak_error"], region["top"], region["left"]),
    )
