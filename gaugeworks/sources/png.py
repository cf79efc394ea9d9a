"""Decode PNG bytes to RGB pixels. Spark's image source reads only from paths, not from binary columns."""

import struct
import sys
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np

from gaugeworks.sources.files import UnreadableFileError

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PALETTE = 3
# Channel count and allowed bit depths for each color type.
_COLOR_TYPES = {
    0: (1, (1, 2, 4, 8, 16)),
    2: (3, (8, 16)),
    3: (1, (1, 2, 4, 8)),
    4: (2, (8, 16)),
    6: (4, (8, 16)),
}
# Weights of the left, up and Paeth predictors for each filter type, in units of 1/2.
_FILTERS = np.array([(0, 0, 0), (2, 0, 0), (0, 2, 0), (1, 1, 0), (0, 0, 2)], np.int16)
_LEFT, _UP = 1, 2
# Scanlines are unfiltered in bands whose height is the image width, clamped to this range.
_BAND_ROWS = (128, 1024)
# (first row, first column, row step, column step) of each pass, by interlace method.
_INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}


def _chunks(content: bytes) -> dict[bytes, bytes]:
    if not content.startswith(_SIGNATURE):
        raise ValueError("no signature")
    payloads: dict[bytes, list[bytes]] = {}
    start = len(_SIGNATURE)
    while b"IEND" not in payloads:
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[start + 4 : end]
        ):
            raise ValueError("wrong checksum")
        payloads.setdefault(chunk_type, []).append(content[start + 8 : end])
        start = end + 4
    return {chunk_type: b"".join(parts) for chunk_type, parts in payloads.items()}


def _unfilter_band(
    filters: np.ndarray, pixels: np.ndarray, previous_row: np.ndarray | int
) -> np.ndarray:
    """Reverse scanline filters that depend on both the left and upper neighbors.

    Each row is shifted one pixel further right than the previous row, so each column depends only on the two
    preceding columns.
    """
    height, width, bytes_per_pixel = pixels.shape
    rows = np.arange(1, height + 1)[:, None]
    skewed_indices = rows + 1 + np.arange(width), rows
    skewed = np.zeros((height + width + 1, height + 1, bytes_per_pixel), np.int16)
    skewed[1 : width + 1, 0] = previous_row
    skewed[skewed_indices] = pixels
    left_weight, up_weight, paeth_weight = np.repeat(
        _FILTERS[filters].T, bytes_per_pixel, axis=1
    )
    columns = skewed.reshape(len(skewed), -1)
    lower = columns[:, bytes_per_pixel:]
    upper = columns[:, :-bytes_per_pixel]
    for current, left, up, upper_left in zip(lower[2:], lower[1:], upper[1:], upper):
        up_delta = up - upper_left
        left_delta = left - upper_left
        left_distance = np.abs(up_delta)
        up_distance = np.abs(left_delta)
        nearest = np.where(left_distance <= up_distance, left, up)
        paeth = np.where(
            np.minimum(left_distance, up_distance) <= np.abs(up_delta + left_delta),
            nearest,
            upper_left,
        )
        current += (left_weight * left + up_weight * up + paeth_weight * paeth) >> 1
        current &= 0xFF
    return skewed[skewed_indices].astype(np.uint8)


def _unfilter(scanlines: np.ndarray, bytes_per_pixel: int) -> np.ndarray:
    """Reconstruct the raw bytes of filtered scanlines, each of which starts with a filter type byte."""
    filters = scanlines[:, 0]
    pixels = scanlines[:, 1:].reshape(len(scanlines), -1, bytes_per_pixel).copy()
    if filters.max() > _UP:
        band_height = int(np.clip(pixels.shape[1], *_BAND_ROWS))
        for top in range(0, len(scanlines), band_height):
            band = slice(top, top + band_height)
            pixels[band] = _unfilter_band(
                filters[band], pixels[band], pixels[top - 1] if top else 0
            )
        return pixels.reshape(len(scanlines), -1)
    pixels[filters == _LEFT] = pixels[filters == _LEFT].cumsum(axis=1, dtype=np.uint8)
    for previous_idx in np.flatnonzero(filters[1:] == _UP):
        pixels[previous_idx + 1] += pixels[previous_idx]
    return pixels.reshape(len(scanlines), -1)


class _Image(NamedTuple):
    """A validated, decompressed PNG. ``passes`` holds each interlace pass's image slices and filtered scanlines."""

    shape: tuple[int, int, int]
    depth: int
    palette: np.ndarray | None
    passes: list[tuple[tuple[slice, slice], np.ndarray]]


def _inflate(chunks: dict[bytes, bytes]) -> _Image:
    width, height, depth, color_type, compression, filter_method, interlace = (
        struct.unpack(">2I5B", chunks[b"IHDR"])
    )
    channels, allowed_depths = _COLOR_TYPES[color_type]
    if (
        depth not in allowed_depths
        or compression
        or filter_method
        or not width * height
    ):
        raise ValueError("impossible header")
    inflater = zlib.decompressobj()
    data = inflater.decompress(
        chunks[b"IDAT"], min((width * channels + 8) * (height + 8) * 2, sys.maxsize)
    )
    if not inflater.eof or 8 * len(data) < width * height * channels * depth:
        raise ValueError("the pixel data does not end where it should")
    passes, offset = [], 0
    for top, left, row_step, column_step in _INTERLACE_PASSES[interlace]:
        num_rows = len(range(top, height, row_step))
        num_columns = len(range(left, width, column_step))
        if num_rows and num_columns:
            scanline_bytes = 1 + (num_columns * channels * depth + 7) // 8
            scanlines = np.frombuffer(
                data, np.uint8, num_rows * scanline_bytes, offset
            ).reshape(-1, scanline_bytes)
            if scanlines[:, 0].max() >= len(_FILTERS):
                raise ValueError("unknown row filter")
            passes.append((np.s_[top::row_step, left::column_step], scanlines))
            offset += scanlines.size
    palette = (
        np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)
        if color_type == _PALETTE
        else None
    )
    return _Image((height, width, channels), depth, palette, passes)


def _decode_pixels(image: _Image) -> np.ndarray:
    pixels = np.zeros(image.shape, np.uint8)
    depth = image.depth
    channels = image.shape[2]
    for pass_slices, scanlines in image.passes:
        target = pixels[pass_slices]
        samples = _unfilter(scanlines, max(1, channels * depth // 8))[
            :, :: max(1, depth // 8)
        ]
        if depth < 8:
            samples = (samples[:, :, None] >> np.arange(8 - depth, -1, -depth)) & (
                2**depth - 1
            )
        target[:] = samples.reshape(len(target), -1)[:, : target[0].size].reshape(
            target.shape
        )
    if image.palette is not None:
        return image.palette[pixels[:, :, 0]]
    pixels *= 255 // (2 ** min(depth, 8) - 1)
    return pixels[:, :, [0, 0, 0] if channels < 3 else [0, 1, 2]]


@contextmanager
def _open_png(content: bytes) -> Iterator[_Image]:
    try:
        yield _inflate(_chunks(content))
    except (ValueError, LookupError, struct.error, zlib.error) as exc:
        raise UnreadableFileError(f"not a complete, valid PNG file: {exc}") from exc


def read_png(content: bytes) -> np.ndarray:
    """Decode a PNG to a (height, width, 3) uint8 array. Grayscale is expanded to RGB; alpha is dropped, not blended."""
    with _open_png(content) as image:
        return _decode_pixels(image)


def png_size(content: bytes) -> tuple[int, int]:
    """Return (height, width), accepting exactly the same files as :func:`read_png` at a fraction of the cost.

    Only palette images are fully decoded, because only they can contain invalid pixel values.
    """
    with _open_png(content) as image:
        return (image if image.palette is None else _decode_pixels(image)).shape[:2]
