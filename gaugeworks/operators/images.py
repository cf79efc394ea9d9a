"""Operators to list, label and decode inspection photos for models.

Decoded images are much larger than their files, so each operator decodes and processes a file within one task
and only compressed bytes are ever shuffled.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_min, col, expr, lit, struct

from gaugeworks.functions.numeric import seeded_uniform
from gaugeworks.functions.pixels import IMAGE_SIZE, augment, resize, to_bytes
from gaugeworks.sources.files import decode_files
from gaugeworks.sources.png import png_size, read_png

# Sampling ranges for the rotation angle (in degrees) and colour jitter factors used in training.
AUGMENTATION_RANGES = {
    "angle": (-10.0, 10.0),
    "brightness": (0.9, 1.1),
    "contrast": (0.9, 1.1),
    "saturation": (0.95, 1.05),
}

# Errors lie in [0, 1]; a map with a smaller range than this is constant up to rounding error.
_FLAT_RANGE = 1e-14

_DATASET_PATH_PATTERN = r"\A[^/]+/(train/good|test/[^/]+)/[^/.][^/]*\.png\z"


def image_catalog(files: DataFrame) -> DataFrame:
    """The files at ``<category>/train/good/`` and ``<category>/test/<folder>/``, labelled 1 unless 'good'."""
    path_parts = enumerate(("category", "side", "folder", "file_name"), 1)
    images = files.filter(col("filepath").rlike(_DATASET_PATH_PATTERN)).selectExpr(
        "filepath",
        *(
            f"split_part(filepath, '/', {position}) AS {name}"
            for position, name in path_parts
        ),
        "content",
    )
    return images.selectExpr(
        "*", "int(folder <> 'good') AS label", "bigint(length(content)) AS n_bytes"
    )


def photo_catalog(files: DataFrame) -> DataFrame:
    """List PNG files in any folder, labelled or not, using the first path segment as ``category``."""
    photos = files.filter(col("filepath").rlike(r"(\A|/)[^/.][^/]*\.png\z"))
    return photos.selectExpr(
        "filepath",
        "split_part(filepath, '/', 1) AS category",
        "content",
        "bigint(length(content)) AS n_bytes",
    )


def decode_colour_planes(content: bytes) -> np.ndarray:
    """Decode a PNG file into a channels-first byte array of shape (3, height, width)."""
    return read_png(content).transpose(2, 0, 1)


def image_sizes(files: DataFrame) -> DataFrame:
    """Return each file's ``height`` and ``width``, or an ``error``, validating it fully without decoding pixels."""
    return decode_files(
        files,
        lambda file: [dict(zip(("height", "width"), png_size(file["content"])))],
        "height int, width int",
    )


def ingest_images(files: DataFrame) -> DataFrame:
    """Decode each file into ``height``, ``width`` and interleaved RGB ``pixels`` in [0, 1], or an ``error``."""

    def decode(file: dict) -> list[dict]:
        image = read_png(file["content"])
        return [
            {
                "height": image.shape[0],
                "width": image.shape[1],
                "pixels": image.ravel() / np.float32(255),
            }
        ]

    return decode_files(files, decode, "height int, width int, pixels array<float>")


def resize_images(files: DataFrame, size: int = IMAGE_SIZE) -> DataFrame:
    """Resize each readable image to a square, returning RGB bytes as ``pixels`` and the original dimensions."""

    def decode(file: dict) -> list[dict]:
        image = decode_colour_planes(file["content"])
        _, height, width = image.shape
        return [
            {
                "source_height": height,
                "source_width": width,
                "pixels": to_bytes(resize(image, size)),
            }
        ]

    resized = decode_files(
        files, decode, "source_height int, source_width int, pixels binary"
    )
    return resized.filter("error IS NULL").drop("error")


def sample_augmentation_params(seed: int, epoch: int) -> Column:
    """Sample a struct of augmentation parameters, deterministic for a given seed, epoch and ``filepath``."""

    def sample_param(name: str, low: float, high: float) -> Column:
        return seeded_uniform(low, high, seed, lit(epoch), lit(name), "filepath")

    params = (
        sample_param(name, *bounds).alias(name)
        for name, bounds in AUGMENTATION_RANGES.items()
    )
    return struct((sample_param("flipped", 0, 1) < 0.5).alias("flipped"), *params)


def augment_images(
    files: DataFrame, epoch: int = 0, seed: int = 42, size: int = IMAGE_SIZE
) -> DataFrame:
    """Augment each readable image for one epoch; return its parameters and ``pixels`` as in :func:`resize_images`."""

    def decode(file: dict) -> list[dict]:
        return [
            {
                "pixels": to_bytes(
                    augment(
                        resize(decode_colour_planes(file["content"]), size),
                        **file["draws"],
                    )
                )
            }
        ]

    augmented = decode_files(
        files.withColumn("draws", sample_augmentation_params(seed, epoch)),
        decode,
        "pixels binary",
    )
    return augmented.filter("error IS NULL").select(
        *files.drop("content").columns, "draws.*", "pixels"
    )


def with_heat_map(error_maps: DataFrame) -> DataFrame:
    """Replace ``error_map`` with ``heat_map``, min-max scaled to integers in [0, 255]; a constant map gives zeros."""
    with_bounds = error_maps.withColumns(
        {"_low": array_min("error_map"), "_high": array_max("error_map")}
    )
    intensity = f"IF(_high - _low > {_FLAT_RANGE}, rint((value - _low) / (_high - _low) * 255), 0)"
    heat_map = expr(f"transform(error_map, value -> smallint({intensity}))")
    return with_bounds.withColumn("heat_map", heat_map).drop(
        "error_map", "_low", "_high"
    )
