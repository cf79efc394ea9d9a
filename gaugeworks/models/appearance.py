"""Appearance models of defect-free products: one linear autoencoder per category, fitted in a single pass.

A model consists of the category's mean image and its principal components, which are approximated
by a randomised range finder (Halko, Martinsson and Tropp, 2011) over all pixels and colour channels.
Defects lie outside this subspace, so they remain in the residual. With a latent size of 0 the model is the mean.

Both appearance and patch models are stored as a table with one row per ``category``. For scoring, a small model
table is broadcast. Otherwise images are cogrouped with their model in shards of bounded size, so that neither a
skewed category nor a large number of categories overloads a single executor.
"""

import itertools
import math
import weakref
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

from gaugeworks.functions.pixels import (
    IMAGE_SIZE,
    blur,
    error_map,
    find_regions_above_threshold,
    resize,
    top_fraction_mean,
)
from gaugeworks.models.image_sums import fit_by_category
from gaugeworks.models.patches import patch_residual
from gaugeworks.models.sums import Arrays, deserialize_arrays
from gaugeworks.operators.batches import repartition_if_small
from gaugeworks.operators.images import decode_colour_planes
from gaugeworks.operators.joins import join_lookup, materialize_lookup
from gaugeworks.sources.files import UnreadableFileError, decoded_schema
from gaugeworks.workspace import get_skew_threshold_rows, materialize

LATENT_SIZE = 16

# The number of random directions the range finder samples per retained component.
_OVERSAMPLING = 1.5
_VALUES_PER_IMAGE = 3 * IMAGE_SIZE**2
_SHARD_IMAGES = (16, 512)
_SHARD_BYTES = 128 << 20
_FAN_OUT = 256
# A basis is far larger than the CPU cache, so it is read once per image batch, one pixel slice at a time.
_IMAGE_BATCH_SIZE = 16
_PIXEL_SLICES = [
    slice(start, start + 2048) for start in range(0, _VALUES_PER_IMAGE, 2048)
]
_RANK_TOLERANCE = 1e-6
# Scores below this are rounding noise from an exact reconstruction and are reported as 0.
_EXACT_FIT_TOLERANCE = 1e-15

_METRICS_SCHEMA = "mse double, mae double, max_error double, score double"
_REGION_SCHEMA = "struct<top: double, left: double, bottom: double, right: double, area: double, peak_error: double>"

# Computes extra output fields from an image's row and its smoothed error map.
DetailsFunction = Callable[[dict, np.ndarray], dict]

_model_broadcasts: weakref.WeakKeyDictionary[DataFrame, Broadcast] = (
    weakref.WeakKeyDictionary()
)


class _CategoryShards:
    """Splits each category's images into shards of bounded row count and byte size."""

    def __init__(self, images: DataFrame):
        spark = images.sparkSession
        sizes = images.groupBy("category").agg(
            expr("count(*) AS _images"), expr("sum(n_bytes) AS _bytes")
        )
        self.sizes = materialize(sizes)
        n_images, n_bytes = (
            total or 1
            for total in self.sizes.selectExpr("sum(_images)", "sum(_bytes)").first()
        )
        n_cores, (min_images, max_images) = (
            spark.sparkContext.defaultParallelism,
            _SHARD_IMAGES,
        )
        images_per_shard = min(
            max(min_images, n_images // n_cores),
            max_images,
            get_skew_threshold_rows(spark),
        )
        self.parts = (
            f"ceil(greatest(_images / {images_per_shard}, _bytes / {_SHARD_BYTES}))"
        )
        self.tasks = math.ceil(max(n_images / images_per_shard, n_bytes / _SHARD_BYTES))

    def divide(self, images: DataFrame) -> GroupedData:
        """Assign images to shards by file path hash, and group them by category and shard."""
        return self._grouped(
            self._with_parts(images).withColumn(
                "part", expr("pmod(hash(filepath), parts)")
            )
        )

    def copy_to_all(self, models: DataFrame) -> GroupedData:
        """Replicate each category's model to all of its shards, fanning out in two stages to spread the work."""
        starts = self._with_parts(models).withColumn(
            "start", expr(f"explode(sequence(0, parts - 1, {_FAN_OUT}))")
        )
        shard_id = expr(
            f"explode(sequence(start, least(start + {_FAN_OUT}, parts) - 1))"
        )
        return self._grouped(
            starts.repartition(self.tasks, "category", "start").withColumn(
                "part", shard_id
            )
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return join_lookup(df, self.sizes, ["category"]).selectExpr(
            *df.columns, f"{self.parts} AS parts"
        )

    def _grouped(self, df: DataFrame) -> GroupedData:
        # Assign a category's shards to consecutive partitions, which balances the load better than hashing.
        assigned = df.withColumn(
            "task", expr(f"int(pmod(hash(category) + part, {self.tasks}))")
        )
        return assigned.repartitionById(self.tasks, "task").groupBy(
            "task", "category", "part"
        )


def _random_projection(code_size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).uniform(
        -1, 1, (math.ceil(_OVERSAMPLING * code_size), _VALUES_PER_IMAGE)
    )


def fit_appearance(
    catalog: DataFrame, code_size: int = LATENT_SIZE, variants: int = 0, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Fit one model per category on its 'train' images plus ``variants`` augmented copies of each.

    Returns the models, and the ``filepath`` and ``error`` of the training images that could not be read.
    """

    def make_summarizer() -> Callable[[np.ndarray], Arrays]:
        projection = _random_projection(code_size, seed)

        def summarize(images: np.ndarray) -> Arrays:
            vectors = images.reshape(len(images), _VALUES_PER_IMAGE)
            weights = (
                sum(
                    projection[:, chunk] @ vectors[:, chunk].T
                    for chunk in _PIXEL_SLICES
                )
                / 255**2
            )
            total = np.empty(_VALUES_PER_IMAGE)
            sketch = np.empty(projection.shape, np.float32)
            for chunk in _PIXEL_SLICES:
                total[chunk], sketch[:, chunk] = (
                    vectors[:, chunk].sum(axis=0),
                    weights @ vectors[:, chunk],
                )
            return {"n": np.array(len(vectors)), "total": total / 255, "sketch": sketch}

        return summarize

    def finalize(_: str, sums: Arrays) -> Arrays:
        mean = sums["total"] / sums["n"]
        cov_sketch = sums["sketch"] / sums["n"] - np.outer(
            _random_projection(code_size, seed) @ mean, mean
        )
        eigenvalues, eigenvectors = np.linalg.eigh(cov_sketch @ cov_sketch.T)
        top_indices = np.flatnonzero(
            eigenvalues > (_RANK_TOLERANCE * (1 + mean @ mean)) ** 2
        )[::-1][:code_size]
        basis = (
            eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])
        ).T @ cov_sketch
        return {
            "mean": mean.reshape(3, IMAGE_SIZE, IMAGE_SIZE),
            "basis": basis.astype(np.float16),
        }

    sum_bytes = _VALUES_PER_IMAGE * (8 + 4 * math.ceil(_OVERSAMPLING * code_size))
    return fit_by_category(
        catalog, make_summarizer, finalize, sum_bytes, variants, seed
    )


def _subtract_reconstructions(model: Arrays, images: np.ndarray) -> None:
    """Subtract each image's reconstruction in place, leaving a batch of residuals."""
    vectors = images.reshape(len(images), _VALUES_PER_IMAGE)
    mean = model["mean"].ravel()
    basis = model["basis"]
    latent = np.zeros((len(vectors), len(basis)))
    for chunk in _PIXEL_SLICES:
        vectors[:, chunk] -= mean[chunk]
        latent += vectors[:, chunk] @ basis[:, chunk].T
    if len(basis):
        for chunk in _PIXEL_SLICES:
            vectors[:, chunk] -= latent @ basis[:, chunk]


class _Scorer:
    """Scores images against their reconstructions, deserializing each model on first use within a task."""

    def __init__(
        self,
        get_serialized_model: Callable[[str], bytes | None],
        details_fn: DetailsFunction,
    ):
        self.packed_model = get_serialized_model
        self.details = details_fn
        self.models: dict[str, Arrays] = {}
        self.images = np.empty((_IMAGE_BATCH_SIZE, 3, IMAGE_SIZE, IMAGE_SIZE))

    def _model(self, category: str) -> Arrays | None:
        if category not in self.models and (serialized := self.packed_model(category)):
            self.models[category] = {
                name: values.astype(np.float64)
                for name, values in deserialize_arrays(serialized).items()
            }
        return self.models.get(category)

    def _measure(self, row: dict, residual: np.ndarray) -> dict:
        errors = error_map(residual)
        smoothed = blur(errors)
        score = top_fraction_mean(smoothed)
        metrics = {
            "mse": errors.mean(),
            "mae": np.abs(residual, out=residual).mean(),
            "max_error": smoothed.max(),
            "score": score if score >= _EXACT_FIT_TOLERANCE else 0.0,
        }
        return row | metrics | self.details(row, smoothed)

    def _score_lot(self, rows: Sequence[dict], model: Arrays | None) -> Iterator[dict]:
        pending_rows = []
        for row in rows:
            try:
                planes = decode_colour_planes(row["content"])
            except UnreadableFileError as exc:
                yield row | {"error": str(exc)}
                continue
            if model is None:
                yield row
            elif "patch_size" in model:
                yield self._measure(
                    row, patch_residual(model, resize(planes / 255, out=self.images[0]))
                )
            else:
                resize(planes / 255, out=self.images[len(pending_rows)])
                pending_rows.append(row)
        if pending_rows:
            # Zero-pad partial batches so that rounding does not depend on how many images are scored together.
            self.images[len(pending_rows) :] = 0
            _subtract_reconstructions(model, self.images)
            yield from map(self._measure, pending_rows, self.images)

    def __call__(
        self, files: pa.RecordBatch | pa.Table, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        for category, rows in itertools.groupby(
            files.sort_by("category").to_pylist(), lambda row: row["category"]
        ):
            for batch in itertools.batched(rows, _IMAGE_BATCH_SIZE):
                yield pa.RecordBatch.from_pylist(
                    list(self._score_lot(batch, self._model(category))), schema
                )


def materialize_models(models: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized models and whether they fit in a broadcast, which all passes over this table reuse."""
    return materialize_lookup(models, "octet_length(model)")


def _score_reconstructions(
    catalog: DataFrame,
    models: DataFrame,
    details_fn: DetailsFunction,
    fields: str,
    *passthrough_cols: str,
) -> DataFrame:
    label_cols = (name for name in ("side", "label") if name in catalog.columns)
    files = catalog.select(
        "filepath", "category", *label_cols, *passthrough_cols, "content"
    )
    schema = decoded_schema(files, fields)
    arrow_schema = to_arrow_schema(schema)
    models, can_broadcast = materialize_models(models)
    if can_broadcast:
        if models not in _model_broadcasts:
            models_by_category = dict(models.select("category", "model").collect())
            _model_broadcasts[models] = catalog.sparkSession.sparkContext.broadcast(
                models_by_category
            )
        broadcast_models = _model_broadcasts[models]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scorer = _Scorer(broadcast_models.value.get, details_fn)
            return (
                scored for batch in batches for scored in scorer(batch, arrow_schema)
            )

        return repartition_if_small(files, "filepath").mapInArrow(score_batches, schema)

    def score_shard(shard: pa.Table, shard_models: pa.Table) -> pa.Table:
        scorer = _Scorer(
            {row["category"]: row["model"] for row in shard_models.to_pylist()}.get,
            details_fn,
        )
        return pa.Table.from_batches(scorer(shard, arrow_schema), arrow_schema)

    shards = _CategoryShards(catalog)
    return (
        shards.divide(files)
        .cogroup(shards.copy_to_all(models))
        .applyInArrow(score_shard, schema)
    )


def score_images(
    catalog: DataFrame, models: DataFrame, with_maps: bool = False
) -> DataFrame:
    """Compute each image's reconstruction error using its category's entry in the stored ``models``.

    ``mse`` and ``mae`` are computed over all pixels and colour channels. ``score`` is the mean of the top 1% of the
    smoothed error map and ``max_error`` its maximum; ``with_maps`` adds that map as ``error_map``. All are
    null if the category has no model or the image is unreadable; for unreadable images, ``error`` gives the reason.
    """
    if with_maps:
        fields = f"{_METRICS_SCHEMA}, error_map array<double>"
        return _score_reconstructions(
            catalog, models, lambda _, errors: {"error_map": errors.ravel()}, fields
        )
    return _score_reconstructions(catalog, models, lambda *_: {}, _METRICS_SCHEMA)


def find_regions(catalog: DataFrame, models: DataFrame) -> DataFrame:
    """Score images like :func:`score_images`, adding the ``regions`` where the error map exceeds ``error_limit``.

    Error maps stay local to the task. ``regions`` is null for images with a null ``error_limit``.
    """

    def extract_regions(row: dict, errors: np.ndarray) -> dict:
        threshold = row["error_limit"]
        return (
            {}
            if threshold is None
            else {
                "regions": find_regions_above_threshold(
                    errors, max(threshold, _EXACT_FIT_TOLERANCE)
                )
            }
        )

    return _score_reconstructions(
        catalog,
        models,
        extract_regions,
        f"{_METRICS_SCHEMA}, regions array<{_REGION_SCHEMA}>",
        "error_limit",
    )
