"""Per-category sums over training images, the sufficient statistics for fitting an image model.

Each task keeps one running sum per category, and the session configuration sets the number of tasks. The size of the
subsequent shuffle therefore depends on the cluster and the number of categories, not on the number of images.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.functions.pixels import IMAGE_SIZE, augment, resize
from gaugeworks.models.sums import (
    Arrays,
    Finalize,
    add,
    merge_partials,
    serialize_arrays,
)
from gaugeworks.operators.batches import fills_cores
from gaugeworks.operators.images import sample_augmentation_params, decode_colour_planes
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.ranking import running_sums
from gaugeworks.sources.files import UnreadableFileError
from gaugeworks.workspace import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Memory budget for a task's running sums, across all of its categories.
TASK_SUM_BYTES = 256 << 20

_IMAGE_BATCH_SIZE = 32
_IMAGE_SHAPE = (3, IMAGE_SIZE, IMAGE_SIZE)


def _partition_files(
    files: DataFrame, n_partitions: int, max_categories: int
) -> DataFrame:
    """Split files into at most ``n_partitions`` partitions, each aggregating at most ``max_categories`` at a time.

    Avoids a shuffle if the category count is within that limit and the input is large enough to use all cores.
    Otherwise the files are split into even ranges in category order, so that a large category spans many partitions.
    """
    category_counts, n_categories = materialize_with_metrics(
        files.groupBy("category").count(), F.count("*")
    )
    if n_categories <= max_categories and fills_cores(files):
        return files.coalesce(n_partitions)
    cumulative_counts = running_sums(
        category_counts, ["category"], {"through": col("count")}
    )
    partition_id = expr(
        f"int((through - 1 - pmod(xxhash64(filepath), count)) * {n_partitions} DIV through_total)"
    )
    partitioned = join_lookup(files, cumulative_counts, ["category"]).repartitionById(
        n_partitions, partition_id
    )
    return partitioned.select(files.columns).sortWithinPartitions(
        "category", "filepath"
    )


def _iter_image_batches(
    images: Iterable[np.ndarray], buffer: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of up to ``len(buffer)`` images. Each batch overwrites the previous one in ``buffer``."""
    count = 0
    for image in images:
        buffer[count] = image
        count = (count + 1) % len(buffer)
        if not count:
            yield buffer
    if count:
        yield buffer[:count]


def fit_by_category(
    catalog: DataFrame,
    make_summarizer: Callable[[], Callable[[np.ndarray], Arrays]],
    finalize: Finalize,
    sum_bytes: int,
    variants: int = 0,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Fit one ``model`` per ``category`` on its 'train' images plus ``variants`` augmented copies of each.

    Each task calls ``make_summarizer`` once. The resulting function reduces a batch of resized images (values 0 to 255)
    to sums of about ``sum_bytes`` bytes, and ``finalize`` converts a category's totals into its model. Returns the
    models, and the ``filepath`` and ``error`` of the training images that could not be read.
    """
    spark = catalog.sparkSession
    max_categories = max(TASK_SUM_BYTES // sum_bytes, 1)
    schema = StructType.fromDDL(
        "key string, part bigint, arrays binary, filepath string, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_and_augment(
        rows: Iterable[dict], unreadable: list[dict]
    ) -> Iterator[np.ndarray]:
        image = np.empty(_IMAGE_SHAPE)
        for row in rows:
            try:
                resize(decode_colour_planes(row["content"]), out=image)
            except UnreadableFileError as exc:
                unreadable.append({"filepath": row["filepath"], "error": str(exc)})
                continue
            yield image
            yield from (
                augment(image, **row[f"draws_{epoch}"]) for epoch in range(variants)
            )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summarize = make_summarizer()
        totals = {}
        buffer = np.empty((_IMAGE_BATCH_SIZE, *_IMAGE_SHAPE))

        def flush_category(category: str) -> pa.RecordBatch:
            row = {
                "key": category,
                "part": TaskContext.get().partitionId(),
                "arrays": serialize_arrays(totals.pop(category)),
            }
            return pa.RecordBatch.from_pylist([row], arrow_schema)

        for batch in batches:
            unreadable: list[dict] = []
            for category, rows in itertools.groupby(
                batch.sort_by("category").to_pylist(), lambda row: row["category"]
            ):
                for image_batch in _iter_image_batches(
                    decode_and_augment(rows, unreadable), buffer
                ):
                    totals[category] = add(
                        totals.get(category, {}), summarize(image_batch)
                    )
                yield from map(flush_category, list(totals)[:-max_categories])
            yield pa.RecordBatch.from_pylist(unreadable, arrow_schema)
        yield from map(flush_category, list(totals))

    train_df = catalog.where("side = 'train'").select("category", "filepath", "content")
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = (
        max(get_shuffle_partitions(spark), n_cores)
        if fills_cores(train_df)
        else n_cores
    )
    augmentation_cols = {
        f"draws_{epoch}": sample_augmentation_params(seed, epoch)
        for epoch in range(variants)
    }
    partials = materialize(
        _partition_files(train_df, n_partitions, max_categories)
        .withColumns(augmentation_cols)
        .mapInArrow(compute_partial_sums, schema)
    )
    models = merge_partials(
        partials.where("error IS NULL").select("key", "part", "arrays"),
        n_partitions,
        finalize,
    )
    unreadable = partials.where("error IS NOT NULL").select("filepath", "error")
    return models.selectExpr("key AS category", "arrays AS model"), unreadable
