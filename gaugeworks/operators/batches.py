"""Helpers for running vectorised NumPy code on Arrow batches in Spark tasks, without row-by-row conversion."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.workspace import set_conf_defaults

# Target size of the batches that tasks receive and process. A single larger row is never split.
BATCH_BYTES = 4 << 20

_SMALL_SPLIT_BYTES = 4 << 20


def configure_small_batches(spark: SparkSession) -> None:
    """Default to small Arrow batches, because Spark's much larger ones are buffered several times off-heap."""
    set_conf_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``BATCH_BYTES``, regardless of session config. An empty batch yields none."""
    slice_rows = max(math.ceil(len(batch) / max(batch.nbytes // BATCH_BYTES, 1)), 1)
    return (
        batch.slice(offset, slice_rows) for offset in range(0, len(batch), slice_rows)
    )


def fills_cores(df: DataFrame) -> bool:
    """Return whether the input is large enough, by Spark's estimate, to use all cores without repartitioning."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes
        >= df.sparkSession.sparkContext.defaultParallelism * _SMALL_SPLIT_BYTES
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    if df.isStreaming or fills_cores(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_arrow(values: pa.Array | np.ndarray | Sequence[np.ndarray]) -> pa.Array:
    """Convert values to an Arrow array with one entry per row: a scalar, or a list nested once per row dimension.

    Rows given as a sequence of arrays may differ in their first dimension.
    """
    if isinstance(values, pa.Array):
        return values
    if not isinstance(values, np.ndarray):
        offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, to_arrow(np.concatenate(values)))
    if values.ndim == 1:
        return pa.array(values)
    n_rows, length, *inner_dims = values.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * length
    return pa.ListArray.from_arrays(
        offsets, to_arrow(values.reshape(n_rows * length, *inner_dims))
    )


def map_batches(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``compute`` to small batches, returning the ``keep`` columns followed by its ``output_ddl`` columns."""
    configure_small_batches(df.sparkSession)
    schema = StructType(
        [df.schema[name] for name in keep] + StructType.fromDDL(output_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk for input_batch in batches for chunk in _split_batch(input_batch)
        ):
            columns = [batch[name] for name in keep] + [
                to_arrow(values) for values in compute(batch)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(compute_batches, schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted statistics or trial results, that is read without Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
