"""Distributed summation of NumPy arrays over a DataFrame, the core aggregation for model fitting in this package.

Each task sums its own partition. The size of these partial sums depends on the model rather than the data volume.
They are merged by a tree reduction in a fixed order, so results are bitwise reproducible.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugeworks.operators.batches import configure_small_batches

Arrays = dict[str, np.ndarray]
Summarize = Callable[[pa.RecordBatch], Iterable[tuple[int, Arrays]]]
Finalize = Callable[[int | str, Arrays], Arrays]

# Maximum number of partial sums per key merged at any node of the reduction tree.
FAN_IN = 16


def serialize_arrays(arrays: Arrays) -> bytes:
    """Serialize named arrays to NPZ bytes."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def deserialize_arrays(payload: bytes) -> Arrays:
    """Deserialize the NPZ bytes produced by :func:`serialize_arrays`."""
    return dict(np.load(io.BytesIO(payload)))


def add(total: Arrays, partial: Arrays) -> Arrays:
    """Add arrays by name, keeping those that appear in only one input."""
    return total | {
        name: total[name] + value if name in total else value
        for name, value in partial.items()
    }


def _merge_level(partials_df: DataFrame, finalize: Finalize | None = None) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        total: Arrays = {}
        for payload in group.sort_by("part")["arrays"]:
            total = add(total, deserialize_arrays(payload.as_py()))
        result = finalize(group["key"][0].as_py(), total) if finalize else total
        return pa.table(
            {
                "key": group["key"][:1],
                "part": group["parent"][:1],
                "arrays": [serialize_arrays(result)],
            }
        )

    with_parent_df = partials_df.withColumn("parent", expr(f"part DIV {FAN_IN}"))
    return with_parent_df.groupBy("key", "parent").applyInArrow(
        merge_group, partials_df.schema
    )


def _tree_reduce(partials_df: DataFrame, n_partitions: int) -> DataFrame:
    while n_partitions > FAN_IN:
        partials_df = _merge_level(partials_df)
        n_partitions = math.ceil(n_partitions / FAN_IN)
    return partials_df


def merge_partials(
    partials_df: DataFrame, n_partitions: int, finalize: Finalize
) -> DataFrame:
    """Reduce partial sums to one finalized row per key.

    Input rows contain ``key``, ``part`` (less than ``n_partitions``) and serialized ``arrays``.
    """
    return _merge_level(_tree_reduce(partials_df, n_partitions), finalize)


def collect_sums(
    materialized_df: DataFrame, summarize: Summarize, finalize: Finalize | None = None
) -> dict:
    """Apply ``summarize`` to each batch of a materialized DataFrame and collect its ``(key, arrays)`` summed by key.

    ``finalize`` converts each key's total to its result on the executors, so that keys are finalized in parallel.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        partition_totals = {}
        for key, partial in (pair for batch in batches for pair in summarize(batch)):
            partition_totals[key] = add(partition_totals.get(key, {}), partial)
        for key, arrays in partition_totals.items():
            yield pa.record_batch(
                {
                    "key": [key],
                    "part": [partition_id],
                    "arrays": [serialize_arrays(arrays)],
                }
            )

    configure_small_batches(materialized_df.sparkSession)
    partials_df = materialized_df.mapInArrow(
        sum_partition, "key bigint, part bigint, arrays binary"
    )
    n_partitions = materialized_df.rdd.getNumPartitions()
    merged_df = (
        merge_partials(partials_df, n_partitions, finalize)
        if finalize
        else _tree_reduce(partials_df, n_partitions)
    )
    totals: dict[int, Arrays] = {}
    for row in merged_df.toArrow().sort_by("part").to_pylist():
        totals[row["key"]] = add(
            totals.get(row["key"], {}), deserialize_arrays(row["arrays"])
        )
    return totals


def moment_matrix(samples: np.ndarray) -> np.ndarray:
    """Prepend a column of ones and return the Gram matrix, which holds the count, sums and sums of products."""
    augmented = np.column_stack([np.ones(len(samples)), samples])
    return augmented.T @ augmented
