"""Compute global offsets with a two-pass prefix sum, without moving all rows to a single partition.

The first pass uses :func:`gaugeworks.llm.corpus.map_chunks` to compute row offsets within each chunk and is
materialized. The second adds the total size of the preceding chunks, in the same partition and all earlier ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftright

from gaugeworks.llm.corpus import checkpoint_ids
from gaugeworks.llm.words import boundaries
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.joins import join_lookup


def with_chunk_offset(df: DataFrame, size: Column) -> DataFrame:
    """Add ``chunk_offset``, the sum of ``size`` over all rows in preceding chunks."""
    chunk_sizes = checkpoint_ids(
        df.groupBy("chunk")
        .agg(F.sum(size).alias("size"))
        .withColumn("partition", shiftright("chunk", 32))
    )
    # Only one total per partition is collected to the driver and broadcast.
    totals = sorted(chunk_sizes.groupBy("partition").agg(F.sum("size")).collect())
    starts = zip(
        (partition for partition, _ in totals),
        boundaries([total for _, total in totals]).tolist(),
    )
    partition_offsets = create_small_dataframe(
        df.sparkSession, starts, "partition bigint, start bigint"
    )
    offset_in_partition = F.sum("size").over(
        Window.partitionBy("partition").orderBy("chunk")
    ) - col("size")
    chunk_offsets = chunk_sizes.join(broadcast(partition_offsets), "partition").select(
        "chunk", (col("start") + offset_in_partition).alias("chunk_offset")
    )
    return join_lookup(df, chunk_offsets, ["chunk"])
