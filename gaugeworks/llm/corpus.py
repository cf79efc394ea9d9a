"""Corpus table schemas and readers, and shared utilities for the text operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.llm.words import split_ranges_by_weight
from gaugeworks.operators.batches import configure_small_batches, repartition_if_small
from gaugeworks.operators.joins import unique_column_name
from gaugeworks.sources.tables import table_path
from gaugeworks.workspace import materialize_narrow

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Approximate bytes of text a task receives (batch) and processes (chunk) at a time. A longer text is never split.
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 2 << 20

BatchFunction = Callable[[pa.RecordBatch], Sequence]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to use every core."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def checkpoint_ids(df: DataFrame) -> DataFrame:
    """Checkpoint an intermediate DataFrame of IDs and other numeric columns."""
    return materialize_narrow(df)[0]


def cache_per_worker[Tool](
    spark: SparkSession, factory: Callable[..., Tool], *args: object
) -> Callable[[], Tool]:
    """Return a getter that tasks call to obtain ``factory(*args)``, built only once per Python worker."""
    # A worker reuses a broadcast value across tasks, so anything stored in it is reused too.
    broadcast = spark.sparkContext.broadcast({"values": args})

    def get_or_create() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(*cache["values"])
        return cache["tool"]

    return get_or_create


def _chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        has_text = "text" in batch.schema.names
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            if has_text
            else np.zeros(len(batch), int)
        )
        for start, end in split_ranges_by_weight(sizes, chunk_bytes):
            yield batch.slice(start, end - start)
        # The worker is reused by other operators, and Arrow's pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)], schema
    )


def flat_map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's chunk iterator. It must yield batches of columns matching ``schema_ddl``."""
    configure_small_batches(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in func(_chunks(batches, chunk_bytes))
        )

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, func: BatchFunction, schema_ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``. It must return columns matching ``schema_ddl``.

    A chunk is an Arrow batch, split further if its ``text`` exceeds ``chunk_bytes``. An appended ``chunk`` column
    holds the chunk ID: the partition ID in the high 32 bits and a sequence number in the low 32 bits.
    """

    def process_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            columns = func(chunk)
            yield [*columns, np.full(len(columns[0]), chunk_id)]

    return flat_map_chunks(
        df, process_chunks, f"{schema_ddl}, chunk bigint", chunk_bytes
    )


def with_computed_columns(
    df: DataFrame, func: BatchFunction, schema_ddl: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func`` to chunks of ``text`` and ``input_cols``.

    ``func`` must return one row per input row. Other columns stay in the JVM. Existing columns with the same name
    as an output column are replaced.
    """
    configure_small_batches(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_chunks(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _chunks(
            map(pa.RecordBatch.from_struct_array, structs), CHUNK_BYTES
        ):
            yield _to_record_batch(func(chunk), arrow_schema).to_struct_array()

    # Spark would re-evaluate a deterministic UDF for every filter on its result.
    chunk_udf = arrow_udf(process_chunks, schema).asNondeterministic()
    temp_col = unique_column_name(df, "_computed")
    computed_df = df.withColumn(
        temp_col, chunk_udf(struct(col("text").alias("text"), *input_cols))
    )
    return computed_df.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)
