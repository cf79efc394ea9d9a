"""Storage for intermediate results, and the size thresholds at which operators switch execution plans.

All results are written to the shared folder set by ``spark.checkpoint.dir``, so that losing an executor
never loses a result that later stages depend on.
"""

import atexit
import re
import shutil
import tempfile
import uuid
import weakref
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
HOT_GROUP_ROWS_CONF = "spark.gaugeworks.hotGroupRows"
BROADCAST_BYTES_CONF = "spark.gaugeworks.broadcastBytes"

_NARROW_ROWS_PER_TASK = 100_000

_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_stored_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def get_skew_threshold_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key sent to a single task; larger groups are split."""
    return int(spark.conf.get(HOT_GROUP_ROWS_CONF, "10000"))


def get_broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 << 20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def set_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default unless the session already sets that key."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It gets a temporary folder that goes away at exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR_CONF, None)
        if not folder:
            if not re.fullmatch(r"local(\[.*])?", sc.master):
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="gaugeworks-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint unless it is already materialized. Use for results read several times."""
    if df not in _materialized:
        get_shared_folder(df.sparkSession)
        df = df.checkpoint()
        _materialized.add(df)
    return df


def mark_materialized(df: DataFrame) -> DataFrame:
    """Mark ``df`` as cheap to re-read, so that :func:`materialize` does not checkpoint it."""
    _materialized.add(df)
    return df


def write_intermediate(df: DataFrame, label: str, **options: object) -> DataFrame:
    """Write a large intermediate table to the shared folder as Parquet, so that readers can prune it."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _stored_paths[stored_df] = path
    return stored_df


def delete_intermediate(stored_df: DataFrame) -> None:
    """Delete the files of a :func:`write_intermediate` result that is no longer needed. No-op for other DataFrames."""
    if path := _stored_paths.pop(stored_df, None):
        spark = stored_df.sparkSession
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return the result of :func:`materialize`, followed by global counts or sums computed in the same pass."""
    if df in _materialized:
        metric_values = df.agg(*aggregates).first()
    else:
        # Read from the plan: in Spark 4.1 an Observation leaves the session unserialisable, which breaks MLlib.
        observation_name = uuid.uuid4().hex
        observed_df = df.observe(observation_name, *aggregates)
        df = materialize(observed_df)
        metrics = (
            observed_df._jdf.queryExecution().observedMetrics().apply(observation_name)
        )
        metric_values = [metrics.get(i) for i in range(len(aggregates))]
    return df, *(value or 0 for value in metric_values)


def materialize_narrow(df: DataFrame, *aggregates: Column) -> tuple:
    """Apply :func:`materialize_with_metrics` to a few numeric columns, then coalesce according to the row count."""
    materialized_df, row_count, *metric_values = materialize_with_metrics(
        df, count("*"), *aggregates
    )
    return (
        materialized_df.coalesce(1 + row_count // _NARROW_ROWS_PER_TASK),
        *metric_values,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
