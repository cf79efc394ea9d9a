"""File utilities for any Hadoop-compatible file system, and output writers with overwrite protection."""

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

# Hidden directory next to each output that archives the versions replaced by reruns.
PREVIOUS_OUTPUTS_DIR = ".earlier"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, as Spark's file sources report it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a :func:`qualify_path` result to an Arrow file system and path, for file access from Python tasks."""
    return FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", qualified_path), safe="/:@")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob pattern to a regex that matches the same names as Spark's readers would."""
    return spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()


def literal(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def count_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in a small directory that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{literal(folder)}/{pattern}"
    )
    return len(file_system.globStatus(hadoop_path) or ())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, such as model weights, creating parent directories as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def _move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], hadoop_path
    ):
        raise FileExistsError(
            f"{source} could not be moved to {target}; is there a second writer?"
        )


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a new small file, so readers never see a partial write."""
    staging_path = f"{path}.{uuid.uuid4().hex}"
    write_bytes(spark, staging_path, content)
    _move(spark, staging_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_output(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write ``df`` to ``path``, replacing any previous output. Raise ``FileExistsError`` if it holds anything else.

    The previous output stays readable until the new one is complete, and is then archived in
    ``PREVIOUS_OUTPUTS_DIR``. Nothing is deleted, so a failed rerun or a mistyped path cannot cause data loss.
    """
    spark = df.sparkSession
    writer = (
        df.write.format(file_format)
        .mode("append")
        .partitionBy(*partition_by)
        .options(**options)
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    ):
        writer.save(path)
        return
    if not count_matches(spark, path, "{_SUCCESS,_temporary}"):
        raise FileExistsError(
            f"{path} holds something other than an earlier output; choose another path"
        )
    parent, _, name = qualify_path(spark, path).rpartition("/")
    archive_path = (
        f"{parent}/{PREVIOUS_OUTPUTS_DIR}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )
    staging_path = f"{archive_path}-unfinished"
    writer.save(staging_path)
    _move(spark, path, archive_path)
    _move(spark, staging_path, path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so downstream steps do not recompute it."""
    write_output(df, path, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))
