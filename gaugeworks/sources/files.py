"""Read directories as DataFrames of binary files, and decode them with per-file error handling."""

import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substr, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.operators.batches import repartition_if_small
from gaugeworks.sources.listing import list_folder
from gaugeworks.sources.storage import (
    resolve_arrow_path,
    glob_to_regex,
    literal,
    qualify_path,
    write_table,
)
from gaugeworks.workspace import materialize_with_metrics, get_shuffle_partitions

_log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_OUTPUT_BATCH_BYTES = 8 << 20
_OUTPUT_BATCH_ROWS = 5000

# Matches paths that Spark's readers skip because of a leading '_'.
_UNDERSCORE_PREFIX_PATTERN = r"(\A|/)_(?!metadata|common_metadata)[^/=]*(/|\z)"

DecodeFn = Callable[[dict], list[dict]]


class UnreadableFileError(ValueError):
    """Raised when a file is empty, truncated or not in the expected format."""


def _read_skipped_files(
    spark: SparkSession, root: str, pattern: str
) -> DataFrame | None:
    """Read the empty and '_'-prefixed files that Spark skips, using Arrow to list and read them on the executors."""
    try:
        file_system, folder = resolve_arrow_path(root)
    except (OSError, pa.ArrowException) as exc:
        _log.warning(
            "Empty files and names with a leading '_' under %s cannot be read: %s",
            root,
            exc,
        )
        return None

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, path in enumerate(batch["filepath"].to_pylist()):
                with file_system.open_input_stream(
                    f"{folder}/{path}", compression=None
                ) as stream:
                    yield batch.slice(row_idx, 1).append_column(
                        "content", pa.array([stream.readall()])
                    )

    path = col("filepath")
    name = substring_index("filepath", "/", -1)
    matches = name.rlike(rf"(?s)\A(?:{glob_to_regex(spark, pattern)})\z") & ~path.rlike(
        r"(\A|/)\."
    )
    files = list_folder(spark, root).where(
        matches & ((col("n_bytes") == 0) | path.rlike(_UNDERSCORE_PREFIX_PATTERN))
    )
    files, file_count = materialize_with_metrics(files.drop("n_bytes"), count("*"))
    if not file_count:
        return None
    repartitioned = files.repartition(
        min(file_count, get_shuffle_partitions(spark)), "filepath"
    )
    return repartitioned.mapInArrow(
        read_contents, "filepath string, modified_at timestamp, content binary"
    )


def read_folder(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Recursively read files whose names match ``pattern`` as ``filepath``, ``modified_at`` and ``content``.

    Paths are relative to ``root``. Only dot-prefixed names are treated as hidden. Use a ``FolderJob`` to process
    new files as they arrive.
    """
    reader = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    root = qualify_path(spark, root).rstrip("/")
    files = reader.load(
        literal(root), recursiveFileLookup=True, pathGlobFilter=pattern
    ).select(
        substr("path", lit(len(root) + 2)).alias("filepath"),
        col("modificationTime").alias("modified_at"),
        "content",
    )
    skipped_files = _read_skipped_files(spark, root, pattern)
    return files if skipped_files is None else files.union(skipped_files)


def _estimate_bytes(value: object) -> int:
    if isinstance(value, list):
        return sum(map(_estimate_bytes, value))
    return len(value) if isinstance(value, bytes | str) else getattr(value, "nbytes", 8)


def decoded_schema(files: DataFrame, fields_ddl: str) -> StructType:
    """Return the output schema of :func:`decode_files`."""
    return StructType(
        files.drop("content").schema.fields
        + StructType.fromDDL(f"{fields_ddl}, error string").fields
    )


def decode_file(file: dict, decode: DecodeFn) -> list[dict]:
    """Decode a single file into rows, as described in :func:`decode_files`."""
    try:
        results = decode(file) or [{}]
    except UnreadableFileError as exc:
        results = [{"error": str(exc)}]
    metadata = {name: value for name, value in file.items() if name != "content"}
    return [metadata | result for result in results]


def decode_files(
    files: DataFrame, decode: DecodeFn, fields_ddl: str, repartition: bool = True
) -> DataFrame:
    """Apply ``decode`` to each file and return one row per result, with ``fields_ddl`` in place of ``content``.

    The first column must identify the file. If ``decode`` raises :class:`UnreadableFileError`, the file produces
    one row with null fields and the message in ``error``. A readable file with no results produces one row with
    null fields and no error. Inputs too small to use all cores are repartitioned unless ``repartition`` is False.
    """
    schema = decoded_schema(files, fields_ddl)
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for row in (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in decode_file(file, decode)
        ):
            pending.append(row)
            pending_bytes += _estimate_bytes(list(row.values()))
            if (
                pending_bytes >= _OUTPUT_BATCH_BYTES
                or len(pending) >= _OUTPUT_BATCH_ROWS
            ):
                yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                pending, pending_bytes = [], 0
        if pending:
            yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    return (
        repartition_if_small(files, files.columns[0]) if repartition else files
    ).mapInArrow(decode_batches, schema)


def unreadable_files(results: DataFrame) -> DataFrame:
    """Return the name and ``error`` of each file that could not be decoded."""
    return results.where("error IS NOT NULL").select(results.columns[0], "error")


def report_unreadable(results: DataFrame, path: str) -> None:
    """Write the list of unreadable files to ``path``, and warn if there are any."""
    if skipped_count := write_table(unreadable_files(results), path).count():
        _log.warning("Skipped %d unreadable file(s), listed in %s", skipped_count, path)
