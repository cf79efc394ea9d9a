"""Splittable CSV reader that supports multiline records, with parallelism proportional to input size.

Spark's built-in reader assigns a whole file to one task when fields may contain line breaks. This module reads files
as text lines instead. A first pass keeps only per-block line counts and the few lines that open or close a quoted
field. Running sums over these identify the multiline records, and only those lines are merged. No text is
materialized. Records must end with LF or CRLF.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    struct,
    transform,
    when,
)

from gaugeworks.operators.joins import join_lookup, materialize_lookup
from gaugeworks.operators.ranking import running_sums
from gaugeworks.workspace import materialize, materialize_with_metrics

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
# A cell is quoted only if it starts with a quote. Any text after the closing quote is kept verbatim.
_CELL_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"[^,]*+|[^",][^,]*+|)'

_BLOCK_KEY = ["file", "file_block_start"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def _ends_in_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(
        rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def _summarize_quote_transitions(lines: DataFrame) -> DataFrame:
    """Return a ``mark`` row per line that may change the quote state, and one row per block for the other lines."""
    opens, stays_open = (
        _ends_in_quotes(concat(lit(prefix), "text")) for prefix in ("", '"')
    )
    state = struct("id", opens.alias("opens"), stays_open.alias("stays_open"))
    transition = when(col("text").contains('"') & (opens | ~stays_open), state)
    return lines.groupBy(*_BLOCK_KEY, transition.alias("mark")).agg(
        count("*").alias("lines"),
        F.max("id").alias("last_id"),
        F.min(when(rtrim("text", lit("\r")) != "", col("id"))).alias("first_filled_id"),
    )


def _spans(markers: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each multiline record."""
    # A line whose final quote state is independent of its initial state starts a new segment (``stretch``).
    # All other markers toggle the state.
    markers = materialize(
        running_sums(
            markers, ["line_no"], {"stretch": expr("int(opens = stays_open)")}, ["file"]
        )
    )
    markers = materialize(
        running_sums(
            markers, ["line_no"], {"turns": expr("int(opens)")}, ["file", "stretch"]
        )
    )
    spans = materialize(
        running_sums(markers, ["line_no"], {"closed": expr("1 - turns % 2")}, ["file"])
        .groupBy("file", expr("closed + turns % 2 AS span"))
        .agg(
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
            expr("min(turns % 2) AS left_open"),
        )
    )
    if unclosed := spans.filter("left_open = 1").first():
        raise ValueError(f"A quote is left open in {unclosed.file}")
    return spans


def _merge_multiline_records(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record into one row, keyed by its first ``line_no``."""
    span_lines = spans.selectExpr("explode(sequence(first, last)) AS line_no", "first")
    tagged_lines = join_lookup(lines, span_lines, ["line_no"], "left")
    text = expr(
        "array_join(sort_array(collect_list(struct(line_no, text))).text, '\\n')"
    )
    multiline_records = (
        tagged_lines.filter("first IS NOT NULL").groupBy("file", "first").agg(text)
    )
    return tagged_lines.filter("first IS NULL").drop("first").union(multiline_records)


def split_cells(record: Column) -> Column:
    """Split a CSV record into an array of unquoted cells."""

    def unquote(cell: Column) -> Column:
        body, suffix = (
            regexp_extract(cell, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
            for group in (1, 2)
        )
        return when(
            cell.startswith('"'), concat(replace(body, lit('""'), lit('"')), suffix)
        ).otherwise(cell)

    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"))
    return when(record.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(record, ",")
    )


def _read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start",
        "monotonically_increasing_id() id",
        "value AS text",
    )
    summary, open_quote_count = materialize_with_metrics(
        _summarize_quote_transitions(lines), count_if("mark.opens")
    )
    blocks = summary.groupBy(_BLOCK_KEY).agg(
        F.sum("lines").alias("lines"), F.max("last_id").alias("last_id")
    )
    cumulative_counts = running_sums(blocks, _BLOCK_KEY, {"through": col("lines")})
    offsets, _ = materialize_lookup(
        cumulative_counts.selectExpr(*_BLOCK_KEY, "through - last_id AS shift")
    )

    summary = join_lookup(summary, offsets, _BLOCK_KEY)
    records = join_lookup(lines, offsets, _BLOCK_KEY).selectExpr(
        "file", "id + shift AS line_no", "text"
    )
    if open_quote_count:
        markers = summary.filter("mark IS NOT NULL").selectExpr(
            "file", "mark.id + shift AS line_no", "mark.*"
        )
        records = _merge_multiline_records(records, _spans(markers))
    first_lines = summary.groupBy("file").agg(
        expr("min(first_filled_id + shift) AS line_no")
    )
    return (
        records.withColumn("text", rtrim("text", lit("\r"))).filter("text != ''"),
        first_lines,
    )


@contextmanager
def read_records(
    spark: SparkSession, path: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the non-empty records (``file``, starting ``line_no``, ``text``) and each file's first such ``line_no``.

    Lines are numbered across all files in name order. The numbers are valid only inside the ``with`` block, which
    keeps file splits stable across passes even if executors are added or removed. Raises ``ValueError`` on an
    unclosed quote.
    """
    configured_partitions = spark.conf.get(_MIN_PARTITIONS_CONF, None)
    spark.conf.set(
        _MIN_PARTITIONS_CONF,
        configured_partitions or spark.sparkContext.defaultParallelism,
    )
    try:
        yield _read_records(spark, path)
    finally:
        if configured_partitions is None:
            spark.conf.unset(_MIN_PARTITIONS_CONF)
