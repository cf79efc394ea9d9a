"""CSV readers and writers that handle the malformed headers and null markers found in spreadsheet exports."""

import functools
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when
from pyspark.sql.types import StructType

from gaugeworks.functions.text import to_csv_line, parse_decimal, quoted
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.joins import join_lookup, shuffle_join
from gaugeworks.operators.ranking import with_rank
from gaugeworks.sources.csv_records import read_records, split_cells
from gaugeworks.sources.storage import literal, write_output
from gaugeworks.workspace import (
    get_skew_threshold_rows,
    materialize,
    get_shuffle_partitions,
    write_intermediate,
    run_concurrently,
)

BYTE_ORDER_MARK = "\ufeff"

# More distinct first lines than this means the files have no headers or do not belong to one table.
MAX_HEADERS = 10_000

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_CELLS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# RFC 4180: quotes are escaped by doubling; backslashes and surrounding whitespace are literal.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def repair_header(cells: Iterable[str | None]) -> list[str]:
    """Rename empty header cells to ``Unnamed: <position>`` and the k-th duplicate of a name to ``<name>.k``."""
    name_counts: Counter[str] = Counter()
    names = []
    for position, cell in enumerate(cells):
        name = cell or f"Unnamed: {position}"
        names.append(f"{name}.{name_counts[name]}" if name_counts[name] else name)
        name_counts[name] += 1
    return names


def _cast_cell(cell: Column, data_type: str = "string") -> Column:
    """Cast a raw cell to ``data_type``. Null markers and unparseable numbers become null."""
    if data_type == "string":
        return when(~cell.isin(*MISSING_CELLS), cell)
    if data_type == "double":
        return parse_decimal(cell)
    return coalesce(cell.try_cast(data_type), parse_decimal(cell).try_cast(data_type))


def _infer_types(raw_df: DataFrame, cell_cols: list[str]) -> list[str]:
    """Infer the narrowest type (bigint, double or string) that fits all values in each column."""
    type_ranks = [
        when(_cast_cell(cell).isNull() | cell.try_cast("bigint").isNotNull(), 0)
        .when(parse_decimal(cell).isNotNull(), 1)
        .otherwise(2)
        for cell in map(col, cell_cols)
    ]
    return [
        ("bigint", "double", "string")[max_rank or 0]
        for max_rank in raw_df.agg(*map(F.max, type_ranks)).first()
    ]


def _align_cells_to_headers(
    records: DataFrame, first_lines: DataFrame, path: str
) -> tuple[DataFrame, list[str]]:
    """Return the data rows aligned to the merged header, and its column names. ``cell_<n>`` holds the n-th column."""
    cells_expr = split_cells(col("text"))
    headers = materialize(
        join_lookup(records, first_lines, ["file", "line_no"]).withColumn(
            "cells", cells_expr
        )
    )
    distinct_headers = (
        headers.groupBy("cells")
        .agg(F.min("file").alias("file"))
        .orderBy("file")
        .take(MAX_HEADERS + 1)
    )
    if not 0 < len(distinct_headers) <= MAX_HEADERS:
        raise ValueError(
            f"{path} has over {MAX_HEADERS} different headers"
            if distinct_headers
            else f"{path} has no header"
        )

    index_maps = [
        {name: index for index, name in enumerate(repair_header(header.cells))}
        for header in distinct_headers
    ]
    names = list(dict.fromkeys(name for index_map in index_maps for name in index_map))
    mapping_rows = (
        (header.cells, [index_map.get(name) for name in names])
        for header, index_map in zip(distinct_headers, index_maps)
    )
    header_lookup = create_small_dataframe(
        records.sparkSession, mapping_rows, "cells array<string>, places array<int>"
    )
    file_layouts = join_lookup(headers, header_lookup, ["cells"]).selectExpr(
        "file", "line_no AS header", "size(cells) AS room", "places"
    )
    data_rows = (
        join_lookup(records, file_layouts, ["file"])
        .filter("line_no > header")
        .withColumn("cells", cells_expr)
    )
    aligned_cols = (
        f"get(cells, places[{position}]) AS cell_{position}"
        for position in range(len(names))
    )
    return (
        data_rows.selectExpr(
            "file", "line_no", "room", "size(cells) AS width", *aligned_cols
        ),
        names,
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    column_types: dict[str, str] | None = None,
    order: str | None = None,
) -> DataFrame:
    """Read CSV files, matching columns by the names in each file's repaired header and parsing null markers.

    Columns missing from a file are null. A record with more cells than its header raises an error naming the file.
    ``column_types`` specifies the numeric columns, and the rest are strings; if omitted, types are inferred in an
    extra pass. ``order`` names an optional row number column that follows file order. The cells are written once to
    intermediate Parquet so that downstream steps benefit from column pruning.
    """
    with read_records(spark, path) as (records, first_lines):
        aligned_df, names = _align_cells_to_headers(records, first_lines, path)
        staged_df = write_intermediate(aligned_df, "records")
    if (
        malformed_row := staged_df.filter("width > room")
        .select("file", "width", "room")
        .first()
    ):
        raise ValueError(
            f"{malformed_row.file} has a record of {malformed_row.width} cells under a header of {malformed_row.room}"
        )
    cell_cols = [f"cell_{position}" for position in range(len(names))]
    raw_df = staged_df.select("line_no", *cell_cols)
    data_types = (
        _infer_types(raw_df, cell_cols)
        if column_types is None
        else [column_types.get(name, "string") for name in names]
    )
    columns = [
        _cast_cell(col(cell_col), data_type).alias(name)
        for cell_col, data_type, name in zip(cell_cols, data_types, names)
    ]
    return (
        with_rank(raw_df, ["line_no"], name=order).select(order, *columns)
        if order
        else raw_df.select(*columns)
    )


def write_csv(df: DataFrame, path: str, bom: bool = False) -> None:
    """Write a directory of UTF-8 CSV files with headers. ``bom`` adds a byte-order mark for spreadsheet compatibility."""
    if bom:
        df = df.toDF(BYTE_ORDER_MARK + df.columns[0], *df.columns[1:])
    write_output(df, path, "csv", **_DIALECT, header=True, lineSep="\n")


def write_reports(folder: str, **tables: DataFrame) -> None:
    """Write the tables concurrently, each as CSV under ``<folder>/<name>``."""
    write_tasks = [
        functools.partial(write_csv, table, f"{folder}/{name}")
        for name, table in tables.items()
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, *write_tasks)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_csv` back unchanged."""
    reader = spark.read.options(
        **_DIALECT, header=True, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return reader.schema(schema).csv(literal(path))


def write_csv_per_key(
    records: DataFrame, headers: DataFrame, key: str, path: str
) -> None:
    """Write CSV files partitioned into ``<key>=<value>`` directories, with a separate header per key.

    ``records`` has the key, ``record_no`` (1-based) and ``cells``; ``headers`` has the key and ``cells``.
    Skewed keys are split across multiple tasks and files. Every file starts with a byte-order mark and
    the header, and a key with no records produces a header-only file.
    """
    spark = records.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    rows_per_chunk = get_skew_threshold_rows(spark)
    partition_id = expr(
        f"int(pmod(hash({quoted(key)}) + record_no DIV {rows_per_chunk}, {n_partitions}))"
    )
    data_lines = records.select(
        key,
        partition_id.alias("task"),
        "record_no",
        to_csv_line(col("cells")).alias("line"),
    )
    headers = headers.select(
        key,
        lit(0).cast("bigint").alias("record_no"),
        concat(lit(BYTE_ORDER_MARK), to_csv_line(col("cells"))).alias("line"),
    )
    # A key's first partition is derived from its header, so only records past the first chunk are read to find the rest.
    overflow_partitions = data_lines.filter(f"record_no >= {rows_per_chunk}").select(
        key, "task"
    )
    key_partitions = overflow_partitions.union(
        headers.select(key, partition_id)
    ).distinct()
    lines = data_lines.unionByName(
        shuffle_join(key_partitions, headers, [key])
    ).repartitionById(n_partitions, "task")
    sorted_lines = lines.sortWithinPartitions(key, "record_no").select(key, "line")
    write_output(sorted_lines, path, "text", [key])
