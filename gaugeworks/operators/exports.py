"""Clean flow export CSV files with different schemas in a single table, applying each file's own layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    expr,
    transform,
    try_divide,
    when,
)

from gaugeworks.functions.text import (
    all_missing,
    parse_decimal,
    strip,
    null_if_placeholder,
)
from gaugeworks.operators.cleaning import (
    DUPLICATE_MATCH_RATIO,
    apply_rules,
    dedup_keep_first,
    is_blank,
    normalize_values,
)
from gaugeworks.operators.flows import (
    ENDPOINT_COLUMNS,
    FLOW_COLUMNS,
    FLOW_KEY,
    MODEL_FEATURES,
    NUMERIC_COLUMNS,
    flow_rules,
)
from gaugeworks.operators.joins import join_lookup, shuffle_join
from gaugeworks.sources.exports import parse_csv_files

# Column names for the leading slots of a parsed record's cells. A file's extra columns follow them.
_COLUMN_SLOTS = (*FLOW_COLUMNS, "protocol_dup")
_PROTOCOL_DUP_SLOT = _COLUMN_SLOTS.index("protocol_dup")
# SQL predicate that checks whether the header cell ``c`` is a second protocol column.
_IS_SECOND_PROTOCOL = (
    f"c.slot = {_PROTOCOL_DUP_SLOT} AND array_contains(header.name, 'protocol')"
)


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse a table of export files into the input for the other operators in this module."""
    return parse_csv_files(files, [*FLOW_COLUMNS, "protocol.1"])


def _typed_column(name: str) -> Column:
    cell = expr(f"cells[{_COLUMN_SLOTS.index(name)}]")
    return (parse_decimal(cell) if name in NUMERIC_COLUMNS else cell).alias(name)


def export_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed flow columns of every record, with its file path and record number."""
    return parsed_df.filter("record_no > 0").select(
        "filepath", "record_no", *map(_typed_column, FLOW_COLUMNS)
    )


def export_layouts(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``header``, ``kept`` columns, ``n_loaded``, ``match_ratio`` and ``status``.

    A second protocol column is kept as ``protocol_dup`` unless it duplicates the first.
    """
    files = parsed_df.groupBy("filepath").agg(
        expr("first(header, true) AS header"),
        expr("first(error, true) AS error"),
        expr("max(record_no) AS n_loaded"),
        try_divide(
            count_if(_typed_column("protocol") == _typed_column("protocol_dup")),
            F.max("record_no"),
        ).alias("match_ratio"),
    )
    is_duplicate = (
        f"{_IS_SECOND_PROTOCOL} AND coalesce(match_ratio, 0) >= {DUPLICATE_MATCH_RATIO}"
    )
    kept_cols_expr = f"""transform(
        filter(header, c -> c.slot IS NOT NULL AND NOT ({is_duplicate})),
        c -> struct(IF({_IS_SECOND_PROTOCOL}, 'protocol_dup', c.name) AS name, c.slot AS slot))"""
    status_expr = f"""CASE
        WHEN error IS NOT NULL THEN 'unreadable'
        WHEN size(array_except(array{ENDPOINT_COLUMNS}, header.name)) > 0 THEN 'missing_columns'
        ELSE 'ok' END"""
    return files.selectExpr(
        "*", f"{kept_cols_expr} AS kept", f"{status_expr} AS status"
    )


def header_audit(layouts: DataFrame) -> DataFrame:
    """Return one row per readable file and header cell, reporting whether the column is kept, renamed or dropped."""
    return layouts.selectExpr("*", "posexplode(header) AS (column_no, c)").selectExpr(
        "filepath",
        "column_no",
        "c.name AS column_name",
        f"""CASE
            WHEN c.slot IS NULL OR NOT array_contains(kept.slot, c.slot) THEN 'drop'
            WHEN {_IS_SECOND_PROTOCOL} THEN 'rename'
            ELSE 'keep' END AS treatment""",
        f"IF({_IS_SECOND_PROTOCOL}, match_ratio, NULL) AS match_ratio",
    )


def validate_exports(parsed_df: DataFrame, layouts: DataFrame) -> DataFrame:
    """Deduplicate each accepted file to its first record per flow, adding ``n_members``, rule flags and ``stage``."""
    accepted_files = layouts.filter("status = 'ok'").selectExpr(
        "filepath", "kept.slot AS slots"
    )
    extras = transform(
        expr(f"slice(cells, {len(_COLUMN_SLOTS) + 1}, size(cells))"),
        lambda cell: null_if_placeholder(strip(cell)),
    )
    records = join_lookup(
        parsed_df.filter("record_no > 0"), accepted_files, ["filepath"]
    ).select(
        "filepath",
        "record_no",
        *map(_typed_column, FLOW_COLUMNS),
        expr(
            f"IF(array_contains(slots, {_PROTOCOL_DUP_SLOT}), cells[{_PROTOCOL_DUP_SLOT}], NULL) AS protocol_dup"
        ),
        extras.alias("extras"),
        "slots",
    )
    # Set record_no to null for blank records so the aggregation skips them. Filtering on this many derived
    # columns would make Spark's constraint inference take seconds.
    is_empty = is_blank(records, _COLUMN_SLOTS) & all_missing(col("extras"))
    normalized_df = normalize_values(
        records.withColumn("record_no", when(~is_empty, col("record_no"))),
        _COLUMN_SLOTS,
    )
    deduped_df = dedup_keep_first(
        normalized_df,
        ["filepath", *FLOW_KEY],
        "record_no",
        n_members=count("record_no"),
    )
    rules = flow_rules(
        FLOW_COLUMNS, lambda name: array_contains("slots", _COLUMN_SLOTS.index(name))
    )
    return apply_rules(deduped_df.filter("n_members > 0"), rules).drop("slots")


def with_output_columns(layouts: DataFrame, features: Sequence[str] = ()) -> DataFrame:
    """Return each accepted file's ``output`` columns: its kept columns, then the ``features`` derivable from them."""
    derived_cols_sql = "".join(
        f""", IF(size(array_except(array{MODEL_FEATURES[name]}, kept.name)) = 0,
                array(struct('{name}' AS name, {slot} AS slot)), array())"""
        for slot, name in enumerate(features)
    )
    source_cols_sql = f"transform(kept, c -> struct(c.name AS name, c.slot + {len(features)} AS slot))"
    return layouts.filter("status = 'ok'").selectExpr(
        "filepath", f"concat({source_cols_sql}{derived_cols_sql}) AS output"
    )


def output_cells(
    df: DataFrame, output_layouts: DataFrame, features: Sequence[str] = ()
) -> DataFrame:
    """Convert each row to a ``cells`` array that matches its file's output columns."""
    string_casts = ", ".join(f"string({name})" for name in (*features, *_COLUMN_SLOTS))
    values_df = df.selectExpr(
        "filepath", "record_no", f"concat(array({string_casts}), extras) AS values"
    )
    joined_df = join_lookup(
        values_df,
        output_layouts.selectExpr("filepath", "output.slot AS slots"),
        ["filepath"],
    )
    return joined_df.selectExpr(
        "filepath", "record_no", "transform(slots, slot -> values[slot]) AS cells"
    )


def export_summary(
    layouts: DataFrame, validated_df: DataFrame, model_df: DataFrame
) -> DataFrame:
    """Return one row per file with its status and, for accepted files, the record count after each stage."""
    stage_counts = validated_df.groupBy("filepath").agg(
        expr("sum(n_members) AS n_nonblank"),
        expr("count(*) AS n_unique"),
        expr("count_if(NOT incomplete) AS n_complete"),
        expr("count_if(stage IS NULL OR stage = 'inconsistent') AS n_valid"),
        expr("count_if(stage IS NULL) AS n_clean"),
    )
    volumes = model_df.groupBy("filepath").agg(
        expr("count_if(clipped) AS n_clipped"), expr("sum(total_bytes) AS total_bytes")
    )
    metric_cols = ["n_loaded", *stage_counts.columns[1:], *volumes.columns[1:]]
    files = shuffle_join(
        shuffle_join(layouts, stage_counts, ["filepath"], "left"),
        volumes,
        ["filepath"],
        "left",
    )
    metric_exprs = (
        f"IF(status = 'ok', coalesce({name}, 0), NULL) AS {name}"
        for name in metric_cols
    )
    return files.selectExpr("filepath", "status", *metric_exprs)
