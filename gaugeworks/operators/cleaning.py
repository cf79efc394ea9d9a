"""Domain-agnostic table cleaning: schema repair, deduplication and staged data quality rules."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from gaugeworks.functions.text import (
    WHITE_SPACE,
    all_missing,
    quoted,
    strip,
    null_if_placeholder,
)

# A column is considered a duplicate of another if they match in at least this fraction of rows.
DUPLICATE_MATCH_RATIO = 0.99


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``ValueError`` listing all missing required columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}")
    return df


def conform_schema(df: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Select, cast and rename columns using a ``header: (name, type)`` mapping, ignoring header case and padding.

    Values that cannot be cast become null.
    """
    normalized_df = require_columns(
        df.toDF(*(header.strip().lower() for header in df.columns)), list(columns)
    )
    return normalized_df.selectExpr(
        *(
            f"try_cast({quoted(header)} AS {dtype}) AS {name}"
            for header, (name, dtype) in columns.items()
        )
    )


def is_junk_column(name: str) -> bool:
    """Return whether a header is an export artefact: an unnamed index, a blank, or a stray bracket."""
    return name.startswith("Unnamed:") or name.strip(WHITE_SPACE) in ("", "]")


def drop_junk_columns(df: DataFrame) -> DataFrame:
    """Drop the columns matched by :func:`is_junk_column`."""
    return df.drop(*filter(is_junk_column, df.columns))


def match_ratio(first: str, second: str) -> Column:
    """Return an aggregate for the fraction of all rows in which two columns are equal. Nulls never match."""
    return F.expr(f"try_divide(count_if({quoted(first)} = {quoted(second)}), count(*))")


def reconcile_columns(
    df: DataFrame, first: str, second: str, min_ratio: float = DUPLICATE_MATCH_RATIO
) -> DataFrame:
    """Drop ``second`` if it duplicates ``first``; otherwise rename it to ``<first>_dup``."""
    if first not in df.columns or second not in df.columns:
        return df
    ratio = df.agg(match_ratio(first, second)).first()[0] or 0.0
    return (
        df.drop(second)
        if ratio >= min_ratio
        else df.withColumnRenamed(second, f"{first}_dup")
    )


def _split_columns_by_type(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[str], dict[str, str]]:
    """Return the string column names and, for each other column, a SQL expression that maps NaN to null."""
    dtypes = {name: df.schema[name].dataType for name in columns}
    non_string_exprs = {
        name: (
            f"nanvl({quoted(name)}, NULL)"
            if isinstance(dtype, DoubleType | FloatType)
            else quoted(name)
        )
        for name, dtype in dtypes.items()
        if not isinstance(dtype, StringType)
    }
    return [name for name in columns if name not in non_string_exprs], non_string_exprs


def normalize_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim strings and convert NaN and missing-value placeholders to null in the given columns."""
    string_cols, non_string_exprs = _split_columns_by_type(df, columns)
    # Use two projections: in a single conditional expression, Spark would trim every string twice.
    trimmed_df = df.withColumns({name: strip(quoted(name)) for name in string_cols})
    return trimmed_df.withColumns(
        {name: null_if_placeholder(col(quoted(name))) for name in string_cols}
        | {name: F.expr(expr) for name, expr in non_string_exprs.items()}
    )


def is_blank(df: DataFrame, columns: Sequence[str]) -> Column:
    """Check whether all ``columns`` normalise to null. The result is the same before and after normalisation."""
    string_cols, non_string_exprs = _split_columns_by_type(df, columns)
    non_strings_null = F.expr(
        " AND ".join(
            ["true", *(f"{expr} IS NULL" for expr in non_string_exprs.values())]
        )
    )
    return non_strings_null & all_missing(
        F.expr(f"CAST(array({', '.join(map(quoted, string_cols))}) AS array<string>)")
    )


def drop_local_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key within each Arrow batch.

    Spark otherwise shuffles every streaming row to the state store, even during a burst of duplicates.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch[key].unique(), batch[key]))
            for batch in batches
        )

    return df.mapInArrow(deduplicate_batches, df.schema)


def drop_duplicate_rows(
    df: DataFrame, key: str, watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Deduplicate identical rows that share a key, in a batch or streaming DataFrame.

    By default, a stream keeps every key in state and detects duplicates however late they arrive. ``watermark``
    gives an event-time column and the delay after which late rows are dropped and keys are evicted from state.
    """
    if not df.isStreaming:
        return df.distinct()
    locally_deduped_df = drop_local_duplicates(df, key)
    if watermark:
        return locally_deduped_df.withWatermark(*watermark).dropDuplicates(
            [key, watermark[0]]
        )
    return locally_deduped_df.dropDuplicates([key])


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order: str, **aggregates: Column
) -> DataFrame:
    """Keep the row with the lowest ``order`` per key and add per-key aggregates. Key comparison is null-safe.

    Implemented as an aggregation, so duplicates of a hot key are combined map-side before the shuffle.
    """
    value_fields = [
        field for field in df.schema if field.name not in (*keys, order, *aggregates)
    ]
    # Aggregate numeric columns individually and the rest as one struct. If the struct is unused, Spark prunes it and
    # uses hash aggregation; otherwise it sorts, which is much faster when the leading key has high cardinality.
    numeric_cols = [
        quoted(field.name)
        for field in value_fields
        if isinstance(field.dataType, NumericType)
    ]
    other_cols = [
        quoted(field.name)
        for field in value_fields
        if not isinstance(field.dataType, NumericType)
    ]
    deduped_df = df.groupBy(xxhash64(*keys).alias("_key_hash"), *keys).agg(
        F.min(order).alias(order),
        F.expr(f"min_by(struct({', '.join(other_cols)}), {order}) AS _rest"),
        *(F.expr(f"min_by({name}, {order}) AS {name}") for name in numeric_cols),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = map(quoted, dict.fromkeys([*df.columns, *aggregates]))
    return deduped_df.selectExpr(
        *(f"_rest.{name}" if name in other_cols else name for name in columns)
    )


def duplicate_groups(
    df: DataFrame, keys: Sequence[str], order: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Summarise each duplicated key: first and last ``order``, row count and distinct ``compare_cols`` count."""
    first_col = f"first_{order}"
    last_col = f"last_{order}"
    variants = df.groupBy(*keys, *compare_cols).agg(
        F.min(order).alias(first_col),
        F.max(order).alias(last_col),
        count("*").alias("n_members"),
    )
    groups = variants.groupBy(*keys).agg(
        F.min(first_col).alias(first_col),
        F.max(last_col).alias(last_col),
        F.sum("n_members").alias("n_members"),
        count("*").alias("n_variants"),
    )
    return groups.filter("n_members > 1").select(
        first_col, last_col, *keys, "n_members", "n_variants"
    )


@dataclass(frozen=True)
class QualityRule:
    """A data quality rule: ``broken`` flags violations and is never null; ``stage`` is the rejection reason."""

    name: str
    stage: str
    broken: Column


def apply_rules(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Add a violation flag per rule and the ``stage`` of the first violated rule, which is null for valid rows."""
    when_clauses = " ".join(f"WHEN {rule.name} THEN '{rule.stage}'" for rule in rules)
    flagged_df = df.withColumns({rule.name: rule.broken for rule in rules})
    return flagged_df.withColumn("stage", F.expr(f"CASE {when_clauses} END"))


def broken_rules(rules: Sequence[QualityRule]) -> Column:
    """Return the violated rules in the row's stage, comma-separated, or null. Call :func:`apply_rules` first."""
    name_exprs = ", ".join(
        f"IF(stage = '{r.stage}' AND {r.name}, '{r.name}', NULL)" for r in rules
    )
    return F.expr(f"nullif(concat_ws(',', {name_exprs}), '')")
