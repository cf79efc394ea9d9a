"""Clean firewall flows from a single log, a directory of exports, or incremental daily deliveries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gaugeworks.functions.clock import utc_day
from gaugeworks.functions.text import quoted
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.cleaning import (
    dedup_keep_first,
    drop_junk_columns,
    reconcile_columns,
    require_columns,
)
from gaugeworks.operators.exports import (
    export_layouts,
    export_summary,
    validate_exports,
    output_cells,
    parse_exports,
    with_output_columns,
)
from gaugeworks.operators.flows import (
    ENDPOINT_COLUMNS,
    FLOW_COLUMNS,
    FLOW_KEY,
    MODEL_FEATURES,
    NUMERIC_COLUMNS,
    clip_flows,
    deduplicate_and_validate,
    build_model_table,
    normalize_flows,
    existing_columns,
    quality_report,
)
from gaugeworks.operators.joins import join_lookup
from gaugeworks.sources.csv import write_csv, write_csv_per_key
from gaugeworks.sources.merge_table import MergeTable
from gaugeworks.sources.tables import read_csv_or_parquet
from gaugeworks.workspace import (
    materialize,
    new_scratch_path,
    write_intermediate,
    run_concurrently,
)

# Names of the duplicate protocol column in a table and in a repaired CSV header, respectively.
_DUPLICATE_PROTOCOL_COLUMNS = ("protocol_1", "protocol.1")


@dataclass(frozen=True)
class CleanedFlows:
    """Intermediate results of a cleaning run. The output tables and quality report are derived on demand."""

    raw: DataFrame
    judged: DataFrame
    clipped: DataFrame

    @property
    def clean(self) -> DataFrame:
        """One row per valid, consistent flow, with outliers clipped."""
        return self.clipped.drop("clipped")

    @property
    def model(self) -> DataFrame:
        """The clean rows with derived features and missing categorical values filled."""
        return build_model_table(self.clean)

    @property
    def report(self) -> DataFrame:
        """Row and violation counts for each stage."""
        return quality_report(
            self.raw,
            self.judged,
            self.clipped,
            _find_duplicate_protocol_column(self.raw),
        )


def _find_duplicate_protocol_column(raw_df: DataFrame) -> str | None:
    names = existing_columns(raw_df, _DUPLICATE_PROTOCOL_COLUMNS)
    return names[0] if names and "protocol" in raw_df.columns else None


def read_flow_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw flow log from Parquet with a ``row_id``, or from CSV, where ``row_id`` is derived from row order."""
    return read_csv_or_parquet(
        spark, path, dict.fromkeys(NUMERIC_COLUMNS, "double"), order="row_id"
    )


def clean_flows(raw_df: DataFrame) -> CleanedFlows:
    """Repair the log's schema, then deduplicate, validate and clip its rows. Extra columns are preserved."""
    repaired = drop_junk_columns(
        require_columns(raw_df, ["row_id", *ENDPOINT_COLUMNS])
    ).drop("loaded_at")
    if duplicate_col := _find_duplicate_protocol_column(raw_df):
        repaired = reconcile_columns(repaired, "protocol", duplicate_col)
    value_cols = [name for name in repaired.columns if name != "row_id"]
    # The duplicate protocol column only cross-checks the first, so ignore it when detecting blank records.
    normalized = normalize_flows(
        repaired.select("row_id", *map(quoted, value_cols)),
        value_cols,
        ["protocol_dup"],
    )
    validated = write_intermediate(deduplicate_and_validate(normalized), "judged-flows")
    return CleanedFlows(raw_df, validated, clip_flows(validated))


def run_flow_quality(
    spark: SparkSession, input_path: str, clean_path: str, model_path: str
) -> CleanedFlows:
    """Clean the log at ``input_path`` and write the clean and model tables as CSV, overwriting existing output."""
    flows = clean_flows(read_flow_log(spark, input_path))
    run_concurrently(
        spark,
        lambda: write_csv(flows.clean, clean_path, bom=True),
        lambda: write_csv(flows.model, model_path, bom=True),
    )
    return flows


def run_export_cleaning(files: DataFrame, clean_dir: str, model_dir: str) -> DataFrame:
    """Clean each CSV export independently and write its clean and model rows using its own column layout.

    Returns one summary row per file. Files that are unreadable or lack an endpoint column are skipped and
    reported in the summary. A rerun overwrites both output directories.
    """
    parsed = write_intermediate(parse_exports(files), "parsed-exports")
    layouts = materialize(export_layouts(parsed))
    validated = write_intermediate(validate_exports(parsed, layouts), "judged-exports")
    clean_df = clip_flows(validated, by=["filepath"])
    model_df = build_model_table(clean_df)

    def write_exports(
        rows: DataFrame, feature_cols: list[str], output_dir: str
    ) -> None:
        output_layouts = with_output_columns(layouts, feature_cols)
        headers = output_layouts.selectExpr("filepath", "output.name AS cells")
        write_csv_per_key(
            output_cells(rows, output_layouts, feature_cols),
            headers,
            "filepath",
            output_dir,
        )

    run_concurrently(
        files.sparkSession,
        lambda: write_exports(clean_df, [], clean_dir),
        lambda: write_exports(model_df, list(MODEL_FEATURES), model_dir),
    )
    return export_summary(layouts, validated, model_df)


def _deduplicate_flow_records(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    aggregations = {
        "n_seen": F.sum("n_seen"),
        "last_loaded_at": F.max("last_loaded_at"),
    }
    return dedup_keep_first(rows, [*by, *FLOW_KEY], "row_id", **aggregations)


def _get_pending_changes(
    deliveries: DataFrame, table: MergeTable
) -> tuple[list[tuple[str, dict]], DataFrame]:
    """Return the ID and checkpoint metadata of each unmerged change, and their records tagged with ``change_no``.

    If a delivery has grown since its last merge, the records above its ``row_id`` high-water mark form a new change.
    """
    delivery_stats = (
        deliveries.groupBy("delivery")
        .agg(count("*"), F.max("row_id"))
        .orderBy("delivery")
    )
    changes, pending = [], []
    for delivery, row_count, last_row_id in delivery_stats.toLocalIterator():
        part_no = 0
        checkpoint = {"rows": 0, "last_row_id": None}
        while metadata := table.note(f"{part_no}:{delivery}"):
            part_no = part_no + 1
            checkpoint = metadata["extent"]
        if row_count > checkpoint["rows"] or last_row_id > checkpoint["last_row_id"]:
            pending.append(
                (delivery, len(changes), checkpoint["last_row_id"], checkpoint["rows"])
            )
            changes.append(
                (
                    f"{part_no}:{delivery}",
                    {"rows": row_count, "last_row_id": last_row_id},
                )
            )
    schema = "delivery string, change_no int, merged_through bigint, merged_rows bigint"
    records = join_lookup(
        deliveries,
        create_small_dataframe(deliveries.sparkSession, pending, schema),
        ["delivery"],
    )
    if any(merged_rows for *_, merged_rows in pending):
        merged_range_counts = (
            records.filter("row_id <= merged_through")
            .groupBy("delivery", "merged_rows")
            .count()
        )
        if conflict := merged_range_counts.filter("count > merged_rows").first():
            raise ValueError(
                f"Delivery {conflict.delivery} has new records among those that were merged already"
            )
    return changes, records.filter("merged_through IS NULL OR row_id > merged_through")


def merge_deliveries(
    raw_df: DataFrame, path: str, delivery_col: Column | None = None
) -> DataFrame:
    """Upsert deliveries in name order into the deduplicated flow table at ``path``, and return the table.

    Each flow keeps the record with the lowest ``row_id``; ``n_seen`` and ``last_loaded_at`` are aggregated across
    all deliveries. ``delivery_col`` identifies each record's delivery and defaults to its UTC load date. The merge
    is idempotent, so a rerun resumes where the previous run stopped. Records with higher IDs may be appended to a
    merged delivery; any other additions raise ``ValueError``.
    """
    spark = raw_df.sparkSession
    table = MergeTable(spark, path, _deduplicate_flow_records)
    delivery_id = (utc_day("loaded_at") if delivery_col is None else delivery_col).cast(
        "string"
    )
    changes, records = _get_pending_changes(
        raw_df.withColumn("delivery", delivery_id), table
    )
    updates = normalize_flows(
        records.selectExpr(
            "row_id",
            *FLOW_COLUMNS,
            "1L AS n_seen",
            "loaded_at AS last_loaded_at",
            "change_no",
        )
    )
    if changes:
        # Deduplicate and stage all deliveries in one pass, so each merge reads only its own partition.
        staging_path = new_scratch_path(spark, "deliveries")
        _deduplicate_flow_records(updates, ["change_no"]).write.partitionBy(
            "change_no"
        ).parquet(staging_path)
        staged = spark.read.schema(updates.schema).parquet(staging_path)
        for change_no, (change_id, checkpoint) in enumerate(changes):
            table.merge(
                change_id,
                staged.filter(f"change_no = {change_no}").drop("change_no"),
                extent=checkpoint,
            )
    return updates.drop("change_no") if table.is_empty() else table.read()
