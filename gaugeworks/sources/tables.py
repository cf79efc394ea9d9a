"""Schemas and batch and streaming readers for the standard tables."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.sources.csv import scan_csv
from gaugeworks.sources.storage import is_folder

_FILE_COLUMNS_DDL = "modified_at timestamp, content binary"

SCHEMAS = {
    "flow_records": (
        "row_id bigint, loaded_at timestamp, type string, protocol string, sip string, sport string, "
        "dip string, dport string, state string, duration double, sent_data bigint, sent_pk bigint, "
        "rcvd_data bigint, rcvd_pk bigint, service string, reason string, tcp_flag string, "
        "in_zone string, out_zone string, protocol_1 string"
    ),
    "flow_exports": f"filepath string, {_FILE_COLUMNS_DDL}",
    "milling_runs": (
        "filename string, machine bigint, tool bigint, run int, cumulated_tool_contact_time double, "
        "wear double"
    ),
    "run_signals": "filename string, grp string, channel string, samples array<double>",
    "signal_files": f"filename string, {_FILE_COLUMNS_DDL}",
    "rul_forecasts": (
        "forecast_id bigint, experiment string, tool_serial bigint, issued_at timestamp, "
        "true_rul double, pred_rul double, ae_error double"
    ),
    "sensor_vectors": (
        "sample_id bigint, measured_at timestamp, side string, features array<double>, label int"
    ),
    "fault_scores": "score_id bigint, model string, scored_at timestamp, logit double, label int",
    "fan_clips": f"filepath string, {_FILE_COLUMNS_DDL}",
    "product_images": f"filepath string, {_FILE_COLUMNS_DDL}",
    "device_logs": (
        "log_id bigint, device_id bigint, ts timestamp, received_at timestamp, severity int, message string"
    ),
    "device_polls": (
        "poll_id bigint, device_id bigint, ts timestamp, received_at timestamp, metric string, reading double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a standard table as a stream. Files added to its directory arrive as new micro-batches."""
    path = table_path(data_dir, name)
    if not is_folder(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_csv_or_parquet(
    spark: SparkSession,
    path: str,
    column_types: dict[str, str] | None = None,
    order: str | None = None,
) -> DataFrame:
    """Read a table with its source columns, as CSV (see ``scan_csv``) for CSV extensions and as Parquet otherwise."""
    if path.rstrip("/").lower().endswith((".csv", ".csv.gz")):
        return scan_csv(spark, path, column_types, order)
    return spark.read.parquet(path)
