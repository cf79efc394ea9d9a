"""Queries on the firewall flow log (``flow_records``) and its CSV exports (``flow_exports``)."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.jobs.flow_quality import (
    clean_flows,
    merge_deliveries,
    run_export_cleaning,
    run_flow_quality,
)
from gaugeworks.operators import exports, flows
from gaugeworks.operators.cleaning import (
    apply_rules,
    dedup_keep_first,
    duplicate_groups,
)
from gaugeworks.operators.flows import (
    CAPPED_COLUMNS,
    COUNTER_COLUMNS,
    FLOW_COLUMNS,
    FLOW_KEY,
    RULE_NAMES,
)
from gaugeworks.operators.quantiles import summarize_clipping
from gaugeworks.sources.csv import read_written_csv, write_csv
from gaugeworks.sources.files import report_unreadable
from gaugeworks.sources.storage import write_table
from gaugeworks.sources.tables import read_table, table_path
from gaugeworks.workspace import materialize, new_scratch_path, write_intermediate


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_records")


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_exports")


def _get_unclipped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    validated_df = flows.deduplicate_and_validate(
        flow_normalized_records(spark, data_dir)
    )
    return materialize(flows.filter_valid_records(validated_df).select(*CAPPED_COLUMNS))


def flow_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the log, write the clean and model tables and the stage report, and return the model rows."""
    output_dir = new_scratch_path(spark, "flow-quality")
    result = run_flow_quality(
        spark,
        table_path(data_dir, "flow_records"),
        f"{output_dir}/clean",
        f"{output_dir}/model",
    )
    write_csv(result.report, f"{output_dir}/report")
    return result.model.drop("protocol_dup")


def flow_normalized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-blank records with whitespace trimmed and placeholders replaced with nulls."""
    return flows.normalize_flows(_log(spark, data_dir).select("row_id", *FLOW_COLUMNS))


def flow_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flows and count the distinct combinations of counter values in each group."""
    return duplicate_groups(
        flow_normalized_records(spark, data_dir), FLOW_KEY, "row_id", COUNTER_COLUMNS
    )


def flow_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by flow key, keeping the first logged record regardless of validity."""
    return dedup_keep_first(
        flow_normalized_records(spark, data_dir), FLOW_KEY, "row_id"
    )


def flow_address_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct address string in the log with its occurrence count, IP version and private flag."""
    return flows.address_catalog(_log(spark, data_dir))


def flow_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness, validity and consistency flags for each record, including duplicates."""
    flagged_df = apply_rules(
        flow_normalized_records(spark, data_dir), flows.flow_rules(FLOW_COLUMNS)
    )
    return flagged_df.select("row_id", *RULE_NAMES)


def flow_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records dropped during cleaning and return their rejection reasons."""
    quarantine_df = write_table(
        flows.rejected_records(_log(spark, data_dir)),
        new_scratch_path(spark, "quarantine"),
    )
    return quarantine_df.select("row_id", "stage", "broken_rules", "kept_row_id")


def flow_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned, clipped flows to CSV and read them back."""
    clean_df = clean_flows(_log(spark, data_dir).select("row_id", *FLOW_COLUMNS)).clean
    path = new_scratch_path(spark, "clean-flows")
    write_csv(clean_df, path, bom=True)
    return read_written_csv(spark, path, clean_df.schema)


def flow_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and rule violations at each cleaning stage."""
    validated_df = flows.deduplicate_and_validate(
        flow_normalized_records(spark, data_dir)
    )
    report_input_df = materialize(
        validated_df.select("n_members", "stage", *RULE_NAMES, *CAPPED_COLUMNS)
    )
    return flows.quality_report(
        _log(spark, data_dir),
        report_input_df,
        flows.clip_flows(report_input_df),
        "protocol_1",
    )


def flow_outlier_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 99.5th percentile caps for bytes and duration, and summarise the effect of clipping."""
    return summarize_clipping(_get_unclipped_values(spark, data_dir), CAPPED_COLUMNS)


def flow_caps_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier caps with a single-pass sketch, with exact counts of the values above them."""
    summary = summarize_clipping(
        _get_unclipped_values(spark, data_dir), CAPPED_COLUMNS, exact=False
    )
    return summary.select("column_name", "n", "cap", "n_above")


def flow_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and validation failures per source address."""
    return flows.quality_by_source(
        flows.deduplicate_and_validate(flow_normalized_records(spark, data_dir))
    )


def flow_zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned traffic volumes and rates by zone pair, service and private-to-private flag."""
    return flows.zone_traffic(
        clean_flows(_log(spark, data_dir).select("row_id", *FLOW_COLUMNS)).model
    )


def flow_uniqueness_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct flow and address counts per day and overall, without deduplicating."""
    return flows.uniqueness_estimates(flows.normalize_flows(_log(spark, data_dir)))


def flow_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log in daily batches into a stored table of each flow's first record, and return that table."""
    return merge_deliveries(
        _log(spark, data_dir), new_scratch_path(spark, "first-records")
    )


def flow_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable exports into one typed flow table in file order, and report unreadable files."""
    parsed_df = write_intermediate(
        exports.parse_exports(_read_exports(spark, data_dir)), "parsed-exports"
    )
    report_unreadable(parsed_df, new_scratch_path(spark, "unreadable-exports"))
    return exports.export_records(parsed_df)


def flow_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each export's header for junk columns and check whether its second protocol column is a duplicate."""
    return exports.header_audit(
        exports.export_layouts(exports.parse_exports(_read_exports(spark, data_dir)))
    )


def flow_export_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each export into its own clean and model files, and return one summary row per export."""
    output_dir = new_scratch_path(spark, "exports")
    return run_export_cleaning(
        _read_exports(spark, data_dir), f"{output_dir}/clean", f"{output_dir}/model"
    )
