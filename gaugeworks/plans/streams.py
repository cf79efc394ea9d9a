"""Queries that run each streaming job over all available input and return its final table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeworks.jobs.fault_diagnosis import train_and_save
from gaugeworks.operators.alerts import INTERFACE_RULES
from gaugeworks.sources.tables import read_table, stream_table
from gaugeworks.streaming import devices, faults, flows, tools
from gaugeworks.streaming.overload import overload_episodes
from gaugeworks.streaming.replay import Replay
from gaugeworks.streaming.rule_table import add_rules, rule_table_alerts
from gaugeworks.workspace import new_scratch_path

# Alert rules added to the interface rules mid-stream, and the time they take effect.
MID_STREAM_RULES = {
    "ANY_DOWN": "(?i)interface.*down",
    "LINK_CHANGE": "came up|flaps",
    "TRAY_HIGH": "runs at 9[0-9] percent",
}
MID_STREAM_RULES_ACTIVE_FROM = datetime(2025, 3, 6, tzinfo=UTC)

_REPLAYED_PERIODS = 2


def flow_validation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route flow records to the accepted or quarantine table, and return each record's validation result."""
    records = stream_table(spark, data_dir, "flow_records")
    job = flows.flow_validation(
        records, new_scratch_path(spark, "flow-validation")
    ).catch_up()
    accepted = job.read("accepted")
    rejected = job.read("quarantine").select("row_id", "verdict")
    accepted_results = accepted.selectExpr(
        "row_id", "'accepted' AS verdict", "total_bytes", "is_private_to_private"
    )
    return accepted_results.unionByName(rejected, allowMissingColumns=True)


def flow_quality_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of valid and invalid flow records."""
    records = stream_table(spark, data_dir, "flow_records")
    return (
        flows.flow_quality_monitor(records, new_scratch_path(spark, "flow-monitor"))
        .catch_up()
        .read("hourly")
    )


def syslog_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per log line and matching interface-down rule."""
    logs = stream_table(spark, data_dir, "device_logs")
    return (
        devices.syslog_alerts(logs, new_scratch_path(spark, "syslog-alerts"))
        .catch_up()
        .read("alerts")
    )


def cpu_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-second windows in which a device's latest CPU load reading exceeded 80%."""
    polls = stream_table(spark, data_dir, "device_polls")
    alerts = (
        devices.processor_alerts(polls, new_scratch_path(spark, "cpu-alerts"))
        .catch_up()
        .read("alerts")
    )
    return alerts.filter("active").drop("active")


def syslog_rule_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per log line and matching rule, adding three rules to the rule table mid-stream."""
    output_dir = new_scratch_path(spark, "rule-alerts")
    log_replay = Replay(
        read_table(spark, data_dir, "device_logs"), "received_at", f"{output_dir}/inbox"
    )
    add_rules(spark, f"{output_dir}/rules", INTERFACE_RULES)
    job = rule_table_alerts(log_replay.stream(), f"{output_dir}/rules", output_dir)
    log_replay.deliver(col("received_at") < MID_STREAM_RULES_ACTIVE_FROM)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        add_rules(
            spark, f"{output_dir}/rules", MID_STREAM_RULES, MID_STREAM_RULES_ACTIVE_FROM
        )
        log_replay.deliver(col("received_at") >= MID_STREAM_RULES_ACTIVE_FROM)
        query.processAllAvailable()
    finally:
        query.stop()
    return job.read("alerts")


def cpu_overload_episode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay polls in arrival order and group each device's consecutive CPU readings above 80% into episodes."""
    output_dir = new_scratch_path(spark, "overload")
    poll_replay = Replay(
        read_table(spark, data_dir, "device_polls"),
        "received_at",
        f"{output_dir}/inbox",
    )
    job = overload_episodes(poll_replay.stream(), output_dir)
    for period in poll_replay.periods(_REPLAYED_PERIODS):
        poll_replay.deliver(period)
        job.catch_up()
    return job.read("episodes").drop("status", "is_final")


def tool_wear_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's latest wear and the contact time at which it reached the wear limit."""
    manifest = stream_table(spark, data_dir, "milling_runs")
    return (
        tools.tool_wear(manifest, new_scratch_path(spark, "tool-wear"))
        .catch_up()
        .read("status")
    )


def signal_feature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features from signal files as they arrive."""
    files = stream_table(spark, data_dir, "signal_files")
    return (
        tools.signal_features(files, new_scratch_path(spark, "signal-features"))
        .catch_up()
        .read("features")
    )


def replacement_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per tool and model, triggered by the earliest prediction that indicates replacement."""
    predictions = stream_table(spark, data_dir, "rul_forecasts")
    return (
        tools.tool_replacements(
            predictions, new_scratch_path(spark, "replacement-alerts")
        )
        .catch_up()
        .read("alerts")
    )


def fault_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly confusion matrix counts and F1 for each logged fault classifier."""
    scores = stream_table(spark, data_dir, "fault_scores")
    return (
        faults.fault_metrics(scores, new_scratch_path(spark, "fault-metrics"))
        .catch_up()
        .read("hourly")
    )


def fault_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fault classifier, then use it to score sensor vectors as they arrive."""
    output_dir = new_scratch_path(spark, "fault-scoring")
    train_and_save(read_table(spark, data_dir, "sensor_vectors"), f"{output_dir}/model")
    vectors = stream_table(spark, data_dir, "sensor_vectors")
    return (
        faults.fault_scoring(vectors, f"{output_dir}/model", output_dir)
        .catch_up()
        .read("scores")
    )
