"""Test that streaming results match batch results despite out-of-order input, restarts and micro-batch replay."""

import math
import random

import pytest

from gaugeworks.operators.alerts import pattern_alerts
from gaugeworks.plans import faults_sql, flows_sql, forecasts_sql, runs_sql, streams_sql
from gaugeworks.sources.tables import read_table, stream_table
from gaugeworks.streaming import devices, faults, flows, tools
from tests.media import npz_bytes, write_files
from tests.support import (
    add_rows,
    assert_same_table,
    timestamp_at,
    collect_by_key,
    run_sql,
    session_settings,
    read_stored_rows,
)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def run_stream_with_restarts(spark, source_dir, work_dir, table, build_job):
    """Restart the stream for each input batch, deleting the previous commit before the last run to force a replay."""
    rows = read_stored_rows(source_dir, table)
    random.Random(0).shuffle(rows)
    for batch_index in range(3):
        duplicates = [] if table == "flow_records" else rows[:20]
        add_rows(work_dir, table, rows[batch_index::3] + duplicates)
        if batch_index == 2:
            for commit_file in (work_dir / "out/checkpoint/commits").glob("*1*"):
                commit_file.unlink()
        job = build_job(
            stream_table(spark, str(work_dir), table), f"{work_dir}/out"
        ).catch_up()
    return job


@pytest.mark.parametrize(
    ("build", "table", "definition"),
    [
        (
            flows.flow_quality_monitor,
            "flow_records",
            flows_sql.HOURLY_VALIDATION_COUNTS,
        ),
        (devices.syslog_alerts, "device_logs", streams_sql.INTERFACE_ALERTS),
        (tools.tool_wear, "milling_runs", runs_sql.WEAR_STATUS),
        (tools.tool_replacements, "rul_forecasts", forecasts_sql.REPLACEMENT_ALERTS),
        (faults.fault_metrics, "fault_scores", faults_sql.HOURLY_CONFUSION),
    ],
    ids=["flows", "syslog", "wear", "replacements", "faults"],
)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, tiny_dir, tmp_path, build, table, definition
):
    job = run_stream_with_restarts(spark, tiny_dir, tmp_path, table, build)
    assert_same_table(job.read(*job.tables).toArrow(), run_sql(definition, tiny_dir))


def test_every_record_is_either_accepted_or_quarantined(spark, tiny_dir, tmp_path):
    job = run_stream_with_restarts(
        spark, tiny_dir, tmp_path, "flow_records", flows.flow_validation
    )
    accepted, quarantined = (
        collect_by_key(job.read(name), "row_id") for name in ("accepted", "quarantine")
    )
    raw_by_id = {
        row["row_id"]: row for row in read_stored_rows(tiny_dir, "flow_records")
    }
    assert sorted([*accepted, *quarantined]) == sorted(raw_by_id)
    assert all(row.sip == raw_by_id[key]["sip"] for key, row in quarantined.items())
    assert all(
        row.sip == raw_by_id[key]["sip"].strip() for key, row in accepted.items()
    )


def make_poll(poll_id, seconds, reading):
    return poll_id, 1, timestamp_at(seconds), timestamp_at(0), "cpu_load", reading


@pytest.mark.parametrize(
    ("lateness", "expected"),
    [(None, [(3, 95, 2), (9, 99, 1)]), ("1 hour", [(1, 90, 1), (9, 99, 1)])],
)
def test_late_polls_raise_and_retract_alerts_unless_watermark_is_set(
    spark, tmp_path, lateness, expected
):
    initial_polls = [
        make_poll(1, 0, 90),
        make_poll(2, 5, 10),
        make_poll(9, 200_000, 99),
    ]
    late_polls = [
        make_poll(4, 4.9, 80),
        make_poll(3, 5, 95),
        make_poll(3, 5, 95),
        make_poll(2, 5, 10),
        make_poll(5, 6, math.nan),
    ]
    for batch in (initial_polls, late_polls):
        polls_df = stream_table(
            spark, add_rows(tmp_path, "device_polls", batch), "device_polls"
        )
        job = devices.processor_alerts(polls_df, f"{tmp_path}/out", lateness).catch_up()
    assert (
        sorted(row[2:5] for row in job.read("alerts").filter("active").collect())
        == expected
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "out/checkpoint/offsets/0").read_text()
    )


def test_alert_patterns_treat_only_line_feed_as_line_terminator(spark, tmp_path):
    # Synthetic log lines.
    messages = [
        "Interface GigabitEthernet0/1 shutdown",
        "Interface\rdown",
        "Interface\ndown",
        "interface down",
        None,
    ]
    folder = add_rows(
        tmp_path,
        "device_logs",
        [(n, 1, None, timestamp_at(0), 3, text) for n, text in enumerate(messages)],
    )
    alerts = sorted(
        row[:2]
        for row in pattern_alerts(read_table(spark, folder, "device_logs")).collect()
    )
    assert alerts == [(0, "INTF_DOWN"), (0, "INTF_RECOVERY"), (1, "INTF_DOWN")]


def test_ingests_new_and_modified_signal_files_from_input_folder(spark, tmp_path):
    def process_available_files():
        job = tools.delivered_features(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        ).catch_up()
        return [
            sorted(row.filename for row in job.read(name).collect())
            for name in ("features", "unreadable")
        ]

    (tmp_path / "in").mkdir()
    assert process_available_files() == [[], []]
    write_files(
        tmp_path / "in", {"broken.npz": b"made up to be unreadable", "good.npz": b""}
    )
    assert process_available_files() == [[], ["broken.npz", "good.npz"]]
    write_files(
        tmp_path / "in",
        dict.fromkeys(["good.npz", "_x.npz"], npz_bytes({"signals_sensor/x": [1.0]})),
    )
    assert process_available_files() == [
        ["_x.npz"] * 6 + ["good.npz"] * 6,
        ["broken.npz"],
    ]
