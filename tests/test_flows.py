"""Tests for flow cleaning on synthetic records and for the steps of the flow quality jobs."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, xxhash64

from gaugeworks.jobs.flow_quality import clean_flows, merge_deliveries, run_flow_quality
from gaugeworks.operators import joins
from gaugeworks.operators.flows import (
    CAPPED_COLUMNS,
    FLOW_COLUMNS,
    FLOW_KEY,
    rejected_records,
    filter_valid_records,
)
from gaugeworks.operators.quantiles import fit_caps
from gaugeworks.plans import flows, flows_sql
from gaugeworks.sources.merge_table import MergeTable
from gaugeworks.sources.tables import read_table, table_path
from gaugeworks.workspace import BROADCAST_BYTES_CONF
from tests.support import (
    add_rows,
    timestamp_at,
    read_csv_parts,
    read_csv_rows,
    get_physical_plan,
    collect_by_key,
    run_sql,
    session_settings,
)

BASE_RECORD = {
    "type": "traffic",
    "protocol": "TCP",
    "protocol_1": "TCP",
    "sip": "10.0.0.1",
    "dip": "192.168.0.1",
    "dport": "443",
    "state": "ALLOW",
    "duration": 2.0,
    "sent_data": 100,
    "sent_pk": 1,
    "rcvd_data": 300,
    "rcvd_pk": 3,
}
BLANK_RECORD = dict.fromkeys(FLOW_COLUMNS)


def flow(row_id, **changes):
    return (
        BASE_RECORD
        | {
            "row_id": row_id,
            "loaded_at": timestamp_at(row_id),
            "sport": str(1000 + row_id),
        }
        | changes
    )


# Synthetic records, each with one kind of data quality issue.
RECORDS = [
    flow(1),
    flow(2, sport="\N{IDEOGRAPHIC SPACE}1001\t", sent_data=999),
    flow(3, sip=" None "),
    flow(4, sip="10.0.0.256", dport="65536"),
    flow(5, sent_data=-1),
    flow(6, sport="1005"),
    flow(7, sent_pk=0),
    flow(8, state="deny"),
    flow(9, state="DROP", sent_data=0, rcvd_data=0),
    flow(10, rcvd_pk=None),
    flow(11, duration=0.0, state=None, dip="8.8.8.8"),
    flow(
        12,
        **BLANK_RECORD
        | {"type": " nan\N{NO-BREAK SPACE}", "reason": "\n", "duration": math.nan},
    ),
    flow(13, **BLANK_RECORD | {"reason": ","}),
]


@pytest.fixture
def log_dir(spark, tmp_path):
    return add_rows(tmp_path / "data", "flow_records", RECORDS[::-1])


def test_each_stage_processes_only_records_passing_previous_stage(spark, log_dir):
    assert dict(flows.flow_quality_report(spark, log_dir).collect()) == {
        "loaded": 13,
        "protocol_matches": 11,
        "nonblank": 12,
        "duplicate_members": 4,
        "unique": 10,
        "incomplete": 2,
        "bad_ip": 1,
        "bad_port": 1,
        "has_negative": 1,
        "valid": 6,
        "inconsistent": 2,
        "clean": 4,
        "above_cap": 0,
    }


def test_rejected_records_keep_raw_values_and_list_violated_rules(spark, log_dir):
    rejected = collect_by_key(
        rejected_records(read_table(spark, log_dir, "flow_records")), "row_id"
    )
    assert {
        key: (row.stage, row.broken_rules, row.kept_row_id)
        for key, row in rejected.items()
    } == {
        2: ("duplicate", None, 1),
        3: ("incomplete", None, None),
        4: ("invalid", "bad_ip,bad_port", None),
        5: ("invalid", "has_negative", None),
        6: ("duplicate", None, 5),
        7: ("inconsistent", "bytes_without_packets", None),
        8: ("inconsistent", "blocked_with_data", None),
        12: ("blank", None, None),
        13: ("incomplete", None, None),
    }
    assert rejected[3].sip == " None "


@pytest.mark.usefixtures("any_scale")
def test_rejected_records_handle_hash_collisions_and_duplicate_or_null_ids(
    spark, tmp_path
):
    # xxhash64 skips nulls, so these two flow keys collide.
    key_a = {"sport": "1", "type": None, "protocol": "TCP"}
    key_b = {"sport": "1", "type": "TCP", "protocol": None}
    records = [flow(1, **key_a), flow(2, **key_b), flow(3, **key_a), flow(4, **key_b)]
    colliding_df = read_table(
        spark, add_rows(tmp_path, "flow_records", records), "flow_records"
    )
    assert colliding_df.select(xxhash64(*FLOW_KEY)).distinct().count() == 1

    bad_id_records = [
        flow(1, **key_a),
        flow(3),
        flow(4, **key_b, sent_data=-1),
        flow(0, **key_a) | {"row_id": None},
    ]
    null_key_records = [
        flow(5, **BLANK_RECORD),
        flow(6, **BLANK_RECORD | {"sent_pk": 1}),
        flow(7, **BLANK_RECORD | {"sent_pk": 2}),
        flow(8, **BLANK_RECORD),
    ]
    rejected_df = flows.flow_rejected_records(
        spark, add_rows(tmp_path, "flow_records", bad_id_records + null_key_records)
    )
    assert sorted(map(tuple, rejected_df.collect())) == [
        (2, "incomplete", None, None),
        (3, "duplicate", None, 1),
        (4, "duplicate", None, 2),
        (4, "duplicate", None, 2),
        (5, "blank", None, None),
        (6, "incomplete", None, None),
        (7, "duplicate", None, 6),
        (8, "blank", None, None),
    ]
    assert flows.flow_rejected_records(
        spark, add_rows(tmp_path / "empty", "flow_records", [])
    ).isEmpty()


def test_clean_unique_flows_are_filtered_out_before_shuffle_join(
    spark, tmp_path, monkeypatch
):
    records = [
        *map(flow, range(1000)),
        *(flow(1000 + i, sport=str(1000 + i)) for i in range(20)),
    ]
    shuffled_row_counts = []
    shuffle_join = joins.shuffle_join

    def shuffle_join_spy(left_df, *args):
        shuffled_row_counts.append(left_df.count())
        return shuffle_join(left_df, *args)

    monkeypatch.setattr(joins, "shuffle_join", shuffle_join_spy)
    with session_settings(spark, {BROADCAST_BYTES_CONF: "320"}):
        assert (
            flows.flow_rejected_records(
                spark, add_rows(tmp_path, "flow_records", records)
            ).count()
            == 20
        )
    assert 40 <= sum(shuffled_row_counts) < 100


def test_job_writes_both_tables_and_overwrites_on_rerun(spark, log_dir, tmp_path):
    paths = (
        table_path(log_dir, "flow_records"),
        str(tmp_path / "new/clean"),
        str(tmp_path / "new/model"),
    )
    run_flow_quality(spark, *paths)
    add_rows(log_dir, "flow_records", [flow(14)])
    model_rows = collect_by_key(run_flow_quality(spark, *paths).model, "row_id")
    assert tuple(model_rows[1])[-5:] == (400, 4, 100, 200, 1)
    assert (model_rows[10].total_packets, model_rows[10].bytes_per_packet) == (None, 0)
    assert (
        model_rows[11].state,
        model_rows[11].bytes_per_second,
        model_rows[11].is_private_to_private,
    ) == ("Unknown", 0, 0)
    for folder, state in zip(paths[1:], ("", "Unknown")):
        written_rows = read_csv_rows(folder)
        assert sorted(int(row["row_id"]) for row in written_rows) == [1, 9, 10, 11, 14]
        assert all(
            part.startswith(b"\xef\xbb\xbfrow_id,") for part in read_csv_parts(folder)
        )
        assert [
            (row["state"], row["protocol_dup"])
            for row in written_rows
            if row["row_id"] == "11"
        ] == [(state, "TCP")]


def test_job_reads_csv_with_malformed_duplicate_missing_and_extra_columns(
    spark, tmp_path
):
    lines = [
        ",sip,dip,sport,dport,protocol,protocol,sent_data,rule.no,]",
        "0,10.0.0.1,::1,1,2,TCP,TCP,5,first,",
        "1,10.0.0.1,::1,1,2,TCP,TCP,6,second,",
        "2,10.0.0.1,::1,1,3,TCP,TCP,lots,text,",
        "3,10.0.0.1,NA,1,4,TCP,TCP,7,missing,",
    ]
    (tmp_path / "log.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    result = run_flow_quality(
        spark,
        str(tmp_path / "log.csv"),
        str(tmp_path / "clean"),
        str(tmp_path / "model"),
    )
    assert read_csv_rows(tmp_path / "model") == [
        {
            "row_id": "1",
            "sip": "10.0.0.1",
            "dip": "::1",
            "sport": "1",
            "dport": "2",
            "protocol": "TCP",
            "sent_data": "5.0",
            "rule.no": "first",
            "is_private_to_private": "1",
        }
    ]
    assert dict(result.report.collect())["incomplete"] == 2


def test_job_error_lists_missing_endpoint_columns(spark, log_dir):
    with pytest.raises(ValueError, match="dip, sport"):
        clean_flows(read_table(spark, log_dir, "flow_records").drop("dip", "sport"))


def test_cleaning_preserves_special_characters_and_extreme_values(spark, tmp_path):
    reasons = [
        'a,"b"',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        "#1",
        "공정",
        '"',
        '""',
        "NA",
    ]
    records = [flow(row_id, reason=reason) for row_id, reason in enumerate(reasons)]
    folder = add_rows(
        tmp_path,
        "flow_records",
        [*records, flow(99, sent_pk=2**63 - 1, duration=math.inf)],
    )
    clean_rows = collect_by_key(flows.flow_clean_records(spark, folder), "row_id")
    assert [clean_rows[row_id].reason for row_id in range(len(reasons))] == reasons
    assert (clean_rows[99].sent_pk, clean_rows[99].duration) == (2**63 - 1, math.inf)
    assert flows.flow_zone_traffic(spark, folder).first().n_flows == len(reasons) + 1


def test_caps_are_null_when_all_records_are_rejected(spark, tmp_path):
    folder = add_rows(tmp_path, "flow_records", [flow(1, sip=None)])
    assert {
        tuple(row)[1:] for row in flows.flow_outlier_caps(spark, folder).collect()
    } == {(0, None, 0, None, 0)}


def test_merge_resumes_after_failure_and_upserts_late_records(
    spark, tmp_path, monkeypatch
):
    records = [
        flow(5),
        flow(2, sport="1005", sent_data=7, loaded_at=timestamp_at(86_400)),
        flow(9, sport="1005", loaded_at=timestamp_at(2e5)),
    ]
    raw_df = read_table(
        spark, add_rows(tmp_path, "flow_records", records), "flow_records"
    )
    path = str(tmp_path / "table")
    original_merge = MergeTable.merge

    def fail_on_second_day(table, name, df, **kwargs):
        failing_df = df.withColumn("n_seen", expr("n_seen DIV 0"))
        return original_merge(
            table, name, failing_df if name.endswith("04") else df, **kwargs
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="DIVIDE_BY_ZERO"
    ):
        patch.setattr(MergeTable, "merge", fail_on_second_day)
        merge_deliveries(raw_df, path)
    assert MergeTable(spark, path).read().select("row_id", "n_seen").collect() == [
        (5, 1)
    ]
    for _ in range(2):
        [row] = merge_deliveries(raw_df, path).toArrow().to_pylist()
        assert (
            row["row_id"],
            row["sent_data"],
            row["n_seen"],
            row["last_loaded_at"],
        ) == (2, 7, 3, timestamp_at(2e5))


def test_new_records_for_merged_day_are_merged_incrementally_or_rejected(
    spark, tmp_path
):
    def append_and_merge(*records):
        raw_df = read_table(
            spark, add_rows(tmp_path, "flow_records", records), "flow_records"
        )
        return sorted(
            merge_deliveries(raw_df, str(tmp_path / "table"))
            .select("row_id", "n_seen")
            .collect()
        )

    assert append_and_merge(flow(5)) == [(5, 1)]
    assert append_and_merge(flow(6), flow(7, sport="1005")) == [(5, 2), (6, 1)]
    with pytest.raises(ValueError, match="2025-03-03 has new records"):
        append_and_merge(flow(1))


def test_fit_caps_prunes_text_columns(spark, log_dir):
    caps_df = fit_caps(
        filter_valid_records(
            clean_flows(read_table(spark, log_dir, "flow_records")).judged
        ),
        CAPPED_COLUMNS,
    )
    [schema] = [
        line
        for line in get_physical_plan(caps_df).splitlines()
        if line.startswith("ReadSchema")
    ]
    assert (
        schema
        == "ReadSchema: struct<duration:double,sent_data:bigint,rcvd_data:bigint,stage:string>"
    )


def test_approx_caps_are_within_rank_tolerance(spark, data_dir):
    exact = run_sql(flows_sql.UNCLIPPED_VALUES, data_dir)
    estimates = flows.flow_caps_approx(spark, data_dir).collect()
    assert len(estimates) == 3
    for name, n, cap, n_above in estimates:
        values = np.sort(exact[name])
        assert (n, n_above) == (len(values), np.sum(values > cap))
        assert (
            values[math.floor(0.994 * (n - 1))]
            <= cap
            <= values[math.ceil(0.996 * (n - 1))]
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    estimates = collect_by_key(
        flows.flow_uniqueness_approx(spark, data_dir), "load_day"
    )
    exact = run_sql(flows_sql.EXACT_UNIQUENESS, data_dir).to_pylist()
    assert len(exact) == len(estimates)
    for row in exact:
        load_day, n_records, *distinct_counts = row.values()
        assert estimates[load_day].n_records == n_records
        assert list(estimates[load_day][2:]) == pytest.approx(
            distinct_counts, rel=0.02, abs=2
        )


def test_cleaning_avoids_python_udfs_and_prunes_columns(spark, data_dir):
    assert "Python" not in get_physical_plan(
        flows.flow_quality_by_source(spark, data_dir)
    )
    assert "ReadSchema: struct<sip:string,dip:string>" in get_physical_plan(
        flows.flow_address_check(spark, data_dir)
    )
