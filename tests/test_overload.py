"""Overload episodes: parity with a Python reference implementation, restart recovery and state eviction."""

import itertools
import math
import random
from dataclasses import replace
from datetime import timedelta

import pytest

from gaugeworks.sources.merge_table import MergeTable
from gaugeworks.sources.tables import stream_table
from gaugeworks.streaming.overload import DEFAULT_RULE, overload_episodes
from tests.support import add_rows, timestamp_at, get_physical_plan, session_settings

SECONDS_PER_HOUR = 3600


@pytest.fixture
def deliver(spark, tmp_path):
    """Yield a function that appends polls, restarts the job and processes all available input."""

    def append_and_process(polls, rule=DEFAULT_RULE):
        stream_df = stream_table(
            spark, add_rows(tmp_path, "device_polls", polls), "device_polls"
        )
        return overload_episodes(stream_df, f"{tmp_path}/out", rule).catch_up()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield append_and_process


def make_poll(poll_id, seconds, reading, received=None, device=1, metric="cpu_load"):
    return (
        poll_id,
        device,
        timestamp_at(seconds),
        timestamp_at(seconds if received is None else received),
        metric,
        reading,
    )


def read_episodes(job):
    return sorted(
        tuple(row.values()) for row in job.read("episodes").toArrow().to_pylist()
    )


def compute_expected_episodes(polls):
    accepted = sorted(
        {
            (d, ts, key, load)
            for key, d, ts, received, _, load in polls
            if received - ts <= timedelta(2)
        }
    )
    episodes, episode_polls = [], []
    for poll, next_poll in itertools.zip_longest(accepted, accepted[1:]):
        is_contiguous = (
            next_poll is not None
            and next_poll[0] == poll[0]
            and next_poll[1] - poll[1] <= timedelta(seconds=10)
        )
        episode_polls += [poll] if poll[3] > 80 else []
        if episode_polls and not (is_contiguous and next_poll[3] > 80):
            device, started_at, first_id, _ = episode_polls[0]
            recovered_at = next_poll[1] if is_contiguous else None
            peak = max(row[3] for row in episode_polls)
            episodes.append(
                (
                    device,
                    first_id,
                    started_at,
                    poll[1],
                    recovered_at,
                    len(episode_polls),
                    peak,
                )
            )
            episode_polls = []
    return sorted(episodes)


@pytest.mark.parametrize("period", [timedelta(seconds=4), timedelta(minutes=15)])
def test_episodes_match_reference_with_late_polls_duplicates_and_batch_replay(
    deliver, tmp_path, period
):
    rng, ids, polls = random.Random(0), itertools.count(10_000, -1), []
    for device, day in itertools.product((1, 2), (0, 3)):
        gaps = rng.choices([0, 5, 5, 10, 10.001], k=60)
        for seconds in itertools.accumulate(
            gaps, initial=24 * SECONDS_PER_HOUR * day - 150
        ):
            delay = rng.choice(
                [
                    -SECONDS_PER_HOUR,
                    1,
                    1,
                    1,
                    20 * SECONDS_PER_HOUR,
                    48 * SECONDS_PER_HOUR,
                    48 * SECONDS_PER_HOUR + 0.001,
                ]
            )
            polls += [
                make_poll(
                    next(ids),
                    seconds,
                    rng.choice([80, 81, 90, 99]),
                    seconds + delay,
                    device,
                )
            ] * 2
    polls.sort(key=lambda row: row[3])
    for batch_index, batch in enumerate(itertools.batched(polls, 163)):
        if batch_index == 2:
            last_commit = max(
                path.name
                for path in (tmp_path / "out/checkpoint/commits").glob("[0-9]")
            )
            for commit_file in (tmp_path / "out/checkpoint/commits").glob(
                f"*{last_commit}*"
            ):
                commit_file.unlink()
        job = deliver(batch, replace(DEFAULT_RULE, period=period))
    assert [row[:7] for row in read_episodes(job)] == compute_expected_episodes(polls)
    too_late_ids = {row[0] for row in polls if row[3] - row[2] > timedelta(hours=48)}
    assert sorted(row.poll_id for row in job.read("quarantine").collect()) == sorted(
        too_late_ids
    )


def test_episodes_open_merge_split_time_out_and_are_evicted_from_state(
    spark, deliver, tmp_path
):
    def summarize_episodes(job):
        return [(row[1], row[5], *row[7:]) for row in read_episodes(job)]

    def read_state_device_ids():
        return {
            row.key.device_id
            for row in spark.read.load(
                f"{tmp_path}/out/checkpoint", "statestore"
            ).collect()
        }

    ignored_polls = [
        make_poll(7, 110, math.nan),
        make_poll(8, 110, 99, metric="memory_used"),
        (9, 1, None, timestamp_at(110), "cpu_load", 99),
    ]
    first_batch = [
        make_poll(1, 100, 90),
        make_poll(2, 105, 91),
        make_poll(3, 120, 92),
        *ignored_polls,
    ]
    assert summarize_episodes(deliver(first_batch)) == [
        (1, 2, "silent", False),
        (3, 1, "open", False),
    ]
    assert summarize_episodes(
        deliver([make_poll(20, SECONDS_PER_HOUR, 5, device=2)])
    ) == [(1, 2, "silent", False), (3, 1, "silent", False)]
    late_polls = [
        make_poll(4, 112, 99, received=47 * SECONDS_PER_HOUR),
        make_poll(5, 102, 10, received=47 * SECONDS_PER_HOUR),
    ]
    assert summarize_episodes(deliver(late_polls)) == [
        (1, 1, "recovered", False),
        (2, 3, "silent", False),
    ]
    assert read_state_device_ids() == {1, 2}
    assert summarize_episodes(
        deliver([make_poll(30, 50 * SECONDS_PER_HOUR, 5, device=3)])
    ) == [(1, 1, "recovered", True), (2, 3, "silent", True)]
    assert read_state_device_ids() == {3}


def test_out_of_order_poll_is_accepted_within_allowed_lateness_or_quarantined(deliver):
    deliver(
        [
            make_poll(1, 0, 90),
            make_poll(2, 20 * SECONDS_PER_HOUR, 90),
            make_poll(3, 60 * SECONDS_PER_HOUR, 5),
        ]
    )
    job = deliver([make_poll(4, 5, 91), make_poll(5, 20 * SECONDS_PER_HOUR + 5, 91)])
    assert [(row[1], row[5]) for row in read_episodes(job)] == [(1, 1), (2, 2)]
    quarantined = {
        "device_id": 1,
        "poll_id": 4,
        "ts": timestamp_at(5),
        "received_at": timestamp_at(5),
        "reading": 91,
    }
    assert job.read("quarantine").toArrow().to_pylist() == [quarantined]


def test_poll_quarantine_status_is_preserved_when_its_period_is_updated(deliver):
    def make_clock_advancing_poll(poll_id, seconds):
        return make_poll(poll_id, 48 * SECONDS_PER_HOUR + 60 + seconds, 5, device=2)

    deliver([make_poll(1, 100, 90), make_clock_advancing_poll(10, 110)])
    deliver(
        [
            make_poll(1, 100, 90),
            make_poll(2, 105, 99),
            make_poll(3, 110, 91),
            make_clock_advancing_poll(11, 500),
        ]
    )
    job = deliver([make_poll(4, 600, 92)])
    assert [(row[1], *row[5:7]) for row in read_episodes(job)] == [
        (1, 2, 91),
        (4, 1, 92),
    ]
    assert sorted(row.poll_id for row in job.read("quarantine").collect()) == [1, 2]


def test_batch_retry_after_partial_write_uses_same_lateness_cutoff(
    deliver, monkeypatch
):
    original_merge = MergeTable.merge

    def fail_on_quarantine_merge(table, name, rows):
        if table.path.endswith("quarantine"):
            raise OSError("no room")
        return original_merge(table, name, rows)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="no room"):
        patch.setattr(MergeTable, "merge", fail_on_quarantine_merge)
        deliver([make_poll(1, 0, 90), make_poll(2, 60 * SECONDS_PER_HOUR, 5)])
    job = deliver([])
    assert [(row[1], *row[7:]) for row in read_episodes(job)] == [(1, "silent", True)]
    assert job.read("quarantine").isEmpty()


def test_handles_empty_input_duplicate_id_and_null_received_at(deliver):
    assert read_episodes(deliver([])) == []
    deliver(
        [
            make_poll(1, 100, 99),
            (2, 1, timestamp_at(105), None, "cpu_load", 91),
            make_poll(3, 108, None),
        ]
    )
    assert read_episodes(deliver([make_poll(1, 101, 85)])) == [
        (1, 1, timestamp_at(101), timestamp_at(105), None, 2, 91, "open", False)
    ]


def test_period_state_is_stored_without_pandas_udfs(spark, tmp_path):
    polls_df = stream_table(
        spark, add_rows(tmp_path, "device_polls", [make_poll(1, 0, 90)]), "device_polls"
    )
    plan = get_physical_plan(overload_episodes(polls_df, f"{tmp_path}/out").rows)
    assert "StateStoreSave" in plan
    assert "InPandas" not in plan
