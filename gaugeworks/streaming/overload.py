"""Detect overload episodes in a stream of device polls, keeping state only for results that can still change.

A late poll may extend, merge or split episodes, so a streaming aggregation buffers polls until the allowed lateness
expires. It is keyed by device and event-time *period*. This keeps each state entry small, spreads a hot device over
many tasks, and lets the watermark evict periods independently. Each period also receives the polls just outside its
boundaries, to determine whether its episode segments (``pieces``) start or end an episode. A period's segments are
upserted as one row, replacing any results invalidated by a late poll. The few segments that cross a period boundary
are merged on read.

The stream clock uses arrival time, because device clocks may be wrong and must not advance the watermark. Each batch
records the clock, so an episode can become silent or final without being recomputed or rewritten.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    current_timestamp,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from gaugeworks.functions.numeric import any_of, is_finite
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.cleaning import drop_local_duplicates
from gaugeworks.operators.joins import join_lookup
from gaugeworks.sources.merge_table import MergeTable
from gaugeworks.streaming.sinks import StreamJob

_PERIOD_KEY = ["device_id", "period_no"]
_BATCH_CLOCK_SCHEMA = "batch_at bigint, clock_before bigint, clock_after bigint"


@dataclass(frozen=True)
class OverloadRule:
    """Defines an episode as consecutive polls of ``metric`` above ``limit``, at most ``gap`` apart.

    A poll is quarantined if it is received more than ``lateness`` after its event time, or if the stream clock is
    already that far ahead when it is processed. The latter cannot happen when polls are processed in arrival order.
    The stream clock is the latest arrival time seen, minus ``grace``. ``period`` does not affect results.
    """

    metric: str = "cpu_load"
    limit: float = 80.0
    gap: timedelta = timedelta(seconds=10)
    lateness: timedelta = timedelta(hours=48)
    grace: timedelta = timedelta(minutes=1)
    period: timedelta = timedelta(minutes=15)


DEFAULT_RULE = OverloadRule()


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _period_finalized_at(rule: OverloadRule) -> Column:
    """Return the stream clock time at which a period can no longer change."""
    return (col("period_no") + 1) * _to_micros(rule.period) + _to_micros(
        rule.gap + rule.lateness
    )


def _is_late(clock: Column | str, rule: OverloadRule) -> Column:
    """Return whether a poll processed at stream time ``clock`` exceeds the allowed lateness. Never null."""
    return any_of(
        [greatest("received_at", clock) - col("ts") > _to_micros(rule.lateness)]
    )


def _track_periods(polls: DataFrame, rule: OverloadRule) -> DataFrame:
    """Stream updated periods with their latest ``received_at``, and all their ``polls`` if any exceeds the limit."""
    gap = _to_micros(rule.gap)
    period = _to_micros(rule.period)
    first_period, last_period = (
        f"(ts + {offset} - pmod(ts + {offset}, {period})) DIV {period}"
        for offset in (-gap, gap)
    )
    watermarked_df = (
        drop_local_duplicates(polls, "poll_id")
        .withColumn("clock", timestamp_micros("received_at"))
        .withWatermark("clock", f"{_to_micros(rule.grace)} microseconds")
    )
    # Arrival times advance the watermark, but Spark applies it to the grouping key that has the watermark metadata.
    final_at = timestamp_micros(_period_finalized_at(rule)).alias(
        "final_at", metadata=watermarked_df.schema["clock"].metadata
    )
    periods_df = (
        watermarked_df.filter(~_is_late(unix_micros("clock"), rule))
        .withColumn(
            "period_no", expr(f"explode(sequence({first_period}, {last_period}))")
        )
        .select(
            *_PERIOD_KEY,
            final_at,
            "ts",
            "poll_id",
            "reading",
            "received_at",
            "batch_at",
        )
        .groupBy(*_PERIOD_KEY, "final_at")
        .agg(
            collect_set(
                struct("ts", "poll_id", "reading", "received_at", "batch_at")
            ).alias("polls"),
            F.max("reading").alias("peak_reading"),
            F.max("received_at").alias("received_at"),
        )
    )
    polls_if_overloaded = when(col("peak_reading") > rule.limit, col("polls"))
    return periods_df.select(
        *_PERIOD_KEY, "received_at", polls_if_overloaded.alias("polls")
    )


def _build_change_stream(polls: DataFrame, rule: OverloadRule) -> DataFrame:
    """Union updated periods with the raw polls, because Spark silently drops polls for finalized periods."""
    # In a streaming query this is the batch's planning time, which stays the same on replay.
    batch_at = unix_micros(current_timestamp()).alias("batch_at")
    time_cols = (unix_micros(name).alias(name) for name in ("ts", "received_at"))
    arrivals_df = polls.select("device_id", "poll_id", *time_cols, "reading", batch_at)
    return (
        _track_periods(arrivals_df, rule)
        .select("*", batch_at)
        .unionByName(arrivals_df, allowMissingColumns=True)
    )


def _read_batch_clocks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stream clock values before and after each processed batch."""
    table = MergeTable(spark, f"{folder}/clock")
    return (
        create_small_dataframe(spark, [], _BATCH_CLOCK_SCHEMA)
        if table.is_empty()
        else table.read()
    )


def _with_stream_clock(df: DataFrame, folder: str) -> DataFrame:
    """Add ``now``, the stream clock after the latest processed batch."""
    return join_lookup(
        df,
        _read_batch_clocks(df.sparkSession, folder).selectExpr(
            "coalesce(max(clock_after), 0) AS now"
        ),
        (),
    )


def _compute_batch_clock(changes: DataFrame, rule: OverloadRule) -> DataFrame:
    """Compute the clock before and after a non-empty batch, at millisecond precision like Spark's watermark."""
    watermark_sql = (
        f"(max(received_at) DIV 1000 - {_to_micros(rule.grace) // 1000}) * 1000"
    )
    return changes.selectExpr(
        "max(batch_at) AS batch_at",
        "max(now) AS clock_before",
        f"greatest(max(now), {watermark_sql}) AS clock_after",
    ).filter("batch_at IS NOT NULL")


def _poll_order_window() -> WindowSpec:
    return Window.partitionBy(_PERIOD_KEY).orderBy("ts", "poll_id", "batch_at")


def _get_on_time_polls(
    changes: DataFrame, folder: str, rule: OverloadRule
) -> DataFrame:
    """Return the deduplicated polls of updated periods that were on time as of the batch they arrived in."""
    active_periods_df = changes.filter(col("now") < _period_finalized_at(rule))
    polls = active_periods_df.selectExpr(
        *_PERIOD_KEY, "now", "batch_at AS this_batch", "inline(polls)"
    )
    # Clock values older than a period plus its overlap cannot make any of these polls late.
    clocks_df = _with_stream_clock(
        _read_batch_clocks(changes.sparkSession, folder), folder
    )
    recent_clocks_df = clocks_df.filter(
        f"now - clock_before < {_to_micros(rule.period + 2 * rule.gap)}"
    )
    return (
        join_lookup(
            polls,
            recent_clocks_df.select("batch_at", "clock_before"),
            ["batch_at"],
            "left",
        )
        .filter(~_is_late(expr("IF(batch_at = this_batch, now, clock_before)"), rule))
        .withColumn("next_id", lead("poll_id").over(_poll_order_window()))
        .filter("poll_id IS DISTINCT FROM next_id")
    )


def _pieces(polls: DataFrame, rule: OverloadRule) -> DataFrame:
    """Group each period's consecutive high polls into segments, flagging if each ``begins`` or ``ends`` an episode."""
    window = _poll_order_window()
    ts = col("ts")
    gap = _to_micros(rule.gap)
    period = _to_micros(rule.period)
    is_high = col("reading") > rule.limit
    next_ts = lead(ts).over(window)
    flagged_df = polls.withColumns(
        {
            "begins": ~any_of(
                [lag(is_high).over(window) & (ts - lag(ts).over(window) <= gap)]
            ),
            "ends": ~any_of([lead(is_high).over(window) & (next_ts - ts <= gap)]),
            "next_ts": next_ts,
        }
    )
    segment = struct(
        expr("min(struct(ts, poll_id)).poll_id AS first_poll_id"),
        expr("min(ts) AS started_at"),
        expr("max(ts) AS last_high_at"),
        expr(
            f"max(next_ts) FILTER (WHERE ends AND next_ts - ts <= {gap}) AS recovered_at"
        ),
        expr("count(*) AS n_polls"),
        expr("max(reading) AS peak_reading"),
        expr("any(next_ts IS NULL) AS is_last"),
        expr("any(begins) AS begins"),
        expr("any(ends) AS ends"),
    )
    return (
        flagged_df.filter(
            is_high & (ts - pmod(ts, lit(period)) == col("period_no") * period)
        )
        .withColumn("piece_no", count_if("begins").over(window))
        .groupBy(*_PERIOD_KEY, "piece_no")
        .agg(segment.alias("piece"))
        .groupBy(_PERIOD_KEY)
        .agg(collect_list("piece").alias("pieces"))
    )


def _get_quarantined_polls(changes: DataFrame) -> DataFrame:
    polls = (
        changes.filter("period_no IS NULL")
        .select("device_id", "poll_id", "ts", "received_at", "reading")
        .distinct()
    )
    return polls.withColumns(
        {name: timestamp_micros(name) for name in ("ts", "received_at")}
    )


def _merge_episodes(periods_df: DataFrame, rule: OverloadRule) -> DataFrame:
    """Merge segments into episodes. Only boundary segments are shuffled: at most two per device and period."""
    is_final = (col("now") > _period_finalized_at(rule)).alias("is_final")
    is_open = expr(f"is_last AND last_high_at + {_to_micros(rule.gap)} >= now")
    segments_df = periods_df.select(
        "device_id", "now", is_final, inline("pieces")
    ).withColumn("is_open", is_open)
    episode_no = count_if("begins").over(
        Window.partitionBy("device_id").orderBy("started_at", "first_poll_id")
    )
    merged_df = (
        segments_df.filter("NOT (begins AND ends)")
        .withColumn("episode_no", episode_no)
        .groupBy("device_id", "episode_no")
        .agg(
            *(
                expr(f"min({name}) FILTER (WHERE begins) AS {name}")
                for name in ("first_poll_id", "started_at")
            ),
            *(
                F.max(name).alias(name)
                for name in ("last_high_at", "recovered_at", "peak_reading", "is_open")
            ),
            F.sum("n_polls").alias("n_polls"),
            F.min("is_final").alias("is_final"),
        )
        .drop("episode_no")
    )
    time_exprs = (
        f"timestamp_micros({name}) AS {name}"
        for name in ("started_at", "last_high_at", "recovered_at")
    )
    status = "CASE WHEN is_open THEN 'open' WHEN recovered_at IS NULL THEN 'silent' ELSE 'recovered' END AS status"
    episodes_df = merged_df.union(
        segments_df.filter("begins AND ends").select(merged_df.columns)
    )
    return episodes_df.selectExpr(
        "device_id",
        "first_poll_id",
        *time_exprs,
        "n_polls",
        "peak_reading",
        status,
        "is_final",
    )


def overload_episodes(
    polls: DataFrame, folder: str, rule: OverloadRule = DEFAULT_RULE
) -> StreamJob:
    """Maintain the ``episodes`` table and route polls that exceed the allowed lateness to ``quarantine``.

    Polls must have a timestamp and a finite reading, and duplicates count once. If the poll following an episode falls
    within the gap, ``recovered_at`` is its timestamp and ``status`` is 'recovered'. Otherwise the status is 'open'
    until the stream clock passes the gap, and 'silent' afterwards. ``is_final`` is set once no poll can change the
    episode, at which point its state is evicted.
    """
    valid_df = polls.filter(
        (col("metric") == rule.metric) & isnotnull("ts") & is_finite("reading")
    )
    return StreamJob(
        _build_change_stream(valid_df, rule),
        folder,
        prepare=lambda df: _with_stream_clock(df, folder).filter(
            isnotnull("period_no") | _is_late("now", rule)
        ),
        tables={
            "episodes": lambda df: _pieces(_get_on_time_polls(df, folder, rule), rule),
            "quarantine": _get_quarantined_polls,
            # Written last, so that an interrupted batch sees the same clock on retry.
            "clock": lambda df: _compute_batch_clock(df, rule),
        },
        keys={"episodes": _PERIOD_KEY, "quarantine": ["poll_id"], "clock": ()},
        views={
            "episodes": lambda periods_df: _merge_episodes(
                _with_stream_clock(periods_df, folder), rule
            )
        },
    )
