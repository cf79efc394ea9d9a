"""Replay an archived table to a streaming job in its original arrival order.

Archive files are unordered. A job that evicts state as its watermark advances needs the true arrival order, which lets
it hold only recent state regardless of the archive's length.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from gaugeworks.sources.storage import literal, make_folder


@dataclass(frozen=True)
class Replay:
    """Replays ``archive`` into the ``inbox`` folder, using ``clock`` as the arrival time column."""

    archive: DataFrame
    clock: str
    inbox: str

    def stream(self) -> DataFrame:
        """Read the inbox as a stream with the archive's schema."""
        make_folder(self.archive.sparkSession, self.inbox)
        return self.archive.sparkSession.readStream.schema(self.archive.schema).parquet(
            literal(self.inbox)
        )

    def periods(self, n_periods: int) -> list[Column]:
        """Return filters that split all rows into up to ``n_periods`` consecutive periods with similar row counts."""
        micros = unix_micros(self.clock)
        [bounds] = self.archive.agg(
            percentile_approx(micros, [k / n_periods for k in range(n_periods)])
        ).first()
        starts = [
            col(self.clock) >= timestamp_micros(lit(bound))
            for bound in sorted(set(bounds or []))[1:]
        ]
        return [
            has_started & ~has_ended
            for has_started, has_ended in pairwise([lit(True), *starts, lit(False)])
        ]

    def deliver(self, period_filter: Column) -> None:
        """Append the archived rows matching ``period_filter`` to the inbox."""
        self.archive.filter(period_filter).write.mode("append").parquet(self.inbox)
