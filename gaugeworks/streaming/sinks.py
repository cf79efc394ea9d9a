"""Exactly-once table sinks: each micro-batch is merged under its batch id, so replays are idempotent."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.sources.merge_table import MergeTable, latest_per_key
from gaugeworks.workspace import materialize, set_conf_defaults

Transform = Callable[[DataFrame], DataFrame]

# Use RocksDB because streams keep every id they have seen in state, which outgrows the heap.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the rows as they are (the identity transform)."""
    return rows


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes every micro-batch to tables under ``folder``, each with its own transform.

    Rows are upserted if ``keys`` are given, either shared or per table, and appended otherwise. ``prepare`` runs once
    per batch, before the per-table transforms. ``views`` are applied to a table's stored rows on read.
    """

    rows: DataFrame
    folder: str
    tables: Mapping[str, Transform]
    keys: Sequence[str] | Mapping[str, Sequence[str]] = ()
    prepare: Transform = unchanged
    views: Mapping[str, Transform] = field(default_factory=dict)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. ``every`` is the trigger interval; without it, the query stops once caught up."""
        set_conf_defaults(self.rows.sparkSession, _ROCKSDB_STATE_STORE_SETTINGS)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.rows.writeStream.outputMode("update" if self.keys else "append")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> "StreamJob":
        """Process all data that has arrived since the last run, blocking until done."""
        self.start().awaitTermination()
        return self

    def read(self, name: str) -> DataFrame:
        """Return the current rows of the named table."""
        table = self._table(name)
        view = self.views.get(name, unchanged)
        if table.is_empty():
            return view(
                self.tables[name](
                    self.prepare(table.spark.createDataFrame([], self.rows.schema))
                )
            )
        return view(table.read())

    def _table(self, name: str) -> MergeTable:
        keys = self.keys[name] if isinstance(self.keys, Mapping) else self.keys
        merge_fn = latest_per_key(keys) if keys else None
        return MergeTable(self.rows.sparkSession, f"{self.folder}/{name}", merge_fn)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = (
            materialize(self.prepare(batch_df))
            if len(self.tables) > 1
            else self.prepare(batch_df)
        )
        merged = [
            self._table(name).merge(str(batch_id), transform(prepared_df))
            for name, transform in self.tables.items()
        ]
        if not any(merged):
            # A replayed batch must still be fully consumed, or the streaming state would not be committed.
            prepared_df.write.format("noop").mode("append").save()
