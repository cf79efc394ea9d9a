"""Streaming folder ingestion that processes every file, regardless of its name, size or modification time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gaugeworks.operators.joins import shuffle_join
from gaugeworks.sources.merge_table import MergeTable
from gaugeworks.streaming.sinks import StreamJob
from gaugeworks.workspace import materialize_with_metrics


@dataclass(frozen=True)
class FolderJob(StreamJob):
    """A job that processes each file version exactly once. ``rows`` must be a streaming ``list_folder``.

    New files are recorded in a ledger (a write-ahead log) as a batch numbered by ``lot_no`` before the output tables
    are written. A restart therefore resumes the same batch, even if the folder has since changed. A file whose size or
    modification time changes, such as one listed while still being written, is reprocessed in a later batch.
    """

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger = MergeTable(batch_df.sparkSession, f"{self.folder}/ledger")
        last_lot_no = 0
        if not ledger.is_empty():
            [last_lot_no] = ledger.read().agg(F.max("lot_no")).first()
            self._finish(ledger, last_lot_no)
            batch_df = shuffle_join(
                batch_df, ledger.read(), batch_df.columns, "left_anti"
            )
        new_files_df, new_file_count = materialize_with_metrics(batch_df, count("*"))
        if new_file_count:
            ledger.merge(
                str(last_lot_no + 1),
                new_files_df.withColumn("lot_no", lit(last_lot_no + 1)),
            )
            self._finish(ledger, last_lot_no + 1)

    def _finish(self, ledger: MergeTable, lot_no: int) -> None:
        if not all(self._table(name).has(str(lot_no)) for name in self.tables):
            super()._store(
                ledger.read().filter(col("lot_no") == lot_no).drop("lot_no"), lot_no
            )
