"""Idempotent appends and upserts on plain Parquet directories."""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from gaugeworks.sources.storage import (
    exists,
    literal,
    write_bytes_atomic,
    read_bytes,
    write_bytes,
)

VERSION = "_version"


def latest_per_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps only the latest row for each key."""

    def deduplicate(rows: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*keys).orderBy(desc(VERSION))
        )
        return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    return deduplicate


@dataclass(frozen=True)
class MergeTable:
    """A single-writer, merge-on-read table that stores each named commit in its own directory.

    ``fold`` merges rows with the same key at read time; without it, the table is append-only. Each commit is a
    numbered transaction log entry that records the active directories, so no directory listing is needed and
    interrupted writes are never visible. Every ``compact_after`` directories in a tier are compacted into one in
    the next tier, so the active directory count and write amplification grow logarithmically with the number of
    commits. Files are never deleted.
    """

    spark: SparkSession
    path: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int = 16

    def note(self, name: str) -> dict | None:
        """Return the metadata stored with the named commit, or None if there is no such commit."""
        if not exists(self.spark, self._claim(name)):
            return None
        entry = self._entry(int(read_bytes(self.spark, self._claim(name)) or 0))
        return entry["note"] if entry["name"] == name else None

    def has(self, name: str) -> bool:
        """Return whether a commit with this name exists."""
        return self.note(name) is not None

    def is_empty(self) -> bool:
        """Return whether the table has no commits."""
        return not exists(self.spark, self._log(1))

    def version(self) -> int:
        """Return the current version, which increases with every commit and can be used to detect stale copies."""
        return self._head()["version"]

    def merge(self, name: str, rows: DataFrame, **note: object) -> bool:
        """Merge a batch with at most one row per key. Skip it and return False if ``name`` is already committed."""
        if self.has(name):
            return False
        head = self._commit(self._head(), rows, name=name, note=note)
        while (
            len(head["live"]) >= self.compact_after
            and head["live"][-self.compact_after][1] == head["live"][-1][1]
        ):
            head = self._commit(
                head, self._rows(head, self.compact_after), self.compact_after
            )
        return True

    def compact(self) -> None:
        """Compact all active directories into one to avoid merging at read time."""
        head = self._head()
        if len(head["live"]) > 1:
            self._commit(head, self._rows(head, len(head["live"])), len(head["live"]))

    def read(self) -> DataFrame:
        """Read the latest committed snapshot of the table."""
        head = self._head()
        if not head["live"]:
            raise FileNotFoundError(f"Nothing has been merged into {self.path}")
        return self._rows(head, len(head["live"]))

    def _log(self, version: int) -> str:
        return f"{self.path}/log/{version:09d}.json"

    def _claim(self, name: str) -> str:
        """Return the path of the file that maps a commit name to its log version."""
        return f"{self.path}/names/change-{quote(name, safe='')}"

    def _entry(self, version: int) -> dict:
        if not exists(self.spark, self._log(version)):
            return {"version": 0, "name": None, "live": [], "fields": []}
        return json.loads(read_bytes(self.spark, self._log(version)))

    def _head(self) -> dict:
        """Find the latest log entry using exponential search."""
        version, stride = 0, 1
        while stride:
            found = exists(self.spark, self._log(version + stride))
            version, stride = (
                (version + stride, 2 * stride) if found else (version, stride // 2)
            )
        return self._entry(version)

    def _rows(self, head: dict, num_latest_dirs: int) -> DataFrame:
        schema = StructType.fromJson({"fields": head["fields"]}).add(VERSION, "integer")
        paths = (
            literal(f"{self.path}/{data_dir}")
            for data_dir, _ in head["live"][-num_latest_dirs:]
        )
        rows = self.spark.read.schema(schema).parquet(*paths)
        return (self.fold(rows) if self.fold and num_latest_dirs > 1 else rows).drop(
            VERSION
        )

    def _commit(
        self,
        head: dict,
        rows: DataFrame,
        num_replaced: int = 0,
        name: str | None = None,
        note: dict | None = None,
    ) -> dict:
        """Commit ``rows`` to a new directory and return the new log entry.

        The directory supersedes the latest ``num_replaced`` directories, if any, and is placed one tier above them.
        """
        version = head["version"] + 1
        data_dir = f"{version:09d}-{uuid.uuid4().hex}"
        num_retained = len(head["live"]) - num_replaced
        rows.withColumn(VERSION, lit(version)).write.parquet(f"{self.path}/{data_dir}")
        fields = {
            field["name"]: field
            for field in [*head["fields"], *rows.schema.jsonValue()["fields"]]
        }
        active = [
            *head["live"][:num_retained],
            (data_dir, head["live"][num_retained][1] + 1 if num_replaced else 0),
        ]
        entry = {
            "version": version,
            "name": name,
            "note": note,
            "live": active,
            "fields": list(fields.values()),
        }
        if name is not None:
            write_bytes(self.spark, self._claim(name), str(version).encode())
        write_bytes_atomic(self.spark, self._log(version), json.dumps(entry).encode())
        return entry
