"""Store a tokenized corpus as binary shards with random access to individual tokens.

A single shuffle sorts the documents. Each task then tokenizes its range partition and writes it as *shards* of
directly addressable codes, so token ids never pass through the JVM. A Parquet manifest lists the shards and their
global token offsets. The manifest is written last and each task attempt uses unique file names, so orphaned files
from failed tasks are never read.

Shard layout (little-endian): ``MAGIC_BYTES``, then 8-byte integers for the document count, the number of leading
null document ids, all document ids, and the documents' token offsets. The encoded tokens follow.
"""

import functools
import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from gaugeworks.llm.addressable_codes import (
    DirectlyAddressableCodes,
    RangeReader,
    encode,
    read_longs,
)
from gaugeworks.llm.corpus import BATCH_BYTES, cache_per_worker, flat_map_chunks
from gaugeworks.llm.packing import default_tokenizer_file
from gaugeworks.llm.tokens import ID_BYTES, TextEncoder, flatten_token_ids
from gaugeworks.llm.words import binary_array, split_ranges_by_weight
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.ranking import running_sums
from gaugeworks.sources.storage import (
    resolve_arrow_path,
    literal,
    qualify_path,
    write_table,
)
from gaugeworks.workspace import materialize, get_shuffle_partitions

MAGIC_BYTES = b"TOKDAC01"
END_OF_DOCUMENT_ID = 0
SHARD_TOKENS = 8 << 20

_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_TOKEN_BATCH_SIZE = 1 << 18
_READ_BUFFER_BYTES = 1 << 20
# Bucket size for matching token offsets to shards with an equi-join.
_STRETCH_TOKENS = 1 << 22
_STARTS_PER_TASK = 1 << 20


class Shard:
    """Reader for one shard file, exposing its ``doc_ids``, their token offsets (``bounds``) and the ``tokens``."""

    def __init__(self, read_range: RangeReader):
        if read_range(0, len(MAGIC_BYTES)) != MAGIC_BYTES:
            raise ValueError("This is not a shard of token ids")
        self._read = read_range
        self._n_docs, self._n_without_id = read_longs(
            read_range, len(MAGIC_BYTES), 2
        ).tolist()
        self._ids_at = len(MAGIC_BYTES) + 16
        self.tokens = DirectlyAddressableCodes(
            read_range, self._ids_at + 8 * (2 * self._n_docs + 1)
        )

    def doc_ids(self) -> pa.Array:
        """Return the document ids in storage order."""
        ids = read_longs(self._read, self._ids_at, self._n_docs)
        return pa.array(ids, mask=np.arange(self._n_docs) < self._n_without_id)

    def bounds(self) -> np.ndarray:
        """Return each document's starting token offset, followed by the end offset of the last document."""
        return read_longs(self._read, self._ids_at + 8 * self._n_docs, self._n_docs + 1)

    def documents(
        self, base_offset: int = 0, requested_ids: pa.Array | None = None
    ) -> Iterator[list]:
        """Yield batches of document ids, start offsets, token counts and packed token ids.

        Start offsets are shifted by ``base_offset``. If ``requested_ids`` is given, only those documents are read.
        """
        doc_ids, offsets = self.doc_ids(), self.bounds()
        mask = (
            np.ones(self._n_docs, bool)
            if requested_ids is None
            else pc.is_in(doc_ids, requested_ids).to_numpy(False)
        )
        for low, high in np.flatnonzero(
            np.diff(mask, prepend=False, append=False)
        ).reshape(-1, 2):
            for start, end in split_ranges_by_weight(
                np.diff(offsets[low : high + 1]), _TOKEN_BATCH_SIZE
            ):
                batch_offsets = offsets[low + start : low + end + 1]
                ids = binary_array(
                    self.tokens.between(batch_offsets[0], batch_offsets[-1]),
                    batch_offsets - batch_offsets[0],
                )
                yield [
                    doc_ids[low + start : low + end],
                    base_offset + batch_offsets[:-1],
                    np.diff(batch_offsets),
                    ids,
                ]


@contextmanager
def open_shard(uri: str) -> Iterator[Shard]:
    """Open a shard by its full URI. Does not require Spark, so it can be called from a training loop."""
    file_system, path = resolve_arrow_path(uri)
    with file_system.open_input_file(path) as file:

        def read_range(offset: int, size: int) -> bytes:
            if len(data := file.read_at(size, offset)) < size:
                raise EOFError(f"{uri} is cut short")
            return data

        yield Shard(read_range)


def _checksum(chunks: Iterable[bytes]) -> int:
    return functools.reduce(lambda crc, chunk: zlib.crc32(chunk, crc), chunks, 0)


def _verify_shard(folder: str, entry: dict) -> str:
    file_system, path = resolve_arrow_path(f"{folder}/{entry['file']}")
    if (size := file_system.get_file_info(path).size) != entry["n_bytes"]:
        return "missing" if size is None else "damaged"
    with file_system.open_input_stream(path, compression=None) as file:
        return (
            "intact"
            if _checksum(iter(lambda: file.read(_READ_BUFFER_BYTES), b""))
            == entry["crc32"]
            else "damaged"
        )


def _write_shard(
    folder: str, name: str, documents: pa.RecordBatch
) -> tuple[int, int, int]:
    """Write ``doc_id`` and packed ``ids`` rows to a shard and return its token count, byte size and checksum."""
    doc_ids, (token_ids, offsets) = documents["doc_id"], flatten_token_ids(
        documents["ids"]
    )
    header = np.concatenate(
        [[len(doc_ids), doc_ids.null_count], doc_ids.fill_null(0), offsets]
    ).astype("<i8")
    sections = MAGIC_BYTES, header.tobytes(), encode(token_ids)
    file_system, path = resolve_arrow_path(f"{folder}/{name}")
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(path, compression=None) as file:
        return len(token_ids), sum(map(file.write, sections)), _checksum(sections)


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per shard, flushing after the first document that brings it to ``shard_tokens`` or more."""
    buffer, remaining_tokens = [], shard_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(
                pc.binary_length(batch["ids"]).to_numpy() // ID_BYTES
            )
            n_docs = min(
                np.searchsorted(cumulative_tokens, remaining_tokens) + 1, len(batch)
            )
            buffer.append(batch[:n_docs])
            batch = batch[n_docs:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_docs - 1]
            if remaining_tokens <= 0:
                shard = pa.concat_batches(buffer)
                buffer = []
                remaining_tokens = shard_tokens
                yield shard
    if buffer:
        yield pa.concat_batches(buffer)


@dataclass(frozen=True)
class TokenStore:
    """A set of token shards under ``folder``, indexed by ``manifest``.

    The manifest has one row per shard with ``shard_no``, ``file``, ``first_doc_id``, ``last_doc_id``, ``n_docs``,
    ``n_tokens``, ``n_bytes``, ``crc32`` and ``start`` (the total token count of all preceding shards).
    """

    folder: str
    manifest: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open a store written by :func:`write_token_store`."""
        return cls(
            qualify_path(spark, folder),
            spark.read.parquet(literal(f"{folder}/manifest")),
        )

    def _dealt_shards(self, *columns: str) -> DataFrame:
        n_partitions = get_shuffle_partitions(self.manifest.sparkSession)
        return self.manifest.repartitionById(
            n_partitions, expr(f"int(shard_no % {n_partitions})")
        ).select(*columns)

    def documents(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed ``ids``."""
        folder = self.folder

        def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_shard(f"{folder}/{entry['file']}") as shard:
                    yield from shard.documents(entry["start"])

        return flat_map_chunks(
            self._dealt_shards("file", "start"), read_documents, _DOCUMENT_SCHEMA
        )

    def lookup(self, requests: DataFrame) -> DataFrame:
        """Return the :meth:`documents` whose ``doc_id`` is in ``requests``, reading only their tokens.

        Requested ids are deduplicated, and null or unknown ids produce no rows. All documents with a matching id are
        returned, even if they span multiple shards. Other columns are ignored.
        """
        folder = self.folder

        def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                by_shard = pa.table(batch).group_by(
                    ["file", "start"], use_threads=False
                )
                for entry in by_shard.aggregate([("doc_id", "list")]).to_pylist():
                    with open_shard(f"{folder}/{entry['file']}") as shard:
                        yield from shard.documents(
                            entry["start"], pa.array(entry["doc_id_list"], pa.int64())
                        )

        # Sweep line: sort the requested ids together with each shard's first and last id, then match each id to the
        # shards whose range has started but not yet ended.
        events = (
            self.manifest.selectExpr("first_doc_id AS doc_id", "-1 AS edge", "shard_no")
            .union(
                requests.selectExpr("bigint(doc_id) AS id", "0", "NULL")
                .filter("id IS NOT NULL")
                .distinct()
            )
            .union(self.manifest.selectExpr("last_doc_id", "1", "shard_no"))
        )
        boundary_flags = {
            "begun": expr("int(edge < 0)"),
            "ended": expr("int(edge > 0)"),
        }
        running_counts = running_sums(
            materialize(events), ["doc_id", "edge", "shard_no"], boundary_flags
        )
        candidate_shards = expr("explode(sequence(ended, begun - 1)) AS shard_no")
        doc_shards = running_counts.filter("edge = 0 AND ended < begun").select(
            "doc_id", candidate_shards
        )
        shard_reads = join_lookup(
            doc_shards, self.manifest.select("shard_no", "file", "start"), ["shard_no"]
        )
        partitioned = shard_reads.repartitionByRange(
            get_shuffle_partitions(shard_reads.sparkSession), "shard_no", "doc_id"
        )
        return flat_map_chunks(
            partitioned.sortWithinPartitions("shard_no", "doc_id"),
            read_documents,
            _DOCUMENT_SCHEMA,
        )

    def verify(self) -> DataFrame:
        """Validate each shard's size and checksum against the manifest.

        Returns ``shard_no``, ``file`` and ``status`` ('intact', 'missing' or 'damaged'). Range reads cannot detect
        bit flips, so run this after copying a store.
        """
        folder = self.folder

        def verify_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                yield [
                    batch["shard_no"],
                    batch["file"],
                    [_verify_shard(folder, entry) for entry in batch.to_pylist()],
                ]

        shards = self._dealt_shards("shard_no", "file", "n_bytes", "crc32")
        return flat_map_chunks(
            shards, verify_shards, "shard_no bigint, file string, status string"
        )

    def spans(self, requests: DataFrame) -> DataFrame:
        """Return ``input_ids`` for each distinct ``start`` and ``length`` in ``requests``, e.g. training windows.

        Only the bytes of the requested tokens are read. Spans may cross document and shard boundaries and are
        truncated at the end of the token stream. Spans that are null, empty or start out of range produce no rows.
        """
        folder = self.folder

        def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                for start, end in split_ranges_by_weight(
                    batch["length"].to_numpy(), _TOKEN_BATCH_SIZE
                ):
                    sub_batch, ids = batch[start:end], []
                    for file, rows in itertools.groupby(
                        sub_batch.to_pylist(), lambda row: row["file"]
                    ):
                        with open_shard(f"{folder}/{file}") as shard:
                            ids += [
                                shard.tokens.between(row["low"], row["high"]).view(
                                    "<i4"
                                )
                                for row in rows
                            ]
                    yield [
                        sub_batch["start"],
                        sub_batch["length"],
                        sub_batch["shard_no"],
                        ids,
                    ]

        def explode_buckets(start: str, length: str) -> str:
            return f"explode(sequence({start} DIV {_STRETCH_TOKENS}, ({start} + {length} - 1) DIV {_STRETCH_TOKENS}))"

        valid_spans = (
            requests.selectExpr("bigint(start)", "bigint(length)")
            .filter("start >= 0 AND length > 0")
            .distinct()
        )
        shards = self.manifest.selectExpr(
            "shard_no",
            "file",
            "start AS base",
            "n_tokens",
            f"{explode_buckets('start', 'n_tokens')} AS stretch",
        )
        shard_reads = (
            join_lookup(
                valid_spans.selectExpr(
                    "*", f"{explode_buckets('start', 'length')} AS stretch"
                ),
                shards,
                ["stretch"],
            )
            .selectExpr(
                "*",
                "greatest(start - base, 0) AS low",
                "least(start + length - base, n_tokens) AS high",
            )
            .filter(f"low < high AND stretch = (base + low) DIV {_STRETCH_TOKENS}")
        )
        # Partition by start offset as well as shard, so reads of a hot shard are spread across tasks.
        partitioned = shard_reads.repartition(
            get_shuffle_partitions(shard_reads.sparkSession),
            "shard_no",
            expr(f"low DIV {_STARTS_PER_TASK}"),
        )
        schema = "start bigint, length bigint, shard_no bigint, ids array<int>"
        fragments = flat_map_chunks(
            partitioned.sortWithinPartitions("shard_no", "low"), read_spans, schema
        )
        sorted_fragments = sort_array(collect_list(struct("shard_no", "ids")))
        return fragments.groupBy("start", "length").agg(
            flatten(sorted_fragments.ids).alias("input_ids")
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    eos_token_id: int = END_OF_DOCUMENT_ID,
    special_as_text: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize the documents and write them in ascending ``doc_id`` order, appending ``eos_token_id`` to each.

    Each shard holds whole documents, up to roughly ``shard_tokens`` tokens. Special token strings in the text are
    encoded as special tokens unless ``special_as_text`` is set. A rerun overwrites the manifest but does not delete
    existing shards.

    Null or empty text is stored as just ``eos_token_id``, and a very long document produces an oversized shard.
    Every row is written: null ids sort first, and duplicate ids are ordered deterministically by a hash of the text.
    Empty input produces a store with no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text("utf-8")
    get_encoder = cache_per_worker(spark, TextEncoder, tokenizer_json, special_as_text)
    root = qualify_path(spark, folder)
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = pc.binary_join_element_wise(
            get_encoder().encode(batch["text"]), eos_bytes, b""
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        for shard_idx, shard in enumerate(
            _rebatch_into_shards(map(tokenize, batches), shard_tokens)
        ):
            file = f"shards/{partition_id:08d}-{shard_idx:08d}-{attempt_id}.dac"
            doc_ids = shard["doc_id"]
            entry = (
                file,
                doc_ids[0].as_py(),
                doc_ids[-1].as_py(),
                len(shard),
                *_write_shard(root, file, shard),
            )
            yield [[value] for value in entry]

    # Salt with the source partition id so that even heavily duplicated rows are spread across tasks.
    salted_docs = docs.select(
        "doc_id",
        xxhash64("text").alias("tie"),
        spark_partition_id().alias("origin"),
        "text",
    )
    sorted_docs = salted_docs.repartitionByRange(
        "doc_id", "tie", "origin"
    ).sortWithinPartitions("doc_id", "tie")
    schema = (
        "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, n_bytes bigint, "
        "crc32 bigint"
    )
    shards = materialize(
        flat_map_chunks(
            sorted_docs.select("doc_id", "text"), write_shards, schema, BATCH_BYTES
        )
    )
    running_totals = running_sums(
        shards, ["file"], {"shards": lit(1), "tokens": col("n_tokens")}
    )
    manifest = running_totals.selectExpr(
        "shards - 1 AS shard_no", *shards.columns, "tokens - n_tokens AS start"
    )
    return TokenStore(root, write_table(manifest, f"{folder}/manifest"))
