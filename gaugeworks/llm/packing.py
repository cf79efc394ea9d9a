"""Sequence packing: concatenate the tokens of all documents and split the stream into fixed-length sequences.

Documents are tokenized map-side and materialized once. Prefix sums over per-partition token counts give each document
its global offset, so splitting does not shuffle tokens. Only the last sequence can need padding.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from gaugeworks.llm.corpus import BATCH_BYTES, map_chunks, cache_per_worker
from gaugeworks.llm.offsets import with_chunk_offset
from gaugeworks.llm.tokens import ID_BYTES, TextEncoder, vocabulary_path
from gaugeworks.llm.words import boundaries, flatten_bytes
from gaugeworks.operators.batches import map_batches
from gaugeworks.workspace import write_intermediate

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return vocabulary_path("byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = SEQUENCE_LENGTH,
    eod_id: int = END_OF_DOCUMENT_ID,
    special_as_text: bool = False,
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens, returning one row per document piece.

    Each document is encoded as its token ids followed by ``eod_id``, for a total of ``doc_tokens``. A piece holds
    ``length`` tokens from position ``start`` as little-endian 32-bit ``ids``, and is placed at ``offset`` in sequence
    ``sequence_id``. Documents are packed in input order, so sort or shuffle ``docs`` first to control it. Special
    token strings in the text are encoded as special tokens unless ``special_as_text`` is set.

    Null or empty text yields only ``eod_id``, and long text spans as many sequences as needed. Rows with null or
    duplicate ids are still packed. Empty input produces empty output. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text("utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, TextEncoder, tokenizer_json, special_as_text
    )
    eod_bytes = eod_id.to_bytes(ID_BYTES, "little")

    def tokenize(chunk: pa.RecordBatch) -> list:
        ids = pc.binary_join_element_wise(
            get_encoder().encode(chunk["text"]), eod_bytes, b""
        )
        token_counts = pc.binary_length(ids).to_numpy() // ID_BYTES
        return [chunk["doc_id"], ids, token_counts, boundaries(token_counts)[:-1]]

    schema = "doc_id bigint, ids binary, doc_tokens bigint, offset_in_chunk bigint"
    tokens = write_intermediate(
        map_chunks(docs.select("doc_id", "text"), tokenize, schema, BATCH_BYTES),
        "tokens",
    )

    doc_start = col("chunk_offset") + col("offset_in_chunk")
    tokens_with_offsets = with_chunk_offset(tokens, col("doc_tokens")).withColumn(
        "first", doc_start
    )
    sequence_ids = expr(
        f"sequence(first DIV {length}, (first + doc_tokens - 1) DIV {length})"
    )
    sequence_start = col("sequence_id") * length
    piece_start = greatest(doc_start, sequence_start)
    piece_length = (
        least(doc_start + col("doc_tokens"), sequence_start + length) - piece_start
    )
    return tokens_with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (piece_start - doc_start).alias("start"),
        piece_length.alias("length"),
        substring(
            "ids", (piece_start - doc_start) * ID_BYTES + 1, piece_length * ID_BYTES
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into training rows with ``sequence_id``, ``n_tokens``, piece ``boundaries`` and ``input_ids``.

    A short sequence is padded to ``length`` unless its own length is a power of two. ``pieces`` must be the output of
    :func:`pack_documents` with no duplicate pieces; document ids may be null or duplicated. Empty input produces
    empty output. Other columns are ignored.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    grouped = grouped.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
        col("pieces.ids").alias("ids"),
    )

    def unpack_ids(batch: pa.RecordBatch) -> list:
        id_buffer, byte_offsets = flatten_bytes(pc.binary_join(batch["ids"], b""))
        return [
            pa.ListArray.from_arrays(
                byte_offsets // ID_BYTES, np.frombuffer(id_buffer, "<i4")
            )
        ]

    sequences = map_batches(
        grouped,
        unpack_ids,
        "input_ids array<int>",
        ["sequence_id", "n_tokens", "boundaries"],
    )
    pad_length = (
        when(bit_count("n_tokens") > 1, length - col("n_tokens"))
        .otherwise(0)
        .cast("int")
    )
    return sequences.withColumn(
        "input_ids", concat("input_ids", array_repeat(lit(pad_id), pad_length))
    )
