"""Chat formatting by prefix-target expansion: one example per assistant turn, with only that reply trainable.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. In the text, ``<|`` is escaped as ``<\\|``, and an
extra backslash is added wherever only backslashes separate the two characters. This prevents control token
injection and leaves all other text unchanged. Roles are percent-encoded.

Turns are grouped into blocks so that no task has to hold a whole conversation. An example has one row (a *part*)
per block it spans, which is a single row for all but very long conversations.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.operators.joins import shuffle_join
from gaugeworks.operators.ranking import running_sums
from gaugeworks.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"

_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    """Escape the text so that it contains no ``<|``."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the original ``role`` and ``text`` of each turn."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def _build_turn_blocks(conversations: DataFrame, turns_per_block: int) -> DataFrame:
    """Group turns into blocks, each with its formatted ``text`` and ``targets`` (the turns that end an example)."""
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    formatted = concat(header, escape(col("text")), lit(TURN_END))
    numbered_turns = running_sums(
        conversations.select("conv_id", "turn", role, text),
        [col("turn").asc_nulls_last(), "role", "text"],
        {"turns": lit(1), "end": length(formatted).cast("long")},
        ["conv_id"],
    )
    start = col("end") - length(formatted)
    trainable = col("role") == ASSISTANT
    is_last = expr("turns = turns_total")
    target = struct(
        (col("turns") - 1).alias("example_no"),
        trainable.alias("trainable"),
        is_last.alias("is_last"),
        (start + length(header)).alias("reply_start"),
        "end",
    )
    return numbered_turns.groupBy(
        "conv_id", expr(f"(turns - 1) DIV {turns_per_block}").alias("block")
    ).agg(
        F.max(expr(f"(turns_total - 1) DIV {turns_per_block}")).alias("last_block"),
        F.min(start).alias("start"),
        array_join(
            sort_array(collect_list(struct("turns", formatted.alias("text")))).text, ""
        ).alias("text"),
        collect_list(when(trainable | is_last, target)).alias("targets"),
    )


def expand_examples(conversations: DataFrame, turns_per_block: int = 128) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example contains all turns through the zero-based ``example_no``. To reconstruct it, concatenate ``text`` in
    ``part_no`` order. Its last part has the loss mask, the code point range ``[loss_start, loss_end)``, which
    covers the reply without its delimiters. ``is_last`` marks the example containing all turns. If the final turn
    is not an assistant reply, that example is kept only to avoid data loss and is not ``trainable``.

    Null roles and texts become empty strings, and texts are not truncated. Null turns sort last, ties are broken by
    role and then text, and duplicate rows are separate turns. Rows with a null ``conv_id`` form one conversation.
    Empty input gives no examples. Other columns are ignored.
    """
    blocks = materialize(_build_turn_blocks(conversations, turns_per_block))
    example_columns = ["conv_id", "example_no", "trainable", "is_last"]
    part_length = col("end") - col("start")
    final_parts = blocks.select("*", inline("targets")).select(
        *example_columns,
        col("block").alias("part_no"),
        left("text", part_length).alias("text"),
        when(col("trainable"), col("reply_start") - col("start")).alias("loss_start"),
        when(col("trainable"), part_length - len(TURN_END)).alias("loss_end"),
    )
    # Replicate each block once per later block so that join keys are unique on both sides.
    prefix_blocks = blocks.where("block < last_block").selectExpr(
        "conv_id",
        "block AS part_no",
        "text",
        "explode(sequence(block + 1, last_block)) AS needed_by",
    )
    target_blocks = blocks.where("block > 0").selectExpr(
        "conv_id",
        "block AS needed_by",
        "targets",
        "explode(sequence(0, block - 1)) AS part_no",
    )
    prefix_parts = shuffle_join(
        target_blocks, prefix_blocks, ["conv_id", "needed_by", "part_no"]
    ).select("*", inline("targets"))
    return final_parts.unionByName(
        prefix_parts.select(*example_columns, "part_no", "text"),
        allowMissingColumns=True,
    )


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute digests of each conversation's examples, for comparison with the source or another run.

    ``n_turns`` and ``turns_sha256`` cover each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under all loss masks, in order. ``formatted_chars`` is the total
    length of all examples. SHA-256 is sequential, so a conversation's parts are streamed through a single task.
    """
    turns = when(col("is_last"), parse_turns(col("text")))
    transcript = array_join(
        transform(
            "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
        ),
        "",
    )
    reply = unescape(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )
    parts = (
        examples.where("is_last OR loss_start IS NOT NULL")
        .withColumn("turns", turns)
        .select(
            "conv_id", "example_no", "part_no", array_size("turns"), transcript, reply
        )
        .toDF("conv_id", "example_no", "part_no", "n_turns", "transcript", "reply")
    )
    schema = StructType.fromDDL(
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string"
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_conversation(conv_id: int | None, rows: Iterator[dict]) -> dict:
        n_turns = 0
        loss_chars = 0
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for row in rows:
            n_turns = n_turns + (row["n_turns"] or 0)
            loss_chars = loss_chars + len(row["reply"] or "")
            turns_hash.update((row["transcript"] or "").encode())
            loss_hash.update((row["reply"] or "").encode())
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
        )
        return dict(zip(arrow_schema.names, values))

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for digests in batched(
            (
                hash_conversation(*group)
                for group in groupby(rows, itemgetter("conv_id"))
            ),
            10_000,
        ):
            yield pa.RecordBatch.from_pylist(list(digests), arrow_schema)

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "example_no", "part_no"
    )
    char_counts = examples.groupBy("conv_id").agg(
        F.sum(length("text")).alias("formatted_chars")
    )
    return shuffle_join(
        sorted_parts.mapInArrow(hash_partition, schema), char_counts, ["conv_id"]
    )
