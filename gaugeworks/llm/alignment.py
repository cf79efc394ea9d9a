"""Align tokens between two tokenizers, for example to distil a model into one with a different vocabulary.

A is a byte-level BPE tokenizer and B is a SentencePiece model. Each text is aligned within its input partition.
Corpus-wide counts of linked id pairs then map one vocabulary to the other and measure how typical each text's links
are. Counting shuffles neither the texts nor their token id arrays.
"""

from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from gaugeworks.llm.corpus import map_chunks, cache_per_worker
from gaugeworks.llm.packing import default_tokenizer_file
from gaugeworks.llm.shared_cuts import leaf_groups, overlapping_tokens
from gaugeworks.llm.tokens import (
    PiecewiseEncoder,
    SentencePieceEncoder,
    TextEncoder,
    flatten_token_ids,
    vocabulary_path,
)
from gaugeworks.llm.words import boundaries
from gaugeworks.operators.joins import unique_column_name
from gaugeworks.workspace import (
    get_broadcast_threshold_bytes,
    materialize_with_metrics,
    write_intermediate,
)

# An id pair is packed into one integer, with B's id in the low ID_BITS bits and A's id above it.
ID_BITS = 20

_PAIR_ROW_BYTES = 32

# Delimiters after an id in ``groups``: next id from the same tokenizer, start of B's ids, next group, end of text.
_MARKS = (",", "|", ";", "")

_ALIGNMENT_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, a_ids array<int>, b_ids array<int>, "
    "a_sizes array<int>, b_sizes array<int>, groups string, pairs array<bigint>, pair_links array<int>"
)


class _Tokens(NamedTuple):
    """One tokenizer's output for a chunk: flattened ids, each text's offset into them, and token byte offsets."""

    ids: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, encoder: PiecewiseEncoder, encoded: pa.Array) -> "_Tokens":
        ids, text_offsets = flatten_token_ids(encoded)
        return cls(ids.view("<i4"), text_offsets, boundaries(encoder.token_sizes[ids]))


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, values)


def _decode_to_bytes(encoder: PiecewiseEncoder, encoded: pa.Array) -> pa.Array:
    ids, text_offsets = flatten_token_ids(encoded)
    return pc.binary_join(
        _to_list_array(text_offsets, encoder.token_bytes.take(ids)), b""
    )


class _Aligner:
    """Aligns chunks of text using both tokenizers. Cached per worker."""

    def __init__(self, a_definition: str, b_model: bytes):
        self.encoders = TextEncoder(
            a_definition, special_as_text=True
        ), SentencePieceEncoder(b_model)
        vocab_size = max(len(encoder.token_bytes) for encoder in self.encoders)
        if vocab_size > 1 << ID_BITS:
            raise ValueError(
                f"A vocabulary may have {1 << ID_BITS} ids, not {vocab_size}"
            )
        self.marked_ids = pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in range(vocab_size)
                for delimiter in _MARKS
            ]
        )

    def tokenize(self, texts: pa.Array) -> list[_Tokens]:
        """Tokenize with A and B. A text gets no tokens unless it round-trips byte for byte through both."""
        prefixed = pc.binary_replace_slice(texts.fill_null(""), 0, 0, " ")
        encodings = [
            (encoder, encoder.encode(inputs))
            for encoder, inputs in zip(self.encoders, (prefixed, texts))
        ]
        is_lossless = pc.and_(
            *(
                pc.equal(_decode_to_bytes(*encoding), prefixed.cast(pa.binary()))
                for encoding in encodings
            )
        )
        return [
            _Tokens.of(encoder, pc.if_else(is_lossless, encoded, b""))
            for encoder, encoded in encodings
        ]

    def written_groups(
        self, a: _Tokens, b: _Tokens, a_groups: np.ndarray, b_groups: np.ndarray
    ) -> pa.Array:
        """Format each text's alignment groups as ``a1,a2|b1;a3|b2,b3``."""
        sizes = np.column_stack([np.diff(a_groups), np.diff(b_groups)]).ravel()
        is_b = np.repeat(np.arange(len(sizes)) & 1 == 1, sizes)
        lookup_indices = np.empty(len(is_b), np.int32)
        text_offsets = a.texts + b.texts
        lookup_indices[np.flatnonzero(~is_b)], lookup_indices[np.flatnonzero(is_b)] = (
            a.ids * len(_MARKS),
            b.ids * len(_MARKS),
        )
        lookup_indices[a_groups[1:] + b_groups[:-1] - 1] += _MARKS.index("|")
        lookup_indices[a_groups[1:] + b_groups[1:] - 1] += _MARKS.index(";")
        lookup_indices[np.unique(text_offsets)[1:] - 1] += _MARKS.index(
            ""
        ) - _MARKS.index(";")
        return pc.binary_join(
            _to_list_array(text_offsets, self.marked_ids.take(lookup_indices)), ""
        )

    def __call__(self, chunk: pa.RecordBatch) -> list:
        a, b = self.tokenize(chunk["text"])
        groups = leaf_groups(a.bounds, b.bounds, a.texts, b.texts)
        text_group_offsets = np.searchsorted(groups[0], a.texts)

        a_linked, b_linked = overlapping_tokens(a.bounds, b.bounds, *groups)
        text_indices = np.repeat(np.arange(len(chunk)), np.diff(a.texts))
        keys, link_counts = np.unique(
            (text_indices << ID_BITS | a.ids)[a_linked] << ID_BITS | b.ids[b_linked],
            return_counts=True,
        )
        text_pair_offsets = np.searchsorted(
            keys, np.arange(len(chunk) + 1) << 2 * ID_BITS
        )
        return [
            chunk["doc_id"],
            *map(
                np.diff,
                (
                    a.texts,
                    b.texts,
                    text_group_offsets,
                    boundaries(link_counts)[text_pair_offsets],
                ),
            ),
            *(_to_list_array(tokens.texts, tokens.ids) for tokens in (a, b)),
            *(
                _to_list_array(text_group_offsets, np.diff(offsets).astype(np.int32))
                for offsets in groups
            ),
            self.written_groups(a, b, *groups),
            _to_list_array(text_pair_offsets, keys & (1 << 2 * ID_BITS) - 1),
            _to_list_array(text_pair_offsets, link_counts.astype(np.int32)),
        ]


def align_tokens(
    docs: DataFrame, a_file: str | None = None, b_file: str | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, its tokens under both tokenizers, and their alignment.

    A encodes the text with a leading space; B adds that space itself. Special token strings are treated as
    plain text. Token boundaries shared by both split ``a_ids`` and ``b_ids`` into groups of ``a_sizes`` and
    ``b_sizes`` tokens, formatted in ``groups`` as ``a1,a2|b1;a3|b2,b3``. A link is two tokens that share a byte.
    ``pairs`` holds the distinct linked id pairs, and ``pair_links`` their link counts within the text.
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are the token, group and link totals.

    Texts are not truncated. Null or empty texts, and those that do not round-trip byte for byte, have no tokens.
    Rows are aligned independently, even with null or duplicate ids. Empty input gives an empty result. Other
    columns are ignored.
    """
    a_definition = Path(a_file or default_tokenizer_file()).read_text("utf-8")
    b_model = Path(b_file or vocabulary_path("piece_bpe_32k.model")).read_bytes()
    get_aligner = cache_per_worker(docs.sparkSession, _Aligner, a_definition, b_model)
    return map_chunks(
        docs.select("doc_id", "text"),
        lambda chunk: get_aligner()(chunk),
        _ALIGNMENT_SCHEMA,
    ).drop("chunk")


def _explode_pairs(aligned: DataFrame, *keep_columns: str) -> DataFrame:
    exploded = aligned.select(
        *keep_columns, "pair_links", posexplode("pairs").alias("place", "pair")
    )
    return exploded.selectExpr(
        *keep_columns, "pair", "bigint(pair_links[place]) AS links"
    )


def build_vocabulary_map(aligned: DataFrame) -> DataFrame:
    """Return each linked ``pair`` with its ``a_id``, ``b_id`` and link ``count`` across all aligned rows.

    ``is_best`` marks the highest count for each B id, including ties.
    """
    counts = _explode_pairs(aligned).groupBy("pair").agg(F.sum("links").alias("count"))
    id_columns = {
        "a_id": expr(f"int(pair >> {ID_BITS})"),
        "b_id": expr(f"int(pair % {1 << ID_BITS})"),
    }
    # Each window partition is bounded by A's vocabulary size, regardless of corpus size.
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts.withColumns(id_columns).withColumn(
        "is_best", col("count") == max_count
    )


def _join_pair_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Broadcast-join the counts if they fit; otherwise broadcast frequent pairs and sort-merge join the rest.

    At most ``max_broadcast_rows`` pairs can each exceed ``1 / max_broadcast_rows`` of all links. No other is a hot key.
    """
    counts, n_pairs, n_links = materialize_with_metrics(
        counts, count("*"), F.sum("count")
    )
    max_broadcast_rows = max(
        get_broadcast_threshold_bytes(pairs.sparkSession) // _PAIR_ROW_BYTES, 1
    )
    if n_pairs <= max_broadcast_rows:
        return pairs.join(broadcast(counts), "pair")
    broadcast_joined = pairs.join(
        broadcast(counts.filter(col("count") > n_links // max_broadcast_rows)),
        "pair",
        "left",
    )
    rare_pairs = (
        broadcast_joined.filter("count IS NULL")
        .select(pairs.columns)
        .join(counts.hint("merge"), "pair")
    )
    return broadcast_joined.filter("count IS NOT NULL").unionByName(rare_pairs)


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``pair_links`` with corpus-wide support metrics from :func:`build_vocabulary_map`.

    ``n_best`` counts the links whose pair is marked ``is_best``, and ``count_sum`` sums the pair count of each link.
    Both are 0 for a row without tokens, and duplicate rows count separately. Other columns are materialized and
    passed through, so drop unneeded ones first. Existing ``n_best`` and ``count_sum`` columns are overwritten.
    """
    row_id_column = unique_column_name(aligned, "_row")
    staged = write_intermediate(
        aligned.drop("n_best", "count_sum").withColumn(
            row_id_column, monotonically_increasing_id()
        ),
        "links",
    )
    pair_counts = _join_pair_counts(
        _explode_pairs(staged, row_id_column),
        build_vocabulary_map(staged).select("pair", "count", "is_best"),
    )
    support = pair_counts.groupBy(row_id_column).agg(
        expr("sum(IF(is_best, links, 0)) AS n_best"),
        expr("sum(links * count) AS count_sum"),
    )
    joined = (
        staged.drop("pairs", "pair_links")
        .join(support.hint("merge"), row_id_column, "left")
        .drop(row_id_column)
    )
    return joined.withColumns(
        {name: coalesce(name, lit(0)) for name in ("n_best", "count_sum")}
    )
