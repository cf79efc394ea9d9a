"""Trigram inverted index and translation of regular expressions into Boolean trigram queries (Cox, 2012).

The index is partitioned into segments of up to 64 documents. Each posting list therefore fits in a 64-bit bitmap,
no trigram becomes a hot key, and lists can be intersected with bitwise Spark expressions. A trigram is three UTF-8
bytes, with ASCII letters lowercased.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    expr,
    inline,
    lit,
    map_from_entries,
    posexplode,
    struct,
)

from gaugeworks.llm.corpus import map_chunks
from gaugeworks.llm.words import boundaries, flatten_bytes
from gaugeworks.workspace import write_intermediate

_SEGMENT_DOCS = 64

# Sentinel trigram value for the row that holds a segment's document ids.
_DIRECTORY_KEY = -1

# Limit on the exact strings enumerated for consecutive pattern elements. Exceeding it starts a new exact set.
_MAX_EXACT_SET_SIZE = 16


class Query(NamedTuple):
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: frozenset


MATCH_ALL = Query(True, frozenset())


def _all_of(operands: Iterable) -> Query:
    return Query(True, frozenset(operands) - {MATCH_ALL})


def _any_of(operands: Iterable) -> Query:
    operands = frozenset(operands)
    return MATCH_ALL if MATCH_ALL in operands else Query(False, operands)


def _as_query(known: set[bytes] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_character_class(members: list) -> set[bytes] | Query:
    ranges = [
        (value, value) if opcode is syntax.LITERAL else value
        for opcode, value in members
    ]
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    if sum(last - first + 1 for first, last in ranges) > _MAX_EXACT_SET_SIZE // 2:
        return MATCH_ALL
    return {
        chr(code_point).encode().lower()
        for first, last in ranges
        for code_point in range(first, last + 1)
    }


def _analyze_element(opcode: object, value: object) -> set[bytes] | Query:
    """Return the exact set of strings a regex element matches, or else a query that all its matches satisfy."""
    if opcode is syntax.LITERAL:
        return _analyze_character_class([(opcode, value)])
    if opcode is syntax.IN:
        return _analyze_character_class(value)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.SUBPATTERN:
        _, added_flags, _, subpattern = value
        return MATCH_ALL if added_flags & re.UNICODE else _analyze_sequence(subpattern)
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in value[1]]
        all_exact = all(isinstance(branch, set) for branch in branches)
        return (
            set().union(*branches) if all_exact else _any_of(map(_as_query, branches))
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, subpattern = value
        analysis = _analyze_sequence(subpattern)
        if (min_repeats, max_repeats) == (0, 1) and isinstance(analysis, set):
            return analysis | {b""}
        return _as_query(analysis) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _analyze_sequence(elements: Iterable) -> set[bytes] | Query:
    clauses, exact_set = [], {b""}
    for analysis in (_analyze_element(*element) for element in elements):
        if isinstance(analysis, Query):
            clauses, exact_set = [*clauses, exact_set, analysis], {b""}
        elif len(exact_set) * len(analysis) > _MAX_EXACT_SET_SIZE:
            clauses, exact_set = [*clauses, exact_set], analysis
        else:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in analysis}
    return _all_of(map(_as_query, [*clauses, exact_set])) if clauses else exact_set


def trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match for ``pattern`` under ``re.ASCII``.

    Returns ``MATCH_ALL`` if the pattern requires no trigrams.
    """
    return _as_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def _segment_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams in up to 64 texts and, for each, a bitmap of the texts that contain it."""
    buffer, offsets = flatten_bytes(texts.fill_null(""))
    # Read four bytes at each offset, then replace the last byte with the text's index.
    keys = np.ndarray(
        len(buffer), ">u4", buffer.lower() + bytes(4), strides=(1,)
    ) & np.uint32(0xFFFFFF00)
    keys |= np.repeat(np.arange(len(texts), dtype=np.uint8), np.diff(offsets))
    cross_doc_offsets = np.concatenate([offsets - 1, offsets - 2])
    keys = np.sort(np.delete(keys, cross_doc_offsets[cross_doc_offsets >= 0]))
    keys = keys[np.diff(keys, prepend=np.uint32(0xFF)) != 0]
    group_starts = np.flatnonzero(np.diff(keys >> 8, prepend=-1))
    return keys[group_starts] >> 8, np.bitwise_or.reduceat(
        np.int64(1) << (keys & 0xFF), group_starts
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build and store the posting lists for all trigrams in ``docs``. The index can be reused when rules change."""

    def build_postings(batch: pa.RecordBatch) -> list:
        columns = []
        for segment, start in enumerate(range(0, len(batch), _SEGMENT_DOCS)):
            texts = batch["text"].slice(start, _SEGMENT_DOCS)
            trigrams, bitmaps = _segment_postings(texts)
            id_counts = np.append(np.zeros_like(bitmaps), len(texts))
            columns.append(
                (
                    np.full(len(id_counts), segment),
                    np.append(trigrams, _DIRECTORY_KEY),
                    np.append(bitmaps, 0),
                    id_counts,
                )
            )
        *postings, id_counts = map(np.concatenate, zip(*columns))
        return [
            *postings,
            pa.ListArray.from_arrays(
                boundaries(id_counts), batch["doc_id"], mask=pa.array(id_counts == 0)
            ),
        ]

    schema = "segment int, trigram int, bits bigint, doc_ids array<bigint>"
    return write_intermediate(
        map_chunks(docs.select("doc_id", "text"), build_postings, schema), "trigrams"
    )


def _collect_trigrams(query: Query | bytes) -> set[int]:
    return (
        {int.from_bytes(query)}
        if isinstance(query, bytes)
        else set().union(*map(_collect_trigrams, query.parts))
    )


def _match_bitmap(query: Query | bytes) -> Column:
    if isinstance(query, bytes):
        return expr(f"coalesce(postings[{int.from_bytes(query)}], 0)")
    bitmaps = map(_match_bitmap, query.parts)
    return reduce(
        lambda acc, bitmap: (
            acc.bitwiseAND(bitmap) if query.needs_all else acc.bitwiseOR(bitmap)
        ),
        bitmaps,
    )


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``doc_id`` and ``query_no`` (the position in ``queries``) for each query a document's trigrams satisfy.

    ``MATCH_ALL`` queries produce no rows, since they match every document and do not need the index.
    """
    selective_queries = {
        query_no: query for query_no, query in enumerate(queries) if query != MATCH_ALL
    }
    trigrams_sql = ", ".join(
        map(
            str,
            sorted(
                _collect_trigrams(_all_of(selective_queries.values()))
                | {_DIRECTORY_KEY}
            ),
        )
    )
    segments = (
        index.filter(f"trigram IN ({trigrams_sql})")
        .groupBy("chunk", "segment")
        .agg(
            map_from_entries(collect_list(struct("trigram", "bits"))).alias("postings"),
            F.first("doc_ids", ignorenulls=True).alias("doc_ids"),
        )
    )
    matches = array(
        *(
            struct(lit(query_no), _match_bitmap(query))
            for query_no, query in selective_queries.items()
        )
    )
    return (
        segments.select(
            "doc_ids",
            inline(matches.cast("array<struct<query_no: int, bits: bigint>>")),
        )
        .filter("bits != 0")
        .select("query_no", "bits", posexplode("doc_ids").alias("doc_no", "doc_id"))
        .filter("getbit(bits, doc_no) = 1")
        .select("doc_id", "query_no")
    )
