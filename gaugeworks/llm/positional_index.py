"""Positional inverted index with phrase and proximity search.

The index is partitioned by document: each row is a *segment* holding the term positions for a few megabytes of whole
documents. Building it needs no shuffle, and even the most frequent term's posting list is bounded by the segment size.
A search sorts each phrase's terms by ascending corpus frequency and broadcasts these query plans in size-limited
batches. Each segment selects the plans whose terms it contains and intersects their posting lists map-side.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from gaugeworks.llm.corpus import (
    BATCH_BYTES,
    map_chunks,
    cache_per_worker,
    flat_map_chunks,
)
from gaugeworks.llm.words import (
    NOT_ALPHANUMERIC,
    boundaries,
    ragged_indices,
    split_words,
    split_ranges_by_weight,
)
from gaugeworks.operators.joins import join_lookup
from gaugeworks.workspace import (
    get_broadcast_threshold_bytes,
    materialize,
    materialize_with_metrics,
    write_intermediate,
)

_ANCHOR_BATCH_SIZE = 1 << 19
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_MIN_BATCH_BYTES = 2 << 10

# By default Parquet buffers 100 rows before checking their size, and readers load a whole row group into memory.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

_MATCH_SCHEMA = "segment bigint, doc_no int, doc_id bigint, phrase string, start bigint, end bigint, gaps bigint"


def build_index(docs: DataFrame, segment_bytes: int = BATCH_BYTES) -> DataFrame:
    """Build and materialize a positional index of ``docs`` that can be reused across searches.

    Each ``segment`` holds its ``terms``, their ``frequencies`` and their concatenated ``positions``, which are
    segment-relative and packed as 32-bit integers. It also lists its ``doc_ids`` and their word counts, ``doc_words``.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    def build_segment(chunk: pa.RecordBatch) -> list:
        words = split_words(chunk["text"], NOT_ALPHANUMERIC)
        terms, term_ids = words.vocabulary()
        positions = np.sort(
            term_ids << _POSITION_BITS | np.arange(len(term_ids))
        ).astype("<u4")
        columns = (
            terms,
            np.bincount(term_ids, minlength=len(terms)).astype(np.int32),
            chunk["doc_id"],
            words.counts(),
        )
        return [
            *(pa.ListArray.from_arrays([0, len(values)], values) for values in columns),
            [positions.tobytes()],
        ]

    fields = "terms array<string>, frequencies array<int>, doc_ids array<bigint>, doc_words array<bigint>"
    postings = map_chunks(
        docs.select("doc_id", "text"),
        build_segment,
        f"{fields}, positions binary",
        segment_bytes,
    )
    return write_intermediate(
        postings.withColumnRenamed("chunk", "segment"),
        "postings",
        **_LARGE_ROW_PARQUET_OPTIONS,
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``segment``, the segment-local ``doc_no``, ``doc_id`` and ``n_words`` for each indexed document."""
    exploded = index.select(
        "segment",
        posexplode(arrays_zip("doc_ids", "doc_words")).alias("doc_no", "entry"),
    )
    return exploded.selectExpr(
        "segment", "doc_no", "entry.doc_ids AS doc_id", "entry.doc_words AS n_words"
    )


class _PhrasePlanBatch:
    """A batch of phrase query plans, keyed by rarest term. Each plan lists its terms and offsets, rarest first."""

    def __init__(self, plans: pa.Table):
        lookups = plans["lookups"].combine_chunks()
        terms, offsets = lookups.flatten().flatten()
        encoded_terms = terms.dictionary_encode()
        self.phrases = plans["phrase"].combine_chunks()
        self.numbers = {
            term: term_id
            for term_id, term in enumerate(encoded_terms.dictionary.to_pylist())
        }
        self.terms = encoded_terms.indices.to_numpy()
        self.offsets = offsets.to_numpy()
        self.lengths = lookups.value_lengths().to_numpy()
        self.firsts = boundaries(self.lengths)[:-1]
        self.by_rarest = np.argsort(self.terms[self.firsts])
        self.rarest_counts = np.bincount(
            self.terms[self.firsts], minlength=len(self.numbers)
        )
        self.rarest_starts = boundaries(self.rarest_counts)

    def within(self, segment_terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of phrases with all terms in the segment, and each term's posting list id (-1 if absent)."""
        term_ids = np.array(
            [self.numbers.get(term, -1) for term in segment_terms.to_numpy(False)],
            np.int64,
        )
        present_ids = term_ids[term_ids >= 0]
        list_ids = np.full(len(self.numbers), -1)
        list_ids[present_ids] = np.flatnonzero(term_ids >= 0)
        parent_idx, local_idx = ragged_indices(self.rarest_counts[present_ids])
        phrase_ids = self.by_rarest[
            self.rarest_starts[present_ids[parent_idx]] + local_idx
        ]
        for rank in range(1, self.lengths[phrase_ids].max(initial=0)):
            lookup_idx = self.firsts[phrase_ids] + np.minimum(
                rank, self.lengths[phrase_ids] - 1
            )
            phrase_ids = phrase_ids[list_ids[self.terms[lookup_idx]] >= 0]
        return phrase_ids, list_ids


class _PostingsIntersector:
    """Intersects the posting lists of one segment for a batch of phrases."""

    def __init__(self, segment: pa.StructScalar, plans: _PhrasePlanBatch, slop: int):
        self.segment, self.slop = segment, slop
        self.frequencies = segment["frequencies"].values.to_numpy().astype(np.int64)
        self.list_starts = boundaries(self.frequencies)
        positions = np.frombuffer(segment["positions"].as_py(), "<u4")
        list_ids = np.repeat(np.arange(len(self.frequencies)), self.frequencies)
        self.keys = np.append(
            list_ids << _POSITION_BITS | positions,
            (len(self.frequencies) + 1) << _POSITION_BITS,
        )

        phrase_ids, list_id_by_term = plans.within(segment["terms"].values)
        self.phrases = plans.phrases.take(phrase_ids)
        self.lengths = plans.lengths[phrase_ids]
        self.firsts = boundaries(self.lengths)[:-1]
        parent_idx, ranks = ragged_indices(self.lengths)
        lookup_idx = plans.firsts[phrase_ids[parent_idx]] + ranks
        self.lists = list_id_by_term[plans.terms[lookup_idx]]
        self.offsets = plans.offsets[lookup_idx]

    def _next_position(
        self, list_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each posting list's first position at or after ``min_positions``, or a value past all positions."""
        base_keys = list_ids << _POSITION_BITS
        return (
            self.keys[
                np.searchsorted(self.keys, base_keys + np.maximum(min_positions, 0))
            ]
            - base_keys
        )

    def _origins(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of phrase ids and candidate start positions, anchored on each phrase's rarest term.

        A candidate is kept only if every other term occurs within ``slop`` of its expected position.
        """
        anchor_list_ids = self.lists[self.firsts]
        for batch_start, batch_end in split_ranges_by_weight(
            self.frequencies[anchor_list_ids], _ANCHOR_BATCH_SIZE
        ):
            phrase_ids, posting_idx = ragged_indices(
                self.frequencies[anchor_list_ids[batch_start:batch_end]]
            )
            phrase_ids += batch_start
            anchors = (
                self.keys[self.list_starts[anchor_list_ids[phrase_ids]] + posting_idx]
                & _POSITION_MASK
            )
            candidate_starts = anchors - self.offsets[self.firsts[phrase_ids]]
            for rank in range(1, self.lengths.max()):
                lookup_idx = self.firsts[phrase_ids] + np.minimum(
                    rank, self.lengths[phrase_ids] - 1
                )
                expected = candidate_starts + self.offsets[lookup_idx]
                within_slop = (
                    self._next_position(self.lists[lookup_idx], expected - self.slop)
                    <= expected + self.slop
                )
                phrase_ids = phrase_ids[within_slop]
                candidate_starts = candidate_starts[within_slop]
            yield phrase_ids, candidate_starts

    def _follow(
        self, phrase_ids: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase id, start and inclusive end of each shortest in-order match near a candidate start."""
        ordered_list_ids = np.empty_like(self.lists)
        ordered_list_ids[np.repeat(self.firsts, self.lengths) + self.offsets] = (
            self.lists
        )
        nearby_starts = np.maximum(candidates[:, None] - np.arange(self.slop + 1), 0)
        keys = np.unique(phrase_ids[:, None] << _POSITION_BITS | nearby_starts)
        phrase_ids = keys >> _POSITION_BITS
        starts = keys & _POSITION_MASK
        ends = starts - 1
        for offset in range(self.lengths.max()):
            is_active = offset < self.lengths[phrase_ids]
            list_ids = ordered_list_ids[self.firsts[phrase_ids[is_active]] + offset]
            ends[is_active] = self._next_position(list_ids, ends[is_active] + 1)
            within_slop = ends - starts <= (offset + self.slop if offset else 0)
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
            ends = ends[within_slop]
        return phrase_ids, starts, ends

    def matches(self) -> Iterator[list]:
        """Yield columnar batches of matches, excluding those that cross a document boundary."""
        bounds = boundaries(self.segment["doc_words"].values.to_numpy())
        for candidate_batch in self._origins():
            phrase_ids, starts, ends = self._follow(*candidate_batch)
            docs = np.searchsorted(bounds, starts, "right") - 1
            phrase_ids, starts, ends, docs = (
                arr[ends < bounds[docs + 1]] for arr in (phrase_ids, starts, ends, docs)
            )
            yield [
                np.full(len(docs), self.segment["segment"].as_py()),
                docs,
                self.segment["doc_ids"].values.take(docs),
                self.phrases.take(phrase_ids),
                starts - bounds[docs],
                ends + 1 - bounds[docs],
                ends + 1 - starts - self.lengths[phrase_ids],
            ]


def _plan_phrase_lookups(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each ``phrase`` whose terms all occur in the corpus, with (term, offset) ``lookups``, rarest first."""
    words = posexplode(split("phrase", " ")).alias("offset", "term")
    terms = materialize(phrases.select("phrase").distinct()).select("phrase", words)
    term_counts = index.selectExpr(
        "inline(arrays_zip(terms, frequencies)) AS (term, frequency)"
    )
    query_term_counts = join_lookup(
        term_counts, terms.select("term").distinct(), ["term"], "left_semi"
    )
    sorted_lookups = sort_array(collect_list(struct("frequency", "term", "offset")))
    return (
        join_lookup(
            terms,
            query_term_counts.groupBy("term").agg(
                F.sum("frequency").alias("frequency")
            ),
            ["term"],
        )
        .groupBy("phrase")
        .agg(
            transform(
                sorted_lookups, lambda lookup: lookup.dropFields("frequency")
            ).alias("lookups")
        )
        .filter("size(lookups) = size(split(phrase, ' '))")
    )


def _search_batch(index: DataFrame, plans: DataFrame, slop: int) -> DataFrame:
    """Find and materialize the matches for one batch of plans, which must be small enough to broadcast."""
    get_plans = cache_per_worker(index.sparkSession, _PhrasePlanBatch, plans.toArrow())

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for segment in (
            segment for batch in batches for segment in batch.to_struct_array()
        ):
            yield from _PostingsIntersector(segment, get_plans(), slop).matches()

    return materialize(flat_map_chunks(index, search_segments, _MATCH_SCHEMA))


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all matches of each ``phrase``, given as index terms separated by single spaces.

    A match contains the phrase's words in order within document word positions [``start``, ``end``). ``gaps`` counts
    the intervening words: 0 for an exact match and at most ``slop``. Only the shortest match per start is returned.
    Postings are never shuffled. They are scanned once per batch of plans, sized to fit the broadcast threshold.
    """
    plan_bytes = 2 * octet_length("phrase") + 8 * F.size("lookups")
    plans, size = materialize_with_metrics(
        _plan_phrase_lookups(index, phrases), F.sum(plan_bytes)
    )
    n_batches = max(
        math.ceil(
            size
            / max(get_broadcast_threshold_bytes(index.sparkSession), _MIN_BATCH_BYTES)
        ),
        1,
    )
    batch_id = pmod(xxhash64("phrase"), lit(n_batches))
    return functools.reduce(
        DataFrame.union,
        (
            _search_batch(index, plans.filter(batch_id == i), slop)
            for i in range(n_batches)
        ),
    )
