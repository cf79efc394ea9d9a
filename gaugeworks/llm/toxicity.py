"""Toxicity detection using maximal-scoring segments and extreme-value statistics.

Each word is scored by its token's log-odds in toxic versus clean documents, under a Dirichlet prior. Ordinary
words score slightly below zero. A single scan (Ruzzo and Tompa, 1999) then finds all maximal-scoring passages. In
``n`` clean words, about ``K n exp(-S)`` passages are expected to score at least ``S`` by chance (Karlin and
Altschul, 1990), which makes evidence comparable across document lengths. Scoring requires no shuffle.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    greatest,
    least,
    left,
    lit,
    log,
    struct,
    when,
)

from gaugeworks.functions.numeric import seeded_uniform
from gaugeworks.llm.corpus import BATCH_BYTES, map_chunks, with_computed_columns
from gaugeworks.llm.words import letter_words
from gaugeworks.operators.joins import join_sparse_lookup
from gaugeworks.workspace import materialize, materialize_with_metrics

# A document is toxic if at most this fraction of clean documents would show equally strong evidence by chance.
SIGNIFICANCE_LEVEL = 0.05

# Unscored words fall back to the score of their prefix of this length, which catches rare inflections.
STEM_LENGTH = 4

_STEPS_PER_NAT = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds for significant ``words``, fallback ``stems`` and all other (``ordinary``) words, plus log K."""

    words: dict[str, float]
    stems: dict[str, float]
    ordinary: float
    log_k: float


class Segment(NamedTuple):
    """An inclusive word range from ``first`` to ``last``, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float


def maximal_segments(positive_segments: Iterable[Segment]) -> list[Segment]:
    """Find all maximal-scoring segments in linear time, given the single-word segments with positive scores."""
    segments: list[Segment] = []
    # For each segment, the index of the nearest preceding segment that starts at a lower cumulative score.
    predecessors: list[int] = []
    for segment in positive_segments:
        while True:
            idx = len(segments) - 1
            while idx >= 0 and segments[idx].before >= segment.before:
                idx = predecessors[idx]
            if idx < 0 or segments[idx].after >= segment.after:
                break
            segment = segment._replace(
                first=segments[idx].first, before=segments[idx].before
            )
            del segments[idx:], predecessors[idx:]
        segments.append(segment)
        predecessors.append(idx)
    return segments


def _neg_log_p_value(normalized_scores: list[float]) -> float:
    """Return the negative log p-value of the top passage, or the top few combined (Karlin and Altschul, 1993)."""
    best = total = max(normalized_scores)
    for count, score in enumerate(sorted(normalized_scores, reverse=True)[1:], 2):
        if score <= 1:
            break
        total += score
        best = max(
            best,
            total
            - (count - 1) * math.log(total)
            + math.lgamma(count + 1)
            + math.lgamma(count),
        )
    return best


def _with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the significant ``passages`` and ``evidence``, the margin above the significance threshold in nats."""
    scores = np.array([*model.words.values(), *model.stems.values(), model.ordinary])
    known_words, known_stems = (
        pa.array(list(tokens), pa.string()) for tokens in (model.words, model.stems)
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        words = letter_words(batch["text"])
        terms, term_indices = words.vocabulary()
        stem_ids = pc.add(
            pc.index_in(pc.utf8_slice_codeunits(terms, 0, STEM_LENGTH), known_stems),
            len(known_words),
        )
        token_ids = pc.coalesce(
            pc.index_in(terms, known_words), stem_ids, len(scores) - 1
        ).to_numpy()
        word_scores = scores[token_ids][term_indices]
        evidence = np.full(len(batch), -np.inf)
        passages = [[] for _ in range(len(batch))]
        char_starts = words.character_starts()
        for doc_idx in np.unique(
            np.searchsorted(words.bounds, np.flatnonzero(word_scores > 0), "right") - 1
        ):
            doc_slice = slice(words.bounds[doc_idx], words.bounds[doc_idx + 1])
            prefix_sums = np.append(0, np.cumsum(word_scores[doc_slice]))
            positives = np.flatnonzero(word_scores[doc_slice] > 0)
            segments = maximal_segments(
                map(
                    Segment,
                    positives,
                    positives,
                    prefix_sums[positives],
                    prefix_sums[positives + 1],
                )
            )
            baseline = model.log_k + math.log(len(prefix_sums) - 1)
            normalized_scores = [
                segment.after - segment.before - baseline for segment in segments
            ]
            evidence[doc_idx] = _neg_log_p_value(normalized_scores) + math.log(
                SIGNIFICANCE_LEVEL
            )
            for segment, score in zip(segments, normalized_scores):
                if score >= -math.log(SIGNIFICANCE_LEVEL):
                    byte_offsets = [
                        words.origins[doc_idx],
                        words.starts[doc_slice][segment.first],
                        words.ends[doc_slice][segment.last],
                    ]
                    doc_start, start, end = np.searchsorted(char_starts, byte_offsets)
                    passages[doc_idx].append(
                        (
                            start - doc_start,
                            end - doc_start,
                            score + baseline,
                            math.exp(-score),
                        )
                    )
        return [evidence, passages]

    schema = "evidence double, passages array<struct<start: bigint, end: bigint, log_odds: double, e_value: double>>"
    return with_computed_columns(docs, score_batch, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``evidence``, ``passages``, a ``score`` from 0 to 1, and ``predicted`` (1 if the score is at least 0.5).

    Each passage covers the code points in ``[start, end)``, and its ``e_value`` is the number of such passages
    expected by chance. Texts are not truncated. Text with no significant words, including null or empty text,
    scores 0. Each row's score depends only on its text, and empty input produces empty output. Other columns are
    preserved, but any that share a name with an output column are overwritten.
    """
    scored = _with_evidence(docs, model).withColumn(
        "score", 1 / (1 + exp(-col("evidence")))
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` classifies as toxic, leaving the input columns unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter("predicted = 0").select("row.*")


def _word_counts(labeled_docs: DataFrame, max_repeats: int | None) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> list:
        words = letter_words(batch["text"])
        terms, term_indices = words.vocabulary()
        doc_term_keys, counts = np.unique(
            words.owners() << 32 | term_indices, return_counts=True
        )
        bins = (
            2 * (doc_term_keys & 0xFFFFFFFF)
            + batch["toxic"].to_numpy(False)[doc_term_keys >> 32]
        )
        return [
            terms,
            *np.bincount(bins, counts.clip(0, max_repeats), 2 * len(terms))
            .reshape(-1, 2)
            .T,
        ]

    partial_counts = map_chunks(
        labeled_docs,
        count_words,
        "token string, clean bigint, toxic bigint",
        BATCH_BYTES,
    )
    return _sum_counts_by_token(partial_counts, col("token"))


def _sum_counts_by_token(counts: DataFrame, token: Column) -> DataFrame:
    return counts.groupBy(token.alias("token")).agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _calibrate_model(model: ToxicityModel, labeled_docs: DataFrame) -> ToxicityModel:
    """Increase K by the smallest amount that minimizes errors on the labeled data, to correct for word burstiness."""
    flagged = _with_evidence(labeled_docs, model).filter("evidence >= 0")
    step = floor(least("evidence", lit(100.0)) * _STEPS_PER_NAT) + 1
    error_reduction = F.sum(when(col("toxic"), -1).otherwise(1))
    steps, error_reductions = zip(
        (0, 0), *sorted(flagged.groupBy(step).agg(error_reduction).collect())
    )
    return replace(
        model,
        log_k=model.log_k
        + steps[np.argmax(np.cumsum(error_reductions))] / _STEPS_PER_NAT,
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float = 1.0,
    min_odds: float = 10.0,
    sample_rows: int | None = 1_000_000,
    max_repeats: int | None = 3,
) -> ToxicityModel:
    """Fit a model on documents with a ``toxic`` value of 0 or 1 in ``labels``, using the maximum label per id.

    If more than ``sample_rows`` ids are labeled, roughly that many are sampled by hash; None disables sampling. This
    is the only limit on model size. Word counts are capped at ``max_repeats`` per document so that one repetitive
    text cannot mark a word as toxic; None disables the cap.

    Each token gets ``prior`` pseudo-counts, split between the classes in proportion to their sizes. A word, or
    failing that its stem, gets its own score if it is at least ``min_odds`` times as likely in toxic text and the
    difference is significant after correcting for vocabulary size. All other words are pooled into one ordinary
    token. If either class has no words, the model classifies nothing as toxic.
    """
    doc_labels = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels, n_labeled = materialize_with_metrics(
        doc_labels.agg((F.max("toxic") == 1).alias("toxic")), F.count("*")
    )
    doc_labels = doc_labels.filter(
        seeded_uniform(0, n_labeled, 0, "doc_id") < (sample_rows or n_labeled)
    )
    labeled_docs = join_sparse_lookup(
        docs.select("doc_id", "text"), doc_labels, "doc_id"
    ).select("text", "toxic")
    counts = materialize(_word_counts(labeled_docs, max_repeats))
    vocab_size, clean_total, toxic_total = counts.agg(
        F.count("*"), F.sum("clean"), F.sum("toxic")
    ).first()
    if not (clean_total and toxic_total):
        return ToxicityModel({}, {}, 0.0, 0.0)

    toxic_fraction = toxic_total / (toxic_total + clean_total)
    toxic, clean = col("toxic"), col("clean")
    log_odds = log(
        (toxic / toxic_fraction + prior) / (clean / (1 - toxic_fraction) + prior)
    )
    log_likelihood_ratio = sum(
        count * log(greatest(count, lit(1)) / ((toxic + clean) * expected_fraction))
        for count, expected_fraction in (
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        )
    )
    is_significant = (log_odds >= math.log(min_odds)) & (
        log_likelihood_ratio >= math.log(vocab_size)
    )

    def collect_significant(token_counts: DataFrame) -> list:
        return sorted(
            token_counts.filter(is_significant)
            .withColumn("log_odds", log_odds)
            .collect()
        )

    words = collect_significant(counts)
    stems = collect_significant(
        _sum_counts_by_token(
            counts.filter(~is_significant), left("token", lit(STEM_LENGTH))
        )
    )
    significant_tokens = words + stems
    ordinary_toxic = (
        toxic_total - sum(row.toxic for row in significant_tokens)
    ) / toxic_fraction + prior
    ordinary_clean = (clean_total - sum(row.clean for row in significant_tokens)) / (
        1 - toxic_fraction
    ) + prior
    # When the scores are true log-odds, K is at most the fraction of significant words in toxic text.
    k = (sum(row.toxic for row in significant_tokens) + prior) / (toxic_total + prior)
    scores = ({row.token: row.log_odds for row in rows} for rows in (words, stems))
    return _calibrate_model(
        ToxicityModel(*scores, math.log(ordinary_toxic / ordinary_clean), math.log(k)),
        labeled_docs,
    )
