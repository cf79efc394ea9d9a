"""Quality filtering: score documents by their similarity to trusted text relative to the raw corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial is fitted on the trusted documents
and one on all documents, as in data selection by importance resampling (Xie et al., 2023). A document's score is
its mean log-likelihood ratio per n-gram. Everything uses native Spark expressions: fitting shuffles one row per
bucket per task, and scoring needs no shuffle.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    regexp_count,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gaugeworks.llm.words import WHITE_SPACE, word_array
from gaugeworks.operators.joins import join_sparse_lookup, unique_column_name

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-likelihood ratios of trusted text to the raw corpus."""

    log_ratios: tuple[float, ...]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often a lambda in ``body`` references it."""
    return transform(array(value), body)[0]


def _combine_hashes(
    prefix_hash: Column, suffix_hash: Column, prefix_len: int
) -> Column:
    """Combine the hashes of an n-gram's first ``prefix_len`` words and its remaining words into a 64-bit hash."""
    return prefix_hash.bitwiseXOR(shiftrightunsigned(suffix_hash, prefix_len))


def _combine_ngram_hashes(
    prefixes: Column, suffixes: Column, prefix_len: int
) -> Column:
    """Combine a text's m-gram and n-gram hashes into its (m + n)-gram hashes, where m is ``prefix_len``."""
    count = greatest(size(suffixes) - prefix_len, lit(0))
    prefixes = F.slice(prefixes, 1, count)
    suffixes = F.slice(suffixes, prefix_len + 1, count)
    return zip_with(
        prefixes,
        suffixes,
        lambda prefix, suffix: _combine_hashes(prefix, suffix, prefix_len),
    )


def _hash_bucket(ngram_hash: Column, num_buckets: int) -> Column:
    return ngram_hash.bitwiseAND(lit(num_buckets - 1).cast("long"))


def fit_quality(
    docs: DataFrame, trusted_ids: DataFrame, bucket_bits: int = 16, prior: float = 20.0
) -> QualityModel:
    """Fit a model in one pass from unigram and bigram counts of all ``docs`` and of those in ``trusted_ids``.

    Case and punctuation are preserved because they help identify low-quality text. ``prior`` is added to each
    bucket's trusted count and to the count expected from the raw corpus, which smooths sparse buckets. With no
    trusted words, every ratio is 1 and the model rejects nothing.
    """
    num_buckets = 1 << bucket_bits
    trusted_df = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    unigram = xxhash64("word")
    bigram = when(
        isnotnull("follower"), _combine_hashes(unigram, xxhash64("follower"), 1)
    )
    # Spark has no codegen for lambdas, so explode the n-grams into rows that feed the aggregation.
    counts = (
        join_sparse_lookup(docs.select("doc_id", "text"), trusted_df, "doc_id", "left")
        .select("trusted", word_array(col("text"), WHITE_SPACE).alias("words"))
        .selectExpr(
            "trusted",
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, follower)",
        )
        .select(
            "trusted",
            explode(
                array(
                    _hash_bucket(unigram, num_buckets),
                    _hash_bucket(bigram, num_buckets),
                )
            ).alias("bucket"),
        )
        .filter("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(F.count("trusted").alias("target"), F.count("*").alias("raw"))
        .collect()
    )
    trusted_fraction = sum(row.target for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    log_ratios = [0.0] * num_buckets
    for bucket, trusted_count, raw_count in counts:
        log_ratios[bucket] = round(
            math.log((trusted_count + prior) / (raw_count * trusted_fraction + prior)),
            4,
        )
    return QualityModel(tuple(log_ratios))


def _mean_log_ratio(unigrams: Column, bigrams: Column, model: QualityModel) -> Column:
    # Spark constant-folds this into one array, which is much faster to send to the JVM than a literal per bucket.
    log_ratios = from_json(lit(json.dumps(model.log_ratios)), "array<double>")

    def add_log_ratio(acc: Column, ngram_hash: Column) -> Column:
        return acc + log_ratios[_hash_bucket(ngram_hash, len(model.log_ratios))]

    total = aggregate(concat(unigrams, bigrams), lit(0.0), add_log_ratio)
    return total / greatest(size(unigrams) + size(bigrams), lit(1))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows whose hash occurs more than once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == get(sorted_entries, i - 1).window) | (
                entry.window == get(sorted_entries, i + 1).window
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    entries = transform(
        windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
    )
    return when(
        _count_duplicates(windows) > 0,
        _let(_let(sort_array(entries), find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = -0.05
) -> DataFrame:
    """Add the ``METRIC_COLUMNS``, computed over each full text, plus ``base_failed``, ``kept`` and ``score``.

    ``base_failed`` flags texts with fewer than ten words, or with more than 20% of their words in repeated
    five-word windows. Any other text is kept if its score is at least ``min_score`` (inclusive). The default allows
    its n-grams to be about 5% less likely in trusted text than in the raw corpus.

    Rows are scored independently, so duplicate rows and null IDs need no special handling. A null or empty text
    gets 0 for every metric and the score, and fails the base rules. An empty input yields an empty output. Existing
    columns are preserved, except that those with the same name as an output column are replaced.
    """
    text = coalesce(col("text"), lit(""))
    lines = F.filter(
        split(text, "\n"), lambda line: ~line.rlike(rf"\A{WHITE_SPACE}*+\z")
    )

    def build_metrics_struct(
        words: Column, unigrams: Column, bigrams: Column
    ) -> Column:
        windows = _combine_ngram_hashes(
            _combine_ngram_hashes(bigrams, bigrams, 2), unigrams, REPEAT_WINDOW - 1
        )
        counts = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            _let(lines, _count_duplicates),
            _let(windows, _count_repeated_words),
        )
        fields = (
            count.cast("long").alias(name)
            for count, name in zip(counts, METRIC_COLUMNS)
        )
        return struct(*fields, _mean_log_ratio(unigrams, bigrams, model).alias("score"))

    def compute_metrics(words: Column) -> Column:
        def compute_from_unigrams(unigrams: Column) -> Column:
            return _let(
                _combine_ngram_hashes(unigrams, unigrams, 1),
                lambda bigrams: build_metrics_struct(words, unigrams, bigrams),
            )

        return _let(
            transform(words, lambda word: xxhash64(word)), compute_from_unigrams
        )

    temp_col = unique_column_name(docs, "_measured")
    metrics = col(temp_col)
    base_failed = (metrics.n_words < MIN_WORDS) | (
        100 * metrics.n_repeat_words > MAX_REPEAT_PERCENT * metrics.n_words
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics.score >= min_score),
        "score": metrics.score,
    }
    # Exploding a single-element array stops Spark from inlining the whole expression into every downstream filter.
    metrics_expr = explode(
        transform(array(word_array(text, WHITE_SPACE)), compute_metrics)
    )
    return (
        docs.withColumn(temp_col, metrics_expr)
        .withColumns(
            {metric: metrics[metric] for metric in METRIC_COLUMNS} | result_cols
        )
        .drop(temp_col)
    )
