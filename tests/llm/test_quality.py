"""Tests for quality filtering: metrics against a pure-Python reference and likelihood-ratio scores against labels."""

import math
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import lit

from gaugeworks.llm.quality import (
    METRIC_COLUMNS,
    QualityModel,
    fit_quality,
    score_quality,
)
from gaugeworks.llm.queries import quality_rules
from tests.llm.texts import documents, generate_sentence, write_corpus
from tests.support import get_physical_plan, collect_by_key

NEUTRAL_MODEL = QualityModel((0.0,))


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_without_python_udfs(spark, corpus):
    result = quality_rules(spark, corpus.folder)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    rows = collect_by_key(result, "doc_id")
    assert {key: row[1:7] for key, row in rows.items()} == {
        key: measured(text) for key, text in corpus.texts.items()
    }
    assert not any(row.kept for row in rows.values() if row.base_failed)


def test_counts_overlapping_repeats_and_allows_exactly_20_percent(spark):
    repeated_phrase = "a b c d e"
    texts = ["x x x x x x", "x x x x x", "é<#>\n\n \né<#>\n\n \né<#> "]
    texts += [
        f"{repeated_phrase} {generate_sentence(count, 1)} {repeated_phrase}"
        for count in (40, 39)
    ]
    rows = collect_by_key(
        score_quality(documents(spark, texts), NEUTRAL_MODEL), "doc_id"
    )
    assert [rows[key].n_repeat_words for key in range(5)] == [6, 0, 0, 10, 10]
    assert [rows[2][name] for name in METRIC_COLUMNS] == [3, 12, 9, 1, 0]
    assert (rows[3].kept, rows[4].kept) == (True, False)


def test_score_is_mean_ngram_log_likelihood_ratio(spark, any_scale):
    docs = documents(spark, ["a b", "a c"])
    rows = collect_by_key(
        score_quality(docs, fit_quality(docs, docs.where("doc_id = 0"), prior=1.0)),
        "doc_id",
    )
    # The trusted set holds half of all n-grams. 'a' has a log ratio of 0; each text's other two n-grams occur once.
    assert rows[0].score == pytest.approx(2 * math.log(2 / 1.5) / 3, abs=1e-4)
    assert rows[1].score == pytest.approx(2 * math.log(1 / 1.5) / 3, abs=1e-4)


def test_scores_and_filter_decisions_match_reference(spark, corpus, tmp_path):
    def hash_ngrams(text):
        word_hashes = [
            xxhash.xxh64_intdigest(word.encode(), 42)
            for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
        ]
        return [
            ngram % 2**16
            for ngram in (
                *word_hashes,
                *(
                    first ^ second >> 1
                    for first, second in zip(word_hashes, word_hashes[1:])
                ),
            )
        ]

    buckets_by_doc = {
        key: hash_ngrams(text) for key, text, *_ in corpus.documents[:300]
    }
    raw_counts = Counter(
        bucket for buckets in buckets_by_doc.values() for bucket in buckets
    )
    trusted_counts = Counter(
        bucket
        for key, is_good, _ in corpus.labels
        if is_good
        for bucket in buckets_by_doc.get(key, ())
    )
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    folder = write_corpus(
        spark, tmp_path, documents=corpus.documents[:300], labels=corpus.labels
    )
    for row in quality_rules(spark, folder).collect():
        log_ratios = [
            math.log(
                (trusted_counts[bucket] + 20)
                / (raw_counts[bucket] * trusted_fraction + 20)
            )
            for bucket in buckets_by_doc[row.doc_id]
        ]
        score = sum(log_ratios) / max(len(log_ratios), 1)
        assert (row.score, row.kept) == (
            pytest.approx(score, abs=1e-4),
            score >= -0.05 and not row.base_failed,
        )


def test_keeps_held_out_high_quality_documents_and_drops_low_quality(spark, corpus):
    docs = documents(spark, corpus.texts.items())
    trusted_df = documents(
        spark, [(key, None) for key, is_good, _ in corpus.labels if is_good and key % 4]
    )
    rows = collect_by_key(
        score_quality(docs, fit_quality(docs, trusted_df)).drop("text"), "doc_id"
    )
    high_quality_kept = [
        rows[key].kept
        for key, is_good, _ in corpus.labels
        if is_good and key % 4 == 0 and not rows[key].base_failed
    ]
    low_quality_kept = [
        rows[key].kept for key, is_good, _ in corpus.labels if not is_good
    ]
    assert sum(high_quality_kept) >= 0.97 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.2 * len(low_quality_kept)


def test_edge_case_rows_column_collisions_and_inclusive_threshold(spark):
    text = generate_sentence(20, 2)
    docs = documents(spark, [(None, text), (1, text), (1, text), (2, None)])
    docs = docs.withColumns(
        {"Score": lit("old"), "_measured": lit(7), "trusted": lit(1)}
    )
    scored_df = score_quality(docs, fit_quality(docs, docs.limit(0)), min_score=0.0)
    actual = Counter(
        map(tuple, scored_df.select("doc_id", "score", "kept", "_measured").collect())
    )
    assert actual == {
        (None, 0.0, True, 7): 1,
        (1, 0.0, True, 7): 2,
        (2, 0.0, False, 7): 1,
    }
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), docs)).count() == 0
