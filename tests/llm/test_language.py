"""Tests for language identification: held-out accuracy and n-gram backoff order."""

import functools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gaugeworks.llm.language import (
    feature_frequencies,
    fit_languages,
    identify_languages,
)
from gaugeworks.llm.queries import language_id
from tests.llm.texts import documents, extract_alphabetic_tokens, table, write_corpus
from tests.support import collect_by_key


def make_labeled_df(spark, *rows):
    return table(spark, rows, "lang string, text string")


def is_held_out(key):
    return zlib.crc32(str(key).encode()) % 3 == 1


def test_identifies_language_of_held_out_documents(spark, corpus):
    rows = collect_by_key(language_id(spark, corpus.folder), "doc_id")
    assert {key: row.held_out for key, row in rows.items()} == {
        key: is_held_out(key) for key in corpus.texts
    }
    correct = [
        rows[key].lang_pred == metadata[0]
        for key, _, *metadata in corpus.documents
        if metadata and is_held_out(key)
    ]
    assert sum(correct) >= 0.98 * len(correct)
    non_alphabetic_ids = {
        key
        for key, text in corpus.texts.items()
        if not any(map(str.isalpha, text or ""))
    }
    assert {
        key for key, row in rows.items() if row.lang_pred == "und"
    } == non_alphabetic_ids
    assert all(0 <= row.score <= 1 for row in rows.values())


def char_ngrams(word, length):
    return [
        ngram
        for pos in range(len(word) + 3 - length)
        if (ngram := f" {word} "[pos : pos + length]) != " "
    ]


def test_predictions_and_scores_match_reference(spark, corpus, tmp_path):
    rows = corpus.documents[:90]
    languages = sorted({row[2] for row in rows if not is_held_out(row[0])})
    counts = defaultdict(Counter)
    for _, text, lang, *_ in (row for row in rows if not is_held_out(row[0])):
        for length in range(5):
            counts[lang, length].update(
                g
                for w in extract_alphabetic_tokens(text)
                for g in (char_ngrams(w, length) if length else [w])
            )
    totals = {key: counter.total() for key, counter in counts.items()}
    unseen_freq = min(
        2e-6,
        *(min(counter.values()) / totals[key] / 2 for key, counter in counts.items()),
    )

    @functools.cache
    def score_word(word):
        for length in (0, 4, 3, 2, 1):
            features = char_ngrams(word, length) if length else [word]
            feature_freqs = [
                [
                    counts[lang, length][feature] / totals[lang, length]
                    for lang in languages
                ]
                for feature in features
            ]
            if known_freqs := [freqs for freqs in feature_freqs if any(freqs)]:
                return np.log(np.maximum(known_freqs, unseen_freq) / unseen_freq).mean(
                    axis=0
                )
        return np.zeros(len(languages))

    predictions = collect_by_key(
        language_id(spark, write_corpus(spark, tmp_path, documents=rows)), "doc_id"
    )
    for key, text, *_ in (row for row in rows if extract_alphabetic_tokens(row[1])):
        odds = np.exp(
            np.mean(
                [score_word(word) for word in extract_alphabetic_tokens(text)], axis=0
            )
        )
        assert predictions[key][2:] == (
            languages[odds.argmax()],
            pytest.approx(odds.max() / odds.sum(), abs=1e-5),
        )


def test_model_retains_very_rare_words(spark):
    model = fit_languages(
        make_labeled_df(
            spark,
            ("aa", "kokoko " * 9),
            ("bb", "koko"),
            *[("bb", "mi " * 100_000)] * 20,
        )
    )
    assert (
        identify_languages(documents(spark, ["koko"]), model).first().lang_pred == "bb"
    )


def test_sampling_limits_model_size_and_keeps_every_language(spark):
    words = [
        "".join(chr(97 + int(digit)) for digit in f"{number:04d}")
        for number in range(5000)
    ]
    labeled_df = make_labeled_df(
        spark,
        ("rare", "zzz"),
        ("long", "y " * 9000),
        *(("common", word) for word in words),
    )
    sampled_model, full_model = (
        fit_languages(labeled_df, sample_bytes=limit) for limit in (6000, None)
    )
    assert sampled_model.languages == full_model.languages == ["common", "long", "rare"]
    assert (
        400 < len(sampled_model.tables[0][0]) < 600
        and len(full_model.tables[0][0]) == 5002
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (key, "zzz", "secret") if is_held_out(key) else (key, "aaa", "open")
        for key in range(12)
    ]
    predictions = language_id(
        spark, write_corpus(spark, tmp_path, documents=rows)
    ).collect()
    assert {row.lang_pred for row in predictions} == {"open"}


def test_frequencies_include_all_ngrams_of_padded_words(spark):
    words = ["ab", "ab", "é𐐨c"]
    actual = feature_frequencies(
        make_labeled_df(spark, ("xx", "Ab, ab 7 É𐐨c"), (None, "no"), ("xx", None)), 3
    ).collect()
    expected = {(0, word): words.count(word) / len(words) for word in words}
    for length in (1, 2, 3):
        ngrams = Counter(
            f" {word} "[pos : pos + length]
            for word in words
            for pos in range(len(word) + 3 - length)
        )
        del ngrams[" "]
        expected |= {
            (length, ngram): count / ngrams.total() for ngram, count in ngrams.items()
        }
    assert {
        (row.length, row.feature): row.frequency for row in actual
    } == pytest.approx(expected)


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(spark):
    model = fit_languages(
        make_labeled_df(
            spark, ("aa", "kokoko " * 50), ("bb", "koko " + "mimimi " * 500)
        )
    )
    docs = documents(spark, ["KOKO", "kokokokoko", "xmix", "xxixx", "한국어"])
    rows = collect_by_key(identify_languages(docs, model), "doc_id")
    assert [rows[key].lang_pred for key in range(5)] == ["bb", "aa", "bb", "bb", "aa"]
    assert rows[4].score == 0.5


def test_edge_case_rows_column_collisions_and_empty_tables(spark):
    docs = documents(
        spark, [(None, "word"), (1, "word"), (1, "word"), (2, None)]
    ).withColumn("score", lit("old"))
    model = fit_languages(make_labeled_df(spark, ("en", "word")))
    actual = Counter(
        row[1:]
        for row in identify_languages(docs, model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert actual == {("en", 1.0): 3, ("und", 0.0): 1}
    assert identify_languages(docs.limit(0), model).collect() == []
    assert {
        row.lang_pred
        for row in identify_languages(
            docs, fit_languages(make_labeled_df(spark))
        ).collect()
    } == {"und"}
