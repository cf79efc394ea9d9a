"""Tests for toxicity scoring: segment search against a reference, and held-out accuracy. The insults are synthetic."""

import math
import zlib
from collections import Counter
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gaugeworks.llm.queries import toxicity_scores
from gaugeworks.llm.toxicity import (
    Segment,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from tests.llm.texts import (
    documents,
    extract_alphabetic_tokens,
    generate_sentence,
    table,
    write_corpus,
)
from tests.support import pairwise_auc, collect_by_key

MODEL = ToxicityModel({"grax": 6.0}, {"zzor": 6.0}, ordinary=-0.5, log_k=-4.0)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, toxic int")


def reference_maximal_segments(prefix_sums, start, end):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse to its left and right."""
    spans = combinations(range(start, end + 1), 2)
    best_score, _, lo, hi = max(
        ((prefix_sums[b] - prefix_sums[a], a - b, a, b) for a, b in spans),
        default=(0, 0, 0, 0),
    )
    return (
        [
            *reference_maximal_segments(prefix_sums, start, lo),
            (lo, hi - 1),
            *reference_maximal_segments(prefix_sums, hi, end),
        ]
        if best_score > 0
        else []
    )


@settings(deadline=None)
@given(st.lists(st.integers(-6, 6), max_size=30))
def test_maximal_segments_match_reference(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_segments = (
        Segment(i, i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    )
    assert [
        segment[:2] for segment in maximal_segments(positive_segments)
    ] == reference_maximal_segments(prefix_sums, 0, len(scores))


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    rows = collect_by_key(toxicity_scores(spark, corpus.folder), "doc_id")
    assert {doc_id: row.held_out for doc_id, row in rows.items()} == {
        doc_id: is_held_out(doc_id) for doc_id in corpus.texts
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    true_labels, held_out = zip(
        *(
            (toxic, rows[doc_id])
            for doc_id, _, toxic in corpus.labels
            if is_held_out(doc_id)
        )
    )
    assert pairwise_auc(true_labels, [row.score for row in held_out]) >= 0.95
    assert sum(
        toxic == row.predicted for toxic, row in zip(true_labels, held_out)
    ) >= 0.97 * len(true_labels)

    flipped_labels = [
        (doc_id, good, 1 - toxic if is_held_out(doc_id) else toxic)
        for doc_id, good, toxic in corpus.labels
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=corpus.documents, labels=flipped_labels
    )
    assert collect_by_key(toxicity_scores(spark, corpus_dir), "doc_id") == rows


def test_log_odds_calibration_and_scores_match_python_reference(spark, tmp_path):
    insults = (
        [" grax vile grax grax grax"] * 20
        + [" grax grax"] * 2
        + [" vile"] * 3
        + [""] * 100
    )
    texts = [
        generate_sentence(20, doc_id) + insult + " " + generate_sentence(9, -doc_id)
        for doc_id, insult in enumerate(insults)
    ]
    train_ids = [doc_id for doc_id in range(len(texts)) if not is_held_out(doc_id)]
    counts = [Counter(), Counter()]
    for doc_id in train_ids:
        counts[doc_id < 20].update(
            {
                word: min(count, 3)
                for word, count in Counter(
                    extract_alphabetic_tokens(texts[doc_id])
                ).items()
            }
        )
    class_fractions = [
        class_counts.total() / (counts[0].total() + counts[1].total())
        for class_counts in counts
    ]

    def log_odds(words):
        clean, toxic = (
            sum(class_counts[word] for word in words) / fraction + 1
            for class_counts, fraction in zip(counts, class_fractions)
        )
        return math.log(toxic / clean)

    toxic_log_odds = {word: log_odds([word]) for word in ("grax", "vile")}
    default_log_odds = log_odds((counts[0] + counts[1]).keys() - toxic_log_odds.keys())
    k = (sum(counts[1][word] for word in toxic_log_odds) + 1) / (counts[1].total() + 1)

    def compute_raw_score(text):
        prefix_sums = [
            0,
            *accumulate(
                toxic_log_odds.get(word, default_log_odds)
                for word in extract_alphabetic_tokens(text)
            ),
        ]
        best_score = max(
            end_sum - start_sum for start_sum, end_sum in combinations(prefix_sums, 2)
        )
        return (
            best_score - math.log(k * (len(prefix_sums) - 1) / 0.05)
            if best_score > 0
            else -math.inf
        )

    raw_scores = [compute_raw_score(text) for text in texts]
    threshold = (
        min(
            range(400),
            key=lambda step: sum(
                (raw_scores[doc_id] >= step / 4) != (doc_id < 20)
                for doc_id in train_ids
            ),
        )
        / 4
    )
    label_rows = [(doc_id, 1, int(doc_id < 20)) for doc_id in range(len(texts))]
    scored_df = toxicity_scores(
        spark,
        write_corpus(spark, tmp_path, documents=enumerate(texts), labels=label_rows),
    )
    assert threshold > 0
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(
        [1 / (1 + math.exp(threshold - score)) for score in raw_scores]
    )


def test_score_equal_to_threshold_is_toxic(spark):
    boundary_model = ToxicityModel(
        {"grax": -math.log(0.05)}, {}, ordinary=-1.0, log_k=0.0
    )
    assert score_toxicity(documents(spark, ["grax"]), boundary_model).select(
        "score", "predicted"
    ).first() == (0.5, 1)


def test_vocabulary_is_limited_only_by_sample_and_repeat_cap_can_be_disabled(spark):
    large_vocab_text = " ".join(
        "".join(chr(97 + int(digit)) for digit in f"{number:06d}")
        for number in range(110_000)
    )
    docs = documents(
        spark, [large_vocab_text] * 5 + ["grax " * 50] + ["ba " * 400_000] * 30
    )
    labels_df = labels(spark, [(doc_id, int(doc_id < 6)) for doc_id in range(36)])
    assert fit_toxicity(
        docs, labels_df, sample_rows=None, max_repeats=None
    ).words.keys() == {*large_vocab_text.split(), "grax"}
    assert (
        "grax"
        not in fit_toxicity(docs.filter("doc_id BETWEEN 5 AND 6"), labels_df).words
    )
    assert not fit_toxicity(docs, labels_df, sample_rows=1, max_repeats=None).words


def test_finds_all_toxic_passages_in_long_text_with_code_point_offsets(spark):
    text = f"İ😀 GRAX a grax! {generate_sentence(40_000, 1)} «zzorble zzorp» {generate_sentence(50, 2)} grax"
    [row] = score_toxicity(documents(spark, [text]), MODEL).collect()
    assert [text[start:end] for start, end, _, _ in row.passages] == [
        "GRAX a grax",
        "zzorble zzorp",
    ]
    assert [passage.log_odds for passage in row.passages] == pytest.approx([11.5, 12.0])
    assert row.predicted == 1


def test_unseen_inflections_are_matched_by_stem(spark, large_scale):
    texts = [
        generate_sentence(60, doc_id)
        + f" zzor{generate_sentence(1, -doc_id)} zzor{generate_sentence(1, doc_id)}"
        * (doc_id < 10)
        for doc_id in range(60)
    ]
    model = fit_toxicity(
        documents(spark, texts),
        labels(spark, [(doc_id, int(doc_id < 10)) for doc_id in range(60)]),
    )
    assert (list(model.words), list(model.stems)) == ([], ["zzor"])
    assert model.ordinary < 0
    scored_df = score_toxicity(
        documents(spark, ["you zzorxx zzoryy", generate_sentence(500, "clean")]), model
    )
    assert [row.predicted for row in scored_df.orderBy("doc_id").collect()] == [1, 0]


def test_calibration_avoids_false_positives_on_clean_documents_with_repeated_word(
    spark,
):
    counts = [8] * 30 + [2] * 3 + [0] * 200
    docs = documents(
        spark,
        [
            generate_sentence(40, doc_id) + " grax" * count
            for doc_id, count in enumerate(counts)
        ],
    )
    model = fit_toxicity(
        docs,
        labels(
            spark, [(doc_id, int(count == 8)) for doc_id, count in enumerate(counts)]
        ),
    )
    assert sorted(
        row.doc_id for row in score_toxicity(docs, model).collect() if row.predicted
    ) == list(range(30))


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark):
    docs = documents(
        spark, [(None, "grax grax"), (1, "fine"), (1, "fine"), (2, None), (3, "")]
    )
    docs = docs.withColumns({"score": lit("mine"), "toxic": lit(9), "row": lit(1)})
    assert Counter(
        row.score
        for row in score_toxicity(docs, MODEL).filter("predicted = 0").collect()
    ) == {0.0: 4}
    filtered_df = drop_toxic(docs, MODEL)
    assert filtered_df.columns == docs.columns
    assert sorted((row.doc_id, row.score) for row in filtered_df.collect()) == [
        (doc_id, "mine") for doc_id in (1, 1, 2, 3)
    ]
    assert (
        drop_toxic(
            docs,
            fit_toxicity(docs, labels(spark, [(None, 1), (1, None), (1, 0), (1, 0)])),
        ).count()
        == 5
    )
    assert (
        drop_toxic(
            docs.limit(0), fit_toxicity(docs.limit(0), labels(spark, []))
        ).collect()
        == []
    )
