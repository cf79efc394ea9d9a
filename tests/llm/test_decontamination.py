"""Tests for the positional index and contamination report against a sliding-window reference implementation."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from gaugeworks.llm.corpus import SCHEMAS
from gaugeworks.llm.decontamination import contamination_report, drop_contaminated
from gaugeworks.llm.positional_index import build_index, find_phrases
from gaugeworks.llm.queries import benchmark_contamination
from tests.llm.texts import documents, generate_sentence, table
from tests.support import collect_by_key

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination_report(texts, benchmark):
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize_words(text)
        for pos in range(max(len(words) - 9, 1) if words else 0):
            items_by_ngram[tuple(words[pos : pos + 10])].add(str(item_id))
    ngram_sizes = set(map(len, items_by_ngram))
    report = {}
    for key, text in texts.items():
        words, matched_positions, matched_items = tokenize_words(text), set(), set()
        for pos, size in (
            (pos, size) for size in ngram_sizes for pos in range(len(words) - size + 1)
        ):
            if item_ids := items_by_ngram.get(tuple(words[pos : pos + size])):
                matched_positions.update(range(pos, pos + size))
                matched_items |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_items)).encode()).hexdigest()
        report[key] = (
            key,
            len(words),
            len(matched_positions),
            len(matched_items),
            digest,
            bool(matched_positions),
        )
    return report


def find_phrase_matches(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        matched = 0
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            matched += word == phrase[matched]
            if matched == len(phrase):
                yield start, end, end - start - matched
                break


def test_report_matches_reference(spark, corpus):
    rows = collect_by_key(
        benchmark_contamination(spark, corpus.folder).drop("n_near_items"), "doc_id"
    )
    assert rows == reference_contamination_report(corpus.texts, corpus.benchmark)
    assert any(row.contaminated for row in rows.values())


def test_phrase_and_proximity_search_with_frequent_words_across_segments(
    spark, large_scale
):
    rng = random.Random(0)
    texts = [rng.choices("aaaabbcd", k=rng.randrange(40)) for _ in range(60)]
    phrases = {" ".join(rng.choices("aabbcdz", k=rng.randint(1, 6))) for _ in range(60)}
    index = build_index(documents(spark, map(" ".join, texts)), segment_bytes=200)
    matches_df = find_phrases(
        index, table(spark, zip(phrases), "phrase string"), slop=2
    )
    assert sorted(
        matches_df.select("doc_id", "phrase", "start", "end", "gaps").collect()
    ) == sorted(
        (key, phrase, *match)
        for key, words in enumerate(texts)
        for phrase in phrases
        for match in find_phrase_matches(words, phrase.split(), 2)
    )


def test_edge_case_documents_and_benchmark_items(spark):
    items = [
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (9, "Short, item!"),
        (None, "nameless"),
        (3, None),
        (4, "?!"),
    ]
    rows = [
        (1, f"short ITEM -- {BENCHMARK_ITEM.upper()} tail"),
        (1, "the same id, but clean"),
        (None, "nameless"),
        (2, BENCHMARK_ITEM.replace("six", "six and a")),
        (3, "it ends short"),
        (4, "item begins the next"),
        (5, None),
    ]
    docs = documents(spark, rows).withColumns(
        {"segment": lit("mine"), "phrase": lit(1)}
    )
    docs = docs.coalesce(1).sortWithinPartitions("doc_id")
    benchmark = table(spark, items, SCHEMAS["benchmark"])
    report = contamination_report(build_index(docs), benchmark).orderBy(
        "doc_id", "n_words"
    )
    assert report.collect() == [
        (None, 1, 1, [], [], True),
        (1, 5, 0, [], [], False),
        (1, 14, 13, [9, 10], [], True),
        (2, 13, 0, [], [10], False),
        (3, 3, 0, [], [], False),
        (4, 4, 0, [], [], False),
        (5, 0, 0, [], [], False),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert Counter((row.doc_id, row.segment) for row in clean_df.collect()) == {
        (key, "mine"): 1 for key in (2, 3, 4, 5)
    }


def test_empty_tables(spark):
    benchmark = table(spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"])
    assert (
        contamination_report(build_index(documents(spark, [])), benchmark).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [BENCHMARK_ITEM]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_keeps_clean_null_id_rows_when_another_null_id_row_is_contaminated(
    spark, any_scale
):
    item = generate_sentence(12, "item")
    clean_rows = [
        (None, generate_sentence(30, 1)),
        (None, None),
        (1, generate_sentence(30, 2)),
        (2, ""),
    ]
    docs = documents(spark, [*clean_rows, (None, f"see {item}"), (3, f"{item} again")])
    clean_df = drop_contaminated(
        docs, table(spark, [(1, item)], "item_id bigint, text string")
    )
    assert sorted(map(tuple, clean_df.collect()), key=str) == sorted(
        clean_rows, key=str
    )
