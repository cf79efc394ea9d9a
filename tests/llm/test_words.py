"""Word cutting, hashing and chunking inside tasks."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm.words import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    hash_spans,
    hash_strings,
    letter_words,
    split_words,
    split_ranges_by_weight,
)


def to_word_lists(words):
    terms, indexes = words.vocabulary()
    in_order = terms.take(indexes).to_pylist()
    return [in_order[first:end] for first, end in zip(words.bounds, words.bounds[1:])]


@pytest.mark.parametrize("separator", [WHITE_SPACE, NOT_ALPHANUMERIC])
@settings(deadline=None)
@given(texts=st.lists(st.none() | st.text(), min_size=1))
def test_words_are_those_of_the_pattern(separator, texts):
    sliced = pa.array(["left out", *texts], pa.string()).slice(1)
    lowered = [(text or "").encode().lower().decode() for text in texts]
    expected = [
        [word for word in re.split(separator, text) if word] for text in lowered
    ]
    assert to_word_lists(split_words(sliced, separator)) == expected


def test_letter_words_know_other_scripts():
    assert to_word_lists(letter_words(pa.array(["«ÉTÉ» 12—Привет, a1b"]))) == [
        ["été", "привет", "a", "b"]
    ]


def test_hashes_depend_on_every_byte_and_not_on_the_place():
    distinct = [
        "a" * length + tail
        for length in range(1, 40)
        for tail in ("", "\0", "b", "12345678ABCDEFGH".lower())
    ]
    distinct += ["0" * 8 + "1" * 8 + "2" * 8, "0" * 8 + "2" * 8 + "1" * 8]
    words = split_words(pa.array([" ".join(distinct)]), WHITE_SPACE)
    hashes = hash_spans(words.data, words.starts, words.ends)
    assert len(set(hashes)) == len(distinct)
    np.testing.assert_array_equal(hashes, hash_strings(pa.array(distinct)))


def test_ranges_cover_everything_and_keep_a_heavy_item_whole():
    assert list(split_ranges_by_weight(np.array([3, 3, 50, 0, 1, 9, 2]), 10)) == [
        (0, 3),
        (3, 6),
        (6, 7),
    ]
    assert list(split_ranges_by_weight(np.array([], int), 10)) == []
