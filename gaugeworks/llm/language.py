"""Word-based language identification with character n-gram backoff (after Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean log frequency of its known character n-grams, using the longest length with a match. Training is
a word count in Spark, from which the n-gram counts are derived. Inference requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
)

from gaugeworks.functions.numeric import seeded_uniform
from gaugeworks.llm.corpus import BATCH_BYTES, map_chunks, with_computed_columns
from gaugeworks.llm.words import (
    NOT_LETTER,
    Words,
    hash_spans,
    hash_strings,
    letter_words,
    ragged_indices,
    split_words,
)
from gaugeworks.operators.joins import join_lookup
from gaugeworks.workspace import materialize, materialize_with_metrics

UNDETERMINED = "und"

# Default training sample size, in bytes of labelled text.
SAMPLE_BYTES = 64 << 20

_WORD_FEATURE_LENGTH = 0
# Smoothing frequency for features unseen in a language, capped at half the frequency of the rarest feature.
_UNSEEN_FREQUENCY = 2e-6


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: ``languages`` and feature ``tables``, one for words followed by one per n-gram length from 1.

    Each table is three parallel arrays sorted by the first: feature hash, language index and gain (log frequency
    ratio) for that language.
    """

    languages: list[str]
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _word_counts(labelled_docs: DataFrame) -> DataFrame:
    def count_words(chunk: pa.RecordBatch) -> list:
        words = letter_words(chunk["text"])
        languages = chunk["lang"].dictionary_encode()
        terms, term_ids = words.vocabulary()
        lang_ids = languages.indices.to_numpy().astype(np.int64)
        keys, counts = np.unique(
            np.repeat(lang_ids, words.counts()) << 32 | term_ids, return_counts=True
        )
        return [
            languages.dictionary.take(keys >> 32),
            terms.take(keys & 0xFFFFFFFF),
            counts,
        ]

    schema_ddl = "lang string, feature string, count bigint"
    partial_counts = map_chunks(
        labelled_docs.select("lang", "text").dropna(),
        count_words,
        schema_ddl,
        BATCH_BYTES,
    )
    return partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))


def feature_frequencies(labelled_docs: DataFrame, max_ngram_size: int = 4) -> DataFrame:
    """Compute the relative ``frequency`` of each ``feature`` per ``lang`` across all labelled texts.

    ``length`` is 0 for a word and otherwise the length of a character n-gram. Words are padded with a space on each
    side before n-grams are extracted.
    """
    word_counts = materialize(_word_counts(labelled_docs))
    counts = word_counts.withColumn("length", lit(_WORD_FEATURE_LENGTH))
    # Extract only the longest n-gram ending at each character, since the shorter ones are its suffixes.
    padded = concat(lit("_" * (max_ngram_size - 1) + " "), "feature", lit(" "))
    longest_ngram = explode(
        regexp_extract_all(padded, lit(f"(?=([^\\p{{Cs}}]{{{max_ngram_size}}}))"))
    )
    suffix = right(col("ngram"), col("length"))
    ngram_counts = (
        word_counts.withColumn("ngram", longest_ngram)
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .withColumn("length", explode(sequence(lit(1), lit(max_ngram_size))))
        .filter(~suffix.startswith("_") & (suffix != " "))
        .groupBy("lang", suffix.alias("feature"), "length")
        .agg(F.sum("count").alias("count"))
    )
    counts = counts.unionByName(materialize(ngram_counts))
    totals = counts.groupBy("lang", "length").agg(F.sum("count").alias("total"))
    with_totals = join_lookup(counts, totals, ["lang", "length"])
    return with_totals.selectExpr(
        "lang", "length", "feature", "count / total AS frequency"
    )


def _sample_by_language(labelled_docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample whole rows totalling about ``sample_bytes``, with an equal budget and at least one text per language."""
    docs = (
        labelled_docs.select("lang", "text")
        .dropna()
        .withColumn("draw", seeded_uniform(0, 1, 0, "text"))
    )
    sizes = docs.groupBy("lang").agg(
        F.sum(octet_length("text")).alias("size"), F.min("draw").alias("first_draw")
    )
    sizes, n_languages, total_bytes = materialize_with_metrics(
        sizes, count("*"), F.sum("size")
    )
    if total_bytes <= sample_bytes:
        return labelled_docs
    return join_lookup(docs, sizes, ["lang"]).filter(
        f"draw = first_draw OR draw * size < {sample_bytes // n_languages}"
    )


def fit_languages(
    labelled_docs: DataFrame,
    max_ngram_size: int = 4,
    sample_bytes: int | None = SAMPLE_BYTES,
) -> LanguageModel:
    """Fit a language identification model on rows with non-null ``text`` and ``lang``.

    If their text exceeds ``sample_bytes``, whole rows are sampled by text hash down to about that size; None uses all
    rows. Sampling is the only limit on model size: every word and n-gram in the training rows is kept, however rare.
    A feature's gain is the log ratio of its frequency to the frequency assumed for unseen features.
    """
    frequencies = feature_frequencies(
        (
            _sample_by_language(labelled_docs, sample_bytes)
            if sample_bytes
            else labelled_docs
        ),
        max_ngram_size,
    )

    def hash_features(batch: pa.RecordBatch) -> list:
        return [
            batch["lang"],
            batch["length"],
            hash_strings(batch["feature"]).view(np.int64),
            batch["frequency"],
        ]

    features = map_chunks(
        frequencies,
        hash_features,
        "lang string, length int, hash bigint, frequency double",
    )
    features = features.drop("chunk").toArrow()
    unseen_frequency = np.min(
        features["frequency"].to_numpy() / 2, initial=_UNSEEN_FREQUENCY
    )
    languages = sorted(features["lang"].unique().to_pylist())
    tables = []
    for length in range(max_ngram_size + 1):
        table = features.filter(pc.equal(features["length"], length)).sort_by("hash")
        lang_ids = pc.index_in(table["lang"], pa.array(languages, pa.string()))
        gains = np.log(table["frequency"].to_numpy() / unseen_frequency).astype(
            np.float32
        )
        tables.append((table["hash"].to_numpy(), lang_ids.to_numpy(), gains))
    return LanguageModel(languages, tables)


def _compute_backoff_gains(words: Words, model: LanguageModel) -> np.ndarray:
    """Compute the mean gain of known features per word and language, using the first backoff table with a match."""
    n_languages = len(model.languages)
    gains = np.zeros((len(words.starts), n_languages))
    char_offsets = words.character_starts()
    starts = np.searchsorted(char_offsets, words.starts - 1)
    ends = np.searchsorted(char_offsets, words.ends + 1)
    pending = np.arange(len(gains))
    for length in (_WORD_FEATURE_LENGTH, *range(len(model.tables) - 1, 0, -1)):
        if length == _WORD_FEATURE_LENGTH:
            word_ids = pending
            spans = (words.starts, words.ends)
        else:
            pending_indices, offsets = ragged_indices(
                np.maximum(ends[pending] - starts[pending] - length + 1, 0)
            )
            word_ids = pending[pending_indices]
            spans = (
                char_offsets[starts[word_ids] + offsets],
                char_offsets[starts[word_ids] + offsets + length],
            )
        known_hashes, lang_ids, known_gains = model.tables[length]
        unique_hashes, inverse = np.unique(
            hash_spans(words.data, *spans).view(np.int64), return_inverse=True
        )
        lows, highs = (
            np.searchsorted(known_hashes, unique_hashes, side)[inverse]
            for side in ("left", "right")
        )
        feature_ids, offsets = ragged_indices(highs - lows)
        entries = lows[feature_ids] + offsets
        match_counts = np.bincount(word_ids[highs > lows], minlength=len(gains))
        weighted_gains = known_gains[entries] / match_counts[word_ids[feature_ids]]
        np.add.at(
            gains.ravel(),
            word_ids[feature_ids] * n_languages + lang_ids[entries],
            weighted_gains,
        )
        pending = pending[match_counts[pending] == 0]
    return gains


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean gain over the whole text, and its softmax ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Ties, such
    as for an entirely unknown script, are broken alphabetically. Each row is classified by its text alone, and empty
    input gives empty output. Existing columns are preserved unless an output column has the same name.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(chunk: pa.RecordBatch) -> list:
        if not model.languages:
            return [[UNDETERMINED] * len(chunk), np.zeros(len(chunk))]
        words = letter_words(chunk["text"])
        terms, term_ids = words.vocabulary()
        gains = _compute_backoff_gains(split_words(terms, NOT_LETTER), model)
        row_indices = words.owners()
        totals = np.column_stack(
            [
                np.bincount(row_indices, column[term_ids], len(chunk))
                for column in gains.T
            ]
        )
        exp_scores = np.exp(totals / np.maximum(words.counts(), 1)[:, None])
        has_letters = (
            pc.match_substring_regex(chunk["text"], r"\p{L}")
            .fill_null(False)
            .to_numpy(False)
        )
        predicted_ids = np.where(
            has_letters, exp_scores.argmax(axis=1), len(model.languages)
        )
        return [
            labels.take(predicted_ids),
            has_letters * exp_scores.max(axis=1) / exp_scores.sum(axis=1),
        ]

    return with_computed_columns(docs, predict, "lang_pred string, score double")
