"""Benchmark decontamination: use a positional index to find training documents that overlap with test items."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from gaugeworks.llm.positional_index import build_index, find_phrases, indexed_documents
from gaugeworks.llm.words import NOT_ALPHANUMERIC, lower_ascii, word_array
from gaugeworks.operators.joins import (
    join_lookup,
    join_sparse_lookup,
    materialize_lookup,
    unique_column_name,
)
from gaugeworks.workspace import materialize, delete_intermediate

WINDOW_WORDS = 10

_ROW_KEY = ["segment", "doc_no"]


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``phrase`` for each word n-gram. An item shorter than ``ngram_size`` yields one phrase."""
    words = word_array(lower_ascii(col("text")), NOT_ALPHANUMERIC)
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    return (
        benchmark.select("item_id", words.alias("words"))
        .filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .select(
            "item_id",
            array_join(F.slice("words", col("start"), ngram_size), " ").alias("phrase"),
        )
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by exact matches in each indexed row, counting overlaps once."""
    preceding_rows = (
        Window.partitionBy(*_ROW_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new = greatest(
        col("end") - greatest(F.max("end").over(preceding_rows), "start"), lit(0)
    )
    return (
        matches.filter("gaps = 0")
        .withColumn("fresh", n_new)
        .groupBy(*_ROW_KEY)
        .agg(F.sum("fresh").alias("n_hit"))
    )


def _collect_matched_items(matches: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Collect, per indexed row, the ids of items with an exact match (``exact``) and with any match (``near``)."""
    best_matches = matches.groupBy(*_ROW_KEY, "phrase").agg(F.min("gaps").alias("gaps"))
    return (
        join_lookup(best_matches, ngrams, ["phrase"])
        .groupBy(*_ROW_KEY)
        .agg(
            collect_set(when(col("gaps") == 0, col("item_id"))).alias("exact"),
            collect_set("item_id").alias("near"),
        )
    )


def contamination_report(
    index: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 2,
) -> DataFrame:
    """Report benchmark contamination for each indexed row.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``near_item_ids`` and ``contaminated``. ``n_hit`` counts
    the words covered by exact matches of benchmark n-grams, and any such match marks the row as contaminated.
    ``item_ids`` lists the exactly matched items, sorted. ``near_item_ids`` lists additional items with an n-gram
    that matches when up to ``slop`` intervening words are allowed.

    Texts are not truncated, and null or empty texts have no words. Each row is reported separately, even if its id
    is null or duplicated. Duplicate items count once, and an item with a null id contributes to ``n_hit`` but is not
    listed. An empty benchmark flags no rows. Other columns are ignored.
    """
    ngrams = materialize(build_benchmark_ngrams(benchmark, ngram_size).distinct())
    matches = find_phrases(index, ngrams, slop)
    hits = _collect_matched_items(matches, ngrams).join(
        _count_matched_words(matches).hint("merge"), _ROW_KEY, "left"
    )

    def sort_or_empty(items: Column) -> Column:
        return sort_array(coalesce(items, array()))

    return (
        indexed_documents(index)
        .join(hits.hint("merge"), _ROW_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            sort_or_empty(col("exact")).alias("item_ids"),
            sort_or_empty(array_except("near", "exact")).alias("near_item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` that match a benchmark n-gram within ``slop``, preserving all columns.

    Rows that share an id are kept or dropped together, and a row with a null id is keyed by a hash of its text. Null
    and empty texts are kept. The index is larger than the texts, so it is deleted as soon as the contaminated ids
    are materialized.
    """
    doc_key = coalesce("doc_id", xxhash64("text"))
    join_key = unique_column_name(docs, "_identity")
    index = build_index(docs.select(doc_key.alias("doc_id"), "text"))
    contaminated_ids = (
        find_phrases(index, build_benchmark_ngrams(benchmark, ngram_size), slop)
        .select(col("doc_id").alias(join_key))
        .distinct()
    )
    contaminated_ids, _ = materialize_lookup(contaminated_ids)
    delete_intermediate(index)
    return join_sparse_lookup(
        docs.withColumn(join_key, doc_key), contaminated_ids, join_key, "left_anti"
    ).drop(join_key)
