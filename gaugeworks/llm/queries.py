"""Queries that run the text operators over a directory's corpus tables to produce flat reports and training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from gaugeworks.llm.alignment import (
    align_tokens,
    build_vocabulary_map,
    with_link_support,
)
from gaugeworks.llm.chat import expand_examples
from gaugeworks.llm.corpus import read_corpus_table, read_documents
from gaugeworks.llm.decontamination import contamination_report
from gaugeworks.llm.language import fit_languages, identify_languages
from gaugeworks.llm.licenses import BASE_PHRASES, distinct_labels, scan_licenses
from gaugeworks.llm.packing import assemble_sequences, pack_documents
from gaugeworks.llm.positional_index import build_index
from gaugeworks.llm.quality import METRIC_COLUMNS, fit_quality, score_quality
from gaugeworks.llm.secrets import BASE_RULES, redact_secrets, scan_secrets
from gaugeworks.llm.token_store import write_token_store
from gaugeworks.llm.toxicity import fit_toxicity, score_toxicity
from gaugeworks.llm.urls import filter_urls, create_rules_df
from gaugeworks.workspace import new_scratch_path

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document belongs to ``fold``, based on the CRC-32 of its id. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using documents labelled good as the trusted set."""
    docs = read_documents(spark, data_dir)
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    )
    return score_quality(docs, model).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item ids."""
    index = build_index(read_documents(spark, data_dir))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_report(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, create_rules_df(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions the four base licenses, all its licenses, and their strictest terms."""
    base_notices = F.filter(
        "findings", lambda x: (x.kind == "notice") & x.statement.isin(*BASE_PHRASES)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices.word).alias("first_word"),
        array_max(base_notices.word).alias("last_word"),
        array_join(distinct_labels(base_notices), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        size("passages").cast("long").alias("n_passages"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest for the three base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with secrets redacted and ``n_chars`` recomputed."""
    return redact_secrets(read_documents(spark, data_dir)).withColumn(
        "n_chars", length("text").cast("long")
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one formatted example per assistant turn, with all earlier turns and a loss mask on the reply."""
    return expand_examples(read_corpus_table(spark, data_dir, "conversations"))


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of each packed piece's token ids, and move ``ids`` to the last column."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum of its token ids."""
    return with_checksum(pack_documents(read_documents(spark, data_dir))).drop("ids")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 token ids, with the piece boundaries of each sequence."""
    return assemble_sequences(pack_documents(read_documents(spark, data_dir)))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a binary token store, then read back each document's offset and checksum."""
    store = write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "token-store"),
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token alignment between two tokenizers, with corpus-wide support for its links."""
    aligned = align_tokens(read_documents(spark, data_dir))
    summary_cols = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    link_support = with_link_support(
        aligned.select(*summary_cols, digest, "pairs", "pair_links")
    )
    return link_support.select(*summary_cols, "n_best", "count_sum", "groups_sha256")


def linked_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlaps between the token ids of two tokenizers and flag the best match for each ``b_id``."""
    return build_vocabulary_map(align_tokens(read_documents(spark, data_dir))).select(
        "a_id", "b_id", "count", "is_best"
    )


def with_proof_digest(audit_results: DataFrame) -> DataFrame:
    """Replace each Merkle proof with ``proof_sha256``, the digest of its sibling hashes from leaf to root."""
    siblings = array_join(
        transform("proof", lambda level: concat(level.before, level.after)), ""
    )
    digest = sha2(siblings, 256).alias("proof_sha256")
    return audit_results.select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )
