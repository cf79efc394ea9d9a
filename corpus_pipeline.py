"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage consumes the previous stage's output. Results are written to Parquet and read back, so losing an executor
recomputes at most part of one stage. All stages except the last preserve their input columns, regardless of name.
Null and empty texts pass every filter and are packed as a single end-of-document token. Very long texts are
evaluated without truncation and span as many sequences as needed. The toxicity and similarity thresholds are
inclusive. Duplicate rows are deduplicated unless their id is null. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gaugeworks.llm.corpus import read_corpus_table, read_documents
from gaugeworks.llm.decontamination import drop_contaminated
from gaugeworks.llm.near_duplicates import drop_near_duplicates
from gaugeworks.llm.packing import pack_documents
from gaugeworks.llm.queries import with_checksum
from gaugeworks.llm.secrets import redact_secrets
from gaugeworks.llm.toxicity import drop_toxic, fit_toxicity
from gaugeworks.workspace import write_intermediate


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fit on the labelled ones. Drops nothing if either class is missing."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping the smallest id per group."""
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole item if it is shorter."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if that column exists. No documents are dropped."""
    updated_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return redact_secrets(docs).withColumns(updated_columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into chunks packed into 2,048-token sequences."""
    return with_checksum(pack_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_intermediate(stage(spark, docs, sf_dir), name)
    return docs
