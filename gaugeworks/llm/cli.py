"""Run a text processing job on a directory of corpus tables and write the result."""

import argparse
import functools
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.llm import merkle, queries
from gaugeworks.llm.corpus import read_corpus_table
from gaugeworks.llm.token_store import TokenStore, write_token_store
from gaugeworks.session import build_session
from gaugeworks.sources.storage import write_table

JOBS = (
    queries.quality_rules,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.language_id,
    queries.url_verdicts,
    queries.license_scan,
    queries.toxicity_scores,
    queries.secret_scan,
    queries.redacted_documents,
    queries.chat_examples,
    queries.packed_pieces,
    queries.training_sequences,
    queries.token_alignment,
    queries.linked_token_ids,
)


def _write_result(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str, output: str
) -> str:
    return f"Wrote {write_table(job(spark, data_dir), output).count()} rows to {output}"


def write_tokens(spark: SparkSession, data_dir: str, output: str) -> str:
    """Write all documents, ordered by id, as binary shards of token ids with a manifest."""
    shards = write_token_store(
        read_corpus_table(spark, data_dir, "documents"), output
    ).manifest
    n_tokens, n_bytes = shards.selectExpr(
        "coalesce(sum(n_tokens), 0)", "coalesce(sum(n_bytes), 0)"
    ).first()
    return f"Wrote {n_tokens} tokens in {n_bytes} bytes to {output}"


def verify_tokens(spark: SparkSession, token_dir: str, output: str) -> str:
    """Verify the integrity of each shard in a token store and write its status."""
    shards = write_table(TokenStore.open(spark, token_dir).verify(), output)
    n_intact, n_shards = shards.selectExpr(
        "count_if(status = 'intact')", "count(*)"
    ).first()
    return f"{n_intact} of {n_shards} shards are intact"


def write_manifest(spark: SparkSession, data_dir: str, output: str) -> str:
    """Write a Merkle manifest of all documents and report its root."""
    return f"The root is {merkle.write_manifest(read_corpus_table(spark, data_dir, 'documents'), output).root}"


def audit(spark: SparkSession, data_dir: str, manifest_dir: str, output: str) -> str:
    """Verify each document against a manifest and write the result with its inclusion proof."""
    docs = read_corpus_table(spark, data_dir, "documents")
    manifest = merkle.Manifest.open(spark, manifest_dir)
    n_failed = write_table(manifest.audit(docs), output).filter("NOT verified").count()
    return f"Against root {manifest.root}: {n_failed} changed or added, {manifest.missing(docs).count()} missing"


def compare_manifests(
    spark: SparkSession, earlier_dir: str, later_dir: str, output: str
) -> str:
    """List the documents added, changed or removed between two releases, using only their manifests."""
    earlier, later = (
        merkle.Manifest.open(spark, manifest_dir)
        for manifest_dir in (earlier_dir, later_dir)
    )
    counts = dict(
        write_table(later.changes_since(earlier), output)
        .groupBy("change")
        .count()
        .collect()
    )
    return ", ".join(
        f"{counts.get(change, 0)} {change}"
        for change in ("added", "changed", "removed")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the selected job and print its summary."""
    parser = argparse.ArgumentParser("gaugeworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (
        *JOBS,
        write_tokens,
        verify_tokens,
        write_manifest,
        audit,
        compare_manifests,
    ):
        run = functools.partial(_write_result, job) if job in JOBS else job
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__.replace("%", "%%")
        )
        for name in list(inspect.signature(run).parameters)[1:]:
            job_parser.add_argument(name)
        job_parser.set_defaults(run=run)
    arguments = vars(parser.parse_args(argv))
    run = arguments.pop("run")
    print(run(SparkSession.getActiveSession() or build_session(), **arguments))
