"""Tests for the text jobs CLI. The chat turns and the credential are fake."""

import pytest

from gaugeworks.llm.cli import JOBS, main
from tests.llm.texts import write_corpus


@pytest.fixture
def run(spark, tmp_path):
    turns = [(1, 0, "user", "hello"), (1, 1, "assistant", "good day")]
    folder = write_corpus(
        spark,
        tmp_path,
        documents=[(1, "token = made-up-value"), (2, None)],
        conversations=turns,
    )

    def run_and_collect(job):
        main([job, folder, f"{folder}/out"])
        return spark.read.parquet(f"{folder}/out").collect()

    return run_and_collect


def test_jobs_write_redacted_documents_chat_examples_and_training_sequences(run):
    redacted = {
        row.doc_id: (row.text, row.n_chars) for row in run("redacted-documents")
    }
    assert redacted == {1: ("token = [REDACTED]", 18), 2: (None, None)}
    [example] = run("chat-examples")
    assert example.text[example.loss_start : example.loss_end] == "good day"
    [sequence] = run("training-sequences")
    assert {piece.doc_id for piece in sequence.boundaries} == {1, 2}
    assert [
        sequence.input_ids[piece.offset + piece.length - 1]
        for piece in sequence.boundaries
    ] == [1, 1]


def test_token_manifest_and_audit_commands_print_summaries(spark, tmp_path, capsys):
    released_folder = write_corpus(
        spark, tmp_path / "released", documents=[(1, "one"), (2, "two"), (3, None)]
    )
    altered_folder = write_corpus(
        spark, tmp_path / "altered", documents=[(1, "one"), (2, "too")]
    )
    main(["write-tokens", released_folder, f"{tmp_path}/tokens"])
    main(["write-manifest", released_folder, f"{tmp_path}/manifest"])
    main(["audit", altered_folder, f"{tmp_path}/manifest", f"{tmp_path}/audit"])
    main(["verify-tokens", f"{tmp_path}/tokens", f"{tmp_path}/shards"])
    main(
        [
            "compare-manifests",
            f"{tmp_path}/manifest",
            f"{tmp_path}/manifest",
            f"{tmp_path}/changes",
        ]
    )
    tokens_output, manifest_output, audit_output, verify_output, compare_output = (
        capsys.readouterr().out.splitlines()
    )
    assert tokens_output.startswith("Wrote 5 tokens")
    assert (verify_output, compare_output) == (
        "1 of 1 shards are intact",
        "0 added, 0 changed, 0 removed",
    )
    assert (
        audit_output
        == f"Against root {manifest_output.split()[-1]}: 1 changed or added, 1 missing"
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_output = capsys.readouterr().out
    assert all(job.__name__.replace("_", "-") in help_output for job in JOBS)
