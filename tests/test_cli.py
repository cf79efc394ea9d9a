"""End-to-end tests that run the CLI commands against files on disk."""

import pandas as pd
import pytest

from gaugeworks.cli import QUERIES, main
from gaugeworks.jobs.tool_life import read_signal_folder
from gaugeworks.sources.tables import table_path
from tests.media import npz_bytes, write_files
from tests.support import read_csv_rows, read_stored_rows

pytestmark = pytest.mark.usefixtures("spark")


def unpack_table(data_dir, table_name, output_dir):
    return write_files(
        output_dir,
        {
            row["filepath"]: row["content"]
            for row in read_stored_rows(data_dir, table_name)
        },
    )


def test_queries_are_listed_and_run_by_name(tiny_dir, capsys):
    main(["list-queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(["query", "run_profile", tiny_dir])
    assert "n_machines" in capsys.readouterr().out


def test_flow_commands_write_clean_and_model_outputs(tiny_dir, tmp_path):
    main(
        [
            "clean-flow-log",
            table_path(tiny_dir, "flow_records"),
            f"{tmp_path}/clean",
            f"{tmp_path}/model",
        ]
    )
    assert (
        len(read_csv_rows(tmp_path / "clean"))
        == len(read_csv_rows(tmp_path / "model"))
        > 0
    )
    exports_dir = unpack_table(tiny_dir, "flow_exports", tmp_path / "exports")
    main(["clean-flow-exports", exports_dir, f"{tmp_path}/clean", f"{tmp_path}/model"])
    assert list(tmp_path.glob("model/filepath=*/part-*"))


def test_dataset_and_fault_commands_print_reports(tiny_dir, tmp_path, capsys):
    main(["build-tool-dataset", tiny_dir, f"{tmp_path}/tools"])
    assert "n_runs" in capsys.readouterr().out
    main(
        [
            "diagnose-faults",
            table_path(tiny_dir, "sensor_vectors"),
            f"{tmp_path}/faults",
            "--epochs",
            "1",
        ]
    )
    assert "auc" in capsys.readouterr().out


def test_watch_processes_available_data_and_prints_table(tiny_dir, tmp_path, capsys):
    main(["watch", "tool-wear", tiny_dir, str(tmp_path)])
    assert "last_wear" in capsys.readouterr().out


def test_tool_life_trains_and_scores_from_manifest_and_signal_files(
    spark, tiny_dir, tmp_path
):
    channels_by_file = {}
    for row in read_stored_rows(tiny_dir, "run_signals"):
        samples = pd.Series(row["samples"], dtype=float).to_numpy()
        channels_by_file.setdefault(row["filename"], {})[
            f"{row['grp']}/{row['channel']}"
        ] = samples
    input_dir = write_files(
        tmp_path / "data",
        {name: npz_bytes(channels) for name, channels in channels_by_file.items()},
    )
    pd.DataFrame(read_stored_rows(tiny_dir, "milling_runs")).to_csv(
        f"{input_dir}/filelist.csv", index=False
    )
    options = "--window 5 --family recurrent --anomaly-epochs 1 --regressor-epochs 2 --trials 2".split()
    main(["train-tool-life", input_dir, f"{tmp_path}/models", *options])
    assert len(read_csv_rows(tmp_path / "models/experiment_results")) == 5
    main(
        [
            "score-tool-life",
            input_dir,
            f"{tmp_path}/models",
            "attention",
            f"{tmp_path}/scores",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/scores").where("is_latest").count() == 4
    assert len(list(tmp_path.glob("models/feature_cache/*/features/0*"))) == 1


def test_fan_sound_trains_from_class_directories_and_scores_with_best_model(
    spark, tiny_dir, tmp_path
):
    clips_dir = unpack_table(tiny_dir, "fan_clips", tmp_path / "clips")
    main(
        [
            "train-fan-sound",
            f"{clips_dir}/FAN_sound_OK",
            f"{clips_dir}/FAN_sound_error",
            f"{tmp_path}/out",
        ]
    )
    [best] = [
        row
        for row in read_csv_rows(tmp_path / "out/model_comparison")
        if row["is_best"] == "true"
    ]
    main(["score-fan-sound", clips_dir, f"{tmp_path}/out", f"{tmp_path}/judged"])
    assert (
        spark.read.parquet(f"{tmp_path}/judged/verdicts").first().model == best["model"]
    )


def test_image_inspection_trains_models_from_directory_tree(spark, tiny_dir, tmp_path):
    main(
        [
            "inspect-images",
            unpack_table(tiny_dir, "product_images", tmp_path / "photos"),
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out/models").count() == 3
    main(["inspect-patches", f"{tmp_path}/photos", f"{tmp_path}/patches"])
    assert spark.read.parquet(f"{tmp_path}/patches/models").count() == 3


def test_boosted_cross_validated_and_spectrum_models_are_saved_and_used(
    spark, data_dir, tmp_path
):
    models_dir = f"{tmp_path}/models"
    scores_dir = f"{tmp_path}/scores"
    main(
        ["boost-tool-life", data_dir, models_dir, "--max-trees", "2", "--buckets", "3"]
    )
    main(["score-boosted-life", data_dir, models_dir, f"{scores_dir}/boosted"])
    main(
        [
            "cross-validate-tool-life",
            data_dir,
            models_dir,
            "--folds",
            "2",
            "--trials",
            "2",
            "--buckets",
            "3",
        ]
    )
    main(["score-tool-life", data_dir, models_dir, "best", f"{scores_dir}/best"])
    for options in ([], ["--saved"]):
        main(
            [
                "score-spectra",
                data_dir,
                f"{models_dir}/spectra",
                f"{scores_dir}/spectra",
                *options,
            ]
        )
    n_boosted, n_spectra, n_best = (
        spark.read.parquet(f"{scores_dir}/{name}").count()
        for name in ("boosted", "spectra", "best")
    )
    assert 0 < n_boosted == n_spectra < n_best
    assert len(list(tmp_path.glob("models/feature_cache/*/colocated/*/buckets_*"))) == 1


def test_alert_rules_are_added_and_applied(tiny_dir, tmp_path, capsys):
    main(["add-alert-rule", f"{tmp_path}/rules", "FROM_NOW", "down"])
    main(
        [
            "add-alert-rule",
            f"{tmp_path}/rules",
            "ALL_ALONG",
            "down",
            "--since",
            "2020-01-01T00:00Z",
        ]
    )
    assert "FROM_NOW" in capsys.readouterr().out
    main(["watch-alert-rules", tiny_dir, f"{tmp_path}/rules", f"{tmp_path}/out"])
    stdout = capsys.readouterr().out
    assert "ALL_ALONG" in stdout and "FROM_NOW" not in stdout
