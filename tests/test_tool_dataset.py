"""Test the tool modelling dataset, its sliding windows and its train/validation/test splits."""

import math
from collections import Counter

import numpy as np
import pytest

from gaugeworks.jobs.tool_dataset import (
    labelled_runs,
    read_manifest,
    run_tool_dataset,
    run_tool_holdout,
)
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.splits import split_by_entity, split_random, split_stratified
from gaugeworks.operators.vectors import fit_scaling
from gaugeworks.operators.windows import select_healthy
from gaugeworks.plans import runs as run_queries
from gaugeworks.plans import windows as window_queries
from gaugeworks.plans.inputs import load_run_features, read_run_manifest
from tests import brute_force
from tests.support import add_rows, read_csv_rows, collect_by_key


def wide(long_pdf, value_col, template):
    return long_pdf.pivot(index="filename", columns="feature", values=value_col).loc[
        template.index, template.columns
    ]


def test_dataset_imputes_missing_values_with_exact_medians(spark, data_dir):
    runs, observed, imputed = brute_force.dataset(data_dir)
    long_pdf = run_queries.tool_dataset_job(spark, data_dir).toPandas()
    assert len(long_pdf) == imputed.size
    np.testing.assert_allclose(
        wide(long_pdf, "feature_value", imputed), imputed, rtol=1e-9, atol=1e-9
    )
    np.testing.assert_array_equal(wide(long_pdf, "imputed", imputed), observed.isna())
    np.testing.assert_array_equal(long_pdf.rul, runs.rul[long_pdf.filename])


def test_dataset_includes_only_features_from_manifest_runs(spark, tmp_path):
    add_rows(
        tmp_path,
        "milling_runs",
        [(name, 1, 1, 1, float(i), None) for i, name in enumerate("abcd")],
    )
    signals = [
        ("a", "x", [1]),
        ("b", "x", [4]),
        ("c", "x", [1e200]),
        ("unlisted", "a", [1]),
        ("unlisted", "x", [9]),
    ]
    folder = add_rows(
        tmp_path,
        "run_signals",
        [(name, "signals_sensor", *rest) for name, *rest in signals],
    )
    run_tool_dataset(
        read_run_manifest(spark, folder),
        load_run_features(spark, folder),
        f"{folder}/out",
    )
    dataset_df = spark.read.parquet(f"{folder}/out/dataset")
    assert dict(dataset_df.select("filename", "ch_x_rms").collect()) == {
        "a": 1,
        "b": 4,
        "c": 2.5,
        "d": 2.5,
    }
    assert read_csv_rows(f"{folder}/out/report") == [{"n_runs": "4", "n_features": "6"}]


def test_read_manifest_normalizes_and_validates_csv_headers(spark, tmp_path):
    header = " FileName ,Machine,TOOL,run, Cumulated_Tool_Contact_Time,wear"
    lines = [header, "a,1,2.0,1,10,NA", "b,1,2,2,50,7", "c,,2,3,60,"]
    (tmp_path / "good.csv").write_text("\n".join(lines))
    labelled_df = labelled_runs(read_manifest(spark, str(tmp_path / "good.csv")))
    actual = sorted(labelled_df.select("filename", "tool_key", "rul", "vb").collect())
    assert actual == [("a", "1_2", 40, None), ("b", "1_2", 0, 7)]
    (tmp_path / "bad.csv").write_text(
        "filename,machine,run,cumulated_tool_contact_time\n"
    )
    with pytest.raises(ValueError, match="absent: tool, wear"):
        read_manifest(spark, str(tmp_path / "bad.csv"))


@pytest.mark.usefixtures("any_scale")
def test_sliding_windows_match_brute_force_reference(spark, data_dir):
    runs, _, imputed = brute_force.dataset(data_dir)
    expected = brute_force.windows(runs, imputed)
    windows = collect_by_key(
        window_queries.run_sliding_windows(spark, data_dir), "filename"
    )
    assert windows.keys() == expected.keys()
    np.testing.assert_allclose(
        [windows[name].x for name in expected],
        list(expected.values()),
        rtol=1e-9,
        atol=1e-9,
    )
    assert [row.rul_share for row in windows.values()] == list(
        runs.rul_share[list(windows)]
    )


def test_scaling_and_window_splits_respect_tool_holdout(spark, data_dir, tmp_path):
    runs, _, imputed = brute_force.dataset(data_dir)
    tools = collect_by_key(
        run_tool_holdout(read_run_manifest(spark, data_dir), str(tmp_path / "split")),
        "tool_key",
    )
    splits = runs.tool_key.map(lambda key: tools[key].side)
    assert (
        dict(
            spark.read.parquet(str(tmp_path / "split"))
            .select("filename", "side")
            .collect()
        )
        == splits.to_dict()
    )
    holdout_counts = Counter(
        tool.stratum for tool in tools.values() if tool.side == "test"
    )
    assert holdout_counts == {tool.stratum: tool.n_held_out for tool in tools.values()}

    train_features = imputed[splits == "train"]
    z_scores = wide(
        window_queries.run_feature_scaling(spark, data_dir).toPandas(), "z", imputed
    )
    np.testing.assert_allclose(
        z_scores,
        (imputed - train_features.mean()) / train_features.std(ddof=0),
        atol=1e-8,
    )

    window_splits = dict(
        window_queries.window_validation_split(spark, data_dir)
        .select("filename", "side")
        .collect()
    )
    assert window_splits.keys() == brute_force.windows(runs, imputed).keys()
    assert all(
        (split == "test") == (splits[name] == "test")
        for name, split in window_splits.items()
    )
    counts = Counter(window_splits.values())
    assert counts["validation"] == math.ceil((counts["fit"] + counts["validation"]) / 5)


@pytest.mark.parametrize("folder", ["data_dir", "tiny_dir"])
def test_linear_reconstruction_matches_numpy_svd(spark, request, folder):
    folder = request.getfixturevalue(folder)
    runs, _, imputed = brute_force.dataset(folder)
    windows = brute_force.windows(
        runs, ((imputed - imputed.mean()) / imputed.std(ddof=0)).fillna(0)
    )
    vectors = np.reshape(list(windows.values()), (len(windows), -1))
    healthy_mask = runs.rul_share[list(windows)].to_numpy() > 0.5
    fit_mask = healthy_mask | (healthy_mask.sum() <= 10)
    centred = vectors - vectors[fit_mask].mean(axis=0)
    _, singular_values, components = np.linalg.svd(
        centred[fit_mask], full_matrices=False
    )
    basis = components[singular_values > 1e-8][:32]
    result = collect_by_key(
        window_queries.window_linear_reconstruction(spark, folder), "filename"
    )
    assert [result[name].fitted for name in windows] == list(fit_mask)
    expected = np.mean((centred - centred @ basis.T @ basis) ** 2, axis=1)
    np.testing.assert_allclose(
        [result[name].recon_error for name in windows], expected, rtol=1e-8, atol=1e-10
    )


@pytest.mark.parametrize(
    ("size", "held_out"), [(1, 0), (2, 1), (6, 2), (10, 2), (14, 4)]
)
def test_entity_holdout_size_rounds_half_to_even(spark, size, held_out):
    split_rows = split_by_entity(
        spark.range(size).selectExpr("id", "5D AS life"), "id", "life"
    ).collect()
    assert {(row.stratum, row.n_held_out) for row in split_rows} == {(0, held_out)}
    assert sum(row.side == "test" for row in split_rows) == held_out


def test_splits_have_exact_sizes_and_are_independent_of_partitioning_and_plan(
    spark, request
):
    def collect_splits(df):
        random_df = split_random(df, "id")
        stratified_df = split_stratified(df, "id", "label")
        return sorted(random_df.collect()), sorted(stratified_df.collect())

    df = spark.range(35).selectExpr("id", "int(id < 8) AS label")
    random_rows, stratified_rows = collect_splits(df)
    assert Counter(row.side for row in random_rows) == {"fit": 28, "validation": 7}
    assert Counter(row.label for row in stratified_rows if row.side == "test") == {
        0: 8,
        1: 3,
    }
    request.getfixturevalue("large_scale")
    assert collect_splits(df.repartition(3)) == (random_rows, stratified_rows)


@pytest.mark.parametrize(
    ("healthy", "selected", "fallback"), [(10, 20, True), (11, 11, False)]
)
def test_falls_back_to_all_windows_when_too_few_are_healthy(
    spark, healthy, selected, fallback
):
    windows_df = spark.range(20).selectExpr(
        f"IF(id < {healthy}, 0.6D, 0.5D) AS rul_share"
    )
    assert [row.fallback for row in select_healthy(windows_df).collect()] == [
        fallback
    ] * selected


def test_constant_feature_standardizes_to_exactly_zero(spark):
    vectors_df = create_small_dataframe(
        spark, [([1, 0.1],), ([2, 0.1],), ([3, 0.1],)], "v array<double>"
    )
    scaled = [
        row[0]
        for row in vectors_df.select(
            fit_scaling(vectors_df, "v").standardize("v")
        ).collect()
    ]
    assert scaled == [
        [pytest.approx(-(1.5**0.5)), 0],
        [0, 0],
        [pytest.approx(1.5**0.5), 0],
    ]
