"""Test ranks, quantiles, joins and windows for exactness under both plans and load balance under the large one."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.joins import (
    join_lookup,
    join_sparse_lookup,
    filter_by_entities,
)
from gaugeworks.operators.metrics import approximate_auc
from gaugeworks.operators.quantiles import (
    cap_outliers,
    fit_caps,
    quantile_bins,
    quantiles,
)
from gaugeworks.operators.ranking import (
    top_n_per_group,
    mark_best,
    running_sums,
    with_rank,
)
from gaugeworks.operators.signals import approximate_medians
from gaugeworks.operators.windows import trailing_rows
from gaugeworks.workspace import BROADCAST_BYTES_CONF
from tests.support import get_physical_plan, collect_by_key, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_max_partition_fraction(df):
    partition_sizes = np.bincount(
        df.select("*", spark_partition_id().alias("task")).toPandas().task
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two thirds of its rows in one group and the rest in a null group and many small ones."""
    group_expr = "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 2 = 0 THEN string(id % 70) END AS grp"
    return spark.range(3000).selectExpr("id", group_expr, "hash(id) % 40 AS value")


@pytest.mark.usefixtures("any_scale")
def test_running_sums_match_python_reference(skewed):
    sums_by_id = collect_by_key(
        running_sums(skewed, [desc("value"), "id"], {"so_far": col("value")}, ["grp"]),
        "id",
    )
    sorted_rows = sorted(
        skewed.collect(), key=lambda row: (str(row.grp), -row.value, row.id)
    )
    assert len(sums_by_id) == len(sorted_rows)
    for _, group in itertools.groupby(sorted_rows, lambda row: row.grp):
        results = [sums_by_id[row.id] for row in group]
        assert [row.so_far for row in results] == list(
            itertools.accumulate(row.value for row in results)
        )
        assert {row.so_far_total for row in results} == {results[-1].so_far}


@pytest.mark.usefixtures("large_scale")
def test_hot_key_is_distributed_across_partitions(spark, skewed):
    hot_key_df = skewed.where("grp = 'hot'")
    with session_settings(spark, NO_COALESCE_CONF):
        ranked_df = with_rank(hot_key_df, ["id"], ["grp"])
        assert get_max_partition_fraction(ranked_df) < 0.2
        assert (
            get_max_partition_fraction(
                join_lookup(hot_key_df, hot_key_df.groupBy("grp").count(), ["grp"])
            )
            < 0.3
        )
        assert (
            get_max_partition_fraction(
                trailing_rows(ranked_df, "grp", "rank_no", "value", 3, "x")
            )
            < 0.3
        )


@pytest.mark.usefixtures("large_scale")
def test_ranks_are_stable_after_shuffle_file_loss(spark, skewed):
    with session_settings(spark, NO_COALESCE_CONF):
        ranked_df = with_rank(skewed, ["value", "id"], ["grp"])
        original_ranks = collect_by_key(ranked_df, "id")
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert collect_by_key(ranked_df, "id") == original_ranks


@pytest.mark.usefixtures("any_scale")
def test_lookup_join_is_null_safe_and_preserves_all_rows(skewed):
    counts_df = skewed.groupBy("grp").count()
    joined_rows = join_lookup(skewed, counts_df, ["grp"]).collect()
    expected = dict(counts_df.collect())
    assert len(joined_rows) == 3000
    assert all(row["count"] == expected[row.grp] for row in joined_rows)
    hot_key_df = skewed.where("grp = 'hot'").select("grp")
    assert filter_by_entities(skewed, hot_key_df).count() == 2000
    assert filter_by_entities(skewed, hot_key_df, keep=False).count() == 1000


@pytest.mark.usefixtures("any_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_join_matches_native_join_regardless_of_column_names(spark, how):
    edge_case_cols = {
        name: lit("mine")
        for name in ("_right_0", "_salt", "_SALTS", "_word_no", "_set_bits", "a.b")
    }
    df = (
        spark.range(300)
        .selectExpr("int(IF(id < 100, 7, nullif(id % 150, 0))) AS key", "id")
        .withColumns(edge_case_cols)
    )
    keys = (None, 1 << 40, *range(7, 150, 12))
    lookup_df = create_small_dataframe(
        spark, [(key, str(key)) for key in keys], "key bigint, value string"
    )
    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    joined_df = join_sparse_lookup(df, lookup_df, "key", how)
    assert joined_df.dtypes == expected_df.dtypes
    assert sorted(joined_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_sparse_lookup_join_shuffles_few_unmatched_rows(spark, monkeypatch):
    shuffled_counts = []
    monkeypatch.setattr(
        "gaugeworks.operators.joins._salted_join",
        lambda df, *_: shuffled_counts.append(df.count()),
    )
    with session_settings(spark, {BROADCAST_BYTES_CONF: str(32 << 10)}):
        join_sparse_lookup(spark.range(1_000_000), spark.range(0, 1_000_000, 40), "id")
    assert 25_000 <= shuffled_counts[0] < 25_000 + 975_000 / 10


def test_only_small_lookups_are_broadcast(request, skewed):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(skewed, skewed.groupBy("grp").count(), ["grp"])
    )
    request.getfixturevalue("large_scale")
    assert "SortMergeJoin" in get_physical_plan(
        join_lookup(skewed, skewed.groupBy("grp").count(), ["grp"])
    )


@pytest.mark.usefixtures("any_scale")
def test_quantiles_are_exact_when_large_groups_use_bracketing(spark, monkeypatch):
    monkeypatch.setattr("gaugeworks.operators.quantiles._TASKS_PER_BAND", 2)
    df = spark.range(120_003, numPartitions=7).selectExpr(
        "CASE WHEN id < 60000 THEN 'spread' WHEN id < 120000 THEN 'tied' ELSE string(id % 2) END AS grp",
        "IF(id % 97 = 1, NULL, IF(grp = 'tied', hash(id) % 3, exp(hash(id) / 1e8))) AS v",
    )
    levels = {"lowest": 0, "third": 1 / 3, "close": 0.3334, "cap": 0.995, "highest": 1}
    actual = collect_by_key(quantiles(df, "v", levels, ["grp"]), "grp")
    for name, group in df.toPandas().dropna().groupby("grp"):
        assert actual[name].n == len(group)
        assert [actual[name][level] for level in levels] == pytest.approx(
            np.quantile(group.v, list(levels.values())), rel=1e-9
        )


def test_sketches_stay_within_error_bounds_across_skewed_partition_groups(
    spark, monkeypatch
):
    monkeypatch.setattr("gaugeworks.operators.quantiles._TASKS_PER_BAND", 2)
    ids_df = spark.range(70_000, numPartitions=7).where("id < 20000 OR id % 9 = 0")
    df = ids_df.selectExpr(
        "'f' AS feature",
        "exp(id / 1e3) AS feature_value",
        "int(hash(id) % 50000 < id) AS label",
    )
    pdf = df.toPandas()
    [caps] = fit_caps(df, ["feature_value"], exact=False).collect()
    assert np.mean(pdf.feature_value <= caps.feature_value_cap) == pytest.approx(
        0.995, abs=0.0004
    )
    [medians] = approximate_medians(df).collect()
    assert medians.n == len(pdf)
    assert np.mean(pdf.feature_value <= medians.median_value) == pytest.approx(
        0.5, abs=0.0012
    )
    positives, negatives = (
        np.sort(pdf.feature_value[pdf.label == label]) for label in (1, 0)
    )
    expected_auc = np.searchsorted(negatives, positives).mean() / len(negatives)
    assert approximate_auc(df, "label", "feature_value").collect() == [
        (len(positives), len(negatives), pytest.approx(expected_auc, abs=0.0022))
    ]
    assert fit_caps(df.limit(0), ["feature_value"], exact=False).collect() == [(None,)]


def test_cap_outliers_interpolates_and_preserves_nulls(spark):
    df = create_small_dataframe(spark, zip([1, 2, 3, 100, None]), "v bigint")
    capped_rows = cap_outliers(df, ["v"]).collect()
    assert [row.v for row in capped_rows] == [1, 2, 3, pytest.approx(98.545), None]
    assert [row.clipped for row in capped_rows] == [False, False, False, True, False]


def test_quantile_bins_are_right_closed_and_merge_duplicate_edges(spark):
    cases = {
        (10, 20, 30, 40, 50): [0, 0, 1, 2, 2],
        (10, 20, 30, 40): [0, 0, 1, 2],
        (5, 5, 5): [0, 0, 0],
        (1, 1, 1, 1, 1, 2, 3): [0] * 7,
        (1, 2, 2, 2, 2, 2, 3): [0, 0, 0, 0, 0, 0, 1],
        (1, 2): [0, 2],
        (1, math.nextafter(1, 2), 3): [0, 1, 2],
        (7,): [0],
    }
    rows = [
        (group_id, float(value))
        for group_id, case in enumerate(cases)
        for value in case
    ]
    binned_rows = sorted(
        quantile_bins(
            create_small_dataframe(spark, rows, "grp int, v double"), "v", by=["grp"]
        ).collect()
    )
    assert [row.bin_no for row in binned_rows] == [
        bin_no for bins in cases.values() for bin_no in bins
    ]


def test_top_n_per_group_limits_rows_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["id"], 2, ["grp"], "place")
    assert "Partial" in get_physical_plan(top_df)
    assert sorted(top_df.where("grp = 'hot'").select("place", "id").collect()) == [
        (1, 1),
        (2, 2),
    ]


def test_mark_best_breaks_ties_and_skips_ineligible_rows(spark):
    results_df = create_small_dataframe(
        spark, [("b", 0.9), ("a", 0.9), ("c", 0.1)], "name string, r2 double"
    )
    order_by = [desc("r2"), "name"]
    assert [
        row.is_best for row in mark_best(results_df, "name", order_by).collect()
    ] == [False, True, False]
    assert not any(
        row.is_best
        for row in mark_best(
            results_df, "name", order_by, eligible=col("r2") > 1
        ).collect()
    )


@pytest.mark.usefixtures("large_scale")
def test_lookup_join_distributes_duplicate_hot_key_rows_across_partitions(spark):
    df = spark.range(4000, numPartitions=16).selectExpr("id DIV 4000 AS key")
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = join_lookup(
            df,
            create_small_dataframe(spark, [(0, "x")], "key bigint, value string"),
            ["key"],
        )
        assert (joined_df.count(), get_max_partition_fraction(joined_df) <= 0.5) == (
            4000,
            True,
        )


def test_lookup_size_check_keeps_session_serializable_for_mllib(spark):
    join_lookup(spark.range(3), spark.range(2), ["id"])
    java_io = spark._jvm.java.io
    java_io.ObjectOutputStream(java_io.ByteArrayOutputStream()).writeObject(
        spark._jsparkSession
    )
