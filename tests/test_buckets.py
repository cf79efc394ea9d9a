"""Tests for bucketed features, which should match the unbucketed dataset without shuffling the features."""

from gaugeworks.jobs.tool_dataset import ordered_runs
from gaugeworks.plans.runs import run_features_colocated
from gaugeworks.sources.tables import read_table
from tests import brute_force
from tests.support import get_physical_plan, collect_by_key
from tests.test_signals import assert_close


def shuffled_columns(df):
    return [
        node.splitlines()[1]
        for node in get_physical_plan(df).split("\n\n")
        if ") Exchange" in node
    ]


def test_bucketed_feature_vectors_match_unbucketed_dataset(spark, data_dir):
    _, raw_features, imputed = brute_force.dataset(data_dir)
    actual = collect_by_key(run_features_colocated(spark, data_dir), "filename")
    assert_close(
        {name: row.features for name, row in actual.items()},
        dict(zip(imputed.index, imputed.to_numpy())),
    )
    assert {name: row.n_imputed for name, row in actual.items()} == dict(
        raw_features.isna().sum(axis=1)
    )
