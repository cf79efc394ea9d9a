"""Test that model-fitting aggregations process large partitions in small batches."""

import numpy as np

from gaugeworks.models.sums import collect_sums


def test_collect_sums_processes_all_rows_in_small_batches_with_default_config(spark):
    df = (
        spark.newSession()
        .range(0, 1000, 1, 1)
        .selectExpr("array_repeat(double(id), 4000) AS x")
    )
    totals_by_batch_bytes = collect_sums(
        df, lambda batch: [(batch.nbytes, {"n": np.array(len(batch))})]
    )
    assert sum(total["n"] for total in totals_by_batch_bytes.values()) == 1000
    assert max(totals_by_batch_bytes) < 8 << 20
