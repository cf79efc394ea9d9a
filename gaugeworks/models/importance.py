"""Permutation importance of each signal channel for boosted trees, measured on held-out windows (Breiman, 2001).

A channel's inputs are replaced with those of another window, and the increase in error is measured. Features of one
channel are highly correlated, so they are permuted together; permuting just one would understate its importance.
Only window pairs are shuffled. The variants for all channels are built, scored and summed in the pair's partition.
"""

import re

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    lit,
    sequence,
    stddev_pop,
    transform,
    when,
    xxhash64,
)

from gaugeworks.models.boosting import BoostedModel
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.joins import broadcast_join, shuffle_join
from gaugeworks.operators.ranking import with_rank
from gaugeworks.operators.signals import STATISTICS
from gaugeworks.workspace import materialize

SHUFFLES = 5

_SIGNAL_FEATURE = re.compile(rf"\Ach_(.+)_(?:{'|'.join(STATISTICS)})\Z", re.DOTALL)


def _with_permuted_inputs(windows: DataFrame, shuffles: int, seed: int) -> DataFrame:
    """Join each window to the inputs (``lent``) of the window ``shuffle_no`` rows ahead in a random cyclic order."""
    ranked = materialize(
        with_rank(windows, [xxhash64(lit(seed), "filename"), "filename"])
    )
    exploded = ranked.withColumn("shuffle_no", explode(sequence(lit(1), lit(shuffles))))
    exploded = exploded.withColumn(
        "lender_no", expr("(rank_no + shuffle_no - 1) % rank_no_total + 1")
    )
    return shuffle_join(
        exploded,
        ranked.selectExpr("rank_no AS lender_no", "own AS lent"),
        ["lender_no"],
    )


def channel_importance(
    model: BoostedModel, windows: DataFrame, shuffles: int = SHUFFLES, seed: int = 42
) -> DataFrame:
    """Compute permutation importance per ``channel`` on ``build_window_features`` output labelled with ``rul_share``.

    ``base_rmse`` is the baseline error. ``rmse_increase`` and ``increase_std`` are the mean and standard deviation of
    its increase over ``shuffles`` permutations of the channel; both are 0 if no tree uses the channel. ``gain_share``
    is MLlib's feature importance from training, summed over the channel's ``n_features``. A feature not derived from
    a signal is treated as its own channel. The result is empty if there are no windows.
    """
    if shuffles < 1:
        raise ValueError("At least one shuffle is needed")
    channel_names = [_SIGNAL_FEATURE.sub(r"\1", feature) for feature in model.medians]
    channels, feature_to_channel, n_features = np.unique(
        channel_names, return_inverse=True, return_counts=True
    )
    # The input vector concatenates several summary statistics, each covering all features in the same order.
    input_to_channel = np.resize(feature_to_channel, model.trees.numFeatures)
    gains = np.bincount(input_to_channel, model.trees.featureImportances.toArray())
    channel_lookup = create_small_dataframe(
        windows.sparkSession,
        zip(
            range(len(channels)), channels.tolist(), n_features.tolist(), gains.tolist()
        ),
        "channel_no int, channel string, n_features int, gain_share double",
    )

    original_inputs = vector_to_array("inputs").alias("own")
    scored = model.trees.transform(windows).select(
        "filename", "rul_share", col("pred_share").alias("base"), original_inputs
    )
    variants = _with_permuted_inputs(scored, shuffles, seed).withColumn(
        "channel_no", explode(lit(list(range(len(channels)))))
    )
    channel_ids = lit(input_to_channel.tolist())
    replacements = col("lent")
    permuted_inputs = transform(
        "own",
        lambda value, i: when(
            channel_ids[i] == col("channel_no"), replacements[i]
        ).otherwise(value),
    )
    errors = (
        model.trees.transform(
            variants.withColumn("inputs", array_to_vector(permuted_inputs))
        )
        .groupBy("channel_no", "shuffle_no")
        .agg(
            *(
                expr(f"sqrt(avg(pow({pred_col} - rul_share, 2))) AS {pred_col}_rmse")
                for pred_col in ("base", "pred_share")
            )
        )
        .withColumn("rise", expr("pred_share_rmse - base_rmse"))
    )
    importances = errors.groupBy("channel_no").agg(
        F.min("base_rmse").alias("base_rmse"),
        avg("rise").alias("rmse_increase"),
        stddev_pop("rise").alias("increase_std"),
    )
    return broadcast_join(importances, channel_lookup, ["channel_no"]).select(
        *channel_lookup.columns[1:], *importances.columns[1:]
    )
