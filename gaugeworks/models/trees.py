"""Tree-based binary classifiers for 0/1 labels, trained with MLlib."""

import functools
import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from gaugeworks.workspace import materialize, run_concurrently

# Candidate split points per feature; MLlib's default of 32 is coarse for so few features.
MAX_BINS = 128

_ROWS_PER_PARTITION = 20_000
# Declare both classes so that a single-class training set still produces a binary model.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def decision_tree(
    max_depth: int, min_leaf: int = 1, balanced: bool = False, seed: int = 0
) -> Estimator:
    """Create a decision tree using entropy impurity; ``balanced`` gives both classes the same total weight."""
    tree = DecisionTreeClassifier(
        impurity="entropy",
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        maxBins=MAX_BINS,
        seed=seed,
    )
    return tree.setWeightCol("weight") if balanced else tree


def random_forest(n_trees: int = 100, max_depth: int = 5, seed: int = 0) -> Estimator:
    """Create a class-balanced random forest using Gini impurity and sqrt(n_features) random features per split."""
    return RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        weightCol="weight",
        maxBins=MAX_BINS,
        seed=seed,
    )


def fit_classifiers(
    train_df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    estimators: Mapping[str, Estimator],
) -> dict[str, PipelineModel]:
    """Fit the named estimators concurrently on a DataFrame with ``feature_cols`` and a ``label`` column."""
    class_counts = train_df.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    if not sum(class_counts):
        raise ValueError("There are no labelled rows to train on")
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    # Bootstrap sampling depends on row order, so partition and sort by key to keep forests reproducible.
    sorted_df = train_df.repartition(
        math.ceil(sum(class_counts) / _ROWS_PER_PARTITION), key_col
    ).sortWithinPartitions(key_col)
    examples_df = materialize(
        assembler.transform(sorted_df).select(
            "features",
            col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
            expr(
                f"{sum(class_counts)} / (2D * IF(label = 0, {class_counts[0]}, {class_counts[1]})) AS weight"
            ),
        )
    )
    fit_jobs = (
        functools.partial(estimator.fit, examples_df)
        for estimator in estimators.values()
    )
    models = run_concurrently(train_df.sparkSession, *fit_jobs)
    return {
        name: PipelineModel([assembler, model])
        for name, model in zip(estimators, models)
    }


def classify(df: DataFrame, models: Mapping[str, PipelineModel]) -> DataFrame:
    """Return one row per input row and ``model``, with the class 1 ``probability`` and ``predicted`` (1 if above 0.5)."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    scored_dfs = (
        model.transform(df).select(lit(name).alias("model"), *df.columns, probability)
        for name, model in models.items()
    )
    return functools.reduce(DataFrame.union, scored_dfs).withColumn(
        "predicted", expr("int(probability > 0.5)")
    )
