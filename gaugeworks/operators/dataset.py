"""Build the modelling dataset, in which every run has a fully imputed vector of the same signal features."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    transform,
    try_element_at,
)

from gaugeworks.functions.numeric import finite_or_null
from gaugeworks.functions.text import quoted
from gaugeworks.operators.signals import RARE_FEATURES, feature_columns, feature_of
from gaugeworks.operators.vectors import (
    fit_medians,
    impute,
    assemble_finite_vector,
    select_positions,
    select_features,
)
from gaugeworks.workspace import materialize


def _constant_array(values: Sequence, element_type: str) -> Column:
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


@dataclass(frozen=True)
class RunDataset:
    """Runs with their raw feature vector in ``measured`` and the imputed vector in ``features``.

    ``medians`` maps feature names, in vector order, to their imputation values.
    """

    runs: DataFrame
    medians: dict[str, float]

    def wide(self) -> DataFrame:
        """Return the dataset in wide format, with one row per run and one column per feature."""
        feature_exprs = (
            f"features[{i}] AS {quoted(c)}"
            for i, c in enumerate(feature_columns(self.medians).values())
        )
        return self.runs.selectExpr("*", *feature_exprs).drop("features", "measured")

    def long(self) -> DataFrame:
        """Return one row per run and ``feature``, with its ``position``, ``feature_value`` and ``imputed`` flag."""
        exploded_df = self.runs.selectExpr(
            "*", "posexplode(features) AS (position, feature_value)"
        )
        names = _constant_array(self.medians, "string")
        return exploded_df.withColumns(
            {
                "feature": get(names, "position"),
                "imputed": expr("measured[position] IS NULL"),
            }
        )


def _assemble_vectors(wide_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Assemble each file's named features into ``measured``, from columns or the rare-feature map (null if absent)."""
    columns = {feature_of(column): column for column in wide_df.columns}
    positions = {
        name: position
        for position, name in enumerate(name for name in names if name in columns)
    }
    common_vector = assemble_finite_vector([columns[name] for name in positions])
    if len(positions) == len(names) and RARE_FEATURES not in wide_df.columns:
        return wide_df.select("filename", common_vector.alias("measured"))

    def get_feature_value(source: Column) -> Column:
        return coalesce(
            get("common", source.place),
            finite_or_null(try_element_at("rare", source.feature)),
        )

    rare_map = (
        col(RARE_FEATURES)
        if RARE_FEATURES in wide_df.columns
        else lit(None).cast("map<string, double>")
    )
    sources = [{"feature": name, "place": positions.get(name)} for name in names]
    measured = transform(
        _constant_array(sources, "struct<feature: string, place: int>"),
        get_feature_value,
    )
    # Exploding a single-element array stops Spark from rebuilding the common vector for every feature.
    sources_df = wide_df.select(
        "filename",
        rare_map.alias("rare"),
        explode(array(common_vector)).alias("common"),
    )
    return sources_df.select("filename", measured.alias("measured"))


def _attach_features(
    runs: DataFrame, wide_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Left-join the named features as ``measured``, keeping runs without signals and dropping unmatched signals.

    If the wide table is bucketed by ``filename``, only the runs are shuffled.
    """
    joined_df = runs.join(
        _assemble_vectors(wide_df, names).hint("merge"), "filename", "left"
    )
    null_vector = array_repeat(lit(None).cast("double"), len(names))
    return joined_df.withColumn("measured", coalesce("measured", null_vector))


def _build_imputed_dataset(
    measured_df: DataFrame, medians: dict[str, float]
) -> RunDataset:
    return RunDataset(
        measured_df.withColumn("features", impute("measured", medians.values())),
        medians,
    )


def build_dataset(runs: DataFrame, wide_df: DataFrame) -> RunDataset:
    """Join runs with a wide feature table and impute missing values with exact medians over the runs.

    Features are sorted by name. Features that are missing from every run are dropped.
    """
    has_rare = RARE_FEATURES in wide_df.columns
    rare_keys = (
        wide_df.select(explode(map_keys(RARE_FEATURES))).distinct().collect()
        if has_rare
        else []
    )
    names = sorted(
        {
            *map(feature_of, select_features(wide_df, exclude=runs.columns)),
            *(row[0] for row in rare_keys),
        }
    )
    measured_df = materialize(_attach_features(runs, wide_df, names))
    medians = fit_medians(measured_df, "measured")
    pruned_df = (
        measured_df.withColumn("measured", select_positions("measured", medians))
        if len(medians) < len(names)
        else measured_df
    )
    return _build_imputed_dataset(
        pruned_df, {names[position]: median for position, median in medians.items()}
    )


def apply_medians(
    runs: DataFrame, wide_df: DataFrame, medians: dict[str, float]
) -> RunDataset:
    """Build a dataset for new runs using exactly the features and medians of a previously fitted dataset."""
    return _build_imputed_dataset(
        _attach_features(runs, wide_df, list(medians)), medians
    )
