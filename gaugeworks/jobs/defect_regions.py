"""Locate defects in photos of products that have no labelled defective examples yet.

A best-F1 threshold needs labelled defects, so each category's threshold is instead a quantile of the maximum errors
of its defect-free photos. Every region above the threshold is reported as a bounding box. Patch models have so few
parameters that their reconstruction error is barely lower on training photos than on other defect-free photos.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.models.appearance import find_regions, materialize_models, score_images
from gaugeworks.models.patches import fit_patch_models
from gaugeworks.operators.images import image_catalog
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.quantiles import quantiles
from gaugeworks.sources.files import report_unreadable
from gaugeworks.sources.storage import literal, write_table
from gaugeworks.workspace import materialize, run_concurrently

FALSE_ALARM_RATE = 0.05

# Defects appear in the low-variance components of normal patches, so models retain only this fraction of the variance.
_EXPLAINED_VARIANCE = 0.999

_STATUS_EXPR = """CASE WHEN error IS NOT NULL THEN 'unreadable' WHEN regions IS NULL THEN 'no_model'
    WHEN size(regions) > 0 THEN 'NG' ELSE 'OK' END AS status"""


@dataclass(frozen=True)
class DefectLocator:
    """Defect locator with one patch model (in ``models``) and one ``error_limit`` (in ``limits``) per ``category``."""

    models: DataFrame
    limits: DataFrame

    @classmethod
    def fit(
        cls, catalog: DataFrame, model_dir: str, false_alarms: float = FALSE_ALARM_RATE
    ) -> "DefectLocator":
        """Fit on the 'train' images, with thresholds that give a false alarm rate of about ``false_alarms`` on them.

        Writes ``models``, ``limits`` and the list of ``unreadable`` training images to ``model_dir``.
        """
        if not 0 <= false_alarms < 1:
            raise ValueError(
                f"The share of false alarms must be at least 0 and below 1, not {false_alarms}"
            )
        fitted, unreadable = fit_patch_models(catalog, explained=_EXPLAINED_VARIANCE)
        models, _ = materialize_models(fitted)
        max_errors = (
            score_images(catalog.filter("side = 'train'"), models)
            .select("category", "max_error")
            .dropna()
        )
        max_errors, *_ = run_concurrently(
            catalog.sparkSession,
            lambda: materialize(max_errors),
            lambda: write_table(models, f"{model_dir}/models"),
            lambda: report_unreadable(unreadable, f"{model_dir}/unreadable"),
        )
        thresholds = quantiles(
            max_errors, "max_error", {"error_limit": 1 - false_alarms}, ["category"]
        )
        return cls(
            models,
            write_table(
                thresholds.select("category", "error_limit"), f"{model_dir}/limits"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DefectLocator":
        """Load the models and thresholds that :meth:`fit` saved to ``model_dir``."""
        return cls(
            *(
                spark.read.parquet(literal(f"{model_dir}/{table}"))
                for table in ("models", "limits")
            )
        )

    def locate(self, catalog: DataFrame) -> DataFrame:
        """Return each photo's ``status``, category ``error_limit`` and ``regions`` above it, by descending peak error.

        The status is 'NG' if any region is found and 'OK' if none is. Regions are null for the statuses 'no_model' and
        'unreadable' (see ``error`` for the cause). Bounding boxes use normalized coordinates, so they apply at any
        resolution. Labels are not used.
        """
        detections = find_regions(
            join_lookup(catalog, self.limits, ["category"], "left"), self.models
        )
        return detections.selectExpr(
            "filepath", "category", _STATUS_EXPR, "error_limit", "regions", "error"
        )


def run_defect_regions(
    files: DataFrame, output_dir: str, false_alarms: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Fit and save a :class:`DefectLocator`, and write its detections for the 'test' images to ``regions``."""
    catalog = image_catalog(files)
    locator = DefectLocator.fit(catalog, output_dir, false_alarms)
    return write_table(
        locator.locate(catalog.filter("side = 'test'")), f"{output_dir}/regions"
    )
