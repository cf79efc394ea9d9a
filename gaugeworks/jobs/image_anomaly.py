"""Detect product defects in inspection images using models trained only on defect-free samples."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from gaugeworks.models.appearance import (
    LATENT_SIZE,
    fit_appearance,
    materialize_models,
    score_images,
)
from gaugeworks.models.patches import PATCH_CODE_SIZE, PATCH_SIZE, fit_patch_models
from gaugeworks.operators.images import image_catalog, photo_catalog, with_heat_map
from gaugeworks.operators.joins import join_lookup, filter_by_entities
from gaugeworks.operators.metrics import detector_summary, threshold_counts
from gaugeworks.operators.ranking import top_n_per_group
from gaugeworks.sources.files import report_unreadable, unreadable_files
from gaugeworks.sources.storage import literal, write_table
from gaugeworks.workspace import materialize, run_concurrently

NUM_DEFECT_SAMPLES = 3


@dataclass(frozen=True)
class Inspection:
    """Anomaly scores and detection metrics for a catalog's test images, using one model per category."""

    catalog: DataFrame
    models: DataFrame
    scores: DataFrame
    quality: DataFrame

    @classmethod
    def of(cls, catalog: DataFrame, models: DataFrame) -> "Inspection":
        """Score the test images and compute each category's ROC AUC and best-F1 threshold."""
        models, _ = materialize_models(models)
        scores = materialize(score_images(catalog.filter("side = 'test'"), models))
        counts = threshold_counts(
            scores.filter("score IS NOT NULL"), "label", "score", ["category"]
        )
        return cls(
            catalog, models, scores, materialize(detector_summary(counts, ["category"]))
        )

    def verdicts(self) -> DataFrame:
        """Classify each scored image as 'NG' if its score is at or above the category threshold, otherwise 'OK'."""
        return join_lookup(
            self.scores.filter("score IS NOT NULL"), self.quality, ["category"]
        ).selectExpr(
            "filepath",
            "category",
            "label",
            "score",
            "threshold",
            "IF(score >= threshold, 'NG', 'OK') AS verdict",
            "auc AS auroc",
            "best_f1",
        )

    def by_defect_type(self) -> DataFrame:
        """Return the fraction flagged per category and test folder: recall, or the false positive rate for 'good'."""
        grouped = self.verdicts().groupBy(
            "category", F.expr("split_part(filepath, '/', 3) AS folder"), "label"
        )
        return grouped.agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(verdict = 'NG') AS n_flagged"),
            F.expr("avg(int(verdict = 'NG')) AS flagged_share"),
            F.expr("avg(score) AS mean_score"),
        )

    def heat_maps(self, num_samples: int = NUM_DEFECT_SAMPLES) -> DataFrame:
        """Return predictions and heat maps for the first images labelled defective in each category, ordered by path.

        Error maps are large, so they are recomputed for these samples instead of being stored for every image.
        """
        defective = self.verdicts().filter("label = 1")
        samples = materialize(
            top_n_per_group(
                defective, ["filepath"], num_samples, ["category"], "sample_no"
            )
        )
        files = materialize(
            filter_by_entities(self.catalog, samples.select("filepath"))
        )
        heat_maps = with_heat_map(
            score_images(files, self.models, with_maps=True).select(
                "filepath", "error_map"
            )
        )
        file_name = substring_index("filepath", "/", -1).alias("file_name")
        return join_lookup(heat_maps, samples, ["filepath"]).select(
            "category",
            "sample_no",
            "filepath",
            file_name,
            "score",
            "verdict",
            "heat_map",
        )


def _write_results(
    catalog: DataFrame, models: DataFrame, unreadable: DataFrame, output_dir: str
) -> DataFrame:
    models, _ = materialize_models(models)
    inspection, _ = run_concurrently(
        catalog.sparkSession,
        lambda: Inspection.of(catalog, models),
        lambda: write_table(models, f"{output_dir}/models"),
    )
    predictions, *_ = run_concurrently(
        catalog.sparkSession,
        lambda: write_table(inspection.verdicts(), f"{output_dir}/verdicts"),
        lambda: write_table(
            inspection.quality.select("category", "threshold"),
            f"{output_dir}/thresholds",
        ),
        lambda: write_table(inspection.heat_maps(), f"{output_dir}/heat_maps"),
        lambda: report_unreadable(
            unreadable.union(unreadable_files(inspection.scores)),
            f"{output_dir}/unreadable",
        ),
    )
    return predictions


def run_image_anomaly(
    files: DataFrame,
    output_dir: str,
    latent_size: int = LATENT_SIZE,
    variants: int = 1,
    seed: int = 42,
) -> DataFrame:
    """Fit a model per category on its training images and augmented variants, then classify its test images.

    Returns the predictions and writes them to ``output_dir`` as ``verdicts``, along with the ``models``, their
    ``thresholds``, ``heat_maps`` for the first defective images and the list of ``unreadable`` images.
    """
    catalog = image_catalog(files)
    return _write_results(
        catalog, *fit_appearance(catalog, latent_size, variants, seed), output_dir
    )


def run_patch_anomaly(
    files: DataFrame,
    output_dir: str,
    patch_size: int = PATCH_SIZE,
    latent_size: int = PATCH_CODE_SIZE,
    variants: int = 0,
    seed: int = 42,
) -> DataFrame:
    """Run a patch-based version of :func:`run_image_anomaly`, suited to textures and parts whose position varies."""
    catalog = image_catalog(files)
    return _write_results(
        catalog,
        *fit_patch_models(catalog, patch_size, latent_size, variants, seed),
        output_dir,
    )


def score_photos(files: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Classify photos using the models and thresholds saved by either anomaly job. Labels are not used.

    Each photo's ``status`` is 'unreadable', 'no_model' or 'scored'. Returns all results and writes them to
    ``output_dir`` as ``verdicts``. Unscored photos are also written to ``skipped``.
    """
    base_path = literal(model_dir)
    models, thresholds = (
        files.sparkSession.read.parquet(f"{base_path}/{table}")
        for table in ("models", "thresholds")
    )
    scores = join_lookup(
        score_images(photo_catalog(files), models), thresholds, ["category"], "left"
    )
    status = "CASE WHEN error IS NOT NULL THEN 'unreadable' WHEN threshold IS NULL THEN 'no_model' ELSE 'scored' END"
    score_exprs = {
        "score": "score",
        "threshold": "threshold",
        "verdict": "IF(score >= threshold, 'NG', 'OK')",
    }
    masked_exprs = (
        f"IF(status = 'scored', {expr}, NULL) AS {name}"
        for name, expr in score_exprs.items()
    )
    results = scores.withColumn("status", F.expr(status))
    results = results.selectExpr(
        "filepath", "category", "status", *masked_exprs, "error"
    )
    predictions = write_table(results, f"{output_dir}/verdicts")
    write_table(
        predictions.filter("status != 'scored'").select("filepath", "status", "error"),
        f"{output_dir}/skipped",
    )
    return predictions.drop("error")
