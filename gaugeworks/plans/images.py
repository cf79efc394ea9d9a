"""Queries on inspection images (``product_images``)."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.jobs.defect_regions import run_defect_regions
from gaugeworks.jobs.image_anomaly import (
    Inspection,
    score_photos,
    run_image_anomaly,
    run_patch_anomaly,
)
from gaugeworks.models.appearance import fit_appearance, score_images
from gaugeworks.operators import images
from gaugeworks.sources.files import report_unreadable
from gaugeworks.sources.storage import write_table
from gaugeworks.sources.tables import read_table
from gaugeworks.workspace import materialize, new_scratch_path


def _read_image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.image_catalog(read_table(spark, data_dir, "product_images"))


def _compute_mean_images(catalog: DataFrame) -> DataFrame:
    models, _ = fit_appearance(catalog, code_size=0)
    return materialize(models)


def image_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an appearance model per category on defect-free images, then score and classify each test image."""
    return run_image_anomaly(
        read_table(spark, data_dir, "product_images"),
        new_scratch_path(spark, "inspection"),
    )


def image_patch_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a position-independent model of defect-free patches per category, then score and classify each test image."""
    return run_patch_anomaly(
        read_table(spark, data_dir, "product_images"),
        new_scratch_path(spark, "patch-inspection"),
    )


def image_defect_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defect bounding boxes for each test image, using a threshold fitted on defect-free images only."""
    return run_defect_regions(
        read_table(spark, data_dir, "product_images"),
        new_scratch_path(spark, "defect-regions"),
    )


def image_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each category's model and threshold, then reload them to classify every image, labelled or not."""
    files = read_table(spark, data_dir, "product_images")
    output_dir = new_scratch_path(spark, "inspection")
    run_image_anomaly(files, output_dir)
    return score_photos(files, output_dir, f"{output_dir}/judged")


def image_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the image files, labelled by parent directory, without decoding them."""
    return _read_image_catalog(spark, data_dir).drop("content")


def image_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each catalog image to an RGB tensor at its original size. Unreadable files are flagged and reported."""
    metadata_cols = ["filepath", "category", "side", "label"]
    files = _read_image_catalog(spark, data_dir).select(*metadata_cols, "content")
    # A separate validation pass is cheaper than materializing tensors many times larger than their source files.
    report_unreadable(
        images.image_sizes(files), new_scratch_path(spark, "unreadable-images")
    )
    return images.ingest_images(files).selectExpr(
        *metadata_cols, "error IS NULL AS readable", "height", "width", "pixels"
    )


def image_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize every readable image to 256x256 pixels."""
    return images.resize_images(
        _read_image_catalog(spark, data_dir).select("filepath", "content")
    )


def image_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment every training image for one epoch with random flips, rotation and colour jitter."""
    return images.augment_images(
        _read_image_catalog(spark, data_dir)
        .filter("side = 'train'")
        .select("filepath", "content")
    )


def image_reconstruction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model per category, and return each image's reconstruction error."""
    catalog = _read_image_catalog(spark, data_dir)
    models, _ = fit_appearance(catalog)
    scores = score_images(
        catalog, write_table(models, new_scratch_path(spark, "appearance"))
    ).filter("mse IS NOT NULL")
    return scores.selectExpr(
        "filepath", "category", "side", "label", "mse", "mae", "(mse + mae) / 2 AS loss"
    )


def image_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test image by its maximum smoothed deviation from its category's mean defect-free image."""
    catalog = _read_image_catalog(spark, data_dir)
    scores = score_images(
        catalog.filter("side = 'test'"), _compute_mean_images(catalog)
    ).filter("score IS NOT NULL")
    return scores.selectExpr(
        "filepath", "category", "label", "mse AS mean_error", "max_error", "score"
    )


def image_baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the mean-image baseline per category and find the threshold with the best F1."""
    catalog = _read_image_catalog(spark, data_dir)
    return Inspection.of(catalog, _compute_mean_images(catalog)).quality.selectExpr(
        "category",
        "n_negative AS n_good",
        "n_positive AS n_defective",
        "auc AS auroc",
        "threshold",
        "best_f1",
        "n_flagged",
        "n_missed",
    )


def image_defect_type_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean-image baseline's recall per defect type and its false positive rate."""
    catalog = _read_image_catalog(spark, data_dir)
    return Inspection.of(catalog, _compute_mean_images(catalog)).by_defect_type()


def image_defect_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean-image baseline's predictions and heatmaps for the first three defective images per category."""
    catalog = _read_image_catalog(spark, data_dir)
    return Inspection.of(catalog, _compute_mean_images(catalog)).heat_maps()
