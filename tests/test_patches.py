"""Patch models: parity with an exact SVD, robustness to shifted parts, and aggregation across partitions."""

import tracemalloc

import numpy as np
import pytest

from gaugeworks.jobs.image_anomaly import score_photos, run_patch_anomaly
from gaugeworks.models import image_sums
from gaugeworks.models.appearance import fit_appearance, score_images
from gaugeworks.models.patches import fit_patch_models, patch_residual
from gaugeworks.models.sums import deserialize_arrays
from gaugeworks.operators.images import image_catalog
from gaugeworks.plans.images import image_patch_anomaly_job
from gaugeworks.sources.tables import read_table
from tests.media import png_bytes
from tests.support import add_files, get_physical_plan, collect_by_key
from tests.test_images import random_pixels, reference_resize, reference_smooth

PATCH_OFFSETS = [(top, left) for top in range(0, 256, 8) for left in range(0, 256, 8)]


def photos(spark, directory, images):
    files = {
        path: image if isinstance(image, bytes) else png_bytes(image)
        for path, image in images.items()
    }
    return read_table(
        spark, add_files(directory, "product_images", files), "product_images"
    )


def extract_patches(image):
    normalized = reference_resize(image) / 255
    return np.array(
        [
            normalized[top : top + 8, left : left + 8].ravel()
            for top, left in PATCH_OFFSETS
        ]
    )


def compute_exact_score(image, train_images):
    train_patches = np.vstack(
        [extract_patches(train_image) for train_image in train_images]
    )
    basis = np.linalg.svd(
        train_patches - train_patches.mean(axis=0), full_matrices=False
    )[2][:32]
    centered = extract_patches(image) - train_patches.mean(axis=0)
    errors = np.zeros((256, 256))
    for (top, left), residual in zip(
        PATCH_OFFSETS, centered - centered @ basis.T @ basis
    ):
        errors[top : top + 8, left : left + 8] = np.mean(
            residual.reshape(8, 8, 3) ** 2, axis=2
        )
    return np.sort(reference_smooth(errors), axis=None)[-655:].mean()


def test_scores_match_exact_svd_and_use_minimal_subspace(spark, tmp_path):
    train_images = [
        random_pixels(70, 90, 3),
        random_pixels(70, 90, 3),
        random_pixels(300, 40, 3),
    ]
    test_images = [random_pixels(64, 64, 3), random_pixels(99, 80, 3)]
    grey = np.ones((5, 5, 3), int)
    images = {f"nut/train/good/{n}.png": image for n, image in enumerate(train_images)}
    images |= {
        "nut/test/good/a.png": test_images[0],
        "nut/test/dent/b.png": test_images[1],
        "nut/test/dent/c.png": test_images[1],
    }
    images |= {"flat/train/good/a.png": 10 * grey, "flat/train/good/b.png": 77 * grey}
    images |= {
        "flat/test/good/c.png": 200 * grey,
        "flat/test/red/d.png": grey * [255, 0, 0],
    }
    # broken.png is a synthetic file that is deliberately unreadable.
    photos(
        spark,
        tmp_path,
        images
        | {"nut/train/good/broken.png": b"no image", "untrained/test/good/a.png": grey},
    )
    results = collect_by_key(image_patch_anomaly_job(spark, str(tmp_path)), "filepath")
    assert results.keys() == {path for path in images if "/test/" in path}
    scores = [
        results[f"nut/test/{name}.png"].score for name in ("good/a", "dent/b", "dent/c")
    ]
    assert scores[:2] == pytest.approx(
        [compute_exact_score(image, train_images) for image in test_images], rel=1e-8
    )
    assert scores[1] == scores[2]
    assert results["flat/test/good/c.png"][3:7] == (
        0.0,
        pytest.approx(2 / 9),
        "OK",
        1.0,
    )


def make_washer_image(center_y, center_x, scratched=False):
    """Return an RGB image of a bright ring on a dark background."""
    rows, columns = np.indices((64, 64))
    brightness = 40 + 180 * np.exp(
        -(((np.hypot(rows - center_y, columns - center_x) - 12) / 4) ** 2)
    )
    brightness[center_y, center_x + 9 : center_x + 16] *= 0.3 if scratched else 1
    return np.repeat(brightness.astype(int)[:, :, None], 3, axis=2)


def test_patch_model_scores_scratch_above_shifted_part_unlike_whole_image_model(
    spark, tmp_path
):
    images = {
        f"washer/train/good/{n}.png": make_washer_image(20 + n % 2, 20 + n // 2)
        for n in range(4)
    }
    shifted_path = "washer/test/good/moved.png"
    scratched_path = "washer/test/scratch/in place.png"
    files_df = photos(
        spark,
        tmp_path,
        images
        | {
            shifted_path: make_washer_image(43, 40),
            scratched_path: make_washer_image(20, 20, scratched=True),
        },
    )
    results = collect_by_key(
        run_patch_anomaly(files_df, f"{tmp_path}/out", variants=1), "filepath"
    )
    assert 10 * results[shifted_path].score < results[scratched_path].score
    assert [results[path].verdict for path in (shifted_path, scratched_path)] == [
        "OK",
        "NG",
    ]
    [heat_map_row] = spark.read.parquet(f"{tmp_path}/out/heat_maps").collect()
    scratch_diff = reference_resize(
        make_washer_image(20, 20) - make_washer_image(20, 20, scratched=True)
    )[:, :, 0]
    assert scratch_diff.ravel()[np.argmax(heat_map_row.heat_map)] > 0
    rescored = collect_by_key(
        score_photos(files_df, f"{tmp_path}/out", f"{tmp_path}/judged"), "filepath"
    )
    assert all(rescored[path].score == row.score for path, row in results.items())

    whole_image_results = collect_by_key(
        score_images(
            image_catalog(files_df), fit_appearance(image_catalog(files_df))[0]
        ),
        "filepath",
    )
    assert (
        whole_image_results[shifted_path].score
        > whole_image_results[scratched_path].score
    )


@pytest.mark.parametrize("room", [3, 1])
def test_tasks_emit_one_partial_sum_per_category_and_skip_shuffle_when_sums_fit(
    spark, tmp_path, monkeypatch, room
):
    for part in range(4):
        paths = [
            f"{category}/train/good/{part}-{n}.png"
            for n, category in enumerate("aabc" * 3)
        ]
        files_df = photos(spark, tmp_path, dict.fromkeys(paths, random_pixels(2, 2, 3)))
    monkeypatch.setattr(image_sums, "fills_cores", lambda _: True)
    captured_dfs = []
    original_materialize = image_sums.materialize
    monkeypatch.setattr(
        image_sums,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )

    def count_images(images):
        return {"n": np.array(len(images))}

    bytes_per_sum = image_sums.TASK_SUM_BYTES // room
    models_df, _ = image_sums.fit_by_category(
        image_catalog(files_df),
        lambda: count_images,
        lambda _, total: total,
        bytes_per_sum,
    )
    assert {
        row.category: deserialize_arrays(row.model)["n"] for row in models_df.collect()
    } == {"a": 24, "b": 12, "c": 12}
    [partial_sums_df] = captured_dfs
    assert len({part for _, part in collect_by_key(partial_sums_df, "key", "part")}) > 1
    assert ("Exchange" in get_physical_plan(partial_sums_df)) == (room == 1)


def test_patches_must_tile_the_image(spark, tmp_path):
    with pytest.raises(ValueError, match="do not tile"):
        fit_patch_models(image_catalog(photos(spark, tmp_path, {})), patch_size=7)


@pytest.mark.parametrize("size", [1, 8, 32])
def test_patch_reconstruction_does_not_copy_image(size):
    rng = np.random.default_rng(size)
    image = rng.random((3, 256, 256))
    mean = rng.random(3 * size**2)
    basis = rng.random((2, 3 * size**2))
    centered_patch = image[:, -size:, :size].ravel() - mean
    tracemalloc.start()
    residual = patch_residual(
        {"patch_size": np.array(size), "mean": mean, "basis": basis}, image
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(
        residual[:, -size:, :size].ravel(),
        centered_patch - basis @ centered_patch @ basis,
        atol=1e-10,
    )
    assert peak_bytes < image.nbytes / 2
