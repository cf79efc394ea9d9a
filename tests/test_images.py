"""Tests for image decoding, transforms and scores (against reference implementations) and synthetic defect detection."""

import itertools
import math
import tracemalloc

import numpy as np
import pytest

from gaugeworks.functions.pixels import rotate, top_fraction_mean
from gaugeworks.jobs.image_anomaly import Inspection, score_photos, run_image_anomaly
from gaugeworks.models import appearance
from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.operators.images import (
    AUGMENTATION_RANGES,
    sample_augmentation_params,
    image_catalog,
    with_heat_map,
)
from gaugeworks.plans import images
from gaugeworks.sources.files import UnreadableFileError, read_folder
from gaugeworks.sources.png import png_size, read_png
from gaugeworks.sources.tables import read_table
from tests.media import png_bytes, write_files
from tests.support import add_files, pairwise_auc, collect_by_key, read_stored_rows


def random_pixels(*shape, top=256, seed=0):
    return np.random.default_rng([seed, *shape]).integers(0, top, shape)


TEST_IMAGES = {
    "nut/train/good/a.png": random_pixels(5, 7, 3),
    "nut/train/good/copy of a.png": random_pixels(5, 7, 3),
    "nut/train/good/tall.png": random_pixels(600, 2, 3),
    "nut/test/good/b.png": random_pixels(6, 6, 3),
    **{
        f"nut/test/dent/{name}.png": random_pixels(4, 9, 3, seed=seed)
        for seed, name in enumerate("cDéf")
    },
    "untrained/test/good/g.png": random_pixels(256, 256, 3),
}
# Synthetic files that are corrupt or do not match the expected directory layout.
OTHER_FILES = {
    "nut/train/good/cut.png": png_bytes(random_pixels(5, 7, 3))[:-1],
    "untrained/train/good/empty.png": b"",
    "nut/train/bad/a.png": b"",
    "nut/test/good/.hidden.png": b"",
    "nut/test/good/deep/a.png": b"",
    "nut/test/good/a.PNG": b"",
}


def reference_resize(image):
    def compute_weights(n):
        scale = n / 256
        rows = [
            [
                max(0, 1 - abs(j + 0.5 - (i + 0.5) * scale) / max(1, scale))
                for j in range(n)
            ]
            for i in range(256)
        ]
        return np.array([np.divide(row, sum(row)) for row in rows])

    return np.einsum(
        "ih,hwc,jw->ijc",
        compute_weights(len(image)),
        image,
        compute_weights(image.shape[1]),
        optimize=True,
    )


def reference_smooth(errors):
    padded = np.pad(errors, 7, "reflect")
    weighted_sum = 0
    total_weight = 0
    for row, column in itertools.product(range(15), repeat=2):
        weight = math.exp(-((row - 7) ** 2 + (column - 7) ** 2) / (2 * 2.6**2))
        weighted_sum = (
            weighted_sum + weight * padded[row : row + 256, column : column + 256]
        )
        total_weight = total_weight + weight
    return weighted_sum / total_weight


def decode_image(pixels):
    return np.frombuffer(pixels, np.uint8).reshape(256, 256, 3)


@pytest.fixture(scope="module")
def picture_dir(spark, tmp_path_factory):
    files = {
        path: png_bytes(image) for path, image in TEST_IMAGES.items()
    } | OTHER_FILES
    return add_files(tmp_path_factory.mktemp("pictures"), "product_images", files)


@pytest.mark.parametrize(
    "filters", [(0,), (1,), (2,), (3,), (4,), (2, 1, 2, 0), (4, 0, 3, 1, 2, 4, 3)]
)
@pytest.mark.parametrize(
    ("colour", "colours"), [(0, [0]), (2, [0, 1, 2]), (4, [0, 0]), (6, [0, 1, 2, 2])]
)
def test_every_filter_and_colour_type_decodes_exactly(filters, colour, colours):
    for shape, interlaced in itertools.product(
        [(1, 1), (1, 6), (9, 1), (13, 10)], [False, True]
    ):
        values = random_pixels(*shape, len(colours))
        decoded = read_png(png_bytes(values, colour, filters, interlaced=interlaced))
        np.testing.assert_array_equal(decoded, values[:, :, (colours * 3)[:3]])


@pytest.mark.parametrize("depth", [1, 2, 4, 8])
def test_decodes_palettes_and_all_bit_depths(depth):
    indices = random_pixels(5, 11, 1, top=2**depth)
    palette = random_pixels(2**depth, 3)
    np.testing.assert_array_equal(
        read_png(png_bytes(indices, 3, (4, 1), depth, palette)),
        palette[indices[:, :, 0]],
    )
    grey = read_png(png_bytes(indices, 0, (3,), depth))
    np.testing.assert_array_equal(grey[:, :, :1], indices * 255 // (2**depth - 1))
    pixels_16bit = random_pixels(3, depth, 3, top=65536)
    np.testing.assert_array_equal(
        read_png(png_bytes(pixels_16bit, filters=(4,), depth=16)), pixels_16bit >> 8
    )


def test_very_tall_image_decodes_exactly():
    values = random_pixels(24_000, 8, 1)
    np.testing.assert_array_equal(
        read_png(png_bytes(values, 0, (4,)))[:, :, :1], values
    )


def test_png_size_accepts_only_decodable_files():
    indices = random_pixels(5, 11, 1, top=16)
    valid_files = [
        png_bytes(random_pixels(5, 11, 3), filters=(4,), interlaced=True),
        png_bytes(indices, 3, palette=random_pixels(16, 3)),
    ]
    assert [png_size(content) for content in valid_files] == [(5, 11), (5, 11)]
    # Synthetic corrupt files: truncated, unknown row filter, missing palette, and out-of-range palette indices.
    corrupt_files = [
        valid_files[0][:-1],
        png_bytes(indices, 0, (0, 5)),
        png_bytes(indices, 3),
    ]
    for content in [*corrupt_files, png_bytes(indices, 3, palette=random_pixels(2, 3))]:
        for reader in (png_size, read_png):
            with pytest.raises(UnreadableFileError):
                reader(content)


def test_read_png_rejects_truncated_or_corrupt_files():
    content = png_bytes(random_pixels(3, 3, 3))
    corrupt_files = [content[:end] for end in range(len(content))]
    corrupt_files += [
        content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        for offset in range(len(content))
    ]
    corrupt_files += [
        png_bytes(random_pixels(3, 3, 3), filters=(5,)),
        png_bytes(random_pixels(3, 3, 1), 3, palette=random_pixels(2, 3)),
    ]
    for file in corrupt_files:
        with pytest.raises(UnreadableFileError):
            read_png(file)


def test_ingest_and_resize(spark, picture_dir):
    ingested = collect_by_key(images.image_ingest(spark, picture_dir), "filepath")
    resized = collect_by_key(images.image_resize(spark, picture_dir), "filepath")
    assert {path for path, row in ingested.items() if not row.readable} == set(
        list(OTHER_FILES)[:2]
    )
    assert resized.keys() == TEST_IMAGES.keys()
    for path, image in TEST_IMAGES.items():
        assert (
            (ingested[path].height, ingested[path].width)
            == resized[path][1:3]
            == image.shape[:2]
        )
        np.testing.assert_allclose(
            ingested[path].pixels, image.ravel() / 255, rtol=1e-7
        )
        np.testing.assert_allclose(
            decode_image(resized[path].pixels),
            reference_resize(image),
            atol=0.5001,
            rtol=0,
        )


def test_augmentation_applies_sampled_params(spark, picture_dir):
    variants = images.image_augment(spark, picture_dir).collect()
    assert len(variants) == 3
    for path, flipped, angle, brightness, contrast, saturation, pixels in variants:
        image = reference_resize(TEST_IMAGES[path])[:, :: -1 if flipped else 1]
        y, x = np.mgrid[:256, :256] - 127.5
        source_coords = (x - 1j * y) * np.exp(-1j * math.radians(angle))
        rows, columns = np.rint(
            [127.5 - source_coords.imag, 127.5 + source_coords.real]
        ).astype(int)
        in_bounds = (rows % 256 == rows) & (columns % 256 == columns)
        expected = (
            brightness * image[rows % 256, columns % 256] * in_bounds[:, :, None]
        ).clip(0, 255)
        for factor, reduce in ((contrast, np.mean), (saturation, np.atleast_3d)):
            expected = (
                factor * expected
                + (1 - factor) * reduce(expected @ [0.299, 0.587, 0.114])
            ).clip(0, 255)
        assert np.abs(decode_image(pixels) - expected).mean() < 0.5
    np.testing.assert_array_equal(
        rotate(random_pixels(3, 4, 4), 90),
        np.rot90(random_pixels(3, 4, 4), axes=(1, 2)),
    )


def test_augmentation_params_are_uniform_independent_and_resampled_per_epoch(spark):
    paths_df = spark.range(4000).selectExpr(
        "concat('a/train/good/', id, '.png') AS filepath"
    )
    epoch_params = [
        paths_df.select(sample_augmentation_params(42, epoch).alias("d"))
        .select("d.*")
        .toPandas()
        for epoch in (0, 1)
    ]
    assert epoch_params[0].flipped.mean() == pytest.approx(0.5, abs=0.03)
    for name, (low, high) in AUGMENTATION_RANGES.items():
        np.testing.assert_allclose(
            np.sort(epoch_params[0][name]),
            np.linspace(low, high, 4000),
            atol=0.03 * (high - low),
        )
    np.testing.assert_allclose(
        np.corrcoef(np.hstack(epoch_params).astype(float).T), np.eye(10), atol=0.06
    )


def test_mean_image_scores_thresholds_and_heat_maps(spark, picture_dir):
    mean = np.mean(
        [
            reference_resize(image)
            for path, image in TEST_IMAGES.items()
            if path.startswith("nut/train")
        ],
        axis=0,
    )
    errors = {
        path: np.mean((reference_resize(image) - mean) ** 2, axis=2) / 255**2
        for path, image in TEST_IMAGES.items()
        if path.startswith("nut/test")
    }
    error_maps = {
        path: reference_smooth(error).ravel() for path, error in errors.items()
    }
    scores = collect_by_key(
        images.image_baseline_scores(spark, picture_dir), "filepath"
    )
    assert scores.keys() == errors.keys()
    for path, row in scores.items():
        expected = (
            errors[path].mean(),
            error_maps[path].max(),
            np.sort(error_maps[path])[-655:].mean(),
        )
        assert row[3:] == pytest.approx(expected, rel=1e-10)

    [metrics] = images.image_baseline_evaluation(spark, picture_dir).collect()
    labels, values = zip(*((row.label, row.score) for row in scores.values()))
    assert metrics[:4] == ("nut", 1, 4, pairwise_auc(labels, values))
    by_type = collect_by_key(
        images.image_defect_type_recall(spark, picture_dir), "folder"
    )
    assert (
        by_type["dent"].n_flagged
        == 4 - metrics.n_missed
        == metrics.n_flagged - by_type["good"].n_flagged
    )

    samples = sorted(images.image_defect_heatmaps(spark, picture_dir).collect())
    assert [(row.sample_no, row.file_name) for row in samples] == [
        (1, "D.png"),
        (2, "c.png"),
        (3, "f.png"),
    ]
    for row in samples:
        assert (row.verdict == "NG") == (row.score >= metrics.threshold)
        expected = (
            255
            * (error_maps[row.filepath] - error_maps[row.filepath].min())
            / np.ptp(error_maps[row.filepath])
        )
        np.testing.assert_allclose(row.heat_map, expected, atol=0.5001, rtol=0)


def test_handles_constant_and_small_error_maps(spark):
    assert (
        with_heat_map(
            create_small_dataframe(spark, [([0.3] * 4,)], "error_map array<double>")
        )
        .first()
        .heat_map
        == [0] * 4
    )
    assert [top_fraction_mean(np.arange(size)) for size in (64, 256)] == [63, 254.5]


def test_job_detects_defects_and_saved_models_reproduce_scores_in_small_shards(
    spark, request, data_dir, tmp_path
):
    files_df = read_table(spark, data_dir, "product_images")
    predictions = (
        run_image_anomaly(files_df, str(tmp_path)).toPandas().sort_values("filepath")
    )
    assert predictions.category.nunique() == 3
    for _, rows in predictions.groupby("category"):
        assert (
            0.9
            < pairwise_auc(rows.label, rows.score)
            == pytest.approx(rows.auroc.iloc[0])
        )
        f1 = {
            t: 2
            * rows.label[rows.score >= t].sum()
            / (sum(rows.score >= t) + rows.label.sum())
            for t in rows.score
        }
        assert (
            f1[rows.threshold.iloc[0]]
            == max(f1.values())
            == pytest.approx(rows.best_f1.iloc[0])
        )
    assert list(predictions.verdict == "NG") == list(
        predictions.score >= predictions.threshold
    )
    assert spark.read.parquet(f"{tmp_path}/heat_maps").count() == 9
    unreadable_df = images.image_ingest(spark, data_dir).where("NOT readable")
    reported_df = spark.read.parquet(f"{tmp_path}/unreadable")
    assert (
        collect_by_key(reported_df, "filepath").keys()
        == collect_by_key(unreadable_df, "filepath").keys()
    )

    contents = {
        row["filepath"]: row["content"]
        for row in read_stored_rows(data_dir, "product_images")
    }
    expected = {
        f"{row.category}/new/_{row.Index}.png": row for row in predictions.itertuples()
    }
    unscorable_files = {
        "unknown/a.png": png_bytes(random_pixels(3, 3, 3)),
        "unknown/empty.png": b"",
    }
    photo_dir = write_files(
        tmp_path / "photos",
        {path: contents[row.filepath] for path, row in expected.items()}
        | unscorable_files,
    )
    scored = collect_by_key(
        score_photos(
            read_folder(spark, photo_dir), str(tmp_path), f"{tmp_path}/judged"
        ),
        "filepath",
    )
    assert [scored.pop(path)[2:] for path in unscorable_files] == [
        (status, None, None, None) for status in ("no_model", "unreadable")
    ]
    assert {path: row[2:] for path, row in scored.items()} == {
        path: ("scored", row.score, row.threshold, row.verdict)
        for path, row in expected.items()
    }

    request.getfixturevalue("large_scale")
    rescored_df = Inspection.of(
        image_catalog(files_df), spark.read.parquet(f"{tmp_path}/models")
    ).verdicts()
    assert (
        rescored_df.toPandas().sort_values("filepath").values.tolist()
        == predictions.values.tolist()
    )


def test_defective_images_have_higher_reconstruction_error(spark, data_dir):
    rows = images.image_reconstruction_model(spark, data_dir).toPandas()
    np.testing.assert_allclose(rows.loss, (rows.mse + rows.mae) / 2)
    for _, category_rows in rows.groupby("category"):
        median_mse = category_rows.groupby(["side", "label"]).mse.median()
        assert median_mse["train", 0] < median_mse["test", 0] < median_mse["test", 1]


def test_model_learns_high_frequency_variation(spark, tmp_path):
    checkerboard = np.indices((256, 256, 1)).sum(axis=0) % 2 * 2 - 1
    amplitudes = {
        "cloth/train/good/a.png": -40,
        "cloth/train/good/b.png": 10,
        "cloth/test/good/c.png": 60,
    }
    folder = add_files(
        tmp_path,
        "product_images",
        {path: png_bytes(128 + k * checkerboard, 0) for path, k in amplitudes.items()},
    )
    assert (
        max(
            row.mse
            for row in images.image_reconstruction_model(spark, folder).collect()
        )
        < 1e-6
    )


def test_batch_reconstruction_matches_single_image_at_every_position():
    rng = np.random.default_rng(0)
    model = {
        "mean": rng.random((3, 256, 256)),
        "basis": rng.normal(size=(5, 3 * 256**2)) / 400,
    }
    batch = np.repeat(rng.random((1, 3, 256, 256)), 16, axis=0)
    centred = (batch[0] - model["mean"]).ravel()
    appearance._subtract_reconstructions(model, batch)
    np.testing.assert_allclose(
        batch[0].ravel(),
        centred - model["basis"] @ centred @ model["basis"],
        atol=1e-12,
    )
    assert (batch == batch[0]).all()


def test_rotate_limits_peak_memory_by_padding_one_channel_at_a_time():
    image = random_pixels(3, 256, 256).astype(float)
    tracemalloc.start()
    rotated = rotate(image, 90)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(rotated, np.rot90(image, axes=(1, 2)))
    assert peak_bytes < 2.25 * image.nbytes
