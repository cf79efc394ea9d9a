"""Tests for defect bounding boxes against a flood-fill reference, synthetic scratches and labels unseen in training."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from gaugeworks.cli import main
from gaugeworks.functions.pixels import find_regions_above_threshold
from gaugeworks.jobs.defect_regions import run_defect_regions
from gaugeworks.plans.images import image_defect_regions
from tests.media import png_bytes, write_files
from tests.support import collect_by_key
from tests.test_patches import photos, make_washer_image


def flood_fill_regions(errors, threshold):
    unvisited = set(zip(*np.nonzero(errors > threshold)))
    while unvisited:
        pixels = [unvisited.pop()]
        for row, column in pixels:
            neighbours = unvisited & set(
                itertools.product(
                    range(row - 1, row + 2), range(column - 1, column + 2)
                )
            )
            pixels += neighbours
            unvisited -= neighbours
        corners = (
            np.array([np.min(pixels, axis=0), np.max(pixels, axis=0) + 1])
            / errors.shape
        )
        yield *corners.ravel(), len(pixels) / errors.size, max(
            errors[pixel] for pixel in pixels
        )


@settings(deadline=None, max_examples=200)
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, max_side=9),
        elements=st.integers(0, 9),
        fill=st.nothing(),
    )
)
def test_regions_match_flood_fill_reference(errors):
    for threshold in (-1, 3, 6, 9):
        actual = [
            tuple(region.values())
            for region in find_regions_above_threshold(errors, threshold)
        ]
        assert sorted(actual) == sorted(flood_fill_regions(errors, threshold))
        assert all(
            previous[-1] >= current[-1]
            for previous, current in itertools.pairwise(actual)
        )


def test_saved_thresholds_locate_two_separate_scratches_and_every_image_gets_a_status(
    spark, any_scale, tmp_path
):
    train_images = {
        f"washer/train/good/{n}.png": make_washer_image(20 + n % 2, 20 + n // 2)
        for n in range(4)
    }
    assert (
        run_defect_regions(
            photos(spark, tmp_path, train_images), f"{tmp_path}/model", false_alarms=0
        ).collect()
        == []
    )
    scratched = make_washer_image(20, 20, scratched=True)
    scratched[50, 40:46] = 255
    # cut.png is a deliberately invalid PNG.
    new_files = {
        "washer/two.png": png_bytes(scratched),
        "washer/good.png": png_bytes(make_washer_image(20, 20)),
        "washer/cut.png": b"?",
    }
    input_dir = write_files(
        tmp_path / "new", new_files | {"bolt/a.png": png_bytes(scratched)}
    )
    main(["locate-defects", input_dir, f"{tmp_path}/model", f"{tmp_path}/found"])
    results = collect_by_key(spark.read.parquet(f"{tmp_path}/found"), "filepath")
    assert [results[path].status for path in [*new_files, "bolt/a.png"]] == [
        "NG",
        "OK",
        "unreadable",
        "no_model",
    ]
    for box, (row, column) in zip(
        results["washer/two.png"].regions, [(50.5, 43), (20.5, 32.5)], strict=True
    ):
        assert (
            box.top < row / 64 < box.bottom
            and box.left < column / 64 < box.right
            and box.area < 0.03
        )


def test_unsupervised_detection_flags_most_defects_with_few_false_positives(
    spark, data_dir
):
    scored_df = image_defect_regions(spark, data_dir).filter("status IN ('OK', 'NG')")
    flags_df = scored_df.selectExpr(
        "filepath LIKE '%/good/%' AS is_good", "int(status = 'NG') AS flagged"
    )
    flag_rates = dict(flags_df.groupBy("is_good").avg("flagged").collect())
    assert flag_rates[True] < 0.25 and flag_rates[False] > 0.5


def test_out_of_range_false_alarm_rate_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="false alarms"):
        run_defect_regions(photos(spark, tmp_path, {}), str(tmp_path), false_alarms=1)
