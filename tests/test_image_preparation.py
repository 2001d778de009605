"""Tests for outlier bounds, scaling, class rebalancing, batching and augmentation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyray.operators.images import (
    PixelScaling,
    with_pixel_stats,
    scale_pixels,
    unscale_pixels,
)
from tallyray.operators.preparation import Spread
from tallyray.plans import xray_preparation as jobs
from tallyray.runtime import create_local_df
from tallyray.sources.outputs import OutputFolder
from tests.support import (
    assert_rows,
    make_labelled_images,
    read_rows,
    collect_rows,
    train_mask,
    write_table,
)


def assert_consecutively_numbered(rows, group_cols, number_col, start):
    numbers_by_group = defaultdict(list)
    for row in rows:
        numbers_by_group[tuple(row[name] for name in group_cols)].append(
            row[number_col]
        )
    assert all(
        sorted(numbers) == list(range(start, start + len(numbers)))
        for numbers in numbers_by_group.values()
    )


def collect_inlier_images(spark, data_dir):
    return {
        row.image_id: row
        for row in jobs.xray_intensity_outliers(spark, data_dir)
        .filter("not outlier")
        .collect()
    }


def test_outlier_bounds_include_sum_at_three_sigma():
    # Given nine equal values, a different tenth value is exactly three population standard deviations from the mean.
    values = [1_000_003] * 9 + [777]
    assert Spread(10, sum(values), sum(value**2 for value in values)).bounds()[0] == 777


def test_pixel_scaling_round_trip(spark):
    images_df = create_local_df(
        spark, [(1, [0.0, 17.0, 255.0])], "id int, pixels array<float>"
    )
    scaling = PixelScaling(90.5, 31.0)
    assert_rows(
        unscale_pixels(scale_pixels(images_df, scaling), scaling),
        collect_rows(images_df),
        tolerance=1e-4,
    )


def test_rejects_non_integer_pixels(spark):
    with pytest.raises(Exception, match="whole numbers"):
        with_pixel_stats(
            create_local_df(spark, [([0.5, 1.0],)], "pixels array<float>")
        ).collect()


def test_zero_variance_pixels_scale_to_null(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "xray_images",
        [(image_id, None, 0, 2, 2, [9.0] * 4) for image_id in range(6)],
    )
    assert [
        row.pixels for row in jobs.prepare_xray_dataset(spark, data_dir).collect()
    ] == [None] * 6
    assert_rows(
        jobs.pixel_scaling_check(spark, data_dir),
        [("train", 4, 4, 9, 0, None, None), ("test", 2, 2, 9, 0, None, None)],
    )


def test_rebalance_reports_empty_target_class(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "xray_images",
        [row for row in make_labelled_images(60) if row[2] != 2],
    )
    rows = jobs.rebalance_classes(spark, data_dir, str(tmp_path / "out")).collect()
    assert {row.image_id for row in rows} == {
        image_id
        for image_id, row in collect_inlier_images(spark, data_dir).items()
        if row.split == "train"
    }
    report = {
        row.label: row
        for row in OutputFolder(spark, str(tmp_path / "out"))
        .read("class_sizes")
        .collect()
    }
    assert (report[1].n_after, report[1].empty, report[2].n_after, report[2].empty) == (
        3500,
        False,
        0,
        True,
    )
    assert Counter(row.label for row in rows) == {
        label: row.n_after for label, row in report.items() if row.n_after
    }


def test_refilter_stats_include_oversampled_rows(spark, data, tmp_path):
    rows = jobs.rebalance_and_refilter(spark, data("sf0.1"), str(tmp_path)).collect()
    images = collect_inlier_images(spark, data("sf0.1"))
    class_sizes = Counter(row.label for row in rows)
    pixel_sums = np.array([images[row.image_id].pixel_sum for row in rows])
    assert class_sizes[1] == class_sizes[2] == math.ceil(7 * class_sizes[0] / 16)
    assert [row.pixel_sum for row in rows] == pixel_sums.tolist()
    assert [row.kept for row in rows] == (
        np.abs(pixel_sums - pixel_sums.mean()) <= 3 * pixel_sums.std()
    ).tolist()
    stored_df = (
        OutputFolder(spark, str(tmp_path))
        .read("training_images")
        .selectExpr("label", "slot", "size(pixels)")
    )
    assert_rows(stored_df, [(row.label, row.slot, 4096) for row in rows if row.kept])


def test_batches_reshuffle_train_and_preserve_test_order(
    spark, tmp_path, many_partitions
):
    data_dir = write_table(tmp_path, "xray_images", make_labelled_images(400))
    rows = sorted(jobs.assign_training_batches(spark, data_dir).collect())
    images = collect_inlier_images(spark, data_dir)
    assert_consecutively_numbered(rows, ["epoch", "split"], "place", 1)
    batch_sizes = Counter((row.epoch, row.split, row.batch_no) for row in rows)
    assert all(
        (row.batch_no, row.batch_size)
        == ((row.place - 1) // 64, batch_sizes[row.epoch, row.split, row.batch_no])
        for row in rows
    )
    for split, distinct_orders in (("train", 10), ("test", 1)):
        orders = {
            tuple(row.image_id for row in rows if row[:2] == (epoch, split))
            for epoch in range(1, 11)
        }
        split_ids = sorted(
            image_id for image_id, image in images.items() if image.split == split
        )
        assert len(orders) == distinct_orders and all(
            sorted(order) == split_ids for order in orders
        )
        assert (tuple(split_ids) in orders) == (split == "test")


def test_flips_are_deterministic_and_reversible(spark, data):
    images = {
        row[0]: np.reshape(row[5], (64, 64))
        for row in read_rows(data("sf0.01"), "xray_images")
    }
    rows = jobs.augment_with_flips(spark, data("sf0.01")).collect()
    assert [row.split == "train" for row in rows] == train_mask(
        [row.image_id for row in rows]
    ).tolist()
    for row in rows:
        restored = (
            np.reshape(row.pixels, (64, 64))[:, :: -1 if row.flipped else 1] * 255
        )
        np.testing.assert_allclose(restored, images[row.image_id], atol=1e-4)
    assert Counter(row.split for row in rows if row.flipped).keys() == {"train"}

    def get_flipped_ids(**settings):
        return {
            row.image_id
            for row in jobs.augment_with_flips(spark, data("sf0.01"), **settings)
            .filter("flipped")
            .collect()
        }

    assert 60 < len(get_flipped_ids()) < 100 and get_flipped_ids() == {
        row.image_id for row in rows if row.flipped
    }
    assert get_flipped_ids(epoch=2) != get_flipped_ids() != get_flipped_ids(seed=1)


def reference_affine_transform(image, degrees, zoom=1.0, shift=0j):
    """Rotate, zoom and shift an image using nearest-neighbour sampling.

    The y-axis points down, so multiplying x + iy by a unit complex number rotates clockwise.
    """
    out, centre = np.zeros((64, 64)), 31.5 + 31.5j
    for row, column in np.ndindex(64, 64):
        source = (complex(column, row) - centre - shift) / (
            zoom * np.exp(1j * math.radians(degrees))
        ) + centre
        if 0 <= round(source.imag) < 64 and 0 <= round(source.real) < 64:
            out[row, column] = image[round(source.imag), round(source.real)]
    return out


def test_warps_apply_reported_parameters_in_order(spark, data):
    images = {
        row[0]: np.reshape(row[5], (64, 64))
        for row in read_rows(data("sf0.01"), "xray_images")
    }
    first_image = next(iter(images.values()))
    assert np.array_equal(
        reference_affine_transform(first_image, 90), np.rot90(first_image, -1)
    )
    rows = jobs.augment_with_warps(spark, data("sf0.01")).collect()
    for row in rows[:30]:
        warped = reference_affine_transform(
            images[row.image_id], row.angle, row.zoom, complex(row.shift_x, row.shift_y)
        )
        expected = reference_affine_transform(
            warped[:, ::-1] if row.flipped else warped, row.second_angle
        )
        np.testing.assert_allclose(
            np.multiply(row.pixels, 255), expected.ravel(), atol=1e-4
        )

    assert {row[3:9] for row in rows if row.split == "test"} == {(0, 1, 0, 0, False, 0)}
    warp_params = np.array([row[3:9] for row in rows if row.split == "train"], float)
    assert np.all(warp_params.min(axis=0) >= [-10, 0.9, -6, -6, 0, -10]) and np.all(
        warp_params.max(axis=0) <= [10, 1.1, 6, 6, 1, 10]
    )
    assert np.all(np.ptp(warp_params, axis=0) >= [18, 0.18, 12, 12, 1, 18])
    assert np.abs(np.corrcoef(warp_params.T) - np.eye(6)).max() < 0.3
