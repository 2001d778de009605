"""Tests for image decoding, grayscale conversion and resizing."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallyray.kernels import imaging, png
from tallyray.plans.xray_evaluation import (
    most_confident_per_class,
    zoom_class_exemplars,
)
from tests.by_hand import reference_resize
from tests.odd_inputs import IMAGE_FILES, IMAGES
from tests.support import assert_rows, png_bytes, read_rows, write_table


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        arrays(
            np.uint8, st.tuples(st.integers(1, 6), st.integers(1, 3), st.integers(1, 4))
        ),
        min_size=1,
        max_size=9,
    ),
    st.lists(st.integers(0, 4), min_size=1, max_size=5),
)
def test_png_round_trip(images, filters):
    encoded = [
        png_bytes(image, [(filter_type + i) % 5 for filter_type in filters])
        for i, image in enumerate(images * 2)
    ]
    decoded = dict(png.decode_all([*encoded, None]))
    assert len(decoded) == len(encoded) and all(
        np.array_equal(decoded[i], image) for i, image in enumerate(images * 2)
    )


def test_decode_skips_truncated_pngs():
    content = png_bytes(IMAGES[3])
    assert not list(
        png.decode_all([content[:length] for length in range(len(content))])
    )


def test_quantize_clips_and_rounds_down():
    assert imaging.quantize(
        np.array([-4.0, 0.9, 17 - 1e-13, 254.99, 300.0])
    ).tolist() == [0, 0, 17, 254, 255]


@pytest.fixture
def files(tmp_path):
    return write_table(tmp_path, "xray_files", IMAGE_FILES)


def test_exemplars_are_upscaled_without_rounding(spark, data):
    images = {
        row[0]: np.reshape(row[5], (64, 64))
        for row in read_rows(data("sf0.001"), "xray_images")
    }
    exemplars = most_confident_per_class(spark, data("sf0.001")).collect()
    expected = [
        (*row[:3], 256, 256, reference_resize(images[row.image_id], 256))
        for row in exemplars
    ]
    assert len(expected) == 8
    assert_rows(zoom_class_exemplars(spark, data("sf0.001")), expected)
