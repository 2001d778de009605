"""Slow, straightforward reference implementations of the jobs, shared by several test modules."""

import csv
import math
import re
from fractions import Fraction
from itertools import groupby
from types import SimpleNamespace

import numpy as np

from tests.support import read_rows, train_mask

# Integer bit width of each CSV export field; None for the double field.
FIELD_BIT_WIDTHS = (64, 64, 32, 32, 32, 32, 32, None, 64, 64)


def fields_of(line):
    csv.field_size_limit(len(line) + 1)
    return None if line.count('"') % 2 else next(csv.reader([line.replace("\r", "?")]))


def number(text, bits):
    if text in ("", "NA", "NaN"):
        return None
    if (
        bits
        and re.fullmatch("-?[0-9]+", text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
    ):
        return int(text)
    if (
        not bits
        and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
        and math.isfinite(float(text))
    ):
        return float(text)
    raise ValueError(text)


def reference_load_csv(files):
    loaded, rejected = [], []
    for file_id, path, _, content in files:
        for line_no, line in enumerate(re.split("\r?\n", content or "")[1:], start=2):
            if not line:
                continue
            fields, reason = fields_of(line), "field_count"
            if fields and len(fields) == 10:
                try:
                    values, reason = (
                        list(map(number, fields, FIELD_BIT_WIDTHS)),
                        "no_id",
                    )
                    if values[0] is not None:
                        loaded.append((file_id, line_no, *values))
                        continue
                except ValueError:
                    reason = "bad_value"
            rejected.append((file_id, line_no, path, reason, line))
    return loaded, rejected


def reference_merge(files):
    file_timestamps = {file_id: timestamp for file_id, _, timestamp, _ in files}
    oldest_first = sorted(
        reference_load_csv(files)[0],
        key=lambda row: (file_timestamps[row[0]], *row[:2]),
    )
    return list({row[2]: (*row[2:], row[0]) for row in oldest_first}.values())


def reference_clip(values):
    inliers, iterations = np.array(values), 0
    while (
        len(inliers) > 1
        and (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any()
    ):
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return inliers, iterations


def reference_grayscale(image):
    if image.shape[2] == 1:
        return image[:, :, 0]
    weights = [Fraction(text) for text in ("0.299", "0.587", "0.114")]
    return np.array(
        [
            [math.floor(np.dot(weights, pixel[:3]) + Fraction(1, 2)) for pixel in row]
            for row in image.tolist()
        ]
    )


def reference_resize(image, size):
    def interpolate_rows(rows):
        coords = (
            Fraction((2 * i + 1) * len(rows) - size, 2 * size) for i in range(size)
        )
        coords = [min(max(coord, 0), len(rows) - 1) for coord in coords]
        return np.array(
            [
                rows[math.floor(c)] * (1 - c % 1) + rows[math.ceil(c)] * (c % 1)
                for c in coords
            ]
        )

    return interpolate_rows(
        interpolate_rows(np.array(image.tolist(), object)).T
    ).T.ravel()


def reference_load_image(image, size):
    return [
        float(math.floor(value + Fraction(1, 2)))
        for value in reference_resize(reference_grayscale(image), size)
    ]


def reference_pca(data_dir):
    ids, _, labels, _, _, pixels = map(
        np.array, zip(*read_rows(data_dir, "xray_images"))
    )
    is_train = train_mask(ids)
    pixel_sums = pixels.sum(axis=1)
    is_inlier = (
        np.abs(pixel_sums - pixel_sums[is_train].mean())
        <= 3 * pixel_sums[is_train].std()
    )
    ids = ids[is_inlier]
    labels = labels[is_inlier]
    pixels = pixels[is_inlier]
    is_train = is_train[is_inlier]
    centred = (pixels - pixels[is_train].mean(axis=0)) / pixels[is_train].std()
    _, singular_values, components = np.linalg.svd(
        centred[is_train], full_matrices=False
    )
    components *= np.sign([row[np.abs(row).argmax()] for row in components])[:, None]
    variances = singular_values**2 / (is_train.sum() - 1)
    cumulative = np.cumsum(variances) / variances.sum()
    top_components = components[: np.argmax(cumulative >= 0.9) + 1]
    return SimpleNamespace(
        folder=data_dir,
        ids=ids,
        labels=labels,
        pixels=pixels,
        splits=np.where(is_train, "train", "test"),
        centred_train=centred[is_train],
        variances=variances,
        cumulative=cumulative,
        scores=centred @ top_components.T,
        rebuilt=centred @ top_components.T @ top_components * pixels[is_train].std()
        + pixels[is_train].mean(axis=0),
    )


def reference_logits(data_dir, network, pixels):
    units = sorted(
        (row[2:] for row in read_rows(data_dir, "net_weights") if row[1] == network),
        key=lambda unit: unit[:3],
    )
    layers = [
        (kind, *map(np.array, list(zip(*rows))[3:]))
        for (_, kind), rows in groupby(units, lambda unit: unit[:2])
    ]
    values = np.reshape(pixels, (-1, 1, 64, 64)) / 255
    for (kind, weights, bias), next_kind in zip(
        layers, [*(layer[0] for layer in layers[1:]), None]
    ):
        if kind == "dense":
            values = values.reshape(len(values), -1) @ weights.T + bias
            values = np.maximum(values, 0) if next_kind else values
            continue
        size = values.shape[2]
        if kind == "conv":
            padded, kernels = np.pad(
                values, ((0, 0), (0, 0), (1, 1), (1, 1))
            ), weights.reshape(len(bias), -1, 3, 3)
            values = sum(
                np.einsum(
                    "nchw,uc->nuhw",
                    padded[:, :, y : y + size, x : x + size],
                    kernels[:, :, y, x],
                    optimize=True,
                )
                for y, x in np.ndindex(3, 3)
            )
        else:
            scale, mean, variance = weights.T[:, :, None, None]
            values = scale * (values - mean) / np.sqrt(variance + 1e-5)
        values = values + bias[:, None, None]
        if next_kind != "norm":
            values = (
                np.maximum(values, 0)
                .reshape(len(values), -1, size // 2, 2, size // 2, 2)
                .max(axis=(3, 5))
            )
    return values


def usable(rows):
    return [
        r
        for r in rows
        if r[2] is not None
        and len(r[3] or []) == 58
        and np.isfinite(np.array(r[3], float)).all()
    ]
