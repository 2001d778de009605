"""Compare models fitted from moments with a reference row-level gradient descent."""

from types import SimpleNamespace

import numpy as np
import pytest

from tallyray.domain import FEATURES
from tallyray.plans import post_regression as jobs
from tallyray.plans.post_study import post_regression_study
from tallyray.sources.outputs import OutputFolder
from tests.by_hand import reference_clip, reference_merge
from tests.support import assert_rows, read_rows, collect_rows, train_mask, write_table


def reference_holdout(posts, seed=42):
    """Clean, split and standardize ``posts``, whose columns are the id, seven features and the target."""
    inlier_targets, _ = reference_clip(posts[~np.isnan(posts[:, 8]), 8])
    is_sparse = np.isin(posts[:, 6], [1, 15, 16, 17, 18, 19, 20, 22, 23]) | (
        posts[:, 2] == 3
    )
    cleaned = posts[
        np.isin(posts[:, 8], inlier_targets) & ~is_sparse & ~np.isnan(posts).any(axis=1)
    ]
    ids = cleaned[:, 0].astype(int)
    values = cleaned[:, 1:]
    train = train_mask(ids, seed)
    mean = values[train].mean(axis=0)
    sd = values[train].std(axis=0, ddof=1)
    return SimpleNamespace(
        ids=ids,
        x=values[:, :7],
        y=values[:, 7],
        z=(values - mean) / sd,
        train=train,
        mean=mean,
        sd=sd,
    )


def reference_gradient_descent(holdout, columns, learning_rate=0.1, rows=None):
    z = holdout.z[holdout.train if rows is None else rows]
    x = z[:, columns]
    weights = np.ones(len(columns))
    bias = 1.0
    for _ in range(300):
        error = x @ weights + bias - z[:, 7]
        weights = weights - learning_rate * 2 * error @ x / len(x)
        bias = bias - learning_rate * 2 * error.mean()
    slopes = weights * holdout.sd[7] / holdout.sd[columns]
    return (
        weights,
        slopes,
        holdout.mean[7] + bias * holdout.sd[7] - slopes @ holdout.mean[columns],
    )


def reference_predictors(holdout):
    (a, b, y), p = holdout.z[holdout.train][:, [2, 6, 7]].T, np.ones(4)
    for _ in range(300):
        factor_a = p[0] * a + p[1]
        factor_b = p[2] * b + p[3]
        p = p - 0.2 * np.mean(
            (factor_a * factor_b - y)
            * [a * factor_b, factor_b, b * factor_a, factor_a],
            axis=1,
        )

    def predict_bilinear(x):
        z = (x - holdout.mean[:7]) / holdout.sd[:7]
        return (p[0] * z[:, 2] + p[1]) * (p[2] * z[:, 6] + p[3]) * holdout.sd[
            7
        ] + holdout.mean[7]

    (_, slope, linear_intercept), (_, slopes, intercept) = reference_gradient_descent(
        holdout, [0]
    ), reference_gradient_descent(holdout, list(range(7)))
    return {
        "linear": lambda x: x[:, 0] * slope + linear_intercept,
        "multilinear": lambda x: x @ slopes + intercept,
        "bilinear": predict_bilinear,
    }


def errors(holdout, predicted):
    return [
        np.mean((predicted - holdout.y)[mask] ** 2)
        for mask in (holdout.train, ~holdout.train)
    ]


def make_edge_case_posts(count=400):
    """Yield synthetic posts with missing values and like counts that are very large relative to their spread."""
    rng = np.random.default_rng(3)
    for row_id in range(count):
        codes = [
            int(rng.integers(low, high))
            for low, high in ((0, 4), (1, 4), (1, 13), (1, 8), (1, 24))
        ]
        likes = int(rng.integers(500))
        paid = float(rng.choice([0, 1, np.nan], p=[0.6, 0.35, 0.05]))
        row = [
            row_id,
            1,
            10**10 + likes,
            *codes,
            paid,
            int(rng.integers(900)),
            likes // 9 + int(rng.pareto(2) * 40 * codes[1]),
        ]
        yield [
            None if i and rng.random() < 0.01 else value for i, value in enumerate(row)
        ]


@pytest.fixture(scope="module", params=["odd", "generated"])
def case(request, tmp_path_factory, data):
    data_dir = data("sf0.01")
    if request.param == "odd":
        data_dir = write_table(
            tmp_path_factory.mktemp("posts"), "posts", list(make_edge_case_posts())
        )
    table = np.array(read_rows(data_dir, "posts"), float)
    posts = np.delete(table, [1, 9], axis=1)
    return SimpleNamespace(
        folder=data_dir, table=table, posts=posts, h=reference_holdout(posts)
    )


def test_single_feature_lines(spark, case):
    expected = []
    for i, name in enumerate(FEATURES):
        _, (slope,), intercept = reference_gradient_descent(case.h, [i])
        expected.append(
            (
                name,
                slope,
                intercept,
                *errors(case.h, case.h.x[:, i] * slope + intercept),
            )
        )
    lines_df = jobs.single_feature_lines(spark, case.folder)
    assert_rows(lines_df.drop("equation"), expected, rel=1e-6)
    assert all(
        row.equation == f"y={row.slope:.4f}*x+{row.intercept:.4f}"
        for row in lines_df.collect()
    )


def test_learning_rate_sweep_matches_reference_including_unconverged_fits(spark, case):
    expected, rates = [], (0.001, 0.05, 0.5)
    for i, name in enumerate(FEATURES):
        for rate in rates:
            (scaled_slope,), (slope,), intercept = reference_gradient_descent(
                case.h, [i], rate
            )
            expected.append(
                (
                    name,
                    rate,
                    scaled_slope,
                    errors(case.h, case.h.x[:, i] * slope + intercept)[0],
                )
            )
    assert_rows(jobs.learning_rate_sweep(spark, case.folder, rates), expected, rel=1e-6)


def test_multilinear_fits_on_train_and_test(spark, case):
    weights, slopes, intercept = reference_gradient_descent(case.h, list(range(7)))
    _, test_slopes, test_intercept = reference_gradient_descent(
        case.h, list(range(7)), rows=~case.h.train
    )
    terms = [*FEATURES, "intercept"]
    train = np.r_[slopes, intercept]
    test = np.r_[test_slopes, test_intercept]
    assert_rows(
        jobs.multilinear_descent_fit(spark, case.folder),
        zip(terms, [*weights, None], train),
        rel=1e-5,
    )
    assert_rows(
        jobs.coefficient_stability(spark, case.folder),
        zip(terms, train, test, test - train),
        rel=1e-5,
    )


def test_bilinear_coefficients_reproduce_the_fit(spark, case):
    a, b, c, d, baseline, *mse = jobs.bilinear_fit(spark, case.folder).first()
    expected = reference_predictors(case.h)["bilinear"](case.h.x)
    np.testing.assert_allclose(
        (a * case.h.x[:, 2] + b) * (c * case.h.x[:, 6] + d) + baseline,
        expected,
        rtol=1e-8,
    )
    np.testing.assert_allclose(
        [baseline, *mse], [case.h.mean[7], *errors(case.h, expected)], rtol=1e-8
    )


def test_model_equations_report_coefficients_and_errors(spark, case):
    equations_df = jobs.model_equations(spark, case.folder)
    expected = [
        (name, *errors(case.h, predict(case.h.x)))
        for name, predict in reference_predictors(case.h).items()
    ]
    assert_rows(equations_df.drop("equation"), expected, rel=1e-6)
    bilinear_template = "y=({:.4f}*category+{:.4f})*({:.4f}*paid+{:.4f})+{:.4f}"
    equations = dict(collect_rows(equations_df.select("model", "equation")))
    assert equations["bilinear"] == bilinear_template.format(
        *jobs.bilinear_fit(spark, case.folder).first()
    )
    slopes = reference_gradient_descent(case.h, list(range(7)))[1]
    assert equations["multilinear"].startswith(
        "y=" + "+".join(map("{:.4f}*{}".format, slopes, FEATURES))
    )


def test_predictions_cover_every_post(spark, case):
    splits = dict(zip(case.h.ids, np.where(case.h.train, "train", "test")))
    expected = [
        (
            int(post[0]),
            name,
            splits.get(post[0], "unused"),
            None if np.isnan(post[8]) else int(post[8]),
            predicted,
        )
        for name, predict in reference_predictors(case.h).items()
        for post, predicted in zip(case.posts, predict(case.posts[:, 1:8]))
    ]
    assert_rows(jobs.predict_interactions(spark, case.folder), expected, tolerance=1e-5)


def test_repeated_holdout_refits_per_seed(spark, case):
    expected = []
    for seed in (45, 21, 2025):
        holdout = reference_holdout(case.posts, seed)
        sizes = holdout.train.sum(), (~holdout.train).sum()
        expected += [
            (seed, name, *sizes, errors(holdout, predict(holdout.x))[1])
            for name, predict in reference_predictors(holdout).items()
        ]
    assert_rows(
        jobs.regression_repeated_holdout(spark, case.folder), expected, rel=1e-6
    )


def test_least_squares_matches_numpy(spark, case):
    expected = []
    for outcome, outcome_index in (("total_reach", 9), ("total_interactions", 10)):
        rows = case.table[:, [*range(2, 9), outcome_index]]
        rows = rows[~np.isnan(rows).any(axis=1)]
        mean = rows.mean(axis=0)
        centred = rows - rows.mean(axis=0)
        slopes, (squared_error,), *_ = np.linalg.lstsq(centred[:, :7], centred[:, 7])
        terms = zip([*FEATURES, "intercept"], [*slopes, mean[7] - slopes @ mean[:7]])
        expected += [
            (outcome, *term, len(rows), squared_error / len(rows)) for term in terms
        ]
    assert_rows(jobs.multilinear_least_squares(spark, case.folder), expected, rel=1e-6)


def test_constant_feature_yields_nulls_only_for_models_that_use_it(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "posts",
        [[*post[:8], 0.1, *post[9:]] for post in make_edge_case_posts(80)],
    )
    assert {
        row.feature
        for row in jobs.single_feature_lines(spark, data_dir).collect()
        if set(row[1:]) == {None}
    } == {"paid"}
    assert set(jobs.bilinear_fit(spark, data_dir).first()) == {None}
    assert {
        row[1:] for row in jobs.multilinear_descent_fit(spark, data_dir).collect()
    } == {(None, None)}
    assert collect_rows(
        jobs.predict_interactions(spark, data_dir)
        .dropna(subset="predicted")
        .select("model")
        .distinct()
    ) == [("linear",)]


def test_least_squares_returns_nulls_for_collinear_features(spark, tmp_path):
    posts = [
        [*post[:7], (post[5] or 0) + 2 * (post[6] or 0), *post[8:]]
        for post in make_edge_case_posts(80)
    ]
    fit_rows = jobs.multilinear_least_squares(
        spark, write_table(tmp_path, "posts", posts)
    ).collect()
    assert len(fit_rows) == 16 and all(
        row.n > 50 and row.coefficient is None and row.mse is None for row in fit_rows
    )


def test_study_runs_from_exports_and_resumes_after_interruption(spark, data, tmp_path):
    merged = np.array(reference_merge(read_rows(data("sf0.01"), "post_files")), float)
    holdout = reference_holdout(np.delete(merged, [8, 10], axis=1))
    expected = []
    for name, predict in reference_predictors(holdout).items():
        for split, mask in (("train", holdout.train), ("test", ~holdout.train)):
            abs_errors = np.abs(predict(holdout.x) - holdout.y)[mask]
            accuracies = [
                np.mean(abs_errors <= threshold * holdout.y[mask].std(ddof=1))
                for threshold in (0.25, 0.5, 1)
            ]
            expected.append(
                (name, split, mask.sum(), np.mean(abs_errors**2), *accuracies)
            )
    assert_rows(post_regression_study(spark, data("sf0.01"), str(tmp_path)), expected)

    for incomplete_table in ("cleaned_posts", "metrics"):
        next(tmp_path.glob(f"{incomplete_table}/*/_SUCCESS")).unlink()
    assert_rows(post_regression_study(spark, data("sf0.01"), str(tmp_path)), expected)
    output = OutputFolder(spark, str(tmp_path))
    counts = {
        name: output.read(name).count()
        for name in ("cleaned_posts", "test_predictions", "equations", "box_stats")
    }
    assert counts == {
        "cleaned_posts": len(holdout.y),
        "test_predictions": 3 * (~holdout.train).sum(),
        "equations": 3,
        "box_stats": 30,
    }
    assert len(list(tmp_path.glob("lines/v*"))) == 1
