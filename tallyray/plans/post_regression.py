"""Feature scaling and regression jobs for the cleaned posts. ``target`` defaults to total interactions."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.domain import (
    FEATURES,
    LIKES_COLUMN,
    OUTCOMES,
    REGRESSION_HOLDOUT_SEEDS,
    TARGET,
)
from tallyray.functions.numeric import double_literal
from tallyray.operators.moments import Moments, MomentsWithGaps, grouped_moments
from tallyray.operators.regression import (
    Model,
    fit_bilinear_by_descent,
    fit_least_squares,
    fit_linear_by_descent,
    interaction_column_name,
    z_score,
)
from tallyray.operators.regression_metrics import (
    TOLERANCES,
    count_within_tolerance,
    mean_squared_error,
)
from tallyray.operators.splitting import (
    TEST,
    TRAIN,
    fit_split,
    is_train,
    with_repeated_splits,
)
from tallyray.plans.post_cleaning import fit_cleaning_filter
from tallyray.runtime import create_local_df
from tallyray.sources.datasets import read_posts
from tallyray.sources.outputs import OutputFolder

# The two features of the bilinear model, and the learning rates that the sweep compares.
BILINEAR_FEATURES = ("category", "paid")
SWEEP_RATES = (0.05, 0.1, 0.2, 0.5)

# Mean z-scores and per-page MSEs below these thresholds are floating-point noise and are reported as 0.
NEGLIGIBLE_Z_MEAN = 1e-9
NEGLIGIBLE_MSE = 1e-4


def fit_modelling_filter(posts: DataFrame, target: str) -> Column:
    """Return a predicate selecting the posts used for modelling: those that pass cleaning with no null features."""
    return fit_cleaning_filter(posts, target) & F.expr(
        " and ".join(f"{name} is not null" for name in FEATURES)
    )


def compute_split_moments(
    posts: DataFrame, target: str, group_by: Sequence[str] = ()
) -> Mapping[tuple, Moments]:
    """Compute the moments of each group's train and test posts, keyed by ``(*group_by, split)``."""
    first, second = BILINEAR_FEATURES
    with_interaction = posts.withColumn(
        interaction_column_name(first, second), F.col(first) * F.col(second)
    )
    columns = (*FEATURES, target, interaction_column_name(first, second))
    return defaultdict(
        lambda: Moments.empty(columns),
        grouped_moments(with_interaction, columns, [*group_by, "split"]),
    )


@dataclass(frozen=True)
class Holdout:
    """The main train/test split: the modelling filter, the split expression and each split's moments."""

    used: Column
    split: Column
    train: Moments
    test: Moments

    @classmethod
    def of(cls, posts: DataFrame, target: str) -> "Holdout":
        """Clean and split the posts and compute their moments. Only small aggregates are shuffled, never the posts."""
        modelling_filter = fit_modelling_filter(posts, target)
        split = fit_split(posts.filter(modelling_filter), ["row_id"])
        moments = compute_split_moments(
            posts.filter(modelling_filter).withColumn("split", split), target
        )
        return cls(modelling_filter, split, moments[(TRAIN,)], moments[(TEST,)])


def fit_models(train: Moments, target: str) -> dict[str, Model]:
    """Fit the linear (page likes), multilinear (all features) and bilinear (category x paid) models."""
    return {
        "linear": fit_linear_by_descent(train, [LIKES_COLUMN], target),
        "multilinear": fit_linear_by_descent(train, FEATURES, target),
        "bilinear": fit_bilinear_by_descent(train, *BILINEAR_FEATURES, target),
    }


def apply_models(
    posts: DataFrame, models: Mapping[str, Model], target: str
) -> DataFrame:
    """Return one row per post and model, with the ``split`` and the ``actual`` and ``predicted`` target values."""
    predictions = (model.predict().alias(name) for name, model in models.items())
    wide_df = posts.select(
        "row_id", "split", F.col(target).alias("actual"), *predictions
    )
    long_df = wide_df.unpivot(
        ["row_id", "split", "actual"], list(models), "model", "predicted"
    )
    return long_df.select("row_id", "model", "split", "actual", "predicted")


def build_error_table(
    predictions: DataFrame, train: Moments, test: Moments, target: str
) -> DataFrame:
    """Compute the MSE and the fraction of predictions within each of the ``TOLERANCES``, per model and split."""
    train_sd, test_sd = (
        double_literal(moments.select([target]).sd[0]) for moments in (train, test)
    )
    sd = F.when(is_train(), train_sd).otherwise(test_sd)
    tolerance_fractions = (
        F.when(
            sd.isNotNull(), count_within_tolerance(tolerance * sd) / F.count("*")
        ).alias(name)
        for name, tolerance in TOLERANCES.items()
    )
    grouped = predictions.groupBy("model", "split")
    return grouped.agg(
        F.count("*").alias("n"), mean_squared_error().alias("mse"), *tolerance_fractions
    )


def build_coefficient_table(
    spark: SparkSession, models: Mapping[str, Model]
) -> DataFrame:
    """Return each model's coefficients in original units."""
    rows = (
        (name, *term)
        for name, model in models.items()
        for term in model.terms().items()
    )
    return create_local_df(spark, rows, "model string, term string, coefficient double")


def build_equation_table(spark: SparkSession, models: Mapping[str, Model]) -> DataFrame:
    """Return each model's equation as a string."""
    rows = ((name, model.equation()) for name, model in models.items())
    return create_local_df(spark, rows, "model string, equation string")


def standardize_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET,
) -> DataFrame:
    """Split the cleaned, complete posts and standardize the features and target using training statistics only.

    Writes the fitted means and standard deviations as ``scaling``.
    """
    posts = read_posts(spark, data_dir)
    holdout = Holdout.of(posts, target)
    scaling = holdout.train.select([*FEATURES, target])
    statistics = zip(scaling.columns, scaling.mean, scaling.sd)
    OutputFolder(spark, output_dir).write(
        "scaling",
        create_local_df(
            spark, statistics, "column_name string, mean double, sd double"
        ),
    )
    return posts.filter(holdout.used).select(
        "row_id",
        holdout.split.alias("split"),
        F.array(*(z_score(scaling, name) for name in FEATURES)).alias("features"),
        z_score(scaling, target).alias("target"),
    )


def scaling_drift(
    spark: SparkSession, data_dir: str, target: str = TARGET
) -> DataFrame:
    """Measure how well the training statistics centre and scale each column of the test set."""
    holdout = Holdout.of(read_posts(spark, data_dir), target)
    train, test = (
        moments.select([target, *FEATURES]) for moments in (holdout.train, holdout.test)
    )
    rows = []
    for split, moments in ((TRAIN, train), (TEST, test)):
        z_mean = (moments.mean - train.mean) / train.unit
        z_mean[abs(z_mean) <= NEGLIGIBLE_Z_MEAN] = 0
        statistics = zip(
            moments.columns, moments.mean, moments.sd, z_mean, moments.sd / train.unit
        )
        rows += [
            (split, name, moments.n, *values)
            for name, *values in statistics
            if moments.n
        ]
    schema = "split string, column_name string, n bigint, raw_mean double, raw_sd double, z_mean double, z_sd double"
    return create_local_df(spark, rows, schema)


def single_feature_lines(
    spark: SparkSession, data_dir: str, target: str = TARGET
) -> DataFrame:
    """Fit a simple linear regression per feature by gradient descent and report it in original units."""
    holdout = Holdout.of(read_posts(spark, data_dir), target)
    models = {
        name: fit_linear_by_descent(holdout.train, [name], target) for name in FEATURES
    }
    rows = (
        (
            name,
            *model.terms().values(),
            model.mse(holdout.train),
            model.mse(holdout.test),
            model.equation(["x"]),
        )
        for name, model in models.items()
    )
    schema = "feature string, slope double, intercept double, train_mse double, test_mse double, equation string"
    return create_local_df(spark, rows, schema)


def learning_rate_sweep(
    spark: SparkSession,
    data_dir: str,
    rates: Sequence[float] = SWEEP_RATES,
    target: str = TARGET,
) -> DataFrame:
    """Refit each single-feature regression at several learning rates to check its sensitivity to the rate."""
    train = Holdout.of(read_posts(spark, data_dir), target).train
    fits = (
        (name, rate, fit_linear_by_descent(train, [name], target, rate))
        for name in FEATURES
        for rate in rates
    )
    rows = (
        (name, float(rate), model.scaled_weights[0], model.mse(train))
        for name, rate, model in fits
    )
    return create_local_df(
        spark,
        rows,
        "feature string, rate double, scaled_slope double, train_mse double",
    )


def multilinear_descent_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET,
) -> DataFrame:
    """Fit the seven-feature model with 300 gradient descent steps. Writes ``coefficients`` and ``equation``."""
    model = fit_linear_by_descent(
        Holdout.of(read_posts(spark, data_dir), target).train, FEATURES, target
    )
    terms = model.terms()
    rows = zip(terms, [*model.scaled_weights, None], terms.values())
    return OutputFolder(spark, output_dir).write_all(
        coefficients=create_local_df(
            spark, rows, "term string, scaled_weight double, coefficient double"
        ),
        equation=build_equation_table(spark, {"multilinear": model}),
    )["coefficients"]


def multilinear_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the exact least-squares model of each outcome on all seven features, over all complete raw posts."""
    moments = MomentsWithGaps.of(read_posts(spark, data_dir), [*FEATURES, *OUTCOMES])
    rows = []
    for outcome in OUTCOMES:
        complete_moments = moments.where_present(*FEATURES, outcome)
        model = fit_least_squares(complete_moments, FEATURES, outcome)
        rows += [
            (outcome, *term, complete_moments.n, model.mse(complete_moments))
            for term in model.terms().items()
        ]
    return create_local_df(
        spark,
        rows,
        "outcome string, term string, coefficient double, n bigint, mse double",
    )


def bilinear_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET,
) -> DataFrame:
    """Fit the target as a product of linear functions of ``category`` and ``paid``. Writes ``equation``."""
    holdout = Holdout.of(read_posts(spark, data_dir), target)
    model = fit_bilinear_by_descent(holdout.train, *BILINEAR_FEATURES, target)
    OutputFolder(spark, output_dir).write(
        "equation", build_equation_table(spark, {"bilinear": model})
    )
    values = {
        **model.terms(),
        "train_mse": model.mse(holdout.train),
        "test_mse": model.mse(holdout.test),
    }
    return create_local_df(
        spark, [values.values()], ", ".join(f"{name} double" for name in values)
    )


def coefficient_stability(
    spark: SparkSession, data_dir: str, target: str = TARGET
) -> DataFrame:
    """Fit the seven-feature model separately on the train and test sets and compare the coefficients."""
    holdout = Holdout.of(read_posts(spark, data_dir), target)
    train_coefs, test_coefs = (
        fit_linear_by_descent(moments, FEATURES, target, scaling=holdout.train).terms()
        for moments in (holdout.train, holdout.test)
    )
    rows = (
        (
            term,
            train_coefs[term],
            test_coefs[term],
            test_coefs[term] - train_coefs[term],
        )
        for term in train_coefs
    )
    return create_local_df(
        spark,
        rows,
        "term string, train_coefficient double, test_coefficient double, difference double",
    )


def model_equations(
    spark: SparkSession, data_dir: str, target: str = TARGET
) -> DataFrame:
    """Return the equation of each of the three fitted models in original units, with its train and test MSE."""
    holdout = Holdout.of(read_posts(spark, data_dir), target)
    models = fit_models(holdout.train, target).items()
    rows = (
        (name, model.equation(), model.mse(holdout.train), model.mse(holdout.test))
        for name, model in models
    )
    return create_local_df(
        spark, rows, "model string, equation string, train_mse double, test_mse double"
    )


def predict_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET,
) -> DataFrame:
    """Apply the three fitted models to every post. Posts excluded from modelling have split ``unused``.

    Writes ``predictions``.
    """
    posts = read_posts(spark, data_dir)
    holdout = Holdout.of(posts, target)
    posts_with_split = posts.withColumn(
        "split", F.when(holdout.used, holdout.split).otherwise("unused")
    )
    predictions = apply_models(
        posts_with_split, fit_models(holdout.train, target), target
    )
    return OutputFolder(spark, output_dir).write("predictions", predictions)


def regression_repeated_holdout(
    spark: SparkSession,
    data_dir: str,
    seeds: Sequence[int] = REGRESSION_HOLDOUT_SEEDS,
    target: str = TARGET,
) -> DataFrame:
    """Compare the three models' test MSE across independent splits, scaling and fitting on each training set."""
    posts = read_posts(spark, data_dir)
    modelling_posts = posts.filter(fit_modelling_filter(posts, target))
    moments = compute_split_moments(
        with_repeated_splits(modelling_posts, ["row_id"], seeds), target, ["seed"]
    )
    rows = []
    for seed in seeds:
        train, test = moments[seed, TRAIN], moments[seed, TEST]
        rows += [
            (seed, name, train.n, test.n, model.mse(test))
            for name, model in fit_models(train, target).items()
        ]
    return create_local_df(
        spark,
        rows,
        "seed int, model string, n_train bigint, n_test bigint, test_mse double",
    )


def likes_line_per_page(
    spark: SparkSession, data_dir: str, target: str = TARGET
) -> DataFrame:
    """Fit a least-squares regression of the target on page likes for each page."""
    posts = read_posts(spark, data_dir).filter(
        F.col(LIKES_COLUMN).isNotNull() & F.col(target).isNotNull()
    )
    page_stats = posts.groupBy("page_id").agg(
        F.count("*").alias("n"),
        F.when(
            F.min(LIKES_COLUMN) < F.max(LIKES_COLUMN),
            F.try_divide(F.covar_pop(LIKES_COLUMN, target), F.var_pop(LIKES_COLUMN)),
        ).alias("slope"),
        F.covar_pop(LIKES_COLUMN, target).alias("covariance"),
        F.var_pop(target).alias("variance"),
        F.avg(LIKES_COLUMN).alias("mean_likes"),
        F.avg(target).alias("mean_target"),
    )
    slope = F.col("slope")
    mse = F.col("variance") - slope * F.col("covariance")
    return page_stats.select(
        "page_id",
        "n",
        "slope",
        (F.col("mean_target") - slope * F.col("mean_likes")).alias("intercept"),
        F.when(mse < NEGLIGIBLE_MSE, 0.0).otherwise(mse).alias("mse"),
    )
