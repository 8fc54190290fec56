"""Baseline classifiers for benchmarking the gradient-boosted trees."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit, struct

from cohortlab.functions.arrays import collect_scattered, fill_nulls_with_zero
from cohortlab.functions.statistics import EPSILON, RELATIVE_TOLERANCE
from cohortlab.functions.study import CASE, CONTROL, training_folds
from cohortlab.joins import join_lookup
from cohortlab.models.fitting import VECTOR, WEIGHT, prepare_training_rows
from cohortlab.models.validation import require_non_empty_folds
from cohortlab.operators.ranking import moments, pool_moments
from cohortlab.operators.vectors import FeatureStats, explode_features
from cohortlab.runtime import materialize, create_small_df
from cohortlab.sources.training import Examples

# L2 regularization strength: the coefficient of the sum of squared weights in the loss.
RIDGE_PENALTY = 0.005
WEIGHTS_SCHEMA = (
    "feature_no int, feature_mean double, feature_std double, weight double"
)


def predict_nearest_centroid(cv_examples: Examples, n_folds: int) -> DataFrame:
    """Predict each example's class from the nearest out-of-fold centroid, by standardized Euclidean distance.

    Constant features are ignored, ties resolve to control, and a class absent from the training folds is never
    predicted.
    """
    require_non_empty_folds(cv_examples.frame, n_folds)
    width = max(cv_examples.width, 1)
    examples = cv_examples.frame.withColumn(
        "features",
        fill_nulls_with_zero("features") if cv_examples.width else array(lit(0.0)),
    )
    fold_moments = materialize(
        moments(explode_features(examples), ["fold", "label", "offset"])
    )
    train_moments = fold_moments.withColumn(
        "fold", explode(training_folds("fold", n_folds))
    )
    feature_stds = pool_moments(train_moments, ["fold", "offset"]).selectExpr(
        "fold", "offset", "sqrt(variance) AS std"
    )
    centroids = (
        pool_moments(train_moments, ["fold", "label", "offset"])
        .join(feature_stds, ["fold", "offset"])
        .groupBy("fold", "label")
        .agg(
            collect_scattered(
                expr("offset + 1"), struct("mean", "std"), lit(width)
            ).alias("centroid")
        )
        .groupBy("fold")
        .agg(
            expr("map_from_entries(collect_list(struct(label, centroid))) AS centroids")
        )
    )

    def squared_distance_sql(label: int) -> str:
        squared_diff = f"if(c.std < {EPSILON}, 0D, pow((x - c.mean) / c.std, 2))"
        squared_diffs = (
            f"zip_with(features, centroids[{label}], (x, c) -> {squared_diff})"
        )
        return (
            f"coalesce(aggregate({squared_diffs}, 0D, (a, b) -> a + b), double('inf'))"
        )

    with_centroids = join_lookup(
        examples,
        centroids,
        ["fold"],
        max_rows=n_folds * width,
        spread_by=examples.columns,
    )
    is_case = f"{squared_distance_sql(CASE)} < {squared_distance_sql(CONTROL)} * (1 - {RELATIVE_TOLERANCE})"
    return with_centroids.selectExpr(
        *examples.columns, f"double({is_case}) AS prediction"
    )


def fit_logistic_weights(
    examples: Examples, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit a ridge logistic regression on standardized features and return its weights.

    ``feature_no`` 0 is the intercept. The result is empty unless both classes have examples.
    """
    spark = examples.frame.sparkSession
    if examples.frame.select("label").distinct().count() < 2:
        return create_small_df(spark, [], WEIGHTS_SCHEMA)
    imputed = Examples(
        examples.frame.withColumn("features", fill_nulls_with_zero("features")),
        examples.width,
    )
    stats = FeatureStats.of(imputed)
    estimator = LogisticRegression(
        featuresCol=VECTOR,
        weightCol=WEIGHT,
        regParam=2 * penalty,
        standardization=False,
        maxIter=500,
        tol=1e-8,
    )
    model = estimator.fit(prepare_training_rows(stats.standardize(imputed)))
    weights = model.coefficients.toArray().tolist()[: examples.width]
    feature_rows = zip(
        range(1, examples.width + 1),
        stats.means,
        stats.deviations,
        weights,
        strict=True,
    )
    return create_small_df(
        spark, [(0, None, None, model.intercept), *feature_rows], WEIGHTS_SCHEMA
    )
