"""Unsupervised analysis of patients: k-means subtyping and principal component analysis."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from cohortlab.errors import require_integer
from cohortlab.functions.arrays import collect_scattered, nested_literal
from cohortlab.functions.statistics import COMPARISON_DECIMALS, EPSILON
from cohortlab.functions.study import DEFAULT_SEED
from cohortlab.joins import join_lookup
from cohortlab.models.fitting import (
    VECTOR,
    WEIGHT,
    to_feature_vector,
    prepare_training_rows,
)
from cohortlab.operators.products import product_sums
from cohortlab.operators.vectors import FeatureStats, explode_features
from cohortlab.runtime import map_concurrently, materialize
from cohortlab.sources.training import Examples

KMEANS_RESTARTS = 6
# Up to this many features, the scatter matrix (at most 32 MB) is aggregated in one pass and decomposed on the driver.
MAX_DIRECT_PCA_FEATURES = 2048


def find_subtypes(
    examples: Examples, n_subtypes: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster patients by k-means on their standardized features, keeping the best of several restarts.

    ``subtype`` is numbered from 1 by descending size, then by smallest patient ID. ``distance`` is the Euclidean
    distance to the subtype's centroid.
    """
    require_integer("the number of subtypes", n_subtypes, 2)
    assignments = materialize(
        _with_kmeans_groups(
            FeatureStats.of(examples).standardize(examples), n_subtypes, seed
        )
    )
    centroids = (
        explode_features(assignments)
        .groupBy("group", "offset")
        .agg(expr("avg(score) AS mean"))
        .groupBy("group")
        .agg(
            collect_scattered(expr("offset + 1"), "mean", lit(examples.width)).alias(
                "centre"
            )
        )
    )
    sizes = assignments.groupBy("group").agg(
        expr("count(*) AS size"), expr("min(patient_id) AS first_patient")
    )
    subtype_ids = sizes.selectExpr(
        "group", "row_number() OVER (ORDER BY size DESC, first_patient) AS subtype"
    )
    subtypes = centroids.join(subtype_ids, "group")
    joined = join_lookup(
        assignments,
        subtypes,
        ["group"],
        max_rows=n_subtypes * examples.width,
        spread_by=["patient_id"],
    )
    distance = "sqrt(aggregate(zip_with(features, centre, (x, c) -> pow(x - c, 2)), 0D, (a, b) -> a + b))"
    return joined.selectExpr(
        "patient_id", "subtype", f"round({distance}, {COMPARISON_DECIMALS}) AS distance"
    )


def _with_kmeans_groups(examples: Examples, n_groups: int, seed: int) -> DataFrame:
    """Add each row's k-means ``group``, capping k at the number of distinct vectors as MLlib requires."""
    training_rows = prepare_training_rows(examples)
    n_groups = min(n_groups, training_rows.count())
    if n_groups == 1:
        return examples.frame.withColumn("group", lit(0))

    def fit(restart: int) -> KMeansModel:
        estimator = KMeans(
            featuresCol=VECTOR,
            weightCol=WEIGHT,
            predictionCol="group",
            k=n_groups,
            seed=seed + restart,
        )
        return estimator.setMaxIter(50).setTol(0.01).fit(training_rows)

    models = map_concurrently(training_rows.sparkSession, fit, range(KMEANS_RESTARTS))
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 3))
    return best_model.transform(examples.frame.select("*", to_feature_vector())).drop(
        VECTOR
    )


def principal_components(examples: Examples, n_components: int) -> DataFrame:
    """Project standardized features onto the leading principal axes: one ``coordinate`` per example and ``component``.

    Zero-variance axes are dropped. Each axis is oriented so that its largest-magnitude loading is positive.
    """
    require_integer("the number of components", n_components, 1)
    standardized = FeatureStats.of(examples).standardize(examples)
    decompose = (
        _decompose_directly
        if examples.width <= MAX_DIRECT_PCA_FEATURES
        else _decompose_iteratively
    )
    variances, axes, total_variance = decompose(standardized, n_components)
    components = [
        {
            "component": component,
            "variance_share": variance / total_variance,
            "axis": (
                axis * np.sign(axis[np.abs(axis).round(COMPARISON_DECIMALS).argmax()])
            ).tolist(),
        }
        for component, (variance, axis) in enumerate(
            zip(variances, axes.T, strict=True), start=1
        )
        if variance > total_variance * EPSILON
    ]
    components_col = nested_literal(
        components,
        "array<struct<component: int, variance_share: double, axis: array<double>>>",
    )
    coordinate = expr(
        "aggregate(zip_with(features, axis, (x, w) -> x * w), 0D, (a, b) -> a + b)"
    )
    rows = standardized.frame.select("*", inline(components_col))
    return rows.withColumn("coordinate", coordinate).drop("features", "axis")


def _decompose_directly(
    centred: Examples, n_components: int
) -> tuple[np.ndarray, np.ndarray, float]:
    rows = centred.frame.selectExpr(
        "patient_id", "features AS `left`", "features AS `right`"
    )
    sums = product_sums(
        rows,
        centred.width,
        centred.width,
        {"total": (1, 1)},
        max_rows=rows.count(),
        upper_only=True,
    )
    upper = sums.toArrow()
    scatter = np.zeros((centred.width, centred.width))
    scatter[upper["left_no"].to_numpy(), upper["right_no"].to_numpy()] = upper[
        "total"
    ].to_numpy()
    variances, axes = np.linalg.eigh(scatter, UPLO="U")
    return (
        variances[::-1][:n_components],
        axes[:, ::-1][:, :n_components],
        scatter.trace(),
    )


def _decompose_iteratively(
    centred: Examples, n_components: int
) -> tuple[np.ndarray, np.ndarray, float]:
    rows = materialize(centred.frame.select("features"))
    total_variance = rows.selectExpr(
        "sum(aggregate(features, 0D, (a, x) -> a + x * x))"
    ).first()[0]
    if not total_variance:
        return np.empty(0), np.empty((centred.width, 0)), 0.0
    matrix = RowMatrix(
        MLUtils.convertVectorColumnsFromML(rows.select(to_feature_vector()))
    )
    svd = matrix.computeSVD(min(n_components, centred.width))
    return svd.s.toArray() ** 2, svd.V.toArray(), total_variance
