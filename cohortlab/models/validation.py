"""Model evaluation on held-out patients. The models of a validation run are trained concurrently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import array_contains, avg, col, collect_set, count, expr

from cohortlab.errors import EmptyFoldError, NotEnoughData, require_integer
from cohortlab.functions.study import CASE, CONTROL, assign_fold
from cohortlab.models.boosting import Classifier
from cohortlab.models.fitting import prepare_training_rows
from cohortlab.operators.scoring import build_cluster_sets
from cohortlab.operators.strata import compute_fold_moments, rank_per_training_split
from cohortlab.operators.vectors import (
    has_any_score,
    select_slots,
    materialize_examples,
)
from cohortlab.runtime import (
    iter_id_blocks,
    map_concurrently,
    materialize,
    create_small_df,
)
from cohortlab.sources.catalogue import Catalogue, sort_cluster_ids
from cohortlab.sources.matrix import Matrix
from cohortlab.sources.training import Examples

log = logging.getLogger(__name__)

Split = TypeVar("Split")

CALIBRATION_BINS = 10

# (label, prediction) for each confusion matrix cell; CASE is the positive class.
OUTCOMES = {
    "tp": (CASE, CASE),
    "tn": (CONTROL, CONTROL),
    "fp": (CONTROL, CASE),
    "fn": (CASE, CONTROL),
}
COUNTS = ("n_examples", "n_cases", *OUTCOMES)


def with_folds(examples: Examples, key_col: str, n_folds: int) -> Examples:
    """Assign a ``fold`` from the string column ``key_col``. Equal keys share a fold, which prevents data leakage."""
    require_integer("the number of folds", n_folds, 2)
    return Examples(
        examples.frame.withColumn("fold", assign_fold(key_col, n_folds)), examples.width
    )


def build_training_splits(folded_df: DataFrame, n_folds: int) -> DataFrame:
    """Replicate each row per ``round_no``, marking it ``held_out`` in the round that matches its fold."""
    replicated_df = folded_df.selectExpr(
        "*", f"explode(sequence(0, {n_folds - 1})) AS round_no"
    )
    return replicated_df.selectExpr("*", "fold = round_no AS held_out")


def require_non_empty_folds(folded_df: DataFrame, n_folds: int) -> None:
    """Raise ``EmptyFoldError`` if any fold has no rows."""
    non_empty_folds = {
        row.fold for row in folded_df.select("fold").distinct().collect()
    }
    if len(non_empty_folds) < n_folds:
        raise EmptyFoldError(
            f"{n_folds - len(non_empty_folds)} of {n_folds} folds hold no example; use fewer folds or more data"
        )


def _predict_splits(
    spark: SparkSession, predict: Callable[[Split], DataFrame], splits: Iterable[Split]
) -> DataFrame:
    return reduce(DataFrame.unionByName, map_concurrently(spark, predict, splits))


def held_out_predictions(examples: Examples, n_folds: int, n_trees: int) -> DataFrame:
    """Predict each example with a model trained only on the other folds."""
    require_non_empty_folds(examples.frame, n_folds)
    training_rows = prepare_training_rows(examples, "fold")

    def predict_fold(fold: int) -> DataFrame:
        classifier = Classifier.fit(training_rows.where(f"fold != {fold}"), n_trees)
        return classifier.predict(examples.frame.where(f"fold = {fold}"))

    return _predict_splits(examples.frame.sparkSession, predict_fold, range(n_folds))


def predict_nested_cv(
    matrix: Matrix, catalogue: Catalogue, k: int, n_folds: int, n_trees: int
) -> DataFrame:
    """Return out-of-fold predictions, using only the other folds to select the top ``k`` clusters and to train."""
    require_integer("the number of folds", n_folds, 2)
    fold_moments = compute_fold_moments(matrix, build_cluster_sets(catalogue), n_folds)
    require_non_empty_folds(fold_moments, n_folds)
    selections = (
        rank_per_training_split(fold_moments, n_folds, k)
        .select("fold", "cluster_id")
        .collect()
    )
    if not selections:
        raise NotEnoughData("no training split has a cluster with a t-score")
    all_selected_ids = sort_cluster_ids({row.cluster_id for row in selections})
    vectors = materialize_examples(matrix, catalogue, all_selected_ids).frame

    def predict_fold(fold: int) -> DataFrame:
        slots = sort_cluster_ids(
            row.cluster_id for row in selections if row.fold == fold
        )
        examples = with_folds(
            select_slots(vectors, all_selected_ids, slots).where(has_any_score()),
            "patient_id",
            n_folds,
        )
        classifier = Classifier.train(examples.where(expr(f"fold != {fold}")), n_trees)
        return classifier.predict(examples.frame.where(f"fold = {fold}"))

    return _predict_splits(
        fold_moments.sparkSession,
        predict_fold,
        sorted({row.fold for row in selections}),
    )


def leave_one_site_out_confusion(examples: Examples, n_trees: int) -> DataFrame:
    """Return ``confusion_counts`` per ``site``, training on the ``n_train`` examples of patients never seen there.

    Trains one model per site and keeps only the counts. Sites with an empty training set are skipped.
    """
    patient_sites = collect_set("site").over(Window.partitionBy("patient_id"))
    examples_df = materialize(examples.frame.withColumn("sites", patient_sites))

    def evaluate_site(site: str) -> tuple[str, int, Row] | None:
        train_df = examples_df.where(~array_contains("sites", site))
        if not (n_train := train_df.count()):
            return None
        classifier = Classifier.train(Examples(train_df, examples.width), n_trees)
        return (
            site,
            n_train,
            confusion_counts(
                classifier.predict(examples_df.where(col("site") == site))
            ).first(),
        )

    rows = [
        (site, n_train, *counts)
        for sites in iter_id_blocks(examples_df, "site")
        for site, n_train, counts in filter(
            None, map_concurrently(examples_df.sparkSession, evaluate_site, sites)
        )
    ]
    if not rows:
        raise NotEnoughData("no site has other sites' patients to train on")
    counts_ddl = ", ".join(f"{name} bigint" for name in ("n_train", *COUNTS))
    return create_small_df(
        examples_df.sparkSession, rows, f"site string, {counts_ddl}, accuracy double"
    )


def confusion_counts(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_examples``, ``n_cases``, ``tp``, ``tn``, ``fp``, ``fn`` and ``accuracy`` per group."""
    outcome_aggs = [
        expr(f"count_if(label = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in OUTCOMES.items()
    ]
    size_aggs = (
        expr("count(*) AS n_examples"),
        expr(f"count_if(label = {CASE}) AS n_cases"),
    )
    return (
        predictions.groupBy(*keys)
        .agg(*size_aggs, *outcome_aggs)
        .selectExpr("*", "(tp + tn) / n_examples AS accuracy")
    )


def with_overall_row(per_fold: DataFrame) -> DataFrame:
    """Add a rollup row, fold ``all``, with the summed counts and the unweighted mean of the fold accuracies."""
    sum_aggs = [expr(f"sum({name}) AS {name}") for name in COUNTS]
    rollup_df = per_fold.rollup("fold").agg(
        *sum_aggs, expr("avg(accuracy) AS accuracy")
    )
    return rollup_df.withColumn("fold", expr("coalesce(string(fold), 'all')"))


@dataclass(frozen=True)
class Validation:
    """The predictions, per-fold ``confusion_counts``, mean accuracy and pooled counts of a cross-validation run."""

    predictions: DataFrame
    per_fold: DataFrame
    accuracy: float
    outcomes: Mapping[str, int]

    @classmethod
    def report(cls, predictions: DataFrame) -> Validation:
        """Summarize held-out predictions and log the result. Accuracy is the unweighted mean across folds."""
        per_fold = materialize(confusion_counts(predictions, "fold"))
        folds = per_fold.collect()
        outcomes = {name: sum(fold[name] for fold in folds) for name in OUTCOMES}
        result = cls(
            predictions,
            per_fold,
            sum(fold.accuracy for fold in folds) / len(folds),
            outcomes,
        )
        log.info("%d-fold cross-validation: %s", len(folds), result)
        return result

    def __str__(self) -> str:
        return ", ".join(
            [
                f"accuracy {self.accuracy:.6f}",
                *(f"{name} {n}" for name, n in self.outcomes.items()),
            ]
        )


def calibration_curve(
    predictions: DataFrame, n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean predicted probability and observed case rate per non-empty ``case_probability`` bin.

    ``bin_no`` is the 1-based index of an equal-width bin; ``brier_score`` is the probabilities' mean squared error.
    """
    bin_no = expr(f"least(int(case_probability * {n_bins}) + 1, {n_bins}) AS bin_no")
    return predictions.groupBy(bin_no).agg(
        count("*").alias("n_examples"),
        avg("case_probability").alias("mean_probability"),
        avg("label").alias("case_share"),
        expr("avg(pow(case_probability - label, 2)) AS brier_score"),
    )


def threshold_sweep(predictions: DataFrame) -> DataFrame:
    """Compute true and false positives, sensitivity and specificity at each ``threshold_pct`` from 0 to 100 (inclusive)."""
    max_threshold_expr = "size(filter(sequence(1, 100), pct -> case_probability >= pct / 100)) AS threshold_pct"
    thresholds = predictions.sparkSession.range(101, numPartitions=1).selectExpr(
        "int(id)", "int(NULL)"
    )
    by_threshold = (
        predictions.selectExpr(max_threshold_expr, "label")
        .union(thresholds)
        .groupBy("threshold_pct")
    )
    counts = by_threshold.agg(
        expr(f"count_if(label = {CASE}) AS cases"),
        expr(f"count_if(label = {CONTROL}) AS controls"),
    )
    return counts.selectExpr(
        "threshold_pct",
        "sum(cases) OVER () AS n_cases",
        "sum(controls) OVER () AS n_controls",
        "sum(cases) OVER (ORDER BY threshold_pct DESC) AS tp",
        "sum(controls) OVER (ORDER BY threshold_pct DESC) AS fp",
    ).selectExpr(
        "*",
        "try_divide(tp, n_cases) AS sensitivity",
        "1 - try_divide(fp, n_controls) AS specificity",
    )
