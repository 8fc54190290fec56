"""Queries that train, apply, validate and inspect classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cohortlab.functions.study import CASE, DEFAULT_FOLDS, MILDER_STAGES
from cohortlab.jobs import steps, workflows
from cohortlab.models import baselines, inspection, structure, validation
from cohortlab.models.boosting import DEFAULT_TREES, VALIDATION_TREES, Classifier
from cohortlab.operators.scoring import (
    Scorer,
    build_cluster_sets,
    compute_cluster_t_scores,
)
from cohortlab.operators.vectors import (
    build_vectors,
    build_all_cluster_examples,
    materialize_examples,
    vector_summary_columns,
)
from cohortlab.plans.empty import empty_on_insufficient_data
from cohortlab.plans.ranking import MODEL_SIZE
from cohortlab.runtime import materialize
from cohortlab.sources.reports import PREDICTIONS_SCHEMA
from cohortlab.sources.study import BROAD_SELECTION, Study
from cohortlab.sources.training import Examples, TrainingFiles

N_SUBTYPES = 3
N_COMPONENTS = 3


def _load_training_examples(spark: SparkSession, folder: str) -> Examples:
    return TrainingFiles.read(
        spark, Study(spark, folder).table("training_lines")
    ).examples


def _load_examples_with_folds(spark: SparkSession, folder: str) -> Examples:
    return validation.with_folds(
        _load_training_examples(spark, folder), "line_text", DEFAULT_FOLDS
    )


def _train_main_classifier(study: Study) -> Classifier:
    slots = study.catalogue.slots(study.selection())
    return Classifier.train(
        materialize_examples(study.labeled, study.catalogue, slots),
        DEFAULT_TREES,
        slots,
    )


def _count_by_line(rows: DataFrame, *columns: str) -> DataFrame:
    return (
        rows.groupBy("line_text", *columns)
        .count()
        .selectExpr("line_text", "count AS n_lines", *columns)
    )


@empty_on_insufficient_data(
    "line_text string, n_lines bigint, label int, prediction double, n_features int, n_trees int"
)
def train_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a 50-tree model on all training lines, save and reload it, and predict each distinct line.

    ``n_lines`` counts the line's occurrences; ``n_features`` and ``n_trees`` come from the reloaded model.
    """
    study = Study(spark, folder)
    training = steps.train_model(
        spark, study.table("training_lines"), DEFAULT_TREES, study.output("model")
    )
    classifier = Classifier.load(spark, study.output("model"))
    line_counts = _count_by_line(
        classifier.predict(training.examples.frame), "label", "prediction"
    )
    return line_counts.selectExpr(
        "*",
        f"{classifier.n_features} AS n_features",
        f"{classifier.n_trees} AS n_trees",
    )


@empty_on_insufficient_data(PREDICTIONS_SCHEMA)
def diagnose_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnose the unlabeled patients with a saved model trained on the main selection.

    One row per patient with a score in any slot. ``prediction`` is 1.0 for a case and 0.0 for a control;
    ``scored_slots`` and ``score_total`` summarize the input features.
    """
    study = Study(spark, folder)
    model_path = study.output("model")
    catalogue = study.catalogue
    selection = study.selection()
    workflows.train_on_selection(spark, study.labeled, catalogue, selection, model_path)
    output_path = study.output("predictions")
    return steps.diagnose_patients(
        spark, model_path, study.unlabeled, catalogue, selection, output_path
    )


@empty_on_insufficient_data(
    "patient_id string, diagnosis string, scored_slots int, score_total double, case_probability double, "
    "prediction double"
)
def diagnose_milder_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict how closely milder-stage patients, who are excluded from training, resemble the cases.

    One row per patient and diagnosis, with the ``case_probability`` from the model trained on the main selection.
    """
    study = Study(spark, folder)
    classifier = _train_main_classifier(study)
    lines = study.labeled.patient_lines.where(col("diagnosis").isin(*MILDER_STAGES))
    scorer = Scorer(
        study.labeled,
        build_cluster_sets(study.catalogue),
        lines=lines,
        subject=["patient_id", "diagnosis"],
    )
    return classifier.predict(scorer.vectors(classifier.slots)).select(
        "*", *vector_summary_columns()
    )


def cross_validate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run three-fold cross-validation on the training files and return accuracy and confusion counts.

    Cases are the positive class. One row per fold, plus an ``all`` row with the summed counts and the unweighted mean
    of the fold accuracies.
    """
    training_lines = Study(spark, folder).table("training_lines")
    result = steps.cross_validate_model(
        spark, training_lines, DEFAULT_FOLDS, VALIDATION_TREES
    )
    return validation.with_overall_row(result.per_fold)


@empty_on_insufficient_data(PREDICTIONS_SCHEMA)
def rank_train_diagnose(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end workflow: rank clusters, train on the top 100 and diagnose the unlabeled patients.

    Each stage writes its output (ranking, training file, model, predictions) for the next stage to read. The result
    has the same schema as ``diagnose_patients``.
    """
    study = Study(spark, folder)
    inputs = (study.labeled, study.unlabeled, study.catalogue)
    return workflows.rank_train_diagnose(
        spark, *inputs, study.output("workflow"), k=MODEL_SIZE
    ).table


def rank_and_cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate a model of the top 153 clusters, ranked on all patients.

    One row per ``fold`` with its accuracy and confusion counts. The ranking includes the held-out patients, so the
    estimate is optimistic. For an unbiased estimate see ``nested_cross_validation``.
    """
    study = Study(spark, folder)
    output_path = study.output("workflow")
    return workflows.rank_and_cross_validate(
        spark, study.labeled, study.catalogue, output_path
    ).per_fold


@empty_on_insufficient_data(f"cohort string, {PREDICTIONS_SCHEMA}, is_right boolean")
def verify_model_on_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Export the known cases and controls without their diagnosis, then diagnose them from the exported files.

    One row per ``cohort`` and patient; ``is_right`` indicates whether the prediction matches the cohort. This checks
    the pipeline from files to predictions, not the accuracy on new patients.
    """
    study = Study(spark, folder)
    inputs = (study.labeled, study.catalogue, study.selection())
    return workflows.verify_model_on_cohorts(spark, *inputs, study.output("check"))


def held_out_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return an out-of-fold prediction for each distinct training line, to find hard or mislabeled examples.

    A ``case_probability`` far from the ``label`` indicates such a line. ``n_lines`` counts the line's occurrences.
    """
    predictions = validation.held_out_predictions(
        _load_examples_with_folds(spark, folder), DEFAULT_FOLDS, VALIDATION_TREES
    )
    return _count_by_line(
        predictions, "label", "fold", "case_probability", "prediction"
    )


@empty_on_insufficient_data(
    "patient_id string, label int, fold int, score_total double, prediction double"
)
def nested_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold predictions, selecting the top 100 clusters from each split's training patients only.

    One row per patient and class, with its held-out ``fold``. Accuracy computed from these rows is free of selection
    bias.
    """
    study = Study(spark, folder)
    result = workflows.nested_cross_validation(
        spark, study.labeled, study.catalogue, k=MODEL_SIZE
    )
    return result.predictions.select("*", *vector_summary_columns())


@empty_on_insufficient_data(
    "site string, n_train bigint, n_examples bigint, n_cases bigint, tp bigint, tn bigint, fp bigint, fn bigint, "
    "accuracy double"
)
def leave_one_site_out_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well a model of the main selection generalizes to each held-out site.

    One row of confusion counts per ``site``. Each site's model is trained on ``n_train`` examples from patients with no
    records at that site.
    """
    study = Study(spark, folder)
    slots = study.catalogue.slots(study.selection())
    lines = study.labeled.subject_lines.where("site IS NOT NULL")
    scorer = Scorer(
        study.labeled,
        build_cluster_sets(study.catalogue),
        lines=lines,
        subject=["site", *study.labeled.subject],
    )
    return validation.leave_one_site_out_confusion(
        Examples(scorer.vectors(slots), len(slots)), VALIDATION_TREES
    )


@empty_on_insufficient_data(
    "n_clusters int, n_trees int, n_test bigint, accuracy double"
)
def compare_model_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the accuracy of the five standard model sizes (1 to 400 clusters) on the same held-out patients.

    One row per size. The ranking report and model for each size are saved.
    """
    study = Study(spark, folder)
    return workflows.compare_model_sizes(
        spark, study.labeled, study.catalogue, study.output("models")
    )


@empty_on_insufficient_data(
    "n_trees int, n_train bigint, n_test bigint, train_error double, test_error double, is_best boolean"
)
def boosting_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute training and held-out error after each of 50 boosting iterations, to tune the number of trees.

    Fold 0 is held out. One row per ``n_trees``; ``is_best`` marks the fewest trees that reach the lowest held-out
    error.
    """
    examples = _load_examples_with_folds(spark, folder)
    classifier = Classifier.train(examples.where(expr("fold != 0")), DEFAULT_TREES)
    return inspection.boosting_curve(
        classifier, examples.frame.selectExpr("*", "fold = 0 AS held_out")
    )


def decision_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the trade-off between false negatives and false positives using out-of-fold probabilities.

    One row per integer ``threshold_pct`` from 0 to 100, with the ``sensitivity`` and ``specificity`` of predicting a
    case at or above that threshold.
    """
    predictions = validation.held_out_predictions(
        _load_examples_with_folds(spark, folder), DEFAULT_FOLDS, VALIDATION_TREES
    )
    return validation.threshold_sweep(predictions)


def probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the calibration curve of out-of-fold probabilities: the observed case rate in each bin of width 0.1."""
    predictions = validation.held_out_predictions(
        _load_examples_with_folds(spark, folder), DEFAULT_FOLDS, VALIDATION_TREES
    )
    return validation.calibration_curve(predictions)


def centroid_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate a nearest-centroid baseline on the same folds as the boosted trees.

    One row of confusion counts per fold, plus an ``all`` row. The trees justify their cost only if they outperform
    this baseline.
    """
    predictions = baselines.predict_nearest_centroid(
        _load_examples_with_folds(spark, folder), DEFAULT_FOLDS
    )
    return validation.with_overall_row(
        validation.confusion_counts(predictions, "fold")
    ).drop("n_examples", "n_cases")


def logistic_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a regularized logistic regression on the training files and return its standardized coefficients.

    One row per ``feature_no``, where 0 is the intercept. Each ``weight`` is per standard deviation, so weights are
    comparable across features; positive values favor the case class.
    """
    return baselines.fit_logistic_weights(_load_training_examples(spark, folder))


@empty_on_insufficient_data(inspection.RULES_SCHEMA)
def model_split_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Train a ten-tree model on the training files and return its split rules, to audit or reproduce predictions.

    One row per tree and node. Node i branches to 2i if its feature is at most its ``threshold``, otherwise to 2i + 1.
    """
    return inspection.extract_split_rules(
        spark,
        Classifier.train(_load_training_examples(spark, folder), VALIDATION_TREES),
    )


@empty_on_insufficient_data(
    "cluster_id string, rank_no int, t_score double, n_splits int, importance double"
)
def cluster_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature importance and t-score of each of the top 100 clusters.

    ``n_splits`` counts the model's splits on a cluster, and ``importance`` is the cluster's share of the total gain.
    """
    study = Study(spark, folder)
    ranking, slots = workflows.select_top_clusters(
        compute_cluster_t_scores(study.labeled, study.catalogue), MODEL_SIZE
    )
    classifier = Classifier.train(
        materialize_examples(study.labeled, study.catalogue, slots),
        DEFAULT_TREES,
        slots,
    )
    return ranking.join(inspection.slot_importance(spark, classifier), "cluster_id")


@empty_on_insufficient_data(inspection.ELIMINATION_SCHEMA)
def recursive_cluster_elimination(spark: SparkSession, folder: str) -> DataFrame:
    """Run recursive feature elimination on the broad selection and save the remaining clusters as a new selection.

    Each of three rounds retrains the model and drops half of the clusters. One row per initial cluster, with the number
    of rounds in which it was retained and its importance in the last fit that included it.
    """
    study = Study(spark, folder)
    inputs = (study.labeled, study.catalogue, study.selection(BROAD_SELECTION))
    return workflows.select_by_elimination(spark, *inputs, study.output("selection"))


@empty_on_insufficient_data(
    "patient_id string, slot int, cluster_id string, score double, contribution double, pushes_towards string, "
    "baseline double, log_odds double, case_probability double, prediction double"
)
def explain_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much each cluster in the main selection contributes to each patient's prediction.

    One row per patient and slot. ``baseline`` plus the sum of a patient's ``contribution`` values equals the model's
    ``log_odds``.
    """
    study = Study(spark, folder)
    classifier = _train_main_classifier(study)
    return inspection.explain_predictions(
        classifier, build_vectors(study.unlabeled, study.catalogue, classifier.slots)
    )


@empty_on_insufficient_data("patient_id string, subtype int, distance double")
def case_subtypes(spark: SparkSession, folder: str) -> DataFrame:
    """Group the cases into three subtypes by their mean expression in each cluster of the main selection.

    One row per patient. ``subtype`` 1 is the largest; a smaller ``distance`` means the patient is more typical of
    their subtype.
    """
    study = Study(spark, folder)
    slots = study.catalogue.slots(study.selection())
    case_lines = study.labeled.subject_lines.where(f"label = {CASE}")
    vectors = Scorer(
        study.labeled, build_cluster_sets(study.catalogue), lines=case_lines
    ).vectors(slots, averaged=True)
    return structure.find_subtypes(
        Examples(materialize(vectors), len(slots)), N_SUBTYPES
    )


def score_components(spark: SparkSession, folder: str) -> DataFrame:
    """Project the patients onto the first three principal components of all cluster scores.

    One row per patient, class and ``component``. Plot the ``coordinate`` values to check for class separation or batch
    effects.
    """
    study = Study(spark, folder)
    _, examples = build_all_cluster_examples(study.labeled, study.catalogue)
    return structure.principal_components(examples, N_COMPONENTS)
