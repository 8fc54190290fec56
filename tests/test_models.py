"""Tests for model-fitting queries: counts and sums must match, and predictions must be close to a reference model's."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from cohortlab.jobs import workflows
from cohortlab.models import fitting, validation
from cohortlab.models.boosting import Classifier
from cohortlab.plans import arrivals, common_sql, modelling
from cohortlab.plans.common_sql import CATALOGUE, LABELED
from cohortlab.plans.registry import QUERIES
from cohortlab.sources.study import Study
from cohortlab.sources.training import TrainingFiles, read_slots
from tests import brute_force
from tests.brute_force import boosted_predictions, index_level
from tests.comparison import assert_same_rows, run_queries

TESTED_ELSEWHERE = {"case_subtypes", "centroid_baseline", "score_components"}
# These queries select the top k clusters, so they run on the sample study, which has more ranked clusters than the largest k.
TOP_CLUSTER_QUERIES = {
    "cluster_importance",
    "compare_model_sizes",
    "rank_and_cross_validate",
    "rank_train_diagnose",
}


@pytest.fixture(scope="module")
def results(spark, odd_study, sample_study):
    names = (
        {name for name in QUERIES if hasattr(modelling, name)}
        - TESTED_ELSEWHERE
        - TOP_CLUSTER_QUERIES
    )
    odd_study_results = run_queries(
        spark,
        [*map(QUERIES.get, sorted(names)), arrivals.stream_diagnose_patients],
        odd_study,
    )
    return odd_study_results | run_queries(
        spark, map(QUERIES.get, sorted(TOP_CLUSTER_QUERIES)), sample_study
    )


@pytest.fixture(scope="module")
def many_scores(sample_study):
    scores = brute_force.scores(sample_study)
    assert len(brute_force.ranking(scores)) > 400
    return scores


@pytest.fixture(scope="module")
def answer(results):
    return lambda name: results[name].result().to_pandas()


@pytest.fixture(scope="module")
def scores(odd_study):
    return brute_force.scores(odd_study)


@pytest.fixture(scope="module")
def examples(odd_study):
    return brute_force.examples(odd_study)


def align_to_slots(scores, slots):
    return scores.reindex(columns=brute_force.sort_cluster_ids(slots)).dropna(how="all")


def assert_vector_summary_matches(rows, vectors):
    assert sorted(rows.index) == sorted(vectors.index)
    np.testing.assert_allclose(rows.score_total[vectors.index], vectors.sum(axis=1))
    if "scored_slots" in rows:
        assert rows.scored_slots.to_dict() == vectors.count(axis=1).to_dict()


def assert_predictions_agree(rows, reference):
    assert (rows.prediction[reference.index] == reference).mean() >= 0.85


def assert_confusion_counts(row, labels):
    assert (row.n_examples, row.n_cases) == (len(labels), labels.sum())
    assert (row.tp + row.fn, row.tn + row.fp) == (
        labels.sum(),
        len(labels) - labels.sum(),
    )


def test_trained_model_predicts_every_distinct_line(answer, examples):
    rows = answer("train_model").set_index("line_text")
    assert rows.n_lines.to_dict() == examples.groupby("line_text").size().to_dict()
    assert set(zip(rows.n_features, rows.n_trees, strict=True)) == {(7, 50)}
    assert (rows.prediction == rows.label).mean() > 0.9
    assert_predictions_agree(
        rows, boosted_predictions(examples, examples, 50).groupby("line_text").first()
    )


def test_diagnose_patients_uses_selected_clusters(answer, scores, odd_study):
    slots = brute_force.slots(odd_study)
    rows = answer("diagnose_patients").set_index("patient_id")
    vectors = align_to_slots(brute_force.unlabeled_scores(odd_study), slots)
    assert_vector_summary_matches(rows, vectors)
    assert_predictions_agree(
        rows, boosted_predictions(align_to_slots(scores, slots), vectors, 50)
    )


def test_diagnose_milder_stages_uses_case_control_model(answer, scores, odd_study):
    sql = f"""
        WITH {LABELED}, {CATALOGUE} SELECT patient_id, diagnosis, cluster_id, sum(expr_value) AS score
        FROM labeled_numbers JOIN listings USING (gene_id) WHERE diagnosis IN ('2', '3') GROUP BY ALL
    """
    key_columns = ["patient_id", "diagnosis"]
    slots = brute_force.slots(odd_study)
    milder_scores = (
        brute_force.table(sql, odd_study)
        .set_index([*key_columns, "cluster_id"])
        .score.unstack()
    )
    rows = answer("diagnose_milder_stages").set_index(key_columns)
    assert_vector_summary_matches(rows, align_to_slots(milder_scores, slots))
    assert_predictions_agree(
        rows,
        boosted_predictions(
            align_to_slots(scores, slots), align_to_slots(milder_scores, slots), 50
        ),
    )


def test_streaming_diagnoses_match_batch(results):
    assert_same_rows(
        results["stream_diagnose_patients"].result(),
        results["diagnose_patients"].result(),
    )


def test_rank_train_diagnose_uses_top_clusters(answer, many_scores, sample_study):
    slots = brute_force.ranking(many_scores)[:100]
    rows = answer("rank_train_diagnose").set_index("patient_id")
    vectors = align_to_slots(brute_force.unlabeled_scores(sample_study), slots)
    assert_vector_summary_matches(rows, vectors)
    assert_predictions_agree(
        rows, boosted_predictions(align_to_slots(many_scores, slots), vectors, 50)
    )


def test_exported_cohorts_match_training_vectors(answer, scores, odd_study):
    rows = answer("verify_model_on_cohorts")
    rows["label"] = (rows.cohort == "case").astype(int)
    assert_vector_summary_matches(
        rows.set_index(["patient_id", "label"]),
        align_to_slots(scores, brute_force.slots(odd_study)),
    )
    assert (
        rows.is_right == (rows.prediction == rows.label)
    ).all() and rows.is_right.mean() > 0.9


def test_held_out_predictions_are_out_of_fold(answer, examples):
    rows = answer("held_out_predictions").set_index("line_text")
    assert rows.n_lines.to_dict() == examples.groupby("line_text").size().to_dict()
    assert list(rows.fold) == list(brute_force.assign_folds(rows.index))
    assert (
        rows.case_probability.between(0, 1).all()
        and (rows.prediction == (rows.case_probability > 0.5)).all()
    )
    for fold in range(3):
        in_fold = index_level(examples, "fold") == fold
        assert_predictions_agree(
            rows,
            boosted_predictions(examples[~in_fold], examples[in_fold], 10)
            .groupby("line_text")
            .first(),
        )


def test_out_of_fold_prediction_materializes_once_and_matches_standalone_fit(
    spark, odd_study
):
    training = TrainingFiles.read(
        spark, Study(spark, odd_study).table("training_lines")
    ).examples
    folded = validation.with_folds(training, "line_text", 3)
    with patch.object(
        fitting, "materialize", wraps=fitting.materialize
    ) as materialize_spy:
        out_of_fold_df = validation.held_out_predictions(folded, 3, 10).where(
            "fold = 0"
        )
    standalone_df = Classifier.train(folded.where(folded.frame.fold != 0), 10).predict(
        folded.frame.where("fold = 0")
    )
    actual, expected = (
        dict(df.select("line_text", "case_probability").collect())
        for df in (out_of_fold_df, standalone_df)
    )
    assert materialize_spy.call_count == 1 and actual == pytest.approx(expected)


def test_cross_validation_metrics_match_held_out_predictions(answer, examples):
    rows = answer("cross_validate_model").set_index("fold")
    predictions = answer("held_out_predictions")
    n_correct = (
        predictions[predictions.prediction == predictions.label]
        .groupby("fold")
        .n_lines.sum()
    )
    for fold, fold_examples in examples.groupby("fold"):
        assert_confusion_counts(
            rows.loc[str(fold)], index_level(fold_examples, "label")
        )
        assert rows.accuracy[str(fold)] == pytest.approx(
            n_correct[fold] / len(fold_examples)
        )
    assert_confusion_counts(rows.loc["all"], index_level(examples, "label"))
    assert (
        rows.accuracy["all"] == pytest.approx(rows.accuracy.drop("all").mean())
        and rows.accuracy["all"] > 0.8
    )


def test_threshold_sweep_matches_held_out_probabilities(answer):
    rows = answer("decision_threshold_sweep")
    predictions = answer("held_out_predictions")
    assert sorted(rows.threshold_pct) == list(range(101))
    n_controls, n_cases = predictions.groupby("label").n_lines.sum()
    for row in rows.itertuples():
        n_predicted_positive = predictions.n_lines * (
            predictions.case_probability >= row.threshold_pct / 100
        )
        fp, tp = n_predicted_positive.groupby(predictions.label).sum()
        assert row[2:] == pytest.approx(
            (n_cases, n_controls, tp, fp, tp / n_cases, 1 - fp / n_controls)
        )


def test_calibration_bins_match_held_out_probabilities(answer):
    rows = answer("probability_calibration").set_index("bin_no")
    predictions = answer("held_out_predictions")
    lines = predictions.loc[predictions.index.repeat(predictions.n_lines)]
    bins = lines.groupby(
        (lines.case_probability * 10).astype(int).clip(upper=9).to_numpy() + 1
    )
    assert set(rows.index) == set(bins.groups)
    for bin_no, bin_rows in bins:
        errors = bin_rows.case_probability - bin_rows.label
        expected = [
            len(bin_rows),
            bin_rows.case_probability.mean(),
            bin_rows.label.mean(),
            (errors**2).mean(),
        ]
        assert list(rows.loc[bin_no]) == pytest.approx(expected)


def test_rank_and_cross_validate_counts_every_vector(answer, many_scores):
    vectors = align_to_slots(many_scores, brute_force.ranking(many_scores)[:153])
    rows = answer("rank_and_cross_validate")
    assert sorted(rows.fold) == [0, 1, 2] and rows.accuracy.mean() > 0.7
    for row in rows.itertuples():
        assert_confusion_counts(
            row,
            index_level(vectors, "label")[
                brute_force.assign_folds(index_level(vectors, "patient_id")) == row.fold
            ],
        )


def test_nested_validation_excludes_held_out_patients_from_cluster_selection(
    spark, sample_study
):
    scores = brute_force.scores(sample_study)
    rows = (
        modelling.nested_cross_validation(spark, sample_study)
        .toPandas()
        .set_index(["patient_id", "label"])
    )
    reference = []
    for fold in range(3):
        in_fold = brute_force.assign_folds(index_level(scores, "patient_id")) == fold
        slots = brute_force.ranking(scores[~in_fold])[:100]
        assert_vector_summary_matches(
            rows[rows.fold == fold], align_to_slots(scores[in_fold], slots)
        )
        reference.append(
            boosted_predictions(
                align_to_slots(scores[~in_fold], slots),
                align_to_slots(scores[in_fold], slots),
                10,
            )
        )
    assert_predictions_agree(rows, pd.concat(reference))


def test_nested_validation_holds_out_every_patient_once(answer, scores):
    rows = answer("nested_cross_validation")
    assert not rows.duplicated(["patient_id", "label"]).any() and len(rows) == len(
        scores
    )
    assert (
        list(rows.fold) == list(brute_force.assign_folds(rows.patient_id))
        and (rows.prediction == rows.label).mean() > 0.7
    )


def test_leave_one_site_out_excludes_site_patients_from_training(answer, odd_study):
    sql = (
        f"WITH {LABELED}, {CATALOGUE}, {common_sql.scores(strata='site,')} FROM scores"
    )
    site_scores = brute_force.table(sql, odd_study)
    site_scores = site_scores[site_scores.cluster_id.isin(brute_force.slots(odd_study))]
    subjects = site_scores[["site", "patient_id", "label"]].dropna().drop_duplicates()
    rows = answer("leave_one_site_out_validation")
    assert (
        set(rows.site) == set(subjects.site)
        and (rows.tp + rows.tn).sum() / len(subjects) > 0.65
    )
    for row in rows.itertuples():
        site_subjects = subjects[subjects.site == row.site]
        assert_confusion_counts(row, site_subjects.label)
        assert (
            row.n_train == (~subjects.patient_id.isin(site_subjects.patient_id)).sum()
        )


def test_model_sizes_are_compared_on_same_test_set(answer, many_scores):
    held_out = brute_force.assign_folds(index_level(many_scores, "patient_id")) == 0
    train = many_scores[~held_out]
    test = many_scores[held_out]
    rows = answer("compare_model_sizes")
    assert dict(zip(rows.n_clusters, rows.n_trees, strict=True)) == {
        1: 100,
        100: 50,
        153: 50,
        200: 50,
        400: 100,
    }
    assert set(rows.n_test) == {len(test)}
    for row in rows.itertuples():
        slots = brute_force.ranking(train)[: row.n_clusters]
        reference = boosted_predictions(train[slots], test[slots], row.n_trees)
        assert row.accuracy == pytest.approx(
            (reference == index_level(test, "label")).mean(), abs=0.1
        )


def test_saved_models_and_training_files_contain_only_top_clusters(
    spark, sample_study, many_scores, tmp_path
):
    study = Study(spark, sample_study)
    inputs = spark, study.labeled, study.catalogue
    workflows.rank_and_cross_validate(*inputs, f"{tmp_path}/validated", n_trees=1)
    assert set(read_slots(spark, f"{tmp_path}/validated/training")) == set(
        brute_force.ranking(many_scores)[:153]
    )
    workflows.compare_model_sizes(
        *inputs, f"{tmp_path}/sizes", sizes=[(153, 1), (400, 1)]
    )
    ranked_ids = brute_force.ranking(
        many_scores[
            brute_force.assign_folds(index_level(many_scores, "patient_id")) != 0
        ]
    )
    for k in (153, 400):
        assert set(
            read_slots(spark, f"{tmp_path}/sizes/{k}_clusters_1_trees/model")
        ) == set(ranked_ids[:k])


def test_multi_partition_fit_agrees_with_reference_model(
    spark, odd_study, examples, monkeypatch
):
    monkeypatch.setattr(fitting, "MAX_VALUES_PER_TASK", 700)
    training = TrainingFiles.read(
        spark, Study(spark, odd_study).table("training_lines")
    ).examples
    assert fitting.prepare_training_rows(training).rdd.getNumPartitions() == 4
    rows = (
        Classifier.train(training, 10)
        .predict(training.frame)
        .toPandas()
        .groupby("line_text")
        .first()
    )
    assert_predictions_agree(
        rows, boosted_predictions(examples, examples, 10).groupby("line_text").first()
    )


def test_boosting_curve_flags_smallest_model_with_lowest_test_error(answer, examples):
    rows = answer("boosting_curve").sort_values("n_trees").set_index("n_trees")
    held_out = index_level(examples, "fold") == 0
    assert list(rows.index) == list(range(1, 51))
    assert set(zip(rows.n_train, rows.n_test, strict=True)) == {
        ((~held_out).sum(), held_out.sum())
    }
    assert rows.train_error[50] <= rows.train_error[1] and list(
        rows.index[rows.is_best]
    ) == [rows.test_error.idxmin()]
    assert rows.test_error[10] == pytest.approx(
        1 - answer("cross_validate_model").set_index("fold").accuracy["0"]
    )


def test_split_rules_reproduce_node_counts_and_classify_examples(answer, examples):
    rules = answer("model_split_rules")
    margins = np.zeros(len(examples))
    assert rules.groupby("tree_no").tree_weight.first().to_dict() == {
        1: 1.0
    } | dict.fromkeys(range(2, 11), 0.1)
    for _, nodes in rules.sort_values("node_no").groupby("tree_no"):
        current_node = np.ones(len(examples), int)
        for node in nodes.itertuples():
            in_node = current_node == node.node_no
            assert node.n_examples == in_node.sum() > 0 and node.node_no <= 15
            if np.isnan(node.leaf_value):
                current_node[in_node] = 2 * node.node_no + (
                    examples[int(node.feature_no)][in_node] > node.threshold
                )
            else:
                margins[in_node] += node.tree_weight * node.leaf_value
    assert ((margins > 0) == index_level(examples, "label")).mean() > 0.9


def test_logistic_weights_minimize_l2_regularized_loss(answer, examples):
    design = np.column_stack(
        [np.ones(len(examples)), brute_force.standardize(examples)]
    )
    ridge = np.diag([0.0] + [0.01] * examples.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (probabilities - index_level(examples, "label")) / len(design)
            + ridge @ weights
        )
        weights -= np.linalg.solve(
            design.T * (probabilities * (1 - probabilities)) @ design / len(design)
            + ridge,
            gradient,
        )
    rows = answer("logistic_baseline").sort_values("feature_no")
    np.testing.assert_allclose(rows.weight, weights, atol=1e-3)
    np.testing.assert_allclose(
        rows.feature_mean, [np.nan, *examples.mean()], atol=1e-12
    )
    np.testing.assert_allclose(
        rows.feature_std, [np.nan, *examples.std(ddof=0)], atol=1e-12
    )


def test_importance_is_positive_only_for_clusters_used_in_splits(answer, many_scores):
    rows = answer("cluster_importance").sort_values("rank_no")
    assert list(rows.cluster_id) == brute_force.ranking(many_scores)[:100]
    assert (
        rows.importance.sum() == pytest.approx(1) and 50 <= rows.n_splits.sum() <= 350
    )
    assert ((rows.n_splits > 0) == (rows.importance > 0)).all()


def test_recursive_elimination_halves_selection_three_times(answer, odd_study):
    rows = answer("recursive_cluster_elimination").set_index("cluster_id")
    assert set(rows.index) == set(brute_force.slots(odd_study, "broad.csv"))
    assert [(rows.rounds_survived >= round_no).sum() for round_no in range(4)] == [
        22,
        11,
        6,
        3,
    ]
    assert rows.last_importance[rows.rounds_survived >= 2].sum() == pytest.approx(1)
    importance_by_rounds = rows.groupby("rounds_survived").last_importance
    assert importance_by_rounds.min()[3] >= importance_by_rounds.max()[2]
    assert rows.last_importance["401"] == rows.last_importance["500"] == 0


def test_baseline_and_contributions_sum_to_predicted_log_odds(answer, odd_study):
    rows = answer("explain_diagnoses")
    patients = rows.groupby("patient_id").first()
    assert (
        patients.prediction.to_dict()
        == answer("diagnose_patients").set_index("patient_id").prediction.to_dict()
    )
    assert len(rows) == len(patients) * len(brute_force.slots(odd_study))
    np.testing.assert_allclose(
        patients.baseline + rows.groupby("patient_id").contribution.sum(),
        patients.log_odds,
    )
    np.testing.assert_allclose(
        1 / (1 + np.exp(-patients.log_odds)), patients.case_probability
    )
    assert set(rows[rows.cluster_id == "500"].pushes_towards) == {"neither"}
