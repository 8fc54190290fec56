"""Parity tests: every query with a reference SQL statement must return the same rows as that statement."""

import pytest

from cohortlab.errors import EmptyFoldError, NotEnoughData
from cohortlab.plans import (
    arrivals_sql,
    genes_sql,
    modelling_sql,
    preparation_sql,
    quality_sql,
    ranking_sql,
)
from cohortlab.plans.registry import QUERIES
from tests.comparison import assert_same_rows, run_queries, run_sql
from tests.studies import write_study

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        arrivals_sql,
        genes_sql,
        modelling_sql,
        preparation_sql,
        quality_sql,
        ranking_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
# Accuracy is undefined without examples, so validation queries raise on an empty study.
EXPECTED_ERRORS = {
    "centroid_baseline": EmptyFoldError,
    "cross_validate_model": EmptyFoldError,
    "decision_threshold_sweep": EmptyFoldError,
    "held_out_predictions": EmptyFoldError,
    "nested_cross_validation": EmptyFoldError,
    "probability_calibration": EmptyFoldError,
    "rank_and_cross_validate": NotEnoughData,
}


@pytest.fixture(scope="module", params=["odd_study", "sample_study"])
def answers(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, run_queries(spark, [QUERIES[name] for name in STATEMENTS], folder)


@pytest.fixture(scope="module")
def answers_without_data(spark, tmp_path_factory):
    return run_queries(
        spark, QUERIES.values(), write_study(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(answers, name):
    folder, futures = answers
    expected = run_sql(STATEMENTS[name], folder)
    assert len(expected) > 0
    assert_same_rows(futures[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_study_returns_no_rows_or_raises_expected_error(
    answers_without_data, name
):
    if name in EXPECTED_ERRORS:
        with pytest.raises(EXPECTED_ERRORS[name]):
            answers_without_data[name].result()
    else:
        assert len(answers_without_data[name].result()) == 0


def test_queries_match_reference_sql_when_lines_are_shuffled(
    spark, odd_study, huge_matrix
):
    query_names = (
        "assemble_cohort_files",
        "audit_matrix_files",
        "build_training_set",
        "export_cohorts",
        "gap_filled_ranking",
        "ingest_labeled_matrix",
        "matrix_rejects",
        "rank_clusters",
        "rerank_after_diagnosis_updates",
        "upsert_patient_profiles",
    )
    for name, future in run_queries(
        spark, [QUERIES[name] for name in query_names], odd_study
    ).items():
        assert_same_rows(future.result(), run_sql(STATEMENTS[name], odd_study))
