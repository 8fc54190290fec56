"""Tests for scoring long-format readings. All patients and readings are synthetic."""

import pytest

from cohortlab.operators import scoring
from cohortlab.operators.scoring import build_cluster_sets, score_assay, score_readings
from cohortlab.runtime import create_small_df
from cohortlab.sources.catalogue import Catalogue
from cohortlab.sources.records import class_readings
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.studies import make_line_table

SCHEMA = "reading_id bigint, patient_id string, diagnosis string, gene_id string, expr_value double"
CLUSTERS = "7,x,Human,x,a;b\n007,x,Human,x,a;a"
READINGS = [
    (1, "p", "4", "a", 1.0),
    (1, "p", "4", "a", 1.0),
    (2, "p", "5", "a", 1.0),
    (3, "p", "4", "b", 4.0),
    (4, "p", "1", "a", 8.0),
    (5, "", "1", "a", 0.0),
    (6, "q", "4", "b", -2.0),
    (7, None, "4", "a", 9.0),
    (8, "r", None, "a", 9.0),
    (9, "r", "4.0", "a", 9.0),
    (10, "r", "4", None, 9.0),
    (11, "r", "4", "unlisted", 9.0),
    (12, "r", "4", "a", None),
    (13, "r", "4", "a", float("nan")),
    (14, "r", "4", "a", float("inf")),
    (None, "q", "4", "b", 5.0),
    (None, "q", "4", "b", 5.0),
]


@pytest.fixture
def readings(spark):
    return create_small_df(spark, READINGS, SCHEMA)


@pytest.mark.parametrize("crowded_shares", [scoring.CROWDED_SHARES, 0])
def test_valid_readings_are_counted_once_regardless_of_bucket_skew(
    spark, readings, monkeypatch, crowded_shares
):
    monkeypatch.setattr(scoring, "CROWDED_SHARES", crowded_shares)
    assert collect_sorted_rows(
        score_assay(
            readings, build_cluster_sets(Catalogue(make_line_table(spark, CLUSTERS)))
        )
    ) == [
        ("", 0, "007", 0, 2),
        ("", 0, "7", 0, 1),
        ("p", 0, "007", 16, 2),
        ("p", 0, "7", 8, 1),
        ("p", 1, "007", 4, 4),
        ("p", 1, "7", 6, 3),
        ("q", 1, "7", 3, 2),
    ]


@pytest.mark.parametrize("way", ["spark", "nothing_broadcast"])
def test_assay_scores_match_scores_of_deduplicated_readings(
    request, spark, readings, way
):
    request.getfixturevalue(way)
    cluster_sets = build_cluster_sets(Catalogue(make_line_table(spark, CLUSTERS)))
    expected_df = score_readings(class_readings(readings), cluster_sets, len(READINGS))
    assert_same_rows(
        score_assay(readings, cluster_sets).toArrow(), expected_df.toArrow()
    )


def test_empty_readings_or_clusters_return_no_scores(spark, readings):
    clusters_df = make_line_table(spark, CLUSTERS)
    assert score_assay(
        readings.limit(0), build_cluster_sets(Catalogue(clusters_df))
    ).isEmpty()
    assert score_assay(
        readings, build_cluster_sets(Catalogue(clusters_df.limit(0)))
    ).isEmpty()
