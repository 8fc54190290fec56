"""Tests that compare iterative, approximate and resampling analyses with brute-force implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from cohortlab.models import structure
from cohortlab.plans import quality, ranking
from cohortlab.plans.common_sql import utc_sql
from cohortlab.runtime import create_small_df
from cohortlab.sources import catalogue
from cohortlab.sources.training import Examples
from tests import brute_force
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def scores(odd_study):
    return brute_force.scores(odd_study)


def assert_near_probabilities(estimates, expected):
    expected = expected[estimates.index]
    assert (
        (estimates - expected).abs()
        <= 0.03 + 5 * np.sqrt(expected * (1 - expected) / 200)
    ).all()


@pytest.mark.parametrize(
    ("levels", "expected"),
    [([5, 5, 5], [1, 1, 1]), ([1, 5, 5], [2, 1, 1]), ([9, 5, 1], [1, 2, 3])],
)
def test_subtype_count_does_not_exceed_distinct_vector_count(spark, levels, expected):
    rows = [(f"p{i}", 1, [float(level)]) for i, level in enumerate(levels)]
    examples = Examples(
        create_small_df(
            spark, rows, "patient_id string, label int, features array<double>"
        ),
        1,
    )
    assert [
        row[1:] for row in collect_sorted_rows(structure.find_subtypes(examples, 3))
    ] == [(subtype, 0) for subtype in expected]
