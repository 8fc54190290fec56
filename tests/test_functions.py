"""Tests for the column expression helpers."""

import hashlib
import math
from datetime import date
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from cohortlab.functions.arrays import nested_literal, array_prefix_sums, scatter, total
from cohortlab.functions.statistics import (
    hypergeometric_tail,
    poisson_draw,
    fast_round,
    two_sided_p_value,
)
from cohortlab.functions.study import (
    Classes,
    cluster_sort_key,
    assign_fold,
    utc_date,
    utc_month,
)
from cohortlab.functions.text import parse_number_sql, second_field, drop_second_field
from cohortlab.runtime import create_small_df
from tests.studies import BAD_CELLS, NUMBER_FORMATS


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on each input value, exposed as column ``x``."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_parse_number_accepts_only_finite_decimals(evaluate):
    assert evaluate(expr(parse_number_sql("x")), NUMBER_FORMATS) == list(
        NUMBER_FORMATS.values()
    )
    assert set(
        evaluate(expr(parse_number_sql("x")), [*BAD_CELLS, "", "1\n", None])
    ) == {None}


def test_second_field(evaluate):
    lines = ["a,b,c", "a,,c", "a,b", "a,", "a", ""]
    assert evaluate(second_field("x"), lines) == ["b", "", "b", "", "", ""]
    assert evaluate(drop_second_field("x"), lines) == ["a,c", "a,c", "a", "a", "a", ""]


def test_diagnosis_codes_require_exact_string_match(evaluate):
    assert evaluate(
        Classes().label(col("x")), ["4", "5", "1", "4.0", " 4", "01", "", None]
    ) == [1, 1, 0, *[None] * 5]
    assert evaluate(Classes(("2",), ("3",)).label(col("x")), ["2", "3", "4"]) == [
        1,
        0,
        None,
    ]


def test_cluster_ids_sort_numerically_then_lexicographically(evaluate):
    assert [
        key.id
        for key in sorted(evaluate(cluster_sort_key("x"), ["10", "9", "7", "007"]))
    ] == ["007", "7", "9", "10"]


def test_assign_fold_uses_seeded_md5_hash(evaluate):
    keys = ["P1", "Ö2", "", " 1 1:2"]
    expected = [
        int(hashlib.md5(f"5:{key}".encode()).hexdigest()[:8], 16) % 7 for key in keys
    ]
    assert evaluate(assign_fold("x", 7, seed=5), keys) == expected


def test_dates_are_in_utc(spark):
    timestamps_df = spark.sql(
        "SELECT timestamp_micros(micros) AS x FROM VALUES (-1L), (1709251199999999L) AS t(micros)"
    )
    rows = timestamps_df.select(utc_date("x"), utc_month("x")).collect()
    assert list(map(tuple, rows)) == [
        (date(1969, 12, 31), "1969-12"),
        (date(2024, 2, 29), "2024-02"),
    ]


def test_scatter_fills_missing_positions_with_nulls(evaluate):
    scattered = evaluate(
        scatter(col("x"), col("x"), lit(4)),
        [[], [2], [1, 4], [1, 2, 3, 4]],
        "array<int>",
    )
    assert scattered == [
        [None] * 4,
        [None, 2, None, None],
        [1, None, None, 4],
        [1, 2, 3, 4],
    ]


def test_total_skips_nulls(evaluate):
    assert evaluate(
        total("x"), [[], [None], [0.0], [1.0, None, 2.0]], "array<double>"
    ) == [None, None, 0.0, 3.0]


@pytest.mark.parametrize("length", [1, 2, 4, 5, 50])
def test_array_prefix_sums(evaluate, length):
    values = [float(i**2) for i in range(length)]
    assert evaluate(
        array_prefix_sums(nested_literal(values, "array<double>"), length), [""]
    ) == [list(accumulate(values))]


def test_fast_round_matches_builtin_round(spark):
    samples_sql = (
        "array(id / 1e7, -id * 0.1234565, sqrt(id), pow(1.01D, id), double(NULL))"
    )
    values_df = spark.range(50_000).selectExpr(f"explode({samples_sql}) AS x")
    assert values_df.where(~fast_round("x", 6).eqNullSafe(F.round("x", 6))).isEmpty()


def test_two_sided_p_value_is_accurate_for_extreme_z_scores(evaluate):
    z_scores = [0.0, -0.3, 1.96, 8.0, 35.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    np.testing.assert_allclose(
        evaluate(two_sided_p_value("x"), z_scores, "double"), expected, rtol=1e-10
    )


@pytest.mark.parametrize(
    ("drawn", "marked", "population"), [(6, 50, 356), (300, 50, 320), (4, 9, 9)]
)
def test_hypergeometric_tail_is_exact(evaluate, drawn, marked, population):
    support = range(max(0, drawn + marked - population), min(drawn, marked) + 1)
    counts = {
        hits: math.comb(marked, hits) * math.comb(population - marked, drawn - hits)
        for hits in support
    }
    expected = [
        sum(counts[hits] for hits in support if hits >= min_hits) / sum(counts.values())
        for min_hits in support
    ]
    actual = evaluate(
        hypergeometric_tail(col("x"), lit(drawn), marked, population), support, "int"
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-10)


def test_poisson_draws_have_unit_mean_and_variance(spark):
    draws_df = spark.range(100_000).select(poisson_draw(xxhash64("id")).alias("x"))
    assert tuple(draws_df.selectExpr("avg(x)", "var_pop(x)").first()) == pytest.approx(
        (1, 1), abs=0.02
    )
