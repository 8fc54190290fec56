"""Statistical aggregates, tail probabilities and deterministic random sampling."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    exp,
    java_method,
    least,
    lit,
    log,
    rint,
    sequence,
    try_divide,
    var_pop,
    when,
)

# A spread or denominator below this threshold is treated as zero.
EPSILON = 1e-9
# Statistics are rounded to this many decimals before comparison, so that summation order cannot break a tie.
COMPARISON_DECIMALS = 9
# A floating-point sum below this fraction of its terms' magnitude is treated as rounding error.
RELATIVE_TOLERANCE = 1e-13

# Column names for a group's moments: count, mean and population variance.
MOMENTS = ("n", "mean", "variance")

# CDF of Poisson(1), truncated where the remaining tail is below double precision.
_POISSON_CDF = list(
    itertools.accumulate(math.exp(-1) / math.factorial(count) for count in range(18))
)


def mean(value: Column | str) -> Column:
    """Compute the group mean. The result is exact if all values are equal."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def population_variance(value: Column | str) -> Column:
    """Compute the group's population variance. The result is exactly 0 if all values are equal."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))


def moment_aggregates(value: Column | str) -> list[Column]:
    """Return the aggregate expressions for a group's ``MOMENTS``."""
    return [
        F.count(value).alias("n"),
        mean(value).alias("mean"),
        population_variance(value).alias("variance"),
    ]


def merge_moments(
    moments_a: Sequence[Column], moments_b: Sequence[Column]
) -> list[Column]:
    """Merge the ``MOMENTS`` of two disjoint groups (Chan, Golub and LeVeque, 1979). One may be empty or null."""
    (n_a, mean_a, variance_a), (n_b, mean_b, variance_b) = moments_a, moments_b
    delta = mean_b - mean_a
    weight_a = try_divide(n_a, n_a + n_b)
    weight_b = try_divide(n_b, n_a + n_b)
    variance = (
        weight_a * variance_a
        + weight_b * variance_b
        + weight_a * weight_b * delta * delta
    )
    return [
        coalesce(n_a + n_b, n_a, n_b).alias("n"),
        coalesce(mean_a + weight_b * delta, mean_a, mean_b).alias("mean"),
        coalesce(variance, variance_a, variance_b).alias("variance"),
    ]


def clamp_rounding_error(difference: Column, magnitude: Column) -> Column:
    """Clamp a theoretically non-negative difference to 0 if it is within rounding error relative to ``magnitude``."""
    return when(difference > magnitude * RELATIVE_TOLERANCE, difference).otherwise(0.0)


def variance_from_sums(count_col: str, sum_col: str, sum_squares_col: str) -> Column:
    """Compute the population variance from a count, sum and sum of squares. Values should be roughly centred."""
    mean_square = try_divide(sum_squares_col, count_col)
    return clamp_rounding_error(
        mean_square - F.pow(try_divide(sum_col, count_col), 2), mean_square
    )


def fast_round(value_col: str, decimals: int) -> Column:
    """Round like ``round``, falling back to its slow decimal arithmetic only near ties or for very large values."""
    scaled = col(value_col) * 10**decimals
    use_fast_path = (F.abs(scaled - rint(scaled)) < 0.49) & (F.abs(scaled) < 1e13)
    return when(use_fast_path, rint(scaled) / 10**decimals).otherwise(
        F.round(value_col, decimals)
    )


def rounded_abs(statistic: Column | str) -> Column:
    """Return the rounded absolute value used to sort and compare t-scores and correlations."""
    return F.round(F.abs(statistic), COMPARISON_DECIMALS)


def two_sided_p_value(z: Column | str) -> Column:
    """Compute the two-sided p-value of ``z`` under the standard normal distribution."""
    erfc = (lit("org.apache.commons.math3.special.Erf"), lit("erfc"))
    return java_method(*erfc, F.abs(z) / math.sqrt(2)).cast("double")


def hypergeometric_tail(
    observed: Column, n_draws: Column, n_successes: int, population: int
) -> Column:
    """Compute P(X >= ``observed``) for ``n_draws`` draws from ``population`` items with ``n_successes`` successes."""
    log_combinations = math.log(math.comb(population, n_successes))

    def pmf(k: Column) -> Column:
        return exp(
            _log_choose(n_draws, k)
            + _log_choose(population - n_draws, n_successes - k)
            - log_combinations
        )

    counts = sequence(observed, least(n_draws, lit(n_successes)))
    tail = aggregate(counts, lit(0.0), lambda acc, k: acc + pmf(k))
    return when(observed == 0, 1.0).otherwise(least(tail, lit(1.0)))


def _log_choose(n: Column, k: Column) -> Column:
    log_product = aggregate(
        sequence(lit(1), k), lit(0.0), lambda acc, i: acc + log((n - k + i) / i)
    )
    return when(k == 0, 0.0).otherwise(log_product)


def poisson_draw(random_bits: Column) -> Column:
    """Map a uniform 64-bit hash to a Poisson(1) sample using the inverse CDF."""
    thresholds = [
        min(int(probability * 2**64) - 2**63, 2**63 - 1) for probability in _POISSON_CDF
    ]
    sample = when(random_bits < thresholds[0], 0)
    for count, threshold in enumerate(thresholds[1:], start=1):
        sample = sample.when(random_bits < threshold, count)
    return sample.otherwise(len(thresholds))
