"""Order statistics for groups that are too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, avg, expr, inline, percentile_approx

from cohortlab.functions.arrays import nested_literal
from cohortlab.functions.statistics import fast_round
from cohortlab.functions.study import CASE
from cohortlab.operators.ordering import SortedTable
from cohortlab.runtime import materialize

# Scores are rounded before comparison, so floating-point differences due to summation order do not break ties.
SCORE_DECIMALS = 6
# A cluster's scores are sorted in log-scale buckets about 3% wide. Fewer than 50,000 buckets cover all doubles.
RANGES_PER_E_FOLD = 32

REPORTED_PERCENTILES = (5, 25, 50, 75, 95)
# The quantile sketch's rank error is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 1_000


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, tie_break: str
) -> DataFrame:
    """Compute the exact ``median`` per group, averaging the two middle values for even counts.

    Rows are sorted globally in equal-sized range partitions, regardless of group; ``tie_break`` lets equal values
    be split across partitions. The middle positions are derived from each group's first and last position.
    """
    sort_cols = [*keys, value_col, tie_break]
    sorted_df = SortedTable(rows.select(*sort_cols), sort_cols).rows
    endpoint_sums = sorted_df.groupBy(*keys).agg(
        expr("min(position) + max(position) AS ends")
    )
    median_positions = endpoint_sums.selectExpr(
        "explode(array(ends div 2, (ends + 1) div 2)) AS position"
    )
    return (
        sorted_df.join(median_positions, "position", "left_semi")
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def score_quantiles(
    scores: DataFrame, percentiles: Sequence[int] = REPORTED_PERCENTILES
) -> DataFrame:
    """Compute approximate score percentiles per cluster and class using mergeable sketches."""
    estimates = percentile_approx(
        "score", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    quantiles_df = scores.groupBy("cluster_id", "label").agg(
        expr("count(*) AS n"), estimates.alias("score")
    )
    pairs = arrays_zip(
        nested_literal(list(percentiles), "array<int>").alias("pct"), "score"
    )
    return quantiles_df.select("cluster_id", "label", "n", inline(pairs)).select(
        "cluster_id", "label", "pct", "n", "score"
    )


def _count_by_score_level(
    scores: DataFrame, sample_a_condition: str, *extra_aggs: str
) -> DataFrame:
    """Count both samples (``n_a``, ``n_b``) per cluster and rounded score (``level``), adding its bucket (``span``)."""
    rounded_scores = scores.withColumns(
        {"is_a": expr(sample_a_condition), "level": fast_round("score", SCORE_DECIMALS)}
    )
    counts = rounded_scores.groupBy("cluster_id", "level").agg(
        expr("count_if(is_a) AS n_a"),
        expr("count_if(NOT is_a) AS n_b"),
        *map(expr, extra_aggs),
    )
    return counts.withColumn(
        "span", expr(f"rint(signum(level) * log1p(abs(level)) * {RANGES_PER_E_FOLD})")
    )


def cluster_auc(scores: DataFrame) -> DataFrame:
    """Compute the Mann-Whitney U statistic and ROC AUC per cluster. Ties count as 0.5.

    Avoids a pairwise join: a case outranks the lower-scoring controls in its bucket and all controls in lower buckets.
    """
    controls_below_expr = (
        "sum(n_b) OVER (PARTITION BY cluster_id, span ORDER BY level) - n_b AS below"
    )
    bucket_stats = (
        _count_by_score_level(scores, f"label = {CASE}")
        .selectExpr("*", controls_below_expr)
        .groupBy("cluster_id", "span")
        .agg(
            expr("sum(n_a) AS n_a"),
            expr("sum(n_b) AS n_b"),
            expr("sum(n_a * (below + n_b / 2)) AS wins"),
        )
    )
    cluster_stats = (
        bucket_stats.selectExpr(
            "*", "sum(n_b) OVER (PARTITION BY cluster_id ORDER BY span) - n_b AS below"
        )
        .groupBy("cluster_id")
        .agg(
            expr("sum(n_a) AS case_n"),
            expr("sum(n_b) AS control_n"),
            expr("sum(wins + double(n_a) * below) AS u_statistic"),
        )
    )
    return cluster_stats.where("case_n > 0 AND control_n > 0").selectExpr(
        "*", "u_statistic / (double(case_n) * control_n) AS auc"
    )


def feature_drift(
    clusters: DataFrame, train_scores: DataFrame, new_scores: DataFrame
) -> DataFrame:
    """Compare training and new scores for each of the ``clusters``: counts, means and Kolmogorov-Smirnov distance."""
    combined_scores = train_scores.selectExpr(
        "cluster_id", "score", "true AS is_train"
    ).union(new_scores.selectExpr("cluster_id", "score", "false"))
    sum_aggs = ("sum(if(is_a, score, 0)) AS sum_a", "sum(if(is_a, 0, score)) AS sum_b")
    level_counts = materialize(
        _count_by_score_level(combined_scores, "is_train", *sum_aggs)
    )
    bucket_offsets = (
        level_counts.groupBy("cluster_id", "span")
        .agg(expr("sum(n_a) AS n_a"), expr("sum(n_b) AS n_b"))
        .selectExpr(
            "cluster_id",
            "span",
            "sum(n_a) OVER (PARTITION BY cluster_id ORDER BY span) - n_a AS before_a",
            "sum(n_b) OVER (PARTITION BY cluster_id ORDER BY span) - n_b AS before_b",
            "sum(n_a) OVER (PARTITION BY cluster_id) AS all_a",
            "sum(n_b) OVER (PARTITION BY cluster_id) AS all_b",
        )
    )
    ecdf_df = level_counts.join(bucket_offsets, ["cluster_id", "span"]).selectExpr(
        "*",
        "try_divide(before_a + sum(n_a) OVER (PARTITION BY cluster_id, span ORDER BY level), all_a) AS share_a",
        "try_divide(before_b + sum(n_b) OVER (PARTITION BY cluster_id, span ORDER BY level), all_b) AS share_b",
    )
    drift = ecdf_df.groupBy("cluster_id").agg(
        expr("sum(n_a) AS train_n"),
        expr("sum(n_b) AS new_n"),
        expr("try_divide(sum(sum_a), sum(n_a)) AS train_mean"),
        expr("try_divide(sum(sum_b), sum(n_b)) AS new_mean"),
        expr("max(abs(share_a - share_b)) AS ks_distance"),
    )
    return (
        clusters.select("cluster_id")
        .join(drift, "cluster_id", "left")
        .fillna(0, ["train_n", "new_n"])
    )
