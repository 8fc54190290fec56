"""Aggregate scores into moments, compute t-scores from the moments, and rank by t-score.

Moments are ``n``, ``mean`` and population ``variance``. They are aggregated before the shuffle, so downstream stages
handle only a few rows per cluster or gene, regardless of the number of patients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
)

from cohortlab.errors import require_integer
from cohortlab.functions.statistics import (
    EPSILON,
    clamp_rounding_error,
    moment_aggregates,
    rounded_abs,
)
from cohortlab.functions.study import CASE, CONTROL, cluster_sort_key
from cohortlab.functions.text import is_finite_sql
from cohortlab.operators.ordering import SortedTable

# Up to this k, each task keeps its local top k rows in a heap, and only those are merged.
MAX_HEAP_ROWS = 100_000
# Running moments retain twelve significant digits as long as the accumulated sum of squares (``magnitude``) is at most
# this multiple of the current one (``n * variance``).
MAX_CANCELLATION = 10_000


def moments(
    df: DataFrame, keys: Sequence[str | Column], value_col: str = "score"
) -> DataFrame:
    """Compute the moments of ``value_col`` per group."""
    return df.groupBy(*keys).agg(*moment_aggregates(value_col))


def pool_moments(partial_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the moments of a few disjoint subsets per group, such as folds or months.

    A subset with negative ``n`` is subtracted. Deviations are measured from the mean of the largest subset, which keeps
    the result numerically stable when the values are large and their variance is small.
    """
    return _merge_moments(partial_moments.withColumn("magnitude", lit(0.0)), keys).drop(
        "magnitude"
    )


def compute_running_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute score moments per group, with a zeroed ``magnitude`` that accumulates the sums of squares of updates."""
    return moments(df, keys).withColumn("magnitude", lit(0.0))


def update_running_moments(
    current: DataFrame, removed: DataFrame, added: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Subtract the ``removed`` moments, then merge in the ``added`` ones. A group that becomes empty is reset."""
    remaining = _merge_moments(
        current.unionByName(removed.withColumn("n", -col("n"))), keys
    )
    return _merge_moments(remaining.unionByName(added), keys)


def has_precision_loss() -> Column:
    """Return whether a row of running moments may have lost precision to floating-point rounding."""
    return ~expr(
        f"{is_finite_sql('magnitude')} AND magnitude <= {MAX_CANCELLATION} * n * variance"
    )


def _merge_moments(partial_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    anchored = partial_moments.withColumn(
        "anchor", max_by("mean", struct("n", "mean")).over(Window.partitionBy(*keys))
    )
    sums = anchored.groupBy(*keys, "anchor").agg(
        expr("sum(n) AS n"),
        expr("sum(n * (mean - anchor)) AS shift"),
        expr("sum(n * (variance + pow(mean - anchor, 2))) AS squares"),
        expr("sum(abs(n) * (variance + pow(mean - anchor, 2))) AS pooled"),
        expr("sum(magnitude) AS earlier"),
    )
    squared_deviations = clamp_rounding_error(
        expr("squares - shift * shift / n"), col("pooled")
    )
    return sums.where("n > 0").select(
        *keys,
        "n",
        expr("anchor + shift / n AS mean"),
        (squared_deviations / col("n")).alias("variance"),
        expr("earlier + pooled AS magnitude"),
    )


def pivot_class_moments(class_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot moments on ``label`` into ``case_n``, ``control_n`` and so on, dropping groups that lack either class."""
    columns = [
        expr(f"max(if(label = {label}, {moment}, NULL)) AS {name}_{moment}")
        for name, label in (("case", CASE), ("control", CONTROL))
        for moment in ("n", "mean", "variance")
    ]
    return (
        class_moments.groupBy(*keys).agg(*columns).where("case_n > 0 AND control_n > 0")
    )


def compute_contrasts(class_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot class moments and add each ``std``, the ``difference`` of means, its ``squared_error`` and ``t_score``.

    t = (case mean - control mean) / sqrt(case variance / case n + control variance / control n), with population
    variances, so it is positive when cases are higher. Groups with a near-zero denominator have no t and are dropped.
    """
    contrasts = pivot_class_moments(class_moments, keys).selectExpr(
        "*",
        "sqrt(case_variance) AS case_std",
        "sqrt(control_variance) AS control_std",
        "case_mean - control_mean AS difference",
        "case_variance / case_n + control_variance / control_n AS squared_error",
    )
    t_score = expr(
        f"if(sqrt(squared_error) >= {EPSILON}, difference / sqrt(squared_error), NULL)"
    )
    return contrasts.withColumn("t_score", t_score).where(is_finite_sql("t_score"))


def t_scores(scores: DataFrame, keys: Sequence[str] = ("cluster_id",)) -> DataFrame:
    """Compute case-control contrasts per group from labeled scores. See ``compute_contrasts``."""
    return compute_contrasts(moments(scores, [*keys, "label"]), keys)


def rank(
    contrasts: DataFrame, k: int | None = None, *, tie_break: Column | None = None
) -> DataFrame:
    """Add a 1-based ``rank_no`` by descending absolute t, ties in cluster order, and keep the top ``k`` if given."""
    order = _ranking_order(tie_break)
    if k is not None:
        require_integer("k", k, 0)
        if k <= MAX_HEAP_ROWS:
            return _top_k(contrasts, k, order)
    ranked = SortedTable(contrasts, order).rows.selectExpr(
        *contrasts.columns, "int(position) AS rank_no"
    )
    return ranked if k is None else ranked.where(f"rank_no <= {k}")


def rank_within_group(
    contrasts: DataFrame, group_col: str, k: int, *, tie_break: Column | None = None
) -> DataFrame:
    """Like ``rank``, but partitioned by ``group_col``. Spark also applies the top-``k`` limit before the shuffle."""
    require_integer("k", k, 0)
    rank_no = row_number().over(
        Window.partitionBy(group_col).orderBy(*_ranking_order(tie_break))
    )
    return contrasts.withColumn("rank_no", rank_no).where(f"rank_no <= {k}")


def _ranking_order(tie_break: Column | None) -> list[Column]:
    return [
        -rounded_abs("t_score"),
        cluster_sort_key() if tie_break is None else tie_break,
    ]


def _top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    entries = sort_array(collect_list(struct(*order, expr("struct(*) AS row"))))
    top_df = df.orderBy(*order).limit(k).agg(entries.alias("entries"))
    return top_df.selectExpr("posexplode(entries) AS (offset, entry)").selectExpr(
        "entry.row.*", "offset + 1 AS rank_no"
    )


def filter_above_threshold(contrasts: DataFrame, threshold: float) -> DataFrame:
    """Keep the groups whose absolute t-score is strictly above ``threshold``."""
    return contrasts.where(rounded_abs("t_score") > threshold)


def compute_class_statistics(class_moments: DataFrame) -> DataFrame:
    """Return the count, total, mean, variance and standard deviation of scores per cluster and non-empty class."""
    return class_moments.selectExpr(
        "cluster_id",
        "label",
        "n",
        "n * mean AS score_total",
        "mean AS score_mean",
        "variance AS score_variance",
        "sqrt(variance) AS score_std",
    )
