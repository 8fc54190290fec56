"""Significance and stability of a ranking: false discovery rates, permutation tests and the bootstrap.

Each resample is represented as a weight per subject and class. Weights come from hashing the subject, so they are
deterministic across partitionings and task retries. One matrix product of weights and scores then yields the moments
of all resamples in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
)

from cohortlab.errors import require_integer
from cohortlab.functions.arrays import bind_once, nested_literal
from cohortlab.functions.statistics import (
    EPSILON,
    poisson_draw,
    two_sided_p_value,
    variance_from_sums,
)
from cohortlab.functions.study import CASE, CONTROL, DEFAULT_SEED
from cohortlab.joins import build_id_lookup
from cohortlab.operators.ordering import SortedTable
from cohortlab.operators.products import product_sums
from cohortlab.operators.ranking import (
    compute_contrasts,
    moments,
    rank,
    rank_within_group,
)
from cohortlab.operators.vectors import center_features, explode_features
from cohortlab.runtime import concurrently, materialize
from cohortlab.sources.catalogue import Slots
from cohortlab.sources.training import Examples

DEFAULT_RESAMPLES = 200
MIN_P_VALUE = 1e-300

# Feature vectors split into one or more blocks of slots. Every block contains the same subjects.
Blocks = Sequence[tuple[Slots, Examples]]


def add_fdr_columns(contrasts: DataFrame) -> DataFrame:
    """Add each t-score's two-sided normal ``p_value`` and its ``q_value`` (Benjamini and Hochberg, 1995)."""
    with_p_values = contrasts.withColumn(
        "p_value", greatest(two_sided_p_value("t_score"), lit(MIN_P_VALUE))
    )
    sorted_table = SortedTable(with_p_values, ["p_value", "cluster_id"])
    q_value = sorted_table.least_from_here_on(
        col("p_value") * sorted_table.size / col("position")
    )
    return sorted_table.rows.select(*with_p_values.columns, q_value.alias("q_value"))


def permutation_test(
    blocks: Blocks, n_permutations: int = DEFAULT_RESAMPLES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate how often permuted class labels reach or exceed each cluster's observed absolute t-score.

    ``p_value`` uses the cluster's own null distribution. ``family_p_value`` uses each permutation's maximum absolute
    t-score across clusters (the max-T family-wise correction).
    """
    require_integer("the number of shuffles", n_permutations, 1)
    subjects = blocks[0][1].frame
    (observed, block_means), case_flags = concurrently(
        subjects.sparkSession,
        lambda: _compute_observed_stats(blocks),
        lambda: permuted_case_flags(subjects, n_permutations, seed),
    )
    weights = bind_once(
        case_flags,
        lambda flags: concat(flags, transform(flags, lambda is_case: ~is_case)),
    )
    permuted = _compute_resampled_contrasts(
        blocks, block_means, weights, n_permutations
    )
    permuted = materialize(
        permuted.selectExpr("draw", "cluster_id", "abs(t_score) AS chance_t")
    )
    max_t_per_draw = [
        row[1] for row in permuted.groupBy("draw").max("chance_t").collect()
    ]
    null_distributions = permuted.groupBy("cluster_id").agg(
        expr("collect_list(chance_t) AS chance_ts")
    )

    def empirical_p_value(null_t_scores: Column) -> Column:
        exceedances = F.filter(
            null_t_scores,
            lambda null_t: null_t >= F.abs("t_score") * (1 - EPSILON) - EPSILON,
        )
        return (1 + coalesce(array_size(exceedances), lit(0))) / (1 + n_permutations)

    return observed.join(null_distributions, "cluster_id", "left").select(
        "cluster_id",
        "t_score",
        empirical_p_value(col("chance_ts")).alias("p_value"),
        empirical_p_value(nested_literal(max_t_per_draw, "array<double>")).alias(
            "family_p_value"
        ),
    )


def bootstrap_top_share(
    blocks: Blocks,
    k: int,
    n_resamples: int = DEFAULT_RESAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each ranked cluster's ``top_share``: the fraction of resamples in which it ranks in the top ``k``.

    Uses a Poisson bootstrap: each subject gets a Poisson(1) weight, which preserves class sizes in expectation.
    """
    require_integer("the number of resamples", n_resamples, 1)
    observed, block_means = _compute_observed_stats(blocks)
    hashes = transform(
        sequence(lit(0), lit(n_resamples - 1)), lambda draw: _subject_hash(seed, draw)
    )
    counts = transform(hashes, poisson_draw)
    zeros = array_repeat(lit(0), n_resamples)
    weights = when(col("label") == CASE, concat(counts, zeros)).otherwise(
        concat(zeros, counts)
    )
    resampled = _compute_resampled_contrasts(blocks, block_means, weights, n_resamples)
    top_k_counts = rank_within_group(resampled, "draw", k).groupBy("cluster_id").count()
    ranked = rank(observed).join(top_k_counts, "cluster_id", "left")
    return ranked.selectExpr(
        "cluster_id", "rank_no", f"coalesce(count, 0) / {n_resamples} AS top_share"
    )


def _subject_hash(seed: int, draw: Column) -> Column:
    """Return a uniformly distributed 64-bit hash of the subject for the given seed and draw."""
    return xxhash64(lit(seed), "patient_id", "label", draw)


def _compute_observed_stats(blocks: Blocks) -> tuple[DataFrame, list[list[float]]]:
    """Compute the cluster t-scores under the true labels, and each block's overall feature means."""
    block_contrasts, block_means = [], []
    for slots, examples in blocks:
        class_moments = materialize(
            moments(explode_features(examples.frame), ["offset", "label"])
        )
        means = dict(
            class_moments.groupBy("offset")
            .agg(expr("sum(n * mean) / sum(n)"))
            .collect()
        )
        block_contrasts.append(
            _named(compute_contrasts(class_moments, ["offset"]), slots)
        )
        block_means.append([means.get(offset, 0.0) for offset in range(examples.width)])
    return reduce(DataFrame.union, block_contrasts), block_means


def _named(df: DataFrame, slots: Slots) -> DataFrame:
    return df.join(build_id_lookup(df, slots, "cluster_id", "offset"), "offset")


def permuted_case_flags(subjects: DataFrame, n_draws: int, seed: int) -> Column:
    """Build an array column flagging whether the subject is a case in each of ``n_draws`` uniform label permutations.

    The subjects with the lowest hashes become cases, preserving the true case count exactly. A histogram of the hashes'
    leading bits locates the bin containing the cutoff, and only that bin is sorted. The histogram and the bin each have
    about sqrt(n_subjects) entries.
    """
    n_subjects, n_cases = subjects.selectExpr(
        "count(*)", f"count_if(label = {CASE})"
    ).first()
    hashes = subjects.selectExpr(
        "patient_id", "label", f"explode(sequence(0, {n_draws - 1})) AS draw"
    )
    hashes = hashes.select("draw", _subject_hash(seed, col("draw")).alias("lot"))
    hashes = hashes.withColumn(
        "bin", shiftright("lot", 63 - n_subjects.bit_length() // 2)
    )
    cutoff_bins = (
        hashes.groupBy("draw", "bin")
        .count()
        .selectExpr(
            "*",
            f"{n_cases} - sum(count) OVER (PARTITION BY draw ORDER BY bin) + count AS wanted",
        )
        .where("wanted BETWEEN 1 AND count")
    )
    # Safe to broadcast: only one bin per draw remains.
    candidates = hashes.join(broadcast(cutoff_bins), ["draw", "bin"])
    candidates = candidates.selectExpr(
        "*", "row_number() OVER (PARTITION BY draw ORDER BY lot) AS place"
    )
    cutoffs = dict(candidates.where("place = wanted").select("draw", "lot").collect())
    cutoff_array = nested_literal(
        [cutoffs.get(draw) for draw in range(n_draws)], "array<bigint>"
    )
    return transform(
        cutoff_array, lambda cutoff, draw: _subject_hash(seed, draw) <= cutoff
    )


def _compute_resampled_contrasts(
    blocks: Blocks, block_means: list[list[float]], weights: Column, n_draws: int
) -> DataFrame:
    """Compute t-scores per ``draw`` and cluster. ``weights`` holds a subject's case weights, then control weights."""
    block_contrasts = (
        _named(_compute_block_contrasts(examples, means, weights, n_draws), slots)
        for (slots, examples), means in zip(blocks, block_means, strict=True)
    )
    return reduce(DataFrame.union, block_contrasts)


def _compute_block_contrasts(
    examples: Examples, means: list[float], weights: Column, n_draws: int
) -> DataFrame:
    operands = {"left": weights.cast("array<double>"), "right": center_features(means)}
    df = examples.frame.withColumns(operands).drop("features")
    powers = {"n": (1, 0), "total": (1, 1), "squares": (1, 2)}
    sums = product_sums(df, 2 * n_draws, examples.width, powers, max_rows=df.count())
    class_moments = sums.where("n > 0").select(
        expr(f"left_no % {n_draws} AS draw"),
        expr("right_no AS offset"),
        expr(f"if(left_no < {n_draws}, {CASE}, {CONTROL}) AS label"),
        "n",
        expr("total / n AS mean"),
        variance_from_sums("n", "total", "squares").alias("variance"),
    )
    return compute_contrasts(class_moments, ["draw", "offset"])
