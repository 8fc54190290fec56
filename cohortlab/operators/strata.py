"""Stratified rankings from one matrix scan: by diagnosis, file, fold, site or month, or before and after updates.

Scores are first aggregated to moments per stratum. Rankings that share patients pool these moments to avoid a rescan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lead, lit, sqrt, when

from cohortlab.functions.arrays import nested_literal
from cohortlab.functions.statistics import COMPARISON_DECIMALS, EPSILON
from cohortlab.functions.study import (
    CASE,
    CONTROL,
    assign_fold,
    training_folds,
    utc_month,
)
from cohortlab.joins import join_lookup
from cohortlab.operators.ranking import (
    compute_contrasts,
    moments,
    pool_moments,
    rank,
    rank_within_group,
)
from cohortlab.operators.scoring import GeneSets, Scorer, build_cluster_sets
from cohortlab.runtime import materialize
from cohortlab.sources.catalogue import Catalogue
from cohortlab.sources.lines import LINE_COLUMNS
from cohortlab.sources.matrix import Matrix
from cohortlab.sources.records import latest_assessment, update_rejection_reason

# All non-control diagnosis codes: two milder stages, the two case diagnoses, and another illness.
CONTRASTED_DIAGNOSES = ("2", "3", "4", "5", "6")


def rank_per_diagnosis(
    matrix: Matrix,
    sets: GeneSets,
    k: int,
    diagnoses: Sequence[str] = CONTRASTED_DIAGNOSES,
) -> DataFrame:
    """Return the top ``k`` clusters for each diagnosis, comparing each one separately with the controls."""
    is_control = expr(f"label <=> {CONTROL}")
    lines = matrix.patient_lines.where(is_control | col("diagnosis").isin(*diagnoses))
    lines = lines.withColumn("stratum", when(~is_control, col("diagnosis")))
    stratum_moments = Scorer(
        matrix, sets, lines=lines, subject=["patient_id", "stratum"]
    ).moments()
    comparisons = when(expr("stratum IS NULL"), lit(list(diagnoses))).otherwise(
        array("stratum")
    )
    class_moments = stratum_moments.select(
        "*",
        expr(f"if(stratum IS NULL, {CONTROL}, {CASE}) AS label"),
        explode(comparisons).alias("diagnosis"),
    )
    return rank_within_group(
        compute_contrasts(class_moments, ["diagnosis", "cluster_id"]), "diagnosis", k
    )


def compute_stratified_contrasts(
    matrix: Matrix, sets: GeneSets, column: str
) -> DataFrame:
    """Compute t-scores separately for each non-null value of a line column, such as file or site."""
    lines = matrix.subject_lines.where(f"{column} IS NOT NULL")
    return Scorer(
        matrix, sets, lines=lines, subject=[column, *matrix.subject]
    ).t_scores()


def run_meta_analysis(site_contrasts: DataFrame) -> DataFrame:
    """Pool the site differences per cluster with inverse-variance weights; ``heterogeneity`` is Cochran's Q."""
    cluster_window = Window.partitionBy("cluster_id")
    pooled = expr("sum(weight * difference)").over(cluster_window) / F.sum(
        "weight"
    ).over(cluster_window)
    weighted = site_contrasts.withColumn(
        "weight", expr("1 / squared_error")
    ).withColumn("pooled", pooled)
    return weighted.groupBy("cluster_id").agg(
        expr("int(count(*)) AS n_sites"),
        expr(f"int(count_if(difference > {EPSILON})) AS n_positive"),
        expr("max(pooled) AS pooled_diff"),
        expr("max(pooled) * sqrt(sum(weight)) AS z_score"),
        expr(
            "if(count(*) = 1, 0D, sum(weight * pow(difference - pooled, 2))) AS heterogeneity"
        ),
    )


def compute_file_effects(matrix: Matrix, catalogue: Catalogue) -> DataFrame:
    """Decompose each cluster's within-class variance into between-file and within-file components (ANOVA).

    Each file is scored separately. ``file_share`` is the fraction of the squared deviations from the class mean that
    is explained by the file means; it is null when the variance is zero.
    """
    keys = ["cluster_id", "label"]
    file_moments = materialize(
        Scorer(
            matrix,
            build_cluster_sets(catalogue),
            subject=["source_file", *matrix.subject],
        ).moments()
    )
    class_means = file_moments.groupBy(*keys).agg(
        expr("sum(n * mean) / sum(n) AS class_mean")
    )
    joined = join_lookup(
        file_moments,
        class_means,
        keys,
        max_rows=2 * catalogue.size,
        spread_by=["source_file"],
    )
    components = joined.groupBy("cluster_id").agg(
        expr("count(DISTINCT source_file) AS n_files"),
        expr("sum(n) AS n_scores"),
        expr("sum(n * pow(mean - class_mean, 2)) / sum(n) AS between_variance"),
        expr("sum(n * variance) / sum(n) AS within_variance"),
    )
    variance = col("between_variance") + col("within_variance")
    file_share = when(sqrt(variance) >= EPSILON, col("between_variance") / variance)
    return components.withColumn("file_share", file_share)


def compute_fold_moments(matrix: Matrix, sets: GeneSets, n_folds: int) -> DataFrame:
    """Compute and materialize score moments per cluster, class and patient ``fold``."""
    lines = matrix.subject_lines.withColumn("fold", assign_fold("patient_id", n_folds))
    return materialize(
        Scorer(matrix, sets, lines=lines, subject=["fold", *matrix.subject]).moments()
    )


def rank_per_training_split(fold_moments: DataFrame, n_folds: int, k: int) -> DataFrame:
    """For each fold from ``compute_fold_moments``, return the top ``k`` clusters ranked on the remaining folds.

    ``held_out_t`` is the cluster's t-score on the held-out fold. The ``n_folds`` column counts the folds selecting it.
    """
    train_moments = fold_moments.withColumn(
        "fold", explode(training_folds("fold", n_folds))
    )
    top_k = rank_within_group(
        compute_contrasts(
            pool_moments(train_moments, ["fold", "cluster_id", "label"]),
            ["fold", "cluster_id"],
        ),
        "fold",
        k,
    )
    held_out = compute_contrasts(fold_moments, ["fold", "cluster_id"]).selectExpr(
        "fold", "cluster_id", "t_score AS held_out_t"
    )
    return top_k.join(held_out, ["fold", "cluster_id"], "left").selectExpr(
        "*", "int(count(*) OVER (PARTITION BY cluster_id)) AS n_folds"
    )


def rank_as_of_months(
    matrix: Matrix, sets: GeneSets, months: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` clusters per ``as_of_month``, using the patient lines received by the end of that month.

    A subject's cumulative score is valid from the month of one line until the month of its next. Moments are computed
    per validity interval, and each month pools the intervals that contain it.
    """
    lines = matrix.subject_lines.withColumn("month", utc_month("received_at")).where(
        col("month") <= max(months)
    )
    single, returning = Scorer(matrix, sets, lines=lines).scores_by("month")
    history_window = Window.partitionBy(*matrix.subject, "cluster_id").orderBy("month")
    cumulative = returning.withColumns(
        {
            "score": F.sum("score").over(history_window),
            "until": lead("month").over(history_window),
        }
    )
    interval_moments = moments(
        cumulative.unionByName(single, allowMissingColumns=True),
        ["cluster_id", "label", "month", "until"],
    )
    as_of_moments = interval_moments.withColumn(
        "as_of_month", explode(nested_literal(list(months), "array<string>"))
    )
    as_of_moments = as_of_moments.where(
        "month <= as_of_month AND (until IS NULL OR as_of_month < until)"
    )
    keys = ["as_of_month", "cluster_id"]
    return rank_within_group(
        compute_contrasts(pool_moments(as_of_moments, [*keys, "label"]), keys),
        "as_of_month",
        k,
    )


def rerank_after_updates(
    matrix: Matrix, sets: GeneSets, updates: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` clusters after applying each patient's latest assessed diagnosis to all their lines.

    ``old_rank_no`` and ``old_t_score`` come from the full ranking without updates. Patients with no assessment are
    scored once and contribute to both rankings.
    """
    latest = (
        updates.where(update_rejection_reason().isNull())
        .groupBy("patient_id")
        .agg(latest_assessment().alias("latest"))
    )
    latest_diagnoses = materialize(
        latest.selectExpr("patient_id", "latest.diagnosis AS assessed")
    )
    lines = join_lookup(
        matrix.patient_lines,
        latest_diagnoses,
        ["patient_id"],
        max_rows=latest_diagnoses.count(),
        spread_by=["source_file", "line_no"],
        how="left",
    )
    versions_expr = "explode(if(assessed IS NULL, map('both', label), map('old', label, 'new', new_label)))"
    lines = (
        lines.withColumn("new_label", matrix.classes.label(col("assessed")))
        .selectExpr(*LINE_COLUMNS, "patient_id", f"{versions_expr} AS (version, label)")
        .where("label IS NOT NULL")
    )
    version_moments = Scorer(
        matrix, sets, lines=lines, subject=["version", *matrix.subject]
    ).moments()
    version_moments = version_moments.withColumn(
        "version",
        expr("explode(if(version = 'both', array('old', 'new'), array(version)))"),
    )
    keys = ["version", "cluster_id"]
    contrasts = materialize(
        compute_contrasts(pool_moments(version_moments, [*keys, "label"]), keys).select(
            *keys, "t_score"
        )
    )
    new_ranking = rank(contrasts.where("version = 'new'"), k)
    old_ranking = rank(contrasts.where("version = 'old'")).selectExpr(
        "cluster_id", "rank_no AS old_rank_no", "t_score AS old_t_score"
    )
    return new_ranking.join(old_ranking, "cluster_id", "left").select(
        "rank_no", "cluster_id", "t_score", "old_rank_no", "old_t_score"
    )


def add_replication_columns(
    ranking: DataFrame, assay_contrasts: DataFrame
) -> DataFrame:
    """Add each cluster's t-score in an independent cohort (``assay_t``) and a ``same_direction`` flag."""
    sign_product = f"signum(round(t_score, {COMPARISON_DECIMALS})) * signum(round(assay_t, {COMPARISON_DECIMALS}))"
    joined = ranking.join(
        assay_contrasts.selectExpr("cluster_id", "t_score AS assay_t"),
        "cluster_id",
        "left",
    )
    return joined.selectExpr("*", f"{sign_product} > 0 AS same_direction")
