"""Queries that rank clusters by case-control separation, with stratified, normalized and significance analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.study import DEFAULT_FOLDS
from cohortlab.jobs import steps
from cohortlab.operators import distributions, ranking, rescaling, significance, strata
from cohortlab.operators.progression import progression_risk
from cohortlab.operators.scoring import (
    Rescaling,
    Scorer,
    build_cluster_sets,
    compute_cluster_t_scores,
    score_assay,
    score_clusters,
)
from cohortlab.operators.vectors import build_example_blocks
from cohortlab.plans.empty import empty_on_insufficient_data
from cohortlab.sources.lines import read_text_lines
from cohortlab.sources.reports import RANKING_FIELDS, RANKING_SCHEMA
from cohortlab.sources.study import Study

REPORT_SIZE = 200
SHORTLIST_SIZE = 20
MODEL_SIZE = 100
T_THRESHOLD = 3.5

_SHORTLIST = ("rank_no", "cluster_id", "t_score", "case_n", "control_n")


def _compute_scores(study: Study) -> DataFrame:
    return score_clusters(study.labeled, study.catalogue)


def _compute_contrasts(study: Study) -> DataFrame:
    return compute_cluster_t_scores(study.labeled, study.catalogue)


def _compute_assay_contrasts(study: Study) -> DataFrame:
    readings_df = study.table("gene_readings")
    return ranking.t_scores(
        score_assay(readings_df, build_cluster_sets(study.catalogue))
    )


def _rank_rescaled(study: Study, rescaler: Rescaling) -> DataFrame:
    contrasts_df = Scorer(
        study.labeled, build_cluster_sets(study.catalogue), rescaling=rescaler
    ).t_scores()
    return ranking.rank(contrasts_df, REPORT_SIZE).select(
        "rank_no", "cluster_id", "t_score", "case_mean", "control_mean"
    )


@empty_on_insufficient_data(RANKING_SCHEMA)
def rank_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 200 clusters by absolute t-score and write them to the ranking report.

    Each row has the cluster's ``rank_no``, its ``t_score`` (positive if cases score higher), and each class's mean
    score and standard deviation.
    """
    study = Study(spark, folder)
    return steps.rank_clusters(
        spark, study.labeled, study.catalogue, REPORT_SIZE, study.output("ranking")
    )


@empty_on_insufficient_data(f"{RANKING_SCHEMA}, case_n bigint, control_n bigint")
def rank_clusters_with_one_header(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 200 clusters for matrices that are each stored as a folder of part files sharing one header.

    The schema is that of ``rank_clusters`` plus each class's score count.
    """
    study = Study(spark, folder)
    part_lines_df = study.table("labeled_part_lines")
    return steps.rank_matrix_folders(
        spark, part_lines_df, study.catalogue, REPORT_SIZE, study.output("ranking")
    )


@empty_on_insufficient_data(RANKING_SCHEMA)
def rank_exported_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Export the case and control cohorts with their diagnosis and return the top 200 clusters in the exported files.

    The result matches ``rank_clusters``, which serves as a round-trip check that the export is lossless.
    """
    study = Study(spark, folder)
    export_path = study.output("export")
    steps.export_cohorts(
        spark,
        study.labeled,
        f"{export_path}/case",
        f"{export_path}/control",
        keep_diagnosis=True,
    )
    exported_df = read_text_lines(spark, export_path, line_end="\n")
    return steps.rank_clusters(
        spark, exported_df, study.catalogue, REPORT_SIZE, study.output("ranking")
    )


def cluster_progression_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Test how well each cluster's baseline score (a patient's first line) predicts time to progression to a case.

    Includes patients who are controls or at a milder stage at baseline and have a follow-up assessment. ``z_score`` is
    positive if patients with higher scores progress sooner, and null if scores in the risk set have no variance.
    """
    study = Study(spark, folder)
    return progression_risk(
        study.labeled, study.catalogue, study.table("diagnosis_updates")
    )


def clusters_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return every cluster whose absolute t-score exceeds 3.5.

    Using a threshold lets the data determine the number of clusters. ``case_n`` and ``control_n`` are the sample sizes
    for each t-score.
    """
    significant_df = ranking.filter_above_threshold(
        _compute_contrasts(Study(spark, folder)), T_THRESHOLD
    )
    return significant_df.select("cluster_id", "t_score", "case_n", "control_n")


def class_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, sum, mean, variance and standard deviation of each cluster's scores per class.

    Returns one row per cluster and ``label`` that has a score. Variance and standard deviation are population
    statistics.
    """
    study = Study(spark, folder)
    return ranking.compute_class_statistics(
        Scorer(study.labeled, build_cluster_sets(study.catalogue)).moments()
    )


def rank_diagnosis_contrasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 clusters for each diagnosis versus the controls, including milder stages.

    There is one row per ``diagnosis`` (2 to 6) and cluster. Ranks start at 1 for each diagnosis.
    """
    study = Study(spark, folder)
    ranked_df = strata.rank_per_diagnosis(
        study.labeled, build_cluster_sets(study.catalogue), SHORTLIST_SIZE
    )
    return ranked_df.select("diagnosis", *_SHORTLIST)


def rank_clusters_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 clusters within each matrix file.

    There is one row per ``source_file`` and cluster. Files that lack a header or one of the classes produce no rows.
    """
    study = Study(spark, folder)
    contrasts_df = strata.compute_stratified_contrasts(
        study.labeled, build_cluster_sets(study.catalogue), "source_file"
    )
    return ranking.rank_within_group(
        contrasts_df, "source_file", SHORTLIST_SIZE
    ).select("source_file", *_SHORTLIST)


def rank_clusters_per_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 clusters of each cross-validation training split, with their t-score on the held-out fold.

    There is one row per ``fold`` and selected cluster. A stable cluster has a ``held_out_t`` close to its ``t_score``
    and is selected in every fold, as counted by ``n_folds``.
    """
    study = Study(spark, folder)
    fold_moments = strata.compute_fold_moments(
        study.labeled, build_cluster_sets(study.catalogue), DEFAULT_FOLDS
    )
    ranked_df = strata.rank_per_training_split(fold_moments, DEFAULT_FOLDS, MODEL_SIZE)
    return ranked_df.select(
        "fold", "rank_no", "cluster_id", "t_score", "held_out_t", "n_folds"
    )


def site_meta_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Pool each cluster's case-control difference across sites to avoid confounding by site.

    ``pooled_diff`` is the inverse-variance weighted mean and ``z_score`` is its test statistic. Cases score higher at
    ``n_positive`` of the ``n_sites`` sites, and ``heterogeneity`` measures disagreement between sites.
    """
    study = Study(spark, folder)
    return strata.run_meta_analysis(
        strata.compute_stratified_contrasts(
            study.labeled, build_cluster_sets(study.catalogue), "site"
        )
    )


def batch_adjusted_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 200 clusters after standardizing each gene within its file.

    This prevents a batch effect or a single highly expressed gene from dominating a cluster's score.
    """
    study = Study(spark, folder)
    return _rank_rescaled(study, rescaling.standardize_within_file(study.labeled))


def percentile_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 200 clusters after replacing each value with its percentile rank within its line.

    This makes the ranking invariant to a profile's overall expression level and unit of measurement.
    """
    study = Study(spark, folder)
    return _rank_rescaled(study, rescaling.percentile_rank_within_line(study.labeled))


def gap_filled_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 200 clusters after imputing missing values with the gene's per-file mean to avoid partial sums."""
    study = Study(spark, folder)
    return _rank_rescaled(study, rescaling.impute_mean_within_file(study.labeled))


def rank_clusters_from_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 200 clusters in the sparse long-format assay.

    Redelivered readings are deduplicated. Missing scores are not imputed, so ``case_n`` and ``control_n`` vary by
    cluster.
    """
    ranked_df = ranking.rank(
        _compute_assay_contrasts(Study(spark, folder)), REPORT_SIZE
    )
    return ranked_df.select("rank_no", *RANKING_FIELDS, "case_n", "control_n")


def replicate_ranking_on_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all clusters on the matrices and add each one's t-score in the independent assay cohort.

    ``assay_t`` and ``same_direction`` are null for clusters that have no t-score in the assay.
    """
    study = Study(spark, folder)
    replication_df = strata.add_replication_columns(
        ranking.rank(_compute_contrasts(study)), _compute_assay_contrasts(study)
    )
    return replication_df.select(
        "rank_no", "cluster_id", "t_score", "assay_t", "same_direction"
    )


def cluster_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's ROC AUC, a rank-based measure of case-control separation that is robust to outliers.

    ``auc`` is the probability that a random case scores above a random control, with ties counted as half.
    ``u_statistic`` is the count of those pairs (Mann-Whitney U).
    """
    return distributions.cluster_auc(_compute_scores(Study(spark, folder)))


def score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate 5th, 25th, 50th, 75th and 95th percentiles of each cluster's scores per class.

    Returns one row per cluster, ``label`` and ``pct``. The percentiles serve as reference ranges and reveal skew that a
    t-score does not capture.
    """
    return distributions.score_quantiles(_compute_scores(Study(spark, folder)))


def cluster_false_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's p-value and false discovery rate to help choose how many clusters to select.

    Among the clusters at or below a given ``q_value``, the expected fraction of false positives is at most that value.
    """
    fdr_df = significance.add_fdr_columns(_compute_contrasts(Study(spark, folder)))
    return fdr_df.select("cluster_id", "t_score", "p_value", "q_value")


def permutation_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-cluster and family-wise p-values for each t-score from 200 permutations of the class labels.

    ``p_value`` makes no assumption about the score distribution, and ``family_p_value`` also corrects for multiple
    testing across all clusters. The permutations are seeded.
    """
    study = Study(spark, folder)
    return significance.permutation_test(
        build_example_blocks(study.labeled, study.catalogue)
    )


def bootstrap_selection_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each cluster ranks in the top 20 across 200 bootstrap resamples of the patients.

    A ``top_share`` near 1 means that a repeat study would likely select the cluster again. The resamples are seeded.
    """
    study = Study(spark, folder)
    return significance.bootstrap_top_share(
        build_example_blocks(study.labeled, study.catalogue), SHORTLIST_SIZE
    )
