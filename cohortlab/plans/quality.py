"""Data quality checks to run on a study before relying on its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.jobs import loading
from cohortlab.operators import audits, cohorts, distributions, readings, strata
from cohortlab.operators.scoring import Scorer, build_cluster_sets
from cohortlab.runtime import materialize
from cohortlab.sources.study import Study
from cohortlab.sources.training import parse_training_lines


def audit_matrix_files(spark: SparkSession, folder: str) -> DataFrame:
    """Count the headers, ragged lines, and missing or unparseable cells in each matrix file.

    Returns one row per matrix ``kind`` and ``source_file``.
    """
    study = Study(spark, folder)
    return audits.audit_matrix_files(study.labeled).union(
        audits.audit_matrix_files(study.unlabeled)
    )


def matrix_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the quarantine table of unparseable matrix lines and cells, with their location and reason.

    ``problem`` is ``bad_cell`` for a rejected cell. Rejected lines have ``field_no`` 0 and one of ``no_patient_id``,
    ``other_header``, ``no_header``, ``short`` or ``long``.
    """
    study = Study(spark, folder)
    return loading.write_matrix_rejects(
        spark, study.labeled, study.unlabeled, study.output("quarantine")
    )


def audit_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each catalogue line can be scored and how many of its genes were measured.

    ``status`` is the first match among ``malformed``, ``other_organism``, ``no_genes``, ``unmeasured`` and ``ok``.
    """
    study = Study(spark, folder)
    return audits.audit_catalogue(study.catalogue, study.labeled)


def audit_training_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report each training file's invalid lines, class balance, and short vectors whose features may be misaligned.

    ``n_narrow`` counts lines that end before the maximum feature index across all files, and ``n_gapped`` counts lines
    that skip an index.
    """
    return audits.audit_training_files(
        parse_training_lines(Study(spark, folder).table("training_lines"))
    )


def cohort_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines and patients by site and diagnosis, showing who is assigned to each class and who is excluded.

    ``label`` is null for a diagnosis in neither class. A missing site is reported as ``unknown`` and a missing
    diagnosis as ``NA``.
    """
    return cohorts.census(Study(spark, folder).labeled)


def repeated_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Find patients that appear on multiple lines.

    Duplicates can cause summed scores, conflicting labels, or overlap between training and prediction data. Returns
    one row per duplicated patient. ``n_copies`` counts the lines that are exact duplicates of another.
    """
    study = Study(spark, folder)
    return cohorts.find_duplicate_patients(study.labeled, study.unlabeled)


def gene_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report the missing cell count and value range of each gene.

    Returns one row per gene in any labeled header. A gene with many missing values makes its clusters' scores
    unreliable.
    """
    return audits.audit_genes(Study(spark, folder).labeled)


def outlier_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Find profiles whose mean expression is an outlier within their file.

    Outliers inflate the variance of every cluster. Returns one row per line whose absolute ``robust_z`` exceeds 3.5.
    """
    study = Study(spark, folder)
    return audits.find_outlier_profiles(
        audits.compute_line_means(study.labeled).union(
            audits.compute_line_means(study.unlabeled)
        )
    )


def cluster_file_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the between-file fraction of each cluster's variance to detect batch effects.

    Returns one row per cluster. Prefer ``batch_adjusted_ranking`` when ``file_share`` is high.
    """
    study = Study(spark, folder)
    return strata.compute_file_effects(study.labeled, study.catalogue)


def selection_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each unlabeled file's gene coverage of the clusters in the main selection.

    Returns one row per file and cluster, counting the lines that measure all, some or none of the cluster's genes.
    Partial sums and missing scores distort predictions.
    """
    study = Study(spark, folder)
    return audits.selection_coverage(
        study.unlabeled, study.catalogue, study.catalogue.slots(study.selection())
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift between training and unlabeled patients for each feature in the main selection.

    Returns one row per cluster. ``ks_distance`` ranges from 0 for identical distributions to 1 for disjoint ones.
    """
    study = Study(spark, folder)
    selected_df = materialize(study.catalogue.selected(study.selection()))
    cluster_sets = build_cluster_sets(study.catalogue).among(selected_df)
    return distributions.feature_drift(
        selected_df,
        Scorer(study.labeled, cluster_sets).scores(),
        Scorer(study.unlabeled, cluster_sets).scores(),
    )


def distinct_patients_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct patient count per cluster in the sparse assay, by month and overall.

    Returns one row per cluster and ``received_month``, with ``all`` for the overall total. ``n_readings`` is exact;
    ``n_patients`` is accurate to about 1%.
    """
    study = Study(spark, folder)
    return readings.estimate_patients_per_cluster(
        study.table("gene_readings"), study.catalogue
    )
