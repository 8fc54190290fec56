"""Queries that convert raw input files into tables, feature vectors and export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.arrays import fill_nulls_with_zero
from cohortlab.functions.study import DEFAULT_FOLDS, assign_fold
from cohortlab.functions.text import is_header_line
from cohortlab.jobs import loading, steps
from cohortlab.models.validation import build_training_splits
from cohortlab.operators import cohorts
from cohortlab.operators.vectors import (
    explode_slot_scores,
    explode_features,
    build_vectors_per_selection,
)
from cohortlab.runtime import map_concurrently
from cohortlab.sources.matrix import Matrix
from cohortlab.sources.matrix_files import read_written_matrix
from cohortlab.sources.study import Study
from cohortlab.sources.training import parse_training_lines, read_slots


def ingest_labeled_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labeled matrices into a long-format table with one row per numeric cell.

    Each row holds the source file, line and field, the patient with their diagnosis and ``label``, the ``gene_id`` and
    the ``expr_value``. Invalid cells and lines from files without a header are quarantined.
    """
    study = Study(spark, folder)
    return loading.ingest_labeled_matrix(
        spark, study.labeled, study.output("store")
    ).read("observations")


def ingest_unlabeled_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Load the unlabeled matrices into a long-format table with one row per numeric cell."""
    study = Study(spark, folder)
    return loading.ingest_unlabeled_matrix(
        spark, study.unlabeled, study.output("store")
    ).read("observations")


def matrix_gene_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Map field positions to genes for every matrix file, using each file's own header."""
    study = Study(spark, folder)
    labeled_columns = study.labeled.gene_columns.selectExpr("'labeled' AS kind", "*")
    return labeled_columns.union(
        study.unlabeled.gene_columns.selectExpr("'unlabeled'", "*")
    )


def cluster_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalogue into a cluster membership table.

    One row per ``cluster_id`` and ``gene_id``, with the number of times the gene is listed. Malformed lines are
    quarantined.
    """
    study = Study(spark, folder)
    return loading.ingest_catalogue(spark, study.catalogue, study.output("catalogue"))


def selected_cluster_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each selection file into numbered feature slots with their gene lists.

    One row per ``selection_file`` and selected cluster. ``slot`` is 1-based in cluster order, and ``genes`` holds the
    cluster's genes as listed in the catalogue.
    """
    study = Study(spark, folder)
    slots = study.catalogue.numbered_slots(study.table("selection_lines"))
    return slots.join(study.catalogue.gene_lists(), "cluster_id").selectExpr(
        "selection_file",
        "cluster_id",
        "slot",
        "array_join(genes, ';') AS genes",
        "size(genes) AS n_genes",
    )


def cluster_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the table of cluster scores for all cases and controls.

    One row per patient, class and cluster in which the patient has a numeric value; ``n_values`` counts the values
    summed into ``score``.
    """
    study = Study(spark, folder)
    return loading.write_cluster_scores(
        spark, study.labeled, study.catalogue, study.output("scores")
    )


def build_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training file for the main selection and return one row per example and slot.

    An example is a patient and class with a score in at least one slot. Missing scores are filled with 0.
    """
    study = Study(spark, folder)
    output_path = study.output("training")
    vectors = steps.build_training_set(
        spark, study.labeled, study.catalogue, study.selection(), output_path
    )
    slot_scores = explode_slot_scores(
        vectors.withColumn("features", fill_nulls_with_zero("features")),
        read_slots(spark, output_path),
    )
    return slot_scores.selectExpr(
        "patient_id", "label", "offset + 1 AS slot", "cluster_id", "score"
    )


def unlabeled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature vectors of the unlabeled patients for all selection files.

    One row per ``selection_file``, patient and slot. ``is_filled`` distinguishes an imputed 0 from a measured 0.
    """
    study = Study(spark, folder)
    return build_vectors_per_selection(
        study.unlabeled, study.catalogue, study.table("selection_lines")
    )


def ingest_training_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the training files as equal-length vectors and return one row per example and feature.

    An index omitted from a line gets the value 0 and ``is_listed`` false. Invalid lines are quarantined.
    """
    study = Study(spark, folder)
    vectors = loading.ingest_training_files(
        spark, study.table("training_lines"), study.output("training")
    )
    return explode_features(vectors).selectExpr(
        "source_file",
        "line_no",
        "offset + 1 AS feature_no",
        "label",
        "score AS feature_value",
        "is_listed[offset] AS is_listed",
    )


def assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each training example to a fold and flag whether each of the three cross-validation splits holds it out.

    One row per valid line and split (``round_no``). The fold is a hash of the line's text, so duplicates share a fold
    and every line is ``held_out`` exactly once.
    """
    valid_lines = parse_training_lines(
        Study(spark, folder).table("training_lines")
    ).where("status = 'valid'")
    splits = build_training_splits(
        valid_lines.withColumn("fold", assign_fold("line_text")), DEFAULT_FOLDS
    )
    return splits.select(
        "source_file", "line_no", "round_no", "label", "fold", "held_out"
    )


def fill_missing_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Return all labeled patient lines with empty diagnoses replaced by NA.

    ``line_text`` is the cleaned line, and ``was_filled`` marks the lines that changed.
    """
    return cohorts.fill_missing_diagnosis(Study(spark, folder).labeled)


def _round_trip_cohorts(study: Study, *, numbered: bool = False) -> DataFrame:
    def read_cohort(cohort: str) -> DataFrame:
        lines = read_written_matrix(
            study.spark, study.output(cohort), numbered=numbered
        )
        return lines.selectExpr(f"'{cohort}' AS cohort", "*")

    return DataFrame.union(
        *map_concurrently(study.spark, read_cohort, ("case", "control"))
    )


def _export_cohorts(study: Study, *, keep_diagnosis: bool) -> DataFrame:
    output_paths = study.output("case"), study.output("control")
    steps.export_cohorts(
        study.spark, study.labeled, *output_paths, keep_diagnosis=keep_diagnosis
    )
    return _round_trip_cohorts(study).select(
        "cohort", "source_file", is_header_line().alias("is_header"), "line_text"
    )


def export_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Export the case and control files without the diagnosis column and return their lines.

    One row per written line, with its ``cohort`` and input file. The files can be diagnosed as unlabeled input, as a
    sanity check.
    """
    return _export_cohorts(Study(spark, folder), keep_diagnosis=False)


def export_cohorts_with_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Export the case and control files with the diagnosis column and return their lines.

    One row per written line, with its ``cohort`` and input file. The files produce the same ranking as their input.
    """
    return _export_cohorts(Study(spark, folder), keep_diagnosis=True)


def assemble_cohort_files(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each folder of part files into one case file and one control file and return their lines.

    One row per written line, with its input ``folder``, its ``cohort`` and its ``line_no`` in the file.
    """
    study = Study(spark, folder)
    steps.assemble_cohort_files(
        spark,
        study.table("labeled_part_lines"),
        study.output("case"),
        study.output("control"),
    )
    return _round_trip_cohorts(study, numbered=True).selectExpr(
        "source_file AS folder", "cohort", "line_no", "line_text"
    )


def readings_to_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the long-format readings into matrix files and return the cells read back from those files.

    One row per patient, diagnosis and gene. Each cell is the sum of that gene's readings, and gene columns are sorted
    lexicographically.
    """
    study = Study(spark, folder)
    loading.readings_to_matrix(
        spark, study.table("gene_readings"), study.output("matrix")
    )
    matrix = Matrix.read(spark, study.output("matrix"))
    return matrix.numbers(matrix.patient_lines).select(
        "patient_id", "diagnosis", "gene_id", "field_no", "expr_value"
    )
