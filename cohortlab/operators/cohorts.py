"""Cohort extraction, missing diagnosis handling, cohort summaries and duplicate patient detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, regexp_replace

from cohortlab.functions.study import CASE, CONTROL, MISSING_DIAGNOSIS
from cohortlab.functions.text import drop_second_field
from cohortlab.sources.matrix import Matrix
from cohortlab.sources.matrix_files import MatrixFiles


def extract_cohort_files(
    matrix: Matrix, label: int, *, keep_diagnosis: bool
) -> MatrixFiles:
    """Filter each file with a header to the patient lines of one class, optionally dropping the diagnosis field."""
    files = MatrixFiles(
        matrix.readable(matrix.patient_lines.where(col("label") == label)),
        matrix.headers,
    )
    if keep_diagnosis:
        return files
    return MatrixFiles(
        files.lines.withColumn("line_text", drop_second_field("line_text")),
        files.headers.withColumn("header_text", drop_second_field("header_text")),
    )


def _diagnosis_or_na() -> Column:
    return expr(f"if(diagnosis = '', '{MISSING_DIAGNOSIS}', diagnosis) AS diagnosis")


def fill_missing_diagnosis(matrix: Matrix) -> DataFrame:
    """Return all patient lines, filling an empty or absent diagnosis (field 2) with NA."""
    filled_text = regexp_replace(
        "line_text", r"\A([^,]*+),?+(?=,|\z)", f"$1,{MISSING_DIAGNOSIS}"
    )
    return matrix.patient_lines.select(
        "source_file",
        "line_no",
        "patient_id",
        _diagnosis_or_na(),
        expr("diagnosis = '' AS was_filled"),
        filled_text.alias("line_text"),
    )


def census(matrix: Matrix) -> DataFrame:
    """Count lines, patients and files per site and diagnosis, including the label derived from the diagnosis."""
    lines = matrix.patient_lines.select(
        expr("coalesce(site, 'unknown') AS site"),
        _diagnosis_or_na(),
        "label",
        "patient_id",
        "source_file",
    )
    return lines.groupBy("site", "diagnosis", "label").agg(
        expr("count(*) AS n_lines"),
        expr("count(DISTINCT patient_id) AS n_patients"),
        expr("count(DISTINCT source_file) AS n_files"),
    )


def find_duplicate_patients(labeled: Matrix, unlabeled: Matrix) -> DataFrame:
    """Return patients with multiple lines, with line counts per table and class and the number of exact duplicates.

    Lines are compared by SHA-256 digest to avoid shuffling the full text.
    """
    digest_expr = "unhex(sha2(line_text, 256)) AS digest"
    lines = labeled.patient_lines.selectExpr(
        "patient_id", "true AS is_labeled", "label", digest_expr
    ).union(
        unlabeled.patient_lines.selectExpr(
            "patient_id", "false", "int(NULL)", digest_expr
        )
    )
    digest_counts = lines.groupBy("patient_id", "is_labeled", "label", "digest").agg(
        expr("count(*) AS n")
    )
    patient_counts = digest_counts.groupBy("patient_id").agg(
        expr("sum(if(is_labeled, n, 0)) AS n_labeled"),
        expr("sum(if(is_labeled, 0, n)) AS n_unlabeled"),
        expr(f"sum(if(label = {CASE}, n, 0)) AS n_case"),
        expr(f"sum(if(label = {CONTROL}, n, 0)) AS n_control"),
        expr("sum(n - 1) AS n_copies"),
    )
    return patient_counts.where("n_labeled + n_unlabeled > 1").selectExpr(
        "*",
        "n_case > 0 AND n_control > 0 AS in_both_classes",
        "n_labeled > 0 AND n_unlabeled > 0 AS in_both_tables",
    )
