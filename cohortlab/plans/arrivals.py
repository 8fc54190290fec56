"""Incrementally maintained tables, returned in their final state after processing the study's entire backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.jobs import merging, workflows
from cohortlab.operators.scoring import build_cluster_sets
from cohortlab.operators.strata import rerank_after_updates
from cohortlab.plans.empty import empty_on_insufficient_data
from cohortlab.plans.ranking import REPORT_SIZE, SHORTLIST_SIZE
from cohortlab.sources.reports import PREDICTIONS_SCHEMA
from cohortlab.sources.study import Study
from cohortlab.streaming import matrices, parts, readings

# Number of batches a backlog is split into. Batches are merged oldest first.
DELIVERIES = 3


def upsert_patient_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the labeled files in batches and return the current profile of each patient.

    The most recently received line replaces the entire profile. ``n_numbers`` and ``value_total`` are the count and
    sum of its stored gene values.
    """
    study = Study(spark, folder)
    for batch in merging.split_files_by_arrival(study.labeled.lines, DELIVERIES):
        profiles = merging.merge_profiles(spark, batch, study.output("store"))
    return profiles.select(
        "patient_id", "diagnosis", "source_file", "line_no", "n_numbers", "value_total"
    )


def merge_diagnosis_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the clinical assessments in batches and return each patient's current diagnosis.

    The latest assessment by event time takes precedence, regardless of arrival order. Patients with no assessment keep
    their ``file_diagnosis``.
    """
    study = Study(spark, folder)
    registry = merging.DiagnosisRegistry(spark, study.output("store"))
    registry.add_patients(study.labeled)
    for batch in merging.split_by_arrival(study.table("diagnosis_updates"), DELIVERIES):
        registry.merge(batch)
    return registry.current()


def rerank_after_diagnosis_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 200 clusters under the patients' current diagnoses, along with their ranks before the updates.

    An assessment can move a patient into, out of or between the classes.
    """
    study = Study(spark, folder)
    updates = study.table("diagnosis_updates")
    return rerank_after_updates(
        study.labeled, build_cluster_sets(study.catalogue), updates, REPORT_SIZE
    )


def refresh_scores_for_revised_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes that migrate the stored scores to the revised catalogue.

    One row per patient, class and cluster whose genes changed, with the ``old_score`` and the ``new_score``.
    """
    study = Study(spark, folder)
    store_path = study.output("store")
    merging.apply_catalogue_release(spark, study.labeled, study.catalogue, store_path)
    return merging.apply_catalogue_release(
        spark, study.labeled, study.table("revised_cluster_lines"), store_path
    )


def monthly_ranking_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored month-end snapshots of the top 20 clusters.

    One row per ``as_of_month`` (UTC) and cluster. The history shows when the ranking stabilized.
    """
    study = Study(spark, folder)
    inputs = (study.labeled, study.catalogue)
    return merging.extend_ranking_history(
        spark, *inputs, study.output("store"), k=SHORTLIST_SIZE
    )


def stream_matrix_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the unlabeled lines and return the long-format observations table.

    One row per numeric cell, even if its file's header arrived later. Invalid cells are quarantined.
    """
    study = Study(spark, folder)
    job = matrices.stream_matrix_ingest(
        spark, study.path("unlabeled_lines"), study.output("store")
    )
    return job.wait().read("observations")


def stream_part_file_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the matrix part files and return the ingestion ledger.

    One row per file, with counts of patient lines, numeric cells, distinct genes and invalid cells. ``header_file`` is
    the file containing the folder's header, and is null until that header arrives.
    """
    study = Study(spark, folder)
    job = parts.stream_part_files(
        spark, study.path("labeled_part_lines"), study.output("store")
    )
    return job.wait().read("ledger").drop("gene_ids")


def stream_cluster_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the labeled lines and return the report of the top 20 clusters.

    The rows are like those of ``rank_clusters`` and do not depend on micro-batch boundaries.
    """
    study = Study(spark, folder)
    lines_path = study.path("labeled_lines")
    job = matrices.stream_cluster_ranking(
        spark, lines_path, study.catalogue, study.output("store"), k=SHORTLIST_SIZE
    )
    return job.wait().read("report")


@empty_on_insufficient_data(PREDICTIONS_SCHEMA)
def stream_diagnose_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model on the main selection, then stream the unlabeled lines and return its predictions.

    The output matches ``diagnose_patients``: a prediction is updated whenever more lines arrive for that patient.
    """
    study = Study(spark, folder)
    model_path = study.output("model")
    catalogue = study.catalogue
    workflows.train_on_selection(
        spark, study.labeled, catalogue, study.selection(), model_path
    )
    lines_path = study.path("unlabeled_lines")
    job = matrices.stream_diagnose_patients(
        spark, model_path, lines_path, catalogue, study.output("store")
    )
    return job.wait().read("predictions")


def stream_cluster_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings and return each assay patient's cluster scores.

    One row per patient, class and cluster. Late readings are never dropped, and redelivered readings are deduplicated.
    """
    study = Study(spark, folder)
    readings_path = study.path("gene_readings")
    job = readings.stream_cluster_scores(
        spark, readings_path, study.catalogue, study.output("store")
    )
    return job.wait().read("scores")


def stream_daily_gene_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings and return the failed count, late count and mean expression level per gene and day.

    Readings are grouped by UTC measurement date. A reading counts as failed if it has no finite value, and as late if
    it arrives more than 24 hours after measurement.
    """
    study = Study(spark, folder)
    job = readings.stream_daily_gene_quality(
        spark, study.path("gene_readings"), study.output("store")
    )
    return job.wait().read("days")
