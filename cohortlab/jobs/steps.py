"""The six pipeline steps from expression matrices to diagnoses, each runnable as a standalone job.

Inputs are line sources: text files, directories or globs of text files, Parquet line tables or DataFrames. The
optional ``rejects`` argument is the output path for a Parquet table of all lines and cells that failed to parse.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from cohortlab.errors import NotEnoughData, require_integer
from cohortlab.filesystem import require_new_paths
from cohortlab.functions.study import CASE, CONTROL
from cohortlab.jobs.problems import report_files_without_header, report_data_issues
from cohortlab.models.boosting import Classifier
from cohortlab.models.validation import Validation, held_out_predictions, with_folds
from cohortlab.operators.cohorts import extract_cohort_files
from cohortlab.operators.ranking import filter_above_threshold, rank
from cohortlab.operators.scoring import compute_cluster_t_scores
from cohortlab.operators.vectors import build_vectors, vector_summary_columns
from cohortlab.runtime import concurrently, materialize
from cohortlab.sources.catalogue import Catalogue, CatalogueSource
from cohortlab.sources.lines import FolderSource, LineSource, read_folders, read_lines
from cohortlab.sources.matrix import Matrix, MatrixSource
from cohortlab.sources.reports import write_predictions, write_ranking
from cohortlab.sources.training import TrainingFiles, read_slots, write_training_file

NOTHING_TO_RANK = "no cluster has a t-score: each one lacks scores in a class, or its scores do not vary"


def rank_clusters(
    spark: SparkSession,
    matrix: MatrixSource,
    catalogue: CatalogueSource,
    k: int,
    output: str,
    *,
    threshold: float | None = None,
    timed: bool = False,
    rejects: str | None = None,
) -> DataFrame:
    """Write a report of the ``k`` clusters that best separate cases from controls, and return the ranking.

    If ``threshold`` is set, only clusters whose absolute t-score exceeds it are kept. The report is a single file; if
    ``timed``, its first line is the ranking time in seconds. Raises ``NotEnoughData`` without writing a
    report if no cluster has a t-score.
    """
    require_integer("k", k, 0)
    require_new_paths(spark, output, rejects)
    start_time = time.monotonic()
    labeled = Matrix.read(spark, matrix).audited
    with report_data_issues(labeled, rejects):
        top_k = materialize(
            rank(
                compute_cluster_t_scores(labeled, Catalogue.read(spark, catalogue)),
                max(k, 1),
            )
        )
        elapsed_seconds = time.monotonic() - start_time
    if top_k.isEmpty():
        raise NotEnoughData(NOTHING_TO_RANK)
    ranking = (
        top_k if threshold is None else filter_above_threshold(top_k, threshold)
    ).where(f"rank_no <= {k}")
    write_ranking(ranking, output, elapsed_seconds if timed else None)
    return ranking


def rank_matrix_folders(
    spark: SparkSession,
    folders: FolderSource,
    catalogue: CatalogueSource,
    k: int,
    output: str,
    *,
    rejects: str | None = None,
) -> DataFrame:
    """Run ``rank_clusters`` on matrices that are each stored as a folder of part files sharing one header.

    Each folder uses its first header line, ordered by file name and line number. Data issues are reported per folder,
    with lines numbered consecutively across its part files.
    """
    return rank_clusters(
        spark, read_folders(spark, folders), catalogue, k, output, rejects=rejects
    )


def build_training_set(
    spark: SparkSession,
    matrix: MatrixSource,
    catalogue: CatalogueSource,
    selection: LineSource,
    output: str,
    *,
    single_file: bool = False,
    rejects: str | None = None,
) -> DataFrame:
    """Write one LibSVM line per case or control, with one feature per selected cluster, and return the vectors.

    A ranking report can be used as the selection. The feature slots are saved alongside the training file and
    propagated to the model.
    """
    require_new_paths(spark, output, rejects)
    labeled = Matrix.read(spark, matrix).audited
    clusters = Catalogue.read(spark, catalogue)
    with report_data_issues(labeled, rejects):
        slots = clusters.slots(read_lines(spark, selection))
        vectors = materialize(build_vectors(labeled, clusters, slots))
        write_training_file(vectors, slots, output, single_file=single_file)
    return vectors


def train_model(
    spark: SparkSession,
    training: LineSource,
    n_trees: int,
    output: str,
    *,
    rejects: str | None = None,
) -> TrainingFiles:
    """Fit the classifier on all valid lines of the training files, save it, and return the parsed files."""
    require_integer("the number of trees", n_trees, 1)
    require_new_paths(spark, output, rejects)
    training_files = TrainingFiles.read(spark, training, rejects)
    if not training_files.width:
        raise NotEnoughData("no valid training line has a feature")
    Classifier.train(
        training_files.examples, n_trees, read_slots(spark, training)
    ).save(spark, output)
    return training_files


def diagnose_patients(
    spark: SparkSession,
    model: str,
    unlabeled: MatrixSource,
    catalogue: CatalogueSource,
    selection: LineSource,
    output: str,
    *,
    single_file: bool = False,
    rejects: str | None = None,
) -> DataFrame:
    """Apply a saved model to unlabeled matrices, write ``patient id,prediction`` lines, and return the predictions.

    Raises if the selection's feature slots do not match the model's. Patients with no scores get no prediction.
    """
    require_new_paths(spark, output, rejects)
    patients = Matrix.read(spark, unlabeled, labeled=False).audited
    clusters = Catalogue.read(spark, catalogue)
    classifier, slots = concurrently(
        spark,
        lambda: Classifier.load(spark, model),
        lambda: clusters.slots(read_lines(spark, selection)),
    )
    classifier.require_slots(slots)
    with report_data_issues(patients, rejects):
        predictions = materialize(
            predict_patients(classifier, build_vectors(patients, clusters, slots))
        )
        write_predictions(predictions, output, single_file=single_file)
    return predictions


def predict_patients(classifier: Classifier, vectors: DataFrame) -> DataFrame:
    """Return each patient's ``prediction`` with the feature summary columns ``scored_slots`` and ``score_total``."""
    return classifier.predict(vectors).select(
        "patient_id", *vector_summary_columns(), "prediction"
    )


def cross_validate_model(
    spark: SparkSession,
    training: LineSource,
    n_folds: int,
    n_trees: int,
    *,
    rejects: str | None = None,
) -> Validation:
    """Estimate the classifier's accuracy by k-fold cross-validation on the training files.

    If the features were selected on the same patients, the estimate is optimistic; see ``nested_cross_validation``.
    """
    require_integer("the number of folds", n_folds, 2)
    require_integer("the number of trees", n_trees, 1)
    require_new_paths(spark, rejects)
    examples = with_folds(
        TrainingFiles.read(spark, training, rejects).examples, "line_text", n_folds
    )
    return Validation.report(held_out_predictions(examples, n_folds, n_trees))


def export_cohorts(
    spark: SparkSession,
    matrix: MatrixSource,
    case_output: str,
    control_output: str,
    *,
    keep_diagnosis: bool = False,
    single_file: bool = False,
) -> None:
    """Split each labeled matrix into a case file and a control file, both starting with the original header.

    Without the diagnosis, the files can be passed to ``diagnose_patients`` as a sanity check; with it, they can be
    ranked like the input. Each is written as a folder of part files unless ``single_file`` is set.
    """
    require_new_paths(spark, case_output, control_output)
    labeled = Matrix.read(spark, matrix)

    def export_cohort(label: int, output: str) -> None:
        extract_cohort_files(labeled, label, keep_diagnosis=keep_diagnosis).write(
            output, single_file=single_file
        )

    concurrently(
        spark,
        lambda: export_cohort(CASE, case_output),
        lambda: export_cohort(CONTROL, control_output),
        lambda: report_files_without_header(labeled),
    )


def assemble_cohort_files(
    spark: SparkSession, folders: FolderSource, case_output: str, control_output: str
) -> None:
    """Merge each folder of part files into exactly one case file and one control file, dropping the diagnosis."""
    export_cohorts(
        spark,
        read_folders(spark, folders),
        case_output,
        control_output,
        single_file=True,
    )
