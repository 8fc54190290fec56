"""Ingestion jobs that convert raw input into typed tables or clean matrix files. Malformed input is quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.filesystem import require_new_paths
from cohortlab.operators import audits, cohorts
from cohortlab.operators.readings import pivot_to_matrix_files
from cohortlab.operators.scoring import score_clusters
from cohortlab.runtime import in_background
from cohortlab.sources.catalogue import Catalogue, CatalogueSource
from cohortlab.sources.lines import LineSource
from cohortlab.sources.matrix import Matrix, MatrixSource
from cohortlab.sources.matrix_files import MatrixFiles
from cohortlab.sources.records import READINGS_SCHEMA, RecordSource, read_records
from cohortlab.sources.store import Store, Table
from cohortlab.sources.training import TrainingFiles

_CELL_LOCATION_SCHEMA = "source_file string, line_no bigint, field_no int"


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ingest_labeled_matrix(
    spark: SparkSession, matrix: MatrixSource, store: str
) -> Store:
    """Load matrix files into a store's long-format ``observations`` table, one row per numeric cell.

    Malformed cells and lines from files without a header go to the ``quarantine`` table. Reloading a file with the
    same name replaces all of its rows in both tables.
    """
    return _ingest_matrix(
        Matrix.read(spark, matrix).audited,
        store,
        "patient_id string, diagnosis string, label int",
    )


def ingest_unlabeled_matrix(
    spark: SparkSession, unlabeled: MatrixSource, store: str
) -> Store:
    """Load matrix files without a diagnosis into a store, in the same way as labeled ones."""
    return _ingest_matrix(
        Matrix.read(spark, unlabeled, labeled=False).audited, store, "patient_id string"
    )


def _ingest_matrix(matrix: Matrix, path: str, patient_schema: str) -> Store:
    tables = {
        "files": Table("source_file string", key=("source_file",)),
        "observations": Table(
            f"{_CELL_LOCATION_SCHEMA}, {patient_schema}, gene_id string, expr_value double",
            restated_by="files",
        ),
        "quarantine": Table(
            f"{_CELL_LOCATION_SCHEMA}, problem string, gene_id string, rejected_text string",
            restated_by="files",
        ),
    }
    bad_cells_df = matrix.bad_cells().selectExpr(
        "source_file",
        "line_no",
        "field_no",
        "'bad_cell' AS problem",
        "gene_id",
        "cell_text AS rejected_text",
    )
    headerless_df = matrix.lines_without_header().selectExpr(
        "source_file", "line_no", "0", "'no_header'", "string(NULL)", "line_text"
    )
    store = Store(matrix.lines.sparkSession, path, tables)
    store.commit(
        "load",
        files=matrix.outline.rows.select("source_file").distinct(),
        observations=matrix.numbers(matrix.patient_lines),
        quarantine=bad_cells_df.union(headerless_df),
    )
    return store


def ingest_catalogue(
    spark: SparkSession, catalogue: CatalogueSource, output: str
) -> DataFrame:
    """Write and return the ``membership`` table. Malformed lines go to ``quarantine``."""
    require_new_paths(spark, output)
    clusters = Catalogue.read(spark, catalogue)
    with in_background(
        spark, lambda: clusters.malformed_lines.write.parquet(f"{output}/quarantine")
    ):
        return _write_table(clusters.membership, f"{output}/membership")


def ingest_training_files(
    spark: SparkSession, training: LineSource, output: str
) -> DataFrame:
    """Write and return the ``vectors`` table. Invalid lines go to ``quarantine``.

    All ``features`` arrays have the same length, with 0 for omitted indices. ``is_listed`` distinguishes those from
    explicit zeros.
    """
    require_new_paths(spark, output)
    examples = TrainingFiles.read(
        spark, training, rejects=f"{output}/quarantine"
    ).examples
    vectors_df = examples.frame.selectExpr(
        "source_file",
        "line_no",
        "label",
        "transform(features, value -> coalesce(value, 0D)) AS features",
        "transform(features, value -> value IS NOT NULL) AS is_listed",
    )
    return _write_table(vectors_df, f"{output}/vectors")


def write_cluster_scores(
    spark: SparkSession, matrix: MatrixSource, catalogue: CatalogueSource, output: str
) -> DataFrame:
    """Write and return a table of per-cluster scores for every case and control."""
    require_new_paths(spark, output)
    scores_df = score_clusters(
        Matrix.read(spark, matrix), Catalogue.read(spark, catalogue), counted=True
    )
    return _write_table(scores_df, output)


def write_matrix_rejects(
    spark: SparkSession, matrix: MatrixSource, unlabeled: MatrixSource, output: str
) -> DataFrame:
    """Write and return a quarantine table of all matrix lines and cells that the data provider needs to fix."""
    require_new_paths(spark, output)
    rejects_df = audits.matrix_rejects(Matrix.read(spark, matrix))
    return _write_table(
        rejects_df.union(
            audits.matrix_rejects(Matrix.read(spark, unlabeled, labeled=False))
        ),
        output,
    )


def fill_missing_diagnosis(
    spark: SparkSession, matrix: MatrixSource, output: str, *, single_file: bool = False
) -> None:
    """Copy matrix files, including those without a header, filling empty diagnoses with NA."""
    require_new_paths(spark, output)
    labeled = Matrix.read(spark, matrix)
    headers_df = labeled.outline.headers.unionByName(
        labeled.outline.files_without_header, allowMissingColumns=True
    )
    MatrixFiles(cohorts.fill_missing_diagnosis(labeled), headers_df).write(
        output, single_file=single_file
    )


def readings_to_matrix(
    spark: SparkSession, readings: RecordSource, output: str
) -> None:
    """Pivot long-format readings into labeled matrix files that the other jobs can read."""
    require_new_paths(spark, output)
    pivot_to_matrix_files(read_records(spark, readings, READINGS_SCHEMA)).write(output)
