"""Streaming jobs over matrix lines. Lines are processed whether they arrive before or after their file's header.

``lines`` is a landing folder for the Parquet files of a line table or, with ``text``, for whole matrix files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortlab.errors import SlotMismatchError, require_integer
from cohortlab.jobs.steps import predict_patients
from cohortlab.models.boosting import Classifier
from cohortlab.operators.ranking import (
    compute_contrasts,
    has_precision_loss,
    rank,
    update_running_moments,
    compute_running_moments,
)
from cohortlab.operators.scoring import build_cluster_sets
from cohortlab.operators.vectors import explode_slot_scores
from cohortlab.runtime import materialize
from cohortlab.sources.catalogue import Catalogue, CatalogueSource
from cohortlab.sources.lines import LINES_SCHEMA, number_lines
from cohortlab.sources.reports import PREDICTIONS_SCHEMA, RANKING_SCHEMA
from cohortlab.sources.store import Store, Table
from cohortlab.streaming.arrival import RECEIVED_TABLES, LineBatch, build_vector_tables
from cohortlab.streaming.sink import StreamingJob, pin_clusters, pin_model, start
from cohortlab.streaming.source import StreamSource, open_stream, open_text_stream

_CELL_SCHEMA = "source_file string, line_no bigint, field_no int, patient_id string, gene_id string"

INGEST_TABLES = RECEIVED_TABLES | {
    "observations": Table(f"{_CELL_SCHEMA}, expr_value double", restated_by="headers"),
    "quarantine": Table(f"{_CELL_SCHEMA}, cell_text string", restated_by="headers"),
}
RANKING_TABLES = build_vector_tables("patient_id string, label int") | {
    "moments": Table(
        "cluster_id string, label int, n bigint, mean double, variance double, magnitude double",
        snapshot=True,
    ),
    "report": Table(RANKING_SCHEMA, snapshot=True),
}
PREDICTION_TABLES = build_vector_tables("patient_id string") | {
    "predictions": Table(PREDICTIONS_SCHEMA, restated_by="revised"),
}


def stream_matrix_ingest(
    spark: SparkSession,
    lines: StreamSource,
    store: str,
    *,
    text: bool = False,
    interval: str | None = None,
) -> StreamingJob:
    """Ingest unlabeled lines, writing numeric cells to ``observations`` and malformed cells to ``quarantine``."""
    output_store = Store(spark, store, INGEST_TABLES)

    def compute_changes(batch_df: DataFrame) -> dict[str, DataFrame]:
        line_batch = LineBatch(output_store, batch_df, labeled=False)
        pending = line_batch.unread()
        return line_batch.rows | {
            "observations": pending.numbers(pending.patient_lines),
            "quarantine": pending.bad_cells(),
        }

    return start_line_stream(
        lines, output_store, compute_changes, text=text, interval=interval
    )


def stream_cluster_ranking(
    spark: SparkSession,
    lines: StreamSource,
    catalogue: CatalogueSource,
    store: str,
    *,
    k: int = 20,
    text: bool = False,
    interval: str | None = None,
) -> StreamingJob:
    """Overwrite the ``report`` of the top ``k`` clusters as labeled lines arrive.

    Only the patients affected by a micro-batch are processed. The moments of their previous scores are retracted from
    the stored moments, and those of their new scores are added. If retracting a very large score loses too much
    precision, the moments are recomputed from the stored vectors.
    """
    require_integer("k", k, 0)
    clusters = Catalogue.read(spark, catalogue)
    output_store = Store(spark, store, RANKING_TABLES)
    gene_sets = build_cluster_sets(clusters)
    blocks = clusters.slot_blocks()
    pin_clusters(output_store, clusters, blocks)
    keys = ["cluster_id", "label"]

    def compute_moments(vectors: DataFrame) -> DataFrame:
        scores = (
            explode_slot_scores(vectors.where(f"block_no = {i}"), slots)
            for i, slots in enumerate(blocks)
        )
        return compute_running_moments(reduce(DataFrame.union, scores), keys)

    def compute_changes(batch_df: DataFrame) -> dict[str, DataFrame]:
        line_batch = LineBatch(output_store, batch_df, labeled=True)
        update = line_batch.revise(gene_sets, blocks)
        retracted = compute_moments(update.before)
        added = compute_moments(update.after)
        moments = materialize(
            update_running_moments(output_store.read("moments"), retracted, added, keys)
        )
        if not moments.where(has_precision_loss()).isEmpty():
            moments = materialize(
                compute_moments(update.read_untouched().union(update.after))
            )
        report = rank(compute_contrasts(moments, ["cluster_id"]), k)
        return line_batch.rows | update.rows | {"moments": moments, "report": report}

    return start_line_stream(
        lines, output_store, compute_changes, text=text, interval=interval
    )


def stream_diagnose_patients(
    spark: SparkSession,
    model: str,
    lines: StreamSource,
    catalogue: CatalogueSource,
    store: str,
    *,
    text: bool = False,
    interval: str | None = None,
) -> StreamingJob:
    """Upsert ``predictions`` from a saved model as unlabeled lines arrive, using all lines received for each patient.

    The store is pinned to the model and clusters of its first run.
    """
    classifier = Classifier.load(spark, model)
    if classifier.slots is None:
        raise SlotMismatchError(
            f"the model in {model} does not record which clusters it was trained on"
        )
    clusters = Catalogue.read(spark, catalogue)
    output_store = Store(spark, store, PREDICTION_TABLES)
    gene_sets = build_cluster_sets(clusters)
    pin_clusters(output_store, clusters, [classifier.slots])
    pin_model(output_store, classifier)

    def compute_changes(batch_df: DataFrame) -> dict[str, DataFrame]:
        line_batch = LineBatch(output_store, batch_df, labeled=False)
        update = line_batch.revise(gene_sets, [classifier.slots])
        return (
            line_batch.rows
            | update.rows
            | {"predictions": predict_patients(classifier, update.after)}
        )

    return start_line_stream(
        lines, output_store, compute_changes, text=text, interval=interval
    )


def start_line_stream(
    lines: StreamSource,
    output_store: Store,
    compute_changes: Callable[[DataFrame], dict[str, DataFrame]],
    *,
    text: bool,
    interval: str | None,
) -> StreamingJob:
    """Start a query that commits the result of ``compute_changes`` for each micro-batch of lines.

    Each micro-batch is materialized to the shared folder, so its source files are read only once.
    """
    if text:
        text_stream = open_text_stream(output_store.spark, lines)
        return start(
            text_stream,
            output_store,
            lambda df: compute_changes(number_lines(materialize(df), lines)),
            interval,
        )
    line_stream = open_stream(output_store.spark, lines, LINES_SCHEMA)
    return start(
        line_stream, output_store, lambda df: compute_changes(materialize(df)), interval
    )
