"""Streaming jobs over assay readings. Spark's state store deduplicates redeliveries, however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.readings import compute_daily_gene_quality
from cohortlab.operators.scoring import build_cluster_sets, score_readings
from cohortlab.runtime import materialize
from cohortlab.sources.catalogue import Catalogue, CatalogueSource
from cohortlab.sources.records import READINGS_SCHEMA, class_readings
from cohortlab.sources.store import Store, Table
from cohortlab.streaming.sink import StreamingJob, pin_clusters, start
from cohortlab.streaming.source import StreamSource, open_stream

READING_SCORE_TABLES = {
    "scores": Table(
        "patient_id string, label int, cluster_id string, score double, n_values bigint",
        key=("patient_id", "label", "cluster_id"),
        additive=True,
    ),
}
DAILY_QUALITY_TABLES = {
    "days": Table(
        "measured_on date, gene_id string, n_readings bigint, n_failed bigint, n_late bigint, value_mean double",
        key=("measured_on", "gene_id"),
    ),
}


def stream_cluster_scores(
    spark: SparkSession,
    readings: StreamSource,
    catalogue: CatalogueSource,
    store: str,
    *,
    interval: str | None = None,
) -> StreamingJob:
    """Upsert each patient's changed cluster ``scores`` as readings arrive.

    Each micro-batch's sums are inserted or added to the stored scores, so the scores are not duplicated in Spark state.
    """
    readings_stream = class_readings(open_stream(spark, readings, READINGS_SCHEMA))
    clusters = Catalogue.read(spark, catalogue)
    output_store = Store(spark, store, READING_SCORE_TABLES)
    gene_sets = build_cluster_sets(clusters)
    pin_clusters(output_store, clusters)

    def compute_changes(batch_df: DataFrame) -> dict[str, DataFrame]:
        new_readings = materialize(batch_df)
        return {"scores": score_readings(new_readings, gene_sets, new_readings.count())}

    return start(readings_stream, output_store, compute_changes, interval)


def stream_daily_gene_quality(
    spark: SparkSession,
    readings: StreamSource,
    store: str,
    *,
    interval: str | None = None,
) -> StreamingJob:
    """Upsert the changed rows of ``days``, one per gene and measurement date, as readings arrive."""
    daily_quality = compute_daily_gene_quality(
        open_stream(spark, readings, READINGS_SCHEMA)
    )
    return start(
        daily_quality,
        Store(spark, store, DAILY_QUALITY_TABLES),
        lambda df: {"days": df},
        interval,
    )
