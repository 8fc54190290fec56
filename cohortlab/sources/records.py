"""Typed records with at-least-once delivery: assay readings and clinical assessments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from cohortlab.functions.study import Classes
from cohortlab.functions.text import is_finite_sql

READINGS_SCHEMA = (
    "reading_id bigint, patient_id string, diagnosis string, gene_id string, expr_value double, "
    "measured_at timestamp, received_at timestamp"
)
UPDATES_SCHEMA = "update_id bigint, patient_id string, diagnosis string, assessed_at timestamp, received_at timestamp"

# A path to a Parquet table, or a DataFrame.
RecordSource = str | DataFrame


def read_records(spark: SparkSession, source: RecordSource, schema: str) -> DataFrame:
    """Read a Parquet path with the given schema, or return a DataFrame source unchanged."""
    return (
        source
        if isinstance(source, DataFrame)
        else spark.read.schema(schema).parquet(source)
    )


def filter_valid_readings(readings: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``reading_id`` and ``columns`` for deduplicated readings with a patient, a gene and a finite value.

    Rows with the same id are identical, so only the requested columns need to be shuffled.
    """
    valid_readings = readings.where(
        f"patient_id IS NOT NULL AND gene_id IS NOT NULL AND {is_finite_sql('expr_value')}"
    )
    return deduplicate_readings(valid_readings.select("reading_id", *columns))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Drop duplicate readings. Streaming keeps only ids in state; batch hashes whole rows, which avoids a sort."""
    return (
        readings.dropDuplicates(["reading_id"])
        if readings.isStreaming
        else readings.distinct()
    )


def class_readings(readings: DataFrame, classes: Classes = Classes()) -> DataFrame:
    """Return the valid readings for cases and controls, with their ``label``."""
    labeled = readings.withColumn("label", classes.label(col("diagnosis"))).where(
        "label IS NOT NULL"
    )
    return filter_valid_readings(
        labeled, "patient_id", "label", "gene_id", "expr_value"
    )


def update_rejection_reason() -> Column:
    """Return the reason an assessment is rejected, or null if it is valid."""
    return expr("""
        CASE WHEN patient_id IS NULL THEN 'no_patient_id'
             WHEN assessed_at IS NULL THEN 'no_assessment_time'
             WHEN diagnosis IS NULL OR diagnosis = '' THEN 'no_diagnosis' END
        """)


def latest_assessment() -> Column:
    """Aggregate a patient's valid assessments to the latest one, breaking ties by highest ``update_id``."""
    return F.max(struct("assessed_at", "update_id", "diagnosis"))
