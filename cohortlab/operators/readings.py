"""Aggregate and pivot long-format assay readings."""

from __future__ import annotations

import math
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, hll_sketch_agg, lit, xxhash64

from cohortlab.functions.arrays import collect_scattered
from cohortlab.functions.study import MICROSECONDS_PER_DAY, utc_date, utc_month
from cohortlab.functions.text import HEADER_MARKER, is_finite_sql
from cohortlab.joins import build_id_lookup
from cohortlab.runtime import concurrently, iter_id_blocks, materialize
from cohortlab.sources.catalogue import Catalogue
from cohortlab.sources.matrix_files import MatrixFiles
from cohortlab.sources.records import deduplicate_readings, filter_valid_readings

DIAGNOSIS_HEADER = "DIAGNOSIS"
# Target number of fields per file when pivoting readings to a matrix.
FIELDS_PER_FILE = 8_000_000
# A HyperLogLog sketch with 2 ** 14 registers has a standard error below 1%.
SKETCH_BITS = 14


def pivot_to_matrix_files(readings: DataFrame) -> MatrixFiles:
    """Pivot readings to labeled matrix files with one line per patient and diagnosis.

    Each cell is the sum of the patient's readings for that gene. Readings whose ids or diagnosis would break the file
    format are dropped. Lines are hash-partitioned into files, and their order within a file is arbitrary.
    """
    valid_df = filter_valid_readings(
        readings.fillna("", ["diagnosis"]),
        "patient_id",
        "diagnosis",
        "gene_id",
        "expr_value",
    )
    writable_df = valid_df.where(
        f"patient_id NOT IN ('', '{HEADER_MARKER}') AND gene_id != ''"
    )
    writable_df = writable_df.where(
        ~concat("patient_id", "diagnosis", "gene_id").rlike(r"[,\r\n]")
    )
    cells = materialize(
        writable_df.groupBy("patient_id", "diagnosis", "gene_id").agg(
            expr("sum(expr_value) AS total")
        )
    )
    gene_ids, n_lines = concurrently(
        cells.sparkSession,
        lambda: list(chain.from_iterable(iter_id_blocks(cells, "gene_id"))),
        lambda: cells.selectExpr("approx_count_distinct(patient_id)").first()[0],
    )
    n_files = max(1, math.ceil(n_lines * len(gene_ids) / FIELDS_PER_FILE))
    fields = collect_scattered(
        expr("offset + 1"), expr("string(total)"), lit(len(gene_ids))
    )
    lines = (
        cells.join(build_id_lookup(cells, gene_ids, "gene_id", "offset"), "gene_id")
        .groupBy("patient_id", "diagnosis")
        .agg(fields.alias("fields"))
        .selectExpr(
            f"concat('readings_', pmod(xxhash64(patient_id, diagnosis), {n_files}), '.csv') AS source_file",
            "2L AS line_no",
            "concat_ws(',', patient_id, diagnosis, array_join(fields, ',', '')) AS line_text",
        )
    )
    headers = cells.sparkSession.range(n_files).select(
        expr("concat('readings_', id, '.csv') AS source_file"),
        lit(",".join([HEADER_MARKER, DIAGNOSIS_HEADER, *gene_ids])).alias(
            "header_text"
        ),
    )
    return MatrixFiles(lines, headers)


def estimate_patients_per_cluster(
    readings: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Count readings and approximate distinct patients per cluster, by month received and overall (``all``).

    Patients are aggregated into HyperLogLog sketches per gene and month before the catalogue join, so a hot gene does
    not skew the join.
    """
    valid_df = filter_valid_readings(
        readings,
        xxhash64("patient_id").alias("patient"),
        "gene_id",
        utc_month("received_at").alias("month"),
    )
    sketches = valid_df.groupBy("gene_id", "month").agg(
        expr("count(*) AS n_readings"),
        hll_sketch_agg("patient", SKETCH_BITS).alias("patients"),
    )
    return (
        sketches.join(catalogue.membership, "gene_id")
        .withColumn("received_month", expr("explode(array(month, 'all'))"))
        .groupBy("cluster_id", "received_month")
        .agg(
            expr("sum(n_readings) AS n_readings"),
            expr("hll_sketch_estimate(hll_union_agg(patients)) AS n_patients"),
        )
    )


def compute_daily_gene_quality(readings: DataFrame) -> DataFrame:
    """Compute the total, failed and late reading counts and the mean value per UTC measurement date and gene.

    A reading is late if it arrived more than a day after measurement. Supports batch and streaming DataFrames.
    """
    dated_df = readings.where("gene_id IS NOT NULL AND measured_at IS NOT NULL").select(
        "reading_id",
        utc_date("measured_at").alias("measured_on"),
        "gene_id",
        expr(f"if({is_finite_sql('expr_value')}, expr_value, NULL) AS finite_value"),
        expr(
            f"unix_micros(received_at) - unix_micros(measured_at) > {MICROSECONDS_PER_DAY} AS is_late"
        ),
    )
    by_day_and_gene = deduplicate_readings(dated_df).groupBy("measured_on", "gene_id")
    return by_day_and_gene.agg(
        expr("count(*) AS n_readings"),
        expr("count_if(finite_value IS NULL) AS n_failed"),
        expr("count_if(is_late) AS n_late"),
        expr("avg(finite_value) AS value_mean"),
    )
