"""Normalization and imputation methods that make profiles comparable before scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, arrow_udf, coalesce, expr, when, zip_with

from cohortlab.functions.arrays import bind_once, collect_scattered
from cohortlab.functions.statistics import EPSILON
from cohortlab.operators import kernels
from cohortlab.operators.ranking import moments
from cohortlab.operators.scoring import Rescaling
from cohortlab.runtime import materialize
from cohortlab.sources.matrix import Matrix, parse_numeric_fields


def standardize_within_file(matrix: Matrix) -> Rescaling:
    """Convert values to z-scores per gene and file, across all diagnoses. Values of a constant gene become 0."""

    def z_score(value: Column, stats: Column) -> Column:
        standardized = when(
            stats["std"] >= EPSILON, (value - stats["mean"]) / stats["std"]
        )
        return standardized.when(value.isNotNull(), 0.0)

    return Rescaling(
        _headers_with_gene_stats(matrix),
        zip_with(parse_numeric_fields(), "spreads", z_score),
    )


def impute_mean_within_file(matrix: Matrix) -> Rescaling:
    """Impute missing values with the gene's mean in the same file. Lines with no numeric values stay empty."""

    def impute(values: Column) -> Column:
        imputed = zip_with(
            values, "spreads", lambda value, stats: coalesce(value, stats["mean"])
        )
        return when(array_max(values).isNotNull(), imputed).otherwise(values)

    return Rescaling(
        _headers_with_gene_stats(matrix), bind_once(parse_numeric_fields(), impute)
    )


def _headers_with_gene_stats(matrix: Matrix) -> DataFrame:
    """Add ``spreads``, each field's ``mean`` and ``std``, to the headers. Storing them there avoids shuffling cells."""
    gene_keys = ["source_file", "gene_id"]
    gene_moments = moments(
        matrix.numbers(matrix.patient_lines), gene_keys, "expr_value"
    )
    stats_by_field = collect_scattered(
        "field_no", expr("struct(mean, sqrt(variance) AS std)"), F.max("field_no")
    )
    column_moments = matrix.gene_columns.join(gene_moments.hint("merge"), gene_keys)
    file_stats = column_moments.groupBy("source_file").agg(
        stats_by_field.alias("spreads")
    )
    return materialize(matrix.headers.join(file_stats.hint("merge"), "source_file"))


def percentile_rank_within_line(matrix: Matrix) -> Rescaling:
    """Convert values to percentile ranks within their line, making profiles invariant to offset and scale."""
    return Rescaling(
        matrix.headers,
        arrow_udf(kernels.percentiles, "array<double>")(parse_numeric_fields()),
    )
