"""Pre-run data quality checks: input profiling, rejected records and outlier detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, explode, expr, lit, sqrt, when

from cohortlab.functions.arrays import nested_literal
from cohortlab.functions.statistics import EPSILON, mean, population_variance
from cohortlab.functions.study import CASE
from cohortlab.functions.text import count_fields, is_header_line
from cohortlab.joins import join_lookup
from cohortlab.operators.distributions import exact_medians
from cohortlab.operators.scoring import Scorer, build_single_gene_sets
from cohortlab.runtime import materialize
from cohortlab.sources.catalogue import Catalogue, Slots
from cohortlab.sources.matrix import Matrix

# The factor makes the median absolute deviation comparable to a standard deviation. The limit is the conventional
# outlier threshold for the resulting modified z-score (Iglewicz and Hoaglin, 1993).
ROBUST_Z_FACTOR = 0.6745
ROBUST_Z_LIMIT = 3.5


def _cell_counts() -> list[Column]:
    return [
        expr("count(expr_value) AS n_numbers"),
        expr("count_if(cell_text = '') AS n_empty"),
        expr("count_if(cell_text != '' AND expr_value IS NULL) AS n_bad"),
    ]


def audit_matrix_files(matrix: Matrix) -> DataFrame:
    """Count lines, headers, genes, ragged lines, and numeric, empty and unparseable cells per file."""
    gene_counts = matrix.headers.selectExpr(
        "source_file", "size(array_distinct(array_compact(genes))) AS n_genes"
    )
    ragged_counts = _find_invalid_lines(matrix).selectExpr(
        "source_file",
        "int(problem = 'short') AS n_short",
        "int(problem = 'long') AS n_long",
    )
    cell_counts = (
        matrix.cells(matrix.patient_lines).groupBy("source_file").agg(*_cell_counts())
    )
    counts = matrix.outline.files
    for extra_counts in (gene_counts, ragged_counts, cell_counts):
        counts = counts.unionByName(extra_counts, allowMissingColumns=True)
    sum_aggs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts.columns[1:]
    ]
    return (
        counts.groupBy("source_file")
        .agg(*sum_aggs)
        .select(lit(matrix.kind).alias("kind"), "*")
    )


def matrix_rejects(matrix: Matrix) -> DataFrame:
    """Return all malformed lines and unparseable cells. Line-level errors have ``field_no`` 0."""
    line_rejects = _find_invalid_lines(matrix).selectExpr(
        "source_file", "line_no", "0 AS field_no", "problem"
    )
    cell_rejects = matrix.bad_cells().selectExpr(
        "source_file",
        "line_no",
        "field_no",
        "'bad_cell' AS problem",
        "gene_id",
        "cell_text",
    )
    return line_rejects.unionByName(cell_rejects, allowMissingColumns=True).select(
        lit(matrix.kind).alias("kind"), "*"
    )


def _find_invalid_lines(matrix: Matrix) -> DataFrame:
    """Return lines with a line-level ``problem``. Only line metadata is joined to the header, not the full text."""
    line_metadata = matrix.lines.where("line_text != ''").select(
        "source_file",
        "line_no",
        col("line_text").startswith(",").alias("lacks_id"),
        when(is_header_line(), col("line_text")).alias("own_header"),
        count_fields("line_text").alias("n_fields"),
    )
    problem_expr = """
        CASE WHEN lacks_id THEN 'no_patient_id'
             WHEN own_header IS NOT NULL THEN if(own_header = header_text, NULL, 'other_header')
             WHEN header_text IS NULL THEN 'no_header'
             WHEN n_fields < size(genes) THEN 'short'
             WHEN n_fields > size(genes) THEN 'long' END AS problem
    """
    return (
        matrix.with_header(line_metadata, "left")
        .selectExpr("source_file", "line_no", problem_expr)
        .where("problem IS NOT NULL")
    )


def audit_catalogue(catalogue: Catalogue, matrix: Matrix) -> DataFrame:
    """Validate each catalogue line independently, reporting whether it can be scored and its measured gene count."""
    entries = catalogue.entries
    measured_genes = matrix.numbers(matrix.patient_lines).select("gene_id").distinct()
    measured_counts = (
        entries.selectExpr(
            "source_file", "line_no", "explode(array_distinct(genes)) AS gene_id"
        )
        .join(measured_genes, "gene_id", "left_semi")
        .groupBy("source_file", "line_no")
        .agg(expr("count(*) AS n_hits"))
    )
    id_counts = entries.groupBy("cluster_id").agg(expr("count(*) AS id_lines"))
    status = (
        when(expr("genes IS NULL"), "malformed")
        .when(col("organism") != catalogue.organism, "other_organism")
        .when(expr("size(genes) = 0"), "no_genes")
        .when(expr("n_hits IS NULL"), "unmeasured")
        .otherwise("ok")
    )
    audit_df = (
        entries.join(measured_counts, ["source_file", "line_no"], "left")
        .join(id_counts, "cluster_id")
        .withColumn("status", status)
    )
    return audit_df.selectExpr(
        "source_file",
        "line_no",
        "cluster_id",
        "status",
        "id_lines",
        "bigint(array_size(genes)) AS n_genes",
        "bigint(array_size(array_distinct(genes))) AS n_distinct",
        "if(genes IS NULL, NULL, coalesce(n_hits, 0)) AS n_measured",
    )


def audit_training_files(parsed_df: DataFrame) -> DataFrame:
    """Count lines by status, cases, and vectors that end early or skip an index, per training file."""
    is_gapped = expr("array_size(indexes) < last_index AS is_gapped")
    line_counts = materialize(
        parsed_df.groupBy(
            "source_file", "status", "label", "last_index", is_gapped
        ).count()
    )
    width = line_counts.selectExpr("coalesce(max(last_index), 0)").first()[0]

    def count_lines_where(condition: str, alias: str) -> Column:
        return expr(f"sum(if({condition}, count, 0)) AS {alias}")

    return line_counts.groupBy("source_file").agg(
        *(
            count_lines_where(f"status = '{status}'", f"n_{status}")
            for status in ("valid", "ignored", "invalid")
        ),
        count_lines_where(f"label = {CASE}", "n_cases"),
        expr("coalesce(max(last_index), 0) AS max_index"),
        count_lines_where(f"last_index < {width}", "n_narrow"),
        count_lines_where("is_gapped", "n_gapped"),
    )


def audit_genes(matrix: Matrix) -> DataFrame:
    """Profile each gene found in any header: file count, cell counts by type and summary statistics."""
    file_counts = matrix.gene_columns.groupBy("gene_id").agg(
        expr("count(DISTINCT source_file) AS n_files")
    )
    cells_by_gene = matrix.cells(matrix.patient_lines).groupBy("gene_id")
    profile = cells_by_gene.agg(
        *_cell_counts(),
        mean("expr_value").alias("value_mean"),
        sqrt(population_variance("expr_value")).alias("value_std"),
        expr("min(expr_value) AS value_min"),
        expr("max(expr_value) AS value_max"),
    )
    return file_counts.join(profile, "gene_id", "left").fillna(
        0, ["n_numbers", "n_empty", "n_bad"]
    )


def compute_line_means(matrix: Matrix) -> DataFrame:
    """Compute the ``line_mean`` of each patient line with at least one numeric value."""
    values_by_line = matrix.numbers(matrix.patient_lines).groupBy(
        "source_file", "line_no", "patient_id"
    )
    return values_by_line.agg(expr("avg(expr_value) AS line_mean")).select(
        lit(matrix.kind).alias("kind"), "*"
    )


def find_outlier_profiles(
    line_means: DataFrame, z_threshold: float = ROBUST_Z_LIMIT
) -> DataFrame:
    """Return the ``compute_line_means`` rows whose absolute per-file modified z-score exceeds ``z_threshold``."""
    file_keys = ["kind", "source_file"]
    line_means = materialize(line_means)
    n_files = line_means.select(*file_keys).distinct().count()

    def join_file_stats(df: DataFrame, stats_df: DataFrame) -> DataFrame:
        return join_lookup(
            df, stats_df, file_keys, max_rows=n_files, spread_by=["line_no"]
        )

    medians = materialize(
        exact_medians(line_means, file_keys, "line_mean", "line_no").toDF(
            *file_keys, "file_median"
        )
    )
    deviations = join_file_stats(line_means, medians).withColumn(
        "distance", expr("abs(line_mean - file_median)")
    )
    mad_df = exact_medians(deviations, file_keys, "distance", "line_no").where(
        f"median >= {EPSILON}"
    )
    robust_z_expr = f"try_divide({ROBUST_Z_FACTOR}D * (line_mean - file_median), median) AS robust_z"
    z_scores = join_file_stats(deviations, mad_df).selectExpr(
        *line_means.columns, "file_median", robust_z_expr
    )
    return z_scores.where(F.abs("robust_z") > z_threshold)


def selection_coverage(matrix: Matrix, catalogue: Catalogue, slots: Slots) -> DataFrame:
    """Count patient lines measuring all, some or none of a cluster's genes, per slot and file with a header."""
    cluster_ids = nested_literal(slots, "array<string>")
    members = materialize(
        catalogue.listings.where(
            array_contains(cluster_ids, col("cluster_id"))
        ).distinct()
    )
    n_members = members.count()

    def join_on_key(
        df: DataFrame, lookup_df: DataFrame, join_key: str, *salt_cols: str
    ) -> DataFrame:
        return join_lookup(
            df,
            lookup_df,
            [join_key],
            max_rows=n_members,
            spread_by=["source_file", *salt_cols],
        )

    group_keys = ["source_file", "cluster_id"]
    cluster_sizes = members.groupBy("cluster_id").agg(expr("count(*) AS n_genes"))
    header_counts = join_on_key(matrix.gene_columns, members, "gene_id").groupBy(
        *group_keys
    )
    header_counts = header_counts.agg(expr("count(DISTINCT gene_id) AS n_in_header"))
    line_scorer = Scorer(
        matrix,
        build_single_gene_sets(members),
        lines=matrix.patient_lines,
        subject=["source_file", "line_no"],
    )
    measured_counts = (
        join_on_key(line_scorer.scores(), members, "gene_id", "line_no")
        .groupBy(*group_keys, "line_no")
        .count()
    )
    scored_counts = join_on_key(
        measured_counts, cluster_sizes, "cluster_id", "line_no"
    ).groupBy(*group_keys)
    scored_counts = scored_counts.agg(
        expr("count(*) AS n_scored"), expr("count_if(count = n_genes) AS n_complete")
    )
    files = matrix.outline.files.where("n_headers > 0")
    file_clusters = join_on_key(
        files.withColumn("cluster_id", explode(cluster_ids)),
        cluster_sizes,
        "cluster_id",
    )
    counts = (
        file_clusters.join(header_counts, group_keys, "left")
        .join(scored_counts, group_keys, "left")
        .fillna(0)
    )
    return counts.selectExpr(
        *group_keys,
        "n_genes",
        "n_in_header",
        "n_complete",
        "n_scored - n_complete AS n_partial",
        "n_patient_lines - n_scored AS n_unscored",
    )
