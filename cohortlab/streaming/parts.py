"""Streaming ingestion of labeled matrices delivered as folders of part files, in any order.

A folder's header is its first header line, ordered by file name and line number. An earlier file can always arrive
late, so all patient lines are retained. They are reprocessed only when their folder gets its first header, or a header
with different genes.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from cohortlab.functions.text import is_header_line, is_patient_line, drop_second_field
from cohortlab.joins import join_lookup
from cohortlab.runtime import materialize
from cohortlab.sources.lines import LINE_COLUMNS, LINES_SCHEMA, parent_folder
from cohortlab.sources.matrix import Matrix
from cohortlab.sources.store import Store, Table
from cohortlab.streaming.matrices import start_line_stream
from cohortlab.streaming.sink import StreamingJob
from cohortlab.streaming.source import StreamSource

_PART_KEY = ("folder", "source_file")
_CELL_SCHEMA = "folder string, source_file string, line_no bigint, field_no int, patient_id string, gene_id string"

LEDGER_TABLES = {
    "lines": Table(f"folder string, {LINES_SCHEMA}", lookup="folder"),
    "headers": Table(
        f"folder string, {LINES_SCHEMA}", key=("folder",), lookup="folder"
    ),
    "reread": Table("folder string", key=("folder",)),
    "observations": Table(
        f"{_CELL_SCHEMA}, diagnosis string, expr_value double", restated_by="reread"
    ),
    "quarantine": Table(f"{_CELL_SCHEMA}, cell_text string", restated_by="reread"),
    "ledger": Table(
        "source_file string, folder string, header_file string, n_patient_lines bigint, n_numbers bigint, "
        "n_genes bigint, n_bad bigint, value_total double, gene_ids array<string>",
        key=_PART_KEY,
        lookup="folder",
    ),
}


def stream_part_files(
    spark: SparkSession,
    lines: StreamSource,
    store: str,
    *,
    text: bool = False,
    interval: str | None = None,
) -> StreamingJob:
    """Ingest part files into ``observations`` and ``quarantine``, and track per-file statistics in ``ledger``.

    The ledger has one row per file. Its ``header_file`` is null until the folder's header arrives.
    """
    output_store = Store(spark, store, LEDGER_TABLES)
    return start_line_stream(
        lines,
        output_store,
        partial(_compute_changes, output_store),
        text=text,
        interval=interval,
    )


def _compute_changes(store: Store, batch: DataFrame) -> dict[str, DataFrame]:
    batch = batch.select(parent_folder("source_file").alias("folder"), *LINE_COLUMNS)
    folders = materialize(_get_affected_folders(store, batch))
    folders_to_reprocess = folders.where("has_new_genes").select("folder")
    new_lines = batch.where(is_patient_line())
    headers = folders.where("header IS NOT NULL").select("folder", "header.*")
    pending = _folders_to_matrix(
        new_lines.union(store.find("lines", folders_to_reprocess)).union(headers)
    )
    return {
        "lines": new_lines,
        "headers": folders.where("has_new_header").select("folder", "header.*"),
        "reread": folders_to_reprocess,
        "observations": _restore_part_positions(pending.numbers(pending.patient_lines)),
        "quarantine": _restore_part_positions(pending.bad_cells()),
        "ledger": _build_ledger_rows(
            store,
            batch,
            folders,
            _restore_part_positions(pending.cells(pending.patient_lines)),
        ),
    }


def _get_affected_folders(store: Store, batch: DataFrame) -> DataFrame:
    """Return each folder in the batch with its effective ``header`` and flags for a changed header or gene list."""
    line_struct = struct(*LINE_COLUMNS)
    batch_headers = materialize(
        batch.groupBy("folder").agg(
            F.min(when(is_header_line(), line_struct)).alias("offered")
        )
    )
    stored_headers = store.find("headers", batch_headers.select("folder")).select(
        "folder", line_struct.alias("known")
    )
    folders = batch_headers.join(stored_headers, "folder", "left").withColumn(
        "header", least("offered", "known")
    )
    genes, stored_genes = (
        drop_second_field(f"{name}.line_text") for name in ("header", "known")
    )
    return folders.select(
        "folder",
        "header",
        expr("NOT header <=> known AS has_new_header"),
        (~genes.eqNullSafe(stored_genes)).alias("has_new_genes"),
    )


def _folders_to_matrix(lines: DataFrame) -> Matrix:
    """Treat each folder as one matrix file. Line numbers are salted per part file to avoid skew on large folders."""
    salted_line_no = col("line_no") + pmod(xxhash64("source_file"), lit(2**48))
    original_position = struct("source_file", "line_no")
    return Matrix(
        lines.withColumns(
            {
                "place": original_position,
                "source_file": col("folder"),
                "line_no": salted_line_no,
            }
        )
    )


def _restore_part_positions(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {name: col("place")[name] for name in ("source_file", "line_no")}
    )


def _build_ledger_rows(
    store: Store, batch: DataFrame, folders: DataFrame, cells: DataFrame
) -> DataFrame:
    """Build updated ledger rows for the files in the batch and for all files in folders with a new header."""
    n_folders = folders.count()

    def join_folder_metadata(df: DataFrame) -> DataFrame:
        return join_lookup(
            df,
            folder_metadata,
            ["folder"],
            max_rows=n_folders,
            spread_by=["source_file"],
        )

    folder_metadata = folders.selectExpr(
        "folder", "header.source_file AS header_file", "has_new_header", "has_new_genes"
    )
    line_counts = materialize(
        batch.groupBy(*_PART_KEY).agg(
            count_if(is_patient_line()).alias("n_patient_lines")
        )
    )
    file_entries = store.find(
        "ledger",
        join_folder_metadata(line_counts)
        .where("NOT has_new_header")
        .select(*_PART_KEY),
    )
    folder_entries = store.find(
        "ledger", folder_metadata.where("has_new_header").select("folder")
    )
    stored_entries = join_folder_metadata(
        file_entries.union(folder_entries).drop("header_file")
    )
    gene_stats = cells.groupBy(*_PART_KEY, "gene_id").agg(
        count("expr_value").alias("n_numbers"),
        expr("count_if(cell_text != '' AND expr_value IS NULL) AS n_bad"),
        F.sum("expr_value").alias("value_total"),
    )
    partial_stats = (
        line_counts,
        stored_entries.select(*line_counts.columns),
        stored_entries.where("NOT has_new_genes").select(
            *_PART_KEY, "n_numbers", "n_bad", "value_total", "gene_ids"
        ),
        gene_stats.withColumn(
            "gene_ids", expr("if(n_numbers > 0, array(gene_id), NULL)")
        ),
    )
    grouped = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_stats
    ).groupBy(*_PART_KEY)
    counts = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("n_patient_lines", "n_numbers", "n_bad")
    )
    distinct_genes = array_distinct(flatten(collect_list("gene_ids")))
    totals = grouped.agg(
        *counts,
        F.sum("value_total").alias("value_total"),
        distinct_genes.alias("gene_ids"),
    )
    return join_folder_metadata(totals).withColumn(
        "n_genes", size("gene_ids").cast("bigint")
    )
