"""Parse the gene cluster catalogue (``cluster id,name,organism,size,gene;gene;...``) and resolve selections from it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, expr, row_number

from cohortlab.functions.study import cluster_sort_key
from cohortlab.functions.text import first_field, full_match_sql
from cohortlab.joins import join_lookup
from cohortlab.runtime import collect_bounded, iter_id_blocks
from cohortlab.sources.lines import LINE_COLUMNS, LineSource, read_lines, write_lines

DEFAULT_ORGANISM = "Human"
CLUSTER_ID_PATTERN = "[0-9]{1,18}"
# Zero-based indices of the catalogue fields that are used in addition to the id.
ORGANISM_FIELD = 2
GENES_FIELD = 4

# Maximum number of features in a model, which is also the largest index allowed in a training file.
MAX_SLOTS = 999_999

# The cluster id at each position of a feature vector, in ``cluster_sort_key`` order.
Slots = tuple[str, ...]


@dataclass(frozen=True)
class Catalogue:
    """A gene cluster catalogue backed by a line table. Only the clusters of ``organism`` are used."""

    lines: DataFrame
    organism: str = DEFAULT_ORGANISM

    @classmethod
    def read(cls, spark: SparkSession, source: CatalogueSource) -> Catalogue:
        """Read text files or a line table. An existing ``Catalogue`` is returned unchanged, whatever its organism."""
        return (
            source if isinstance(source, Catalogue) else cls(read_lines(spark, source))
        )

    @cached_property
    def entries(self) -> DataFrame:
        """All lines, with parsed ``cluster_id``, ``organism`` and ``genes`` columns.

        ``genes`` is null for malformed lines. A well-formed line has at least five fields and a numeric id.
        """
        cluster_id_expr = "substring_index(line_text, ',', 1)"
        genes_expr = (
            f"array_remove(split(get(split(line_text, ','), {GENES_FIELD}), ';'), '')"
        )
        return self.lines.selectExpr(
            *LINE_COLUMNS,
            f"{cluster_id_expr} AS cluster_id",
            f"get(split(line_text, ','), {ORGANISM_FIELD}) AS organism",
            f"if({full_match_sql(cluster_id_expr, CLUSTER_ID_PATTERN)}, {genes_expr}, NULL) AS genes",
        )

    @property
    def malformed_lines(self) -> DataFrame:
        """The malformed lines, including blank and header lines."""
        return self.entries.where("genes IS NULL").select(*LINE_COLUMNS)

    @cached_property
    def usable_entries(self) -> DataFrame:
        """The organism's well-formed lines that list at least one gene. A cluster can span multiple lines."""
        return self.entries.where(col("organism") == self.organism).where(
            "size(genes) > 0"
        )

    @cached_property
    def listings(self) -> DataFrame:
        """Exploded ``cluster_id`` and ``gene_id`` pairs, including duplicates when a cluster repeats a gene."""
        return self.usable_entries.select(
            "cluster_id", explode("genes").alias("gene_id")
        )

    @cached_property
    def membership(self) -> DataFrame:
        """One row per ``cluster_id`` and ``gene_id``; ``times_listed`` is the gene's weight in the cluster's score."""
        return self.listings.groupBy("cluster_id", "gene_id").agg(
            expr("int(count(*)) AS times_listed")
        )

    @property
    def clusters(self) -> DataFrame:
        """One row per ``cluster_id``."""
        return self.usable_entries.select("cluster_id").distinct()

    @cached_property
    def size(self) -> int:
        """The row count of ``listings``, an upper bound for any table of this catalogue's clusters or genes."""
        return self.listings.count()

    def selected(self, selection_df: DataFrame) -> DataFrame:
        """Return the distinct clusters listed in each selection file, as ``selection_file`` and ``cluster_id``.

        The first field of each line is matched against the catalogue's cluster ids. Unknown ids, blank lines and the
        elapsed time at the top of a ranking report are ignored.
        """
        requested_df = selection_df.select(
            col("source_file").alias("selection_file"),
            first_field("line_text").alias("cluster_id"),
        )
        cluster_ids_df = self.usable_entries.select("cluster_id")
        matched_df = join_lookup(
            requested_df,
            cluster_ids_df,
            ["cluster_id"],
            max_rows=self.size,
            spread_by=["selection_file"],
            how="left_semi",
        )
        return matched_df.select("selection_file", "cluster_id").distinct()

    def numbered_slots(self, selection_df: DataFrame) -> DataFrame:
        """Return ``selected`` with a 1-based ``slot`` that numbers each file's clusters by ``cluster_sort_key``."""
        slot_window = Window.partitionBy("selection_file").orderBy(cluster_sort_key())
        return self.selected(selection_df).withColumn(
            "slot", row_number().over(slot_window)
        )

    def slots(self, selection_df: DataFrame) -> Slots:
        """Return the feature slots for the union of all files in a selection."""
        return collect_slots(
            self.selected(selection_df).select("cluster_id").distinct()
        )

    def slot_blocks(self) -> list[Slots]:
        """Split all clusters into blocks of slots to bound the vector width. Always returns at least one block."""
        return [
            sort_cluster_ids(block)
            for block in iter_id_blocks(self.usable_entries, "cluster_id")
        ]

    def gene_lists(self) -> DataFrame:
        """Return one row per ``cluster_id`` with its ``genes`` concatenated in source order, including duplicates."""
        genes_expr = "flatten(sort_array(collect_list(struct(source_file, line_no, genes))).genes) AS genes"
        return self.usable_entries.groupBy("cluster_id").agg(expr(genes_expr))


CatalogueSource = LineSource | Catalogue


def sort_cluster_ids(cluster_ids: Iterable[str]) -> Slots:
    """Sort cluster ids numerically, breaking ties lexicographically, to match ``cluster_sort_key``."""
    return tuple(
        sorted(cluster_ids, key=lambda cluster_id: (int(cluster_id), cluster_id))
    )


def collect_slots(clusters_df: DataFrame) -> Slots:
    """Collect the slots from a DataFrame with one row per ``cluster_id``. Raises if there are more than ``MAX_SLOTS``."""
    rows = collect_bounded(
        clusters_df.select("cluster_id"), MAX_SLOTS, "clusters in a feature vector"
    )
    return sort_cluster_ids(row.cluster_id for row in rows)


def write_selection(clusters_df: DataFrame, path: str) -> None:
    """Write a selection file with one ``cluster_id`` per line."""
    write_lines(clusters_df, col("cluster_id"), path, single_file=True)
