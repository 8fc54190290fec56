"""Compute the incremental changes for one micro-batch of matrix lines.

A line cannot be parsed without its file's header, which may arrive weeks later. A header can also be superseded by a
late-arriving header with a lower line number. Only a header on line 1 is final, and a line that arrives once its
header is final is *settled*: it is processed once and not retained. The store retains all other lines and reprocesses
them whenever their file gets a new header.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, expr, lit, struct, when

from cohortlab.functions.arrays import sum_arrays
from cohortlab.functions.text import is_header_line
from cohortlab.joins import can_broadcast, join_lookup
from cohortlab.operators.scoring import GeneSets, Scorer
from cohortlab.runtime import materialize
from cohortlab.sources.catalogue import Slots
from cohortlab.sources.lines import LINE_COLUMNS, LINES_SCHEMA
from cohortlab.sources.matrix import Matrix
from cohortlab.sources.store import Store, Table

RECEIVED_TABLES = {
    "lines": Table(f"{LINES_SCHEMA}, patient_id string", lookup="source_file"),
    "headers": Table(LINES_SCHEMA, key=("source_file",), lookup="source_file"),
}
# A subject's vector is stored as two partial sums: one over its settled lines and one over its retained lines.
_PARTS = ("settled", "provisional")


def build_vector_tables(subject_schema: str) -> dict[str, Table]:
    """Return the table definitions for a store that also holds each subject's running vector, a row per slot block."""
    vector_schema = f"{subject_schema}, block_no int, settled array<double>, provisional array<double>"
    return RECEIVED_TABLES | {
        "revised": Table("patient_id string", key=("patient_id",), lookup="patient_id"),
        "vectors": Table(vector_schema, restated_by="revised", lookup="patient_id"),
    }


@dataclass(frozen=True)
class VectorUpdate:
    """The ``features`` of the patients affected by a micro-batch, ``before`` and ``after`` it is applied.

    ``rows`` holds the rows to commit per table. ``read_untouched`` scans the store for all other patients' features.
    """

    before: DataFrame
    after: DataFrame
    rows: dict[str, DataFrame]
    read_untouched: Callable[[], DataFrame]


class LineBatch:
    """A micro-batch of lines, reconciled with the lines and headers already in a store."""

    def __init__(self, store: Store, batch_df: DataFrame, *, labeled: bool) -> None:
        self._store = store
        self._labeled = labeled
        first_header = F.min(when(is_header_line(), struct("line_no", "line_text")))
        files = materialize(
            batch_df.groupBy("source_file").agg(first_header.alias("header"))
        )
        n_files = files.count()
        old_headers = store.find("headers", files.select("source_file"), n_files)
        is_new_header = (
            "header IS NOT NULL AND (line_no IS NULL OR header.line_no < line_no)"
        )
        changed_files = files.join(old_headers, "source_file", "left").where(
            is_new_header
        )
        self._new_headers = changed_files.select("source_file", "header.*")
        self._headers = old_headers.union(self._new_headers)
        self._displaced = changed_files.where("line_no IS NOT NULL").select(
            "source_file"
        )
        self._reopened = store.find("lines", self._new_headers.select("source_file"))

        settled_files = self._headers.where("line_no = 1").select(
            "source_file", lit(True).alias("is_settled")
        )
        lines = Matrix(batch_df, labeled).subject_lines.select(
            *LINE_COLUMNS, "patient_id"
        )
        flagged = join_lookup(
            lines,
            settled_files,
            ["source_file"],
            max_rows=n_files,
            spread_by=["line_no"],
            how="left",
        )
        self._new_lines = flagged.fillna(False, ["is_settled"])

    @property
    def rows(self) -> dict[str, DataFrame]:
        """The unsettled lines and new headers to commit to the store, keyed by table name."""
        return {
            "lines": self._new_lines.where("NOT is_settled"),
            "headers": self._new_headers,
        }

    def unread(self) -> Matrix:
        """Return the lines not yet parsed with their current header: new lines and retained lines with a new header."""
        return self._with_new_lines(self._reopened)

    def revise(self, gene_sets: GeneSets, blocks: Sequence[Slots]) -> VectorUpdate:
        """Add the unprocessed lines to their subjects' stored vectors.

        The update is incremental, so only the new lines of a recurring patient are processed. If a header is
        superseded, the provisional sums of the patients parsed with it are recomputed. Vectors that need no merge
        skip the shuffle.
        """
        new_lines = self._new_lines
        replayed_lines = self._reopened.withColumn("is_settled", lit(False))
        lines = new_lines.select("patient_id", "is_settled").union(
            replayed_lines.select("patient_id", "is_settled")
        )
        has_both_parts = expr(
            "bool_or(is_settled) AND NOT bool_and(is_settled) AS has_both_parts"
        )
        updated_patients = materialize(lines.groupBy("patient_id").agg(has_both_parts))
        patient_ids = updated_patients.select("patient_id")
        before = materialize(self._store.find("vectors", patient_ids))
        unaffected, pending = (
            (before, self.unread())
            if self._displaced.isEmpty()
            else self._start_over(before)
        )
        scorer = Scorer(pending, gene_sets, subject=[*pending.subject, "is_settled"])
        keys = [*pending.subject, "block_no"]
        block_vectors = (
            scorer.vectors(slots).withColumn("block_no", lit(i))
            for i, slots in enumerate(blocks)
        )
        complete, incomplete = _split_complete(
            reduce(DataFrame.union, block_vectors), updated_patients, before
        )
        partial_sums = (
            incomplete.select(*keys, "is_settled", "features"),
            before.selectExpr(*keys, "true AS is_settled", "settled AS features"),
            unaffected.selectExpr(
                *keys, "false AS is_settled", "provisional AS features"
            ),
        )
        grouped = reduce(DataFrame.unionByName, partial_sums).groupBy(*keys)
        merged = grouped.agg(
            sum_arrays(expr("collect_list(features) FILTER (WHERE is_settled)")).alias(
                "settled"
            ),
            sum_arrays(
                expr("collect_list(features) FILTER (WHERE NOT is_settled)")
            ).alias("provisional"),
        )
        passthrough = complete.selectExpr(
            *keys,
            "if(is_settled, features, NULL) AS settled",
            "if(is_settled, NULL, features) AS provisional",
        )
        after = (
            materialize(merged)
            .where(coalesce(*_PARTS).isNotNull())
            .unionByName(passthrough)
        )
        output_columns = [*keys, sum_arrays(array(*_PARTS)).alias("features")]
        return VectorUpdate(
            before.select(*output_columns),
            after.select(*output_columns),
            {"revised": patient_ids, "vectors": after},
            lambda: self._store.read("vectors")
            .join(patient_ids, "patient_id", "left_anti")
            .select(*output_columns),
        )

    def _start_over(self, vectors: DataFrame) -> tuple[DataFrame, Matrix]:
        """Return the vectors unaffected by superseded headers, and the lines to process.

        These are the unprocessed lines plus all retained lines of the patients parsed with a superseded header.
        """
        stale_patients = materialize(
            self._store.find("lines", self._displaced).select("patient_id").distinct()
        )
        n_stale = stale_patients.count()

        def exclude_stale_patients(df: DataFrame) -> DataFrame:
            join_keys = ["patient_id"]
            return join_lookup(
                df,
                stale_patients,
                join_keys,
                max_rows=n_stale,
                spread_by=df.columns,
                how="left_anti",
            )

        history = materialize(self._store.find("lines", stale_patients, n_stale))
        headers = self._store.find("headers", history.select("source_file"))
        return exclude_stale_patients(vectors), self._with_new_lines(
            exclude_stale_patients(self._reopened), history, headers
        )

    def _with_new_lines(self, *kept: DataFrame) -> Matrix:
        other_lines = reduce(
            DataFrame.union,
            (df.select(*LINE_COLUMNS, lit(False)) for df in (*kept, self._headers)),
        )
        return Matrix(
            self._new_lines.select(*LINE_COLUMNS, "is_settled").union(other_lines),
            self._labeled,
        )


def _split_complete(
    vectors: DataFrame, updated_patients: DataFrame, stored_vectors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``vectors`` into those that are complete and those that need a merge.

    A patient needs a merge if they have a stored vector or get both partial sums in the same batch. The split costs a
    checkpoint and a broadcast of those patients' ids. If they are too many to broadcast, or make up most of
    ``updated_patients``, all vectors are treated as incomplete.
    """
    ids = (
        updated_patients.where("has_both_parts")
        .select("patient_id")
        .union(stored_vectors.select("patient_id"))
    )
    ids_to_merge = materialize(ids.distinct().withColumn("is_merged", lit(True)))
    n_to_merge = ids_to_merge.count()
    if not can_broadcast(n_to_merge) or 2 * n_to_merge > updated_patients.count():
        return vectors.limit(0), vectors
    flagged = materialize(vectors.join(broadcast(ids_to_merge), "patient_id", "left"))
    return flagged.where("is_merged IS NULL"), flagged.where("is_merged")
