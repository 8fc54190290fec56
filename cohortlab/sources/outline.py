"""Index the metadata needed to parse a matrix: each file's header, and which patients appear on multiple lines.

A single scan reduces each line to a few bytes and materializes the result. Headers, repeated patients and the size
statistics that determine the join strategy all come from this index, with no further scan. Small lookup tables are
broadcast to avoid shuffling the lines. Otherwise the lines are shuffled once, in blocks of consecutive lines, so that
a very large file or a very frequent patient does not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    md5,
    min_by,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from cohortlab.functions.text import (
    count_fields,
    first_field,
    is_header_line,
    is_patient_line,
)
from cohortlab.joins import can_broadcast, can_broadcast_bytes
from cohortlab.runtime import (
    concurrently,
    locked_cached_property,
    materialize,
    row_number_in_partition,
)

BLOCK_LINES = 32
# A file's blocks are hashed to at most this many salts, and its header is replicated once per salt in use.
SALTS_PER_FILE = 4096
# Estimated overhead per header field in a per-file table, excluding its text: an array slot and a few statistics.
BYTES_PER_FIELD = 64


class LineIndex:
    """A materialized index over a line table of matrix files.

    ``rows`` contains each line's ``source_file`` and ``line_no``, plus ``header_text`` for header lines and
    ``patient_hash`` for patient lines. ``extra_cols`` are additional columns to compute in the same scan.
    """

    def __init__(self, lines: DataFrame, *extra_cols: Column) -> None:
        self.rows = materialize(
            lines.select(
                "source_file",
                "line_no",
                when(is_header_line(), col("line_text")).alias("header_text"),
                when(is_patient_line(), _patient_hash()).alias("patient_hash"),
                *extra_cols,
            )
        )
        text_bytes = octet_length("source_file") + 2 * octet_length("header_text").cast(
            "bigint"
        )
        header_bytes = text_bytes + BYTES_PER_FIELD * count_fields("header_text").cast(
            "bigint"
        )
        sizes = self.rows.select(
            row_number_in_partition().alias("row_no"), header_bytes.alias("bytes")
        )
        self.n_lines, self._largest_split, self._header_bytes = sizes.selectExpr(
            "count(*)", "coalesce(max(row_no), 0)", "coalesce(sum(bytes), 0)"
        ).first()

    @property
    def headers(self) -> DataFrame:
        """The first ``header_text`` of each ``source_file`` that has a header line."""
        header_lines = self.rows.where("header_text IS NOT NULL")
        return header_lines.groupBy("source_file").agg(
            min_by("header_text", "line_no").alias("header_text")
        )

    @property
    def files(self) -> DataFrame:
        """The total, header and patient line counts for each ``source_file``."""
        return self.rows.groupBy("source_file").agg(
            count("*").alias("n_lines"),
            count("header_text").alias("n_headers"),
            count("patient_hash").alias("n_patient_lines"),
        )

    @property
    def files_without_header(self) -> DataFrame:
        """Each ``source_file`` that cannot be parsed because it has no header to supply gene ids."""
        return self.files.where("n_headers = 0").select("source_file")

    def join_per_file(
        self, lines: DataFrame, file_metadata: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a subset of the lines to a table describing each file's header and fields."""
        return self._join_lines(lines, file_metadata, how).drop("bundle")

    def join_and_mark_returning(
        self, lines: DataFrame, file_metadata: DataFrame, *, may_return: bool = True
    ) -> DataFrame:
        """Join patient lines like ``join_per_file``, and set ``is_returning`` if the patient may have other lines.

        Patients are identified by hash, so a collision only causes both to be flagged as repeated. The result also
        includes the columns required by ``header_once``.
        """
        file_metadata = file_metadata.withColumn("header_id", _header_id())
        if not may_return:
            return self._join_lines(lines, file_metadata, "inner").withColumn(
                "is_returning", lit(False)
            )
        repeated_patients, _ = concurrently(
            lines.sparkSession, lambda: self._returning, lambda: self.known_headers
        )
        if self._few_return:
            joined = self._join_lines(lines, file_metadata, "inner").withColumn(
                "patient_hash", _patient_hash()
            )
            flagged = joined.join(broadcast(repeated_patients), "patient_hash", "left")
            return flagged.withColumn("is_returning", col("n_lines").isNotNull()).drop(
                *repeated_patients.columns
            )
        blocks = self._join_blocks(
            self._single_patients_per_block, col("block"), file_metadata, "inner"
        ).drop("bundle")
        joined = lines.withColumn("block", _block_id()).join(
            blocks.hint("merge"), ["source_file", "block"]
        )
        is_repeated = ~array_contains("single_patients", _patient_hash())
        flagged = joined.withColumn("is_returning", is_repeated).drop("single_patients")
        return flagged.withColumnRenamed("block", "bundle")

    @locked_cached_property
    def known_headers(self) -> dict[str, str]:
        """The distinct header lines keyed by ``header_id``, or an empty dict if they are too large to broadcast."""
        if not can_broadcast_bytes(self._header_bytes):
            return {}
        return dict(
            self.rows.where("header_text IS NOT NULL")
            .select(_header_id(), "header_text")
            .collect()
        )

    def header_once(self) -> list[Column]:
        """Return ``header_id`` and a deduplicated ``header_text`` for the output of ``join_and_mark_returning``.

        ``header_text`` is always null if tasks can look it up in ``known_headers``. Otherwise it is set only on the
        first line of each ``bundle``, a group of lines that were shuffled together.
        """
        if can_broadcast_bytes(self._header_bytes):
            return [col("header_id"), lit(None).cast("string").alias("header_text")]
        is_first = (
            row_number().over(
                Window.partitionBy("source_file", "bundle").orderBy(lit(0))
            )
            == 1
        )
        return [
            col("header_id"),
            when(is_first, col("header_text")).alias("header_text"),
        ]

    @locked_cached_property
    def _returning(self) -> DataFrame:
        line_counts = self.rows.groupBy("patient_hash").agg(
            count("patient_hash").alias("n_lines")
        )
        return materialize(line_counts.where("n_lines > 1"))

    @locked_cached_property
    def _few_return(self) -> bool:
        return can_broadcast(self.n_lines) or can_broadcast(self._returning.count())

    @locked_cached_property
    def _single_patients_per_block(self) -> DataFrame:
        """One row per block, with the hashes of its patients that have no other line (at most ``BLOCK_LINES``)."""
        block_rows = self.rows.select(
            "source_file", _block_id().alias("block"), "patient_hash"
        )
        single_patients = (
            block_rows.groupBy("patient_hash")
            .agg(
                count("patient_hash").alias("n_lines"),
                F.min(struct("source_file", "block")).alias("place"),
            )
            .where("n_lines = 1")
            .select("place.*", "patient_hash")
        )
        entries = block_rows.drop("patient_hash").unionByName(
            single_patients, allowMissingColumns=True
        )
        blocks = entries.groupBy("source_file", "block")
        return materialize(
            blocks.agg(collect_list("patient_hash").alias("single_patients"))
        )

    def _join_lines(
        self, lines: DataFrame, file_metadata: DataFrame, how: str
    ) -> DataFrame:
        if can_broadcast_bytes(self._header_bytes):
            lines = self._balanced(lines)
        return self._join_blocks(lines, _block_id(), file_metadata, how)

    def _join_blocks(
        self, rows: DataFrame, block: Column, file_metadata: DataFrame, how: str
    ) -> DataFrame:
        if can_broadcast_bytes(self._header_bytes):
            return rows.join(broadcast(file_metadata), "source_file", how)
        salts = self.rows.select(
            "source_file", _salt(_block_id()).alias("salt")
        ).distinct()
        replicated = salts.join(file_metadata.hint("merge"), "source_file")
        salted = rows.withColumn("salt", _salt(block))
        return salted.join(
            replicated.hint("merge"), ["source_file", "salt"], how
        ).withColumnRenamed("salt", "bundle")

    def _balanced(self, lines: DataFrame) -> DataFrame:
        """Repartition only if one input split is skewed enough to leave most cores idle."""
        n_cores = lines.sparkSession.sparkContext.defaultParallelism
        is_skewed = self._largest_split > max(2 * self.n_lines / n_cores, BLOCK_LINES)
        return (
            lines.repartition(n_cores, "source_file", _block_id())
            if is_skewed
            else lines
        )


def _header_id() -> Column:
    return md5("header_text")


def _patient_hash() -> Column:
    return xxhash64(first_field("line_text"))


def _block_id() -> Column:
    return expr(f"line_no div {BLOCK_LINES}")


def _salt(block: Column) -> Column:
    return pmod(F.hash(block), lit(SALTS_PER_FILE))
