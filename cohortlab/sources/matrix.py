"""Parse wide expression matrices: ``patient id[,diagnosis],value,value,...``, with a separate header per file.

A file's header is the first line whose first field is PATIENT_ID, at any position in the file. A patient line has any
other non-empty first field. A cell is a field of a patient line under a non-empty gene id; it is numeric, empty or
invalid. Gene ids are treated as data, never as column names, so files may differ in width and column order.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    repeat,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from cohortlab.errors import InvalidArgument
from cohortlab.functions.arrays import bind_once, evaluate_once
from cohortlab.functions.study import Classes
from cohortlab.functions.text import (
    PLAIN_NUMBER_PATTERN,
    first_field,
    is_patient_line,
    parse_number_sql,
    second_field,
)
from cohortlab.joins import join_lookup
from cohortlab.runtime import locked_cached_property, materialize
from cohortlab.sources.lines import LineSource, read_lines
from cohortlab.sources.outline import LineIndex

# Fast path: most lines contain only plain numbers and empty fields after the id. A single regex search per line
# confirms this, so per-cell validation can be skipped.
_NONSTANDARD_FIELD_PATTERN = rf",(?!(?:{PLAIN_NUMBER_PATTERN})?+(?:,|\z))"
_HAS_NONSTANDARD_FIELD = f"line_text RLIKE r'{_NONSTANDARD_FIELD_PATTERN}'"


@dataclass(frozen=True)
class Matrix:
    """A line table of matrix files, with or without the diagnosis field.

    The line index (``outline``) is built lazily, the first time a header is needed, and then reused.
    """

    lines: DataFrame
    labeled: bool = True
    classes: Classes = Classes()
    is_audited: bool = False

    @classmethod
    def read(
        cls, spark: SparkSession, source: MatrixSource, *, labeled: bool = True
    ) -> Matrix:
        """Load text files or a line table. An existing ``Matrix`` is returned as is, including any custom classes."""
        if not isinstance(source, Matrix):
            return cls(read_lines(spark, source), labeled)
        if source.labeled != labeled:
            raise InvalidArgument(f"this job cannot use a matrix that is {source.kind}")
        return source

    @locked_cached_property
    def audited(self) -> Matrix:
        """This matrix with an index that also records nonstandard fields, so ``bad_cells`` needs no extra scan."""
        return self if self.is_audited else replace(self, is_audited=True)

    @property
    def kind(self) -> str:
        """The matrix type as shown in reports."""
        return "labeled" if self.labeled else "unlabeled"

    @property
    def leading_fields(self) -> int:
        """The number of fields before the first gene."""
        return 2 if self.labeled else 1

    @property
    def subject(self) -> tuple[str, ...]:
        """The columns whose lines add up to one score. An id in both classes is two subjects."""
        return ("patient_id", "label") if self.labeled else ("patient_id",)

    @cached_property
    def patient_lines(self) -> DataFrame:
        """The patient lines with ``patient_id`` and, if labeled, ``diagnosis`` (empty if absent) and ``label``."""
        lines = self.lines.where(is_patient_line()).withColumn(
            "patient_id", first_field("line_text")
        )
        if not self.labeled:
            return lines
        diagnosis = second_field("line_text")
        return lines.withColumns(
            {"diagnosis": diagnosis, "label": self.classes.label(diagnosis)}
        )

    @cached_property
    def subject_lines(self) -> DataFrame:
        """The lines scored by default: cases and controls, or all patient lines if the matrix is unlabeled."""
        return (
            self.patient_lines.where("label IS NOT NULL")
            if self.labeled
            else self.patient_lines
        )

    @locked_cached_property
    def outline(self) -> LineIndex:
        """The index of file headers and repeated patients, built in a single scan."""
        return (
            LineIndex(self.lines, _strip_plain_numbers())
            if self.is_audited
            else LineIndex(self.lines)
        )

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file with a header: ``header_text`` and a ``genes`` array of each field's gene id or null."""
        genes = f"transform(split(header_text, ','), (id, i) -> if(i >= {self.leading_fields} AND id != '', id, NULL))"
        return self.outline.headers.withColumn("genes", expr(genes))

    @cached_property
    def gene_columns(self) -> DataFrame:
        """One row per gene id in a header: ``source_file``, ``field_no`` (1-based) and ``gene_id``."""
        return _explode_fields(
            self.headers.select("source_file", "genes"), col("genes"), "gene_id"
        ).drop("genes")

    def with_header(self, lines: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``header_text`` and ``genes`` onto a subset of this matrix's lines."""
        return self.outline.join_per_file(lines, self.headers, how)

    def cells(self, lines: DataFrame) -> DataFrame:
        """Unpivot patient lines to one row per cell: ``field_no``, ``gene_id``, ``cell_text`` and ``expr_value``."""
        lines_with_header = self.with_header(lines).withColumn(
            "is_unusual", expr(_HAS_NONSTANDARD_FIELD)
        )
        value = expr(
            f"if(is_unusual, {parse_number_sql('cell_text')}, double(nullif(cell_text, '')))"
        )
        cells = unpivot_by_gene(lines_with_header, split("line_text", ","), "cell_text")
        return cells.withColumn("expr_value", evaluate_once(value)).drop("is_unusual")

    def numbers(self, lines: DataFrame) -> DataFrame:
        """Unpivot patient lines to one row per numeric cell: ``field_no``, ``gene_id`` and ``expr_value``."""
        return (
            self.cells(lines)
            .where("cell_text != '' AND expr_value IS NOT NULL")
            .drop("cell_text")
        )

    def bad_cells(self) -> DataFrame:
        """Return non-empty, non-numeric cells. Only lines with a nonstandard field are joined and split."""
        if self.is_audited:
            stripped_lines = self.outline.rows.selectExpr(
                "source_file", "line_no", "residue AS line_text"
            )
            nonstandard_lines = Matrix(stripped_lines, labeled=False).patient_lines
        else:
            nonstandard_lines = self.patient_lines.where(_HAS_NONSTANDARD_FIELD)
        return (
            self.cells(nonstandard_lines)
            .where("cell_text != '' AND expr_value IS NULL")
            .drop("expr_value")
        )

    @locked_cached_property
    def bad_cell_summary(self) -> Row:
        """The invalid cell count (``n_cells``) and the file, line, field and text of the first one (``first``)."""
        first_cell = F.min(struct("source_file", "line_no", "field_no", "cell_text"))
        return (
            self.bad_cells()
            .agg(count("*").alias("n_cells"), first_cell.alias("first"))
            .first()
        )

    def lines_without_header(self) -> DataFrame:
        """Return the lines of files that have no header, skipping the scan if there are no such files."""
        files, n_files = self._files_without_header
        if not n_files:
            return self.lines.limit(0)
        return join_lookup(
            self.lines,
            files,
            ["source_file"],
            max_rows=n_files,
            spread_by=["line_no"],
            how="left_semi",
        )

    def readable(self, lines: DataFrame) -> DataFrame:
        """Filter a subset of this matrix's lines to those whose file has a header."""
        files, n_files = self._files_without_header
        if not n_files:
            return lines
        return join_lookup(
            lines,
            files,
            ["source_file"],
            max_rows=n_files,
            spread_by=["line_no"],
            how="left_anti",
        )

    @locked_cached_property
    def _files_without_header(self) -> tuple[DataFrame, int]:
        files = materialize(self.outline.files_without_header)
        return files, files.count()


MatrixSource = LineSource | Matrix


def parse_numeric_fields() -> Column:
    """Parse a line into an array aligned with its header's ``genes``: the value of each numeric cell, else null."""

    def build_sql(value_sql: str) -> str:
        return f"zip_with(split(line_text, ','), genes, (text, gene) -> if(gene != '' AND text != '', {value_sql}, NULL))"

    return expr(
        f"if({_HAS_NONSTANDARD_FIELD}, {build_sql(parse_number_sql('text'))}, {build_sql('double(text)')})"
    )


def unpivot_by_gene(lines: DataFrame, values: Column, value_col: str) -> DataFrame:
    """Unpivot lines joined with their header to ``field_no``, ``gene_id`` and the matching element of ``values``."""
    cells = _explode_fields(lines, values, value_col).withColumn(
        "gene_id", try_element_at("genes", "field_no")
    )
    return cells.where("gene_id IS NOT NULL").drop("line_text", "header_text", "genes")


def _strip_plain_numbers() -> Column:
    """Strip plain numbers from lines with nonstandard fields, keeping commas so invalid cells stay in position."""

    def strip_segment(segment: Column) -> Column:
        n_commas = octet_length(segment) - octet_length(F.replace(segment, lit(",")))
        return concat(first_field(segment), repeat(lit(","), n_commas))

    def join_segments(segments: Column) -> Column:
        return when(
            size(segments) > 1, array_join(transform(segments, strip_segment), ",")
        )

    return bind_once(
        split("line_text", _NONSTANDARD_FIELD_PATTERN), join_segments
    ).alias("residue")


def _explode_fields(df: DataFrame, values: Column, value_col: str) -> DataFrame:
    """Explode the non-null elements of ``values`` into ``value_col``, along with their 1-based ``field_no``."""
    # A lambda inside the generator would exclude it from codegen, which avoids copying the row's other arrays.
    exploded = df.withColumn("elements", values).selectExpr(
        "*", f"posexplode_outer(elements) AS (offset, {value_col})"
    )
    return exploded.where(f"{value_col} IS NOT NULL").selectExpr(
        *df.columns, "offset + 1 AS field_no", value_col
    )
