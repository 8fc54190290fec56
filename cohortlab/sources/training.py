"""Training files in LibSVM text format: ``label index:value index:value ...``."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, transform

from cohortlab import filesystem
from cohortlab.functions.arrays import evaluate_once, scatter, fill_nulls_with_zero
from cohortlab.functions.text import (
    UNPADDED_NUMBER_PATTERN,
    is_finite_sql,
    full_match_sql,
)
from cohortlab.runtime import materialize, repartition_if_needed
from cohortlab.sources.catalogue import Slots
from cohortlab.sources.lines import LINE_COLUMNS, LineSource, read_lines, write_lines

log = logging.getLogger(__name__)

# Sidecar file of a training file or model that maps each feature to its cluster. Spark's readers skip it.
SLOTS_FILE = "_slots.json"

# A label and its ``index:number`` pairs. The quantifier is possessive so that lines of any length can be matched.
_VALID_LINE_PATTERN = (
    rf" *{UNPADDED_NUMBER_PATTERN}(?: +[0-9]{{1,6}}:{UNPADDED_NUMBER_PATTERN})*+ *"
)


@dataclass(frozen=True)
class Examples:
    """Training examples with a ``label`` and a ``features`` array of length ``width``, where null represents 0."""

    frame: DataFrame
    width: int

    def where(self, condition: Column) -> Examples:
        """Filter the examples by a condition."""
        return Examples(self.frame.where(condition), self.width)


def parse_training_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``status`` and, if it is valid, its ``label``, ``indexes``, ``values`` and ``last_index``.

    Blank lines and comments are ``ignored``. A line is ``valid`` if its label is a number equal to 0 or 1 and its
    other tokens are ``index:number`` with positive, strictly increasing indexes. Any other line is ``invalid``.
    """
    parse_sql = f"""
        CASE WHEN {full_match_sql("line_text", _VALID_LINE_PATTERN)} THEN struct(
            double(substring_index(ltrim(line_text), ' ', 1)) AS label,
            CAST(regexp_extract_all(line_text, ' ([0-9]++):') AS array<int>) AS indexes,
            CAST(regexp_extract_all(line_text, ':([^ ]++)') AS array<double>) AS values
        ) END
    """
    is_valid = f"""
        numbers.label IN (0, 1)
        AND NOT array_contains(numbers.indexes, 0)
        AND numbers.indexes = array_distinct(sort_array(numbers.indexes))
        AND {is_finite_sql("greatest(array_max(numbers.values), -array_min(numbers.values), 0)")}
    """
    is_ignored = "left(ltrim(line_text), 1) IN ('', '#')"
    parsed_df = repartition_if_needed(lines_df, "source_file", "line_no").withColumn(
        "numbers", evaluate_once(expr(parse_sql))
    )
    return parsed_df.withColumn("is_valid", expr(is_valid)).selectExpr(
        *LINE_COLUMNS,
        f"CASE WHEN is_valid THEN 'valid' WHEN {is_ignored} THEN 'ignored' ELSE 'invalid' END AS status",
        "if(is_valid, int(numbers.label), NULL) AS label",
        "if(is_valid, numbers.indexes, NULL) AS indexes",
        "if(is_valid, numbers.values, NULL) AS values",
        "if(is_valid, coalesce(array_max(numbers.indexes), 0), NULL) AS last_index",
    )


@dataclass(frozen=True)
class TrainingFiles:
    """Parsed and materialized training files. ``width`` is the largest feature index on any valid line."""

    parsed: DataFrame
    width: int

    @classmethod
    def read(
        cls, spark: SparkSession, source: LineSource, rejects: str | None = None
    ) -> TrainingFiles:
        """Parse text files or a line table, warn about invalid lines and write them to ``rejects`` if given."""
        parsed_df = materialize(parse_training_lines(read_lines(spark, source)))
        width, n_invalid, first_invalid = parsed_df.selectExpr(
            "coalesce(max(last_index), 0)",
            "count_if(status = 'invalid')",
            "min(if(status = 'invalid', struct(source_file, line_no), NULL))",
        ).first()
        if n_invalid:
            log.warning(
                "skipped %d invalid training lines, the first in %s line %d",
                n_invalid,
                *first_invalid,
            )
        if rejects is not None:
            parsed_df.where("status = 'invalid'").select(*LINE_COLUMNS).write.parquet(
                rejects
            )
        return cls(parsed_df, width)

    @property
    def examples(self) -> Examples:
        """The valid lines as fixed-width feature vectors, with null where a line omits an index."""
        features = scatter(col("indexes"), col("values"), lit(self.width))
        valid_df = self.parsed.where("status = 'valid'")
        return Examples(
            valid_df.select(*LINE_COLUMNS, "label", features.alias("features")),
            self.width,
        )


def write_training_file(
    examples_df: DataFrame, slots: Slots, path: str, *, single_file: bool = False
) -> None:
    """Write ``label`` and ``features`` with every index, zeros included, so that feature positions stay stable."""
    pairs = transform(
        fill_nulls_with_zero("features"),
        lambda value, offset: concat_ws(":", offset + 1, value),
    )
    write_lines(
        examples_df, concat_ws(" ", "label", pairs), path, single_file=single_file
    )
    write_slots(examples_df.sparkSession, path, slots)


def write_slots(spark: SparkSession, folder: str, slots: Slots) -> None:
    """Write the feature-to-cluster mapping of a training file or model to its sidecar file."""
    filesystem.write_json(spark, f"{folder}/{SLOTS_FILE}", slots)


def read_slots(spark: SparkSession, source: LineSource) -> Slots | None:
    """Read the slots from the sidecar file of a training file or model. Return None for external training files."""
    slots = (
        filesystem.read_json(spark, f"{source}/{SLOTS_FILE}")
        if isinstance(source, str)
        else None
    )
    return None if slots is None else tuple(slots)
