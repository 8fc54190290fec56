"""Field and number parsing for comma-separated text. Quoting is not supported and fields are not trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, split_part, substring_index

# The first field of a matrix header line.
HEADER_MARKER = "PATIENT_ID"

# All accepted number formats. Stricter than Spark's cast, which also accepts "3.5f", "0x1p3", "NaN" and "inf".
UNPADDED_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = rf" *{UNPADDED_NUMBER_PATTERN} *"
# Fast path for the common format: cheap to match and too short to overflow a double.
PLAIN_NUMBER_PATTERN = r"-?+[0-9]{1,100}+\.?+[0-9]{0,100}+"


def full_match_sql(expr: str, pattern: str) -> str:
    """Build a SQL predicate that checks whether the entire string matches a regular expression."""
    return rf"{expr} RLIKE r'\A(?:{pattern})\z'"


def first_field(line: Column | str) -> Column:
    """Return the text before the first comma."""
    return substring_index(line, ",", 1)


def second_field(line: Column | str) -> Column:
    """Return the second field, or an empty string if there is none. Avoids splitting the rest of the line."""
    return split_part(substring_index(line, ",", 2), lit(","), lit(2))


def drop_second_field(line: Column | str) -> Column:
    """Remove the second field and its leading comma from the line."""
    return regexp_replace(line, r"\A([^,]*+),[^,]*+", "$1")


def count_fields(line_col: str) -> Column:
    """Count the fields without splitting the line."""
    return F.expr(
        f"octet_length({line_col}) - octet_length(replace({line_col}, ',', '')) + 1"
    )


def is_header_line() -> Column:
    """Check whether ``line_text`` is a matrix header line."""
    return first_field("line_text") == HEADER_MARKER


def is_patient_line() -> Column:
    """Check whether ``line_text`` is a matrix patient line."""
    return ~first_field("line_text").isin("", HEADER_MARKER)


def is_finite_sql(expr: str) -> str:
    """Build a SQL predicate that is false for NaN and infinite values, and null for null input."""
    return f"abs({expr}) < double('inf')"


def parse_number_sql(expr: str) -> str:
    """Build a SQL expression that parses a column or lambda variable as a finite double, or null if invalid."""
    parsed = f"try_cast({expr} AS double)"
    is_number = f"{full_match_sql(expr, PLAIN_NUMBER_PATTERN)} OR {full_match_sql(expr, NUMBER_PATTERN)} AND {is_finite_sql(parsed)}"
    return f"if({is_number}, {parsed}, NULL)"
