"""Study conventions: class labels, cluster ordering, fold assignment and UTC dates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    conv,
    date_format,
    date_from_unix_date,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    substring,
    unix_micros,
    when,
)

from cohortlab.errors import InvalidArgument

CASE = 1
CONTROL = 0
MISSING_DIAGNOSIS = "NA"
# Diagnosis codes for mild cognitive impairment, which is neither case nor control.
MILDER_STAGES = ("2", "3")

DEFAULT_FOLDS = 3
DEFAULT_SEED = 42

MICROSECONDS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class Classes:
    """Diagnosis codes for each class. By default, cases are 4 and 5 (Alzheimer's) and controls 1 (no impairment)."""

    case_codes: tuple[str, ...] = ("4", "5")
    control_codes: tuple[str, ...] = ("1",)

    def __post_init__(self) -> None:
        if overlap := set(self.case_codes) & set(self.control_codes):
            raise InvalidArgument(f"diagnosis {min(overlap)} cannot be in both classes")

    def label(self, diagnosis: Column) -> Column:
        """Return 1 for a case, 0 for a control, else null. Codes are matched as exact strings, so "4.0" is neither."""
        return when(diagnosis.isin(*self.case_codes), CASE).when(
            diagnosis.isin(*self.control_codes), CONTROL
        )


def cluster_sort_key(id_col: str = "cluster_id") -> Column:
    """Build a struct that sorts cluster ids numerically (9 before 10), then as strings. Field ``id`` holds the id."""
    return struct(
        col(id_col).try_cast("bigint").alias("number"), col(id_col).alias("id")
    )


def assign_fold(
    key_col: str, n_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> Column:
    """Assign a 0-based fold by hashing the key, independent of row order, partitioning and other rows."""
    digest = md5(concat(lit(f"{seed}:"), key_col))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % n_folds).cast("int")


def training_folds(fold_col: str, n_folds: int) -> Column:
    """Return the folds whose training set includes the row, which is every fold except its own."""
    return array_remove(sequence(lit(0), lit(n_folds - 1)), col(fold_col))


def utc_date(timestamp_col: str) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    micros = unix_micros(timestamp_col)
    midnight = micros - pmod(micros, lit(MICROSECONDS_PER_DAY))
    return date_from_unix_date((midnight / MICROSECONDS_PER_DAY).cast("int"))


def utc_month(timestamp_col: str) -> Column:
    """Return the timestamp's UTC month as YYYY-MM."""
    return date_format(utc_date(timestamp_col).cast("timestamp_ntz"), "yyyy-MM")
