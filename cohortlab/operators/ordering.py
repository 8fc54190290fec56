"""Global row numbers and running minima without a single-partition sort.

The table is range-partitioned, sorted and materialized. Each partition then needs only one scalar from the others.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, spark_partition_id

from cohortlab.functions.arrays import nested_literal
from cohortlab.runtime import materialize, row_number_in_partition


class SortedTable:
    """A sorted table. ``rows`` adds a 1-based ``position`` and partition id ``range_no``; ``size`` is the row count."""

    def __init__(self, df: DataFrame, order: Sequence[Column | str]) -> None:
        position_columns = {
            "range_no": spark_partition_id(),
            "position": row_number_in_partition(),
        }
        sorted_df = materialize(df.orderBy(*order).withColumns(position_columns))
        partition_offsets, self.size = {}, 0
        for range_no, n_rows in sorted(sorted_df.groupBy("range_no").count().collect()):
            partition_offsets[range_no] = self.size
            self.size += n_rows
        self.rows = sorted_df.withColumn(
            "position", col("position") + _lookup_by_range(partition_offsets, "bigint")
        )

    def least_from_here_on(self, value: Column) -> Column:
        """Return a column for ``rows`` with the minimum finite ``value`` over the current and all following rows."""
        min_after_partition, running_min = {}, math.inf
        for range_no, partition_min in sorted(
            self.rows.groupBy("range_no").agg(F.min(value)).collect(), reverse=True
        ):
            min_after_partition[range_no] = (
                running_min if running_min < math.inf else None
            )
            running_min = min(running_min, partition_min)
        reverse_window = Window.partitionBy("range_no").orderBy(desc("position"))
        return least(
            F.min(value).over(reverse_window),
            _lookup_by_range(min_after_partition, "double"),
        )


def _lookup_by_range(
    values_by_range: Mapping[int, float | None], data_type: str
) -> Column:
    lookup_values = [
        values_by_range.get(range_no)
        for range_no in range(max(values_by_range, default=0) + 1)
    ]
    return nested_literal(lookup_values, f"array<{data_type}>")[col("range_no")]
