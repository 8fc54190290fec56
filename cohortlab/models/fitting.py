"""Training data preparation for MLlib estimators."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cohortlab.errors import NotEnoughData
from cohortlab.functions.arrays import fill_nulls_with_zero
from cohortlab.runtime import materialize
from cohortlab.sources.training import Examples

VECTOR = "vector"
WEIGHT = "weight"

# An iterative fit launches hundreds of jobs, so each partition must be large enough to amortize task overhead, yet
# small enough to fit in memory.
MIN_VALUES_PER_TASK = 250_000
MAX_VALUES_PER_TASK = 16_000_000


def to_feature_vector() -> Column:
    """Convert ``features`` to an MLlib vector, replacing nulls with 0.

    MLlib requires at least one feature, so an empty array becomes ``[0.0]``.
    """
    return array_to_vector(
        fill_nulls_with_zero(expr("if(size(features) = 0, array(0D), features)"))
    ).alias(VECTOR)


def prepare_training_rows(examples: Examples, *split_columns: str) -> DataFrame:
    """Deduplicate examples into materialized rows of ``label``, feature vector and weight (the occurrence count).

    Partitioning and sort order depend only on the values, so a fit sees the same rows in the same order and produces
    the same model regardless of the input layout. Deduplication also prevents skew from heavily repeated rows.
    ``split_columns`` are retained so that several fits can each filter their own rows from one result.
    """
    n_examples = examples.frame.count()
    if not n_examples:
        raise NotEnoughData("there are no examples to train on")
    n_values = n_examples * max(examples.width, 1)
    parallelism = examples.frame.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(parallelism, math.ceil(n_values / MIN_VALUES_PER_TASK))
    n_partitions = max(n_partitions, math.ceil(n_values / MAX_VALUES_PER_TASK))
    deduplicated = examples.frame.groupBy(
        "label", fill_nulls_with_zero("features").alias("features"), *split_columns
    ).count()
    # Hash in single precision to drop the low-order bits, which vary with the summation order of a score's terms.
    hashed = deduplicated.withColumn(
        "place", expr("xxhash64(label, CAST(features AS array<float>))")
    )
    partitioned = hashed.repartition(n_partitions, "place").sortWithinPartitions(
        "place", "label", "features", *split_columns
    )
    return materialize(
        partitioned.select(
            "label",
            to_feature_vector(),
            expr(f"double(count) AS {WEIGHT}"),
            *split_columns,
        )
    )
