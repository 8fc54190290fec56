"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
)

from cohortlab import filesystem
from cohortlab.errors import InvalidArgument
from cohortlab.runtime import materialize, create_scratch_folder, create_small_df

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Written last as a commit marker, so a partially saved index or model is never loaded.
SETTINGS_FILE = "_settings.json"


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.where(col("doc_id").isNotNull())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the row whose text sorts first."""
    row_number_col = unique_column_name(docs, "row_no")
    ranked = drop_null_ids(docs).withColumn(
        row_number_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return ranked.where(col(row_number_col) == 1).drop(row_number_col)


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. Unlike a checkpoint, this allows column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/table"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def save_tables(path: str, settings: Mapping[str, Any], **tables: DataFrame) -> None:
    """Write the tables and settings of an index or model to a new directory."""
    spark = next(iter(tables.values())).sparkSession
    filesystem.require_new_paths(spark, path)
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}")
    filesystem.write_json(spark, f"{path}/{SETTINGS_FILE}", settings)


def load_tables(
    spark: SparkSession, path: str, **schemas: str
) -> tuple[dict[str, Any], dict[str, DataFrame]]:
    """Load the settings and tables written by ``save_tables``."""
    settings = filesystem.read_json(spark, f"{path}/{SETTINGS_FILE}")
    if settings is None:
        raise InvalidArgument(f"{path} holds no completely saved index or model")
    return settings, {
        name: spark.read.schema(schema).parquet(f"{path}/{name}")
        for name, schema in schemas.items()
    }


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add a column per entry in ``sums`` with the exclusive prefix sum of that integer expression.

    Rows are range-partitioned by ``order_by``. Each task computes a running total for its partition and adds the total
    of all preceding partitions, taken from an offsets table with one row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    totals = sorted(
        partitioned.groupBy("range_no")
        .agg(*(F.sum(v).alias(name) for name, v in sums.items()))
        .collect()
    )
    start_offsets = (
        accumulate((row[name] for row in totals), initial=0) for name in sums
    )
    schema = ", ".join(["range_no int", *(f"{name} bigint" for name in sums)])
    offsets = create_small_df(
        df.sparkSession, zip((row.range_no for row in totals), *start_offsets), schema
    )
    window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        name: col(name) + F.sum(value).over(window) - value
        for name, value in sums.items()
    }
    return (
        partitioned.join(broadcast(offsets), "range_no")
        .withColumns(prefix_sums)
        .drop("range_no")
    )
