"""Access a study folder, which stores each of a study's tables as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlab.runtime import create_scratch_folder
from cohortlab.sources.catalogue import Catalogue
from cohortlab.sources.lines import DELIVERED_LINES_SCHEMA, LINES_SCHEMA
from cohortlab.sources.matrix import Matrix
from cohortlab.sources.records import READINGS_SCHEMA, UPDATES_SCHEMA

SCHEMAS = {
    "labeled_lines": DELIVERED_LINES_SCHEMA,
    "unlabeled_lines": DELIVERED_LINES_SCHEMA,
    "labeled_part_lines": f"{LINES_SCHEMA}, received_at timestamp",
    "cluster_lines": LINES_SCHEMA,
    "revised_cluster_lines": LINES_SCHEMA,
    "selection_lines": LINES_SCHEMA,
    "training_lines": LINES_SCHEMA,
    "gene_readings": READINGS_SCHEMA,
    "diagnosis_updates": UPDATES_SCHEMA,
}

# The selection used to build the study's model, and a broader one to prune.
MAIN_SELECTION = "main.csv"
BROAD_SELECTION = "broad.csv"


@dataclass(frozen=True)
class Study:
    """Lazy access to the tables of a study folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def labeled(self) -> Matrix:
        """The matrices of patients with a diagnosis."""
        return Matrix(self.table("labeled_lines"))

    @cached_property
    def unlabeled(self) -> Matrix:
        """The matrices of patients to diagnose."""
        return Matrix(self.table("unlabeled_lines"), labeled=False)

    @cached_property
    def catalogue(self) -> Catalogue:
        """The current cluster catalogue."""
        return Catalogue(self.table("cluster_lines"))

    def selection(self, file_name: str = MAIN_SELECTION) -> DataFrame:
        """Return the lines of one selection file."""
        return self.table("selection_lines").where(col("source_file") == file_name)

    def output(self, name: str) -> str:
        """Return a job output path in the shared scratch folder, which lasts until the application ends."""
        return f"{self._scratch}/{name}"

    @cached_property
    def _scratch(self) -> str:
        return create_scratch_folder(self.spark)
