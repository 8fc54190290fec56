"""Aggregate gene values into scores: one sum per subject and gene set.

Empty and invalid cells are skipped, never treated as 0: a partially measured set gets a partial sum, and an unmeasured
set gets no score. Duplicates count every time, whether a gene repeats in a set or header, or a whole line repeats.

Logically, scoring joins values to sets on the gene and sums per subject and set (``join_scores``). This path handles
long-format readings, and matrices when the sets are too large to broadcast. However, the join expands one matrix line
into thousands of rows and shuffles hundreds of sums for it. When the sets are small enough, each line is instead
multiplied by them map-side. Most patients have a single line, so their sums are final and are never shuffled. Only
returning patients (those with multiple lines) need a group-by, which partially aggregates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, pmod, when

from cohortlab import joins
from cohortlab.functions.arrays import collect_scattered
from cohortlab.functions.statistics import MOMENTS, merge_moments, moment_aggregates
from cohortlab.functions.study import Classes
from cohortlab.joins import build_id_lookup
from cohortlab.operators import kernels, ranking
from cohortlab.runtime import concurrently, locked_cached_property, materialize
from cohortlab.sources.catalogue import Catalogue
from cohortlab.sources.matrix import Matrix, unpivot_by_gene
from cohortlab.sources.records import class_readings

# Sentinel id for the set of all genes. It cannot collide with a cluster or gene id.
ALL_GENES = ""
# Scoring this many readings builds a hash table of about 30 MB. To approach that size, the task count may be a few
# times the session's shuffle partition count.
READINGS_PER_TASK = 20_000
TASKS_PER_SHUFFLE_PARTITION = 4
# A patient bucket is skewed if it holds more than this multiple of the average number of readings per task.
CROWDED_SHARES = 2

_KERNEL_TYPES = {
    "dense_sums": "array<double>",
    "dense_means": "array<double>",
    "set_nos": "array<int>",
    "sums": "array<double>",
    "counts": "array<bigint>",
}


@dataclass(frozen=True)
class GeneSets:
    """Gene sets to score. ``members`` maps the string column ``key`` to ``gene_id``, with one row per occurrence."""

    members: DataFrame
    key: str = "cluster_id"

    @locked_cached_property
    def broadcastable(self) -> pa.Table | None:
        """The members as an Arrow table of ``set_id`` and ``gene_id``, or None if too large to broadcast."""
        head = (
            self.members.selectExpr(f"{self.key} AS set_id", "gene_id")
            .limit(joins.BROADCAST_ROWS + 1)
            .toArrow()
        )
        return head if joins.can_broadcast(len(head)) else None

    @cached_property
    def ids(self) -> list[str] | None:
        """The set ids in lexicographic order, or None if the sets are too large to broadcast."""
        return (
            None
            if self.broadcastable is None
            else sorted(self.broadcastable["set_id"].unique().to_pylist())
        )

    def among(self, keys_df: DataFrame) -> GeneSets:
        """Filter to the sets whose key appears in ``keys_df``."""
        return GeneSets(self.members.join(keys_df, self.key, "left_semi"), self.key)

    def with_all_genes(self) -> GeneSets:
        """Add the ``ALL_GENES`` set, in which a subject has a score if and only if it has one in any other set."""
        genes = self.members.select(
            lit(ALL_GENES).alias(self.key), "gene_id"
        ).distinct()
        return GeneSets(self.members.select(*genes.columns).union(genes), self.key)

    def attach(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Join ``rows`` to the set members on ``gene_id``. The ``spread_by`` columns salt skewed genes."""
        if self.broadcastable is None:
            return joins.join_salted(
                rows, self.members, ["gene_id"], spread_by=spread_by
            )
        return rows.join(broadcast(self.members), "gene_id")


def build_cluster_sets(catalogue: Catalogue) -> GeneSets:
    """Build one gene set per catalogue cluster."""
    return GeneSets(catalogue.listings)


def build_single_gene_sets(genes: DataFrame) -> GeneSets:
    """Build one single-gene set per distinct ``gene_id``."""
    return GeneSets(genes.select("gene_id").distinct(), "gene_id")


@dataclass(frozen=True)
class Rescaling:
    """An expression, ``values``, with one double per field, to score instead of a line's raw values.

    It may reference the columns of ``headers``, which is the matrix's headers table, optionally joined with per-field
    statistics.
    """

    headers: DataFrame
    values: Column


def join_scores(
    values: DataFrame,
    sets: GeneSets,
    subject: Sequence[str],
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute ``score`` and ``n_values`` per subject and set from rows with ``gene_id`` and ``expr_value``.

    Values are pre-aggregated per subject and gene, so even a skewed subject has only one row per gene. These rows are
    repartitioned by subject before the join fans them out, so the join output needs no shuffle.
    """
    per_gene = values.groupBy(*subject, "gene_id").agg(
        F.sum("expr_value").alias("total"), count("*").alias("n")
    )
    partitioned = (
        per_gene.repartition(n_tasks, *subject)
        if n_tasks
        else per_gene.repartition(*subject)
    )
    joined = sets.attach(partitioned, spread_by=subject)
    return joined.groupBy(*subject, sets.key).agg(
        F.sum("total").alias("score"), F.sum("n").alias("n_values")
    )


def score_readings(readings: DataFrame, sets: GeneSets, max_readings: int) -> DataFrame:
    """Apply ``join_scores`` per patient and class, sizing tasks for up to ``max_readings`` labeled readings."""
    return join_scores(
        readings,
        sets,
        ["patient_id", "label"],
        _estimate_scoring_tasks(readings.sparkSession, max_readings),
    )


def score_assay(
    raw_readings: DataFrame, sets: GeneSets, classes: Classes = Classes()
) -> DataFrame:
    """Deduplicate redelivered readings and apply ``score_readings`` to the cases and controls.

    Duplicates of a reading share the same patient, class and gene, so one shuffle on those keys serves both the
    deduplication and the per-gene sum. A skewed patient could overload a task, so readings are first counted per
    patient hash bucket. Skewed buckets are deduplicated in a separate shuffle that distributes their rows evenly.
    """
    spark = raw_readings.sparkSession
    n_partitions = _get_shuffle_partitions(spark)
    bucket = pmod(F.hash("patient_id"), lit(TASKS_PER_SHUFFLE_PARTITION * n_partitions))
    bucket_sizes = dict(raw_readings.groupBy(bucket).count().collect())
    n_readings = sum(bucket_sizes.values())
    n_tasks = _estimate_scoring_tasks(spark, n_readings)
    skewed_sizes = {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size > CROWDED_SHARES * n_readings / n_tasks
    }
    is_skewed = bucket.isin(list(skewed_sizes))

    partition_keys = ["patient_id", classes.label(col("diagnosis")), "gene_id"]
    unskewed = class_readings(
        raw_readings.where(~is_skewed).repartition(
            max(n_tasks, n_partitions), *partition_keys
        ),
        classes,
    )
    skewed = class_readings(raw_readings.where(is_skewed), classes)
    return score_readings(unskewed, sets, n_readings).union(
        score_readings(skewed, sets, sum(skewed_sizes.values()))
    )


def _estimate_scoring_tasks(spark: SparkSession, max_readings: int) -> int:
    """Estimate the task count, since Spark sizes tasks by shuffle volume and cannot anticipate the join's fan-out."""
    return min(
        max_readings // READINGS_PER_TASK + 1,
        TASKS_PER_SHUFFLE_PARTITION * _get_shuffle_partitions(spark),
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class Scorer:
    """Scores matrix lines against gene sets.

    ``lines`` is a subset of the matrix's patient lines, by default the cases and controls, and may have extra columns.
    Lines are grouped by the ``subject`` columns, by default patient and class, and summed into one score. If
    ``subject`` omits ``patient_id``, it must identify a single line.

    The constructor eagerly computes the matrix outline and checks the size of the sets, unless already cached. The
    returned DataFrames are lazy.
    """

    def __init__(
        self,
        matrix: Matrix,
        sets: GeneSets,
        *,
        lines: DataFrame | None = None,
        subject: Sequence[str] | None = None,
        rescaling: Rescaling | None = None,
    ) -> None:
        self._matrix = matrix
        self._sets = sets
        self._lines = matrix.subject_lines if lines is None else lines
        self._subject = list(subject or matrix.subject)
        self._strata = [column for column in self._subject if column != "patient_id"]
        self._rescaling = rescaling
        self._outline, members = concurrently(
            matrix.lines.sparkSession,
            lambda: matrix.outline,
            lambda: sets.broadcastable,
        )
        self._sets_fit_in_tasks = members is not None
        self._headers = rescaling.headers if rescaling else matrix.headers

    def scores(self, *, counted: bool = False) -> DataFrame:
        """Return the ``score`` per subject and set with at least one value, plus ``n_values`` if ``counted``."""
        measures = ["score", "n_values"] if counted else ["score"]
        if self._sets_fit_in_tasks:
            single, returning = self._split_scores(self._subject, measures)
            scores = self._named(single.union(returning))
        else:
            scores = self._by_join(self._sets, self._subject)
        return scores.select(*self._subject, self._sets.key, *measures)

    def scores_by(self, column: str) -> tuple[DataFrame, DataFrame]:
        """Return scores per subject, set and ``column``, split into known single-line subjects and all others."""
        columns = [*self._subject, column]
        if self._sets_fit_in_tasks:
            single, returning = self._split_scores(columns, ["score"])
            return self._named(single), self._named(returning)
        scores = self._by_join(self._sets, columns).drop("n_values")
        return scores.limit(0), scores

    def moments(self) -> DataFrame:
        """Compute score moments per set and stratum (the subject columns other than ``patient_id``).

        To scan the matrix only once, one aggregation computes both the moments of all single-line patients and the
        total of each returning patient. A second aggregation merges those totals into the moments.
        """
        if not self._sets_fit_in_tasks:
            return ranking.moments(self.scores(), [self._sets.key, *self._strata])
        keys = ["set_no", *self._strata]
        lines = self._headed_lines().withColumn(
            "returning_id", expr("if(is_returning, patient_id, '')")
        )
        line_scores = self._line_scores(
            lines, [*self._strata, "returning_id"], self._whole_index, ["score"]
        )
        is_single = col("returning_id") == ""
        score = col("score")
        partial_aggs = line_scores.groupBy(*keys, "returning_id").agg(
            *moment_aggregates(when(is_single, score)),
            F.sum(when(~is_single, score)).alias("total"),
        )
        single_moments = [F.max(name) for name in MOMENTS]
        return self._named(
            partial_aggs.groupBy(*keys).agg(
                *merge_moments(single_moments, moment_aggregates("total"))
            )
        )

    def t_scores(self) -> DataFrame:
        """Compute case-control contrasts per set, within each stratum other than the class label."""
        strata = [column for column in self._strata if column != "label"]
        return ranking.compute_contrasts(self.moments(), [*strata, self._sets.key])

    def vectors(
        self, set_ids: Sequence[str], *, averaged: bool = False, eager: bool = False
    ) -> DataFrame:
        """Build a ``features`` array, in ``set_ids`` order, for each subject scored in any of those sets.

        Unscored features are null. If ``averaged``, each feature is a mean instead of a sum. Returning patients need a
        separate scan, unless sums are requested with ``eager``, which scores all lines in one pass and materializes
        the result in the shared folder.
        """
        measures = ["score", "n_values"] if averaged else ["score"]
        features = collect_scattered(
            expr("set_no + 1"), expr(" / ".join(measures)), lit(len(set_ids))
        )

        def collect_features(scores: DataFrame) -> DataFrame:
            return scores.groupBy(*self._subject).agg(features.alias("features"))

        sets = self._sets
        if not self._sets_fit_in_tasks:
            set_lookup = build_id_lookup(self._lines, set_ids, sets.key, "set_no")
            sets = sets.among(set_lookup)
            if sets.broadcastable is None:
                return collect_features(
                    self._by_join(sets, self._subject).join(set_lookup, sets.key)
                )
        index = kernels.build_set_index(
            sets.broadcastable, set_ids, self._matrix.leading_fields
        )
        if eager and not averaged:
            line_sums = self._multiply(
                self._headed_lines(),
                [*self._subject, "is_returning"],
                index,
                ["dense_sums"],
            )
            line_sums = materialize(
                line_sums.withColumnRenamed("dense_sums", "features")
            )
            terms = line_sums.where("is_returning").selectExpr(
                "*", "posexplode_outer(features) AS (set_no, term)"
            )
            terms = terms.where("term IS NOT NULL").groupBy(*self._subject, "set_no")
            returning_vectors = collect_features(
                terms.agg(F.sum("term").alias("score"))
            )
            return (
                line_sums.where("NOT is_returning")
                .select(*returning_vectors.columns)
                .union(returning_vectors)
            )
        single, returning = self._split_lines()
        single_vectors = self._multiply(
            single, self._subject, index, ["dense_means" if averaged else "dense_sums"]
        )
        returning_vectors = collect_features(
            self._added_scores(returning, self._subject, index, measures)
        )
        return single_vectors.toDF(*returning_vectors.columns).union(returning_vectors)

    def _by_join(self, sets: GeneSets, columns: Sequence[str]) -> DataFrame:
        if self._rescaling is None:
            return join_scores(self._matrix.numbers(self._lines), sets, columns)
        lines_with_headers = self._outline.join_per_file(self._lines, self._headers)
        return join_scores(
            unpivot_by_gene(lines_with_headers, self._rescaling.values, "expr_value"),
            sets,
            columns,
        )

    @cached_property
    def _whole_index(self) -> kernels.SetIndex:
        return kernels.build_set_index(
            self._sets.broadcastable, self._sets.ids, self._matrix.leading_fields
        )

    def _headed_lines(self) -> DataFrame:
        may_return = "patient_id" in self._subject
        return self._outline.join_and_mark_returning(
            self._lines, self._headers, may_return=may_return
        )

    def _split_lines(self) -> tuple[DataFrame, DataFrame]:
        """Split lines into those of single-line and of returning patients. Both sides reuse any upstream shuffle."""
        lines = self._headed_lines()
        return lines.where("NOT is_returning"), lines.where("is_returning")

    def _split_scores(
        self, columns: Sequence[str], measures: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        single, returning = self._split_lines()
        return (
            self._line_scores(single, columns, self._whole_index, measures),
            self._added_scores(returning, columns, self._whole_index, measures),
        )

    def _multiply(
        self,
        lines_with_headers: DataFrame,
        columns: Sequence[str],
        index: kernels.SetIndex,
        outputs: list[str],
    ) -> DataFrame:
        """Apply ``kernels.sum_sets``, returning ``columns`` and the ``outputs`` arrays for each line with a sum."""
        values = self._rescaling.values if self._rescaling else col("line_text")
        lines = lines_with_headers.select(
            *columns, *self._outline.header_once(), values.alias("values")
        )
        fields = [
            *lines.dtypes[: len(columns)],
            *((name, _KERNEL_TYPES[name]) for name in outputs),
        ]
        schema = ", ".join(f"{name} {data_type}" for name, data_type in fields)
        kernel = partial(
            kernels.sum_sets,
            index=index,
            known_headers=self._outline.known_headers,
            outputs=outputs,
        )
        return lines.mapInArrow(kernel, schema)

    def _line_scores(
        self,
        lines_with_headers: DataFrame,
        columns: Sequence[str],
        index: kernels.SetIndex,
        measures: Sequence[str],
    ) -> DataFrame:
        """Return one row per line and ``set_no`` with at least one value."""
        array_cols = {
            name: {"score": "sums", "n_values": "counts"}[name] for name in measures
        }
        line_sums = self._multiply(
            lines_with_headers, columns, index, ["set_nos", *array_cols.values()]
        )
        exploded = line_sums.selectExpr(
            "*", "posexplode_outer(set_nos) AS (at, set_no)"
        )
        return exploded.selectExpr(
            *columns,
            "set_no",
            *(f"{array}[at] AS {name}" for name, array in array_cols.items()),
        )

    def _added_scores(
        self,
        lines_with_headers: DataFrame,
        columns: Sequence[str],
        index: kernels.SetIndex,
        measures: Sequence[str],
    ) -> DataFrame:
        """Sum ``_line_scores``, grouped by ``columns`` and ``set_no``."""
        line_scores = self._line_scores(lines_with_headers, columns, index, measures)
        return line_scores.groupBy(*columns, "set_no").agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    def _named(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            build_id_lookup(rows, self._sets.ids, self._sets.key, "set_no"), "set_no"
        ).drop("set_no")


def score_clusters(
    matrix: Matrix, catalogue: Catalogue, *, counted: bool = False
) -> DataFrame:
    """Compute each subject's ``score`` for every cluster in which it has at least one value."""
    return Scorer(matrix, build_cluster_sets(catalogue)).scores(counted=counted)


def compute_cluster_t_scores(matrix: Matrix, catalogue: Catalogue) -> DataFrame:
    """Compute the t-score and underlying class moments for every cluster with a defined t-score."""
    return Scorer(matrix, build_cluster_sets(catalogue)).t_scores()
