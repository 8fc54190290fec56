"""Incremental jobs that update a store. They are idempotent and safe to rerun after an interruption."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, expr, lit, size, xxhash64

from cohortlab.errors import require_integer
from cohortlab.functions.arrays import total
from cohortlab.functions.study import Classes, utc_month
from cohortlab.joins import join_lookup
from cohortlab.operators.scoring import Scorer, build_cluster_sets
from cohortlab.operators.strata import rank_as_of_months
from cohortlab.runtime import (
    compute_checksum,
    map_concurrently,
    materialize,
    create_small_df,
)
from cohortlab.sources.catalogue import Catalogue, CatalogueSource
from cohortlab.sources.matrix import Matrix, MatrixSource, parse_numeric_fields
from cohortlab.sources.records import (
    UPDATES_SCHEMA,
    RecordSource,
    latest_assessment,
    read_records,
    update_rejection_reason,
)
from cohortlab.sources.store import Store, Table

PROFILE_TABLES = {
    "profiles": Table(
        "patient_id string, diagnosis string, received_at timestamp, source_file string, line_no bigint, "
        "n_numbers bigint, value_total double, gene_ids array<string>, expr_values array<double>",
        key=("patient_id",),
        lookup="patient_id",
    ),
}
DIAGNOSIS_TABLES = {
    "patients": Table(
        "patient_id string, file_diagnosis string, received_at timestamp, source_file string, line_no bigint",
        key=("patient_id",),
        lookup="patient_id",
    ),
    "assessments": Table(
        "patient_id string, assessed_at timestamp, update_id bigint, diagnosis string, n_updates bigint",
        key=("patient_id",),
        lookup="patient_id",
    ),
    "updates": Table(
        f"{UPDATES_SCHEMA}, problem string", key=("update_id",), lookup="update_id"
    ),
}
SCORE_TABLES = {
    "membership": Table(
        "cluster_id string, gene_id string, times_listed int", snapshot=True
    ),
    "rescored": Table("cluster_id string", key=("cluster_id",)),
    "scores": Table(
        "patient_id string, label int, cluster_id string, score double, n_values bigint",
        restated_by="rescored",
    ),
}
HISTORY_TABLES = {
    "months": Table("as_of_month string, inputs string", key=("as_of_month",)),
    "rankings": Table(
        "as_of_month string, rank_no int, cluster_id string, t_score double, case_n bigint, control_n bigint",
        restated_by="months",
    ),
}

# Version key for deduplication: a patient's current line is the one with the highest version.
LINE_VERSION = "struct(received_at, source_file, line_no)"


def split_by_arrival(
    df: DataFrame, n_batches: int, arrival_col: str = "received_at"
) -> list[DataFrame]:
    """Split a backlog into batches covering equal time ranges. Each row appears in exactly one batch."""
    require_integer("the number of deliveries", n_batches, 1)
    min_ts, max_ts = df.selectExpr(
        f"min(unix_micros({arrival_col}))", f"max(unix_micros({arrival_col}))"
    ).first()
    if min_ts is None:
        return [df]
    boundaries = sorted(
        {min_ts + (max_ts + 1 - min_ts) * i // n_batches for i in range(n_batches + 1)}
    )
    return [
        df.where(
            f"{arrival_col} >= timestamp_micros({start}) AND {arrival_col} < timestamp_micros({end})"
        )
        for start, end in itertools.pairwise(boundaries)
    ]


def split_files_by_arrival(lines_df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split like ``split_by_arrival``, but keep files whole, batching each by the arrival time of its last line.

    Each batch is materialized in the shared folder, so merging it does not scan any other lines.
    """
    files_df = materialize(
        lines_df.groupBy("source_file").agg(expr("max(received_at) AS completed_at"))
    )
    n_files = files_df.count()
    batches = [
        join_lookup(
            lines_df,
            batch_files_df,
            ["source_file"],
            max_rows=n_files,
            spread_by=["line_no"],
            how="left_semi",
        )
        for batch_files_df in split_by_arrival(files_df, n_batches, "completed_at")
    ]
    return map_concurrently(lines_df.sparkSession, materialize, batches)


def _get_lines_to_upsert(
    lines_df: DataFrame, candidates_df: DataFrame, store: Store, table: str
) -> DataFrame:
    """Return each patient's latest candidate line, unless the table already has the same or a newer version."""
    incoming_df = materialize(
        candidates_df.groupBy("patient_id").agg(expr(f"max({LINE_VERSION}) AS version"))
    )
    n_incoming = incoming_df.count()
    existing_df = store.find(table, incoming_df.select("patient_id"), n_incoming)
    joined_df = incoming_df.join(
        existing_df.selectExpr("patient_id", f"{LINE_VERSION} AS stored"),
        "patient_id",
        "left",
    )
    newer_df = joined_df.where("stored IS NULL OR version > stored").select(
        "version.source_file", "version.line_no"
    )
    return join_lookup(
        lines_df,
        newer_df,
        newer_df.columns,
        max_rows=n_incoming,
        spread_by=["line_no"],
        how="left_semi",
    )


def merge_profiles(spark: SparkSession, matrix: MatrixSource, store: str) -> DataFrame:
    """Upsert complete matrix files into a table with one profile per patient, and return that table.

    A patient's latest line fully replaces earlier ones, regardless of batch order. Only the lines being upserted are
    parsed and written.
    """
    labeled = Matrix.read(spark, matrix)
    target_store = Store(spark, store, PROFILE_TABLES)
    readable_df = labeled.readable(labeled.patient_lines)
    upserts_df = labeled.with_header(
        _get_lines_to_upsert(
            labeled.patient_lines, readable_df, target_store, "profiles"
        )
    )
    numeric_cells = F.filter(
        arrays_zip("genes", parse_numeric_fields().alias("value")),
        lambda cell: cell["value"].isNotNull(),
    )
    profiles_df = upserts_df.withColumn("numbers", numeric_cells).withColumns(
        {
            "n_numbers": size("numbers").cast("bigint"),
            "value_total": total("numbers.value"),
            "gene_ids": col("numbers.genes"),
            "expr_values": col("numbers.value"),
        }
    )
    target_store.commit("files", profiles=profiles_df)
    return target_store.read("profiles")


class DiagnosisRegistry:
    """Tracks each patient's current diagnosis: their latest assessment, falling back to their latest matrix line."""

    def __init__(
        self, spark: SparkSession, store: str, classes: Classes = Classes()
    ) -> None:
        self._tables = Store(spark, store, DIAGNOSIS_TABLES)
        self._classes = classes

    def add_patients(self, matrix: MatrixSource) -> None:
        """Upsert patients from labeled matrix lines, including those from files without a header."""
        lines_df = Matrix.read(
            self._tables.spark, matrix
        ).patient_lines.withColumnRenamed("diagnosis", "file_diagnosis")
        self._tables.commit(
            "patients",
            patients=_get_lines_to_upsert(lines_df, lines_df, self._tables, "patients"),
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Apply assessments once per ``update_id``, quarantining invalid ones and those for unknown patients.

        A quarantined assessment is revalidated each time it is redelivered.
        """
        store = self._tables
        n_updates = updates_df.count()
        applied_df = store.find(
            "updates", updates_df.select("update_id"), n_updates
        ).where("problem IS NULL")
        pending_df = updates_df.distinct().join(applied_df, "update_id", "left_anti")
        patients_df = store.find(
            "patients", updates_df.select("patient_id"), n_updates
        ).select("patient_id", "line_no")
        checked_df = join_lookup(
            pending_df,
            patients_df,
            ["patient_id"],
            max_rows=n_updates,
            spread_by=["update_id"],
            how="left",
        )
        rejection_reason = coalesce(
            update_rejection_reason(),
            expr("if(line_no IS NULL, 'unknown_patient', NULL)"),
        )
        checked_df = materialize(checked_df.withColumn("problem", rejection_reason))

        valid_df = checked_df.where("problem IS NULL").withColumn("n_updates", lit(1))
        existing_df = store.find(
            "assessments", valid_df.select("patient_id"), n_updates
        )
        merged = existing_df.union(valid_df.select(*existing_df.columns)).groupBy(
            "patient_id"
        )
        merged = merged.agg(
            latest_assessment().alias("latest"), expr("sum(n_updates) AS n_updates")
        )
        store.commit(
            "updates",
            updates=checked_df,
            assessments=merged.select("patient_id", "latest.*", "n_updates"),
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined assessments, with the rejection reason in ``problem``."""
        return self._tables.read("updates").where("problem IS NOT NULL")

    def current(self) -> DataFrame:
        """Return the current diagnosis for each registered patient."""
        diagnosis = coalesce("diagnosis", "file_diagnosis")
        patients_df = self._tables.read("patients").join(
            self._tables.read("assessments"), "patient_id", "left"
        )
        return patients_df.select(
            "patient_id",
            "file_diagnosis",
            diagnosis.alias("current_diagnosis"),
            self._classes.label(diagnosis).alias("label"),
            "update_id",
            expr("coalesce(n_updates, 0) AS n_updates"),
        )


def merge_diagnosis_updates(
    spark: SparkSession,
    updates: RecordSource,
    store: str,
    *,
    matrix: MatrixSource | None = None,
) -> DataFrame:
    """Merge a batch of assessments into the diagnosis registry and return the current diagnoses.

    If ``matrix`` is given, its patients are registered first.
    """
    registry = DiagnosisRegistry(
        spark, store, matrix.classes if isinstance(matrix, Matrix) else Classes()
    )
    if matrix is not None:
        registry.add_patients(matrix)
    registry.merge(read_records(spark, updates, UPDATES_SCHEMA))
    return registry.current()


def apply_catalogue_release(
    spark: SparkSession, matrix: MatrixSource, catalogue: CatalogueSource, store: str
) -> DataFrame:
    """Update a matrix's stored ``scores`` to match a full catalogue release, and return the changes.

    The store keeps a snapshot of the membership used for scoring, so only clusters whose genes changed are rescored.
    If the store is empty, every score is an insert.
    """
    release = Catalogue.read(spark, catalogue)
    target_store = Store(spark, store, SCORE_TABLES)
    retractions_df = target_store.read("membership").selectExpr(
        "cluster_id", "gene_id", "-times_listed AS change"
    )
    deltas = retractions_df.union(release.listings.selectExpr("*", "1")).groupBy(
        "cluster_id", "gene_id"
    )
    changed_ids_df = materialize(
        deltas.agg(expr("sum(change) AS net"))
        .where("net != 0")
        .select("cluster_id")
        .distinct()
    )
    n_changed = changed_ids_df.count()

    def filter_to_changed_clusters(df: DataFrame, score_alias: str) -> DataFrame:
        scores_df = df.selectExpr(
            "cluster_id", "patient_id", "label", f"score AS {score_alias}"
        )
        lookup_keys = ["cluster_id"]
        return join_lookup(
            scores_df,
            changed_ids_df,
            lookup_keys,
            max_rows=n_changed,
            spread_by=["patient_id"],
            how="left_semi",
        )

    old_scores_df = filter_to_changed_clusters(target_store.read("scores"), "old_score")
    if n_changed:
        scores_df = Scorer(
            Matrix.read(spark, matrix),
            build_cluster_sets(release).among(changed_ids_df),
        ).scores(counted=True)
        target_store.commit(
            "release",
            membership=release.membership,
            rescored=changed_ids_df,
            scores=scores_df,
        )
    # The commit supersedes all earlier scores for the changed clusters, so only the latest batch needs to be read.
    new_scores_df = filter_to_changed_clusters(
        target_store.read("scores", newest_only=True), "new_score"
    )
    join_keys = ["cluster_id", "patient_id", "label"]
    change_kind = "CASE WHEN old_score IS NULL THEN 'insert' WHEN new_score IS NULL THEN 'delete' ELSE 'update' END"
    changes_df = old_scores_df.join(new_scores_df, join_keys, "full")
    return changes_df.selectExpr(
        *join_keys, f"{change_kind} AS change_kind", "old_score", "new_score"
    )


def extend_ranking_history(
    spark: SparkSession,
    matrix: MatrixSource,
    catalogue: CatalogueSource,
    store: str,
    *,
    k: int = 20,
    through_month: str | None = None,
) -> DataFrame:
    """Update and return the history of the top ``k`` clusters as of each month with data.

    Missing months are backfilled. A month is recomputed and its rows replaced if its lines, their headers or the
    catalogue have changed. Months after ``through_month`` (YYYY-MM) are left unchanged.
    """
    labeled = Matrix.read(spark, matrix)
    clusters = Catalogue.read(spark, catalogue)
    target_store = Store(spark, store, HISTORY_TABLES)
    stored_digests = dict(target_store.read("months").collect())
    stale_months = {
        month: digest
        for month, digest in _monthly_input_digests(
            labeled, f"{compute_checksum(clusters.listings)} {labeled.classes} {k}"
        )
        if stored_digests.get(month) != digest
        and (through_month is None or month <= through_month)
    }
    if stale_months:
        target_store.commit(
            "months",
            months=create_small_df(
                spark, stale_months.items(), HISTORY_TABLES["months"].schema
            ),
            rankings=rank_as_of_months(
                labeled, build_cluster_sets(clusters), list(stale_months), k
            ),
        )
    return target_store.read("rankings")


def _monthly_input_digests(matrix: Matrix, settings: str) -> Iterator[tuple[str, str]]:
    """Yield each month with data and a digest of the settings, all lines received by month end and their headers."""
    content_checksum = F.sum(
        xxhash64("line_no", "line_text").cast("decimal(38)")
    ).alias("content")
    files_df = matrix.lines.groupBy(
        utc_month("received_at").alias("month"), "source_file"
    ).agg(content_checksum)
    headers_df = matrix.headers.select(
        "source_file", xxhash64("header_text").alias("header")
    )
    by_month = files_df.join(headers_df, "source_file", "left").groupBy("month")
    running_hash = hashlib.sha256(settings.encode())
    month_checksum = F.sum(
        xxhash64("source_file", "content", "header").cast("decimal(38)")
    )
    for month, checksum in sorted(by_month.agg(month_checksum).collect()):
        running_hash.update(f" {month} {checksum}".encode())
        yield month, running_hash.hexdigest()
