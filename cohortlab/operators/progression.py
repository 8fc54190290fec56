"""Test which clusters predict time to progression, using the score test of the Cox proportional hazards model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, first, sqrt, struct, when

from cohortlab.functions.statistics import EPSILON, variance_from_sums
from cohortlab.functions.study import CASE, MICROSECONDS_PER_DAY, MILDER_STAGES
from cohortlab.joins import join_lookup
from cohortlab.operators.scoring import Scorer, build_cluster_sets
from cohortlab.runtime import materialize
from cohortlab.sources.catalogue import Catalogue
from cohortlab.sources.matrix import Matrix


def build_follow_up_cohort(matrix: Matrix, updates: DataFrame) -> DataFrame:
    """Return the baseline line of each patient who starts as a control or at a milder stage and has a follow-up.

    ``progressed`` is true if a follow-up assessment classifies the patient as a case. ``duration`` is the number of
    full days until the first such assessment, or until the last follow-up for censored patients.
    """
    first_line = F.min(struct("received_at", "source_file", "line_no", "diagnosis"))
    baselines = (
        matrix.patient_lines.groupBy("patient_id")
        .agg(first_line.alias("first"))
        .select("patient_id", "first.*")
    )
    at_risk = baselines.where(
        col("diagnosis").isin(*matrix.classes.control_codes, *MILDER_STAGES)
    )
    at_risk = materialize(at_risk.drop("diagnosis"))
    assessments = updates.where("diagnosis != ''").select(
        "patient_id", "update_id", "diagnosis", "assessed_at"
    )
    joined = join_lookup(
        assessments,
        at_risk,
        ["patient_id"],
        max_rows=at_risk.count(),
        spread_by=["update_id"],
    )
    elapsed_days = expr(
        f"(unix_micros(assessed_at) - unix_micros(received_at)) div {MICROSECONDS_PER_DAY}"
    )
    days_to_event = F.min(
        when(matrix.classes.label(col("diagnosis")) == CASE, elapsed_days)
    )
    follow_ups_by_patient = joined.where("assessed_at > received_at").groupBy(
        "source_file", "line_no"
    )
    return follow_ups_by_patient.agg(
        days_to_event.isNotNull().alias("progressed"),
        coalesce(days_to_event, F.max(elapsed_days)).alias("duration"),
    )


def progression_risk(
    matrix: Matrix, catalogue: Catalogue, updates: DataFrame
) -> DataFrame:
    """Return each cluster's ``n_patients`` and ``n_progressed`` among scored patients, and its ``z_score``.

    A positive ``z_score`` means that higher scores are associated with earlier progression. Each patient who progresses
    is compared with their *risk set*: all patients followed at least as long (Cox, 1972). Scores are aggregated to
    moments per day and outcome before any shuffle, so risk set statistics are running sums over days.
    """
    outcomes = materialize(build_follow_up_cohort(matrix, updates))
    join_keys = ["source_file", "line_no"]
    lines = join_lookup(
        matrix.patient_lines,
        outcomes,
        join_keys,
        max_rows=outcomes.count(),
        spread_by=["line_no"],
    )
    scorer = Scorer(
        matrix,
        build_cluster_sets(catalogue),
        lines=lines,
        subject=["patient_id", "duration", "progressed"],
    )
    risk_set_window = Window.partitionBy("cluster_id").orderBy(desc("duration"))
    # The longest-followed patients are in every risk set, so centring on their mean keeps variances numerically stable.
    centred = scorer.moments().withColumn(
        "gap", col("mean") - first("mean").over(risk_set_window)
    )
    sum_terms = {
        "n_peers": "n",
        "total": "n * gap",
        "squares": "n * (variance + gap * gap)",
    }
    risk_sets = centred.withColumns(
        {
            name: F.sum(expr(term)).over(risk_set_window)
            for name, term in sum_terms.items()
        }
    )
    n_events = expr("if(progressed, n, 0)")
    score_statistic = F.sum(n_events * expr("gap - total / n_peers"))
    variance = F.sum(n_events * variance_from_sums("n_peers", "total", "squares"))
    test_results = risk_sets.groupBy("cluster_id").agg(
        F.sum("n").alias("n_patients"),
        F.sum(n_events).alias("n_progressed"),
        when(variance > EPSILON, score_statistic / sqrt(variance)).alias("z_score"),
    )
    return catalogue.clusters.join(test_results, "cluster_id", "left").fillna(
        0, ["n_patients", "n_progressed"]
    )
