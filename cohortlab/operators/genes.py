"""Gene-level analyses that identify which genes drive the difference between cases and controls."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from cohortlab.functions.statistics import hypergeometric_tail, rounded_abs
from cohortlab.functions.study import CASE, CONTROL
from cohortlab.joins import can_broadcast, join_to_edges, join_lookup, build_id_lookup
from cohortlab.operators.ranking import (
    rank,
    rank_within_group,
    pivot_class_moments,
    t_scores,
)
from cohortlab.operators.scoring import (
    Scorer,
    build_cluster_sets,
    build_single_gene_sets,
)
from cohortlab.runtime import concurrently, iter_id_blocks, materialize
from cohortlab.sources.catalogue import Catalogue
from cohortlab.sources.matrix import Matrix

MIN_CLASS_SIZE = 5
ENRICHMENT_TOP_GENES = 50
MAX_CORE_GENES = 5
PROPAGATION_STEPS = 20
RESTART_PROBABILITY = 0.5
STEPS_PER_CHECKPOINT = 5


def gene_t_scores(matrix: Matrix, min_class_size: int = MIN_CLASS_SIZE) -> DataFrame:
    """Compute the t-score of each gene measured in at least ``min_class_size`` patients of each class."""
    contrasts = Scorer(matrix, build_single_gene_sets(matrix.gene_columns)).t_scores()
    return contrasts.where(f"least(case_n, control_n) >= {min_class_size}")


def rank_genes(matrix: Matrix) -> DataFrame:
    """Return ``gene_t_scores`` with a ``rank_no``, breaking ties lexicographically by gene id."""
    return rank(gene_t_scores(matrix), tie_break=col("gene_id"))


def gene_contributions(matrix: Matrix, catalogue: Catalogue) -> DataFrame:
    """Decompose each cluster's difference in class means into per-gene contributions that sum to that difference."""
    class_moments = pivot_class_moments(
        Scorer(matrix, build_cluster_sets(catalogue)).moments(), ["cluster_id"]
    )
    moments_by_gene = (
        Scorer(matrix, build_single_gene_sets(catalogue.listings))
        .moments()
        .groupBy("gene_id")
    )
    gene_totals = moments_by_gene.agg(
        expr(f"sum(if(label = {CASE}, n * mean, 0)) AS case_total"),
        expr(f"sum(if(label = {CONTROL}, n * mean, 0)) AS control_total"),
    )
    contribution_expr = "coalesce(times_listed * (case_total / case_n - control_total / control_n), 0D) AS contribution"
    members = catalogue.membership.join(class_moments, "cluster_id").join(
        gene_totals, "gene_id", "left"
    )
    return members.selectExpr(
        "cluster_id", "gene_id", "times_listed", contribution_expr
    )


def compute_enrichment(
    gene_contrasts: DataFrame, catalogue: Catalogue, n_hits: int = ENRICHMENT_TOP_GENES
) -> DataFrame:
    """Compute each cluster's exact hypergeometric p-value for over-representation of the top ``n_hits`` genes."""
    universe = materialize(gene_contrasts.select("gene_id", "t_score"))
    n_universe = universe.count()
    top_genes = rank(universe, n_hits, tie_break=col("gene_id")).select(
        "gene_id", "rank_no"
    )
    counts = catalogue.membership.join(
        universe.join(top_genes, "gene_id", "left"), "gene_id"
    ).groupBy("cluster_id")
    counts = counts.agg(
        expr("int(count(*)) AS n_genes"), expr("int(count(rank_no)) AS n_hits")
    )
    p_value = hypergeometric_tail(
        col("n_hits"), col("n_genes"), min(n_hits, n_universe), n_universe
    )
    return counts.withColumn("p_value", p_value)


def select_core_genes(
    matrix: Matrix, catalogue: Catalogue, max_genes: int = MAX_CORE_GENES
) -> DataFrame:
    """Select each cluster's core genes by greedy forward selection, maximizing the core's absolute t-score.

    Clusters are processed in blocks. The matrix is scanned once per block to build a vector of gene sums per subject;
    each step is one pass over those vectors and shuffles only moments.
    """
    block_results = []
    for block in iter_id_blocks(catalogue.clusters, "cluster_id"):
        cluster_lookup = build_id_lookup(
            matrix.lines, block, "cluster_id", "cluster_no"
        )
        block_results.append(
            _grow_cores(
                matrix,
                catalogue.membership.join(cluster_lookup, "cluster_id", "left_semi"),
                max_genes,
            )
        )
    return reduce(DataFrame.union, block_results)


def _grow_cores(matrix: Matrix, membership: DataFrame, max_genes: int) -> DataFrame:
    gene_sets = build_single_gene_sets(membership).among(
        matrix.gene_columns.select("gene_id").distinct()
    )
    gene_ids = gene_sets.ids or list(
        chain.from_iterable(iter_id_blocks(gene_sets.members, "gene_id"))
    )
    members = membership.join(
        build_id_lookup(matrix.lines, gene_ids, "gene_id", "gene_no"), "gene_id"
    )
    vectors, members = concurrently(
        matrix.lines.sparkSession,
        lambda: materialize(Scorer(matrix, gene_sets).vectors(gene_ids)),
        lambda: materialize(members.withColumn("trial", monotonically_increasing_id())),
    )
    n_members = members.count()
    gene_values = vectors.selectExpr(
        "*", "posexplode_outer(features) AS (gene_no, candidate)"
    )

    step_results: list[DataFrame] = []
    candidates = members.selectExpr("*", "0D AS to_beat")
    for step_no in range(1, max_genes + 1):
        selected_cols = [f"chosen_{prev_step}" for prev_step in range(1, step_no)]
        terms = [*(f"features[{col_name}]" for col_name in selected_cols), "candidate"]
        scores = (
            join_lookup(
                gene_values,
                candidates,
                ["gene_no"],
                max_rows=n_members,
                spread_by=["patient_id"],
            )
            .where(f"coalesce({', '.join(terms)}) IS NOT NULL")
            .selectExpr(
                "trial",
                "label",
                " + ".join(f"coalesce({term}, 0D)" for term in terms) + " AS score",
            )
        )
        improvements = (
            t_scores(scores, ["trial"])
            .join(candidates, "trial")
            .where(rounded_abs("t_score") > col("to_beat"))
        )
        best = rank_within_group(
            improvements, "cluster_id", 1, tie_break=col("gene_id")
        )
        best = materialize(
            best.select("cluster_id", "gene_id", "gene_no", "t_score", *selected_cols)
        )
        step_results.append(
            best.selectExpr("cluster_id", f"{step_no} AS step_no", "gene_id", "t_score")
        )
        if step_no == max_genes or best.isEmpty():
            break
        cores = best.select(
            "cluster_id",
            rounded_abs("t_score").alias("to_beat"),
            *selected_cols,
            "gene_no",
        )
        candidates = members.join(
            cores.withColumnRenamed("gene_no", f"chosen_{step_no}"), "cluster_id"
        )
        candidates = candidates.where(
            f"gene_no NOT IN ({', '.join([*selected_cols, f'chosen_{step_no}'])})"
        )
    return reduce(DataFrame.union, step_results)


def propagate_gene_scores(
    gene_contrasts: DataFrame, catalogue: Catalogue, n_steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Propagate the genes' absolute t-scores through shared clusters using a random walk with restart.

    The walk runs on the bipartite gene-cluster graph, which avoids generating gene pairs.
    """
    members = catalogue.membership.select("cluster_id", "gene_id")
    abs_t_scores = gene_contrasts.selectExpr("gene_id", "abs(t_score) AS evidence")
    genes = (
        members.groupBy("gene_id")
        .agg(expr("count(*) AS n_clusters"))
        .join(abs_t_scores, "gene_id", "left")
    )
    genes = materialize(genes.fillna(0.0, ["evidence"]))
    total_score, n_members = genes.selectExpr(
        "sum(evidence)", "sum(n_clusters)"
    ).first()
    if not total_score:
        return genes.selectExpr(
            "gene_id", "evidence AS start_weight", "evidence AS final_weight"
        ).limit(0)
    genes = genes.select(
        "gene_id", "n_clusters", (col("evidence") / total_score).alias("start_weight")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(expr("count(*) AS n_genes"))
    edges = materialize(
        members.join(genes, "gene_id").join(cluster_sizes, "cluster_id")
    )
    # Steps in one query plan reuse the broadcast edges. A salted join reads its input twice, so checkpoint every step.
    checkpoint_interval = STEPS_PER_CHECKPOINT if can_broadcast(n_members) else 1

    weights = genes.selectExpr(
        "gene_id", "start_weight", "start_weight AS final_weight"
    )
    for step_no in range(1, n_steps + 1):
        gene_messages = join_to_edges(
            weights.drop("start_weight"),
            edges,
            ["gene_id"],
            max_rows=n_members,
            spread_by=["cluster_id"],
        )
        cluster_weights = gene_messages.groupBy("cluster_id").agg(
            expr("sum(final_weight / n_clusters) AS pooled")
        )
        cluster_messages = join_to_edges(
            cluster_weights,
            edges,
            ["cluster_id"],
            max_rows=n_members,
            spread_by=["gene_id"],
        )
        weights = cluster_messages.groupBy("gene_id", "start_weight").agg(
            expr(
                f"{RESTART_PROBABILITY}D * start_weight + {1 - RESTART_PROBABILITY}D * sum(pooled / n_genes) AS final_weight"
            )
        )
        if step_no % checkpoint_interval == 0:
            weights = materialize(weights)
    return weights
