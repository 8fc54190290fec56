"""Graph algorithms using joins and aggregations. Iterations are materialized to keep plans short and restartable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlab.joins import join_lookup, join_salted
from cohortlab.runtime import materialize


def connected_components(edges: DataFrame, *, may_broadcast: bool = True) -> DataFrame:
    """Map each ``node`` of a two-column edge table to its ``root``, the minimum node of its component.

    Roots are omitted from the output. Alternates large-star and small-star steps (Kiveris et al., 2014), so even a
    long chain converges in a logarithmic number of iterations and the edge count never grows. For small graphs, the
    node lookup is broadcast in each iteration unless ``may_broadcast`` is false.
    """
    current_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    current_edges = materialize(current_edges.distinct())
    max_nodes = 2 * current_edges.count()

    def with_min_neighbour(edges_df: DataFrame) -> DataFrame:
        min_neighbours = edges_df.groupBy("node").agg(
            expr("least(node, min(root)) AS least")
        )
        if not may_broadcast:
            return join_salted(edges_df, min_neighbours, ["node"], spread_by=["root"])
        return join_lookup(
            edges_df, min_neighbours, ["node"], max_rows=max_nodes, spread_by=["root"]
        )

    while not _is_star_forest(current_edges):
        symmetric_edges = current_edges.selectExpr(
            "inline(array(struct(node, root), struct(root AS node, node AS root)))"
        )
        large_star = (
            with_min_neighbour(symmetric_edges)
            .where("root > node")
            .selectExpr("root AS node", "least AS root")
        )
        small_star = with_min_neighbour(large_star).selectExpr(
            "explode(array(node, root)) AS member", "least"
        )
        current_edges = materialize(
            small_star.where("member != least").toDF("node", "root").distinct()
        )
    return current_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every non-root node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, true AS points), struct(root AS id, false AS points)))"
    )
    nodes = endpoints.groupBy("id").agg(
        expr("bool_or(points) AND count(*) > 1 AS is_inner")
    )
    return nodes.where("is_inner").isEmpty()


def find_greedy_exclusions(conflicts: DataFrame) -> DataFrame:
    """Return each ``node`` excluded from the greedy maximal independent set of the conflict graph.

    Nodes are taken in order and kept unless they conflict with a kept node. ``conflicts`` must be materialized and
    have ``earlier`` and ``later`` node columns. A node with no unresolved earlier conflict is always kept, so each
    iteration resolves all such nodes in parallel (Blelloch et al., 2012).
    """
    max_nodes = conflicts.count()

    def anti_join(edges: DataFrame, nodes: DataFrame, join_key: str) -> DataFrame:
        return join_lookup(
            edges,
            nodes.toDF(join_key),
            [join_key],
            max_rows=max_nodes,
            spread_by=edges.columns,
            how="left_anti",
        )

    excluded = conflicts.selectExpr("later AS node").limit(0)
    n_excluded = 0
    while True:
        unresolved = anti_join(
            anti_join(conflicts, excluded, "earlier"), excluded, "later"
        )
        newly_excluded = anti_join(
            unresolved, unresolved.select("later"), "earlier"
        ).select("later")
        excluded = materialize(excluded.union(newly_excluded).distinct())
        prev_n_excluded = n_excluded
        n_excluded = excluded.count()
        if n_excluded == prev_n_excluded:
            return excluded
