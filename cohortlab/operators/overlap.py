"""Find clusters with largely the same genes, group them into families, and deduplicate rankings by overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from cohortlab.errors import InvalidArgument
from cohortlab.functions.statistics import EPSILON
from cohortlab.functions.study import cluster_sort_key
from cohortlab.joins import join_lookup
from cohortlab.operators.graphs import connected_components, find_greedy_exclusions
from cohortlab.runtime import materialize
from cohortlab.sources.catalogue import Catalogue

MIN_JACCARD = 0.5


class ClusterOverlaps:
    """Finds catalogue clusters whose gene sets have a Jaccard similarity of at least ``min_jaccard``.

    Clusters with identical genes share one ``set_id``, and the similarity search runs on the deduplicated sets, so a
    large group of duplicates costs no more than one cluster.
    """

    def __init__(self, catalogue: Catalogue, min_jaccard: float = MIN_JACCARD) -> None:
        if not 0 < min_jaccard <= 1:
            raise InvalidArgument(
                f"the least Jaccard similarity must lie above 0 and up to 1, not {min_jaccard}"
            )
        self._catalogue = catalogue
        self._min_jaccard = min_jaccard
        gene_sets = catalogue.listings.groupBy("cluster_id").agg(
            expr("sort_array(collect_set(gene_id)) AS genes")
        )
        self._clusters = materialize(
            gene_sets.selectExpr("*", "sha2(array_join(genes, ';'), 256) AS set_id")
        )
        self._sets = self._clusters.select("set_id", "genes").distinct()
        self._similar = materialize(self._similar_sets())

    def pairs(self) -> DataFrame:
        """Return every overlapping pair, with ``cluster_a`` before ``cluster_b`` in cluster order."""
        self_pairs = self._sets.selectExpr(
            "set_id", "set_id", "size(genes)", "size(genes)"
        )
        sort_keys = self._clusters.select("set_id", cluster_sort_key())
        pairs = (
            self._similar.union(self_pairs)
            .join(sort_keys.toDF("set_a", "a"), "set_a")
            .repartition("a")
            .transform(
                lambda df: self._lookup(
                    df, sort_keys.toDF("set_b", "b"), "set_b", spread_by="a"
                )
            )
            .where("set_a != set_b OR a < b")
        )
        return pairs.selectExpr(
            "least(a, b).id AS cluster_a",
            "greatest(a, b).id AS cluster_b",
            "n_shared",
            "n_union",
            "n_shared / n_union AS jaccard",
        )

    def families(self) -> DataFrame:
        """Return each cluster's family: its connected component in the overlap graph, named after its first cluster."""
        components = connected_components(self._similar.select("set_a", "set_b")).toDF(
            "set_id", "root"
        )
        members = self._lookup(
            self._clusters, components, "set_id", spread_by="cluster_id", how="left"
        )
        members = members.selectExpr(
            "cluster_id", "genes", "coalesce(root, set_id) AS family"
        )
        member_genes = members.select(
            "family", "cluster_id", explode("genes").alias("gene_id")
        )
        family_stats = member_genes.groupBy("family").agg(
            F.min(cluster_sort_key())["id"].alias("family_id"),
            expr("count(DISTINCT cluster_id) AS family_size"),
            expr("count(DISTINCT gene_id) AS family_genes"),
        )
        members_with_stats = self._lookup(
            members, family_stats, "family", spread_by="cluster_id"
        )
        return members_with_stats.select(
            "cluster_id", "family_id", "family_size", "family_genes"
        )

    def thin(self, ranking: DataFrame) -> DataFrame:
        """Greedily deduplicate a ranking: in rank order, keep each cluster unless it overlaps one already kept.

        For a dropped cluster, ``covered_by`` is the highest-ranked kept cluster that overlaps it.
        """
        ranked = materialize(
            ranking.join(self._clusters, "cluster_id").select(
                "cluster_id", "rank_no", "set_id"
            )
        )
        best_per_set = ranked.groupBy("set_id").agg(
            expr("min(struct(rank_no, cluster_id, set_id)) AS leader")
        )
        conflicts = materialize(
            self._similar.join(best_per_set.toDF("set_a", "a"), "set_a")
            .join(best_per_set.toDF("set_b", "b"), "set_b")
            .selectExpr("least(a, b) AS earlier", "greatest(a, b) AS later")
        )
        representatives = (
            conflicts.join(
                find_greedy_exclusions(conflicts).toDF("earlier"),
                "earlier",
                "left_anti",
            )
            .selectExpr("later.set_id", "earlier AS leader")
            .union(best_per_set)
            .groupBy("set_id")
            .agg(expr("min(leader).cluster_id AS cover"))
        )
        return self._lookup(
            ranked, representatives, "set_id", spread_by="cluster_id"
        ).selectExpr(
            "cluster_id",
            "rank_no",
            "cover = cluster_id AS is_kept",
            "nullif(cover, cluster_id) AS covered_by",
        )

    def _similar_sets(self) -> DataFrame:
        """Find all overlapping pairs of distinct sets by prefix filtering (Xiao et al., 2008), which is exact.

        With each set's genes ordered from rare to common, two sufficiently similar sets must share a gene in their
        prefixes. Only the prefixes are joined, so a gene that appears in many clusters generates very few candidates.
        """
        min_ratio_larger = self._min_jaccard - EPSILON
        min_ratio_smaller = 2 * self._min_jaccard / (1 + self._min_jaccard) - EPSILON
        set_genes = self._sets.selectExpr(
            "set_id", "size(genes) AS n", "explode(genes) AS gene_id"
        )
        ranked_genes = self._lookup(
            set_genes,
            set_genes.groupBy("gene_id").count(),
            "gene_id",
            spread_by="set_id",
        ).selectExpr(
            "gene_id",
            "struct(n, set_id) AS side",
            "row_number() OVER (PARTITION BY set_id ORDER BY count DESC, gene_id) AS from_commonest",
        )
        index_prefixes = ranked_genes.where(
            f"from_commonest >= {min_ratio_smaller}D * side.n"
        ).selectExpr("gene_id", "side AS a")
        probe_prefixes = ranked_genes.where(
            f"from_commonest >= {min_ratio_larger}D * side.n"
        ).selectExpr("gene_id", "side AS b")
        candidates = self._lookup(
            index_prefixes, probe_prefixes, "gene_id", spread_by="a"
        )
        return (
            candidates.where(f"a < b AND a.n >= {min_ratio_larger}D * b.n")
            .selectExpr("a.set_id AS set_a", "b.set_id AS set_b")
            .distinct()
            .join(self._sets.toDF("set_a", "genes_a"), "set_a")
            .join(self._sets.toDF("set_b", "genes_b"), "set_b")
            .selectExpr(
                "set_a",
                "set_b",
                "size(array_intersect(genes_a, genes_b)) AS n_shared",
                "size(array_union(genes_a, genes_b)) AS n_union",
            )
            .where(f"n_shared / n_union >= {self._min_jaccard}D")
        )

    def _lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str,
        *,
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        return join_lookup(
            df,
            lookup_df,
            [on],
            max_rows=self._catalogue.size,
            spread_by=[spread_by],
            how=how,
        )
