"""DuckDB reference SQL for the gene and overlap queries."""

from cohortlab.plans.common_sql import CATALOGUE, LABELED, RANKED, SCORED, contrast_ctes

_RANKED_GENES = f"""
gene_scores AS (
    SELECT patient_id, label, gene_id, sum(expr_value) AS score
    FROM labeled_numbers WHERE label IS NOT NULL GROUP BY ALL
),
{contrast_ctes("gene_contrasts", "gene_scores", "gene_id")},
ranked_genes AS (
    SELECT *, (row_number() OVER (ORDER BY round(abs(t_score), 9) DESC, gene_id))::int AS rank_no
    FROM gene_contrasts WHERE case_n >= 5 AND control_n >= 5
)"""

_OVERLAPS = """
members AS (SELECT DISTINCT cluster_id, gene_id FROM listings),
sized AS (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS n FROM members),
overlapping AS (
    SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, count(*)::int AS n_shared,
        (a.n + b.n - count(*))::int AS n_union
    FROM sized a JOIN sized b USING (gene_id)
    GROUP BY a.cluster_id, b.cluster_id, a.n, b.n HAVING 2 * n_shared >= n_union
)"""

RANK_GENES = f"""
WITH {LABELED}, {_RANKED_GENES}
SELECT rank_no, gene_id, t_score, case_n, control_n FROM ranked_genes
"""

CLUSTER_GENE_CONTRIBUTIONS = f"""
WITH {SCORED},
sizes AS (
    SELECT cluster_id, count(*) FILTER (label = 1) AS case_n, count(*) FILTER (label = 0) AS control_n
    FROM scores GROUP BY ALL HAVING case_n > 0 AND control_n > 0
), totals AS (
    SELECT gene_id, sum(expr_value) FILTER (label = 1) AS of_cases, sum(expr_value) FILTER (label = 0) AS of_controls
    FROM labeled_numbers GROUP BY ALL
)
SELECT cluster_id, gene_id, times_listed,
    times_listed * (coalesce(of_cases, 0) / case_n - coalesce(of_controls, 0) / control_n) AS contribution
FROM (SELECT *, count(*)::int AS times_listed FROM listings GROUP BY ALL)
JOIN sizes USING (cluster_id) LEFT JOIN totals USING (gene_id)
"""

CLUSTER_ENRICHMENT = f"""
WITH {LABELED}, {CATALOGUE}, {_RANKED_GENES},
counts AS (
    SELECT cluster_id, count(*)::int AS n_genes, (count(*) FILTER (rank_no <= 50))::int AS n_hits,
        (SELECT count(*) FROM ranked_genes) AS universe
    FROM (SELECT DISTINCT * FROM listings) JOIN ranked_genes USING (gene_id) GROUP BY cluster_id
), outcomes AS (
    SELECT *, least(universe, 50) AS hits, unnest(range(n_hits, least(n_genes, 50) + 1)) AS x FROM counts
)
SELECT cluster_id, n_genes, n_hits, CASE WHEN n_hits = 0 THEN 1 ELSE sum(exp(
    lgamma(hits + 1) - lgamma(x + 1) - lgamma(hits - x + 1)
    + lgamma(universe - hits + 1) - lgamma(n_genes - x + 1) - lgamma(universe - hits - n_genes + x + 1)
    - lgamma(universe + 1) + lgamma(n_genes + 1) + lgamma(universe - n_genes + 1)
)) END AS p_value
FROM outcomes GROUP BY cluster_id, n_genes, n_hits
"""

TOP_CLUSTER_CORRELATION = f"""
WITH {RANKED},
best AS (SELECT cluster_id FROM ranked WHERE rank_no <= 100),
best_scores AS (SELECT * FROM scores SEMI JOIN best USING (cluster_id)),
together AS (
    SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, count(*) AS n,
        CASE WHEN least(stddev_pop(a.score), stddev_pop(b.score)) >= 1e-9 THEN corr(a.score, b.score) END AS correlation
    FROM best_scores a JOIN best_scores b USING (patient_id, label) GROUP BY ALL
)
SELECT cluster_a, cluster_b, coalesce(n, 0) AS n, correlation
FROM best a(cluster_a) JOIN best b(cluster_b) ON (cluster_a::bigint, cluster_a) < (cluster_b::bigint, cluster_b)
LEFT JOIN together USING (cluster_a, cluster_b)
"""

GENE_COEXPRESSION = f"""
WITH {LABELED}, {CATALOGUE},
levels AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY source_file, line_no) AS profile, gene_id, avg(expr_value) AS level
    FROM labeled_numbers GROUP BY source_file, line_no, gene_id
), kept AS MATERIALIZED (
    SELECT * FROM levels SEMI JOIN (
        SELECT gene_id FROM levels GROUP BY gene_id HAVING 2 * count(*) >= (SELECT max(profile) FROM levels)
    ) USING (gene_id)
), correlated AS MATERIALIZED (
    SELECT a.gene_id AS gene_a, b.gene_id AS gene_b, count(*) AS n, corr(a.level, b.level) AS correlation
    FROM kept a JOIN kept b ON a.profile = b.profile AND a.gene_id < b.gene_id GROUP BY ALL
    HAVING n >= 3 AND least(stddev_pop(a.level), stddev_pop(b.level)) >= 1e-9 AND round(abs(correlation), 9) >= 0.5
)
SELECT gene_a, gene_b, n, correlation, count(DISTINCT b.cluster_id) AS shared_clusters
FROM correlated LEFT JOIN listings a ON a.gene_id = gene_a
LEFT JOIN listings b ON b.gene_id = gene_b AND b.cluster_id = a.cluster_id GROUP BY ALL
"""

CLUSTER_OVERLAP = f"""
WITH {CATALOGUE}, {_OVERLAPS}
SELECT *, n_shared / n_union AS jaccard FROM overlapping
WHERE (try_cast(cluster_a AS bigint), cluster_a) < (try_cast(cluster_b AS bigint), cluster_b)
"""

CLUSTER_FAMILIES = f"""
WITH RECURSIVE {CATALOGUE}, {_OVERLAPS},
reached(cluster_id, other) AS (
    SELECT cluster_a, cluster_b FROM overlapping
    UNION SELECT cluster_id, cluster_b FROM reached JOIN overlapping ON other = cluster_a
), assigned AS (
    SELECT cluster_id, first(other ORDER BY other::bigint, other) AS family_id, count(*) AS family_size
    FROM reached GROUP BY ALL
)
SELECT cluster_id, family_id, family_size, family_genes
FROM assigned JOIN (
    SELECT family_id, count(DISTINCT gene_id) AS family_genes FROM assigned JOIN members USING (cluster_id) GROUP BY ALL
) USING (family_id)
"""
