"""DuckDB SQL reference implementations of the ranking queries."""

from cohortlab.plans.common_sql import (
    CATALOGUE,
    FOLDERS,
    LABELED,
    RANKED,
    READINGS,
    SCORED,
    contrast_ctes,
    fold,
    ranking_cte,
    scores,
)

RANK_CLUSTERS = f"""
WITH {RANKED}
SELECT rank_no, cluster_id, t_score, case_mean, control_mean, case_std, control_std FROM ranked WHERE rank_no <= 200
"""

RANK_EXPORTED_COHORTS = RANK_CLUSTERS

RANK_CLUSTERS_WITH_ONE_HEADER = f"""
WITH {FOLDERS}, {CATALOGUE}, {scores(values="folder_numbers")}, {contrast_ctes()}, {ranking_cte()}
SELECT rank_no, cluster_id, t_score, case_mean, control_mean, case_std, control_std, case_n, control_n
FROM ranked WHERE rank_no <= 200
"""

CLUSTER_PROGRESSION_RISK = f"""
WITH {LABELED}, {CATALOGUE},
first_lines AS (
    SELECT * FROM labeled_patients
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY received_at, source_file, line_no) = 1
), outcomes AS (
    SELECT source_file, line_no, bool_or(later.diagnosis IN ('4', '5')) AS progressed,
        (epoch_us(coalesce(min(assessed_at) FILTER (later.diagnosis IN ('4', '5')), max(assessed_at)))
            - epoch_us(min(first_lines.received_at))) // 86400000000 AS duration
    FROM first_lines JOIN diagnosis_updates AS later USING (patient_id)
    WHERE first_lines.diagnosis IN ('1', '2', '3') AND later.diagnosis != '' AND assessed_at > first_lines.received_at
    GROUP BY source_file, line_no
), scored AS (
    SELECT cluster_id, source_file, line_no, progressed, duration, sum(expr_value) AS score
    FROM outcomes JOIN labeled_numbers USING (source_file, line_no) JOIN listings USING (gene_id) GROUP BY ALL
), compared AS (
    SELECT *, score - avg(score) OVER peers AS excess, var_pop(score) OVER peers AS variance
    FROM scored WINDOW peers AS (PARTITION BY cluster_id ORDER BY duration DESC)
)
SELECT cluster_id, count(score) AS n_patients, count(*) FILTER (progressed) AS n_progressed,
    CASE WHEN sum(variance) FILTER (progressed) > 1e-9
         THEN sum(excess) FILTER (progressed) / sqrt(sum(variance) FILTER (progressed)) END AS z_score
FROM (SELECT DISTINCT cluster_id FROM listings) LEFT JOIN compared USING (cluster_id)
GROUP BY cluster_id
"""

CLUSTERS_ABOVE_THRESHOLD = f"""
WITH {RANKED}
SELECT cluster_id, t_score, case_n, control_n FROM contrasts WHERE round(abs(t_score), 9) > 3.5
"""

CLASS_STATISTICS = f"""
WITH {SCORED}
SELECT cluster_id, label, count(*) AS n, sum(score) AS score_total, avg(score) AS score_mean,
    var_pop(score) AS score_variance, stddev_pop(score) AS score_std
FROM scores GROUP BY ALL
"""

RANK_DIAGNOSIS_CONTRASTS = f"""
WITH {LABELED}, {CATALOGUE},
compared AS (
    SELECT stage AS diagnosis, patient_id, (labeled_numbers.diagnosis = stage)::int AS label, gene_id, expr_value
    FROM labeled_numbers JOIN (SELECT unnest(['2', '3', '4', '5', '6']) AS stage)
        ON labeled_numbers.diagnosis IN (stage, '1')
),
{scores(values="compared", strata="diagnosis,")},
{contrast_ctes(keys="diagnosis, cluster_id")},
{ranking_cte(within="diagnosis")}
SELECT diagnosis, rank_no, cluster_id, t_score, case_n, control_n FROM ranked WHERE rank_no <= 20
"""

RANK_CLUSTERS_PER_FILE = f"""
WITH {LABELED}, {CATALOGUE},
{scores(strata="source_file,")},
{contrast_ctes(keys="source_file, cluster_id")},
{ranking_cte(within="source_file")}
SELECT source_file, rank_no, cluster_id, t_score, case_n, control_n FROM ranked WHERE rank_no <= 20
"""

RANK_CLUSTERS_PER_FOLD = f"""
WITH {SCORED},
inside AS (SELECT *, {fold("patient_id")} AS fold FROM scores),
outside AS (SELECT * REPLACE (unnest([(fold + 1) % 3, (fold + 2) % 3]) AS fold) FROM inside),
{contrast_ctes(source="outside", keys="fold, cluster_id")},
{contrast_ctes("held_out", "inside", "fold, cluster_id")},
{ranking_cte(within="fold")}
SELECT fold, rank_no, cluster_id, ranked.t_score, held_out.t_score AS held_out_t,
    (count(*) OVER (PARTITION BY cluster_id))::int AS n_folds
FROM ranked LEFT JOIN held_out USING (fold, cluster_id) WHERE rank_no <= 100
"""

SITE_META_ANALYSIS = f"""
WITH {LABELED}, {CATALOGUE}, {scores(strata="site,")}, {contrast_ctes(keys="site, cluster_id")},
sites AS (
    SELECT cluster_id, case_mean - control_mean AS d, 1 / squared_error AS w FROM contrasts WHERE site IS NOT NULL
),
pooled AS (SELECT cluster_id, sum(w * d) / sum(w) AS pooled_diff FROM sites GROUP BY ALL)
SELECT cluster_id, count(*)::int AS n_sites, (count(*) FILTER (d > 1e-9))::int AS n_positive, pooled_diff,
    pooled_diff * sqrt(sum(w)) AS z_score, sum(w * pow(d - pooled_diff, 2)) AS heterogeneity
FROM sites JOIN pooled USING (cluster_id) GROUP BY cluster_id, pooled_diff
"""

_RANK_RESCALED = f"""
{scores(values="rescaled")}, {contrast_ctes()}, {ranking_cte()}
SELECT rank_no, cluster_id, t_score, case_mean, control_mean FROM ranked WHERE rank_no <= 200
"""

BATCH_ADJUSTED_RANKING = f"""
WITH {LABELED}, {CATALOGUE},
rescaled AS (
    SELECT patient_id, label, gene_id, CASE WHEN std < 1e-9 THEN 0 ELSE (expr_value - mean) / std END AS expr_value
    FROM labeled_numbers JOIN (
        SELECT source_file, gene_id, avg(expr_value) AS mean, stddev_pop(expr_value) AS std
        FROM labeled_numbers GROUP BY ALL
    ) USING (source_file, gene_id)
), {_RANK_RESCALED}
"""

PERCENTILE_RANKING = f"""
WITH {LABELED}, {CATALOGUE},
rescaled AS (
    SELECT patient_id, label, gene_id,
        (rank() OVER ascending + count(*) OVER ascending) / 2 / count(*) OVER line AS expr_value
    FROM labeled_numbers
    WINDOW line AS (PARTITION BY source_file, line_no),
        ascending AS (PARTITION BY source_file, line_no ORDER BY labeled_numbers.expr_value)
), {_RANK_RESCALED}
"""

GAP_FILLED_RANKING = f"""
WITH {LABELED}, {CATALOGUE},
rescaled AS (
    SELECT profiles.patient_id, profiles.label, gene_id, coalesce(expr_value, mean) AS expr_value
    FROM (SELECT DISTINCT source_file, line_no, patient_id, label FROM labeled_numbers) AS profiles
    JOIN labeled_columns USING (source_file)
    JOIN (SELECT source_file, gene_id, avg(expr_value) AS mean FROM labeled_numbers GROUP BY ALL)
        USING (source_file, gene_id)
    LEFT JOIN labeled_numbers USING (source_file, line_no, field_no, gene_id)
), {_RANK_RESCALED}
"""

RANK_CLUSTERS_FROM_READINGS = f"""
WITH {READINGS}, {CATALOGUE}, {scores(values="readings")}, {contrast_ctes()}, {ranking_cte()}
SELECT rank_no, cluster_id, t_score, case_mean, control_mean, case_std, control_std, case_n, control_n
FROM ranked WHERE rank_no <= 200
"""

REPLICATE_RANKING_ON_READINGS = f"""
WITH {RANKED}, {READINGS}, {scores("assay_scores", "readings")}, {contrast_ctes("assay", "assay_scores")}
SELECT rank_no, cluster_id, ranked.t_score, assay.t_score AS assay_t,
    sign(round(ranked.t_score, 9)) * sign(round(assay.t_score, 9)) > 0 AS same_direction
FROM ranked LEFT JOIN assay USING (cluster_id)
"""

CLUSTER_AUC = f"""
WITH {SCORED},
placed AS (
    SELECT cluster_id, label, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM scores WINDOW ascending AS (PARTITION BY cluster_id ORDER BY round(score, 6))
)
SELECT cluster_id, count(*) FILTER (label = 1) AS case_n, count(*) FILTER (label = 0) AS control_n,
    sum(mean_rank) FILTER (label = 1) - case_n * (case_n + 1) / 2 AS u_statistic,
    u_statistic / (case_n * control_n) AS auc
FROM placed GROUP BY cluster_id HAVING case_n > 0 AND control_n > 0
"""
