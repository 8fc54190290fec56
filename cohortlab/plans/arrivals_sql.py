"""DuckDB reference SQL for the final state of the merge and streaming tables, computed as a batch over all input."""

from cohortlab.plans.common_sql import (
    CATALOGUE,
    FOLDERS,
    LABELED,
    RANKED,
    READINGS,
    SCORED,
    UNLABELED,
    catalogue,
    contrast_ctes,
    label,
    ranking_cte,
    scores,
    utc_sql,
)

_LATEST_LINE = "row_number() OVER (PARTITION BY patient_id ORDER BY (received_at, source_file, line_no) DESC) = 1"
_ASSESSMENTS = """
assessments AS (
    SELECT patient_id, update_id, diagnosis AS assessed, count(*) OVER (PARTITION BY patient_id) AS n_updates
    FROM (SELECT DISTINCT * FROM diagnosis_updates) WHERE assessed_at IS NOT NULL AND diagnosis != ''
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY assessed_at DESC, update_id DESC) = 1
)"""

UPSERT_PATIENT_PROFILES = f"""
WITH {LABELED},
winners AS (SELECT * FROM labeled_patients SEMI JOIN labeled_headers USING (source_file) QUALIFY {_LATEST_LINE})
SELECT winners.patient_id, winners.diagnosis, source_file, line_no,
    count(expr_value) AS n_numbers, sum(expr_value) AS value_total
FROM winners LEFT JOIN labeled_numbers USING (source_file, line_no) GROUP BY ALL
"""

MERGE_DIAGNOSIS_UPDATES = f"""
WITH {LABELED}, {_ASSESSMENTS}
SELECT patient_id, diagnosis AS file_diagnosis, coalesce(assessed, diagnosis) AS current_diagnosis,
    {label("current_diagnosis")} AS label, update_id, coalesce(n_updates, 0) AS n_updates
FROM (SELECT * FROM labeled_patients QUALIFY {_LATEST_LINE}) LEFT JOIN assessments USING (patient_id)
"""

RERANK_AFTER_DIAGNOSIS_UPDATES = f"""
WITH {RANKED}, {_ASSESSMENTS},
relabeled AS (
    SELECT patient_id, {label("coalesce(assessed, diagnosis)")} AS label, gene_id, expr_value
    FROM labeled_numbers LEFT JOIN assessments USING (patient_id)
),
{scores("new_scores", "relabeled")}, {contrast_ctes("new_contrasts", "new_scores")}, {ranking_cte("reranked", "new_contrasts")}
SELECT reranked.rank_no, cluster_id, reranked.t_score, ranked.rank_no AS old_rank_no, ranked.t_score AS old_t_score
FROM reranked LEFT JOIN ranked USING (cluster_id) WHERE reranked.rank_no <= 200
"""

REFRESH_SCORES_FOR_REVISED_CATALOGUE = f"""
WITH {SCORED}, {catalogue("revised_cluster_lines", "revised_")}, {scores("revised", listings="revised_listings")},
changed AS (
    (SELECT * FROM listings EXCEPT ALL SELECT * FROM revised_listings)
    UNION (SELECT * FROM revised_listings EXCEPT ALL SELECT * FROM listings)
)
SELECT cluster_id, patient_id, label,
    CASE WHEN scores.score IS NULL THEN 'insert' WHEN revised.score IS NULL THEN 'delete'
         ELSE 'update' END AS change_kind,
    scores.score AS old_score, revised.score AS new_score
FROM scores FULL JOIN revised USING (cluster_id, patient_id, label) WHERE cluster_id IN (SELECT cluster_id FROM changed)
"""

MONTHLY_RANKING_HISTORY = f"""
WITH {LABELED}, {CATALOGUE},
dated AS (SELECT *, strftime({utc_sql("received_at")}, '%Y-%m') AS received_month FROM labeled_numbers),
{scores("monthly", "dated", "received_month,")},
scores AS (
    SELECT as_of_month, patient_id, label, cluster_id, sum(score) AS score
    FROM monthly JOIN (SELECT DISTINCT strftime({utc_sql("received_at")}, '%Y-%m') AS as_of_month FROM labeled_lines)
        ON received_month <= as_of_month
    GROUP BY ALL
), {contrast_ctes(keys="as_of_month, cluster_id")}, {ranking_cte(within="as_of_month")}
SELECT as_of_month, rank_no, cluster_id, t_score, case_n, control_n FROM ranked WHERE rank_no <= 20
"""

STREAM_MATRIX_INGEST = f"""
WITH {UNLABELED}
SELECT source_file, line_no, field_no, patient_id, gene_id, expr_value FROM unlabeled_numbers
"""

STREAM_CLUSTER_RANKING = f"""
WITH {RANKED}
SELECT rank_no, cluster_id, t_score, case_mean, control_mean, case_std, control_std FROM ranked WHERE rank_no <= 20
"""

STREAM_CLUSTER_SCORES = f"""
WITH {READINGS}, {CATALOGUE}, {scores(values="readings")}
SELECT patient_id, label, cluster_id, score, n_values FROM scores
"""

STREAM_DAILY_GENE_QUALITY = f"""
SELECT {utc_sql("measured_at")}::date AS measured_on, gene_id, count(*) AS n_readings,
    count(*) FILTER (NOT coalesce(isfinite(expr_value), false)) AS n_failed,
    count(*) FILTER (epoch_us(received_at) - epoch_us(measured_at) > 24 * 3600 * 1e6) AS n_late,
    avg(expr_value) FILTER (isfinite(expr_value)) AS value_mean
FROM (SELECT DISTINCT * FROM gene_readings) WHERE gene_id IS NOT NULL AND measured_at IS NOT NULL GROUP BY ALL
"""

STREAM_PART_FILE_LEDGER = f"""
WITH {FOLDERS},
heads AS (
    SELECT source_file, min(part_file) AS header_file
    FROM folder_lines WHERE split_part(line_text, ',', 1) = 'PATIENT_ID' GROUP BY source_file
), patients AS (
    SELECT part_file, count(*) AS n_lines FROM folder_patients GROUP BY part_file
)
SELECT part_file AS source_file, parts.source_file AS folder, header_file, coalesce(n_lines, 0) AS n_patient_lines,
    count(expr_value) AS n_numbers, count(DISTINCT gene_id) FILTER (expr_value IS NOT NULL) AS n_genes,
    count(*) FILTER (cell_text != '' AND expr_value IS NULL) AS n_bad, sum(expr_value) AS value_total
FROM (SELECT DISTINCT source_file, part_file FROM folder_lines) AS parts
LEFT JOIN heads USING (source_file) LEFT JOIN patients USING (part_file) LEFT JOIN folder_cells USING (part_file)
GROUP BY part_file, parts.source_file, header_file, n_lines
"""
