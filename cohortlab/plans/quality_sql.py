"""DuckDB SQL reference implementations of the data quality queries."""

from cohortlab.plans.common_sql import (
    CATALOGUE,
    LABELED,
    NEW_SCORES,
    SCORED,
    SLOTS,
    TRAINING,
    UNLABELED,
    scores,
)

_BOTH_KINDS = f"{LABELED}, {UNLABELED}, " + ", ".join(
    f"all_{table} AS (SELECT 'labeled' AS kind, * FROM labeled_{table}"
    f" UNION ALL SELECT 'unlabeled', * FROM unlabeled_{table})"
    for table in ("lines", "headers", "columns", "patients", "cells")
)
_SURPLUS = "len(string_split(line_text, ',')) - len(string_split(header_text, ','))"

AUDIT_MATRIX_FILES = f"""
WITH {_BOTH_KINDS}
SELECT kind, source_file, n_lines, n_headers, coalesce(n_patient_lines, 0) AS n_patient_lines,
    coalesce(n_genes, 0) AS n_genes, coalesce(n_short, 0) AS n_short, coalesce(n_long, 0) AS n_long,
    coalesce(n_numbers, 0) AS n_numbers, coalesce(n_empty, 0) AS n_empty, coalesce(n_bad, 0) AS n_bad
FROM (
    SELECT kind, source_file, count(*) AS n_lines,
        count(*) FILTER (split_part(line_text, ',', 1) = 'PATIENT_ID') AS n_headers
    FROM all_lines GROUP BY ALL
) LEFT JOIN (
    SELECT kind, source_file, count(*) AS n_patient_lines,
        count(*) FILTER ({_SURPLUS} < 0) AS n_short, count(*) FILTER ({_SURPLUS} > 0) AS n_long
    FROM all_patients LEFT JOIN all_headers USING (kind, source_file) GROUP BY ALL
) USING (kind, source_file) LEFT JOIN (
    SELECT kind, source_file, count(DISTINCT gene_id) AS n_genes FROM all_columns GROUP BY ALL
) USING (kind, source_file) LEFT JOIN (
    SELECT kind, source_file, count(expr_value) AS n_numbers, count(*) FILTER (cell_text = '') AS n_empty,
        count(*) FILTER (cell_text != '' AND expr_value IS NULL) AS n_bad
    FROM all_cells GROUP BY ALL
) USING (kind, source_file)
"""

MATRIX_REJECTS = f"""
WITH {_BOTH_KINDS}
SELECT kind, source_file, line_no, field_no, 'bad_cell' AS problem, gene_id, cell_text
FROM all_cells WHERE cell_text != '' AND expr_value IS NULL
UNION ALL
SELECT kind, source_file, line_no, 0, 'no_patient_id', NULL, NULL FROM all_lines WHERE starts_with(line_text, ',')
UNION ALL
SELECT kind, source_file, line_no, 0, 'other_header', NULL, NULL
FROM all_lines JOIN all_headers USING (kind, source_file)
WHERE split_part(line_text, ',', 1) = 'PATIENT_ID' AND line_text != header_text
UNION ALL
SELECT kind, source_file, line_no, 0, 'no_header', NULL, NULL
FROM all_patients ANTI JOIN all_headers USING (kind, source_file)
UNION ALL
SELECT kind, source_file, line_no, 0, CASE WHEN {_SURPLUS} < 0 THEN 'short' ELSE 'long' END, NULL, NULL
FROM all_patients JOIN all_headers USING (kind, source_file) WHERE {_SURPLUS} != 0
"""

AUDIT_CATALOGUE = f"""
WITH {LABELED}, {CATALOGUE},
hits AS (
    SELECT source_file, line_no, count(DISTINCT gene_id) AS n
    FROM (SELECT source_file, line_no, unnest(genes) AS gene_id FROM entries)
    WHERE gene_id IN (SELECT gene_id FROM labeled_numbers) GROUP BY ALL
)
SELECT source_file, line_no, cluster_id,
    CASE WHEN genes IS NULL THEN 'malformed' WHEN organism != 'Human' THEN 'other_organism'
         WHEN len(genes) = 0 THEN 'no_genes' WHEN n IS NULL THEN 'unmeasured' ELSE 'ok' END AS status,
    count(*) OVER (PARTITION BY cluster_id) AS id_lines, len(genes) AS n_genes, len(list_distinct(genes)) AS n_distinct,
    CASE WHEN genes IS NOT NULL THEN coalesce(n, 0) END AS n_measured
FROM entries LEFT JOIN hits USING (source_file, line_no)
"""

AUDIT_TRAINING_FILES = f"""
WITH {TRAINING}
SELECT source_file, count(*) FILTER (status = 'valid') AS n_valid, count(*) FILTER (status = 'ignored') AS n_ignored,
    count(*) FILTER (status = 'invalid') AS n_invalid, count(*) FILTER (status = 'valid' AND label = 1) AS n_cases,
    coalesce(max(last_index) FILTER (status = 'valid'), 0) AS max_index,
    count(*) FILTER (status = 'valid' AND last_index < (SELECT max(last_index) FROM examples)) AS n_narrow,
    count(*) FILTER (status = 'valid' AND n_pairs < last_index) AS n_gapped
FROM training GROUP BY source_file
"""

COHORT_CENSUS = f"""
WITH {LABELED}
SELECT coalesce(site, 'unknown') AS site, coalesce(nullif(diagnosis, ''), 'NA') AS diagnosis, label,
    count(*) AS n_lines, count(DISTINCT patient_id) AS n_patients, count(DISTINCT source_file) AS n_files
FROM labeled_patients GROUP BY ALL
"""

REPEATED_PATIENTS = f"""
WITH {_BOTH_KINDS}
SELECT patient_id, count(*) FILTER (kind = 'labeled') AS n_labeled, count(*) FILTER (kind = 'unlabeled') AS n_unlabeled,
    count(*) FILTER (label = 1) AS n_case, count(*) FILTER (label = 0) AS n_control,
    count(*) - count(DISTINCT (kind, line_text)) AS n_copies,
    n_case > 0 AND n_control > 0 AS in_both_classes, n_labeled > 0 AND n_unlabeled > 0 AS in_both_tables
FROM all_patients GROUP BY patient_id HAVING count(*) > 1
"""

GENE_QUALITY = f"""
WITH {LABELED}
SELECT gene_id, n_files, count(expr_value) AS n_numbers, count(*) FILTER (cell_text = '') AS n_empty,
    count(*) FILTER (cell_text != '' AND expr_value IS NULL) AS n_bad, avg(expr_value) AS value_mean,
    stddev_pop(expr_value) AS value_std, min(expr_value) AS value_min, max(expr_value) AS value_max
FROM (SELECT gene_id, count(DISTINCT source_file) AS n_files FROM labeled_columns GROUP BY ALL)
LEFT JOIN labeled_cells USING (gene_id) GROUP BY ALL
"""

OUTLIER_PROFILES = f"""
WITH {_BOTH_KINDS},
means AS (
    SELECT kind, source_file, line_no, patient_id, avg(expr_value) AS line_mean
    FROM all_cells WHERE expr_value IS NOT NULL GROUP BY ALL
),
centred AS (SELECT *, median(line_mean) OVER (PARTITION BY kind, source_file) AS file_median FROM means),
spreads AS (SELECT *, median(abs(line_mean - file_median)) OVER (PARTITION BY kind, source_file) AS spread FROM centred)
SELECT * EXCLUDE (spread), 0.6745 * (line_mean - file_median) / spread AS robust_z
FROM spreads WHERE spread >= 1e-9 AND abs(robust_z) > 3.5
"""

CLUSTER_FILE_EFFECTS = f"""
WITH {LABELED}, {CATALOGUE}, {scores(strata="source_file,")},
compared AS (
    SELECT *, avg(score) OVER (PARTITION BY cluster_id, label) AS class_mean,
        avg(score) OVER (PARTITION BY cluster_id, label, source_file) AS file_mean
    FROM scores
)
SELECT cluster_id, count(DISTINCT source_file) AS n_files, count(*) AS n_scores,
    avg(pow(file_mean - class_mean, 2)) AS between_variance, avg(pow(score - file_mean, 2)) AS within_variance,
    CASE WHEN avg(pow(score - class_mean, 2)) >= 1e-18 THEN between_variance / avg(pow(score - class_mean, 2)) END
        AS file_share
FROM compared GROUP BY cluster_id
"""

SELECTION_COVERAGE = f"""
WITH {UNLABELED}, {CATALOGUE}, {SLOTS},
members AS (SELECT DISTINCT cluster_id, gene_id FROM listings JOIN main_slots USING (cluster_id)),
grid AS (
    SELECT source_file, cluster_id, count(DISTINCT gene_id) AS n_genes,
        count(DISTINCT gene_id) FILTER (field_no IS NOT NULL) AS n_in_header
    FROM unlabeled_headers CROSS JOIN members LEFT JOIN unlabeled_columns USING (source_file, gene_id) GROUP BY ALL
), measured AS (
    SELECT source_file, line_no, cluster_id, count(DISTINCT gene_id) AS n
    FROM unlabeled_numbers JOIN members USING (gene_id) GROUP BY ALL
)
SELECT source_file, cluster_id, n_genes, n_in_header, count(*) FILTER (n = n_genes) AS n_complete,
    count(*) FILTER (n < n_genes) AS n_partial, count(line_no) FILTER (n IS NULL) AS n_unscored
FROM grid LEFT JOIN unlabeled_patients USING (source_file) LEFT JOIN measured USING (source_file, line_no, cluster_id)
GROUP BY source_file, cluster_id, n_genes, n_in_header
"""

FEATURE_DRIFT = f"""
WITH {SCORED}, {UNLABELED}, {SLOTS}, {NEW_SCORES},
sides AS (
    SELECT cluster_id, score, 1 AS is_train FROM scores UNION ALL SELECT cluster_id, score, 0 FROM new_scores
), shares AS (
    SELECT *, sum(is_train) OVER up_to / nullif(sum(is_train) OVER whole, 0)
        - sum(1 - is_train) OVER up_to / nullif(sum(1 - is_train) OVER whole, 0) AS gap
    FROM sides SEMI JOIN main_slots USING (cluster_id)
    WINDOW whole AS (PARTITION BY cluster_id), up_to AS (PARTITION BY cluster_id ORDER BY round(score, 6))
)
SELECT cluster_id, count(*) FILTER (is_train = 1) AS train_n, count(*) FILTER (is_train = 0) AS new_n,
    avg(score) FILTER (is_train = 1) AS train_mean, avg(score) FILTER (is_train = 0) AS new_mean,
    max(abs(gap)) AS ks_distance
FROM main_slots LEFT JOIN shares USING (cluster_id) GROUP BY cluster_id
"""
