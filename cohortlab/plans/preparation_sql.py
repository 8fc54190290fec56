"""DuckDB reference SQL for the preparation queries."""

from cohortlab.plans.common_sql import (
    CATALOGUE,
    FOLDERS,
    LABELED,
    NEW_SCORES,
    READINGS,
    SCORED,
    SLOTS,
    TRAINING,
    UNLABELED,
)

INGEST_LABELED_MATRIX = f"""
WITH {LABELED}
SELECT source_file, line_no, field_no, patient_id, diagnosis, label, gene_id, expr_value FROM labeled_numbers
"""

INGEST_UNLABELED_MATRIX = f"""
WITH {UNLABELED}
SELECT source_file, line_no, field_no, patient_id, gene_id, expr_value FROM unlabeled_numbers
"""

MATRIX_GENE_COLUMNS = f"""
WITH {LABELED}, {UNLABELED}
SELECT 'labeled' AS kind, * FROM labeled_columns UNION ALL SELECT 'unlabeled', * FROM unlabeled_columns
"""

CLUSTER_MEMBERSHIP = f"""
WITH {CATALOGUE}
SELECT cluster_id, gene_id, count(*)::int AS times_listed FROM listings GROUP BY ALL
"""

SELECTED_CLUSTER_GENES = f"""
WITH {CATALOGUE}, {SLOTS}
SELECT selection_file, cluster_id, slot,
    string_agg(array_to_string(entries.genes, ';'), ';' ORDER BY source_file, line_no) AS genes,
    sum(len(entries.genes))::int AS n_genes
FROM slots JOIN entries USING (cluster_id) WHERE organism = 'Human' AND len(entries.genes) > 0 GROUP BY ALL
"""

CLUSTER_SCORES = f"""
WITH {SCORED}
SELECT patient_id, label, cluster_id, score, n_values FROM scores
"""

BUILD_TRAINING_SET = f"""
WITH {SCORED}, {SLOTS}
SELECT patient_id, label, slot, cluster_id, coalesce(score, 0) AS score
FROM (SELECT DISTINCT patient_id, label FROM scores JOIN main_slots USING (cluster_id))
CROSS JOIN main_slots LEFT JOIN scores USING (patient_id, label, cluster_id)
"""

UNLABELED_VECTORS = f"""
WITH {UNLABELED}, {CATALOGUE}, {SLOTS}, {NEW_SCORES}
SELECT selection_file, patient_id, slot, cluster_id, coalesce(score, 0) AS score, score IS NULL AS is_filled
FROM (SELECT DISTINCT selection_file, patient_id FROM new_scores JOIN slots USING (cluster_id))
JOIN slots USING (selection_file) LEFT JOIN new_scores USING (patient_id, cluster_id)
"""

INGEST_TRAINING_FILES = f"""
WITH {TRAINING}
SELECT source_file, line_no, feature_no, label, feature_value, is_listed FROM features
"""

ASSIGN_FOLDS = f"""
WITH {TRAINING}
SELECT source_file, line_no, round_no, label, fold, fold = round_no AS held_out
FROM (SELECT *, unnest([0, 1, 2]) AS round_no FROM examples)
"""

FILL_MISSING_DIAGNOSIS = f"""
WITH {LABELED}
SELECT source_file, line_no, patient_id, stated AS diagnosis, diagnosis = '' AS was_filled,
    array_to_string([patient_id, stated] || string_split(line_text, ',')[3:], ',') AS line_text
FROM (SELECT *, coalesce(nullif(diagnosis, ''), 'NA') AS stated FROM labeled_patients)
"""

EXPORT_COHORTS_WITH_DIAGNOSIS = f"""
WITH {LABELED}
SELECT unnest(['case', 'control']) AS cohort, source_file, true AS is_header, header_text AS line_text
FROM labeled_headers
UNION ALL
SELECT CASE label WHEN 1 THEN 'case' ELSE 'control' END, source_file, false, line_text
FROM labeled_patients SEMI JOIN labeled_headers USING (source_file) WHERE label IS NOT NULL
"""

EXPORT_COHORTS = f"""
SELECT cohort, source_file, is_header, array_to_string(fields[:1] || fields[3:], ',') AS line_text
FROM (SELECT *, string_split(line_text, ',') AS fields FROM ({EXPORT_COHORTS_WITH_DIAGNOSIS}))
"""

ASSEMBLE_COHORT_FILES = f"""
WITH {FOLDERS},
written AS (
    SELECT source_file, unnest(['case', 'control']) AS cohort, 0 AS place, string_split(header_text, ',') AS fields
    FROM folder_headers
    UNION ALL
    SELECT source_file, CASE label WHEN 1 THEN 'case' ELSE 'control' END, line_no, string_split(line_text, ',')
    FROM folder_patients SEMI JOIN folder_headers USING (source_file) WHERE label IS NOT NULL
)
SELECT source_file AS folder, cohort, row_number() OVER (PARTITION BY source_file, cohort ORDER BY place) AS line_no,
    array_to_string(fields[:1] || fields[3:], ',') AS line_text
FROM written
"""

READINGS_TO_MATRIX = rf"""
WITH {READINGS}
SELECT patient_id, diagnosis, gene_id, (2 + dense_rank() OVER (ORDER BY gene_id))::int AS field_no,
    sum(expr_value) AS expr_value
FROM (SELECT * REPLACE (coalesce(diagnosis, '') AS diagnosis) FROM readings)
WHERE patient_id NOT IN ('', 'PATIENT_ID') AND gene_id != ''
    AND NOT regexp_matches(patient_id || diagnosis || gene_id, '[,\r\n]')
GROUP BY patient_id, diagnosis, gene_id
"""
