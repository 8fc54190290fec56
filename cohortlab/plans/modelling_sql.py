"""DuckDB reference SQL for the modelling queries that do not require a fitted model."""

from cohortlab.plans.common_sql import TRAINING

CENTROID_BASELINE = f"""
WITH {TRAINING},
outside AS (SELECT * REPLACE (unnest([(fold + 1) % 3, (fold + 2) % 3]) AS fold) FROM features),
centroids AS (
    SELECT fold, feature_no, stddev_pop(feature_value) AS std,
        avg(feature_value) FILTER (label = 1) AS case_mean, avg(feature_value) FILTER (label = 0) AS control_mean
    FROM outside GROUP BY ALL
), distances AS (
    SELECT fold, label,
        sum(pow(feature_value - case_mean, 2) * CASE WHEN std >= 1e-9 THEN pow(std, -2) ELSE 0 END) AS to_case,
        sum(pow(feature_value - control_mean, 2) * CASE WHEN std >= 1e-9 THEN pow(std, -2) ELSE 0 END) AS to_control
    FROM features JOIN centroids USING (fold, feature_no) GROUP BY source_file, line_no, fold, label
), per_fold AS (
    SELECT fold::varchar AS fold,
        count(*) FILTER (label = 1 AND is_case) AS tp, count(*) FILTER (label = 0 AND NOT is_case) AS tn,
        count(*) FILTER (label = 0 AND is_case) AS fp, count(*) FILTER (label = 1 AND NOT is_case) AS fn,
        (tp + tn) / count(*) AS accuracy
    FROM (SELECT *, coalesce(to_case < to_control, to_control IS NULL) AS is_case FROM distances) GROUP BY 1
)
SELECT * FROM per_fold
UNION ALL
SELECT 'all', sum(tp)::bigint, sum(tn)::bigint, sum(fp)::bigint, sum(fn)::bigint, avg(accuracy) FROM per_fold
"""
