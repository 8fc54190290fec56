"""Shared fragments of the DuckDB reference SQL. They follow the spec literally and share no code with the jobs."""


def number(text: str) -> str:
    """Return SQL that parses a string as a finite double, or null if it is not one."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({text}) AS double)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def label(diagnosis: str) -> str:
    """Return SQL that maps a diagnosis to 1 for a case, 0 for a control and null otherwise."""
    return (
        f"CASE WHEN {diagnosis} IN ('4', '5') THEN 1 WHEN {diagnosis} = '1' THEN 0 END"
    )


def fold(text: str) -> str:
    """Return SQL that hashes a string into one of three cross-validation folds."""
    return f"(('0x' || substr(md5('42:' || {text}), 1, 8))::bigint % 3)::int"


def utc_sql(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def matrix(kind: str) -> str:
    """Build the ``<kind>_headers``, ``_columns``, ``_patients``, ``_cells`` and ``_numbers`` CTEs."""
    first_gene_field = 2 if kind == "unlabeled" else 3
    diagnosis = (
        "NULL::varchar" if kind == "unlabeled" else "split_part(line_text, ',', 2)"
    )
    return f"""
{kind}_headers AS (
    SELECT source_file, arg_min(line_text, line_no) AS header_text
    FROM {kind}_lines WHERE split_part(line_text, ',', 1) = 'PATIENT_ID' GROUP BY source_file
), {kind}_columns AS (
    SELECT * FROM (
        SELECT source_file, generate_subscripts(fields, 1)::int AS field_no, unnest(fields) AS gene_id
        FROM (SELECT source_file, string_split(header_text, ',') AS fields FROM {kind}_headers)
    ) WHERE field_no >= {first_gene_field} AND gene_id != ''
), {kind}_patients AS (
    SELECT *, split_part(line_text, ',', 1) AS patient_id, {diagnosis} AS diagnosis, {label(diagnosis)} AS label
    FROM {kind}_lines WHERE split_part(line_text, ',', 1) NOT IN ('', 'PATIENT_ID')
), {kind}_cells AS (
    SELECT *, {number("cell_text")} AS expr_value
    FROM (
        SELECT * EXCLUDE (fields), generate_subscripts(fields, 1)::int AS field_no, unnest(fields) AS cell_text
        FROM (SELECT * EXCLUDE (line_text), string_split(line_text, ',') AS fields FROM {kind}_patients)
    ) JOIN {kind}_columns USING (source_file, field_no)
), {kind}_numbers AS (
    SELECT * FROM {kind}_cells WHERE expr_value IS NOT NULL
)"""


def catalogue(lines_table: str = "cluster_lines", prefix: str = "") -> str:
    """Build the ``entries`` and ``listings`` CTEs for a catalogue."""
    return f"""
{prefix}entries AS (
    SELECT source_file, line_no, fields[1] AS cluster_id, fields[3] AS organism,
        CASE WHEN len(fields) >= 5 AND regexp_full_match(fields[1], '[0-9]{{1,18}}')
             THEN list_filter(string_split(fields[5], ';'), lambda gene: gene != '') END AS genes
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM {lines_table})
), {prefix}listings AS (
    SELECT cluster_id, unnest(genes) AS gene_id FROM {prefix}entries WHERE organism = 'Human'
)"""


def scores(
    name: str = "scores",
    values: str = "labeled_numbers",
    strata: str = "",
    listings: str = "listings",
) -> str:
    """Build a CTE of scores per patient, class and cluster.

    ``strata`` lists additional leading grouping columns, each followed by a comma.
    """
    return f"""
{name} AS (
    SELECT {strata} patient_id, label, cluster_id, sum(expr_value) AS score, count(*) AS n_values
    FROM {values} JOIN {listings} USING (gene_id) WHERE label IS NOT NULL GROUP BY ALL
)"""


def contrast_ctes(
    name: str = "contrasts", source: str = "scores", keys: str = "cluster_id"
) -> str:
    """Build a CTE of per-class statistics and t-scores, dropping groups whose t-score is undefined."""
    return f"""
{name} AS (
    SELECT *, (case_mean - control_mean) / sqrt(squared_error) AS t_score
    FROM (
        SELECT *, case_std * case_std / case_n + control_std * control_std / control_n AS squared_error
        FROM (
            SELECT {keys},
                count(*) FILTER (label = 1) AS case_n, count(*) FILTER (label = 0) AS control_n,
                avg(score) FILTER (label = 1) AS case_mean, avg(score) FILTER (label = 0) AS control_mean,
                stddev_pop(score) FILTER (label = 1) AS case_std, stddev_pop(score) FILTER (label = 0) AS control_std
            FROM {source} GROUP BY {keys}
        ) WHERE case_n > 0 AND control_n > 0
    ) WHERE sqrt(squared_error) >= 1e-9
)"""


def ranking_cte(
    name: str = "ranked", source: str = "contrasts", within: str = ""
) -> str:
    """Build a CTE that assigns each cluster a ``rank_no`` by descending absolute t-score."""
    partition_clause = f"PARTITION BY {within}" if within else ""
    return f"""
{name} AS (
    SELECT *, (row_number() OVER (
        {partition_clause} ORDER BY round(abs(t_score), 9) DESC, cluster_id::bigint, cluster_id
    ))::int AS rank_no FROM {source}
)"""


LABELED = matrix("labeled")
UNLABELED = matrix("unlabeled")
# Treat each folder of part files as one labeled matrix, with the folder as its ``source_file``.
FOLDERS = f"""
folder_lines AS (
    SELECT folder AS source_file, part_file, line_text,
        row_number() OVER (PARTITION BY folder ORDER BY part_file, part_line_no) AS line_no
    FROM (
        SELECT regexp_replace(source_file, '/?[^/]*$', '') AS folder, source_file AS part_file,
            line_no AS part_line_no, line_text
        FROM labeled_part_lines
    )
), {matrix("folder")}"""
CATALOGUE = catalogue()
SCORED = f"{LABELED}, {CATALOGUE}, {scores()}"
RANKED = f"{SCORED}, {contrast_ctes()}, {ranking_cte()}"

SLOTS = """
slots AS (
    SELECT *, (row_number() OVER (PARTITION BY selection_file ORDER BY cluster_id::bigint, cluster_id))::int AS slot
    FROM (
        SELECT DISTINCT source_file AS selection_file, cluster_id
        FROM selection_lines JOIN listings ON cluster_id = split_part(line_text, ',', 1)
    )
), main_slots AS (
    SELECT cluster_id, slot FROM slots WHERE selection_file = 'main.csv'
)"""

NEW_SCORES = """
new_scores AS (
    SELECT patient_id, cluster_id, sum(expr_value) AS score
    FROM unlabeled_numbers JOIN listings USING (gene_id) GROUP BY ALL
)"""

READINGS = f"""
readings AS (
    SELECT DISTINCT *, {label("diagnosis")} AS label
    FROM gene_readings WHERE patient_id IS NOT NULL AND gene_id IS NOT NULL AND isfinite(expr_value)
)"""

TRAINING = f"""
tokenized AS (
    SELECT *, list_filter(string_split(line_text, ' '), lambda token: token != '') AS tokens FROM training_lines
), pairs AS (
    SELECT *, lag(feature_no, 1, 0) OVER (PARTITION BY source_file, line_no ORDER BY place) AS previous_no
    FROM (
        SELECT source_file, line_no, place,
            try_cast(regexp_extract(token, '^([0-9]{{1,6}}):', 1) AS int) AS feature_no,
            {number("substr(token, strpos(token, ':') + 1)")} AS feature_value
        FROM (SELECT *, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM tokenized)
        WHERE place > 1
    )
), training AS (
    SELECT source_file, line_no, line_text, coalesce(n_pairs, 0) AS n_pairs, coalesce(last_index, 0) AS last_index,
        CASE {number("tokens[1]")} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS label,
        CASE WHEN len(tokens) = 0 OR starts_with(tokens[1], '#') THEN 'ignored'
             WHEN label IS NOT NULL AND coalesce(is_sound, true) THEN 'valid' ELSE 'invalid' END AS status
    FROM tokenized LEFT JOIN (
        SELECT source_file, line_no, count(*) AS n_pairs, max(feature_no) AS last_index,
            bool_and(coalesce(feature_no > previous_no, false) AND feature_value IS NOT NULL) AS is_sound
        FROM pairs GROUP BY ALL
    ) USING (source_file, line_no)
), examples AS (
    SELECT *, {fold("line_text")} AS fold FROM training WHERE status = 'valid'
), features AS (
    SELECT source_file, line_no, feature_no, label, fold,
        coalesce(feature_value, 0) AS feature_value, feature_value IS NOT NULL AS is_listed
    FROM (SELECT *, unnest(range(1, (SELECT max(last_index) FROM examples) + 1))::int AS feature_no FROM examples)
    LEFT JOIN pairs USING (source_file, line_no, feature_no)
)"""
