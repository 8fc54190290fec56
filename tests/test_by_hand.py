"""Check queries against hand-calculated results on a small synthetic study.

Gene 1 has case values 4, 8 and control values 1, 3 at the north site, and cases 5, 7 and controls 7, 9 at the south site.
Gene 2 is measured only at the north site, where one case has a missing value.
"""

import math
from datetime import timedelta

import pytest

from cohortlab.operators.genes import compute_enrichment
from cohortlab.plans.registry import QUERIES
from cohortlab.runtime import create_small_df
from cohortlab.sources.catalogue import Catalogue
from tests.comparison import run_queries
from tests.studies import NEW_YEAR, make_line_table, make_line_rows, write_study

LABELED = {
    "north": "PATIENT_ID,dx,1,2\na,4,4,\nb,4,8,6\nc,1,1,1\nd,1,3,2",
    "south": "PATIENT_ID,dx,1\ne,5,5\nf,5,7\ng,1,7\nh,1,9",
}
UNLABELED = {"new": "PATIENT_ID,2,1\np,1,8\nq,,9\nr,NA,\ns,0,2"}
# (patient ID, diagnosis, hours since the first labeled line)
ASSESSMENTS = [
    ("h", "4", 30),
    ("h", "1", 90),
    ("c", "1", 47),
    ("g", "5", 50),
    ("d", "2", 99),
]
ASSESSMENTS += [("d", "4", 0), ("a", "4", 9)]

EXPECTED = {
    # North: mean difference 4, squared standard error 4/2 + 1/2. South: -2 and 1/2 + 1/2.
    ("site_meta_analysis", "1"): {
        "n_sites": 2,
        "n_positive": 1,
        "pooled_diff": -2 / 7,
        "z_score": -2 / 7 * math.sqrt(1.4),
        "heterogeneity": 72 / 7,
    },
    # Per-file means are 6 and 6 for cases, and 2 and 8 (overall 5) for controls. The four variances are 4, 1, 1, 1.
    ("cluster_file_effects", "1"): {
        "n_files": 2,
        "between_variance": 4.5,
        "within_variance": 1.75,
        "file_share": 0.72,
    },
    # The missing value is imputed as 3, giving cases 3, 6 and controls 1, 2.
    ("gap_filled_ranking", "2"): {
        "case_mean": 4.5,
        "control_mean": 1.5,
        "t_score": 3 / math.sqrt(2.25 / 2 + 0.25 / 2),
    },
    # Six of the eight training scores and one of the three new scores (2, 8, 9) are <= 7.
    ("feature_drift", "1"): {
        "train_n": 8,
        "new_n": 3,
        "train_mean": 5.5,
        "new_mean": 19 / 3,
        "ks_distance": 5 / 12,
    },
    ("selection_coverage", "3"): {
        "n_genes": 2,
        "n_in_header": 2,
        "n_complete": 2,
        "n_partial": 1,
        "n_unscored": 1,
    },
    # Day 1: the patient with score 9 progresses, risk set 1, 3, 7, 9 (mean 5, variance 10).
    # Day 2: the patient with score 7 progresses, risk set 3, 7 (mean 5, variance 4).
    ("cluster_progression_risk", "1"): {
        "n_patients": 4,
        "n_progressed": 2,
        "z_score": 6 / math.sqrt(14),
    },
    ("cluster_progression_risk", "2"): {
        "n_patients": 2,
        "n_progressed": 0,
        "z_score": None,
    },
    ("cluster_progression_risk", "4"): {
        "n_patients": 0,
        "n_progressed": 0,
        "z_score": None,
    },
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tables = {
        "labeled_lines": [(*row, row[0], NEW_YEAR) for row in make_line_rows(LABELED)],
        "unlabeled_lines": [
            (*row, None, NEW_YEAR) for row in make_line_rows(UNLABELED)
        ],
        "cluster_lines": make_line_rows(
            {"all": "1,x,Human,x,1\n2,x,Human,x,2\n3,x,Human,x,1;2;2\n4,x,Human,x,9"}
        ),
        "selection_lines": make_line_rows({"main.csv": "1\n3"}),
        "diagnosis_updates": [
            (
                update_id,
                patient_id,
                diagnosis,
                NEW_YEAR + timedelta(hours=hours),
                NEW_YEAR,
            )
            for update_id, (patient_id, diagnosis, hours) in enumerate(ASSESSMENTS)
        ],
    }
    study_dir = write_study(tmp_path_factory.mktemp("by_hand"), tables)
    return run_queries(spark, {QUERIES[name] for name, _ in EXPECTED}, study_dir)


@pytest.mark.parametrize(("name", "cluster_id"), EXPECTED)
def test_query_matches_hand_calculated_values(results, name, cluster_id):
    [row] = (
        row
        for row in results[name].result().to_pylist()
        if row["cluster_id"] == cluster_id
    )
    expected = EXPECTED[name, cluster_id]
    assert {column: row[column] for column in expected} == pytest.approx(expected)


def test_enrichment_p_value_is_hypergeometric_upper_tail(spark):
    genes_df = create_small_df(
        spark,
        zip("abcde", [-9.0, 8.0, 1.0, 0.5, 0.1], strict=True),
        "gene_id string, t_score double",
    )
    catalogue = Catalogue(
        make_line_table(
            spark, "1,x,Human,x,a;b;b\n2,x,Human,x,a;c;unmeasured\n3,x,Human,x,e"
        )
    )
    rows = sorted(compute_enrichment(genes_df, catalogue, n_hits=2).collect())
    # Five genes form ten pairs: one contains both hits and seven contain at least one.
    assert rows == [
        ("1", 2, 2, pytest.approx(0.1)),
        ("2", 2, 1, pytest.approx(0.7)),
        ("3", 1, 0, 1.0),
    ]
