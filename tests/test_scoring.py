"""Tests for scores, t-scores and ranks, using hand-checkable examples and invariants."""

import random
import tracemalloc
from unittest.mock import patch

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit

from cohortlab.errors import InvalidArgument
from cohortlab.operators import kernels
from cohortlab.operators.ranking import (
    filter_above_threshold,
    compute_class_statistics,
    moments,
    pool_moments,
    rank,
    t_scores,
)
from cohortlab.operators.scoring import Scorer, build_cluster_sets, score_clusters
from cohortlab.operators.vectors import build_vectors, materialize_examples
from cohortlab.plans import preparation_sql
from cohortlab.runtime import materialize, create_small_df
from cohortlab.sources.catalogue import Catalogue
from cohortlab.sources.matrix import Matrix
from cohortlab.sources.reports import RANKING_FIELDS
from cohortlab.sources.study import Study
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.studies import (
    BAD_CELLS,
    CATALOGUE,
    MATRIX,
    NUMBER_FORMATS,
    SELECTION,
    make_line_table,
)

SCORES = {
    "2": {"a1": 6, "a2": 10, "a3": 8, "n1": 2, "n2": 4, "n3": 3},
    "9": {"a1": 1, "a2": 3, "n1": 6, "n2": 8, "n3": 13},
    "10": {"a1": 4, "a2": 6, "a3": 8, "n1": 1, "n2": 3, "n3": 0},
    "11": {"a1": 8, "a2": 12, "a3": 16, "n1": 2, "n2": 6, "n3": 0},
    "12": dict.fromkeys(["a1", "a2", "a3", "n1", "n2", "n3"], 7),
    "13": {"a1": 2, "a2": 4},
}


@pytest.fixture(params=["spark", "huge_matrix", "nothing_broadcast"])
def every_way(request):
    """Run with each scoring strategy: full broadcast, shuffled lines, and the fallback join for a huge catalogue."""
    request.getfixturevalue(request.param)


@pytest.fixture
def score(spark, every_way):
    def collect_scores_by_cluster(matrix, catalogue=CATALOGUE):
        scores = {}
        for row in score_clusters(
            Matrix(make_line_table(spark, matrix)),
            Catalogue(make_line_table(spark, catalogue)),
        ).collect():
            assert row.patient_id not in scores.setdefault(row.cluster_id, {})
            scores[row.cluster_id][row.patient_id] = row.score
        return scores

    return collect_scores_by_cluster


@pytest.fixture(scope="module")
def scores(spark):
    return materialize(
        score_clusters(
            Matrix(make_line_table(spark, MATRIX)),
            Catalogue(make_line_table(spark, CATALOGUE)),
        )
    )


def test_scores_skip_missing_values_and_count_repeated_genes(score):
    assert score(MATRIX) == SCORES


def test_scores_are_independent_of_column_order_line_order_and_file_boundaries(score):
    header, *patients = [line.split(",") for line in MATRIX.split("\n")]
    files = {}
    for seed, lines in enumerate(
        [[*patients[:4], header], [patients[4], header, *patients[5:]]]
    ):
        column_order = [0, 1, *random.Random(seed).sample(range(2, 8), 6)]
        files[f"{seed}.csv"] = [
            ",".join(fields[i] for i in column_order) for fields in lines
        ]
    assert score(files) == SCORES


@pytest.mark.parametrize(
    "limit", ["PIECE_BYTES", "SLICE_TERMS", "DENSE_ENTRIES_PER_TERM"]
)
def test_scores_are_independent_of_kernel_limits(spark, odd_study, monkeypatch, limit):
    monkeypatch.setattr(
        kernels, limit, 0 if limit == "DENSE_ENTRIES_PER_TERM" else 1500
    )
    study = Study(spark, odd_study)
    actual = score_clusters(study.labeled, study.catalogue, counted=True)
    assert_same_rows(
        actual.toArrow(), run_sql(preparation_sql.CLUSTER_SCORES, odd_study)
    )


def sums_and_peak_bytes(headers, lines):
    """Return the per-line sums of gene g and the peak traced memory for one batch of (header id, values) pairs."""
    header_ids, values = zip(*lines)
    batch = pa.record_batch(
        {
            "header_id": header_ids,
            "header_text": pa.nulls(len(lines), "string"),
            "values": values,
        }
    )
    index = kernels.build_set_index(
        pa.table({"set_id": ["1"], "gene_id": ["g"]}), ["1"], 0
    )
    tracemalloc.start()
    try:
        output_batches = kernels.sum_sets([batch], index, headers, ["sums"])
        sums = [
            total
            for output_batch in output_batches
            for total in output_batch["sums"].flatten().to_pylist()
        ]
        return sums, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "ones", [lambda n: ",".join("1" * n), lambda n: [1.0] * n], ids=["text", "doubles"]
)
def test_memory_does_not_grow_with_consecutive_wide_lines_among_narrow_lines(
    monkeypatch, ones
):
    monkeypatch.setattr(kernels, "PIECE_BYTES", 100_000)
    headers = {"narrow": "g", "wide": ",".join("g" * 5000)}
    peaks = []
    for n_wide in (20, 200):
        sums, peak = sums_and_peak_bytes(
            headers, [("wide", ones(5000))] * n_wide + [("narrow", ones(1))] * 9000
        )
        assert sums == [5000] * n_wide + [1] * 9000
        peaks.append(peak)
    assert peaks[1] < 1.5 * peaks[0]


@pytest.mark.parametrize(
    "ones", [",".join("1" * 500), [1.0] * 500], ids=["text", "doubles"]
)
def test_memory_does_not_grow_with_cells_per_chunk(monkeypatch, ones):
    monkeypatch.setattr(kernels, "SLICE_TERMS", 20_000)
    peaks = []
    for n_lines in (90, 900):
        sums, peak = sums_and_peak_bytes(
            {"only": ",".join("g" * 500)}, [("only", ones)] * n_lines
        )
        assert sums == [500] * n_lines
        peaks.append(peak)
    assert peaks[1] < 1.5 * peaks[0]


def test_memory_does_not_grow_with_wide_headers_and_short_lines(monkeypatch):
    monkeypatch.setattr(kernels, "PIECE_BYTES", 100_000)
    max_split_bytes = []
    for n_files in (20, 200):
        headers = {
            str(file_no): f"g,{file_no}" + ",x" * 5000 for file_no in range(n_files)
        }
        # tracemalloc does not track Arrow allocations, so use the largest split_pattern input as a proxy.
        with patch.object(pc, "split_pattern", wraps=pc.split_pattern) as split_spy:
            sums, _ = sums_and_peak_bytes(
                headers, [(header_id, f"{header_id},7") for header_id in headers] * 2
            )
        assert sums == [*range(n_files)] * 2
        max_split_bytes.append(
            max(call.args[0].nbytes for call in split_spy.call_args_list)
        )
    assert max_split_bytes[1] < 1.5 * max_split_bytes[0]


def test_duplicate_lines_each_add_to_score(score):
    assert (
        score(
            {
                "one.csv": MATRIX,
                "two.csv": "PATIENT_ID,dx,103,103\na1,5,10,100\na1,5,10,100",
            }
        )["9"]["a1"]
        == 221
    )


def test_unusual_number_formats_are_parsed_and_invalid_cells_are_skipped(score):
    cells = [*NUMBER_FORMATS, *BAD_CELLS]
    matrix = "\n".join(
        ["PATIENT_ID,103,103", *(f"p{i},4,{cell},99" for i, cell in enumerate(cells))]
    )
    assert score(matrix) == {
        "9": {f"p{i}": value for i, value in enumerate(NUMBER_FORMATS.values())}
    }


def test_scoring_supports_very_wide_matrix(score):
    genes = ",".join(map(str, range(21_000)))
    assert score(f"PATIENT_ID,dx,{genes}\np,1,{genes}", "1,x,Human,x,5;20999") == {
        "1": {"p": 21_004}
    }


def test_missing_score_does_not_shift_feature_positions(spark, every_way):
    matrix = Matrix(make_line_table(spark, MATRIX))
    catalogue = Catalogue(make_line_table(spark, CATALOGUE))
    slots = catalogue.slots(make_line_table(spark, SELECTION))
    vectors = {
        row.patient_id: row.features
        for row in build_vectors(matrix, catalogue, slots).collect()
    }
    assert slots == ("2", "9", "10") and len(vectors) == 6
    assert vectors["a3"] == [8, None, 8] and vectors["n3"] == [3, 13, 0]


def test_unscored_patients_are_dropped_unless_keep_unscored_is_set(spark, every_way):
    inputs = (
        Matrix(make_line_table(spark, MATRIX)),
        Catalogue(make_line_table(spark, CATALOGUE)),
        ("13", "16"),
    )
    assert collect_sorted_rows(materialize_examples(*inputs).frame) == [
        ("a1", 1, [2, None]),
        ("a2", 1, [4, None]),
    ]
    assert collect_sorted_rows(materialize_examples(*inputs, keep_unscored=True).frame)[
        2:4
    ] == [
        ("a3", 1, [None, None]),
        ("n1", 0, [None, None]),
    ]


def test_single_pass_moments_match_moments_computed_from_scores(spark, every_way):
    # The second file repeats every case and some controls; a1 also appears in the other class.
    later_file = "PATIENT_ID,dx,103,101\na1,4,5,\na2,4,1,2\na3,5,,7\nn1,1,2,2\na1,1,9,9"
    matrix = Matrix(
        make_line_table(spark, {"first.csv": MATRIX, "later.csv": later_file})
    )
    scorer = Scorer(
        matrix, build_cluster_sets(Catalogue(make_line_table(spark, CATALOGUE)))
    )
    expected = moments(scorer.scores(), ["cluster_id", "label"])
    assert_same_rows(
        scorer.moments().select(*expected.columns).toArrow(), expected.toArrow()
    )


def test_ranking_uses_population_variances_and_breaks_ties_in_cluster_order(scores):
    ranking = (
        rank(t_scores(scores)).orderBy("rank_no").select(*RANKING_FIELDS).collect()
    )
    assert [(row[0], *(round(value, 6) for value in row[1:])) for row in ranking] == [
        ("2", 4.743416, 8.0, 3.0, 1.632993, 0.816497),
        ("10", 3.93366, 6.0, 1.333333, 1.632993, 1.247219),
        ("11", 3.93366, 12.0, 2.666667, 3.265986, 2.494438),
        ("9", -3.802501, 2.0, 9.0, 1.0, 2.94392),
    ]


@pytest.mark.parametrize(
    ("k", "expected"), [(0, set()), (2, {"2", "10"}), (10**12, {"2", "9", "10", "11"})]
)
def test_top_k(scores, k, expected):
    assert {row.cluster_id for row in rank(t_scores(scores), k).collect()} == expected


@pytest.mark.parametrize("k", [-1, 2.5, "3", True])
def test_k_must_be_a_non_negative_integer(scores, k):
    with pytest.raises(InvalidArgument):
        rank(t_scores(scores), k)


@pytest.mark.parametrize(
    ("threshold", "n_clusters"), [(3.8, 4), (3.9, 3), (4.74341649, 0)]
)
def test_threshold_is_exclusive_and_uses_absolute_t_score(
    scores, threshold, n_clusters
):
    assert filter_above_threshold(t_scores(scores), threshold).count() == n_clusters


def test_t_score_is_negated_by_label_swap_and_invariant_to_rescaling(scores):
    def collect_t_scores(df):
        return dict(t_scores(df).select("cluster_id", "t_score").collect())

    original = collect_t_scores(scores)
    assert collect_t_scores(
        scores.withColumn("label", 1 - col("label"))
    ) == pytest.approx({c: -t for c, t in original.items()})
    assert collect_t_scores(
        scores.withColumn("score", col("score") * 0.1 + 1e6).repartition(5)
    ) == pytest.approx(original)


def test_constant_scores_have_exactly_zero_variance(spark):
    df = spark.range(999, numPartitions=7)
    constant_df = df.selectExpr(
        "'1' AS cluster_id", "int(id % 2) AS label", "123456789012.1D AS score"
    )
    assert {
        row.score_variance
        for row in compute_class_statistics(
            moments(constant_df, ["cluster_id", "label"])
        ).collect()
    } == {0.0}
    assert t_scores(constant_df).isEmpty()


def test_pooled_moments_support_retractions(spark):
    rows = [("kept", 5.1)] * 3 + [("passing", 1e6), ("passing", 0.3), ("late", 5.1)]
    partial_moments = moments(
        create_small_df(spark, rows, "part string, score double"), ["part"]
    ).withColumn("key", lit(1))
    with_retractions = partial_moments.union(
        partial_moments.where("part = 'passing'").withColumn("n", -col("n"))
    )
    assert collect_sorted_rows(pool_moments(with_retractions, ["key"])) == [
        (1, 4, 5.1, 0.0)
    ]


def test_audited_outline_reports_same_bad_cells_as_full_scan(spark, odd_study):
    matrix = Matrix.read(spark, f"{odd_study}/labeled_lines.parquet")
    audited_cells = matrix.audited.bad_cells()
    assert (
        collect_sorted_rows(audited_cells)
        == collect_sorted_rows(matrix.bad_cells().select(*audited_cells.columns))
        != []
    )
