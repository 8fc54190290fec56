"""Tests that merges and streams reach the same state regardless of batching, ordering, replays or restarts."""

import os
import random
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cohortlab.errors import InvalidArgument, SlotMismatchError
from cohortlab.jobs import loading, merging, steps, workflows
from cohortlab.operators.scoring import build_cluster_sets
from cohortlab.plans import arrivals_sql, preparation_sql
from cohortlab.plans.common_sql import FOLDERS, LABELED, UNLABELED, catalogue, scores
from cohortlab.runtime import materialize, create_small_df
from cohortlab.sources.catalogue import Catalogue
from cohortlab.sources.lines import DELIVERED_LINES_SCHEMA, LINES_SCHEMA
from cohortlab.sources.store import Store
from cohortlab.sources.study import SCHEMAS, Study
from cohortlab.streaming import arrival, matrices, parts, readings, source
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.studies import (
    CATALOGUE,
    MATRIX,
    NEW_YEAR,
    SELECTION,
    make_line_table,
    make_line_rows,
    make_edge_case_tables,
    write_table,
)

FIRST_OF_TWO_HEADERS = (("two heads.csv", 5), ("two heads.csv/part-0", 6))


def backdate_file(path, years):
    os.utime(path, (timestamp := time.time() - years * 366 * 86_400, timestamp))


@pytest.fixture
def study(spark, odd_study):
    return Study(spark, odd_study)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def stream_roughly(tmp_path, monkeypatch):
    """Stream an edge-case table to a job in three micro-batches, holding back some files' headers until the last.

    Each input file's modification time is a year earlier than the previous one's. Two failures are injected: one just
    before a commit and one just after.
    """
    monkeypatch.setattr(source, "FILES_PER_MICRO_BATCH", 1)
    original_commit = Store.commit

    def fail_before_commit(self, change, **frames):
        raise InterruptedError

    def fail_after_commit(self, change, **frames):
        original_commit(self, change, **frames)
        raise InterruptedError

    def run_stream(table_name, start_job):
        rows = make_edge_case_tables()[table_name]
        random.Random(3).shuffle(rows)
        headers = [
            row
            for row in rows
            if table_name.endswith("lines") and row[2].split(",")[0] == "PATIENT_ID"
        ]
        late_headers = [
            row
            for row in headers
            if row[0].startswith("last.csv") or row[:2] in FIRST_OF_TWO_HEADERS
        ]
        data_rows = [row for row in rows if row not in headers]
        batches = [
            data_rows[0::3] + [row for row in headers if row not in late_headers],
            data_rows[1::3],
            data_rows[2::3] + late_headers,
        ]
        for batch_id, (batch, failing_commit) in enumerate(
            zip(batches, (fail_before_commit, fail_after_commit, None), strict=True)
        ):
            write_table(
                tmp_path / "inbox" / f"{batch_id}.parquet", SCHEMAS[table_name], batch
            )
            backdate_file(tmp_path / "inbox" / f"{batch_id}.parquet", batch_id)
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(Store, "commit", failing_commit)
                    start_job(str(tmp_path / "inbox")).wait()
            tables = start_job(str(tmp_path / "inbox")).wait()
        assert tables.last_change == "micro-batch-2"
        return tables

    return run_stream


def assert_matches_sql(df, query, study):
    expected = run_sql(query, study.folder)
    assert_same_rows(df.select(*expected.column_names).toArrow(), expected)


def test_streaming_ingest_matches_sql(spark, study, store, stream_roughly):
    tables = stream_roughly(
        "unlabeled_lines",
        lambda input_dir: matrices.stream_matrix_ingest(spark, input_dir, store),
    )
    bad_cells_sql = f"""
        WITH {UNLABELED} SELECT source_file, line_no, field_no, gene_id, cell_text
        FROM unlabeled_cells WHERE cell_text != '' AND expr_value IS NULL
    """
    assert_matches_sql(
        tables.read("observations"), arrivals_sql.STREAM_MATRIX_INGEST, study
    )
    assert_matches_sql(tables.read("quarantine"), bad_cells_sql, study)
    assert {row.source_file for row in tables.read("lines").collect()} == {
        "headless.csv",
        "last.csv",
        "two heads.csv",
    }


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, store):
    write_table(tmp_path / "inbox" / "0.parquet", LINES_SCHEMA, [("f", 1, "p,7")])
    job = matrices.stream_matrix_ingest(
        spark, str(tmp_path / "inbox"), store, interval="100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        assert job.store.read("observations").isEmpty()
        write_table(tmp_path / "1.parquet", LINES_SCHEMA, [("f", 2, "PATIENT_ID,101")])
        (tmp_path / "inbox" / "1.parquet").hardlink_to(tmp_path / "1.parquet")
        job.query.processAllAvailable()
        assert collect_sorted_rows(job.store.read("observations")) == [
            ("f", 1, 2, "p", "101", 7.0)
        ]
    finally:
        job.query.stop()


def test_streaming_ranking_matches_sql(spark, study, store, stream_roughly):
    start_job = partial(
        matrices.stream_cluster_ranking, spark, catalogue=study.catalogue, store=store
    )
    tables = stream_roughly("labeled_lines", start_job)
    assert_matches_sql(
        tables.read("report"), arrivals_sql.STREAM_CLUSTER_RANKING, study
    )
    with pytest.raises(SlotMismatchError):
        start_job(
            study.path("labeled_lines"), catalogue=study.table("revised_cluster_lines")
        )


def test_outlier_score_from_superseded_header_is_fully_retracted(
    spark, tmp_path, store
):
    clusters_df = make_line_table(spark, CATALOGUE)
    batches = (
        [
            *make_line_rows({"sure": MATRIX}),
            ("unsure", 2, "p,4,20240117,5.1"),
            ("unsure", 3, "PATIENT_ID,dx,101,date"),
        ],
        [("unsure", 1, "PATIENT_ID,dx,date,101")],
    )
    for batch_id, rows in enumerate(batches):
        write_table(tmp_path / "inbox" / f"{batch_id}.parquet", LINES_SCHEMA, rows)
        job = matrices.stream_cluster_ranking(
            spark, str(tmp_path / "inbox"), clusters_df, store
        )
        report_df = job.wait().read("report")
        assert sum(
            progress.numInputRows for progress in job.query.recentProgress
        ) == len(rows)
    lines_df = spark.read.parquet(str(tmp_path / "inbox"))
    expected_df = steps.rank_clusters(
        spark, lines_df, clusters_df, 20, str(tmp_path / "report")
    )
    assert_same_rows(
        report_df.toArrow(), expected_df.select(*report_df.columns).toArrow()
    )


def test_streaming_part_files_match_sql(spark, study, store, stream_roughly):
    tables = stream_roughly(
        "labeled_part_lines",
        lambda input_dir: parts.stream_part_files(spark, input_dir, store),
    )
    assert_matches_sql(
        tables.read("ledger"), arrivals_sql.STREAM_PART_FILE_LEDGER, study
    )
    select_prefix = f"WITH {FOLDERS} SELECT part_file AS source_file, field_no, patient_id, gene_id,"
    assert_matches_sql(
        tables.read("observations"),
        f"{select_prefix} diagnosis, expr_value FROM folder_numbers",
        study,
    )
    bad_cells_sql = f"{select_prefix} cell_text FROM folder_cells WHERE cell_text != '' AND expr_value IS NULL"
    assert_matches_sql(tables.read("quarantine"), bad_cells_sql, study)


def test_part_files_are_buffered_until_header_arrives_and_reparsed_on_earlier_header(
    spark, tmp_path, store
):
    part_files = {
        "part-7": ("p,4,1,NA,3", (None, 1, 0, 0, 0, None)),
        "part-5": ("PATIENT_ID,dx,a,b,a", ("m/part-5", 1, 2, 1, 1, 4.0)),
        "part-3": ("PATIENT_ID,diagnosis,a,b,a", ("m/part-3", 1, 2, 1, 1, 4.0)),
        "part-1": ("PATIENT_ID,dx,c", ("m/part-1", 1, 1, 1, 0, 1.0)),
    }
    (tmp_path / "inbox" / "m").mkdir(parents=True)
    for years, (name, (text, expected)) in enumerate(part_files.items()):
        (tmp_path / "inbox" / "m" / name).write_text(text)
        backdate_file(tmp_path / "inbox" / "m" / name, years)
        tables = parts.stream_part_files(
            spark, str(tmp_path / "inbox"), store, text=True
        ).wait()
        assert (
            tables.read("ledger").where("source_file = 'm/part-7'").first()[2:8]
            == expected
        )
        assert (
            tables.read("observations").count(),
            tables.read("quarantine").count(),
        ) == (expected[2], expected[4])


def test_resuming_stream_with_different_model_raises(spark, tmp_path, store):
    inputs = [make_line_table(spark, text) for text in (MATRIX, CATALOGUE, SELECTION)]
    write_table(
        tmp_path / "inbox" / "0.parquet",
        LINES_SCHEMA,
        make_line_rows({"f": "PATIENT_ID,101\np,7"}),
    )

    def train_and_resume(model_name, n_trees):
        workflows.train_on_selection(
            spark, *inputs, f"{tmp_path}/{model_name}", n_trees=n_trees
        )
        matrices.stream_diagnose_patients(
            spark, f"{tmp_path}/{model_name}", f"{tmp_path}/inbox", inputs[1], store
        ).wait()

    train_and_resume("first", 1)
    train_and_resume("trained alike", 1)
    with pytest.raises(InvalidArgument, match="another model"):
        train_and_resume("other", 2)


def test_streaming_diagnoses_match_batch(spark, study, store, stream_roughly):
    model_path = study.output("model")
    clusters_df = study.catalogue.lines
    workflows.train_on_selection(
        spark,
        study.labeled.lines,
        clusters_df,
        study.selection(),
        model_path,
        n_trees=3,
    )
    tables = stream_roughly(
        "unlabeled_lines",
        lambda input_dir: matrices.stream_diagnose_patients(
            spark, model_path, input_dir, clusters_df, store
        ),
    )
    expected_df = steps.diagnose_patients(
        spark,
        model_path,
        study.unlabeled,
        clusters_df,
        study.selection(),
        study.output("out"),
    )
    assert_same_rows(tables.read("predictions").toArrow(), expected_df.toArrow())


def test_prediction_is_retracted_when_late_header_yields_no_score(
    spark, tmp_path, store
):
    model_path = str(tmp_path / "model")
    input_dir = tmp_path / "inbox"
    clusters_df = make_line_table(spark, CATALOGUE)
    matrix_df = make_line_table(spark, MATRIX)
    selection_df = make_line_table(spark, SELECTION)
    workflows.train_on_selection(
        spark, matrix_df, clusters_df, selection_df, model_path, n_trees=1
    )
    batches = (
        [("f", 2, "p,7"), ("f", 3, "PATIENT_ID,101")],
        [("f", 1, "PATIENT_ID,106")],
    )
    for n_expected, rows in zip((1, 0), batches, strict=True):
        write_table(input_dir / f"{n_expected}.parquet", LINES_SCHEMA, rows)
        tables = matrices.stream_diagnose_patients(
            spark, model_path, str(input_dir), clusters_df, store
        ).wait()
        assert tables.read("predictions").count() == n_expected
        tables.compact()


def test_superseded_header_does_not_double_count_settled_lines(spark, tmp_path, store):
    batches = (
        [
            ("sure", 1, "PATIENT_ID,dx,103"),
            ("sure", 2, "p,4,1"),
            ("late", 2, "p,4,10"),
            ("unsure", 2, "p,4,100,200"),
        ],
        [
            ("late", 1, "PATIENT_ID,dx,103"),
            ("late", 3, "p,4,1000"),
            ("unsure", 3, "PATIENT_ID,dx,103,106"),
        ],
        [("unsure", 1, "PATIENT_ID,dx,106,103")],
    )
    clusters_df = make_line_table(spark, "9,x,Human,x,103")
    for expected, rows in zip((1, 1111, 1211), batches, strict=True):
        write_table(tmp_path / "inbox" / f"{expected}.parquet", LINES_SCHEMA, rows)
        tables = matrices.stream_cluster_ranking(
            spark, str(tmp_path / "inbox"), clusters_df, store
        ).wait()
        [vector] = tables.read("vectors").collect()
        assert sum(vector.settled + (vector.provisional or [])) == expected


@pytest.fixture
def deliver_lines(spark, store):
    """Return a function that commits lines to a store with two single-cluster blocks and collects all its vectors."""
    tables = Store(
        spark, store, arrival.build_vector_tables("patient_id string, label int")
    )
    cluster_sets = build_cluster_sets(
        Catalogue(make_line_table(spark, "1,x,Human,x,a\n2,x,Human,x,b"))
    )

    def commit_lines(files):
        batch = arrival.LineBatch(tables, make_line_table(spark, files), labeled=True)
        tables.commit(
            "lines", **batch.rows, **batch.revise(cluster_sets, [("1",), ("2",)]).rows
        )
        return collect_sorted_rows(tables.read("vectors"))

    return commit_lines


def test_aggregation_skips_new_patients_with_single_distinct_line(
    deliver_lines, monkeypatch
):
    deliver_lines({"first": "PATIENT_ID,dx,a\nback,4,1"})
    materialized_dfs = []
    monkeypatch.setattr(
        arrival,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    lines = [
        "PATIENT_ID,dx,a",
        "back,4,2",
        "twice,1,3",
        "twice,1,3",
        *(f"new {i},4,5" for i in range(20)),
    ]
    assert len(deliver_lines({"second": lines})) == 22
    grouped_df = [df for df in materialized_dfs if "settled" in df.columns][-1]
    assert collect_sorted_rows(grouped_df.select("patient_id", "settled")) == [
        ("back", [3])
    ]


@pytest.mark.parametrize("way", ["spark", "huge_matrix", "nothing_broadcast"])
def test_vectors_for_new_existing_and_duplicate_patients(request, deliver_lines, way):
    request.getfixturevalue(way)
    # Synthetic lines: invalid and empty cells, missing ID, null text, an ID in both classes, and a header after line 1.
    deliver_lines(
        {"first": ["PATIENT_ID,dx,a,b", "back,4,1,", "blank,4,NA,", ",4,9,9", "", None]}
    )
    header_first_csv = "PATIENT_ID,dx,a,b\nback,4,,2\nblank,4,0,\nboth,4,3,\nboth,1,4,\nsplit,1,5,\nbad,1,NaN"
    assert deliver_lines(
        {
            "sure": header_first_csv,
            "unsure": "split,1,6\nlone,4,7\nPATIENT_ID,dx,a",
            "headless": "lone,4,9",
        }
    ) == [
        ("back", 1, 0, [1], None),
        ("back", 1, 1, [2], None),
        ("blank", 1, 0, [0], None),
        ("both", 0, 0, [4], None),
        ("both", 1, 0, [3], None),
        ("lone", 1, 0, None, [7]),
        ("split", 0, 0, [5], [6]),
    ]


def test_streaming_scores_match_sql(spark, study, store, stream_roughly):
    start_job = partial(
        readings.stream_cluster_scores, spark, catalogue=study.catalogue, store=store
    )
    tables = stream_roughly("gene_readings", start_job)
    assert_matches_sql(tables.read("scores"), arrivals_sql.STREAM_CLUSTER_SCORES, study)
    extended_catalogue_df = study.catalogue.lines.union(
        make_line_table(spark, "1,x,Human,x,101")
    )
    with pytest.raises(SlotMismatchError):
        start_job(study.path("gene_readings"), catalogue=extended_catalogue_df)


def test_streaming_daily_quality_matches_sql(spark, study, store, stream_roughly):
    tables = stream_roughly(
        "gene_readings",
        lambda input_dir: readings.stream_daily_gene_quality(spark, input_dir, store),
    )
    assert_matches_sql(
        tables.read("days"), arrivals_sql.STREAM_DAILY_GENE_QUALITY, study
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_reingesting_file_overwrites_its_rows(spark, store):
    initial_files = {
        "a.csv": "PATIENT_ID,dx,1,2\np,4,1,NA",
        "b.csv": "q,1,5",
        "c.csv": "PATIENT_ID,dx,1\nr,1,3",
    }
    tables = loading.ingest_labeled_matrix(
        spark, make_line_table(spark, initial_files), store
    )
    assert collect_sorted_rows(
        tables.read("quarantine").select("problem", "rejected_text")
    ) == [
        ("bad_cell", "NA"),
        ("no_header", "q,1,5"),
    ]
    for _ in range(2):
        loading.ingest_labeled_matrix(
            spark, make_line_table(spark, {"a.csv": "PATIENT_ID,dx,1,2\np,4,,2"}), store
        )
        assert collect_sorted_rows(
            tables.read("observations").select("patient_id", "expr_value")
        ) == [("p", 2), ("r", 3)]
        assert collect_sorted_rows(tables.read("quarantine").select("source_file")) == [
            ("b.csv",)
        ]


def test_profile_upsert_is_independent_of_batch_order(spark, study, store):
    lines_df = study.labeled.lines
    for file_filter in (
        "source_file > 'c'",
        "source_file < 'c'",
        "source_file = 'last.csv'",
    ):
        profiles_df = merging.merge_profiles(spark, lines_df.where(file_filter), store)
    assert_matches_sql(profiles_df, arrivals_sql.UPSERT_PATIENT_PROFILES, study)
    cells_df = profiles_df.selectExpr(
        "*", "inline(arrays_zip(gene_ids, expr_values)) AS (gene_id, expr_value)"
    )
    expected_sql = f"""
        SELECT patient_id, gene_id, expr_value FROM ({preparation_sql.INGEST_LABELED_MATRIX})
        SEMI JOIN ({arrivals_sql.UPSERT_PATIENT_PROFILES}) USING (source_file, line_no)
    """
    assert_matches_sql(cells_df, expected_sql, study)


def test_diagnosis_updates_are_idempotent_and_quarantined_until_patient_exists(
    spark, study, store
):
    updates_df = study.table("diagnosis_updates")
    registry = merging.DiagnosisRegistry(spark, store)
    registry.add_patients(study.labeled.lines.where("source_file != 'big.csv'"))
    registry.merge(updates_df.where("update_id > 60"))
    registry.merge(updates_df.where("update_id < 120"))
    n_unmatched = registry.quarantine().where("problem = 'unknown_patient'").count()
    current_df = merging.merge_diagnosis_updates(
        spark, study.path("diagnosis_updates"), store, matrix=study.labeled.lines
    )
    assert_matches_sql(current_df, arrivals_sql.MERGE_DIAGNOSIS_UPDATES, study)
    problem_counts = dict(registry.quarantine().groupBy("problem").count().collect())
    assert set(problem_counts) == {
        "no_patient_id",
        "no_assessment_time",
        "no_diagnosis",
        "unknown_patient",
    }
    assert problem_counts["unknown_patient"] < n_unmatched
    assert (
        sum(problem_counts.values()) + current_df.groupBy().sum("n_updates").first()[0]
        == updates_df.distinct().count()
    )


def test_catalogue_release_scores_match_full_recompute(spark, study, store):
    lines_df = study.labeled.lines
    revised_df = study.table("revised_cluster_lines")
    initial_changes_df = merging.apply_catalogue_release(
        spark, lines_df, study.catalogue.lines, store
    )
    changes_df = merging.apply_catalogue_release(spark, lines_df, revised_df, store)
    assert collect_sorted_rows(initial_changes_df.select("change_kind").distinct()) == [
        ("insert",)
    ]
    assert {row.cluster_id for row in changes_df.collect()} == {"3", "5", "6", "900"}
    assert merging.apply_catalogue_release(spark, lines_df, revised_df, store).isEmpty()
    expected_sql = f"WITH {LABELED}, {catalogue('revised_cluster_lines')}, {scores()} SELECT * FROM scores"
    assert_matches_sql(Store.open(spark, store).read("scores"), expected_sql, study)


def test_catalogue_release_returns_score_changes(spark, store):
    # Synthetic lines: a duplicate patient, an ID in both classes, invalid and empty cells, missing ID, and null text.
    lines = [
        "PATIENT_ID,dx,a,b",
        "p,4,1,2",
        "p,4,1,2",
        "p,1,5,NA",
        "q,1,,7",
        ",4,9",
        "",
        None,
    ]
    lines_df = make_line_table(spark, {"f": lines})

    def apply_release(*clusters):
        return collect_sorted_rows(
            merging.apply_catalogue_release(
                spark, lines_df, make_line_table(spark, {"c": clusters}), store
            )
        )

    assert len(apply_release("1,x,Human,x,a", "2,x,Human,x,b")) == 4
    assert apply_release("1,x,Human,x,b", "2,x,Human,x,b") == [
        ("1", "p", 0, "delete", 5, None),
        ("1", "p", 1, "update", 2, 4),
        ("1", "q", 0, "insert", None, 7),
    ]
    assert apply_release("1,x,Human,x,b") == [
        ("2", "p", 1, "delete", 4, None),
        ("2", "q", 0, "delete", 7, None),
    ]
    Store.open(spark, store).compact()
    assert apply_release("1,x,Human,x,b") == []
    assert apply_release("1,x,Human,x,b;b") == [
        ("1", "p", 1, "update", 4, 8),
        ("1", "q", 0, "update", 7, 14),
    ]


def test_ranking_history_backfills_missing_months(spark, study, store):
    inputs = (spark, study.path("labeled_lines"), study.catalogue.lines, store)
    partial_history_df = merging.extend_ranking_history(
        *inputs, through_month="2024-02"
    )
    assert {row.as_of_month for row in partial_history_df.collect()} == {
        "2024-01",
        "2024-02",
    }
    for _ in range(2):
        assert_matches_sql(
            merging.extend_ranking_history(*inputs),
            arrivals_sql.MONTHLY_RANKING_HISTORY,
            study,
        )


def test_ranking_history_is_restated_after_late_lines_and_late_header(
    spark, tmp_path, store
):
    def make_rows(name, text, month, first_line_no=1):
        received_at = NEW_YEAR.replace(month=month)
        return [
            (name, line_no, line, None, received_at)
            for line_no, line in enumerate(text.split("\n"), first_line_no)
        ]

    def extend_history(rows, path):
        matrix_df = create_small_df(spark, rows, DELIVERED_LINES_SCHEMA)
        return merging.extend_ranking_history(
            spark, matrix_df, make_line_table(spark, CATALOGUE), path, k=1
        )

    rows = make_rows("sure", MATRIX, 1) + make_rows("waiting", "w,4,7,3", 2, 2)
    for new_rows, expected in (
        ([], {"2024-01": 3, "2024-02": 3}),
        (make_rows("sure", "more,4,5,4", 2, 99), {"2024-01": 3, "2024-02": 4}),
        (
            make_rows("waiting", "PATIENT_ID,dx,101,102", 3),
            {"2024-01": 3, "2024-02": 5, "2024-03": 5},
        ),
    ):
        rows += new_rows
        history_df = extend_history(rows, store)
        assert collect_sorted_rows(history_df.select("as_of_month", "case_n")) == list(
            expected.items()
        )
    assert_same_rows(
        history_df.toArrow(), extend_history(rows, str(tmp_path / "fresh")).toArrow()
    )
    all_versions_df = spark.read.parquet(f"{store}/rankings")
    assert all_versions_df.where("as_of_month = '2024-01'").count() == 1
