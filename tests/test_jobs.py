"""End-to-end tests for the jobs that read and write text files, mostly run through the CLI."""

import os
import random
import shutil
from pathlib import Path

import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.mllib.regression import LabeledPoint
from pyspark.mllib.tree import GradientBoostedTrees

from cohortlab import cli
from cohortlab.errors import InvalidArgument
from cohortlab.functions.study import Classes
from cohortlab.jobs import loading, steps, workflows
from cohortlab.models.boosting import Classifier
from cohortlab.models.validation import Validation
from cohortlab.operators.cohorts import fill_missing_diagnosis
from cohortlab.operators.scoring import score_clusters
from cohortlab.runtime import create_small_df
from cohortlab.sources import matrix_files
from cohortlab.sources.catalogue import Catalogue
from cohortlab.sources.lines import LINE_COLUMNS, LINES_SCHEMA
from cohortlab.sources.matrix import Matrix
from cohortlab.sources.store import Store
from tests.comparison import collect_sorted_rows
from tests.studies import (
    CATALOGUE,
    MATRIX,
    SELECTION,
    make_line_table,
    make_line_rows,
    read_written_lines,
)

NEW_PATIENTS = (
    "PATIENT_ID,103,101,102\nlike a case,2,7,3\nlike;a control,9,1,1\nunmeasured,,NA,"
)
SEPARABLE = "\n".join(f"{n % 2} 1:{10 * (n % 2)} 2:{n} 3:0" for n in range(60))


@pytest.fixture
def inputs(tmp_path):
    """Write the sample inputs as text files and return their directory."""
    file_contents = {
        "matrix": MATRIX,
        "catalogue": CATALOGUE,
        "selection": SELECTION,
        "new": NEW_PATIENTS,
        "svm": SEPARABLE,
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text + "\n")
    return tmp_path


@pytest.fixture
def run(spark, inputs):
    """Return a CLI runner that expands ``@name`` to a path in the input directory."""
    return lambda command: cli.main(
        [arg.replace("@", f"{inputs}/") for arg in command.split()]
    )


def test_ranking_report_lists_elapsed_time_then_clusters_by_rank(run, inputs):
    assert run("rank-clusters @matrix @catalogue 3 @report --timed") == 0
    [[elapsed, *lines]] = read_written_lines(inputs / "report")
    assert float(elapsed) > 0 and [line.split(",")[0] for line in lines] == [
        "2",
        "10",
        "11",
    ]
    assert list(map(float, lines[0].split(",")[1:])) == pytest.approx(
        [4.743416, 8, 3, 1.632993, 0.816497], abs=1e-6
    )


def test_matrix_part_files_can_share_header(run, inputs):
    (inputs / "parts").mkdir()
    for part_no, lines in enumerate([MATRIX.split("\n")[:3], MATRIX.split("\n")[3:]]):
        (inputs / "parts" / f"part-{part_no}").write_text("\n".join(lines))
    assert (
        run("rank-clusters @parts @catalogue 9 @report --one-header --threshold 3.9")
        == 0
    )
    assert [line[:8] for line in read_written_lines(inputs / "report")[0]] == [
        "2,4.7434",
        "10,3.933",
        "11,3.933",
    ]


def test_job_accepts_custom_classes_and_organism(spark, inputs):
    swapped_matrix = Matrix(
        make_line_table(spark, MATRIX),
        classes=Classes(case_codes=("1",), control_codes=("4", "5")),
    )
    mouse_catalogue = Catalogue(make_line_table(spark, CATALOGUE), organism="Mouse")
    [top_cluster] = steps.rank_clusters(
        spark, swapped_matrix, mouse_catalogue, 5, str(inputs / "report")
    ).collect()
    assert (top_cluster.cluster_id, top_cluster.case_mean) == (
        "15",
        pytest.approx(31 / 3),
    )


def test_cli_accepts_custom_classes_and_organism(run, inputs):
    assert (
        run(
            "rank-clusters @matrix @catalogue 5 @report --organism Mouse --case-codes 1 --control-codes 4 5"
        )
        == 0
    )
    [[line]] = read_written_lines(inputs / "report")
    assert (line.split(",")[0], float(line.split(",")[2])) == (
        "15",
        pytest.approx(31 / 3),
    )


def test_streaming_ranking_processes_text_files_incrementally(spark, run, inputs):
    header, *patient_lines = MATRIX.split("\n")
    (inputs / "inbox").mkdir()
    for name, lines in {
        "first.csv": [header, *patient_lines[::2]],
        "second.csv": [*patient_lines[1::2], header],
    }.items():
        (inputs / "inbox" / name).write_text("\n".join(lines))
        assert run("stream-cluster-ranking @inbox @catalogue @store --text --k 2") == 0
    store = Store.open(spark, str(inputs / "store"))
    report = dict(store.read("report").select("cluster_id", "t_score").collect())
    assert report == pytest.approx({"2": 4.743416, "10": 3.93366})
    assert collect_sorted_rows(
        store.read("headers").select("source_file", "line_no")
    ) == [("first.csv", 1), ("second.csv", 5)]


def test_ranking_logs_and_writes_rejected_input(spark, run, inputs, caplog):
    (inputs / "matrix-dirty").write_text("PATIENT_ID,dx,101\np,4,NA\n")
    (inputs / "matrix-headless").write_text("q,1,5\n")
    assert run("rank-clusters @matrix* @catalogue 0 @report --rejects @rejects") == 0
    assert sum(read_written_lines(inputs / "report"), []) == []
    assert (
        "1 bad labeled cells, the first in matrix-dirty line 2 field 3: 'NA'"
        in caplog.text
    )
    assert "without a header, the first being matrix-headless" in caplog.text
    assert collect_sorted_rows(
        spark.read.parquet(str(inputs / "rejects")).select("problem")
    ) == [("bad_cell",), ("no_header",)]


def test_ranking_fails_without_output_when_no_cluster_has_t_score(run, inputs, capsys):
    (inputs / "cases").write_text("\n".join(MATRIX.split("\n")[:4]))
    assert run("rank-clusters @cases @catalogue 3 @report") == 1
    assert (
        "no cluster has a t-score" in capsys.readouterr().err
        and not (inputs / "report").exists()
    )


@pytest.mark.parametrize(
    ("command", "reason"),
    [
        ("rank-clusters @matrix @catalogue -1 @out", "k must be a whole number from 0"),
        ("rank-clusters @matrix @catalogue 1 @selection", "never overwritten"),
        ("rank-clusters @matrix @catalogue 1 @out --case-codes 1", "in both classes"),
        ("export-cohorts @matrix @out @out", "two outputs"),
        ("train-model @svm 0 @out", "number of trees"),
        ("train-model @selection 3 @out", "no valid training line"),
        ("cross-validate-model @svm 1 3", "number of folds"),
        ("cross-validate-model @svm 50 3", "hold no example"),
        (
            "diagnose-patients @matrix @new @catalogue @selection @out",
            "no completely saved model",
        ),
        ("rank-clusters @nowhere @catalogue 1 @out", "PATH_NOT_FOUND"),
        ("run-query unheard_of @ @out", "there is no query"),
    ],
)
def test_invalid_commands_fail_without_writing_output(
    run, inputs, capsys, command, reason
):
    assert run(command) == 1
    assert reason in capsys.readouterr().err
    assert (
        not (inputs / "out").exists()
        and (inputs / "selection").read_text() == SELECTION + "\n"
    )


def test_non_integer_k_is_usage_error(run):
    with pytest.raises(SystemExit, match="2"):
        run("rank-clusters @matrix @catalogue 2.5 @out")


def test_build_train_and_diagnose_end_to_end(spark, run, inputs, capsys):
    assert (
        run("build-training-set @matrix @catalogue @selection @training --single-file")
        == 0
    )
    [lines] = read_written_lines(inputs / "training")
    assert sorted(lines) == [
        "0 1:2.0 2:6.0 3:1.0",
        "0 1:3.0 2:13.0 3:0.0",
        "0 1:4.0 2:8.0 3:3.0",
        "1 1:10.0 2:3.0 3:6.0",
        "1 1:6.0 2:1.0 3:4.0",
        "1 1:8.0 2:0.0 3:8.0",
    ]
    assert spark.read.format("libsvm").load(str(inputs / "training")).count() == 6

    assert run("train-model @training 3 @model") == 0
    model = GBTClassificationModel.load(str(inputs / "model"))
    assert (model.numFeatures, model.treeWeights, model.getMaxDepth()) == (
        3,
        [1.0, 0.1, 0.1],
        3,
    )
    assert Classifier.load(spark, str(inputs / "model")).slots == ("2", "9", "10")

    assert (
        run(
            "diagnose-patients @model @new @catalogue @selection @diagnoses --single-file"
        )
        == 0
    )
    [lines] = read_written_lines(inputs / "diagnoses")
    assert sorted(lines) == ["like a case,1.0", "like;a control,0.0"]

    for mismatched_selection, reason in {
        "2\n9\n11": "not trained on cluster 11",
        "2\n9": "has 2 clusters",
    }.items():
        (inputs / "other").write_text(mismatched_selection)
        assert run("diagnose-patients @model @new @catalogue @other @refused") == 1
        assert reason in capsys.readouterr().err


def test_diagnose_supports_model_saved_with_rdd_api(spark, run, inputs):
    points_rdd = spark.sparkContext.parallelize(
        [LabeledPoint(0, [2, 0, 0]), LabeledPoint(1, [8, 0, 0])], 1
    )
    GradientBoostedTrees.trainClassifier(points_rdd, {}, numIterations=2).save(
        spark.sparkContext, str(inputs / "model")
    )
    assert run("diagnose-patients @model @new @catalogue @selection @diagnoses") == 0
    assert sorted(sum(read_written_lines(inputs / "diagnoses"), [])) == [
        "like a case,1.0",
        "like;a control,0.0",
    ]


def test_cross_validation_prints_accuracy_and_pooled_counts(run, capsys):
    assert run("cross-validate-model @svm 4 3") == 0
    assert capsys.readouterr().out == "accuracy 1.000000, tp 30, tn 30, fp 0, fn 0\n"


def test_accuracy_weights_folds_equally(spark):
    rows = [
        (0, 1, 1.0),
        (0, 0, 1.0),
        *[(1, 1, 1.0), (1, 1, 0.0), (1, 0, 0.0), (1, 0, 0.0)] * 2,
    ]
    cv_result = Validation.report(
        create_small_df(spark, rows, "fold int, label int, prediction double")
    )
    assert (cv_result.accuracy, cv_result.outcomes) == (
        0.625,
        {"tp": 3, "tn": 4, "fp": 1, "fn": 2},
    )


def test_training_handles_single_class_and_constant_features(spark, inputs):
    training = steps.train_model(
        spark, make_line_table(spark, "1 2:5\n1 2:5"), 2, str(inputs / "model")
    )
    predictions_df = Classifier.load(spark, str(inputs / "model")).predict(
        training.examples.frame
    )
    assert collect_sorted_rows(predictions_df.select("prediction")) == [(1.0,), (1.0,)]


def test_cohort_files_start_with_header_and_preserve_line_order(run, inputs):
    assert run("export-cohorts @matrix @cases @controls") == 0
    assert read_written_lines(inputs / "cases") == [
        [
            "PATIENT_ID,101,102,103,104,105,106",
            "a1,4,2,1,7,2,9",
            "a2,6,4,3,7,4,9",
            "a3,8,,,7,,9",
        ]
    ]
    assert [line[:2] for line in read_written_lines(inputs / "controls")[0]] == [
        "PA",
        "n1",
        "n2",
        "n3",
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_large_file_is_exported_in_order_with_single_header(
    spark, inputs, fixed_partitions, single_file
):
    header = "PATIENT_ID,dx,101"
    patient_lines = [f"p{n},{1 + n % 2 * 3},{n}" for n in range(25_000)]
    rows = make_line_rows(
        {"long.csv": [*patient_lines[:9000], header, *patient_lines[9000:]]}
    )
    matrix_df = create_small_df(
        spark, random.Random(0).sample(rows, len(rows)), LINES_SCHEMA
    )
    outputs = str(inputs / "out" / "cases"), str(inputs / "out" / "controls")
    steps.export_cohorts(
        spark, matrix_df, *outputs, keep_diagnosis=True, single_file=single_file
    )
    for output, cohort_lines in zip(
        outputs, (patient_lines[1::2], patient_lines[::2]), strict=True
    ):
        parts = read_written_lines(output)
        assert sum(parts, []) == [header, *cohort_lines] and (
            len(parts) == 1 if single_file else max(map(len, parts)) < 2500
        )
        written_df = matrix_files.read_written_matrix(
            spark, output, numbered=True
        ).select(*LINE_COLUMNS)
        assert sorted(collect_sorted_rows(written_df)) == make_line_rows(
            {"long.csv": [header, *cohort_lines]}
        )
    catalogue = Catalogue(make_line_table(spark, "1,x,Human,x,101"))
    exported = Matrix.read(spark, str(inputs / "out"))
    assert collect_sorted_rows(
        score_clusters(exported, catalogue)
    ) == collect_sorted_rows(score_clusters(Matrix(matrix_df), catalogue))


def test_matrix_folders_are_ranked_together_and_assembled_separately(
    run, inputs, caplog
):
    parts = {
        "north/part-0": "a1,4,4,2\nPATIENT_ID,dx,101,102",
        "north/part-1": "n1,1,1,1\nPATIENT_ID,dx,102,101\na2,5,6,4",
        "south/part-0": "PATIENT_ID,dx,102,101",
        "south/part-4": "a3,4,,8\nn2,1,1,3\nn3,1,3,0",
        "west/part-0": "a4,4,100,100",
    }
    for name, text in parts.items():
        (inputs / name).parent.mkdir(exist_ok=True)
        (inputs / name).write_text(text)
    assert run("rank-matrix-folders @north @south @west @catalogue 2 @report") == 0
    assert [line[:8] for line in read_written_lines(inputs / "report")[0]] == [
        "2,4.7434",
        "10,3.933",
    ]
    assert "without a header, the first being west" in caplog.text
    assert run("assemble-cohort-files @north @south @west @cases @controls") == 0
    expected = [
        ["PATIENT_ID,101,102", "a1,4,2", "a2,6,4"],
        ["PATIENT_ID,102,101", "a3,,8"],
    ]
    assert read_written_lines(inputs / "cases") == expected


def test_export_round_trips_special_file_names(spark, inputs):
    names = [
        "",
        "007",
        "_hidden",
        "a@1",
        "a-1",
        "x._COPYING_",
        "__HIVE_DEFAULT_PARTITION__",
        "ü" * 200,
        "ö" * 200,
    ]
    matrix_df = make_line_table(spark, dict.fromkeys(names, "PATIENT_ID,dx,101\np,4,1"))
    steps.export_cohorts(
        spark, matrix_df, str(inputs / "cases"), str(inputs / "controls")
    )
    written_df = matrix_files.read_written_matrix(spark, str(inputs / "cases")).where(
        "line_text LIKE 'p,%'"
    )
    assert dict(
        written_df.select("source_file", "line_text").collect()
    ) == dict.fromkeys(names, "p,1")
    assert (inputs / "cases" / "file=a-1").is_dir()


def test_fill_missing_diagnosis_is_idempotent(spark):
    filled_df = fill_missing_diagnosis(
        Matrix(make_line_table(spark, "a\nb,\nc,,1,\nd, ,1\ne,4\n$1,,"))
    )
    assert sorted(row.line_text for row in filled_df.collect()) == [
        "$1,NA,",
        "a,NA",
        "b,NA",
        "c,NA,1,",
        "d, ,1",
        "e,4",
    ]
    refilled_df = fill_missing_diagnosis(Matrix(filled_df.select(*LINE_COLUMNS)))
    assert (
        collect_sorted_rows(refilled_df.drop("was_filled"))
        == collect_sorted_rows(filled_df.drop("was_filled"))
        and refilled_df.where("was_filled").isEmpty()
    )


def test_cleaned_files_differ_only_in_filled_diagnosis(run, inputs):
    (inputs / "matrix-headless").write_text("q,,5\nr,1,6\n")
    assert run("fill-missing-diagnosis @matrix* @cleaned") == 0
    assert read_written_lines(inputs / "cleaned") == [
        MATRIX.replace("x2,,", "x2,NA,").split("\n"),
        ["q,NA,5", "r,1,6"],
    ]


def test_workflow_resumes_at_first_unfinished_stage(spark, inputs, monkeypatch):
    def run_workflow(output):
        paths = (str(inputs / name) for name in ("matrix", "new", "catalogue", output))
        return workflows.rank_train_diagnose(spark, *paths, k=3, n_trees=2)

    def fail_after_partial_write(spark, training, n_trees, output):
        shutil.copytree(training, output, ignore=shutil.ignore_patterns("*FINISHED*"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(steps, "train_model", fail_after_partial_write)
        run_workflow("resumed")
    with monkeypatch.context() as patch:
        patch.delattr(steps, "rank_clusters")
        patch.delattr(steps, "build_training_set")
        resumed = run_workflow("resumed")
        patch.delattr(steps, "train_model")
        patch.delattr(steps, "diagnose_patients")
        assert run_workflow("resumed").predictions == resumed.predictions
    assert [
        Path(stage_dir).name for stage_dir in (resumed.training, resumed.model)
    ] == ["training", "model.2"]
    assert (
        collect_sorted_rows(resumed.table)
        == collect_sorted_rows(run_workflow("straight").table)
        and resumed.table.count() == 2
    )


def test_changed_input_reruns_only_downstream_stages(spark, inputs):
    def run_workflow():
        paths = (str(inputs / name) for name in ("matrix", "inbox", "catalogue", "out"))
        result = workflows.rank_train_diagnose(spark, *paths, k=3, n_trees=1)
        return [
            Path(stage_dir).name
            for stage_dir in (result.ranking, result.model, result.predictions)
        ], result.table.count()

    (inputs / "inbox").mkdir()
    (inputs / "inbox" / "first.csv").write_text(NEW_PATIENTS)
    assert run_workflow() == (["ranking", "model", "predictions"], 2)
    (inputs / "inbox" / "second.csv").write_text("PATIENT_ID,101\nlater,4")
    assert run_workflow() == (["ranking", "model", "predictions.2"], 3)
    (inputs / "matrix").write_text(f"{MATRIX}\na4,4,9,9")
    assert run_workflow() == (["ranking.2", "model.2", "predictions.3"], 3)


def test_workflow_does_not_reuse_stages_from_different_input(run, inputs, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    monkeypatch.setattr(steps, "build_training_set", raise_interrupted)
    (inputs / "other").write_text(MATRIX.replace("a1,4,4", "a1,4,5"))
    for matrix_name, n_rankings in (("matrix", 1), ("matrix", 1), ("other", 2)):
        with pytest.raises(InterruptedError):
            run(f"rank-train-diagnose @{matrix_name} @new @catalogue @out --one-header")
        assert len(list((inputs / "out").iterdir())) == n_rankings


def test_workflows_write_reports_models_and_selections(spark, run, inputs, caplog):
    lines = [
        f"p{n},{1 + 3 * (n % 2)},{n % 2 * 9 + n % 5},{n % 7},{n % 3}" for n in range(30)
    ]
    (inputs / "larger").write_text("\n".join(["PATIENT_ID,dx,101,102,103", *lines]))
    assert (
        run("rank-and-cross-validate @larger @catalogue @validated --k 2 --n-trees 1")
        == 0
    )
    assert "optimistic" in caplog.text
    assert [
        len(sum(read_written_lines(inputs / "validated" / name), []))
        for name in ("ranking", "training")
    ] == [2, 30]

    paths = (str(inputs / name) for name in ("larger", "catalogue", "sizes"))
    assert (
        workflows.compare_model_sizes(spark, *paths, sizes=[(1, 2)]).first().accuracy
        == 1.0
    )
    assert Classifier.load(
        spark, str(inputs / "sizes/1_clusters_2_trees/model")
    ).slots == ("10",)

    assert run("select-nonredundant-clusters @larger @catalogue @thinned") == 0
    assert sorted(read_written_lines(inputs / "thinned")[0]) == ["10", "2", "9"]
    assert (
        run(
            "select-by-elimination @larger @catalogue @thinned @panel --n-halvings 2 --n-trees 1"
        )
        == 0
    )
    assert read_written_lines(inputs / "panel") in ([["10"]], [["2"]])


def test_malformed_catalogue_lines_are_quarantined(spark, inputs):
    output = str(inputs / "loaded")
    membership_df = loading.ingest_catalogue(
        spark, make_line_table(spark, "title\n1,x,Human,x,5;;5\n2,x,Mouse,x,5"), output
    )
    assert collect_sorted_rows(membership_df) == [("1", "5", 2)]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/quarantine")) == [
        ("input.csv", 1, "title")
    ]
    with pytest.raises(InvalidArgument):
        loading.ingest_catalogue(spark, str(inputs / "catalogue"), output)


def test_merge_profiles_keeps_profile_from_latest_file(spark, run, inputs):
    (inputs / "older").write_text("PATIENT_ID,dx,101\na1,1,99\nz,1,5")
    os.utime(inputs / "older", (1e9, 1e9))
    assert (
        run("merge-profiles @matrix @store") == run("merge-profiles @older @store") == 0
    )
    assert run("compact-store @store") == 0
    profiles_df = Store.open(spark, str(inputs / "store")).read("profiles")
    totals = dict(profiles_df.select("patient_id", "value_total").collect())
    assert (len(totals), totals["a1"], totals["z"]) == (10, 25, 5)


def test_cli_runs_registered_query(spark, run, inputs, odd_study):
    assert run(f"run-query cohort_census {odd_study} @census") == 0
    assert "n_patients" in spark.read.parquet(str(inputs / "census")).columns
