"""Tests for the text file readers and the table store."""

import gzip

import pytest
from pyspark.sql.functions import raise_error

from cohortlab.errors import InvalidArgument
from cohortlab.runtime import concurrently, create_small_df
from cohortlab.sources.lines import LINE_COLUMNS, read_folders, read_lines
from cohortlab.sources.store import Store, Table
from cohortlab.sources.training import TrainingFiles
from tests.comparison import collect_sorted_rows
from tests.studies import make_line_table, make_line_rows

PAIRS = "id string, n bigint"
TABLES = {
    "appended": Table(PAIRS),
    "keyed": Table(PAIRS, key=("id",)),
    "added": Table(PAIRS, key=("id",), additive=True),
    "restated": Table(PAIRS, restated_by="keyed"),
    "snapshot": Table(PAIRS, snapshot=True),
}


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"), TABLES)
    store.commit(
        "first",
        **dict.fromkeys(TABLES, create_small_df(spark, [("a", 1), ("b", 2)], PAIRS)),
    )
    store.commit(
        "second",
        **dict.fromkeys(TABLES, create_small_df(spark, [("b", 3), ("c", 4)], PAIRS)),
    )
    return store


def read_sorted_lines(spark, path):
    return sorted(
        collect_sorted_rows(read_lines(spark, str(path)).select(*LINE_COLUMNS))
    )


def test_lines_are_numbered_across_splits(spark, tmp_path, tiny_splits):
    files = {
        "long.csv": [f"{n}," + "x" * (n % 90) for n in range(200)],
        "sub dir/a+b%20.csv": ["", "é", "z" * 2000],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    assert read_sorted_lines(spark, tmp_path) == make_line_rows(files)


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path, tiny_splits):
    (tmp_path / "a.csv").write_text("".join(f"{n}\n" for n in range(1, 1001)))
    lines = read_lines(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1100")
    assert lines.where("string(line_no) = line_text").count() == 1000


def test_read_lines_supports_single_file_glob_gzip_bom_and_crlf(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbfPATIENT_ID,dx\r\np,1\r\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"q,4\n"))
    (tmp_path / "notes.md").write_text("no matrix")
    assert read_sorted_lines(spark, tmp_path / "a.csv") == [
        ("a.csv", 1, "PATIENT_ID,dx"),
        ("a.csv", 2, "p,1"),
    ]
    assert read_sorted_lines(spark, f"file://{tmp_path}/*.csv*")[2:] == [
        ("b.csv.gz", 1, "q,4")
    ]


def test_each_folder_of_part_files_is_read_as_one_file(spark, tmp_path):
    part_files = {
        "a/m/part-2": "3\n4",
        "a/m/part-10": "1\n2",
        "b/m/part-2": "5",
        "b/m/deeper/x": "6",
    }
    for name, text in part_files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    for source in (
        [f"{tmp_path}/a/m", f"{tmp_path}/b/m"],
        make_line_table(spark, part_files),
    ):
        lines = read_folders(spark, source).select(*LINE_COLUMNS)
        assert sorted(collect_sorted_rows(lines)) == make_line_rows(
            {"a/m": "1\n2\n3\n4", "b/m": "5", "b/m/deeper": "6"}
        )


def test_training_lines_are_parsed_into_fixed_length_vectors(spark, tmp_path, caplog):
    lines = make_line_table(spark, "1.0 1:2  3:0\n0\n# note\n\n1 9:1 2:1\n2 1:1")
    training = TrainingFiles.read(spark, lines, rejects=str(tmp_path / "rejects"))
    assert collect_sorted_rows(training.examples.frame.select("label", "features")) == [
        (0, [None] * 3),
        (1, [2, None, 0]),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejects")).select("line_no")
    ) == [(5,), (6,)]
    assert "2 invalid training lines, the first in input.csv line 5" in caplog.text


def test_table_merge_semantics_hold_before_and_after_compaction(spark, store):
    expected = {
        "appended": [("a", 1), ("b", 2), ("b", 3), ("c", 4)],
        "keyed": [("a", 1), ("b", 3), ("c", 4)],
        "added": [("a", 1), ("b", 5), ("c", 4)],
        "restated": [("a", 1), ("b", 3), ("c", 4)],
        "snapshot": [("b", 3), ("c", 4)],
    }
    assert {
        table: collect_sorted_rows(store.read(table)) for table in TABLES
    } == expected
    reopened = Store.open(spark, store.path)
    reopened.compact()
    assert reopened.tables == TABLES and reopened.last_change == "second"
    assert {
        table: collect_sorted_rows(store.read(table)) for table in TABLES
    } == expected
    assert (
        len({path.rsplit("/", 2)[1] for path in store.read("keyed").inputFiles()}) == 1
    )


def test_compaction_on_write_preserves_rows(spark, store, monkeypatch):
    monkeypatch.setattr("cohortlab.sources.store.MERGED_AT_ONCE", 2)
    for row in (("a", 10), ("d", 20), ("a", 30)):
        store.commit(
            "later", **dict.fromkeys(TABLES, create_small_df(spark, [row], PAIRS))
        )
    assert collect_sorted_rows(store.read("added")) == [
        ("a", 41),
        ("b", 5),
        ("c", 4),
        ("d", 20),
    ]
    assert (
        collect_sorted_rows(store.read("keyed"))
        == collect_sorted_rows(store.read("restated"))
        == [("a", 30), ("b", 3), ("c", 4), ("d", 20)]
    )
    assert (
        len({path.rsplit("/", 2)[1] for path in store.read("added").inputFiles()}) == 2
    )


def test_upserting_key_without_replacement_rows_deletes_its_dependent_rows(
    spark, store
):
    store.commit("third", keyed=create_small_df(spark, [("a", None)], PAIRS))
    assert collect_sorted_rows(store.read("restated")) == [("b", 3), ("c", 4)]
    assert collect_sorted_rows(store.read("keyed"))[0] == ("a", None)


@pytest.mark.parametrize("way", ["spark", "nothing_broadcast"])
def test_find_returns_current_rows_for_lookup_keys(request, spark, store, way):
    request.getfixturevalue(way)
    lookup_keys = create_small_df(spark, [("b",), ("b",), ("z",)], "id string")
    assert collect_sorted_rows(store.find("appended", lookup_keys)) == [
        ("b", 2),
        ("b", 3),
    ]
    assert (
        collect_sorted_rows(store.find("keyed", lookup_keys))
        == collect_sorted_rows(store.find("restated", lookup_keys))
        == [("b", 3)]
    )
    assert (
        collect_sorted_rows(store.find("appended", lookup_keys.where("id = 'z'"))) == []
    )


def test_lookup_scan_size_stays_bounded_as_commits_accumulate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cohortlab.sources.store.BYTES_PER_BUCKET", 4000)
    tables = {
        "keys": Table(PAIRS, key=("id",), lookup="id"),
        "rows": Table(PAIRS, restated_by="keys", lookup="id"),
    }
    store = Store(spark, str(tmp_path / "store"), tables)
    rows_read = {}
    lookup_keys = create_small_df(
        spark, [("again",), ("4001",), ("never",)], "id string"
    )
    for commit_no in range(1, 31):
        batch_df = spark.range(
            4000 * commit_no, 4000 * commit_no + 4000, numPartitions=1
        )
        batch_df = batch_df.selectExpr(
            "if(id % 4000 = 0, 'again', string(id)) AS id", f"{commit_no}L AS n"
        )
        store.commit(str(commit_no), keys=batch_df, rows=batch_df)
        if commit_no in (3, 30):
            matched_df = store.find("rows", lookup_keys)
            assert collect_sorted_rows(matched_df) == [
                ("4001", 1),
                ("again", commit_no),
            ]
            rows_read[commit_no] = spark.read.parquet(
                *matched_df.inputFiles(), recursiveFileLookup=True
            ).count()
    assert rows_read[30] <= 2 * rows_read[3]
    assert store.read("rows").count() == store.read("keys").count() == 30 * 3999 + 1


def test_failed_commit_leaves_no_visible_changes(spark, store):
    valid_df = create_small_df(spark, [("z", 9)], PAIRS)
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            "third",
            keyed=valid_df,
            appended=valid_df.withColumn("n", raise_error("stopped").cast("bigint")),
        )
    assert (
        store.last_change == "second"
        and len(collect_sorted_rows(store.read("keyed"))) == 3
    )
    store.commit("third", added=valid_df)
    assert (
        len(collect_sorted_rows(store.read("keyed"))) == 3
        and len(collect_sorted_rows(store.read("added"))) == 4
    )


def test_concurrent_write_conflict_rejects_later_commit(spark, store, monkeypatch):
    def write_then_inject_conflicting_commit(*args):
        monkeypatch.undo()
        write_results = concurrently(*args)
        store.commit("quick", appended=create_small_df(spark, [("quick", 1)], PAIRS))
        return write_results

    monkeypatch.setattr(
        "cohortlab.sources.store.concurrently", write_then_inject_conflicting_commit
    )
    with pytest.raises(InvalidArgument):
        store.commit("slow", appended=create_small_df(spark, [("slow", 1)], PAIRS))
    assert collect_sorted_rows(store.read("appended"))[4:] == [("quick", 1)]


def test_store_path_is_not_interpreted_as_glob(spark, tmp_path):
    store = Store(spark, str(tmp_path / "study [2], *"), TABLES)
    store.commit("first", keyed=create_small_df(spark, [("a", 1)], PAIRS))
    assert collect_sorted_rows(store.read("keyed")) == [("a", 1)]


def test_commit_with_mismatched_table_definitions_raises(spark, store):
    with pytest.raises(InvalidArgument):
        Store(spark, store.path, {"keyed": Table(PAIRS)}).commit("third")


def test_opening_folder_without_commits_raises(spark, tmp_path):
    with pytest.raises(InvalidArgument):
        Store.open(spark, str(tmp_path))
