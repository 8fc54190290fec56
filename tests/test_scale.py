"""Scalability tests: query plan shape, task balance under data skew, and exact results on large groups."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, spark_partition_id

from cohortlab.errors import InvalidArgument
from cohortlab.jobs import loading, merging, steps
from cohortlab.joins import join_lookup
from cohortlab.operators import distributions, scoring
from cohortlab.operators.graphs import connected_components, find_greedy_exclusions
from cohortlab.operators.ordering import SortedTable
from cohortlab.operators.scoring import build_cluster_sets, compute_cluster_t_scores
from cohortlab.operators.significance import permuted_case_flags
from cohortlab.plans import quality, ranking
from cohortlab.runtime import create_scratch_folder, get_shared_folder, create_small_df
from cohortlab.sources.catalogue import Catalogue
from cohortlab.sources.matrix import Matrix
from cohortlab.sources.records import class_readings
from tests.comparison import collect_sorted_rows
from tests.studies import CATALOGUE, MATRIX, SELECTION, make_line_table


@pytest.fixture
def executed_plan(capsys):
    def explain(df, mode="simple"):
        df.collect()
        df.explain(mode)
        plan = capsys.readouterr().out
        return plan.split("== Initial Plan ==")[0] if mode == "simple" else plan

    return explain


def largest_task_share(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def count_shuffles_with_column(plan, column):
    """Count the shuffle stages in a formatted plan whose output includes the given column."""
    return len(
        re.findall(
            rf"^\(\d+\) ShuffleQueryStage\nOutput .*\b{column}#", plan, re.MULTILINE
        )
    )


def test_ranking_does_not_shuffle_lines_when_headers_are_small(spark, executed_plan):
    lines = spark.range(
        1, 4000, numPartitions=spark.sparkContext.defaultParallelism
    ).selectExpr(
        "'only.csv' AS source_file",
        "id AS line_no",
        "if(id = 7, 'PATIENT_ID,dx,101', concat_ws(',', id % 3000, 1 + id % 2 * 3, id)) AS line_text",
    )
    plan = executed_plan(
        compute_cluster_t_scores(
            Matrix(lines), Catalogue(make_line_table(spark, CATALOGUE))
        ),
        "formatted",
    )
    assert (
        count_shuffles_with_column(plan, "line_text")
        == count_shuffles_with_column(plan, "gene_id")
        == 0
    )


@pytest.mark.parametrize(
    "query", [ranking.clusters_above_threshold, ranking.score_quantiles]
)
def test_huge_matrix_shuffles_lines_once_and_never_shuffles_cells(
    spark, sample_study, executed_plan, huge_matrix, query
):
    plan = executed_plan(query(spark, sample_study), "formatted")
    n_reused = len(
        re.findall(r"ReusedExchange \[Reuses.*\nOutput .*\bline_text#", plan)
    )
    assert count_shuffles_with_column(plan, "line_text") - n_reused == 1
    assert not re.search(
        r"hashpartitioning\([^)]*gene_id|Cartesian|NestedLoop|BatchEvalPython", plan
    )


def test_readings_scan_is_pruned_and_scores_are_not_shuffled(
    spark, sample_study, executed_plan
):
    plan = executed_plan(ranking.rank_clusters_from_readings(spark, sample_study))
    assert "TakeOrderedAndProject" in plan and "PushedFilters: [IsNotNull" in plan
    assert not re.search(
        r"measured_at|hashpartitioning\(patient_id[^)]*cluster_id|Python|Arrow", plan
    )


def test_deduplicating_readings_adds_no_extra_shuffle(
    spark, sample_study, executed_plan
):
    plan = executed_plan(
        ranking.rank_clusters_from_readings(spark, sample_study), "formatted"
    )
    assert count_shuffles_with_column(plan, "patient_id") == 2


def test_skewed_patient_readings_are_balanced_and_deduplicated(
    spark, fixed_partitions, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        scoring,
        "class_readings",
        lambda *args: captured_dfs.append(class_readings(*args)) or captured_dfs[-1],
    )
    readings = spark.range(90_000).selectExpr(
        "id AS reading_id",
        "if(id % 3 = 0, 'QC-POOL', string(id div 30)) AS patient_id",
        "'4' AS diagnosis",
        "'103' AS gene_id",
        "0.5D AS expr_value",
    )
    scores = scoring.score_assay(
        readings.union(readings),
        build_cluster_sets(Catalogue(make_line_table(spark, CATALOGUE))),
    )
    assert collect_sorted_rows(scores.groupBy("score", "n_values").count()) == [
        (10, 20, 3000),
        (15_000, 30_000, 1),
    ]
    assert len(captured_dfs) == 2 and all(
        largest_task_share(df) < 0.2 for df in captured_dfs
    )


def test_each_cell_is_parsed_once(spark, sample_study, executed_plan):
    plan = executed_plan(quality.audit_catalogue(spark, sample_study))
    assert sum("try_cast(cell_text" in operator for operator in plan.splitlines()) == 1


@pytest.mark.parametrize("way", ["spark", "huge_matrix"])
def test_skewed_file_and_patient_are_balanced_across_tasks(
    request, spark, fixed_partitions, way
):
    request.getfixturevalue(way)
    lines = spark.range(1, 40_000, numPartitions=1).selectExpr(
        "'only.csv' AS source_file",
        "id AS line_no",
        "if(id = 777, 'PATIENT_ID,dx,g', 'QC-POOL,1,2') AS line_text",
    )
    matrix = Matrix(lines)
    assert largest_task_share(matrix.numbers(matrix.patient_lines)) < 0.2
    assert (
        largest_task_share(
            matrix.outline.join_and_mark_returning(matrix.patient_lines, matrix.headers)
        )
        < 0.2
    )


def test_sorted_table_numbers_rows_across_partitions_with_many_ties(
    spark, fixed_partitions
):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS key", "double(id * 7919 % 4001 + id) AS value"
    )
    table = SortedTable(df, ["key", "id"])
    actual = table.rows.withColumn(
        "least", table.least_from_here_on(col("value"))
    ).toPandas()
    actual = actual.sort_values(["key", "id"])
    assert table.size == 3000 and list(actual.position) == list(range(1, 3001))
    assert list(actual.least) == list(actual.value[::-1].cummin()[::-1])
    assert largest_task_share(table.rows) < 0.2


def test_skewed_join_key_is_balanced_when_lookup_is_too_large_to_broadcast(
    spark, fixed_partitions
):
    facts = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, id, 0) AS key")
    lookup = spark.range(0, 30_000, 2).selectExpr("id AS key", "true AS found")
    joined = join_lookup(
        facts, lookup, ["key"], max_rows=10**9, spread_by=["id"], how="left"
    )
    assert tuple(joined.selectExpr("count(*)", "count(found)").first()) == (
        30_000,
        25_000,
    )
    assert largest_task_share(joined) < 0.2


def test_medians_are_exact_and_sort_is_balanced_for_skewed_groups(
    spark, fixed_partitions, monkeypatch
):
    tables = []
    monkeypatch.setattr(
        distributions,
        "SortedTable",
        lambda *args: tables.append(SortedTable(*args)) or tables[-1],
    )
    sizes = {"one": 1, "two": 2, "odd": 301, "tied": 300_000, "dominant": 1_000_000}
    df = create_small_df(spark, sizes.items(), "name string, size int")
    df = df.selectExpr("name", "explode(sequence(1, size)) AS n").repartition(25)
    df = df.selectExpr(
        "*", "if(name = 'tied', 5D, bigint(n) * 7919 % 1000003) AS value"
    )
    expected = {
        name: np.median(np.arange(1, size + 1) * 7919 % 1000003)
        for name, size in sizes.items()
    }
    assert dict(
        distributions.exact_medians(df, ["name"], "value", "n").collect()
    ) == expected | {"tied": 5}
    assert largest_task_share(tables[0].rows) < 0.2


@pytest.mark.parametrize(
    ("job", "max_scans"), [("rank", 2), ("train", 2), ("ingest", 2), ("merge", 4)]
)
def test_jobs_do_not_exceed_max_matrix_scans(spark, tmp_path, job, max_scans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines = spark.range(
        900, numPartitions=spark.sparkContext.defaultParallelism
    ).selectExpr(
        "string(id div 300) AS source_file",
        "id % 300 + 1 AS line_no",
        "if(line_no = 7, 'PATIENT_ID,dx,101,103', concat_ws(',', id % 700, 1 + id % 2 * 3, id, 'NA')) AS line_text",
        "timestamp_seconds(id) AS received_at",
    )
    lines, clusters, output = (
        lines.mapInArrow(count_rows, lines.schema),
        make_line_table(spark, CATALOGUE),
        f"{tmp_path}/out",
    )
    jobs = {
        "rank": lambda: steps.rank_clusters(spark, lines, clusters, 3, output),
        "train": lambda: steps.build_training_set(
            spark, lines, clusters, make_line_table(spark, SELECTION), output
        ),
        "ingest": lambda: loading.ingest_labeled_matrix(spark, lines, output),
        "merge": lambda: [
            merging.merge_profiles(spark, files, output)
            for files in merging.split_files_by_arrival(lines, 3)
        ],
    }
    jobs[job]()
    assert rows_read.value <= max_scans * 900


def test_catalogue_release_scans_each_stored_score_batch_once(
    spark, tmp_path, monkeypatch
):
    lines = make_line_table(spark, MATRIX)
    store_path = str(tmp_path / "store")
    merging.apply_catalogue_release(
        spark, lines, make_line_table(spark, CATALOGUE), store_path
    )
    scan_counts = Counter()
    original_parquet = DataFrameReader.parquet

    def count_scans(reader, *paths, **options):
        scan_counts.update(path for path in paths if "/membership/" not in path)
        return original_parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", count_scans)
    changes = merging.apply_catalogue_release(
        spark,
        lines,
        make_line_table(spark, f"{CATALOGUE}\n12,x,Human,x,106"),
        store_path,
    )
    assert (
        collect_sorted_rows(changes.select("cluster_id", "old_score", "new_score"))
        == [("12", 7, 16)] * 6
    )
    assert list(scan_counts.values()) == [1, 1]


@pytest.mark.parametrize(("way", "max_copies"), [("spark", 0), ("huge_matrix", 100)])
def test_header_is_not_replicated_on_every_line(request, spark, way, max_copies):
    request.getfixturevalue(way)
    line_text_expr = "if(id = 1, 'PATIENT_ID,dx,101', concat(id, ',4,1')) AS line_text"
    matrix = Matrix(
        spark.range(1, 3200).selectExpr(
            "'only.csv' AS source_file", "id AS line_no", line_text_expr
        )
    )
    joined = matrix.outline.join_and_mark_returning(
        matrix.patient_lines, matrix.headers
    )
    assert joined.select(*matrix.outline.header_once()).dropna().count() <= max_copies


@pytest.mark.parametrize(("n_subjects", "n_cases"), [(3, 1), (5000, 1234)])
def test_every_permutation_preserves_case_count(spark, n_subjects, n_cases):
    subjects = spark.range(n_subjects).selectExpr(
        "string(id) AS patient_id", f"int(id < {n_cases}) AS label"
    )
    case_flags = np.array(
        [
            row[0]
            for row in subjects.select(
                permuted_case_flags(subjects, 40, seed=1)
            ).collect()
        ]
    )
    assert set(case_flags.sum(axis=0)) == {n_cases}
    assert case_flags[:n_cases].mean() == pytest.approx(
        n_cases / n_subjects, abs=0.25 / n_cases**0.5
    )


def test_connected_components_handles_long_chains(spark):
    shuffled = random.Random(1).sample(range(100, 160), 60)
    chains = [list(range(70)), shuffled, [900, 901], [950, 950]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:], strict=False)]
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert (
        dict(
            connected_components(
                create_small_df(spark, edges, "a int, b int")
            ).collect()
        )
        == expected
    )


def test_only_retained_nodes_exclude_other_nodes(spark):
    rng = random.Random(2)
    conflicts = {(node, node + 1) for node in range(9)}
    conflicts |= {tuple(sorted(rng.sample(range(9, 60), 2))) for _ in range(80)}
    excluded = set()
    for earlier, later in sorted(conflicts):
        excluded |= set() if earlier in excluded else {later}
    actual = find_greedy_exclusions(
        create_small_df(spark, conflicts, "earlier int, later int")
    )
    assert {row.node for row in actual.collect()} == excluded


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert create_scratch_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(spark)
    )


def test_spark_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidArgument, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
