"""Multi-step workflows. Each writes its results to subdirectories of a single output directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cohortlab.errors import NotEnoughData, require_integer
from cohortlab.filesystem import require_new_paths
from cohortlab.functions.study import CASE, CONTROL, DEFAULT_FOLDS, assign_fold
from cohortlab.jobs import steps
from cohortlab.jobs.problems import report_data_issues
from cohortlab.jobs.stages import StageRunner
from cohortlab.models.boosting import DEFAULT_TREES, VALIDATION_TREES, Classifier
from cohortlab.models.inspection import eliminate_clusters
from cohortlab.models.validation import (
    Validation,
    held_out_predictions,
    predict_nested_cv,
    with_folds,
)
from cohortlab.operators.overlap import MIN_JACCARD, ClusterOverlaps
from cohortlab.operators.ranking import rank
from cohortlab.operators.scoring import (
    Scorer,
    build_cluster_sets,
    compute_cluster_t_scores,
)
from cohortlab.operators.vectors import select_slots, materialize_examples
from cohortlab.runtime import concurrently, in_background, map_concurrently, materialize
from cohortlab.sources.catalogue import (
    Catalogue,
    CatalogueSource,
    Slots,
    collect_slots,
    write_selection,
)
from cohortlab.sources.lines import LineSource, fingerprint, read_lines, read_text_lines
from cohortlab.sources.matrix import Matrix, MatrixSource
from cohortlab.sources.reports import write_ranking
from cohortlab.sources.training import Examples, write_training_file

log = logging.getLogger(__name__)

# Standard model sizes as (n_clusters, n_trees) pairs.
STANDARD_SIZES = ((1, 100), (100, 50), (153, 50), (200, 50), (400, 100))


@dataclass(frozen=True)
class WorkflowOutputs:
    """The stage output directories of ``rank_train_diagnose``, plus its predictions as a DataFrame."""

    ranking: str
    training: str
    model: str
    predictions: str
    table: DataFrame


def rank_train_diagnose(
    spark: SparkSession,
    matrix: MatrixSource,
    unlabeled: MatrixSource,
    catalogue: CatalogueSource,
    output: str,
    *,
    k: int = 100,
    n_trees: int = DEFAULT_TREES,
) -> WorkflowOutputs:
    """Rank clusters, build the training file from the top ``k``, train a model and diagnose the unlabeled patients.

    Each stage reads the previous stage's output. A rerun executes only the stages that are incomplete, or whose
    parameters or input files have changed.
    """
    require_integer("k", k, 1)
    require_integer("the number of trees", n_trees, 1)
    matrix_key, unlabeled_key, catalogue_key = map_concurrently(
        spark, partial(_describe_source, spark), (matrix, unlabeled, catalogue)
    )
    # Load inputs lazily: at most once, and only if an incomplete stage needs them.
    get_matrix = cache(lambda: Matrix.read(spark, matrix))
    get_clusters = cache(lambda: Catalogue.read(spark, catalogue))
    run_stage = StageRunner(spark, output).run

    ranking_dir = run_stage(
        "ranking",
        [matrix_key, catalogue_key, k],
        lambda path: steps.rank_clusters(spark, get_matrix(), get_clusters(), k, path),
    )
    training_dir = run_stage(
        "training",
        [matrix_key, catalogue_key, k, ranking_dir],
        lambda path: steps.build_training_set(
            spark, get_matrix(), get_clusters(), ranking_dir, path
        ),
    )
    model_key = [matrix_key, catalogue_key, k, training_dir, n_trees]
    model_dir = run_stage(
        "model",
        model_key,
        lambda path: steps.train_model(spark, training_dir, n_trees, path),
    )

    def diagnose(path: str) -> None:
        steps.diagnose_patients(
            spark, model_dir, unlabeled, get_clusters(), ranking_dir, path
        ).write.parquet(f"{path}/_table/rows")

    predictions_dir = run_stage(
        "predictions", [model_key, model_dir, unlabeled_key], diagnose
    )
    return WorkflowOutputs(
        ranking_dir,
        training_dir,
        model_dir,
        predictions_dir,
        spark.read.parquet(f"{predictions_dir}/_table/rows"),
    )


def _describe_source(
    spark: SparkSession, source: MatrixSource | CatalogueSource
) -> list[str]:
    """Return the cache key of an input: its fingerprint plus any read options."""
    if isinstance(source, Matrix):
        return [fingerprint(spark, source.lines), repr(source.classes)]
    if isinstance(source, Catalogue):
        return [fingerprint(spark, source.lines), source.organism]
    return [fingerprint(spark, source)]


def _load_selected_examples(
    spark: SparkSession,
    matrix: MatrixSource,
    catalogue: CatalogueSource,
    selection: LineSource,
) -> tuple[Slots, Examples]:
    labeled = Matrix.read(spark, matrix).audited
    clusters = Catalogue.read(spark, catalogue)
    with report_data_issues(labeled):
        slots = clusters.slots(read_lines(spark, selection))
        return slots, materialize_examples(labeled, clusters, slots)


def select_top_clusters(t_scores: DataFrame, k: int) -> tuple[DataFrame, Slots]:
    """Return the materialized ranking of the top ``k`` clusters and their feature slots."""
    require_integer("k", k, 1)
    ranking = materialize(rank(t_scores, k))
    slots = collect_slots(ranking)
    if not slots:
        raise NotEnoughData(steps.NOTHING_TO_RANK)
    return ranking, slots


def train_on_selection(
    spark: SparkSession,
    matrix: MatrixSource,
    catalogue: CatalogueSource,
    selection: LineSource,
    output: str,
    *,
    n_trees: int = DEFAULT_TREES,
) -> None:
    """Train and save a model directly from labeled matrices, without an intermediate training file."""
    require_new_paths(spark, output)
    slots, examples = _load_selected_examples(spark, matrix, catalogue, selection)
    Classifier.train(examples, n_trees, slots).save(spark, output)


def rank_and_cross_validate(
    spark: SparkSession,
    matrix: MatrixSource,
    catalogue: CatalogueSource,
    output: str,
    *,
    k: int = 153,
    n_folds: int = DEFAULT_FOLDS,
    n_trees: int = VALIDATION_TREES,
) -> Validation:
    """Write the ranking and training file for the top ``k`` clusters, and cross-validate a classifier on them."""
    require_new_paths(spark, output)
    labeled = Matrix.read(spark, matrix).audited
    clusters = Catalogue.read(spark, catalogue)
    with report_data_issues(labeled):
        ranking, slots = select_top_clusters(
            compute_cluster_t_scores(labeled, clusters), k
        )
        examples = with_folds(
            materialize_examples(labeled, clusters, slots), "patient_id", n_folds
        )

    def write_outputs() -> None:
        write_ranking(ranking, f"{output}/ranking")
        write_training_file(examples.frame, slots, f"{output}/training")

    with in_background(spark, write_outputs):
        predictions = held_out_predictions(examples, n_folds, n_trees)
    log.warning(
        "the clusters were chosen on all patients, so this accuracy is optimistic; nested validation is not"
    )
    return Validation.report(predictions)


def nested_cross_validation(
    spark: SparkSession,
    matrix: MatrixSource,
    catalogue: CatalogueSource,
    *,
    k: int = 100,
    n_folds: int = DEFAULT_FOLDS,
    n_trees: int = VALIDATION_TREES,
) -> Validation:
    """Estimate accuracy without selection bias by selecting the top ``k`` clusters within each training split."""
    labeled = Matrix.read(spark, matrix).audited
    clusters = Catalogue.read(spark, catalogue)
    with report_data_issues(labeled):
        return Validation.report(
            predict_nested_cv(labeled, clusters, k, n_folds, n_trees)
        )


def verify_model_on_cohorts(
    spark: SparkSession,
    matrix: MatrixSource,
    catalogue: CatalogueSource,
    selection: LineSource,
    output: str,
    *,
    n_trees: int = DEFAULT_TREES,
) -> DataFrame:
    """Run an end-to-end check, from input files to predictions, on patients with known labels.

    Trains and saves a model, exports each cohort without its diagnosis, and diagnoses the exported files.
    """
    require_new_paths(spark, output)
    labeled = Matrix.read(spark, matrix).audited
    clusters = Catalogue.read(spark, catalogue)
    selection_lines = read_lines(spark, selection)
    with in_background(
        spark,
        lambda: steps.export_cohorts(
            spark, labeled, f"{output}/case", f"{output}/control"
        ),
    ):
        train_on_selection(
            spark,
            labeled,
            clusters,
            selection_lines,
            f"{output}/model",
            n_trees=n_trees,
        )

    def diagnose(cohort: str, label: int) -> DataFrame:
        cohort_lines = read_text_lines(spark, f"{output}/{cohort}", line_end="\n")
        predictions = steps.diagnose_patients(
            spark,
            f"{output}/model",
            cohort_lines,
            clusters,
            selection_lines,
            f"{output}/{cohort}_predictions",
        )
        return predictions.selectExpr(
            f"'{cohort}' AS cohort", "*", f"prediction = {label} AS is_right"
        )

    cases, controls = concurrently(
        spark, lambda: diagnose("case", CASE), lambda: diagnose("control", CONTROL)
    )
    return cases.union(controls)


def compare_model_sizes(
    spark: SparkSession,
    matrix: MatrixSource,
    catalogue: CatalogueSource,
    output: str,
    *,
    sizes: Sequence[tuple[int, int]] = STANDARD_SIZES,
) -> DataFrame:
    """Rank and train on two thirds of the patients, and return each model size's accuracy on the same holdout third.

    The ranking report and model for each size are written to ``<clusters>_clusters_<trees>_trees``.
    """
    require_new_paths(spark, output)
    labeled = Matrix.read(spark, matrix).audited
    clusters = Catalogue.read(spark, catalogue)
    is_holdout = assign_fold("patient_id") == 0
    with report_data_issues(labeled):
        t_scores = Scorer(
            labeled,
            build_cluster_sets(clusters),
            lines=labeled.subject_lines.where(~is_holdout),
        ).t_scores()
        ranking, all_slots = select_top_clusters(
            t_scores, max(n_clusters for n_clusters, _ in sizes)
        )
        vectors = materialize_examples(
            labeled, clusters, all_slots, keep_unscored=True
        ).frame

    def evaluate(size: tuple[int, int]) -> DataFrame:
        n_clusters, n_trees = size
        output_dir = f"{output}/{n_clusters}_clusters_{n_trees}_trees"
        top_clusters = ranking.where(f"rank_no <= {n_clusters}")
        write_ranking(top_clusters, f"{output_dir}/ranking")
        slots = collect_slots(top_clusters)
        examples = select_slots(vectors, all_slots, slots)
        classifier = Classifier.train(examples.where(~is_holdout), n_trees, slots)
        classifier.save(spark, f"{output_dir}/model")
        return classifier.predict(examples.frame.where(is_holdout)).selectExpr(
            f"{n_clusters} AS n_clusters",
            f"{n_trees} AS n_trees",
            "count(*) AS n_test",
            "avg(int(prediction = label)) AS accuracy",
        )

    return reduce(DataFrame.union, map_concurrently(spark, evaluate, sizes))


def select_nonredundant_clusters(
    spark: SparkSession,
    matrix: MatrixSource,
    catalogue: CatalogueSource,
    output: str,
    *,
    min_jaccard: float = MIN_JACCARD,
) -> DataFrame:
    """Write a selection of the ranked clusters that do not overlap a higher-ranked kept cluster.

    Returns the keep/drop decision for every cluster.
    """
    require_new_paths(spark, output)
    labeled = Matrix.read(spark, matrix).audited
    clusters = Catalogue.read(spark, catalogue)
    with report_data_issues(labeled):
        ranking, overlaps = concurrently(
            spark,
            lambda: rank(compute_cluster_t_scores(labeled, clusters)),
            lambda: ClusterOverlaps(clusters, min_jaccard),
        )
    decisions = materialize(overlaps.thin(ranking))
    write_selection(decisions.where("is_kept"), output)
    return decisions


def select_by_elimination(
    spark: SparkSession,
    matrix: MatrixSource,
    catalogue: CatalogueSource,
    selection: LineSource,
    output: str,
    *,
    n_halvings: int = 3,
    n_trees: int = VALIDATION_TREES,
) -> DataFrame:
    """Reduce a selection by recursive feature elimination and write the remaining clusters as a new selection.

    Returns the elimination result for every cluster.
    """
    require_integer("the number of halvings", n_halvings, 1)
    require_new_paths(spark, output)
    slots, examples = _load_selected_examples(spark, matrix, catalogue, selection)
    elimination_results = eliminate_clusters(examples, slots, n_halvings, n_trees)
    write_selection(
        elimination_results.where(f"rounds_survived = {n_halvings}"), output
    )
    return elimination_results
