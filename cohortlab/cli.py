"""Command-line interface with one subcommand per job. Option names match the job's parameter names."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Container, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortlab import filesystem
from cohortlab.errors import CohortLabError, InvalidArgument
from cohortlab.functions.study import Classes
from cohortlab.jobs import loading, merging, steps, workflows
from cohortlab.models.validation import Validation
from cohortlab.plans.registry import QUERIES
from cohortlab.runtime import build_session
from cohortlab.sources.catalogue import DEFAULT_ORGANISM, Catalogue
from cohortlab.sources.lines import read_folders, read_lines
from cohortlab.sources.matrix import Matrix
from cohortlab.sources.store import Store
from cohortlab.streaming import matrices, parts, readings
from cohortlab.streaming.sink import StreamingJob


def run_query(spark: SparkSession, name: str, study: str, output: str) -> None:
    """Run a predefined query on a study folder and write the result as a Parquet table."""
    if name not in QUERIES:
        raise InvalidArgument(
            f"there is no query {name}; choose from {', '.join(sorted(QUERIES))}"
        )
    filesystem.require_new_paths(spark, output)
    QUERIES[name](spark, study).write.parquet(output)


def compact_store(spark: SparkSession, store: str) -> None:
    """Compact a store's current rows into a single batch to speed up reads."""
    Store.open(spark, store).compact()


JOBS: tuple[Callable[..., Any], ...] = (
    steps.rank_clusters,
    steps.build_training_set,
    steps.train_model,
    steps.diagnose_patients,
    steps.cross_validate_model,
    steps.export_cohorts,
    steps.rank_matrix_folders,
    steps.assemble_cohort_files,
    workflows.rank_train_diagnose,
    workflows.train_on_selection,
    workflows.rank_and_cross_validate,
    workflows.nested_cross_validation,
    workflows.verify_model_on_cohorts,
    workflows.compare_model_sizes,
    workflows.select_nonredundant_clusters,
    workflows.select_by_elimination,
    loading.ingest_labeled_matrix,
    loading.ingest_unlabeled_matrix,
    loading.ingest_catalogue,
    loading.ingest_training_files,
    loading.write_cluster_scores,
    loading.write_matrix_rejects,
    loading.fill_missing_diagnosis,
    loading.readings_to_matrix,
    merging.merge_profiles,
    merging.merge_diagnosis_updates,
    merging.apply_catalogue_release,
    merging.extend_ranking_history,
    matrices.stream_matrix_ingest,
    matrices.stream_cluster_ranking,
    matrices.stream_diagnose_patients,
    parts.stream_part_files,
    readings.stream_cluster_scores,
    readings.stream_daily_gene_quality,
    compact_store,
    run_query,
)

PARAMETER_HELP = {
    "matrix": "expression matrix files with a diagnosis",
    "unlabeled": "expression matrix files without a diagnosis",
    "folders": "folders that each hold the part files of one matrix with a diagnosis",
    "catalogue": "gene cluster catalogue",
    "selection": "file whose lines start with the ids of the clusters to use, such as a ranking report",
    "training": "training files in LibSVM format",
    "model": "folder of a saved model",
    "lines": "folder into which Parquet files of matrix lines arrive",
    "readings": "Parquet table of assay readings",
    "updates": "Parquet table of clinical assessments",
    "study": "folder with a study's Parquet tables",
    "name": "name of a function in cohortlab.plans",
    "output": "folder to write",
    "case_output": "folder to write the case files to",
    "control_output": "folder to write the control files to",
    "store": "folder of the tables to keep current",
    "rejects": "folder to write a table of every unreadable line and cell to",
    "k": "number of clusters",
    "threshold": "keep only clusters whose absolute t-score is above this",
    "n_trees": "number of boosted trees",
    "n_folds": "number of folds",
    "n_halvings": "how often the selection is halved",
    "min_jaccard": "share of common genes from which two clusters overlap",
    "through_month": "last month to store, as YYYY-MM",
    "interval": 'keep running and look for new files this often, such as "5 minutes"',
    "timed": "start the report with a line of elapsed seconds",
    "single_file": "write whole files and no parts, however large",
    "text": "what arrives is whole matrix files in text form",
    "keep_diagnosis": "keep the diagnosis field",
}
_ARG_TYPES = {"int": int, "float": float, "float | None": float}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional and the rest are options."""
    parser = argparse.ArgumentParser(
        prog="cohortlab", description="Case/control analysis of gene expression."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        for name in filter(PARAMETER_HELP.get, parameters):
            _add_argument(subparser, parameters[name])
        _add_input_options(subparser, parameters)
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    help_text = PARAMETER_HELP[parameter.name]
    option = f"--{parameter.name.replace('_', '-')}"
    arg_type = _ARG_TYPES.get(parameter.annotation, str)
    if parameter.annotation == "FolderSource":
        subparser.add_argument(parameter.name, nargs="+", help=help_text)
    elif parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=arg_type, help=help_text)
    elif parameter.default is False:
        subparser.add_argument(option, action="store_true", help=help_text)
    else:
        default_suffix = (
            "" if parameter.default is None else f" (default {parameter.default})"
        )
        subparser.add_argument(
            option,
            type=arg_type,
            default=parameter.default,
            help=help_text + default_suffix,
        )


def _add_input_options(
    subparser: argparse.ArgumentParser, parameters: Container[str]
) -> None:
    if "matrix" in parameters or "unlabeled" in parameters:
        subparser.add_argument(
            "--one-header",
            action="store_true",
            help="the files of each folder are one matrix",
        )
    if "matrix" in parameters:
        for option, codes in (
            ("--case-codes", Classes.case_codes),
            ("--control-codes", Classes.control_codes),
        ):
            help_text = f"the diagnoses of this class (default {' '.join(codes)})"
            subparser.add_argument(
                option, nargs="+", default=codes, metavar="CODE", help=help_text
            )
    if "catalogue" in parameters:
        help_text = f"use the clusters of this organism (default {DEFAULT_ORGANISM})"
        subparser.add_argument("--organism", default=DEFAULT_ORGANISM, help=help_text)


def _apply_input_options(
    spark: SparkSession,
    one_header: bool = False,
    case_codes: Sequence[str] = Classes.case_codes,
    control_codes: Sequence[str] = Classes.control_codes,
    organism: str = DEFAULT_ORGANISM,
    **job_args: Any,
) -> dict[str, Any]:
    """Return the job's arguments, loading any input that needs non-default read options."""
    if one_header:
        for name in filter(job_args.get, ("matrix", "unlabeled")):
            job_args[name] = read_folders(spark, job_args[name])
    classes = Classes(tuple(case_codes), tuple(control_codes))
    if classes != Classes() and job_args["matrix"] is not None:
        job_args["matrix"] = Matrix(
            read_lines(spark, job_args["matrix"]), classes=classes
        )
    if organism != DEFAULT_ORGANISM:
        job_args["catalogue"] = Catalogue(
            read_lines(spark, job_args["catalogue"]), organism
        )
    return job_args


def _run_job(job: Callable[..., Any], **cli_args: Any) -> None:
    spark = SparkSession.getActiveSession() or build_session()
    result = job(spark, **_apply_input_options(spark, **cli_args))
    if isinstance(result, StreamingJob):
        result.wait()
    elif isinstance(result, Validation):
        print(result)
    elif isinstance(result, DataFrame) and "accuracy" in result.columns:
        result.show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 for invalid job input and 2 for a usage error."""
    cli_args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        _run_job(**cli_args)
    except (CohortLabError, AnalysisException) as error:
        print(f"cohortlab: {error}", file=sys.stderr)
        return 1
    return 0
