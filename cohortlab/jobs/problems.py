"""Data quality reporting for the matrix files and cells that a job skips."""

from __future__ import annotations

import logging
from contextlib import AbstractContextManager
from functools import partial

from cohortlab.operators.audits import matrix_rejects
from cohortlab.runtime import in_background
from cohortlab.sources.matrix import Matrix

log = logging.getLogger(__name__)


def report_files_without_header(matrix: Matrix) -> None:
    """Log the number of files without a header, if any."""
    n_files, first_file = matrix.outline.files_without_header.selectExpr(
        "count(*)", "min(source_file)"
    ).first()
    if n_files:
        log.warning(
            "skipped %d %s files without a header, the first being %s",
            n_files,
            matrix.kind,
            first_file,
        )


def report_bad_cells(matrix: Matrix) -> None:
    """Log the number of cells that are neither numeric nor empty, if any."""
    n_cells, first_cell = matrix.bad_cell_summary
    if n_cells:
        log.warning(
            "skipped %d bad %s cells, the first in %s line %d field %d: %r",
            n_cells,
            matrix.kind,
            *first_cell,
        )


def report_data_issues(
    matrix: Matrix, rejects_path: str | None = None
) -> AbstractContextManager[None]:
    """Log bad cells and files without a header in the background while the ``with`` block runs.

    If ``rejects_path`` is given, also write a Parquet table of all rejected lines and cells to it.
    """
    actions = [
        partial(report_files_without_header, matrix),
        partial(report_bad_cells, matrix),
    ]
    if rejects_path is not None:
        actions.append(lambda: matrix_rejects(matrix).write.parquet(rejects_path))
    return in_background(matrix.lines.sparkSession, *actions)
