"""Stage-level checkpointing, so that a multi-stage job can resume after a failure."""

from __future__ import annotations

import hashlib
import itertools
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cohortlab import filesystem

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"


class StageRunner:
    """Run the stages of a job, each writing to its own subdirectory of ``root``.

    A stage is complete once its directory contains a marker file, which is written after all other output. Partial
    output is left in place and the stage is retried in ``<name>.2``, ``<name>.3`` and so on. The marker name includes
    a hash of the stage's inputs, so stale output is never reused and a change reruns only the dependent stages.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def run(
        self, name: str, inputs: Sequence[object], write_fn: Callable[[str], object]
    ) -> str:
        """Return the stage's output directory, first calling ``write_fn`` with a new one if none is complete.

        ``inputs`` holds the stage's parameters, its source fingerprints and the directories of upstream stages.
        """
        marker = f"{FINISHED_MARKER}-{hashlib.sha256(json.dumps(inputs).encode()).hexdigest()[:16]}"
        for attempt in itertools.count(1):
            stage_dir = (
                f"{self._root}/{name}"
                if attempt == 1
                else f"{self._root}/{name}.{attempt}"
            )
            if not filesystem.exists(self._spark, stage_dir):
                write_fn(stage_dir)
                filesystem.create_file(self._spark, f"{stage_dir}/{marker}")
                break
            if filesystem.exists(self._spark, f"{stage_dir}/{marker}"):
                log.info("stage %s is already finished in %s", name, stage_dir)
                break
        return stage_dir
