"""Write ranking and prediction reports as headerless CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from cohortlab.runtime import create_small_df
from cohortlab.sources.lines import write_lines

# The fields of a ranking report. The cluster id comes first so that a report can also be used as a selection file.
RANKING_FIELDS = (
    "cluster_id",
    "t_score",
    "case_mean",
    "control_mean",
    "case_std",
    "control_std",
)
RANKING_SCHEMA = (
    "rank_no int, cluster_id string, t_score double, case_mean double, control_mean double, case_std double, "
    "control_std double"
)
PREDICTIONS_SCHEMA = (
    "patient_id string, scored_slots int, score_total double, prediction double"
)


def write_ranking(
    ranking: DataFrame, path: str, elapsed_seconds: float | None = None
) -> None:
    """Write the top clusters to a single file in rank order, optionally preceded by a line of elapsed seconds."""
    lines = ranking.select(
        "rank_no", concat_ws(",", *RANKING_FIELDS).alias("line_text")
    )
    if elapsed_seconds is not None:
        # The decimal point prevents this line from being parsed as a cluster id.
        timing_rows = [(0, f"{elapsed_seconds:.6f}")]
        lines = lines.union(
            create_small_df(
                ranking.sparkSession, timing_rows, "rank_no int, line_text string"
            )
        )
    write_lines(
        lines.repartition(1).sortWithinPartitions("rank_no"), col("line_text"), path
    )


def write_predictions(
    predictions: DataFrame, path: str, *, single_file: bool = False
) -> None:
    """Write ``patient id,1.0`` for each predicted case and ``patient id,0.0`` for each control."""
    write_lines(
        predictions,
        concat_ws(",", "patient_id", "prediction"),
        path,
        single_file=single_file,
    )
