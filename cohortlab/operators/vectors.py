"""Feature vectors: each subject's scores, aligned to a fixed list of slots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, lit, transform, zip_with

from cohortlab.functions.arrays import (
    bind_once,
    collect_scattered,
    evaluate_once,
    nested_literal,
    count_non_null,
    total,
)
from cohortlab.functions.statistics import EPSILON
from cohortlab.joins import join_lookup, build_id_lookup
from cohortlab.operators.ranking import moments
from cohortlab.operators.scoring import ALL_GENES, Scorer, build_cluster_sets
from cohortlab.runtime import materialize
from cohortlab.sources.catalogue import Catalogue, Slots, sort_cluster_ids
from cohortlab.sources.matrix import Matrix
from cohortlab.sources.training import Examples


def build_vectors(matrix: Matrix, catalogue: Catalogue, slots: Slots) -> DataFrame:
    """Build one vector per subject with a score in any slot. Unscored slots are null, so positions stay aligned."""
    return Scorer(matrix, build_cluster_sets(catalogue)).vectors(slots, eager=True)


def materialize_examples(
    matrix: Matrix, catalogue: Catalogue, slots: Slots, *, keep_unscored: bool = False
) -> Examples:
    """Build and materialize feature vectors. ``keep_unscored`` retains subjects scored only in other clusters."""
    if keep_unscored:
        vectors = Scorer(
            matrix, build_cluster_sets(catalogue).with_all_genes()
        ).vectors([*slots, ALL_GENES])
        vectors = vectors.withColumn("features", F.slice("features", 1, len(slots)))
    else:
        vectors = build_vectors(matrix, catalogue, slots)
    return Examples(materialize(vectors), len(slots))


def build_all_cluster_examples(
    matrix: Matrix, catalogue: Catalogue
) -> tuple[Slots, Examples]:
    """Return all clusters as slots, along with the materialized vectors of all subjects with at least one score."""
    slots = sort_cluster_ids(chain.from_iterable(catalogue.slot_blocks()))
    return slots, materialize_examples(matrix, catalogue, slots)


def build_example_blocks(
    matrix: Matrix, catalogue: Catalogue
) -> list[tuple[Slots, Examples]]:
    """Like ``build_all_cluster_examples``, but split into blocks of slots. Every block contains all subjects."""
    blocks = catalogue.slot_blocks()
    return [
        (
            slots,
            materialize_examples(
                matrix, catalogue, slots, keep_unscored=len(blocks) > 1
            ),
        )
        for slots in blocks
    ]


def has_any_score() -> Column:
    """Return a predicate that is true when ``features`` has at least one non-null element."""
    return array_max("features").isNotNull()


def vector_summary_columns() -> list[Column]:
    """Return the non-null count (``scored_slots``) and sum (``score_total``) of a row's ``features``."""
    return [
        count_non_null("features").alias("scored_slots"),
        total("features").alias("score_total"),
    ]


def explode_features(vectors: DataFrame) -> DataFrame:
    """Explode ``features`` into one row per non-null element, with its zero-based ``offset`` and ``score``."""
    exploded = vectors.selectExpr("*", "posexplode_outer(features) AS (offset, score)")
    return exploded.where("score IS NOT NULL").drop("features")


def explode_slot_scores(vectors: DataFrame, slots: Slots) -> DataFrame:
    """Apply ``explode_features`` and add each feature's ``cluster_id``."""
    return explode_features(vectors).join(
        build_id_lookup(vectors, slots, "cluster_id", "offset"), "offset"
    )


def select_slots(vectors: DataFrame, slots: Slots, selected_slots: Slots) -> Examples:
    """Project vectors aligned to ``slots`` onto the subset ``selected_slots``."""
    offset_by_cluster = {cluster_id: offset for offset, cluster_id in enumerate(slots)}
    offsets = nested_literal(
        [offset_by_cluster[cluster_id] for cluster_id in selected_slots], "array<int>"
    )
    selected_features = bind_once(
        "features", lambda features: transform(offsets, lambda offset: features[offset])
    )
    return Examples(
        vectors.withColumn("features", evaluate_once(selected_features)),
        len(selected_slots),
    )


@dataclass(frozen=True)
class FeatureStats:
    """The mean and population standard deviation of each feature."""

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def of(cls, examples: Examples) -> FeatureStats:
        """Compute per-feature statistics, ignoring nulls. An all-null feature gets 0 for both."""
        means = [0.0] * examples.width
        stddevs = [0.0] * examples.width
        for row in moments(
            explode_features(examples.frame.select("features")), ["offset"]
        ).collect():
            means[row.offset], stddevs[row.offset] = row.mean, row.variance**0.5
        return cls(means, stddevs)

    def standardize(self, examples: Examples) -> Examples:
        """Scale features to zero mean and unit variance. Nulls and constant features become 0."""
        scales = [stddev if stddev >= EPSILON else None for stddev in self.deviations]
        features = zip_with(
            center_features(self.means),
            nested_literal(scales, "array<double>"),
            lambda x, scale: coalesce(x / scale, lit(0.0)),
        )
        return Examples(examples.frame.withColumn("features", features), examples.width)


def center_features(centers: Sequence[float]) -> Column:
    """Subtract ``centers`` element-wise from a row's ``features``, preserving nulls."""
    return zip_with(
        "features",
        nested_literal(list(centers), "array<double>"),
        lambda value, center: value - center,
    )


def build_vectors_per_selection(
    matrix: Matrix, catalogue: Catalogue, selections: DataFrame
) -> DataFrame:
    """Build the vectors for every selection file in one matrix scan, in long format (one row per subject and slot).

    Missing scores are filled with 0 and flagged ``is_filled``. A subject with no score in any of a file's slots is
    omitted for that file.
    """
    width = F.max("slot").over(Window.partitionBy("selection_file"))
    slots = materialize(catalogue.numbered_slots(selections).withColumn("width", width))
    n_slots = slots.count()
    scores = Scorer(matrix, build_cluster_sets(catalogue).among(slots)).scores()
    vectors = (
        join_lookup(
            scores, slots, ["cluster_id"], max_rows=n_slots, spread_by=matrix.subject
        )
        .groupBy("selection_file", "width", *matrix.subject)
        .agg(collect_scattered("slot", "score", col("width")).alias("features"))
    )
    slot_scores = vectors.selectExpr(
        "*", "posexplode_outer(features) AS (offset, score)"
    ).selectExpr(
        "selection_file",
        *matrix.subject,
        "offset + 1 AS slot",
        "coalesce(score, 0D) AS score",
        "score IS NULL AS is_filled",
    )
    with_cluster_ids = join_lookup(
        slot_scores,
        slots,
        ["selection_file", "slot"],
        max_rows=n_slots,
        spread_by=matrix.subject,
    )
    return with_cluster_ids.select(
        "selection_file", *matrix.subject, "slot", "cluster_id", "score", "is_filled"
    )
