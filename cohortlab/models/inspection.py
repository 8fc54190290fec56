"""Inspection of a trained classifier: split rules, feature importance and per-prediction explanations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, inline, lit, posexplode_outer, zip_with

from cohortlab.functions.arrays import nested_literal, array_prefix_sums, total
from cohortlab.functions.statistics import COMPARISON_DECIMALS
from cohortlab.models.boosting import Classifier
from cohortlab.operators.vectors import select_slots
from cohortlab.runtime import create_scratch_folder, create_small_df
from cohortlab.sources.catalogue import Slots, sort_cluster_ids
from cohortlab.sources.training import Examples

RULES_SCHEMA = (
    "tree_no int, node_no int, tree_weight double, feature_no int, threshold double, leaf_value double, "
    "n_examples bigint"
)
ELIMINATION_SCHEMA = "cluster_id string, rounds_survived int, last_importance double"


@dataclass(frozen=True)
class Node:
    """A tree node. ``value`` is the mean target of its training examples; ``feature_no`` is 1-based, None in a leaf."""

    feature_no: int | None
    threshold: float | None
    value: float
    n_examples: int


@dataclass(frozen=True)
class Tree:
    """A weighted decision tree, with nodes keyed by number and stored in preorder.

    Node i routes values at or below its threshold to node 2i, and all others to node 2i + 1.
    """

    weight: float
    nodes: dict[int, Node]

    @property
    def leaves(self) -> list[int]:
        """The leaf node numbers, from left to right."""
        return [
            node_no for node_no, node in self.nodes.items() if node.feature_no is None
        ]

    def steps_to(self, node_no: int) -> Iterator[tuple[int, float]]:
        """Yield the feature and the change in weighted output for each split from a node up to the root."""
        while node_no > 1:
            parent = self.nodes[node_no // 2]
            yield parent.feature_no, self.weight * (
                self.nodes[node_no].value - parent.value
            )
            node_no //= 2


def extract_trees(spark: SparkSession, classifier: Classifier) -> list[Tree]:
    """Extract a classifier's trees by saving it, since PySpark exposes nodes only in a saved model's Parquet data."""
    path = f"{create_scratch_folder(spark)}/model"
    classifier.save(spark, path)
    rows_by_tree: dict[int, dict[int, Row]] = defaultdict(dict)
    for row in (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    ):
        rows_by_tree[row.treeID][row.id] = row

    def walk(
        rows: dict[int, Row], row: Row, node_no: int
    ) -> Iterator[tuple[int, Node]]:
        n_examples = round(row.impurityStats[0])
        if row.leftChild < 0:
            yield node_no, Node(None, None, row.prediction, n_examples)
            return
        feature_no = row.split.featureIndex + 1
        threshold = row.split.leftCategoriesOrThreshold[0]
        yield node_no, Node(feature_no, threshold, row.prediction, n_examples)
        yield from walk(rows, rows[row.leftChild], 2 * node_no)
        yield from walk(rows, rows[row.rightChild], 2 * node_no + 1)

    weights = classifier.model.treeWeights
    return [
        Tree(weight, dict(walk(rows_by_tree[tree_id], rows_by_tree[tree_id][0], 1)))
        for tree_id, weight in enumerate(weights)
    ]


def extract_split_rules(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return one row per tree node.

    The model predicts a case if and only if the sum of ``tree_weight * leaf_value`` is positive.
    """
    rows = [
        (
            tree_no,
            node_no,
            tree.weight,
            node.feature_no,
            node.threshold,
            leaf_value,
            node.n_examples,
        )
        for tree_no, tree in enumerate(extract_trees(spark, classifier), start=1)
        for node_no, node in tree.nodes.items()
        for leaf_value in [node.value if node.feature_no is None else None]
    ]
    return create_small_df(spark, rows, RULES_SCHEMA)


def slot_importance(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return each slot's split count (``n_splits``) and share of the total split gain (``importance``)."""
    n_splits = Counter(
        node.feature_no
        for tree in extract_trees(spark, classifier)
        for node in tree.nodes.values()
    )
    importances = classifier.model.featureImportances.toArray().tolist()
    rows = [
        (cluster_id, n_splits[slot], importances[slot - 1])
        for slot, cluster_id in enumerate(classifier.slots, start=1)
    ]
    return create_small_df(
        spark, rows, "cluster_id string, n_splits int, importance double"
    )


def _with_tree_outputs(
    classifier: Classifier, trees: list[Tree], vectors: DataFrame
) -> DataFrame:
    leaf_outputs = [
        [tree.weight * tree.nodes[leaf].value for leaf in tree.leaves] for tree in trees
    ]
    outputs = zip_with(
        "leaves",
        nested_literal(leaf_outputs, "array<array<double>>"),
        lambda leaf, tree: tree[leaf],
    )
    return classifier.with_leaves(vectors).withColumn("outputs", outputs)


def boosting_curve(classifier: Classifier, examples: DataFrame) -> DataFrame:
    """Compute the training and ``held_out`` error rates at each boosting iteration (``n_trees``) in a single pass."""
    trees = extract_trees(examples.sparkSession, classifier)
    margins = _with_tree_outputs(classifier, trees, examples).select(
        "label",
        "held_out",
        posexplode_outer(array_prefix_sums(col("outputs"), len(trees))).alias(
            "offset", "margin"
        ),
    )
    curve = margins.groupBy(expr("offset + 1 AS n_trees")).agg(
        expr("count_if(NOT held_out) AS n_train"),
        expr("count_if(held_out) AS n_test"),
        expr(
            "avg(int(int(margin > 0) != label)) FILTER (WHERE NOT held_out) AS train_error"
        ),
        expr(
            "avg(int(int(margin > 0) != label)) FILTER (WHERE held_out) AS test_error"
        ),
    )
    return curve.where("n_test > 0").selectExpr(
        "*", "row_number() OVER (ORDER BY test_error, n_trees) = 1 AS is_best"
    )


def explain_predictions(classifier: Classifier, vectors: DataFrame) -> DataFrame:
    """Decompose each patient's log-odds of being a case into per-cluster contributions, one row per patient and slot.

    Along each decision path, a split's change in expected output is attributed to the cluster that it tests (Saabas,
    2014). ``baseline`` plus a patient's ``contribution``s is exactly ``log_odds``; a positive one pushes towards case.
    The computation is row-wise and needs no shuffle.
    """
    trees = extract_trees(vectors.sparkSession, classifier)
    # Under log loss the log-odds are twice the sum of the trees' weighted outputs.
    baseline = 2 * sum(tree.weight * tree.nodes[1].value for tree in trees)
    slot_contributions: list[dict[int, list[float]]] = [{} for _ in classifier.slots]
    for tree_index, tree in enumerate(trees):
        for leaf_index, leaf in enumerate(tree.leaves):
            for feature_no, delta in tree.steps_to(leaf):
                slot_contributions[feature_no - 1].setdefault(
                    tree_index, [0.0] * len(tree.leaves)
                )[leaf_index] += (2 * delta)
    slots = nested_literal(
        [
            {
                "slot": slot,
                "cluster_id": cluster_id,
                "trees": list(by_tree),
                "moves": list(by_tree.values()),
            }
            for slot, (cluster_id, by_tree) in enumerate(
                zip(classifier.slots, slot_contributions, strict=True), start=1
            )
        ],
        "array<struct<slot: int, cluster_id: string, trees: array<int>, moves: array<array<double>>>>",
    )
    predictions = classifier.predict(_with_tree_outputs(classifier, trees, vectors))
    rows = predictions.withColumn("log_odds", 2 * total("outputs")).select(
        "*", inline(slots)
    )
    contribution = "aggregate(zip_with(trees, moves, (tree, by_leaf) -> by_leaf[leaves[tree]]), 0D, (a, b) -> a + b)"
    return rows.withColumns(
        {"contribution": expr(contribution), "baseline": lit(baseline)}
    ).selectExpr(
        "patient_id",
        "slot",
        "cluster_id",
        "features[slot - 1] AS score",
        "contribution",
        "CASE signum(contribution) WHEN 1 THEN 'case' WHEN -1 THEN 'control' ELSE 'neither' END AS pushes_towards",
        "baseline",
        "log_odds",
        "case_probability",
        "prediction",
    )


def eliminate_clusters(
    examples: Examples, slots: Slots, n_rounds: int, n_trees: int
) -> DataFrame:
    """Run recursive feature elimination, keeping the more important half of the clusters in each round.

    Ties are broken by cluster order. ``rounds_survived`` counts the rounds in which a cluster was kept, and
    ``last_importance`` is its share of the gain in the last fit that included it.
    """
    rounds_survived = dict.fromkeys(slots, 0)
    importance = dict.fromkeys(slots, 0.0)
    remaining = slots
    for _ in range(n_rounds):
        model = Classifier.train(
            select_slots(examples.frame, slots, remaining), n_trees
        ).model
        importance.update(
            zip(remaining, model.featureImportances.toArray().tolist(), strict=True)
        )
        by_importance = sorted(
            remaining,
            key=lambda cluster_id: -round(importance[cluster_id], COMPARISON_DECIMALS),
        )
        remaining = sort_cluster_ids(by_importance[: math.ceil(len(remaining) / 2)])
        for cluster_id in remaining:
            rounds_survived[cluster_id] += 1
    rows = [
        (cluster_id, rounds_survived[cluster_id], importance[cluster_id])
        for cluster_id in slots
    ]
    return create_small_df(examples.frame.sparkSession, rows, ELIMINATION_SCHEMA)
