"""Gradient-boosted tree classifier that distinguishes cases from controls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortlab import filesystem
from cohortlab.errors import InvalidArgument, SlotMismatchError, require_integer
from cohortlab.functions.arrays import evaluate_once
from cohortlab.functions.study import DEFAULT_SEED
from cohortlab.models.fitting import (
    VECTOR,
    WEIGHT,
    to_feature_vector,
    prepare_training_rows,
)
from cohortlab.sources.catalogue import Slots
from cohortlab.sources.training import Examples, read_slots, write_slots

DEFAULT_TREES = 50
# Cross-validation fits a model per fold, so by default it uses fewer trees.
VALIDATION_TREES = 10
# Hyperparameters: log loss, tree depth, learning rate, and candidate thresholds per feature.
GBT_PARAMS = {"lossType": "logistic", "maxDepth": 3, "stepSize": 0.1, "maxBins": 32}

# Written last, so a partially saved model is never loaded.
SAVED_MARKER = "_SAVED"
RDD_API_MODEL_CLASS = "org.apache.spark.mllib.tree.model.GradientBoostedTreesModel"


@dataclass(frozen=True)
class Classifier:
    """A fitted model and, if known, the cluster IDs of its features.

    If ``knows_width`` is False, the feature count is only a lower bound, inferred from the highest feature index that
    the trees use.
    """

    model: GBTClassificationModel
    slots: Slots | None = None
    knows_width: bool = True

    @classmethod
    def train(
        cls,
        examples: Examples,
        n_trees: int = DEFAULT_TREES,
        slots: Slots | None = None,
    ) -> Classifier:
        """Fit ``n_trees`` trees on all examples, treating every feature as continuous."""
        require_integer("the number of trees", n_trees, 1)
        return cls.fit(prepare_training_rows(examples), n_trees, slots)

    @classmethod
    def fit(
        cls, training_rows: DataFrame, n_trees: int, slots: Slots | None = None
    ) -> Classifier:
        """Fit ``n_trees`` trees on the output of ``prepare_training_rows``."""
        require_integer("the number of trees", n_trees, 1)
        estimator = GBTClassifier(
            featuresCol=VECTOR,
            weightCol=WEIGHT,
            maxIter=n_trees,
            seed=DEFAULT_SEED,
            **GBT_PARAMS,
        )
        return cls(estimator.fit(training_rows), slots)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a model that ``save`` wrote completely, or one saved through MLlib's older RDD-based API."""
        if filesystem.exists(spark, f"{path}/{SAVED_MARKER}"):
            return cls(
                GBTClassificationModel.read().session(spark).load(path),
                read_slots(spark, path),
            )
        metadata_path = f"{path}/metadata"
        if filesystem.exists(spark, metadata_path) and RDD_API_MODEL_CLASS in str(
            spark.read.text(metadata_path).first()
        ):
            return cls(_convert_rdd_api_model(spark, path), knows_width=False)
        raise InvalidArgument(f"{path} holds no completely saved model")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory in MLlib's format, along with its slots."""
        self.model.write().session(spark).save(path)
        if self.slots is not None:
            write_slots(spark, path, self.slots)
        filesystem.create_file(spark, f"{path}/{SAVED_MARKER}")

    @property
    def n_features(self) -> int:
        """The length of the model's input vectors."""
        return self.model.numFeatures

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return self.model.getNumTrees

    @property
    def rules(self) -> str:
        """Every tree's weight, splits and leaves as text. Models with equal rules make the same predictions."""
        return self.model.toDebugString.partition("\n")[2]

    def require_slots(self, slots: Slots) -> None:
        """Raise if ``slots`` differ from the model's. If the model's slots are unknown, only the count is checked."""
        if len(slots) < self.n_features or (
            self.knows_width and len(slots) > self.n_features
        ):
            raise SlotMismatchError(
                f"the selection has {len(slots)} clusters, the model {self.n_features} features"
            )
        if self.slots is not None and slots != self.slots:
            raise SlotMismatchError(
                f"the model was not trained on cluster {min(set(slots) - set(self.slots))}"
            )

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add ``case_probability`` and ``prediction`` (1.0 for a case, else 0.0), computed from ``features``."""
        scored = self.model.transform(vectors.select("*", to_feature_vector()))
        probability = evaluate_once(vector_to_array("probability")[1]).alias(
            "case_probability"
        )
        scored = scored.select(*vectors.columns, probability)
        return scored.withColumn("prediction", expr("double(case_probability > 0.5)"))

    def with_leaves(self, vectors: DataFrame) -> DataFrame:
        """Add ``leaves``: the row's predicted leaf index in each tree, 0-based from left to right."""
        model = self.model.copy().setLeafCol("leaves")
        transformed = model.transform(vectors.select("*", to_feature_vector()))
        return transformed.select(
            *vectors.columns,
            vector_to_array("leaves").cast("array<int>").alias("leaves"),
        )


def _convert_rdd_api_model(spark: SparkSession, path: str) -> GBTClassificationModel:
    """Convert an RDD-based model to the DataFrame API via the JVM, as PySpark does not wrap MLlib's converter."""
    n_features = (
        spark.read.parquet(f"{path}/data")
        .selectExpr("coalesce(max(split.feature), 0) + 1")
        .first()[0]
    )
    jvm = spark._jvm
    rdd_model = getattr(jvm, RDD_API_MODEL_CLASS).load(spark._jsc.sc(), path)
    companion = getattr(
        getattr(jvm, "org.apache.spark.ml.classification.GBTClassificationModel$"),
        "MODULE$",
    )
    converted = companion.fromOld(
        rdd_model, None, jvm.PythonUtils.toScalaMap({}), n_features, 2
    )
    return GBTClassificationModel(converted).setFeaturesCol(VECTOR)
