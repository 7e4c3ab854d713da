"""Random-forest classification on MLlib, and the label decoding around it.

Labels are indexed in their native sort order (numbers numerically, text by
code point) — not by ``StringIndexer``, which would order 10 before 2.
Training rows are numbered in an order that follows from the data alone, so
the seeded forest does not depend on how the input happened to be partitioned.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .forest_growth import grow_forest
from .preprocess import FEATURES_COL, LABEL_INDEX_COL, PreprocessingModel

PRED_INDEX_COL = "_pred_idx"
PROBA_COL = "_proba"
RAW_COL = "_raw"
PREDICTED_COL = "predicted"
SCORE_COL = "score"

# Forest settings: 300 trees, seed 42, Gini impurity, bootstrap rows and
# sqrt(d) candidate features per split.  Depth is bounded (8) because trees
# grow level by level: deeper trees double the cost per level without
# improving hold-out accuracy on these tables.
FOREST_TREES = 300
FOREST_DEPTH = 8
FOREST_SEED = 42
ROWS_PER_TRAIN_PARTITION = 250_000
MIN_TRAIN_PARTITIONS = 8


class LabelDecoder(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Maps the predicted index back to the label's own values and exposes
    the probability of the positive class (the greater of two labels)."""

    labels = Param(Params._dummy(), "labels", "sorted label values as JSON",
                   typeConverter=TypeConverters.toString)
    labelType = Param(Params._dummy(), "labelType", "Spark SQL type of the label",
                      typeConverter=TypeConverters.toString)

    def __init__(self, labels: str = "[]", labelType: str = "bigint"):
        super().__init__()
        self._setDefault(labels="[]", labelType="bigint")
        self._set(labels=labels, labelType=labelType)

    def label_values(self) -> list:
        return json.loads(self.getOrDefault(self.labels))

    def _transform(self, df: DataFrame) -> DataFrame:
        values = self.label_values()
        ltype = self.getOrDefault(self.labelType)
        pred = F.lit(None).cast(ltype)
        for i, v in reversed(list(enumerate(values))):
            pred = F.when(F.col(PRED_INDEX_COL) == float(i), F.lit(v).cast(ltype)).otherwise(pred)
        proba = vector_to_array(F.col(PROBA_COL))
        score = proba[1] if len(values) == 2 else F.lit(None).cast("double")
        return df.select("*", pred.alias(PREDICTED_COL), score.alias(SCORE_COL))


def sorted_labels(values: Sequence) -> list:
    return sorted(v for v in values if v is not None)


def forest_estimator(num_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH,
                     seed: int = FOREST_SEED) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=FEATURES_COL, labelCol=LABEL_INDEX_COL, predictionCol=PRED_INDEX_COL,
        probabilityCol=PROBA_COL, rawPredictionCol=RAW_COL, numTrees=num_trees, maxDepth=max_depth,
        seed=seed, impurity="gini", featureSubsetStrategy="sqrt", bootstrap=True,
        subsamplingRate=1.0, maxBins=32)


def fit_forest(train_features: DataFrame, key_cols: Sequence[str], num_trees: int = FOREST_TREES,
               max_depth: int = FOREST_DEPTH, seed: int = FOREST_SEED) -> RandomForestClassificationModel:
    return grow_forest(train_features, key_cols, forest_estimator(num_trees, max_depth, seed),
                       train_partitions(train_features.count()))


def train_partitions(rows: int) -> int:
    """The partition count follows the row count, not the cluster: it decides how rows are numbered."""
    return max(MIN_TRAIN_PARTITIONS, math.ceil(rows / ROWS_PER_TRAIN_PARTITION))


def assemble(pre: PreprocessingModel, forest: RandomForestClassificationModel, labels: Sequence,
             label_type: str) -> PipelineModel:
    """The whole fitted model: preprocessing, forest and label decoding."""
    decoder = LabelDecoder(json.dumps(list(labels)), label_type)
    return PipelineModel([pre, forest, decoder])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Input rows plus ``predicted`` (label values) and ``score`` (positive-class probability)."""
    out = model.transform(df)
    return out.drop(FEATURES_COL, RAW_COL, PROBA_COL, PRED_INDEX_COL, LABEL_INDEX_COL)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Load a saved model, into ``spark`` if given."""
    reader = PipelineModel.read()
    return (reader.session(spark) if spark else reader).load(path)
