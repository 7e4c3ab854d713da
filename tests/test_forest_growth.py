"""Forests grown level by level: they learn, repeat exactly, and keep nothing per row and tree."""

import threading

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cleanforest.operators import model as mdl
from cleanforest.operators.forest_growth import binned_rows, grown_importances
from cleanforest.operators.preprocess import FEATURES_COL, LABEL_INDEX_COL


def table(spark, rows, partitions=4):
    """Three classes by two of four numbers; the key repeats and is sometimes null."""
    x = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 1000.0 for i in range(4)]
    return spark.range(0, rows, 1, partitions).select(
        F.when(F.col("id") % 5 > 0, F.col("id") % 100).alias("key"), array_to_vector(F.array(*x)).alias(FEATURES_COL),
        ((x[0] > 0.5).cast("int") + (x[1] > 0.3).cast("int")).cast("double").alias(LABEL_INDEX_COL))


def test_forest_learns_and_does_not_depend_on_partitions(spark):
    one = mdl.fit_forest(table(spark, 3000), ["key"], num_trees=12, max_depth=5)
    two = mdl.fit_forest(table(spark, 3000, 7), ["key"], num_trees=12, max_depth=5)
    assert one.toDebugString.split("\n", 1)[1] == two.toDebugString.split("\n", 1)[1]
    assert one.getNumTrees == 12 and one.numClasses == 3 and one.numFeatures == 4
    scored = one.transform(table(spark, 3000))
    assert scored.where(F.col(mdl.PRED_INDEX_COL) == F.col(LABEL_INDEX_COL)).count() > 2900
    assert one.featureImportances.toArray()[:2].sum() > 0.9


def test_no_copy_of_the_rows_is_kept_for_each_tree(spark):
    rows, most, done = table(spark, 20_000).localCheckpoint(), [0], threading.Event()
    context = spark.sparkContext._jsc.sc()
    held = lambda: sum(i.memSize() + i.diskSize() for i in context.getRDDStorageInfo())
    before = held()

    def watch():
        while not done.wait(0.05):
            most[0] = max(most[0], held() - before)

    watcher = threading.Thread(target=watch)
    watcher.start()
    mdl.fit_forest(rows, ["key"], num_trees=200, max_depth=3)
    done.set()
    watcher.join()
    assert most[0] < 20_000 * 200  # less than a byte


def test_importances_of_grown_trees_are_those_of_the_model(spark):
    rows = table(spark, 3000)
    model = mdl.fit_forest(rows, ["key"], num_trees=12, max_depth=4)
    estimator = mdl.forest_estimator(12, 4)
    binned = binned_rows(rows, ["key"], estimator, mdl.train_partitions(3000))
    assert grown_importances(binned, estimator, range(4)) == pytest.approx(model.featureImportances.toArray())
    assert grown_importances(binned, estimator, [1, 3])[[0, 2]].tolist() == [0, 0]
