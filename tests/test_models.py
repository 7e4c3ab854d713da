"""Laws of the fitted algorithms: isolation forest, iterative imputation,
the forest, TreeSHAP, elimination, persistence and the presets."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cleanforest.operators import isoforest, iterative, outliers
from cleanforest.operators import model as mdl
from cleanforest.plans import experiments as ex
from cleanforest.plans import passengers as ps


def test_isolation_scores_rank_planted_outliers(spark):
    rng = np.random.default_rng(0)
    pts = rng.normal(size=(2000, 3)).tolist() + [[40.0, 40.0, 40.0], [-35.0, 30.0, 0.0]]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pts)], "k long, a double, b double, c double")
    model = isoforest.fit_isolation_forest(df, ["a", "b", "c"], seed=42)
    scored = model.score(df).collect()
    scores = {r.k: r.score for r in scored}
    assert all(0.0 < s <= 1.0 for s in scores.values())
    top = sorted(scores, key=scores.get, reverse=True)[:2]
    assert set(top) == {2000, 2001}


def test_isolation_filter_drops_incomplete_rows(spark):
    df = spark.createDataFrame([(float(i % 7), None if i % 10 == 0 else float(i % 5)) for i in range(300)],
                               "a double, b double")
    kept = outliers.isolation_filter(df, ["a", "b"])
    assert kept.where(F.col("b").isNull()).count() == 0
    assert kept.count() <= 270


def test_isolation_filter_without_complete_rows_keeps_input(spark):
    df = spark.createDataFrame([(1.0, None), (None, 2.0)], "a double, b double")
    assert outliers.isolation_filter(df, ["a", "b"]).count() == 2


def test_iterative_imputer_recovers_a_linear_relation(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=500)
    z = rng.normal(size=500)
    y = 3.0 * x - 2.0 * z + 1.0
    rows = [(i, float(x[i]), float(z[i]), None if i % 9 == 0 else float(y[i])) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, x double, z double, y double")
    model = iterative.fit_iterative_imputer(df, ["x", "z", "y"])
    out = {r.k: r for r in model.transform(df).collect()}
    for i in range(500):
        assert out[i].x == x[i] and out[i].z == z[i]
        if i % 9 == 0:
            assert out[i].y == pytest.approx(y[i], abs=1e-3)
        else:
            assert out[i].y == rows[i][3]


def test_passenger_model_laws(spark, small_dir):
    pm = ps.passenger_model(spark, small_dir)
    info = pm.info
    assert info["n_train"] + info["n_test"] == info["n_rows"]
    train = ps.train_forest(spark, small_dir).collect()[0]
    assert train.n_trees == 300
    preds = ps.predict_probability(spark, small_dir).join(ps.predict_label(spark, small_dir),
                                                           ["passenger_id", "label"])
    for r in preds.collect():
        assert 0.0 <= r.score <= 1.0
        assert r.prediction == (1 if r.score > 0.5 else 0)
    imp = ps.feature_importance_top(spark, small_dir).collect()
    assert [r.rank for r in imp] == list(range(1, len(imp) + 1))
    assert all(a.importance >= b.importance for a, b in zip(imp, imp[1:]))
    assert sum(pm.forest.featureImportances.toArray()) == pytest.approx(1.0)


def test_shap_values_add_up_to_the_probability(spark, small_dir):
    pm = ps.passenger_model(spark, small_dir)
    shap = ps.shap_values(spark, small_dir)
    sums = shap.groupBy("passenger_id").agg(F.sum("shap").alias("s"))
    base = ps.MEMO[ps.memo_key(spark, small_dir, "shap")].select("base_value").first()[0]
    sample = ps.split.sample_rows(ps.latest_records(spark, small_dir), 300, seed=42, key_cols=["passenger_id"])
    cleaned = ps.clean.expand_datetime(ps.clean.drop_columns(sample, ex.MANIFEST_DROP), pm.date_formats)
    probs = mdl.predict(pm.model, cleaned.drop("survived")).select("passenger_id", "score")
    joined = sums.join(probs, "passenger_id").collect()
    assert len(joined) == min(300, ps.latest_records(spark, small_dir).count())
    for r in joined:
        assert base + r.s == pytest.approx(r.score, abs=1e-6)


def test_elimination_keeps_k_features(spark, small_dir):
    out = ps.select_rfe(spark, small_dir).collect()
    kept = [r.feature for r in out if r.kept]
    assert len(kept) == min(8, len(out))
    ranks = sorted(r.rank for r in out if not r.kept)
    assert ranks == list(range(2, len(out) - len(kept) + 2))


def test_model_roundtrip_scores_identically(spark, small_dir):
    out = ps.model_roundtrip(spark, small_dir)
    assert out.count() == ps.app_model(spark, small_dir).n_test
    assert all(r.prediction == (1 if r.probability > 0.5 else 0) for r in out.collect())


def test_forest_is_independent_of_input_partitioning(spark, small_dir):
    result = ps.passenger_model(spark, small_dir)
    feats = result.train_features
    a = mdl.fit_forest(feats, ["passenger_id"], num_trees=20)
    b = mdl.fit_forest(feats.repartition(5), ["passenger_id"], num_trees=20)
    test = feats.limit(50)
    pa = [r[0] for r in a.transform(test).select(vector_to_array("_proba")[1]).collect()]
    pb = [r[0] for r in b.transform(test).select(vector_to_array("_proba")[1]).collect()]
    assert pa == pb
