"""Small inputs with known answers for the individual operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cleanforest.functions.quantiles import PLOTTING, exact_quantiles
from cleanforest.operators import clean, evaluate, impute, knn, outliers, split, transform


def one_col(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_iqr_quartiles_and_fences(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 10.0, None])
    q1, q3, lo, hi = outliers.iqr_fences(df, ["x"])["x"]
    assert (q1, q3, lo, hi) == (1.75, 4.75, -2.75, 9.25)
    kept = sorted(r.x if r.x is not None else -1 for r in outliers.iqr_filter(df, ["x"]).collect())
    assert kept == [-1, 1.0, 2.0, 3.0]


def test_iqr_zero_spread_removes_every_other_value(spark):
    df = one_col(spark, [0.0, 0.0, 0.0, 0.0, 2.0])
    assert sorted(r.x for r in outliers.iqr_filter(df, ["x"]).collect()) == [0.0] * 4


def test_all_null_column_removes_nothing(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "x double, y double")
    assert outliers.iqr_filter(df, ["y"]).count() == 2


def test_exact_quantiles_narrow_wide_brackets(spark):
    n = 20_001
    df = spark.range(n).select((F.col("id") * 7 % n).cast("double").alias("x"))
    got = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75], max_bracket=100)["x"]
    assert got == [5000.0, 10000.0, 15000.0]


def test_plotting_position_percentiles(spark):
    df = one_col(spark, [float(v) for v in range(1, 101)])
    got = exact_quantiles(df, ["x"], [0.05, 0.95], method=PLOTTING)["x"]
    # 1-based positions n p + 0.4 + 0.2 p: 5.41 and 95.59.
    assert got == pytest.approx([5.41, 95.59])
    short = one_col(spark, [float(v) for v in range(1, 11)])
    # Positions 0.91 and 10.09 are clamped to the first and last values.
    assert exact_quantiles(short, ["x"], [0.05, 0.95], method=PLOTTING)["x"] == pytest.approx([1.0, 10.0])


def test_mean_median_and_population_sd(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 10.0, None])
    assert impute.fit_means(df, ["x"])["x"] == 4.0
    assert impute.fit_medians(df, ["x"])["x"] == 2.5
    mean, sd = transform.fit_standard_scaler(df, ["x"])["x"]
    assert sd == pytest.approx(3.535534, abs=1e-6)


def test_mode_ties_take_smallest(spark):
    df = one_col(spark, ["b", "a", "b", "a", "c", None], name="c", dtype="string")
    assert impute.fit_modes(df, ["c"])["c"] == "a"


def test_knn_imputation_example(spark):
    train = spark.createDataFrame([(1, 1.0, 10.0), (2, 2.0, 20.0), (3, 3.0, 30.0), (4, 4.0, 40.0),
                                   (5, 5.0, 50.0), (6, 100.0, 1000.0)], "k long, a double, b double")
    score = spark.createDataFrame([(7, 3.0, None), (8, None, None)], "k long, a double, b double")
    out = {r.k: (r.a, r.b) for r in knn.knn_impute(score, "k", ["a", "b"], donors=train).collect()}
    assert out[7][1] == pytest.approx(30.0)
    assert out[8][0] == pytest.approx(19.166667, abs=1e-6)
    assert out[8][1] == pytest.approx(191.666667, abs=1e-6)


def test_knn_matches_brute_force(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    data = rng.normal(size=(120, 4)) * [1, 10, 100, 1]
    mask = rng.random(data.shape) < 0.2
    data[mask] = np.nan
    rows = [(i, *[None if math.isnan(v) else float(v) for v in r]) for i, r in enumerate(data)]
    df = spark.createDataFrame(rows, "k long, a double, b double, c double, d double")
    got = {r.k: [r.a, r.b, r.c, r.d] for r in
           knn.knn_impute(df, "k", ["a", "b", "c", "d"], donors_per_block=30).collect()}
    d = data.shape[1]
    for i in range(len(data)):
        for c in range(d):
            if not math.isnan(data[i, c]):
                assert got[i][c] == data[i, c]
                continue
            cands = []
            for j in range(len(data)):
                if math.isnan(data[j, c]):
                    continue
                both = ~np.isnan(data[i]) & ~np.isnan(data[j])
                if not both.any():
                    continue
                dist = math.sqrt(d / both.sum() * ((data[i, both] - data[j, both]) ** 2).sum())
                cands.append((dist, j))
            cands.sort()
            expect = np.mean([data[j, c] for _d, j in cands[:5]]) if cands else np.nanmean(data[:, c])
            assert got[i][c] == pytest.approx(expect)


def test_log1p_clips_negatives_and_keeps_null(spark):
    df = one_col(spark, [-5.0, 0.0, math.e - 1, None])
    got = [r.x for r in transform.skew_log1p(df, ["x"]).collect()]
    assert got[0] == 0.0 and got[1] == 0.0 and got[2] == pytest.approx(1.0) and got[3] is None


def test_yeo_johnson_lambda_and_output(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 10.0, 50.0])
    lam, mean, sd = transform.fit_yeo_johnson_scaler(df, ["x"])["x"]
    assert lam == pytest.approx(-0.4896, abs=2e-4)
    out = [r[0] for r in df.select(transform.yeo_johnson_scaled_expr(F.col("x"), lam, mean, sd)).collect()]
    assert out == pytest.approx([-1.2952, -0.6577, -0.2762, 0.7087, 1.5203], abs=2e-4)


def test_one_hot_and_ordinal_with_unseen_values(spark):
    train = one_col(spark, ["b", "a", "c", "b"], name="c", dtype="string")
    vocab = transform.fit_vocabularies(train, ["c"])["c"]
    assert vocab == ["a", "b", "c"]
    score = one_col(spark, ["zz", "a"], name="c", dtype="string")
    rows = score.select(*transform.one_hot_exprs(F.col("c"), vocab, "c"),
                        transform.ordinal_expr(F.col("c"), vocab).alias("code")).collect()
    assert tuple(rows[0])[:3] == (0.0, 0.0, 0.0) and rows[0].code == -1.0
    assert tuple(rows[1])[:3] == (1.0, 0.0, 0.0) and rows[1].code == 0.0


def test_distinct_treats_null_as_equal(spark):
    assert clean.drop_duplicates(one_col(spark, [None, None])).count() == 1


def test_date_detection_and_expansion(spark):
    iso = one_col(spark, ["2024-01-02", None], name="d", dtype="string")
    fmts = clean.fit_date_formats(iso)
    assert fmts == {"d": "yyyy-MM-dd"}
    rows = clean.expand_datetime(iso, fmts).collect()
    assert tuple(rows[0]) == (2024, 1, 2) and tuple(rows[1]) == (None, None, None)
    mixed = one_col(spark, ["2024-01-02", "03/04/2024"], name="d", dtype="string")
    assert clean.fit_date_formats(mixed) == {}
    day_first = one_col(spark, ["13/04/2024", "03/04/2024"], name="d", dtype="string")
    assert clean.fit_date_formats(day_first) == {"d": "dd/MM/yyyy"}


def test_stratified_split_sizes(spark):
    df = spark.createDataFrame([(i, 0 if i < 6 else 1) for i in range(10)], "k long, y long")
    out, info = split.train_test_split(df, "y", 0.25, key_cols=["k"])
    test = [r.y for r in out.where("is_test").collect()]
    assert sorted(test) == [0, 0, 1] and info["stratified"]


def test_split_falls_back_without_two_rows_per_class(spark):
    df = spark.createDataFrame([(i, 0 if i < 4 else 1) for i in range(5)], "k long, y long")
    out, info = split.train_test_split(df, "y", 0.2, key_cols=["k"])
    assert not info["stratified"] and out.where("is_test").count() == 1


def test_split_is_exact_across_many_buckets(spark):
    n = 120_001
    df = spark.range(n).select(F.col("id").alias("k"), (F.col("id") % 3).alias("y"))
    out, info = split.train_test_split(df, "y", 0.2, key_cols=["k"])
    counts = {r.y: r["count"] for r in out.where("is_test").groupBy("y").count().collect()}
    assert counts == info["quotas"]
    assert sum(counts.values()) == math.ceil(0.2 * n)


def test_split_is_repeatable_under_repartitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") % 2).alias("y"))
    a, _ = split.train_test_split(df, "y", 0.2, key_cols=["k"])
    b, _ = split.train_test_split(df.repartition(13), "y", 0.2, key_cols=["k"])
    assert {r.k for r in a.where("is_test").collect()} == {r.k for r in b.where("is_test").collect()}


BINARY = [(0, 0, .1), (0, 0, .4), (0, 1, .6), (1, 0, .4), (1, 1, .6), (1, 1, .9), (1, 1, .9)]


def _scored(spark, rows, with_score=True):
    schema = "label long, prediction long, score double" if with_score else "label long, prediction long"
    return spark.createDataFrame(rows, schema).select(F.lit(0).alias("g"), "*")


def test_multiclass_metrics(spark):
    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 0), (1, 3)]
    df = _scored(spark, rows, with_score=False)
    cm = evaluate.confusion_counts(df, ["g"])
    assert evaluate.confusion_matrix(cm, ["g"]).count() == 16
    s = evaluate.summary_metrics(evaluate.class_stats(cm, ["g"]), ["g"]).collect()[0]
    assert s.accuracy == pytest.approx(3 / 7)
    assert s.precision_weighted == pytest.approx(3 / 7)
    assert s.recall_weighted == pytest.approx(3 / 7)
    assert s.f1_weighted == pytest.approx(0.416327, abs=1e-6)


def test_binned_auc_is_close(spark):
    df = _scored(spark, BINARY)
    assert evaluate.roc_auc_binned(df, ["g"]).collect()[0].roc_auc == pytest.approx(5 / 6, abs=0.005)
