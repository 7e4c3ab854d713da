"""Ranks and running sums over ranges equal those of one sorted list."""

from __future__ import annotations

import random
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from cleanforest.functions.ordering import sum_before
from cleanforest.operators import evaluate, transform


@contextmanager
def many_ranges(spark):
    """Small tables keep all their shuffle partitions."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    kept = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, kept)


def test_sums_before_each_row(spark):
    rows = [(i, (i * 37) % 11) for i in range(500)]
    with many_ranges(spark):
        found = {r.k: r.before for r in sum_before(
            spark.createDataFrame(rows, "k int, n int"), ["k"], "n", "before").collect()}
    total = 0
    for k, n in rows:
        assert found[k] == total
        total += n


def test_large_vocabulary_is_ranked_in_many_ranges(spark):
    df = spark.range(200_000).select(F.when(F.col("id") % 50 > 0, F.hex("id")).alias("v"))
    with many_ranges(spark):
        table = transform.vocabulary_table(df, "v")
        found = table.orderBy("code").toPandas()
    expected = sorted(f"{i:X}" for i in range(200_000) if i % 50)
    assert found["value"].tolist() == expected
    assert found["code"].tolist() == list(range(len(expected)))


def test_vocabulary_edge_cases(spark):
    odd = spark.createDataFrame([(None,), ("",), ("é",), ("z",), ("𝄞",), ("z",), ("￮",)], "v string")
    codes = {r.value: r.code for r in transform.vocabulary_table(odd, "v").collect()}
    assert codes == {"": 0, "z": 1, "é": 2, "￮": 3, "𝄞": 4}
    assert transform.vocabulary_table(odd.where("false"), "v").collect() == []


def test_roc_stays_exact_and_spread_when_scores_cluster(spark):
    draw = random.Random(5)
    rows = [("a", int(draw.random() < 0.4), 0.5 + draw.random() / 1000 if i % 100 else draw.random())
            for i in range(20_000)]
    rows += [("b", 1, 0.25), ("b", 0, 0.25), ("b", 0, 0.75)]
    with many_ranges(spark):
        counts = evaluate.score_counts(spark.createDataFrame(rows, "g string, label int, score double"), ["g"])
        sizes = [r["count"] for r in evaluate.running_by_score(counts, ["g"]).groupBy("g", "_bin").count().collect()]
        areas = {r.g: r.roc_auc for r in evaluate.roc_auc(counts, ["g"]).collect()}
        points = evaluate.roc_curve(counts, ["g"]).where("g = 'a' and threshold is not null").collect()
    assert max(sizes) < len(rows) / 4
    ordered = sorted((s, y) for g, y, s in rows if g == "a")
    below, wins = 0, 0
    for _, y in ordered:
        wins += y * below
        below += 1 - y
    positives = len(ordered) - below
    assert areas["a"] == pytest.approx(wins / positives / below, abs=1e-12)
    assert areas["b"] == pytest.approx(0.25)
    hits, misses, curve = 0, 0, {}
    for s, y in reversed(ordered):
        hits, misses = hits + y, misses + 1 - y
        curve[s] = (misses / below, hits / positives)
    assert len(points) > 100
    for p in points:
        assert (p.fpr, p.tpr) == pytest.approx(curve[p.threshold])
