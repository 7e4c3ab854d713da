"""Forests of many models grown together."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cleanforest.operators import forest_batch as fb


def plain_best_split(x, onehot, y, classes):
    """The best first split by trying every feature and value."""
    purity = lambda rows: sum((y[rows] == c).sum() ** 2 for c in range(classes)) / max(rows.sum(), 1)
    return max((purity(left) + purity(~left), -f, -v) for f in range(x.shape[1]) for v in np.unique(x[:, f])
               for left in [(x[:, f] == v) if onehot[f] else (x[:, f] <= v)] if 0 < left.sum() < len(y))


@pytest.mark.parametrize("classes", [2, 3])
def test_the_first_split_is_the_best_one(classes, monkeypatch):
    draw = np.random.default_rng(4)
    numeric = draw.integers(0, 9, (200, 3)).astype(float)
    text = draw.choice(list("pqr"), (200, 1)).astype(object)
    labels = ((numeric[:, 1] > 4) + (text[:, 0] == "q") * (classes - 1)).clip(max=classes - 1).astype(int)
    spec = fb.ForestSpec(classes, max_depth=1)
    data = fb.Encoded(numeric, text, np.ones(200, bool), spec)
    monkeypatch.setattr(fb, "_draw", lambda *_: lambda node, feature: np.ones(len(node), bool))
    for tree in range(5):
        grown = fb.grow(data, np.arange(200), labels, spec, [tree])
        at = np.random.default_rng((spec.seed, tree)).integers(0, 200, 200)
        best = plain_best_split(data.codes[at], data.onehot, labels[at], classes)
        assert (-grown.column[0], -grown.code[0]) == best[1:]


def test_unbounded_trees_learn_their_rows_by_heart():
    draw = np.random.default_rng(1)
    numeric = draw.normal(size=(60, 2))
    labels = draw.integers(0, 3, 60)
    spec = fb.ForestSpec(3, max_depth=60)
    data = fb.Encoded(numeric, np.zeros((60, 0), object), np.ones(60, bool), spec)
    grown = fb.grow(data, np.arange(60), labels, spec, [7])
    drawn = np.unique(np.random.default_rng((spec.seed, 7)).integers(0, 60, 60))
    leaves = grown.leaves(data.codes[drawn], np.zeros(2, bool), 0)
    assert (grown.share[leaves].argmax(1) == labels[drawn]).all()


def test_dependence_equals_forcing_each_value():
    draw = np.random.default_rng(6)
    numeric = draw.integers(0, 20, (150, 2)).astype(float)
    text = draw.choice(list("ab"), (150, 1)).astype(object)
    labels = ((numeric[:, 0] > 9) ^ (text[:, 0] == "a")).astype(int)
    spec = fb.ForestSpec(2)
    data = fb.Encoded(numeric, text, np.ones(150, bool), spec)
    grown = fb.grow(data, np.arange(150), labels, spec, [0, 1, 2])
    hot = np.asarray(data.onehot)
    for column in (0, 1):
        got = grown.dependence(data.codes, hot, column, data.sizes[column], 3)
        for value in range(data.sizes[column]):
            forced = data.codes.copy()
            forced[:, column] = value
            assert np.allclose(got[value], sum(grown.share[grown.leaves(forced, hot, t)].sum(0) for t in range(3)))


def _rows(spark, models=(3, 8)):
    draw = np.random.default_rng(2)
    rows = []
    for model in models:
        for key in range(500):
            x = draw.normal(size=3)
            word = str(draw.choice(["red", "blue", "green"]))
            label = int(x[0] > 0) if model == models[0] else int(word == "red")
            rows.append((model, key, key % 5 == 0, [float(v) for v in x], [word, "same"], label))
    return (spark.createDataFrame(rows, "model long, key long, is_test boolean, numeric array<double>, text array<string>, label int")
            .withColumn("blocks", F.lit(3)))


def test_elimination_keeps_what_each_model_needs(spark):
    rows = _rows(spark)
    specs = {m: fb.ForestSpec(2, trees=12) for m in (3, 8)}
    keep = {3: 1, 8: 2}
    while (after := fb.eliminate(rows, specs, keep)) != specs:
        specs = after
    # Features: three numbers, blue, green, red, and the constant.
    assert set(range(7)) - specs[3].removed == {0}
    assert 5 in set(range(7)) - specs[8].removed and len(specs[8].removed) == 5
    scored = fb.predictions(rows, {m: replace(s, trees=20) for m, s in specs.items()}.__getitem__)
    right = {r["model"]: (r["n"], r["share"]) for r in scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("int")).alias("share")).collect()}
    assert right[3][0] == right[8][0] == 100 and min(right[3][1], right[8][1]) > 0.95
    assert scored.where(F.abs(F.aggregate("shares", F.lit(0.0), lambda a, b: a + b) - 1) > 1e-9).count() == 0
