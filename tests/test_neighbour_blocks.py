"""Nearest-neighbour imputation skips donors without changing the result."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cleanforest.operators import knn

NAMES = ["a", "b", "c"]


def table(spark, rows):
    return spark.createDataFrame([(i, *[None if np.isnan(v) else float(v) for v in r]) for i, r in enumerate(rows)],
                                 "k long, a double, b double, c double")


def brute_force(x, k):
    out = x.copy()
    for r, c in zip(*np.nonzero(np.isnan(x))):
        both = ~np.isnan(x) & ~np.isnan(x[r])
        shared = both.sum(1)
        far = np.sqrt(3 / np.maximum(shared, 1) * np.where(both, (x - x[r]) ** 2, 0).sum(1))
        donors = np.flatnonzero(~np.isnan(x[:, c]) & (shared > 0))
        best = donors[np.lexsort((donors, far[donors]))[:k]]
        out[r, c] = x[best, c].mean() if len(best) else np.nanmean(x[:, c])
    return out


def test_blocks_give_the_same_neighbours(spark, monkeypatch):
    monkeypatch.setattr(knn, "TASK_ROWS", 40)  # several tasks for a block
    draw = np.random.default_rng(3)
    x = draw.normal(size=(700, 3)).round(1) * [1, 30, 5]
    x[draw.random(x.shape) < 0.15] = np.nan
    x[:200] = [1.0, np.nan, 2.0]  # a third of the rows are alike
    x[:20, 1] = np.arange(20)
    got = np.array([r[1:] for r in sorted(knn.knn_impute(table(spark, x), "k", NAMES, donors_per_block=25).collect())], float)
    assert np.allclose(got, brute_force(x, 5))


def test_most_blocks_are_skipped(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(6000, 3))
    x[draw.random(x.shape) < 0.05] = np.nan
    _rows, blocks = knn._donor_blocks(knn._prepare(table(spark, x), "k", NAMES)[0], ["_x0", "_x1", "_x2"], len(x), 60)
    asked = x[np.isnan(x).any(1) & ~np.isnan(x).all(1)]
    first = blocks.nearest(asked, [0, 1, 2], 5)
    far = np.array([[np.sort(np.sqrt(3 / max((~np.isnan(r)).sum(), 1) * np.nansum((x - r) ** 2, axis=1))[~np.isnan(x[:, c])])[5]
                     for c in range(3)] for r in asked[:100]])
    further = blocks.within(asked[:100], [0, 1, 2], far)
    donors = blocks.sizes.sum() * 100
    assert ((first[:100] | further) @ blocks.sizes).sum() < 0.15 * donors


def test_capped_search_takes_thousands_of_blocks(spark):
    rows = spark.range(6000).select("id", (F.col("id") * 1.5).alias("a"), F.when(F.col("id") % 10 > 0, F.col("id") * 2.0).alias("b"))
    filled = knn.knn_impute_capped(rows, "id", ["a", "b"], max_donors=2).toPandas()
    assert len(filled) == 6000 and filled["b"].notna().all()
