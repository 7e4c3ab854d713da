"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

* Sampling: every tree needs ``psi = min(256, n)`` rows drawn without
  replacement.  A seeded hash gives each (row, tree) pair a uniform number;
  rows under an over-sampling rate are exploded into candidate lists in the
  same map stage, and each tree keeps its ``psi`` smallest numbers.  At most a
  few thousand rows per tree ever leave the scan, at any table size.
* Growing: ``groupBy("tree").applyInPandas`` grows each tree in its own task
  with a generator seeded by (seed, tree).
* Scoring: the grown trees (bounded by trees x 2 psi nodes) are shipped with
  the closure, and a vectorised traversal scores each Arrow batch map-side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import col
from ..session import ship_package

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "path double")


def average_path_length(m):
    """c(m): average path length of an unsuccessful search in a binary search tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def _grow_tree(x: np.ndarray, tree: int, seed: int, max_depth: int) -> list[tuple]:
    rng = np.random.default_rng([seed, tree])
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([tree, node_id, -1, 0.0, -1, -1,
                      depth + float(average_path_length([len(idx)])[0])])
        if depth >= max_depth or len(idx) <= 1:
            return node_id
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return node_id
        f = int(usable[rng.integers(usable.size)]) if usable.size < x.shape[1] \
            else int(rng.integers(x.shape[1]))
        threshold = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= threshold
        nodes[node_id][2] = f
        nodes[node_id][3] = threshold
        nodes[node_id][4] = build(idx[go_left], depth + 1)
        nodes[node_id][5] = build(idx[~go_left], depth + 1)
        return node_id

    build(np.arange(x.shape[0]), 0)
    return [tuple(n) for n in nodes]


class IsolationForestModel:
    """Fitted trees as flat arrays, plus the normaliser c(psi)."""

    def __init__(self, features: Sequence[str], nodes: pd.DataFrame, psi: int):
        self.features = list(features)
        self.psi = psi
        self.trees = []
        for _t, g in nodes.sort_values(["tree", "node"]).groupby("tree"):
            self.trees.append((g["feature"].to_numpy(np.int64), g["threshold"].to_numpy(float),
                               g["left"].to_numpy(np.int64), g["right"].to_numpy(np.int64),
                               g["path"].to_numpy(float)))
        self.norm = float(average_path_length([psi])[0]) or 1.0

    def score_array(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(x.shape[0])
        rows = np.arange(x.shape[0])
        for feature, threshold, left, right, path in self.trees:
            idx = np.zeros(x.shape[0], dtype=np.int64)
            while True:
                active = left[idx] >= 0
                if not active.any():
                    break
                f = feature[idx]
                go_left = x[rows, np.where(active, f, 0)] <= threshold[idx]
                idx = np.where(active, np.where(go_left, left[idx], right[idx]), idx)
            total += path[idx]
        mean_path = total / max(len(self.trees), 1)
        return np.power(2.0, -mean_path / self.norm)

    def score(self, df: DataFrame, out_col: str = "score") -> DataFrame:
        """Append the anomaly score (map-only, vectorised per Arrow batch)."""
        features = self.features
        model = self
        ship_package(df.sparkSession)
        names = [f"_x{i}" for i in range(len(features))]
        staged = df.select("*", *[col(c).cast("double").alias(n) for c, n in zip(features, names)])
        out_schema = T.StructType(list(staged.schema.fields) + [T.StructField(out_col, T.DoubleType())])

        def run(batches):
            for pdf in batches:
                x = pdf[names].to_numpy(dtype=float)
                pdf[out_col] = model.score_array(x) if len(pdf) else np.zeros(0)
                yield pdf

        return staged.mapInPandas(run, out_schema).drop(*names)


def fit_isolation_forest(df: DataFrame, features: Sequence[str], n_trees: int = 100,
                         max_samples: int = 256, seed: int = 42) -> IsolationForestModel | None:
    """Grow ``n_trees`` isolation trees on complete rows of ``df``; None when there are none."""
    features = list(features)
    ship_package(df.sparkSession)
    n = df.count()
    if n == 0:
        return None
    psi = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    rate = min(1.0, 4.0 * psi / n)
    spark = df.sparkSession
    while True:
        cands = _candidates(df, features, n_trees, seed, rate)
        w = Window.partitionBy("tree").orderBy("u", "_tie")
        chosen = (cands.withColumn("_rank", F.row_number().over(w))
                  .where(F.col("_rank") <= psi).drop("_rank", "u", "_tie"))
        sizes = chosen.groupBy("tree").count().where(F.col("count") == psi).count()
        if sizes == n_trees or rate >= 1.0:
            break
        rate = min(1.0, rate * 2.0)

    names = [f"_x{i}" for i in range(len(features))]

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf[names].to_numpy(dtype=float)
        return pd.DataFrame(_grow_tree(x, tree, seed, max_depth),
                            columns=["tree", "node", "feature", "threshold", "left", "right", "path"])

    nodes = chosen.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
    del spark
    return IsolationForestModel(features, nodes, psi)


def _candidates(df: DataFrame, features: Sequence[str], n_trees: int, seed: int,
                rate: float) -> DataFrame:
    names = [f"_x{i}" for i in range(len(features))]
    all_cols = [col(c) for c in df.columns]
    row_key = F.xxhash64(F.lit(seed), *all_cols)
    staged = df.select(row_key.alias("_tie"),
                       *[col(c).cast("double").alias(n) for c, n in zip(features, names)])

    def unit(t):
        h = F.xxhash64(F.lit(seed), t, F.col("_tie"))
        return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))

    picks = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: unit(t) < F.lit(rate))
    return (staged.select("*", F.explode(picks).alias("tree"))
            .select("tree", unit(F.col("tree")).alias("u"), "_tie", *names))
