"""Iterative imputation with Bayesian ridge regressions
(van Buuren and Groothuis-Oudshoorn, 2011; MacKay, 1992).

Start from column means; visit columns from least to most missing; regress
each column on all the others over the rows where it is observed, and
overwrite its missing cells with the prediction.  Repeat for up to
``max_iter`` rounds, stopping early when the largest row-wise sum of
absolute changes falls below ``tol * max|observed|``.

Every regression needs only sufficient statistics — the count, the means and
the centred cross-products — so each step is one aggregation over the rows
and the driver solves a ``d x d`` system.  Each round's table is
checkpointed to keep the plan short.  The fitted model stores every step's
coefficients and replays them as projections when scoring new rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col
from ..session import cut_lineage


def bayesian_ridge(n: float, mean_x: np.ndarray, mean_y: float, xtx: np.ndarray,
                   xty: np.ndarray, yty: float, max_iter: int = 300, tol: float = 1e-3,
                   alpha_1: float = 1e-6, alpha_2: float = 1e-6, lambda_1: float = 1e-6,
                   lambda_2: float = 1e-6) -> tuple[np.ndarray, float]:
    """Bayesian ridge regression from centred sufficient statistics.

    ``xtx``, ``xty`` and ``yty`` are centred cross-products.  Returns
    (coefficients, intercept).  Evidence maximisation as in MacKay (1992).
    """
    p = xtx.shape[0]
    if p == 0:
        return np.zeros(0), mean_y
    var_y = yty / n if n > 0 else 0.0
    alpha = 1.0 / (var_y + np.finfo(float).eps)
    lam = 1.0
    eig, vecs = np.linalg.eigh(xtx)
    eig = np.clip(eig, 0.0, None)
    proj = vecs.T @ xty
    coef_old = None
    coef = np.zeros(p)
    for it in range(max_iter):
        coef = vecs @ (proj / (eig + lam / alpha))
        rmse = max(yty - 2.0 * coef @ xty + coef @ xtx @ coef, 0.0)
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        lam = (gamma + 2 * lambda_1) / (float(coef @ coef) + 2 * lambda_2)
        alpha = (n - gamma + 2 * alpha_1) / (rmse + 2 * alpha_2)
        if coef_old is not None and np.sum(np.abs(coef_old - coef)) < tol:
            break
        coef_old = coef
    coef = vecs @ (proj / (eig + lam / alpha))
    return coef, float(mean_y - mean_x @ coef)


class IterativeImputerModel:
    """Fitted state: column means and the ordered regression steps."""

    def __init__(self, columns: Sequence[str], means: dict, steps: list[dict]):
        self.columns = list(columns)
        self.means = means
        self.steps = steps

    def to_json(self) -> str:
        return json.dumps({"columns": self.columns, "means": self.means, "steps": self.steps})

    @classmethod
    def from_json(cls, text: str) -> "IterativeImputerModel":
        d = json.loads(text)
        return cls(d["columns"], d["means"], d["steps"])

    def transform(self, df: DataFrame) -> DataFrame:
        """Replay: mean start, then each step's regression on the missing cells."""
        cur = {c: f"_it_{i}" for i, c in enumerate(self.columns)}
        out = df.select("*", *[F.coalesce(col(c).cast("double"),
                                          F.lit(self.means.get(c)).cast("double")).alias(cur[c])
                               for c in self.columns])
        for step in self.steps:
            target = step["column"]
            pred = F.lit(step["intercept"])
            for other, w in zip(step["predictors"], step["coef"]):
                pred = pred + F.lit(w) * F.col(cur[other])
            new = F.when(col(target).isNull(), pred).otherwise(F.col(cur[target]))
            out = out.withColumn(cur[target], new)
        return out.select(*[F.col(cur[c]).alias(c) if c in cur else col(c) for c in df.columns])


def fit_iterative_imputer(df: DataFrame, columns: Sequence[str], max_iter: int = 10,
                          tol: float = 1e-3, seed: int = 42) -> IterativeImputerModel:
    """Fit on ``df`` (NaN already NULL).  Columns with no observed value are
    left out of the regressions and stay NULL."""
    del seed  # the procedure is deterministic; kept for a uniform signature
    columns = list(columns)
    stats = df.agg(*[e for i, c in enumerate(columns) for e in (
        F.avg(col(c).cast("double")).alias(f"m{i}"),
        F.count_if(col(c).isNull()).alias(f"z{i}"),
        F.max(F.abs(col(c).cast("double"))).alias(f"a{i}"))]).collect()[0]
    means = {c: stats[f"m{i}"] for i, c in enumerate(columns)}
    usable = [c for c in columns if means[c] is not None]
    order = sorted(usable, key=lambda c: (stats[f"z{columns.index(c)}"], usable.index(c)))
    scale = max([stats[f"a{columns.index(c)}"] or 0.0 for c in usable] + [0.0])
    model = IterativeImputerModel(columns, means, [])
    if len(usable) < 2 or all(stats[f"z{columns.index(c)}"] == 0 for c in usable):
        return model
    cur = {c: f"_it_{i}" for i, c in enumerate(columns)}
    base = df.select(*[col(c).cast("double").alias(c) for c in usable])
    table = cut_lineage(base.select("*", *[F.coalesce(col(c), F.lit(means[c])).alias(cur[c])
                                           for c in usable]))
    steps: list[dict] = []
    for _round in range(max_iter):
        prev = {c: f"_prev_{cur[c]}" for c in usable}
        work = table.select("*", *[F.col(cur[c]).alias(prev[c]) for c in usable])
        for target in order:
            others = [c for c in usable if c != target]
            obs = col(target).isNotNull()
            y = F.col(cur[target])
            xs = [F.col(cur[o]) for o in others]
            aggs = [F.count_if(obs).alias("n"), F.avg(F.when(obs, y)).alias("my")]
            aggs += [F.avg(F.when(obs, x)).alias(f"mx{j}") for j, x in enumerate(xs)]
            aggs += [F.sum(F.when(obs, y * y)).alias("yy")]
            aggs += [F.sum(F.when(obs, x * y)).alias(f"xy{j}") for j, x in enumerate(xs)]
            aggs += [F.sum(F.when(obs, xs[a] * xs[b])).alias(f"xx{a}_{b}")
                     for a in range(len(xs)) for b in range(a, len(xs))]
            r = work.agg(*aggs).collect()[0]
            n = float(r["n"])
            if n == 0:
                continue
            mx = np.array([r[f"mx{j}"] for j in range(len(xs))], dtype=float)
            my = float(r["my"])
            xtx = np.zeros((len(xs), len(xs)))
            for a in range(len(xs)):
                for b in range(a, len(xs)):
                    v = r[f"xx{a}_{b}"] - n * mx[a] * mx[b]
                    xtx[a, b] = xtx[b, a] = v
            xty = np.array([r[f"xy{j}"] - n * mx[j] * my for j in range(len(xs))])
            yty = float(r["yy"] - n * my * my)
            coef, intercept = bayesian_ridge(n, mx, my, xtx, xty, yty)
            steps.append({"column": target, "predictors": others,
                          "coef": [float(v) for v in coef], "intercept": float(intercept)})
            pred = F.lit(float(intercept))
            for x, w in zip(xs, coef):
                pred = pred + F.lit(float(w)) * x
            work = work.withColumn(cur[target], F.when(obs, y).otherwise(pred))
        change = sum((F.abs(F.col(cur[c]) - F.col(prev[c])) for c in usable), F.lit(0.0))
        table = cut_lineage(work.select(*usable, *[cur[c] for c in usable],
                                        change.alias("_change")))
        largest = table.agg(F.max("_change")).collect()[0][0] or 0.0
        table = table.drop("_change")
        if largest < tol * scale:
            break
    model.steps = steps
    return model
