"""Whitened embeddings: uncorrelated components of unit variance.

The covariance is summed over the cluster.  Its eigenvectors are first found in
single precision, then corrected by the matrix-multiplication iteration of Ogita
and Aishima in extended precision, which doubles the correct digits in each step.
Eigenvalues too close for it to part are solved anew within the space that their
vectors span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .common import kept_table

SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
STEPS = 30


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Each vector's largest entry is positive.
    """
    size = len(matrix)
    norm = max(float(np.abs(matrix).max(initial=0)), np.finfo(float).tiny)
    a = matrix.astype(np.longdouble) / np.longdouble(norm)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    unit = np.eye(size, dtype=np.longdouble)
    least, before = 4 * size * np.finfo(np.longdouble).eps, np.inf
    for _ in range(STEPS):
        r = unit - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        error = np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(r.astype(float))
        near = max(2 * error, least)
        order = np.argsort(-values, kind="stable")
        groups = np.split(order, np.flatnonzero(-np.diff(values[order]) > near) + 1)
        if error <= least or error >= before / 2 and error < 1e-15:  # as exact as the precision allows
            break
        before = error
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > near
        x = x + x @ np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
        for group in groups:
            if len(group) > 1:
                x[:, group] = _solve_within(a, x[:, group])
    x = x @ (1.5 * unit - x.T @ x / 2)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    x, values = x[:, order], values[order]
    x = x * np.where(np.take_along_axis(x, np.abs(x).argmax(0)[None], 0) < 0, -1, 1)
    return (values * norm).astype(float), x.astype(float)


def _solve_within(a: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Eigenvectors of ``a`` within the span of ``basis``: without the eigenvalues'
    common part, their small differences fill the whole precision."""
    for _ in range(2):  # orthonormal to extended precision
        basis = basis @ (1.5 * np.eye(basis.shape[1], dtype=np.longdouble) - basis.T @ basis / 2)
    inner = basis.T @ a @ basis
    inner = inner - np.eye(len(inner), dtype=np.longdouble) * np.diag(inner).mean()
    return basis @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1].astype(np.longdouble)


def _covariance(rows: DataFrame, centre: np.ndarray, count: int, project: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the whole-number vectors ``x``, or of their projections, about ``centre``."""
    def sum_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: np.ndarray | float = 0.0
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"]) - centre
                x = x if project is None else x @ project
                total = total + x.T @ x
        if np.ndim(total):
            yield pd.DataFrame({"line": range(len(total)), "products": list(total)})

    width = len(centre) if project is None else project.shape[1]
    sums = (rows.mapInPandas(sum_products, "line int, products array<double>")
            .select("line", F.posexplode("products").alias("place", "product"))
            .groupBy("line", "place").agg(F.sum("product").alias("total")))
    out = np.zeros((width, width))
    for row in sums.collect():  # width squared numbers
        out[row["line"], row["place"]] = row["total"]
    return (out + out.T) / 2 / count


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Columns (id, component, n, deviation, whitened, explained, identity_error).

    Components are numbered from 1 by falling variance.  Vectors are scaled and
    rounded down to whole numbers first, so that sums are exact; ``deviation`` is a
    vector's squared distance from the mean times n squared.  Rows whose vector is
    null, empty, of an unusual length, or holds a null or non-finite entry are left
    out; repeated rows count and return as often as they occur.  Components without
    variance do not exist, so equal vectors alone give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    result = ("id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    finite = F.forall("v", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    rows = rows.where(F.coalesce(finite & (F.size("v") > 0), F.lit(False)))
    usual = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return spark.createDataFrame([], result).withColumnRenamed("id", id_col)
    width = usual["width"]
    whole = F.transform("v", lambda e: F.floor(e.cast("double") * SCALE).cast("long") + SHIFT)
    rows = kept_table(rows.where(F.size("v") == width).select("id", whole.alias("x")), "whole-vectors")
    sums = rows.agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(width)]).first()
    count, total = sums["n"], [int(sums[f"s{i}"]) for i in range(width)]
    centre = np.array([s / count for s in total])
    covariance = _covariance(rows.select("x"), centre, count)
    values, axes = refined_eigenvectors(covariance)
    kept = int((values[:components] > values[0] * width * np.finfo(float).eps).sum()) if values[0] > 0 else 0
    if not kept:
        return spark.createDataFrame([], result).withColumnRenamed("id", id_col)
    project = axes[:, :kept] / np.sqrt(values[:kept])
    explained = values[:kept] / np.trace(covariance)
    error = float(np.abs(_covariance(rows.select("x"), centre, count, project) - np.eye(kept)).max())

    def transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"])
                yield pd.DataFrame({"id": batch["id"], "deviation": [squared_distance(row, total, count) for row in x.tolist()],
                                    "parts": list((x - centre) @ project)})

    shares = F.array(*[F.lit(float(e)) for e in explained])
    return (rows.mapInPandas(transform, "id long, deviation decimal(38,0), parts array<double>")
            .select("id", "deviation", F.posexplode("parts").alias("place", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"),
                    "deviation", "whitened", shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")))


def squared_distance(x: list[int], total: list[int], count: int):
    """The exact sum over dimensions of (n x - S) squared."""
    from decimal import Decimal
    return Decimal(sum((count * e - s) ** 2 for e, s in zip(x, total)))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every embedding.

    A squared deviation too large for a long is null.
    """
    rows = whiten(read_table(spark, folder, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
