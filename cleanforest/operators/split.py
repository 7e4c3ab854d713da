"""Seeded train/test splits and row samples with exact sizes.

Membership is decided by a seeded 64-bit hash of each row's key, so the same
seed and input always give the same split, on any partitioning.  Sizes are
exact: the test set has ``ceil(test_size * n)`` rows, shared among classes
by largest remainder when stratified.

Choosing the ``q`` rows with the smallest hashes in a class is done without
ranking the class in one task: rows are bucketed by the top bits of their
hash, bucket sizes are counted (a small table), a running total over the
buckets finds the one bucket where the quota runs out, and only that bucket
is ranked.  Every other row is decided by a comparison.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from ..functions.hashing import row_hash

ROWS_PER_BUCKET = 50_000


def test_quotas(class_sizes: dict, test_size: float, stratify: bool) -> tuple[dict, int]:
    """Test rows per class: ``ceil(test_size * n)`` in all, shared by largest
    remainder of ``test_size * class size`` (ties to the smaller label)."""
    share = Fraction(str(test_size))  # exact, so that equal remainders are ties
    n = sum(class_sizes.values())
    n_test = math.ceil(share * n)
    if not stratify:
        return {None: n_test}, n_test
    labels = sorted(class_sizes)
    exact = {k: share * class_sizes[k] for k in labels}
    quota = {k: min(math.floor(exact[k]), class_sizes[k]) for k in labels}
    need = n_test - sum(quota.values())
    order = sorted(labels, key=lambda k: (-(exact[k] - math.floor(exact[k])), labels.index(k)))
    for k in order:
        if need <= 0:
            break
        if quota[k] < class_sizes[k]:
            quota[k] += 1
            need -= 1
    return quota, n_test


def assign_test(df: DataFrame, label: str | None, quotas: dict, key_cols: Sequence[str],
                seed: int, n_rows: int, out_col: str = "is_test") -> DataFrame:
    """Append ``out_col``: true for the ``quotas[class]`` rows of each class with
    the smallest seeded hash of ``key_cols`` (ties broken by the key itself)."""
    h = row_hash(key_cols, seed, "split")
    bits = max(0, min(20, math.ceil(math.log2(max(n_rows, 1) / ROWS_PER_BUCKET)))) if n_rows else 0
    stratum = col(label) if label is not None else F.lit(None).cast("string")
    staged = df.select("*", h.alias("_h"), stratum.alias("_s"),
                       F.shiftright(h, 64 - bits).alias("_b") if bits else F.lit(0).cast("long").alias("_b"))
    counts = staged.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = F.sum("_n").over(Window.partitionBy("_s").orderBy("_b")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The cut table has one row per (class, bucket); it stays small by construction.
    quota_expr = _quota_column("_s", quotas)
    cuts = (counts.select("_s", "_b", "_n", (running - F.col("_n")).alias("_before"))
            .select("*", quota_expr.alias("_q"))
            .where((F.col("_before") < F.col("_q")) & (F.col("_before") + F.col("_n") >= F.col("_q")))
            .select("_s", F.col("_b").alias("_cut"), (F.col("_q") - F.col("_before")).alias("_left"))
            .collect())
    cut_of = {r["_s"]: (r["_cut"], r["_left"]) for r in cuts}
    decided = F.lit(False)
    boundary = F.lit(False)
    for s, (cut, _left) in cut_of.items():
        same = (F.col("_s") == F.lit(s)) if s is not None else F.col("_s").isNull()
        decided = decided | (same & (F.col("_b") < F.lit(cut)))
        boundary = boundary | (same & (F.col("_b") == F.lit(cut)))
    plain = staged.where(~boundary).select(*[col(c) for c in df.columns], decided.alias(out_col))
    edge = staged.where(boundary)
    rank = F.row_number().over(Window.partitionBy("_s").orderBy("_h", *[col(c) for c in key_cols]))
    left_expr = F.lit(0)
    for s, (_cut, left) in cut_of.items():
        same = (F.col("_s") == F.lit(s)) if s is not None else F.col("_s").isNull()
        left_expr = F.when(same, F.lit(left)).otherwise(left_expr)
    edge = edge.select(*[col(c) for c in df.columns], (rank <= left_expr).alias(out_col))
    return plain.unionByName(edge)


def _quota_column(name: str, quotas: dict) -> Column:
    expr = F.lit(0).cast("long")
    for s, q in quotas.items():
        same = (F.col(name) == F.lit(s)) if s is not None else F.col(name).isNull()
        expr = F.when(same, F.lit(q).cast("long")).otherwise(expr)
    return expr


def class_sizes(df: DataFrame, label: str, max_classes: int = 100_000) -> dict:
    rows = df.groupBy(col(label).alias("_l")).count().limit(max_classes + 1).collect()
    if len(rows) > max_classes:
        raise ValueError(f"label {label!r} has more than {max_classes} classes")
    return {r["_l"]: r["count"] for r in rows}


def train_test_split(df: DataFrame, label: str, test_size: float, seed: int = 42,
                     key_cols: Sequence[str] | None = None, stratify: bool | None = None,
                     out_col: str = "is_test") -> tuple[DataFrame, dict]:
    """Split labelled rows into train and test with exact sizes.

    ``stratify=None`` stratifies when every class has at least two rows (and
    falls back to an unstratified split otherwise).  ``key_cols`` identify a
    row; by default the whole row is the key.  Returns the rows with
    ``out_col`` appended and a description of the split.
    """
    if not 0.0 < test_size < 1.0:
        raise ValueError(f"test_size must be strictly between 0 and 1, got {test_size}")
    sizes = class_sizes(df, label)
    n = sum(sizes.values())
    can = bool(sizes) and min(sizes.values()) >= 2
    strat = can if stratify is None else (stratify and can)
    quotas, n_test = test_quotas(sizes, test_size, strat)
    keys = list(key_cols) if key_cols else list(df.columns)
    out = assign_test(df, label if strat else None, quotas, keys, seed, n, out_col)
    return out, {"n_rows": n, "n_test": n_test, "n_train": n - n_test, "stratified": strat,
                 "class_sizes": sizes, "quotas": quotas}


def sample_rows(df: DataFrame, n: int, seed: int = 42, key_cols: Sequence[str] | None = None
                ) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows chosen by seeded hash order
    (a distributed top-n: each task keeps its own ``n`` smallest)."""
    keys = list(key_cols) if key_cols else list(df.columns)
    h = row_hash(keys, seed, "sample")
    return (df.select("*", h.alias("_h")).orderBy("_h", *[col(c) for c in keys]).limit(n)
            .drop("_h"))
