"""Outlier removal: interquartile-range fences and isolation forests."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col, nan_to_null
from ..functions.quantiles import exact_quantiles
from .isoforest import IsolationForestModel, fit_isolation_forest

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
Fences = dict[str, tuple[float | None, float | None, float | None, float | None]]


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> Fences:
    """``{column: (q1, q3, lower, upper)}`` with exact interpolated quartiles
    of the non-NULL values; all None for a column without values."""
    q = exact_quantiles(df, cols, [0.25, 0.75])
    out: Fences = {}
    for c in cols:
        q1, q3 = q[c]
        if q1 is None:
            out[c] = (None, None, None, None)
        else:
            iqr = q3 - q1
            out[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return out


def fences_frame(spark, fences: Fences) -> DataFrame:
    rows = [(c, *v) for c, v in fences.items()]
    return spark.createDataFrame(rows, "column_name string, q1 double, q3 double, "
                                       "lower double, upper double")


def iqr_bounds_approx(df: DataFrame, cols: Sequence[str], k: float = 1.5,
                      accuracy: int = 10_000) -> DataFrame:
    """Quartiles from mergeable sketches: rank error at most n / ``accuracy``.
    One aggregation, returned lazily."""
    data = nan_to_null(df)
    wide = data.agg(*[F.percentile_approx(col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75)),
                                          accuracy).alias(f"_q{i}") for i, c in enumerate(cols)])
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_q{i}")[0].alias("q1"),
                 F.col(f"_q{i}")[1].alias("q3")) for i, c in enumerate(cols)])))
    iqr = F.col("q3") - F.col("q1")
    return long.select("column_name", "q1", "q3", (F.col("q1") - k * iqr).alias("lower"),
                       (F.col("q3") + k * iqr).alias("upper"))


def inside_fences(fences: Fences, types: dict[str, str]):
    """A predicate: every fenced column is NULL or within its fences, inclusive.

    ``types`` names the column types.  Whole-number columns are compared with
    whole numbers, which Parquet scans can use to skip row groups; a comparison
    with a double would cast the column first.
    """
    for c, (_q1, _q3, lo, hi) in fences.items():
        if lo is not None and types.get(c) in INTEGER_BITS:
            most = (1 << INTEGER_BITS[types[c]] - 1) - 1
            if lo > most or hi < -most - 1:  # fences from other data that no value of this type can meet
                types = {**types, c: "double"}

    def limits(c: str, lo: float, hi: float):
        if types.get(c) in INTEGER_BITS:
            most = (1 << INTEGER_BITS[types[c]] - 1) - 1
            fit = lambda v: F.lit(min(max(v, -most - 1), most)).cast(types[c])
            return fit(math.ceil(lo)), fit(math.floor(hi))
        return F.lit(lo), F.lit(hi)

    conds = [col(c).isNull() | col(c).between(*limits(c, lo, hi))
             for c, (_q1, _q3, lo, hi) in fences.items() if lo is not None]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def iqr_filter(df: DataFrame, cols: Sequence[str], fences: Fences | None = None) -> DataFrame:
    """Keep rows whose values all lie inside the fences (fitted on ``df`` unless given)."""
    fences = fences if fences is not None else iqr_fences(df, cols)
    return df.where(inside_fences(fences, dict(df.dtypes)))


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(cols)) if cols else df


def isolation_filter(df: DataFrame, cols: Sequence[str], seed: int = 42, n_trees: int = 100,
                     threshold: float = 0.5,
                     model: IsolationForestModel | None = None) -> DataFrame:
    """Keep complete rows scored at most ``threshold``; incomplete rows are dropped.
    With no complete row the input is returned unchanged."""
    if not cols:
        return df
    complete = complete_cases(df, cols)
    model = model or fit_isolation_forest(complete, cols, n_trees=n_trees, seed=seed)
    if model is None:
        return df
    return model.score(complete, "_iso_score").where(F.col("_iso_score") <= threshold) \
        .drop("_iso_score")


def remove_outliers(df: DataFrame, cols: Sequence[str], method: str, seed: int = 42) -> DataFrame:
    """Dispatch on the method name: 'None', 'IQR' or 'IsolationForest'."""
    if method == "None" or not cols:
        return df
    if method == "IQR":
        return iqr_filter(df, cols)
    if method == "IsolationForest":
        return isolation_filter(df, cols, seed=seed)
    raise ValueError(f"unknown outlier method {method!r}")
