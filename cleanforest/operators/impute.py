"""Missing-value imputation.

Mean, median and mode are fitted with one aggregation each and applied with
``coalesce``.  Nearest-neighbour and iterative imputation live in
:mod:`.knn` and :mod:`.iterative`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col
from ..functions.quantiles import exact_quantiles


def fit_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    if not cols:
        return {}
    row = df.agg(*[F.avg(col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0]
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def fit_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count)."""
    q = exact_quantiles(df, cols, [0.5])
    return {c: q[c][0] for c in cols}


def fit_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-NULL text value per column; ties go to the smallest
    value in code-point order.

    (column, value) pairs are counted with map-side combining, then each
    column's winner is picked by ``min_by`` over (-count, value), a partial
    aggregate, so no column's values ever meet in one buffer.
    """
    if not cols:
        return {}
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("c"), col(c).cast("string").alias("v")) for i, c in enumerate(cols)
    ])).alias("e")).select("e.c", "e.v").where(F.col("v").isNotNull())
    counts = pairs.groupBy("c", "v").count()
    best = counts.groupBy("c").agg(
        F.min_by("v", F.struct((-F.col("count")).alias("k"), F.col("v").alias("t"))).alias("mode"))
    found = {r["c"]: r["mode"] for r in best.collect()}
    return {c: found.get(i) for i, c in enumerate(cols)}


def fill_expr(c: Column, value, as_double: bool = True) -> Column:
    x = c.cast("double") if as_double else c
    if value is None:
        return x
    return F.coalesce(x, F.lit(value))


def impute(df: DataFrame, fills: dict, as_double: bool = True, text: bool = False) -> DataFrame:
    """Fill NULLs of each column in ``fills`` with its value; other columns unchanged."""
    out = []
    for c in df.columns:
        if c in fills:
            base = col(c).cast("string") if text else col(c)
            out.append(fill_expr(base, fills[c], as_double=as_double and not text).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)
