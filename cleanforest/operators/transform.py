"""Numeric transforms and categorical encoders.

Each transform is fitted with one aggregation over all of its columns and
applied as a single projection of native expressions (whole-stage codegen).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col
from ..functions.ordering import sum_before


# ---------------------------------------------------------------- log1p

def log1p_expr(c: Column) -> Column:
    """ln(1 + max(x, 0)); NULL stays NULL (``greatest`` would turn NULL into 0)."""
    return F.log1p(F.when(c < 0, F.lit(0.0)).otherwise(c.cast("double")))


def skew_log1p(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cols = set(cols)
    return df.select(*[log1p_expr(col(c)).alias(c) if c in cols else col(c) for c in df.columns])


# ---------------------------------------------------------------- standard scaling

def fit_standard_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """``{column: (mean, population sd)}`` in one aggregation."""
    if not cols:
        return {}
    row = df.agg(*[e for i, c in enumerate(cols) for e in (
        F.avg(col(c).cast("double")).alias(f"m{i}"),
        F.stddev_pop(col(c).cast("double")).alias(f"s{i}"))]).collect()[0]
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def scale_expr(c: Column, mean: float | None, sd: float | None) -> Column:
    """(x - mean) / sd; a constant column gives 0; NULL stays NULL."""
    x = c.cast("double")
    if mean is None:
        return x
    if not sd or sd == 0.0 or not math.isfinite(sd):
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(sd)


def standard_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    stats = fit_standard_scaler(df, cols)
    return df.select(*[scale_expr(col(c), *stats[c]).alias(c) if c in stats else col(c)
                       for c in df.columns])


# ---------------------------------------------------------------- Yeo-Johnson

def yeo_johnson_expr(c: Column, lam: float) -> Column:
    """psi(x, lambda) of Yeo and Johnson (2000)."""
    x = c.cast("double")
    if abs(lam) < 1e-12:
        pos = F.log1p(x)
    else:
        pos = (F.pow(x + 1.0, F.lit(lam)) - 1.0) / F.lit(lam)
    if abs(lam - 2.0) < 1e-12:
        neg = -F.log1p(-x)
    else:
        neg = -(F.pow(1.0 - x, F.lit(2.0 - lam)) - 1.0) / F.lit(2.0 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


def _power_and_slope(u: Column, power: float, most: float) -> tuple[Column, Column]:
    """``(exp(power u) - 1) / power`` and its derivative by ``power``, for 0 <= u <= ``most``.

    Both are divided by ``exp(power most)`` where that would overflow.
    """
    t = F.lit(power) * u
    if abs(power) * most < 0.01:  # the first terms of both series
        return u * (1 + t * (0.5 + t * (1 / 6 + t / 24))), u * u * (0.5 + t * (1 / 3 + t * (0.125 + t / 30)))
    if power * most > 600:
        grown, one = F.exp(t - power * most), math.exp(max(-power * most, -745.0))
        value = (grown - one) / power
        return value, (u * grown - value) / power
    value = F.expm1(t) / power
    return value, (u * F.exp(t) - value) / power


def _likelihood_slopes(df: DataFrame, lambdas: dict[str, float], facts: dict[str, tuple]) -> dict[str, float | None]:
    """The log-likelihood's derivative at each column's lambda, in one aggregation."""
    values, terms = [], []
    for i, (c, lam) in enumerate(lambdas.items()):
        _n, _s, up, down = facts[c]
        x = col(c).cast("double")
        above, above_slope = _power_and_slope(F.log1p(F.greatest(x, F.lit(0.0))), lam, up)
        below, below_slope = _power_and_slope(F.log1p(F.greatest(-x, F.lit(0.0))), 2.0 - lam, down)
        # Where one side was scaled down, the other is too.
        over = [max(p * m, 0.0) if p * m > 600 else 0.0 for p, m in ((lam, up), (2.0 - lam, down))]
        scale = [math.exp(max(own - max(over), -745.0)) for own in over]
        psi = F.when(x >= 0, above * scale[0]).when(x < 0, -below * scale[1])
        slope = F.when(x >= 0, above_slope * scale[0]).when(x < 0, below_slope * scale[1])
        values += [psi.alias(f"p{i}"), slope.alias(f"d{i}")]
        terms += [F.covar_pop(f"p{i}", f"d{i}").alias(f"c{i}"), F.var_pop(f"p{i}").alias(f"v{i}")]
    row = df.select(*values).agg(*terms).first()
    out = {}
    for i, c in enumerate(lambdas):
        cov, var = row[f"c{i}"], row[f"v{i}"]
        usable = var is not None and cov is not None and math.isfinite(var) and math.isfinite(cov) and var > 0
        out[c] = facts[c][1] - facts[c][0] * cov / var if usable else None
    return out


def fit_yeo_johnson(df: DataFrame, cols: Sequence[str], tol: float = 1e-7) -> dict[str, float]:
    """Maximum-likelihood lambda per column, all columns at once and without a range.

    The likelihood's derivative is one aggregation over the rows.  From lambda 1 on,
    steps double until it changes sign; then regula falsi closes in on its root.  A
    constant column gets lambda 1, as does one without values.
    """
    cols = list(cols)
    if not cols:
        return {}
    x = {c: col(c).cast("double") for c in cols}
    row = df.agg(*[e for i, c in enumerate(cols) for e in (
        F.count(x[c]).alias(f"n{i}"), F.sum(F.signum(x[c]) * F.log1p(F.abs(x[c]))).alias(f"s{i}"),
        F.max(x[c]).alias(f"hi{i}"), F.min(x[c]).alias(f"lo{i}"))]).first()
    facts = {c: (row[f"n{i}"], row[f"s{i}"], math.log1p(max(row[f"hi{i}"], 0.0)), math.log1p(max(-row[f"lo{i}"], 0.0)))
             for i, c in enumerate(cols) if row[f"n{i}"] and row[f"hi{i}"] > row[f"lo{i}"]}
    result = {c: 1.0 for c in cols}
    if not facts:
        return result
    first = _likelihood_slopes(df, {c: 1.0 for c in facts}, facts)
    ends = {c: [(1.0, v)] for c, v in first.items() if v}
    step = 1.0
    while widening := {c: e[-1][0] + math.copysign(step, e[0][1]) for c, e in ends.items() if e[-1][1] * e[0][1] > 0}:
        for c, slope in _likelihood_slopes(df, widening, facts).items():
            if slope is None:  # the values can no longer be told apart: there is no maximum
                result[c] = ends.pop(c)[-1][0]
            else:
                ends[c] = [ends[c][0], *ends[c][-1:], (widening[c], slope)]
        step *= 2
    # Regula falsi; the end that stays twice counts half (the Illinois rule).
    brackets = {c: sorted(e[-2:]) for c, e in ends.items()}
    while brackets:
        tries = {c: b - fb * (b - a) / (fb - fa) for c, ((a, fa), (b, fb)) in brackets.items()}
        for c, slope in _likelihood_slopes(df, tries, facts).items():
            (a, fa), (b, fb) = brackets[c]
            at, before, result[c] = tries[c], result[c], tries[c]
            if not slope or abs(at - before) <= tol * max(1.0, abs(at)):
                del brackets[c]
            elif slope * fb < 0:
                brackets[c] = [(at, slope), (b, fb / 2 if before < at else fb)]
            else:
                brackets[c] = [(a, fa / 2 if before > at else fa), (at, slope)]
    return result


def fit_yeo_johnson_scaler(df: DataFrame, cols: Sequence[str]
                           ) -> dict[str, tuple[float, float | None, float | None]]:
    """``{column: (lambda, mean of psi, population sd of psi)}``."""
    lambdas = fit_yeo_johnson(df, cols)
    if not lambdas:
        return {}
    row = df.agg(*[e for i, c in enumerate(cols) for e in (
        F.avg(yeo_johnson_expr(col(c), lambdas[c])).alias(f"m{i}"),
        F.stddev_pop(yeo_johnson_expr(col(c), lambdas[c])).alias(f"s{i}"))]).collect()[0]
    return {c: (lambdas[c], row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def yeo_johnson_scaled_expr(c: Column, lam: float, mean, sd) -> Column:
    return scale_expr(yeo_johnson_expr(c, lam), mean, sd)


# ---------------------------------------------------------------- encoders

MAX_VOCABULARY = 10_000


def fit_vocabularies(df: DataFrame, cols: Sequence[str], max_size: int = MAX_VOCABULARY
                     ) -> dict[str, list[str]]:
    """Sorted (code-point order) distinct non-NULL text values of each column.

    One shuffle of (column, value) pairs with map-side de-duplication; a
    column with more than ``max_size`` values is an error rather than a
    driver-side blow-up.
    """
    if not cols:
        return {}
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("c"), col(c).cast("string").alias("v")) for i, c in enumerate(cols)
    ])).alias("e")).select("e.c", "e.v").where(F.col("v").isNotNull()).distinct()
    sizes = {r["c"]: r["count"] for r in pairs.groupBy("c").count().collect()}
    for i, c in enumerate(cols):
        if sizes.get(i, 0) > max_size:
            raise ValueError(f"column {c!r} has {sizes[i]} distinct values, more than {max_size} "
                             "to encode; drop it or raise the limit")
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in pairs.collect():
        vocab[cols[r["c"]]].append(r["v"])
    return {c: sorted(v) for c, v in vocab.items()}


def one_hot_exprs(c: Column, values: Sequence[str], prefix: str) -> list[Column]:
    """One 0/1 double column per value, named ``{prefix}_{value}``; unseen values give zeros."""
    text = c.cast("string")
    return [F.coalesce((text == F.lit(v)).cast("double"), F.lit(0.0)).alias(f"{prefix}_{v}")
            for v in values]


def ordinal_expr(c: Column, values: Sequence[str]) -> Column:
    """0-based position in the sorted vocabulary; NULL and unseen values give -1."""
    if not values:
        return F.lit(-1.0)
    mapping = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(float(i)))])
    return F.coalesce(F.element_at(mapping, c.cast("string")), F.lit(-1.0))


def ordinal_join(df: DataFrame, column: str, vocabulary: DataFrame, out_col: str,
                 broadcast_limit: int = 100_000) -> DataFrame:
    """Code ``column`` through a vocabulary table ``(value, code)``.

    The vocabulary is broadcast only after its size is counted and found
    under ``broadcast_limit``; otherwise it is a shuffled join.
    """
    n = vocabulary.count()
    vocab = vocabulary.select(F.col("value").alias("_vv"), F.col("code").alias("_vc"))
    if n <= broadcast_limit:
        vocab = F.broadcast(vocab)
    joined = df.join(vocab, col(column).cast("string") == F.col("_vv"), "left")
    return joined.select(*[col(c) for c in df.columns],
                         F.coalesce(F.col("_vc"), F.lit(-1.0)).alias(out_col))


def vocabulary_table(df: DataFrame, column: str) -> DataFrame:
    """``(value, code)``: distinct non-NULL values with their 0-based rank in code-point order.

    Ranks are counted range by range, so a column may hold any number of values.
    """
    values = df.select(col(column).cast("string").alias("value")).where(F.col("value").isNotNull()).distinct()
    return sum_before(values, ["value"], None, "code").withColumn("code", F.col("code").cast("double"))
