"""Exact order statistics without holding a whole column in one buffer.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer, which does not survive a column with billions of distinct
values.  :func:`exact_quantiles` instead brackets each wanted rank with
``percentile_approx`` (a mergeable sketch), checks the bracket with exact
counts, narrows it again over the rows inside while it is still wide, and
finally ships only the distinct values inside the narrow brackets, with their
multiplicities, to the driver.  Every pass is a map-side-combined aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import col

LINEAR = "linear"      # 0-based position (n - 1) p, linear interpolation
PLOTTING = "plotting"  # 1-based position n p + 0.4 + 0.2 p, clamped to [1, n]


def _position(n: int, p: float, method: str) -> float:
    if method == LINEAR:
        return (n - 1) * p
    if method == PLOTTING:
        return min(max(n * p + 0.4 + 0.2 * p, 1.0), float(n)) - 1.0
    raise ValueError(f"unknown position method {method!r}")


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    method: str = LINEAR, accuracy: int = 10_000,
                    max_bracket: int = 50_000) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of the non-NULL values of each column.

    Returns ``{column: [value per prob]}``; a column without values gives NULLs.
    NaN must already be NULL.
    """
    cols = list(cols)
    probs = list(probs)
    if not cols:
        return {}
    names = [f"_q{i}" for i in range(len(cols))]
    data = df.select(*[col(c).cast("double").alias(n) for c, n in zip(cols, names)])
    delta = 3.0 / accuracy
    lo_p = [max(0.0, p - delta) for p in probs]
    hi_p = [min(1.0, p + delta) for p in probs]
    first = data.agg(*(
        [F.count(n).alias(f"n{i}") for i, n in enumerate(names)]
        + [F.percentile_approx(n, F.array(*[F.lit(x) for x in lo_p + hi_p]), accuracy)
           .alias(f"a{i}") for i, n in enumerate(names)]
    )).collect()[0]

    counts = [int(first[f"n{i}"]) for i in range(len(cols))]
    # key -> [column index, lo, hi, wanted low rank, wanted high rank, fraction]
    keys: dict[tuple[int, int], list] = {}
    for i in range(len(cols)):
        n = counts[i]
        if n == 0:
            continue
        approx = first[f"a{i}"]
        for j, p in enumerate(probs):
            pos = _position(n, p, method)
            k_lo, k_hi = math.floor(pos), math.ceil(pos)
            keys[(i, j)] = [i, approx[j], approx[len(probs) + j], k_lo, k_hi, pos - k_lo]

    below_rank: dict[tuple[int, int], int] = {}
    for _ in range(12):
        if not keys:
            break
        stats = data.agg(*[
            e for k, (i, lo, hi, *_r) in keys.items()
            for e in (_count_below(names[i], lo).alias(f"b{k[0]}_{k[1]}"),
                      _count_inside(names[i], lo, hi).alias(f"w{k[0]}_{k[1]}"),
                      F.approx_count_distinct(F.when(_inside(names[i], lo, hi), F.col(names[i])), 0.05)
                      .alias(f"d{k[0]}_{k[1]}"))
        ]).collect()[0]
        changed = False
        wide = []
        for k, entry in keys.items():
            i, lo, hi, k_lo, k_hi, _frac = entry
            below, inside = int(stats[f"b{k[0]}_{k[1]}"]), int(stats[f"w{k[0]}_{k[1]}"])
            if below > k_lo:
                entry[1] = None
                changed = True
            if below + inside < k_hi + 1:
                entry[2] = None
                changed = True
            below_rank[k] = below
            # Only distinct values travel to the driver, so width is measured in them.
            if int(stats[f"d{k[0]}_{k[1]}"]) > max_bracket:
                wide.append((k, below, inside))
        if changed:
            continue
        if not wide:
            break
        # Narrow wide brackets with a sketch over the rows inside them only.
        refine = data.agg(*[
            F.percentile_approx(
                F.when(_inside(names[keys[k][0]], keys[k][1], keys[k][2]), F.col(names[keys[k][0]])),
                F.array(F.lit(max(0.0, (keys[k][3] - below) / max(inside - 1, 1) - delta)),
                        F.lit(min(1.0, (keys[k][4] - below) / max(inside - 1, 1) + delta))),
                accuracy).alias(f"r{k[0]}_{k[1]}")
            for k, below, inside in wide
        ]).collect()[0]
        for k, _b, _w in wide:
            r = refine[f"r{k[0]}_{k[1]}"]
            keys[k][1], keys[k][2] = r[0], r[1]

    result: dict[str, list[float | None]] = {c: [None] * len(probs) for c in cols}
    if not keys:
        return result
    pieces = [
        F.when(_inside(names[i], lo, hi),
               F.struct(F.lit(k[0]).alias("c"), F.lit(k[1]).alias("p"), F.col(names[i]).alias("v")))
        for k, (i, lo, hi, *_r) in keys.items()
    ]
    rows = (data.select(F.explode(F.array(*pieces)).alias("e"))
            .where(F.col("e").isNotNull())
            .groupBy("e.c", "e.p", "e.v").count()
            .collect())
    values: dict[tuple[int, int], list[tuple[float, int]]] = {}
    for r in rows:
        values.setdefault((r["c"], r["p"]), []).append((r["v"], r["count"]))
    for k, (i, _lo, _hi, k_lo, k_hi, frac) in keys.items():
        ordered = sorted(values.get(k, []))
        v_lo = _at_rank(ordered, k_lo - below_rank[k])
        v_hi = _at_rank(ordered, k_hi - below_rank[k])
        result[cols[i]][k[1]] = v_lo + (v_hi - v_lo) * frac
    return result


def _at_rank(ordered: list[tuple[float, int]], rank: int) -> float:
    seen = 0
    for value, count in ordered:
        seen += count
        if rank < seen:
            return value
    raise AssertionError("quantile bracket lost its rank")


def _inside(name: str, lo, hi):
    cond = F.col(name).isNotNull()
    if lo is not None:
        cond = cond & (F.col(name) >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (F.col(name) <= F.lit(float(hi)))
    return cond


def _count_below(name: str, lo):
    if lo is None:
        return F.lit(0).cast("bigint")
    return F.count_if(F.col(name) < F.lit(float(lo)))


def _count_inside(name: str, lo, hi):
    return F.count_if(_inside(name, lo, hi))


def small_distinct_values(df: DataFrame, cols: Sequence[str], limit: int
                          ) -> dict[str, list[float] | None]:
    """Sorted distinct non-NULL values of each column when there are fewer than
    ``limit``; ``None`` for columns with more.  A sketch screens out columns
    that clearly have many values, so only short lists are ever collected."""
    names = [f"_d{i}" for i in range(len(cols))]
    data = df.select(*[col(c).cast("double").alias(n) for c, n in zip(cols, names)])
    approx = data.agg(*[F.approx_count_distinct(n, 0.02).alias(n) for n in names]).collect()[0]
    few = [i for i, n in enumerate(names) if approx[n] < 2 * limit]
    out: dict[str, list[float] | None] = {c: None for c in cols}
    if not few:
        return out
    rows = (data.select(F.explode(F.array(*[
                F.when(F.col(names[i]).isNotNull(),
                       F.struct(F.lit(i).alias("c"), F.col(names[i]).alias("v")))
                for i in few])).alias("e"))
            .where(F.col("e").isNotNull()).select("e.c", "e.v").distinct().collect())
    found: dict[int, list[float]] = {i: [] for i in few}
    for r in rows:
        found[r["c"]].append(r["v"])
    for i, vals in found.items():
        if len(vals) < limit:
            out[cols[i]] = sorted(vals)
    return out
