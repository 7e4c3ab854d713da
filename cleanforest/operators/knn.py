"""Nearest-neighbour imputation (Troyanskaya et al., 2001).

Distance between rows a and b over d features is
``sqrt(d / m * sum((a - b)^2))`` over the m features present in both.  For a
missing cell of column c the donors are the rows with c present; the fill is
the mean of the ``k`` nearest donors' c (ties by smaller key), fewer when
fewer donors exist, and the column mean when no donor shares a feature.

Exact search (:func:`knn_impute`) skips most donors.  They lie in blocks of near
rows that miss the same features, so a block's bounds tell how near its donors can
be at best, whatever features a receiver misses itself.  A receiver first asks the
nearest blocks that hold ``k`` donors, then only blocks that may hold a nearer one
than the k-th found.  A task emits only its local ``k`` best donors per receiver
and column, never the pairs; a final window keeps the global ``k`` best.

:func:`knn_impute_capped` bounds the work: rows are ordered along a seeded
random projection of the standardised features, cut into blocks of about
``max_donors`` rows, and a receiver searches only its own block and the two
neighbouring ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from ..session import ship_package, stored

# Rows that shape the donor blocks, rows of a block in one task, and the most halvings (65,536 cells).
SHAPE_ROWS, TASK_ROWS, MOST_SPLITS = 20_000, 20_000, 16
NEIGHBOUR_SCHEMA = "_rk long, _c int, _dist double, _dk long, _v double"


def _local_neighbours(recv: pd.DataFrame, donors: pd.DataFrame, names: list[str],
                      fill_idx: list[int], k: int) -> pd.DataFrame:
    """Each receiver's ``k`` nearest donors per missing column, within one block pair."""
    empty = pd.DataFrame({"_rk": pd.Series(dtype="int64"), "_c": pd.Series(dtype="int32"),
                          "_dist": pd.Series(dtype="float64"), "_dk": pd.Series(dtype="int64"),
                          "_v": pd.Series(dtype="float64")})
    if recv.empty or donors.empty:
        return empty
    xr = recv[names].to_numpy(dtype=float)
    xd = donors[names].to_numpy(dtype=float)
    rk = recv["_key"].to_numpy(dtype=np.int64)
    dk = donors["_key"].to_numpy(dtype=np.int64)
    d = xr.shape[1]
    present_d = ~np.isnan(xd)
    chunk = max(1, int(4_000_000 // max(1, xd.shape[0] * d)))
    out = []
    for start in range(0, xr.shape[0], chunk):
        a = xr[start:start + chunk]
        diff = a[:, None, :] - xd[None, :, :]
        both = ~np.isnan(diff)
        m = both.sum(axis=2)
        sq = np.where(both, diff * diff, 0.0).sum(axis=2)
        with np.errstate(divide="ignore", invalid="ignore"):
            dist = np.where(m > 0, np.sqrt(d / np.maximum(m, 1) * sq), np.nan)
        for ci in fill_idx:
            need, able = np.flatnonzero(np.isnan(a[:, ci])), np.flatnonzero(present_d[:, ci])
            if not len(need) or not len(able):
                continue
            far = np.where(np.isnan(dist), np.inf, dist)[np.ix_(need, able)]
            most = np.partition(far, k - 1, axis=1)[:, k - 1] if len(able) > k else np.full(len(need), np.inf)
            row, donor = np.nonzero((far <= most[:, None]) & np.isfinite(far))
            order = np.lexsort((dk[able[donor]], far[row, donor], row))
            row, donor = row[order], donor[order]
            # Ties at the last place go to the smaller keys.
            kept = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, donor = row[kept], donor[kept]
            out.append(pd.DataFrame({"_rk": rk[start + need[row]], "_c": ci, "_dist": far[row, donor],
                                     "_dk": dk[able[donor]], "_v": xd[able[donor], ci]}))
    if not out:
        return empty
    res = pd.concat(out, ignore_index=True)
    return res.astype({"_rk": "int64", "_c": "int32", "_dist": "float64", "_dk": "int64",
                       "_v": "float64"})


def _finish(df: DataFrame, key: str, features: Sequence[str], neighbours: DataFrame,
            k: int, donors: DataFrame | None = None) -> DataFrame:
    """Keep the global k best per (receiver, column), average, and fill the
    table; cells without any donor get the donors' column mean."""
    best = (neighbours.withColumn("_r", F.row_number().over(
        Window.partitionBy("_rk", "_c").orderBy("_dist", "_dk")))
        .where(F.col("_r") <= k)
        .groupBy("_rk").agg(*[F.avg(F.when(F.col("_c") == i, F.col("_v"))).alias(f"_f{i}")
                              for i in range(len(features))]))
    fit = donors if donors is not None else df
    means = fit.agg(*[F.avg(col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(features)])
    joined = df.join(best, col(key) == F.col("_rk"), "left")
    mean_row = means.collect()[0]
    fcols = set(features)
    out = []
    for c in df.columns:
        if c in fcols and c != key:
            i = list(features).index(c)
            m = mean_row[f"_m{i}"]
            fill = F.coalesce(F.col(f"_f{i}"), F.lit(m).cast("double"))
            out.append(F.coalesce(col(c).cast("double"), fill).alias(c))
        else:
            out.append(col(c))
    return joined.select(*out)


def _prepare(df: DataFrame, key: str, features: Sequence[str]) -> tuple[DataFrame, list[str]]:
    names = [f"_x{i}" for i in range(len(features))]
    staged = df.select(col(key).cast("long").alias("_key"),
                       *[col(c).cast("double").alias(n) for c, n in zip(features, names)])
    return staged, names


@dataclass
class DonorBlocks:
    """Donors in blocks of near rows that miss the same features, with each block's bounds.

    ``low`` and ``high`` are NaN where the block's donors miss the feature.
    """

    ids: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray

    def least_distances(self, x: np.ndarray) -> np.ndarray:
        """No donor of a block (column) is nearer to a receiver (row) than this."""
        out = np.empty((len(x), len(self.ids)))
        step = max(1, 4_000_000 // max(self.low.size, 1))
        for start in range(0, len(x), step):
            a = x[start:start + step, None, :]
            gap = np.maximum(np.maximum(self.low - a, a - self.high), 0)
            shared = (~np.isnan(gap)).sum(2)
            far = np.sqrt(x.shape[1] / np.maximum(shared, 1) * np.nansum(gap * gap, axis=2))
            out[start:start + step] = np.where(shared > 0, far, np.inf)
        return out

    def nearest(self, x: np.ndarray, fill: Sequence[int], k: int) -> np.ndarray:
        """Which blocks each receiver asks first: for every missing cell the nearest
        ones that together hold ``k`` donors."""
        least = self.least_distances(x)
        chosen = np.zeros(least.shape, bool)
        for c in fill:
            rows = np.flatnonzero(np.isnan(x[:, c]))
            able = np.flatnonzero(~np.isnan(self.low[:, c]))
            if not len(rows) or not len(able):
                continue
            order = np.argsort(least[np.ix_(rows, able)], axis=1, kind="stable")
            before = np.cumsum(self.sizes[able][order], axis=1) - self.sizes[able][order]
            row, place = np.nonzero(before < k)
            chosen[rows[row], able[order[row, place]]] = True
        return chosen & np.isfinite(least)

    def within(self, x: np.ndarray, fill: Sequence[int], limits: np.ndarray) -> np.ndarray:
        """Which blocks may hold a donor at most as far as the receiver's limit for a missing cell."""
        least = self.least_distances(x) * (1 - 1e-9)
        chosen = np.zeros(least.shape, bool)
        for c in fill:
            chosen |= np.isnan(x[:, c])[:, None] & ~np.isnan(self.low[:, c]) & (least <= limits[:, c, None])
        return chosen & np.isfinite(least)


def _cell_tree(sample: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level, each cell's split feature and value: the median of the widest feature."""
    levels, cell = [], np.zeros(len(sample), int)
    for level in range(depth):
        feature, cut = np.zeros(1 << level, int), np.zeros(1 << level)
        for c in range(1 << level):
            own = sample[cell == c]
            if len(own):
                feature[c] = (own.max(0) - own.min(0)).argmax()
                cut[c] = np.median(own[:, feature[c]])
        levels.append((feature, cut))
        cell = cell * 2 + (sample[np.arange(len(sample)), feature[cell]] > cut[cell])
    return levels


def _donor_blocks(donors: DataFrame, names: list[str], count: int, rows_per_block: int) -> tuple[DataFrame, DonorBlocks]:
    """Donors with their block, and the blocks' bounds.

    A bounded sample shapes the blocks; the bounds come from all donors.
    """
    depth = min(max(math.ceil(math.log2(max(count / rows_per_block, 1))), 0), MOST_SPLITS)
    x = donors.select("_key", *names).orderBy(F.xxhash64("_key")).limit(SHAPE_ROWS).toPandas()[names].to_numpy(float)
    with np.errstate(all="ignore"):
        middle = np.array([np.median(c[~np.isnan(c)]) if (~np.isnan(c)).any() else 0.0 for c in x.T])
    levels = _cell_tree(np.where(np.isnan(x), middle, x), depth)

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        rows = np.stack([c.to_numpy(float) for c in columns], axis=1)
        missing = np.isnan(rows)
        rows = np.where(missing, middle, rows)
        cell = np.zeros(len(rows), np.int64)
        for feature, cut in levels:
            cell = cell * 2 + (rows[np.arange(len(rows)), feature[cell]] > cut[cell])
        return pd.Series((missing @ (1 << np.arange(rows.shape[1])) << depth) + cell)

    placed = stored(donors.withColumn("_block", place(*names)), "donor-blocks")
    bounds = placed.groupBy("_block").agg(F.count(F.lit(1)).alias("n"), *[f(n).alias(f"{side}{n}") for n in names
                                          for side, f in (("lo", F.min), ("hi", F.max))]).toPandas()
    side = lambda s: bounds[[f"{s}{n}" for n in names]].to_numpy(float)
    return placed, DonorBlocks(bounds["_block"].to_numpy(), side("lo"), side("hi"), bounds["n"].to_numpy())


def _ask(asked: DataFrame, placed: DataFrame, names: list[str], fill: list[int], k: int) -> DataFrame:
    """Each receiver's ``k`` nearest donors per missing cell within every block it asks.

    Large blocks, and blocks that many ask, are dealt over a grid of tasks.
    """
    tiles = (placed.groupBy("_block").agg(F.ceil(F.count(F.lit(1)) / TASK_ROWS).cast("int").alias("_across"))
             .join(asked.groupBy("_block").agg(F.ceil(F.count(F.lit(1)) / TASK_ROWS).cast("int").alias("_down")), "_block"))
    tiles = F.broadcast(stored(tiles, "donor-tiles"))
    held = (placed.join(tiles, "_block").withColumn("_a", F.pmod(F.xxhash64("_key"), "_across").cast("int"))
            .withColumn("_d", F.explode(F.sequence(F.lit(0), F.col("_down") - 1))))
    asking = (asked.join(tiles, "_block").withColumn("_d", F.pmod(F.xxhash64("_key"), "_down").cast("int"))
              .withColumn("_a", F.explode(F.sequence(F.lit(0), F.col("_across") - 1))))

    def pair(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _local_neighbours(left, right, names, fill, k)

    cell = ["_block", "_a", "_d"]
    return (asking.select(*cell, "_key", *names).groupBy(*cell)
            .cogroup(held.select(*cell, "_key", *names).groupBy(*cell)).applyInPandas(pair, NEIGHBOUR_SCHEMA))


def knn_impute(df: DataFrame, key: str, features: Sequence[str], n_neighbors: int = 5,
               fill: Sequence[str] | None = None, donors: DataFrame | None = None,
               donors_per_block: int = 2_000) -> DataFrame:
    """Exact k-nearest-neighbour imputation of ``fill`` columns (default: all
    ``features``); ``donors`` defaults to ``df`` itself (fitting and filling
    the same rows).  ``key`` must identify a row."""
    spark = df.sparkSession
    ship_package(spark)
    features = list(features)
    fill = list(fill) if fill is not None else features
    fill_idx = [features.index(c) for c in fill]
    donors = donors if donors is not None else df
    staged, names = _prepare(df, key, features)
    dstaged, _ = _prepare(donors, key, features)
    missing = F.lit(False)
    for i in fill_idx:
        missing = missing | F.col(names[i]).isNull()
    recv = stored(staged.where(missing), "receivers")
    dstaged = stored(dstaged, "donors")
    count = dstaged.count()
    if recv.isEmpty() or not count:
        return _finish(df, key, features, spark.createDataFrame([], NEIGHBOUR_SCHEMA), n_neighbors, donors)
    placed, blocks = _donor_blocks(dstaged, names, count, donors_per_block)
    shared = spark.sparkContext.broadcast(blocks)
    k = n_neighbors

    def choose(further: bool):
        @F.pandas_udf("array<long>")
        def run(*columns: pd.Series) -> pd.Series:
            all_columns = [c.to_numpy(float) for c in columns]
            x, found = np.stack(all_columns[:len(names)], axis=1), shared.value
            chosen = found.nearest(x, fill_idx, k)
            if further:
                limits = np.stack(all_columns[len(names):], axis=1)
                chosen = found.within(x, fill_idx, np.where(np.isnan(limits), np.inf, limits)) & ~chosen
            return pd.Series([found.ids[row] for row in chosen])
        return run

    near = stored(_ask(recv.select("*", F.explode(choose(False)(*names)).alias("_block")), placed, names, fill_idx, k),
                  "near-donors")
    # The k-th donor found so far limits how far a receiver still has to look.
    limits = (near.groupBy("_rk", "_c").agg(F.when(F.count(F.lit(1)) >= k, F.try_element_at(
        F.sort_array(F.collect_list("_dist")), F.lit(k))).alias("_far"))
        .groupBy("_rk").agg(*[F.max(F.when(F.col("_c") == i, F.col("_far"))).alias(f"_l{i}") for i in range(len(names))]))
    open_ = recv.join(limits, recv["_key"] == limits["_rk"], "left")
    rest = open_.select("_key", *names, F.explode(choose(True)(*names, *[f"_l{i}" for i in range(len(names))])).alias("_block"))
    return _finish(df, key, features, near.unionByName(_ask(stored(rest, "further-blocks"), placed, names, fill_idx, k)), k, donors)


def knn_impute_capped(df: DataFrame, key: str, features: Sequence[str], n_neighbors: int = 5,
                      max_donors: int = 2_000, seed: int = 42) -> DataFrame:
    """Approximate k-nearest-neighbour imputation with bounded work per row.

    Rows are placed along a seeded random projection of their standardised
    features (missing values at the mean), cut into blocks of about
    ``max_donors`` rows by approximate quantiles, and each receiver searches
    only its own block and the two next to it.
    """
    spark = df.sparkSession
    ship_package(spark)
    features = list(features)
    staged, names = _prepare(df, key, features)
    stats = staged.agg(*[e for n in names for e in (F.avg(n).alias(f"m{n}"),
                                                   F.stddev_pop(n).alias(f"s{n}"))]).collect()[0]
    rng = np.random.default_rng(seed)
    direction = rng.normal(size=len(names))
    proj = F.lit(0.0)
    for w, n in zip(direction, names):
        m, s = stats[f"m{n}"], stats[f"s{n}"]
        if m is None or not s:
            continue
        proj = proj + F.lit(float(w)) * F.coalesce((F.col(n) - F.lit(m)) / F.lit(s), F.lit(0.0))
    placed = stored(staged.select("*", proj.alias("_p")))
    n = placed.count()
    blocks = max(1, math.ceil(n / max_donors))
    if blocks > 1:
        probs = [i / blocks for i in range(1, blocks)]
        cuts = np.unique(placed.agg(F.percentile_approx("_p", F.array(*[F.lit(p) for p in probs]), max(10_000, 10 * blocks))
                                    ).collect()[0][0])

        @F.pandas_udf("int")
        def cuts_below(p: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(cuts, p.to_numpy(float)).astype(np.int32))

        block = cuts_below("_p")
    else:
        block = F.lit(0)
    placed = placed.select("*", block.alias("_blk"))
    missing = F.lit(False)
    for nm in names:
        missing = missing | F.col(nm).isNull()
    recv = placed.where(missing).select(
        "*", F.explode(F.array(F.col("_blk") - 1, F.col("_blk"), F.col("_blk") + 1)).alias("_g"))
    donors = placed.select("*", F.col("_blk").alias("_g"))
    k = n_neighbors
    fill_idx = list(range(len(names)))

    def pair(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _local_neighbours(left, right, names, fill_idx, k)

    neighbours = recv.groupBy("_g").cogroup(donors.groupBy("_g")).applyInPandas(pair, NEIGHBOUR_SCHEMA)
    return _finish(df, key, features, neighbours, k)
