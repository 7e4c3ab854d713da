"""Nearest vectors with balanced posting lists.

Centroids learned from a bounded sample head the lists.  A vector near a border
is filed in several lists; a graph over the centroids, small enough to sit in
memory, finds them.  A query visits every list whose centroid is at most a ratio
farther than the nearest one, and the ratio is set on the sample so that few
neighbours are missed: clustered data need few lists, scattered data many.  Where
the nearest lists hold too few vectors, the ratio counts from the list that
completes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from ..sources.tables import read_table

SAMPLE_ROWS = 10_000
LIST_ROWS = 500
MOST_LISTS = 4096
COPIES = 2
BORDER = 1.1
LINKS = 16
TARGET_RECALL = 0.98
CELL_ROWS = 20_000


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of ``a`` and ``b``."""
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def balanced_centroids(x: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """k-means whose clusters pay for being larger than the mean."""
    centroids = x[np.linspace(0, len(x) - 1, lists).astype(int)].copy()
    price = np.zeros(lists)
    for _ in range(rounds):
        d = distances(x, centroids) ** 2
        own = (d + price).argmin(1)
        sizes = np.bincount(own, minlength=lists)
        price += 0.05 * d.mean() * (sizes * lists / len(x) - 1).clip(-1, 1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


@dataclass
class CentroidGraph:
    """Centroids, each linked with its nearest ones, and how far queries look.

    ``sizes`` counts every vector once, in its nearest list; a query looks as far
    as it takes to meet ``least`` of them.
    """

    centroids: np.ndarray
    links: np.ndarray
    ratio: float = 1.2
    sizes: np.ndarray | None = None
    least: int = 0

    def search(self, x: np.ndarray, ratio: float) -> np.ndarray:
        """Distances to the centroids found, others infinite.

        Best first from spread entry points: a row goes on while its nearest
        unopened centroid is within ``ratio`` of the nearest one found.
        """
        n, lists = len(x), len(self.centroids)
        entries = np.unique(np.linspace(0, lists - 1, min(lists, 32)).astype(int))
        found = np.full((n, lists), np.inf)
        found[:, entries] = distances(x, self.centroids[entries])
        waiting = found.copy()
        rows = np.arange(n)
        while len(rows):
            nodes = waiting[rows].argmin(1)
            go = waiting[rows, nodes] <= ratio * found[rows].min(1)
            rows, nodes = rows[go], nodes[go]
            waiting[rows, nodes] = np.inf
            near = self.links[nodes]
            fresh = np.isinf(found[rows[:, None], near])
            gap = np.linalg.norm(x[rows, None] - self.centroids[near], axis=2)
            at = np.broadcast_to(rows[:, None], near.shape)[fresh]
            found[at, near[fresh]] = waiting[at, near[fresh]] = gap[fresh]
        return found

    def file(self, x: np.ndarray) -> list[np.ndarray]:
        """The lists that keep each vector: the nearest, and close ones for a border vector."""
        found = self.search(x, BORDER)
        near = np.argsort(found, axis=1, kind="stable")[:, :COPIES]
        gaps = np.take_along_axis(found, near, 1)
        return [n[g <= BORDER * g[0] + 1e-12] for n, g in zip(near, gaps)]

    def visit(self, x: np.ndarray) -> list[np.ndarray]:
        """The lists that each query searches."""
        found = self.search(x, self.ratio)
        reach = found.min(1)
        if self.sizes is not None:
            short = np.flatnonzero(self.sizes[found.argmin(1)] < self.least)
            found[short] = distances(x[short], self.centroids)
            order = np.argsort(found[short], axis=1, kind="stable")
            last = (np.cumsum(self.sizes[order], axis=1) < self.least).sum(1).clip(max=len(self.sizes) - 1)
            reach[short] = found[short, order[np.arange(len(short)), last]]
        return [np.flatnonzero(row <= self.ratio * far + 1e-12) for row, far in zip(found, reach)]


def fit_graph(sample: np.ndarray, lists: int, k: int) -> CentroidGraph:
    """Centroids, their graph, and the smallest ratio that finds nearly all of the
    ``k`` nearest neighbours within the sample."""
    centroids = balanced_centroids(sample, lists)
    order = np.argsort(distances(centroids, centroids), axis=1, kind="stable")
    graph = CentroidGraph(centroids, order[:, :LINKS + 1])
    queries = np.linspace(0, len(sample) - 1, min(len(sample), 200)).astype(int)
    true = np.argsort(distances(sample[queries], sample), axis=1, kind="stable")[:, :k + 1]
    filed = np.zeros((len(sample), lists), bool)
    for row, kept in enumerate(graph.file(sample)):
        filed[row, kept] = True
    for graph.ratio in (1.02, 1.05, 1.1, 1.15, 1.2, 1.3, 1.5, 2.0, 4.0):
        visited = np.zeros((len(queries), lists), bool)
        for row, kept in enumerate(graph.visit(sample[queries])):
            visited[row, kept] = True
        if np.mean([(filed[t] & v).any(1).mean() for t, v in zip(true, visited)]) >= TARGET_RECALL:
            break
    return graph


def usable(vector: Column) -> Column:
    """Not null, not zero, and every component finite."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                      & F.exists(vector, lambda v: v != 0), F.lit(False))


def _search_cell(k: int):
    """One list against the queries that visit it: the best ``k`` ids of each query."""
    def run(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(asked):
            return pd.DataFrame({"query": [], "id": [], "score": []})
        x = np.stack(held["vector"]).astype(float)
        ids = held["ids"].tolist()
        out = []
        for start in range(0, len(asked), 256):
            part = asked.iloc[start:start + 256]
            q = np.stack(part["vector"]).astype(float)
            rough = distances(q, x)
            keep = min(k, len(x))
            limit = np.partition(rough, keep - 1, axis=1)[:, keep - 1] + 1e-6
            for name, row, vector, most in zip(part["query"], rough, q, limit):
                near = np.flatnonzero(row <= most)
                exact = np.sqrt(((x[near] - vector) ** 2).sum(1))
                best = sorted((d, i) for d, n in zip(exact, near) for i in ids[n])[:k]
                out += [(name, i, d) for d, i in best]
        return pd.DataFrame(out, columns=["query", "id", "score"])
    return run


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = 10, list_rows: int = LIST_ROWS) -> DataFrame:
    """Columns (query_id, rank, id, score): the ``k`` nearest other vectors found.

    Scores are Euclidean distances in double precision; ties go to the smaller
    id.  Vectors that are null, zero, of an unusual length or hold a null or
    non-finite component take no part, and rows that repeat an id and vector
    count once.  Equal vectors are searched as one that carries its ``k + 1``
    smallest ids, which is all that any answer can use.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asked"))
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull())
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = "query_id long, rank int, id long, score double"
    if width is None:
        return spark.createDataFrame([], result).withColumnRenamed("id", id_col)
    rows = rows.where(F.size("vector") == width["width"]).distinct()
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kinds = cut_lineage(rows.withColumn("rank", rank).where(F.col("rank") <= k + 1)
                        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                        .withColumn("kind", F.xxhash64("vector")))
    count = kinds.count()
    sample = np.stack(kinds.select("kind", "vector").orderBy("kind").limit(SAMPLE_ROWS).toPandas()["vector"]).astype(float)
    lists = int(np.clip(round(count / list_rows), 1, min(MOST_LISTS, len(sample))))
    graph = fit_graph(sample, lists, k)

    def assign(graph: CentroidGraph, method: str):
        shared = spark.sparkContext.broadcast(graph)

        @F.pandas_udf("array<int>")
        def run(batch: pd.Series) -> pd.Series:
            out = []
            for start in range(0, len(batch), 1000):
                out += getattr(shared.value, method)(np.stack(batch.iloc[start:start + 1000]).astype(float))
            return pd.Series(out)
        return run

    queries = rows.where("asked").select("id", "vector", F.xxhash64("vector").alias("query"))
    filed = cut_lineage(kinds.select("ids", "vector", "kind", F.posexplode(assign(graph, "file")("vector")).alias("place", "list")))
    sizes = np.zeros(lists, np.int64)
    for row in filed.where("place = 0").groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    graph = replace(graph, sizes=sizes, least=k + 1)
    visits = cut_lineage(queries.groupBy("query").agg(F.first("vector").alias("vector"))
                         .select("query", "vector", F.explode(assign(graph, "visit")("vector")).alias("list")))
    # Long lists and much-visited ones are dealt over a grid of cells; one row per list.
    grid = (filed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("across"))
            .join(visits.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("down")), "list"))
    grid = F.broadcast(cut_lineage(grid))
    held = (filed.join(grid, "list").withColumn("x", F.pmod("kind", "across").cast("int"))
            .withColumn("y", F.explode(F.sequence(F.lit(0), F.col("down") - 1))).select("list", "x", "y", "ids", "vector"))
    asked = (visits.join(grid, "list").withColumn("y", F.pmod("query", "down").cast("int"))
             .withColumn("x", F.explode(F.sequence(F.lit(0), F.col("across") - 1))).select("list", "x", "y", "query", "vector"))
    found = (held.groupBy("list", "x", "y").cogroup(asked.groupBy("list", "x", "y"))
             .applyInPandas(_search_cell(k + 1), "query long, id long, score double")
             .groupBy("query", "id").agg(F.min("score").alias("score")))
    # Each distinct query vector keeps its best k + 1, then every query drops itself.
    best = Window.partitionBy("query").orderBy("score", "id")
    short = (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
             .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("near")))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, k)
    return (queries.select(F.col("id").alias("query_id"), "query").join(short, "query")
            .select("query_id", F.posexplode(others).alias("place", "found"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("found.id").alias(id_col), F.col("found.score").alias("score")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    rows = read_table(spark, folder, "embeddings")
    return nearest(rows, F.col("vec_id") % 100 == 0)
