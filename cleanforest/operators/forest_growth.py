"""Random forests over tables of any length, grown level by level.

Each level is one pass over the training rows.  A task walks its rows down every
tree, counts classes by node, candidate feature and bin, and sends only these counts;
each tree's sums then decide its splits.  A row's weight in a tree's bootstrap sample
is worked out from the row's number whenever it is needed, so nothing is kept per row
and tree.  Counts are whole numbers: the forest does not depend on how the rows are
dealt to tasks.  The result is an ordinary MLlib forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path, ship_package, stored

PORTION_ROWS = 1 << 16
# Counts that a task holds at a time; more are gathered in further passes.
LARGEST_COUNTS = 16_000_000
_LEAF = 255


@dataclass
class Tree:
    """Rows with at most ``code[n]`` in ``feature[n]`` go from node n to ``left[n]``, others to
    the node after it.  A leaf leads to itself."""

    feature: np.ndarray = field(default_factory=lambda: np.zeros(1, np.intp))
    code: np.ndarray = field(default_factory=lambda: np.full(1, _LEAF, np.uint8))
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, np.intp))
    open: np.ndarray = field(default_factory=lambda: np.zeros(1, np.intp))  # nodes that may be split next
    drawn: np.ndarray | None = None  # candidate features of the open nodes

    def slots(self) -> np.ndarray:
        """Each node's place among the open ones, or -1."""
        out = np.full(len(self.left), -1, np.intp)
        out[self.open] = np.arange(len(self.open))
        return out


def _poisson_table() -> np.ndarray:
    """How often a row is drawn, for each of 65,536 equally likely numbers."""
    share = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    return np.searchsorted(share, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _mixed(rows: np.ndarray, salt: int) -> np.ndarray:
    """64 random-looking bits for every row number."""
    x = rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _portions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, count = [], 0
    for frame in frames:
        held.append(frame)
        count += len(frame)
        if count >= PORTION_ROWS:
            yield pd.concat(held)
            held, count = [], 0
    if count:
        yield pd.concat(held)


def bin_cuts(features: DataFrame, width: int, bins: int) -> list[np.ndarray]:
    """Up to ``bins - 1`` cuts of every feature, midway between neighbouring quantiles."""
    shares = [i / bins for i in range(bins + 1)]
    found = features.agg(F.array(*[F.percentile_approx(F.col("x")[i], shares, 10_000) for i in range(width)])).first()[0]
    steps = [np.unique(np.asarray(q, float)) for q in found]
    return [(s[:-1] + (s[1:] - s[:-1]) / 2)[:bins - 1] for s in steps]


def _binned(train: DataFrame, key_cols: Sequence[str], features: str, label: str, cuts: list[np.ndarray],
            partitions: int) -> DataFrame:
    """Columns (row, label, codes): numbered rows with a byte for each feature's bin."""
    def encode(xs: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in xs:
            values = np.stack(x) if len(x) else np.zeros((0, len(cuts)))
            codes = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, values.T)], axis=1).astype(np.uint8)
            yield pd.Series([r.tobytes() for r in codes], dtype=object)

    encode.__annotations__ = {"xs": Iterator[pd.Series], "return": Iterator[pd.Series]}
    rows = train.select(*key_cols, F.col(label).cast("int").alias("label"),
                        F.pandas_udf(encode, "binary")(vector_to_array(F.col(features))).alias("codes"))
    rows = rows.select(F.xxhash64(*key_cols, "label", "codes").alias("hash"), "label", "codes")
    # Numbered in an order that the data alone decide.
    return stored(rows.repartition(partitions, "hash").sortWithinPartitions("hash", "label", "codes")
                  .select(F.monotonically_increasing_id().alias("row"), "label", "codes"), "forest-rows")


def _best_splits(rows: DataFrame, trees: dict[int, Tree], level: int, bins: int, classes: int, seed: int) -> list:
    """The best split of every open node of ``trees``, with the class counts of the node and its left side."""
    wanted = next(iter(trees.values())).drawn.shape[1]
    often = _poisson_table()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {t: np.zeros(len(tree.open) * wanted * bins * classes) for t, tree in trees.items()}
        slots = {t: tree.slots() for t, tree in trees.items()}
        for frame in _portions(frames):
            n, number = len(frame), frame["row"].to_numpy()
            codes = np.ascontiguousarray(np.frombuffer(b"".join(frame["codes"]), np.uint8).reshape(n, -1).T).ravel()
            labels, bits, mixed = frame["label"].to_numpy(np.intp), None, -1
            for t, tree in trees.items():
                if mixed != t // 4:  # one mixed number serves four trees
                    mixed = t // 4
                    bits = _mixed(number, seed * 1_000_003 + mixed * 0x2545F4914F6CDD1D & (1 << 63) - 1).view(np.uint16).reshape(n, 4)
                weight = often[bits[:, t % 4]]
                at = np.flatnonzero(weight)
                node, first = np.zeros(len(at), np.intp), tree.feature * n
                for _ in range(level):
                    node = tree.left[node] + (codes[first[node] + at] > tree.code[node])
                slot = slots[t][node]
                if level:
                    inside = np.flatnonzero(slot >= 0)
                    slot, at = slot[inside], at[inside]
                own, base = weight[at].astype(float), slot * (wanted * bins * classes) + labels[at]
                for j in range(wanted):
                    value = codes[(tree.drawn[:, j] * n)[slot] + at]
                    sums[t] += np.bincount(base + (value.astype(np.intp) + j * bins) * classes, own, len(sums[t]))
        yield pd.DataFrame({"tree": list(sums), "counts": [s.astype(np.uint32).tobytes() for s in sums.values()]})

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        part = sum(np.frombuffer(c, np.uint32).astype(float) for c in frame["counts"]).reshape(-1, wanted, bins, classes)
        total, under = part[:, 0].sum(1), part.cumsum(2)[:, :, :-1]
        over = total[:, None, None] - under
        size, below, above = total.sum(1), under.sum(3), over.sum(3)
        pure = (under ** 2).sum(3) / np.maximum(below, 1) + (over ** 2).sum(3) / np.maximum(above, 1)
        pure = np.where((below > 0) & (above > 0), pure, 0).reshape(len(part), -1)
        best = pure.argmax(1)
        nodes, size = np.arange(len(part)), np.maximum(size, 1)
        gain = pure[nodes, best] / size - (total ** 2).sum(1) / size ** 2
        return pd.DataFrame({"tree": frame["tree"].iloc[0], "slot": nodes, "draw": best // (bins - 1), "code": best % (bins - 1),
                             "gain": gain, "total": list(total), "under": list(under.reshape(len(part), -1, classes)[nodes, best])})

    return (rows.mapInPandas(count, "tree int, counts binary").groupBy("tree")
            .applyInPandas(choose, "tree int, slot int, draw int, code int, gain double, total array<double>, under array<double>")
            .toPandas().sort_values(["tree", "slot"]).itertuples(index=False))


def _groups(trees: dict[int, Tree], cells: int) -> Iterator[dict[int, Tree]]:
    """Trees whose counts fit in a task together."""
    group, held = {}, 0
    for t, tree in trees.items():
        if group and held + len(tree.open) * cells > LARGEST_COUNTS:
            yield group
            group, held = {}, 0
        group[t] = tree
        held += len(tree.open) * cells
    if group:
        yield group


def _gini(counts: np.ndarray) -> float:
    return 1.0 - float((counts ** 2).sum() / max(counts.sum(), 1) ** 2)


@dataclass
class Binned:
    """Training rows with their features' bins, stored once for any number of forests."""

    rows: DataFrame
    cuts: list[np.ndarray]
    classes: int


def binned_rows(train: DataFrame, key_cols: Sequence[str], estimator: RandomForestClassifier, partitions: int) -> Binned:
    ship_package(train.sparkSession)
    features, label = estimator.getFeaturesCol(), estimator.getLabelCol()
    known = train.select(vector_to_array(F.col(features)).alias("x"), F.col(label).alias("label"))
    shape = known.agg(F.max(F.size("x")).alias("width"), F.max("label").alias("most")).first()
    if not shape["width"]:
        raise ValueError("a forest needs training rows with at least one feature")
    cuts = bin_cuts(known, shape["width"], estimator.getMaxBins())
    return Binned(_binned(train, key_cols, features, label, cuts, partitions), cuts, int(shape["most"]) + 1)


def grow_forest(train: DataFrame, key_cols: Sequence[str], estimator: RandomForestClassifier, partitions: int
                ) -> RandomForestClassificationModel:
    """The forest that ``estimator`` describes (Gini impurity, bootstrap rows, the square
    root of the feature count as candidates), grown on all rows of ``train``."""
    binned = binned_rows(train, key_cols, estimator, partitions)
    trees, counts, gains = _grow(binned, estimator, np.arange(len(binned.cuts)))
    return _as_model(train.sparkSession, estimator, trees, counts, gains, binned.cuts, binned.classes)


def grown_importances(binned: Binned, estimator: RandomForestClassifier, among: Sequence[int]) -> np.ndarray:
    """Impurity importance of every feature in a forest that splits only on ``among``: each
    tree's gains by the rows they concern, as shares, averaged as MLlib does."""
    trees, counts, gains = _grow(binned, estimator, np.asarray(among))
    total = np.zeros(len(binned.cuts))
    for t, tree in trees.items():
        own = np.zeros(len(total))
        for node, gain in gains[t].items():
            own[tree.feature[node]] += gain * counts[t][node].sum()
        total += own / (own.sum() or 1)
    return total / (total.sum() or 1)


def _grow(binned: Binned, estimator: RandomForestClassifier, among: np.ndarray) -> tuple[dict[int, Tree], dict, dict]:
    """Trees that split on the features ``among``, with their nodes' class counts and gains."""
    rows, classes, bins, seed = binned.rows, binned.classes, estimator.getMaxBins(), estimator.getSeed()
    wanted, rng = math.ceil(math.sqrt(len(among))), np.random.default_rng(seed)
    trees = {t: Tree() for t in range(estimator.getNumTrees())}
    counts: dict[int, list[np.ndarray]] = {t: [] for t in trees}
    gains: dict[int, dict[int, float]] = {t: {} for t in trees}
    for level in range(estimator.getMaxDepth()):
        growing = {t: tree for t, tree in trees.items() if len(tree.open)}
        for tree in growing.values():
            tree.drawn = among[rng.random((len(tree.open), len(among))).argpartition(wanted - 1, axis=1)[:, :wanted]]
        for group in _groups(growing, wanted * bins * classes):
            made = {t: [] for t in group}
            for s in _best_splits(rows, group, level, bins, classes, seed):
                if not level:
                    counts[s.tree].append(np.asarray(s.total))
                if s.gain > 1e-12:
                    made[s.tree].append(s)
            for t, splits in made.items():
                _split(trees[t], splits, counts[t], gains[t])
    return trees, counts, gains


def _split(tree: Tree, splits: list, counts: list[np.ndarray], gains: dict[int, float]) -> None:
    """Give the open nodes their children, which are open next unless they are pure."""
    size = len(tree.left)
    more = np.arange(size, size + 2 * len(splits))
    for k, s in enumerate(splits):
        node = tree.open[s.slot]
        tree.feature[node], tree.code[node], tree.left[node] = tree.drawn[s.slot, s.draw], s.code, size + 2 * k
        gains[int(node)] = s.gain
        under = np.asarray(s.under)
        counts += [under, np.asarray(s.total) - under]
    tree.feature = np.append(tree.feature, np.zeros(len(more), np.intp))
    tree.code = np.append(tree.code, np.full(len(more), _LEAF, np.uint8))
    tree.left = np.append(tree.left, more)
    tree.open = np.array([n for n in more if np.count_nonzero(counts[n]) > 1], np.intp)


def _as_model(spark, estimator: RandomForestClassifier, trees: dict[int, Tree], counts: dict, gains: dict,
              cuts: list[np.ndarray], classes: int) -> RandomForestClassificationModel:
    """An MLlib model of these trees: a saved forest of the same shape gets their nodes."""
    blank = spark.createDataFrame([(Vectors.dense([0.0] * len(cuts)), float(c)) for c in range(classes)],
                                  [estimator.getFeaturesCol(), estimator.getLabelCol()]).coalesce(1)
    path = scratch_path(spark, "forest")
    estimator.fit(blank).write().save(path)
    nodes = []
    for t, tree in trees.items():
        for n, own in enumerate(counts[t]):
            inner = n in gains[t]
            feature, left = int(tree.feature[n]), int(tree.left[n])
            split = (feature, [float(cuts[feature][tree.code[n]])], -1) if inner else (-1, [], -1)
            nodes.append((t, (n, float(own.argmax()), _gini(own), own.tolist(), int(own.sum()), gains[t].get(n, -1.0),
                              left if inner else -1, left + 1 if inner else -1, split)))
    schema = spark.read.parquet(f"{path}/data").schema
    spark.createDataFrame(nodes, schema, verifySchema=False).write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestClassificationModel.load(path)
