"""Random forests for many models at once: each job grows blocks of trees of every
model that waits, instead of one model after another.

Rows of all models come in one table.  A task holds one model's rows and grows a
block of its trees level by level, all nodes of a level together.  Blocks return
only what is asked for (feature importances, or votes on the held-out rows), which
Spark then sums, so no forest is ever gathered.  The number of trees in a block
follows the number of rows, which bounds a task's memory.

Splits see the order of numbers only.  Text is one-hot encoded without writing the
columns out: a split asks for one value of a column, and every value counts as a
feature of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

MAX_BINS = 64
BLOCK_ROWS = 1_000_000
# Above this many features, candidates are drawn one by one, so their number varies a little.
EXACT_DRAW = 1000


@dataclass(frozen=True)
class ForestSpec:
    """How one model's forest is grown; 0 classes stand for as many as its labels show."""

    classes: int = 0
    one_hot: bool = True
    variance_threshold: float = 0.0
    trees: int = 300
    max_depth: int = 8
    seed: int = 42
    removed: frozenset = field(default_factory=frozenset)


class Encoded:
    """Rows as whole-number codes, fitted on the training rows.

    Numbers (and ordinal text) become bins in their order, one-hot text the place
    of its value.  Missing numbers take the training mean, missing text the most
    frequent training value, ties to the smaller.  ``first`` is the number of a
    column's first feature, ``values`` has each feature's text value, if it asks for one.
    """

    def __init__(self, numeric: np.ndarray, text: np.ndarray, train: np.ndarray, spec: ForestSpec):
        columns, self.onehot, self.sizes, variances, self.values, self.cuts = [], [], [], [], [], []
        for x in numeric.T:
            fit = x[train]
            known = fit[~np.isnan(fit)]
            x = np.where(np.isnan(x), known.mean() if len(known) else 0.0, x)
            values = np.unique(x[train])
            cuts = values[:-1] if len(values) <= MAX_BINS else np.unique(
                np.quantile(x[train], np.arange(1, MAX_BINS) / MAX_BINS, method="lower"))
            self.cuts.append(cuts)
            self.values.append(None)
            columns.append(np.searchsorted(cuts, x))  # bin b holds values up to cut b
            self._add(False, len(cuts) + 1)
            # Numbers are standardised before features are judged: the variance is 1, or 0 if constant.
            variances.append([float(len(values) > 1)])
        for x in text.T:
            missing = pd.isna(x)
            if missing.any():
                found, often = np.unique(x[train & ~missing].astype(str), return_counts=True)
                x = np.where(missing, found[often.argmax()] if len(found) else "", x)
            known, codes = np.unique(x[train].astype(str), return_inverse=True)
            place = np.searchsorted(known, x.astype(str)).clip(max=len(known) - 1)
            place = np.where(known[place] == x.astype(str), place, -1)
            if spec.one_hot:
                share = np.bincount(codes, minlength=len(known)) / max(len(codes), 1)
                columns.append(place)
                self._add(True, len(known))
                self.values += known.tolist()
                variances.append(share * (1 - share))
            else:
                cuts = np.unique(np.quantile(codes, np.arange(1, MAX_BINS) / MAX_BINS, method="lower")) \
                    if len(known) > MAX_BINS else np.arange(len(known) - 1)
                columns.append(np.searchsorted(cuts, place))
                self._add(False, len(cuts) + 1)
                self.values.append(None)
                variances.append([codes.var()])
        self.codes = np.stack(columns, axis=1) if columns else np.zeros((len(train), 0), int)
        widths = [s if hot else 1 for hot, s in zip(self.onehot, self.sizes)]
        self.first = np.concatenate([[0], np.cumsum(widths)]).astype(int)
        variance = np.concatenate(variances) if variances else np.zeros(0)
        self.allowed = variance > spec.variance_threshold if spec.variance_threshold > 0 else np.ones(len(variance), bool)
        self.allowed[[f for f in spec.removed if f < len(self.allowed)]] = False

    def _add(self, hot: bool, size: int) -> None:
        self.onehot.append(hot)
        self.sizes.append(size)


@dataclass
class Trees:
    """A block of trees: node n sends a row left if its code in ``column[n]`` is at most
    ``code[n]``, or equals it for one-hot columns.  Leaves have no column (-1)."""

    column: np.ndarray
    code: np.ndarray
    left: np.ndarray
    share: np.ndarray
    importance: np.ndarray

    def leaves(self, codes: np.ndarray, onehot: np.ndarray, tree: int) -> np.ndarray:
        """The leaf of ``tree`` that each row ends in; a right child follows its left one."""
        node = np.full(len(codes), tree)
        rows = np.arange(len(codes))
        while len(rows):
            at = node[rows]
            rows = rows[self.column[at] >= 0]
            at = node[rows]
            value, split = codes[rows, self.column[at]], self.code[at]
            node[rows] = self.left[at] + ~np.where(onehot[self.column[at]], value == split, value <= split)
        return node


    def dependence(self, codes: np.ndarray, onehot: np.ndarray, column: int, bins: int, trees: int) -> np.ndarray:
        """Class shares summed over rows and trees with ``column`` set to each of its bins.

        Rows walk down with the column left open: where it is split on, they go both
        ways.  A leaf then counts for the bins that its path allows.
        """
        low, high = np.zeros(len(self.column), int), np.full(len(self.column), bins)
        at = np.arange(trees)
        while len(at := at[self.column[at] >= 0]):
            left, own, cut = self.left[at], self.column[at] == column, self.code[at] + 1
            low[left], high[left] = low[at], np.where(own, np.minimum(high[at], cut), high[at])
            low[left + 1], high[left + 1] = np.where(own, np.maximum(low[at], cut), low[at]), high[at]
            at = np.concatenate([left, left + 1])
        node, row = np.repeat(np.arange(trees), len(codes)), np.tile(np.arange(len(codes)), trees)
        reached = np.zeros(len(self.column))
        while len(node):
            asked = self.column[node]
            reached += np.bincount(node[asked < 0], minlength=len(reached))
            node, row, asked = node[asked >= 0], row[asked >= 0], asked[asked >= 0]
            value, cut = codes[row, asked], self.code[node]
            right = ~np.where(onehot[asked], value == cut, value <= cut)
            both = asked == column
            node = np.concatenate([self.left[node] + np.where(both, 0, right), self.left[node[both]] + 1])
            row = np.concatenate([row, row[both]])
        change = np.zeros((bins + 1, self.share.shape[1]))
        leaves = np.flatnonzero(reached)
        np.add.at(change, low[leaves], reached[leaves, None] * self.share[leaves])
        np.subtract.at(change, high[leaves], reached[leaves, None] * self.share[leaves])
        return change.cumsum(0)[:bins]


def _gini(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Sum of squared class counts over their total: the higher, the purer."""
    return (counts * counts).sum(-1) / np.maximum(total, 1e-9)


def grow(data: Encoded, rows: np.ndarray, labels: np.ndarray, spec: ForestSpec, trees: Sequence[int]) -> Trees:
    """Grow the numbered trees on bootstrap samples of ``rows``, every level in one go."""
    n, width = len(rows), int(data.first[-1])
    draws = [np.bincount(np.random.default_rng((spec.seed, t)).integers(0, n, n), minlength=n) for t in trees]
    at = np.concatenate([np.flatnonzero(d) for d in draws])
    weight = np.concatenate([d[d > 0] for d in draws]).astype(float)
    node = np.repeat(np.arange(len(trees)), [int((d > 0).sum()) for d in draws])
    columns, own_label = [np.ascontiguousarray(c) for c in data.codes[rows].T], labels[rows]
    rng = np.random.default_rng((spec.seed, 1 << 20, trees[0]))
    wanted = max(1, int(np.sqrt(data.allowed.sum())))
    parts = {"column": [], "code": [], "left": [], "share": []}
    importance, made, count = np.zeros(width), len(trees), len(trees)
    for depth in range(spec.max_depth + 1):
        label = own_label[at]
        totals = np.bincount(node * spec.classes + label, weight, count * spec.classes).reshape(count, -1)
        size = totals.sum(1)
        best, column, code = np.full(count, 1e-9), np.full(count, -1), np.zeros(count, int)
        if depth < spec.max_depth and data.allowed.any():
            base = _gini(totals, size)
            open_ = base < size - 1e-9
            drawn = _draw(rng, count, data.allowed, wanted)
            for c, (hot, bins) in enumerate(zip(data.onehot, data.sizes)):
                first = data.first[c]
                if hot:
                    asked = np.flatnonzero(open_[node])
                    value = columns[c][at[asked]]
                    asked, value = asked[value >= 0], value[value >= 0]
                    asked = asked[drawn(node[asked], first + value)]
                else:
                    asked = np.flatnonzero((drawn(np.arange(count), first) & open_)[node])
                if not len(asked):
                    continue
                cell, place = _cells(node[asked] * bins + columns[c][at[asked]], count * bins)
                owner, value = cell // bins, cell % bins
                begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                span = np.diff(np.append(begin, len(owner)))
                part = np.bincount(place * spec.classes + label[asked], weight[asked], len(owner) * spec.classes)
                part = part.reshape(len(owner), -1)
                if not hot:  # rows up to each value
                    upto = part.cumsum(0)
                    part = upto - np.repeat(upto[begin] - part[begin], span, axis=0)
                inside = part.sum(1)
                gain = _gini(part, inside) + _gini(totals[owner] - part, size[owner] - inside) - base[owner]
                gain[(inside < .5) | (inside > size[owner] - .5)] = 0
                most = np.flatnonzero(gain == np.repeat(np.maximum.reduceat(gain, begin), span))
                top = most[np.append(True, owner[most][1:] != owner[most][:-1])]
                better = top[gain[top] > best[owner[top]]]
                best[owner[better]], column[owner[better]], code[owner[better]] = gain[better], c, value[better]
        split = np.flatnonzero(column >= 0)
        hot = np.asarray(data.onehot, bool)
        np.add.at(importance, data.first[column[split]] + np.where(hot[column[split]], code[split], 0), best[split] / n)
        left = np.full(count, -1)
        left[split] = made + 2 * np.arange(len(split))
        for name, values in (("column", column), ("code", code), ("left", left), ("share", totals / np.maximum(size, 1e-9)[:, None])):
            parts[name].append(values)
        if not len(split):
            break
        going = np.flatnonzero(column[node] >= 0)
        node, at, weight = node[going], at[going], weight[going]
        own = column[node]
        right = np.zeros(len(node), bool)
        for c in np.unique(column[split]):
            here = np.flatnonzero(own == c)
            value, cut = columns[c][at[here]], code[node[here]]
            right[here] = value != cut if data.onehot[c] else value > cut
        node = left[node] - made + right
        made, count = made + 2 * len(split), 2 * len(split)
    return Trees(*(np.concatenate(parts[k]) for k in ("column", "code", "left", "share")), importance)


def _cells(keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, in order, and each key's place among them."""
    if most > 8 * len(keys) + 1_000_000:
        return np.unique(keys, return_inverse=True)
    seen = np.zeros(most, bool)
    seen[keys] = True
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[keys]


def _draw(rng: np.random.Generator, nodes: int, allowed: np.ndarray, wanted: int) -> Callable:
    """Which features a node may split on: a function of nodes and features."""
    if len(allowed) <= EXACT_DRAW:
        draw = rng.random((nodes, len(allowed)), dtype=np.float32)
        draw[:, ~allowed] = 2
        chosen = draw <= np.partition(draw, wanted - 1, axis=1)[:, wanted - 1:wanted]
        return lambda node, feature: chosen[node, feature]
    salt, limit = rng.integers(1 << 62, dtype=np.uint64), np.uint64(wanted / allowed.sum() * (1 << 32))

    def drawn(node: np.ndarray, feature: np.ndarray | int) -> np.ndarray:
        x = np.asarray(node, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(feature, np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        x = (x ^ salt ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return allowed[feature] & (x >> np.uint64(32) < limit)
    return drawn


def tree_blocks(rows_per_model: Column, trees: int) -> Column:
    """In how many tasks a model's trees are grown."""
    return F.least(F.lit(trees), F.greatest(F.lit(4), F.ceil(rows_per_model * trees / BLOCK_ROWS))).cast("int")


def _blocks(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).groupBy("model", "block")


def _unpack(frame: pd.DataFrame, spec: ForestSpec
            ) -> tuple[ForestSpec, pd.DataFrame, Encoded, np.ndarray, np.ndarray, list[int]]:
    """A block's rows in the order of their keys, encoded, and the numbers of its trees."""
    spec = replace(spec, classes=spec.classes or int(frame["label"].max()) + 1)
    frame = frame.sort_values("key", ignore_index=True)
    held = frame["is_test"].to_numpy(bool)
    numeric = np.stack(frame["numeric"]).astype(float)
    text = np.stack([np.asarray(t, object) for t in frame["text"]]).reshape(len(frame), -1)
    data = Encoded(numeric.reshape(len(frame), -1), text, ~held, spec)
    own = range(int(frame["block"][0]), spec.trees, int(frame["blocks"][0]))
    return spec, frame, data, np.flatnonzero(~held), frame["label"].to_numpy(int), list(own)


def _portions(trees: list[int], rows: int) -> list[list[int]]:
    step = max(1, BLOCK_ROWS // max(rows, 1))
    return [trees[i:i + step] for i in range(0, len(trees), step)]


def importances(rows: DataFrame, spec_of: Callable[[int], ForestSpec]) -> DataFrame:
    """Columns (model, feature, column, value, importance): impurity decrease of every
    feature that is still in use, summed over all trees of each model.

    ``column`` counts the numeric columns, then the text columns, from 0; ``value`` is
    the text that a one-hot feature asks for.
    """
    ship_package(rows.sparkSession)

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        spec, frame, data, train, labels, own = _unpack(frame, spec_of(int(frame["model"][0])))
        total = sum(grow(data, train, labels, spec, part).importance for part in _portions(own, len(train)))
        used = np.flatnonzero(data.allowed)
        return pd.DataFrame({"model": frame["model"][0], "feature": used, "column": np.searchsorted(data.first, used, "right") - 1,
                             "value": [data.values[f] for f in used], "importance": (total + np.zeros(len(data.allowed)))[used]})

    return (_blocks(rows).applyInPandas(run, "model long, feature int, column int, value string, importance double")
            .groupBy("model", "feature", "column", "value").agg(F.sum("importance").alias("importance")))


def predictions(rows: DataFrame, spec_of: Callable[[int], ForestSpec]) -> DataFrame:
    """Columns (model, key, label, prediction, shares) for the held-out rows: the
    likeliest class, ties to the first, and the mean class shares over all trees."""
    ship_package(rows.sparkSession)

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        spec, frame, data, train, labels, own = _unpack(frame, spec_of(int(frame["model"][0])))
        test = frame.index[frame["is_test"]]
        codes, hot, votes = data.codes[test], np.asarray(data.onehot, bool), np.zeros((len(test), spec.classes))
        for part in _portions(own, len(train)):
            grown = grow(data, train, labels, spec, part)
            for tree in range(len(part)):
                votes += grown.share[grown.leaves(codes, hot, tree)]
        return pd.DataFrame({"model": frame["model"][0], "key": frame["key"][test], "label": labels[test], "votes": list(votes)})

    summed = (_blocks(rows).applyInPandas(run, "model long, key long, label int, votes array<double>")
              .select("model", "key", "label", F.posexplode("votes").alias("class", "vote"))
              .groupBy("model", "key", "label", "class").agg(F.sum("vote").alias("vote"))
              .groupBy("model", "key", "label").agg(F.sort_array(F.collect_list(F.struct("class", "vote"))).alias("votes")))
    total = F.aggregate("votes", F.lit(0.0), lambda s, v: s + v["vote"])
    most = F.array_max(F.transform("votes", lambda v: v["vote"]))
    return summed.select(
        "model", "key", "label", F.filter("votes", lambda v: v["vote"] == most)[0]["class"].alias("prediction"),
        F.transform("votes", lambda v: v["vote"] / total).alias("shares"))


def grid_values(x: np.ndarray) -> np.ndarray:
    """A feature's distinct values, or 100 even steps between its 5th and 95th percentile."""
    x = np.sort(x[~np.isnan(x)])
    values = np.unique(x)
    if len(values) < 100:
        return values
    places = [min(max(len(x) * p + 0.4 + 0.2 * p, 1), len(x)) for p in (0.05, 0.95)]
    return np.linspace(*np.interp(places, np.arange(1, len(x) + 1), x), 100)


def dependence(rows: DataFrame, spec_of: Callable[[int], ForestSpec]) -> DataFrame:
    """Columns (model, column, point, grid_value, class, average): each class's mean
    probability over the training rows with one number set to each value of its grid.

    ``rows`` also has ``asked``: the places, from 0, of the numeric columns to vary.
    """
    ship_package(rows.sparkSession)
    names = ["model", "column", "point", "grid_value", "class", "total"]

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        spec, frame, data, train, labels, own = _unpack(frame, spec_of(int(frame["model"][0])))
        hot, codes = np.asarray(data.onehot, bool), data.codes[train]
        grids = {int(c): grid_values(np.array([r[c] for r in frame["numeric"]], float)) for c in frame["asked"][0]}
        sums = {c: np.zeros((data.sizes[c], spec.classes)) for c in grids}
        for part in _portions(own, len(train)):
            grown = grow(data, train, labels, spec, part)
            for c in grids:
                sums[c] += grown.dependence(codes, hot, c, data.sizes[c], len(part))
        return pd.DataFrame([(frame["model"][0], c, p + 1, g, k, v / spec.trees / len(train)) for c, grid in grids.items()
                             for p, g in enumerate(grid) for k, v in enumerate(sums[c][np.searchsorted(data.cuts[c], g)])], columns=names)

    return (_blocks(rows).applyInPandas(run, "model long, column int, point int, grid_value double, class int, total double")
            .groupBy(*names[:-1]).agg(F.sum("total").alias("average")))


def eliminate(rows: DataFrame, specs: dict[int, ForestSpec], keep: dict[int, int]) -> dict[int, ForestSpec]:
    """One step of recursive elimination for every model: without its least important
    feature, the earliest among equals.  Models with ``keep`` features left stay as they are."""
    found: dict[int, list[tuple[float, int]]] = {}
    for row in importances(rows, specs.__getitem__).collect():  # one number per model and feature
        found.setdefault(row["model"], []).append((row["importance"], row["feature"]))
    out = dict(specs)
    for model, scores in found.items():
        if len(scores) > keep[model]:
            out[model] = replace(specs[model], removed=specs[model].removed | {min(scores)[1]})
    return out
