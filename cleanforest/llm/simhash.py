"""Near-duplicate documents by 64-bit SimHash fingerprints.

Documents become fingerprints of hashed word shingles.  Distinct fingerprints
meet in buckets: the 64 bits are cut into ``radius + 2`` blocks and every pair
of blocks forms a bucket key, so two fingerprints within the radius share at
least one bucket.  Inside a bucket the fingerprints are compared bit-sliced:
plane *b* packs bit *b* of 64 neighbours into one machine word, and a
carry-save counter adds up 64 differences at a time.  Words in which every
neighbour has passed the radius are abandoned early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from ..sources.tables import read_table
from .common import fresh, number_rows

SHINGLE_WORDS = 3
RADIUS = 3
TILE = 2048
HASH_SEED = 42
_ONE = np.uint64(1)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text; 0 for a text without words.

    ASCII letters are lower-cased, words are runs of anything but ASCII white
    space, and a text shorter than one shingle is hashed as a whole.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, last, 65536):
        stop = min(last, start + 65536)
        shingles = map(b" ".join, zip(*(words[start + k:stop + k] for k in range(shingle_words)))
                       ) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view("<i8")[0])


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of linked rows; a group's label is its smallest row."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        if not len(left):
            break
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, up := parent[parent]):
            parent = up
        labels = parent[labels]
    return labels


def group_sorted(buckets: np.ndarray, prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """Group labels of fingerprints linked inside their bucket.

    ``buckets`` numbers each row's bucket, equal values adjacent.  Returns for
    every row the smallest row that it is connected with.
    """
    n = len(prints)
    labels = np.arange(n)
    if n < 2:
        return labels
    bits = np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(n, 8), axis=1,
                         bitorder="little")
    words = -(-n // 64)
    padded = np.zeros((64, words * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    ends = np.searchsorted(buckets, buckets, side="right")
    # Every row is compared with the words that hold the later rows of its bucket.
    first, last = (np.arange(n) + 1) // 64, (ends - 1) // 64
    spans = np.where(ends > np.arange(n) + 1, last - first + 1, 0)
    owners = np.repeat(np.arange(n), spans)
    offsets = np.arange(len(owners)) - np.repeat(np.cumsum(spans) - spans, spans)
    places = first[owners] + offsets
    for start in range(0, len(owners), 1 << 16):
        row, word = owners[start:start + (1 << 16)], places[start:start + (1 << 16)]
        low = np.maximum(row + 1 - word * 64, 0).astype(np.uint64)
        high = np.minimum(ends[row] - word * 64, 64)
        near = (_ALL << low) & (_ALL >> (64 - high).astype(np.uint64))
        counters = [np.zeros(len(row), np.uint64) for _ in range(radius.bit_length())]
        for bit in range(64):
            carry = planes[bit][word] ^ (np.uint64(0) - bits[row, bit].astype(np.uint64))
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            near &= ~(carry | _above(counters, radius))
            if bit % 8 == 7:
                keep = near != 0
                row, word, near = row[keep], word[keep], near[keep]
                counters = [c[keep] for c in counters]
                if not len(row):
                    break
        if len(row):
            hits = np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little")
            at, lane = np.nonzero(hits)
            labels = merge_labels(labels, row[at], word[at] * 64 + lane)
    return labels


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose bit-sliced counter is greater than ``radius``."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], _ALL)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            above, equal = above | (equal & counters[k]), equal & ~counters[k]
    return above


def _link_cells(radius: int):
    """Rows (cell, print), sorted by cell, to the links (print, anchor) found."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def solve() -> pd.DataFrame:
            rows = pd.concat(waiting, ignore_index=True)
            prints = rows["print"].to_numpy(np.int64)
            cells = pd.factorize(pd.MultiIndex.from_frame(rows.drop(columns="print")))[0]
            labels = group_sorted(cells, prints, radius)
            linked = labels != np.arange(len(labels))
            return pd.DataFrame({"a": prints[linked], "b": prints[labels[linked]]}).drop_duplicates()

        for batch in batches:
            if not len(batch):
                continue
            cells = batch.drop(columns="print")
            tail = (cells == cells.iloc[-1]).all(axis=1).to_numpy()
            cut = int(np.argmax(tail))
            if waiting and cut:
                waiting.append(batch.iloc[:cut])
                yield solve()
                waiting = [batch.iloc[cut:]]
            elif waiting and not (waiting[-1].drop(columns="print").iloc[-1] == cells.iloc[0]).all():
                yield solve()
                waiting = [batch]
            else:
                waiting.append(batch)
        if waiting:
            yield solve()
    return run


def link_fingerprints(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has one column of distinct 64-bit fingerprints.  A bucket yields
    a star per connected group rather than all of its pairs.  A bucket of more
    than ``tile`` fingerprints is dealt over one cell for each pair of tiles,
    so no task holds more than two tiles of it.
    """
    ship_package(prints.sparkSession)
    blocks = radius + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << edges[k + 1]) - (1 << edges[k]) for k in range(blocks)]
    keys = [m - (1 << 64) if m >> 63 else m
            for m in (masks[i] | masks[j] for i, j in combinations(range(blocks), 2))]
    value = F.col(prints.columns[0])
    banded = prints.select(value.alias("print"), F.posexplode(
        F.array(*[value.bitwiseAND(F.lit(m)) for m in keys])).alias("band", "key"))
    size = F.count(F.lit(1)).over(Window.partitionBy("band", "key"))
    full = (banded.withColumn("size", size).where("size > 1")
            .withColumn("tiles", F.ceil(F.col("size") / tile).cast("int")))
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    cells = (full.withColumn("own", own).withColumn("other", other)
             .select("band", "key", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "print"))
    return (cells.repartition("band", "key", "low", "high")
            .sortWithinPartitions("band", "key", "low", "high")
            .mapInPandas(_link_cells(radius), "a long, b long").distinct())


def connected_groups(links: DataFrame) -> DataFrame:
    """Rows (node, root): the smallest node that each linked node can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = cut_lineage(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(least).where("a <> b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Columns (id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest id reachable over links of at most
    ``radius`` differing bits.  Null and empty texts have fingerprint 0 and link
    like any other.  Rows with a null id keep their fingerprint and belong to
    the group of their text; the smallest non-null id names it.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    signed = cut_lineage(docs.select(F.col(id_col).alias("id"), prints(text_col).alias("print")))
    first = signed.groupBy("print").agg(F.min("id").alias("first"))
    groups = connected_groups(link_fingerprints(first.select("print"), radius))
    mapped = (first.join(groups, F.col("print") == F.col("node"), "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    smallest = mapped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = mapped.join(smallest, "root").select("print", "component_id")
    return signed.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies: the smallest id of each group stays.

    Of rows that repeat this id one stays, and a row without an id only if its
    whole group has none.
    """
    key = fresh(docs, "row_key")
    rows = number_rows(docs, key)
    name = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(key).alias("row"))
    found = near_duplicates(rows.select(name.alias("name"), F.col(text_col).alias("text")), "name", "text")
    kept = found.where("name.row = component_id.row").select(F.col("name.row").alias(key))
    return rows.join(kept, key, "left_semi").select(docs.columns)
