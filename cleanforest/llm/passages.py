"""Passages that documents repeat from one another, found by recompression.

Words are named by hashes, then rounds of renaming shorten every text: a run of
one symbol becomes a symbol, and so does a pair whose left symbol falls into one
half of the alphabet and whose right symbol falls into the other.  A new name
is a hash of what it stands for, so it means the same in every document and task
without a shared table of names, and equal passages get equal symbols inside.

Only near a passage's edges can its neighbours change the outcome.  Each symbol
therefore carries the stretch of words that settles it.  The highest symbol
settled within a window is the window's anchor: where no other text has the
anchor, no other text has the window, and only the remaining windows are compared
word for word, by their own names.  The symbol left of a whole text names the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .common import fresh, kept_table, with_small_side

WINDOW_WORDS = 50
# Anchors below this round are too common to tell texts apart; the window's own name is used.
LEAST_ROUND = 4
# Up to this round only pairs are renamed after the first: a run is settled by both neighbours.
PAIR_ROUNDS = 12
BATCH_WORDS = 300_000

_A, _B, _C = (np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


class WordNames(dict):
    """Each word's 64-bit name; forgets all when it holds too many words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        name = self[word] = xxhash.xxh3_64_intdigest(word)
        return name


def words_of(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, cut at ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def rename(a: np.ndarray, b: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    """One name for each pair of names."""
    with np.errstate(over="ignore"):  # names wrap around on purpose
        x = a * _A + (b ^ (b >> np.uint64(29))) * _B + _C
        x ^= x >> np.uint64(32)
        x *= _B
        x ^= x >> np.uint64(29)
        x *= _A
    return x ^ (x >> np.uint64(32))


def window_names(words: np.ndarray, width: int, base: int) -> np.ndarray:
    """The name of the ``width`` words from each place on, by doubling lengths."""
    def append(left: np.ndarray, length: int, right: np.ndarray) -> np.ndarray:
        out = np.zeros_like(left)
        out[:max(len(left) - length, 0)] = left[:max(len(left) - length, 0)] * np.uint64(pow(base, length, 1 << 64)) + right[length:]
        return out

    power = rename(words, np.uint64(base))
    whole, covered = np.zeros_like(power), 0
    for bit in range(width.bit_length()):
        if width >> bit & 1:
            whole, covered = (append(whole, covered, power) if covered else power), covered + (1 << bit)
        power = append(power, 1 << bit, power)
    return rename(whole)


class Symbols:
    """Names in order, the text of each, and the words [low, high) that settle it.

    A symbol at a text's edge is never settled: elsewhere the passage may go on.
    """

    def __init__(self, names: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.names, self.text = names, text
        self.low = np.arange(len(names))
        self.high = self.low + 1
        self.before, self.after = starts - 1, ends + 1

    def keep(self, rows: np.ndarray) -> None:
        self.names, self.text, self.low, self.high = (c[rows] for c in (self.names, self.text, self.low, self.high))

    def join_runs(self) -> None:
        """Each run of one symbol becomes one, settled by both neighbours."""
        new = np.append(True, (self.names[1:] != self.names[:-1]) | (self.text[1:] != self.text[:-1]))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(new)) - 1
        low, high, length = self.low, self.high, (last - first + 1).astype(np.uint64)
        self.keep(first)
        self.names = np.where(length > 1, rename(self.names, length), self.names)
        same = self.text[1:] == self.text[:-1]
        self.low = np.where(np.append(False, same), np.append(0, low[last[:-1]]), self.before[self.text])
        self.high = np.where(np.append(same, False), np.append(high[first[1:]], 0), self.after[self.text])

    def join_pairs(self, salt: int) -> None:
        """Neighbours from the left and the right half of the alphabet become one.

        A left symbol is settled by the next one, a right symbol by the one before.
        """
        left = (rename(self.names, np.uint64(salt)) & np.uint64(1)).astype(bool)
        same = self.text[1:] == self.text[:-1]
        joined = np.append(same & left[:-1] & ~left[1:], False)
        self.names = np.where(joined, rename(self.names, np.append(self.names[1:], np.uint64(0))), self.names)
        self.low = np.where(left, self.low, np.where(np.append(False, same), np.append(0, self.low[:-1]), self.before[self.text]))
        self.high = np.where(left, np.where(np.append(same, False), np.append(self.high[1:], 0), self.after[self.text]), self.high)
        # A joined pair ends where its right symbol does; that one's own end was left as it was.
        self.keep(~np.append(False, joined[:-1]))


def recompress(words: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The name of each text, the places where windows start, and the windows' anchors."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    text = np.repeat(np.arange(len(lengths)), lengths)
    symbols = Symbols(words, text, starts, ends)
    places = np.flatnonzero(np.arange(len(words)) + width <= ends[text])
    anchors = window_names(words, width, int(_A))[places]
    whole = np.zeros(len(lengths), np.uint64)
    open_ = np.arange(len(places))
    level = 0
    while len(symbols.names):
        level += 1
        if level == 1 or level > PAIR_ROUNDS:
            symbols.join_runs()
        symbols.join_pairs(level)
        if len(open_):
            at = np.searchsorted(symbols.low, places[open_])
            inside = at < len(symbols.low)
            inside[inside] = symbols.high[at[inside]] <= places[open_[inside]] + width
            open_, at = open_[inside], at[inside]
            if level >= LEAST_ROUND:
                anchors[open_] = symbols.names[at]
        apart = symbols.text[1:] != symbols.text[:-1]
        alone = np.append(True, apart) & np.append(apart, True)
        whole[symbols.text[alone]] = symbols.names[alone]
        symbols.keep(~alone)
    return whole, places, anchors


def _batches(texts: pd.Series, names: WordNames) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word names and text lengths of some whole texts at a time, with the first text's place."""
    first, held, size = 0, [], 0
    for place, text in enumerate(texts):
        words = words_of(text)
        held.append(np.fromiter(map(names.__getitem__, words), np.uint64, len(words)))
        size += len(words)
        if size >= BATCH_WORDS or place == len(texts) - 1:
            yield first, np.concatenate(held), np.array([len(h) for h in held])
            first, held, size = place + 1, [], 0


def _signatures(width: int):
    """Per text: the number of words, the text's name, and its windows' distinct anchors."""
    @F.pandas_udf("words int, whole long, anchors array<long>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = WordNames()
        for texts in batches:
            out = []
            for _first, words, lengths in _batches(texts, names):
                whole, places, anchors = recompress(words, lengths, width)
                cuts = np.searchsorted(places, np.cumsum(lengths)[:-1])
                anchors = [np.unique(part) for part in np.split(anchors.view(np.int64), cuts)]
                out.append(pd.DataFrame({"words": lengths, "whole": whole.view(np.int64), "anchors": anchors}))
            yield pd.concat(out) if out else pd.DataFrame({"words": [], "whole": [], "anchors": []})
    return run


def _shared_windows(width: int):
    """Rows (id, body, text, shared anchors) to the windows under those anchors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = WordNames()
        for rows in batches:
            for first, words, lengths in _batches(rows["text"], names):
                _whole, places, anchors = recompress(words, lengths, width)
                starts = np.cumsum(lengths) - lengths
                cuts = np.searchsorted(places, starts[1:])
                part = rows.iloc[first:first + len(lengths)]
                found = np.concatenate([np.isin(own, shared) for own, shared in
                                        zip(np.split(anchors.view(np.int64), cuts), part["shared"])])
                places = places[found]
                text = np.searchsorted(starts, places, side="right") - 1
                yield pd.DataFrame({
                    "id": part["id"].to_numpy()[text], "body": part["body"].to_numpy()[text],
                    "place": (places - starts[text]).astype(np.int32),
                    "name": window_names(words, width, int(_A))[places].view(np.int64),
                    "check": (window_names(words, width, int(_B))[places] >> np.uint64(33)).astype(np.int32)})
    return run


def _spans(width: int):
    """Places of windows to the stretches of words [start, end) that they cover."""
    @F.pandas_udf("array<struct<start:int,end:int>>")
    def run(places: pd.Series) -> pd.Series:
        out = []
        for own in places:
            own = np.sort(own)
            gaps = np.flatnonzero(np.diff(own) > width) + 1
            out.append([{"start": int(part[0]), "end": int(part[-1]) + width} for part in np.split(own, gaps)])
        return pd.Series(out)
    return run


def mark_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "repeats",
                 width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the stretches of words that documents of a smaller id have too.

    Column ``name`` (which must be new) lists word spans [start, end), in order: all words
    under a window of ``width`` words that also stands in a document with a smaller
    id.  It is null where there is none.  Null texts have no words.  Rows without an
    id, and rows that share one, repeat nothing from each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    body = F.hash(text_col)
    rows = docs.select(F.col(id_col).alias("id"), body.alias("body"), F.col(text_col).alias("text"))
    signed = kept_table(rows.where("id is not null").select("id", "body", _signatures(width)("text").alias("s"))
                        .select("id", "body", "s.*"), "text-signatures")
    signed = signed.where(F.col("words") >= width)
    # Equal texts share their last symbol: one of them stands for all.
    firsts = kept_table(signed.groupBy("whole").agg(F.min("id").alias("first")), "text-firsts")
    owned = signed.join(with_small_side(firsts), "whole")
    copies = owned.where("id > first").select("id", "body", F.array(F.struct(
        F.lit(0).alias("start"), F.col("words").alias("end"))).alias("spans"))
    anchors = owned.where("id = first").select("id", F.explode("anchors").alias("anchor"))
    shared = kept_table(anchors.groupBy("anchor").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                        .where("least < most").select("anchor"), "shared-anchors")
    asked = kept_table(anchors.join(with_small_side(shared), "anchor").groupBy("id")
                       .agg(F.collect_set("anchor").alias("shared")), "texts-with-shared-anchors")
    windows = kept_table(rows.join(with_small_side(asked), "id").select("id", "body", "text", "shared")
                         .mapInPandas(_shared_windows(width), "id long, body int, place int, name long, check int"),
                         "shared-windows")
    known = kept_table(windows.groupBy("name", "check").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                       .where("least < most").drop("most"), "repeated-windows")
    passages = (windows.join(with_small_side(known), ["name", "check"]).where("id > least")
                .groupBy("id", "body").agg(F.collect_list("place").alias("places"))
                .select("id", "body", _spans(width)("places").alias("spans")))
    whole = copies.select("id", "body").distinct()
    found = kept_table(copies.dropDuplicates(["id", "body"]).unionByName(
        passages.join(whole, ["id", "body"], "left_anti")), "repeated-passages")
    key, text_key, spans = (fresh(docs, n) for n in ("repeat_id", "repeat_body", "repeat_spans"))
    found = with_small_side(found.toDF(key, text_key, spans))
    return docs.join(found, (F.col(id_col) == F.col(key)) & (body == F.col(text_key)), "left").select(
        *docs.columns, F.col(spans).alias(name))


def _digests():
    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def run(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, repeats):
            words = words_of(text)
            total = len(words)
            for span in reversed(spans if spans is not None else ()):
                del words[span["start"]:span["end"]]
            out.append((total, total - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256"])
    return run


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words are left without passages repeated from earlier
    documents, and a digest of what is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return mark_repeats(docs).select("doc_id", _digests()("text", "repeats").alias("d")).select("doc_id", "d.*")
