"""Documents drawn so that their words are distributed like a target corpus.

Word runs fall into hash buckets.  How much likelier a bucket is in the target
than in the documents is one whole number, and an array of these weighs each
document.  Gumbel noise from the document's id turns the weights into scores whose
highest are a random draw without replacement.  The lowest drawn score is found
by bisection, with exact counts over the stored scores, then ties are cut by id in
the same way; only the drawn rows are sorted, over ranges of the score.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .common import kept_table

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
# Bytes of words once A-Z are lower-cased: digits, small letters and all of non-ASCII text.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
HALVINGS = 4


def text_features(text: str | None, longest: int = 1) -> list[bytes]:
    """The text's runs of 1 to ``longest`` consecutive words, joined by a space."""
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    runs = list(words)
    for length in range(2, longest + 1):
        runs += [b" ".join(words[i:i + length]) for i in range(len(words) - length + 1)]
    return runs


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            seen: Counter = Counter()
            for text in batch["text"]:
                seen.update(text_features(text, longest))
                if len(seen) > 1_000_000:
                    _add(totals, seen)
            _add(totals, seen)
        held = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": held, "features": totals[held]})

    counted = (texts.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, features long")
               .groupBy("bucket").agg(F.sum("features").alias("features")))
    totals = np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row per bucket
        totals[row["bucket"]] = row["features"]
    return totals


def _add(totals: np.ndarray, seen: Counter) -> None:
    """Move the counted features into their buckets."""
    places = np.fromiter((zlib.crc32(f) % len(totals) for f in seen), np.int64, len(seen))
    np.add.at(totals, places, np.fromiter(seen.values(), np.int64, len(seen)))
    seen.clear()


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's smoothed odds, target over documents, rounded down."""
    s, t = documents.astype(float), target.astype(float)
    odds = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def weigh(gains: np.ndarray, longest: int):
    """The number of words and features of a text, and the sum of its features' gains."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def run(texts: pd.Series) -> pd.DataFrame:
        known: dict[bytes, int] = {}
        out = np.zeros((len(texts), 3), np.int64)
        for row, text in enumerate(texts):
            features = text_features(text, longest)
            total = 0
            for feature in features:
                gain = known.get(feature)
                if gain is None:
                    gain = known[feature] = int(gains[zlib.crc32(feature) % len(gains)])
                total += gain
            if len(known) > 1_000_000:
                known.clear()
            # A text of n words has n, n - 1, ... runs of 1, 2, ... words.
            words = len(features) if longest == 1 else len(text_features(text))
            out[row] = words, len(features), total
        return pd.DataFrame(out, columns=["n_words", "n_features", "weight"])
    return run


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a Gumbel draw, rounded down, fixed by the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def smallest(rows: DataFrame, keys: list[str], wanted: int) -> Column:
    """A condition that holds for exactly the ``wanted`` first rows in order of ``keys``.

    The keys are whole numbers and together unique.  Each key's cut-off value is
    bisected with counts; every job settles four halvings at once.
    """
    chosen, tied = F.lit(False), F.lit(True)
    for key in keys:
        if wanted <= 0:
            break
        ends = rows.where(tied).agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
        if ends["low"] is None:
            break
        low, high = int(ends["low"]), int(ends["high"])
        while low < high:  # the cut-off is the least value with enough rows up to it
            parts = 1 << HALVINGS
            steps = sorted({low + (high - low) * k // parts for k in range(parts)})
            counts = rows.where(tied).agg(*[F.count_if(F.col(key) <= s).alias(f"c{i}") for i, s in enumerate(steps)]).first()
            enough = [s for i, s in enumerate(steps) if counts[i] >= wanted]
            short = [s for i, s in enumerate(steps) if counts[i] < wanted]
            low, high = (max(short) + 1 if short else low), (min(enough) if enough else high)
        split = rows.where(tied).agg(F.count_if(F.col(key) < low).alias("below"), F.count_if(F.col(key) == low).alias("equal")).first()
        chosen, tied = chosen | (tied & (F.col(key) < low)), tied & (F.col(key) == low)
        wanted -= split["below"]
        if split["equal"] <= wanted:
            break
    return chosen | tied if wanted > 0 else chosen


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             longest: int = 1, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Columns (id, n_features, weight, score, rank) for every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn and
    ranked from 1, highest score first, ties to the smaller id and then to the
    earlier row; all others have no rank.  Null and empty texts weigh 0.  Whole-number
    ids, which may be null (these come last among ties) or repeat.
    """
    spark = docs.sparkSession
    ship_package(spark)
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest),
                         bucket_counts(target, target_text_col, buckets, longest))
    weighed = docs.select(F.col(id_col).alias("id"), weigh(gains, longest)(text_col).alias("w"))
    scored = kept_table(
        weighed.select("id", "w.*", (F.col("w.weight") + gumbel_noise(F.col("id"), seed)).alias("score"))
        .withColumns({"fall": -F.col("score"), "tie": F.coalesce("id", F.lit((1 << 63) - 1)),
                      "row": F.monotonically_increasing_id()}), "resampling-scores")
    able = scored.where(F.col("n_words") >= least_words)
    order = ["fall", "tie", "row"]
    drawn = smallest(able, order, percent * able.count() // 100) & (F.col("n_words") >= least_words)
    # Sorted ranges: a row's number within its range, after the rows of all earlier ranges.
    ranges = kept_table(scored.where(drawn).repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("place", F.monotonically_increasing_id()), "resampling-drawn")
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    before, offset = 0, F.lit(0).cast("long")
    sizes = ranges.groupBy(part.alias("part")).count().orderBy("part").collect()  # one row per range
    offsets = {}
    for row in sizes:
        offsets[row["part"]], before = before, before + row["count"]
    if offsets:
        offset = F.element_at(F.create_map(*[F.lit(int(n)) for pair in offsets.items() for n in pair]), part)
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return (ranges.select(*columns, (offset + within + 1).cast("long").alias("rank"))
            .unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))))


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to read like the benchmark's texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
