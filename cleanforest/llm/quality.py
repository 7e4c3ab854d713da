"""Quality filtering by weak supervision.

Each rule looks at one trait of a text and votes "junk", "clean" or abstains.
Expectation-maximisation estimates from the votes alone how often every rule
gives each vote to junk and to clean texts; the posterior probability of being
clean then replaces the usual demand that a text passes every rule.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from ..sources.tables import read_table
from .common import fresh

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
RUN_WORDS = 500
ROUNDS = 100
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_upper long, n_letters long, n_marks long, n_run_repeats long, n_run_distinct long")
_DROP_SYMBOLS = str.maketrans("", "", SYMBOLS)


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a ``width``-word window found twice or more."""
    windows = list(zip(*(words[k:] for k in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = np.zeros(len(words) + 1, np.int64)
    again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows)).nonzero()[0]
    np.add.at(covered, again, 1)
    np.add.at(covered, again + width, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text in the order of ``MEASURES``; null counts as empty.

    Any text repeats more of its words the longer it gets.  The last two measures
    therefore look at runs of ``RUN_WORDS`` words, each for itself, and add up
    their repeated and their distinct words.
    """
    text = text or ""
    raw = text.encode()
    words = raw.split()
    seen: set[bytes] = set()
    dup_lines = 0
    for line in raw.split(b"\n"):
        if line in seen:
            dup_lines += 1
        elif line and not line.isspace():
            seen.add(line)
    word_chars = sum(map(len, words)) - (len(raw) - len(text))
    # Vowel signs and other combining marks are part of the letters they follow.
    letters = {c: text.count(c) for c in set(text) if c.isalpha() or unicodedata.category(c) in ("Mn", "Mc")}
    upper = sum(n for c, n in letters.items() if c.isupper())
    repeats = repeated_words(words)
    runs = [words[k:k + RUN_WORDS] for k in range(0, len(words), RUN_WORDS)]
    run_repeats = sum(map(repeated_words, runs)) if repeats and len(runs) > 1 else repeats
    return (len(words), word_chars, len(text) - len(text.translate(_DROP_SYMBOLS)), dup_lines,
            repeats, upper, sum(letters.values()), text.count("!") + text.count("?"),
            run_repeats, sum(len(set(run)) for run in runs))


def rules() -> dict[str, Column]:
    """Rule name -> vote: 1 junk, 0 clean, -1 abstain.

    A detector that finds nothing abstains, since its trait being absent says
    little; only ordinary prose is a reason to vote "clean".
    """
    words, letters = (F.greatest(n, F.lit(1)) for n in ("n_words", "n_letters"))
    symbols, marks = F.col("n_symbols") / words, F.col("n_marks") / words
    repeats, capitals = F.col("n_run_repeats") / words, F.col("n_upper") / letters
    other = 1 - F.col("n_letters") / F.greatest("word_chars", F.lit(1))
    junk = {
        "symbols": symbols >= 0.2,
        "repeats": repeats >= 0.3,
        "lines": F.col("n_dup_lines") * 20 >= words * 0.6,
        "capitals": capitals >= 0.3,
        "shouting": marks >= 0.2,
        "letters": other >= 0.3,
        "vocabulary": (F.col("n_words") >= 100) & (F.col("n_run_distinct") / words < 0.15),
    }
    prose = (symbols < 0.1) & (repeats < 0.2) & (capitals < 0.2) & (marks < 0.1) & (other < 0.2)
    return {name: F.when(found, 1).otherwise(-1) for name, found in junk.items()} | {
        "prose": F.when(prose, 0).otherwise(-1)}


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Posterior probability of being clean for each vote pattern.

    ``votes`` has a row per pattern and a column per rule, ``counts`` how many
    texts show it.  A rule's accuracy is how often its vote, when it gives one,
    meets the truth.  It starts at 0.9, which also counts as ten texts seen.
    Junk and clean have even odds before any vote, so that a rule that votes
    alone is neither believed more nor less with every round.
    """
    side = np.where(votes == 0, 1, np.where(votes == 1, -1, 0))
    accuracy = np.full(votes.shape[1], 0.9)
    clean = np.full(len(votes), 0.5)
    for _ in range(rounds):
        now = 1 / (1 + np.exp(-side @ np.log(accuracy / (1 - accuracy))))
        right = np.where(side > 0, now[:, None], 1 - now[:, None]) * (side != 0)
        seen = counts @ (side != 0)
        accuracy = np.clip((counts @ right + 9) / (seen + 10), 0.01, 0.99)
        if np.abs(now - clean).max() < 1e-6:
            return now
        clean = now
    return clean


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          least_clean: float = 0.5) -> DataFrame:
    """Columns (id, measures, base_failed, clean_probability, kept) for every document.

    Texts under 50 words or mostly made of repeated three-word windows fail
    outright; the others are kept if they are probably clean.  Only counts per
    vote pattern (at most 3 to the number of rules) leave the executors.  Null
    and empty texts have no words and fail.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @F.pandas_udf(MEASURES)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [m.split()[0] for m in MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")

    voted = rules()
    measured = cut_lineage(docs.select(F.col(id_col).alias("id"), run(F.col(text_col)).alias("m"))
                           .select("id", "m.*").withColumn("votes", F.array(*voted.values())))
    patterns = measured.where(F.col("n_words") >= LEAST_WORDS).groupBy("votes").count().toPandas()
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    if len(patterns):
        patterns = patterns.sort_values("votes", key=lambda v: v.map(tuple), ignore_index=True)
        clean = fit_votes(np.array(patterns["votes"].tolist()), patterns["count"].to_numpy(float))
        known = spark.createDataFrame([([int(v) for v in votes], float(p)) for votes, p in
                                       zip(patterns["votes"], clean)], "votes array<int>, clean double")
        measured = measured.join(F.broadcast(known), "votes", "left")
    else:
        measured = measured.withColumn("clean", F.lit(None).cast("double"))
    return measured.select(F.col("id").alias(id_col), *[m.split()[0] for m in MEASURES.split(", ")],
                           failed.alias("base_failed"), F.col("clean").alias("clean_probability"),
                           (~failed & (F.coalesce("clean", F.lit(0.0)) >= least_clean)).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "clean_probability")


def keep_clean(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that the rules keep.

    A verdict depends on the text alone, so rows are matched by a hash of id and
    text; ids may be null or repeated.
    """
    key = fresh(docs, "kept_key")
    keyed = docs.withColumn(key, F.xxhash64(F.col(id_col), F.col(text_col)))
    kept = judge(keyed, key, text_col).where("kept").select(key)
    return keyed.join(kept, key, "left_semi").select(docs.columns)
