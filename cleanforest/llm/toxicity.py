"""Toxicity scores from a weighted finite-state grammar over clauses.

Every word carries a mark: insult, threat, target, negation, report, break or
clause end.  Small state machines over these marks are composed into one: after
a negation, insults and threats are denied until the next break; after a verb of
speech they are quoted until the clause ends, also past a colon; a target nearby
makes them aimed.  The weights of these forms are learned, so a text is scored
by its matched clauses and not by single words.  Insults are learned as well, whole words and stems alike.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from ..sources.tables import read_table
from .common import fold, sample_per_class

# Plain word lists in English, German, French and Spanish.
INSULTS = ("clown disgusting fool idiot imbecile loser moron pathetic scum stupid trash ugly worthless "
           "abschaum dummkopf trottel versager crétin ordure débile basura imbécil inútil").split()
THREATS = "destroy hurt kill punish töten umbringen verletzen tuer frapper matar golpear".split()
TARGETS = "you your yourself he she they du dich ihr euch tu toi vous tú ti vosotros usted".split()
NEGATIONS = "not no never isn't aren't nicht kein keine nie ne pas jamais nunca jamás".split()
REPORTS = "said says called wrote claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()

# What ends a negation inside a clause, besides commas and colons.
BREAKS = "and but because so und aber weil denn sondern et mais car parce y pero porque sino".split()

# A colon takes the white space after it along, so that a line break there ends no clause.
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|:\s*|[.!?;,\n]")
STEM_LENGTHS = (4, 5, 6)
SAMPLE_PER_CLASS = 1000
LEXICON_SIZE = 5000
# Nats of evidence that keep chance finds among a million terms out of the lexicon.
EVIDENCE = 17.0
CACHED_WORDS = 300_000
PLAIN, NEGATION, TARGET, REPORT, THREAT, BREAK, END = 0.0, -1.0, -2.0, -3.0, -4.0, -5.0, -6.0
CLAUSES = ("direct", "denied", "quoted", "aimed", "threat", "denied threat", "quoted threat")

# State machines: a row per state holds the next state for each mark from PLAIN to BREAK.
# All of them start in state 0 with every clause.
DENIAL = [[0, 1, 0, 0, 0, 0], [1, 1, 1, 1, 1, 0]]
SPEECH = [[0, 0, 0, 1, 0, 0], [1, 1, 1, 1, 1, 1]]
# Counts down four words from a target.
AIM = [[max(k - 1, 0), max(k - 1, 0), 4, max(k - 1, 0), max(k - 1, 0), k] for k in range(5)]


def compose(first: list[list[int]], second: list[list[int]]) -> list[list[int]]:
    """Both machines side by side as one; its state is first * len(second) + second."""
    return [[a * len(second) + b for a, b in zip(x, y)] for x in first for y in second]


CONTEXT = compose(compose(DENIAL, SPEECH), AIM)


def terms_of(word: str) -> list[str]:
    """The word itself and its stems, a stem being marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in STEM_LENGTHS if len(word) >= n)]


def text_terms(text: str, known: set[str] | None = None) -> list[str]:
    """Each term of a text once, only those in ``known`` if given."""
    words = {w for w in TOKEN.findall(text.lower()) if w[0].isalpha()}
    return list({t for w in words for t in terms_of(w) if known is None or t in known})


@dataclass
class Grammar:
    """``lexicon`` maps insults and stems to weights (log odds); ``arcs`` weighs clause kinds."""

    lexicon: dict[str, float]
    arcs: np.ndarray = field(default_factory=lambda: np.array([-4.0, 1.5, 0.2, 0.5, 0.5, 1.0, 0.0, 0.2, 0.5]))

    def __post_init__(self) -> None:
        self.fixed = {w: k for k, words in ((NEGATION, NEGATIONS), (TARGET, TARGETS), (REPORT, REPORTS),
                                            (THREAT, THREATS), (BREAK, [*BREAKS, ","]), (END, ".!?;\n")) for w in words}
        self.marks: dict[str, float] = {}

    def mark(self, word: str) -> float:
        """The word's mark; a positive one is the weight of an insult."""
        weight = max((self.lexicon.get(t, 0.0) for t in terms_of(word)), default=0.0)
        if weight > 0:
            return weight
        return BREAK if word[0] == ":" else NEGATION if word.endswith("n't") else self.fixed.get(word, PLAIN)

    def clauses(self, text: str | None) -> np.ndarray:
        """Per clause kind the weight of its strongest match, then the number of direct insults (log)."""
        found = np.zeros(len(CLAUSES) + 1)
        words = TOKEN.findall((text or "").lower())
        marks = []
        for word in words:
            mark = self.marks.get(word)
            if mark is None:
                if len(self.marks) >= CACHED_WORDS:
                    self.marks.clear()
                mark = self.marks[word] = self.mark(word)
            marks.append(mark)
        row = np.array(marks)
        hits = np.flatnonzero((row > 0) | (row == THREAT))
        if not len(hits):
            return found
        ends = np.flatnonzero(row == END)
        for k in np.unique(np.searchsorted(ends, hits)):
            clause = marks[ends[k - 1] + 1 if k else 0:ends[k] if k < len(ends) else None]
            symbols = [int(-m) if m < 0 else 0 for m in clause]
            state, behind = 0, []
            for symbol in reversed(symbols):
                behind.append(state)
                state = AIM[state][symbol]
            state = 0
            for mark, symbol, after in zip(clause, symbols, reversed(behind)):
                if mark > 0 or mark == THREAT:
                    context, before = divmod(state, len(AIM))
                    form = 1 if context >= len(SPEECH) else 2 if context else 0
                    aimed = before > 0 or after > 0
                    if mark == THREAT:
                        found[4 + form] = max(found[4 + form], float(aimed))
                    else:
                        found[form] = max(found[form], mark)
                        if not form:
                            found[3] = max(found[3], mark * aimed)
                            found[-1] += 1
                state = CONTEXT[state][symbol]
        found[-1] = np.log1p(found[-1])
        return found

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.clauses(text) @ self.arcs[1:] + self.arcs[0], -50, 50))))


def fit_arcs(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton steps; the first value is the bias."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    keep = penalty * np.append(0.01, np.ones(x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + keep * w
        bend = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(keep)
        step = np.linalg.solve(bend, slope)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_grammar(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> Grammar:
    """Learn insults, stems and arc weights from texts and their labels by id.

    Terms are proposed by at most ``per_class`` texts of each label and then
    counted over all labelled texts.  Copies of a text count once per label, toxic
    or clean, so that no page outweighs others by being repeated.  Only the terms
    found meet the labels; texts are never shuffled.  Labels that are null or have
    no text are no examples.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "copy", F.xxhash64("text"))
    known = cut_lineage(labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("y"))
        .join(rows.select("id", "copy"), "id").groupBy("copy", "y").agg(F.min("id").alias("id")))
    sample = cut_lineage(rows.join(F.broadcast(sample_per_class(known, "id", "y", per_class)), ["id", "copy"])
                         .dropDuplicates(["copy", "y"]))

    kind = "array<string>"
    by_term = [F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("clean")]

    @F.pandas_udf(kind)
    def all_terms(texts: pd.Series) -> pd.Series:
        return texts.map(text_terms)

    proposed = {r["term"] for r in (
        sample.select("y", F.explode(all_terms("text")).alias("term")).groupBy("term").agg(*by_term)
        .where("toxic >= 3 and toxic > 10 * clean").orderBy(F.desc("toxic"), "term")
        .limit(LEXICON_SIZE).collect())} | set(INSULTS)
    shared = spark.sparkContext.broadcast(proposed)

    @F.pandas_udf(kind)
    def known_terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_terms(t, shared.value))

    counted = (rows.select("id", "copy", known_terms("text").alias("all")).where(F.size("all") > 0)
               .join(known, ["id", "copy"]).dropDuplicates(["copy", "y"])
               .select("y", F.explode("all").alias("term")).groupBy("term")
               .agg(*by_term).toPandas().set_index("term"))
    totals = known.agg(F.sum("y"), F.sum(1 - F.col("y"))).first()
    if totals[0] is None:
        return Grammar(dict.fromkeys(INSULTS, 2.0))
    n_toxic, n_clean = map(float, totals)
    lexicon = {}
    for term in sorted(proposed):
        toxic_in, clean_in = counted.loc[term, ["toxic", "clean"]] if term in counted.index else (0, 0)
        # A listed insult counts as if it had been seen in two more toxic texts.
        listed = term in INSULTS
        odds = np.log((toxic_in + 2.0 * listed + 0.1) / (n_toxic + 1)) - np.log((clean_in + 0.1) / (n_clean + 1))
        seen, usual = toxic_in + clean_in, n_toxic / (n_toxic + n_clean)
        proof = toxic_in * np.log(max(toxic_in, 1) / max(seen, 1) / max(usual, 1e-9)) + clean_in * np.log(
            max(clean_in, 1) / max(seen, 1) / max(1 - usual, 1e-9))
        if odds > 2 and (listed or proof > EVIDENCE):
            lexicon[term] = min(float(odds), 8.0) / 4
    grammar = Grammar(lexicon)
    seen = sample.select("id", "y", match_clauses(sample, grammar, "text").alias("x")).toPandas().sort_values("id")
    y = seen["y"].to_numpy(float)
    if 0 < y.sum() < len(y):
        share = np.where(y > 0, n_toxic / y.sum(), n_clean / (len(y) - y.sum()))
        grammar.arcs = fit_arcs(np.stack(seen["x"]), y, share / share.sum() * len(y))
    return grammar


def match_clauses(docs: DataFrame, grammar: Grammar, text_col: str = "text") -> Column:
    """Array column with the strongest match of each clause kind."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)
    return F.pandas_udf(lambda texts: texts.map(lambda t: shared.value.clauses(t).tolist()), "array<double>")(text_col)


def score_texts(docs: DataFrame, grammar: Grammar, text_col: str = "text") -> Column:
    """Toxicity from 0 to 1; null and empty texts match no clause."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)
    return F.pandas_udf(lambda texts: texts.map(lambda t: shared.value.score(t)).astype(float), "double")(text_col)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold in five is never learned from."""
    docs, labels = (read_table(spark, folder, n) for n in ("documents", "labels"))
    known = labels.where(fold(F.col("doc_id")) != 0).select("doc_id", "toxic")
    grammar = fit_grammar(docs, known)
    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"), score_texts(docs, grammar).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
