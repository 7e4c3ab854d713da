"""Language identification in two steps: family first, then close relatives.

Texts become counts of hashed letter trigrams.  Linear support vector machines
decide between two classes each: between every two families, and inside a
family between every two languages.  Votes are soft: a class gets the mean share
of its duels, and a language's score is the product of both steps.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .common import fold, sample_per_class

# ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl af da sv no nb nn is fy lb yi",
    "romance": "fr es pt it ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "turkic": "tr az kk uz ky tk",
    "uralic": "fi et hu",
    "indo-aryan": "hi bn mr ne pa gu ur",
}
BUCKETS = 8192
SAMPLE_ROWS = 1600
CHUNK = 1 << 20
# ASCII characters that are no letters read as a space.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed trigrams, a vector of length 1 (or 0)."""
    raw = (text or "").lower().encode().translate(_LETTERS)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(raw), CHUNK):
        b = np.frombuffer(raw[max(0, start - 2):start + CHUNK], np.uint8).astype(np.int32)
        if len(b) > 2:
            code = (b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * 2654435 >> 7 & BUCKETS - 1
            code = code[(b[:-2] != 32) | (b[1:-1] != 32)]
            counts += np.bincount(code, minlength=BUCKETS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 300) -> np.ndarray:
    """Weights, with the bias last, of a linear SVM with squared hinge loss.

    ``y`` is +1 or -1; both classes weigh the same.  Accelerated gradient steps of
    fixed length converge, as the rows have length 1.
    """
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = before = np.zeros(x.shape[1] + 1, np.float32)
    for k in range(rounds):
        v = w + (w - before) * (k / (k + 3))
        slack = np.maximum(0, 1 - y * (x @ v[:-1] + v[-1])) * y * share
        gradient = np.append(-2 * (slack @ x) + penalty * v[:-1], -2 * slack.sum()).astype(np.float32)
        before, w = w, v - gradient / (4 + penalty)
    return w


@dataclass
class LanguageModel:
    """Pairwise machines: ``weights`` has a column for each (group, one, other)."""

    families: dict[str, list[str]]
    machines: list[tuple[str, str, str]]
    weights: np.ndarray

    def shares(self, group: str, classes: list[str], margins: np.ndarray) -> dict[str, float]:
        if len(classes) == 1:
            return {classes[0]: 1.0}
        votes = dict.fromkeys(classes, 0.0)
        for (name, one, other), margin in zip(self.machines, margins):
            if name == group:
                share = 1 / (1 + np.exp(-4 * float(np.clip(margin, -50, 50))))
                votes[one] += share
                votes[other] += 1 - share
        return {c: vote / (len(classes) - 1) for c, vote in votes.items()}

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score; ``und`` and 0 for a text without letters."""
        if not self.families or not has_letter(text):
            return "und", 0.0
        margins = features(text) @ self.weights[:-1] + self.weights[-1]
        families = self.shares("", sorted(self.families), margins)
        family = max(families, key=families.get)
        within = self.shares(family, self.families[family], margins)
        lang = max(within, key=within.get)
        return lang, families[family] * within[lang]


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from at most ``sample_rows`` labelled texts, equally many per language.

    Rows without a language or text are no examples; repeated rows are one.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
                           ).where("lang is not null and text is not null").withColumn("copy", F.xxhash64("text"))
    names = sorted(r[0] for r in labelled.select("lang").distinct().collect())
    if not names:
        return LanguageModel({}, [], np.zeros((BUCKETS + 1, 0), np.float32))
    example = ["id", "lang", "copy"]
    chosen = sample_per_class(labelled.select(example).distinct(), "id", "lang", max(1, sample_rows // len(names))
                              ).select([F.col(c).alias(f"chosen_{c}") for c in example])

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).astype(np.float16).tobytes())

    same = [F.col(c).eqNullSafe(F.col(f"chosen_{c}")) for c in example]
    rows = (labelled.join(F.broadcast(chosen), same, "left_semi")
            .dropDuplicates(example).select("lang", "id", packed("text").alias("x"))
            .toPandas().sort_values(["lang", "id"]))
    x = np.stack([np.frombuffer(b, np.float16) for b in rows["x"]]).astype(np.float32)
    lang = rows["lang"].to_numpy()
    known = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
    families: dict[str, list[str]] = {}
    for name in names:
        families.setdefault(known.get(name.lower(), name), []).append(name)
    family = np.array([known.get(name.lower(), name) for name in lang])
    duels = [("", family, a, b) for a, b in combinations(sorted(families), 2)]
    duels += [(f, lang, a, b) for f, members in sorted(families.items()) for a, b in combinations(members, 2)]
    weights = np.zeros((BUCKETS + 1, len(duels)), np.float32)
    for k, (_, classes, one, other) in enumerate(duels):
        rows_in = (classes == one) | (classes == other)
        weights[:, k] = fit_svm(x[rows_in], np.where(classes[rows_in] == one, 1, -1).astype(np.float32))
    return LanguageModel(families, [(g, a, b) for g, _, a, b in duels], weights)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text"):
    """Struct column (lang_pred, score) for a text column under a learned model."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return run(F.col(text_col))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold in five is never learned from."""
    docs = read_table(spark, folder, "documents")
    ship_package(spark)
    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False))
    model = fit_languages(docs.where(fold(F.col("doc_id")) != 0))
    return docs.select("doc_id", held_out.alias("held_out"), identify(docs, model).alias("found")).select(
        "doc_id", "held_out", "found.*")
