"""From raw documents to training tokens, in five stages.

Junk goes first, then near copies, then credentials are masked; what is left is
mixed to the sources' target weights and tokenized.  Every stage's result is
written as Parquet in the shared folder and read again, so that a failure costs
one stage and no plan grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanforest.llm import credentials, mixing, pieces, quality, simhash
from cleanforest.session import scratch_path
from cleanforest.sources.tables import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their credentials replaced by markers."""
    return credentials.redact(docs, owner=F.col("source"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as many times as its source's target weight asks for."""
    return mixing.repeat_to_targets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of the mixed documents."""
    return pieces.token_digests(docs, pieces.model_path())


STAGES = [
    ("quality rules", drop_junk),
    ("near-duplicates", drop_near_copies),
    ("credentials", mask_credentials),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
