"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"


def fresh(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not use yet, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a key of its own for every row in column ``name``.

    The rows are written to the shared folder and read again, so that a key stays
    with its row however often later steps are computed.
    """
    numbered = df.withColumn(name, F.monotonically_increasing_id())
    path = scratch_path(df.sparkSession, "numbered-rows")
    numbered.write.parquet(path)
    return df.sparkSession.read.schema(numbered.schema).parquet(path)


def fold(key: Column, folds: int = 5) -> Column:
    """The hold-out fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string")) % folds


def sample_per_class(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of each label, chosen by a hash of the key.

    Rows are thinned where they lie, by their hash, to about four times that
    number. Only those are dealt by label and ranked, so a frequent label never
    meets in one task. The table of label counts is broadcast if it is small.
    """
    rank, total = fresh(rows, "rank"), fresh(rows, "total")
    sizes = with_small_side(kept_table(rows.groupBy(label).agg(F.count(F.lit(1)).alias(total)), "label-counts"))
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 40)).cast("double")
    order = Window.partitionBy(label).orderBy(draw, *rows.columns)
    return (rows.join(sizes, label).where(draw * F.col(total) < F.lit(float(per_class << 42)))
            .withColumn(rank, F.row_number().over(order))
            .where(F.col(rank) <= per_class).select(rows.columns))


SMALL_BYTES = 64 << 20


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that it is computed once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_small_side(table: DataFrame, most: int = SMALL_BYTES) -> DataFrame:
    """A stored table marked for broadcast if its files are small; else joins shuffle it."""
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(table) if int(size) <= most else table
