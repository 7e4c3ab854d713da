"""Running sums and ranks over a whole table, without one task that orders all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def range_parts(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """``df`` dealt into ranges of ``order`` with about equally many rows, numbered in column ``name``.

    Rows that agree in ``order`` share a range. The result is stored, so that a
    row keeps its range when a lost task is computed again.
    """
    return cut_lineage(df.repartitionByRange(*order).withColumn(name, F.spark_partition_id()))


def sum_before(df: DataFrame, order: Sequence[Column | str], amount: str | None, name: str) -> DataFrame:
    """``df`` with the sum of ``amount`` over all earlier rows in column ``name``.

    Without ``amount`` rows are counted, which numbers them from 0. Sums are taken
    inside ranges and then shifted by what the ranges before hold.
    """
    value = F.col(amount) if amount else F.lit(1)
    parts = range_parts(df, order, "_range")
    totals = parts.groupBy("_range").agg(F.sum(value).alias("_sum"))
    # One row for each range, so this order is short.
    shifts = totals.select("_range", (F.sum("_sum").over(Window.orderBy("_range")) - F.col("_sum")).alias("_shift"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return parts.join(F.broadcast(shifts), "_range").select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_shift") + F.sum(value).over(inside) - value).alias(name))
