"""Profiling: shapes, previews, label counts, missing values and cardinality.

Every profile is one aggregation over the table (a map-side partial
aggregate and a tiny final merge), returned in long form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import col, is_float, nan_to_null


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``n_rows`` (every row), ``n_columns``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), F.col("n_rows"),
                F.lit(len(df.columns)).cast("int").alias("n_columns"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a total order (a distributed top-n)."""
    return nan_to_null(df).orderBy(*[col(c).asc_nulls_first() for c in order_by]).limit(n)


def missing_summary(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``n_rows``, ``n_missing``, ``missing_share``.

    NULL is missing, and so is NaN in float columns; empty text is a value.
    """
    def missing(f: T.StructField):
        c = col(f.name)
        cond = c.isNull() | F.isnan(c) if is_float(f.dataType) else c.isNull()
        return F.count_if(cond)

    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_n"),
                  *[missing(f).alias(f"_m{i}") for i, f in enumerate(fields)])
    long = wide.select(F.col("_n").alias("n_rows"), F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(f.name).alias("column_name"),
                 F.col(f"_m{i}").alias("n_missing"))
        for i, f in enumerate(fields)])))
    return long.select(
        "column_name", "n_rows", "n_missing",
        F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")).alias("missing_share"))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def high_cardinality(df: DataFrame, table_name: str, ratio: float = 0.5,
                     approximate: bool = False, rsd: float = 0.015) -> DataFrame:
    """Flag text columns whose distinct-to-present ratio is above ``ratio``.

    Exact distinct counts by default; ``approximate`` uses HyperLogLog++
    sketches with relative standard deviation ``rsd``, which merge in
    constant memory however many values a column has.
    """
    cols = string_columns(df)
    if not cols:
        schema = ("table_name string, column_name string, n_values bigint, "
                  "n_distinct bigint, ratio double, flagged boolean")
        return df.sparkSession.createDataFrame([], schema)
    if approximate:
        # One sketch per column over (column, value) pairs: a narrow row per
        # group instead of every column's registers side by side in one buffer.
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("c"), col(c).alias("v")) for i, c in enumerate(cols)])).alias("e"))
        per_col = pairs.groupBy(F.col("e.c").alias("c")).agg(
            F.count(F.col("e.v")).cast("bigint").alias("n_values"),
            F.approx_count_distinct(F.col("e.v"), rsd).cast("bigint").alias("n_distinct"))
        names = F.element_at(F.array(*[F.lit(c) for c in cols]), F.col("c") + 1)
        long = per_col.select(F.lit(table_name).alias("table_name"), names.alias("column_name"),
                              "n_values", "n_distinct")
    else:
        wide = df.agg(*[e for i, c in enumerate(cols)
                        for e in (F.count(col(c)).alias(f"_v{i}"), F.count_distinct(col(c)).alias(f"_d{i}"))])
        long = wide.select(F.inline(F.array(*[
            F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"_v{i}").cast("bigint").alias("n_values"),
                     F.col(f"_d{i}").cast("bigint").alias("n_distinct"))
            for i, c in enumerate(cols)])))
    r = F.try_divide(F.col("n_distinct").cast("double"), F.col("n_values").cast("double"))
    return long.select("table_name", "column_name", "n_values", "n_distinct", r.alias("ratio"),
                       F.coalesce(r > F.lit(ratio), F.lit(False)).alias("flagged"))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value, and whether every class has two rows for stratifying."""
    counts = df.where(col(label).isNotNull()).groupBy(col(label).alias(label)).agg(
        F.count(F.lit(1)).alias("n_rows"))
    # The window runs over the per-class counts only (one row per class).
    smallest = F.min("n_rows").over(Window.partitionBy(F.lit(0)))
    return counts.select(col(label), "n_rows", (smallest >= 2).alias("can_stratify"))


def label_cardinality(df: DataFrame, dataset: str, label: str) -> DataFrame:
    return df.agg(F.count_distinct(col(label)).alias("n_labels")).select(
        F.lit(dataset).alias("dataset"), F.lit(label).alias("target_col"),
        F.col("n_labels").cast("bigint").alias("n_labels"),
        (F.col("n_labels") == 2).alias("is_binary"))


def select_by_role(df: DataFrame, label: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Each column's role: 'label', 'numeric' or 'categorical', in table order."""
    from ..functions.columns import is_numeric
    rows = []
    skip = {e.lower() for e in exclude}
    pos = 0
    for f in df.schema.fields:
        if f.name.lower() in skip:
            continue
        pos += 1
        role = "label" if f.name == label else ("numeric" if is_numeric(f.dataType) else "categorical")
        rows.append((pos, f.name, role))
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, role string")


