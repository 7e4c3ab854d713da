"""Cleaning: column drops, de-duplication, label filtering and date expansion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import col, drop_columns_ci, nan_to_null
from ..functions.dates import DATE_FORMATS, date_part_columns, matches_format

# Columns the app preset drops before cleaning: free text with one value per person.
DEFAULT_DROP = ("Name", "Ticket", "Cabin")


def drop_columns(df: DataFrame, names: Sequence[str] = DEFAULT_DROP) -> DataFrame:
    """Drop columns by name, ignoring case; names that are absent are ignored."""
    return drop_columns_ci(df, names)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULL equals NULL and NaN equals NaN."""
    return df.dropDuplicates()


def drop_missing_target(df: DataFrame, target: str) -> DataFrame:
    return df.where(col(target).isNotNull())


def date_format_exprs(df: DataFrame, cols: Sequence[str]) -> list:
    """Aggregate expressions giving, per column, the first date layout that every
    non-NULL value matches exactly (NULL when none, or when all are NULL)."""
    exprs = []
    for c in cols:
        present = F.count(col(c))
        choice = F.lit(None).cast("string")
        for fmt, _shape in reversed(DATE_FORMATS):
            ok = (present > 0) & (F.count_if(matches_format(col(c), fmt)) == present)
            choice = F.when(ok, F.lit(fmt)).otherwise(choice)
        exprs.append(choice)
    return exprs


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def detect_datetime(df: DataFrame, table_name: str | None = None,
                    cols: Sequence[str] | None = None) -> DataFrame:
    """One row per text column: ``column_name`` and the detected ``date_format``
    (lazily, one aggregation for all columns)."""
    cols = list(cols) if cols is not None else text_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, date_format string")
    wide = df.agg(*[e.alias(f"_f{i}") for i, e in enumerate(date_format_exprs(df, cols))])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).cast("string").alias("table_name"),
                 F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("date_format"))
        for i, c in enumerate(cols)])))


def fit_date_formats(df: DataFrame, exclude: Sequence[str] = ()) -> dict[str, str]:
    """The date layout of every text column that holds dates (one aggregation)."""
    cols = text_columns(df, exclude)
    if not cols:
        return {}
    row = df.agg(*[e.alias(f"_f{i}") for i, e in enumerate(date_format_exprs(df, cols))]).collect()[0]
    return {c: row[f"_f{i}"] for i, c in enumerate(cols) if row[f"_f{i}"] is not None}


TEMPORAL = "temporal"  # marks a date or timestamp column in a formats mapping


def temporal_columns(df: DataFrame, exclude: Sequence[str] = ()) -> dict[str, str]:
    """Date and timestamp columns, which are always expanded (time of day is dropped)."""
    kinds = (T.DateType, T.TimestampType, T.TimestampNTZType)
    return {f.name: TEMPORAL for f in df.schema.fields
            if isinstance(f.dataType, kinds) and f.name not in exclude}


def expand_datetime(df: DataFrame, formats: dict[str, str]) -> DataFrame:
    """Replace each date column ``c`` by ``c_year``, ``c_month``, ``c_day`` appended last.

    ``formats`` maps text columns to their date layout; date and timestamp
    columns map to :data:`TEMPORAL`."""
    if not formats:
        return df
    existing = {f.lower() for f in df.columns}
    for c in formats:
        for part in ("year", "month", "day"):
            if f"{c}_{part}".lower() in existing and f"{c}_{part}" not in formats:
                raise ValueError(f"expanding {c!r} would overwrite column {c}_{part!r}")
    keep = [col(c) for c in df.columns if c not in formats]
    parts = []
    for c, fmt in formats.items():
        if fmt == TEMPORAL:
            parts += [F.year(col(c)).alias(f"{c}_year"), F.month(col(c)).alias(f"{c}_month"),
                      F.dayofmonth(col(c)).alias(f"{c}_day")]
        else:
            parts += date_part_columns(c, col(c), fmt)
    return df.select(*keep, *parts)


def clean_rows(df: DataFrame, target: str, drop: Sequence[str] = DEFAULT_DROP,
               dedupe: bool = True) -> tuple[DataFrame, dict[str, str]]:
    """The standard cleaning before outlier removal: drop columns, NaN to NULL,
    distinct rows, drop unlabelled rows, expand date columns (never the target).

    Returns the cleaned DataFrame and the date layouts it detected.
    """
    out = drop_missing_target(nan_to_null(drop_columns(df, drop)), target)
    # Copies do not change a column's layout, so it is found before rows are shuffled.
    formats = {**temporal_columns(out, exclude=[target]), **fit_date_formats(out, exclude=[target])}
    ordered = {c: formats[c] for c in out.columns if c in formats}
    if dedupe:
        out = drop_duplicates(out)
    return expand_datetime(out, ordered), ordered
