"""Column helpers: NaN handling, column roles and case-insensitive names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
UNSUPPORTED_FEATURE_TYPES = (T.ArrayType, T.MapType, T.StructType, T.BinaryType)


def is_numeric(dtype: T.DataType) -> bool:
    """Numeric by type; booleans are not numeric (they are encoded as categories)."""
    return isinstance(dtype, NUMERIC_TYPES)


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def nan_to_null_expr(name: str) -> Column:
    return F.when(F.isnan(F.col(name)), F.lit(None)).otherwise(F.col(name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace float NaN by NULL in every float column (NaN means missing)."""
    float_cols = {f.name for f in df.schema.fields if is_float(f.dataType)}
    if not float_cols:
        return df
    return df.select(*[
        nan_to_null_expr(f.name).alias(f.name) if f.name in float_cols else F.col(f.name)
        for f in df.schema.fields
    ])


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that tolerates dots and other odd characters."""
    return F.col(quote(name))


def drop_columns_ci(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns whose names match any of ``names`` ignoring case; absent names are ignored."""
    wanted = {n.lower() for n in names}
    keep = [f.name for f in df.schema.fields if f.name.lower() not in wanted]
    return df.select(*[col(c) for c in keep])


def find_column_ci(df: DataFrame, name: str) -> str | None:
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return f.name
    return None


def split_roles(df: DataFrame, target: str | None = None,
                exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """Numeric and categorical feature columns, in table order, without the target."""
    numeric, categorical = [], []
    skip = set(exclude) | ({target} if target else set())
    for f in df.schema.fields:
        if f.name in skip:
            continue
        if isinstance(f.dataType, UNSUPPORTED_FEATURE_TYPES):
            raise TypeError(f"column {f.name!r} has type {f.dataType.simpleString()}, "
                            "which cannot be used as a feature")
        (numeric if is_numeric(f.dataType) else categorical).append(f.name)
    return numeric, categorical


def as_text(name: str, dtype: T.DataType) -> Column:
    """A categorical value as text; booleans become 'true' / 'false'."""
    c = col(name)
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")
