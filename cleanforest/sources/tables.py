"""Reading the named Parquet tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import nan_to_null


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, nan_as_null: bool = False) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    With ``nan_as_null`` every float NaN becomes NULL, which is how the
    cleaning steps treat missing numbers.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return nan_to_null(df) if nan_as_null else df
