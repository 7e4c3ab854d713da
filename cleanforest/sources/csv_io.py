"""CSV in and out.

Writing keeps text byte for byte: padded strings are quoted, inner quotes are
doubled, and NULL is an empty field while the empty string is written as ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import col

# Text the pandas CSV reader treats as missing, listed as written.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                  "nan", "null")

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def csv_field(value: Column) -> Column:
    """One CSV field: NULL is empty; text with commas, quotes, line breaks or
    surrounding spaces is quoted with inner quotes doubled."""
    needs = value.rlike('[,"\r\n]') | value.rlike("^\\s|\\s$") | (value == "")
    quoted = F.concat(F.lit('"'), F.regexp_replace(value, '"', '""'), F.lit('"'))
    return F.when(value.isNull(), F.lit("")).when(needs, quoted).otherwise(value)


def _csv_text(f: T.StructField) -> Column:
    """A column's values as text that reads back as the same values."""
    if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
        zone = "XXX" if isinstance(f.dataType, T.TimestampType) else ""
        return F.date_format(col(f.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" + zone)
    return col(f.name).cast("string")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headered UTF-8 CSV without an index column, one part file per task.

    Every part starts with the header.  Text is quoted where a reader might
    change it otherwise: padded or empty text too.
    """
    names = [F.lit(n) for n in df.columns]
    fields = [F.coalesce(csv_field(_csv_text(f)), F.lit("")) for f in df.schema.fields]
    header = F.concat_ws(",", *[csv_field(n) for n in names])
    line = F.concat_ws(",", *fields)
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("value"))
    if df.isEmpty():
        lines = df.sparkSession.range(1).select(header.alias("value"))
    lines.write.mode(mode).text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headered CSV written by :func:`write_csv` with a declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


BOOLEAN_TEXT = ("True", "False", "true", "false", "TRUE", "FALSE")
INTEGER_SHAPE = r"^[+-]?[0-9]+$"
DECIMAL_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _spanning_rows(spark: SparkSession, path: str) -> DataFrame:
    """The files' records as text columns, named by the header."""
    from .csv_records import csv_records
    from .uploads import split_fields

    records = csv_records(spark, path)
    header = records.where("first").orderBy("file").select(split_fields(F.col("record")).alias("names")).first()
    names = header["names"] if header else []
    fields = records.where("not first").select(split_fields(F.col("record")).alias("f"))
    return fields.select(*[F.try_element_at("f", F.lit(i + 1)).alias(n) for i, n in enumerate(names)])


def read_csv_typed(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read headered CSV files and type each column the way an upload is typed.

    Every field is read as text; the missing-value tokens become NULL; one
    aggregation then picks, per column, the first of bigint, double, boolean
    and string that all present values parse as (an all-missing column is
    double), and a projection casts.  ``multi_line`` allows line breaks within
    quotes; many tasks still share a file, for a second pass over it.
    """
    if multi_line:
        raw = _spanning_rows(spark, path)
    else:
        raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
               .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
               .option("inferSchema", "false").csv(path))
    names = raw.columns
    cleaned = raw.select(*[F.when(F.col(f"`{c}`").isin(*MISSING_TOKENS), F.lit(None))
                           .otherwise(F.col(f"`{c}`")).alias(c) for c in names])

    def not_long(c):
        v = F.trim(F.col(f"`{c}`"))
        return F.col(f"`{c}`").isNotNull() & ~(v.rlike(INTEGER_SHAPE) & F.expr(f"try_cast(trim(`{c}`) AS BIGINT)").isNotNull())

    checks = cleaned.agg(*[e for i, c in enumerate(names) for e in (
        F.count(F.col(f"`{c}`")).alias(f"p{i}"),
        F.count_if(not_long(c)).alias(f"l{i}"),
        F.count_if(F.col(f"`{c}`").isNotNull() & ~F.trim(F.col(f"`{c}`")).rlike(DECIMAL_SHAPE)).alias(f"d{i}"),
        F.count_if(F.col(f"`{c}`").isNotNull() & ~F.col(f"`{c}`").isin(*BOOLEAN_TEXT)).alias(f"b{i}"))]
    ).collect()[0]
    out = []
    for i, c in enumerate(names):
        ref = F.col(f"`{c}`")
        if checks[f"p{i}"] == 0:
            out.append(ref.cast("double").alias(c))
        elif checks[f"l{i}"] == 0:
            out.append(F.trim(ref).cast("bigint").alias(c))
        elif checks[f"d{i}"] == 0:
            out.append(F.trim(ref).cast("double").alias(c))
        elif checks[f"b{i}"] == 0:
            out.append((F.lower(ref) == "true").alias(c))
        else:
            out.append(ref.alias(c))
    return cleaned.select(*out)
