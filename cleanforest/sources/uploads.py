"""Uploaded CSV files held as text lines, parsed and typed on Spark.

Each upload is one headered CSV file stored one line per row
``(upload_id, line_no, line)``.  Parsing never gathers a file in one place:

* a leading byte-order mark (line 1) and a trailing carriage return are
  removed, and empty lines are skipped;
* each line is split on commas outside double quotes, and quoted fields are
  unquoted (a doubled quote is one quote);
* line 1 gives the header; a data line whose field count differs from its
  header's is quarantined, the rest are exploded into long-form cells
  ``(upload_id, line_no, position, value)`` joined to the header names;
* missing tokens become NULL, and each column's type is the first of
  bigint, double, boolean and string that all its present values parse as
  (an all-missing column is double) — one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import DATE_FORMATS, matches_format
from .csv_io import BOOLEAN_TEXT, DECIMAL_SHAPE, INTEGER_SHAPE, MISSING_TOKENS

# A comma and the field after it: one in quotes, up to the next comma, or plain text in
# which quotes mean nothing.  It never steps back, so a line costs as much as it is long.
FIELD = ',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def unquote(field: Column) -> Column:
    """A double-quoted field without its quotes, doubled quotes made single."""
    quoted = field.rlike('^"[\\s\\S]*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2**31 - 1), '"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD)), unquote)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their fields: (upload_id, line_no, fields, n_fields)."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^﻿", "")).otherwise(text)
    kept = lines.select("upload_id", "line_no", text.alias("text")).where(F.col("text") != "")
    return kept.select("upload_id", "line_no", split_fields(F.col("text")).alias("fields")) \
        .select("*", F.size("fields").cast("int").alias("n_fields"))


def headers(parsed: DataFrame) -> DataFrame:
    """Per upload: header names and their count."""
    return parsed.where(F.col("line_no") == 1).select(
        "upload_id", F.col("fields").alias("names"), F.col("n_fields").alias("expected"))


def classify_lines(parsed: DataFrame) -> DataFrame:
    """Data lines with their header: ``ok`` when the field count matches."""
    data = parsed.where(F.col("line_no") > 1)
    return data.join(headers(parsed), "upload_id").select(
        "upload_id", "line_no", "fields", "n_fields", "expected", "names",
        (F.col("n_fields") == F.col("expected")).alias("ok"))


def bad_lines(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("ok")).select(
        "upload_id", "line_no", "n_fields", F.col("expected").cast("int").alias("expected"))


def is_missing(value: Column) -> Column:
    return value.isNull() | value.isin(*MISSING_TOKENS)


def cells(classified: DataFrame) -> DataFrame:
    """Long-form cells of kept lines: (upload_id, line_no, position, column_name, value)."""
    ok = classified.where("ok").select(
        "upload_id", "line_no", "names", F.posexplode("fields").alias("pos0", "raw"))
    return ok.select("upload_id", "line_no", (F.col("pos0") + 1).cast("int").alias("position"),
                     F.col("names")[F.col("pos0")].alias("column_name"),
                     F.when(is_missing(F.col("raw")), F.lit(None)).otherwise(F.col("raw")).alias("value"))


def _is_long(v: Column) -> Column:
    t = F.trim(v)
    return t.rlike(INTEGER_SHAPE) & F.expr("try_cast(trim(value) AS BIGINT)").isNotNull()


def _is_double(v: Column) -> Column:
    return F.trim(v).rlike(DECIMAL_SHAPE)


def column_types(cell_rows: DataFrame) -> DataFrame:
    """Per (upload, position): name, inferred type, missing and row counts."""
    v = F.col("value")
    present = v.isNotNull()
    agg = cell_rows.groupBy("upload_id", "position").agg(
        F.first("column_name").alias("column_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~present).alias("n_missing"),
        F.count_if(present & ~_is_long(v)).alias("_not_long"),
        F.count_if(present & ~_is_double(v)).alias("_not_double"),
        F.count_if(present & ~v.isin(*BOOLEAN_TEXT)).alias("_not_bool"),
        *[F.count_if(present & ~matches_format(v, fmt)).alias(f"_not_date{i}")
          for i, (fmt, _s) in enumerate(DATE_FORMATS)])
    n_present = F.col("n_rows") - F.col("n_missing")
    spark_type = (F.when(n_present == 0, F.lit("double"))
                  .when(F.col("_not_long") == 0, F.lit("bigint"))
                  .when(F.col("_not_double") == 0, F.lit("double"))
                  .when(F.col("_not_bool") == 0, F.lit("boolean"))
                  .otherwise(F.lit("string")))
    date_format = F.lit(None).cast("string")
    for i, (fmt, _s) in reversed(list(enumerate(DATE_FORMATS))):
        date_format = F.when(F.col(f"_not_date{i}") == 0, F.lit(fmt)).otherwise(date_format)
    date_format = F.when((spark_type == "string") & (n_present > 0), date_format)
    return agg.select("upload_id", "position", "column_name", spark_type.alias("spark_type"),
                      F.col("n_missing").cast("bigint").alias("n_missing"),
                      F.col("n_rows").cast("bigint").alias("n_rows"), date_format.alias("date_format"))


def with_empty_uploads(types: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add the columns of uploads without a single good data line: no rows, and
    typed like a column without values."""
    named = headers(parsed).select("upload_id", F.posexplode("names").alias("place", "header_name"))
    named = named.select("upload_id", (F.col("place") + 1).cast("int").alias("position"), "header_name")
    return named.join(types, ["upload_id", "position"], "left").select(
        "upload_id", "position", F.coalesce("column_name", "header_name").alias("column_name"),
        F.coalesce("spark_type", F.lit("double")).alias("spark_type"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_missing", "n_rows")], "date_format")


def typed_value(value: Column, spark_type: Column) -> Column:
    """A value normalised by its column's type, as text (equal values compare equal)."""
    return (F.when(value.isNull(), F.lit(None))
            .when(spark_type == "bigint", F.expr("try_cast(trim(value) AS BIGINT)").cast("string"))
            .when(spark_type == "double", F.expr("try_cast(trim(value) AS DOUBLE)").cast("string"))
            .when(spark_type == "boolean", F.lower(value))
            .otherwise(value))
