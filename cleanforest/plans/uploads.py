"""Jobs over uploaded CSV files: ingest, quarantine, profile, label choice and
the standard cleaning of every upload, all in long form so that any number of
files with any layouts is one distributed job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_part_columns
from ..session import scratch_path, stored
from ..sources import uploads as up
from ..sources.csv_io import csv_field
from ..sources.tables import read_table

# Columns dropped before cleaning, matched ignoring case.
UPLOAD_DROP = ("name", "ticket", "cabin")
DEFAULT_TARGET = "survived"


def _parsed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    parsed = stored(up.parsed_lines(read_table(spark, base_dir, "csv_lines")), "upload-lines")
    return parsed, up.classify_lines(parsed)


def ingest(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Parse every upload, write typed cells (partitioned by upload) and the
    quarantined lines, and return the inferred schemas."""
    parsed, classified = _parsed(spark, base_dir)
    cell_rows = up.cells(classified)
    types = stored(up.column_types(cell_rows), "upload-types")
    typed = cell_rows.join(types.select("upload_id", "position", "spark_type"), ["upload_id", "position"])
    typed.select(
        "upload_id", "line_no", "position", "column_name", "spark_type",
        F.col("value").alias("text_value"),
        F.when(F.col("spark_type") == "bigint", F.expr("try_cast(trim(value) AS BIGINT)")).alias("long_value"),
        F.when(F.col("spark_type") == "double", F.expr("try_cast(trim(value) AS DOUBLE)")).alias("double_value"),
        F.when(F.col("spark_type") == "boolean", F.lower("value") == "true").alias("bool_value"),
    ).write.mode("overwrite").partitionBy("upload_id").parquet(f"{out_dir}/cells")
    up.bad_lines(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return up.with_empty_uploads(types, parsed).select(
        "upload_id", "position", "column_name", "spark_type", "n_missing", "n_rows")


def upload_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest(spark, base_dir, scratch_path(spark, "uploads"))


def upload_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    _parsed_rows, classified = _parsed(spark, base_dir)
    return up.bad_lines(classified)


def upload_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed, classified = _parsed(spark, base_dir)
    types = up.with_empty_uploads(up.column_types(up.cells(classified)), parsed)
    heads = up.headers(parsed).select("upload_id", F.col("expected").alias("n_columns"))
    return types.join(heads, "upload_id").select(
        "upload_id", "column_name", "n_rows", F.col("n_columns").cast("int").alias("n_columns"), "n_missing",
        F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")).alias("missing_share"),
        "date_format")


def _target_expr(names: F.Column) -> F.Column:
    """The header name equal to Survived ignoring case, else the last name."""
    match = F.filter(names, lambda n: F.lower(n) == DEFAULT_TARGET)
    return F.coalesce(F.try_element_at(match, F.lit(1)), F.try_element_at(names, F.lit(-1)))


def feature_target_split(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed, _classified = _parsed(spark, base_dir)
    return up.headers(parsed).select(
        "upload_id", _target_expr(F.col("names")).alias("target"),
        (F.col("expected") - 1).cast("int").alias("n_features"))


def upload_clean_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_uploads(spark, base_dir, scratch_path(spark, "uploads-clean"))


@dataclass(frozen=True)
class CleanedUploads:
    """All uploads' cleaned rows in long form.

    ``rows`` (upload_id, line_no, target, cells) hold the kept columns' values as text;
    ``types`` and ``dates`` tell what they are, ``layout`` the kept columns of each upload.
    """

    rows: DataFrame
    types: DataFrame
    dates: DataFrame
    layout: DataFrame
    report: DataFrame


def clean_uploads(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Clean every upload, write one headered CSV folder per upload and report the counts."""
    cleaned = cleaned_uploads(spark, base_dir)
    _write_clean_csv(cleaned.rows, cleaned.dates, cleaned.layout, out_dir)
    return cleaned.report


def cleaned_uploads(spark: SparkSession, base_dir: str) -> CleanedUploads:
    """The standard cleaning of every upload at once: drop the fixed columns,
    distinct rows, drop rows with a missing target, find date columns."""
    parsed, classified = _parsed(spark, base_dir)
    cell_rows = up.cells(classified)
    types = stored(up.column_types(cell_rows).select("upload_id", "position", "spark_type"), "upload-types")
    heads = up.headers(parsed)
    kept_names = F.filter(F.col("names"), lambda n: ~F.lower(n).isin(*UPLOAD_DROP))
    layout = heads.select("upload_id", F.col("names"), kept_names.alias("kept"))
    layout = layout.select("upload_id", "names", "kept", _target_expr(F.col("kept")).alias("target"))
    rows_in = classified.where("ok").groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows_in"))

    # One row per kept line: normalised values of the kept columns, in header order.
    typed = (cell_rows.join(types, ["upload_id", "position"])
             .join(layout.select("upload_id", "kept", "target"), "upload_id")
             .where(F.array_contains(F.col("kept"), F.col("column_name")))
             .select("upload_id", "line_no", "position", "column_name", "target",
                     up.typed_value(F.col("value"), F.col("spark_type")).alias("v")))
    rows = typed.groupBy("upload_id", "line_no").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name", "v"))).alias("cells"),
        F.first("target").alias("target"))
    # Distinct rows; each keeps the number of its first line, which orders the output.
    distinct = (rows.select("upload_id", "line_no", "target", "cells",
                            F.transform("cells", lambda c: c["v"]).alias("values"))
                .groupBy("upload_id", "values")
                .agg(F.min("line_no").alias("line_no"), F.first("target").alias("target"),
                     F.first("cells").alias("cells")))
    target_value = F.try_element_at(F.filter("cells", lambda c: c["column_name"] == F.col("target")), F.lit(1))["v"]
    labelled = stored(distinct.where(target_value.isNotNull()), "upload-rows")
    counts = (distinct.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_distinct"))
              .join(labelled.groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows_out")), "upload_id", "left"))

    # Date detection on the cleaned rows' string columns other than the target.
    long_clean = labelled.select("upload_id", "target", F.posexplode("cells").alias("i", "c")).select(
        "upload_id", "target", "i", F.col("c.column_name").alias("column_name"), F.col("c.v").alias("v"))
    col_types = long_clean.join(
        types.join(heads.select("upload_id", "names"), "upload_id")
        .select("upload_id", F.col("names")[F.col("position") - 1].alias("column_name"), "spark_type"),
        ["upload_id", "column_name"])
    date_cols = (col_types.where((F.col("spark_type") == "string") & (F.col("column_name") != F.col("target")))
                 .groupBy("upload_id", "column_name").agg(
                     F.count("v").alias("n"),
                     *[F.count_if(up.matches_format(F.col("v"), fmt)).alias(f"d{j}")
                       for j, (fmt, _s) in enumerate(up.DATE_FORMATS)]))
    fmt_expr = F.lit(None).cast("string")
    for j, (fmt, _s) in reversed(list(enumerate(up.DATE_FORMATS))):
        fmt_expr = F.when((F.col("n") > 0) & (F.col(f"d{j}") == F.col("n")), F.lit(fmt)).otherwise(fmt_expr)
    dates = date_cols.select("upload_id", "column_name", fmt_expr.alias("fmt")).where(F.col("fmt").isNotNull())
    date_count = dates.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_dates"))

    report = (layout.join(rows_in, "upload_id", "left").join(counts, "upload_id", "left")
              .join(date_count, "upload_id", "left")
              .select("upload_id",
                      F.coalesce("rows_in", F.lit(0)).cast("bigint").alias("rows_in"),
                      (F.coalesce("rows_in", F.lit(0)) - F.coalesce("n_distinct", F.lit(0))).cast("bigint")
                      .alias("duplicates_removed"),
                      (F.coalesce("n_distinct", F.lit(0)) - F.coalesce("rows_out", F.lit(0))).cast("bigint")
                      .alias("missing_target_removed"),
                      F.coalesce("rows_out", F.lit(0)).cast("bigint").alias("rows_out"),
                      (F.size("kept") + 2 * F.coalesce("n_dates", F.lit(0))).cast("int").alias("n_columns_out"),
                      "target"))
    return CleanedUploads(labelled, types, stored(dates, "upload-dates"), layout, report)


def _write_clean_csv(labelled: DataFrame, dates: DataFrame, layout: DataFrame, out_dir: str) -> None:
    """One headered CSV folder per upload; parts are range-partitioned by
    (upload, line order), so a folder's parts concatenate in order."""
    cells = labelled.select("upload_id", F.col("line_no").alias("_row"), F.posexplode("cells").alias("i", "c"))
    date_keys = dates.select(F.col("upload_id").alias("_du"), F.col("column_name").alias("_dc"), "fmt")
    with_fmt = cells.join(date_keys, (F.col("upload_id") == F.col("_du"))
                          & (F.col("c.column_name") == F.col("_dc")), "left")
    parts_by_fmt = F.lit(None).cast("array<string>")
    for fmt, _s in up.DATE_FORMATS:
        y, m, d = date_part_columns("x", F.col("c.v"), fmt)
        parts_by_fmt = F.when(F.col("fmt") == fmt, F.array(y.cast("string"), m.cast("string"), d.cast("string"))) \
            .otherwise(parts_by_fmt)
    plain = with_fmt.select("upload_id", "_row", "i", F.col("c.v").alias("v"), parts_by_fmt.alias("parts"))
    line = plain.groupBy("upload_id", "_row").agg(
        F.sort_array(F.collect_list(F.struct("i", "v", "parts"))).alias("vals"))
    body = line.select("upload_id", F.lit(1).alias("_kind"), "_row", F.concat_ws(",", F.concat(
        F.transform(F.filter("vals", lambda x: x["parts"].isNull()), lambda x: csv_field(x["v"])),
        F.flatten(F.transform(F.filter("vals", lambda x: x["parts"].isNotNull()),
                              lambda x: F.transform(x["parts"], lambda p: F.coalesce(p, F.lit(""))))))).alias("value"))
    date_names = dates.groupBy("upload_id").agg(F.sort_array(F.collect_list("column_name")).alias("dnames"))
    dnames = F.coalesce(F.col("dnames"), F.array().cast("array<string>"))
    plain_names = F.transform(F.filter("kept", lambda n: ~F.array_contains(dnames, n)), csv_field)
    part_names = F.flatten(F.transform(
        F.filter("kept", lambda n: F.array_contains(dnames, n)),
        lambda n: F.array(*[csv_field(F.concat(n, F.lit(f"_{p}"))) for p in ("year", "month", "day")])))
    head = layout.join(date_names, "upload_id", "left").select(
        "upload_id", F.lit(0).alias("_kind"), F.lit(0).cast("long").alias("_row"),
        F.concat_ws(",", F.concat(plain_names, part_names)).alias("value"))
    out = head.unionByName(body)
    (out.repartitionByRange("upload_id", "_kind", "_row").sortWithinPartitions("upload_id", "_kind", "_row")
     .select("upload_id", "value").write.mode("overwrite").partitionBy("upload_id").text(f"{out_dir}/csv"))
