"""Cleaning jobs over the passenger manifest.

The manifest holds one row per captured passenger record, with exact copies
and later corrections.  These jobs take it through the standard cleaning
chain (drop free-text columns, de-duplicate, drop unlabelled rows,
expand the boarding date) and the two outlier methods, and report what each
stage removed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..operators import clean, outliers, profile
from ..operators.isoforest import fit_isolation_forest
from ..session import scratch_path, stored
from ..sources.csv_io import read_csv, write_csv
from ..sources.tables import read_table

TARGET = "survived"
# Columns dropped before cleaning: free text with one value per passenger, and
# the capture bookkeeping that would make every copy look distinct.
MANIFEST_DROP = ("name", "ticket", "cabin", "sailing_code", "recorded_at")
NUMERIC_FEATURES = ("passenger_id", "pclass", "age", "sibsp", "parch", "fare",
                    "boarded_year", "boarded_month", "boarded_day")

_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
_CLEAN_SELECT = (
    "SELECT DISTINCT passenger_id, pclass, sex, " + _NAN.format(c="age") + " AS age, sibsp, parch, "
    + _NAN.format(c="fare") + " AS fare, embarked, survived, "
    "CAST(year(try_strptime(boarded, '%Y-%m-%d')) AS INTEGER) AS boarded_year, "
    "CAST(month(try_strptime(boarded, '%Y-%m-%d')) AS INTEGER) AS boarded_month, "
    "CAST(day(try_strptime(boarded, '%Y-%m-%d')) AS INTEGER) AS boarded_day "
    "FROM manifest WHERE survived IS NOT NULL"
)

# Reference SQL (DuckDB) for the standard cleaning of the manifest.
CLEAN_EXPORT_MANIFEST_SQL = _CLEAN_SELECT


def _fence_sql(columns) -> tuple[str, str]:
    quart = ", ".join(
        f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in columns)
    keep = " AND ".join(
        f"({c} IS NULL OR q1_{c} IS NULL OR ({c} >= q1_{c} - 1.5 * (q3_{c} - q1_{c}) "
        f"AND {c} <= q3_{c} + 1.5 * (q3_{c} - q1_{c})))" for c in columns)
    return quart, keep


_Q, _K = _fence_sql(NUMERIC_FEATURES)

# Reference SQL (DuckDB): app cleaning, then interquartile fences on every numeric feature.
CLEAN_MANIFEST_IQR_SQL = (
    f"WITH c AS ({_CLEAN_SELECT}), f AS (SELECT {_Q} FROM c) "
    f"SELECT c.* FROM c, f WHERE {_K}"
)

# Reference SQL (DuckDB): rows and survival share per ticket class after IQR cleaning.
CLEANED_CLASS_SURVIVAL_SQL = (
    f"WITH k AS ({CLEAN_MANIFEST_IQR_SQL}) "
    "SELECT pclass, count(*) AS n_rows, count(*) FILTER (WHERE survived = 1) AS n_survived, "
    "(count(*) FILTER (WHERE survived = 1))::DOUBLE / count(*) AS survival_share "
    "FROM k GROUP BY pclass"
)

# Reference SQL (DuckDB): rows removed by each cleaning stage.
CLEANING_SUMMARY_SQL = (
    "WITH d AS (SELECT DISTINCT passenger_id, pclass, sex, " + _NAN.format(c="age")
    + " AS age, sibsp, parch, " + _NAN.format(c="fare")
    + " AS fare, embarked, boarded, survived FROM manifest), "
    f"k AS ({CLEAN_MANIFEST_IQR_SQL}) "
    "SELECT (SELECT count(*) FROM manifest) AS rows_in, "
    "(SELECT count(*) FROM manifest) - (SELECT count(*) FROM d) AS duplicates_removed, "
    "(SELECT count(*) FROM d WHERE survived IS NULL) AS missing_target_removed, "
    "(SELECT count(*) FROM d WHERE survived IS NOT NULL) - (SELECT count(*) FROM k) AS outliers_removed, "
    "(SELECT count(*) FROM k) AS rows_out"
)

# Reference SQL (DuckDB): cleaned rows with every numeric feature present.
COMPLETE_CASES_SQL = (
    f"WITH c AS ({_CLEAN_SELECT}) SELECT * FROM c WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_FEATURES)
)

_KEPT = ("passenger_id, sailing_code, pclass, sex, age, sibsp, parch, fare, embarked, boarded, "
         "recorded_at, survived")

# Reference SQL (DuckDB): the manifest without the fixed free-text columns.
DROP_COLUMNS_SQL = f"SELECT {_KEPT} FROM manifest"

# Reference SQL (DuckDB): whole-row distinct after the fixed column drop.
DROP_DUPLICATES_SQL = f"SELECT DISTINCT {_KEPT} FROM manifest"

# Reference SQL (DuckDB): labelled manifest rows.
DROP_MISSING_TARGET_SQL = "SELECT * FROM manifest WHERE survived IS NOT NULL"

# Reference SQL (DuckDB): the first five rows after the fixed drop.
PREVIEW_SQL = (
    "SELECT passenger_id, sailing_code, pclass, sex, " + _NAN.format(c="age") + " AS age, sibsp, "
    "parch, " + _NAN.format(c="fare") + " AS fare, embarked, boarded, recorded_at, survived "
    "FROM manifest ORDER BY passenger_id, recorded_at LIMIT 5"
)


_MANIFEST_COLUMNS = ("passenger_id", "sailing_code", "pclass", "name", "sex", "age", "sibsp", "parch",
                     "ticket", "fare", "cabin", "embarked", "boarded", "recorded_at", "survived")
_FLOAT_COLUMNS = ("age", "fare")

# Reference SQL (DuckDB): NULL (and NaN) counts and shares per manifest column.
MISSING_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in _FLOAT_COLUMNS else ''})::BIGINT AS n_missing, "
    f"(count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in _FLOAT_COLUMNS else ''}))::DOUBLE / count(*) AS missing_share "
    "FROM manifest" for c in _MANIFEST_COLUMNS)


def load_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "manifest")


def clean_manifest(df: DataFrame) -> DataFrame:
    """The standard cleaning: drop columns, NaN to NULL, distinct, labelled rows, dates expanded."""
    cleaned, _formats = clean.clean_rows(df, TARGET, drop=MANIFEST_DROP)
    return cleaned


def numeric_features(df: DataFrame) -> list[str]:
    numeric, _cat = clean_roles(df)
    return numeric


def clean_roles(df: DataFrame) -> tuple[list[str], list[str]]:
    from ..functions.columns import split_roles
    return split_roles(df, target=TARGET)


def clean_manifest_with_iqr(df: DataFrame) -> DataFrame:
    cleaned = stored(clean_manifest(df))
    fences = outliers.iqr_fences(cleaned, numeric_features(cleaned))
    return cleaned.where(outliers.inside_fences(fences, dict(cleaned.dtypes)))


def clean_manifest_with_isolation(df: DataFrame, seed: int = 42) -> DataFrame:
    cleaned = stored(clean_manifest(df))
    return outliers.isolation_filter(cleaned, numeric_features(cleaned), seed=seed)


# ---------------------------------------------------------------- query functions


def drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest without the fixed free-text columns (names match ignoring case)."""
    return clean.drop_columns(load_manifest(spark, base_dir), clean.DEFAULT_DROP)


def drop_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-row distinct manifest rows after the fixed column drop."""
    return clean.drop_duplicates(clean.drop_columns(load_manifest(spark, base_dir)))


def drop_missing_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.drop_missing_target(load_manifest(spark, base_dir), TARGET)


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    df = clean.drop_columns(load_manifest(spark, base_dir))
    return profile.preview(df, ["passenger_id", "recorded_at"])


def missing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.missing_summary(load_manifest(spark, base_dir))


@dataclass
class ExportReport:
    rows_before: int
    columns_before: int
    rows_after: int
    columns_after: int
    path: str


def export_clean_manifest(spark: SparkSession, base_dir: str, out_path: str
                          ) -> tuple[DataFrame, ExportReport]:
    """Clean the manifest the standard way and write it as headered CSV at ``out_path``."""
    raw = load_manifest(spark, base_dir)
    cleaned = stored(clean_manifest(raw))
    write_csv(cleaned, out_path)
    report = ExportReport(raw.count(), len(raw.columns), cleaned.count(), len(cleaned.columns),
                          out_path)
    return cleaned, report


def clean_export_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The standard cleaning of the manifest, exported as CSV to the shared folder."""
    cleaned, _report = export_clean_manifest(spark, base_dir, scratch_path(spark, "clean-export"))
    return cleaned


def clean_manifest_iqr(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_manifest_with_iqr(load_manifest(spark, base_dir))


def clean_manifest_isolation(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_manifest_with_isolation(load_manifest(spark, base_dir))


def cleaned_class_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = clean_manifest_with_iqr(load_manifest(spark, base_dir))
    return kept.groupBy("pclass").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("survived") == 1).alias("n_survived"),
    ).select("pclass", "n_rows", "n_survived",
             (F.col("n_survived") / F.col("n_rows")).alias("survival_share"))


def cleaning_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows removed by each cleaning stage, from one pass per stage boundary."""
    raw = load_manifest(spark, base_dir)
    distinct = clean.drop_duplicates(nan_to_null(clean.drop_columns(raw, MANIFEST_DROP)))
    stage = distinct.agg(F.count(F.lit(1)).alias("n_distinct"),
                         F.count_if(F.col(TARGET).isNull()).alias("n_unlabelled")).collect()[0]
    rows_in = raw.count()
    kept = clean_manifest_with_iqr(raw).count()
    labelled = stage["n_distinct"] - stage["n_unlabelled"]
    row = (rows_in, rows_in - stage["n_distinct"], stage["n_unlabelled"], labelled - kept, kept)
    return spark.createDataFrame([row], "rows_in bigint, duplicates_removed bigint, "
                                        "missing_target_removed bigint, outliers_removed bigint, "
                                        "rows_out bigint")


def complete_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = clean_manifest(load_manifest(spark, base_dir))
    return outliers.complete_cases(cleaned, numeric_features(cleaned))


def isolation_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = clean_manifest(load_manifest(spark, base_dir))
    cols = numeric_features(cleaned)
    complete = stored(outliers.complete_cases(cleaned, cols))
    model = fit_isolation_forest(complete, cols, n_trees=100, seed=42)
    if model is None:
        return complete.select("passenger_id", "fare", "age", F.lit(None).cast("double").alias("score"))
    return model.score(complete).select("passenger_id", "fare", "age", "score")


def isolation_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_manifest_with_isolation(load_manifest(spark, base_dir))


def cleaned_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned manifest as CSV and read it back with the same schema."""
    cleaned, report = export_clean_manifest(spark, base_dir, scratch_path(spark, "roundtrip"))
    return read_csv(spark, report.path, cleaned.schema)
