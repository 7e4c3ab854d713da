"""Jobs over the loan applications table.

Applications are unique by ``application_id``; several numeric columns are
skewed or carry NaN and extreme values, the categorical ones have case and
white-space variants, and the outcome label has a very rare class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import col, nan_to_null
from ..operators import clean, impute, knn, iterative, outliers, profile, split, transform
from ..session import stored
from ..sources.tables import read_table

KEY = "application_id"
TARGET = "outcome"
FENCED = ("application_id", "age", "annual_income", "account_balance", "years_employed", "dependents")
NUMERIC = ("age", "annual_income", "account_balance", "years_employed", "dependents")
CATEGORICAL = ("region", "product", "channel", "has_guarantor")
# Free-text columns dropped before cleaning.
APPLICANT_DROP = ("postcode", "notes")

_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
_NUMERIC_VIEW = ("SELECT application_id, age, " + _NAN.format(c="annual_income")
                 + " AS annual_income, " + _NAN.format(c="account_balance")
                 + " AS account_balance, " + _NAN.format(c="years_employed")
                 + " AS years_employed, dependents FROM applicants")

# Reference SQL (DuckDB): quartiles and fences of each numeric application column.
IQR_BOUNDS_SQL = f"WITH a AS ({_NUMERIC_VIEW}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.25)::DOUBLE AS q1, "
    f"quantile_cont({c}, 0.75)::DOUBLE AS q3, "
    f"(quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)))::DOUBLE AS lower, "
    f"(quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)))::DOUBLE AS upper "
    "FROM a" for c in FENCED)

# Reference SQL (DuckDB): applications inside every fence.
IQR_FILTER_SQL = (
    f"WITH a AS ({_NUMERIC_VIEW}), f AS (SELECT "
    + ", ".join(f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in FENCED)
    + " FROM a) SELECT application_id FROM a, f WHERE "
    + " AND ".join(f"({c} IS NULL OR ({c} >= q1_{c} - 1.5 * (q3_{c} - q1_{c}) "
                   f"AND {c} <= q3_{c} + 1.5 * (q3_{c} - q1_{c})))" for c in FENCED))

# Reference SQL (DuckDB): NULLs filled with the column mean.
IMPUTE_MEAN_SQL = f"WITH a AS ({_NUMERIC_VIEW}) SELECT application_id, " + ", ".join(
    f"coalesce({c}::DOUBLE, (SELECT avg({c}) FROM a)) AS {c}" for c in NUMERIC) + " FROM a"

# Reference SQL (DuckDB): NULLs filled with the exact median.
IMPUTE_MEDIAN_SQL = f"WITH a AS ({_NUMERIC_VIEW}) SELECT application_id, " + ", ".join(
    f"coalesce({c}::DOUBLE, (SELECT quantile_cont({c}, 0.5) FROM a)) AS {c}" for c in NUMERIC) + " FROM a"

_MODE = ("(SELECT v FROM (SELECT {e} AS v, count(*) AS n FROM applicants WHERE {e} IS NOT NULL "
         "GROUP BY 1) ORDER BY n DESC, v::BLOB ASC LIMIT 1)")
_TEXT = {"region": "region", "product": "product", "channel": "channel",
         "has_guarantor": "CAST(has_guarantor AS VARCHAR)"}

# Reference SQL (DuckDB): categorical NULLs filled with the most frequent value.
IMPUTE_MODE_SQL = "SELECT application_id, " + ", ".join(
    f"coalesce({e}, {_MODE.format(e=e)}) AS {c}" for c, e in _TEXT.items()) + " FROM applicants"

# Reference SQL (DuckDB): ln(1 + max(x, 0)) per numeric column.
SKEW_LOG1P_SQL = f"WITH a AS ({_NUMERIC_VIEW}) SELECT application_id, " + ", ".join(
    f"ln(1 + CASE WHEN {c} < 0 THEN 0 ELSE {c}::DOUBLE END) AS {c}" for c in NUMERIC) + " FROM a"

# Reference SQL (DuckDB): standardisation with the population standard deviation.
STANDARD_SCALE_SQL = f"WITH a AS ({_NUMERIC_VIEW}), s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC) + " FROM a) SELECT application_id, " + ", ".join(
    f"CASE WHEN s_{c} = 0 AND {c} IS NOT NULL THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
    for c in NUMERIC) + " FROM a, s"

_PRODUCTS = ("auto", "business", "card", "home", "personal")
_CHANNELS = ("branch", "broker", "online", "phone")

# Reference SQL (DuckDB): one-hot product and mode-filled channel.
ENCODE_ONE_HOT_SQL = (
    "WITH a AS (SELECT application_id, product, coalesce(channel, " + _MODE.format(e="channel")
    + ") AS channel FROM applicants) SELECT application_id, "
    + ", ".join(f"CASE WHEN product = '{v}' THEN 1.0 ELSE 0.0 END AS product_{v}" for v in _PRODUCTS)
    + ", "
    + ", ".join(f"CASE WHEN channel = '{v}' THEN 1.0 ELSE 0.0 END AS channel_{v}" for v in _CHANNELS)
    + " FROM a")

# Reference SQL (DuckDB): region codes over the sorted training vocabulary.
ENCODE_ORDINAL_SQL = (
    "WITH v AS (SELECT region AS value, (row_number() OVER (ORDER BY region::BLOB) - 1)::DOUBLE AS code "
    "FROM (SELECT DISTINCT region FROM applicants WHERE outcome IS NOT NULL AND region IS NOT NULL)) "
    "SELECT a.application_id, a.region, coalesce(v.code, -1.0) AS region_code "
    "FROM applicants a LEFT JOIN v ON a.region = v.value")

# Reference SQL (DuckDB): day-first date text replaced by its parts.
EXPAND_DATETIME_SQL = (
    "SELECT application_id, region, product, channel, age, " + _NAN.format(c="annual_income")
    + " AS annual_income, " + _NAN.format(c="account_balance") + " AS account_balance, "
    + _NAN.format(c="years_employed") + " AS years_employed, dependents, has_guarantor, postcode, "
    "notes, outcome, "
    "CAST(year(try_strptime(applied_on, '%d/%m/%Y')) AS INTEGER) AS applied_on_year, "
    "CAST(month(try_strptime(applied_on, '%d/%m/%Y')) AS INTEGER) AS applied_on_month, "
    "CAST(day(try_strptime(applied_on, '%d/%m/%Y')) AS INTEGER) AS applied_on_day FROM applicants")

# Reference SQL (DuckDB): rows per outcome of the cleaned applications.
CLASS_COUNTS_SQL = (
    "WITH d AS (SELECT DISTINCT application_id, applied_on, region, product, channel, age, "
    + _NAN.format(c="annual_income") + " AS annual_income, " + _NAN.format(c="account_balance")
    + " AS account_balance, " + _NAN.format(c="years_employed")
    + " AS years_employed, dependents, has_guarantor, outcome FROM applicants WHERE outcome IS NOT NULL), "
    "c AS (SELECT outcome, count(*) AS n_rows FROM d GROUP BY outcome) "
    "SELECT outcome, n_rows, (SELECT min(n_rows) FROM c) >= 2 AS can_stratify FROM c")


def load_applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "applicants")


def _numeric_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return nan_to_null(load_applicants(spark, base_dir))


def iqr_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _numeric_frame(spark, base_dir)
    return outliers.fences_frame(spark, outliers.iqr_fences(df, FENCED))


def iqr_bounds_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.iqr_bounds_approx(_numeric_frame(spark, base_dir), FENCED)


def iqr_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _numeric_frame(spark, base_dir)
    return outliers.iqr_filter(df, FENCED).select(KEY)


def _numeric_output(df: DataFrame) -> DataFrame:
    return df.select(col(KEY), *[col(c).cast("double").alias(c) for c in NUMERIC])


def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _numeric_frame(spark, base_dir)
    return _numeric_output(impute.impute(df, impute.fit_means(df, NUMERIC)))


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _numeric_frame(spark, base_dir)
    return _numeric_output(impute.impute(df, impute.fit_medians(df, NUMERIC)))


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    df = load_applicants(spark, base_dir)
    fills = impute.fit_modes(df, CATEGORICAL)
    filled = impute.impute(df, fills, text=True)
    return filled.select(col(KEY), *[col(c).cast("string").alias(c) for c in CATEGORICAL])


def skew_log1p(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _numeric_frame(spark, base_dir)
    return _numeric_output(transform.skew_log1p(df, NUMERIC))


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _numeric_frame(spark, base_dir)
    return _numeric_output(transform.standard_scale(df, NUMERIC))


def yeo_johnson_lambdas(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted lambda (and the mean and sd of psi) per numeric column."""
    df = _numeric_frame(spark, base_dir)
    fitted = transform.fit_yeo_johnson_scaler(df, NUMERIC)
    return spark.createDataFrame([(c, *v) for c, v in fitted.items()],
                                 "column_name string, lambda double, mean double, sd double")


def skew_yeo_johnson(spark: SparkSession, base_dir: str) -> DataFrame:
    df = stored(_numeric_frame(spark, base_dir))
    fitted = transform.fit_yeo_johnson_scaler(df, NUMERIC)
    return df.select(col(KEY), *[transform.yeo_johnson_scaled_expr(col(c), *fitted[c]).alias(c)
                                 for c in NUMERIC])


def encode_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    df = load_applicants(spark, base_dir)
    cols = ["product", "channel"]
    filled = impute.impute(df, impute.fit_modes(df, ["channel"]), text=True)
    vocab = transform.fit_vocabularies(filled, cols)
    return filled.select(col(KEY), *[e for c in cols for e in transform.one_hot_exprs(col(c), vocab[c], c)])


def encode_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    df = load_applicants(spark, base_dir)
    training = df.where(col(TARGET).isNotNull())
    vocab = transform.vocabulary_table(training, "region")
    return transform.ordinal_join(df.select(KEY, "region"), "region", vocab, "region_code")


def expand_datetime(spark: SparkSession, base_dir: str) -> DataFrame:
    df = nan_to_null(load_applicants(spark, base_dir))
    formats = clean.fit_date_formats(df, exclude=[TARGET])
    return clean.expand_datetime(df, formats)


def cleaned_applicants(df: DataFrame) -> DataFrame:
    """Drop free text, distinct rows, labelled rows only (dates not yet expanded)."""
    return clean.drop_missing_target(
        clean.drop_duplicates(nan_to_null(clean.drop_columns(df, APPLICANT_DROP))), TARGET)


def class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.class_counts(cleaned_applicants(load_applicants(spark, base_dir)), TARGET)


def select_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    df = clean.drop_columns(load_applicants(spark, base_dir), APPLICANT_DROP)
    return profile.select_by_role(df, TARGET)


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    df = load_applicants(spark, base_dir).where(col(TARGET).isNotNull())
    out, _info = split.train_test_split(df, TARGET, 0.2, seed=42, key_cols=[KEY], stratify=False)
    return out.select(KEY, "is_test")


def impute_knn(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _numeric_frame(spark, base_dir).select(*[col(c) for c in FENCED])
    filled = knn.knn_impute(df, KEY, list(FENCED), n_neighbors=5)
    return _numeric_output(filled)


def impute_knn_capped(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _numeric_frame(spark, base_dir).select(*[col(c) for c in FENCED])
    filled = knn.knn_impute_capped(df, KEY, list(FENCED), n_neighbors=5)
    return _numeric_output(filled)


def impute_iterative(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _numeric_frame(spark, base_dir).select(*[col(c) for c in FENCED])
    model = iterative.fit_iterative_imputer(df, list(NUMERIC), seed=42)
    return _numeric_output(model.transform(df))


