"""Models over the current passenger records.

The manifest keeps every capture of a passenger; the current record is the
one with the latest ``recorded_at``.  These jobs split the labelled current
records, prepare the app-preset feature matrix, select features, train the
300-tree forest, predict, and explain it with importances and TreeSHAP.
The fitted objects are kept per (session, folder) so the jobs that share a
model train it once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import col, nan_to_null, split_roles
from ..operators import clean, explain, split
from ..operators import model as mdl
from ..operators import select as sel
from ..operators.preprocess import (FEATURES_COL, LABEL_INDEX_COL, PreprocessingModel, PreprocessOptions,
                                    apply_preprocessing, fit_preprocessing)
from ..operators.treeshap import shap_values as tree_shap
from ..session import cut_lineage, scratch_path, stored, table_version
from ..sources.tables import read_table, table_path
from ..sources.upsert import latest_per_key, merge_latest
from . import experiments as ex

KEY = "passenger_id"
RECORDED = "recorded_at"
TARGET = "survived"
SAMPLE_SIZE = 300
RFE_KEEP = 8
VARIANCE_THRESHOLD = 0.17

_LATEST = ("SELECT * EXCLUDE (rn) FROM (SELECT passenger_id, sailing_code, pclass, name, sex, "
           "CASE WHEN isnan(age) THEN NULL ELSE age END AS age, sibsp, parch, ticket, "
           "CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, cabin, embarked, boarded, recorded_at, "
           "survived, row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC) AS rn "
           "FROM manifest) WHERE rn = 1")

# Reference SQL (DuckDB): the latest capture of every passenger.
MANIFEST_LATEST_UPSERT_SQL = _LATEST


def latest_records(spark: SparkSession, base_dir: str, unused: Sequence[str] = ()) -> DataFrame:
    """One current record per passenger (NaN read as NULL).

    Columns in ``unused`` are left out before captures are gathered, except the capture time.
    """
    raw = nan_to_null(read_table(spark, base_dir, "manifest"))
    return latest_per_key(clean.drop_columns(raw, [c for c in unused if c != RECORDED]), [KEY], RECORDED)


def manifest_latest_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the manifest into a keyed table (latest capture wins) and read it back."""
    raw = nan_to_null(read_table(spark, base_dir, "manifest"))
    return merge_latest(spark, scratch_path(spark, "passengers-current"), raw, [KEY], RECORDED)


def labelled_current(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """Labelled current records, free text and bookkeeping dropped, dates expanded."""
    # Stored, as every later step would look for the latest records again.
    current = stored(clean.drop_columns(latest_records(spark, base_dir, ex.MANIFEST_DROP), ex.MANIFEST_DROP), "current-records")
    rows, formats = clean.clean_rows(current, TARGET, drop=(), dedupe=False)
    return rows, formats


@dataclass
class PassengerModel:
    rows: DataFrame           # labelled current records with is_test, stored
    numeric: list[str]
    categorical: list[str]
    date_formats: dict[str, str]
    info: dict
    pre: PreprocessingModel
    forest: object
    model: PipelineModel
    train_features: DataFrame


MEMO: dict[tuple, PassengerModel] = {}


def memo_key(spark: SparkSession, base_dir: str, name: str, table: str = "manifest") -> tuple:
    """Results are kept per application and table contents, not per folder name."""
    return (spark.sparkContext.applicationId, base_dir, table_version(spark, table_path(base_dir, table)), name)


def split_current(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict, list[str], list[str], dict]:
    rows, formats = labelled_current(spark, base_dir)
    numeric, categorical = split_roles(rows, target=TARGET)
    out, info = split.train_test_split(rows, TARGET, 0.2, seed=42, key_cols=[KEY])
    return stored(out, "split-records"), info, numeric, categorical, formats


def passenger_model(spark: SparkSession, base_dir: str) -> PassengerModel:
    """The app-preset model trained on the training rows of the stratified split."""
    key = memo_key(spark, base_dir, "app")
    if key in MEMO:
        return MEMO[key]
    rows, info, numeric, categorical, formats = split_current(spark, base_dir)
    train = rows.where(~F.col("is_test")).drop("is_test")
    labels = mdl.sorted_labels(info["class_sizes"].keys())
    pre = fit_preprocessing(train, numeric, categorical, PreprocessOptions(), target=TARGET, labels=labels)
    train_features = pre.transform(train).select(KEY, LABEL_INDEX_COL, FEATURES_COL)
    forest = mdl.fit_forest(train_features, [KEY])
    model = mdl.assemble(pre, forest, labels, rows.schema[TARGET].dataType.simpleString())
    pm = PassengerModel(rows, numeric, categorical, formats, info, pre, forest, model, train_features)
    MEMO[key] = pm
    return pm


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, _info, *_rest = split_current(spark, base_dir)
    return rows.select(KEY, TARGET, "is_test")


def sampled_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current records of at most ``SAMPLE_SIZE`` passengers.

    The key alone decides who is drawn, so only the captures of drawn passengers are gathered.
    """
    raw = nan_to_null(read_table(spark, base_dir, "manifest"))
    drawn = split.sample_rows(raw.select(KEY).distinct(), SAMPLE_SIZE, seed=42, key_cols=[KEY])
    drawn = F.broadcast(drawn.select(col(KEY).alias("_drawn")))
    return latest_per_key(raw.join(drawn, col(KEY).eqNullSafe(F.col("_drawn")), "left_semi"), [KEY], RECORDED)


def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampled_records(spark, base_dir).select(KEY, "pclass", "age", "fare", TARGET)


def _all_labelled_preprocessing(spark: SparkSession, base_dir: str) -> tuple[DataFrame, PreprocessingModel, dict]:
    key = memo_key(spark, base_dir, "features")
    if key in MEMO:
        return MEMO[key]
    rows, formats = labelled_current(spark, base_dir)
    rows = cut_lineage(rows)
    numeric, categorical = split_roles(rows, target=TARGET)
    pre = fit_preprocessing(rows, numeric, categorical, PreprocessOptions(), target=TARGET, labels=[0, 1])
    MEMO[key] = (rows, pre, formats)
    return rows, pre, formats


def preprocess_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app-preset feature matrix in long form: (passenger_id, position, feature, value)."""
    rows, pre, _formats = _all_labelled_preprocessing(spark, base_dir)
    names = pre.feature_names(selected_only=False)
    wide = apply_preprocessing(pre.fitted, rows, keep_all=True)
    arr = vector_to_array(F.col(FEATURES_COL))
    return wide.select(col(KEY), F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("feature"), arr[i].alias("value"))
        for i, n in enumerate(names)])))


def select_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    _rows, pre, _formats = _all_labelled_preprocessing(spark, base_dir)
    s = pre.fitted
    kept = [(i + 1, f["name"], v, bool(v is not None and v > VARIANCE_THRESHOLD))
            for i, (f, v) in enumerate(zip(s["features"], s["variance"]))]
    if not any(k[3] for k in kept):
        raise ValueError(f"no feature has variance above {VARIANCE_THRESHOLD}")
    return spark.createDataFrame(kept, "position int, feature string, variance double, kept boolean")


def feature_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    _rows, pre, formats = _all_labelled_preprocessing(spark, base_dir)
    s = pre.fitted
    parts = {f"{c}_{p}": c for c in formats for p in ("year", "month", "day")}
    rows = []
    for i, (f, v) in enumerate(zip(s["features"], s["variance"])):
        kind = "one_hot" if f["kind"] == "one_hot" else "numeric"
        rows.append((i + 1, f["name"], parts.get(f["source"], f["source"]), kind,
                     bool(v is not None and v > VARIANCE_THRESHOLD)))
    return spark.createDataFrame(rows, "position int, feature string, source_column string, kind string, "
                                       "kept_variance boolean")


def select_rfe(spark: SparkSession, base_dir: str) -> DataFrame:
    pm = passenger_model(spark, base_dir)
    names = pm.pre.feature_names()
    _kept, ranks = sel.recursive_elimination(pm.train_features, [KEY], len(names), RFE_KEEP,
                                             num_trees=150, seed=42)
    return spark.createDataFrame([(names[i], r == 1, int(r)) for i, r in sorted(ranks.items())],
                                 "feature string, kept boolean, rank int")


def train_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    pm = passenger_model(spark, base_dir)
    scored = pm.forest.transform(pm.train_features)
    acc = scored.agg(F.avg((F.col(mdl.PRED_INDEX_COL) == F.col("_label_idx")).cast("double")).alias("a"),
                     F.count(F.lit(1)).alias("n")).collect()[0]
    return spark.createDataFrame(
        [(pm.forest.getNumTrees, len(pm.pre.feature_names()), acc["n"], acc["a"])],
        "n_trees int, n_features int, n_train bigint, train_accuracy double")


def _test_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    pm = passenger_model(spark, base_dir)
    test = pm.rows.where(F.col("is_test")).drop("is_test")
    return mdl.predict(pm.model, test)


def predict_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return _test_predictions(spark, base_dir).select(
        KEY, col(TARGET).alias("label"), F.col(mdl.PREDICTED_COL).alias("prediction"))


def predict_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    return _test_predictions(spark, base_dir).select(
        KEY, col(TARGET).alias("label"), F.col(mdl.SCORE_COL).alias("score"))


def feature_importance_top(spark: SparkSession, base_dir: str) -> DataFrame:
    pm = passenger_model(spark, base_dir)
    return explain.importances_frame(spark, pm.forest, pm.pre.feature_names(), top=20)


def shap_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """TreeSHAP of the class-1 probability for the sampled current records."""
    key = memo_key(spark, base_dir, "shap")
    if key in MEMO:
        return MEMO[key].select(KEY, "feature", "shap")
    pm = passenger_model(spark, base_dir)
    sample = stored(sampled_records(spark, base_dir), "explained-records")
    cleaned = clean.expand_datetime(clean.drop_columns(sample, ex.MANIFEST_DROP), pm.date_formats)
    feats = apply_preprocessing(pm.pre.fitted, cleaned.drop(TARGET))
    MEMO[key] = tree_shap(pm.forest, feats, KEY, FEATURES_COL, pm.pre.feature_names()).persist()
    return MEMO[key].select(KEY, "feature", "shap")


def shap_top_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return explain.shap_top_features(shap_values(spark, base_dir), top=10)


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the fitted app-preset model, load it in a new session, score the
    test passengers, and check the scores match the model before saving."""
    result = app_model(spark, base_dir)
    path, rows_path = scratch_path(spark, "app-model"), scratch_path(spark, "app-test-rows")
    mdl.save_model(result.model, path)
    result.test.write.parquet(rows_path)
    other = spark.newSession()
    scored = mdl.predict(mdl.load_model(path, other), other.read.parquet(rows_path))
    scored_path = scratch_path(spark, "app-scored")
    scored.select(ex.ROW_ID, KEY, F.col(mdl.PREDICTED_COL).alias("after"),
                  F.col(mdl.SCORE_COL).alias("probability")).write.parquet(scored_path)
    after = spark.read.parquet(scored_path)
    mismatched = after.join(result.predictions, ex.ROW_ID, "full_outer").where(
        ~(F.col("after").eqNullSafe(F.col("prediction")) & F.col("probability").eqNullSafe(F.col("score")))).count()
    if mismatched:
        raise AssertionError(f"{mismatched} test rows score differently after reloading the model")
    return after.select(KEY, F.col("after").alias("prediction"), "probability")


def app_model(spark: SparkSession, base_dir: str) -> ex.ExperimentResult:
    key = memo_key(spark, base_dir, "app-experiment")
    if key not in MEMO:
        raw = read_table(spark, base_dir, "manifest")
        MEMO[key] = ex.run_experiment(raw, ex.APP_PRESET)
    return MEMO[key]
