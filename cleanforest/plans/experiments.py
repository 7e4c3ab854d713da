"""End-to-end experiments: clean, split, preprocess, select, train, evaluate, explain.

An experiment is a configuration (:class:`ExperimentConfig`) applied to one
raw table.  Three presets are provided: app (mean imputation, no outlier
removal), batch (median imputation, IQR fences, Yeo-Johnson) and notebook
(nearest-neighbour imputation, isolation forest, log1p, variance threshold
and elimination to 32 features).  Every fitted statistic comes from training rows only; the
cleaned table is stored once with a stable row id, so the split, the
fits and the scoring all see the same rows even if executors are lost.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col, split_roles
from ..operators import clean, evaluate, explain, outliers, split
from ..operators import model as mdl
from ..operators import select as sel
from ..operators.preprocess import FEATURES_COL, LABEL_INDEX_COL, PreprocessOptions, fit_preprocessing
from ..session import scratch_path, stored

ROW_ID = "_row_id"
OUTLIER_METHODS = ("None", "IQR", "IsolationForest")


# Columns with nearly as many values as rows, whichever table they come from.
FREE_TEXT = ("name", "ticket", "cabin", "sailing_code", "recorded_at", "postcode", "notes")
TEXT_BUCKETS = 32


@dataclass(frozen=True)
class ExperimentConfig:
    target: str
    drop_columns: tuple[str, ...] = ()
    dedupe: bool = True
    imputation: str = "Mean"
    outlier_method: str = "None"
    skew: str = "None"
    encoding: str = "One-Hot"
    variance_threshold: float = 0.0
    rfe_n_features: int = 0
    test_size: float = 0.2
    seed: int = 42
    num_trees: int = mdl.FOREST_TREES
    rfe_trees: int = 150
    max_depth: int = mdl.FOREST_DEPTH
    pdp_features: tuple[str, ...] = ()
    hashed_columns: tuple[str, ...] = FREE_TEXT

    def options(self) -> PreprocessOptions:
        return PreprocessOptions(self.imputation, self.skew, self.encoding, self.variance_threshold)

    def validate(self) -> None:
        self.options().validate()
        if self.outlier_method not in OUTLIER_METHODS:
            raise ValueError(f"outlier method must be one of {OUTLIER_METHODS}, got {self.outlier_method!r}")
        if not 0 < self.test_size < 1:
            raise ValueError("test size must be strictly between 0 and 1")
        if self.rfe_n_features < 0:
            raise ValueError("the number of features to keep must be at least 0")


# Free text and capture bookkeeping in the manifest.
MANIFEST_DROP = ("name", "ticket", "cabin", "sailing_code", "recorded_at")
PDP_FEATURES = ("age", "fare", "pclass")

APP_PRESET = ExperimentConfig(target="survived", drop_columns=MANIFEST_DROP, pdp_features=PDP_FEATURES)
BATCH_PRESET = replace(APP_PRESET, imputation="Median", outlier_method="IQR", skew="Yeo-Johnson")
NOTEBOOK_PRESET = replace(APP_PRESET, imputation="KNN", outlier_method="IsolationForest", skew="Log1p",
                          variance_threshold=0.17, rfe_n_features=32, test_size=0.25)


@dataclass
class CleanedTable:
    rows: DataFrame            # stored, with a stable row id
    numeric: list[str]
    categorical: list[str]
    date_formats: dict[str, str]


@dataclass
class ExperimentResult:
    config: ExperimentConfig
    metrics: dict
    n_train: int
    n_test: int
    stratified: bool
    model: PipelineModel
    labels: list
    feature_names: list[str]
    predictions: DataFrame
    confusion: DataFrame
    roc_points: DataFrame
    importances: DataFrame
    train: DataFrame
    test: DataFrame
    cleaned: CleanedTable
    extras: dict = field(default_factory=dict)

    def release(self) -> None:
        """Drop the cached predictions once the results are no longer needed."""
        self.predictions.unpersist()


def clean_for_experiment(raw: DataFrame, cfg: ExperimentConfig) -> CleanedTable:
    """Drop columns, NaN to NULL, distinct rows, labelled rows, dates expanded,
    outliers removed; then stored with a stable row id."""
    if clean_target(raw, cfg) is None:
        raise ValueError(f"target column {cfg.target!r} is not in the table")
    rows, formats = clean.clean_rows(raw, cfg.target, drop=cfg.drop_columns, dedupe=cfg.dedupe)
    numeric, categorical = split_roles(rows, target=cfg.target)
    if cfg.outlier_method != "None":
        rows = outliers.remove_outliers(stored(rows, "labelled-rows"), numeric, cfg.outlier_method, seed=cfg.seed)
    # The id comes from the row's content: however the files are cut, the same rows are held out.
    content = F.xxhash64(*[col(c) for c in rows.columns])
    if not cfg.dedupe:
        copy = F.row_number().over(Window.partitionBy(content).orderBy(content))
        rows = rows.withColumn("_copy", copy)
        content = F.xxhash64(*[col(c) for c in rows.columns])
    with_id = hash_text(rows.select(content.alias(ROW_ID), "*").drop("_copy"),
                        tuple(c for c in categorical if c.lower() in cfg.hashed_columns))
    return CleanedTable(stored(with_id, "cleaned-rows"), numeric, categorical, formats)


def hash_text(rows: DataFrame, columns: tuple[str, ...], buckets: int = TEXT_BUCKETS) -> DataFrame:
    """Replace free text by one of ``buckets`` codes, so that such a column gives
    as many features on a small table as on a large one.  Rows to score with the
    fitted model need the same step."""
    names = {c.lower() for c in columns}
    code = lambda c: F.when(c.isNotNull(), F.format_string("h%02d", F.pmod(F.xxhash64(c), F.lit(buckets))))
    return rows.select(*[code(col(c)).alias(c) if c.lower() in names else col(c) for c in rows.columns])


def clean_target(raw: DataFrame, cfg: ExperimentConfig) -> str | None:
    return cfg.target if cfg.target in raw.columns else None


def fit_model(train: DataFrame, cleaned: CleanedTable, cfg: ExperimentConfig, labels: list, donor_path: str):
    """Fit preprocessing, feature selection and forest on ``train`` alone: the
    preprocessing, the forest, and the whole model.  ``donor_path`` takes the rows
    that nearest-neighbour imputation searches, so it must live as long as the model."""
    pre = fit_preprocessing(train, cleaned.numeric, cleaned.categorical, cfg.options(), target=cfg.target,
                            labels=labels, key=ROW_ID, donor_path=donor_path)
    features = pre.transform(train).select(ROW_ID, LABEL_INDEX_COL, FEATURES_COL)
    if cfg.imputation == "KNN":  # other features cost less to work out again than to keep
        features = stored(features, "features")
    if cfg.rfe_n_features > 0:
        selected = pre.fitted["selected"]
        kept, _ranks = sel.recursive_elimination(features, [ROW_ID], len(selected), cfg.rfe_n_features,
                                                 num_trees=cfg.rfe_trees, max_depth=cfg.max_depth, seed=cfg.seed)
        pre = pre.with_selection([selected[i] for i in kept])
        features = sel.slice_features(features, kept)
    forest = mdl.fit_forest(features, [ROW_ID], num_trees=cfg.num_trees, max_depth=cfg.max_depth, seed=cfg.seed)
    label_type = train.schema[cfg.target].dataType.simpleString()
    return pre, forest, mdl.assemble(pre, forest, labels, label_type)


def dependence_curves(result: ExperimentResult, per_class: bool = False) -> DataFrame:
    """Partial dependence of the model on the configured features, or on the first
    two numeric columns where the table has none of them."""
    wanted = {f.lower() for f in result.config.pdp_features}
    numeric = result.cleaned.numeric
    features = [c for c in numeric if c.lower() in wanted] or numeric[:2]
    grids = explain.pdp_grids(result.cleaned.rows, features)
    return explain.partial_dependence_vectorised(result.model, result.train, grids, per_class)


def run_experiment(raw: DataFrame, cfg: ExperimentConfig, cleaned: CleanedTable | None = None) -> ExperimentResult:
    cfg.validate()
    spark = raw.sparkSession
    cleaned = cleaned or clean_for_experiment(raw, cfg)
    data = cleaned.rows
    split_rows, info = split.train_test_split(data, cfg.target, cfg.test_size, seed=cfg.seed,
                                              key_cols=[ROW_ID])
    split_rows = stored(split_rows, "split-rows")
    train = split_rows.where(~F.col("is_test")).drop("is_test")
    test = split_rows.where(F.col("is_test")).drop("is_test")
    labels = mdl.sorted_labels(info["class_sizes"].keys())
    pre, forest, model = fit_model(train, cleaned, cfg, labels, scratch_path(spark, "knn-donors"))
    predictions = mdl.predict(model, test).select(
        ROW_ID, col(cfg.target).alias("label"), F.col(mdl.PREDICTED_COL).alias("prediction"),
        F.col(mdl.SCORE_COL).alias("score")).persist()
    metrics, confusion, roc_points = evaluate_predictions(predictions, labels)
    names = pre.feature_names()
    importances = explain.importances_frame(spark, forest, names)
    result = ExperimentResult(cfg, metrics, info["n_train"], info["n_test"], info["stratified"], model,
                              labels, names, predictions, confusion, roc_points, importances, train, test,
                              cleaned)
    if cfg.pdp_features:
        result.extras["partial_dependence"] = dependence_curves(result)
    return result


def evaluate_predictions(predictions: DataFrame, labels: list) -> tuple[dict, DataFrame, DataFrame]:
    """Test metrics (one small aggregation), confusion matrix and ROC points."""
    g = ["_g"]
    scored = predictions.select(F.lit(0).alias("_g"), "label", "prediction", "score")
    stats = evaluate.class_stats(evaluate.confusion_counts(scored, g), g)
    summary = evaluate.summary_metrics(stats, g).collect()
    metrics = summary[0].asDict() if summary else {}
    binary = len(labels) == 2
    roc_points = predictions.sparkSession.createDataFrame([], "threshold double, fpr double, tpr double")
    metrics["roc_auc"] = None
    if binary:
        sc = evaluate.score_counts(scored, g, positive=labels[1], negative=labels[0])
        auc = evaluate.roc_auc(sc, g).collect()
        metrics["roc_auc"] = auc[0]["roc_auc"] if auc else None
        roc_points = evaluate.roc_curve(sc, g).drop("_g")
    metrics.pop("_g", None)
    confusion = evaluate.confusion_matrix(evaluate.confusion_counts(scored, g), g).drop("_g")
    return metrics, confusion, roc_points


METRIC_SCHEMA = ("accuracy double, precision_weighted double, recall_weighted double, "
                 "f1_weighted double, roc_auc double, n_train bigint, n_test bigint")


def metrics_row(spark, result: ExperimentResult, with_stratified: bool = False) -> DataFrame:
    m = result.metrics
    row = [m.get("accuracy"), m.get("precision_weighted"), m.get("recall_weighted"),
           m.get("f1_weighted"), m.get("roc_auc"), result.n_train, result.n_test]
    schema = METRIC_SCHEMA
    if with_stratified:
        row.append(result.stratified)
        schema += ", stratified boolean"
    return spark.createDataFrame([tuple(row)], schema)
