"""Feature preparation as a Spark ML estimator / model pair.

:func:`fit_preprocessing` fits, on training rows only, the numeric branch
(imputation, optional skew correction, standard scaling) and the categorical
branch (most-frequent imputation, one-hot or ordinal encoding), then the
optional variance threshold.  The fitted :class:`PreprocessingModel` holds
every statistic as JSON in a single ML ``Param``, so it saves and loads with
the rest of a ``PipelineModel``, and its ``transform`` is one projection of
native expressions ending in a ``features`` vector — usable in batch and in
Structured Streaming alike (nearest-neighbour imputation, which needs a
join to the stored donors, is batch-only).

Feature order follows the model input: numeric columns in table order, then
each categorical column's one-hot block (or its ordinal code).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col
from ..session import stored
from . import impute, iterative, knn, transform

IMPUTATIONS = ("Mean", "Median", "KNN", "Iterative")
SKEWS = ("None", "Log1p", "Yeo-Johnson")
ENCODINGS = ("One-Hot", "Ordinal")

FEATURES_COL = "features"
LABEL_INDEX_COL = "_label_idx"


@dataclass(frozen=True)
class PreprocessOptions:
    imputation: str = "Mean"
    skew: str = "None"
    encoding: str = "One-Hot"
    variance_threshold: float = 0.0
    n_neighbors: int = 5

    def validate(self) -> None:
        if self.imputation not in IMPUTATIONS:
            raise ValueError(f"imputation must be one of {IMPUTATIONS}, got {self.imputation!r}")
        if self.skew not in SKEWS:
            raise ValueError(f"skew strategy must be one of {SKEWS}, got {self.skew!r}")
        if self.encoding not in ENCODINGS:
            raise ValueError(f"encoding must be one of {ENCODINGS}, got {self.encoding!r}")
        if self.variance_threshold is None or self.variance_threshold < 0:
            raise ValueError("variance threshold must be at least 0")


class PreprocessingModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted preprocessing; ``state`` is its JSON-serialised statistics."""

    state = Param(Params._dummy(), "state", "fitted statistics as JSON",
                  typeConverter=TypeConverters.toString)

    def __init__(self, state: str = "{}"):
        super().__init__()
        self._setDefault(state="{}")
        self._set(state=state)

    @property
    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.state))

    def feature_names(self, selected_only: bool = True) -> list[str]:
        s = self.fitted
        names = [f["name"] for f in s["features"]]
        return [names[i] for i in s["selected"]] if selected_only else names

    def with_selection(self, selected: Sequence[int]) -> "PreprocessingModel":
        s = self.fitted
        s["selected"] = list(selected)
        return PreprocessingModel(json.dumps(s))

    def _transform(self, df: DataFrame) -> DataFrame:
        return apply_preprocessing(self.fitted, df)


def _numeric_block(s: dict, df: DataFrame) -> DataFrame:
    """Imputed numeric values as ``_n{i}`` columns appended to ``df``."""
    numeric = s["numeric"]
    names = {c: f"_n{i}" for i, c in enumerate(numeric)}
    how = s["imputation"]
    if how in ("Mean", "Median"):
        fills = s["num_fill"]
        return df.select("*", *[impute.fill_expr(col(c), fills.get(c)).alias(names[c]) for c in numeric])
    if how == "Iterative":
        model = iterative.IterativeImputerModel.from_json(s["iterative"])
        renamed = df.select("*", *[col(c).cast("double").alias(names[c]) for c in numeric])
        # Replay the fitted regressions on the numeric copies.
        on_copies = iterative.IterativeImputerModel(
            [names[c] for c in model.columns], {names[c]: v for c, v in model.means.items()},
            [{"column": names[st["column"]], "predictors": [names[p] for p in st["predictors"]],
              "coef": st["coef"], "intercept": st["intercept"]} for st in model.steps])
        return on_copies.transform(renamed)
    if how == "KNN":
        k = s["knn"]
        staged = df.select("*", *[col(c).cast("double").alias(names[c]) for c in numeric])
        donors = df.sparkSession.read.parquet(k["donors"])
        key = k["key"]
        feats = [names[c] for c in numeric]
        donor_frame = donors.select(col(key), *[col(c).cast("double").alias(names[c]) for c in numeric])
        filled = knn.knn_impute(staged.select(key, *feats), key, feats, n_neighbors=k["n_neighbors"],
                                donors=donor_frame)
        fill_means = s["num_fill"]
        filled = filled.select(col(key).alias("_knn_key"),
                               *[F.coalesce(F.col(f), F.lit(fill_means.get(c))).alias(f"_k_{f}")
                                 for c, f in names.items()])
        joined = staged.join(filled, col(key) == F.col("_knn_key"), "left")
        return joined.select(*[col(c) for c in df.columns],
                             *[F.col(f"_k_{names[c]}").alias(names[c]) for c in numeric])
    raise ValueError(f"unknown imputation {how!r}")


def _numeric_expr(s: dict, c: str, x: Column) -> Column:
    skew = s["skew"]
    if skew == "Log1p":
        x = transform.log1p_expr(x)
    elif skew == "Yeo-Johnson":
        lam, m, sd = s["yj"][c]
        x = transform.yeo_johnson_scaled_expr(x, lam, m, sd)
    mean, sd = s["scale"][c]
    return transform.scale_expr(x, mean, sd)


def _categorical_exprs(s: dict, c: str) -> list[Column]:
    fill = s["cat_fill"].get(c)
    x = col(c).cast("string")
    if fill is not None:
        x = F.coalesce(x, F.lit(fill))
    vocab = s["vocab"][c]
    if s["encoding"] == "One-Hot":
        return [F.coalesce((x == F.lit(v)).cast("double"), F.lit(0.0)) for v in vocab]
    return [transform.ordinal_expr(x, vocab)]


def feature_exprs(s: dict) -> list[Column]:
    """Every model input (before selection), in feature order, over the
    numeric block's ``_n{i}`` columns and the raw categorical columns."""
    exprs = [_numeric_expr(s, c, F.col(f"_n{i}")) for i, c in enumerate(s["numeric"])]
    for c in s["categorical"]:
        exprs.extend(_categorical_exprs(s, c))
    return exprs


def apply_preprocessing(s: dict, df: DataFrame, keep_all: bool = False) -> DataFrame:
    """Append the ``features`` vector (selected features) and, when the target
    column is present, the label index."""
    staged = _numeric_block(s, df)
    exprs = feature_exprs(s)
    chosen = exprs if keep_all else [exprs[i] for i in s["selected"]]
    extra = []
    target = s.get("target")
    if target and target in df.columns:
        labels = s["labels"]
        idx = F.lit(None).cast("double")
        for i, v in reversed(list(enumerate(labels))):
            idx = F.when(col(target) == F.lit(v), F.lit(float(i))).otherwise(idx)
        extra.append(idx.alias(LABEL_INDEX_COL))
    vec = array_to_vector(F.array(*chosen)) if chosen else array_to_vector(F.array().cast("array<double>"))
    return staged.select(*[col(c) for c in df.columns], *extra, vec.alias(FEATURES_COL))


def feature_columns(s: dict, df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """The input rows with every feature (selected or not) as its own double column."""
    staged = _numeric_block(s, df)
    exprs = feature_exprs(s)
    names = list(names) if names is not None else [f"_f{i}" for i in range(len(exprs))]
    return staged.select(*[col(c) for c in df.columns], *[e.alias(n) for e, n in zip(exprs, names)])


def fit_imputation(train: DataFrame, numeric: Sequence[str], options: PreprocessOptions, key: str | None,
                   donor_path: str | None) -> dict:
    """What fills missing numbers: means or medians, regressions, or a donor table."""
    s: dict = {"numeric": list(numeric), "imputation": options.imputation}
    means = impute.fit_means(train, numeric)
    if options.imputation == "Median":
        s["num_fill"] = impute.fit_medians(train, numeric)
    else:
        s["num_fill"] = means
    if options.imputation == "Iterative":
        s["iterative"] = iterative.fit_iterative_imputer(train, numeric).to_json()
    if options.imputation == "KNN":
        if key is None or donor_path is None:
            raise ValueError("nearest-neighbour imputation needs a row key and a donor table path")
        train.select(col(key), *[col(c).cast("double").alias(c) for c in numeric]) \
            .write.mode("overwrite").parquet(donor_path)
        s["knn"] = {"donors": donor_path, "key": key, "n_neighbors": options.n_neighbors}
    return s


def forest_rows(train: DataFrame, rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                options: PreprocessOptions, key: str, donor_path: str) -> DataFrame:
    """``rows`` with columns ``numeric`` and ``text``: arrays of the features with missing
    values filled from ``train``, as tree models over text values take them.

    Steps that keep the order of numbers (standardising, Yeo-Johnson) change no split
    and are left out; log1p is applied, as it makes all negative numbers equal.
    """
    s = fit_imputation(train, numeric, options, key, donor_path)
    fills = impute.fit_modes(train, categorical)
    number = transform.log1p_expr if options.skew == "Log1p" else lambda x: x
    return _numeric_block(s, rows).select(
        *[col(c) for c in rows.columns],
        F.array(*[number(F.col(f"_n{i}")) for i in range(len(numeric))]).cast("array<double>").alias("numeric"),
        F.array(*[F.coalesce(col(c).cast("string"), F.lit(fills.get(c)), F.lit("")) for c in categorical])
        .cast("array<string>").alias("text"))


def fit_preprocessing(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                      options: PreprocessOptions, target: str | None = None,
                      labels: Sequence | None = None, key: str | None = None,
                      donor_path: str | None = None) -> PreprocessingModel:
    """Fit every statistic on ``train`` (NaN already NULL).

    ``key`` and ``donor_path`` are needed for nearest-neighbour imputation:
    the training rows' numeric values are written there as the donor table.
    """
    options.validate()
    numeric, categorical = list(numeric), list(categorical)
    s: dict = {"numeric": numeric, "categorical": categorical, "imputation": options.imputation,
               "skew": options.skew, "encoding": options.encoding, "target": target,
               "labels": list(labels) if labels is not None else None}
    s |= fit_imputation(train, numeric, options, key, donor_path)
    # Statistics after imputation (and skew correction) come from the imputed training rows.
    s["scale"] = {c: [0.0, 1.0] for c in numeric}
    s["yj"] = {}
    staged = _numeric_block(s, train)
    if options.imputation == "KNN" or options.skew == "Yeo-Johnson":  # a search, or many passes
        staged = stored(staged.select(*[f"_n{i}" for i in range(len(numeric))], *[col(c) for c in categorical]), "imputed")
    imputed = {c: F.col(f"_n{i}") for i, c in enumerate(numeric)}
    if options.skew == "Yeo-Johnson":
        view = staged.select(*[imputed[c].alias(c) for c in numeric])
        s["yj"] = {c: list(v) for c, v in transform.fit_yeo_johnson_scaler(view, numeric).items()}
    skewed = staged.select(*[_skew_only(s, c, imputed[c]).alias(c) for c in numeric])
    s["scale"] = {c: list(v) for c, v in transform.fit_standard_scaler(skewed, numeric).items()}
    s["cat_fill"] = impute.fit_modes(train, categorical)
    filled = impute.impute(train.select(*[col(c) for c in categorical]), s["cat_fill"], text=True)
    s["vocab"] = transform.fit_vocabularies(filled, categorical)
    features = [{"name": c, "source": c, "kind": "numeric"} for c in numeric]
    for c in categorical:
        if options.encoding == "One-Hot":
            features += [{"name": f"{c}_{v}", "source": c, "kind": "one_hot", "value": v}
                         for v in s["vocab"][c]]
        else:
            features.append({"name": c, "source": c, "kind": "ordinal"})
    s["features"] = features
    s["selected"] = list(range(len(features)))
    variances = feature_variances(s, staged)
    s["variance"] = variances
    if options.variance_threshold > 0:
        kept = [i for i, v in enumerate(variances) if v is not None and v > options.variance_threshold]
        if not kept:
            raise ValueError(f"no feature has variance above {options.variance_threshold}")
        s["selected"] = kept
    return PreprocessingModel(json.dumps(s))


def _skew_only(s: dict, c: str, x: Column) -> Column:
    if s["skew"] == "Log1p":
        return transform.log1p_expr(x)
    if s["skew"] == "Yeo-Johnson":
        lam, m, sd = s["yj"][c]
        return transform.yeo_johnson_scaled_expr(x, lam, m, sd)
    return x


def feature_variances(s: dict, staged: DataFrame) -> list[float | None]:
    """Population variance of every transformed feature over the staged rows."""
    exprs = feature_exprs(s)
    if not exprs:
        return []
    row = staged.agg(*[F.var_pop(e).alias(f"v{i}") for i, e in enumerate(exprs)]).collect()[0]
    return [row[f"v{i}"] for i in range(len(exprs))]
