"""Model explanation: impurity importances, partial dependence and SHAP."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from ..functions.quantiles import PLOTTING, exact_quantiles, small_distinct_values
from . import model as mdl

GRID_POINTS = 100
_CURVE = "feature string, grid_value double, average double"
_CURVES = "feature string, grid_value double, class string, average double"


def importances_frame(spark, forest: RandomForestClassificationModel, names: Sequence[str],
                      top: int | None = 20) -> DataFrame:
    """(rank, feature, importance): mean normalised impurity decrease, largest first,
    ties by feature name."""
    values = forest.featureImportances.toArray()
    rows = [(str(n), float(values[i]) if i < len(values) else 0.0) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.col("feature"))
    # The window orders one row per model feature (bounded by the feature count).
    ranked = df.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")
    return ranked.where(F.col("rank") <= top) if top else ranked


def pdp_grids(df: DataFrame, features: Sequence[str], points: int = GRID_POINTS) -> dict[str, list[float]]:
    """Per feature: its distinct values when fewer than ``points``, else
    ``points`` even steps from the 5th to the 95th percentile (plotting
    positions n p + 0.4 + 0.2 p); NULL values left out."""
    features = [f for f in features if f in df.columns]
    if not features:
        return {}
    few = small_distinct_values(df, features, points)
    many = [f for f in features if few[f] is None]
    q = exact_quantiles(df, many, [0.05, 0.95], method=PLOTTING) if many else {}
    grids = {}
    for f in features:
        if few[f] is not None:
            grids[f] = [float(v) for v in few[f]]
        else:
            lo, hi = q[f]
            grids[f] = [] if lo is None else [float(v) for v in np.linspace(lo, hi, points)]
    return grids


def grid_frame(spark, grids: dict[str, list[float]]) -> DataFrame:
    rows = [(f, i + 1, v) for f, vals in grids.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "feature string, point int, grid_value double")


def label_text(value) -> str:
    """A label as text: whole numbers without a decimal point, booleans in lower case."""
    if isinstance(value, bool):
        return str(value).lower()
    return str(int(value)) if isinstance(value, float) and value.is_integer() else str(value)


def _explained_classes(model: PipelineModel, per_class: bool) -> list[tuple[int, str]]:
    """Index and text of the classes whose probability is averaged: all, or the greater of two."""
    labels = [label_text(v) for v in model.stages[-1].label_values()]
    return list(enumerate(labels)) if per_class else list(enumerate(labels))[-1:]


def partial_dependence(model: PipelineModel, rows: DataFrame, grids: dict[str, list[float]],
                       per_class: bool = False) -> DataFrame:
    """Mean predicted probability with one raw feature forced to each grid value.

    The grid (at most a few hundred values, fixed by ``grids``) is attached to
    every row by a narrow ``inline`` of a literal array — no join — and the
    whole model, imputation included, is re-applied to the forced rows.
    """
    if not any(grids.values()):
        return rows.sparkSession.createDataFrame([], _CURVES if per_class else _CURVE)
    entries = F.array(*[F.struct(F.lit(f).alias("_pf"), F.lit(float(v)).alias("_pv"))
                        for f, vals in grids.items() for v in vals])
    forced = rows.select("*", F.inline(entries))
    forced = forced.select(*[
        F.when(F.col("_pf") == F.lit(c), F.col("_pv")).otherwise(col(c).cast("double")).alias(c)
        if c in grids else col(c) for c in rows.columns], "_pf", "_pv")
    neighbours = model.stages[0].fitted.get("knn")
    if neighbours:  # its imputation joins by row key, so every forced copy needs its own
        key = neighbours["key"]
        forced = forced.withColumn(key, F.xxhash64(col(key), "_pf", "_pv"))
    probs = vector_to_array(F.col(mdl.PROBA_COL))
    wide = model.transform(forced).select("_pf", "_pv", F.inline(F.array(*[
        F.struct(F.lit(name).alias("class"), F.coalesce(F.get(probs, F.lit(i)), F.lit(0.0)).alias("p"))
        for i, name in _explained_classes(model, per_class)])))
    means = wide.groupBy(F.col("_pf").alias("feature"), F.col("_pv").alias("grid_value"), "class").agg(
        F.avg("p").alias("average"))
    return means if per_class else means.drop("class")


def partial_dependence_vectorised(model: PipelineModel, rows: DataFrame,
                                  grids: dict[str, list[float]], per_class: bool = False) -> DataFrame:
    """Partial dependence without re-running the model per forced row.

    With mean or median imputation, forcing one raw numeric feature changes
    only that feature's transformed value, which is the same for every row:
    the grid is transformed once (a tiny projection through the model's own
    expressions) and each row is prepared once.  Inside ``mapInPandas`` a
    NumPy copy of the forest walks each batch down every tree with the
    forced input left free (:meth:`ForestArrays.dependence_sums`), which
    gives exact per-grid-value sums at the cost of about one scoring pass;
    only those sums leave the task.  Other imputations fall back to
    :func:`partial_dependence`.
    """
    import pandas as pd
    from pyspark.sql import types as T

    from ..session import ship_package, spread_for_compute
    from .forest_arrays import forest_arrays
    from .preprocess import _numeric_expr, apply_preprocessing

    pre, forest = model.stages[0], model.stages[1]
    s = pre.fitted
    if s["imputation"] not in ("Mean", "Median") or not any(grids.values()):
        return partial_dependence(model, rows, grids, per_class)
    spark = rows.sparkSession
    ship_package(spark)
    selected = s["selected"]
    numeric = s["numeric"]
    plan = []  # (feature, grid value, slot in the model input or -1, transformed value)
    for f, values in grids.items():
        slot = selected.index(numeric.index(f)) if f in numeric and numeric.index(f) in selected else -1
        if not values:
            continue
        if slot >= 0:
            i = numeric.index(f)
            g = spark.createDataFrame([(float(v),) for v in values], "v double")
            moved = [r[0] for r in g.select(_numeric_expr(s, f, F.col("v"))).collect()]
        else:
            moved = [0.0] * len(values)
        plan += [(f, float(v), slot, float(m)) for v, m in zip(values, moved)]
    arrays = spark.sparkContext.broadcast(forest_arrays(forest, spark))
    classes = _explained_classes(model, per_class)
    prepared = spread_for_compute(
        apply_preprocessing(s, rows).select(vector_to_array(mdl.FEATURES_COL).alias("_x")))
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("grid_value", T.DoubleType()),
                           T.StructField("class", T.StringType()), T.StructField("total", T.DoubleType()), T.StructField("n", T.LongType())])

    by_feature: dict[str, tuple[int, list[float], list[float]]] = {}
    for f, v, slot, m in plan:
        entry = by_feature.setdefault(f, (slot, [], []))
        entry[1].append(v)
        entry[2].append(m)

    def score(batches):
        forest_np = arrays.value
        spans = {slot: forest_np.leaf_intervals(slot) for slot, _v, _m in by_feature.values()}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["_x"].to_numpy())
            out = []
            for f, (slot, values, moved) in by_feature.items():
                sums = forest_np.dependence_sums(x, slot, np.asarray(moved), spans[slot])
                for i, name in classes:  # a class without training rows may lie beyond the forest's
                    totals = sums[i] if i < len(sums) else np.zeros(len(values))
                    out += [(f, v, name, float(t), len(pdf)) for v, t in zip(values, totals)]
            yield pd.DataFrame(out, columns=schema.names)

    partial = prepared.mapInPandas(score, schema)
    means = partial.groupBy("feature", "grid_value", "class").agg((F.sum("total") / F.sum("n")).alias("average"))
    return means if per_class else means.drop("class")


def shap_top_features(shap: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` features by mean |shap| over the explained rows, ties by name."""
    means = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    # One row per model feature: the ranking window is bounded by the feature count.
    w = Window.orderBy(F.desc("mean_abs_shap"), F.col("feature"))
    return means.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs_shap") \
        .where(F.col("rank") <= top)
