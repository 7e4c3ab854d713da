"""Classification metrics over (group, label, prediction, score) tables.

Every metric is derived from two small aggregates computed in one pass:

* the confusion counts per (group, label, prediction), and
* the positive and negative counts per (group, distinct score).

Both are tiny next to the rows (groups x classes^2, groups x distinct
scores), so accuracy, weighted precision / recall / F1, the per-class
report, the confusion matrix, ROC points and AUC never rescan the
predictions.  Running totals over scores use a two-level scheme (ranges of
equal row count, then rows within a range) so that a group with very many
distinct scores is not ranked in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import range_parts


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _weight(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1)


def confusion_counts(df: DataFrame, by: Sequence[str], label: str = "label",
                     prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Rows per (group, label, prediction); ``weight`` names a count column
    when the input is already aggregated."""
    return df.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.sum(_weight(weight)).cast("long").alias("n"))


def class_stats(cm: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per (group, class): support, predicted, tp; classes are the union of
    label and prediction values."""
    pieces = F.array(
        F.struct(F.col("label").alias("cls"), F.col("n").alias("s"), F.lit(0).cast("long").alias("p"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))
                 .cast("long").alias("t")),
        F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("long").alias("s"),
                 F.col("n").alias("p"), F.lit(0).cast("long").alias("t")))
    return (cm.select(*by, F.inline(pieces))
            .groupBy(*by, "cls").agg(F.sum("s").alias("support"), F.sum("p").alias("predicted"),
                                     F.sum("t").alias("tp")))


def per_class_metrics(stats: DataFrame) -> DataFrame:
    return stats.select(
        "*",
        _safe_div(F.col("tp"), F.col("predicted")).alias("precision"),
        _safe_div(F.col("tp"), F.col("support")).alias("recall"),
        _safe_div(2 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1"))


def summary_metrics(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: n_rows, accuracy, weighted precision / recall / F1 and macro means."""
    m = per_class_metrics(stats)
    n = F.sum("support")
    return m.groupBy(*by).agg(
        n.alias("n_rows"),
        F.sum("tp").alias("_tp"),
        F.sum(F.col("support") * F.col("precision")).alias("_wp"),
        F.sum(F.col("support") * F.col("recall")).alias("_wr"),
        F.sum(F.col("support") * F.col("f1")).alias("_wf"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
    ).select(*by, "n_rows",
             _safe_div(F.col("_tp"), F.col("n_rows")).alias("accuracy"),
             _safe_div(F.col("_wp"), F.col("n_rows")).alias("precision_weighted"),
             _safe_div(F.col("_wr"), F.col("n_rows")).alias("recall_weighted"),
             _safe_div(F.col("_wf"), F.col("n_rows")).alias("f1_weighted"),
             "macro_precision", "macro_recall", "macro_f1")


def classification_report(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    m = per_class_metrics(stats)
    classes = m.select(*by, F.col("cls").cast("string").alias("row_name"), "precision", "recall", "f1",
                       F.col("support").cast("bigint").alias("support"))
    s = summary_metrics(stats, by)
    acc = s.select(*by, F.lit("accuracy").alias("row_name"), F.lit(None).cast("double").alias("precision"),
                   F.lit(None).cast("double").alias("recall"), F.col("accuracy").alias("f1"),
                   F.col("n_rows").cast("bigint").alias("support"))
    macro = s.select(*by, F.lit("macro avg").alias("row_name"), F.col("macro_precision").alias("precision"),
                     F.col("macro_recall").alias("recall"), F.col("macro_f1").alias("f1"),
                     F.col("n_rows").cast("bigint").alias("support"))
    weighted = s.select(*by, F.lit("weighted avg").alias("row_name"),
                        F.col("precision_weighted").alias("precision"),
                        F.col("recall_weighted").alias("recall"), F.col("f1_weighted").alias("f1"),
                        F.col("n_rows").cast("bigint").alias("support"))
    return classes.unionByName(acc).unionByName(macro).unionByName(weighted)


def confusion_matrix(cm: DataFrame, by: Sequence[str]) -> DataFrame:
    """Counts over every (actual, predicted) pair of each group's classes, zeros included.

    The class-pair grid is built per group from its own classes (a group
    with k classes yields k^2 cells), so it grows with classes, not rows.
    """
    classes = class_stats(cm, by).groupBy(*by).agg(F.collect_set("cls").alias("_classes"))
    grid = classes.select(*by, F.explode("_classes").alias("actual"), "_classes") \
        .select(*by, "actual", F.explode("_classes").alias("predicted"))
    counts = cm.select(*by, F.col("label").alias("actual"), F.col("prediction").alias("predicted"), "n")
    return grid.join(counts, [*by, "actual", "predicted"], "left").select(
        *by, "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def score_counts(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
                 positive=1, negative=0, weight: str | None = None) -> DataFrame:
    """Per (group, distinct score): positives and negatives; NULL scores left out."""
    w = _weight(weight)
    lab = F.col(label)
    return (df.where(F.col(score).isNotNull())
            .groupBy(*by, F.col(score).alias("score"))
            .agg(F.sum(F.when(lab == F.lit(positive), w).otherwise(0)).cast("long").alias("pos"),
                 F.sum(F.when(lab == F.lit(negative), w).otherwise(0)).cast("long").alias("neg"),
                 F.sum(F.when(~lab.isin(positive, negative), w).otherwise(0)).cast("long").alias("other")))


def running_by_score(sc: DataFrame, by: Sequence[str]) -> DataFrame:
    """Running tp / fp over scores in descending order, per group, plus totals.

    ``_bin`` numbers ranges of (group, score) that hold about equally many rows,
    however close together the scores lie, so no task orders a whole group.
    """
    binned = range_parts(sc, [*by, F.desc("score")], "_bin")
    totals = binned.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    bin_tot = binned.groupBy(*by, "_bin").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    wb = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bin_tot.select(*by, "_bin", F.coalesce(F.sum("_bp").over(wb), F.lit(0)).alias("_op"),
                             F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_on"))
    w = Window.partitionBy(*by, "_bin").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return binned.join(offsets, [*by, "_bin"]).join(totals, list(by)).select(
        *by, "score", "pos", "neg", "P", "N", "_bin",
        (F.col("_op") + F.sum("pos").over(w)).alias("tps"),
        (F.col("_on") + F.sum("neg").over(w)).alias("fps"))


def roc_auc(sc: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: P(score of a positive > score of a negative), ties counting half.

    Equals the trapezoid area under the ROC curve; NULL when a group lacks
    either class.  Computed as sum over scores of pos * (negatives below +
    neg / 2), which needs only each score's running negative count.
    """
    run = running_by_score(sc, by)
    below = F.col("N") - F.col("fps")
    return run.groupBy(*by).agg(
        F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("_u"),
        F.first("P").alias("P"), F.first("N").alias("N")
    ).select(*by, F.when((F.col("P") > 0) & (F.col("N") > 0),
                         F.col("_u") / (F.col("P").cast("double") * F.col("N"))).alias("roc_auc"))


def roc_auc_binned(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
                   bins: int = 10_000) -> DataFrame:
    """AUC from per-group score histograms of ``bins`` equal-width bins over
    the group's score range: a fixed-size state per group, whatever its size.
    Scores inside one bin count as ties."""
    scored = df.where(F.col(score).isNotNull())
    rng = scored.groupBy(*by).agg(F.max(score).alias("_hi"), F.min(score).alias("_lo"))
    width = F.col("_hi") - F.col("_lo")
    b = F.when(width > 0, F.least(F.floor((F.col(score) - F.col("_lo")) / width * bins),
                                  F.lit(bins - 1))).otherwise(F.lit(0))
    hist = scored.join(rng, list(by)).groupBy(*by, b.cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    return roc_auc(hist, by)


def roc_curve(sc: DataFrame, by: Sequence[str]) -> DataFrame:
    """ROC points per group: one per distinct score (descending), thinned to
    the first and last points and those where the second difference of the
    false- or true-positive counts is non-zero, after a (0, 0) point with a
    NULL threshold.

    Neighbours are looked up within score bins; a bin's edge rows take their
    neighbours from the adjacent non-empty bins through a per-bin table, so
    no group is ordered in one task.
    """
    run = running_by_score(sc, by)
    pt = F.struct(F.col("tps").alias("t"), F.col("fps").alias("f"))
    bounds = run.groupBy(*by, "_bin").agg(F.max_by(pt, "score").alias("_first"),
                                          F.min_by(pt, "score").alias("_last"))
    wb = Window.partitionBy(*by).orderBy("_bin")
    bounds = bounds.select(*by, "_bin", F.lag("_last").over(wb).alias("_pl"),
                           F.lead("_first").over(wb).alias("_nf"))
    w = Window.partitionBy(*by, "_bin").orderBy(F.desc("score"))
    staged = run.join(bounds, [*by, "_bin"]).select(
        "*",
        F.coalesce(F.lag("fps").over(w), F.col("_pl.f")).alias("_prev_f"),
        F.coalesce(F.lead("fps").over(w), F.col("_nf.f")).alias("_next_f"),
        F.coalesce(F.lag("tps").over(w), F.col("_pl.t")).alias("_prev_t"),
        F.coalesce(F.lead("tps").over(w), F.col("_nf.t")).alias("_next_t"))
    edge = F.col("_prev_f").isNull() | F.col("_next_f").isNull()
    bend = (((F.col("_next_f") - 2 * F.col("fps") + F.col("_prev_f")) != 0)
            | ((F.col("_next_t") - 2 * F.col("tps") + F.col("_prev_t")) != 0))
    pts = staged.where(edge | bend)
    start = sc.groupBy(*by).agg(F.count(F.lit(1)).alias("_k")).select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    body = pts.select(*by, F.col("score").alias("threshold"),
                      (F.col("fps") / F.col("N")).alias("fpr"), (F.col("tps") / F.col("P")).alias("tpr"))
    return start.unionByName(body)
