"""Models for all uploaded files at once: one forest per file, judged on held-out rows.

Files have any columns, so their rows travel as arrays of numbers and of text.  The
forests of all files are grown in the same jobs; a file that cannot be trained is
reported and leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import DATE_FORMATS, parse_date
from ..operators import evaluate as ev
from ..operators import forest_batch as fb
from ..session import scratch_path, stored
from .uploads import CleanedUploads, cleaned_uploads

TEST_SHARE, SEED, TREES, TOP_FEATURES = 0.2, 42, 300, 20
MAIN_FEATURES = ("age", "fare", "pclass")
SPEC = fb.ForestSpec(trees=TREES, seed=SEED)


def feature_columns(cleaned: CleanedUploads) -> DataFrame:
    """Per upload: its numeric, date and text features and the type of its target.

    Each feature is (position in the file, name, date layout).
    """
    named = cleaned.layout.select("upload_id", "kept", "target", F.posexplode("names").alias("place", "column_name"))
    known = (named.where(F.array_contains("kept", F.col("column_name")))
             .withColumn("position", (F.col("place") + 1).cast("int"))
             .join(cleaned.types, ["upload_id", "position"], "left")
             .join(cleaned.dates.select("upload_id", "column_name", "fmt"), ["upload_id", "column_name"], "left"))
    kind = F.when(F.col("column_name") == F.col("target"), F.lit("target")).when(F.col("fmt").isNotNull(), F.lit("date")).when(
        F.coalesce("spark_type", F.lit("double")).isin("bigint", "double"), F.lit("number")).otherwise(F.lit("text"))
    found = F.struct("position", F.col("column_name").alias("name"), "fmt")
    listed = lambda name: F.sort_array(F.collect_list(F.when(F.col("kind") == name, found))).alias(f"{name}s")
    return known.withColumn("kind", kind).groupBy("upload_id").agg(
        F.first("target").alias("target"), listed("number"), listed("date"), listed("text"),
        F.max(F.when(F.col("kind") == "target", F.coalesce("spark_type", F.lit("double")))).alias("target_type"))


def feature_rows(cleaned: CleanedUploads, features: DataFrame) -> DataFrame:
    """Columns (upload_id, key, class, fractional, numeric, text) of every cleaned row.

    ``class`` is the label as text: whole numbers without a decimal point.
    """
    joined = cleaned.rows.drop("target").join(features, "upload_id").withColumn(
        "by_place", F.map_from_entries(F.transform("cells", lambda c: F.struct(c["position"], c["v"]))))
    value = lambda feature: F.try_element_at("by_place", feature["position"])

    def parts(feature: Column) -> Column:
        day = F.lit(None).cast("date")
        for layout, _shape in DATE_FORMATS:
            day = F.when(feature["fmt"] == layout, parse_date(value(feature), layout)).otherwise(day)
        return F.array(*[part(day).cast("double") for part in (F.year, F.month, F.dayofmonth)])

    label = F.filter("cells", lambda c: c["column_name"] == F.col("target"))[0]["v"]
    number = label.try_cast("double")
    whole = F.when(number == F.floor(number), number.cast("decimal(38,0)").cast("string")).otherwise(label)
    return joined.select(
        "upload_id", F.col("line_no").cast("long").alias("key"),
        F.when(F.col("target_type") == "double", whole).otherwise(label).alias("class"),
        F.coalesce((F.col("target_type") == "double") & (number != F.floor(number)), F.lit(False)).alias("fractional"),
        F.concat(F.transform("numbers", lambda f: value(f).try_cast("double")), F.flatten(F.transform("dates", parts))).alias("numeric"),
        F.transform("texts", value).alias("text"),
        F.col("target_type").isin("bigint", "double").alias("in_order"))


def split_uploads(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each upload's classes with their number and share of the test rows, and the rows
    with ``label`` and ``is_test``.

    A fifth is held out, rounded up.  Where every class has two rows, classes share the
    test rows by largest remainder, ties to the smaller class; else they are not told apart.
    """
    upload = Window.partitionBy("upload_id")
    order = F.struct(F.when(F.col("in_order"), F.col("class").try_cast("double")), F.col("class"))
    sizes = rows.groupBy("upload_id", "class", "in_order").agg(F.count(F.lit(1)).alias("rows"))
    sizes = sizes.select("*", F.sum("rows").over(upload).alias("total"), F.count(F.lit(1)).over(upload).alias("n_classes"),
                         (F.min("rows").over(upload) >= 2).alias("stratified"),
                         (F.row_number().over(upload.orderBy(order)) - 1).cast("int").alias("label"))
    held = F.ceil(F.col("total") * F.lit(TEST_SHARE).cast("decimal(2,1)")).cast("long")
    # Whole-number shares: floor(rows * held / total), then one more for the largest remainders.
    sizes = sizes.withColumn("held", held).withColumns({
        "base": F.expr("rows * held div total"), "left": F.col("rows") * F.col("held") % F.col("total")})
    extra = F.col("held") - F.sum("base").over(upload)
    place = F.row_number().over(upload.orderBy(F.desc("left"), "label"))
    classes = stored(sizes.withColumn("quota", F.col("base") + (place <= extra).cast("long")), "upload-classes")
    marked = rows.join(classes.select("upload_id", "class", "label", "quota", "stratified", "held", "total"), ["upload_id", "class"])
    group = F.when(F.col("stratified"), F.col("label")).otherwise(-1)
    drawn = F.row_number().over(Window.partitionBy("upload_id", group).orderBy(F.xxhash64(F.lit(SEED), "upload_id", "key"), "key"))
    return classes, marked.withColumn("is_test", drawn <= F.when(F.col("stratified"), F.col("quota")).otherwise(F.col("held")))


def prepared_uploads(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """All uploads with their status, their features, their classes and the rows to train on."""
    cleaned = cleaned_uploads(spark, base_dir)
    features = stored(feature_columns(cleaned), "upload-features")
    rows = stored(feature_rows(cleaned, features), "upload-feature-rows")
    has_value = F.exists("numeric", lambda v: v.isNotNull()) | F.exists("text", lambda v: v.isNotNull())
    usable = rows.groupBy("upload_id").agg(
        ((F.count(F.lit(1)) >= 2) & F.bool_or(has_value) & ~F.bool_or("fractional")).alias("ok"))
    uploads = cleaned.report.select("upload_id", "target").join(usable, "upload_id", "left").select(
        "upload_id", "target", F.when(F.coalesce("ok", F.lit(False)), F.lit("ok")).otherwise(F.lit("failed")).alias("status"))
    uploads = stored(uploads, "upload-status")
    classes, marked = split_uploads(rows.join(uploads.where("status = 'ok'"), "upload_id", "left_semi"))
    ready = marked.select(F.col("upload_id").alias("model"), "key", "label", "is_test", "numeric", "text",
                          fb.tree_blocks(F.col("total"), TREES).alias("blocks"))
    return uploads, features, classes, stored(ready, "upload-forest-rows")


def feature_names(features: DataFrame) -> DataFrame:
    """The name of each upload's numeric and text columns by their place in its rows."""
    dates = F.flatten(F.transform("dates", lambda d: F.array(*[F.concat(d["name"], F.lit(f"_{p}")) for p in ("year", "month", "day")])))
    names = F.concat(F.transform("numbers", lambda f: f["name"]), dates, F.transform("texts", lambda f: f["name"]))
    return features.select(F.col("upload_id").alias("model"), F.posexplode(names).alias("column", "name"))


def upload_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and judge the default model on every upload: one row per file.

    The files' confusion matrices, ROC points and largest importances are written under
    ``upload-models`` in the shared folder.
    """
    uploads, features, classes, rows = prepared_uploads(spark, base_dir)
    scored = stored(fb.predictions(rows, lambda _model: SPEC), "upload-predictions")
    by = ["model"]
    counts = ev.confusion_counts(scored, by)
    summary = ev.summary_metrics(ev.class_stats(counts, by), by)
    two = classes.where("n_classes = 2").select(F.col("upload_id").alias("model")).distinct()
    scores = ev.score_counts(scored.join(two, by, "left_semi").withColumn("score", F.get("shares", F.lit(1))), by)
    both = scores.groupBy(*by).agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).where("p > 0 and n > 0")
    scores = stored(scores.join(both, by, "left_semi"), "upload-scores")
    folder = scratch_path(spark, "upload-models")
    names = {side: classes.select(F.col("upload_id").alias("model"), F.col("label").alias(side), F.col("class").alias(f"{side}_class"))
             for side in ("actual", "predicted")}
    (ev.confusion_matrix(counts, by).join(names["actual"], ["model", "actual"]).join(names["predicted"], ["model", "predicted"])
     .write.parquet(f"{folder}/confusion_matrix"))
    ev.roc_curve(scores, by).write.parquet(f"{folder}/roc_points")
    place = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), "feature"))
    (fb.importances(rows, lambda _model: SPEC).join(feature_names(features), ["model", "column"])
     .select("model", F.concat_ws("_", "name", "value").alias("feature"), (F.col("importance") / TREES).alias("importance"))
     .withColumn("rank", place).where(F.col("rank") <= TOP_FEATURES).write.parquet(f"{folder}/importances"))
    sizes = rows.groupBy("model").agg(F.count_if(~F.col("is_test")).alias("n_train"), F.count_if("is_test").alias("n_test"))
    traits = classes.groupBy(F.col("upload_id").alias("model")).agg(F.max("n_classes").alias("n_classes"), F.first("stratified").alias("stratified"))
    found = sizes.join(traits, "model").join(summary, "model").join(ev.roc_auc(scores, by), "model", "left")
    return uploads.join(found, uploads["upload_id"] == found["model"], "left").select(
        "upload_id", "status", "target", "n_classes", "stratified", "n_train", "n_test", "accuracy", "precision_weighted",
        "recall_weighted", "f1_weighted", "roc_auc")


def upload_partial_dependence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each file's class probabilities depend on its main numeric features: age, fare
    and class of ticket, or the first two numbers of a file that has none of these."""
    _uploads, features, classes, rows = prepared_uploads(spark, base_dir)
    dates = F.size("dates") * 3
    places = F.sequence(F.lit(0), F.size("numbers") + dates - 1)
    main = F.filter(places, lambda i: F.coalesce(F.lower(F.get("numbers", i)["name"]).isin(*MAIN_FEATURES), F.lit(False)))
    asked = F.when(F.size("numbers") + dates == 0, F.array().cast("array<int>")).when(F.size(main) > 0, main).otherwise(F.slice(places, 1, 2))
    varied = features.select(F.col("upload_id").alias("model"), asked.alias("asked")).where(F.size("asked") > 0)
    curves = fb.dependence(rows.join(varied, "model"), lambda _model: SPEC)
    labels = classes.select(F.col("upload_id").alias("model"), "label", F.col("class").alias("label_text"))
    return (curves.join(feature_names(features), ["model", "column"])
            .join(labels, (curves["model"] == labels["model"]) & (curves["class"] == labels["label"]))
            .select(curves["model"].alias("upload_id"), F.col("name").alias("feature"), "point", "grid_value",
                    F.col("label_text").alias("class"), "average"))
