"""Evaluation metrics maintained while hold-out predictions are logged.

The stream drops exact copies, which share (run_id, row_key), however late they
are logged, and each micro-batch
adds its (run, label, prediction, score) counts as its own partition of a
counts table, overwriting that partition if the batch is replayed.  Metrics
are read from the summed counts, so restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import evaluate as ev
from .manifest_streams import first_of_its_kind, read_stream

BY = ["run_id"]


def start_metrics(spark: SparkSession, source: str, schema: T.StructType, counts_path: str,
                  checkpoint: str):
    rows = first_of_its_kind(read_stream(spark, source, schema), ["run_id", "row_key"])

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("run_id", "label", "prediction", "score").agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}")

    return (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    total = counts.groupBy("run_id", "label", "prediction", "score").agg(F.sum("n").alias("n"))
    summary = ev.summary_metrics(ev.class_stats(ev.confusion_counts(total, BY, weight="n"), BY), BY)
    auc = ev.roc_auc(ev.score_counts(total, BY, weight="n"), BY)
    return summary.join(auc, BY, "left").select(
        "run_id", F.col("n_rows").cast("bigint").alias("n_rows"), "accuracy", "precision_weighted",
        "recall_weighted", "f1_weighted", "roc_auc")
