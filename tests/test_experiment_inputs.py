"""What goes into an experiment does not depend on file layout or table size."""

from __future__ import annotations

from pyspark.sql import functions as F

from cleanforest.operators.split import test_quotas as quotas_of
from cleanforest.operators.split import train_test_split
from cleanforest.plans import experiments as ex
from cleanforest.plans import passengers as ps
from cleanforest.sources import uploads as up


def test_equal_remainders_go_to_the_smaller_label():
    assert quotas_of({"a": 2, "b": 7}, 0.2, True) == ({"a": 1, "b": 1}, 2)
    assert quotas_of({0: 5, 1: 5}, 0.3, True) == ({0: 2, 1: 1}, 3)


def _people(spark):
    return spark.range(300).select(
        F.concat(F.lit("person "), "id").alias("name"), (F.col("id") % 7).alias("age"),
        (F.col("id") * 1.5).alias("fare"), (F.col("id") % 2).alias("survived"))


def test_the_same_rows_in_other_files_give_the_same_test_set(spark, tmp_path):
    config = ex.ExperimentConfig(target="survived")
    held_out = []
    for files in (1, 6):
        path = str(tmp_path / f"files-{files}")
        _people(spark).repartition(files).write.parquet(path)
        cleaned = ex.clean_for_experiment(spark.read.parquet(path), config)
        rows, _ = train_test_split(cleaned.rows, "survived", 0.2, key_cols=[ex.ROW_ID])
        held_out.append({r["fare"] for r in rows.where("is_test").collect()})
    assert held_out[0] == held_out[1] and len(held_out[0]) == 60


def test_free_text_gives_a_bounded_number_of_codes(spark):
    cleaned = ex.clean_for_experiment(_people(spark), ex.ExperimentConfig(target="survived"))
    assert "name" in cleaned.categorical
    assert cleaned.rows.select("name").distinct().count() <= ex.TEXT_BUCKETS


def test_an_upload_with_only_a_header_keeps_its_columns(spark):
    lines = spark.createDataFrame([(1, 1, "a,b"), (1, 2, "5,x"), (2, 1, "c,d")],
                                  "upload_id long, line_no long, line string")
    parsed = up.parsed_lines(lines)
    types = up.with_empty_uploads(up.column_types(up.cells(up.classify_lines(parsed))), parsed)
    found = {(r.upload_id, r.column_name): (r.spark_type, r.n_rows) for r in types.collect()}
    assert found == {(1, "a"): ("bigint", 1), (1, "b"): ("string", 1), (2, "c"): ("double", 0), (2, "d"): ("double", 0)}


def test_shap_values_keep_their_columns(spark, small_dir):
    first, second = (ps.shap_values(spark, small_dir).columns for _ in range(2))
    assert first == second == ["passenger_id", "feature", "shap"]
