"""Queries read the files as they are now; odd numbers and odd CSV lines come through whole."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cleanforest.operators import outliers
from cleanforest.plans import applicants, manifest_cleaning, uploads
from cleanforest.sources import csv_io
from cleanforest.sources import uploads as up


def test_a_replaced_table_is_read_anew(spark, small_dir, tmp_path):
    table = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet").toPandas()
    people, lines, records = table("applicants"), table("csv_lines"), table("manifest")
    for size in (200, 50):
        people.head(size).to_parquet(tmp_path / "applicants.parquet")
        lines.head(size).to_parquet(tmp_path / "csv_lines.parquet")
        records.head(size).astype({"recorded_at": "datetime64[us]"}).to_parquet(tmp_path / "manifest.parquet")
        assert applicants.skew_yeo_johnson(spark, str(tmp_path)).count() == size
        assert applicants.standard_scale(spark, str(tmp_path)).count() == size
        assert manifest_cleaning.clean_manifest_iqr(spark, str(tmp_path)).count() <= size
        assert manifest_cleaning.cleaning_summary(spark, str(tmp_path)).first()["rows_in"] == size
        uploads.upload_clean_export(spark, str(tmp_path)).count()
        assert uploads.upload_ingest(spark, str(tmp_path)).agg(F.sum("n_rows")).first()[0] <= size * 20


def test_fences_fit_every_whole_number_type(spark):
    for kind, values in (("tinyint", range(0, 128)), ("smallint", range(-32768, 32768, 251)), ("int", [-2**31, 0, 2**31 - 1]),
                         ("bigint", range(-2**63, 2**63, 2**59 - 1))):
        rows = spark.createDataFrame([(v,) for v in values], "v bigint").select(F.col("v").cast(kind).alias("v"))
        assert outliers.iqr_filter(rows, ["v"]).count() == len(values)
    small = spark.createDataFrame([(1,)], "v bigint").select(F.col("v").cast("tinyint").alias("v"))
    assert outliers.iqr_filter(small, ["v"], {"v": (500.0, 600.0, 350.0, 750.0)}).count() == 0


def test_lines_split_at_commas_outside_quotes(spark):
    draw = random.Random(1)
    fields = ['', 'a', 'b,c', 'd ""e', ' f ', 'g\nh', 'x' * 300]
    cases = [([f'"{f}"' if "," in f or '"' in f or draw.random() < .3 else f for f in row],
              [f.replace('""', '"') for f in row]) for row in (draw.choices(fields, k=draw.randint(1, 9)) for _ in range(200))]
    cases += [(['"a,""b"'] * 20_000, ['a,"b'] * 20_000), (["x", '5" pipe', "y"], ["x", '5" pipe', "y"]),
              (['"open', "z"], ['"open', "z"]), (['"' + '""' * 20_000 + '"'], ['"' * 20_000])]
    table = spark.createDataFrame([(n, ",".join(raw)) for n, (raw, _) in enumerate(cases)], "n int, line string")
    got = {r["n"]: r["fields"] for r in table.select("n", up.split_fields(F.col("line")).alias("fields")).collect()}
    assert all(got[n] == want for n, (_, want) in enumerate(cases))


def test_csv_keeps_padded_text_and_a_header_in_every_part(spark, tmp_path):
    rows = [(1, " female", None, 1.5), (2, "\\t", "a,\"b\"", None), (3, "x ", "plain", 1e7), (4, None, "é", -0.5)]
    table = spark.createDataFrame(rows, "n long, `t,1` string, u string, d double").repartition(3, "n")
    csv_io.write_csv(table, str(tmp_path / "out"))
    text = [p.read_text() for p in (tmp_path / "out").glob("part-*") if p.stat().st_size]
    assert all(t.startswith('n,"t,1",u,d\n') for t in text) and '" female"' in "".join(text)
    assert sorted(map(tuple, csv_io.read_csv(spark, str(tmp_path / "out"), table.schema).collect())) == rows
    csv_io.write_csv(table.limit(0), str(tmp_path / "none"))
    assert csv_io.read_csv(spark, str(tmp_path / "none"), table.schema).count() == 0
