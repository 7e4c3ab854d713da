"""CSV text parsing, upload cleaning laws, and streaming restarts."""

from __future__ import annotations

import os
from cleanforest.plans import uploads as ul
from cleanforest.sources import uploads as up
from cleanforest.sources.tables import read_table

# A made-up upload exercising missing tokens, quoting, blank lines and an empty column.
CSV_TEXT = ['﻿id,n,b,d,s,e', '1,NA,True,2024-01-02,"a ""q"", b",', '2,3,False,2024-01-03,None,\r', '',
            '3,,True,,x,', '4,5,True,2024-01-04']


def _lines(spark, texts, upload_id=1):
    return spark.createDataFrame([(upload_id, i + 1, t) for i, t in enumerate(texts)],
                                 "upload_id long, line_no long, line string")


def test_csv_text_is_parsed_and_typed(spark):
    parsed = up.parsed_lines(_lines(spark, CSV_TEXT))
    classified = up.classify_lines(parsed)
    bad = up.bad_lines(classified).collect()
    assert [(r.line_no, r.n_fields, r.expected) for r in bad] == [(6, 4, 6)]
    cells = up.cells(classified)
    types = {r.column_name: (r.spark_type, r.n_missing, r.n_rows) for r in up.column_types(cells).collect()}
    assert types == {"id": ("bigint", 0, 3), "n": ("bigint", 2, 3), "b": ("boolean", 0, 3),
                     "d": ("string", 1, 3), "s": ("string", 1, 3), "e": ("double", 3, 3)}
    s_values = {r.line_no: r.value for r in cells.where("column_name = 's'").collect()}
    assert s_values == {2: 'a "q", b', 3: None, 5: "x"}


def test_every_line_is_header_blank_kept_or_bad(spark, small_dir):
    lines = read_table(spark, small_dir, "csv_lines")
    parsed = up.parsed_lines(lines)
    classified = up.classify_lines(parsed)
    n_header = parsed.where("line_no = 1").count()
    n_blank = lines.count() - parsed.count()
    n_kept = classified.where("ok").count()
    n_bad = classified.where("not ok").count()
    assert n_header + n_blank + n_kept + n_bad == lines.count()


def test_upload_cleaning_counts_add_up(spark, small_dir):
    for r in ul.upload_clean_export(spark, small_dir).collect():
        assert r.rows_in - r.duplicates_removed - r.missing_target_removed == r.rows_out


def test_csv_file_round_trip(spark, tmp_path):
    from cleanforest.sources.csv_io import read_csv_typed
    path = tmp_path / "upload.csv"
    # Made-up rows: a missing token, doubled quotes inside a quoted field, a blank line.
    path.write_text('id,n,b,d,s,e\n1,NA,True,2024-01-02,"a ""q"", b",\n2,3,False,2024-01-03,None,\n\n'
                    '3,,True,,x,\n', encoding="utf-8")
    df = read_csv_typed(spark, str(path))
    assert df.schema.simpleString() == "struct<id:bigint,n:bigint,b:boolean,d:string,s:string,e:double>"
    rows = sorted(df.collect())
    assert [r.n for r in rows] == [None, 3, None]
    assert [r.s for r in rows] == ['a "q", b', None, "x"]
    assert all(r.e is None for r in rows)
    out = str(tmp_path / "out")
    from cleanforest.sources.csv_io import read_csv, write_csv
    write_csv(df, out)
    back = read_csv(spark, out, df.schema)
    assert sorted(back.collect()) == rows
