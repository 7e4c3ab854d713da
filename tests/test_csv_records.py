"""Records with line breaks inside quotes, read by many tasks, against Python's own parser."""

from __future__ import annotations

import csv
import random

import pytest

from cleanforest.sources import csv_records as cr
from cleanforest.sources.csv_io import read_csv_typed


@pytest.fixture
def small_blocks(spark):
    keys = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("ends", ["\n", "\r\n"])
def test_records_that_span_lines_and_blocks(spark, small_blocks, tmp_path, ends):
    draw = random.Random(2)
    words = ["", "a", 'say ""hi""', "x,y", "two\nlines", "\n", "four\n\nmore\nlines, here\n", "é" * 40, "long\n" * 200]
    rows = [["name", "text", "n"]] + [[draw.choice(words[:-1]), draw.choice(words if n % 40 == 7 else words[:-1]), str(n)] for n in range(200)]
    quote = lambda f: f'"{f}"' if any(c in f for c in ',"\n') or draw.random() < 0.2 else f
    for part in range(2):
        text = ("﻿" if part else "") + "".join(",".join(map(quote, r)) + ends + (ends if draw.random() < 0.1 else "") for r in rows)
        (tmp_path / f"{part}.csv").write_text(text, encoding="utf-8", newline="")
    records = cr.csv_records(spark, str(tmp_path))
    assert cr._lines(spark, str(tmp_path)).rdd.getNumPartitions() > 20
    got = records.collect()
    want = [r for r in csv.reader((tmp_path / "0.csv").open(encoding="utf-8", newline="")) if r]
    parsed = sorted(next(csv.reader([r["record"]])) if "\n" not in r["record"] else next(csv.reader(r["record"].splitlines(True)))
                    for r in got)
    assert parsed == sorted(want * 2)
    assert [next(csv.reader([r["record"]])) for r in got if r["first"]] == rows[:1] * 2
    table = read_csv_typed(spark, str(tmp_path), multi_line=True)
    assert dict(table.dtypes) == {"name": "string", "text": "string", "n": "bigint"}
    assert sorted((r["text"] or "", r["n"]) for r in table.collect()) == sorted((r[1], int(r[2])) for r in want[1:] * 2)


def test_stray_and_open_quotes():
    assert not cr.inside_after('5" pipe,x', False)
    assert cr.inside_after('a,"b', False) and not cr.inside_after('c",d', True)
    assert cr.inside_after('x"",y', True) and cr.inside_after('x",y,"z', True)
    assert cr.inside_after("plain", True) and not cr.inside_after("plain", False)
    assert not cr.inside_after('"a","b""c",' * 20_000, False)
