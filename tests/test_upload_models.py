"""Models of uploaded files, on small files made up here."""

from __future__ import annotations

import random

import pytest

from cleanforest.plans import upload_models as um


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(9)
    files = {
        1: ["Name,Age,Fare,Survived"] + [f"p{n},{a},{n}.5,{int(a > 40)}" for n in range(120) for a in [draw.randint(1, 80)]],
        2: ["when,word,label"] + [f"2025-0{1 + n % 9}-11,{w},{'warm' if w == 'sun' else 'cold'}" for n in range(90) for w in [draw.choice(["sun", "ice", ""])]],
        3: ["a,b"],                                     # no rows
        4: ["a,b", "1,0.5", "2,1.5", "3,2.0"],          # a target with fractions
        5: ["a,b", ",x", "NA,y"],                       # no feature value
        6: ["a,b", "1,yes", "2,yes", "3,yes"],          # one class
        7: ["a,flag", "1,True", "2,False", "3,True", "4,True"],  # one class has a single row
        8: ["a,b", "1,3.0", "2,4.0", "5,3", "6,4.0"],   # whole numbers written with decimals
    }
    path = tmp_path_factory.mktemp("uploads")
    rows = [(i, n + 1, line) for i, lines in files.items() for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "upload_id long, line_no long, line string").write.parquet(str(path / "csv_lines.parquet"))
    return str(path)


def test_dependence_follows_the_feature(spark, folder):
    rows = um.upload_partial_dependence(spark, folder).collect()
    assert {(r["upload_id"], r["feature"]) for r in rows} == {(1, "Age"), (1, "Fare"), (2, "when_year"), (2, "when_month"),
                                                             (6, "a"), (7, "a"), (8, "a")}
    assert {r["class"] for r in rows if r["upload_id"] == 7} == {"true", "false"}
    assert {r["class"] for r in rows if r["upload_id"] == 8} == {"3", "4"}
    age = {r["grid_value"]: r["average"] for r in rows if r["feature"] == "Age" and r["class"] == "1"}
    assert age[min(age)] < 0.2 < 0.8 < age[max(age)]
    totals: dict = {}
    for r in rows:
        totals[r["upload_id"], r["feature"], r["point"]] = totals.get((r["upload_id"], r["feature"], r["point"]), 0) + r["average"]
    assert all(abs(t - 1) < 1e-9 for t in totals.values())
