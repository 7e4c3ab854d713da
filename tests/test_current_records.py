"""Current records are gathered without captures and columns that nobody asked for."""

import datetime

from cleanforest.plans import passengers as ps
from cleanforest.operators import split


def test_only_captures_of_drawn_passengers_are_gathered(spark, tmp_path, monkeypatch):
    day = datetime.datetime(2020, 1, 1)
    rows = [(None if i == 7 else i, 1 + i % 3, float(i), float("nan") if j else 5.0, i % 2, day + datetime.timedelta(days=j))
            for i in range(60) for j in range(i % 3 + 1)]
    spark.createDataFrame(rows, "passenger_id bigint, pclass bigint, age double, fare double, survived bigint, recorded_at timestamp"
                          ).write.parquet(f"{tmp_path}/manifest.parquet")
    whole = split.sample_rows(ps.latest_records(spark, str(tmp_path)), 50, seed=42, key_cols=[ps.KEY])
    expected = {tuple(r) for r in whole.select(ps.KEY, "pclass", "age", "fare", ps.TARGET).collect()}
    gathered, latest = [], ps.latest_per_key
    monkeypatch.setattr(ps, "SAMPLE_SIZE", 50)
    monkeypatch.setattr(ps, "latest_per_key", lambda df, *rest: gathered.append(df.count()) or latest(df, *rest))
    found = ps.sample_rows(spark, str(tmp_path)).collect()
    drawn = {r[ps.KEY] for r in found}
    assert len(found) == 50 and {tuple(r) for r in found} == expected
    assert gathered == [sum(r[0] in drawn for r in rows)]


def test_columns_that_no_model_uses_are_not_shuffled(spark, tmp_path, monkeypatch):
    day = datetime.datetime(2020, 1, 1)
    rows = [(i, f"name {i} {j}", float(i + j), i % 2, day + datetime.timedelta(days=j)) for i in range(20) for j in range(2)]
    spark.createDataFrame(rows, "passenger_id bigint, name string, age double, survived bigint, recorded_at timestamp"
                          ).write.parquet(f"{tmp_path}/manifest.parquet")
    gathered, latest = [], ps.latest_per_key
    monkeypatch.setattr(ps, "latest_per_key", lambda df, *rest: gathered.append(df.columns) or latest(df, *rest))
    current, _formats = ps.labelled_current(spark, str(tmp_path))
    assert gathered == [["passenger_id", "age", "survived", "recorded_at"]]
    assert sorted(map(tuple, current.collect())) == [(i, float(i + 1), i % 2) for i in range(20)]
