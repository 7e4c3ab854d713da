"""Training keeps no cached copy of its rows, and cleaning shuffles no more than it needs."""

from __future__ import annotations

import contextlib
import datetime
import io

from pyspark.sql import DataFrame

from cleanforest.operators import clean
from cleanforest.operators import model as mdl
from cleanforest.plans import experiments as ex


def plan(df: DataFrame) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("simple")
    return out.getvalue()


def people(spark) -> DataFrame:
    rows = [(i, float(i % 50), "north" if i % 3 else "south", f"2020-01-{i % 28 + 1:02d}", i % 2) for i in range(200)]
    return spark.createDataFrame(rows + rows[:20], "id bigint, age double, region string, seen string, survived bigint")


def test_forests_train_without_cached_rows(spark, monkeypatch):
    cached, fit = [], mdl.fit_forest

    def watched(features, *args, **kwargs):
        cached.append(features.storageLevel.useMemory)
        return fit(features, *args, **kwargs)

    monkeypatch.setattr(mdl, "fit_forest", watched)
    for imputation in ("Mean", "KNN"):
        result = ex.run_experiment(people(spark), ex.ExperimentConfig(target="survived", imputation=imputation, num_trees=5))
        assert result.n_train + result.n_test == 200
        result.release()
    assert cached == [False, False]


def test_date_layouts_are_found_before_copies_are_dropped(spark, monkeypatch):
    plans, fit = [], clean.fit_date_formats
    monkeypatch.setattr(clean, "fit_date_formats", lambda df, exclude: plans.append(plan(df)) or fit(df, exclude))
    rows, formats = clean.clean_rows(people(spark), "survived")
    assert formats == {"seen": "yyyy-MM-dd"} and rows.count() == 200
    assert "Exchange" not in plans[0]
