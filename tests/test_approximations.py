"""Approximate and sampled jobs checked against their exact counterparts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cleanforest.operators import explain, knn
from cleanforest.plans import applicants as apps
from cleanforest.plans import passengers as ps
from cleanforest.functions.columns import nan_to_null
from cleanforest.sources.tables import read_table


def test_sketch_quartiles_within_rank_tolerance(spark, mid_dir):
    df = nan_to_null(read_table(spark, mid_dir, "applicants"))
    for r in apps.iqr_bounds_approx(spark, mid_dir).collect():
        values = np.sort(np.array([x[0] for x in df.select(r.column_name).dropna().collect()], dtype=float))
        n = len(values)
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            ranks = np.flatnonzero(values == q)
            assert ranks.size and np.min(np.abs(ranks - (n - 1) * p)) <= 0.001 * n + 1


def test_capped_knn_equals_exact_when_one_block_holds_everything(spark, small_dir):
    df = nan_to_null(read_table(spark, small_dir, "applicants")).select(*apps.FENCED)
    exact = {r.application_id: tuple(r) for r in knn.knn_impute(df, "application_id", list(apps.FENCED)).collect()}
    capped = {r.application_id: tuple(r) for r in
              knn.knn_impute_capped(df, "application_id", list(apps.FENCED), max_donors=10_000).collect()}
    assert capped.keys() == exact.keys()
    for k, row in exact.items():
        assert capped[k] == pytest.approx(row)


def test_yeo_johnson_output_is_standardised_and_monotone(spark, small_dir):
    out = apps.skew_yeo_johnson(spark, small_dir)
    raw = nan_to_null(read_table(spark, small_dir, "applicants"))
    joined = out.join(raw.select("application_id", *[F.col(c).alias(f"raw_{c}") for c in apps.NUMERIC]),
                      "application_id").collect()
    for c in apps.NUMERIC:
        vals = np.array([r[c] for r in joined if r[c] is not None])
        assert abs(vals.mean()) < 1e-9 and abs(vals.std() - 1.0) < 1e-9
        pairs = sorted((r[f"raw_{c}"], r[c]) for r in joined if r[c] is not None)
        assert all(a[1] <= b[1] + 1e-12 for a, b in zip(pairs, pairs[1:]))


def test_sample_is_exact_and_repeatable(spark, small_dir):
    a = ps.sample_rows(spark, small_dir).collect()
    b = ps.sample_rows(spark, small_dir).collect()
    n = ps.latest_records(spark, small_dir).count()
    assert len(a) == min(300, n) == len({r.passenger_id for r in a})
    assert sorted(a) == sorted(b)
