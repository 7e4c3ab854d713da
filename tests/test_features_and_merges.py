"""Feature tables against plain statistics, chosen targets, column roles, and repeated merges."""

from __future__ import annotations

from datetime import datetime

import numpy as np

from cleanforest.plans import applicants, passengers, uploads


def test_variances_and_lineage_follow_the_feature_matrix(spark, small_dir):
    matrix = passengers.preprocess_features(spark, small_dir).toPandas()
    plain = matrix.groupby(["position", "feature"])["value"].var(ddof=0).reset_index()
    found = passengers.select_variance(spark, small_dir).toPandas().sort_values("position", ignore_index=True)
    assert found["feature"].tolist() == plain["feature"].tolist()
    assert np.allclose(found["variance"], plain["value"]) and (found["kept"] == (plain["value"] > 0.17)).all()
    lineage = passengers.feature_lineage(spark, small_dir).toPandas().sort_values("position", ignore_index=True)
    assert lineage["feature"].tolist() == found["feature"].tolist()
    assert lineage["kept_variance"].tolist() == found["kept"].tolist()
    assert all(f.startswith(s) for f, s in zip(lineage["feature"], lineage["source_column"]))


def test_roles_and_default_targets(spark, small_dir, tmp_path):
    roles = {r["column_name"]: r["role"] for r in applicants.select_by_role(spark, small_dir).collect()}
    assert roles["outcome"] == "label" and roles["age"] == "numeric" and roles["has_guarantor"] == "categorical"
    lines = [(1, 1, '﻿a,SURVIVED,"b,c"\r'), (2, 1, "x,y"), (2, 2, "1,2")]
    spark.createDataFrame(lines, "upload_id long, line_no long, line string").write.parquet(str(tmp_path / "csv_lines.parquet"))
    targets = {tuple(r) for r in uploads.feature_target_split(spark, str(tmp_path)).collect()}
    assert targets == {(1, "SURVIVED", 2), (2, "y", 1)}
