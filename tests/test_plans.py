"""Physical plans keep column pruning and filter pushdown at the Parquet scan."""

from __future__ import annotations

import re

from cleanforest.plans import applicants as apps
from cleanforest.plans import manifest_cleaning as mc


def _scans(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def _read_columns(scan: str) -> set[str]:
    inside = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    return {c.split("#")[0] for c in inside.split(",")}


def test_cleaning_reads_only_kept_columns_and_pushes_the_label_filter(spark, small_dir):
    scans = _scans(mc.clean_manifest(mc.load_manifest(spark, small_dir)))
    assert scans
    for scan in scans:
        assert not _read_columns(scan) & {"name", "ticket", "cabin", "sailing_code", "recorded_at"}
        assert "isnotnull(survived" in scan


def test_fences_are_pushed_to_the_scan(spark, small_dir):
    kept = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # the filters are cut short otherwise
    try:
        scans = _scans(apps.iqr_filter(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", kept)
    pushed = [s.split("PushedFilters:")[1] for s in scans]
    assert any("GreaterThanOrEqual(application_id" in p for p in pushed)
    assert all("postcode" not in _read_columns(s) for s in scans)
