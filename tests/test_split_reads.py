"""Splitting current records reads the captures once."""

from cleanforest.plans import passengers as ps


def test_split_looks_for_the_latest_records_once(spark, small_dir, monkeypatch):
    latest, seen = ps.latest_records(spark, small_dir), spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    monkeypatch.setattr(ps, "latest_records", lambda *_: latest.mapInPandas(counted, latest.schema))
    assert ps.stratified_split(spark, small_dir).count() == latest.where("survived IS NOT NULL").count()
    assert seen.value == latest.count()
