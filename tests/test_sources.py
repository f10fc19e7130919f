"""Sources and sinks that outlive a job: numbered lines, upserted tables, published runs."""

import pytest
from eventide.sources.sinks import read_upserted, upsert_counts


def test_upserts_survive_a_job_that_dies_while_writing(spark, tmp_path, monkeypatch):
    """Dies after the data and before the marker, of changes and of a merged version; then runs again."""
    from eventide.sources import sinks
    path, finish = str(tmp_path / "t"), sinks.finish_version

    def rows(low, high, value):
        return spark.createDataFrame([(k, value) for k in range(low, high)], "k long, v long")

    def dies(kind):
        def stop(spark, root, version):
            if f"-{kind}-" in version:
                raise KeyboardInterrupt
            finish(spark, root, version)
        return stop

    upsert_counts(rows(0, 6, 1), path, ["k"], ["v"], compact_every=2)
    monkeypatch.setattr(sinks, "finish_version", dies("changes"))
    with pytest.raises(KeyboardInterrupt):
        upsert_counts(rows(3, 9, 2), path, ["k"], ["v"], compact_every=2)
    assert sorted(map(tuple, read_upserted(spark, path, ["k"]).collect())) == [(k, 1) for k in range(6)]
    monkeypatch.setattr(sinks, "finish_version", dies("whole"))
    upsert_counts(rows(3, 9, 2), path, ["k"], ["v"], compact_every=2)
    with pytest.raises(KeyboardInterrupt):
        upsert_counts(rows(8, 10, 3), path, ["k"], ["v"], compact_every=2)
    expected = [(k, 1 if k < 3 else 2 if k < 8 else 3) for k in range(10)]
    assert sorted(map(tuple, read_upserted(spark, path, ["k"]).collect())) == expected
    monkeypatch.setattr(sinks, "finish_version", finish)
    for _ in range(4):
        upsert_counts(rows(8, 10, 3), path, ["k"], ["v"], compact_every=2)
        assert sorted(map(tuple, read_upserted(spark, path, ["k"]).collect())) == expected
