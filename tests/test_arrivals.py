"""Late and resent lines, and changes from hour to hour, on made-up feeds."""

import datetime as dt

from equistat.operators import arrivals
from equistat.operators.arrivals import hourly_changes, late_lines

T0 = dt.datetime(2026, 11, 6, 6, 0, tzinfo=dt.timezone.utc)


def test_a_run_across_many_ranges_counts_once(spark):
    # lines 10 to 1989 are resent, most in batch 5, one of them already in batch 3
    first = [(7, i, 0, T0) for i in range(2000)]
    again = [(7, i, 3 if i == 1500 else 5, T0) for i in range(10, 1990)]
    copies = [(7, 1500, 3, T0), (8, 1, 100, T0), (8, 1, 200, T0), (8, 5, 100, T0), (8, 9, 200, T0), (8, 9, 201, T0)]
    feed = spark.createDataFrame(first + again + copies, "port int, seq long, batch_no long, sent_at timestamp")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = late_lines(feed, "2026-11-06 06:00:00+00:00").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {(r.port, r.batch_no): (r.n_lines, r.n_late, r.n_resent, r.n_runs) for r in rows} == {
        (7, 0): (2000, 0, 0, 0), (7, 3): (1, 0, 1, 1), (7, 5): (1979, 0, 1979, 0),
        (8, 100): (2, 2, 0, 0), (8, 200): (2, 2, 1, 1), (8, 201): (1, 1, 1, 1),
    }


def test_a_longer_feed_makes_more_tasks_not_larger_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "TASK_ROWS", 100, raising=False)
    monkeypatch.setattr(arrivals, "job_dir", lambda spark, name: str(tmp_path))
    feed = spark.range(8000).selectExpr("int(id % 2) port", "id seq", "id div 100 batch_no", f"timestamp'{T0}' sent_at")
    assert sum(r.n_lines for r in late_lines(feed, "2026-11-06 06:00:00+00:00").collect()) == 8000
    in_task = spark.read.parquet(f"{tmp_path}/arrivals").groupBy("_metadata.file_path").count()
    assert max(r["count"] for r in in_task.collect()) < 200
    ranges = spark.read.parquet(f"{tmp_path}/resent").where("resent is null")
    assert max(r.before for r in ranges.collect()) < 300


def test_changes_look_one_hour_back(spark):
    at = lambda hour, minute=0: T0 + dt.timedelta(hours=hour, minutes=minute)
    lines = [(1, at(0), 5), (1, at(0, 59), 5), (1, at(0), 6), (1, at(1), 6), (1, at(1), 7), (1, at(3), 7)]
    rows = hourly_changes(spark.createDataFrame(lines, "port int, sent_at timestamp, item long"), 2).collect()
    got = sorted((r.hour.hour, r.rank, r.item, r.freq, r.prev_freq, r.change) for r in rows)
    # nothing came in the third hour, so it has no rows
    assert got == [(6, 1, 5, 2, 0, 2), (6, 2, 6, 1, 0, 1), (7, 1, 5, 0, 2, -2), (7, 2, 7, 1, 0, 1), (9, 1, 7, 1, 0, 1)]
