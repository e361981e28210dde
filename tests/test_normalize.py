"""Normalization: event time, day key, bytes, region filter, classification."""

import datetime as dt

from edgepulse.operators.normalize import classify_requests, normalize_logs
from edgepulse.schemas import TYPED_LOG_SCHEMA


def _row(ts, region="eu-1", day=None, status=200, bytes_=None, cache="HIT"):
    return (ts, "10.0.0.1", "GET", "/x", status, bytes_, 10, cache, region, "r", day)


def _norm(spark, rows):
    return normalize_logs(spark.createDataFrame(rows, TYPED_LOG_SCHEMA)).collect()


def test_event_time_forms(spark):
    rows = _norm(
        spark,
        [
            _row("2025-11-01T08:48:51.155Z"),
            _row("2025-11-01 08:17:52"),
            _row("2025-11-01T20:37:20+05:30"),
            _row("2025-11-01T23:30:00-02:00"),
            _row("yesterday"),
            _row(""),
            _row(None),
            _row("2025-11-01"),
            _row("2025-13-01T00:00:00Z"),
        ],
    )
    got = [(r.event_ts, r.dt) for r in rows]
    utc = dt.timezone.utc
    expect_ts = [
        dt.datetime(2025, 11, 1, 8, 48, 51, 155000, tzinfo=utc),
        dt.datetime(2025, 11, 1, 8, 17, 52, tzinfo=utc),
        dt.datetime(2025, 11, 1, 15, 7, 20, tzinfo=utc),
        dt.datetime(2025, 11, 2, 1, 30, 0, tzinfo=utc),
    ]
    for (ts, _), want in zip(got[:4], expect_ts):
        assert ts.timestamp() == want.timestamp()
    assert got[3][1] == "2025-11-02"
    assert all(ts is None and day is None for ts, day in got[4:])


def test_day_does_not_depend_on_session_zone(spark):
    rows = [_row("2025-06-01T23:30:00-02:00"), _row("2025-06-01 23:30:00")]
    before = [r.dt for r in _norm(spark, rows)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = [r.dt for r in _norm(spark, rows)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == ["2025-06-02", "2025-06-01"]


def test_directory_day_wins_bytes_and_regions(spark):
    rows = _norm(
        spark,
        [
            _row("2025-11-01T10:00:00Z", day="2025-11-04", bytes_=None),
            _row("2025-11-01T10:00:00Z", region=None),
            _row("2025-11-01T10:00:00Z", region=""),
        ],
    )
    assert len(rows) == 2
    assert rows[0].dt == "2025-11-04" and rows[0].bytes == 0
    assert rows[1].edge_region == ""


def test_classification_rules(spark):
    statuses = [(399, "HIT"), (400, " HIT "), (None, "\tHIT"), (500, "REFRESH_HIT"), (200, None), (200, "tcp_mem_hit")]
    df = normalize_logs(
        spark.createDataFrame([_row("2025-11-01T10:00:00Z", status=s, cache=c) for s, c in statuses], TYPED_LOG_SCHEMA)
    )
    out = [(r.is_hit, r.is_error) for r in classify_requests(df).collect()]
    assert out == [(True, False), (True, True), (False, False), (False, True), (False, False), (True, False)]
    custom = [(r.is_hit, r.is_error) for r in classify_requests(df, ["HIT"], 500).collect()]
    assert custom == [(True, False), (True, False), (False, False), (False, True), (False, False), (False, False)]


def test_typed_logs_in_day_directories(spark, workdir):
    """Typed logs delivered as dt= directories: dt stays text, and a day range
    prunes directories instead of reading them."""
    import os

    from edgepulse.sources.rawlogs import read_typed_logs

    rows = [_row("2025-11-01T10:00:00Z", day="2025-11-01"), _row("2025-11-02T10:00:00Z", day="2025-11-03")]
    path = os.path.join(workdir, "typed")
    spark.createDataFrame(rows, TYPED_LOG_SCHEMA).write.partitionBy("dt").parquet(path)
    everything = read_typed_logs(spark, path)
    assert dict(everything.dtypes)["dt"] == "string"
    assert sorted(r.dt for r in everything.collect()) == ["2025-11-01", "2025-11-03"]
    ranged = read_typed_logs(spark, path, start_day="2025-11-02", end_day="2025-11-05")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    norm = normalize_logs(ranged).collect()
    assert [(r.dt, r.event_ts.day) for r in norm] == [("2025-11-03", 2)]
