"""Dashboards, sessions, reach, content and capacity on hand-computed rows."""

import datetime as dt

import pytest

from edgepulse.operators.capacity import region_bandwidth_p95
from edgepulse.operators.content import uncached_content_ranking
from edgepulse.operators.dashboard import dashboard_rollup
from edgepulse.operators.normalize import normalize_logs
from edgepulse.operators.reach import client_reach, client_summaries
from edgepulse.operators.sessions import client_sessions
from edgepulse.schemas import DIMENSION_SCHEMA, TYPED_LOG_SCHEMA

FIELDS = [f.name for f in TYPED_LOG_SCHEMA]


@pytest.fixture()
def logs(spark):
    """Normalized logs from dicts of the fields that matter."""

    def make(rows):
        base = {"timestamp": "2025-11-03T00:00:00Z", "edge_region": "eu-1", "status": 200, "bytes": 1}
        return normalize_logs(spark.createDataFrame([tuple((base | r).get(f) for f in FIELDS) for r in rows], TYPED_LOG_SCHEMA))

    return make


def test_dashboard_levels(spark, logs):
    rows = [{"edge_region": r, "dt": d, "time_taken_ms": t} for r, d, t in (
        ("a", "d1", 10), ("a", "d1", 30), ("a", "d2", 20), ("b", "d1", 40), ("lost", "d1", 50), ("", None, None))]
    dim = spark.createDataFrame([("a", "core", "A"), ("a", "core", "A2"), ("b", "core", "B"), ("", None, "none")], DIMENSION_SCHEMA)
    out = dashboard_rollup(logs(rows), dim).collect()
    got = {(r.level, r.region_tier, r.edge_region, r.dt): (r.request_count, r.latency_p50_ms) for r in out}
    # The undated row falls on its event day.
    assert got == {
        ("total", None, None, None): (6, 30.0),
        ("day", None, None, "d1"): (4, 30.0), ("day", None, None, "d2"): (1, 20.0), ("day", None, None, "2025-11-03"): (1, None),
        ("tier", "core", None, None): (4, 20.0), ("tier", None, None, None): (2, 50.0),
        ("tier_day", "core", None, "d1"): (3, 30.0), ("tier_day", "core", None, "d2"): (1, 20.0),
        ("tier_day", None, None, "d1"): (1, 50.0), ("tier_day", None, None, "2025-11-03"): (1, None),
        ("region", "core", "a", None): (3, 20.0), ("region", "core", "b", None): (1, 40.0),
        ("region", None, "lost", None): (1, 50.0), ("region", None, "", None): (1, None),
    }
    assert len(out) == len(got)


def test_dashboard_scans_once(spark, logs, workdir):
    logs([{}]).write.parquet(f"{workdir}/norm")
    plan = dashboard_rollup(spark.read.parquet(f"{workdir}/norm"), None)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_sessions_end_after_more_than_the_gap(logs):
    at = lambda text, client="c": {"timestamp": f"2025-11-03T{text}Z", "client_ip": client}
    rows = [
        at("23:40:00") | {"time_taken_ms": 5, "cache_status": "HIT"}, at("23:40:00"), {"timestamp": "2025-11-04T00:10:00Z", "client_ip": "c", "edge_region": "us-1", "status": 500},
        {"timestamp": "2025-11-04T00:40:00.001Z", "client_ip": "c"}, at("12:00:00", "other"), at("12:00:00", None), {"timestamp": "soon", "client_ip": "c"},
    ]
    got = {(r.client_ip, r.session_start.isoformat()): r for r in client_sessions(logs(rows)).collect()}
    assert set(got) == {("c", "2025-11-03T23:40:00"), ("c", "2025-11-04T00:40:00.001000"), ("other", "2025-11-03T12:00:00")}
    first = got["c", "2025-11-03T23:40:00"]
    assert (first.session_end, first.request_count, first.cache_hit_count, first.error_count, first.regions, first.latency_p95_ms) == (
        dt.datetime(2025, 11, 4, 0, 10), 3, 1, 1, 2, 5.0)
    assert client_sessions(logs([])).count() == 0


def test_busy_client_is_spread_over_tasks(spark, logs):
    """A client that asks every second for a day is one session, but its requests don't meet in one task."""
    day = spark.range(86400).selectExpr(
        "'busy' client_ip", "timestamp_seconds(1762128000 + id) event_ts", "'eu-1' edge_region", "1L bytes", "200 status",
        "'HIT' cache_status", "cast(id % 7 as int) time_taken_ms")
    out = client_sessions(day)
    row, = out.collect()
    assert (row.request_count, row.session_end - row.session_start) == (86400, dt.timedelta(seconds=86399))
    # Requests are dealt by client and slot, and only counts per latency by session.
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(client_ip" in plan and ", slot#" in plan


def test_bandwidth_counts_idle_intervals(logs):
    start = dt.datetime(2025, 11, 1)
    at = lambda i, size, region: {"timestamp": (start + dt.timedelta(minutes=5 * i)).isoformat(), "bytes": size, "edge_region": region}
    # November has 8640 intervals, 432 of which may exceed the percentile.
    rows = [at(i, 300 * (i + 1), "edge") for i in range(433)] + [at(i, 300, "quiet") for i in range(432)]
    rows += [at(0, 75, "split"), at(0, 75, "split"), {"timestamp": None, "edge_region": "split", "dt": "2025-11-01"}]
    got = {r.edge_region: tuple(r)[1:] for r in region_bandwidth_p95(logs(rows)).collect()}
    assert got == {
        "edge": ("2025-11", 300 * 433 * 434 // 2, 8.0, 433 * 8.0),
        "quiet": ("2025-11", 432 * 300, 0.0, 8.0),
        "split": ("2025-11", 150, 0.0, 4.0),
    }


def test_uncached_ranking_ties_at_the_last_rank(logs):
    rows = [{"uri": f"/big/{i}", "bytes": 10} for i in range(19)]
    rows += [{"uri": u, "bytes": 5} for u in ("/é", "/tie?b", "/z", "/Tie")]
    rows += [{"uri": "/hit", "bytes": 99, "cache_status": "HIT"}, {"uri": "/big/3?x=1?y", "bytes": 1, "cache_status": " hit "}, {"uri": None}]
    out = uncached_content_ranking(logs(rows))
    got = sorted(out.collect(), key=lambda r: r.resource_rank)
    assert [r.resource_rank for r in got] == list(range(1, 21))
    assert got[-1].resource == "/Tie" and got[-1].uncached_bytes == 5
    big = next(r for r in got if r.resource == "/big/3")
    assert (big.request_count, big.uncached_count, big.uncached_bytes) == (2, 1, 10)
    # Regions are cut down before the shuffle and again after it.
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "row_number(), 20, Partial" in plan and "row_number(), 20, Final" in plan


def test_reach_counts_a_client_once_per_period(logs):
    rows = [{"client_ip": f"c{i % 50}", "edge_region": f"r{i % 2}", "dt": f"2025-11-{day:02}"} for day in (2, 3, 4) for i in range(100)]
    rows += [{"client_ip": None, "edge_region": "r2", "dt": "2025-11-30"}]
    got = {(r.period, r.period_start, r.edge_region): (r.request_count, r.clients) for r in client_reach(client_summaries(logs(rows))).collect()}
    assert got["day", "2025-11-02", "r0"] == (50, 25)
    assert got["day", "2025-11-02", None] == (100, 50)
    # 2 November is a Sunday.
    assert got["week", "2025-10-27", None] == (100, 50) and got["week", "2025-11-03", None] == (200, 50)
    assert got["month", "2025-11-01", None] == (301, 50) and got["month", "2025-11-01", "r2"] == (1, 0)


def test_reach_estimates_are_close_to_exact(spark):
    norm = spark.range(200_000).selectExpr("concat('c', id % 60000) client_ip", "'r' edge_region", "concat('2025-11-0', 3 + id % 5) dt")
    week = client_reach(client_summaries(norm)).where("period = 'week' and edge_region is null").first()
    assert week.request_count == 200_000 and abs(week.clients - 60_000) < 0.05 * 60_000
