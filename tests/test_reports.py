"""Reports on hand-computed rows, with ties and NULL regions."""

from pyspark.sql import functions as F

from edgepulse.operators.reports import (
    day_report,
    dedup_requests,
    duplicate_request_ids,
    error_rate_ranking,
    health_check_traffic,
    late_row_report,
    region_error_trend,
    region_status_breakdown,
    uri_class,
    worst_region_per_day,
)
from edgepulse.operators.normalize import normalize_logs
from edgepulse.schemas import ENRICHED_SCHEMA, TYPED_LOG_SCHEMA, conform


def test_uri_classes(spark):
    cases = [
        ("/live/channel-042/index.m3u8", "playlist"),
        ("/live/channel-042/index.M3U8?token=abc.jpg", "playlist"),
        ("/vod/t1/720p/seg-00001.m4s", "segment"),
        ("/live/channel-001/seg-1.ts?x=1", "segment"),
        ("/img/ab/64x64.jpg", "image"),
        ("/healthz", "health"),
        ("/healthz?token=x", "health"),
        ("/api/v2/session?id=1", "other"),
        ("/vidéo/ünïcode.ts", "segment"),
        (None, "other"),
    ]
    df = spark.createDataFrame([(u,) for u, _ in cases], "uri string")
    got = [r.c for r in df.select(uri_class(F.col("uri")).alias("c")).collect()]
    assert got == [c for _, c in cases]


def test_status_classes(spark):
    codes = [200, 299, 300, 398, 399, 400, 499, 500, 599, 600, 199, None, 200]
    norm = spark.createDataFrame([("eu-1", "2025-11-02", c) for c in codes], "edge_region string, dt string, status int")
    got = {r.status_class: r.request_count for r in region_status_breakdown(norm).collect()}
    assert got == {"2xx": 3, "3xx": 2, "4xx": 2, "5xx": 2, "other": 3, None: 1}


def test_health_check_clients(spark):
    rows = [("a", "/healthz"), ("a", "/healthz?x=1"), ("b", "/healthz"), ("b", "/img/1.jpg"), (None, "/healthz"), ("c", "/live/1.ts")]
    norm = spark.createDataFrame([("eu-1", "2025-11-02", c, u) for c, u in rows], "edge_region string, dt string, client_ip string, uri string")
    row = health_check_traffic(norm).first()
    assert (row.request_count, row.health_check_requests, row.health_check_clients) == (6, 4, 2)


PUBLISHED = [
    ("b", "d1", 0.5, 10.0), (None, "d1", 0.5, 11.0), ("a", "d1", 0.5, 12.0), ("c", "d1", 0.9, 13.0), ("d", "d1", 0.0, None), ("a", "d2", 0.25, 9.0),
]


def _published(spark):
    return conform(spark.createDataFrame(PUBLISHED, "edge_region string, dt string, error_rate double, latency_p95_ms double"), ENRICHED_SCHEMA)


def test_error_rankings_order_ties_by_region(spark):
    ranked = {(r.dt, r.error_rank): r.edge_region for r in error_rate_ranking(_published(spark)).collect()}
    assert ranked == {("d1", 1): "c", ("d1", 2): "a", ("d1", 3): "b", ("d1", 4): None, ("d1", 5): "d", ("d2", 1): "a"}
    report = day_report(_published(spark), "d1").collect()
    assert [(r.row_order, r.edge_region, r.latency_p95_ms) for r in report] == [(1, "c", 13.0), (2, "a", 12.0), (3, "b", 10.0), (4, None, 11.0), (5, "d", None)]
    tied = _published(spark).where("edge_region in ('a', 'b', 'd')")
    assert sorted((r.dt, r.edge_region) for r in worst_region_per_day(tied).collect()) == [("d1", "a"), ("d2", "a")]


def test_trend_compares_with_the_previous_day(spark):
    got = {(r.edge_region, r.dt): (r.previous_dt, r.error_rate_change, r.latency_p95_change_ms) for r in region_error_trend(_published(spark)).collect()}
    assert got["a", "d2"] == ("d1", -0.25, -3.0) and got[None, "d1"] == (None, None, None)


def test_late_and_repeated_rows(spark):
    row = lambda ts, request, region="r", day="2025-11-03": (ts, None, None, None, 200, None, 1, None, region, request, day)
    rows = [row("2025-11-03T01:00:00Z", "x"), row("2025-11-03T01:00:00Z", "x"), row("2025-11-01T01:00:00Z", "x", "s"), row("2025-11-04T00:00:00+02:00", "y"),
            row("2025-11-04T00:00:00Z", None), row("?", None), row("2025-11-03T00:00:00Z", "z", day=None)]
    logs = spark.createDataFrame(rows, TYPED_LOG_SCHEMA)
    late, = late_row_report(logs).collect()
    assert tuple(late) == ("2025-11-03", 6, 3, 1, 1, 1, 2)
    assert [tuple(r) for r in duplicate_request_ids(logs).collect()] == [("x", 3, 2, 2)]
    assert dedup_requests(normalize_logs(logs)).count() == 6
