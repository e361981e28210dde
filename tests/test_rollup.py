"""Region-day metrics: hand-computed cases, exact against brute force, approx
within its rank error."""

import math
import random

import pytest

from edgepulse.operators import rollup
from edgepulse.operators.normalize import normalize_logs
from edgepulse.schemas import REGION_DAY_SCHEMA, TYPED_LOG_SCHEMA


def _logs(spark, rows):
    full = [(r[0], None, "GET", "/x", r[3], r[4], r[5], r[6], r[1], None, r[2]) for r in rows]
    return normalize_logs(spark.createDataFrame(full, TYPED_LOG_SCHEMA))


THREE_ROWS = [
    ("2024-06-01T12:00:00Z", "us-east-1", "2024-06-01", 200, 1000, 50, "HIT"),
    ("2024-06-01T12:01:00Z", "us-east-1", "2024-06-01", 404, 0, 120, "MISS"),
    ("2024-06-01T12:02:00Z", "eu-west-1", "2024-06-01", 500, 100, 900, "MISS"),
]


@pytest.mark.parametrize("mode", ["exact", "approx"])
def test_three_row_case(spark, mode):
    out = rollup.region_daily_metrics(_logs(spark, THREE_ROWS), ["HIT", "TCP_HIT"], 400, percentiles=mode)
    assert out.schema == REGION_DAY_SCHEMA or [f.name for f in out.schema] == [f.name for f in REGION_DAY_SCHEMA]
    got = {r.edge_region: r for r in out.collect()}
    us, eu = got["us-east-1"], got["eu-west-1"]
    assert (us.request_count, us.bytes_served, us.cache_hit_count, us.error_count) == (2, 1000, 1, 1)
    assert us.cache_hit_ratio == 0.5 and us.error_rate == 0.5
    assert (us.latency_p50_ms, us.latency_p95_ms, us.latency_p99_ms, us.latency_avg_ms) == (50.0, 120.0, 120.0, 85.0)
    assert (eu.request_count, eu.cache_hit_count, eu.error_count, eu.error_rate) == (1, 0, 1, 1.0)
    assert eu.latency_p50_ms == eu.latency_p99_ms == 900.0


def test_all_null_latency_and_null_day(spark):
    rows = [("garbage", "eu-1", None, None, None, None, None), ("garbage", "eu-1", None, 200, 5, None, "HIT")]
    out = rollup.region_daily_metrics(_logs(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.dt is None and r.request_count == 2 and r.bytes_served == 5 and r.cache_hit_count == 1
    assert r.latency_p50_ms is None and r.latency_avg_ms is None


def _brute_percentile(values, p):
    vals = sorted(values)
    n = len(vals)
    rank = max(1, math.ceil(p * n - 1e-12))
    return float(vals[rank - 1])


def test_exact_and_approx_against_brute_force(spark):
    rng = random.Random(7)
    rows = []
    truth = {}
    for region in ("hot", "a", "b"):
        n = 3000 if region == "hot" else rng.randint(1, 40)
        for _ in range(n):
            lat = rng.choice([None, rng.randint(-1, 5000), rng.randint(0, 20)])
            rows.append(("2025-11-01T00:00:00Z", region, "2025-11-01", 200, 1, lat, "HIT"))
            if lat is not None:
                truth.setdefault(region, []).append(lat)
    logs = _logs(spark, rows)
    exact = {r.edge_region: r for r in rollup.region_daily_metrics(logs).collect()}
    approx = {r.edge_region: r for r in rollup.region_daily_latency(logs, "approx").collect()}
    for region, values in truth.items():
        n = len(values)
        srt = sorted(values)
        for p, col in zip(rollup.PERCENTILES, rollup.PERCENTILE_COLUMNS):
            assert getattr(exact[region], col) == _brute_percentile(values, p)
            got = getattr(approx[region], col)
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(srt) if float(v) == got]
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(n / 10000)
        assert exact[region].latency_avg_ms == pytest.approx(sum(values) / n)


def test_histogram_shuffles_on_latency_key(spark):
    logs = _logs(spark, THREE_ROWS)
    plan = rollup.region_daily_metrics(logs)._jdf.queryExecution().executedPlan().toString()
    assert "time_taken_ms" in plan and "Window" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hot_region_day_is_spread_over_reducers(spark):
    """One region-day with a third of all rows still lands on many reducers,
    because the histogram shuffle is keyed by latency as well."""
    from pyspark.sql import functions as F

    rng = random.Random(3)
    rows = [("2025-11-01T00:00:00Z", "hot", "2025-11-01", 200, 1, rng.randint(0, 999), "HIT") for _ in range(4000)]
    rows += [("2025-11-01T00:00:00Z", f"r{i % 40}", f"2025-11-{1 + i % 28:02d}", 200, 1, i % 50, "MISS") for i in range(8000)]
    logs = _logs(spark, rows)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hist = rollup.latency_histogram(logs)
        spread = (
            hist.where(F.col("edge_region") == "hot")
            .groupBy(F.spark_partition_id().alias("p"))
            .agg(F.sum("requests").alias("n"))
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r.n for r in spread) == 4000
    assert len(spread) >= 6
    assert max(r.n for r in spread) < 4000 / 3
    hot = [r for r in rollup.region_daily_metrics(logs).collect() if r.edge_region == "hot"][0]
    assert hot.request_count == 4000


def test_repeated_requests_count_each_time_and_empty_region_is_a_group(spark):
    row = ("2025-11-01T00:00:00Z", "", "2025-11-01", 500, 10, 30, "HIT")
    out = rollup.region_daily_metrics(_logs(spark, [row, row, row])).collect()
    assert [(r.edge_region, r.request_count, r.bytes_served, r.error_count, r.cache_hit_count) for r in out] == [
        ("", 3, 30, 3, 3)
    ]
    assert (out[0].cache_hit_ratio, out[0].error_rate, out[0].latency_p50_ms) == (1.0, 1.0, 30.0)
