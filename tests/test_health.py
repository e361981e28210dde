"""Whole-input health and reconciliation: rounding and empty input."""

from edgepulse.operators import health, rollup
from edgepulse.operators.normalize import normalize_logs
from edgepulse.schemas import TYPED_LOG_SCHEMA


def _logs(spark, n, hits):
    rows = [("2025-11-01T00:00:00Z", None, None, None, 200, 1, i, "HIT" if i < hits else "MISS", "r", None, None) for i in range(n)]
    return normalize_logs(spark.createDataFrame(rows, TYPED_LOG_SCHEMA))


def test_rounding_half_away_from_zero(spark):
    for exact in (True, False):
        r = health.global_health(_logs(spark, 32, 1), exact=exact).collect()[0]
        assert r.rows_read == 32 and r.cache_hits == 1
        assert r.global_cache_hit_ratio == 0.0313


def test_empty_input_gives_zeros(spark):
    empty = _logs(spark, 0, 0)
    for exact in (True, False):
        r = health.global_health(empty, exact=exact).collect()[0]
        assert tuple(r) == (0, 0, 0, 0.0, 0.0, 0.0)
    rec = health.output_reconciliation(rollup.region_daily_metrics(empty), empty).collect()[0]
    assert tuple(rec) == (0, 0, 0, 0)


def test_reconciliation_law(spark):
    logs = _logs(spark, 50, 10)
    r = health.output_reconciliation(rollup.region_daily_metrics(logs), logs).collect()[0]
    assert r.requests_represented == r.rows_read == 50 and r.output_rows == 1


def test_approx_health_within_rank_error_on_tables(spark, data_dir):
    import math
    import os

    from edgepulse.plans import queries
    from edgepulse.plans.reference_sql import GLOBAL_HEALTH_EXACT_SQL, NORMALIZE_LOGS_SQL
    from edgepulse.testing.compare import duckdb_rows

    tables = os.path.join(data_dir, "sf0.001")
    approx = queries.global_health_approx(spark, tables).collect()[0]
    _, exact = duckdb_rows(tables, GLOBAL_HEALTH_EXACT_SQL)
    assert tuple(approx)[:5] == tuple(exact[0])[:5]
    _, lat = duckdb_rows(tables, f"SELECT time_taken_ms FROM ({NORMALIZE_LOGS_SQL}) WHERE time_taken_ms IS NOT NULL")
    values = sorted(float(r[0]) for r in lat)
    n = len(values)
    target = math.ceil(0.95 * n)
    ranks = [i + 1 for i, v in enumerate(values) if round(v, 2) == approx.global_latency_p95_ms]
    assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(n / 10000)


def test_exact_health_reads_the_logs_once(spark, workdir):
    _logs(spark, 5, 1).write.parquet(f"{workdir}/norm")
    plan = health.global_health(spark.read.parquet(f"{workdir}/norm"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
