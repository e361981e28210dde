"""Laws that hold on any input: checked on the small and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from edgepulse.operators import enrich, rollup
from edgepulse.plans import queries

SCALES = ["sf0.001", "odd"]


def _tables(data_dir, scale):
    path = os.path.join(data_dir, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    return path


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("mode", ["exact", "approx"])
def test_region_day_laws(spark, data_dir, scale, mode):
    tables = _tables(data_dir, scale)
    norm = queries.normalize_logs(spark, tables)
    m = rollup.region_daily_metrics(norm, percentiles=mode)
    totals = m.agg(F.sum("request_count").alias("n"), F.count(F.lit(1)).alias("groups")).first()
    assert totals.n == norm.count()
    broken = m.where(
        (F.col("cache_hit_ratio") < 0)
        | (F.col("cache_hit_ratio") > 1)
        | (F.col("error_rate") < 0)
        | (F.col("error_rate") > 1)
        | (F.col("cache_hit_count") > F.col("request_count"))
        | (F.col("error_count") > F.col("request_count"))
        | (F.col("latency_p50_ms") > F.col("latency_p95_ms"))
        | (F.col("latency_p95_ms") > F.col("latency_p99_ms"))
    )
    assert broken.count() == 0
    keys = m.select("edge_region", "dt").distinct().count()
    assert keys == totals.groups


@pytest.mark.parametrize("scale", SCALES)
def test_enrichment_keeps_rows_under_every_strategy(spark, data_dir, scale):
    tables = _tables(data_dir, scale)
    m = queries.region_daily_metrics(spark, tables)
    n = m.count()
    results = {}
    for name in ("edge_regions", "region_catalog"):
        dim = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
        for strategy in ("auto", "broadcast", "shuffle"):
            out = enrich.enrich_with_regions(m, dim, strategy=strategy)
            rows = sorted(out.collect(), key=lambda r: (str(r.edge_region), str(r.dt)))
            assert len(rows) == n
            results.setdefault(name, []).append(rows)
    for runs in results.values():
        assert runs[0] == runs[1] == runs[2]
