"""Publishing round trips, file layout, overwrite modes and partition pruning."""

import os

from edgepulse.plans.publish import publish_table
from edgepulse.schemas import ENRICHED_SCHEMA
from edgepulse.sources.tables import read_published


def _rows(day, regions):
    return [(r, day, 1, 1, 0, 0.0, 0, 0.0, None, None, None, None, None, None) for r in regions]


def _files(path):
    out = []
    for d, _, fs in os.walk(path):
        out += [os.path.join(d, f) for f in fs if f.endswith(".parquet")]
    return out


def test_partitioned_round_trip_and_one_file_per_directory(spark, workdir):
    df = spark.createDataFrame(_rows("2025-11-01", ["a", "b", ""]) + _rows("2025-11-02", ["a"]), ENRICHED_SCHEMA)
    path = os.path.join(workdir, "t")
    assert publish_table(df, path) == path
    back = read_published(spark, path)
    assert dict(back.dtypes)["dt"] == "string"
    got = sorted((r.edge_region or "<null>", r.dt) for r in back.collect())
    assert got == [("<null>", "2025-11-01"), ("a", "2025-11-01"), ("a", "2025-11-02"), ("b", "2025-11-01")]
    dirs = {}
    for f in _files(path):
        dirs.setdefault(os.path.dirname(f), []).append(f)
    assert all(len(v) == 1 for v in dirs.values())
    assert os.path.isdir(os.path.join(path, "dt=2025-11-01", "edge_region=a"))


def test_static_overwrite_removes_and_dynamic_keeps_other_days(spark, workdir):
    two_days = spark.createDataFrame(_rows("2025-11-01", ["a"]) + _rows("2025-11-02", ["a"]), ENRICHED_SCHEMA)
    one_day = spark.createDataFrame(_rows("2025-11-02", ["b"]), ENRICHED_SCHEMA)
    dyn, stat = os.path.join(workdir, "dyn"), os.path.join(workdir, "stat")
    for p in (dyn, stat):
        publish_table(two_days, p)
    publish_table(one_day, dyn, overwrite="dynamic")
    publish_table(one_day, stat)
    assert sorted((r.edge_region, r.dt) for r in read_published(spark, dyn).collect()) == [
        ("a", "2025-11-01"), ("a", "2025-11-02"), ("b", "2025-11-02")]
    assert [(r.edge_region, r.dt) for r in read_published(spark, stat).collect()] == [("b", "2025-11-02")]


def test_flat_write_caps_files(spark, workdir):
    df = spark.createDataFrame(_rows("2025-11-01", [f"r{i}" for i in range(50)]), ENRICHED_SCHEMA).repartition(20)
    path = os.path.join(workdir, "flat")
    publish_table(df, path, partition_columns=(), write_tasks=3)
    assert len(_files(path)) <= 3
    assert read_published(spark, path).count() == 50


def test_day_range_prunes_partitions(spark, workdir):
    df = spark.createDataFrame(_rows("2025-11-01", ["a"]) + _rows("2025-11-05", ["a"]), ENRICHED_SCHEMA)
    path = os.path.join(workdir, "t")
    publish_table(df, path)
    scan = read_published(spark, path, "2025-11-04", "2025-11-06")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    assert [r.dt for r in scan.collect()] == ["2025-11-05"]


def test_sql_over_published_path_prunes_and_orders(spark, workdir):
    rows = [
        ("a", "2025-12-01", 10, 1, 5, 0.5, 1, 0.1, 1.0, 2.0, 3.0, 2.0, None, None),
        ("b", "2025-12-01", 10, 1, 5, 0.5, 3, 0.3, 1.0, 9.0, 9.0, 2.0, None, None),
        ("", "2025-12-01", 10, 1, 5, 0.5, 2, 0.2, 1.0, 4.0, 5.0, 2.0, None, None),
        ("a", "2025-12-02", 10, 1, 5, 0.5, 9, 0.9, 1.0, 2.0, 3.0, 2.0, None, None),
    ]
    path = os.path.join(workdir, "t")
    publish_table(spark.createDataFrame(rows, ENRICHED_SCHEMA), path)
    q = spark.sql(
        f"SELECT edge_region, dt, cache_hit_ratio, error_rate, latency_p95_ms FROM parquet.`{path}` "
        "WHERE dt = '2025-12-01' ORDER BY error_rate DESC"
    )
    assert [(r.edge_region, r.error_rate) for r in q.collect()] == [("b", 0.3), (None, 0.2), ("a", 0.1)]
    assert "PartitionFilters: [isnotnull(dt" in q._jdf.queryExecution().executedPlan().toString()
