"""Dimension dedup and the three join strategies."""

import pytest

from edgepulse.operators.enrich import dedup_dimension, dimension_is_small, enrich_with_regions

DIM = "edge_region string, region_tier string, region_display_name string"
AGG = "edge_region string, dt string, request_count long, cache_hit_ratio double"


def test_dedup_is_deterministic_and_null_lowest(spark):
    rows = [
        ("a", None, "x"),
        ("a", "primary", None),
        ("a", "primary", "Zed"),
        ("b", None, None),
        ("b", None, "n"),
        ("c", "t", "n"),
        ("c", "t", "n"),
        ("a ", "edge", "padded"),
    ]
    out = {r.edge_region: (r.region_tier, r.region_display_name) for r in dedup_dimension(spark.createDataFrame(rows, DIM)).collect()}
    assert out == {"a": ("primary", "Zed"), "b": (None, "n"), "c": ("t", "n"), "a ": ("edge", "padded")}


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "shuffle"])
def test_strategies_agree_and_keep_every_row(spark, strategy):
    agg = spark.createDataFrame(
        [("us-east-1", "2024-06-01", 10, 0.9), ("sa-east-1", "2024-06-01", 3, 0.1), ("US-EAST-1", "2024-06-02", 1, 0.0)],
        AGG,
    )
    dim = spark.createDataFrame([("us-east-1", "primary", "US East"), ("us-east-1", "primary", "US East 1")], DIM)
    out = enrich_with_regions(agg, dim, strategy=strategy)
    rows = sorted(out.collect())
    assert [r.edge_region for r in rows] == ["US-EAST-1", "sa-east-1", "us-east-1"]
    assert rows[2].region_tier == "primary" and rows[2].region_display_name == "US East 1"
    assert rows[0].region_tier is None and rows[1].region_display_name is None
    plan = out._jdf.queryExecution().executedPlan().toString()
    if strategy == "broadcast":
        assert "BroadcastHashJoin" in plan
    if strategy == "shuffle":
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_auto_picks_by_row_limit(spark):
    small = spark.range(9999).selectExpr("cast(id as string) edge_region", "'t' region_tier", "'n' region_display_name")
    big = spark.range(10000).selectExpr("cast(id as string) edge_region", "'t' region_tier", "'n' region_display_name")
    assert dimension_is_small(small, 10000)
    assert not dimension_is_small(big, 10000)
    agg = spark.createDataFrame([("5", "d", 1, 0.0), ("x", "d", 1, 0.0)], AGG)
    for dim in (small, big):
        rows = sorted(enrich_with_regions(agg, dim, broadcast_row_limit=10000).collect())
        assert [(r.edge_region, r.region_tier) for r in rows] == [("5", "t"), ("x", None)]


def test_no_dimension_gives_null_strings(spark):
    agg = spark.createDataFrame([("a", "d", 1, 0.5)], AGG)
    out = enrich_with_regions(agg, None)
    assert dict(out.dtypes)["region_tier"] == "string"
    assert out.collect()[0].region_display_name is None


def test_broadcast_falls_back_to_shuffle_above_the_limit(spark):
    dim = spark.range(50).selectExpr("cast(id as string) edge_region", "'t' region_tier", "'n' region_display_name")
    agg = spark.createDataFrame([("5", "d", 1, 0.0)], AGG)
    hints = {}
    for limit in (100, 10):
        out = enrich_with_regions(agg, dim, strategy="broadcast", broadcast_row_limit=limit)
        analyzed = out._jdf.queryExecution().analyzed().toString()
        hints[limit] = [h for h in ("strategy=broadcast", "strategy=merge") if h in analyzed]
        assert out.collect()[0].region_tier == "t"
    assert hints == {100: ["strategy=broadcast"], 10: ["strategy=merge"]}


def test_extra_dimension_columns_are_carried(spark):
    dim = spark.createDataFrame(
        [("a", "primary", "A", "eu"), ("a", "primary", "A", "us"), ("b", None, None, None)],
        "edge_region string, region_tier string, region_display_name string, continent string",
    )
    agg = spark.createDataFrame([("a", "d", 1, 0.5), ("c", "d", 2, 0.0)], AGG)
    out = enrich_with_regions(agg, dim)
    assert out.columns == [*agg.columns, "region_tier", "region_display_name", "continent"]
    got = {r.edge_region: (r.region_tier, r.continent) for r in out.collect()}
    assert got == {"a": ("primary", "us"), "c": (None, None)}
