"""Named queries as Spark SQL views."""

import os

import pytest

from edgepulse.plans import queries
from edgepulse.plans.views import VIEW_QUERIES, register_views


def test_views_answer_sql_like_the_queries(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    names = register_views(spark, tables)
    assert set(names) == set(VIEW_QUERIES)
    day = spark.sql("SELECT min(dt) AS d FROM region_daily_metrics WHERE dt IS NOT NULL").first().d
    via_sql = spark.sql(f"SELECT * FROM region_daily_metrics WHERE dt = '{day}'").collect()
    direct = queries.region_daily_metrics(spark, tables).where(f"dt = '{day}'").collect()
    assert sorted(via_sql) == sorted(direct) and via_sql
    plan = spark.sql(f"SELECT * FROM region_daily_metrics WHERE dt = '{day}'")._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    # The day filter passes both aggregations and the window and reaches the scan.
    assert "DataFilters: [isnotnull(edge_region" in scan and "coalesce(dt" in scan


def test_only_read_only_queries_become_views(spark, data_dir):
    with pytest.raises(ValueError):
        register_views(spark, os.path.join(data_dir, "sf0.001"), ["publish_partitioned"])
