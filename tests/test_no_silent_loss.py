"""Inputs and settings that must not lose rows or days without an error."""

import os

import pytest
from pyspark.sql import functions as F

from edgepulse.operators import parsing
from edgepulse.plans.daily import DailyJobConfig
from edgepulse.plans.publish import cluster_for_write, publish_table
from edgepulse.sources.rawlogs import read_raw_lines

# Lines deliberately corrupted for the test, and valid ones that look alike.
CORRUPT = [
    '{"status":200}{"status":200}', '{"status":200} garbage}', "{'status':200}", '{"status":200,"extra":NaN}', '{"status":200}\u2028',
]
VALID = ['{"status":200,"extra":{"a":{"b":1}}}', '{"status":200,"uri":"/a}b}c"}', '{"status":200,"extra":[{"a":1},{"b":2}]}']


def test_a_line_is_one_json_object(spark):
    lines = [("f", i, x, None) for i, x in enumerate(CORRUPT + VALID)]
    frame = spark.createDataFrame(lines, "file_name string, line_number long, line string, dt string")
    row = parsing.corrupt_tally(frame).first()
    assert (row.corrupt_lines, row.valid_lines) == (len(CORRUPT), len(VALID))


def test_nested_folders_keep_their_day(spark, workdir):
    for hour in ("00", "01"):
        folder = os.path.join(workdir, "dt=2025-11-02", f"hour={hour}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part.json"), "w") as f:
            f.write("{}\n")
    for days in ((), ("2025-11-01", "2025-11-03")):
        assert [r.dt for r in read_raw_lines(spark, workdir, *days).collect()] == ["2025-11-02"] * 2
    assert read_raw_lines(spark, workdir, "2025-12-01", "2025-12-02").count() == 0


def test_missing_root_is_an_error(spark, workdir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_raw_lines(spark, os.path.join(workdir, "absent"), "2025-11-01", "2025-11-03").count()


@pytest.mark.parametrize("columns", [(), ("edge_region",)])
def test_day_range_needs_day_partitions(columns):
    config = DailyJobConfig("in", "out", metrics_enabled=False, start_day="2025-11-01", end_day="2025-11-01", partition_columns=columns)
    with pytest.raises(ValueError, match="partition columns"):
        config.validate()


def test_dynamic_overwrite_needs_partitions(spark, workdir):
    with pytest.raises(ValueError, match="partition columns"):
        publish_table(spark.range(1), os.path.join(workdir, "t"), partition_columns=(), overwrite="dynamic")


def test_write_tasks_follow_the_session(spark):
    frame = spark.range(100).withColumn("dt", F.col("id") % 7)
    assert cluster_for_write(frame, ["dt"]).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = cluster_for_write(frame.groupBy("dt").count(), [])._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce" not in plan
