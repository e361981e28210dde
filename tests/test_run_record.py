"""The run record built from the job histogram, and the command-line entry."""

import json
import os
import tempfile

from pyspark.sql import Observation

from edgepulse.__main__ import parse_args
from edgepulse.operators.rollup import GROUP_KEYS, with_ratios, summarize_histogram
from edgepulse.plans.daily import valid_histogram, prepare_lines, build_run_record, run_histogram
from edgepulse.plans.publish import publish_table
from edgepulse.schemas import ENRICHED_SCHEMA, RUN_RECORD_SCHEMA, conform
from edgepulse.sources.rawlogs import read_raw_lines

THREE = [
    {"timestamp": "2024-06-01T12:00:00Z", "edge_region": "us-east-1", "status": 200, "bytes": 1000, "time_taken_ms": 50, "cache_status": "HIT"},
    {"timestamp": "2024-06-01T12:01:00Z", "edge_region": "us-east-1", "status": 404, "bytes": 0, "time_taken_ms": 120, "cache_status": "MISS"},
    {"timestamp": "2024-06-01T12:02:00Z", "edge_region": "eu-west-1", "status": 500, "bytes": 100, "time_taken_ms": 900, "cache_status": "MISS"},
]


def _tree(workdir, lines):
    root = os.path.join(workdir, "raw")
    os.makedirs(os.path.join(root, "dt=2024-06-01"))
    with open(os.path.join(root, "dt=2024-06-01", "part.jsonl"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return root


def _record(spark, root):
    hist = run_histogram(prepare_lines(read_raw_lines(spark, root)), ["HIT", "TCP_HIT"], 400)
    metrics = conform(with_ratios(summarize_histogram(valid_histogram(hist), GROUP_KEYS)), ENRICHED_SCHEMA)
    written = Observation()
    publish_table(metrics, tempfile.mkdtemp(prefix="edgepulse-test-"), written=written)
    return build_run_record(hist, written.get, run_id="r-1")


def test_three_rows_record(spark, workdir):
    root = _tree(workdir, [json.dumps(r) for r in THREE])
    rec = _record(spark, root).collect()[0]
    assert (rec.rows_read, rec.rows_written, rec.output_rows, rec.distinct_regions, rec.corrupt_rows) == (3, 3, 2, 2, 0)
    assert (rec.global_cache_hit_ratio, rec.global_error_rate, rec.global_latency_p95_ms) == (0.3333, 0.6667, 900.0)
    assert [f.name for f in _record(spark, root).schema] == [f.name for f in RUN_RECORD_SCHEMA]


def test_record_of_only_corrupt_lines_is_zeros(spark, workdir):
    # Made-up damaged lines for the test.
    root = _tree(workdir, ['{"status": "x"}', "[1, 2]", "", "not json"])
    rec = _record(spark, root).collect()[0]
    assert (rec.rows_read, rec.rows_written, rec.output_rows, rec.corrupt_rows) == (0, 0, 0, 3)
    assert (rec.global_cache_hit_ratio, rec.global_error_rate, rec.global_latency_p95_ms) == (0.0, 0.0, 0.0)


def test_job_histogram_scans_raw_logs_once(spark, workdir):
    root = _tree(workdir, [json.dumps(r) for r in THREE])
    hist = run_histogram(prepare_lines(read_raw_lines(spark, root)), ["HIT"], 400)
    plan = hist._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan text") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_command_line_arguments():
    cfg = parse_args(["--input", "in", "--output", "out", "--no-metrics", "--start-day", "2025-11-01",
                      "--end-day", "2025-11-02", "--hit-value", "HIT", "--error-threshold", "500", "--on-corrupt", "keep"])
    assert cfg.on_corrupt == "keep"
    assert (cfg.input_path, cfg.output_path, cfg.metrics_enabled) == ("in", "out", False)
    assert cfg.overwrite_mode == "dynamic" and cfg.hit_values == ("HIT",) and cfg.error_threshold == 500
    cfg.validate()


def test_command_line_table_settings():
    base = ["--input", "in", "--output", "out", "--no-metrics"]
    cfg = parse_args(base)
    assert (cfg.save_mode, cfg.output_format, tuple(cfg.partition_columns)) == ("overwrite", "parquet", ("dt", "edge_region"))
    cfg = parse_args([*base, "--save-mode", "append", "--output-format", "orc", "--partition-column", "dt"])
    assert (cfg.save_mode, cfg.output_format, cfg.partition_columns) == ("append", "orc", ("dt",))
    assert parse_args([*base, "--flat"]).partition_columns == ()
