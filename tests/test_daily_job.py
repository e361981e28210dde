"""The daily job end to end on a raw file tree built by the test."""

import json
import os

import pytest

from edgepulse.plans.daily import DailyJobConfig, run_daily_job
from edgepulse.sources.rawlogs import read_raw_lines
from edgepulse.sources.tables import read_published


def _line(ts, region, status=200, lat=10, cache="HIT", bytes_=100):
    return json.dumps(
        {"timestamp": ts, "status": status, "time_taken_ms": lat, "cache_status": cache, "edge_region": region, "bytes": bytes_}
    )


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


@pytest.fixture()
def raw_tree(workdir):
    root = os.path.join(workdir, "raw")
    # Made-up log lines for the test, including damaged ones.
    _write(os.path.join(root, "dt=2025-11-01", "a.jsonl"), [
        _line("2025-11-01T10:00:00Z", "eu-1", 200, 50),
        _line("2025-10-31T23:59:00Z", "eu-1", 404, 120, "MISS"),
        '{"status":"200","edge_region":"eu-1"}',
        "",
        '{"truncated": ',
    ])
    _write(os.path.join(root, "dt=2025-11-02", "b.jsonl"), [_line("2025-11-02T01:00:00Z", "us-1", 500, 900)])
    _write(os.path.join(root, "flat.jsonl"), [_line("2025-11-03T23:30:00-02:00", "us-1"), _line("nonsense", "", 200, None)])
    return root


def _config(workdir, raw, **kw):
    base = dict(input_path=raw, output_path=os.path.join(workdir, "out"), metrics_path=os.path.join(workdir, "runs"))
    base.update(kw)
    return DailyJobConfig(**base)


def test_raw_reader_takes_day_from_path(spark, raw_tree):
    days = sorted({(r.file_name, r.dt) for r in read_raw_lines(spark, raw_tree).collect()}, key=str)
    assert days == [("a.jsonl", "2025-11-01"), ("b.jsonl", "2025-11-02"), ("flat.jsonl", None)]
    one = read_raw_lines(spark, raw_tree, "2025-11-02", "2025-11-05").collect()
    assert [r.file_name for r in one] == ["b.jsonl"]
    none = read_raw_lines(spark, raw_tree, "2026-01-01", "2026-01-02").collect()
    assert none == []


def test_job_writes_table_and_record(spark, workdir, raw_tree):
    result = run_daily_job(spark, _config(workdir, raw_tree))
    rows = {(r.edge_region, r.dt): r for r in read_published(spark, result.output_path).collect()}
    assert set(rows) == {("eu-1", "2025-11-01"), ("us-1", "2025-11-02"), ("us-1", "2025-11-04"), (None, None)}
    eu = rows[("eu-1", "2025-11-01")]
    assert (eu.request_count, eu.error_count, eu.latency_p50_ms, eu.latency_p95_ms) == (2, 1, 50.0, 120.0)
    rec = result.record
    assert (rec.rows_read, rec.rows_written, rec.output_rows, rec.corrupt_rows, rec.distinct_regions) == (5, 5, 4, 2, 3)
    assert rec.status == "success"
    stored = spark.read.json(os.path.join(workdir, "runs")).collect()
    assert len(stored) == 1 and stored[0].run_id == result.run_id
    record_file = [f for d, _, fs in os.walk(os.path.join(workdir, "runs")) for f in fs if f.endswith(".json")]
    text = open(os.path.join(workdir, "runs", f"run_id={result.run_id}", record_file[0])).read()
    assert '"extra":null' in text


def test_metrics_disabled_writes_no_record(spark, workdir, raw_tree):
    run_daily_job(spark, _config(workdir, raw_tree, metrics_enabled=False, metrics_path=None))
    assert not os.path.exists(os.path.join(workdir, "runs"))


def test_missing_paths_fail_before_work(spark, workdir):
    with pytest.raises(ValueError):
        run_daily_job(spark, DailyJobConfig(input_path="x", output_path="", metrics_path="m"))
    with pytest.raises(ValueError):
        run_daily_job(spark, DailyJobConfig(input_path="", output_path="o", metrics_path="m"))


def test_failed_run_leaves_no_record(spark, workdir):
    with pytest.raises(Exception):
        run_daily_job(spark, _config(workdir, os.path.join(workdir, "does-not-exist")))
    assert not os.path.exists(os.path.join(workdir, "runs"))


def test_day_range_rerun_keeps_other_days(spark, workdir, raw_tree):
    run_daily_job(spark, _config(workdir, raw_tree))
    before = {(r.edge_region, r.dt) for r in read_published(spark, os.path.join(workdir, "out")).collect()}
    run_daily_job(spark, _config(workdir, raw_tree, start_day="2025-11-02", end_day="2025-11-02"))
    after = {(r.edge_region, r.dt) for r in read_published(spark, os.path.join(workdir, "out")).collect()}
    assert after == before
    runs = spark.read.json(os.path.join(workdir, "runs")).collect()
    assert len(runs) == 2


def test_run_log_feeds_the_run_history_queries(spark, workdir, raw_tree):
    from edgepulse.operators.runs import latest_run_per_output, run_health_checks, run_history_table
    from edgepulse.sources.tables import read_run_history

    first = run_daily_job(spark, _config(workdir, raw_tree, run_id="20251101T000000Z-00000001"))
    second = run_daily_job(spark, _config(workdir, raw_tree, run_id="20251102T000000Z-00000002"))
    history = read_run_history(spark, os.path.join(workdir, "runs"), fmt="json")
    table = run_history_table(history).collect()
    assert sorted(r.run_id for r in table) == [first.run_id, second.run_id]
    assert all(r.started_ts is not None and r.finished_ts >= r.started_ts for r in table)
    latest = latest_run_per_output(history).collect()
    assert [(r.output_path, r.rows_read) for r in latest] == [(os.path.join(workdir, "out"), 5)]
    flagged = {r.run_id: (r.count_mismatch, r.has_corrupt) for r in run_health_checks(history).collect()}
    assert flagged == {first.run_id: (False, True), second.run_id: (False, True)}


def test_keep_mode_counts_partial_objects(spark, workdir, raw_tree):
    result = run_daily_job(spark, _config(workdir, raw_tree, on_corrupt="keep"))
    rows = {(r.edge_region, r.dt): r for r in read_published(spark, result.output_path).collect()}
    eu = rows[("eu-1", "2025-11-01")]
    assert (eu.request_count, eu.latency_p95_ms) == (3, 120.0)
    rec = result.record
    assert (rec.rows_read, rec.rows_written, rec.corrupt_rows) == (6, 6, 2)
    with pytest.raises(ValueError):
        DailyJobConfig(input_path="i", output_path="o", metrics_path="m", on_corrupt="ignore").validate()


def test_keep_mode_matches_partial_parse_of_the_tables(spark, data_dir):
    from edgepulse.operators import normalize, parsing, rollup
    from edgepulse.plans.daily import prepare_lines, run_histogram, valid_histogram

    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "log_lines.parquet")).select("line", "dt")
    hist = run_histogram(prepare_lines(lines), ("HIT", "TCP_HIT", "TCP_MEM_HIT"), 400)
    via_job = rollup.with_ratios(rollup.summarize_histogram(valid_histogram(hist, "keep"))).select(
        "edge_region", "dt", "request_count", "bytes_served", "cache_hit_count", "error_count", "latency_p95_ms"
    )
    direct = rollup.region_daily_metrics(normalize.normalize_logs(parsing.partial_log_lines(lines).drop("partial"))).select(
        "edge_region", "dt", "request_count", "bytes_served", "cache_hit_count", "error_count", "latency_p95_ms"
    )
    assert sorted(via_job.collect()) == sorted(direct.collect())
    drop = valid_histogram(hist, "drop").agg({"requests": "sum"}).first()[0]
    keep = valid_histogram(hist, "keep").agg({"requests": "sum"}).first()[0]
    assert keep > drop


def test_append_adds_rows_and_replaces_nothing(spark, workdir, raw_tree):
    uri = f"file://{workdir}"  # locations are URIs, for input and outputs alike
    config = DailyJobConfig(f"file://{raw_tree}", f"{uri}/out", f"{uri}/runs", save_mode="append", output_format="orc", partition_columns=("dt",))
    for run in (1, 2):
        record = run_daily_job(spark, config).record
        assert (record.output_rows, record.rows_written) == (4, 5)
        assert read_published(spark, f"{uri}/out", fmt="orc").count() == 4 * run
    with pytest.raises(ValueError):
        run_daily_job(spark, _config(workdir, raw_tree, save_mode="replace"))
    with pytest.raises(Exception):
        run_daily_job(spark, _config(workdir, raw_tree, save_mode="errorifexists"))


def test_run_stopped_between_partitions_leaves_no_record(spark, workdir, raw_tree):
    os.makedirs(os.path.join(workdir, "out"))
    # A file where a day's directory has to go stops the run while it moves partitions into place.
    _write(os.path.join(workdir, "out", "dt=2025-11-02"), ["in the way"])
    with pytest.raises(Exception, match="2025-11-02"):
        run_daily_job(spark, _config(workdir, raw_tree, overwrite="dynamic"))
    assert not os.path.exists(os.path.join(workdir, "runs"))
    run_daily_job(spark, _config(workdir, raw_tree))
    once = run_daily_job(spark, _config(workdir, raw_tree, output_path=os.path.join(workdir, "once"), metrics_path=os.path.join(workdir, "other")))
    assert sorted(read_published(spark, os.path.join(workdir, "out")).collect(), key=str) == sorted(read_published(spark, once.output_path).collect(), key=str)
    assert spark.read.json(os.path.join(workdir, "runs")).count() == 1


def test_hour_folders_belong_to_their_day(spark, workdir, raw_tree):
    line = _line("2025-11-02T05:00:00Z", "us-1", 200, 100)
    _write(os.path.join(raw_tree, "dt=2025-11-02", "hour=05", "c.jsonl"), [line, line])
    _write(os.path.join(raw_tree, "dt=2025-11-01", "hour=05", "d.jsonl"), [line])
    result = run_daily_job(spark, _config(workdir, raw_tree, start_day="2025-11-02", end_day="2025-11-02"))
    assert [(r.edge_region, r.dt, r.request_count) for r in read_published(spark, result.output_path).collect()] == [("us-1", "2025-11-02", 3)]
