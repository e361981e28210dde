"""Streams: restart from the checkpoint without loss or double counting."""

import os

from edgepulse.streaming import pipelines as S
from edgepulse.schemas import TYPED_LOG_SCHEMA


def _land(spark, source, name, rows):
    spark.createDataFrame(rows, TYPED_LOG_SCHEMA).write.mode("overwrite").parquet(os.path.join(source, name))


def _row(ts, region, lat, day):
    return (ts, None, "GET", "/", 200, 10, lat, "HIT", region, None, day)


def test_histogram_stream_restart_counts_once(spark, workdir):
    source, state, ckpt = (os.path.join(workdir, n) for n in ("src", "state", "ckpt"))
    _land(spark, source, "one", [_row("2025-11-01T00:00:00Z", "a", 5, None)] * 3)
    S.run_histogram_stream(spark, source, state, ckpt)
    S.run_histogram_stream(spark, source, state, ckpt)
    _land(spark, source, "two", [_row("2025-11-01T01:00:00Z", "a", 7, None), _row("2025-11-01T01:00:00Z", "b", None, None)])
    S.run_histogram_stream(spark, source, state, ckpt)
    rows = {r.edge_region: r for r in S.metrics_from_state(spark, state).collect()}
    assert rows["a"].request_count == 4 and rows["a"].latency_p99_ms == 7.0
    assert rows["b"].request_count == 1 and rows["b"].latency_p50_ms is None
    h = S.health_from_state(spark, state).collect()[0]
    assert h.rows_read == 5


def test_closed_days_emit_once_and_drop_late_rows(spark, workdir):
    source, out, ckpt = (os.path.join(workdir, n) for n in ("src", "out", "ckpt"))
    sink = S.batch_table_sink(out)
    _land(spark, source, "one", [_row("2025-11-01T10:00:00Z", "a", 5, None), _row("2025-11-05T10:00:00Z", "a", 6, None)])
    S.run_closed_day_stream(spark, source, sink, ckpt, watermark="1 day")
    _land(spark, source, "two", [_row("2025-11-01T11:00:00Z", "a", 9, None), _row("2025-11-09T10:00:00Z", "a", 1, None)])
    S.run_closed_day_stream(spark, source, sink, ckpt, watermark="1 day")
    rows = sorted((r.dt, r.request_count) for r in S.read_batch_table(spark, out).collect())
    assert rows == [("2025-11-01", 1), ("2025-11-05", 1)]


def _forget_last_commit(ckpt):
    """Remove the newest batch-commit entry (and its local checksum file) that
    this test's own stream wrote, as if the process died before committing."""
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def test_replayed_batch_replaces_its_own_output(spark, workdir):
    """A crash after the sink wrote a batch but before the batch was marked
    committed makes Spark replay that batch on restart; the per-batch
    overwrite keeps the counts single."""
    source, state, ckpt = (os.path.join(workdir, n) for n in ("src", "state", "ckpt"))
    _land(spark, source, "one", [_row("2025-11-01T00:00:00Z", "a", 5, None)] * 2)
    S.run_histogram_stream(spark, source, state, ckpt)
    _forget_last_commit(ckpt)
    S.run_histogram_stream(spark, source, state, ckpt)
    rows = S.metrics_from_state(spark, state).collect()
    assert [(r.edge_region, r.request_count) for r in rows] == [("a", 2)]


def test_ingest_replay_keeps_each_line_once(spark, workdir):
    source, out, ckpt = (os.path.join(workdir, n) for n in ("src", "out", "ckpt"))
    # Made-up raw lines for the test, one of them damaged.
    lines = [
        ("f1", 1, '{"timestamp":"2025-11-01T00:00:00Z","edge_region":"a","status":200}', "2025-11-01"),
        ("f1", 2, '{"status":"bad"}', "2025-11-01"),
        ("f1", 3, "", "2025-11-01"),
    ]
    spark.createDataFrame(lines, S.LINE_RECORD_SCHEMA).write.parquet(os.path.join(source, "a"))
    S.run_json_ingest(spark, source, out, ckpt)
    _forget_last_commit(ckpt)
    S.run_json_ingest(spark, source, out, ckpt)
    rows = S.read_ingested(spark, out).collect()
    assert [(r.file_name, r.line_number, r.dt) for r in rows] == [("f1", 1, "2025-11-01")]
    quality = S.read_ingest_quality(spark, out).collect()
    assert [(q.lines, q.blank_lines, q.corrupt_lines, q.valid_lines) for q in quality] == [(3, 1, 1, 1)]


def test_continuous_trigger_returns_a_running_query(spark, workdir):
    source, state, ckpt = (os.path.join(workdir, n) for n in ("src", "state", "ckpt"))
    _land(spark, source, "one", [_row("2025-11-01T00:00:00Z", "a", 5, None)] * 2)
    query = S.run_histogram_stream(spark, source, state, ckpt, trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [r.request_count for r in S.metrics_from_state(spark, state).collect()] == [2]


def test_compacted_state_reads_the_same(spark, workdir):
    source, state, ckpt = (os.path.join(workdir, n) for n in ("src", "state", "ckpt"))
    _land(spark, source, "one", [_row("2025-11-01T00:00:00Z", "a", 5, None)] * 2)
    S.run_histogram_stream(spark, source, state, ckpt)
    _land(spark, source, "two", [_row("2025-11-01T00:00:00Z", "a", 5, None), _row("2025-11-01T00:00:00Z", "b", 3, None)])
    S.run_histogram_stream(spark, source, state, ckpt)
    before = sorted(S.metrics_from_state(spark, state).collect())
    upto = S.compact_histogram_state(spark, state)
    assert upto is not None
    assert sorted(S.metrics_from_state(spark, state).collect()) == before
    _land(spark, source, "three", [_row("2025-11-01T00:00:00Z", "a", 9, None)])
    S.run_histogram_stream(spark, source, state, ckpt)
    after = {r.edge_region: r.request_count for r in S.metrics_from_state(spark, state).collect()}
    assert after == {"a": 4, "b": 1}
    assert S.compact_histogram_state(spark, state) > upto


def test_repeated_deliveries_count_once_across_restarts(spark, workdir):
    source, out, ckpt = (os.path.join(workdir, n) for n in ("src", "out", "ckpt"))
    record = '{"edge_region": "a", "timestamp": "%s", "request_id": "1"%s}'
    first, late = record % ("2025-11-05T10:00:00Z", ""), record % ("2025-10-01T10:00:00Z", ', "bytes": 0')
    same = '{"bytes": null, "request_id": "1", "timestamp": "2025-11-05T10:00:00Z", "edge_region": "a", "pop": 3}'
    arrivals = [
        [("f1", first), ("f1", first), ("f1", record % ("unreadable", ""))],
        [("f2", same), ("f2", late), ("f2", record % ("2025-11-05T10:00:00Z", ', "method": "GET"')), ("f2", "damaged")],
        [("f3", late), ("f3", record % ("unreadable", "")), ("f3", "")],
    ]
    for i, lines in enumerate(arrivals):
        rows = [(name, n, line, "2025-11-05") for n, (name, line) in enumerate(lines)]
        spark.createDataFrame(rows, S.LINE_RECORD_SCHEMA).write.parquet(os.path.join(source, str(i)))
        S.run_dedup_ingest(spark, source, out, ckpt)
    got = sorted((r.timestamp, str(r.method)) for r in S.read_batch_table(spark, out).collect())
    assert got == [("2025-10-01T10:00:00Z", "None"), ("2025-11-05T10:00:00Z", "GET"), ("2025-11-05T10:00:00Z", "None"), ("unreadable", "None")]
