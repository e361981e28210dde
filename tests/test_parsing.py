"""Raw JSON line validation, partial parsing and tallies on hand-built lines."""

from edgepulse.operators import parsing

GOOD = '{"timestamp":"2025-11-02T10:00:00Z","status":200,"bytes":5,"time_taken_ms":7,"edge_region":"eu-1"}'
# Made-up lines for the test, one of each kind of damage.
LINES = [
    ("f", 1, GOOD, "2025-11-02", "valid"),
    ("f", 2, "", "2025-11-02", "blank"),
    ("f", 3, " \t ", "2025-11-02", "blank"),
    ("f", 4, '{"status":"200","edge_region":"eu-1"}', "2025-11-02", "partial"),
    ("f", 5, '{"time_taken_ms":41.5,"edge_region":"eu-1"}', "2025-11-02", "partial"),
    ("f", 6, '{"timestamp":"2025-11-02T10:00:00Z","status":2', "2025-11-02", "broken"),
    ("f", 7, '[{"status":200}]', "2025-11-02", "broken"),
    ("f", 8, "null", "2025-11-02", "broken"),
    ("f", 9, "plain text", "2025-11-02", "broken"),
    ("f", 10, '{"edge_region":5,"status":200}', "2025-11-02", "partial"),
    ("f", 11, GOOD + " trailing", "2025-11-02", "broken"),
    ("f", 12, '{"status":3000000000}', "2025-11-02", "partial"),
    ("f", 13, '{"bytes":9000000000,"pop":"x","dt":"1999-01-01"}', None, "valid"),
    ("f", 14, '{"uri":"/a?q=\\"uri\\":5","cache_status":"HIT\\u00a0"}', None, "valid"),
    ("f", 15, '{"status":2.0}', None, "partial"),
    ("f", 16, GOOD, "2025-11-02", "valid"),
]


def _lines(spark):
    return spark.createDataFrame(
        [r[:4] for r in LINES], "file_name string, line_number bigint, line string, dt string"
    )


def _kinds():
    return {r[1]: r[4] for r in LINES}


def test_scan_flags_corrupt_and_skips_blank(spark):
    rows = {r.line_number: r for r in parsing.scan_json_lines(_lines(spark)).collect()}
    kinds = _kinds()
    assert set(rows) == {n for n, k in kinds.items() if k != "blank"}
    for n, r in rows.items():
        assert r.corrupt == (kinds[n] in ("partial", "broken")), n
        if r.corrupt:
            assert r.status is None and r.edge_region is None
    assert rows[13].bytes == 9000000000
    assert rows[14].uri == '/a?q="uri":5'
    assert rows[14].cache_status == "HIT\u00a0"


def test_valid_lines_keep_repeats(spark):
    rows = parsing.valid_log_lines(_lines(spark)).collect()
    assert sorted(r.line_number for r in rows) == [1, 13, 14, 16]


def test_partial_keeps_objects_and_nulls_mistyped_fields(spark):
    rows = {r.line_number: r for r in parsing.partial_log_lines(_lines(spark)).collect()}
    kinds = _kinds()
    assert set(rows) == {n for n, k in kinds.items() if k in ("valid", "partial")}
    assert rows[4].partial and rows[4].status is None and rows[4].edge_region == "eu-1"
    assert rows[5].partial and rows[5].time_taken_ms is None
    assert rows[10].partial and rows[10].edge_region is None and rows[10].status == 200
    assert not rows[1].partial


def test_tally_adds_up(spark):
    out = parsing.corrupt_tally(_lines(spark)).collect()
    by_day = {r.dt: r for r in out}
    day = by_day["2025-11-02"]
    assert day.lines == 13
    assert day.blank_lines == 2
    assert day.valid_lines == 2
    assert day.corrupt_lines == 9
    flat = by_day[None]
    assert (flat.lines, flat.valid_lines, flat.corrupt_lines, flat.valid_without_region) == (3, 2, 1, 2)
    for r in out:
        assert r.lines == r.blank_lines + r.corrupt_lines + r.valid_lines


def test_parse_runs_without_python_workers(spark):
    plan = parsing.scan_json_lines(_lines(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
