"""Line validation against a plain-Python reading of every raw line in the tables."""

import json
import os

import pytest

from edgepulse.operators import parsing
from edgepulse.schemas import LOG_FIELDS

INT_LIMITS = {"status": 2**31, "time_taken_ms": 2**31, "bytes": 2**63}


def classify(line):
    """(kind, fields) for one line: kind is blank, valid or corrupt."""
    if line.strip(" \t") == "":
        return "blank", None
    try:
        obj = json.loads(line)
    except ValueError:
        return "corrupt", None
    if not isinstance(obj, dict):
        return "corrupt", None
    fields = {}
    for name, dtype in LOG_FIELDS:
        v = obj.get(name)
        if v is None:
            fields[name] = None
        elif name in INT_LIMITS:
            if isinstance(v, bool) or not isinstance(v, int) or not -INT_LIMITS[name] <= v < INT_LIMITS[name]:
                return "corrupt", None
            fields[name] = v
        else:
            if not isinstance(v, str):
                return "corrupt", None
            fields[name] = v
    return "valid", fields


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_line_classified_like_python(spark, data_dir, scale):
    path = os.path.join(data_dir, scale, "log_lines.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {scale} tables")
    lines = spark.read.parquet(path).select("file_name", "line_number", "line", "dt")
    expected = {}
    for r in lines.collect():
        expected[(r.file_name, r.line_number)] = classify(r.line)
    got = {(r.file_name, r.line_number): r for r in parsing.scan_json_lines(lines).collect()}
    assert set(got) == {k for k, (kind, _) in expected.items() if kind != "blank"}
    for key, row in got.items():
        kind, fields = expected[key]
        assert row.corrupt == (kind == "corrupt"), (key, kind)
        if kind == "valid":
            assert {n: row[n] for n, _ in LOG_FIELDS} == fields, key
