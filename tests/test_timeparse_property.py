"""Event-time parsing and UTC day against Python's own ISO-8601 reading."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from edgepulse.functions.timeparse import event_time, utc_day

FORM = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?")


def python_reading(text):
    """The instant and UTC day Python reads from ``text`` under the same rules."""
    if text is None or not FORM.fullmatch(text):
        return None, None
    zoned = text if re.search(r"(Z|[+-]\d{2}:\d{2})$", text) else text + "Z"
    try:
        ts = dt.datetime.fromisoformat(zoned.replace(" ", "T", 1))
    except ValueError:
        return None, None
    utc = ts.astimezone(dt.timezone.utc)
    return utc.replace(tzinfo=None), utc.date().isoformat()


stamp = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
    st.integers(1971, 2099),
    st.integers(1, 13),
    st.integers(1, 31),
    st.sampled_from(["T", " ", "t", "_"]),
    st.integers(0, 24),
    st.integers(0, 59),
    st.integers(0, 59),
    st.sampled_from(["", ".5", ".123", ".123456", ".123456789"]),
    st.sampled_from(["", "Z", "+05:30", "-02:00", "+00:00", "-08:00", "+0530", "z", " UTC"]),
)
text = st.one_of(stamp, st.sampled_from(["", "yesterday", "2025-11-01", "2025-11-01T10:00", None]))


@settings(max_examples=4, deadline=None)
@given(st.lists(text, min_size=50, max_size=150))
def test_event_time_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(event_time(df.t).alias("ts"), utc_day(event_time(df.t)).alias("day")).collect()
    for v, r in zip(values, rows):
        want_ts, want_day = python_reading(v)
        assert (r.ts, r.day) == (want_ts, want_day), v
