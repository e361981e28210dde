"""Client sessions: a client's requests up to the first long pause.

Time is cut into slots as long as the pause that ends a session. Two requests of one slot
are always closer than that, so a slot never splits, and only its first and last request
matter for finding sessions. The window over a client's history therefore sees one row per
slot, not per request: even a client behind a third of all traffic makes 17,520 rows a year.
The requests themselves are joined to their session by (client, slot), which spreads such
a client over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgepulse.functions.measures import DEFAULT_ERROR_THRESHOLD, DEFAULT_HIT_VALUES
from edgepulse.functions.selection import keep_rows
from edgepulse.operators.rollup import LATENCY, latency_histogram, summarize_histogram

# A longer pause than this, in seconds, ends a session.
SESSION_GAP = 1800


def session_spans(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """``session_start`` and ``session_end`` of every (client_ip, slot) with requests."""
    slots = requests.groupBy("client_ip", "slot").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    history = Window.partitionBy("client_ip").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(history))
    # No previous slot gives a NULL pause, which also starts a session.
    opens = F.coalesce(pause > gap * 1_000_000, F.lit(True))
    started = slots.withColumn("opened", F.when(opens, F.col("first")))
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = started.withColumn("session_start", F.last("opened", ignorenulls=True).over(so_far))
    end = F.max("last").over(Window.partitionBy("client_ip", "session_start"))
    return started.select("client_ip", "slot", "session_start", end.alias("session_end"))


def client_sessions(
    norm: DataFrame,
    gap: int = SESSION_GAP,
    hit_values: Iterable[str] = DEFAULT_HIT_VALUES,
    error_threshold: int = DEFAULT_ERROR_THRESHOLD,
) -> DataFrame:
    """One row per session of each client, with its traffic, regions and exact p95 latency.

    A pause of exactly ``gap`` seconds continues a session. Requests without a client or a
    readable time belong to none. The session bounds come from a scan of their own that reads
    three narrow columns, which costs less than keeping every request's measures for both.
    """
    ts = F.col("event_ts")
    carried = ["client_ip", "event_ts", "edge_region", LATENCY, "bytes", "status", "cache_status"]
    slot = F.floor(F.unix_seconds(ts) / gap).alias("slot")
    requests = keep_rows(norm.where(F.col("client_ip").isNotNull()), ts.isNotNull(), [*map(F.col, carried), slot])
    keys = ("client_ip", "session_start", "session_end")
    placed = requests.join(session_spans(requests, gap), ["client_ip", "slot"])
    hist = latency_histogram(placed, (*keys, "edge_region"), hit_values, error_threshold)
    regions = {"regions": F.count_distinct("edge_region")}
    return summarize_histogram(hist, keys, (0.95,), ("latency_p95_ms",), regions).select(
        *keys, "request_count", "bytes_served", "cache_hit_count", "error_count", "regions", "latency_p95_ms"
    )
