"""Bandwidth per region and month, the figures that network capacity is planned by."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgepulse.functions.selection import keep_rows
from edgepulse.functions.timeparse import SECONDS_PER_DAY, utc_date

INTERVAL_SECONDS = 300


def region_bandwidth_p95(norm: DataFrame, interval: int = INTERVAL_SECONDS, percent: int = 95) -> DataFrame:
    """95th-percentile and peak bandwidth per region and UTC month, in bits per second.

    A request's bytes count wholly in the five-minute interval of its event time. All
    intervals of the calendar month take part, also those without requests: the month's length
    says how many there are, so they are counted as zeros in front of the others and never
    become rows. ``percent`` of the intervals (at least) don't exceed the percentile. Requests
    without a readable time are left out.

    The window sees one row per interval with traffic, at most 8,928 a month and region.
    """
    ts = F.col("event_ts")
    number = F.floor(F.unix_seconds(ts) / interval).alias("interval")
    timed = keep_rows(norm, ts.isNotNull(), [F.col("edge_region"), F.col("bytes"), number])
    start = F.timestamp_seconds(F.col("interval") * interval)
    busy = timed.groupBy("edge_region", "interval").agg(F.sum("bytes").alias("bytes"))
    busy = busy.select("edge_region", F.trunc(utc_date(start), "month").alias("first_day"), "bytes")
    month = Window.partitionBy("edge_region", "first_day")
    intervals = F.day(F.last_day("first_day")) * (SECONDS_PER_DAY // interval)
    idle = intervals - F.count(F.lit(1)).over(month)
    ranked = busy.select(
        "*", intervals.alias("intervals"), idle.alias("idle"), (idle + F.row_number().over(month.orderBy("bytes"))).alias("position")
    )
    covers = lambda position: position * 100 >= F.col("intervals") * percent
    bps = lambda value: value.cast("double") * 8 / interval
    reached = F.min(F.when(covers(F.col("position")), F.col("bytes")))
    return ranked.groupBy("edge_region", "first_day").agg(
        F.sum("bytes").alias("bytes_served"),
        bps(F.when(F.max(covers(F.col("idle"))), F.lit(0)).otherwise(reached)).alias("p95_bps"),
        bps(F.max("bytes")).alias("peak_bps"),
    ).select("edge_region", F.substring(F.col("first_day").cast("string"), 1, 7).alias("month"), "bytes_served", "p95_bps", "peak_bps")
