"""Distinct clients over any set of days and regions, from stored daily summaries.

Distinct counts don't add up: a client seen on two days is one client of the week. So each
region and day keeps a sketch of its clients, a few kilobytes whatever their number, and
sketches of several days or regions merge into the sketch of them all. Longer periods never
read the logs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registers of a sketch as a power of two. 2^14 give a standard error of 0.8 %.
SKETCH_BITS = 14

PERIODS = ("day", "week", "month")


def client_summaries(norm: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``edge_region``, ``dt``, ``request_count`` and a sketch of the distinct clients.

    Requests without a client count as requests only; those without a day are left out.
    Tasks send one sketch per region and day, so a hot region costs no more than others.
    """
    return norm.where(F.col("dt").isNotNull()).groupBy("edge_region", "dt").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.hll_sketch_agg("client_ip", F.lit(sketch_bits)).alias("clients_sketch"),
    )


def client_reach(summaries: DataFrame) -> DataFrame:
    """Requests and distinct clients per day, ISO week and month, for each region and for all.

    Rows with a NULL ``edge_region`` cover all regions together. ``period_start`` is the
    period's first calendar day. Request counts are exact, client counts estimates.
    """
    day = F.col("dt").try_cast("date")
    starts = [F.struct(F.lit(p).alias("period"), (day if p == "day" else F.trunc(day, p)).cast("string").alias("period_start")) for p in PERIODS]
    spread = summaries.where(day.isNotNull()).select("*", F.inline(F.array(*starts)))
    scopes = [["period", "period_start", "edge_region"], ["period", "period_start"]]
    return spread.groupingSets([[F.col(c) for c in scope] for scope in scopes], *scopes[0]).agg(
        F.sum("request_count").alias("request_count"),
        F.hll_sketch_estimate(F.hll_union_agg("clients_sketch")).alias("clients"),
    )
