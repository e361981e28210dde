"""Run-health rollups: whole-input health, output reconciliation, run record.

Every result here is a one-row DataFrame built with aggregations; separate
one-row results are combined by ``combine_rows`` (a union and one ungrouped
aggregate), so no value passes through the Python driver and no join is needed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgepulse.functions.measures import (
    DEFAULT_ERROR_THRESHOLD,
    DEFAULT_HIT_VALUES,
    is_cache_hit,
    is_error,
)
from edgepulse.operators.rollup import APPROX_ACCURACY, LATENCY, latency_histogram, rollup_histogram, summarize_histogram

HEALTH_COLUMNS = (
    "rows_read",
    "cache_hits",
    "errors",
    "global_cache_hit_ratio",
    "global_error_rate",
    "global_latency_p95_ms",
)


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row DataFrames with disjoint columns into one row."""
    names: list[str] = []
    types = {}
    for f in frames:
        for field in f.schema.fields:
            if field.name in types:
                raise ValueError(f"column {field.name} appears twice")
            names.append(field.name)
            types[field.name] = field.dataType
    aligned = []
    for f in frames:
        own = set(f.columns)
        aligned.append(
            f.select(*[(F.col(n) if n in own else F.lit(None).cast(types[n])).alias(n) for n in names])
        )
    union = aligned[0]
    for f in aligned[1:]:
        union = union.unionByName(f)
    return union.agg(*[F.max(n).alias(n) for n in names])


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 4) -> Column:
    """Ratio rounded half away from zero; 0.0 when the denominator is 0."""
    return F.coalesce(F.round(F.try_divide(numerator.cast("double"), denominator.cast("double")), digits), F.lit(0.0))


def health_from_histogram(hist: DataFrame) -> DataFrame:
    """Whole-input health from a latency histogram of any grouping keys.

    The histogram is read once: totals and percentile both come from its rows added up to one
    per distinct latency, which also bounds the single ordered window. No rows give zeros.
    """
    total = summarize_histogram(rollup_histogram(hist, ()), (), (0.95,), ("latency_p",)).select(
        *[F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in (
            ("request_count", "rows_read"), ("cache_hit_count", "cache_hits"), ("error_count", "errors"))],
        "latency_p",
    )
    return total.select(
        "rows_read",
        "cache_hits",
        "errors",
        rounded_ratio(F.col("cache_hits"), F.col("rows_read")).alias("global_cache_hit_ratio"),
        rounded_ratio(F.col("errors"), F.col("rows_read")).alias("global_error_rate"),
        F.coalesce(F.round(F.col("latency_p"), 2), F.lit(0.0)).alias("global_latency_p95_ms"),
    )


def global_health(
    norm: DataFrame,
    exact: bool = True,
    hit_values: Iterable[str] = DEFAULT_HIT_VALUES,
    error_threshold: int = DEFAULT_ERROR_THRESHOLD,
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Rows, hits, errors, rounded global ratios and p95 latency of all rows.

    Exact mode goes through a histogram keyed by latency alone (bounded by the
    number of distinct latency values). Approximate mode is one ungrouped
    aggregate with a mergeable ``percentile_approx`` sketch.
    """
    if exact:
        return health_from_histogram(latency_histogram(norm, (), hit_values, error_threshold))
    lat = F.col(LATENCY)
    agg = norm.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(is_cache_hit(F.col("cache_status"), hit_values)).alias("cache_hits"),
        F.count_if(is_error(F.col("status"), error_threshold)).alias("errors"),
        F.percentile_approx(lat, 0.95, accuracy).alias("latency_p"),
    )
    return agg.select(
        "rows_read",
        "cache_hits",
        "errors",
        rounded_ratio(F.col("cache_hits"), F.col("rows_read")).alias("global_cache_hit_ratio"),
        rounded_ratio(F.col("errors"), F.col("rows_read")).alias("global_error_rate"),
        F.coalesce(F.round(F.col("latency_p").cast("double"), 2), F.lit(0.0)).alias("global_latency_p95_ms"),
    )


def aggregate_summary(agg: DataFrame) -> DataFrame:
    """Requests represented, output rows and distinct non-null regions."""
    return agg.agg(
        F.coalesce(F.sum("request_count"), F.lit(0)).cast("long").alias("requests_represented"),
        F.count(F.lit(1)).alias("output_rows"),
        F.count_distinct(F.col("edge_region")).alias("distinct_regions"),
    )


def output_reconciliation(agg: DataFrame, norm: DataFrame) -> DataFrame:
    """Reconcile a region-day aggregate with the normalized rows it came from.

    ``requests_represented`` must equal ``rows_read``.
    """
    rows = norm.agg(F.count(F.lit(1)).alias("rows_read"))
    return combine_rows(aggregate_summary(agg), rows).select(
        "requests_represented", "output_rows", "distinct_regions", "rows_read"
    )
