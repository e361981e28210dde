"""Region-day metrics at every level of a dashboard, from one histogram.

The logs are aggregated once, to counts per (edge_region, dt, latency). Grouping sets then
add those counts up for each level, so every level's percentiles are exact: they come from
counts of single latencies, never from percentiles of smaller groups. A level's group holds
at most one row per distinct latency, however many requests it covers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepulse.functions.measures import DEFAULT_ERROR_THRESHOLD, DEFAULT_HIT_VALUES
from edgepulse.operators.enrich import enrich_with_regions
from edgepulse.operators.rollup import LATENCY, latency_histogram, summarize_histogram, with_ratios
from edgepulse.schemas import REGION_DAY_SCHEMA

DIMENSIONS = ("region_tier", "edge_region", "dt")

# What each level of the dashboard is grouped by.
LEVELS = {
    "total": (),
    "day": ("dt",),
    "tier": ("region_tier",),
    "tier_day": ("region_tier", "dt"),
    "region": ("region_tier", "edge_region"),
}


def _grouping_number(columns: Iterable[str]) -> int:
    """``grouping_id`` of a level: one bit per dimension, set where the level leaves it out,
    and a last bit for the latency, which every level keeps."""
    return int("".join("0" if d in columns else "1" for d in DIMENSIONS) + "0", 2)


def dashboard_rollup(
    norm: DataFrame,
    dimension: DataFrame | None,
    hit_values: Iterable[str] = DEFAULT_HIT_VALUES,
    error_threshold: int = DEFAULT_ERROR_THRESHOLD,
) -> DataFrame:
    """All metrics per group of every level in ``LEVELS``.

    Columns that a level isn't grouped by are NULL; where it is grouped by them, NULL is a
    group of its own (requests of unknown regions have a NULL tier). Every request counts
    once per level, so ``request_count`` adds up to the same total at each. No rows in, no
    rows out.
    """
    hist = enrich_with_regions(latency_histogram(norm, hit_values=hit_values, error_threshold=error_threshold), dimension)
    sets = [[F.col(c) for c in (*columns, LATENCY)] for columns in LEVELS.values()]
    level = F.create_map(*[F.lit(v) for name, columns in LEVELS.items() for v in (_grouping_number(columns), name)])
    levels = hist.groupingSets(sets, *DIMENSIONS, LATENCY).agg(
        F.grouping_id().cast("int").alias("grouping"),
        *[F.sum(c).alias(c) for c in ("requests", "bytes_sum", "hits", "errors")],
    )
    keys = ("level", *DIMENSIONS)
    metrics = [f.name for f in REGION_DAY_SCHEMA.fields if f.name not in DIMENSIONS]
    return with_ratios(summarize_histogram(levels.withColumn("level", level[F.col("grouping")]), keys)).select(*keys, *metrics)
