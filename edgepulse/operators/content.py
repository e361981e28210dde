"""Which content costs the most origin traffic."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgepulse.functions.measures import DEFAULT_HIT_VALUES, hit_flag

RANKED_RESOURCES = 20


def resource(uri: Column) -> Column:
    """The uri without its query string; otherwise exact text."""
    return F.substring_index(uri, "?", 1)


def uncached_content_ranking(
    norm: DataFrame, top: int = RANKED_RESOURCES, hit_values: Iterable[str] = DEFAULT_HIT_VALUES
) -> DataFrame:
    """Per region, the ``top`` resources that served the most bytes without a cache hit.

    Ties go to the resource that comes first in code-point order. Resources with hits only
    don't rank. Spark cuts every region down to its ``top`` candidates within each task before
    it shuffles them for the final ranking (the filter on the rank allows that), so a region
    with a third of all resources sends no more than ``top`` rows per task.
    """
    uncached = ~hit_flag(F.col("cache_status"), hit_values)
    counted = norm.where(F.col("uri").isNotNull()).groupBy("edge_region", resource(F.col("uri")).alias("resource")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(uncached).alias("uncached_count"),
        F.sum(F.when(uncached, F.col("bytes"))).alias("uncached_bytes"),
    )
    order = Window.partitionBy("edge_region").orderBy(F.desc("uncached_bytes"), "resource")
    ranked = counted.where("uncached_count > 0").withColumn("resource_rank", F.row_number().over(order))
    return ranked.where(F.col("resource_rank") <= top).select(
        "edge_region", "resource_rank", "resource", "request_count", "uncached_count", "uncached_bytes"
    )
