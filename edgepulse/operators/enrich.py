"""Region dimension: deduplication, size check and left enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepulse.schemas import DIMENSION_ATTRIBUTES

# Dimensions with fewer distinct regions than this are broadcast.
BROADCAST_ROW_LIMIT = 10000

STRATEGIES = ("auto", "broadcast", "shuffle")


def dedup_dimension(dim: DataFrame, key: str = "edge_region", attributes=None) -> DataFrame:
    """One row per exact key, keeping the greatest attribute tuple.

    ``attributes`` defaults to every column but the key, in the dimension's
    order (``region_tier``, ``region_display_name`` for the standard schema),
    so extra dimension columns are carried through. Tuples compare attribute by
    attribute, NULL lowest, text in code-point order (Spark compares strings as
    UTF-8 bytes), so the survivor does not depend on file order. Map-side
    partial aggregation keeps a repeated key cheap however often it repeats.
    """
    if attributes is None:
        attributes = [c for c in dim.columns if c != key]
    best = F.max(F.struct(*[F.col(a) for a in attributes])).alias("__best")
    return dim.groupBy(key).agg(best).select(key, *[F.col(f"__best.{a}").alias(a) for a in attributes])


def dimension_is_small(dim: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``dim`` has fewer than ``limit`` rows.

    Counts at most ``limit`` rows, so the check stays cheap on a huge input.
    """
    return dim.limit(limit).count() < limit


def add_empty_attributes(agg: DataFrame, attributes=DIMENSION_ATTRIBUTES) -> DataFrame:
    """No dimension configured: the attributes are present as NULL strings."""
    return agg.withColumns({a: F.lit(None).cast("string") for a in attributes})


def enrich_with_regions(
    agg: DataFrame,
    dim: DataFrame | None,
    strategy: str = "auto",
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
    deduplicate: bool = True,
    key: str = "edge_region",
) -> DataFrame:
    """Left join region attributes onto region-day rows on exact ``key``.

    Every aggregate row is kept once; unmatched rows get NULL attributes.
    ``strategy``:

    * ``"auto"`` / ``"broadcast"``: count at most ``broadcast_row_limit`` raw
      dimension rows (a scan that stops at the limit); below the limit the
      deduplicated dimension is broadcast, otherwise both sides are shuffled.
      Deduplication only shrinks the dimension, so the bound holds for what is
      broadcast, and nothing unchecked is ever broadcast;
    * ``"shuffle"``: shuffle both sides on the key (sort-merge join). AQE may
      still turn it into a broadcast at run time from measured sizes.
    """
    if dim is None:
        return add_empty_attributes(agg)
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
    if strategy in ("auto", "broadcast"):
        strategy = "broadcast" if dimension_is_small(dim, broadcast_row_limit) else "shuffle"
    if deduplicate:
        dim = dedup_dimension(dim, key)
    extra = [c for c in dim.columns if c != key]
    dim = dim.select(key, *extra)
    right = F.broadcast(dim) if strategy == "broadcast" else dim.hint("merge")
    return agg.join(right, on=key, how="left").select(*agg.columns, *extra)
