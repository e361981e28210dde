"""Request classification predicates and guarded ratios, as plain Columns.

They are built-in expressions only, so they stay inside whole-stage codegen and
work the same under batch and streaming plans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cache statuses counted as a hit by default, compared after trimming spaces
# and upper-casing the raw value.
DEFAULT_HIT_VALUES = ("HIT", "TCP_HIT", "TCP_MEM_HIT")

# HTTP status at or above this value counts as an error.
DEFAULT_ERROR_THRESHOLD = 400


def normalized_hit_values(hit_values: Iterable[str]) -> list[str]:
    """Upper-case the configured list (values are not trimmed), dropping repeats."""
    seen: list[str] = []
    for v in hit_values:
        u = v.upper()
        if u not in seen:
            seen.append(u)
    return seen


def is_cache_hit(cache_status: Column, hit_values: Iterable[str] = DEFAULT_HIT_VALUES) -> Column:
    """True when the status, stripped of U+0020 spaces and upper-cased, is listed.

    Only the space character is trimmed; tabs and other white space stay, so
    ``"\\tHIT"`` is not a hit. NULL status gives NULL (use ``hit_flag`` for a
    never-NULL boolean).
    """
    return F.upper(F.trim(cache_status)).isin(normalized_hit_values(hit_values))


def is_error(status: Column, threshold: int = DEFAULT_ERROR_THRESHOLD) -> Column:
    """True when the HTTP status is at or above ``threshold``; NULL stays NULL."""
    return status >= F.lit(threshold)


def hit_flag(cache_status: Column, hit_values: Iterable[str] = DEFAULT_HIT_VALUES) -> Column:
    """``is_cache_hit`` with NULL mapped to false."""
    return F.coalesce(is_cache_hit(cache_status, hit_values), F.lit(False))


def error_flag(status: Column, threshold: int = DEFAULT_ERROR_THRESHOLD) -> Column:
    """``is_error`` with NULL mapped to false."""
    return F.coalesce(is_error(status, threshold), F.lit(False))


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))
