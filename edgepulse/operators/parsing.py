"""Operators over raw log lines: parse, validate, keep or drop, and tally.

Input is a DataFrame of raw lines with at least ``line`` and ``dt`` (the
directory day), plus any identifying columns such as ``file_name`` and
``line_number``; they are carried through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepulse.functions.jsonlines import parse_struct, parsed_fields, text_screen
from edgepulse.functions.selection import keep_rows
from edgepulse.schemas import LOG_FIELD_NAMES

_PARSED = "__parsed"
_SCREEN = "__screen"


def _with_parse(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, dict]:
    line = F.col(line_col)
    staged = lines.withColumns({_PARSED: parse_struct(line), _SCREEN: text_screen(line)})
    return staged, parsed_fields(line, F.col(_PARSED), F.col(_SCREEN))


def _id_columns(lines: DataFrame, line_col: str) -> list[str]:
    return [c for c in lines.columns if c not in (line_col, "dt")]


def scan_json_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per non-blank line: ids, ``dt``, ``corrupt`` and the ten fields.

    Fields hold the parsed JSON values on valid lines and are all NULL on
    corrupt ones; repeated lines give repeated rows.
    """
    staged, p = _with_parse(lines, line_col)
    ids = _id_columns(lines, line_col)
    corrupt = p["corrupt"]
    fields = [F.when(~corrupt, p["fields"][n]).alias(n) for n in LOG_FIELD_NAMES]
    return staged.where(~p["blank"]).select(*ids, "dt", corrupt.alias("corrupt"), *fields)


def valid_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the valid lines, with ids, ``dt`` and the ten parsed fields."""
    staged, p = _with_parse(lines, line_col)
    ids = [F.col(c) for c in _id_columns(lines, line_col)]
    fields = [p["fields"][n].alias(n) for n in LOG_FIELD_NAMES]
    return keep_rows(staged, ~p["blank"] & ~p["corrupt"], [*ids, F.col("dt"), *fields])


def partial_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep every line that is one JSON object, mistyped fields set to NULL.

    ``partial`` is true when some field was nulled for its type. Lines that
    are not a single object (truncated, arrays, literals, text) and blank lines
    give no row.
    """
    staged, p = _with_parse(lines, line_col)
    ids = [F.col(c) for c in _id_columns(lines, line_col)]
    fields = [p["fields"][n].alias(n) for n in LOG_FIELD_NAMES]
    return keep_rows(staged, p["object"], [*ids, F.col("dt"), p["partial"].alias("partial"), *fields])


def corrupt_tally(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per directory day: all, blank, corrupt and valid lines, and valid lines
    without a region. ``lines = blank_lines + corrupt_lines + valid_lines``.

    A single aggregation with map-side partial counts, so a hot day costs no
    more than a cold one.
    """
    staged, p = _with_parse(lines, line_col)
    blank = p["blank"]
    corrupt = p["corrupt"]
    valid = ~blank & ~corrupt
    return staged.groupBy("dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(corrupt).alias("corrupt_lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(valid & p["fields"]["edge_region"].isNull()).alias("valid_without_region"),
    )


def count_corrupt(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row, ``corrupt_rows``: the number of corrupt lines."""
    staged, p = _with_parse(lines, line_col)
    return staged.agg(F.count_if(p["corrupt"]).alias("corrupt_rows"))
