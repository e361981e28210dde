"""Shared pieces: words, folds, staged tables and Arrow batch mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgepulse.session import scratch_path

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps start from the files, so a lost executor costs no more than its
    own tasks, and Spark knows the table's real size when it plans a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; empty for null."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Fold number of a document, from the CRC-32 of its id as text; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict | None], schema: str | StructType) -> DataFrame:
    """Map each Arrow batch to a dict of columns, typed by ``schema``.

    Columns of the dict follow the order of ``schema``; None emits nothing.
    """
    kind = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(kind)
        for batch in batches:
            if batch.num_rows and (columns := function(batch)) is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in arrow], schema=arrow
                )

    return df.mapInArrow(run, kind)
