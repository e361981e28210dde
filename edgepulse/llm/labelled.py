"""Training samples for document classifiers, bounded and free of held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgepulse.llm.common import fold

HELD_OUT_FOLD = 0


def held_out(doc_id: Column) -> Column:
    """True for documents kept out of training; false for a null id."""
    return F.coalesce(fold(doc_id) == HELD_OUT_FOLD, F.lit(False))


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """doc_id and ``label`` (0 or 1) of the labelled documents that may be learned from, one row each."""
    usable = F.col(column).isin(0, 1) & (fold(F.col("doc_id")) != HELD_OUT_FOLD)
    return labels.filter(usable).groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))


def drawn(doc_id: Column, name: str, size: int, total: int) -> Column:
    """True for about ``size`` of ``total`` documents, by a 64-bit hash of the id and ``name``."""
    if size >= total:
        return F.lit(True)
    return F.xxhash64(doc_id, F.lit(name)) < F.lit((size << 64) // total - (1 << 63))


def bounded_sample(rows: DataFrame, size: int, total: int) -> DataFrame:
    """About ``size`` of the ``total`` rows, chosen by a hash of doc_id, and never more than ``size``."""
    return rows.filter(drawn(F.col("doc_id"), "sample", size, total)).limit(size)
