"""Pack tokenized documents into fixed-length training sequences.

A document longer than a sequence is cut into full sequences and a rest. Lengths
are grouped into classes a few tokens wide; cutting-stock column generation over
the histogram of classes says which classes fill a sequence together. The
documents of a class are ranked without sorting them in one place, and a rank
alone tells a piece its sequence.
"""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgepulse.llm.common import map_batches, staged
from edgepulse.llm.cutting_stock import plan_bins
from edgepulse.llm.tokens import TaskTokenizer

SEQUENCE_TOKENS = 2048
CLASS_WIDTH = 8
END_ID = 1
RANK_PARTS = 4096


def pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut every document's ids (and a final ``end_id``) into pieces of at most ``length`` tokens."""
    coder = TaskTokenizer(docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8")))

    def run(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            tokens = np.append(np.frombuffer(coder.encode(text.as_py() or ""), "<u2"), end_id).astype("<u4")
            for start in range(0, len(tokens), length):
                piece = tokens[start : start + length]
                for k, v in zip(out, (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(tokens)), strict=True):
                    out[k].append(v)
        return out

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def _slots(histogram: np.ndarray, capacity: int) -> list[tuple]:
    """For each class and pattern: first rank, ranks served, items per sequence, first sequence, place among its pieces."""
    slots, taken, sequence = [], np.zeros(len(histogram), np.int64), 0
    for pattern, bins in plan_bins(histogram, capacity):
        place = 0
        for c in np.flatnonzero(pattern)[::-1]:
            ranks = int(pattern[c]) * bins
            slots.append((int(c), int(taken[c]), int(taken[c]) + ranks, int(pattern[c]), sequence, place))
            taken[c] += ranks
            place += int(pattern[c])
        sequence += bins
    return slots


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece of every document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    Null and empty texts consist of the end id alone. Repeated rows are packed as
    documents of their own; an empty table gives no rows.
    """
    kind = F.floor((F.col("length") - 1) / CLASS_WIDTH).cast("int").alias("class")
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_PARTS)).cast("int").alias("part")
    cut = staged(pieces(docs, tokenizer, length).select("*", kind, part), "pack-pieces")
    counts = staged(cut.groupBy("class", "part").count(), "pack-counts")
    classes = length // CLASS_WIDTH
    histogram = np.zeros(classes, np.int64)
    for row in counts.groupBy("class").agg(F.sum("count").alias("n")).collect():  # one row per class
        histogram[row["class"]] = row.n
    earlier = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("class", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    # All columns take part, so a task that runs again ranks repeated ids alike.
    inside = Window.partitionBy("class", "part").orderBy("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    ranked = cut.withColumn("r", F.row_number().over(inside) - 1).join(staged(base, "pack-bases"), ["class", "part"])
    ranked = ranked.withColumn("rank", F.col("base") + F.col("r")).drop("base", "r", "part")
    slots = docs.sparkSession.createDataFrame(
        _slots(histogram, classes), "class int, low long, high long, each long, first long, place long")
    # Slots number at most the patterns times the classes in them, whatever the corpus size.
    spots = F.sort_array(F.collect_list(F.struct("high", "low", "each", "first", "place"))).alias("slots")
    by_class = slots.groupBy("class").agg(spots)
    mine = F.filter("slots", lambda s: (s["low"] <= F.col("rank")) & (F.col("rank") < s["high"]))[0]
    placed = ranked.join(F.broadcast(by_class), "class").withColumn("slot", mine).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("slot.first") + F.floor((F.col("rank") - F.col("slot.low")) / F.col("slot.each"))).cast("long").alias("sequence_id"),
        (F.col("slot.place") + (F.col("rank") - F.col("slot.low")) % F.col("slot.each")).alias("place"))
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")).drop("place")
