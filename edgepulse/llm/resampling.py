"""Importance resampling: documents drawn to resemble a target text collection.

Texts become runs of consecutive words, hashed into buckets. A document weighs more the more
often its buckets occur in the target than in the corpus; a random number per document turns
the heaviest into a weighted draw without replacement (the Gumbel top-k trick).

A few thousand words make up most of any text. Their CRC-32 states, and the buckets of runs
that are frequent themselves, are worked out once and sent to every task. The state of a word
also starts the checksum of a longer run. Everything else is hashed where it occurs, so the
table saves time but decides nothing: bucket totals are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgepulse.llm.common import map_batches, staged, text_bytes

BUCKETS = 10_000
SHARE = 10
MIN_WORDS = 20
SEED = "2024"

# A word or pair is frequent when it is at least one in so many; there can't be more than that.
FREQUENT = 20_000
# Longer words aren't kept in the table, which bounds its size.
LONGEST_KEPT = 40

# A-Z become lower case, ASCII characters other than letters and digits part words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return (text or b"").translate(FOLD).split()


class _States(dict):
    """CRC-32 states of frequent words; those of others are computed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class Vocabulary:
    """Buckets of the runs of one word, or of one and two, in a text."""

    def __init__(self, frequent: list[bytes], longest_run: int, buckets: int):
        self.longest_run, self.size = longest_run, buckets
        self.states = _States((w, crc32(w)) for w in frequent if b" " not in w)
        self.pairs = {tuple(w.split(b" ")): crc32(w) for w in frequent if b" " in w}

    def buckets(self, text: bytes | None) -> np.ndarray:
        """Bucket of every run, repeats included."""
        words = words_of(text)
        hashes = list(map(self.states.__getitem__, words))
        if self.longest_run == 2:
            known, pairs = self.pairs.get, zip(hashes[:-1], pairwise(words), strict=True)
            hashes += [crc32(b" " + pair[1], state) if (h := known(pair)) is None else h for state, pair in pairs]
        return np.array(hashes, np.int64) % self.size


def frequent_runs(texts: DataFrame, longest_run: int) -> list[bytes]:
    """Words (and pairs) that are frequent in the whole of ``texts``, ``FREQUENT`` of each at most.

    Each batch of documents reports what is frequent in it. Whatever is frequent overall is
    so in some batch.
    """

    def count(batch: pa.RecordBatch) -> dict:
        seen, total = [Counter() for _ in range(longest_run)], 0
        for text in batch.column("text").to_pylist():
            words = words_of(text)
            total += len(words)
            seen[0].update(words)
            if longest_run == 2:
                seen[1].update(map(b" ".join, pairwise(words)))
        often = [(run, n) for counts in seen for run, n in counts.items() if n * FREQUENT >= total and len(run) <= LONGEST_KEPT]
        return {"run": [None, *(run for run, _ in often)], "n": [total, *(n for _, n in often)]}

    counts = staged(map_batches(texts, count, "run binary, n long").groupBy("run").agg(F.sum("n").alias("n")), "runs-counted")
    total = counts.where("run is null").agg(F.sum("n")).first()[0] or 0
    return [bytes(r["run"]) for r in counts.where((F.col("run").isNotNull()) & (F.col("n") * FREQUENT >= total)).select("run").collect()]


def bucket_totals(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How many runs of all ``texts`` fall in each bucket."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary.size, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(counts, vocabulary.buckets(text.as_py()), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    out = np.zeros(vocabulary.size, np.int64)
    for row in texts.mapInArrow(total, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency per bucket, one run added to each."""
    size = len(source)
    all_source, all_target = int(source.sum()) + size, int(target.sum()) + size
    ratio = lambda s, t: (t + 1) * all_source / ((s + 1) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def ranked(rows: DataFrame, order: list, position: str) -> DataFrame:
    """``rows`` with their 1-based ``position`` in ``order``, without gathering them in one task.

    Ranges of the order go to tasks of their own; the sizes of the ranges before it say where
    each one starts.
    """
    ranges = staged(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    starts = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(starts), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.join(F.broadcast(sizes), "range").withColumn(position, place).drop("range", "before")


def resample(
    docs: DataFrame, target: DataFrame, longest_run: int = 1, buckets: int = BUCKETS, share: int = SHARE, min_words: int = MIN_WORDS, seed: str = SEED
) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and rank in the draw.

    ``share`` percent of the documents with at least ``min_words`` words are drawn, those with
    the highest scores; the others have no rank. Runs have one word, or with ``longest_run=2``
    one or two. Null texts are empty. Repeated rows take part each; equal scores go by doc_id,
    missing ids last. No documents give no rows; an empty target is a uniform one.
    """
    if longest_run not in (1, 2):
        raise ValueError("longest_run must be 1 or 2")
    texts, aims = (df.select(text_bytes(F.col("text")).alias("text")) for df in (docs, target))
    vocabulary = Vocabulary(frequent_runs(texts, longest_run), longest_run, buckets)
    gains = bucket_gains(bucket_totals(texts, vocabulary), bucket_totals(aims, vocabulary))

    def weigh(batch: pa.RecordBatch) -> dict:
        found = [vocabulary.buckets(text.as_py()) for text in batch.column("text")]
        sizes = [len(f) for f in found]
        # A text of n words has n runs of one word and n - 1 of two.
        words = sizes if longest_run == 1 else [(n + 1) // 2 for n in sizes]
        return {"doc_id": batch.column("doc_id"), "n_words": words, "n_features": sizes, "weight": [int(gains[f].sum()) for f in found]}

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes(F.col("text")).alias("text"))
    weighed = map_batches(rows, weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    luck = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weighed.select("*", (F.col("weight") + luck).alias("score"), (F.col("n_words") >= min_words).alias("eligible"))
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features"), F.asc("weight")]
    placed = ranked(scored, order, "place")
    drawn = placed.agg(F.floor(F.count_if("eligible") * share / 100)).first()[0]
    rank = F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place")).cast("long").alias("rank")
    return placed.select("doc_id", "n_features", "weight", "score", rank)
