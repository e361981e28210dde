"""Score documents with a hidden Markov language model trained on the corpus.

Words are counted over all training documents. The most frequent ones are symbols of
the model, more of them the larger the vocabulary; every other word shares one symbol
and is told apart by its own count. Of these counts, tasks get the largest; a join looks
up the rest. States are trained by Baum-Welch on all training documents: partitions
return expected counts, Spark adds them up, and the next round uses the sums. The first
rounds each read another part of the documents and update a running average, so the
model has moved many times once every document was read; then whole rounds follow
until the likelihood settles. A document's score is the exact probability of its whole
word sequence.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepulse.llm.common import fold, map_batches, staged, text_bytes
from edgepulse.llm.hidden_markov import HiddenMarkov, first_guess, from_counts

HELD_OUT_FOLD = 1
# Symbols of the model: this many times the square root of the number of distinct words.
SYMBOL_GROWTH = 16
# Counts sent to every task, or those of all symbols if they are more; rarer words are looked up in a join.
LISTED_WORDS = 200_000
STATES = 8
# The first sweep over the documents updates the model after each of so many parts.
PARTS = 16
# Whole rounds end when one gains less than this a token (log10), or after the last one allowed.
SETTLED = 0.01
ROUNDS = 10
# The end of a text is counted like a word; no word holds a space.
END = b" "
OTHER, END_SYMBOL = 0, 1


def words_of(text: bytes) -> list[bytes]:
    """Words with ASCII letters lower-cased."""
    return text.lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """word (bytes) and its count over all rows of (text, trained) with ``trained`` set, text ends included."""

    def run(batch: pa.RecordBatch) -> dict:
        counts = Counter(chain.from_iterable(words_of(t.as_py()) for t in batch.column(0)))
        counts[END] = batch.num_rows
        return {"word": list(counts), "n": list(counts.values())}

    part = map_batches(docs.filter("trained").select("text"), run, "word binary, n long")
    return staged(part.groupBy("word").agg(F.sum("n").alias("n")), "lm-words")


def frequent_words(counts: DataFrame, most: int) -> tuple[list[bytes], np.ndarray]:
    """Words with their counts, most frequent first: all those above the least count that at most ``most`` words exceed.

    A histogram of counts, 64 steps to each doubling, finds that count, so no more
    than ``most`` words leave their partitions.
    """
    step = F.floor(F.log2("n") * 64)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).toPandas().sort_values("step", ascending=False)
    fits = steps["step"][steps["words"].cumsum() <= most]
    if fits.empty:
        return [], np.empty(0)
    found = counts.filter(step >= int(fits.iloc[-1])).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return found["word"].to_pylist(), found["n"].to_numpy().astype(float)


def encode(docs: DataFrame, listed: dict[bytes, int], counts: np.ndarray, symbols: int) -> DataFrame:
    """Per document: its symbols (32-bit, end included), the listed words among the others, and the unlisted ones.

    ``listed`` ranks words by frequency and ``counts`` holds their counts; the first
    ``symbols`` ranks are symbols of their own. ``part`` deals texts to the parts of
    the first sweep.
    """
    shared = docs.sparkSession.sparkContext.broadcast((listed, np.log10(counts + 0.5)))

    def run(batch: pa.RecordBatch) -> dict:
        rank, logs = shared.value
        out: dict[str, list] = {k: [] for k in ("part", "symbols", "listed", "listed_logs", "others")}
        for text in batch.column(3):
            plain = text.as_py()
            words = words_of(plain)
            out["part"].append(zlib.crc32(plain) % PARTS)
            ranks = np.fromiter(map(rank.get, words, repeat(-1)), np.int64, len(words))
            own = (ranks >= 0) & (ranks < symbols)
            middle = ranks[ranks >= symbols]
            out["symbols"].append(np.append(np.where(own, ranks + 2, OTHER), END_SYMBOL).astype(np.uint32).tobytes())
            out["listed"].append(len(middle))
            out["listed_logs"].append(float(logs[middle].sum()))
            rare = Counter(words[i] for i in np.flatnonzero(ranks < 0))
            out["others"].append([{"word": w, "n": n} for w, n in rare.items()])
        return {"row": batch.column(0), "doc_id": batch.column(1), "held_out": batch.column(2)} | out

    return staged(map_batches(
        docs.select("row", "doc_id", "held_out", "text"), run,
        "row long, doc_id long, held_out boolean, part int, symbols binary, listed long, listed_logs double, others array<struct<word:binary,n:int>>"), "lm-encoded")


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s.as_py(), np.uint32) for s in column]


def expected_counts(encoded: DataFrame, model: HiddenMarkov) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """``HiddenMarkov.counts`` over all rows; one row per symbol at most comes back, however large the corpus."""
    states, width = model.emit.shape
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict:
        start, step, emit, likelihood = shared.value.counts(_sequences(batch.column(0)))
        seen = np.flatnonzero(emit.sum(axis=0))
        # Rows below zero hold the likelihood, the starts and the steps, the others a symbol's counts by state.
        rows = np.concatenate((np.full((1, states), likelihood), start[None, :], step, emit[:, seen].T))
        return {"item": np.concatenate((np.arange(-states - 2, 0), seen))} | {f"s{i}": rows[:, i] for i in range(states)}

    kinds = [f"s{i}" for i in range(states)]
    parts = map_batches(encoded.select("symbols"), run, "item long, " + ", ".join(f"{k} double" for k in kinds))
    total = parts.groupBy("item").agg(*[F.sum(k).alias(k) for k in kinds]).toPandas()
    shared.destroy()
    rows = np.zeros((states + 2 + width, states))
    rows[total["item"].to_numpy() + states + 2] = total[kinds].to_numpy()
    return rows[1], rows[2 : states + 2], rows[states + 2 :].T, float(rows[0, 0])


def train(encoded: DataFrame, background: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkov:
    """Baum-Welch over all rows of ``encoded`` that are not held out; without any, the first guess."""
    known = encoded.filter(~F.col("held_out")).select("part", "symbols")
    model, average, before = first_guess(states, background), None, -math.inf
    for part in range(PARTS):
        *new, _ = expected_counts(known.filter(F.col("part") == part), model)
        if not new[2].any():
            continue
        # Each part stands for the whole; later ones move the average less.
        new = [x * PARTS for x in new]
        weight = 1.0 if average is None else (part + 1) ** -0.6
        average = new if average is None else [(1 - weight) * a + weight * b for a, b in zip(average, new, strict=True)]
        model = from_counts(*average, background)
    for _ in range(rounds if average else 0):
        *new, likelihood = expected_counts(known, model)
        model = from_counts(*new, background)
        now = likelihood / new[2].sum()
        if now - before < SETTLED:
            break
        before = now
    return model


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every whole text: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is the log10 probability under smoothed word counts, ``score``
    that under the model. Null and empty texts hold only the text end. Repeated
    rows are scored one by one. Documents without an id are learned from.
    """
    held = F.coalesce(fold(F.col("doc_id")) == HELD_OUT_FOLD, F.lit(False))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), held.alias("held_out"),
        (~held).alias("trained"), text_bytes(F.col("text")).alias("text"))
    counts = count_words(rows)
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    symbols = math.ceil(SYMBOL_GROWTH * math.sqrt(kinds))
    words, listed_counts = frequent_words(counts.filter(F.col("word") != END), max(LISTED_WORDS, symbols))
    ends = sum(r.n for r in counts.filter(F.col("word") == END).collect())
    listed = {w: i for i, w in enumerate(words)}
    head_counts = np.concatenate(([0, ends], listed_counts[:symbols]))
    # All other words, known or not, share one symbol; unknown ones count as one word more.
    other_total = total - head_counts.sum() + 0.5 * (max(kinds - min(len(words), symbols) - 1, 0) + 1)
    head_counts[OTHER] = other_total
    background = (head_counts + 0.5) / (head_counts + 0.5).sum()
    encoded = encode(rows, listed, listed_counts, symbols)
    model = train(encoded, background)
    base = np.log10((np.where(np.arange(len(head_counts)) == OTHER, 1, head_counts) + 0.5) / (total + 0.5 * (kinds + 1)))
    base[OTHER] = 0.0
    shared = docs.sparkSession.sparkContext.broadcast((model, head_counts, base))

    def run(batch: pa.RecordBatch) -> dict:
        model, head_counts, base = shared.value
        coded = _sequences(batch.column(3))
        return {
            "row": batch.column(0), "doc_id": batch.column(1), "held_out": batch.column(2),
            "listed": batch.column(4), "listed_logs": batch.column(5),
            "n_tokens": [len(s) for s in coded],
            "head_known": [int((head_counts[s] * (s != OTHER) > 0).sum()) for s in coded],
            "head_base": [float(base[s].sum()) for s in coded],
            "sequence": model.log10_likelihoods(coded),
        }

    scored = map_batches(encoded.select("row", "doc_id", "held_out", "symbols", "listed", "listed_logs"), run,
                         "row long, doc_id long, held_out boolean, listed long, listed_logs double, n_tokens long, head_known long, head_base double, sequence double")
    rare = encoded.select("row", F.explode("others").alias("o")).select("row", F.col("o.word").alias("word"), F.col("o.n").alias("times"))
    known = F.coalesce("n", F.lit(0))
    share = F.log10(known + 0.5)
    rare = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum("times").alias("others"), F.sum(F.when(known > 0, F.col("times")).otherwise(0)).alias("others_known"),
        F.sum(F.col("times") * share).alias("logs"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    by_count = lambda whole: zero("logs") + F.col("listed_logs") - (zero("others") + F.col("listed")) * F.lit(math.log10(whole))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("head_known") + F.col("listed") + zero("others_known")).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("head_base") + by_count(total + 0.5 * (kinds + 1))).alias("base_score"),
        (F.col("sequence") + by_count(other_total)).alias("score"))
