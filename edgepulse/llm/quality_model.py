"""Quality scores from boosted trees over statistics of whole documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepulse.llm.boosting import Forest, fit
from edgepulse.llm.common import map_batches, staged, text_bytes
from edgepulse.llm.labelled import bounded_sample, held_out, training_labels

MAX_LABELLED = 12000
KEEP_FROM = 0.3
# Characters whose share of the text is a feature of its own.
MARKS = b" \n!#$%&*,-./:;<=>?@|_\"'()[]{}"
CLASSES = (range(65, 91), range(97, 123), range(48, 58), range(128, 256))


def document_statistics(text: bytes) -> list[float]:
    """Length, word, line and character statistics of a UTF-8 text; all zero when it is empty."""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    size = len(text)
    bytes_seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [bytes_seen[m] / max(size, 1) for m in MARKS] + [bytes_seen[c.start : c.stop].sum() / max(size, 1) for c in CLASSES]
    n = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        np.log1p(n), np.log1p(len(lines)), lengths.mean() if n else 0.0, lengths.std() if n else 0.0, lengths.max() if n else 0.0,
        len(set(words)) / max(n, 1), pairs / max(n - 1, 1), len(set(lines)) / max(len(lines), 1), n / max(len(lines), 1), *shares,
    ]


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Forest:
    """Fit on at most ``max_labelled`` labelled documents, none of them held out."""
    known = staged(training_labels(labels, "quality"), "quality-labels")
    ids = bounded_sample(known, max_labelled, known.count())
    # The ids are bounded by max_labelled, so they may be broadcast.
    chosen = docs.select("doc_id", text_bytes(F.col("text")).alias("text")).join(F.broadcast(ids), "doc_id").select("text", "label")

    def run(batch: pa.RecordBatch) -> dict:
        return {"features": [document_statistics(t.as_py()) for t in batch.column(0)], "label": batch.column(1)}

    rows = sorted(map(tuple, map_batches(chosen, run, "features array<double>, label int").collect()))
    width = len(document_statistics(b""))
    return fit(np.array([r[0] for r in rows], float).reshape(-1, width), np.array([r[1] for r in rows], float))


def score_documents(docs: DataFrame, model: Forest) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from 0.3 on) of every whole text; null counts as empty."""

    def run(batch: pa.RecordBatch) -> dict:
        scores = model.score(np.array([document_statistics(t.as_py()) for t in batch.column(2)]))
        return {"doc_id": batch.column(0), "held_out": batch.column(1), "score": scores, "predicted": (scores >= KEEP_FROM).astype(np.int32)}

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), text_bytes(F.col("text")))
    return map_batches(rows, run, "doc_id long, held_out boolean, score double, predicted int")
