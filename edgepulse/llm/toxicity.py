"""Toxicity scores from confirmed toxic examples and unlabelled text.

Nobody labels every harmless document, so the classifier is trained on positives
and on a random sample of all text, which holds some positives too. The risk of
calling unlabelled text toxic is corrected by the class prior, and its negative
part is held at zero or above so that the model cannot profit from overfitting.
Features are the distinct word beginnings of a document, which also catch
inflected forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepulse.llm.common import map_batches, staged
from edgepulse.llm.labelled import bounded_sample, drawn, held_out, training_labels

PREFIXES = (4, 5, 6, 8)
MAX_POSITIVES = 4000
MAX_UNLABELLED = 12000
# Standard errors by which a feature's share of positives must exceed its share of all text.
MIN_EXCESS = 5.0
EPOCHS = 250
WORD = re.compile(r"[^\W\d_]+")


def beginnings(words: Iterable[str]) -> set[str]:
    """First 4, 5, 6 and 8 letters of every word; shorter words as they are."""
    return {w[:n] for n in PREFIXES for w in words}


def word_beginnings(text: str) -> set[str]:
    """Beginnings of the lower-cased words of a text."""
    return beginnings(set(WORD.findall(text.lower())))


class ToxicityModel:
    """A logistic model over word beginnings."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.starts = {w[: PREFIXES[0]] for w in weights}

    def score(self, text: str) -> float:
        """Chance that a text is toxic, 0 to 1."""
        words = {w for w in WORD.findall(text.lower()) if w[: PREFIXES[0]] in self.starts}
        total = self.bias + sum(self.weights.get(w, 0.0) for w in sorted(beginnings(words)))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _excess(hits: int, rows: int, other_hits: int, other_rows: int) -> float:
    """How far a share exceeds another, in standard errors."""
    both = (hits + other_hits + 1) / (rows + other_rows + 2)
    return (hits / rows - other_hits / other_rows) / (both * (1 - both) * (1 / rows + 1 / other_rows)) ** 0.5


def fit(positives: list[str], unlabelled: list[str], prior: float, epochs: int = EPOCHS) -> ToxicityModel:
    """Minimize the non-negative positive-unlabelled risk with the logistic loss by Adam.

    A text is given as its word beginnings joined by spaces, which takes a small part
    of the memory of as many separate strings.
    With no positives the model scores everything 0.
    """
    if not positives or not unlabelled:
        return ToxicityModel({}, -30.0)
    texts = positives + unlabelled
    seen, found = (Counter(w for t in group for w in t.split()) for group in (unlabelled, positives))
    # Keep what marks toxic text: beginnings clearly more frequent among the confirmed examples.
    names = sorted(w for w, n in found.items() if _excess(n, len(positives), seen[w], len(unlabelled)) > MIN_EXCESS)
    index = {w: i for i, w in enumerate(names)}
    found = [[index[w] for w in t.split() if w in index] for t in texts]
    rows = np.repeat(np.arange(len(texts)), [len(f) for f in found])
    cols = np.array([i for f in found for i in f], np.int64)
    positive = np.arange(len(texts)) < len(positives)
    n, size = len(texts), len(names)
    weights = np.zeros(size + 1)
    weights[-1] = -1.0
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    share = np.where(positive, 1 / positive.sum(), 1 / (~positive).sum())
    for step in range(1, epochs + 1):
        margin = np.bincount(rows, weights=weights[cols], minlength=n) + weights[-1]
        toxic = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        # Loss of scoring harmless text as toxic: that of unlabelled text less the positives' part in it.
        loss = np.logaddexp(0, margin) * share
        if loss[~positive].sum() >= prior * loss[positive].sum():
            # The two losses of a positive differ by its margin, so its slope is constant.
            pull = np.where(positive, -prior, toxic) * share
        else:  # only undo the overfitted part
            pull = np.where(positive, prior, -1) * toxic * share
        gradient = np.append(np.bincount(cols, weights=pull[rows], minlength=size), pull.sum())
        gradient[:-1] += 1e-5 * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(dict(zip(names, weights[:-1].tolist(), strict=True)), float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, max_positives: int = MAX_POSITIVES, max_unlabelled: int = MAX_UNLABELLED) -> ToxicityModel:
    """Fit on at most ``max_positives`` toxic and ``max_unlabelled`` random documents, none of them held out.

    The class prior is the share of toxic rows among the labelled ones. Toxic labels
    without any text to learn from are an error, as the model would pass everything.
    """
    known = staged(training_labels(labels, "toxic"), "toxicity-labels")
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    ids = bounded_sample(known.filter("label = 1"), max_positives, toxic).select("doc_id", F.lit(True).alias("confirmed"))
    rest = docs.select("doc_id", "text").filter(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    size = docs.count()
    unlabelled = drawn(F.col("doc_id"), "unlabelled", max_unlabelled, size)
    # The ids are bounded by max_positives, so they may be broadcast.
    chosen = rest.join(F.broadcast(ids), "doc_id", "left").select("text", F.coalesce("confirmed", F.lit(False)).alias("confirmed"), unlabelled.alias("drawn")).filter("confirmed or drawn")

    def run(batch: pa.RecordBatch) -> dict:
        sets = [sorted(word_beginnings(t.as_py() or "")) for t in batch.column(0)]
        return {"words": [" ".join(s) for s in sets], "confirmed": batch.column(1), "drawn": batch.column(2)}

    rows = map_batches(chosen, run, "words string, confirmed boolean, drawn boolean").collect()
    split = lambda flag: sorted(r.words for r in rows if r[flag])
    confirmed, others = split("confirmed"), split("drawn")
    if toxic and size and not (confirmed and others):
        raise ValueError(f"{toxic} documents are labelled toxic, but the texts hold {len(confirmed)} of them and {len(others)} others to learn from")
    return fit(confirmed, others, toxic / max(total, 1))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from 0.5 on) of every whole text.

    Null and empty texts get the score of a text without words.
    """

    def run(batch: pa.RecordBatch) -> dict:
        scores = [model.score(t.as_py() or "") for t in batch.column(2)]
        return {"doc_id": batch.column(0), "held_out": batch.column(1), "score": scores, "predicted": [int(s >= 0.5) for s in scores]}

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string"))
    return map_batches(rows, run, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that the model does not call toxic, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t.as_py() or "") < 0.5 for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
