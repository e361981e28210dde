"""Remove passages that an earlier document already holds.

A window of 13 words is removed where an earlier document has the same one. To meet,
equal windows need a common shard: each window is sent to the shard of its least
5-word anchor (by hash), and neighbouring windows with the same anchor travel as one
passage. Anchors seen in a single document cannot repeat and are left out through a
bit table of fixed size. Windows around an anchor that very many documents hold are
spread by their own hash instead, so no shard grows with the corpus. Every shard gets a compressed FM-index of its distinct
passages, and backward search finds each window's occurrences and with them the first
document. Work grows in proportion to the text; no two documents are ever compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepulse.llm.common import map_batches, staged, text_bytes
from edgepulse.llm.fm_index import FMIndex

WINDOW = 13
ANCHOR = 5
# An anchor counts as repeated if it is in both of two bit tables (16 MB each), addressed
# by different parts of its hash. Chance hits only cost work.
TABLE_BITS = 27
# Table cells are counted in pages, by this many tasks.
PAGE_BITS = 15
PAGE_TASKS = 64
TABLE_PAGES, PAGE_BYTES = 2 << TABLE_BITS - PAGE_BITS, 1 << PAGE_BITS - 3
# A task passes on its counts whenever it holds this many anchors.
HELD_ANCHORS = 4_000_000
# Documents are searched for passages in pieces of about this much text.
PIECE_BYTES = 2 << 20
# One index holds whole shards up to about this many passages.
INDEX_PASSAGES = 25_000
# An anchor in more documents than this is split by window.
CROWDED_DOCUMENTS = 50_000


class Passages(NamedTuple):
    """Runs of neighbouring windows with the same least anchor, over the words of several documents in a row."""

    words: list[bytes]
    document: np.ndarray
    anchor: np.ndarray
    begin: np.ndarray  # first window
    end: np.ndarray  # end of the windows
    start: np.ndarray  # first window, counted from the document's first word


def passages(texts: Iterable[bytes], window: int = WINDOW) -> Passages:
    """All passages of ``texts``, found for all of them at once."""
    split = [t.split() for t in texts]
    words = list(chain.from_iterable(split))
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    if len(words) < window:
        none = np.empty(0, np.int64)
        return Passages(words, none, none.view(np.uint64), none, none, none)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    anchors = np.zeros(len(words) - ANCHOR + 1, np.uint64)
    for i in range(ANCHOR):
        anchors = (anchors ^ hashes[i : i + len(anchors)]) * np.uint64(0x9E3779B97F4A7C15)
        anchors ^= anchors >> np.uint64(29)
    count = len(words) - window + 1
    least = anchors[:count].copy()
    for i in range(1, window - ANCHOR + 1):
        np.minimum(least, anchors[i : i + count], out=least)
    owner = np.repeat(np.arange(len(split)), lengths)
    # Windows that reach into the next document part the runs of one from those of the other.
    inside = owner[:count] == owner[window - 1 :]
    change = np.flatnonzero((least[1:] != least[:-1]) | (inside[1:] != inside[:-1])) + 1
    begin, end = np.append(0, change), np.append(change, count)
    begin, end = begin[inside[begin]], end[inside[begin]]
    document = owner[begin]
    return Passages(words, document, least[begin], begin, end, begin - (np.cumsum(lengths) - lengths)[document])


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut into pieces of about ``PIECE_BYTES`` of text (their last column); long texts stay whole."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES)) + 1
        for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def _cells(anchors: np.ndarray) -> np.ndarray:
    """Places of anchors in the first and the second table, numbered on."""
    low = anchors & np.uint64((1 << TABLE_BITS) - 1)
    high = anchors >> np.uint64(TABLE_BITS) & np.uint64((1 << TABLE_BITS) - 1)
    return np.stack((low, high + np.uint64(1 << TABLE_BITS))).astype(np.int64)


def _counted_pages(found: list[np.ndarray]) -> pa.RecordBatch:
    """Table pages with the cells hit once (16-bit places), and those hit more often with their counts."""
    cells, counts = np.unique(np.concatenate(found), return_counts=True)
    pages, begins = np.unique(cells >> PAGE_BITS, return_index=True)
    places, ends = (cells & (1 << PAGE_BITS) - 1).astype(np.uint16), np.append(begins[1:], len(cells))
    out = {"page": pages.astype(np.int32), "once": [], "more": [], "counts": []}
    for a, b in zip(begins, ends, strict=True):
        at, n = places[a:b], counts[a:b]
        out["once"].append(at[n == 1].tobytes())
        out["more"].append(at[n > 1].tobytes())
        out["counts"].append(n[n > 1].tobytes())
    return pa.RecordBatch.from_pydict(out)


def repeated_anchors(docs: DataFrame, crowded: int = CROWDED_DOCUMENTS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits of all table cells hit by more than one document; then pages with cells hit by more than ``crowded``, and their bits.

    Their size is fixed, so they may go through the driver to every task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for piece in _pieces(batches):
            runs = passages(piece.column(0).to_pylist())
            order = np.lexsort((runs.anchor, runs.document))
            document, anchor = runs.document[order], runs.anchor[order]
            # An anchor counts once for each document.
            new = np.append(True, (document[1:] != document[:-1]) | (anchor[1:] != anchor[:-1]))[: len(order)]
            found.append(_cells(anchor[new]).ravel())
            held += len(found[-1])
            if held > HELD_ANCHORS:
                yield _counted_pages(found)
                found, held = [], 0
        if held:
            yield _counted_pages(found)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for page, once, more, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = totals.setdefault(page, np.zeros(1 << PAGE_BITS, np.int64))
                total[np.frombuffer(once, np.uint16)] += 1
                total[np.frombuffer(more, np.uint16)] += np.frombuffer(counts, np.int64)
        for page, total in totals.items():
            bits = [np.packbits(total > n, bitorder="little").tobytes() for n in (1, max(crowded, 1))]
            yield pa.RecordBatch.from_arrays([pa.array([page], pa.int32()), *(pa.array([b]) for b in bits)], ["page", "repeated", "crowded"])

    pages = docs.select("text").mapInArrow(count, "page int, once binary, more binary, counts binary").repartition(PAGE_TASKS, "page")
    repeated, busy = np.zeros((TABLE_PAGES, PAGE_BYTES), np.uint8), {}
    for row in pages.mapInArrow(add_up, "page int, repeated binary, crowded binary").collect():  # at most TABLE_PAGES
        repeated[row.page] = np.frombuffer(row.repeated, np.uint8)
        if any(row.crowded):
            busy[row.page] = np.frombuffer(row.crowded, np.uint8)
    return repeated, np.array(list(busy), np.int64), np.array(list(busy.values()), np.uint8).reshape(-1, PAGE_BYTES)


def shared_passages(piece: pa.RecordBatch, repeats: np.ndarray, crowds: np.ndarray) -> pa.RecordBatch:
    """Shard, words and holders of each passage that documents outside of ``piece`` (doc_id, text_key, text) may hold too.

    Passages that several documents of the piece hold come once, so a very common one
    reaches its shard once per piece, not once per document.
    """
    runs = passages(piece.column(2).to_pylist())
    cells = _cells(runs.anchor)
    repeated, crowded = ((table.reshape(-1)[cells >> 3] >> (cells & 7) & 1).all(axis=0) for table in (repeats, crowds))
    whole, split = np.flatnonzero(repeated & ~crowded), np.flatnonzero(repeated & crowded)
    many = runs.end[split] - runs.begin[split]
    run = np.concatenate((whole, np.repeat(split, many)))
    step = np.concatenate((np.zeros(len(whole), np.int64), np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)))
    begin = runs.begin[run] + step
    end = np.where(np.arange(len(run)) < len(whole), runs.end[run], begin + 1) + WINDOW - 1
    texts = [b" ".join(runs.words[a:b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
    shard = runs.anchor[run]
    shard[len(whole) :] = np.fromiter(map(xxhash.xxh64_intdigest, texts[len(whole) :]), np.uint64, len(run) - len(whole))
    numbers: dict[bytes, int] = {}
    which = np.fromiter((numbers.setdefault(t, len(numbers)) for t in texts), np.int64, len(texts))
    shards = np.zeros(len(numbers), np.uint64)
    shards[which] = shard
    order = np.argsort(which, kind="stable")
    document = pa.array(runs.document[run][order])
    start = pa.array((runs.start[run] + step)[order], pa.int32())
    holders = pa.StructArray.from_arrays([piece.column(0).take(document), piece.column(1).take(document), start], ["doc_id", "text_key", "start"])
    offsets = pa.array(np.append(0, np.cumsum(np.bincount(which, minlength=len(numbers)))), pa.int32())
    lists = pa.ListArray.from_arrays(offsets, holders)
    return pa.RecordBatch.from_arrays([pa.array(shards.view(np.int64)), pa.array(list(numbers), pa.binary()), lists], ["shard", "passage", "holders"])


def first_documents(texts: list[bytes], firsts: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every window of distinct passages: passage, place in it, first document holding it, and whether others do."""
    numbers: dict[bytes, int] = {}
    split = [t.split(b" ") for t in texts]
    lengths = np.array([len(s) + 1 for s in split])
    text = np.array([n for s in split for n in (*[numbers.setdefault(w, len(numbers) + 1) for w in s], 0)], np.int64)
    begins = np.cumsum(lengths) - lengths
    many = np.maximum(lengths - window, 0)
    passage = np.repeat(np.arange(len(texts)), many)
    place = np.arange(len(passage)) - np.repeat(np.cumsum(many) - many, many)
    index = FMIndex(text)
    low, high = index.search(text, begins[passage] + place, window)
    owner = firsts[np.repeat(np.arange(len(texts)), lengths)][index.suffixes]
    shared = high - low > 1
    first = firsts[passage]
    spans, which = np.unique(low[shared], return_inverse=True)
    if len(spans):
        ends = np.zeros(len(spans), np.int64)
        ends[which] = high[shared]
        bounds = np.stack((spans, ends), axis=1).ravel()
        first[shared] = np.minimum.reduceat(np.append(owner, np.iinfo(np.int64).max), bounds)[::2][which]
    return passage, place, first, shared


def _runs(passage: np.ndarray, place: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where runs of neighbouring windows of one passage with the same first document begin."""
    new = (np.diff(passage) != 0) | (np.diff(place) != 1) | (np.diff(first) != 0)
    return np.concatenate(([0], np.flatnonzero(new) + 1)) if len(passage) else np.empty(0, np.int64)


def _whole_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by shard, in tables of whole shards with about ``INDEX_PASSAGES`` rows."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size >= INDEX_PASSAGES:
            rows = pa.Table.from_batches(held)
            shard = rows["shard"].to_numpy()
            if end := int(np.searchsorted(shard, shard[-1])):
                yield rows.slice(0, end)
                held, size = rows.slice(end).to_batches(), size - end
    if held:
        yield pa.Table.from_batches(held)


def removable_windows(docs: DataFrame, crowded: int = CROWDED_DOCUMENTS) -> DataFrame:
    """doc_id, text_key and ``cuts``: runs [low, high) of windows that a document with a smaller id holds too."""
    docs = docs.filter("doc_id is not null").select("doc_id", "text_key", "text")
    tables = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, crowded))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, pages, bits = tables.value
        # Only the crowded pages of this table take up memory; the others are never written.
        crowds = np.zeros(repeated.shape, repeated.dtype)
        crowds[pages] = bits
        for piece in _pieces(batches):
            yield shared_passages(piece, repeated, crowds)

    found = docs.mapInArrow(cut, "shard long, passage binary, holders array<struct<doc_id:long,text_key:long,start:int>>")
    # The shard and another 64-bit hash stand for a passage when results are brought back.
    found = staged(found.withColumn("mark", F.xxhash64("passage")), "passages-found")
    ids = F.col("holders.doc_id")
    spread = found.select("shard", "mark", "passage", F.array_min(ids).alias("low"), F.array_max(ids).alias("high")).repartition("shard")
    # Grouped where they lie: rows of one passage share a shard.
    distinct = spread.groupBy("shard", "mark", "passage").agg(F.min("low").alias("first"), (F.min("low") < F.max("high")).alias("copied"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in _whole_shards(batches):
            yield from verdicts_of(whole)

    def verdicts_of(whole: pa.Table) -> Iterator[pa.RecordBatch]:
        passage, place, first, shared = first_documents(whole["passage"].to_pylist(), whole["first"].to_numpy())
        wanted = np.flatnonzero(shared | whole["copied"].to_numpy()[passage])
        passage, place, first = passage[wanted], place[wanted], first[wanted]
        begins = _runs(passage, place, first)
        if not len(begins):
            return
        ends = place[np.append(begins[1:], len(place)) - 1] + 1
        # One row per passage, with its runs of windows.
        owners, offsets = np.unique(passage[begins], return_index=True)
        runs = pa.StructArray.from_arrays([pa.array(x, t) for x, t in ((place[begins], pa.int32()), (ends, pa.int32()), (first[begins], pa.int64()))], ["low", "high", "first"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(offsets, len(begins)), pa.int32()), runs)
        keys = [pa.array(whole[k].to_numpy()[owners]) for k in ("shard", "mark")]
        yield pa.RecordBatch.from_arrays([*keys, lists], ["shard", "mark", "runs"])

    verdicts = distinct.sortWithinPartitions("shard").mapInArrow(search, "shard long, mark long, runs array<struct<low:int,high:int,first:long>>")
    earlier = F.filter("runs", lambda r: r["first"] < F.col("doc_id"))
    moved = F.transform(earlier, lambda r: F.struct((r["low"] + F.col("start")).alias("low"), (r["high"] + F.col("start")).alias("high")))
    hits = found.select("shard", "mark", "holders").join(staged(verdicts, "passages-first"), ["shard", "mark"])
    hits = hits.select("runs", F.inline("holders"))
    hits = hits.select("doc_id", "text_key", moved.alias("cuts")).filter(F.size("cuts") > 0)
    return staged(hits.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("cuts")).alias("cuts")), "passages-removable")


def kept_words(words: list[bytes], cuts: pa.Scalar) -> np.ndarray:
    """Mask of the words outside all windows of ``cuts``, a list of runs (low, high) or null."""
    change = np.zeros(len(words) + 1, np.int64)
    if cuts.is_valid:
        low, high = (cuts.values.field(k).to_numpy() for k in ("low", "high"))
        np.add.at(change, low, 1)
        np.add.at(change, high + WINDOW - 1, -1)
    return np.cumsum(change[:-1]) == 0


def _with_cuts(docs: DataFrame, crowded: int) -> DataFrame:
    """Each document as the struct ``passage_row``, with its ``passage_cuts`` (null: none)."""
    key = F.xxhash64("text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("text_key"), text_bytes(F.col("text")).alias("text"))
    cuts = removable_windows(texts, crowded).select(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key"), F.col("cuts").alias("passage_cuts"))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("passage_row"), F.col("doc_id").cast("long").alias("row_id"), key.alias("row_key"))
    return rows.join(cuts, (F.col("row_id") == F.col("cut_id")) & (F.col("row_key") == F.col("cut_key")), "left").select("passage_row", "passage_cuts")


def removal_report(docs: DataFrame, crowded: int = CROWDED_DOCUMENTS) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the kept words (joined by one space) of every document.

    Null texts have no words. Documents without an id, and repeated rows of one id,
    never make each other's words removable.
    """

    def run(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {k: [] for k in ("n_words", "n_removed", "kept_sha256")}
        for text, cuts in zip(batch.column(1), batch.column(2), strict=True):
            words = text.as_py().split()
            kept = kept_words(words, cuts)
            out["n_words"].append(len(words))
            out["n_removed"].append(int(len(words) - kept.sum()))
            out["kept_sha256"].append(hashlib.sha256(b" ".join([words[i] for i in np.flatnonzero(kept)])).hexdigest())
        return {"doc_id": batch.column(0)} | out

    rows = _with_cuts(docs.select("doc_id", "text"), crowded)
    rows = rows.select(F.col("passage_row.doc_id").cast("long").alias("doc_id"), text_bytes(F.col("passage_row.text")).alias("text"), "passage_cuts")
    return map_batches(rows, run, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def remove_repeats(docs: DataFrame, crowded: int = CROWDED_DOCUMENTS) -> DataFrame:
    """The documents, with all their columns, without repeated passages; those left without words go.

    A text from which nothing is removed stays as it is; otherwise the kept words
    are joined by one space.
    """
    columns = docs.columns
    at = columns.index("text")

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cuts = batch.column(at).to_pylist(), batch.column(len(columns))
            for i in np.flatnonzero(cuts.is_valid().to_numpy(zero_copy_only=False)).tolist():
                words = texts[i].encode().split()
                kept = kept_words(words, cuts[i])
                texts[i] = b" ".join([words[k] for k in np.flatnonzero(kept)]).decode()
            rows = batch.select(range(len(columns))).set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            emptied = pc.and_(cuts.is_valid(), pc.equal(pc.fill_null(rows.column(at), ""), ""))
            yield rows.filter(pc.invert(emptied))

    joined = _with_cuts(docs, crowded)
    return joined.select(*[F.col("passage_row")[c].alias(c) for c in columns], "passage_cuts").mapInArrow(trim, docs.schema)
