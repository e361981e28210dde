"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has a bit set where over half of its shingles' hashes
have it. Equal fingerprints collapse to one first. Two fingerprints that differ
in at most ``radius`` bits agree on at least ``shared`` of ``radius + shared``
blocks of bits, so each choice of ``shared`` blocks forms shards in which all
candidates meet. Every shard gets a BK-tree: a node's children are keyed by their
Hamming distance to it, and a search follows only the edges within the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgepulse.llm.common import map_batches, staged, text_bytes
from edgepulse.llm.components import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
# With 6 blocks, 2 shared, a shard key has about 21 bits; more shared blocks suit larger corpora.
SHARED_BLOCKS = 2
# A tree of at most this many fingerprints is searched in one task.
TREE_SIZE = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; ASCII letters are lower-cased, no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[:count].tolist(), ends[width - 1 :].tolist(), strict=True)]
    totals = np.zeros(64, np.int64)
    for at in range(0, count, 4096):
        part = np.array(hashes[at : at + 4096], np.uint64)
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        totals += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, a hash of the text and its fingerprint (64 bits, held in a signed long); a null text's is that of an empty one."""

    def run(batch: pa.RecordBatch) -> dict:
        marks = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
        return {"doc_id": batch.column(0), "text_key": batch.column(2), "mark": np.array(marks, np.uint64).view(np.int64)}

    rows = docs.select(F.col("doc_id").cast("long"), text_bytes(F.col("text")), F.xxhash64("text"))
    return map_batches(rows, run, "doc_id long, text_key long, mark long")


class BKTree:
    """Fingerprints as a tree; children are keyed by Hamming distance to their parent."""

    def __init__(self, marks: list[int]):
        self.marks = marks
        self.children: list[dict[int, int]] = [{} for _ in marks]
        self.parent = [-1] * len(marks)
        # Fingerprints not yet taken, in the subtree of each node.
        self.left = [1] * len(marks)
        self.taken = [False] * len(marks)
        for i in range(1, len(marks)):
            node = 0
            while True:
                self.left[node] += 1
                distance = (marks[node] ^ marks[i]).bit_count()
                below = self.children[node].setdefault(distance, i)
                if below == i:
                    self.parent[i] = node
                    break
                node = below

    def take(self, mark: int, radius: int) -> list[int]:
        """Remove and return the nodes within ``radius`` of ``mark``; emptied subtrees are skipped."""
        found, stack = [], [0] if self.left[0] else []
        while stack:
            node = stack.pop()
            distance = (self.marks[node] ^ mark).bit_count()
            if distance <= radius and not self.taken[node]:
                found.append(node)
            for edge, child in self.children[node].items():
                if self.left[child] and abs(edge - distance) <= radius:
                    stack.append(child)
        for node in found:
            self.taken[node] = True
            while node >= 0:
                self.left[node] -= 1
                node = self.parent[node]
        return found


def tree_links(marks: list[int], radius: int) -> tuple[list[int], list[int]]:
    """Edges from each fingerprint to the first one of its group, groups being linked by steps within ``radius``."""
    tree = BKTree(marks)
    members, roots = [], []
    for root in range(len(marks)):
        if tree.taken[root]:
            continue
        queue = tree.take(marks[root], radius)
        while queue:
            node = queue.pop()
            if node != root:
                members.append(marks[node])
                roots.append(marks[root])
            if tree.left[0]:
                queue += tree.take(marks[node], radius)
    return members, roots


def block_masks(radius: int, shared: int) -> list[int]:
    """Bit masks of every choice of ``shared`` blocks out of ``radius + shared``."""
    blocks = np.array_split(np.arange(64), radius + shared)
    return [sum(1 << int(b) for block in chosen for b in block) for chosen in combinations(blocks, shared)]


def links(marks: DataFrame, radius: int = RADIUS, shared: int = SHARED_BLOCKS) -> DataFrame:
    """Edges (a, b) joining all distinct fingerprints that differ in at most ``radius`` bits, directly or by steps.

    Shards with one member are dropped before any tree is built.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in block_masks(radius, shared)]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("mark").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]))
    members = marks.select("mark", keys.alias("k")).select("mark", "k.*")
    crowded = members.groupBy("choice", "bits").count().filter(F.col("count") > TREE_SIZE)
    crowded = staged(crowded.select(F.col("choice").alias("c"), F.col("bits").alias("b"), F.ceil(F.col("count") * 2 / TREE_SIZE).cast("int").alias("parts")), "simhash-crowded")
    # A crowded shard is split into parts, and each pair of parts shares a tree.
    part = F.pmod(F.xxhash64("mark"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda t: t != part)
    pairs = F.transform(others, lambda t: F.struct(F.least(t, part).alias("low"), F.greatest(t, part).alias("high")))
    alone = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    spread = members.join(crowded, (F.col("choice") == F.col("c")) & (F.col("bits") == F.col("b")), "left")
    spread = spread.select("mark", "choice", "bits", F.explode(F.when(F.col("parts").isNull(), alone).otherwise(pairs)).alias("pair"))
    shards = spread.groupBy("choice", "bits", "pair").agg(F.sort_array(F.collect_list("mark")).alias("marks")).filter(F.size("marks") > 1)

    def run(batch: pa.RecordBatch) -> dict:
        a, b = [], []
        for shard in batch.column(0):
            ups, downs = tree_links([m & (2**64 - 1) for m in shard.as_py()], radius)
            a += ups
            b += downs
        return {k: np.array(v, np.uint64).view(np.int64) for k, v in (("a", a), ("b", b))}

    return map_batches(shards.select("marks"), run, "a long, b long")


def _grouped(docs: DataFrame, value: Column, shingle_words: int, radius: int, shared: int) -> DataFrame:
    """The fingerprints of all documents, each with ``first``: the least ``value`` in its near-duplicate group."""
    marks = staged(fingerprints(docs, shingle_words), "simhash-marks")
    firsts = staged(marks.groupBy("mark").agg(F.min(value).alias("first")), "simhash-distinct")
    groups = connected_components(links(firsts.select("mark"), radius, shared))
    label = F.coalesce("component", "mark")
    labelled = staged(firsts.join(groups, firsts.mark == groups.node, "left").select("mark", "first", label.alias("label")), "simhash-labels")
    least = labelled.groupBy("label").agg(F.min("first").alias("first"))
    named = labelled.select("mark", "label").join(staged(least, "simhash-components"), "label").select("mark", "first")
    return marks.join(staged(named, "simhash-named"), "mark")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, shared: int = SHARED_BLOCKS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id (least doc_id reachable) of every document.

    Copies are never expanded into pairs. Documents without words have
    fingerprint 0 and link like any other. Repeated ids stay as they are.
    """
    text = F.lower(F.lpad(F.hex("mark"), 16, "0"))
    rows = _grouped(docs, F.col("doc_id"), shingle_words, radius, shared)
    return rows.select("doc_id", text.alias("fingerprint"), F.col("first").alias("component_id"))


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, shared: int = SHARED_BLOCKS) -> DataFrame:
    """One document of every near-duplicate group, with all its columns: the one with the least id.

    Documents without an id come last. Of different texts with the same id, each counts
    as a document of its own; of rows that repeat both id and text, one stays.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    rows = _grouped(docs, place, shingle_words, radius, shared)
    kinds = rows.groupBy(F.col("doc_id").alias("odd_id"), F.col("text_key").alias("odd_key"), place.eqNullSafe(F.col("first")).alias("stays")).count()
    # Most documents are the only one of their group and need no entry.
    odd = staged(kinds.filter("not stays or count > 1").select("odd_id", "odd_key", "stays"), "simhash-odd")
    # Aliases keep the documents' own columns apart from these, whatever their names.
    docs, odd = docs.alias("d"), odd.alias("o")
    same = F.col("d.doc_id").cast("long").eqNullSafe(F.col("o.odd_id")) & (F.xxhash64("d.text") == F.col("o.odd_key"))
    repeated = docs.join(odd.filter("o.stays"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(odd, same, "left_anti").union(repeated)
