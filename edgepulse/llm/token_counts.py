"""Token counts of documents in flat token files without an index.

A flat file is a run of little-endian 16-bit ids in which only a separator id marks
the end of a document. Files are scanned in blocks: numpy finds all separators of a
block at once, a prefix sum over the blocks' separator counts numbers the documents,
and the parts of a document that lie in several blocks add up. Documents written by
``write_token_files`` start with their id in reserved tokens, so counts can be
returned by document.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgepulse.llm.common import map_batches
from edgepulse.llm.tokens import TaskTokenizer

SEPARATOR = 49407
# Ids from here on are outside the vocabulary and spell a document's id, 13 bits each, highest first.
KEY_FROM = 57344
KEY_BITS = 13
KEY_TOKENS = 5
BLOCK_TOKENS = 1 << 20
DOCS_PER_FILE = 50_000


def _key_tokens(doc_id: int | None) -> bytes:
    if doc_id is None:
        return b""
    shifts = range(KEY_BITS * (KEY_TOKENS - 1), -1, -KEY_BITS)
    whole = doc_id & (1 << 64) - 1
    return np.array([KEY_FROM + (whole >> s & (1 << KEY_BITS) - 1) for s in shifts], "<u2").tobytes()


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the ids of every whole text to flat files under ``path``, each document ended by the separator.

    Special tokens written out in a text are encoded as ordinary text, so the
    separator only ever ends a document. Null texts count as empty.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    coder = TaskTokenizer(vocabulary, special_as_text=True)

    def run(batch: pa.RecordBatch) -> dict:
        rows = zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
        return {"ids": [_key_tokens(doc_id) + coder.encode(text.as_py() or "") for doc_id, text in rows]}

    rows = map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, "ids binary")
    # The text sink writes a string's bytes as they are; the line separator is the end-of-document id.
    end = SEPARATOR.to_bytes(2, "little").decode("iso-8859-1")
    rows.select(F.col("ids").cast("string")).write.options(
        encoding="iso-8859-1", lineSep=end, maxRecordsPerFile=DOCS_PER_FILE).text(path)


def scan_block(tokens: np.ndarray, separator: int = SEPARATOR) -> dict[str, np.ndarray]:
    """Parts of documents in a block: tokens in each part, and its share of the document's key.

    There is one part more than there are separators; the last one may be empty. A
    key split between blocks adds up: only the block's first part can continue one.
    """
    ends = np.flatnonzero(tokens == separator)
    sizes = np.diff(np.concatenate(([-1], ends, [len(tokens)]))) - 1
    at = np.flatnonzero(tokens >= KEY_FROM)
    part = np.searchsorted(ends, at)
    many = np.bincount(part, minlength=len(sizes))
    order = np.arange(len(at)) - np.searchsorted(part, part)
    low = np.where(part == 0, many[part], KEY_TOKENS) - 1 - order
    keys = np.zeros(len(sizes), np.int64)
    np.add.at(keys, part, (tokens[at].astype(np.uint64) - KEY_FROM << (KEY_BITS * low).astype(np.uint64)).view(np.int64))
    return {"size": sizes - many, "key": keys, "key_tokens": many}


def count_tokens(spark: SparkSession, path: str, separator: int = SEPARATOR, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """file, document (number within the file, from 0), doc_id and n_tokens of every document in flat files.

    A last document without a separator counts too. Files without key tokens get a
    null doc_id; empty files give no rows. Each file is read whole by one task, so
    files should be of some hundred megabytes at most.
    """
    blocks = F.expr(
        f"transform(sequence(0, greatest(length - 1, 0) div {2 * block_tokens}), "
        f"i -> struct(i as block, substring(content, cast(1 + i * {2 * block_tokens} as int), {2 * block_tokens}) as ids))")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    cut = files.filter("length > 0").select(F.col("path").alias("file"), F.explode(blocks).alias("b")).select("file", "b.*")

    def run(batch: pa.RecordBatch) -> dict:
        parts = [scan_block(np.frombuffer(ids.as_py(), "<u2"), separator) for ids in batch.column(2)]
        return {"file": batch.column(0), "block": batch.column(1)} | {k: [p[k] for p in parts] for k in parts[0]}

    found = map_batches(cut, run, "file string, block long, size array<long>, key array<long>, key_tokens array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum(F.size("size") - 1).over(before), F.lit(0))
    last = F.max("block").over(Window.partitionBy("file"))
    parts = found.withColumns({"first": first, "last": F.col("block") == last}).select(
        "file", "first", "last", F.size("size").alias("n"), F.posexplode(F.arrays_zip("size", "key", "key_tokens")).alias("i", "p"))
    ended = ~(F.col("last") & (F.col("i") == F.col("n") - 1))
    return (
        parts.groupBy("file", (F.col("first") + F.col("i")).alias("document"))
        .agg(F.sum("p.size").alias("n_tokens"), F.sum("p.key").alias("key"), F.sum("p.key_tokens").alias("key_tokens"), F.bool_and(ended).alias("ended"))
        .filter("ended or n_tokens + key_tokens > 0")
        .select("file", "document", F.when(F.col("key_tokens") > 0, F.col("key")).alias("doc_id"), "n_tokens")
    )
