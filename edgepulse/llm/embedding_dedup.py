"""Near-duplicate embeddings by comparing all vectors of a label.

Equal vectors collapse to one first. Each label is dealt into shards of bounded size,
and every vector of the label is compared with every shard in blocks, by matrix
products. No link is missed; a search graph could miss some, and building one takes
more products than comparing a block with the whole shard. Links are confirmed by
cosine in double precision and reduced to stars before they leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepulse.llm.common import map_batches, staged
from edgepulse.llm.components import connected_components

THRESHOLD = 0.98
SHARD_SIZE = 4096
BLOCK_SIZE = 1024
# Queries of a block that one matrix product compares with a shard.
PRODUCT_ROWS = 256


def _matrix(rows: pa.Array) -> np.ndarray:
    """Vectors (lists of doubles of one length) as a matrix."""
    flat = rows.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(rows), -1)


def search_shard(shard: np.ndarray, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, shard vector) with cosine at or above ``threshold``, as two index arrays."""
    norms = [np.sqrt((m * m).sum(axis=1)) for m in (shard, queries)]
    small = [(m / n[:, None]).astype(np.float32) for m, n in zip((shard, queries), norms, strict=True)]
    # Single precision may fall just short, so candidates get a margin and the exact cosine decides.
    near = threshold - 1e-4
    pairs = [np.empty((2, 0), np.int64)]
    for at in range(0, len(queries), PRODUCT_ROWS):
        q, s = np.nonzero(small[1][at : at + PRODUCT_ROWS] @ small[0].T >= near)
        q += at
        for k in range(0, len(q), 65536):
            i, j = q[k : k + 65536], s[k : k + 65536]
            exact = (queries[i] * shard[j]).sum(axis=1) / (norms[1][i] * norms[0][j]) >= threshold
            pairs.append(np.stack((i[exact], j[exact])))
    q, s = np.concatenate(pairs, axis=1)
    return q, s


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """vec_id, n_links (other vectors linked directly), component_id and kept, for every vector.

    Vectors that are null, empty, all zero or hold a null or non-finite component,
    and those without a label, link with nothing. Vectors of different lengths
    never link. Repeated ids count as vectors of their own.
    """
    wide = F.col("embedding").cast("array<double>")
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    usable = F.forall(wide, finite) & F.exists(wide, lambda x: x != 0) & F.col("label").isNotNull()
    # Adding 0.0 makes -0.0 and 0.0 equal.
    plain = F.transform(wide, lambda x: x + F.lit(0.0))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(F.coalesce(usable, F.lit(False)), F.struct(F.col("label").cast("string").alias("label"), F.size(wide).alias("length"), plain.alias("vector"))).alias("value"))
    firsts = rows.filter("value is not null").groupBy("value").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    firsts = staged(firsts.select("value.*", "node", "copies"), "vectors-distinct")
    sizes = firsts.groupBy("label", "length").count()
    spot = lambda size, name: F.pmod(F.xxhash64("node", F.lit(name)), F.ceil(F.col("count") / size)).cast("int")
    dealt = firsts.join(staged(sizes, "vectors-sizes"), ["label", "length"])
    group = lambda size, name: dealt.groupBy("label", "length", spot(size, name).alias(name)).agg(
        F.sort_array(F.collect_list(F.struct("node", "copies", "vector"))).alias(f"{name}_rows"))
    shards, blocks = staged(group(SHARD_SIZE, "shard"), "vectors-shards"), staged(group(BLOCK_SIZE, "block"), "vectors-blocks")
    units = shards.join(blocks, ["label", "length"]).repartition("label", "length", "shard", "block").select("shard_rows", "block_rows")

    def run(batch: pa.RecordBatch) -> dict:
        out = {"kind": [], "a": [], "b": []}
        for i in range(batch.num_rows):
            shard, block = (batch.column(c)[i].values for c in (0, 1))
            ids, copies = (shard.field(k).to_numpy(zero_copy_only=False) for k in ("node", "copies"))
            own = block.field("node").to_numpy(zero_copy_only=False)
            q, s = search_shard(_matrix(shard.field("vector")), _matrix(block.field("vector")), threshold)
            counted = np.bincount(q, weights=np.where(own[q] == ids[s], copies[s] - 1, copies[s]), minlength=len(own))
            out["kind"] += ["links"] * len(own)
            out["a"] += own.tolist()
            out["b"] += counted.astype(np.int64).tolist()
            for a, b in _stars(own[q], ids[s]):
                out["kind"].append("edge")
                out["a"].append(a)
                out["b"].append(b)
        return out

    found = staged(map_batches(units, run, "kind string, a long, b long"), "vectors-links")
    groups = connected_components(found.filter("kind = 'edge'").select("a", "b"))
    n_links = found.filter("kind = 'links'").groupBy(F.col("a").alias("node")).agg(F.sum("b").alias("n_links"))
    known = firsts.join(n_links, "node", "left").join(groups, "node", "left").select(
        F.struct("label", "length", "vector").alias("value"), "n_links", F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(staged(known, "vectors-known"), "value", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _stars(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Edges joining each node to the least node of its group within these pairs."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(left.tolist(), right.tolist(), strict=True):
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return [(x, root(x)) for x in list(parent) if root(x) != x]
