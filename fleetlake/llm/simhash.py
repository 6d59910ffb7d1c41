"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in few bits agree in several of a few bit blocks, so
each distinct fingerprint goes to one shard per choice of two blocks, keyed by
those bits.  A shard's fingerprints form a BK-tree (children keyed by their
distance to the parent); a search follows only the edges within the radius.  A
large shard is cut into trees of bounded size, and each tree is sent to every
block of the shard's queries.  Tasks report a spanning set of links, never all
pairs, and connected components join them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.components import components
from fleetlake.llm.scratch import prepare, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Most fingerprints in one tree.
TREE_SIZE = 4096
#: Fingerprints handled together, and pairs of query and tree node looked at together.
BATCH_ROWS = 50_000
FRONTIER = 2_000_000
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words are separated by ASCII white space.  A text with
    fewer words than a shingle is one shingle.  A bit is set if more than half of the
    shingles' XXH64 hashes have it.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words, len(parts))
    n = len(parts) - k + 1
    first, last = starts[:n].tolist(), ends[k - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _HASHES_AT_ONCE):
        j = i + _HASHES_AT_ONCE
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(first[i:j], last[i:j])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint as a signed long, for every row with a doc_id."""
    prepare(docs.sparkSession)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, words) for t in batch.text], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch.doc_id, "bits": bits.view(np.int64)})

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInPandas(hashed, "doc_id long, bits long")


class Forest:
    """BK-trees over distinct values, one tree per group; ``roots`` has each group's first value."""

    def __init__(self, values: np.ndarray, group: np.ndarray):
        self.values = values
        _, first, own = np.unique(group, return_index=True, return_inverse=True)
        self.roots = dict(zip(group[first].tolist(), first.tolist()))
        self.child = np.full((len(values), 65), -1, np.int32)
        at = first[own]
        waiting = np.flatnonzero(at != np.arange(len(values)))
        at = at[waiting]
        while len(waiting):
            apart = np.bitwise_count(values[waiting] ^ values[at])
            _, head, own = np.unique(at * 65 + apart.astype(np.int64), return_index=True, return_inverse=True)
            self.child[at[head], apart[head]] = waiting[head]
            at = waiting[head][own]
            rest = at != waiting
            waiting, at = waiting[rest], at[rest]

    def search(self, queries: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query position, tree position) at most ``radius`` bits apart."""
        start = np.array([self.roots.get(g, -1) for g in group.tolist()], dtype=np.int64)
        step = max(1, FRONTIER // max(1, min(len(self.values), TREE_SIZE)))
        for i in range(0, len(queries), step):
            who = np.arange(i, min(i + step, len(queries)))
            who = who[start[who] >= 0]
            at = start[who]
            while len(who):
                apart = np.bitwise_count(queries[who] ^ self.values[at]).astype(np.int64)
                near = apart <= radius
                yield who[near], at[near]
                edges = apart[:, None] + np.arange(-radius, radius + 1)
                below = self.child[at[:, None], np.clip(edges, 0, 64)]
                row, col = np.nonzero((below >= 0) & (edges >= 0) & (edges <= 64))
                who, at = who[row], below[row, col].astype(np.int64)


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of a[i] and b[i]; ``label`` holds the smallest member of each set."""
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def spanning_links(shard: np.ndarray, bits: np.ndarray, role: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same values as all pairs within ``radius`` inside each shard.

    role: 0 for a value that is both in the tree and a query, 1 tree only, 2 query only.
    """
    tree, query = np.flatnonzero(role != 2), np.flatnonzero(role != 1)
    label = np.arange(len(bits))
    if len(tree):
        forest = Forest(bits[tree], shard[tree])
        for q, t in forest.search(bits[query], shard[query], radius):
            a, b = query[q], tree[t]
            label = _join(label, a[a != b], b[a != b])
    moved = np.flatnonzero(label != np.arange(len(bits)))
    return bits[moved], bits[label[moved]]


def links(bits: DataFrame, radius: int = MAX_BITS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Spanning links ``a``, ``b`` between distinct fingerprints at most ``radius`` bits apart."""
    n = radius + 2
    edges = [64 * i // n for i in range(n + 1)]
    block = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    masks = [block[i] | block[j] for i, j in combinations(range(n), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])
    sent = bits.select("bits", F.explode(keys).alias("k")).select("bits", "k.part", "k.key")
    sizes = sent.groupBy("part", "key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / tree_size).cast("int")
    cells = (
        sent.join(sizes, ["part", "key"])
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("part", "key", F.least("own", "other"), F.greatest("own", "other")).alias("shard"),
            "bits",
            F.expr("case when own = other then 0 when own < other then 1 else 2 end").alias("role"),
        )
    )

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def work(rows: pd.DataFrame) -> pd.DataFrame:
            a, b = spanning_links(rows.shard.to_numpy(), rows.bits.to_numpy().view(np.uint64), rows.role.to_numpy(), radius)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BATCH_ROWS:
                rows = pd.concat(held, ignore_index=True)
                last = rows.shard == rows.shard.iloc[-1]
                held = [rows[last]]
                yield work(rows[~last])
        if held:
            yield work(pd.concat(held, ignore_index=True))

    in_shards = cells.repartition("shard").sortWithinPartitions("shard", "role")
    return in_shards.mapInPandas(linked, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs`` with a doc_id.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest doc_id reachable over links, the document's own
    included.  Texts without words (null, empty, blank) have fingerprint 0 and are
    linked like any other.  Other columns are ignored.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    joined = components(links(first.select("bits"), radius))
    members = joined.union(joined.select("root", "root")).distinct()
    known = members.join(first, members["node"] == first["bits"]).select("node", "root", "first_id")
    lowest = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    near = stored(members.join(lowest, "root").select(F.col("node").alias("bits"), "component_id"), "components")
    # Stored, so that the join below may split a very common fingerprint over several tasks.
    classes = stored(first.join(near, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id")), "classes")
    return marked.join(classes, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
