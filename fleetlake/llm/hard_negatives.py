"""Hard negatives for contrastive training, found with the threshold algorithm.

Vectors become whole numbers, so that scores are exact.  The candidates of a shard are
listed once per dimension, sorted by value.  An anchor reads each list from the end that
its own sign favours, scores every candidate it meets in full, and stops as soon as no
candidate it hasn't met can still enter a result: the values last read, weighted by the
anchor, bound the score of all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.scratch import prepare, stored

#: A task holds about so many candidates, and looks up at most so many anchors in them.
SHARD_ROWS = 16_384
ANCHORS = 50_000
#: Components from here on make a vector unusable, since its scores might not fit a long.
LARGEST = 2.0**18
#: Entries that the first step reads from each list; every further step reads as many as all before it.
FIRST_DEPTH = 64


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and ``point`` (components times ``scale``, rounded down), one row per vec_id."""
    x = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), x.alias("x")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("x", lambda v: v.isNotNull() & (F.abs(v) < LARGEST))
    )
    usual = rows.agg(F.mode(F.size("x"), True)).first()[0]
    whole = F.transform("x", lambda v: F.floor(v * scale).cast("int"))
    rows = rows.where(F.size("x") == (usual or 0)).select("vec_id", F.struct("label", whole.alias("point")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.point")


class Lists:
    """Candidates of a shard, listed by value in every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.labels, points = ids[order], labels[order], points[order]
        # As doubles, sums of products below 2**53 are exact and much faster to work out.
        self.largest = int(np.abs(points).max(initial=0)) * points.shape[1]
        self.points, self.exact = points.astype(np.float64), points
        rising = np.argsort(points.T, axis=1, kind="stable").astype(np.int32)
        values = np.take_along_axis(points.T, rising, axis=1)
        # From the smallest value on, for anchors below zero in a dimension, and from the largest.
        self.order, self.values = (rising, rising[:, ::-1].copy()), (values, values[:, ::-1])

    def scores(self, rows: np.ndarray | slice, anchor: np.ndarray) -> np.ndarray:
        if self.largest * int(np.abs(anchor).max(initial=0)) < 2**53:
            return (self.points[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.exact[rows] @ anchor

    def search(self, anchor: np.ndarray, needed: Callable[[np.ndarray, np.ndarray], float]) -> tuple[np.ndarray, np.ndarray]:
        """Rows met, by vec_id, and their scores.

        ``needed`` takes these and says what score a row not met yet would have to reach.
        """
        n, sides = len(self.ids), [np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)]
        met, depth = np.zeros(n, bool), 0
        scores = np.zeros(n, np.int64)
        while True:
            reach = max(FIRST_DEPTH, 2 * depth)
            read = np.zeros(n, bool)
            for order, dims in zip(self.order, sides):
                read[order[dims, depth:reach]] = True
            fresh = np.flatnonzero(read & ~met)
            met[fresh] = True
            rows = np.flatnonzero(met)
            # Where the lists have led to most rows, the others are scored without reading on.
            if reach >= n or 2 * len(rows) > n or not anchor.any():
                return np.arange(n), self.scores(slice(None), anchor)
            scores[fresh] = self.scores(fresh, anchor)
            bound = sum(int(values[dims, reach - 1] @ anchor[dims]) for values, dims in zip(self.values, sides))
            if bound < needed(rows, scores[rows]):
                return rows, scores[rows]
            depth = reach


def _first(rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores; ``rows`` rise, so equal ones keep the smaller row."""
    if len(rows) > k:
        last = np.partition(scores, -k)[-k]
        rows, scores = rows[scores >= last], scores[scores >= last]
    best = np.argsort(-scores, kind="stable")[:k]
    return rows[best], scores[best]


def _searched(candidates: DataFrame, anchors: DataFrame, find, schema: str) -> DataFrame:
    """``find(lists, anchor row)`` for every anchor in every shard of candidates.

    The anchors meet the shards in blocks: a task holds one shard and part of the anchors.
    """
    shards = candidates.count() // SHARD_ROWS + 1
    blocks = anchors.count() // ANCHORS + 1

    def every(n: int):
        return F.explode(F.expr(f"sequence(0L, {n - 1}L)"))

    held = candidates.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("block", every(blocks))
    asked = anchors.withColumn("block", F.pmod(F.xxhash64("group_id"), F.lit(blocks))).withColumn("shard", every(shards))

    def task(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [[] for _ in names]
        if len(held) and len(asked):
            lists = Lists(held.vec_id.to_numpy(), held.label.to_numpy(), np.stack(held.point).astype(np.int64))
            for anchor in asked.itertuples(index=False):
                for columns in find(lists, anchor):
                    for column, values in zip(found, columns):
                        column.append(np.broadcast_to(values, len(columns[-1])))
        return pd.DataFrame({name: np.concatenate(c) if c else np.zeros(0, np.int64) for name, c in zip(names, found)})

    names = [c.split()[0] for c in schema.split(", ")]
    return held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(task, schema)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, lowest: int = 80, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, embedding and label; ``anchors`` names some of them by vec_id.
    A score is the inner product of two vectors whose components were multiplied by
    ``scale`` and rounded down; equal scores go to the smaller vec_id.  An anchor's
    positives are its ``positives`` highest-scoring other rows of the same label.  Each
    of them gets the ``negatives`` highest-scoring rows of other labels that score no
    more than it does, and at least ``lowest`` percent of it.

    Rows take no part if vec_id, label or vector is null, if the vector has an unusual
    length, or if a component is null, not finite, or 2**18 or more in size.  Repeated
    rows count once; of different rows with one vec_id the one with the smallest label
    and vector counts.  An empty table gives an empty result.
    """
    spark = prepare(vectors.sparkSession)
    rows = stored(usable(vectors, scale), "vectors")
    named = anchors.select(F.col("vec_id").cast("long")).distinct()
    asked = stored(rows.join(named, "vec_id", "left_semi"), "anchors")
    # Of equal rows only the first few can be in a result, and equal anchors are looked up once.
    turn = F.row_number().over(Window.partitionBy("label", "point").orderBy("vec_id"))
    most = max(positives + 1, negatives)
    candidates = stored(rows.withColumn("turn", turn).where(F.col("turn") <= most).drop("turn"), "candidates")
    groups = stored(asked.groupBy("label", "point").agg(F.min("vec_id").alias("group_id")), "anchor-groups")

    def nearest(lists: Lists, anchor) -> Iterator[tuple]:
        """Rows of the anchor's label, itself included."""
        same = lists.labels == anchor.label

        def needed(rows: np.ndarray, scores: np.ndarray) -> float:
            own = scores[same[rows]]
            return np.partition(own, -positives - 1)[-positives - 1] if len(own) > positives else -np.inf

        met, scores = lists.search(np.array(anchor.point, np.int64), needed)
        best, score = _first(met[same[met]], scores[same[met]], positives + 1)
        yield anchor.group_id, lists.ids[best], score

    by_score = [F.desc("score"), F.col("vec_id")]
    place = F.row_number().over(Window.partitionBy("group_id").orderBy(*by_score))
    near = _searched(candidates, groups, nearest, "group_id long, vec_id long, score long").withColumn("place", place)
    near = stored(near.where(F.col("place") <= positives + 1), "positives")

    def below(lists: Lists, anchor) -> Iterator[tuple]:
        """Rows of other labels for each positive score of the anchor."""
        other = lists.labels != anchor.label
        # In whole numbers: lowest * positive <= 100 * negative.
        windows = [(-(-lowest * int(top) // 100), int(top)) for top in anchor.tops]
        windows = [(low, top) for low, top in windows if low <= top]

        def inside(rows: np.ndarray, scores: np.ndarray, low: int, top: int) -> np.ndarray:
            return other[rows] & (scores >= low) & (scores <= top)

        def needed(rows: np.ndarray, scores: np.ndarray) -> float:
            least = np.inf
            for low, top in windows:
                own = scores[inside(rows, scores, low, top)]
                least = min(least, np.partition(own, -negatives)[-negatives] if len(own) >= negatives else low)
            return least

        if windows:
            met, scores = lists.search(np.array(anchor.point, np.int64), needed)
            for low, top in windows:
                own = inside(met, scores, low, top)
                best, score = _first(met[own], scores[own], negatives)
                yield anchor.group_id, top, lists.ids[best], score

    tops = near.groupBy("group_id").agg(F.collect_set("score").alias("tops"))  # at most positives + 1 scores
    place = F.row_number().over(Window.partitionBy("group_id", "top").orderBy(*by_score))
    hard = _searched(candidates, groups.join(tops, "group_id"), below, "group_id long, top long, vec_id long, score long")
    hard = hard.withColumn("place", place).where(F.col("place") <= negatives)
    hard = hard.groupBy("group_id", "top").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("hard"))
    pairs = near.join(hard.withColumnRenamed("top", "score"), ["group_id", "score"], "left")
    pairs = pairs.groupBy("group_id").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score", "hard"))).alias("pairs"))
    # One row per group, so that a group with many anchors can be split where it meets them.
    mined = stored(groups.join(pairs, "group_id").select("label", "point", "pairs"), "mined")
    own = F.slice(F.filter("pairs", lambda p: p["vec_id"] != F.col("vec_id")), 1, positives)
    each = asked.join(mined, ["label", "point"]).select(F.col("vec_id").alias("anchor_id"), F.explode(own).alias("pair"))
    each = each.select("anchor_id", "pair", F.explode("pair.hard").alias("hard"))
    return each.select(
        "anchor_id",
        F.col("pair.vec_id").alias("positive_id"),
        F.col("hard.place").alias("rank"),
        F.col("hard.vec_id").alias("negative_id"),
        F.col("pair.score").alias("positive_score"),
        F.col("hard.score").alias("negative_score"),
    )
