"""Packing of tokenized documents into training sequences of fixed length.

Only the number of pieces of each length matters for a good packing, so the plan
is made from that histogram: sums of one, two and three available lengths are
indexed, combinations that exactly fill the gap beside a piece are used up as often
as their counts allow, and what is left is placed by best fit.  Pieces then find
their place in the plan by their rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from fleetlake.llm.scratch import prepare, stored
from fleetlake.llm.tokens import loaded, share_vocabulary

CAPACITY = 1024
END_ID = 2
#: Lengths are divided into so many parts when ranges for pairs and triples are tried.
STEPS = 8
#: Pieces of one length are ranked in so many separate groups.
SLICES = 128


def tokenize(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``capacity`` ids: doc_id, piece, start, length, ids (little-endian uint32).

    A document is its text's ids and ``end_id``; a null text counts as empty.  Only
    longer documents are cut, so that every piece but the first is full.  Rows without
    a doc_id are left out, other columns are ignored.
    """
    spark = prepare(docs.sparkSession)
    shared = share_vocabulary(spark, vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = loaded(shared)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = bpe.encode(text or "") + end
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def _exact(gap: int, size: int, left: np.ndarray, most: int) -> tuple[int, ...] | None:
    """One to ``most`` (1 or 3) available lengths that sum to ``gap``, longest first, beside a piece of ``size``."""

    def enough(found: tuple[int, ...]) -> bool:
        return all(left[x] >= n for x, n in Counter((size, *found)).items())

    if left[gap] and enough((gap,)):
        return (gap,)
    if most == 1:
        return None
    there = left[: gap + 1] > 0
    for a in np.flatnonzero(there[: gap + 1] & there[::-1])[::-1].tolist():
        if 2 * a >= gap and enough((a, gap - a)):
            return a, gap - a
    pairs = np.convolve(there, there)[: gap + 1] > 0
    for a in np.flatnonzero(there & pairs[::-1])[::-1].tolist():
        rest = gap - a
        for b in np.flatnonzero(there[: rest + 1] & there[rest::-1])[::-1].tolist():
            if a >= b >= rest - b and enough((a, b, rest - b)):
                return a, b, rest - b
    return None


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many sequences are filled that way.

    A single piece that exactly fills a gap is always well used.  Pairs and triples may take
    short pieces that other gaps need, so they are tried for several ranges of lengths,
    none included, and the plan with the fewest sequences counts.
    """
    edges = range(0, capacity + 1, max(1, capacity // STEPS))
    ranges = [(0, high) for high in edges] + [(low, capacity) for low in edges if 0 < low < capacity]
    return min((_filled(counts, capacity, *r) for r in ranges), key=lambda made: sum(n for _, n in made))


def _filled(counts: dict[int, int], capacity: int, low: int, high: int) -> list[tuple[tuple[int, ...], int]]:
    """A plan that fills gaps beside pieces longer than ``low``, up to ``high``, with pairs and triples too."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    made: list[tuple[tuple[int, ...], int]] = []
    if left[capacity]:
        made.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    for size in range(capacity - 1, 0, -1):
        while left[size] and (found := _exact(capacity - size, size, left, 3 if low < size <= high else 1)):
            need = Counter((size, *found))
            n = int(min(left[x] // c for x, c in need.items()))
            for x, c in need.items():
                left[x] -= n * c
            made.append(((size, *found), n))
    open_: defaultdict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for size in range(capacity, 0, -1):
        n = int(left[size])
        while n:
            gap = min((g for g, rows in open_.items() if g >= size and rows), default=None)
            if gap is None:
                each = min(capacity // size, n)
                open_[capacity - each * size].append(((size,) * each, n // each))
                n %= each
                continue
            held, many = open_[gap].pop()
            used = min(n, many)
            if many > used:
                open_[gap].append((held, many - used))
            open_[gap - size].append(((*held, size), used))
            n -= used
    return made + [row for rows in open_.values() for row in rows]


def _places(made: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset) in order of rank."""
    rows, used, sequence = defaultdict(list), Counter(), 0
    for lengths, n in made:
        offset = 0
        for x in lengths:
            rows[x].append((used[x], sequence, offset))
            used[x] += n
            offset += x
        sequence += n
    return {x: np.array(r, np.int64) for x, r in rows.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset, in as few sequences as the plan can fill.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``); its other columns
    are kept.  Offsets in a sequence run from 0 without gaps.
    """
    spark = prepare(pieces.sparkSession)
    kept = stored(pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES)).cast("int")), "pieces")
    sizes = kept.groupBy("length", "slice").agg(F.count("*").alias("n")).toPandas()  # at most capacity x SLICES rows
    sizes = sizes.sort_values(["length", "slice"])
    sizes["before"] = sizes.groupby("length").n.cumsum() - sizes.n
    before = np.zeros((capacity + 1, SLICES), np.int64)
    before[sizes.length, sizes.slice] = sizes.before
    places = _places(plan(sizes.groupby("length").n.sum().to_dict(), capacity))
    shared = spark.sparkContext.broadcast((before, places))
    rank = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece"))
    schema = StructType(kept.drop("slice").schema.fields).add("sequence_id", LongType()).add("offset", LongType())

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, places = shared.value
        for batch in batches:
            length, part, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "slice", "rank"))
            order = before[length, part] + rank - 1
            sequence, offset = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
            for x in np.unique(length).tolist():
                own = length == x
                row = places[x][np.searchsorted(places[x][:, 0], order[own], "right") - 1]
                sequence[own], offset[own] = row[:, 1] + order[own] - row[:, 0], row[:, 2]
            columns = [batch.column(c) for c in schema.names[:-2]] + [pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.withColumn("rank", rank).mapInArrow(placed, schema)
