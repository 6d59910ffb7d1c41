"""Nearest vectors by inner product, with multiprobe hashing on random projections.

Vectors are scaled into the unit ball and lifted onto the unit sphere by one more
component, which turns the largest inner product into the smallest distance.  Each
table hashes a vector to the cells its random projections fall in.  A query visits
cells in the order of how likely a true neighbour lies there, until the chance of
having met it is high enough; what it finds in all tables is ranked by the exact
inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.scratch import prepare, stored

TABLES = 2
#: Chance, as estimated, that a query meets the furthest neighbour it wants.
RECALL = 0.97
#: The number of projections grows with the table so that a cell has about so many vectors.
CELL_ROWS = 2000
#: A fuller cell is searched in parts of about this size.
PART_ROWS = 50_000
#: Queries compared with all vectors to learn how near neighbours are.
SAMPLE_QUERIES = 64
CELL_WIDTH = 1.5
SEED = 7

_VECTOR = "vec_id long, vector array<double>"
_BLOCK = 2_000_000
#: Finds a task holds before it keeps only each query's best, and passes them on if they are still many.
_HELD = 500_000


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and ``vector`` of rows with a finite, non-zero vector of the usual length."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    )
    usual = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.where(F.size("vector") == (usual or 0))


def _best(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, id and inner product of each query's ``k`` best points and of all that tie with the last."""
    rough = queries @ points.T
    if len(ids) > k:
        last = -np.partition(-rough, k - 1, axis=1)[:, k - 1]
        who, what = np.nonzero(rough >= (last - 1e-9 * (1 + np.abs(last)))[:, None])
    else:
        who, what = (x.ravel() for x in np.indices(rough.shape))
    # Summed row by row, so that equal vectors get equal scores.
    return who, ids[what], (queries[who] * points[what]).sum(1)


def _leading(rows: list[pd.DataFrame], k: int) -> pd.DataFrame:
    """The ``k`` best different finds of each query."""
    every = pd.concat(rows).drop_duplicates(["group_id", "vec_id"])
    every = every.sort_values(["group_id", "score", "vec_id"], ascending=[True, False, True])
    return every[every.groupby("group_id").cumcount() < k]


class Hashing:
    """Random projections of all tables, and how near a query's neighbours are (as a cosine)."""

    def __init__(self, dims: int, projections: int, longest: float, cosine: float):
        rng = np.random.default_rng(SEED)
        self.lines = rng.standard_normal((TABLES, dims + 1, projections))
        self.shift = rng.uniform(-0.5, 0.5, (TABLES, 1, projections))
        self.longest, self.cosine = longest, min(max(cosine, 0.0), 0.999)
        self.power = 3 ** np.arange(projections, dtype=np.int64)

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The cell of every point in every table: each projection is low, middle or high."""
        unit = points / self.longest
        unit = np.hstack([unit, np.sqrt(np.maximum(0, 1 - (unit**2).sum(1, keepdims=True)))])
        third = np.floor((unit @ self.lines + self.shift) / CELL_WIDTH + 0.5)
        return ((np.clip(third, -1, 1) + 1).astype(np.int64) * self.power).sum(2)

    def visits(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """For each table the cells to visit, most promising first."""
        enough = 1 - (1 - RECALL) ** (1 / TABLES)
        spread = math.sqrt(2 * (1 - self.cosine**2))
        unit = np.append(query / np.linalg.norm(query), 0.0)
        for lines, shift in zip(self.lines, self.shift):
            at = self.cosine * (unit @ lines) + shift[0]
            chance, cell = np.ones(1), np.zeros(1, np.int64)
            for i, (middle, power) in enumerate(zip(at, self.power)):
                low = (1 + math.erf((-CELL_WIDTH / 2 - middle) / spread)) / 2
                high = (1 - math.erf((CELL_WIDTH / 2 - middle) / spread)) / 2
                chance = np.outer(chance, [low, 1 - low - high, high]).ravel()
                cell = np.add.outer(cell, np.arange(3) * power).ravel()
                order = np.argsort(-chance, kind="stable")
                # Partial cells that add less than the share still to be lost are not followed.
                lost = 1 - (1 - enough) * (i + 1) / len(self.power)
                order = order[: int(np.searchsorted(chance[order].cumsum(), lost)) + 1]
                chance, cell = chance[order], cell[order]
            yield cell


def _furthest_wanted(points: DataFrame, queries: DataFrame, k: int, longest: float) -> float:
    """A low estimate of the cosine between a query and its k-th neighbour, from a few exact searches."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES).toPandas()
    wanted = np.stack(sample.vector)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                who, ids, score = _best(wanted, np.stack(batch.vector), batch.vec_id.to_numpy(), k)
                yield pd.DataFrame({"who": who, "vec_id": ids, "score": score})

    turn = F.row_number().over(Window.partitionBy("who").orderBy(F.desc("score"), "vec_id"))
    best = points.mapInPandas(compared, "who long, vec_id long, score double").withColumn("turn", turn).where(F.col("turn") <= k)
    last = best.groupBy("who").agg(F.min("score").alias("score")).toPandas()
    cosine = last.score.to_numpy() / np.linalg.norm(wanted[last.who], axis=1) / longest
    return float(np.percentile(cosine, 10))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` vectors with the largest inner product found per query.

    Both tables have vec_id and embedding.  A query never finds its own vec_id; ties go
    to the smaller vec_id.  Rows whose vector is null, zero, of an unusual length or not
    finite take no part.  With fewer candidates than ``k`` all are returned.
    """
    spark = prepare(vectors.sparkSession)
    every = stored(usable(vectors).dropDuplicates(["vec_id"]), "vectors")
    asked = every.join(queries.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    # Of equal vectors only the first k + 1 can be in a result, and equal queries are searched once.
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = stored(every.withColumn("turn", turn).where(F.col("turn") <= k + 1).drop("turn"), "distinct-vectors")
    groups = stored(asked.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector"), "query-vectors")
    shape = points.agg(F.count("*"), F.max(F.size("vector")), F.max(F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + x * x))"))).first()
    if groups.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    projections = max(1, round(math.log(max(1, shape[0] / CELL_ROWS), 3)))
    hashing = spark.sparkContext.broadcast(Hashing(shape[1], projections, shape[2], _furthest_wanted(points, groups, k, shape[2])))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                for table, cell in enumerate(hashing.value.cells(np.stack(batch.vector))):
                    yield batch.assign(table=table, cell=cell)

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                for table, cells in enumerate(hashing.value.visits(row.vector)):
                    yield pd.DataFrame({"vec_id": row.vec_id, "vector": [row.vector] * len(cells), "table": table, "cell": cells})

    where = f"{_VECTOR}, table int, cell long"
    index = points.mapInPandas(placed, where)
    sizes = index.groupBy("table", "cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    split = index.join(sizes, ["table", "cell"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    visits = groups.mapInPandas(sent, where).join(sizes, ["table", "cell"]).withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    columns = [F.xxhash64("table", "cell", "part").alias("place"), "vec_id", "vector"]

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, ids, found = None, np.zeros(0, np.int64), []
        best: list[pd.DataFrame] = []
        for batch in batches:
            for (now, asks), rows in batch.groupby(["place", "asks"], sort=False):
                matrix, own = np.stack(rows.vector), rows.vec_id.to_numpy()
                if now != place:
                    place, ids, found = now, np.zeros(0, np.int64), []
                if not asks:
                    found.append(matrix)
                    ids = np.concatenate([ids, own])
                elif found:
                    found = [np.concatenate(found)]
                    step = max(1, _BLOCK // len(ids))
                    for i in range(0, len(own), step):
                        who, what, score = _best(matrix[i : i + step], found[0], ids, k + 1)
                        best.append(pd.DataFrame({"group_id": own[i : i + step][who], "vec_id": what, "score": score}))
            if sum(map(len, best)) > _HELD:
                best = [_leading(best, k + 1)]
                if len(best[0]) > _HELD // 2:
                    yield best.pop()
        if best:
            yield _leading(best, k + 1)

    by_score = [F.desc("score"), F.col("vec_id")]

    def found_in(cells: DataFrame, visits: DataFrame) -> DataFrame:
        both = cells.select(*columns, F.lit(0).alias("asks")).union(visits.select(*columns, F.lit(1).alias("asks")))
        met = both.repartition("place").sortWithinPartitions("place", "asks").mapInPandas(searched, "group_id long, vec_id long, score double")
        return met.distinct().withColumn("turn", F.row_number().over(Window.partitionBy("group_id").orderBy(*by_score))).where(F.col("turn") <= k + 1)

    top = stored(found_in(split, visits), "found")
    # Queries that met too few vectors visit every cell of one table.
    enough = top.groupBy("group_id").count().where(F.col("count") >= min(k + 1, shape[0]))
    short = groups.join(enough, groups["vec_id"] == enough["group_id"], "left_anti")
    if not short.isEmpty():
        every_cell = short.crossJoin(sizes.where("table = 0")).withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
        whole = found_in(split.where("table = 0"), every_cell)
        top = top.join(short.select(F.col("vec_id").alias("group_id")), "group_id", "left_anti").unionByName(whole)
    named = groups.select(F.col("vec_id").alias("group_id"), "vector")
    members = asked.select(F.col("vec_id").alias("query_id"), "vector").join(named, "vector").select("query_id", "group_id")
    ranked = members.join(top, "group_id").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*by_score))
    return ranked.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
