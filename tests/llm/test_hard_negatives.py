"""Hard negatives against a search through all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import hard_negatives
from tests.llm import plain

SCHEMA = "vec_id long, embedding array<float>, label int, point string, shard int"


def row(vec_id, embedding, label):
    # The last two columns carry names that the operator uses itself.
    return vec_id, embedding, label, "p", 1


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    return {i: (i % 4, [round(x + rng.gauss(0, 0.4), 2) for x in centres[i % 3]]) for i in range(300)} | {
        # Many equal vectors, one of them an anchor's, and an anchor without direction.
        **{i: (1, [0.5, 0.5, 0.0, -0.5, 0.0, 0.25]) for i in range(300, 360)},
        **{i: (2, [0.5, 0.5, 0.0, -0.5, 0.0, 0.25]) for i in range(360, 380)},
        400: (0, [0.0] * 6),
    }


def found(spark, rows, anchors, **options):
    table = spark.createDataFrame(rows, SCHEMA)
    return [tuple(r) for r in hard_negatives.mine(table, table.where(F.col("vec_id").isin(anchors)), **options).collect()]


def whole(rows):
    return {i: (label, [int(x) for x in np.floor(np.array(v, np.float32).astype(float) * 256)]) for i, (label, v) in rows.items()}


def test_equals_all_pairs(spark, rows, monkeypatch):
    anchors = [0, 7, 50, 111, 299, 300, 350, 359, 379, 400]
    table = [row(i, v, label) for i, (label, v) in rows.items()]
    unusable = [
        row(500, None, 1), row(501, [1.0] * 6, None), row(502, [1.0, None] * 3, 1), row(503, [float("nan")] * 6, 1),
        row(504, [float("inf")] * 6, 1), row(505, [9.0], 1), row(None, [9.0] * 6, 1), row(506, [1e9] * 6, 1), row(507, [], 1),
    ]
    want = plain.hard_negatives(whole(rows), anchors)
    got = found(spark, table + unusable + table[:40], [*anchors, 500, 503])
    assert len(got) == len(set(got)) and set(got) == want
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 3)
    assert set(found(spark, table, anchors)) == want


def test_few_rows(spark, rows):
    assert found(spark, [], [1]) == []
    assert found(spark, [row(1, [1.0, 0.0], 1)], [1]) == []
    few = {1: (1, [1.0, 0.0]), 2: (1, [0.5, 0.5]), 3: (2, [0.5, 0.1]), 4: (2, [0.4, 0.0]), 5: (2, [0.1, 0.0])}
    assert set(found(spark, [row(i, v, label) for i, (label, v) in few.items()], [1])) == {(1, 2, 1, 3, 32768, 32768)}


def test_stops_before_reading_all(rows):
    """One candidate far ahead ends the search after the first step."""
    rng = np.random.default_rng(0)
    points = rng.integers(-5, 6, (5000, 3))
    points[17] = 1000
    lists = hard_negatives.Lists(np.arange(5000), np.zeros(5000, int), points)
    met, scores = lists.search(np.array([1, 2, 3]), lambda rows, scores: scores.max())
    assert len(met) < 500 and scores.max() == 6000
