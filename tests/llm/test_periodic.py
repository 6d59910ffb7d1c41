"""Runs of repeated words against a search through all periods."""

import random

import numpy as np

from fleetlake.llm import periodic
from tests.llm import plain

SCHEMA = "doc_id long, text string, runs int, collapsed int"


def made_up_words(rng, n):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 40]))) for _ in range(n)]
    if n and rng.random() < 0.7:
        first, period = rng.randrange(n), rng.randint(1, max(1, n // 4))
        words = [words[i] if i < first else words[first + (i - first) % period] for i in range(n)]
    return words


def without_repeats(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_equals_all_periods(spark):
    rng = random.Random(2)
    texts = {i: made_up_words(rng, rng.choice([0, 1, 5, 6, 7, 30, 90, 250])) for i in range(300)}
    texts |= {300: ["a"] * 5000, 301: (["a"] * 20 + ["b"]) * 9, 302: "x y x y x y x y z z z z z z".split(), 303: "é".split() * 6}
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(w), 1, 1) for i, w in texts.items()]
    rows += [(400, None, 1, 1), (401, " \n ", 1, 1), (None, "a a a a a a", 1, 1), rows[300]]
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.repeated_runs(spark.createDataFrame(rows, SCHEMA)).collect()]
    want = []
    for i, words in [*texts.items(), (400, []), (401, []), (300, texts[300])]:
        runs = plain.periodic_runs(words) if i != 300 else [(0, 5000, 1)]
        want.append((i, runs, without_repeats(words, runs)))
    assert sorted(got) == sorted(want)
    assert not periodic.repeated_runs(spark.createDataFrame([], SCHEMA)).collect()


def test_convolution_finds_equal_blocks():
    rng = np.random.default_rng(1)
    for b in (1, 2, 8, 32):
        words = rng.integers(0, 2, 40 * b) if b > 1 else rng.integers(0, 9, 40)
        words[3 * b : 5 * b] = words[5 * b - 1 : 7 * b - 1] if b > 1 else words[3]
        zero = periodic._matches(words, b, 2, 30)
        for block in range(2, 30):
            own = words[block * b : (block + 1) * b]
            assert [np.array_equal(own, words[block * b + d : (block + 1) * b + d]) for d in range(b, 2 * b)] == zero[:, block - 2].tolist()
