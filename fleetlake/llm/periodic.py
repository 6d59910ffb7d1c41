"""Stretches of a text that repeat the same words over and over.

A text is a row of word numbers, and a run a stretch that repeats with a period.  Periods
are searched scale by scale, each twice the one before.  At scale ``b`` texts are cut into
blocks of ``b`` words, and a convolution in whole numbers gives the sum of squared
differences between each block and the words that follow it at every distance from ``b``
to ``2b - 1``.  Where two neighbouring blocks both come to zero at one distance, a run
with that period may lie; comparing words before and behind the blocks gives its ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.scratch import prepare

#: A run has at least so many words, and repeats its period at least so often.
SHORTEST, TIMES = 6, 4
#: Texts are searched together up to about so many words, and transformed at most so many at a time.
WORDS, SLICE = 400_000, 1 << 16

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_RUN = "struct<start:bigint,length:bigint,period:bigint>"

#: A prime with roots of unity for every power of two up to 2**23, and a generator of its numbers.
PRIME, GENERATOR = 998_244_353, 3


@cache
def _roots(size: int, sign: int) -> np.ndarray:
    """Powers 0 to size / 2 - 1 of a root of unity of order ``size``, or of its inverse, as a column."""
    root, out = pow(GENERATOR, sign * (PRIME - 1) // size, PRIME), np.ones(1, np.int64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * pow(root, len(out), PRIME) % PRIME])
    return out[:, None]


def _transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every column; frequencies come out in bit-reversed order."""
    size, columns = x.shape
    half = size // 2
    while half:
        x = x.reshape(-1, 2, half, columns)
        a, b = x[:, 0], x[:, 1]
        x = np.stack([a + b, (a - b + PRIME) * _roots(2 * half, 1)], axis=1) % PRIME
        half //= 2
    return x.reshape(size, columns)


def _inverse(x: np.ndarray) -> np.ndarray:
    """Undoes ``_transform``."""
    size, columns = x.shape
    half = 1
    while half < size:
        x = x.reshape(-1, 2, half, columns)
        a, b = x[:, 0], x[:, 1] * _roots(2 * half, -1) % PRIME
        x = np.stack([a + b, a - b], axis=1) % PRIME
        half *= 2
    return x.reshape(size, columns) * pow(size, -1, PRIME) % PRIME


@cache
def _opposite(size: int) -> np.ndarray:
    """Where the negative of each frequency stands in bit-reversed order."""
    order = np.zeros(1, np.int64)
    while len(order) < size:
        order = np.concatenate([2 * order, 2 * order + 1])
    place = np.argsort(order)
    return place[-order % size]


def _matches(words: np.ndarray, b: int, first: int, last: int) -> np.ndarray:
    """For blocks ``first`` to ``last - 1`` and distances b to 2b - 1: is the squared difference zero?

    Zero is meant modulo the prime, so a match still has to be confirmed.
    """
    part = words[first * b : (last + 2) * b]
    blocks = np.zeros((2 * b, last - first + 2), np.int64)
    blocks[:b] = part.reshape(-1, b).T
    found = _transform(blocks)
    # The words behind a block are the next two blocks; the second is shifted by half the size.
    sign = np.repeat([1, -1], b)[:, None]
    behind = (found[:, 1:-1] + found[:, 2:] * sign) % PRIME
    product = _inverse(found[_opposite(2 * b), :-2] * behind % PRIME)[:b]
    squares = np.concatenate([[0], np.cumsum(part * part % PRIME)])
    start = np.arange(last - first) * b
    own = squares[start + b] - squares[start]
    away = start + b + np.arange(b)[:, None]
    return (own + squares[away + b] - squares[away] - 2 * product) % PRIME == 0


def _extended(words: np.ndarray, low: int, high: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``low`` to ``high`` in which words ``period`` apart are equal."""

    def equal(start: int, step: int) -> int:
        """How many words from ``start`` on, going by ``step``, equal the one ``period`` further on."""
        n, width = 0, 64
        while True:
            at = start + step * np.arange(n, n + width)
            at = at[(at >= 0) & (at < len(words) - period)]
            other = np.flatnonzero(words[at] != words[at + period])
            if len(other) or len(at) < width:
                return n + (int(other[0]) if len(other) else len(at))
            n, width = n + width, 2 * width

    return low - equal(low - 1, -1), high + equal(high - period, 1)


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` holds texts of the given sizes, longest first, each followed by a number
    that occurs nowhere else, so that no run leaves its text.
    """
    runs, b = np.zeros((0, 3), np.int64), 1
    while len(sizes) and TIMES * b <= sizes[0]:
        # Only texts that can hold a run of this scale are searched.
        n = int((sizes[sizes >= TIMES * b] + 1).sum())
        count = -(-n // b)
        # Padding repeats nothing.
        padded = np.concatenate([words[:n], words.max() + 1 + np.arange((count + 2) * b - n)])
        # How far a run that starts at a word or before it goes on.
        reach = np.zeros(len(words) + 1, np.int64)
        np.maximum.at(reach, runs[:, 0], runs[:, 0] + runs[:, 1])
        reach = np.maximum.accumulate(reach)
        step, seeds = max(1, SLICE // b), []
        for first in range(0, count, step):
            zero = _matches(padded, b, first, min(first + step + 1, count))
            distance, block = np.nonzero(zero[:, :-1] & zero[:, 1:])
            seeds.append(np.stack([distance + b, block + first], axis=1))
        seeds = np.concatenate(seeds)
        low, high = seeds[:, 1] * b, (seeds[:, 1] + 2) * b + seeds[:, 0]
        # Inside a run with a shorter period there is no run with a longer one.
        seeds = seeds[(high <= n) & (reach[low] < high)]
        seeds = seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))]
        found, end, period = [], 0, 0
        for d, block in seeds.tolist():
            low, high = block * b, (block + 2) * b + d
            if d == period and high <= end:
                continue
            if not np.array_equal(padded[low : high - d], padded[low + d : high]):
                continue
            start, end = _extended(words, low, high, d)
            period = d
            if end - start >= max(SHORTEST, TIMES * d):
                found.append((start, end - start, d))
        runs = np.concatenate([runs, np.array(found, np.int64).reshape(-1, 3)])
        b *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _together(texts: list[list[str]]) -> list[np.ndarray]:
    """The runs of each of several texts."""
    numbers: dict[str, int] = {}
    parts = [np.array([numbers.setdefault(w, len(numbers)) for w in text], np.int64) for text in texts]
    sizes = np.array([len(p) for p in parts])
    order = np.argsort(-sizes, kind="stable")
    ends = len(numbers) + np.arange(len(parts))
    runs = find_runs(np.concatenate([x for i in order for x in (parts[i], ends[i : i + 1])]), sizes[order])
    starts = np.cumsum([0, *(sizes[order] + 1)])
    cuts = np.searchsorted(runs[:, 0], starts)
    out = [runs[:0]] * len(parts)
    for i, start, a, z in zip(order, starts, cuts, cuts[1:]):
        out[i] = runs[a:z] - [start, 0, 0]
    return out


def _collapsed(words: list[str], runs: np.ndarray) -> str:
    """The text without what each run repeats."""
    if not len(runs):
        return " ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return " ".join(w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and ``collapsed`` for each row of ``docs``.

    Words are stretches without white space.  A run is a stretch of at least 6 words that
    repeats its smallest period at least 4 times, and that no neighbouring word continues;
    ``runs`` lists start, length and period, by start and then period.  ``collapsed`` is the
    text with only the first period of each run left, its words joined by single spaces.

    A null or blank text has no words.  Repeated rows each give a row; rows without a
    doc_id are left out, other columns are ignored.
    """
    prepare(docs.sparkSession)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [WORD.findall(text or "") for text in batch.text]
            first = 0
            while first < len(texts):
                last, n = first, 0
                while last < len(texts) and (n < WORDS or last == first):
                    n += len(texts[last])
                    last += 1
                runs = _together(texts[first:last])
                yield pd.DataFrame({
                    "doc_id": batch.doc_id.iloc[first:last],
                    "runs": [[{"start": s, "length": n, "period": p} for s, n, p in r.tolist()] for r in runs],
                    "collapsed": [_collapsed(t, r) for t, r in zip(texts[first:last], runs)],
                })
                first = last

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInPandas(searched, f"doc_id long, runs array<{_RUN}>, collapsed string")
