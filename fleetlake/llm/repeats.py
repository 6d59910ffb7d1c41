"""Removal of long byte strings that occur earlier in the corpus.

Equal strings must meet in one task without sending every suffix there.  All windows
of the wanted length are grouped by the smallest 16-gram hash in them, which depends
on their bytes alone; neighbouring windows mostly share it and travel as one segment.
Segments that equal an earlier one are removed whole.  Where different segments share
their 16-gram, suffixes are sorted by bucket-pointer refinement: buckets of 8-grams are
split by the bucket of the suffix as far on as the depth reached so far, and each round
uses the buckets of the round before, until they hold equal windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.scratch import prepare, stored

LENGTH = 100
#: Longer texts are looked at in overlapping parts of this many bytes.
PART_BYTES = 1 << 17
#: Segments handled together; a group with more goes on window by window.
GROUP_ROWS = 100_000
#: Bytes sorted together.
SORT_BYTES = 4_000_000

_GRAM = 16
_PLACE = np.uint64((1 << 20) - 1)
REMOVED, SHARED, CROWDED = 0, 1, 2
_SEGMENT = "anchor long, digest long, doc_id long, start long, windows int, kind int"


def _segments(data: bytes, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, numbers of windows and anchor hashes of the segments in joined parts of texts."""
    gram = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9), (8, 0xD6E8FEB86659FD93)):
        gram = gram[:-step] * np.uint64(factor) + gram[step:]
    gram = (gram ^ (gram >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    gram ^= gram >> np.uint64(29)
    least = (gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64)
    span, width = 1, length - _GRAM + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    place = (least & _PLACE).astype(np.int64)
    whole = owner[: len(place)] == owner[length - 1 :]
    fresh = np.ones(len(place), bool)
    fresh[1:] = (place[1:] != place[:-1]) | (owner[1 : len(place)] != owner[: len(place) - 1])
    starts = np.flatnonzero(fresh & whole)
    windows = np.bincount(np.cumsum(fresh & whole)[whole] - 1, minlength=len(starts))
    return starts, windows, gram[place[starts]].view(np.int64)


def _repeated(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by all keys, and which rows in it repeat an earlier place with the same content.

    The last two keys are the place, a document and a position in it; the others stand for
    the content.  Copies of the first place, as repeated rows have them, repeat nothing.
    """
    order = np.lexsort(keys[::-1])
    same = np.ones(len(order), bool)
    same[:1] = False
    for key in keys[:-2]:
        same[1:] &= key[order][1:] == key[order][:-1]
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    elsewhere = np.zeros(len(order), bool)
    for key in keys[-2:]:
        elsewhere |= key[order] != key[order][first]
    return order, same & elsewhere


def _spread(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Keys that deal out rows whose content is settled, so that a very common passage doesn't fill one task."""
    return (doc_id.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ start.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)).view(np.int64)


def _cut(length: int):
    """Segments of every text; those that repeat an earlier one of the same batch are marked as removed."""

    def parts(batch: pd.DataFrame) -> Iterator[tuple[int, int, bytes]]:
        for doc_id, text in zip(batch.doc_id, batch.text):
            data = (text or "").encode("utf-8", "replace")
            for a in range(0, len(data) - length + 1, PART_BYTES):
                yield doc_id, a, data[a : a + PART_BYTES + length - 1]

    def made(group: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        data = b"".join(p for _, _, p in group)
        sizes = np.array([len(p) for _, _, p in group])
        owner = np.repeat(np.arange(len(group)), sizes)
        starts, windows, anchor = _segments(data, owner, length)
        digest = xxhash.xxh3_64_intdigest
        ends = (starts + windows + length - 1).tolist()
        mark = np.array([digest(data[a:b]) for a, b in zip(starts.tolist(), ends)], np.uint64).view(np.int64)
        own = owner[starts]
        offset = np.array([a for _, a, _ in group]) - (np.cumsum(sizes) - sizes)
        doc = np.array([d for d, _, _ in group], np.int64)
        return pd.DataFrame({"anchor": anchor, "digest": mark, "doc_id": doc[own], "start": starts + offset[own], "windows": windows.astype(np.int32)})

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, group, size = [], [], 0
            for part in parts(batch):
                group.append(part)
                size += len(part[2])
                if size >= PART_BYTES:
                    found.append(made(group))
                    group, size = [], 0
            if group:
                found.append(made(group))
            if found:
                rows = pd.concat(found, ignore_index=True)
                order, same = _repeated(*(rows[c].to_numpy() for c in ("anchor", "digest", "doc_id", "start")))
                rows = rows.iloc[order].assign(kind=np.where(same, REMOVED, SHARED).astype(np.int32))
                yield rows.assign(anchor=np.where(same, _spread(rows.doc_id.to_numpy(), rows.start.to_numpy()), rows.anchor))

    return segments


def _sift(most: int):
    """From segments sorted by anchor: repeats, and different segments that share an anchor."""

    def judged(rows: pd.DataFrame) -> pd.DataFrame:
        gone, rows = rows[rows.kind == REMOVED], rows[rows.kind != REMOVED]
        order, same = _repeated(*(rows[c].to_numpy() for c in ("anchor", "digest", "doc_id", "start")))
        rows = rows.iloc[order]
        first = rows[~same]
        _, group, size = np.unique(first.anchor.to_numpy(), return_inverse=True, return_counts=True)
        return pd.concat([gone, rows[same].assign(kind=np.int32(REMOVED)), first[size[group] > 1]])

    def crowded(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.assign(kind=np.where(rows.kind == REMOVED, REMOVED, CROWDED).astype(np.int32))

    def sifted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        full = None  # the anchor that has had too many segments to hold
        for batch in batches:
            if full is not None:
                more = (batch.anchor == full).to_numpy()
                yield crowded(batch[more])
                batch = batch[~more]
                full = full if more.all() else None
            held.append(batch)
            if sum(map(len, held)) >= most:
                rows = pd.concat(held, ignore_index=True)
                last = (rows.anchor == rows.anchor.iloc[-1]).to_numpy()
                held = [rows[last]]
                if last.sum() >= most // 2:
                    full, held = rows.anchor.iloc[-1], []
                    yield crowded(rows[last])
                if not last.all():
                    yield judged(rows[~last])
        if sum(map(len, held)):
            yield judged(pd.concat(held, ignore_index=True))

    return sifted


def _texts(length: int):
    """The bytes of shared segments; segments of crowded anchors become single windows keyed by their bytes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, seen = [], {}
            for doc_id, text, segments in sorted(zip(batch.doc_id, batch.text, batch.segments), key=lambda r: r[0]):
                data = text.encode("utf-8", "replace")
                for s in sorted(segments, key=lambda s: s["start"]):
                    a, n = s["start"], s["windows"]
                    if s["kind"] == SHARED:
                        rows.append((s["anchor"], doc_id, a, n, data[a : a + n + length - 1]))
                        continue
                    for i in range(a, a + n):
                        window = data[i : i + length]
                        known = seen.setdefault(window, (doc_id, i)) != (doc_id, i)
                        rows.append((xxhash.xxh3_64_intdigest(window) >> 1, doc_id, i, 1, None if known else window))
            out = pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "windows", "data"])
            settled = _spread(out.doc_id.to_numpy(np.int64), out.start.to_numpy(np.int64))
            yield out.assign(anchor=np.where(out.data.isna(), settled, out.anchor.to_numpy(np.int64)))

    return cut


def equal_windows(data: bytes, at: np.ndarray, length: int) -> np.ndarray:
    """A number for each position in ``at``, equal exactly where the next ``length`` bytes are equal."""
    raw = np.frombuffer(data + bytes(length), np.uint8).astype(np.uint64)
    gram = np.zeros(len(data), np.uint64)
    for i in range(8):
        gram = (gram << np.uint64(8)) | raw[i : i + len(data)]
    _, bucket, size = np.unique(gram, return_inverse=True, return_counts=True)
    bucket = np.append(bucket.astype(np.int64), np.zeros(length, np.int64))
    live, depth = np.flatnonzero(size[bucket[: len(data)]] > 1), 8
    top = len(size)
    while depth < length and len(live):
        step = min(depth, length - depth)
        pair = bucket[live] * np.int64(1 << 31) + bucket[live + step]
        _, finer, size = np.unique(pair, return_inverse=True, return_counts=True)
        # Buckets of the last round stay comparable: refined ones are renumbered above them.
        bucket[live] = top + finer
        top += len(size)
        live, depth = live[size[finer] > 1], depth + step
        if top > 1 << 30:
            _, bucket = np.unique(bucket, return_inverse=True)
            top = int(bucket.max()) + 1
    return bucket[at]


def _refine(length: int):
    """Spans of windows that equal an earlier window of the same anchor."""

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        size = rows.windows.to_numpy() + length - 1
        n = rows.windows.to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(rows)), n)
        step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        same = equal_windows(b"".join(rows.data), (np.cumsum(size) - size)[row] + step, length)
        doc, start = rows.doc_id.to_numpy()[row], rows.start.to_numpy()[row] + step
        order, again = _repeated(same, doc, start)
        found = np.sort(order[again])
        doc, start, row = doc[found], start[found], row[found]
        new = np.ones(len(found), bool)
        new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
        last = np.append(new[1:], True)[: len(found)]
        return pd.DataFrame({"doc_id": doc[new], "start": start[new], "stop": start[last] + length})

    def refined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            known = batch[batch.data.isna()]
            yield pd.DataFrame({"doc_id": known.doc_id, "start": known.start, "stop": known.start + length})
            held.append(batch[batch.data.notna()])
            if sum(int(b.windows.sum()) + length * len(b) for b in held) >= SORT_BYTES:
                rows = pd.concat(held, ignore_index=True)
                last = rows.anchor == rows.anchor.iloc[-1]
                held = [rows[last]]
                if not last.all():
                    yield spans(rows[~last])
        if sum(map(len, held)):
            yield spans(pd.concat(held, ignore_index=True))

    return refined


def repeated_spans(docs: DataFrame, length: int = LENGTH, group_rows: int = GROUP_ROWS) -> DataFrame:
    """doc_id and ``spans`` (start, stop in UTF-8 bytes) covered by strings that also start earlier.

    A string of ``length`` bytes counts if the same bytes start in a document with a
    smaller doc_id, or earlier in the same one, overlaps included.  Spans may overlap
    and are not sorted.  Documents without any have no row.  Rows that repeat a doc_id and
    its text count as one document.
    """
    prepare(docs.sparkSession)
    named = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    cut = named.mapInPandas(_cut(length), _SEGMENT)
    found = stored(cut.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_sift(group_rows), _SEGMENT), "segments")
    whole = found.where(F.col("kind") == REMOVED).select("doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop"))
    shared = found.where(F.col("kind") != REMOVED).groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "start", "windows", "kind")).alias("segments"))
    texts = named.join(shared, "doc_id").mapInPandas(_texts(length), "anchor long, doc_id long, start long, windows int, data binary")
    partly = texts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_refine(length), "doc_id long, start long, stop long")
    return whole.union(partly).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, the bytes that are left (``kept``) and the removed runs (``removed``: start, stop) of each text.

    A null text counts as empty.  Rows without a doc_id are left out; a doc_id stands
    for one text, and each row that repeats it gets the same result.  What is left may end
    or start within a character.
    """
    spans = repeated_spans(docs, length)
    named = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.doc_id, batch.text, batch.spans):
                data = text.encode("utf-8", "replace")
                runs: list[list[int]] = []
                for a, b in sorted((s["start"], s["stop"]) for s in spans) if spans is not None else ():
                    if runs and a <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], b)
                    else:
                        runs.append([a, b])
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, kept, [{"start": a, "stop": b} for a, b in runs]))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "removed"])

    return named.join(spans, "doc_id", "left").mapInPandas(cut, "doc_id long, kept binary, removed array<struct<start:long,stop:long>>")
