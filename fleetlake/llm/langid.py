"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed byte trigrams of its lower-cased
letters, normalised to length one.  Each language is described by a few
centroids found by spherical k-means, so that one language may have several
styles.  A text gets the language of the centroid with the largest cosine, and it
is marked as rejected when even that centroid is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.scratch import prepare

UNKNOWN = "und"
#: Hashed trigram dimensions, a power of two.
DIMS = 16384
#: Labelled texts used for fitting, over all languages together.
SAMPLE_ROWS = 6000
#: So many languages, the most common ones, are thinned out before their rows are ranked.
COMMON_LANGUAGES = 1000
#: At most so many of them of one language.
LANGUAGE_ROWS = 1000
CENTROIDS = 4
#: Cosine distance to the nearest centroid beyond which a text is rejected.  Short texts
#: of a known language stay under it; other scripts share next to no trigrams and do not.
MAX_DISTANCE = 0.95

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[[i for i in range(128) if not chr(i).isalpha()]] = 32


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Hashed trigrams of a text and their counts; None for a text without letters."""
    if text is None or not any(map(str.isalpha, text)):
        return None
    raw = _FOLD[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)]
    space = raw == 32
    raw = raw[~(space & np.roll(space, 1)) | (np.arange(len(raw)) == 0)].astype(np.uint32)
    if len(raw) < 3:
        return None
    code = raw[:-2] * np.uint32(65536) + raw[1:-1] * np.uint32(256) + raw[2:]
    slot = (code * np.uint32(2654435761)) >> np.uint32(32 - DIMS.bit_length() + 1)
    counts = np.bincount(slot, minlength=DIMS)
    used = np.flatnonzero(counts)
    return used, counts[used]


def _weights(used: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    w = (1 + np.log(counts)) * idf[used]
    return (w / np.linalg.norm(w)).astype(np.float32)


@dataclass
class LanguageModel:
    """Trigram weights, centroids (one column each) and the language of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether the text is rejected."""
        found = trigram_counts(text)
        if found is None or not self.languages:
            return UNKNOWN, 0.0, True
        cosine = _weights(*found, self.idf) @ self.centroids[found[0]]
        best = int(cosine.argmax())
        return self.languages[best], float(min(max(cosine[best], 0.0), 1.0)), bool(1 - cosine[best] > MAX_DISTANCE)


def _cluster(x: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """Spherical k-means; starts from texts that are far from each other."""
    picked = [0]
    nearest = x @ x[0]
    while len(picked) < min(k, len(x)):
        picked.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, x @ x[picked[-1]])
    centres = x[picked]
    for _ in range(steps):
        own = (x @ centres.T).argmax(1)
        sums = np.stack([x[own == j].sum(0) if (own == j).any() else centres[j] for j in range(len(centres))])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def fit(rows: pd.DataFrame) -> LanguageModel:
    """Fit from rows of language, used slots and counts (int32 bytes)."""
    rows = rows.sort_values(["lang", "doc_id"], kind="stable")
    parts = [(np.frombuffer(u, np.int32), np.frombuffer(c, np.int32)) for u, c in zip(rows.slots, rows.counts)]
    df = np.zeros(DIMS)
    for used, _ in parts:
        df[used] += 1
    idf = np.log((1 + len(parts)) / (1 + df)) + 1
    centroids, languages = [], []
    names = rows.lang.to_numpy()
    for lang in sorted(set(names)):
        own = [parts[i] for i in np.flatnonzero(names == lang)]
        x = np.zeros((len(own), DIMS), np.float32)
        for i, (used, counts) in enumerate(own):
            x[i, used] = _weights(used, counts, idf)
        centres = _cluster(x, CENTROIDS)
        centroids.append(centres)
        languages += [lang] * len(centres)
    stacked = np.concatenate(centroids).T if centroids else np.zeros((DIMS, 0))
    return LanguageModel(idf, np.ascontiguousarray(stacked, np.float32), languages)


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model from labelled rows (doc_id, text, lang).

    At most ``sample_rows`` texts, and ``LANGUAGE_ROWS`` of each language, are used, shared
    evenly between the languages and chosen by a hash of their id.  Rows with a null language, a null text or no
    letters teach nothing.
    """
    prepare(docs.sparkSession)
    labelled = docs.select("doc_id", "lang").where("lang is not null and doc_id is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    most = max(1, min(LANGUAGE_ROWS, sample_rows // max(1, sizes.count())))
    # Of common languages three times as many rows as wanted, those with the smallest hashes,
    # go on to be ranked, so a language's task stays small however common it is.
    common = F.broadcast(sizes.orderBy(F.desc("size"), "lang").limit(COMMON_LANGUAGES))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = (
        labelled.join(common, "lang", "left")
        .withColumn("draw", draw)
        .where(F.col("size").isNull() | (F.col("draw") * F.col("size") < 3 * most))
        .withColumn("turn", F.row_number().over(order))
        .where(F.col("turn") <= most)
        .select("doc_id")
        .distinct()
    )

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, lang, trigram_counts(t)) for i, lang, t in zip(batch.doc_id, batch.lang, batch.text)]
            yield pd.DataFrame(
                [(i, lang, f[0].astype(np.int32).tobytes(), f[1].astype(np.int32).tobytes()) for i, lang, f in rows if f],
                columns=["doc_id", "lang", "slots", "counts"],
            )

    # The chosen ids are at most sample_rows, so they are small enough to broadcast.
    texts = docs.select("doc_id", "lang", "text").where("lang is not null").join(F.broadcast(chosen), "doc_id", "left_semi")
    rows = texts.mapInPandas(counted, "doc_id long, lang string, slots binary, counts binary")
    return fit(rows.toPandas())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (cosine, 0 to 1) and rejected for every row of ``docs``.

    A null text or one without letters gives ``und``, score 0 and rejected; so does
    every text when the model saw no labelled row.  Other columns are ignored.
    """
    spark = prepare(docs.sparkSession)
    shared = spark.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([shared.value.predict(t) for t in batch.text], columns=["lang_pred", "score", "rejected"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        predicted, "doc_id long, lang_pred string, score double, rejected boolean"
    )
