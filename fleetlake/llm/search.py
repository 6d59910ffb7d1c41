"""Exact top-k search by BM25 over an inverted index cut into shards.

A shard keeps the largest weight that each frequent term has in each block of documents.
A query adds up its rare terms from their short posting lists, which gives k documents a
least score; with the block maxima of its frequent terms it also bounds the score of every
document in a block.  Blocks bounded below the k-th least score are skipped, and the others
are scored for many queries at once.  Queries travel in packs that list each distinct term
once.  Document frequencies and the mean length come from the whole corpus, so the shards'
results merge exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.scratch import prepare, stored
from fleetlake.llm.word_blocks import packed, unpacked

K1, B = 1.2, 0.75
#: A shard has about so many postings, which bounds the memory of its task.
SHARD_POSTINGS = 5_000_000
BLOCK_DOCS = 64
#: Weights of frequent terms that a shard keeps for all its documents; as many terms are
#: frequent as fit in.
TABLE_CELLS = 4_000_000
#: Scores of documents that are held at once, for as many queries as fit in.
SCORE_CELLS = 2_000_000
#: Table weights are rounded, so bounds allow for this relative error.
_SLACK = 1e-4

_WORD = re.compile(r"\w+")
_ROWS = "doc_id long, size int, terms binary, counts binary"


def terms_of(text: str | None) -> Counter:
    """Lower-cased runs of letters, digits and underscores, and how often each occurs."""
    return Counter(_WORD.findall((text or "").lower()))


def _indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's length, its terms as sorted 64-bit hashes, and their counts."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.doc_id, batch.text):
            found = terms_of(text)
            terms = np.array([xxhash.xxh64_intdigest(t) for t in found], np.uint64).view(np.int64)
            order = np.argsort(terms)
            counts = np.array(list(found.values()), np.int32)[order]
            rows.append((doc_id, int(counts.sum()), terms[order].tobytes(), counts.tobytes()))
        yield pd.DataFrame(rows, columns=["doc_id", "size", "terms", "counts"])


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many of a partition's documents each term occurs."""
    held: list[np.ndarray] = []

    def counted() -> pd.DataFrame:
        term, n = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame({"term": term, "n": n})

    for batch in batches:
        held += [np.frombuffer(t, np.int64) for t in batch.terms]
        if sum(map(len, held)) > SHARD_POSTINGS:
            yield counted()
            held = []
    if held:
        yield counted()


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


class Shard:
    """An inverted index of some documents, with block maxima and each document's own terms."""

    def __init__(self, rows: pd.DataFrame, mean_size: float):
        rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
        self.ids = rows.doc_id.to_numpy()
        each = [np.frombuffer(t, np.int64) for t in rows.terms]
        self.sizes = np.array([len(t) for t in each], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.vocabulary, self.term = np.unique(np.concatenate(each), return_inverse=True)
        doc = np.repeat(np.arange(len(self.ids)), self.sizes)
        count = np.concatenate([np.frombuffer(c, np.int32) for c in rows["counts"]]).astype(float)
        norm = K1 * (1 - B + B * rows["size"].to_numpy() / mean_size)
        self.weight = count * (K1 + 1) / (count + norm[doc])
        order = np.argsort(self.term, kind="stable")
        self.post_doc, self.post_weight = doc[order], self.weight[order]
        self.frequency = np.bincount(self.term, minlength=len(self.vocabulary))
        self.first = np.cumsum(self.frequency) - self.frequency
        self.asked = np.zeros(len(self.vocabulary))
        blocks = -(-len(self.ids) // BLOCK_DOCS)
        common = np.argsort(-self.frequency, kind="stable")[: TABLE_CELLS // (blocks * BLOCK_DOCS)]
        self.column = np.full(len(self.vocabulary), -1)
        self.column[common] = np.arange(len(common))
        table = np.zeros((blocks * BLOCK_DOCS, len(common)), np.float32)
        post = _spans(self.first[common], self.frequency[common])
        table[self.post_doc[post], np.repeat(np.arange(len(common)), self.frequency[common])] = self.post_weight[post]
        # By block and term, so that a search reads only the terms it asks for.
        self.table = np.ascontiguousarray(table.reshape(blocks, BLOCK_DOCS, len(common)).transpose(0, 2, 1))
        self.block_most = self.table.max(2)

    def search(self, terms: np.ndarray, idf: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """doc_ids and scores of the ``k`` best documents but ``own``, ties to the smaller doc_id."""
        return next(self.search_all(terms, idf, [np.arange(len(terms))], [own], k))

    def search_all(self, terms: np.ndarray, idf: np.ndarray, queries: list[np.ndarray], own: list[int], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What ``search`` finds for each query, given as places of its terms in ``terms``."""
        at = np.searchsorted(self.vocabulary, terms)
        there = at < len(self.vocabulary)
        there[there] = self.vocabulary[at[there]] == terms[there]
        step = max(1, SCORE_CELLS // (len(self.block_most) * BLOCK_DOCS))
        for i in range(0, len(queries), step):
            asked = [(at[q], idf[q]) for q in (q[there[q]] for q in queries[i : i + step])]
            mine = [np.flatnonzero(self.ids == doc_id) for doc_id in own[i : i + step]]
            for (place, weight), skipped, score in zip(asked, mine, self._scores(asked, mine, k)):
                yield self._best(place, weight, skipped, score, k)

    def _scores(self, asked: list[tuple[np.ndarray, np.ndarray]], mine: list[np.ndarray], k: int) -> np.ndarray:
        """Rounded scores by query, block and document; in blocks without any of the ``k`` best they are too low."""
        score = np.zeros((len(asked), len(self.block_most), BLOCK_DOCS), np.float32)
        frequent = np.zeros((len(asked), self.block_most.shape[1]), np.float32)
        for row, (place, weight) in enumerate(asked):
            column = self.column[place]
            frequent[row, column[column >= 0]] = weight[column >= 0]
            rare = place[column < 0]
            if len(rare):
                n = self.frequency[rare]
                lists = [slice(a, b) for a, b in zip(self.first[rare].tolist(), (self.first[rare] + n).tolist())]
                doc = np.concatenate([self.post_doc[part] for part in lists])
                gain = np.concatenate([self.post_weight[part] for part in lists]) * np.repeat(weight[column < 0], n)
                score[row] = np.bincount(doc, gain, score[row].size).reshape(score[row].shape)
                score[row].ravel()[mine[row]] = 0
        most = score.max(2)
        bar = np.partition(most, -k, 1)[:, -k] if most.shape[1] > k else np.zeros(len(asked))
        able = (most + frequent @ self.block_most.T) * (1 + _SLACK) >= bar[:, None]
        for block, table in enumerate(self.table):
            rows = np.flatnonzero(able[:, block])
            score[rows, block] += frequent[rows] @ table
        return score

    def _best(self, place: np.ndarray, weight: np.ndarray, mine: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        flat = score.ravel()
        flat[mine] = 0
        most = score.max(1)
        bar = np.partition(most, -k)[-k] if len(most) > k else 0
        near = np.flatnonzero(most >= bar * (1 - _SLACK))
        block, doc = np.nonzero((score[near] >= bar * (1 - _SLACK)) & (score[near] > 0))
        able = near[block] * BLOCK_DOCS + doc
        if len(able) > k:
            able = able[flat[able] >= np.partition(flat[able], -k)[-k] * (1 - _SLACK)]
        # Added up term by term, so that equal documents get equal scores.
        self.asked[place] = weight
        own_terms = _spans(self.starts[able], self.sizes[able])
        exact = np.bincount(np.repeat(np.arange(len(able)), self.sizes[able]), self.asked[self.term[own_terms]] * self.weight[own_terms], len(able))
        self.asked[place] = 0
        best = np.lexsort((self.ids[able], -exact))[:k]
        return self.ids[able][best], exact[best]


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, doc_id and score of the ``k`` documents most relevant to each query text.

    ``queries`` has doc_id and text; a query's own document is no result.  A score is
    the sum of BM25 weights over the query's distinct terms; documents that share no
    term are not listed, so a null or empty text neither finds anything nor is found.
    Ties go to the smaller doc_id.  Rows that repeat a doc_id count once.
    """
    spark = prepare(docs.sparkSession)
    named = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    index = stored(named.mapInPandas(_indexed, _ROWS).where("size > 0"), "terms")
    asked = queries.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInPandas(_indexed, _ROWS)
    n_docs, mean_size, postings = index.agg(F.count("*"), F.avg("size"), F.sum(F.octet_length("terms") / 8)).first()
    if not n_docs:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    shards = int(postings // SHARD_POSTINGS) + 1

    def exploded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [np.frombuffer(t, np.int64) for t in batch.terms]
            if terms:
                yield pd.DataFrame({"query_id": np.repeat(batch.doc_id.to_numpy(), [len(t) for t in terms]), "term": np.concatenate(terms)})

    in_docs = index.mapInPandas(_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    idf = F.log1p((F.lit(n_docs) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = (
        asked.mapInPandas(exploded, "query_id long, term long")
        .distinct()
        .join(in_docs, "term")
        .groupBy("query_id")
        .agg(F.array_sort(F.collect_list(F.struct("term", idf.alias("idf")))).alias("asks"))
        .select("query_id", "asks.term", "asks.idf")
    )

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                terms, first, places = np.unique(np.concatenate(batch.term.to_list()), return_index=True, return_inverse=True)
                idf = np.concatenate(batch.idf.to_list())[first]
                # Places rise within a query, so their steps are small numbers.
                steps = packed(np.diff(places, prepend=0))
                yield pd.DataFrame({"terms": [terms.tobytes()], "counts": [idf.tobytes()], "queries": [batch.query_id.to_numpy()], "sizes": [batch.term.map(len).to_numpy()], "steps": [steps]})

    # Packs of queries travel like documents, marked by their size, with weights for counts.
    pack = "queries array<long>, sizes array<int>, steps array<binary>"
    own = index.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"), "doc_id", "size", "terms", "counts",
        *[F.lit(None).cast(kind).alias(name) for name, kind in (column.split() for column in pack.split(", "))],
    )
    sent = weighted.mapInPandas(together, f"terms binary, counts binary, {pack}").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(0).cast("long").alias("doc_id"), F.lit(-1).alias("size"),
        "terms", "counts", "queries", "sizes", "steps",
    )

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, held, shard = None, [], None
        for batch in batches:
            for (place, is_query), rows in batch.groupby(["shard", batch["size"] < 0], sort=False):
                if place != now:
                    now, held, shard = place, [], None
                if not is_query:
                    held.append(rows[["doc_id", "size", "terms", "counts"]])
                    continue
                if held:
                    shard, held = Shard(pd.concat(held), mean_size), []
                if shard is None:
                    continue
                for row in rows.itertuples(index=False):
                    places = np.cumsum(unpacked(row.steps)) & 0xFFFFFFFF
                    asked = np.split(places, np.cumsum(row.sizes)[:-1])
                    best = shard.search_all(np.frombuffer(row.terms, np.int64), np.frombuffer(row.counts), asked, row.queries, k)
                    found = [(query, doc_id, score) for query, each in zip(row.queries, best) for doc_id, score in zip(*each)]
                    yield pd.DataFrame(found, columns=["query_id", "doc_id", "score"])

    both = own.union(sent).repartitionByRange(shards, "shard").sortWithinPartitions("shard", F.col("size") < 0)
    found = both.mapInPandas(searched, "query_id long, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("query_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
