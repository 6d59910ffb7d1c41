"""Byte-level BPE encoding and decoding that encodes each distinct word of the corpus once.

Documents are cut into words and kept, block by block, as numbers in order of
position; only a block's distinct words are exploded and shuffled, dealt into parts by
their hash.  The task of a part encodes each of its distinct words once, the ids are
joined back to the blocks, and every document is put together again by position.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.scratch import prepare, stored
from fleetlake.llm.tokens import REMEMBERED, loaded, read_ranks, share_vocabulary, split_words
from fleetlake.llm.word_blocks import BLOCK, numbered, packed, unpacked

#: Characters of text in a block, all of whose ids a task holds at once.
BLOCK_CHARS = 12_000_000


def _words(text: str) -> list[str]:
    """The words of a text, all but the first with the space before them."""
    first, *later = split_words(text)
    return [first, *(" " + w for w in later)]


def _dealt(parts: int):
    """Blocks of documents whose distinct words are listed by part, with each word's part in ``part_of``."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        zstd = zstandard.ZstdCompressor()
        for block in numbered(_words, BLOCK_CHARS)(batches):
            words = block.pop("words")[0]
            part_of = np.array([zlib.crc32(w.encode()) % parts for w in words], np.int64)
            lists = [[] for _ in range(parts)]
            for word, part in zip(words, part_of.tolist()):
                lists[part].append(word)
            texts = [zstd.compress(json.dumps(own, ensure_ascii=False, separators=(",", ":")).encode()) if own else None for own in lists]
            yield block.assign(part_of=[packed(part_of)], words=[texts])

    return blocks


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and ``ids`` (array of int) of every whole text, without special tokens.

    A null or empty text has no ids.  Rows without a doc_id are left out; rows that
    repeat one are encoded each.  Other columns are ignored.
    """
    spark = prepare(docs.sparkSession)
    shared = share_vocabulary(spark, vocabulary)
    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(rows.mapInPandas(_dealt(parts), f"{BLOCK}, part_of array<binary>, words array<binary>"), "word-numbers", "block")
    words = blocks.select("block", F.posexplode("words").alias("part", "words")).where("words is not null")

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, zstd, known = loaded(shared), zstandard.ZstdDecompressor(), {}
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                own = json.loads(zstd.decompress(row.words))
                if len(known) > REMEMBERED:
                    known.clear()
                for word in own:
                    if word not in known:
                        known[word] = bpe.ids(word)
                ids = [known[word] for word in own]
                sizes = np.array([len(i) // 4 for i in ids])
                out.append((row.block, row.part, packed(sizes), packed(np.frombuffer(b"".join(ids), "<u4"))))
            yield pd.DataFrame(out, columns=["of_block", "part", "sizes", "ids"])

    found = words.repartition("part").mapInPandas(encoded, "of_block long, part int, sizes array<binary>, ids array<binary>")

    def together(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        found = found.sort_values("part")
        none = [np.zeros(0, np.int64)]
        ids = np.concatenate([*map(unpacked, found.ids), *none]).astype(np.int32)
        listed = np.concatenate([*map(unpacked, found.sizes), *none])
        for row in block.itertuples(index=False):
            # Words were listed part by part, and within a part by number.
            order = np.argsort(unpacked(row.part_of), kind="stable")
            size, start = np.empty_like(listed), np.empty_like(listed)
            size[order], start[order] = listed, np.cumsum(listed) - listed
            flat, ends = unpacked(row.numbers), np.cumsum(row.sizes)
            for doc_id, a, b in zip(row.doc_ids, ends - row.sizes, ends):
                n = size[flat[a:b]]
                before = np.cumsum(n) - n
                out.append((doc_id, ids[np.arange(n.sum()) + np.repeat(start[flat[a:b]] - before, n)]))
        return pd.DataFrame(out, columns=["doc_id", "ids"])

    return blocks.drop("words").groupBy("block").cogroup(found.groupBy("of_block")).applyInPandas(together, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes its ids stand for in ``decoded``; null ids give none.

    The table of token bytes is as large as the vocabulary, so every task looks ids
    up in its own copy.
    """
    spark = prepare(encoded.sparkSession)
    shared = share_vocabulary(spark, vocabulary)

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = {i: token for token, i in read_ranks(shared.value).items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, i.tolist())) if i is not None else b"" for i in batch.ids]
            yield batch.assign(decoded=texts)

    return encoded.select("doc_id", "ids").mapInPandas(joined, "doc_id long, ids array<int>, decoded binary")
