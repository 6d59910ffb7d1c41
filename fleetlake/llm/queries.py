"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fleetlake.llm import bpe, langid, line_dedup, neighbours, packing, repeats, search, secret_scan, simhash, token_files
from fleetlake.llm.scratch import id_remainder
from fleetlake.session import fresh_dir


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its group of near copies."""
    return simhash.near_duplicates(_documents(spark, tables))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packing.tokenize(_documents(spark, tables), _vocabulary("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    vocabulary = _vocabulary("byte_bpe_multi_50k.tiktoken")
    return bpe.decode(bpe.encode(_documents(spark, tables), vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's predicted language; a third of the documents is held out from training."""
    docs = _documents(spark, tables)
    held_out = id_remainder("doc_id", 3) == 1
    model = langid.train(docs.where(~held_out))
    return langid.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def documents_without_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines each document has and loses as repeated elsewhere, and a digest of the rest."""
    docs = _documents(spark, tables).select("doc_id", "text")
    marked = line_dedup.with_bitmaps(docs, line_dedup.repeated_lines(docs))
    lines = marked.select("doc_id", F.size(line_dedup.lines_of(F.col("text"))).cast("long").alias("n_lines"), line_dedup.kept_lines(F.col("text"), F.col("dropped_lines")).alias("kept"))
    return lines.select(
        "doc_id",
        "n_lines",
        (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n").cast("binary"), 256).alias("kept_sha256"),
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials found in each document: counts by kind, all spans, and a digest of the basic ones."""
    docs = _documents(spark, tables).select("doc_id", "text")
    names = F.array(*[F.lit(r.kind) for r in secret_scan.RULES])
    found = secret_scan.find_secrets(docs).withColumnRenamed("doc_id", "found_id")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,rule:int,end:bigint>>"))

    def listed(rows):
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", F.get(names, s["rule"]), s["start"], s["end"])), ",")

    def count(rule: int):
        return F.size(F.filter("spans", lambda s: s["rule"] == rule)).cast("long")

    every = docs.select("doc_id").join(found, F.col("doc_id") == F.col("found_id"), "left").select("doc_id", spans.alias("spans"))
    return every.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["rule"] < 3)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def related_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents most relevant to the whole text of every fiftieth document."""
    docs = _documents(spark, tables)
    return search.top_documents(docs, docs.where("doc_id % 50 = 0"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many bytes and runs each document loses as copies of earlier text, and a digest of the rest."""
    left = repeats.without_repeats(_documents(spark, tables))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["start"])
    return left.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _teaches(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 7 != 2


@F.pandas_udf(LongType())
def _ids_crc32(tokens: pd.Series) -> pd.Series:
    return tokens.map(lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's ids stand in files of the whole corpus, and a checksum of them, as read back."""
    path = fresh_dir(spark, "token-files")
    token_files.write(_documents(spark, tables), _vocabulary("byte_bpe_50k.json"), path)
    rows = token_files.read(spark, path).select("doc_id", "n_tokens", _ids_crc32("tokens").alias("ids_crc32"))
    return token_files.with_starts(rows).select("doc_id", "start", "n_tokens", "ids_crc32")
