"""Prepare a document table for language-model training, stage by stage.

Each stage takes the documents its predecessor kept; its result is written to the
shared work folder and read back before the next one starts.  Rows without a doc_id
leave with the first stage, as no finding could be tied to them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import langid, line_dedup, packing, secret_scan, simhash
from fleetlake.llm.scratch import stored


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and, where it has one, a matching character count."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents in a language of the labelled rows; text without letters or unlike all of them goes."""
    found = langid.identify(docs, langid.train(docs)).where("not rejected").select(F.col("doc_id").alias("known_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["known_id"], "left_semi")


def unshared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take lines that many documents share out of all of them but one."""
    marked = line_dedup.with_bitmaps(docs, line_dedup.repeated_lines(docs))
    kept = F.array_join(line_dedup.kept_lines(F.col("text"), F.col("dropped_lines")), "\n")
    return _with_text(marked, F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(kept)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, as one row if rows repeat it."""
    first = simhash.near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, docs["doc_id"] == first["first_id"], "left_semi").dropDuplicates(["doc_id"])


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials in texts by a mask; every document stays."""
    found = secret_scan.find_secrets(docs).select(F.col("doc_id").alias("secret_id"), F.col("spans").alias("secret_spans"))
    marked = docs.join(found, docs["doc_id"] == found["secret_id"], "left")
    text = F.when(F.col("secret_spans").isNull(), F.col("text")).otherwise(secret_scan.masked(F.col("text"), F.col("secret_spans")))
    return _with_text(marked, text).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, cut and placed into training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.tokenize(docs, vocabulary))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", known_language),
    ("line_dedup", unshared_lines),
    ("near_duplicates", one_of_each_group),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage in turn to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
