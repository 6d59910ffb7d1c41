"""Token ids of a corpus in Parquet files that can be read in part.

One row holds one document's ids as a list.  Documents are in rising order of doc_id, also
from file to file, so the page indexes that Parquet keeps for doc_id lead straight to the
pages of a wanted range, and lengths and positions are known without reading any ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.scratch import prepare
from fleetlake.llm.tokens import loaded, share_vocabulary

END_ID = 2
#: A file holds the ids of about so many bytes of text; its row groups and pages take about so many bytes.
FILE_TEXT = 1 << 26
ROW_GROUP_BYTES = 8 * 1024 * 1024
PAGE_BYTES = 64 * 1024
#: A page of doc_ids or lengths covers at most so many documents.
PAGE_ROWS = 1000


def encode(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """doc_id, n_tokens and tokens: the ids of each text and ``end_id``; rows keep their order."""
    spark = prepare(docs.sparkSession)
    shared = share_vocabulary(spark, vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared)
        for batch in batches:
            ids = []
            for text in batch.column("text").to_pylist():
                ids += [bpe.whole(text or ""), np.array([end_id], np.uint32)]
            sizes = np.array([len(i) + 1 for i in ids[::2]], np.int64)
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
            tokens = pa.ListArray.from_arrays(ends, pa.array(flat.view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), tokens], ["doc_id", "n_tokens", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInArrow(encoded, "doc_id long, n_tokens long, tokens array<int>")


def write(docs: DataFrame, vocabulary: str, path: str, encoding: str = "dictionary") -> None:
    """Write the token ids of ``docs`` (doc_id, text) to new files under ``path``.

    Documents are dealt out by doc_id first and encoded where they are written, so ids are
    never moved.  ``encoding`` stores ids as places in a ``dictionary``, which suits the usual
    skewed frequencies, or as ``delta``, differences packed in as few bits as they need.

    A null text counts as empty and gets the end id alone, as an empty one does.  Rows
    without a doc_id are left out, repeated ones are written as often as they come, and
    other columns are ignored.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"encoding is dictionary or delta, not {encoding}")
    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    files = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_TEXT + 1
    options = {
        "compression": "zstd",
        "parquet.writer.version": "v2",  # where there is no dictionary, whole numbers are stored as deltas
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#tokens.list.element": str(encoding == "dictionary").lower(),
        "parquet.block.size": str(ROW_GROUP_BYTES),
        "parquet.page.size": str(PAGE_BYTES),
        "parquet.page.row.count.limit": str(PAGE_ROWS),
    }
    ordered = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    encode(ordered, vocabulary).write.options(**options).parquet(path)


def read(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """doc_id, n_tokens and tokens of the documents from ``first_id`` to ``last_id``; other pages stay unread."""
    rows = spark.read.schema("doc_id long, n_tokens long, tokens array<int>").parquet(path)
    if first_id is not None:
        rows = rows.where(F.col("doc_id") >= first_id)
    return rows if last_id is None else rows.where(F.col("doc_id") <= last_id)


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before, to columns chosen from ``read``'s whole table.

    ``rows`` has doc_id and n_tokens; ids are read only if ``rows`` uses them.
    """
    placed = rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    files = placed.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("size"))
    earlier = F.sum("size").over(Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(earlier, F.lit(0)).alias("before"))  # one row per file
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.withColumn("inside", F.coalesce(inside, F.lit(0))).join(files, "file")
    return starts.select(*rows.columns, (F.col("before") + F.col("inside")).alias("start"))
