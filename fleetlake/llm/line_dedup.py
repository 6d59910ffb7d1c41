"""Removal of lines that many documents share, with DataFrame functions only.

Lines are compared by a 128-bit hash of their trimmed, lower-cased form.  The
hashes are range-partitioned and sorted by document and position, so one pass
over each partition sees a key's documents in order and counts each once.  The
outcome is a bitmap per document, one bit per line, from which the remaining
text is made; texts themselves are never grouped by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.scratch import stored

MIN_CHARS = 40
MIN_DOCS = 5
#: A key's documents are spread over so many sort groups, so that no common line fills one task.
SLICES = 64

_BLANKS = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and everything else as it was."""
    plain = F.char_length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Which lines each document loses: doc_id and ``dropped``, a bitmap in 64-bit words.

    A line of at least ``min_chars`` characters found in ``min_docs`` documents or
    more stays only in the document with the largest doc_id, where every copy of it
    stays.  Bit ``i % 64`` of word ``i / 64`` is set if line ``i`` goes.  Documents
    that lose nothing have no row, and zero words at the end are left out.  Rows
    without a doc_id are ignored, and rows that repeat one count as one document.
    """
    line = F.btrim(F.col("line"), F.lit(_BLANKS))
    key = ascii_lower(F.col("key"))
    lines = stored(
        docs.select(F.col("doc_id").cast("long"), F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
        .where("doc_id is not null")
        .select("doc_id", "pos", line.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "pos", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")),
        "line-keys",
    )
    group = ["h1", "h2", "slice"]
    in_order = [F.col("doc_id").desc(), F.col("pos")]
    sliced = lines.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
    ordered = sliced.repartitionByRange(*group).sortWithinPartitions(*group, *in_order)
    before = F.lag("doc_id").over(Window.partitionBy(*group).orderBy(*in_order))
    # Stored, so that the join below may split a very common line over several tasks.
    shared = stored(
        ordered.withColumn("before", before)
        .where("before is null or before <> doc_id")
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs),
        "shared-lines",
    )
    bit = F.expr("shiftleft(1L, pos % 64)")
    return (
        lines.join(shared, ["h1", "h2"])
        .where("doc_id <> keeper")
        .groupBy("doc_id", F.expr("cast(pos div 64 as int)").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
        .select(
            "doc_id",
            F.transform(
                F.sequence(F.lit(0), F.array_max(F.map_keys("words"))),
                lambda w: F.coalesce(F.try_element_at("words", w), F.lit(0).cast("long")),
            ).alias("dropped"),
        )
    )


def kept_lines(text: Column, dropped: Column) -> Column:
    """The lines of ``text`` whose bit in ``dropped`` is not set; a null bitmap keeps all."""

    def stays(_, i: Column) -> Column:
        word = F.get(dropped, F.floor(i / 64).cast("int"))
        return F.coalesce(F.getbit(word, i % 64), F.lit(0)) == 0

    return F.when(dropped.isNull(), lines_of(text)).otherwise(F.filter(lines_of(text), stays))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, name: str = "dropped_lines") -> DataFrame:
    """``docs`` with each document's bitmap in column ``name`` (null: it loses nothing)."""
    marks = bitmaps.select(F.col("doc_id").alias(f"{name}_id"), F.col("dropped").alias(name))
    return docs.join(marks, docs["doc_id"] == marks[f"{name}_id"], "left").drop(f"{name}_id")
