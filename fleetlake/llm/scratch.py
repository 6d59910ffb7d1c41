"""Shared plumbing of the corpus operators: worker set-up, stored intermediate tables, file contents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import fresh_dir, ship_package

#: Texts are long, so Python workers get fewer rows at a time than Spark's default.
ROWS_PER_BATCH = 1000

_LIVE: dict[int, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Let Python workers import this package and bound the texts they hold at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    ship_package(spark)
    return spark


def stored(df: DataFrame, name: str, grouped_by: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps start from the files, so a lost executor repeats none of the
    work before them and steps that use the table twice compute it once.  The
    folder is new; the file system removes it when the application ends.  With
    ``grouped_by`` the files are bucketed, and grouping by that column later moves no rows.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    writer = df.write.option("compression", "zstd")
    if grouped_by:
        table = f"stored_{uuid.uuid4().hex}"
        writer.option("path", path).bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), grouped_by).saveAsTable(table)
    else:
        writer.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    if grouped_by:
        kept = spark.table(table)
        spark.sql(f"DROP TABLE {table}")  # its name only: files under a path of their own stay
    else:
        kept = spark.read.schema(df.schema).parquet(path)
    _LIVE[id(kept)] = path
    return kept


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` wrote in this run and that nothing reads any more."""
    path = _LIVE.pop(id(table), None)
    if path:
        spark = table.sparkSession
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: a stable fold number."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
