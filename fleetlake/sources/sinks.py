"""Parquet tables partitioned by date, written so readers never see half a change.

* a replacement is written to a fresh staging folder first and only then
  swapped in, so a job never reads and overwrites the same files at once;
* partition-scoped replacement (upserts) stages the
  new rows, then overwrites just those partitions with dynamic overwrite.

Folders are only ever deleted when this process created them (see
``created_here``); a table handed in by path is never removed, and the
superseded version of such a table is left beside it for its owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CREATED: set[str] = set()


def created_here(path: str) -> bool:
    """True when this process created the folder at ``path``."""
    return path.rstrip("/") in _CREATED


def mark_created(path: str) -> None:
    """Record that this process created the folder at ``path``."""
    _CREATED.add(path.rstrip("/"))


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = file_system(spark, src)
    _, d = file_system(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def _delete_created(spark: SparkSession, path: str) -> None:
    if not created_here(path):
        raise PermissionError(f"refusing to delete {path}: not created by this job")
    fs, p = file_system(spark, path)
    fs.delete(p, True)
    _CREATED.discard(path.rstrip("/"))


def write_new(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> str:
    """Write a new table at ``path`` (which must not exist) and remember that it was made here."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    mark_created(path)
    return path


def replace_table(df: DataFrame, path: str, partition_by=None) -> str:
    """Replace the whole table at ``path`` via a staging folder and a swap.

    Returns the folder holding the superseded version ('' when there was
    none or it was removed because this job had created it).
    """
    spark = df.sparkSession
    token = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{token}"
    write_new(df, staging, partition_by)
    old = ""
    if exists(spark, path):
        old = f"{path.rstrip('/')}.old-{token}"
        owned = created_here(path)
        _rename(spark, path, old)
        if owned:
            _CREATED.discard(path.rstrip("/"))
            mark_created(old)
    _rename(spark, staging, path)
    _CREATED.discard(staging)
    mark_created(path)
    if old and created_here(old):
        _delete_created(spark, old)
        old = ""
    return old


def replace_partitions(df: DataFrame, table: str, partition_col: str) -> list[str]:
    """Overwrite only the partitions present in ``df``; others stay untouched.

    The rows are staged in a new folder first, so ``df`` may be derived from
    the very partitions it replaces.
    """
    spark = df.sparkSession
    staging = f"{table.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    write_new(df, staging, partition_col)
    staged = spark.read.schema(df.schema).parquet(staging)
    # Distinct partition values: one per date, a small list.
    values = [r[0] for r in staged.select(partition_col).distinct().collect()]
    if not values:
        _delete_created(spark, staging)
        return []
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        fresh = not exists(spark, table)
        staged.write.mode("overwrite").partitionBy(partition_col).parquet(table)
        if fresh:
            mark_created(table)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    _delete_created(spark, staging)
    return [str(v) for v in values]


def merge_by_key(batch: DataFrame, table: str, key: str = "device", bucket_rows: int = 10_000) -> None:
    """Upsert ``batch`` into a table bucketed by a hash of ``key``, rewriting only touched buckets.

    The table starts with one bucket.  When a bucket gets more than ``bucket_rows`` rows the
    whole table is dealt out to eight times as many, so a small batch rewrites a small share
    of the table however large the fleet grows.
    """
    spark = batch.sparkSession
    stored = spark.read.parquet(table) if exists(spark, table) else None
    buckets = stored.select("buckets").first()[0] if stored else 1

    def dealt(rows: DataFrame, n: int) -> DataFrame:
        return rows.withColumn("buckets", F.lit(n)).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(n)))

    fresh = merged = dealt(batch, buckets)
    if stored:
        touched = fresh.select("bucket").distinct()
        kept = stored.join(touched, "bucket", "left_semi").join(fresh.select(key), key, "left_anti")
        merged = kept.unionByName(fresh)
    changed = replace_partitions(merged, table, "bucket")
    sizes = spark.read.parquet(table).where(F.col("bucket").isin([int(b) for b in changed])).groupBy("bucket").count()
    if sizes.where(F.col("count") > bucket_rows).count():
        replace_table(dealt(spark.read.parquet(table), 8 * buckets), table, "bucket")
