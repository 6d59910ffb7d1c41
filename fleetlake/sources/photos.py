"""Listing of a time-lapse folder as a DataFrame, without reading image bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def photo_listing(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """``path``, ``modification_time`` and ``length`` of every file under ``folder``.

    The ``binaryFile`` source only opens a file when its ``content`` column
    is selected, so listing a large archive reads metadata only.  Empty files
    yield no input split and are not listed; the catalogue drops them anyway.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
        .load(folder)
    )
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length")
