"""Global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Here rows are range-partitioned on the ordering column, numbered inside each
partition, and offset by the row counts of the partitions before them.  The
offsets table has one row per partition, so its size is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def global_position(df: DataFrame, order_col: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ascending ``order_col``.

    ``order_col`` must be unique.  The ranged copy is checkpointed so the
    counts and the rows come from one materialisation.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = spark.sparkContext.defaultParallelism
    ranged = (
        df.repartitionByRange(partitions, F.col(order_col).asc())
        .sortWithinPartitions(F.col(order_col).asc())
        .withColumn("__id", F.monotonically_increasing_id())
    )
    ranged = ranged.withColumn("__part", F.shiftright(F.col("__id"), _LOCAL_BITS))
    from fleetlake.session import work_root

    work_root(spark)
    ranged = ranged.checkpoint(eager=True)

    local = F.col("__id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    # One row per partition: a size bounded by the partition count.
    positioned = ranged.join(F.broadcast(offsets), "__part")
    return positioned.select(
        *[F.col(c) for c in df.columns], (F.col("__offset") + local + 1).cast("long").alias(out)
    )
