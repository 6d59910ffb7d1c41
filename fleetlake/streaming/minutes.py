"""The fast minute rollup: tumbling one-minute windows tolerating 15 minutes of lateness.

Each refresh (every five minutes by default) merges the updated minutes
into a table of its own, so it can never overwrite a minute that the batch
repair job (``repair_backfill``) recomputed in the stored tier.  Later
backfill is the repair job's work.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.functions import numeric as N
from fleetlake.operators import ingest
from fleetlake.operators.rollup import MINUTE_COLUMNS
from fleetlake.plans.store import upsert_minutes
from fleetlake.sources.catalog import DateTable
from fleetlake.sources.tables import SCHEMAS
from fleetlake.streaming.common import computed_once, read_message_stream, run, start_stateful, with_trigger


def minute_windows(readings: DataFrame, lateness: str = "15 minutes", fields=None) -> DataFrame:
    fields = fields or config.MINUTE_FIELDS
    parts = [p for f in fields for p in N.mean_parts(F.col(f), f)]
    agg = readings.withWatermark("event_time", lateness).groupBy(
        "device", F.window("event_time", "1 minute").alias("w")
    ).agg(*parts, F.count(F.lit(1)).alias("n"))
    return agg.select(
        "device", F.col("w.start").alias("minute"), *[N.mean_from_parts(f, d).alias(f) for f, d in fields.items()], "n"
    )


def fast_minutes(spark: SparkSession, folder: str) -> DateTable:
    """The table of fast minutes under ``folder``."""
    return DateTable(spark, f"fast_minutes_{zlib.crc32(folder.encode()):08x}", folder, SCHEMAS["minute_history"])


def stream_minutes(spark: SparkSession, landing_dir: str, table: str, checkpoint_dir: str, lateness: str = "15 minutes",
                   trigger: str | None = "5 minutes", wait: bool = False, max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> list:
    def merge(batch: DataFrame) -> None:
        minutes = fast_minutes(batch.sparkSession, table)
        upsert_minutes(minutes, batch.select(*MINUTE_COLUMNS))
        minutes.save()

    readings = ingest.to_readings(ingest.parse_messages(read_message_stream(spark, landing_dir, max_files_per_trigger)))
    q = start_stateful(
        with_trigger(
            minute_windows(readings, lateness).writeStream.outputMode("update").foreachBatch(computed_once(merge))
            .option("checkpointLocation", checkpoint_dir),
            trigger,
        ),
        spark,
        state_partitions,
    )
    return run([q], wait)
