"""Continuous ingest: readings and rejects from the message stream into a store.

The batch parser runs once per micro-batch, and one write adds both readings and
rejects; a malformed message becomes a reject and never fails the query.  No
watermark is used, so a replayed message hours old is still stored at its original
time.  A micro-batch that is repeated after a crash adds only what is missing.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans.store import Store, add_batch
from fleetlake.streaming.common import read_message_stream, run, with_trigger


def stream_ingest(spark: SparkSession, landing_dir: str, folder: str, checkpoint_dir: str, name: str | None = None,
                  trigger: str | None = None, wait: bool = True, max_files_per_trigger: int | None = None) -> list:
    """Add landed messages to the store at ``folder`` as they come; the checkpoint says how far it got."""
    stream = f"stream-{zlib.crc32(checkpoint_dir.encode()):08x}"

    def add(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, folder, name)
        add_batch(store, batch, f"{stream}-{batch_id}")
        store.readings.save()

    messages = read_message_stream(spark, landing_dir, max_files_per_trigger)
    q = with_trigger(messages.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir), trigger).start()
    return run([q], wait)
