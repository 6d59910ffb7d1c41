"""Device status kept current from the message stream, with processing-time timeouts.

Per-device state holds the latest arrival and the last non-null ip, rssi and
cpu_temp (each with the arrival order it came from).  Any message marks the
device online; a device silent for ``timeout_s`` of processing time times out
and is published offline.  Each task first reduces its part of a micro-batch to
one row per device, so a busy device is never gathered in one group.  Changes
are merged into a status table keyed by device.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlake.operators import ingest
from fleetlake.session import ship_package
from fleetlake.sources import sinks
from fleetlake.streaming.common import computed_once, read_message_stream, run, start_stateful, with_trigger

STATE_SCHEMA = (
    "last_seen timestamp, ip string, ip_seq long, rssi double, rssi_seq long, cpu_temp double, cpu_seq long"
)
OUTPUT_SCHEMA = "device string, online boolean, last_seen timestamp, ip string, rssi double, cpu_temp double"

_FIELDS = (("ip", "ip_seq"), ("rssi", "rssi_seq"), ("cpu_temp", "cpu_seq"))


def _newest(rows: pd.DataFrame) -> tuple:
    """The state that these rows add up to: each field's last value and where it came from."""
    out = [rows["last_seen"].max()]
    for field, seq in _FIELDS:
        known = rows[rows[seq].notna()]
        top = known.loc[known[seq].astype("int64").idxmax()] if len(known) else None
        out += [None, None] if top is None else [top[field], int(top[seq])]
    return tuple(out)


def newest_per_device(heartbeats: DataFrame) -> DataFrame:
    """Heartbeats reduced to a row per device in each task, without a shuffle."""

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.sort_values("ingest_seq").rename(columns={"received_at": "last_seen"})
            for field, seq in _FIELDS:
                rows[seq] = rows["ingest_seq"].astype("Int64").where(rows[field].notna())
            how = {"last_seen": "max"} | {c: "last" for pair in _FIELDS for c in pair}  # "last" skips nulls
            yield rows.groupby("device", as_index=False).agg(how)

    return heartbeats.select("device", "ingest_seq", "received_at", "ip", "rssi", "cpu_temp").mapInPandas(
        reduced, f"device string, {STATE_SCHEMA}"
    )


def make_status_updater(timeout_s: float):
    timeout_ms = int(timeout_s * 1000)

    def row(device: str, online: bool, values: tuple) -> pd.DataFrame:
        last_seen, ip, _, rssi, _, cpu_temp, _ = values
        return pd.DataFrame([{"device": device, "online": online, "last_seen": last_seen, "ip": ip, "rssi": rssi,
                              "cpu_temp": cpu_temp}])

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            yield row(key[0], False, state.get)
            return
        columns = ["last_seen", *(c for pair in _FIELDS for c in pair)]
        known = [pd.DataFrame([state.get], columns=columns, dtype=object)] if state.exists else []
        values = _newest(pd.concat([*known, *(b[columns].astype(object) for b in batches)], ignore_index=True))
        state.update(values)
        state.setTimeoutDuration(timeout_ms)
        yield row(key[0], True, values)

    return update


def status_changes(heartbeats: DataFrame, timeout_s: float = 20) -> DataFrame:
    """Per-device status rows emitted whenever a device is heard from or times out."""
    return newest_per_device(heartbeats).groupBy("device").applyInPandasWithState(
        make_status_updater(timeout_s), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.ProcessingTimeTimeout
    )


def stream_status(spark: SparkSession, landing_dir: str, status_table: str, checkpoint_dir: str,
                  timeout_s: float = 20, trigger: str | None = "5 seconds", wait: bool = False,
                  max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> list:
    ship_package(spark)
    hb = ingest.heartbeats(ingest.parse_messages(read_message_stream(spark, landing_dir, max_files_per_trigger)))
    changes = status_changes(hb, timeout_s)
    q = start_stateful(
        with_trigger(
            changes.writeStream.outputMode("update").foreachBatch(computed_once(lambda batch: sinks.merge_by_key(batch, status_table)))
            .option("checkpointLocation", checkpoint_dir),
            trigger,
        ),
        spark,
        state_partitions,
    )
    return run([q], wait)
