"""External tables by date in the session's catalog, changed one date at a time.

A partition names the folder that holds its rows.  A rewritten date gets a new folder and
its partition is then pointed there, so a reader finds either all old or all new rows; an
expired date leaves with its partition.  Nothing is deleted: folders that no partition
names any more are left to the storage's own expiry rules.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import configure
from fleetlake.sources.sinks import exists, file_system

DATE = "event_date"
_LISTING = "saved long, folders array<string>, facts map<string,string>"


def _text(value: str) -> str:
    """``value`` as a SQL string."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class DateTable:
    """The table ``name`` with rows under ``folder``; ``columns`` is DDL text without the date.

    With ``kind`` the table is partitioned by a column of that name too, and everything
    but ``add`` deals with the rows of this one kind.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, columns: str, kind: str | None = None):
        self.spark, self.name, self.folder, self.kind = configure(spark), name, folder.rstrip("/"), kind
        self.keys = ["kind", DATE] if kind else [DATE]
        self.restored = False
        if not self.spark.catalog.tableExists(name):
            types = f"kind string, {DATE} date" if kind else f"{DATE} date"
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}, {types}) USING parquet PARTITIONED BY ({', '.join(self.keys)}) "
                f"LOCATION {_text(self._new_folder())}"
            )
            self._restore()
        # Other sessions may have changed it since this one last looked.
        self.spark.catalog.refreshTable(name)

    def _new_folder(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex[:12]}"

    def _alter(self, change: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {change}")

    def _partition(self, name: str) -> str:
        """The SQL for a partition named as in its folder, such as ``event_date=2026-03-01``."""
        return "PARTITION (" + ", ".join(f"{k}={_text(v)}" for k, v in (part.split("=", 1) for part in name.split("/"))) + ")"

    def _name(self, date: str) -> str:
        return f"kind={self.kind}/{DATE}={date}" if self.kind else f"{DATE}={date}"

    def _names(self) -> set[str]:
        return {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}

    def _folders(self, rows: DataFrame) -> dict[str, str]:
        """Partitions that ``rows`` come from, with their folders."""
        found = {os.path.dirname(unquote(f)) for f in rows.inputFiles()}
        return {"/".join(f.split("/")[-len(self.keys):]): f for f in found}

    def _point(self, folders: dict[str, str]) -> None:
        """Let partitions name these folders from now on."""
        held = self._names()
        fresh = [f"{self._partition(n)} LOCATION {_text(f)}" for n, f in sorted(folders.items()) if n not in held]
        if fresh:
            self._alter("ADD " + " ".join(fresh))
        for name in sorted(folders.keys() & held):
            self._alter(f"{self._partition(name)} SET LOCATION {_text(folders[name])}")

    def _drop(self, dates) -> None:
        gone = sorted(self._names() & {self._name(d) for d in dates})
        if gone:
            self._alter("DROP " + ", ".join(map(self._partition, gone)))

    def facts(self) -> dict[str, str]:
        """What jobs noted with the table, such as how far a source has been loaded."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        return {r[0].removeprefix("store."): r[1] for r in rows if r[0].startswith("store.")}

    def note(self, **facts) -> None:
        self._alter("SET TBLPROPERTIES (" + ", ".join(f"{_text('store.' + k)}={_text(str(v))}" for k, v in facts.items()) + ")")

    def dates(self) -> list[str]:
        start = self._name("")
        return sorted(n.removeprefix(start) for n in self._names() if n.startswith(start))

    def read(self) -> DataFrame:
        """All rows; a filter on ``event_date`` keeps other dates unopened."""
        rows = self.spark.table(self.name)
        return rows.where(F.col("kind") == self.kind).drop("kind") if self.kind else rows

    def add(self, rows: DataFrame, load: str | None = None) -> dict[str, int]:
        """Append rows in one write; returns how many each date gained.

        The column ``loaded``, which the table needs, gets the name of the load.
        """
        folder = self._new_folder()
        load = load or os.path.basename(folder)
        # Dates new to the table lie under its location.  It is a new folder each time, as an old
        # one may still hold expired files.
        self._alter(f"SET LOCATION {_text(folder)}")
        marked = rows.withColumn("loaded", F.lit(load))
        # One shuffle gathers each date into few files; a large date is split over tasks.
        marked.select(*self.spark.table(self.name).columns).hint("rebalance", *self.keys).write.insertInto(self.name)
        added = self.read().where(F.col("loaded") == load).groupBy(DATE).count()
        return {str(r[0]): r[1] for r in added.collect()}  # one row per date

    def replace(self, rows: DataFrame, dates, arranged: bool = False) -> None:
        """Let ``rows``, which may come from this table, take the place of all rows of ``dates``.

        ``arranged`` rows are written in the order and partitions that they have.
        """
        new = self._new_folder()
        whole = rows.withColumn("kind", F.lit(self.kind)) if self.kind else rows
        (whole if arranged else whole.hint("rebalance", DATE)).write.partitionBy(*self.keys).parquet(new)
        written = self._folders(self.spark.read.schema(self.spark.table(self.name).schema).parquet(new))
        self._point(written)
        self._drop(d for d in dates if self._name(d) not in written)

    def compact(self, cluster_by, dates=None, file_bytes: int = 128 * 1024 * 1024) -> None:
        """Rewrite dates into files of about ``file_bytes``, sorted by ``cluster_by``; no row changes."""
        chosen = self.dates() if dates is None else list(dates)
        rows = self.read().where(F.col(DATE).cast("string").isin(chosen))
        folders = [file_system(self.spark, f) for f in self._folders(rows).values()]
        files = sum(fs.getContentSummary(folder).getLength() for fs, folder in folders) // file_bytes + 1
        order = [DATE, *cluster_by]
        self.replace(rows.repartitionByRange(int(files), *order).sortWithinPartitions(*order), chosen, arranged=True)

    def expire(self, time_col: str, cutoff: dt.datetime, keep_equal: bool) -> int:
        """Take out rows older than ``cutoff``; returns how many, also noted as ``deleted_count``.

        Whole dates leave by name; only the date of the cutoff is read, and written again if
        it holds expired rows.
        """
        edge = cutoff.date().isoformat()
        limit = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
        keep = (F.col(time_col) >= limit) if keep_equal else (F.col(time_col) > limit)
        old = [d for d in self.dates() if d < edge]
        gone = self.read().where(F.col(DATE) < edge).count() if old else 0
        day = self.read().where(F.col(DATE) == edge)
        late = day.where(~keep).count()
        if late:
            self.replace(day.where(keep), [edge])
        self._drop(old)
        self.note(deleted_count=gone + late, cutoff=cutoff)
        return gone + late

    def save(self) -> None:
        """List the partitions beside the data, if this session's catalog ends with it.

        A later session then finds the table as it is now.  A metastore needs no list.
        """
        if self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            row = (time.time_ns(), sorted(self._folders(self.spark.table(self.name)).values()), self.facts())
            self.spark.createDataFrame([row], _LISTING).coalesce(1).write.mode("append").json(f"{self.folder}/listing")

    def _restore(self) -> None:
        if exists(self.spark, f"{self.folder}/listing"):
            newest = self.spark.read.schema(_LISTING).json(f"{self.folder}/listing").orderBy(F.desc("saved")).first()
            self._point({"/".join(f.split("/")[-len(self.keys):]): f for f in newest.folders})
            self.note(**newest.facts)
            self.restored = True
