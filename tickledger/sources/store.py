"""Saved state of incremental runs: tables by window, tables in key buckets, and commits.

Parquet has no MERGE or UPDATE, so saved files are never changed while they are read.

* Outputs are partitioned by window end, and a run replaces whole windows.
* A table that grows by keys lies in buckets of its keys. An upsert writes the buckets that its
  rows fall into to new folders and leaves the others where they are.
* A commit is one small file, written after everything else. It names the windows that are done
  and, for each table in buckets, the folder of every bucket. Only what the newest commit names
  counts, so a run that stops anywhere before it leaves nothing half done: the next run starts
  from the same commit and writes the same windows again.

All folders live below one root that the caller passes in, normally a folder
in the cluster's shared storage.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FMT = "yyyy-MM-dd HH:mm:ss"
# Buckets of a table that grows by keys.
BUCKETS = 32
COUNTS = ("events", "rejects", "positions")
COMMIT = ("window_start", "window_end", *COUNTS, "tables", "written_at")


def _text(t: dt.datetime | None) -> str | None:
    return None if t is None else t.strftime("%Y-%m-%d %H:%M:%S")


def _parse(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def is_missing(e: AnalysisException) -> bool:
    """Whether the error says that a path doesn't exist, and so that nothing was saved there yet."""
    return e.getCondition() == "PATH_NOT_FOUND"


def stamp(t: dt.datetime) -> str:
    return t.strftime("%Y%m%dT%H%M%S")


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    # Versioned state tables -------------------------------------------------
    def version_path(self, table: str, version: dt.datetime) -> str:
        return self.path(table, f"v={stamp(version)}")

    def write_version(self, df: DataFrame, table: str, version: dt.datetime) -> DataFrame:
        p = self.version_path(table, version)
        df.write.mode("overwrite").parquet(p)
        return self.spark.read.parquet(p)

    def read_version(self, table: str, version: dt.datetime | None) -> DataFrame | None:
        """A saved version; None only where no version is named. A named version that is missing raises."""
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(table, version))

    # Snapshot history, partitioned by window end --------------------------------
    def append_partition(self, df: DataFrame, table: str, column: str | list[str] = "window_end") -> None:
        """Write ``df``'s partitions of ``column``, replacing only those partitions."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(self.path(table))
        )

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table; with ``schema``, a table never written (no rows yet) reads as empty."""
        try:
            return (self.spark.read if schema is None else self.spark.read.schema(schema)).parquet(self.path(table))
        except AnalysisException as e:
            if schema is None or not is_missing(e):
                raise
            return self.spark.createDataFrame([], schema)

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(table))
        return self.read(table)

    # Tables in key buckets -----------------------------------------------------
    def upsert(self, table: str, rows: DataFrame, keys: list[str], version: str, saved: dict[str, str] | None = None) -> dict[str, str]:
        """Put ``rows`` in place of saved rows with the same keys; returns the version that holds each bucket.

        ``saved`` is what the last committed upsert returned. Buckets without new rows keep their files.
        """
        new = rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int"))
        touched = {str(r.bucket) for r in new.select("bucket").distinct().collect()}  # at most BUCKETS numbers
        saved = saved or {}
        held = {b: v for b, v in saved.items() if b in touched}
        if held:
            old = self._buckets(table, held, new.schema)
            new = old.join(new.select(*keys).distinct(), keys, "left_anti").unionByName(new)
        if touched:
            new.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(
                self.path(table, f"v={version}")
            )
        return saved | dict.fromkeys(touched, version)

    def _buckets(self, table: str, saved: dict[str, str], schema) -> DataFrame:
        """Those buckets' rows, with their bucket's number."""
        by_version: dict[str, list[str]] = {}
        for bucket, version in saved.items():
            by_version.setdefault(version, []).append(self.path(table, f"v={version}", f"bucket={bucket}"))
        parts = [self.spark.read.schema(schema).option("basePath", self.path(table, f"v={v}")).parquet(*paths) for v, paths in by_version.items()]
        return reduce(DataFrame.unionByName, parts)

    def saved(self, table: str, places: dict[str, str] | None, schema: str) -> DataFrame | None:
        """The table as the given upsert left it; None when nothing was saved."""
        return self._buckets(table, places, f"{schema}, bucket int").drop("bucket") if places else None

    def keep(self, table: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Bring a saved table up to date with ``rows``, its rows as they are now, and return it.

        Only rows that differ from the saved ones are written, into their buckets; saved keys that ``rows`` lacks stay.
        """
        last = self.last_commit(table)
        places = last["tables"].get(table) if last else None
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        old = self.saved(table, places, schema)
        version = uuid.uuid4().hex
        changed = self.replace(rows if old is None else rows.subtract(old), f"{table}_changes/v={version}")
        places = self.upsert(table, changed, keys, version, places)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.commit(table, [{"window_end": now}], {table: places})
        kept = self.saved(table, places, schema)
        return rows.limit(0) if kept is None else kept

    # Commits -----------------------------------------------------------------
    def commit(self, name: str, windows: list[dict], tables: dict[str, dict[str, str]]) -> None:
        """Record in one file that ``windows`` of the run ``name`` are done and where its tables in buckets now lie.

        A window has ``window_end`` and, if known, ``window_start`` and its counts of ``events``, ``rejects`` and ``positions``.
        """
        # Timestamps travel as UTC text so the Python process's zone never shifts them.
        now = _text(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        rows = [
            (_text(w.get("window_start")), _text(w["window_end"]), w.get("events"), w.get("rejects"), w.get("positions"), json.dumps(tables), now)
            for w in windows
        ]
        df = self.spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c in COUNTS else 'string'}" for c in COMMIT)).coalesce(1)
        for c in ("window_start", "window_end", "written_at"):
            df = df.withColumn(c, F.col(c).cast("timestamp"))
        df.write.mode("overwrite").parquet(self.path("commits", f"name={name}", f"upto={stamp(windows[-1]['window_end'])}"))

    def commits(self, name: str) -> DataFrame:
        """One row per window that the run ``name`` has done."""
        schema = ", ".join(f"{c} {'bigint' if c in COUNTS else 'string' if c == 'tables' else 'timestamp'}" for c in COMMIT)
        return self.read(f"commits/name={name}", f"{schema}, upto string").drop("upto")

    def last_commit(self, name: str) -> dict | None:
        """The furthest window's end, and the places of all tables in buckets; None when the run never finished a window here."""
        last = self.commits(name).orderBy(F.desc("window_end")).select(F.date_format("window_end", _FMT).alias("end"), "tables").limit(1).collect()
        return {"window_end": _parse(last[0].end), "tables": json.loads(last[0].tables)} if last else None
