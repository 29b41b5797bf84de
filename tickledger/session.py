"""Spark session settings the engine relies on, and where it keeps its state.

All timestamps are UTC: day windows are UTC days, so the session time zone
must be UTC for ``date_trunc`` and ``to_date`` to cut them right. ANSI mode
stays on, so an overflowing decimal sum fails loudly instead of wrapping.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # The JVM never compiles methods above 8000 bytes of bytecode. Decoders that generate larger ones run split up instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session."""
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    _show_package(spark)
    return spark


def _show_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder that the session's own process has it from.

    Where executors have no such folder, install the package there or pass it with ``--py-files``.
    """
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    known = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in known:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([folder, *filter(None, known)])


def build(master: str = "local[*]", app: str = "tickledger", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    _show_package(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and saved state.

    Read from ``spark.checkpoint.dir``. Only a local session without the
    setting gets a fresh local folder, recorded there; on a cluster a missing
    setting raises, since executors could not see a folder of the driver's.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = tempfile.mkdtemp(prefix="tickledger-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder of its own below the shared folder, for one run's tables."""
    return os.path.join(shared_dir(spark), "tickledger", f"{label}-{uuid.uuid4().hex[:12]}")
