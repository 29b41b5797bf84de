"""Keyed state kept current by Structured Streaming, with exactly-once sinks.

Each kept table is one streaming query: a grouped aggregation (a latest-by
``max`` over a struct led by the event order, a ``sum`` or a ``min``) whose
running values live in Spark's checkpointed state store. In update mode every
micro-batch emits the new value of each key it touched; ``foreachBatch``
writes those rows to a folder named for the batch id, overwriting it, so a
batch replayed after a failure rewrites the same folder and nothing is counted
twice. Reading a table takes, per key, the row of the highest batch id.

Order-sensitive values never depend on arrival order: "latest" compares
``(block_number, log_index)`` inside the aggregate, so a late, older event
cannot replace a newer one. Sums are protected from logs delivered twice by a
streaming ``dropDuplicates`` on the log key ahead of the aggregation.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.pools import latest_by

ORDER = ["block_number", "log_index"]


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet file at ``path``, or all files that arrive in the folder there, as a stream."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream's plain path must be a folder; a pattern, here of one name, may also be a file.
    path = path.rstrip("/")
    return r.parquet(f"{path[:-1]}[{path[-1]}]")


def _batch_writer(out: str, only_news: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        if only_news and batch_id:
            # Only earlier batches count, so a batch that is replayed writes the same rows again.
            said = batch.sparkSession.read.schema(T.StructType([*batch.schema, T.StructField("batch_id", T.LongType())])).parquet(out)
            batch = batch.subtract(said.where(F.col("batch_id") < batch_id).select(batch.columns))
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    return write


def run(agg: DataFrame, root: str, name: str, mode: str = "update", once: bool = True, only_news: bool = False):
    """Start one kept table; with ``once`` process everything available, then stop.

    With ``only_news``, a key is written only when its value differs from all written before, not
    whenever a batch mentions it. This suits values that move one way, such as a minimum.
    """
    w = (
        agg.writeStream.outputMode(mode)
        .foreachBatch(_batch_writer(os.path.join(root, name, "data"), only_news))
        .option("checkpointLocation", os.path.join(root, name, "checkpoint"))
        .queryName(f"{name}_{os.path.basename(root)}".replace("-", "_"))
    )
    q = w.trigger(availableNow=True).start() if once else w.start()
    if once:
        q.awaitTermination()
    return q


def latest_state(events: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Streaming latest row per key by ``(block_number, log_index)``."""
    s = F.max(F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in cols])).alias("_last")
    return events.groupBy(*keys).agg(s).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in ORDER + cols])


def min_state(rows: DataFrame, keys: list[str], col: str, alias: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min(col).alias(alias))


def read_state(spark: SparkSession, root: str, name: str, keys: list[str], cols: list[str], schema: str | None = None) -> DataFrame:
    """Current value per key: the row written by the highest batch id."""
    path = os.path.join(root, name, "data")
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return latest_by(df, keys, cols, order=["batch_id"]).select(*keys, *cols)
