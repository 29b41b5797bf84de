"""Streaming decoder and streaming token discovery."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.decode import long_form, match_all
from ..operators.specs import EventSpec
from ..operators.tokens import known_addresses, norm_address
from . import state


def _decode_writer(root: str, specs: list[EventSpec]):
    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id}"
        batch = batch.persist()
        long_form(batch, specs).write.mode("overwrite").parquet(os.path.join(root, "events", part))
        batch.where(F.col("reason").isNotNull() & (F.col("reason") != "out_of_range")).select(
            "protocol", "event_name", "block_number", "log_index", "reason"
        ).write.mode("overwrite").parquet(os.path.join(root, "rejects", part))
        batch.unpersist()

    return write


def decode_stream(logs: DataFrame, specs: list[EventSpec], root: str, once: bool = True):
    """Decode every spec's logs as they arrive: one row per decoded input, rejects aside.

    ``match_all`` de-duplicates on (spec, log key) in the streaming state
    store, so a log delivered twice, or re-read after a restart, is decoded
    once; each batch's output folder is overwritten on replay.
    """
    m = match_all(logs, specs, with_payload=True)
    w = (
        m.writeStream.outputMode("append")
        .foreachBatch(_decode_writer(root, specs))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
    )
    q = w.trigger(availableNow=True).start() if once else w.start()
    if once:
        q.awaitTermination()
    return q


def decoded(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "events")).drop("batch_id")


def decode_rejected(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "rejects")).drop("batch_id")


def keep_new_tokens(transfers: DataFrame, tokens: DataFrame, root: str) -> None:
    """Tokens absent from ``tokens`` with their earliest transfer time, kept as transfers arrive.

    A token is emitted when it is new or its first time falls, also after a restart.
    """
    seen = transfers.select(norm_address(F.col("token_address")).alias("token_address"), "block_timestamp")
    new = seen.join(known_addresses(tokens), "token_address", "left_anti")
    state.run(state.min_state(new, ["token_address"], "block_timestamp", "first_seen"), root, "new_tokens", only_news=True)


def new_tokens(spark: SparkSession, root: str) -> DataFrame:
    return state.read_state(spark, root, "new_tokens", ["token_address"], ["first_seen"])
