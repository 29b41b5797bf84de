"""Token dimension runs: the seed load and the incremental sync from transfers.

The token table and the token cursors live in a :class:`Store`. Each
chain has one cursor row, in a folder of its own that a move replaces. A sync reads transfers strictly after the chain's
cursor, appends the tokens the table lacks (resolved from call results), and
only then moves the cursor, to the latest transfer time it read rather than
wall-clock time, so transfers stored late are not skipped. A repeated sync
finds those tokens known and appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import ts
from ..operators import tokens as T
from ..sources.store import Store

AS_OF = "2023-12-26 23:59:59"


def token_cursors(store: Store) -> DataFrame:
    """One row per chain."""
    return store.read("token_cursors").select(F.col("chain").cast("bigint").alias("chain"), "last_block_timestamp")


def _cursor_row(spark: SparkSession, chain: int, at) -> DataFrame:
    return spark.range(1).select(F.lit(chain).cast("bigint").alias("chain"), ts(at).alias("last_block_timestamp"))


def load_seed(spark: SparkSession, store: Store, seed: DataFrame, chain: int = 1, as_of=AS_OF) -> DataFrame:
    """Replace the token table with the normalised seed and reset the cursors to one row at ``as_of``."""
    table = store.replace(T.token_seed_load(seed), "tokens")
    row = _cursor_row(spark, chain, as_of)
    row.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("chain").parquet(store.path("token_cursors"))
    return table


def init_from(store: Store, tokens: DataFrame, cursors: DataFrame) -> None:
    """Start a store from an existing token table and cursor table."""
    store.replace(T.token_seed_load(tokens), "tokens")
    one = cursors.groupBy("chain").agg(F.max("last_block_timestamp").alias("last_block_timestamp"))
    store.append_partition(one, "token_cursors", "chain")


def sync_tokens(spark: SparkSession, store: Store, transfers: DataFrame, responses: DataFrame, chain: int = 1) -> DataFrame:
    """Append new tokens to the table, move the chain's cursor, and return the rows added."""
    tokens = store.read("tokens")
    cursors = token_cursors(store).where(F.col("chain") == chain)
    cursor = T.chain_cursor(cursors, chain)
    read = transfers.where(F.col("block_timestamp") > cursor)
    added = T.resolve_new_tokens(T.new_token_addresses(transfers, tokens, cursor), responses)
    batch = store.path("tokens_added")
    added.write.mode("overwrite").parquet(batch)
    added = spark.read.parquet(batch)
    added.write.mode("append").parquet(store.path("tokens"))
    latest = read.agg(F.max("block_timestamp").cast("string").alias("latest")).first()["latest"]
    if latest is not None:
        store.append_partition(_cursor_row(spark, chain, latest), "token_cursors", "chain")
    return added
