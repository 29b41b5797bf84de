"""Readers for the engine's input tables, each with an explicit schema.

Every reader takes the table's location as an argument. ``tables_dir`` is a
folder holding one ``<name>.parquet`` per table; :func:`read_table` is the
single place that turns a name into a path, so a deployment that keeps its
tables elsewhere only changes the ``path`` it passes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import ts

CHAIN_LOGS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.TimestampType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("log_index", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("data", T.StringType()),
    ]
)

TOKEN_TRANSFERS = T.StructType(
    [
        T.StructField("token_address", T.StringType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("log_index", T.LongType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.TimestampType()),
    ]
)

CALL_RESPONSES = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("call_data", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("gas_used", T.LongType()),
        T.StructField("return_data", T.StringType()),
    ]
)

TOKENS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("type", T.StringType()),
    ]
)

PROTOCOL_CURSORS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("last_block_timestamp", T.TimestampType()),
        T.StructField("utility_hash", T.StringType()),
        T.StructField("syncing_status", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

TOKEN_CURSORS = T.StructType(
    [
        T.StructField("chain", T.LongType()),
        T.StructField("last_block_timestamp", T.TimestampType()),
    ]
)

_ABI_INPUT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("indexed", T.BooleanType()),
    ]
)

EVENT_SPECS = T.StructType(
    [
        T.StructField("protocol", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("inputs", T.ArrayType(_ABI_INPUT)),
    ]
)

PAYLOAD_SPECS = T.StructType([T.StructField(c, T.StringType()) for c in ("event_name", "topic", "contract_address", "abi")])

POSITION_LOOKUPS = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("wallet", T.StringType()),
        T.StructField("as_of", T.TimestampType()),
    ]
)

SCHEMAS = {
    "chain_logs": CHAIN_LOGS,
    "token_transfers": TOKEN_TRANSFERS,
    "call_responses": CALL_RESPONSES,
    "token_seed": TOKENS,
    "protocol_cursors": PROTOCOL_CURSORS,
    "token_cursors": TOKEN_CURSORS,
    "event_specs": EVENT_SPECS,
    "payload_logs": CHAIN_LOGS,
    "payload_specs": PAYLOAD_SPECS,
    "position_lookups": POSITION_LOOKUPS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event logs, with ``topic0`` and ``block_date`` where they are stored: filters on them skip row groups and folders."""
    path = table_path(tables_dir, "chain_logs")
    layout = [f for f in spark.read.parquet(path).schema if f.name in ("topic0", "block_date")]
    return spark.read.schema(T.StructType(CHAIN_LOGS.fields + layout)).parquet(path)


def specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_specs")


def token_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "token_seed")


def token_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A token seed kept as CSV with a header row, read with the token schema (no inference)."""
    return spark.read.schema(TOKENS).option("header", True).option("mode", "PERMISSIVE").csv(path)


def transfers_since(transfers: DataFrame, since) -> DataFrame:
    """Token transfers strictly after ``since`` with no upper bound, rows as stored."""
    return transfers.where(F.col("block_timestamp") > ts(since))
