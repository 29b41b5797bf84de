"""Streaming jobs: read an input table as a stream, keep state current, return the kept result.

Each job streams the table ``<tables_dir>/<table>.parquet``, one file or a folder
whose part files keep arriving, runs
until everything available is processed, and returns the state it keeps.
State and checkpoints live below the session's shared folder
(``spark.checkpoint.dir``) in a folder of their own; running a job again on
the same folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import session
from .operators import specs as S
from .sources import tables
from .streaming import decode as SD
from .streaming import positions as SP
from .streaming import state


def _logs(spark: SparkSession, d: str, max_files: int | None = None) -> DataFrame:
    return state.file_stream(spark, tables.table_path(d, "chain_logs"), tables.CHAIN_LOGS, max_files)


def _prep(spark: SparkSession, d: str, label: str):
    session.configure(spark)
    return S.load_specs(tables.specs(spark, d)), session.new_run_dir(spark, label)


def stream_pool_state(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Keep every pool's latest swap current as logs arrive; a late, older swap never replaces a newer one."""
    sp, run = _prep(spark, d, "stream_pool_state")
    root = root or run
    SP.keep_pool_state(_logs(spark, d), sp, root)
    return SP.pool_state(spark, root)


def stream_nft_owners(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Keep every position NFT's owner current as transfers arrive, by (block_number, log_index)."""
    sp, run = _prep(spark, d, "stream_nft_owners")
    root = root or run
    SP.keep_nft_owners(_logs(spark, d), sp, root)
    return SP.nft_owners(spark, root)


def stream_core_positions(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Keep wallet positions current from one read of the log stream; a log delivered twice counts once."""
    sp, run = _prep(spark, d, "stream_core_positions")
    root = root or run
    SP.keep_core(_logs(spark, d), sp, root)
    return SP.core_positions(spark, root, tables.token_seed(spark, d))


def stream_nft_positions(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Keep NFT positions and owners current from one read of the log stream, pairing mints in any arrival order."""
    sp, run = _prep(spark, d, "stream_nft_positions")
    root = root or run
    SP.keep_nft(_logs(spark, d), sp, root)
    return SP.nft_positions(spark, root, tables.token_seed(spark, d))


def stream_decode_events(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Decode every spec's logs into long-form rows as they arrive, exactly once, with rejects set aside."""
    sp, run = _prep(spark, d, "stream_decode_events")
    root = root or run
    SD.decode_stream(_logs(spark, d), sp, root)
    return SD.decoded(spark, root)


def stream_new_tokens(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Keep the set of tokens absent from the dimension, with their earliest transfer, as transfers arrive."""
    session.configure(spark)
    root = root or session.new_run_dir(spark, "stream_new_tokens")
    transfers = state.file_stream(spark, tables.table_path(d, "token_transfers"), tables.TOKEN_TRANSFERS)
    SD.keep_new_tokens(transfers, tables.token_seed(spark, d), root)
    return SD.new_tokens(spark, root)
