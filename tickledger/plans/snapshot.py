"""Whole-range compositions: from raw logs to pools, NFTs, liquidity and positions.

These functions treat all the logs they are given as one window with no
earlier state. Callers narrow the logs first (a time predicate on
``block_timestamp`` reaches the Parquet scan) to get any other range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import events as E
from ..operators import liquidity, nfts, pools, positions
from ..operators.specs import EventSpec


def core_change(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    return liquidity.change_from_moves(E.core_moves(logs, specs), liquidity.CORE_KEY)


def pool_table(logs: DataFrame, specs: list[EventSpec], seed: DataFrame) -> DataFrame:
    return pools.pool_dimension(E.pool_created_events(logs, specs), seed)


def last_swaps(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    return pools.latest_swap(E.swap_events(logs, specs, dedupe=False))


def pool_info(logs: DataFrame, specs: list[EventSpec], seed: DataFrame, swap_logs: DataFrame | None = None) -> DataFrame:
    """Pools (created in ``logs``) with their last swap in ``swap_logs`` (default: the same logs)."""
    return pools.pools_info(pool_table(logs, specs, seed), last_swaps(logs if swap_logs is None else swap_logs, specs))


def core_positions(logs: DataFrame, specs: list[EventSpec], seed: DataFrame, swap_logs: DataFrame | None = None,
                   info: DataFrame | None = None) -> DataFrame:
    """Open direct positions; pass ``info`` to share one pool-state computation between jobs."""
    info = pool_info(logs, specs, seed, swap_logs) if info is None else info
    return positions.core_positions(core_change(logs, specs), info)


def nft_table(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    transfers = E.nft_transfer_events(logs, specs)
    pairs = nfts.nft_mint_pairs(transfers, E.mint_events(logs, specs))
    return nfts.nft_dimension(pairs, nfts.latest_nft_owner(transfers))


def nft_change(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    token_change = liquidity.change_from_moves(E.nft_moves(logs, specs), ["token_id"])
    return liquidity.with_nft(token_change, nft_table(logs, specs))


def nft_positions(logs: DataFrame, specs: list[EventSpec], seed: DataFrame, swap_logs: DataFrame | None = None,
                  info: DataFrame | None = None) -> DataFrame:
    """Open NFT positions; pass ``info`` to share one pool-state computation between jobs."""
    info = pool_info(logs, specs, seed, swap_logs) if info is None else info
    return positions.nft_positions(nft_change(logs, specs), info)
