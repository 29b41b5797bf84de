"""Typed event tables of the pool, position-NFT and vault protocols.

Each function filters the raw logs on one spec's topic (and contract, when the
spec names one), decodes the arguments with :func:`decode.decode_event` and
renames them to the table's columns. Logs that fail to decode are dropped;
:func:`decode.decode_rejects` lists them. Exact repeats count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .decode import decode_event, signed_moves
from .specs import EventSpec, find_spec

POOL = "pool_core_mainnet"
NFT = "position_nft_mainnet"
VAULT = "vault_mainnet"

KEY = ["block_number", "log_index", "block_timestamp"]


def mint_events(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    d = decode_event(logs, find_spec(specs, POOL, "Mint"))
    return d.select(
        *KEY, F.col("address").alias("pool"), "sender", "owner", "tick_lower", "tick_upper", "amount", "amount_0", "amount_1"
    )


def burn_events(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    d = decode_event(logs, find_spec(specs, POOL, "Burn"))
    return d.select(*KEY, F.col("address").alias("pool"), "owner", "tick_lower", "tick_upper", "amount", "amount_0", "amount_1")


def swap_events(logs: DataFrame, specs: list[EventSpec], dedupe: bool = True) -> DataFrame:
    """Swaps; callers that repeats can't change, such as a maximum, leave them in and decode only the columns they use."""
    d = decode_event(logs, find_spec(specs, POOL, "Swap"), dedupe=dedupe)
    return d.select(
        *KEY,
        F.col("address").alias("pool"),
        "sender",
        "recipient",
        "amount_0",
        "amount_1",
        "sqrt_price_x96",
        "liquidity",
        "tick",
    )


def pool_created_events(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    d = decode_event(logs, find_spec(specs, POOL, "PoolCreated"))
    return d.select(*KEY, F.col("address").alias("factory"), "pool", "token_0", "token_1", "fee", "tick_spacing")


def _token_id() -> F.Column:
    # The decoder has already rejected ids above 2^63 - 1.
    return F.col("token_id").cast("bigint").alias("token_id")


def increase_liquidity_events(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    d = decode_event(logs, find_spec(specs, NFT, "IncreaseLiquidity"))
    return d.select(*KEY, _token_id(), "liquidity")


def decrease_liquidity_events(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    d = decode_event(logs, find_spec(specs, NFT, "DecreaseLiquidity"))
    return d.select(*KEY, _token_id(), "liquidity")


def nft_transfer_events(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    """Position-NFT transfers; a sender word of zeros marks a mint, a zero recipient a burn."""
    d = decode_event(logs, find_spec(specs, NFT, "Transfer"))
    return d.select(
        *KEY,
        _token_id(),
        F.col("from").alias("from_address"),
        F.col("to").alias("owner"),
        "is_mint",
    )


def vault_deposit_events(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    d = decode_event(logs, find_spec(specs, VAULT, "Deposit"))
    return d.select(*KEY, "depositor", "recipient", "amount_0", "amount_1", "lp_shares")


def vault_withdraw_events(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    d = decode_event(logs, find_spec(specs, VAULT, "Withdraw"))
    return d.select(*KEY, "recipient", "shares", "amount_0", "amount_1")


def position_events(specs: list[EventSpec]) -> list[EventSpec]:
    """The specs of all events that pools, NFTs and their positions are computed from."""
    return [find_spec(specs, POOL, e) for e in ("PoolCreated", "Mint", "Burn", "Swap")] + [
        find_spec(specs, NFT, e) for e in ("IncreaseLiquidity", "DecreaseLiquidity", "Transfer")
    ]


def manager_address(specs: list[EventSpec]) -> str:
    """The position manager: the contract that emits the NFT protocol's IncreaseLiquidity."""
    return find_spec(specs, NFT, "IncreaseLiquidity").contract_address


def core_moves(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    """Mints (+amount) and burns (-amount) per log in one pass: owner, pool, range, liquidity."""
    m = signed_moves(logs, find_spec(specs, POOL, "Mint"), find_spec(specs, POOL, "Burn"),
                     ["owner", "tick_lower", "tick_upper"], "amount", "amount")
    return m.withColumnRenamed("address", "pool")


def nft_moves(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    """NFT increases (+) and decreases (-) per log in one pass: token_id, liquidity."""
    m = signed_moves(logs, find_spec(specs, NFT, "IncreaseLiquidity"), find_spec(specs, NFT, "DecreaseLiquidity"),
                     ["token_id"], "liquidity", "liquidity")
    return m.withColumn("token_id", F.col("token_id").cast("bigint"))
