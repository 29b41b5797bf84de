"""Position NFTs: which pool and range each NFT holds, and who owns it.

An NFT's pool and range come from the pool Mint emitted exactly one log
before the NFT's mint transfer in the same block. Its owner is the recipient
of its latest transfer by ``(block_number, log_index)``, the mint included;
a burned NFT belongs to the zero address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import abi
from .pools import latest_by


def nft_mints(transfers: DataFrame) -> DataFrame:
    return transfers.where(F.col("is_mint"))


def nft_mint_pairs(transfers: DataFrame, mints: DataFrame) -> DataFrame:
    """Pair each NFT mint with the pool Mint at ``log_index - 1`` in the same block.

    An equi-join on ``(block_number, log_index - 1)``, not ``lag``, so a gap of
    two or more logs never pairs. Unpaired mints drop out.
    """
    n = nft_mints(transfers).select("block_number", "log_index", "block_timestamp", "token_id")
    m = mints.select(
        "block_number", (F.col("log_index") + 1).alias("log_index"), "pool", "tick_lower", "tick_upper"
    )
    return n.join(m, ["block_number", "log_index"], "inner").select(
        "block_number", "log_index", "block_timestamp", "token_id", "pool", "tick_lower", "tick_upper"
    )


def unpaired_nft_mints(transfers: DataFrame, mints: DataFrame) -> DataFrame:
    """NFT mints with no pool Mint right before them, and the gap to the nearest earlier one.

    Both event kinds are unioned and ordered within their block; the last
    earlier Mint is a running ``last(..., ignorenulls)`` over the block, so no
    pairwise join within a block is formed.
    """
    n = nft_mints(transfers).select(
        "block_number", "log_index", "token_id", "owner", F.lit(None).cast("bigint").alias("mint_index")
    )
    m = mints.select(
        "block_number", "log_index", F.lit(None).cast("bigint").alias("token_id"),
        F.lit(None).cast("string").alias("owner"), F.col("log_index").alias("mint_index"),
    )
    w = Window.partitionBy("block_number").orderBy("log_index").rowsBetween(Window.unboundedPreceding, -1)
    both = n.unionByName(m).withColumn("prev_mint", F.last("mint_index", ignorenulls=True).over(w))
    return both.where(F.col("token_id").isNotNull()).where(
        F.col("prev_mint").isNull() | (F.col("prev_mint") != F.col("log_index") - 1)
    ).select("block_number", "log_index", "token_id", "owner", (F.col("log_index") - F.col("prev_mint")).alias("gap"))


def latest_nft_owner(transfers: DataFrame) -> DataFrame:
    """Recipient of each NFT's last transfer (mints included)."""
    return latest_by(transfers, ["token_id"], ["owner"]).select("token_id", "owner", "block_number", "log_index")


def nft_dimension(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Each paired NFT's pool and range (its latest pairing) and its latest owner."""
    latest = latest_by(pairs, ["token_id"], ["pool", "tick_lower", "tick_upper"])
    return latest.join(owners.select("token_id", "owner"), "token_id", "left").select(
        "token_id", "pool", "tick_lower", "tick_upper", "owner"
    )


def nft_owner_history(transfers: DataFrame) -> DataFrame:
    """Every ownership of every NFT as a validity range ``[valid_from, valid_to)``."""
    w = Window.partitionBy("token_id").orderBy("block_number", "log_index")
    return transfers.select(
        "token_id",
        "block_number",
        "log_index",
        "owner",
        F.col("block_timestamp").alias("valid_from"),
        F.lead("block_timestamp").over(w).alias("valid_to"),
    )


def nft_lifecycle_summary(transfers: DataFrame, increases: DataFrame, decreases: DataFrame) -> DataFrame:
    """Mint and burn time, transfer count, liquidity added and removed, and owner of each minted NFT."""
    zero = F.lit(abi.ZERO_ADDRESS)
    per_token = transfers.groupBy("token_id").agg(
        F.min(F.when(F.col("is_mint"), F.col("block_timestamp"))).alias("minted_at"),
        F.max(F.when(F.col("owner") == zero, F.struct("block_number", "log_index", "block_timestamp"))).alias("_burn"),
        F.count_if(~F.col("is_mint")).alias("transfers"),
        F.max(F.struct("block_number", "log_index", "owner")).alias("_last"),
    ).where(F.col("minted_at").isNotNull())
    added = increases.groupBy("token_id").agg(F.sum("liquidity").alias("liquidity_added"))
    removed = decreases.groupBy("token_id").agg(F.sum("liquidity").alias("liquidity_removed"))
    zero_dec = F.lit(0).cast("decimal(38,0)")
    return (
        per_token.join(added, "token_id", "left")
        .join(removed, "token_id", "left")
        .select(
            "token_id",
            "minted_at",
            F.col("_burn.block_timestamp").alias("burned_at"),
            "transfers",
            F.coalesce("liquidity_added", zero_dec).cast("decimal(38,0)").alias("liquidity_added"),
            F.coalesce("liquidity_removed", zero_dec).cast("decimal(38,0)").alias("liquidity_removed"),
            F.col("_last.owner").alias("owner"),
        )
    )
