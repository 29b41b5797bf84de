"""Pools: the pool dimension, each pool's last swap, and per-pool swap analytics.

"Latest" always means greatest ``(block_number, log_index)``; block time never
orders events. Latest-per-key is a grouped ``max`` over a struct that leads
with the order columns: it aggregates partially on the map side, so a pool
that emits a large share of all swaps is reduced before the shuffle, and the
same expression works as a streaming aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import abi
from ..functions.time import window_end

ORDER = ["block_number", "log_index"]


def latest_by(df: DataFrame, keys: list[str], cols: list[str], order: list[str] = ORDER) -> DataFrame:
    """For each key, the row with the greatest ``order`` columns."""
    s = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols])).alias("_last")
    return df.groupBy(*keys).agg(s).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in order + cols])


def norm_address(c: Column) -> Column:
    return F.lower(F.trim(c))


def token_decimals(seed: DataFrame) -> DataFrame:
    """Decimals per normalised token address: the largest non-NULL one."""
    return seed.groupBy(norm_address(F.col("address")).alias("address")).agg(F.max("decimals").alias("decimals"))


def latest_swap(swaps: DataFrame) -> DataFrame:
    """Each pool's last swap: exact price text, pool liquidity and tick."""
    return latest_by(swaps, ["pool"], ["sqrt_price_x96", "liquidity", "tick"])


def pool_dimension(created: DataFrame, seed: DataFrame) -> DataFrame:
    """One row per pool from its latest creation, with both tokens' decimals.

    The token dimension is joined twice with left joins; an unknown token
    gives NULL decimals and keeps the pool. The join strategy is left to AQE,
    which broadcasts the token side only when its measured size is small.
    """
    pools = latest_by(created, ["pool"], ["token_0", "token_1", "fee", "tick_spacing"])
    dec = token_decimals(seed)
    d0 = dec.select(F.col("address").alias("token_0"), F.col("decimals").alias("decimals_0"))
    d1 = dec.select(F.col("address").alias("token_1"), F.col("decimals").alias("decimals_1"))
    return (
        pools.join(d0, "token_0", "left")
        .join(d1, "token_1", "left")
        .select("pool", "token_0", "token_1", "decimals_0", "decimals_1", "fee", "tick_spacing")
    )


def pools_info(pools: DataFrame, last_swaps: DataFrame) -> DataFrame:
    """Attach each pool's last swap; pools without one drop out."""
    s = last_swaps.select(
        "pool", "liquidity", abi.text_to_double(F.col("sqrt_price_x96")).alias("sqrt_price_x96"), "tick"
    )
    return pools.join(s, "pool", "inner").select(
        "pool", "token_0", "token_1", "decimals_0", "decimals_1", "fee", "liquidity", "sqrt_price_x96", "tick"
    )


def daily_pool_state(swaps: DataFrame) -> DataFrame:
    """Closing state of every pool per UTC day (closed on the right) and the day's swap count."""
    s = swaps.withColumn("window_end", window_end(F.col("block_timestamp")))
    last = F.max(F.struct(*[F.col(c) for c in ORDER], "tick", "sqrt_price_x96", "liquidity")).alias("_last")
    return s.groupBy("pool", "window_end").agg(last, F.count(F.lit(1)).alias("swaps")).select(
        "pool",
        "window_end",
        F.col("_last.tick").alias("tick"),
        abi.text_to_double(F.col("_last.sqrt_price_x96")).alias("sqrt_price_x96"),
        F.col("_last.liquidity").alias("liquidity"),
        "swaps",
    )


def pool_daily_swap_volume(swaps: DataFrame) -> DataFrame:
    """Swap count and absolute volume of each token per pool and day, in base units."""
    s = swaps.withColumn("window_end", window_end(F.col("block_timestamp")))
    return s.groupBy("pool", "window_end").agg(
        F.count(F.lit(1)).alias("swaps"),
        F.sum(F.abs(abi.text_to_double(F.col("amount_0")))).alias("volume_0"),
        F.sum(F.abs(abi.text_to_double(F.col("amount_1")))).alias("volume_1"),
    )


def swap_price_tick_check(swaps: DataFrame) -> DataFrame:
    """Per pool, how many swaps report a tick that disagrees with their price by more than 1."""
    p = abi.text_to_double(F.col("sqrt_price_x96")) / F.lit(float(2**96))
    implied = F.floor(F.lit(2.0) * F.log(p) / F.lit(math.log(1.0001)))
    bad = (p <= 0) | (F.abs(implied - F.col("tick")) > 1)
    return swaps.groupBy("pool").agg(
        F.count(F.lit(1)).alias("swaps"), F.count_if(F.coalesce(bad, F.lit(True))).alias("mismatches")
    )


def pool_distinct_wallets_approx(swaps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct senders and recipients per pool and UTC date (HyperLogLog).

    A sketch lists its wallets while they are few, so that many quiet pools and days take little memory.
    """
    lg_registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    s = swaps.select(
        "pool",
        F.to_date("block_timestamp").alias("day"),
        F.posexplode(F.array(F.lower("sender"), F.lower("recipient"))).alias("side", "wallet"),
    )
    return s.groupBy("pool", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("wallet", lg_registers)).cast("double").alias("wallets"),
        F.count_if(F.col("side") == 0).alias("swaps"),
    )


def pool_tokens_to_resolve(pools: DataFrame, seed: DataFrame) -> DataFrame:
    """Tokens used by pools but absent from the token dimension, with how many pools use each."""
    sides = pools.select("pool", F.explode(F.array("token_0", "token_1")).alias("token"))
    known = seed.select(norm_address(F.col("address")).alias("token")).distinct()
    missing = sides.select("pool", norm_address(F.col("token")).alias("token")).join(known, "token", "left_anti")
    return missing.groupBy("token").agg(F.countDistinct("pool").alias("pools"))


def pools_missing_decimals(pools: DataFrame, change: DataFrame) -> DataFrame:
    """Pools whose decimals are unknown or zero, with the open positions they hide."""
    bad = pools.where(
        F.col("decimals_0").isNull() | F.col("decimals_1").isNull() | (F.col("decimals_0") == 0) | (F.col("decimals_1") == 0)
    )
    open_ = change.where(F.col("liquidity") > 0).groupBy("pool").agg(F.count(F.lit(1)).alias("open_positions"))
    return bad.join(open_, "pool", "left").select(
        "pool", "token_0", "token_1", "decimals_0", "decimals_1", "fee",
        F.coalesce(F.col("open_positions"), F.lit(0)).cast("bigint").alias("open_positions"),
    )
