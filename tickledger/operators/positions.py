"""Positions: how much of each token a liquidity position holds at the pool's price.

Valuation follows the published concentrated-liquidity formulas (Adams et
al., 2021, section 6). With ``L`` the position's
liquidity, ``p = sqrt_price_x96 / 2^96``, ``a = 1.0001^(tick_lower/2)`` and
``b = 1.0001^(tick_upper/2)``::

    c = a if tick < tick_lower; b if tick >= tick_upper; else min(max(p, a), b)
    amount_0 = L (b - c) / (c b) / 10^decimals_0
    amount_1 = L (c - a)         / 10^decimals_1

The clamp keeps a price on a bound from giving a tiny negative amount. The
result is principal only; fees are not included. Everything is built-in
column arithmetic, so valuation fuses into the join's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TICK = 887272
Q96 = float(2**96)
POSITION_SCHEMA = (
    "owner string, pool string, token_0 string, token_1 string, tick_lower int, tick_upper int, tick int, fee int, "
    "amounts struct<amount_0:double,amount_1:double>"
)
POSITION_COLUMNS = ["owner", "pool", "token_0", "token_1", "tick_lower", "tick_upper", "tick", "fee", "amounts"]


def amounts(liquidity: Column, tick_lower: Column, tick_upper: Column, tick: Column, sqrt_price_x96: Column,
            decimals_0: Column, decimals_1: Column) -> Column:
    """struct<amount_0: double, amount_1: double>, or NULL when the inputs cannot be valued."""
    L = liquidity.cast("double")
    p = sqrt_price_x96.cast("double") / F.lit(Q96)
    a = F.pow(F.lit(1.0001), tick_lower / F.lit(2.0))
    b = F.pow(F.lit(1.0001), tick_upper / F.lit(2.0))
    c = F.when(tick < tick_lower, a).when(tick >= tick_upper, b).otherwise(F.least(F.greatest(p, a), b))
    a0 = L * (b - c) / (c * b) / F.pow(F.lit(10.0), decimals_0)
    a1 = L * (c - a) / F.pow(F.lit(10.0), decimals_1)
    inputs = [liquidity, tick_lower, tick_upper, tick, sqrt_price_x96, decimals_0, decimals_1]
    ok = F.lit(True)
    for x in inputs:
        ok = ok & x.isNotNull()
    ok = ok & (p > 0) & (tick_lower < tick_upper)
    for t in (tick_lower, tick_upper, tick):
        ok = ok & (F.abs(t) <= MAX_TICK)
    return F.when(ok, F.struct(a0.alias("amount_0"), a1.alias("amount_1")))


def _amounts_of() -> Column:
    return amounts(F.col("liquidity"), F.col("tick_lower"), F.col("tick_upper"), F.col("tick"),
                   F.col("sqrt_price_x96"), F.col("decimals_0"), F.col("decimals_1"))


def position_amounts(change: DataFrame, last_swaps: DataFrame, pools: DataFrame) -> DataFrame:
    """Value every liquidity key whose pool has a swap; decimals NULL when the pool is unknown."""
    s = last_swaps.select("pool", F.col("sqrt_price_x96").cast("double").alias("sqrt_price_x96"), "tick")
    d = pools.select("pool", "decimals_0", "decimals_1")
    j = change.join(s, "pool", "inner").join(d, "pool", "left")
    return j.select("owner", "pool", "tick_lower", "tick_upper", "liquidity", "tick", _amounts_of().alias("amounts"))


def _valued(df: DataFrame) -> DataFrame:
    return df.select(*POSITION_COLUMNS[:-1], _amounts_of().alias("amounts"))


def _usable(info: DataFrame) -> DataFrame:
    return info.where((F.col("decimals_0") > 0) & (F.col("decimals_1") > 0)).select(
        "pool", "token_0", "token_1", "decimals_0", "decimals_1", "fee",
        F.col("sqrt_price_x96"), "tick",
    )


def core_positions(state: DataFrame, info: DataFrame) -> DataFrame:
    """Open direct positions valued at their pool's last price.

    ``state`` is liquidity per (owner, pool, tick_lower, tick_upper); ``info``
    is :func:`pools.pools_info`. The pool's own liquidity is dropped before the
    join so only the position's liquidity is valued.
    """
    open_ = state.where(F.col("liquidity") > 0)
    return _valued(open_.join(_usable(info), "pool", "inner"))


def nft_positions(nft_state: DataFrame, info: DataFrame) -> DataFrame:
    """Open NFT positions valued at their pool's last price, one row per NFT."""
    open_ = nft_state.where(F.col("liquidity") > 0).select("owner", "pool", "tick_lower", "tick_upper", "liquidity")
    return _valued(open_.join(_usable(info), "pool", "inner"))


def token_contributions(positions: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Each position's two token amounts as (owner, token, amount) rows; NULL amounts dropped."""
    rows = positions.select(
        *extra,
        "owner",
        F.explode(
            F.array(
                F.struct(F.col("token_0").alias("token"), F.col("amounts.amount_0").alias("amount")),
                F.struct(F.col("token_1").alias("token"), F.col("amounts.amount_1").alias("amount")),
            )
        ).alias("c"),
    ).select(*extra, "owner", "c.token", "c.amount")
    return rows.where(F.col("amount").isNotNull())


def wallet_token_holdings(core: DataFrame, nft: DataFrame, manager: str, extra: list[str] = ()) -> DataFrame:
    """Each wallet's total of each token over direct and NFT positions.

    The position manager's direct positions are left out: its NFTs already
    report that liquidity, so adding both would count it twice.
    """
    direct = core.where(F.col("owner") != F.lit(manager))
    c = token_contributions(direct, list(extra)).unionByName(token_contributions(nft, list(extra)))
    return c.groupBy(*extra, "owner", "token").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("positions"))


def pool_locked_amounts(positions: DataFrame) -> DataFrame:
    """Principal held in each pool's positions, per token."""
    return positions.groupBy("pool").agg(
        F.any_value("token_0").alias("token_0"),
        F.any_value("token_1").alias("token_1"),
        F.sum("amounts.amount_0").alias("amount_0"),
        F.sum("amounts.amount_1").alias("amount_1"),
        F.count(F.lit(1)).alias("positions"),
    )


def position_range_status(positions: DataFrame) -> DataFrame:
    """Per pool, positions with the price below, inside or above their range."""
    t, lo, hi = F.col("tick"), F.col("tick_lower"), F.col("tick_upper")
    return positions.groupBy("pool").agg(
        F.count_if(t < lo).alias("below"),
        F.count_if((t >= lo) & (t < hi)).alias("inside"),
        F.count_if(t >= hi).alias("above"),
    )
