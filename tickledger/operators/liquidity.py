"""Liquidity: net changes per position, accumulated state, history and tick curves.

Liquidity is summed exactly in decimal(38,0). Mints and burns (or NFT
increases and decreases) are unioned with signed amounts and summed in one
grouped aggregation, which equals a full outer join of the two sums with a
missing side counting 0, but needs a single shuffle with map-side partial
sums. A decimal sum that overflows fails the job rather than rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import window_end

CORE_KEY = ["owner", "pool", "tick_lower", "tick_upper"]
DEC = "decimal(38,0)"


def _signed(df: DataFrame, keys: list[str], sign: int, amount: str) -> DataFrame:
    v = F.col(amount) if sign > 0 else -F.col(amount)
    return df.select(*keys, v.cast(DEC).alias("liquidity"))


def change_from_moves(moves: DataFrame, keys: list[str]) -> DataFrame:
    """Net change per key from signed moves, counting each log once.

    Rows sharing a log key are exact copies, so a hash-based ``distinct`` over
    the decoded columns removes them without sorting.
    """
    once = moves.distinct()
    return once.groupBy(*keys).agg(F.sum("liquidity").cast(DEC).alias("liquidity"))


def nft_token_change(increases: DataFrame, decreases: DataFrame) -> DataFrame:
    """Increases minus decreases per token_id, whether or not the NFT is known."""
    u = _signed(increases, ["token_id"], 1, "liquidity").unionByName(_signed(decreases, ["token_id"], -1, "liquidity"))
    return u.groupBy("token_id").agg(F.sum("liquidity").cast(DEC).alias("liquidity"))


def with_nft(token_liquidity: DataFrame, nfts: DataFrame) -> DataFrame:
    return token_liquidity.join(nfts, "token_id", "inner").select(
        "token_id", "liquidity", "pool", "owner", "tick_lower", "tick_upper"
    )


def accumulate(previous: DataFrame | None, change: DataFrame, keys: list[str], roll_back: bool = False) -> DataFrame:
    """State after a window: previous plus change per key; rows are never removed.

    With ``roll_back`` (or no previous state) the state restarts from the change.
    """
    if previous is None or roll_back:
        return change.select(*keys, "liquidity")
    u = previous.select(*keys, "liquidity").unionByName(change.select(*keys, "liquidity"))
    return u.groupBy(*keys).agg(F.sum("liquidity").cast(DEC).alias("liquidity"))


def core_liquidity_state(previous: DataFrame | None, change: DataFrame, roll_back: bool = False) -> DataFrame:
    return accumulate(previous, change, CORE_KEY, roll_back)


def nft_liquidity_state(previous: DataFrame | None, change: DataFrame, nfts: DataFrame, roll_back: bool = False) -> DataFrame:
    """NFT state keyed by token_id, carrying the NFT's pool, range and latest owner."""
    return with_nft(accumulate(previous, change, ["token_id"], roll_back), nfts).select(
        "token_id", "pool", "owner", "liquidity", "tick_lower", "tick_upper"
    )


def daily_change(mints: DataFrame, burns: DataFrame) -> DataFrame:
    """Net change per core key and UTC day window (closed on the right)."""
    keys = CORE_KEY + ["window_end"]

    def tag(df: DataFrame) -> DataFrame:
        return df.withColumn("window_end", window_end(F.col("block_timestamp")))

    u = _signed(tag(mints), keys, 1, "amount").unionByName(_signed(tag(burns), keys, -1, "amount"))
    return u.groupBy(*keys).agg(F.sum("liquidity").cast(DEC).alias("delta"))


def core_liquidity_history(mints: DataFrame, burns: DataFrame) -> DataFrame:
    """Liquidity of every core key after each day it changed, valid until its next change."""
    w = Window.partitionBy(*CORE_KEY).orderBy("window_end")
    d = daily_change(mints, burns)
    return d.select(
        *CORE_KEY,
        "window_end",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(DEC).alias("liquidity"),
        F.lead("window_end").over(w).alias("valid_until"),
    )


def pool_tick_liquidity(change: DataFrame) -> DataFrame:
    """Net liquidity entering at each range bound and the active liquidity just above it."""
    open_ = change.where((F.col("liquidity") > 0) & (F.col("tick_lower") < F.col("tick_upper")))
    edges = open_.select(
        "pool",
        F.explode(
            F.array(
                F.struct(F.col("tick_lower").alias("tick"), F.col("liquidity").alias("net")),
                F.struct(F.col("tick_upper").alias("tick"), (-F.col("liquidity")).cast(DEC).alias("net")),
            )
        ).alias("e"),
    ).select("pool", "e.tick", "e.net")
    net = edges.groupBy("pool", "tick").agg(F.sum("net").cast(DEC).alias("liquidity_net"))
    w = Window.partitionBy("pool").orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return net.select("pool", "tick", "liquidity_net", F.sum("liquidity_net").over(w).cast(DEC).alias("liquidity_active"))


def manager_liquidity_reconciliation(change: DataFrame, nft_change: DataFrame, manager: str) -> DataFrame:
    """The manager's direct pool liquidity against the sum its NFTs report, per pool and range."""
    key = ["pool", "tick_lower", "tick_upper"]
    core = change.where(F.col("owner") == F.lit(manager)).select(*key, F.col("liquidity").alias("core_liquidity"))
    nft = nft_change.groupBy(*key).agg(F.sum("liquidity").cast(DEC).alias("nft_liquidity"))
    zero = F.lit(0).cast(DEC)
    j = core.join(nft, key, "full_outer")
    c = F.coalesce("core_liquidity", zero)
    n = F.coalesce("nft_liquidity", zero)
    return j.select(*key, c.cast(DEC).alias("core_liquidity"), n.cast(DEC).alias("nft_liquidity"), (c - n).cast(DEC).alias("difference"))


def position_liquidity_quantiles_approx(change: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of open position liquidity per pool."""
    q = F.percentile_approx(F.col("liquidity").cast("double"), [0.5, 0.9], accuracy)
    return change.where(F.col("liquidity") > 0).groupBy("pool").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "pool", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )
