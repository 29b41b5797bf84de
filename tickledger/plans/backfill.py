"""Daily position snapshots for many windows in one job.

Each snapshot equals the daily run ending at that window, but nothing is
computed per window. Liquidity becomes validity ranges (a running sum of each
key's per-window changes, valid until its next change, optionally seeded with
saved state); only ranges with liquidity above 0 are expanded into the windows
they cover, which is exactly the number of open positions times windows, the
size of the output itself. Those rows meet each window's closing pool state in
an equi-join on ``(pool, window_end)``, so a heavily traded pool is spread
over its windows instead of landing in one task, and no position is paired
with windows it was not open in.

The daily runs (:mod:`plans.daily`) use the same functions with the saved
state of their cursor; a backfill starts with no state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import between, one_day, ts, window_end
from ..operators import events as E
from ..operators import liquidity, nfts, pools, positions
from ..operators.specs import EventSpec
from .windows import as_datetime, plan_windows

DEC = "decimal(38,0)"
ORDER = ["block_number", "log_index"]


def window_ends(start, end) -> list[dt.datetime]:
    return [stop for _, stop in plan_windows(as_datetime(start), as_datetime(end))]


def tag(end) -> Column:
    """The end of the window a log falls in: the next UTC midnight, capped at ``end``; its own time without ``end``."""
    if end is None:
        return F.col("block_timestamp")
    return F.least(window_end(F.col("block_timestamp")), ts(end))


def _covered(start_col: Column, until_col: Column, start, end) -> Column:
    """Window ends in ``[start_col, until_col)`` (open on the right when ``until_col`` is NULL), one row each.

    Window ends are consecutive UTC midnights, plus ``end`` itself when it is
    not a midnight, so the covered midnights are a ``sequence`` from the range's
    first window to the day before it ends: work in proportion to the rows
    produced, never to the length of the backfill.
    """
    ends = window_ends(start, end)
    if not ends:
        return F.explode(F.array().cast("array<timestamp>"))
    midnights = [e for e in ends if e.time() == dt.time(0)]
    tail = ends[-1] if ends[-1].time() != dt.time(0) else None
    empty = F.array().cast("array<timestamp>")
    days = empty
    if midnights:
        lo = F.greatest(start_col, ts(midnights[0]))
        hi = F.when(until_col.isNull(), ts(midnights[-1])).otherwise(
            F.least(F.date_trunc("day", until_col - F.expr("INTERVAL 1 MICROSECOND")), ts(midnights[-1]))
        )
        days = F.when(lo <= hi, F.sequence(lo, hi, one_day())).otherwise(empty)
    if tail is not None:
        days = F.concat(days, F.when((start_col <= ts(tail)) & until_col.isNull(), F.array(ts(tail))).otherwise(empty))
    return F.explode(days)


def _running(per_window: DataFrame, key: list[str], agg: dict[str, str]) -> DataFrame:
    """Running state per key over its windows, and the window of its next change."""
    w = Window.partitionBy(*key).orderBy("window_end")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = []
    for name, how in agg.items():
        c = F.sum(name).over(upto).cast(DEC) if how == "sum" else F.max(name).over(upto)
        cols.append(c.alias(name))
    return per_window.select(*key, "window_end", *cols, F.lead("window_end").over(w).alias("valid_until"))


def pool_info_by_window(rng: DataFrame, specs: list[EventSpec], seed: DataFrame, end, base_pools: DataFrame | None = None,
                        base_end=None) -> DataFrame:
    """Per pool and window end: the window's last swap joined to the pool's latest creation so far."""
    swaps = E.swap_events(rng, specs, dedupe=False).withColumn("window_end", tag(end))
    last = F.max(F.struct(*[F.col(c) for c in ORDER], "tick", "sqrt_price_x96")).alias("_l")
    state = swaps.groupBy("pool", "window_end").agg(last).select(
        "pool", "window_end", F.col("_l.tick").alias("tick"), F.col("_l.sqrt_price_x96").cast("double").alias("sqrt_price_x96")
    )
    created = E.pool_created_events(rng, specs).select(
        "pool", "token_0", "token_1", "fee", tag(end).alias("created_end"), *ORDER
    )
    if base_pools is not None:
        created = base_pools.select(
            "pool", "token_0", "token_1", "fee", ts(base_end).alias("created_end"),
            F.lit(-1).cast("bigint").alias("block_number"), F.lit(-1).cast("bigint").alias("log_index"),
        ).unionByName(created)
    w = Window.partitionBy("pool").orderBy("created_end", *ORDER)
    creations = created.select("pool", "token_0", "token_1", "fee", "created_end", F.lead("created_end").over(w).alias("replaced_end"))
    dec = pools.token_decimals(seed)
    d0 = dec.select(F.col("address").alias("token_0"), F.col("decimals").alias("decimals_0"))
    d1 = dec.select(F.col("address").alias("token_1"), F.col("decimals").alias("decimals_1"))
    j = state.join(creations, "pool", "inner").where(
        (F.col("created_end") <= F.col("window_end"))
        & (F.col("replaced_end").isNull() | (F.col("replaced_end") > F.col("window_end")))
    )
    return (
        j.join(d0, "token_0", "left").join(d1, "token_1", "left")
        .where((F.col("decimals_0") > 0) & (F.col("decimals_1") > 0))
        .select("pool", "window_end", "token_0", "token_1", "decimals_0", "decimals_1", "fee", "sqrt_price_x96", "tick")
    )


def _amounts() -> Column:
    return positions.amounts(
        F.col("liquidity"), F.col("tick_lower"), F.col("tick_upper"), F.col("tick"),
        F.col("sqrt_price_x96"), F.col("decimals_0"), F.col("decimals_1"),
    )


def _valued(open_windows: DataFrame, info: DataFrame) -> DataFrame:
    j = open_windows.join(info, ["pool", "window_end"], "inner")
    return j.select(*positions.POSITION_COLUMNS[:-1], _amounts().alias("amounts"), "window_end")


# Pool-core -----------------------------------------------------------------------

def core_history(rng: DataFrame, specs: list[EventSpec], end, base: DataFrame | None = None, base_end=None) -> DataFrame:
    """Liquidity of each key after every window it changed in: (key, window_end, liquidity, valid_until)."""
    moves = E.core_moves(rng, specs).distinct().withColumn("window_end", tag(end))
    deltas = moves.select(*liquidity.CORE_KEY, "window_end", F.col("liquidity").cast(DEC).alias("liquidity"))
    if base is not None:
        deltas = base.select(*liquidity.CORE_KEY, ts(base_end).alias("window_end"), F.col("liquidity").cast(DEC)).unionByName(deltas)
    per_window = deltas.groupBy(*liquidity.CORE_KEY, "window_end").agg(F.sum("liquidity").cast(DEC).alias("liquidity"))
    return _running(per_window, liquidity.CORE_KEY, {"liquidity": "sum"})


def core_snapshots(rng: DataFrame, specs: list[EventSpec], seed: DataFrame, start, end, history: DataFrame,
                   base_pools: DataFrame | None = None) -> DataFrame:
    """Positions of every window ending in ``(start, end]`` from a liquidity history."""
    open_windows = history.where(F.col("liquidity") > 0).select(
        *liquidity.CORE_KEY, "liquidity", _covered(F.col("window_end"), F.col("valid_until"), start, end).alias("window_end")
    )
    return _valued(open_windows, pool_info_by_window(rng, specs, seed, end, base_pools, start))


def backfill_core_positions(logs: DataFrame, specs: list[EventSpec], seed: DataFrame, start, end) -> DataFrame:
    """All daily core snapshots for windows ending in ``(start, end]``, with no earlier state."""
    rng = between(logs, as_datetime(start), as_datetime(end))
    return core_snapshots(rng, specs, seed, start, end, core_history(rng, specs, end))


# Position NFTs ---------------------------------------------------------------------

PAIR = "struct<block_number:bigint,log_index:bigint,pool:string,tick_lower:int,tick_upper:int>"
OWNER = "struct<block_number:bigint,log_index:bigint,owner:string>"


def nft_history(rng: DataFrame, specs: list[EventSpec], end, base: DataFrame | None = None, base_end=None) -> DataFrame:
    """Per NFT and window it changed in: liquidity, latest pairing and latest owner as of that window's end.

    Liquidity moves, pairings and transfers (and saved state, when given) are
    unioned into one per-window aggregation; running sums and running maxima
    over each NFT's windows carry the state forward.
    """
    transfers = E.nft_transfer_events(rng, specs)
    pairs = nfts.nft_mint_pairs(transfers, E.mint_events(rng, specs))
    no_pair, no_owner, no_delta = F.lit(None).cast(PAIR), F.lit(None).cast(OWNER), F.lit(None).cast(DEC)
    moves = E.nft_moves(rng, specs).distinct()
    parts = [
        moves.select("token_id", tag(end).alias("window_end"), F.col("liquidity").cast(DEC).alias("delta"),
                     no_pair.alias("pair"), no_owner.alias("own")),
        pairs.select("token_id", tag(end).alias("window_end"), no_delta.alias("delta"),
                     F.struct(*ORDER, "pool", "tick_lower", "tick_upper").cast(PAIR).alias("pair"), no_owner.alias("own")),
        transfers.select("token_id", tag(end).alias("window_end"), no_delta.alias("delta"), no_pair.alias("pair"),
                         F.struct(*ORDER, "owner").cast(OWNER).alias("own")),
    ]
    if base is not None:
        parts.append(base.select("token_id", ts(base_end).alias("window_end"), F.col("liquidity").cast(DEC).alias("delta"), "pair", "own"))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    per_window = u.groupBy("token_id", "window_end").agg(
        F.coalesce(F.sum("delta"), F.lit(0).cast(DEC)).cast(DEC).alias("delta"), F.max("pair").alias("pair"), F.max("own").alias("own")
    )
    h = _running(per_window.withColumnRenamed("delta", "liquidity"), ["token_id"], {"liquidity": "sum", "pair": "max", "own": "max"})
    return h


def nft_snapshots(rng: DataFrame, specs: list[EventSpec], seed: DataFrame, start, end, history: DataFrame,
                  base_pools: DataFrame | None = None) -> DataFrame:
    """NFT positions of every window ending in ``(start, end]`` from an NFT history; one row per NFT and window."""
    open_windows = history.where((F.col("liquidity") > 0) & F.col("pair").isNotNull()).select(
        F.col("own.owner").alias("owner"), F.col("pair.pool").alias("pool"),
        F.col("pair.tick_lower").alias("tick_lower"), F.col("pair.tick_upper").alias("tick_upper"), "liquidity",
        _covered(F.col("window_end"), F.col("valid_until"), start, end).alias("window_end"),
    )
    return _valued(open_windows, pool_info_by_window(rng, specs, seed, end, base_pools, start))


def backfill_nft_positions(logs: DataFrame, specs: list[EventSpec], seed: DataFrame, start, end) -> DataFrame:
    """All daily NFT snapshots for windows ending in ``(start, end]``, with no earlier state."""
    rng = between(logs, as_datetime(start), as_datetime(end))
    return nft_snapshots(rng, specs, seed, start, end, nft_history(rng, specs, end))


def wallet_daily_token_holdings(core: DataFrame, nft: DataFrame, manager: str) -> DataFrame:
    """Per window, each wallet's total of each token over direct and NFT snapshots."""
    return positions.wallet_token_holdings(core, nft, manager, extra=["window_end"]).select(
        "window_end", "owner", "token", "amount", "positions"
    )
