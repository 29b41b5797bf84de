"""Vault flows: daily deposits and withdrawals, and share balances per holder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import abi, wide
from ..functions.time import window_end


def _d(c: str):
    return abi.text_to_double(F.col(c))


def vault_daily_flows(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Per UTC day: counts and base-unit sums of deposits and withdrawals."""
    dep = deposits.select(
        window_end(F.col("block_timestamp")).alias("window_end"), F.lit(1).alias("deposit"), F.lit(0).alias("withdrawal"),
        _d("amount_0").alias("da0"), _d("amount_1").alias("da1"), _d("lp_shares").alias("ds"),
        F.lit(0.0).alias("wa0"), F.lit(0.0).alias("wa1"), F.lit(0.0).alias("ws"),
    )
    wd = withdrawals.select(
        window_end(F.col("block_timestamp")).alias("window_end"), F.lit(0).alias("deposit"), F.lit(1).alias("withdrawal"),
        F.lit(0.0).alias("da0"), F.lit(0.0).alias("da1"), F.lit(0.0).alias("ds"),
        _d("amount_0").alias("wa0"), _d("amount_1").alias("wa1"), _d("shares").alias("ws"),
    )
    return dep.unionByName(wd).groupBy("window_end").agg(
        F.sum("deposit").cast("bigint").alias("deposits"),
        F.sum("withdrawal").cast("bigint").alias("withdrawals"),
        F.sum("da0").alias("deposit_amount_0"),
        F.sum("da1").alias("deposit_amount_1"),
        F.sum("ds").alias("deposit_shares"),
        F.sum("wa0").alias("withdraw_amount_0"),
        F.sum("wa1").alias("withdraw_amount_1"),
        F.sum("ws").alias("withdraw_shares"),
    )


def vault_share_balances(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Share balance of every holder at the end of each day it changed, as exact decimal text.

    Deposits credit their ``lp_shares`` to the recipient; withdrawals debit
    their ``shares`` from the recipient named in the event, the only holder
    the event carries.
    """
    def moves(events: DataFrame, shares: str, side: str) -> DataFrame:
        zero = F.lit(0).cast(wide.EXACT)
        split = wide.parts(F.col(shares))
        columns = [(split[k] if s == side else zero).alias(f"{s}{k}") for s in ("in", "out") for k in range(wide.PARTS)]
        return events.select(F.col("recipient").alias("holder"), window_end(F.col("block_timestamp")).alias("window_end"), *columns)

    both = moves(deposits, "lp_shares", "in").unionByName(moves(withdrawals, "shares", "out"))
    names = [f"{s}{k}" for s in ("in", "out") for k in range(wide.PARTS)]
    daily = both.groupBy("holder", "window_end").agg(*[F.sum(c).cast(wide.EXACT).alias(c) for c in names])
    w = Window.partitionBy("holder").orderBy("window_end")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = [F.sum(F.col(f"in{k}") - F.col(f"out{k}")).over(upto).cast(wide.EXACT).alias(f"kept{k}") for k in range(wide.PARTS)]
    return daily.select("*", *kept, F.lead("window_end").over(w).alias("valid_until")).select(
        "holder", "window_end",
        *[wide.text([F.col(f"{c}{k}") for k in range(wide.PARTS)]).alias(n) for c, n in (("in", "shares_in"), ("out", "shares_out"), ("kept", "balance"))],
        "valid_until",
    )
