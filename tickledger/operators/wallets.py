"""What wallets hold outside pools, from token transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import wide
from ..functions.time import window_end

#: Tokens are issued from this address and destroyed by sending them to it.
NOBODY = "0x" + "0" * 40


def wallet_balance_history(transfers: DataFrame) -> DataFrame:
    """Every wallet's balance of each token after each day with transfers, valid until the next such day.

    Transfers are summed per day before the running balance, so busy wallets and tokens
    are reduced where their rows lie. Values that aren't whole numbers are ignored. Balances can be
    negative where earlier transfers are missing.
    """
    once = transfers.where(F.col("value").rlike(r"\A[0-9]+\z")).select(
        "transaction_hash", "log_index", F.lower("token_address").alias("token"), F.lower("from_address").alias("giver"),
        F.lower("to_address").alias("taker"), F.regexp_replace("value", "^0+(?=.)", "").alias("value"), window_end(F.col("block_timestamp")).alias("window_end"),
    ).dropDuplicates(["transaction_hash", "log_index"])
    sides = F.array(F.struct(F.col("giver").alias("wallet"), F.lit(-1).alias("sign")), F.struct(F.col("taker").alias("wallet"), F.lit(1).alias("sign")))
    moved = [(p * F.col("side.sign")).cast(wide.EXACT) for p in wide.parts(F.col("value"))]
    names = [f"part{k}" for k in range(wide.PARTS)]
    moves = once.withColumn("side", F.explode(sides)).where(F.col("side.wallet") != NOBODY).select(
        F.col("side.wallet").alias("wallet"), "token", "window_end", *[m.alias(n) for m, n in zip(moved, names)]
    )
    daily = moves.groupBy("wallet", "token", "window_end").agg(*[F.sum(n).cast(wide.EXACT).alias(n) for n in names])
    days = Window.partitionBy("wallet", "token").orderBy("window_end")
    upto = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = daily.select("wallet", "token", "window_end", *[F.sum(n).over(upto).cast(wide.EXACT).alias(n) for n in names], F.lead("window_end").over(days).alias("valid_until"))
    return held.select("wallet", "token", "window_end", wide.text([F.col(n) for n in names]).alias("balance"), "valid_until")
