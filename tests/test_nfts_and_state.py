import datetime as dt

from pyspark.sql import functions as F

from tickledger import jobs
from tickledger.operators import events as E
from tickledger.operators import liquidity as LQ
from tickledger.operators import nfts as N
from tickledger.operators import specs as S
from tickledger.plans import snapshot as SN
from tests import logbuilder as L

DAY = 7200  # blocks per day at 12 s


def _sp(spark):
    return S.load_specs(L.specs_df(spark))


def test_pairing_needs_the_mint_one_log_before(spark):
    pool, a = L.addr(0x100), L.addr(1)
    logs = (
        L.Logs()
        .mint(1, 0, pool, L.MANAGER, -60, 60, 100)
        .nft_transfer(1, 1, 10, L.addr(0), a)        # paired
        .mint(2, 0, pool, L.MANAGER, -120, 120, 100)
        .nft_transfer(2, 2, 11, L.addr(0), a)        # two logs later: not paired
        .nft_transfer(3, 0, 12, L.addr(0), a)        # no mint in the block
    )
    df, sp = logs.df(spark), _sp(spark)
    transfers, mints = E.nft_transfer_events(df, sp), E.mint_events(df, sp)
    assert [(r.token_id, r.tick_lower) for r in N.nft_mint_pairs(transfers, mints).collect()] == [(10, -60)]
    unpaired = {r.token_id: r.gap for r in N.unpaired_nft_mints(transfers, mints).collect()}
    assert unpaired == {11: 2, 12: None}


def test_later_decrease_and_transfer_count(spark):
    pool, a, b = L.addr(0x100), L.addr(1), L.addr(2)
    logs = (
        L.Logs()
        .mint(1, 0, pool, L.MANAGER, -60, 60, 100)
        .nft_transfer(1, 1, 10, L.addr(0), a)
        .increase(1, 2, 10, 100)
        .decrease(DAY + 5, 0, 10, 40)
        .nft_transfer(DAY + 6, 0, 10, a, b)
        .decrease(DAY + 7, 0, 99, 5)                 # an NFT never minted: dropped
    )
    out = SN.nft_change(logs.df(spark), _sp(spark)).collect()
    assert [(r.token_id, int(r.liquidity), r.owner, r.pool) for r in out] == [(10, 60, b, pool)]


def test_state_does_not_depend_on_the_split(spark, sf01):
    whole = {tuple(r[:4]): r.liquidity for r in jobs.core_liquidity_change(spark, sf01).collect()}
    for split in ("2025-06-05 00:00:00", "2025-06-15 00:00:00", "2025-06-28 13:00:00"):
        state = {tuple(r[:4]): r.liquidity for r in jobs.core_liquidity_state(spark, sf01, split=split).collect()}
        assert state == whole


def test_roll_back_restarts_from_the_change(spark):
    prev = spark.createDataFrame([("a", "p", -1, 1, 100)], "owner string, pool string, tick_lower int, tick_upper int, liquidity int")
    change = spark.createDataFrame([("a", "p", -1, 1, 5)], "owner string, pool string, tick_lower int, tick_upper int, liquidity int")
    prev = prev.withColumn("liquidity", F.col("liquidity").cast("decimal(38,0)"))
    change = change.withColumn("liquidity", F.col("liquidity").cast("decimal(38,0)"))
    assert int(LQ.core_liquidity_state(prev, change).first().liquidity) == 105
    assert int(LQ.core_liquidity_state(prev, change, roll_back=True).first().liquidity) == 5


def test_nft_state_matches_whole_range(spark, sf01):
    whole = {r.token_id: (r.liquidity, r.owner) for r in jobs.nft_liquidity_change(spark, sf01).collect()}
    state = {r.token_id: (r.liquidity, r.owner) for r in jobs.nft_liquidity_state(spark, sf01).collect()}
    assert state == whole


def test_latest_swap_ignores_block_time(spark):
    pool = L.addr(0x100)
    t = dt.datetime(2025, 6, 2)
    logs = (
        L.Logs()
        .swap(5, 1, pool, 2**96, 1, 10, when=t)
        .swap(5, 2, pool, 2**96, 1, 20, when=t - dt.timedelta(hours=1))   # later log, earlier stamp: still wins
        .swap(4, 9, pool, 2**96, 1, 30, when=t + dt.timedelta(hours=1))
    )
    r = SN.last_swaps(logs.df(spark), _sp(spark)).first()
    assert (r.block_number, r.log_index, r.tick) == (5, 2, 20)
