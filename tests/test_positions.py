import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

import tickledger.operators as ops_pkg
from tickledger import jobs
from tickledger.operators import positions as PS
from tickledger.operators import specs as S
from tickledger.plans import snapshot as SN
from tests import logbuilder as L

# Valuation cases: L = 10^18, range [-600, 600], both decimals 18, worked out
# from the whitepaper formulas with 80-digit decimals.
CASES = [
    (-1200, 74614497345217746613916878337, 0.060005999255050, 0.0),
    (-600, 76886731765546235930195592750, 0.060005999255050, 0.0),
    (0, 79228162514264337593543950336, 0.029553010879137, 0.029553010879137),
    (300, 80425482538613550732120052346, 0.014665689267180, 0.044665314211095),
    (600, 81640896826356156310682304526, 0.0, 0.060005999255050),
    (1200, 84127106108408273045668369098, 0.0, 0.060005999255050),
]


def test_valuation_cases(spark):
    rows = [(str(10**18), -600, 600, t, float(p), 18, 18) for t, p, _, _ in CASES]
    df = spark.createDataFrame(rows, "L string, lo int, hi int, tick int, p double, d0 int, d1 int")
    out = df.select(
        PS.amounts(F.col("L").cast("decimal(38,0)"), F.col("lo"), F.col("hi"), F.col("tick"), F.col("p"), F.col("d0"), F.col("d1")).alias("a")
    ).collect()
    for (tick, _, a0, a1), r in zip(CASES, out):
        assert math.isclose(r.a.amount_0, a0, abs_tol=1e-12), tick
        assert math.isclose(r.a.amount_1, a1, abs_tol=1e-12), tick
        assert r.a.amount_0 >= 0 and r.a.amount_1 >= 0


def test_unvaluable_inputs_give_null(spark):
    rows = [(100, 600, -600, 0, 2.0**96), (100, -600, 600, 0, 0.0), (100, -900000, 600, 0, 2.0**96), (None, -600, 600, 0, 2.0**96)]
    df = spark.createDataFrame(rows, "L int, lo int, hi int, tick int, p double")
    out = df.select(PS.amounts(F.col("L"), F.col("lo"), F.col("hi"), F.col("tick"), F.col("p"), F.lit(6), F.lit(6)).alias("a")).collect()
    assert all(r.a is None for r in out)


def _duckdb(d):
    con = duckdb.connect()
    for t in ("chain_logs", "event_specs", "token_seed"):
        con.sql(f"create view {t} as select * from '{d}/{t}.parquet'")
    return con


def test_flagship_plan_stays_on_the_jvm(spark, sf01):
    plan = jobs.core_positions(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_closed_and_negative_positions_are_not_valued(spark):
    pool, t0, t1 = L.addr(0x100), L.addr(0x200), L.addr(0x300)
    a, b, c = L.addr(1), L.addr(2), L.addr(3)
    logs = (
        L.Logs()
        .pool_created(1, 0, pool, t0, t1)
        .mint(2, 0, pool, a, -60, 60, 10**30 + 1)
        .burn(3, 0, pool, a, -60, 60, 10**30)
        .mint(4, 0, pool, b, -60, 60, 100)
        .burn(5, 0, pool, b, -60, 60, 100)
        .burn(6, 0, pool, c, -60, 60, 40)
        .swap(7, 0, pool, 2**96, 10**20, 0)
    )
    seed = spark.createDataFrame([(t0, "A", "A", 6, "erc20"), (t1.upper().replace("0X", "0x"), "B", "B", 8, "erc20")],
                                 "address string, name string, symbol string, decimals int, type string")
    sp = S.load_specs(L.specs_df(spark))
    change = {r.owner: int(r.liquidity) for r in SN.core_change(logs.df(spark), sp).collect()}
    assert change == {a: 1, b: 0, c: -40}
    pos = SN.core_positions(logs.df(spark), sp, seed).collect()
    assert [(p.owner, p.token_1) for p in pos] == [(a, t1)]


def test_cleaned_layout_gives_the_same_positions(spark, sf01, tmp_path):
    from tickledger.operators import logs as LG
    from tickledger.sources import tables

    clean, _ = LG.clean_chain_logs(tables.logs(spark, sf01))
    out = str(tmp_path / "clean")
    LG.with_topic0(clean).write.partitionBy("block_date").parquet(out)
    stored = spark.read.parquet(out)
    sp = S.load_specs(tables.specs(spark, sf01))
    seed = tables.token_seed(spark, sf01)
    got = SN.core_positions(stored, sp, seed)
    assert "topic0" in got._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1][:400]
    assert sorted(map(str, got.collect())) == sorted(map(str, jobs.core_positions(spark, sf01).collect()))


def test_time_range_prunes_date_partitions(spark, sf01, tmp_path):
    from tickledger.functions.time import between
    from tickledger.operators import logs as LG
    from tickledger.sources import tables

    clean, _ = LG.clean_chain_logs(tables.logs(spark, sf01))
    out = str(tmp_path / "clean")
    LG.with_topic0(clean).write.partitionBy("block_date").parquet(out)
    day = between(spark.read.parquet(out), "2025-06-03 00:00:00", "2025-06-04 00:00:00")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(block_date" in plan and "block_date#" in plan.split("PartitionFilters")[1][:300]
    raw = between(tables.logs(spark, sf01), "2025-06-03 00:00:00", "2025-06-04 00:00:00")
    assert day.count() == raw.select("block_number", "log_index").distinct().count() - raw.where(LG.malformed_reason(raw).isNotNull()).select("block_number", "log_index").distinct().count()
