"""Catching up: two calls equal one, also after a stop between any two writes. All logs here are made up for the tests."""

import datetime as dt
import os

import pytest

from tests.logbuilder import T_MINT, Logs, addr, specs_df
from tickledger.operators import specs as S
from tickledger.sources import tables
from tickledger.sources.store import Store

DAY = 7200  # blocks
START, MIDDLE, END = dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 3), dt.datetime(2025, 6, 4, 12)


class Stopped(Exception):
    pass


class StoppingStore(Store):
    """Stops in place of its n-th write."""

    def __init__(self, spark, root, n):
        super().__init__(spark, root)
        self.left = n

    def _step(self):
        self.left -= 1
        if self.left < 0:
            raise Stopped

    def write_version(self, *args):
        self._step()
        return super().write_version(*args)

    def append_partition(self, *args):
        self._step()
        return super().append_partition(*args)

    def upsert(self, *args):
        self._step()
        return super().upsert(*args)

    def commit(self, *args):
        self._step()
        return super().commit(*args)


@pytest.fixture(scope="module")
def inputs(spark):
    logs, a, b = Logs(START), addr(101), addr(102)
    price = 2**96
    for i, pool in enumerate((a, b)):
        logs.pool_created(1 + i, 0, pool, addr(201), addr(202 + i))
        for day in range(4):
            logs.swap(day * DAY + 50 + i, 1, pool, price, 1000, day)
    logs.mint(10, 1, a, addr(1), -60, 60, 500).mint(10, 1, a, addr(1), -60, 60, 500)
    logs.mint(DAY + 10, 1, a, addr(2), -60, 60, 70).burn(2 * DAY + 10, 1, a, addr(1), -60, 60, 500)
    logs.mint(20, 4, b, addr(3), 0, 60, 9).nft_transfer(20, 5, 7, addr(0), addr(3)).increase(20, 6, 7, 9)
    logs.nft_transfer(DAY + 20, 1, 7, addr(3), addr(4)).decrease(3 * DAY + 20, 1, 7, 2)
    logs.add(2 * DAY + 30, 2, a, [T_MINT], "0x")
    seed = spark.createDataFrame([(addr(n), "n", "s", 6, "erc20") for n in (201, 202, 203)], tables.TOKENS)
    rows = [("pool_core_mainnet", START, "", None, START), ("position_nft_mainnet", START, "", False, START),
            ("vault_mainnet", START, "", True, START), ("unknown", None, "", None, START)]
    return logs.df(spark), S.load_specs(specs_df(spark)), seed, spark.createDataFrame(rows, tables.PROTOCOL_CURSORS)


def test_an_upsert_leaves_other_buckets_alone(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = spark.range(200).selectExpr("id", "id * 2 as v")
    assert store.keep("numbers", rows, ["id"]).count() == 200
    files = {os.path.join(d, f) for d, _, names in os.walk(tmp_path / "numbers") for f in names}
    kept = store.keep("numbers", rows.selectExpr("id", "if(id = 5, -1, v) as v").where("id < 100"), ["id"])
    assert {r.id: r.v for r in kept.collect()} == {i: -1 if i == 5 else 2 * i for i in range(200)}
    new = {os.path.join(d, f) for d, _, names in os.walk(tmp_path / "numbers") for f in names} - files
    assert len({f.split("bucket=")[1].split("/")[0] for f in new if "bucket=" in f}) == 1
