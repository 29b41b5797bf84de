import datetime as dt
from tickledger.plans import tokens as TP
from tickledger.session import new_run_dir
from tickledger.sources import tables
from tickledger.sources.store import Store


def _abi_string(s: str) -> str:
    b = s.encode()
    pad = b + b"\0" * (-len(b) % 32)
    return "0x" + format(32, "064x") + format(len(b), "064x") + pad.hex()


def _bytes32(s: str) -> str:
    return "0x" + (s.encode() + b"\0" * (32 - len(s.encode()))).hex()


def _uint(v: int) -> str:
    return "0x" + format(v, "064x")


def test_seed_load_replaces_cursor_rows(spark):
    store = Store(spark, new_run_dir(spark, "test_seed_cursor"))
    seed = spark.createDataFrame([("0xAB", "A", "A", 6, "erc20")], tables.TOKENS)
    old = spark.createDataFrame([(1, dt.datetime(2025, 6, 1)), (1, dt.datetime(2025, 6, 2))], tables.TOKEN_CURSORS)
    TP.init_from(store, seed, old)
    TP.load_seed(spark, store, seed)
    rows = store.read("token_cursors").collect()
    assert [(r.chain, r.last_block_timestamp) for r in rows] == [(1, dt.datetime(2023, 12, 26, 23, 59, 59))]
    assert [r.address for r in store.read("tokens").collect()] == ["0xab"]
