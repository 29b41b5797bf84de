"""Builds small log tables for tests. Every hash, address and amount here is made up."""

from __future__ import annotations

import datetime as dt

from tickledger.sources import tables

# Made-up event signature topics and contracts for the test specs.
T_POOL_CREATED = "0x" + "a1" * 32
T_MINT = "0x" + "a2" * 32
T_BURN = "0x" + "a3" * 32
T_SWAP = "0x" + "a4" * 32
T_INC = "0x" + "a5" * 32
T_DEC = "0x" + "a6" * 32
T_TRANSFER = "0x" + "a7" * 32
T_DEPOSIT = "0x" + "a8" * 32
T_WITHDRAW = "0x" + "a9" * 32
MANAGER = "0x" + "c0" * 20
VAULT = "0x" + "c1" * 20
FACTORY = "0x" + "c2" * 20
START = dt.datetime(2025, 5, 1)


def addr(i: int) -> str:
    return "0x" + format(i, "040x")


def word(v: int) -> str:
    """32-byte two's-complement word of ``v``."""
    return format(v % (1 << 256), "064x")


def topic(v) -> str:
    return "0x" + (word(int(v, 16)) if isinstance(v, str) else word(v))


def data(*vals) -> str:
    return "0x" + "".join(word(int(v, 16)) if isinstance(v, str) else word(v) for v in vals)


def _inp(name, type_, indexed):
    return {"name": name, "type": type_, "indexed": indexed}


def spec_rows():
    pool_created = [_inp("token0", "address", True), _inp("token1", "address", True), _inp("fee", "uint24", True),
                    _inp("tickSpacing", "int24", False), _inp("pool", "address", False)]
    mint = [_inp("sender", "address", False), _inp("owner", "address", True), _inp("tickLower", "int24", True),
            _inp("tickUpper", "int24", True), _inp("amount", "uint128", False), _inp("amount0", "uint256", False),
            _inp("amount1", "uint256", False)]
    burn = [_inp("owner", "address", True), _inp("tickLower", "int24", True), _inp("tickUpper", "int24", True),
            _inp("amount", "uint128", False), _inp("amount0", "uint256", False), _inp("amount1", "uint256", False)]
    swap = [_inp("sender", "address", True), _inp("recipient", "address", True), _inp("amount0", "int256", False),
            _inp("amount1", "int256", False), _inp("sqrtPriceX96", "uint160", False), _inp("liquidity", "uint128", False),
            _inp("tick", "int24", False)]
    inc = [_inp("tokenId", "uint256", True), _inp("liquidity", "uint128", False), _inp("amount0", "uint256", False),
           _inp("amount1", "uint256", False)]
    transfer = [_inp("from", "address", True), _inp("to", "address", True), _inp("tokenId", "uint256", True)]
    deposit = [_inp("depositor", "address", True), _inp("recipient", "address", True), _inp("amount0", "uint256", False),
               _inp("amount1", "uint256", False), _inp("lpShares", "uint256", False)]
    withdraw = [_inp("recipient", "address", True), _inp("shares", "uint256", False), _inp("amount0", "uint256", False),
                _inp("amount1", "uint256", False)]
    rows = []
    for p in ("pool_core_mainnet", "position_nft_mainnet"):
        rows += [(p, "PoolCreated", T_POOL_CREATED, None, START, pool_created), (p, "Mint", T_MINT, None, START, mint),
                 (p, "Swap", T_SWAP, None, START, swap)]
    rows += [("pool_core_mainnet", "Burn", T_BURN, None, START, burn),
             ("position_nft_mainnet", "IncreaseLiquidity", T_INC, MANAGER, START, inc),
             ("position_nft_mainnet", "DecreaseLiquidity", T_DEC, MANAGER, START, inc),
             ("position_nft_mainnet", "Transfer", T_TRANSFER, MANAGER, START, transfer),
             ("vault_mainnet", "Deposit", T_DEPOSIT, VAULT, START, deposit),
             ("vault_mainnet", "Withdraw", T_WITHDRAW, VAULT, START, withdraw)]
    return rows


def specs_df(spark):
    return spark.createDataFrame(spec_rows(), tables.EVENT_SPECS)


class Logs:
    """Accumulates log rows; block numbers and times follow one block every 12 seconds."""

    def __init__(self, t0: dt.datetime = dt.datetime(2025, 6, 1)):
        self.t0 = t0
        self.rows = []

    def at(self, block: int) -> dt.datetime:
        return self.t0 + dt.timedelta(seconds=12 * block)

    def add(self, block: int, index: int, address: str, topics: list[str], data_hex: str | None, when=None):
        when = when or self.at(block)
        self.rows.append((block, when, "0x" + format(block * 1000 + index, "064x"), index, address, topics, data_hex))
        return self

    def pool_created(self, block, index, pool, token0, token1, fee=3000, spacing=60):
        return self.add(block, index, FACTORY, [T_POOL_CREATED, topic(token0), topic(token1), topic(fee)], data(spacing, pool))

    def mint(self, block, index, pool, owner, lo, hi, amount, a0=1, a1=1, sender=None, when=None):
        return self.add(block, index, pool, [T_MINT, topic(owner), topic(lo), topic(hi)],
                        data(sender or owner, amount, a0, a1), when)

    def burn(self, block, index, pool, owner, lo, hi, amount, when=None):
        return self.add(block, index, pool, [T_BURN, topic(owner), topic(lo), topic(hi)], data(amount, 0, 0), when)

    def swap(self, block, index, pool, sqrt_price, liquidity, tick, a0=5, a1=-5, when=None):
        return self.add(block, index, pool, [T_SWAP, topic(addr(7)), topic(addr(8))],
                        data(a0, a1, sqrt_price, liquidity, tick), when)

    def nft_transfer(self, block, index, token_id, frm, to, emitter=MANAGER, when=None):
        return self.add(block, index, emitter, [T_TRANSFER, topic(frm), topic(to), topic(token_id)], "0x", when)

    def increase(self, block, index, token_id, liquidity, when=None):
        return self.add(block, index, MANAGER, [T_INC, topic(token_id)], data(liquidity, 0, 0), when)

    def decrease(self, block, index, token_id, liquidity, when=None):
        return self.add(block, index, MANAGER, [T_DEC, topic(token_id)], data(liquidity, 0, 0), when)

    def df(self, spark):
        return spark.createDataFrame(self.rows, tables.CHAIN_LOGS)
