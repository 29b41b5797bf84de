"""Price series, market depth, time in range and balances against a plain replay; new tokens are emitted once."""

import datetime as dt
from collections import defaultdict

import pytest

from tickledger import jobs
from tickledger.operators import events as E
from tickledger.operators import specs as S
from tickledger.sources import tables
from tickledger.streaming import decode, state

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def first_end(t, step):
    """The first multiple of ``step`` at or after ``t``."""
    past = (t - dt.datetime(2020, 1, 1)) % step
    return t if not past else t - past + step


def replay_key(r):
    return r.block_number, r.log_index


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def chain(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    logs, sp = tables.logs(spark, folder), S.load_specs(tables.specs(spark, folder))
    swaps = sorted(E.swap_events(logs, sp).collect(), key=replay_key)
    moves = sorted(E.core_moves(logs, sp).distinct().collect(), key=replay_key)
    end = max(r[0] for r in logs.select("block_timestamp").collect())
    by_pool = defaultdict(list)
    for s in swaps:
        by_pool[s.pool].append(s)
    return folder, by_pool, moves, end


def usable_pools(spark, folder):
    return {r.pool: r for r in jobs.pool_dimension(spark, folder).collect() if (r.decimals_0 or 0) > 0 and (r.decimals_1 or 0) > 0}


def test_hourly_prices(spark, chain):
    folder, by_pool, _, end = chain
    expected = {}
    for pool, p in usable_pools(spark, folder).items():
        steps = [(s.block_timestamp, (int(s.sqrt_price_x96) / 2**96) ** 2 * 10.0 ** (p.decimals_0 - p.decimals_1)) for s in by_pool[pool] if int(s.sqrt_price_x96) > 0]
        if not steps:
            continue
        hour, price, at = first_end(steps[0][0], HOUR), None, 0
        while hour <= first_end(end, HOUR):
            since, opened = (steps[0][0], steps[0][1]) if price is None else (hour - HOUR, price)
            price, seen, area, t = opened, [opened], 0.0, since
            n = at
            while at < len(steps) and steps[at][0] <= hour:
                area += price * (steps[at][0] - t).total_seconds()
                t, price = steps[at]
                seen.append(price)
                at += 1
            area += price * (hour - t).total_seconds()
            span = (hour - since).total_seconds()
            expected[pool, hour] = (opened, max(seen), min(seen), price, area / span if span else price, at - n)
            hour += HOUR
    got = {(r.pool, r.window_end): tuple(r)[2:] for r in jobs.pool_hourly_prices(spark, folder).collect()}
    assert got.keys() == expected.keys() and got
    for key, row in expected.items():
        assert got[key] == pytest.approx(row, rel=1e-9)


def test_market_depth(spark, chain):
    folder, by_pool, moves, _ = chain
    held = defaultdict(int)
    for m in moves:
        held[m.pool, m.owner, m.tick_lower, m.tick_upper] += int(m.liquidity)
    expected = {}
    for pool, p in usable_pools(spark, folder).items():
        if not by_pool[pool] or int(by_pool[pool][-1].sqrt_price_x96) <= 0:
            continue
        now = int(by_pool[pool][-1].sqrt_price_x96) / 2**96
        for percent in (-10, -5, -2, -1, 1, 2, 5, 10):
            paid = [0.0, 0.0]
            for (at, _, low, high), liquidity in held.items():
                if at == pool and liquidity > 0 and low < high and max(abs(low), abs(high)) <= 887272:
                    a, b = 1.0001 ** (low / 2), 1.0001 ** (high / 2)
                    c, d = (min(max(x, a), b) for x in (now, now * (1 + percent / 100) ** 0.5))
                    paid[0] += liquidity * (1 / d - 1 / c)
                    paid[1] += liquidity * (d - c)
            expected[pool, percent] = paid[0] / 10**p.decimals_0, paid[1] / 10**p.decimals_1
    got = {(r.pool, r.move_percent): (r.amount_0, r.amount_1) for r in jobs.pool_market_depth(spark, folder).collect()}
    assert got.keys() == expected.keys() and any(x != (0, 0) for x in got.values())
    for key, row in expected.items():
        assert got[key] == pytest.approx(row, rel=1e-6, abs=1e-12)


def test_time_in_range(spark, chain):
    folder, by_pool, moves, end = chain
    changes = defaultdict(list)
    for m in moves:
        changes[m.owner, m.pool, m.tick_lower, m.tick_upper].append((m.block_timestamp, int(m.liquidity)))
    expected = {}
    for key, own in changes.items():
        swaps = by_pool[key[1]]
        moments = sorted({t for t, _ in own} | {s.block_timestamp for s in swaps} | {end})
        opened = inside = dt.timedelta()
        held, tick, i, j = 0, None, 0, 0
        own.sort(key=lambda x: x[0])
        swaps = sorted(swaps, key=lambda s: s.block_timestamp)
        newest = (-1, -1)
        for t, following in zip(moments, moments[1:]):
            while i < len(own) and own[i][0] <= t:
                held += own[i][1]
                i += 1
            while j < len(swaps) and swaps[j].block_timestamp <= t:
                if replay_key(swaps[j]) > newest:
                    newest, tick = replay_key(swaps[j]), swaps[j].tick
                j += 1
            if held > 0:
                opened += following - t
                if tick is not None and key[2] <= tick < key[3]:
                    inside += following - t
        if opened:
            expected[key] = opened // dt.timedelta(seconds=1), inside // dt.timedelta(seconds=1)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.position_time_in_range(spark, folder).collect()}
    assert got == expected and any(0 < b < a for a, b in got.values())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_balance_history(spark, data_root, name):
    once, daily = {}, defaultdict(int)
    for r in tables.read_table(spark, f"{data_root}/{name}", "token_transfers").collect():
        once[r.transaction_hash, r.log_index] = r
    for r in once.values():
        if r.value is not None and r.value.isascii() and r.value.isdigit():
            for wallet, sign in ((r.from_address, -1), (r.to_address, 1)):
                if wallet is not None and wallet.lower() != "0x" + "0" * 40:
                    daily[wallet.lower(), r.token_address.lower(), first_end(r.block_timestamp, DAY)] += sign * int(r.value)
    expected, last, total = {}, {}, defaultdict(int)
    for wallet, token, day in sorted(daily):
        total[wallet, token] += daily[wallet, token, day]
        if (wallet, token) in last:
            expected[wallet, token, last[wallet, token]][1] = day
        last[wallet, token] = day
        expected[wallet, token, day] = [str(total[wallet, token]), None]
    got = {tuple(r)[:3]: list(r)[3:] for r in jobs.wallet_balance_history(spark, f"{data_root}/{name}").collect()}
    assert got == expected and got


def test_a_new_token_is_emitted_once(spark, tmp_path):
    # Transfers made up for the test.
    seed = spark.createDataFrame([("0xknown",)], "address string").selectExpr("address", "cast(null as int) decimals")
    folder, root = str(tmp_path / "transfers"), str(tmp_path / "state")

    def arrive(*rows):
        moved = [(token, "a", "b", "1", f"t{token}{second}", 1, 1, dt.datetime(2025, 6, 1, 0, 0, second)) for token, second in rows]
        spark.createDataFrame(moved, tables.TOKEN_TRANSFERS).coalesce(1).write.mode("append").parquet(folder)
        decode.keep_new_tokens(state.file_stream(spark, folder, tables.TOKEN_TRANSFERS), seed, root)
        emitted = spark.read.parquet(f"{root}/new_tokens/data").collect()
        return sorted((r.token_address, r.first_seen.second) for r in emitted)

    assert arrive(("0xA", 9), ("0xknown", 1), ("0xb", 5)) == [("0xa", 9), ("0xb", 5)]
    assert arrive(("0xa", 9), ("0xb", 7), ("0xb", 5)) == [("0xa", 9), ("0xb", 5)]
    assert arrive(("0xa", 3), ("0xc", 2)) == [("0xa", 3), ("0xa", 9), ("0xb", 5), ("0xc", 2)]
    assert sorted((r.token_address, r.first_seen.second) for r in decode.new_tokens(spark, root).collect()) == [("0xa", 3), ("0xb", 5), ("0xc", 2)]
