"""Past positions, fee income and returns against a plain replay of the decoded events."""

from collections import defaultdict

import pytest

from tickledger import jobs
from tickledger.operators import events as E
from tickledger.operators import specs as S
from tickledger.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def events(request, spark, data_root):
    """Decoded events and decimals, as plain rows in order."""
    folder = f"{data_root}/{request.param}"
    logs, sp = tables.logs(spark, folder), S.load_specs(tables.specs(spark, folder))
    kinds = {"created": E.pool_created_events, "swap": E.swap_events, "mint": E.mint_events, "burn": E.burn_events,
             "nft": E.nft_transfer_events, "more": E.increase_liquidity_events, "less": E.decrease_liquidity_events}
    rows = sorted(((r.block_number, r.log_index, kind, r) for kind, read in kinds.items() for r in read(logs, sp).collect()), key=lambda x: x[:3])
    decimals = {}
    for r in tables.token_seed(spark, folder).collect():
        address = r.address.strip().lower()
        decimals[address] = max(filter(lambda v: v is not None, [decimals.get(address), r.decimals]), default=None)
    return folder, rows, decimals


def amounts(liquidity, lo, hi, tick, price, d0, d1):
    if None in (tick, price, d0, d1) or price <= 0 or lo >= hi or max(map(abs, (lo, hi, tick))) > 887272:
        return None
    a, b, p = 1.0001 ** (lo / 2), 1.0001 ** (hi / 2), price / 2**96
    c = a if tick < lo else b if tick >= hi else min(max(p, a), b)
    return liquidity * (b - c) / (c * b) / 10**d0, liquidity * (c - a) / 10**d1


def close(got, expected):
    return (got is None) == (expected is None) and (got is None or got == pytest.approx(expected, rel=1e-6, abs=1e-12))


def test_fee_income(spark, events):
    folder, rows, decimals = events
    pools = {r.pool: r for *_, kind, r in rows if kind == "created"}
    held, income = defaultdict(int), defaultdict(lambda: [0, 0.0, 0.0])
    by_pool = defaultdict(set)
    for *_, kind, r in rows:
        if kind in ("mint", "burn"):
            key = (r.owner, r.pool, r.tick_lower, r.tick_upper)
            held[key] += int(r.amount) * (1 if kind == "mint" else -1)
            by_pool[r.pool].add(key)
        if kind == "swap" and r.pool in pools and r.liquidity > 0:
            for key in by_pool[r.pool]:
                if held[key] > 0 and key[2] <= r.tick < key[3]:
                    share = held[key] / int(r.liquidity) * pools[r.pool].fee / 1e6
                    income[key][0] += 1
                    income[key][1] += max(int(r.amount_0), 0) * share
                    income[key][2] += max(int(r.amount_1), 0) * share
    got = {(r.owner, r.pool, r.tick_lower, r.tick_upper): r for r in jobs.position_fee_income(spark, folder).collect()}
    assert got.keys() == income.keys() and got
    for key, (swaps, *fees) in income.items():
        assert got[key].swaps == swaps
        for i in (0, 1):
            d = decimals.get(pools[key[1]][f"token_{i}"])
            assert close(got[key][f"fees_{i}"], None if d is None else fees[i] / 10**d)


def test_returns(spark, events):
    folder, rows, decimals = events
    pools, swaps, held, flows = {}, {}, defaultdict(int), defaultdict(lambda: {"mint": [0, 0, 0], "burn": [0, 0, 0]})
    for *_, kind, r in rows:
        if kind == "created":
            pools[r.pool] = r
        if kind == "swap":
            swaps[r.pool] = r
        if kind in ("mint", "burn"):
            key = (r.owner, r.pool, r.tick_lower, r.tick_upper)
            held[key] += int(r.amount) * (1 if kind == "mint" else -1)
            flow = flows[key][kind]
            flow[0] += 1
            flow[1] += int(r.amount_0)
            flow[2] += int(r.amount_1)
    expected = {}
    for key, flow in flows.items():
        pool, swap = pools.get(key[1]), swaps.get(key[1])
        if not pool or not swap or not flow["mint"][0] or held[key] < 0 or int(swap.sqrt_price_x96) <= 0:
            continue
        d0, d1 = decimals.get(pool.token_0), decimals.get(pool.token_1)
        if not d0 or not d1:
            continue
        price = (int(swap.sqrt_price_x96) / 2**96) ** 2 * 10.0 ** (d0 - d1)
        now = amounts(held[key], *key[2:], swap.tick, int(swap.sqrt_price_x96), d0, d1)
        deposited, withdrawn = (flow[k][1] / 10**d0 * price + flow[k][2] / 10**d1 for k in ("mint", "burn"))
        worth = None if now is None else now[0] * price + now[1]
        expected[key] = deposited, withdrawn, worth, None if worth is None or not deposited else (withdrawn + worth) / deposited
    got = {(r.owner, r.pool, r.tick_lower, r.tick_upper): r for r in jobs.position_returns(spark, folder).collect()}
    assert got.keys() == expected.keys() and got
    for key, values in expected.items():
        assert all(close(got[key][name], v) for name, v in zip(("deposited", "withdrawn", "held", "ratio"), values)), key


def test_past_positions(spark, events):
    folder, rows, decimals = events
    got = defaultdict(list)
    for r in jobs.position_history_lookup(spark, folder).collect():
        got[r.lookup_id].append(r)
    moves = [x for x in rows if x[2] != "swap"]
    answers = 0
    for q in tables.read_table(spark, folder, "position_lookups").collect():
        pools, direct, nfts, owner, pair, last_mint = {}, defaultdict(int), defaultdict(int), {}, {}, {}
        for block, index, kind, r in moves:
            if r.block_timestamp > q.as_of:
                continue
            if kind == "created":
                pools[r.pool] = r
            elif kind in ("mint", "burn"):
                direct[r.owner, r.pool, r.tick_lower, r.tick_upper] += int(r.amount) * (1 if kind == "mint" else -1)
                if kind == "mint":
                    last_mint[block, index] = (r.pool, r.tick_lower, r.tick_upper)
            elif kind in ("more", "less"):
                nfts[r.token_id] += int(r.liquidity) * (1 if kind == "more" else -1)
            else:
                owner[r.token_id] = r.owner
                if r.is_mint and (block, index - 1) in last_mint:
                    pair[r.token_id] = last_mint[block, index - 1]
        wallet = q.wallet.lower()
        expected = {(None, *k[1:]): v for k, v in direct.items() if k[0] == wallet and v > 0}
        expected |= {(t, *pair[t]): v for t, v in nfts.items() if v > 0 and t in pair and owner[t] == wallet}
        found = {(r.token_id, r.pool, r.tick_lower, r.tick_upper): r for r in got[q.lookup_id]}
        assert {k: int(r.liquidity) for k, r in found.items()} == expected and len(found) == len(got[q.lookup_id])
        for key, r in found.items():
            swap = next((s for *_, kind, s in reversed(rows) if kind == "swap" and s.pool == r.pool and s.block_timestamp <= q.as_of), None)
            pool = pools.get(r.pool)
            d = [pool and decimals.get(pool[f"token_{i}"]) for i in (0, 1)]
            value = amounts(int(r.liquidity), r.tick_lower, r.tick_upper, swap and swap.tick, swap and int(swap.sqrt_price_x96), *d)
            assert r.wallet == wallet and r.as_of == q.as_of
            assert (r.amounts is None) == (value is None)
            assert value is None or close(r.amounts.amount_0, value[0]) and close(r.amounts.amount_1, value[1])
            answers += 1
    assert answers > 0
