"""Queries without reference SQL, checked against plain-Python computations on collected rows."""

import math
from collections import defaultdict

from tickledger import jobs
from tickledger.operators import pools


def test_vault_share_balances(spark, sf01):
    dep = jobs.vault_deposit_events(spark, sf01).collect()
    wd = jobs.vault_withdraw_events(spark, sf01).collect()
    final = defaultdict(int)
    for r in dep:
        final[r.recipient] += int(r.lp_shares)
    for r in wd:
        final[r.recipient] -= int(r.shares)
    rows = jobs.vault_share_balances(spark, sf01).collect()
    last = {r.holder: int(r.balance) for r in rows if r.valid_until is None}
    assert last == dict(final)


def test_pool_tick_liquidity(spark, sf01):
    change = jobs.core_liquidity_change(spark, sf01).collect()
    net = defaultdict(int)
    for r in change:
        if r.liquidity > 0 and r.tick_lower < r.tick_upper:
            net[(r.pool, r.tick_lower)] += int(r.liquidity)
            net[(r.pool, r.tick_upper)] -= int(r.liquidity)
    active, running = {}, defaultdict(int)
    for pool, tick in sorted(net):
        running[pool] += net[(pool, tick)]
        active[(pool, tick)] = running[pool]
    got = {(r.pool, r.tick): (int(r.liquidity_net), int(r.liquidity_active)) for r in jobs.pool_tick_liquidity(spark, sf01).collect()}
    assert got == {k: (net[k], active[k]) for k in net}


def test_quantiles_within_rank_tolerance(spark, sf01):
    values = defaultdict(list)
    for r in jobs.core_liquidity_change(spark, sf01).collect():
        if r.liquidity > 0:
            values[r.pool].append(float(r.liquidity))
    rows = jobs.position_liquidity_quantiles_approx(spark, sf01).collect()
    assert {r.pool for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r.pool])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_wallets_within_error(spark, sf01):
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in jobs.swap_events(spark, sf01).collect():
        key = (r.pool, r.block_timestamp.date())
        exact[key] |= {r.sender.lower(), r.recipient.lower()}
        counts[key] += 1
    rows = jobs.pool_distinct_wallets_approx(spark, sf01).collect()
    assert {(r.pool, r.day) for r in rows} == set(exact)
    errors = [abs(r.wallets - len(exact[(r.pool, r.day)])) / len(exact[(r.pool, r.day)]) for r in rows]
    assert all(r.swaps == counts[(r.pool, r.day)] for r in rows)
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_few_wallets_are_counted_exactly_on_many_days(spark):
    """Sketches that hold few wallets list them; full registers would take memory for each day, and err here."""
    swaps = spark.range(400 * 60).selectExpr(
        "'0xpool' as pool", "timestamp_seconds(id % 400 * 86400) as block_timestamp", "concat('0xA', id) as sender", "concat('0xa', id) as recipient"
    )
    rows = pools.pool_distinct_wallets_approx(swaps).collect()
    assert len(rows) == 400 and {(r.wallets, r.swaps) for r in rows} == {(60.0, 60)}


def test_holdings_and_pool_rollups(spark, sf01):
    from tickledger.operators import events as E
    from tickledger.operators import specs as S
    from tickledger.sources import tables

    manager = E.manager_address(S.load_specs(tables.specs(spark, sf01)))
    core = jobs.core_positions(spark, sf01).collect()
    nft = jobs.nft_positions(spark, sf01).collect()
    amount, n = defaultdict(float), defaultdict(int)
    for r in [p for p in core if p.owner != manager] + nft:
        if r.amounts is None:
            continue
        for token, a in ((r.token_0, r.amounts.amount_0), (r.token_1, r.amounts.amount_1)):
            if a is not None:
                amount[(r.owner, token)] += a
                n[(r.owner, token)] += 1
    got = {(r.owner, r.token): (r.amount, r.positions) for r in jobs.wallet_token_holdings(spark, sf01).collect()}
    assert got.keys() == amount.keys()
    for k, (a, c) in got.items():
        assert c == n[k] and math.isclose(a, amount[k], rel_tol=1e-9, abs_tol=1e-12)
    status = defaultdict(lambda: [0, 0, 0])
    for r in core:
        status[r.pool][0 if r.tick < r.tick_lower else 2 if r.tick >= r.tick_upper else 1] += 1
    got = {r.pool: [r.below, r.inside, r.above] for r in jobs.position_range_status(spark, sf01).collect()}
    assert got == dict(status)


def test_unpaired_mint_gaps(spark, sf01):
    mints = defaultdict(list)
    for r in jobs.mint_events(spark, sf01).collect():
        mints[r.block_number].append(r.log_index)
    expected = {}
    for t in jobs.nft_transfer_events(spark, sf01).collect():
        if not t.is_mint:
            continue
        earlier = [i for i in mints[t.block_number] if i < t.log_index]
        if t.log_index - 1 not in mints[t.block_number]:
            expected[(t.block_number, t.log_index)] = (t.log_index - max(earlier)) if earlier else None
    got = {(r.block_number, r.log_index): r.gap for r in jobs.unpaired_nft_mints(spark, sf01).collect()}
    assert got == expected
