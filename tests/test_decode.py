from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickledger.operators import decode as D
from tickledger.operators import events as E
from tickledger.operators import specs as S
from tests import logbuilder as L


def _specs(spark):
    return S.load_specs(L.specs_df(spark))


def test_snake_case_names():
    assert S.snake_case("tickLower") == "tick_lower"
    assert S.snake_case("amount0") == "amount_0"
    assert S.snake_case("sqrtPriceX96") == "sqrt_price_x96"
    assert S.snake_case("lpShares") == "lp_shares"
    assert S.snake_case("tokenId") == "token_id"


def test_output_schema_matches_python_rule(spark):
    rows = S.event_output_schema(L.specs_df(spark)).collect()
    assert len(rows) == sum(len(r[5]) for r in L.spec_rows())
    for r in rows:
        spec = next(x for x in L.spec_rows() if (x[0], x[1]) == (r.protocol, r.event_name))
        inp = spec[5][r.position]
        assert r.column_name == S.snake_case(inp["name"])
        assert r.spark_type == S.spark_type(inp["type"])


def test_mint_decoding_and_rejects(spark):
    pool, owner = L.addr(0xBEEF), L.addr(0xA11CE)
    logs = L.Logs()
    logs.mint(1, 0, pool, owner, -887272, 600, 10**30 + 1, a0=2**200, a1=7)
    # The same log stored twice, and upper-case hex in a copy of another log.
    logs.mint(1, 1, pool, owner, -60, 60, 5)
    logs.mint(1, 1, pool, owner, -60, 60, 5)
    logs.add(2, 0, pool.upper().replace("0X", "0x"), [t.upper().replace("0X", "0x") for t in
             [L.T_MINT, L.topic(owner), L.topic(-60), L.topic(60)]], L.data(owner, 9, 1, 1).upper().replace("0X", "0x"))
    logs.add(3, 0, pool, [L.T_MINT, L.topic(owner), L.topic(1)], L.data(owner, 1, 1, 1))            # topic_count
    logs.add(3, 1, pool, [L.T_MINT, L.topic(owner), L.topic(1), L.topic(2)], "0x" + "zz" * 128)      # bad_hex
    logs.add(3, 2, pool, [L.T_MINT, L.topic(owner), L.topic(1), L.topic(2)], L.data(owner, 1, 1))    # data_length
    logs.mint(3, 3, pool, owner, 1, 2, 10**38)                                                      # out_of_range
    logs.mint(3, 4, pool, owner, 2**23, 2**23 + 10, 1)                                              # out_of_range
    logs.add(3, 5, pool, [L.T_MINT, L.topic(owner), L.topic(1), L.topic(2)], None)                  # bad_hex
    df = logs.df(spark)
    sp = _specs(spark)
    mints = {(r.block_number, r.log_index): r for r in E.mint_events(df, sp).collect()}
    assert set(mints) == {(1, 0), (1, 1), (2, 0)}
    r = mints[(1, 0)]
    assert (r.tick_lower, r.tick_upper, int(r.amount)) == (-887272, 600, 10**30 + 1)
    assert (r.amount_0, r.amount_1, r.pool, r.owner) == (str(2**200), "7", pool, owner)
    assert mints[(2, 0)].pool == pool and int(mints[(2, 0)].amount) == 9
    reasons = {(r.block_number, r.log_index): r.reason for r in D.decode_rejects(df, sp).collect() if r.protocol == "pool_core_mainnet"}
    assert reasons == {(3, 0): "topic_count", (3, 1): "bad_hex", (3, 2): "data_length", (3, 3): "out_of_range",
                       (3, 4): "out_of_range", (3, 5): "bad_hex"}


def test_long_form_one_row_per_input(spark):
    logs = L.Logs().swap(1, 0, L.addr(5), 2**96, 10**20, -5, a0=-(2**100), a1=3)
    rows = D.decode_events_long(logs.df(spark), _specs(spark)).where(F.col("protocol") == "pool_core_mainnet").collect()
    by_pos = {r.position: r for r in rows}
    assert [by_pos[i].input_name for i in range(7)] == ["sender", "recipient", "amount0", "amount1", "sqrtPriceX96", "liquidity", "tick"]
    assert by_pos[2].value == str(-(2**100)) and by_pos[3].value == "3"
    assert by_pos[4].value == str(2**96) and by_pos[6].value == "-5"


def test_nft_transfer_needs_manager_and_four_topics(spark):
    logs = L.Logs()
    logs.nft_transfer(1, 0, 42, L.addr(0), L.addr(9))
    logs.nft_transfer(1, 1, 43, L.addr(0), L.addr(9), emitter=L.addr(0xDEAD))      # other contract: ignored
    logs.add(1, 2, L.MANAGER, [L.T_TRANSFER, L.topic(L.addr(1)), L.topic(L.addr(2))], L.data(5))  # token-style transfer
    logs.nft_transfer(1, 3, 2**63, L.addr(0), L.addr(9))                             # id beyond bigint: dropped
    out = E.nft_transfer_events(logs.df(spark), _specs(spark)).collect()
    assert [(r.token_id, r.is_mint, r.owner) for r in out] == [(42, True, L.addr(9))]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**160 - 1), st.integers(-(2**23), 2**23 - 1), st.integers(-(2**23), 2**23 - 1),
                          st.integers(0, 10**38 - 1), st.integers(0, 2**256 - 1)), min_size=1, max_size=25))
def test_mint_round_trip(spark, rows):
    logs = L.Logs()
    for i, (owner, lo, hi, amount, a0) in enumerate(rows):
        logs.mint(1 + i, 0, L.addr(0xBEEF), L.addr(owner), lo, hi, amount, a0=a0, a1=i)
    got = {r.block_number: r for r in E.mint_events(logs.df(spark), _specs(spark)).collect()}
    assert len(got) == len(rows)
    for i, (owner, lo, hi, amount, a0) in enumerate(rows):
        r = got[1 + i]
        assert (r.owner, r.tick_lower, r.tick_upper, int(r.amount), r.amount_0, r.amount_1) == (L.addr(owner), lo, hi, amount, str(a0), str(i))


def test_as_strings_matches_long_form(spark):
    logs = L.Logs().swap(1, 0, L.addr(5), 2**96, 10**20, -5, a0=-(2**100), a1=3).df(spark)
    sp = _specs(spark)
    spec = S.find_spec(sp, "pool_core_mainnet", "Swap")
    row = D.decode_event(logs, spec, as_strings=True).first()
    assert (row.amount_0, row.sqrt_price_x96, row.tick, row.liquidity) == (str(-(2**100)), str(2**96), "-5", str(10**20))


def test_clean_logs_quarantine_reasons(spark):
    from tickledger.operators import logs as LG

    pool, owner = L.addr(0xBEEF), L.addr(0xA11CE)
    logs = L.Logs()
    logs.mint(1, 0, pool, owner, -60, 60, 5)
    logs.add(1, 0, pool.upper().replace("0X", "0x"), [L.T_MINT.upper().replace("0X", "0x"), L.topic(owner), L.topic(-60), L.topic(60)],
             L.data(owner, 5, 1, 1).upper().replace("0X", "0x"))                     # a mixed-case copy of the same log
    logs.add(2, 0, pool, [], "0x")                                                    # empty topics are well formed
    logs.add(3, 0, pool, [L.T_MINT], None)                                            # made-up bad row: no data
    logs.add(4, 0, pool, [L.T_MINT], "0x1234")                                        # made-up bad row: half a word
    logs.add(5, 0, pool, [L.T_MINT + "00"], "0x")                                     # made-up bad row: long topic
    clean, quarantine = LG.clean_chain_logs(logs.df(spark))
    rows = clean.collect()
    assert sorted((r.block_number, r.log_index) for r in rows) == [(1, 0), (2, 0)]
    assert all(r.address == r.address.lower() and r.data == r.data.lower() for r in rows)
    assert {r.block_number: r.reason for r in quarantine.collect()} == {3: "bad_data", 4: "bad_data", 5: "bad_topic"}


def test_one_pass_decodes_what_each_event_does_alone(spark):
    pool, owner = L.addr(0xBEEF), L.addr(0xA11CE)
    logs = L.Logs()
    logs.mint(1, 0, pool, owner, -60, 60, 5).mint(1, 0, pool, owner, -60, 60, 5).mint(1, 1, pool, owner, 1, 2, 10**38)
    logs.swap(2, 0, pool, 2**150, 7, -3).swap(2, 1, None, 2**96, 7, 0)
    logs.rows.append((None, *logs.rows[-1][1:]))
    logs.nft_transfer(3, 0, 9, L.addr(0), owner).nft_transfer(3, 1, 2**70, L.addr(0), owner).nft_transfer(3, 2, 9, owner, pool, emitter=pool)
    # Made-up damage: no topics, a null topic, no data, text that isn't hex, a missing word.
    for i, (topics, data) in enumerate([(None, "0x"), ([], "0x"), ([None], "0x"), ([L.T_SWAP, None, None], None),
                                        ([L.T_SWAP, L.topic(1), L.topic(2)], "0xzz"), ([L.T_MINT, L.topic(1), L.topic(2)], L.data(1))]):
        logs.add(4, i, pool, topics, data)
    df, sp = logs.df(spark), _specs(spark)
    wanted = [(S.find_spec(sp, E.POOL, "Mint"), ["tick_lower", "tick_upper"]), (S.find_spec(sp, E.POOL, "Swap"), ["sqrt_price_x96", "tick"]),
              (S.find_spec(sp, E.NFT, "Transfer"), ["token_id", "to", "is_mint"])]
    routed = D.route_in_one_pass(df, wanted)
    for spec, fields in wanted:
        alone, together = (sorted(map(str, D.decode_event(x, spec, dedupe=False).select(*D.EVENT_KEY, *fields).collect())) for x in (df, routed))
        assert together == alone and alone
    assert routed.count() == 6
