"""Runnable jobs: each takes a session and a folder of input tables and returns a DataFrame.

The folder holds one ``<name>.parquet`` per input table (``chain_logs``,
``event_specs``, ``token_seed``, ``token_transfers``, ``call_responses``,
``protocol_cursors``, ``token_cursors``). Jobs that keep state (daily runs,
backfills, extraction, token runs, streams) write it below the session's
shared folder (``spark.checkpoint.dir``), in a folder of their own per run,
and return what they wrote.

Time parameters are keyword arguments; their defaults are the example days
used throughout the documentation and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import session
from .functions.time import between, ts
from .operators import activity
from .operators import decode as D
from .operators import events as E
from .operators import fees
from .operators import liquidity as LQ
from .operators import logs as LG
from .operators import nested
from .operators import nfts as N
from .operators import portfolio
from .operators import pools as P
from .operators import positions as PS
from .operators import prices
from .operators import quality as Q
from .operators import specs as S
from .operators import tokens as T
from .operators import vault as V
from .operators import wallets
from .plans import backfill as B
from .plans import catch_up as CU
from .plans import daily as DY
from .plans import extract as X
from .plans import lookups as LK
from .plans import snapshot as SN
from .plans import tokens as TP
from .plans import windows as W
from .sources import tables
from .sources.store import Store

DAY_LAST = "2025-06-03 00:00:00"
DAY_NEXT = "2025-06-04 00:00:00"
STATE_DAY_LAST = "2025-06-20 00:00:00"
STATE_DAY_NEXT = "2025-06-21 00:00:00"
SPLIT = "2025-06-15 00:00:00"
RANGE_START = "2025-05-31 00:00:00"
RANGE_END = "2025-07-01 00:00:00"
DAILY_END = "2025-06-15 00:00:00"
EXTRACT_END = "2025-06-12 00:00:00"
CATCH_UP_MIDDLE = "2025-06-08 00:00:00"
CATCH_UP_END = "2025-06-15 00:00:00"
PLAN_END = "2025-06-30 12:00:00"
TRANSFERS_SINCE = "2025-06-10 00:00:00"


def _inputs(spark: SparkSession, d: str):
    session.configure(spark)
    return tables.logs(spark, d), S.load_specs(tables.specs(spark, d))


def _store(spark: SparkSession, label: str, root: str | None = None) -> Store:
    """Saved state below ``root``; a later call with the same root goes on from it. Without one, a new folder."""
    return Store(spark, root or session.new_run_dir(spark, label))


def _selected(spark: SparkSession, logs: DataFrame, specs: list) -> DataFrame:
    """The given events' logs, saved apart from one scan, for jobs that decode several kinds of events.

    Logs stored by ``topic0`` need no copy: each decoder then reads its own row groups.
    """
    if "topic0" in logs.columns:
        return logs
    return _store(spark, "selected_logs").replace(LG.selected_logs(logs, specs), "logs")


# Decoding ---------------------------------------------------------------------

def mint_events(spark, d):
    """Typed pool Mint events (liquidity added to a position): owner, range, exact amount, emitting pool."""
    logs, sp = _inputs(spark, d)
    return E.mint_events(logs, sp)


def burn_events(spark, d):
    """Typed pool Burn events (liquidity removed from a position); Burn has no sender."""
    logs, sp = _inputs(spark, d)
    return E.burn_events(logs, sp)


def swap_events(spark, d):
    """Typed Swap events: signed amounts, the pool's new price, liquidity and tick."""
    logs, sp = _inputs(spark, d)
    return E.swap_events(logs, sp)


def pool_created_events(spark, d):
    """Typed PoolCreated events: the new pool (from the payload), its tokens, fee and tick spacing."""
    logs, sp = _inputs(spark, d)
    return E.pool_created_events(logs, sp)


def increase_liquidity_events(spark, d):
    """Position-manager IncreaseLiquidity events: liquidity added to an NFT position."""
    logs, sp = _inputs(spark, d)
    return E.increase_liquidity_events(logs, sp)


def decrease_liquidity_events(spark, d):
    """Position-manager DecreaseLiquidity events: liquidity removed from an NFT position."""
    logs, sp = _inputs(spark, d)
    return E.decrease_liquidity_events(logs, sp)


def nft_transfer_events(spark, d):
    """Position-NFT transfers read from topics, with a mint flag; token-style three-topic transfers are excluded."""
    logs, sp = _inputs(spark, d)
    return E.nft_transfer_events(logs, sp)


def vault_deposit_events(spark, d):
    """Typed vault Deposit events: depositor, recipient, both token amounts and shares minted."""
    logs, sp = _inputs(spark, d)
    return E.vault_deposit_events(logs, sp)


def vault_withdraw_events(spark, d):
    """Typed vault Withdraw events: recipient, shares burned and both token amounts."""
    logs, sp = _inputs(spark, d)
    return E.vault_withdraw_events(logs, sp)


def decode_events_long(spark, d):
    """Every decodable log of every spec as one row per argument, values as text: the generic decoder."""
    logs, sp = _inputs(spark, d)
    return D.decode_events_long(logs, sp)


def decode_nested_events(spark, d):
    """Events with text, byte strings, arrays and tuples as arguments, one row per single value."""
    session.configure(spark)
    specs = nested.load_nested_specs(tables.read_table(spark, d, "payload_specs"))
    return nested.decode_nested_events(tables.read_table(spark, d, "payload_logs"), specs)


def decode_rejects(spark, d):
    """Logs that match a spec but cannot be decoded, with the first failing reason, to count and set aside."""
    logs, sp = _inputs(spark, d)
    return D.decode_rejects(logs, sp)


def event_output_schema(spark, d):
    """Typed column name and Spark type of every spec input, derived before any log is read."""
    session.configure(spark)
    return S.event_output_schema(tables.specs(spark, d))


def event_topic_census(spark, d):
    """Daily log counts and emitters per topic0 and topic count, flagging topics no spec knows."""
    logs, sp = _inputs(spark, d)
    return LG.event_topic_census(logs, sp)


def clean_chain_logs(spark, d):
    """Clean the log table into a store: quarantine with reasons, clean table by UTC date, sorted by topic0."""
    session.configure(spark)
    clean, quarantine = LG.clean_chain_logs(tables.logs(spark, d))
    store = _store(spark, "clean_chain_logs")
    quarantine.write.mode("overwrite").parquet(store.path("quarantine"))
    # Range partitioning samples the keys, so a busy day and topic is split over several files.
    laid_out = LG.with_topic0(clean).repartitionByRange("block_date", "topic0", "block_number").sortWithinPartitions(
        "topic0", "block_number", "log_index"
    )
    store.append_partition(laid_out, "chain_logs", "block_date")
    return store.read("chain_logs").drop("block_date", "topic0")


def core_filtered_logs(spark, d, last=DAY_LAST, next_=DAY_NEXT):
    """One window's pool-core logs (Mint, Burn, Swap, PoolCreated from any contract), stored columns unchanged."""
    logs, sp = _inputs(spark, d)
    return LG.core_filtered_logs(logs, [s for s in sp if s.protocol == E.POOL], last, next_)


def nft_filtered_logs(spark, d, last=DAY_LAST, next_=DAY_NEXT):
    """One window's position-NFT logs, honouring each spec's emitting contract."""
    logs, sp = _inputs(spark, d)
    return LG.nft_filtered_logs(logs, [s for s in sp if s.protocol == E.NFT], last, next_)


# Pools ------------------------------------------------------------------------

def latest_swap(spark, d):
    """Each pool's last swap over all logs: exact price text, pool liquidity and tick."""
    logs, sp = _inputs(spark, d)
    return SN.last_swaps(logs, sp)


def pool_dimension(spark, d, root=None):
    """The pool table: latest creation per pool with both tokens' decimals. The table below ``root`` is brought up to date."""
    logs, sp = _inputs(spark, d)
    return _store(spark, "pool_dimension", root).keep("pools", SN.pool_table(logs, sp, tables.token_seed(spark, d)), ["pool"])


def pool_state(spark, d, last=STATE_DAY_LAST, next_=STATE_DAY_NEXT):
    """Pools with their last swap inside one window; pools without a swap there are absent."""
    logs, sp = _inputs(spark, d)
    upto = between(logs, None, next_)
    window = between(logs, last, next_)
    return SN.pool_info(upto, sp, tables.token_seed(spark, d), swap_logs=window)


def daily_pool_state(spark, d):
    """Each pool's closing swap state and swap count per UTC day."""
    logs, sp = _inputs(spark, d)
    return P.daily_pool_state(E.swap_events(logs, sp))


def pool_daily_swap_volume(spark, d):
    """Swap count and absolute base-unit volume of each token per pool and UTC day."""
    logs, sp = _inputs(spark, d)
    return P.pool_daily_swap_volume(E.swap_events(logs, sp))


def pool_fee_estimate(spark, d):
    """Fee income of each pool per UTC day, from what traders paid in and the pool's fee tier."""
    logs, sp = _inputs(spark, d)
    return fees.pool_fee_estimate(E.swap_events(logs, sp), SN.pool_table(logs, sp, tables.token_seed(spark, d)))


def pool_hourly_prices(spark, d):
    """Hourly price series of every pool without gaps: open, high, low, close and time-weighted mean."""
    logs, sp = _inputs(spark, d)
    return prices.pool_hourly_prices(E.swap_events(logs, sp), SN.pool_table(logs, sp, tables.token_seed(spark, d)), _last_moment(logs))


def pool_market_depth(spark, d):
    """How much of each token moves every pool's price by given percentages, up and down."""
    logs, sp = _inputs(spark, d)
    logs = _selected(spark, logs, E.position_events(sp))
    return prices.pool_market_depth(SN.core_change(logs, sp), SN.last_swaps(logs, sp), SN.pool_table(logs, sp, tables.token_seed(spark, d)))


def swap_price_tick_check(spark, d):
    """Per pool, swaps whose reported tick disagrees with their reported price."""
    logs, sp = _inputs(spark, d)
    return P.swap_price_tick_check(E.swap_events(logs, sp))


def pool_distinct_wallets_approx(spark, d):
    """Approximate distinct trading wallets per pool and UTC date (HyperLogLog)."""
    logs, sp = _inputs(spark, d)
    return P.pool_distinct_wallets_approx(E.swap_events(logs, sp))


def pool_tokens_to_resolve(spark, d):
    """Tokens used by pools but missing from the token dimension, with how many pools they block."""
    logs, sp = _inputs(spark, d)
    seed = tables.token_seed(spark, d)
    return P.pool_tokens_to_resolve(SN.pool_table(logs, sp, seed), seed)


def pools_missing_decimals(spark, d):
    """Pools that cannot be valued (unknown or zero decimals) and the open positions they hide."""
    logs, sp = _inputs(spark, d)
    return P.pools_missing_decimals(SN.pool_table(logs, sp, tables.token_seed(spark, d)), SN.core_change(logs, sp))


# NFTs -------------------------------------------------------------------------

def nft_mint_pairs(spark, d):
    """Each NFT mint paired with the pool Mint one log earlier, giving the NFT's pool and range."""
    logs, sp = _inputs(spark, d)
    return N.nft_mint_pairs(E.nft_transfer_events(logs, sp), E.mint_events(logs, sp)).drop("block_timestamp")


def unpaired_nft_mints(spark, d):
    """NFT mints with no pool Mint right before them, and the gap to the nearest earlier Mint."""
    logs, sp = _inputs(spark, d)
    return N.unpaired_nft_mints(E.nft_transfer_events(logs, sp), E.mint_events(logs, sp))


def latest_nft_owner(spark, d):
    """Current owner of every position NFT (recipient of its last transfer)."""
    logs, sp = _inputs(spark, d)
    return N.latest_nft_owner(E.nft_transfer_events(logs, sp))


def nft_dimension(spark, d, root=None):
    """The NFT table: each paired NFT's pool, range and latest owner. The table below ``root`` is brought up to date."""
    logs, sp = _inputs(spark, d)
    return _store(spark, "nft_dimension", root).keep("nfts", SN.nft_table(_selected(spark, logs, E.position_events(sp)), sp), ["token_id"])


def nft_owner_history(spark, d):
    """Every ownership of every NFT as a validity range, for owner-as-of lookups."""
    logs, sp = _inputs(spark, d)
    return N.nft_owner_history(E.nft_transfer_events(logs, sp))


def nft_lifecycle_summary(spark, d):
    """Per minted NFT: mint and burn time, transfers, liquidity added and removed, current owner."""
    logs, sp = _inputs(spark, d)
    logs = _selected(spark, logs, E.position_events(sp))
    return N.nft_lifecycle_summary(
        E.nft_transfer_events(logs, sp), E.increase_liquidity_events(logs, sp), E.decrease_liquidity_events(logs, sp)
    )


# Liquidity --------------------------------------------------------------------

def core_liquidity_change(spark, d):
    """Net liquidity per (owner, pool, range): Mint amounts minus Burn amounts, exact."""
    logs, sp = _inputs(spark, d)
    return SN.core_change(logs, sp)


def nft_liquidity_change(spark, d):
    """Net liquidity per NFT with its pool, range and current owner."""
    logs, sp = _inputs(spark, d)
    return SN.nft_change(logs, sp)


def core_liquidity_state(spark, d, split=SPLIT, end=RANGE_END, roll_back=False):
    """Accumulate a saved state (logs up to ``split``) with the change after it, writing a new version."""
    logs, sp = _inputs(spark, d)
    store = _store(spark, "core_liquidity_state")
    before = between(logs, None, split)
    after = between(logs, split, end)
    prev = store.write_version(SN.core_change(before, sp), "core_liquidity", W.as_datetime(split))
    new = LQ.core_liquidity_state(prev, SN.core_change(after, sp), roll_back)
    return store.write_version(new, "core_liquidity", W.as_datetime(end))


def nft_liquidity_state(spark, d, split=SPLIT, end=RANGE_END, roll_back=False):
    """Accumulate saved NFT liquidity (logs up to ``split``) with the change after it, with each NFT's pool, range and owner."""
    logs, sp = _inputs(spark, d)
    store = _store(spark, "nft_liquidity_state")
    before = between(logs, None, split)
    after = between(logs, split, end)

    def token_change(lg):
        return LQ.nft_token_change(E.increase_liquidity_events(lg, sp), E.decrease_liquidity_events(lg, sp))

    prev = store.write_version(token_change(before), "nft_liquidity", W.as_datetime(split))
    upto = between(logs, None, end)
    new = LQ.nft_liquidity_state(prev, token_change(after), SN.nft_table(upto, sp), roll_back)
    return store.write_version(new, "nft_liquidity_state", W.as_datetime(end))


def core_liquidity_history(spark, d):
    """Liquidity of each direct position after every UTC day it changed, valid until its next change."""
    logs, sp = _inputs(spark, d)
    return LQ.core_liquidity_history(E.mint_events(logs, sp), E.burn_events(logs, sp))


def pool_tick_liquidity(spark, d):
    """Each pool's liquidity curve: net liquidity at every range bound and active liquidity above it."""
    logs, sp = _inputs(spark, d)
    return LQ.pool_tick_liquidity(SN.core_change(logs, sp))


def manager_liquidity_reconciliation(spark, d):
    """The position manager's direct pool liquidity against what its NFTs report, per pool and range."""
    logs, sp = _inputs(spark, d)
    return LQ.manager_liquidity_reconciliation(SN.core_change(logs, sp), SN.nft_change(logs, sp), E.manager_address(sp))


def position_liquidity_quantiles_approx(spark, d):
    """Approximate median and 90th percentile of open position liquidity per pool."""
    logs, sp = _inputs(spark, d)
    return LQ.position_liquidity_quantiles_approx(SN.core_change(logs, sp))


# Positions --------------------------------------------------------------------

def core_positions(spark, d):
    """Flagship: how much of each token every wallet holds in each pool and price range."""
    logs, sp = _inputs(spark, d)
    return SN.core_positions(logs, sp, tables.token_seed(spark, d))


def nft_positions(spark, d):
    """How much of each token every NFT owner holds, one row per NFT."""
    logs, sp = _inputs(spark, d)
    return SN.nft_positions(_selected(spark, logs, E.position_events(sp)), sp, tables.token_seed(spark, d))


def position_amounts(spark, d):
    """Every liquidity key valued at its pool's last price (NULL amounts where it cannot be valued)."""
    logs, sp = _inputs(spark, d)
    return PS.position_amounts(SN.core_change(logs, sp), SN.last_swaps(logs, sp), SN.pool_table(logs, sp, tables.token_seed(spark, d)))


def wallet_token_holdings(spark, d):
    """Each wallet's total of each token over direct and NFT positions, never counting the manager's twice."""
    logs, sp = _inputs(spark, d)
    logs, seed = _selected(spark, logs, E.position_events(sp)), tables.token_seed(spark, d)
    info = SN.pool_info(logs, sp, seed)
    core = SN.core_positions(logs, sp, seed, info=info)
    return PS.wallet_token_holdings(core, SN.nft_positions(logs, sp, seed, info=info), E.manager_address(sp))


def wallet_portfolio_value(spark, d):
    """Value of each wallet's positions in the token that most pools share, with prices found through chains of pools."""
    logs, sp = _inputs(spark, d)
    store = _store(spark, "wallet_portfolio_value")
    links = store.replace(portfolio.priced_pools(SN.pool_table(logs, sp, tables.token_seed(spark, d)), E.swap_events(logs, sp)), "links")
    return portfolio.wallet_portfolio_value(wallet_token_holdings(spark, d), portfolio.token_prices(links, store))


def position_fee_income(spark, d):
    """Fees that each direct position earned: every swap's fees shared among the positions in range at that moment."""
    logs, sp = _inputs(spark, d)
    logs = _selected(spark, logs, E.position_events(sp))
    pools = SN.pool_table(logs, sp, tables.token_seed(spark, d))
    return fees.position_fee_income(E.core_moves(logs, sp).distinct(), E.swap_events(logs, sp), pools)


def position_returns(spark, d):
    """What each direct position gave back and still holds, compared with simply keeping the deposited tokens."""
    logs, sp = _inputs(spark, d)
    logs = _selected(spark, logs, E.position_events(sp))
    swaps, pools = SN.last_swaps(logs, sp), SN.pool_table(logs, sp, tables.token_seed(spark, d))
    held = PS.position_amounts(SN.core_change(logs, sp), swaps, pools)
    return fees.position_returns(E.mint_events(logs, sp), E.burn_events(logs, sp), held, swaps, pools)


def _last_moment(logs: DataFrame):
    """The latest block time of any log."""
    return logs.agg(F.max("block_timestamp")).scalar()


def position_time_in_range(spark, d):
    """How long each direct position was open, and how much of that time the pool's price lay in its range."""
    logs, sp = _inputs(spark, d)
    events = _selected(spark, logs, E.position_events(sp))
    return activity.position_time_in_range(E.core_moves(events, sp).distinct(), E.swap_events(events, sp, dedupe=False), _last_moment(logs))


def position_history_lookup(spark, d):
    """Which positions each asked wallet held at the asked moment, with liquidity and token amounts at that time."""
    logs, sp = _inputs(spark, d)
    logs = _selected(spark, logs, E.position_events(sp))
    return LK.position_history_lookup(logs, sp, tables.token_seed(spark, d), tables.read_table(spark, d, "position_lookups"))


def pool_locked_amounts(spark, d):
    """Principal held in each pool's positions, per token."""
    logs, sp = _inputs(spark, d)
    return PS.pool_locked_amounts(SN.core_positions(logs, sp, tables.token_seed(spark, d)))


def position_range_status(spark, d):
    """Per pool, positions with the price below, inside or above their range."""
    logs, sp = _inputs(spark, d)
    return PS.position_range_status(SN.core_positions(logs, sp, tables.token_seed(spark, d)))


# Vault ------------------------------------------------------------------------

def vault_daily_flows(spark, d):
    """Daily vault deposits and withdrawals: counts, token amounts and shares."""
    logs, sp = _inputs(spark, d)
    return V.vault_daily_flows(E.vault_deposit_events(logs, sp), E.vault_withdraw_events(logs, sp))


def vault_share_balances(spark, d):
    """Vault share balance of every holder after each day it changed."""
    logs, sp = _inputs(spark, d)
    return V.vault_share_balances(E.vault_deposit_events(logs, sp), E.vault_withdraw_events(logs, sp))


# Windows, incremental runs and backfills -----------------------------------------

def daily_windows(spark, d, start=RANGE_START):
    """Every log after ``start`` with its UTC day window (closed on the right)."""
    session.configure(spark)
    return W.daily_windows(tables.logs(spark, d), start)


def protocol_next_window(spark, d, end=PLAN_END):
    """Each protocol's next processing window from its cursor, capped at ``end``, and whether it is behind."""
    session.configure(spark)
    return W.protocol_next_window(tables.read_table(spark, d, "protocol_cursors"), tables.specs(spark, d), end)


def daily_core_positions(spark, d, end=DAILY_END, root=None):
    """Incremental pool-core run from the protocol's cursor to ``end``; returns the last window's positions."""
    logs, sp = _inputs(spark, d)
    store = _store(spark, "daily_core_positions", root)
    cursors = tables.read_table(spark, d, "protocol_cursors")
    DY.run_core_daily(spark, logs, sp, tables.token_seed(spark, d), cursors, store, end)
    return DY.positions_at(store, "core_positions", end)


def daily_nft_positions(spark, d, end=DAILY_END, root=None):
    """Incremental position-NFT run from the protocol's cursor to ``end``; returns the last window's positions."""
    logs, sp = _inputs(spark, d)
    store = _store(spark, "daily_nft_positions", root)
    cursors = tables.read_table(spark, d, "protocol_cursors")
    DY.run_nft_daily(spark, logs, sp, tables.token_seed(spark, d), cursors, store, end)
    return DY.positions_at(store, "nft_positions", end)


def _backfill(spark, d, kind: str, start, end, root) -> DataFrame:
    logs, sp = _inputs(spark, d)
    store = _store(spark, f"backfill_{kind}_positions", root)
    DY.run_backfill(logs, sp, tables.token_seed(spark, d), store, DY.CORE if kind == "core" else DY.NFT, start, end)
    kept = store.read(f"{kind}_positions", PS.POSITION_SCHEMA + ", window_end timestamp").select(*PS.POSITION_COLUMNS, "window_end")
    return kept.where((F.col("window_end") > ts(W.as_datetime(start))) & (F.col("window_end") <= ts(W.as_datetime(end))))


def backfill_core_positions(spark, d, start=RANGE_START, end=RANGE_END, root=None):
    """Every daily pool-core snapshot from ``start`` to ``end`` in one job, written by window."""
    return _backfill(spark, d, "core", start, end, root)


def backfill_nft_positions(spark, d, start=RANGE_START, end=RANGE_END, root=None):
    """Every daily position-NFT snapshot from ``start`` to ``end`` in one job, written by window."""
    return _backfill(spark, d, "nft", start, end, root)


def wallet_daily_token_holdings(spark, d, start=RANGE_START, end=RANGE_END):
    """Each wallet's token totals at the end of every day, from the daily snapshots."""
    logs, sp = _inputs(spark, d)
    logs, seed = _selected(spark, logs, E.position_events(sp)), tables.token_seed(spark, d)
    core = B.backfill_core_positions(logs, sp, seed, start, end)
    nft = B.backfill_nft_positions(logs, sp, seed, start, end)
    return B.wallet_daily_token_holdings(core, nft, E.manager_address(sp))


def extract_protocol_events(spark, d, protocol=E.VAULT, end=EXTRACT_END, root=None):
    """Extraction stage of one protocol: decode its events from the cursor to ``end`` into typed tables."""
    logs, sp = _inputs(spark, d)
    store = _store(spark, "extract_protocol_events", root)
    cursors = tables.read_table(spark, d, "protocol_cursors")
    start, _ = DY.start_of(store, f"{protocol}_events", protocol, cursors, sp)
    DY.run(logs, sp, tables.token_seed(spark, d), cursors, store, protocol, end, with_positions=False)
    return X.extracted(X.saved_events(store, protocol, start, end), protocol)


def protocol_catch_up(spark, d, ends=(CATCH_UP_MIDDLE, CATCH_UP_END), root=None):
    """Bring every idle protocol up to date, once for each of ``ends``, and report each processed window."""
    logs, sp = _inputs(spark, d)
    store = _store(spark, "protocol_catch_up", root)
    cursors = tables.read_table(spark, d, "protocol_cursors")
    for end in ends:
        CU.catch_up(logs, sp, tables.token_seed(spark, d), cursors, store, end)
    return CU.windows_done(store, CU.idle_protocols(cursors))


# Tokens -----------------------------------------------------------------------

def transfers_since(spark, d, since=TRANSFERS_SINCE):
    """Token transfers strictly after ``since``, as token discovery reads them."""
    session.configure(spark)
    return tables.transfers_since(tables.read_table(spark, d, "token_transfers"), since)


def wallet_balance_history(spark, d):
    """What every wallet holds outside pools: its balance of each token after each day with transfers."""
    session.configure(spark)
    return wallets.wallet_balance_history(tables.read_table(spark, d, "token_transfers"))


def new_token_addresses(spark, d):
    """Tokens transferred after the chain's token cursor that the token dimension lacks."""
    session.configure(spark)
    cursor = T.chain_cursor(tables.read_table(spark, d, "token_cursors"))
    return T.new_token_addresses(tables.read_table(spark, d, "token_transfers"), tables.token_seed(spark, d), cursor)


def token_call_requests(spark, d):
    """The name, symbol and decimals calls that resolve the new tokens, in batches."""
    return T.token_call_requests(new_token_addresses(spark, d))


def decode_call_results(spark, d):
    """Decoded name, symbol and decimals call results per token; one failure never spoils another call."""
    session.configure(spark)
    return T.decode_call_results(tables.read_table(spark, d, "call_responses"))


def token_call_pivot(spark, d):
    """Each token's three call results folded into one row with a resolution flag."""
    return T.token_call_pivot(decode_call_results(spark, d))


def classify_tokens(spark, d):
    """Dimension rows for resolved tokens: defaults for what failed and a type."""
    return T.classify_tokens(token_call_pivot(spark, d))


def token_seed_load(spark, d, as_of=TP.AS_OF):
    """Load the token dimension from its seed, one row per address, and reset the chain's token cursor."""
    session.configure(spark)
    store = _store(spark, "token_seed_load")
    return TP.load_seed(spark, store, tables.token_seed(spark, d), 1, as_of)


def token_sync(spark, d):
    """Add tokens newly seen in transfers, resolved from call results, and move the token cursor."""
    session.configure(spark)
    store = _store(spark, "token_sync")
    TP.init_from(store, tables.token_seed(spark, d), tables.read_table(spark, d, "token_cursors"))
    return TP.sync_tokens(
        spark, store, tables.read_table(spark, d, "token_transfers"), tables.read_table(spark, d, "call_responses"), 1
    )


# Quality ----------------------------------------------------------------------

def quality_report(spark, d):
    """Checks over whole-table outputs; use :func:`operators.quality.assert_passed` to fail a run on them."""
    logs, sp = _inputs(spark, d)
    seed = tables.token_seed(spark, d)
    # The checked tables are written once below the run's shared folder, so every rule reads them
    # instead of recomputing them, and nothing stays cached in the session.
    store = _store(spark, "quality_report")
    pool_tab = store.replace(SN.pool_table(logs, sp, seed), "pools")
    change = store.replace(SN.core_change(logs, sp), "core_liquidities")
    nft_tab = store.replace(SN.nft_table(logs, sp), "nfts")
    t = {
        "pools": pool_tab,
        "nfts": nft_tab,
        "core_liquidities": change,
        "nft_liquidities": store.replace(
            LQ.with_nft(LQ.change_from_moves(E.nft_moves(logs, sp), ["token_id"]), nft_tab), "nft_liquidities"
        ),
        "core_positions": store.replace(PS.core_positions(change, P.pools_info(pool_tab, SN.last_swaps(logs, sp))), "core_positions"),
        "tokens": store.replace(T.token_seed_load(seed), "tokens"),
    }
    return Q.quality_report(t, store.replace(D.decode_rejects(logs, sp), "decode_rejects"))
