import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tickledger import jobs
from tickledger import streaming_jobs as SJ
from tickledger.operators import specs as S
from tickledger.plans import backfill as B
from tickledger.session import new_run_dir
from tickledger.sources import tables
from tickledger.sources.store import Store


def _rows(df):
    return sorted(map(str, df.collect()))


def _split_logs(spark, src, dst, parts):
    """Copy the log table into ``parts`` files, newest rows first and one file repeated."""
    df = tables.logs(spark, src)
    ordered = df.orderBy(F.col("block_number").desc(), F.col("log_index").desc())
    ordered.repartitionByRange(parts, F.col("block_number").desc()).write.mode("overwrite").parquet(dst)
    files = sorted(f for f in os.listdir(dst) if f.endswith(".parquet"))
    shutil.copy(os.path.join(dst, files[0]), os.path.join(dst, "repeat-" + files[0]))
    return dst


def test_stream_decode_matches_batch(spark, sf001):
    got = SJ.stream_decode_events(spark, sf001)
    assert _rows(got) == _rows(jobs.decode_events_long(spark, sf001).select(*got.columns))


def test_extraction_writes_events_and_moves_cursor(spark, sf01, tmp_path):
    rows = jobs.extract_protocol_events(spark, sf01, root=str(tmp_path)).collect()
    assert rows and {r.event_name for r in rows} <= {"Deposit", "Withdraw"}
    assert all(dt.datetime(2025, 6, 6, 1) < r.block_timestamp <= dt.datetime(2025, 6, 12) for r in rows)
    store = Store(spark, str(tmp_path))
    deposits = store.read("events/vault_mainnet/event=deposit")
    assert deposits.select("deposit.lp_shares").count() == len([r for r in rows if r.event_name == "Deposit"])
    assert store.last_commit("vault_mainnet_events")["window_end"] == dt.datetime(2025, 6, 12)
    done = store.commits("vault_mainnet_events").collect()
    assert sum(r.events for r in done) == len(rows) and len(done) == 6


def test_daily_nft_equals_snapshot_of_its_range(spark, sf01):
    from tickledger.functions.time import in_window
    from tickledger.plans import snapshot as SN

    end = "2025-06-15 00:00:00"
    got = jobs.daily_nft_positions(spark, sf01, end=end).drop("window_end")
    logs = tables.logs(spark, sf01)
    sp = S.load_specs(tables.specs(spark, sf01))
    rng = logs.where(in_window(F.col("block_timestamp"), None, end))
    last_day = logs.where(in_window(F.col("block_timestamp"), "2025-06-14 00:00:00", end))
    expected = SN.nft_positions(rng, sp, tables.token_seed(spark, sf01), swap_logs=last_day)
    assert _rows(got) == _rows(expected.select(*got.columns))


def test_backfill_plans_have_no_pairwise_joins(spark, sf001):
    logs = tables.logs(spark, sf001)
    sp = S.load_specs(tables.specs(spark, sf001))
    seed = tables.token_seed(spark, sf001)
    for df in (B.backfill_core_positions(logs, sp, seed, "2025-05-31 00:00:00", "2025-06-05 00:00:00"),
               B.backfill_nft_positions(logs, sp, seed, "2025-05-31 00:00:00", "2025-06-05 00:00:00")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
