"""Runs that go on from saved state, hostile inputs, and tables stored as folders; the odd rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickledger import jobs, streaming_jobs
from tickledger.operators import vault
from tickledger.sources.store import Store

FIRST, MIDDLE, LAST = "2025-05-31 00:00:00", "2025-06-05 00:00:00", "2025-06-06 00:00:00"


def _rows(df, *columns):
    return sorted(map(str, df.select(*columns).collect() if columns else df.collect()))


@pytest.mark.parametrize("kind", ["core", "nft"])
def test_a_daily_run_goes_on_from_a_backfill(spark, sf01, tmp_path, kind):
    backfill = getattr(jobs, f"backfill_{kind}_positions")
    whole = backfill(spark, sf01, FIRST, LAST).where(F.col("window_end") == F.lit(LAST).cast("timestamp"))
    backfill(spark, sf01, FIRST, MIDDLE, root=str(tmp_path))
    went_on = getattr(jobs, f"daily_{kind}_positions")(spark, sf01, LAST, root=str(tmp_path))
    assert _rows(went_on) == _rows(whole.select(*went_on.columns)) and went_on.count() > 0


def test_a_named_version_that_is_missing_raises(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.read_version("pools", None) is None
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        store.read_version("pools", dt.datetime(2025, 6, 1))


def test_a_quiet_range_extracts_nothing(spark, sf001, tmp_path):
    first = jobs.extract_protocol_events(spark, sf001, root=str(tmp_path))
    assert jobs.extract_protocol_events(spark, sf001, root=str(tmp_path)).columns == first.columns
    assert jobs.extract_protocol_events(spark, sf001, end="2020-01-01 00:00:01").count() == 0


def test_share_balances_beyond_38_digits(spark):
    big, t = 7 * 10**70 + 5, dt.datetime(2025, 6, 1, 5)
    deposits = spark.createDataFrame([("h", t, str(big)), ("h", t, "10"), ("g", t, "1")], "recipient string, block_timestamp timestamp, lp_shares string")
    withdrawals = spark.createDataFrame([("h", t + dt.timedelta(days=1), "16"), ("g", t, str(big))], "recipient string, block_timestamp timestamp, shares string")
    rows = vault.vault_share_balances(deposits, withdrawals).orderBy("holder", "window_end").collect()
    assert [(r.holder, int(r.balance)) for r in rows] == [("g", 1 - big), ("h", big + 10), ("h", big - 6)]


def test_streams_read_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    folder = str(tmp_path)
    for name in ("chain_logs", "event_specs", "token_seed", "token_transfers"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    columns = ["pool", "block_number", "log_index"]
    latest = jobs.latest_swap(spark, sf001)
    streamed = streaming_jobs.stream_pool_state(spark, folder)
    assert streamed.count() == latest.count() > 0 and set(columns) <= set(streamed.columns)
    assert streaming_jobs.stream_new_tokens(spark, folder).count() == streaming_jobs.stream_new_tokens(spark, sf001).count() > 0
