import datetime as dt
import decimal

import duckdb
import pytest

from tickledger import jobs, reference_sql

TABLES = ("chain_logs", "event_specs", "token_seed", "token_transfers", "token_cursors", "protocol_cursors")


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def _duck(d, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"create view {t} as select * from '{d}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


@pytest.mark.parametrize("name", ["core_liquidity_change", "transfers_since", "new_token_addresses", "token_seed_load",
                                  "protocol_next_window", "pool_dimension", "event_topic_census", "daily_windows"])
@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_job_equals_reference_sql(spark, request, name, where):
    d = request.getfixturevalue(where)
    cols, expected = _duck(d, reference_sql.read(name))
    got = [tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, d).select(*cols).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
