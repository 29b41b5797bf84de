"""Fee income and portfolio values on small made-up logs with values worked out by hand."""

import datetime as dt

import pytest

from tickledger.operators import events as E
from tickledger.operators import logs as LG
from tickledger.operators import specs as S
from tickledger.session import new_run_dir
from tickledger.sources import tables

from .logbuilder import MANAGER, T_TRANSFER, Logs, addr, specs_df, topic

X96 = 2**96
HUB, MID, FAR, ALONE, NONE = (addr(i) for i in range(101, 106))


def _seed(spark):
    rows = [(HUB, 6), (MID, 8), (FAR, 18), (ALONE, 6), (NONE, None)]
    return spark.createDataFrame([(a, "N", "S", d, "erc20") for a, d in rows], tables.TOKENS)


def test_decoders_skip_row_groups_of_other_events(spark, tmp_path, capsys):
    df = Logs().mint(1, 0, addr(1), addr(9), -60, 60, 5).swap(2, 0, addr(1), X96, 5, 0).df(spark)
    LG.with_topic0(df).write.partitionBy("block_date").parquet(str(tmp_path / "chain_logs.parquet"))
    mints = E.mint_events(tables.logs(spark, str(tmp_path)), S.load_specs(specs_df(spark)))
    assert mints.count() == 1
    mints.explain("formatted")
    assert "EqualTo(topic0," in capsys.readouterr().out


def test_only_a_whole_word_of_zeros_marks_a_mint(spark):
    logs = Logs().nft_transfer(1, 0, 5, addr(0), addr(9)).nft_transfer(2, 0, 6, addr(4), addr(9))
    logs.add(3, 0, MANAGER, [T_TRANSFER, "0x01" + "0" * 62, topic(addr(9)), topic(7)], "0x")
    found = E.nft_transfer_events(logs.df(spark), S.load_specs(specs_df(spark))).collect()
    assert {r.token_id: r.is_mint for r in found} == {5: True, 6: False, 7: False}
