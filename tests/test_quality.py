import pytest

from tickledger import jobs


def test_report_covers_every_rule(spark, sf001):
    rows = {(r.table_name, r.rule): r for r in jobs.quality_report(spark, sf001).collect()}
    assert len(rows) == 17
    assert rows[("pools", "key_unique")].violations == 0
    assert rows[("tokens", "key_unique")].passed
    assert all(r.passed == (r.violations == 0) for r in rows.values())
