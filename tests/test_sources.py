"""Extract reader, source fallback and the account merge, on rows the tests build."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerstar.schema import ACCOUNT_EXTRACTS, ACCOUNTS, LEDGER
from ledgerstar.sources.accounts_merge import merge_account_extracts
from ledgerstar.sources import jdbc
from ledgerstar.sources.jdbc import read_jdbc_table
from ledgerstar.sources.fallback import load_with_fallback

HEADER = "tx_id;date_id;tx_time;op_id;sender_id;receiver_id;amount;loaded_at"
LINES = [
    "1;20240101;12:00:00;7;a;b;10.50;2024-01-02 03:04:05.000000",
    "1;20240101;12:00:00;7;a;b;10.50;2024-01-02 03:04:05.000000",
    "2;;7:5:3;;a;;-1.00;2024-01-03 00:00:00.123456",
    '3;2024x;12:00:00;99;"x;y";b;0.00;2024-01-04 00:00:00.000000',
]


def scratch():
    return tempfile.mkdtemp(prefix="ledgerstar-test-")


def _acc(aid, kind, balance):
    return (aid, None, kind, "20240101", "10:00:00", None, 1, None, "yes ", None, Decimal(balance))


def _ext(aid, kind, balance, at):
    return _acc(aid, kind, balance) + (dt.datetime.fromisoformat(at),)


def test_account_merge_laws(spark):
    accounts = spark.createDataFrame([_acc("a", "consumer", "1.00"), _acc("b", "company", "2.00")], ACCOUNTS)
    extracts = spark.createDataFrame([
        _ext("a", "Consumer", "5.00", "2025-01-01 00:00:00"),
        _ext("a", "freelancer", "6.00", "2025-02-01 00:00:00"),
        _ext("a", "freelancer", "6.00", "2025-02-01 00:00:00"),          # exact repeat
        _ext("c", None, "7.00", "2025-01-15 00:00:00"),                  # new account
        _ext("d", "consumer", "8.00", "2025-03-01 00:00:00"),
        _ext("d", "company", "9.00", "2025-03-01 00:00:00"),             # same time, other content
    ], ACCOUNT_EXTRACTS)
    merged = merge_account_extracts(accounts, extracts)
    got = {r["account_id"]: r for r in merged.collect()}
    assert set(got) == {"a", "b", "c", "d"}
    assert got["a"]["kind"] == "freelancer" and got["a"]["updated_at"] == dt.datetime(2025, 2, 1)
    assert got["b"]["updated_at"] is None and got["b"]["paid_capital"] == "yes "
    assert got["c"]["kind"] is None
    assert got["d"]["available_balance"] in (Decimal("8.00"), Decimal("9.00"))
    # Merging again changes nothing; merging in time-ordered batches equals one merge.
    again = merge_account_extracts(merged, extracts)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    early = extracts.filter(F.col("extracted_at") < "2025-02-01")
    late = extracts.filter(F.col("extracted_at") >= "2025-02-01")
    stepwise = merge_account_extracts(merge_account_extracts(accounts, early), late)
    assert stepwise.exceptAll(merged).count() == 0 and merged.exceptAll(stepwise).count() == 0


def test_partitioned_jdbc_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc_table(spark, "jdbc:none://nowhere", "ledger", partition_column="tx_id")


@pytest.mark.parametrize("bounds, slices", [((700, 799), (700, 800)), ((None, None), (0, 1))])
def test_ledger_slices_span_its_own_ids(spark, monkeypatch, bounds, slices):
    """Without a database: the reader is replaced, and the requests it gets are checked."""
    asked = {}

    def read(spark, url, table, properties=None, **options):
        asked[table] = options
        return spark.createDataFrame([bounds], "low long, high long")

    monkeypatch.setattr(jdbc, "read_jdbc_table", read)
    jdbc.jdbc_star_tables(spark, "jdbc:none://nowhere", ledger_slices=10)
    assert "(SELECT min(tx_id) AS low, max(tx_id) AS high FROM ledger) bounds" in asked
    assert asked["ledger"] == {"partition_column": "tx_id", "lower_bound": slices[0], "upper_bound": slices[1], "num_partitions": 10}
