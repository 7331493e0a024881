"""The dashboard refresh: deliveries cut in any way give the results of all rows, and a failed run changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerstar.plans import refresh as R
from ledgerstar.sources.accounts_merge import merge_account_extracts
from ledgerstar.sources.tables import star_tables
from tests.compare import diff_rows


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return star_tables(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def expected(tables):
    """Every result computed at once from all rows."""
    everything = tables.with_tables(accounts=merge_account_extracts(tables.accounts, tables.account_extracts))
    return {name: [tuple(r) for r in query(everything).collect()] for name, query in R.RESULTS.items()}


def check(refresh, expected):
    assert {r["result"]: r["n_rows"] for r in refresh.summary().collect()} == {name: len(rows) for name, rows in expected.items()}
    for name, rows in expected.items():
        assert diff_rows([tuple(r) for r in refresh.result(name).collect()], rows) == [], name


def rows_between(ledger, low, high):
    return ledger.where((F.col("loaded_at") >= F.lit(low).cast("timestamp")) & (F.col("loaded_at") < F.lit(high).cast("timestamp")))


def folders_on_disk(base):
    """Folders with data files below the runs."""
    return {root for root, _, files in os.walk(f"{base}/runs") if any(f.endswith(".parquet") for f in files)}


def test_two_deliveries_and_a_repeated_one(tables, expected, tmp_path):
    refresh = R.DashboardRefresh(tables, str(tmp_path))
    late = rows_between(tables.ledger, "2025-12-01", "2100-01-01")
    refresh.run(rows_between(tables.ledger, "1900-01-01", "2025-12-01"), accounts=tables.accounts)
    refresh.run(late, extracts=tables.account_extracts)
    check(refresh, expected)
    state = refresh.published()
    refresh.run(late, extracts=tables.account_extracts)
    assert refresh.published() == state
    # Only what the published state names is left, in few files.
    assert folders_on_disk(tmp_path) == refresh._used() and refresh.superseded() == []
    assert all(len(pieces) <= 2 for pieces in state["pieces"].values())
    assert refresh.ledger().count() == tables.ledger.select(*R.LEDGER_KEY).distinct().count()


def test_many_deliveries_in_any_order(tables, expected, tmp_path):
    refresh = R.DashboardRefresh(tables, str(tmp_path), most_pieces=1)
    refresh.run(rows_between(tables.ledger, "2025-01-01", "2100-01-01"), extracts=tables.account_extracts)
    refresh.run(rows_between(tables.ledger, "1900-01-01", "2024-07-01"), accounts=tables.accounts)
    refresh.run(rows_between(tables.ledger, "2024-05-01", "2025-02-01"))
    check(refresh, expected)
    assert all(len(pieces) == 1 for pieces in refresh.published()["pieces"].values())
    stored = refresh.ledger().select(*R.LEDGER_COLUMNS)
    assert stored.exceptAll(R.dedup_ledger(tables.ledger)).isEmpty()            # the earliest load time is kept


def test_a_failed_run_leaves_the_old_results(tables, tmp_path, monkeypatch):
    refresh = R.DashboardRefresh(tables, str(tmp_path))
    refresh.run(rows_between(tables.ledger, "1900-01-01", "2024-07-01"), accounts=tables.accounts)
    state, disk = refresh.published(), folders_on_disk(tmp_path)

    def fail(tables):
        raise RuntimeError("lost")

    monkeypatch.setitem(R.RESULTS, "hourly_spend", fail)
    with pytest.raises(RuntimeError, match="lost"):
        refresh.run(tables.ledger, extracts=tables.account_extracts)
    assert refresh.published() == state and folders_on_disk(tmp_path) == disk
    assert refresh.result("hourly_spend").count() == state["results"]["hourly_spend"]["n_rows"]


def test_only_stale_results_are_computed_again(tables, tmp_path):
    refresh = R.DashboardRefresh(tables, str(tmp_path))
    year = F.substring("date_id", 1, 4)
    refresh.run(tables.ledger.where(year == "2024"), accounts=tables.accounts)
    before = refresh.published()["results"]
    refresh.run(tables.ledger.where(year == "2025"))
    after = refresh.published()["results"]
    assert {name for name in after if after[name] == before[name]} == R.WITHOUT_LEDGER | set(R.MONTHS_READ)
    # Another process can read the results, and lists what is left from this one without removing it.
    assert R.DashboardRefresh(tables, str(tmp_path)).summary().count() == len(R.RESULTS)
