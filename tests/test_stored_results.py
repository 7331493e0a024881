"""Jobs that store results also work on tables without rows, and histories grow with later extracts."""

import datetime as dt

import pytest

from ledgerstar import catalog
from ledgerstar.plans.dashboards import DASHBOARDS, run_dashboard
from ledgerstar.schema import ACCOUNT_EXTRACTS, ACCOUNTS, LEDGER
from ledgerstar.sources.accounts_history import added_states, dated_history, extend_stored_history, first_states
from ledgerstar.sources.load import load_star_tables
from ledgerstar.sources.tables import star_tables


@pytest.fixture()
def without_valid_rows(spark, data_root):
    bad = [(1, "2024x", "12:00:00", 1, "a", "b", None, dt.datetime(2024, 5, 1))]
    return star_tables(spark, f"{data_root}/sf0.001").with_tables(ledger=spark.createDataFrame(bad, LEDGER))


def test_load_without_a_valid_row(without_valid_rows, tmp_path):
    rows = {r["table_name"]: r for r in load_star_tables(without_valid_rows, str(tmp_path)).collect()}
    assert (rows["ledger"]["rows_quarantined"], rows["ledger"]["rows_written"]) == (1, 0)


def test_dashboard_of_an_empty_ledger(spark, data_root, tmp_path):
    tables = star_tables(spark, f"{data_root}/sf0.001")
    stored = run_dashboard(tables.with_tables(ledger=tables.ledger.limit(0)), "landing", str(tmp_path)).collect()
    assert {r["result"] for r in stored} == set(DASHBOARDS["landing"])


def test_forecasts_fall_back_to_the_extract(spark, tmp_path):
    row = (7, "20240501", "12:00:00", 1, "a", "b", None, dt.datetime(2024, 5, 1))
    spark.createDataFrame([row], LEDGER).write.options(header=True, sep=";", timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        str(tmp_path / "ledger_csv"))
    tables, source = catalog.forecast_tables(spark, str(tmp_path))
    assert source == "fallback" and [r["tx_id"] for r in tables.ledger.collect()] == [7]


def test_history_grows_with_later_extracts(spark, tmp_path):
    def extract(day, kind, address):
        return ("a", None, kind, None, None, None, address, None, None, None, None, dt.datetime(2025, 1, day))

    accounts = spark.createDataFrame([("a", None, "consumer", None, None, None, 1, None, None, None, None)], ACCOUNTS)
    early, late = ([extract(1, "consumer", 1), extract(2, None, 1), extract(2, "company", None)],
                   [extract(3, "company", None), extract(4, "consumer", 1), extract(4, "consumer", 1)])
    late.append(extract(3, "freelancer", 5))
    frames = [spark.createDataFrame(rows, ACCOUNT_EXTRACTS) for rows in (early + late, early, late)]
    whole = dated_history(added_states(first_states(accounts), frames[0]))
    rows = [(r.kind, r.address_id, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in whole.orderBy("valid_from").collect()]
    assert rows == [("consumer", 1, None, 2), ("company", None, 2, 3), ("freelancer", 5, 3, 4), ("consumer", 1, 4, None)]
    # Also when a state between two equal ones comes last, and when an extract comes again.
    for order in ([1, 2, 1], [2, 1]):
        folder = str(tmp_path / f"history{len(order)}")
        for i in order:
            parts = extend_stored_history(folder, accounts, frames[i])
        assert parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0
