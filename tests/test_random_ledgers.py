"""Random small ledgers with odd rows: Spark plans agree with the reference SQL."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerstar import catalog
from ledgerstar.schema import ACCOUNTS, DATES, LEDGER, OPERATIONS
from tests.compare import diff_rows

QUERIES = ["purchase_rows", "monthly_avg_spend", "month_totals", "channel_share", "hourly_spend",
           "totals_by_flow_type", "spend_vs_cashback", "daily_active", "rolling_14d", "validate_ledger",
           "calendar_gaps", "cash_flow_totals", "revenue_stats", "weekday_weekend", "ledger_by_year",
           "consumer_retention"]

ACCOUNT_IDS = ["a1", "a2", "a3", "a4", "a5", "a6"]
KINDS = ["consumer", "Cónsumer", " consumer", "company", "FREELANCER", "freelancer ", "association", "operator", None]
DATE_IDS = ["20241201", "20241202", "20241213", "20241231", "20240230", "2024x", "", None, "20251215", "20250101"]
TIMES = ["12:00:00", "7:5:3", "24:10:00", "23:59:59.5", None]
AMOUNTS = [Decimal("10.00"), Decimal("0.00"), Decimal("-3.50"), Decimal("0.01"), Decimal("99.99"), None]

ledger_rows = st.lists(st.tuples(
    st.integers(1, 6), st.sampled_from(DATE_IDS), st.sampled_from(TIMES),
    st.sampled_from([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, None]),
    st.sampled_from(ACCOUNT_IDS + ["zz", None]), st.sampled_from(ACCOUNT_IDS + ["zz", None]),
    st.sampled_from(AMOUNTS), st.integers(0, 3)), min_size=1, max_size=40)
account_kinds = st.lists(st.sampled_from(KINDS), min_size=len(ACCOUNT_IDS), max_size=len(ACCOUNT_IDS))


def _tables(spark, rows, kinds):
    accounts = [(a, None, k, "20240101", None, Decimal("30"), 1, None, None, None, None)
                for a, k in zip(ACCOUNT_IDS, kinds)]
    days = [dt.date(2024, 12, d) for d in range(1, 32) if d != 13] + [dt.date(2025, 1, 1)]
    dates = [(d.strftime("%Y%m%d"), d, Decimal(d.year), Decimal(d.month), Decimal(d.day), Decimal(d.weekday()))
             for d in days]
    ops = [(i, f"OP{i}", "") for i in range(13)]
    # Repeats: each drawn row is delivered 1 + r times, a day apart.
    ledger = [(t, d, tm, op, s, r, a, dt.datetime(2025, 1, 1) + dt.timedelta(days=k))
              for t, d, tm, op, s, r, a, rep in rows for k in range(rep + 1)]
    folder = tempfile.mkdtemp(prefix="ledgerstar-random-")
    for name, data, schema in [("accounts", accounts, ACCOUNTS), ("dates", dates, DATES),
                               ("operations", ops, OPERATIONS), ("ledger", ledger, LEDGER)]:
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows=ledger_rows, kinds=account_kinds)
def test_random_ledgers_match_reference_sql(spark, rows, kinds):
    folder = _tables(spark, rows, kinds)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ["accounts", "dates", "operations", "ledger"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name in QUERIES:
        got = [tuple(r) for r in getattr(catalog, name)(spark, folder).collect()]
        want = con.execute(catalog.REFERENCE_SQL[name]).fetchall()
        assert diff_rows(got, want) == [], name
