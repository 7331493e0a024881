"""Catalogue queries on tiny hand-made tables with odd rows."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerstar.operators.ledger import full_id, short_id
from ledgerstar.plans import accounts as A
from ledgerstar.plans import activity as V
from ledgerstar.plans import flows as W
from ledgerstar.plans import spending as P
from ledgerstar.schema import ACCOUNTS, DATES, LEDGER, OPERATIONS
from ledgerstar.sources.tables import StarTables

OPS = [(i, n, "") for i, n in enumerate(["AUTO_DISCOUNT", "PAY_USER", "CONVERT", "WITHDRAW_FEE", "PURCHASE_BONUS",
                                         "MONTHLY_FEE", "CARD_TOPUP", "QR_CHARGE", "MEMBER_FEE", "INTERNAL",
                                         "VARIABLE_FEE", "DONATION", "BANK_WITHDRAW"])]


def account(aid, kind, signup="20240101", age=None, address=None):
    return (aid, None, kind, signup, "10:00:00", Decimal(age) if age else None, address, None, None, None, None)


def tx(tx_id, date_id, op, sender, receiver, amount, loaded="2024-12-31 00:00:00", time="12:00:00"):
    return (tx_id, date_id, time, op, sender, receiver, Decimal(amount) if amount is not None else None,
            dt.datetime.fromisoformat(loaded))


@pytest.fixture()
def tiny(spark):
    accounts = [account("c1", "consumer", age="30"), account("c2", " consumer", age="40"),
                account("c3", "CÓNSUMER", signup=None), account("b1", "company"), account("b2", "Freelancer "),
                account("b3", "freelancer"), account("x", None), account("op", "operator")]
    dates = [(f"202412{d:02d}", dt.date(2024, 12, d), Decimal(2024), Decimal(12), Decimal(d),
              Decimal(dt.date(2024, 12, d).weekday())) for d in range(1, 32) if d != 13]
    ledger = [
        tx(1, "20241201", 1, "c1", "b1", "10.00"),
        tx(1, "20241201", 1, "c1", "b1", "10.00", loaded="2025-01-05 00:00:00"),  # redelivered copy
        tx(2, "20241213", 7, "c3", "b3", "5.005"),                             # date missing from the calendar
        tx(3, "20241202", 7, "c2", "b1", "7.00"),                              # sender kind with a blank
        tx(4, "20241202", 1, "unknown", "b1", "3.00"),                         # unknown sender
        tx(5, "2024x", 1, "c1", "b1", "2.00"),                                 # malformed date
        tx(6, "20241203", 4, "op", None, "1.00"),                              # cash-back to nobody
        tx(7, "20241203", 9, "b1", "b3", "4.00"),                              # internal transfer
        tx(8, "20241204", None, "c1", "b1", "4.00"),                           # unknown operation
        tx(9, "20241204", 1, "b1", "b3", None),                                # null amount
    ]
    frames = {
        "accounts": spark.createDataFrame(accounts, ACCOUNTS),
        "dates": spark.createDataFrame(dates, DATES),
        "operations": spark.createDataFrame(OPS, OPERATIONS),
        "ledger": spark.createDataFrame(ledger, LEDGER),
    }
    return StarTables(spark, None, frames)


def test_purchases_only_clean_consumers(tiny):
    rows = P.purchase_rows(tiny).collect()
    assert sorted((r["tx_id"], r["sender_kind"], r["receiver_kind"]) for r in rows) == [
        (1, "consumer", "company"), (2, "consumer", "freelancer"), (5, "consumer", "company")]
    first = [r for r in rows if r["tx_id"] == 1][0]
    assert first["loaded_at"] == dt.datetime(2024, 12, 31)


def test_month_totals_with_missing_calendar_day(tiny):
    row = P.month_totals(tiny).first()
    assert (row["n_ops"], row["total"]) == (2, 10.0)


def test_spend_vs_cashback_on_odd_rows(tiny):
    got = {r["category"]: r["total"] for r in P.spend_vs_cashback(tiny).collect()}
    assert got == {"spend": 17.01, "cashback": 1.0}


def test_cash_flow_totals_empty_year(tiny):
    row = W.cash_flow_totals(tiny, year=1999).first()
    assert (row["total_in"], row["total_out"], row["net"]) == (None, None, None)
    row = W.cash_flow_totals(tiny).first()
    assert (row["total_in"], row["total_out"], row["net"]) == (1.0, 0.0, 1.0)


def test_flow_types_drop_internal_and_unknown_ops(tiny):
    rows = W.totals_by_flow_type(tiny).collect()
    assert {r["flow_type"] for r in rows} == {"shop_payment", "other", "council_cashback", "business_transfer"}
    shop = {(r["yr"], r["mo"]): r["n_tx"] for r in rows if r["flow_type"] == "shop_payment"}
    assert shop == {(2024, 12): 1, (None, None): 2}


def test_signups_outside_calendar_form_null_group(tiny):
    got = {(r["yr"], r["mo"]): r["n_accounts"] for r in A.signups_by_month(tiny).collect()}
    assert got == {(None, None): 2}


def test_daily_active_counts_distinct_consumers(tiny):
    got = {r["date_id"]: (r["n_active"], r["n_buyers"]) for r in V.daily_active(tiny).collect()}
    assert got == {"20241201": (1, 1), "20241213": (1, 1), "20241204": (1, 0)}


def test_daily_stats_on_empty_input(tiny):
    empty = tiny.with_tables(ledger=tiny.ledger.limit(0))
    row = V.daily_active_stats(empty).first()
    assert tuple(row) == (None, None, None, None)


def test_any_account_id_survives_being_shortened(spark):
    # Made up for the test: hashes, and texts that resemble one or its 32 bytes.
    ids = [None, "", "a", "0" * 63, "0" * 64, "0" * 65, "A" * 64, "g" * 64, "0" * 63 + "\n", "ab" * 32, "x" * 32, "é" * 16, "\0", "\0" * 33]
    rows = spark.createDataFrame([(x,) for x in ids], "id string").withColumn("short", short_id("id")).localCheckpoint()
    found = rows.select("id", "short", full_id("short").alias("full")).collect()
    assert all(r["id"] == r["full"] for r in found) and len({r["short"] and bytes(r["short"]) for r in found}) == len(ids)
    assert len(next(r["short"] for r in found if r["id"] == "ab" * 32)) == 32
