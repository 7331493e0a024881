"""Results worked out by hand for small ledgers made up for these tests."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerstar import schema as S
from ledgerstar.plans import revenue, spending
from ledgerstar.sources.tables import StarTables, star_tables


@pytest.fixture()
def ledger_of(spark, sf001):
    """Tables with the given (day, operation, amount) rows, all from one consumer to one company."""
    base = star_tables(spark, sf001)
    accounts = spark.createDataFrame([("c", "consumer"), ("b", "company")], "account_id string, kind string")
    for field in base.accounts.schema.fields:
        if field.name not in accounts.columns:
            accounts = accounts.selectExpr("*", f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}")

    def build(rows):
        ledger = spark.createDataFrame([
            (i, day, "10:00:00", op, "c", "b", None if amount is None else Decimal(amount), dt.datetime(2025, 1, 1))
            for i, (day, op, amount) in enumerate(rows)], S.LEDGER)
        return StarTables(spark, None, {"ledger": ledger, "accounts": accounts, "operations": base.operations, "dates": base.dates})

    return build


def test_mean_ticket_keeps_all_places(ledger_of):
    tables = ledger_of([("20241202", 1, "10.00"), ("20241202", 1, "10.00"), ("20241203", 1, "10.01"), ("20241203", 1, None)])
    assert spending.avg_ticket_by_channel(tables).first().avg_ticket == pytest.approx(30.01 / 3, abs=1e-12)


def test_mean_fee_leaves_out_missing_amounts(ledger_of):
    row = revenue.training_set(ledger_of([("20241202", 3, "10.00"), ("20241202", 3, None)])).first()
    assert (row.n_ops, row.avg_amount, row.label) == (2, 10.0, 10.0)


def test_day_without_known_amounts_is_not_the_worst(ledger_of):
    row = revenue.revenue_day_summary(ledger_of([("20241202", 3, "5.00"), ("20241203", 3, None), ("20241204", 3, "7.00")])).first()
    assert (row.worst_day, row.worst_amount, row.best_day) == (dt.date(2024, 12, 2), 5.0, dt.date(2024, 12, 4))


def test_month_that_sums_to_zero_is_reported(ledger_of):
    assert revenue.revenue_day_summary(ledger_of([("20241202", 3, "5.00"), ("20241203", 3, "-5.00")])).first().total == 0
    with pytest.raises(Exception, match="no revenue"):
        revenue.revenue_day_summary(ledger_of([("20231202", 3, "5.00")])).collect()


def test_period_is_picked_before_deduplication(spark, sf001, capsys):
    capsys.readouterr()
    spending.month_totals(star_tables(spark, sf001)).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("LeftSemi") > plan.rindex("HashAggregate(keys=[tx_id")  # deeper nodes come later
