"""Physical plans of the catalogue: no Python UDFs, no Cartesian products,
filters pushed into the ledger scan, fixed dimensions broadcast."""

import pytest

from ledgerstar import catalog

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]
# Queries whose ledger filter on operation ids must reach the Parquet scan.
PUSHED = ["monthly_avg_spend", "monthly_avg_cashback", "month_totals", "channel_share", "avg_ticket_by_channel",
          "hourly_spend", "spend_vs_cashback", "weekday_weekend", "cash_flow_monthly", "cash_flow_totals",
          "totals_by_flow_type", "revenue_rows", "revenue_stats", "training_set", "purchase_rows"]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(catalog.REFERENCE_SQL))
def test_plan_has_no_python_or_cartesian_nodes(spark, sf001, name, capsys):
    text = plan_text(getattr(catalog, name)(spark, sf001), capsys)
    assert "Physical Plan" in text
    assert not [node for node in FORBIDDEN if node in text]


@pytest.mark.parametrize("name", PUSHED)
def test_operation_filter_reaches_the_scan(spark, sf001, name, capsys):
    text = plan_text(getattr(catalog, name)(spark, sf001), capsys)
    ledger_scans = [line for line in text.splitlines() if "ledger.parquet" in line]
    assert ledger_scans
    for scan in ledger_scans:
        pushed = scan.split("PushedFilters: [")[1].split("]")[0]
        assert "op_id" in pushed


def test_dimensions_are_broadcast(spark, sf001, capsys):
    text = plan_text(catalog.totals_by_flow_type(spark, sf001), capsys)
    assert text.count("BroadcastExchange") >= 2


@pytest.mark.parametrize("name", ["dedup_ledger", "enriched_ledger", "purchase_rows", "validate_ledger", "ledger_with_past_kinds"])
def test_account_ids_are_shortened_before_the_first_shuffle(spark, sf001, name, capsys):
    text = plan_text(getattr(catalog, name)(spark, sf001), capsys)
    before_shuffles = text[text.rindex("Exchange hashpartitioning(tx_id"):]
    assert "unhex(sender_id" in before_shuffles and "unhex(receiver_id" in before_shuffles


def test_cashback_reads_its_transactions_from_storage(spark, sf001):
    files = catalog.cashback_reconciliation(spark, sf001).inputFiles()
    assert files and all("/_transactions/" in file for file in files)
