"""Estimates stay within the errors they promise, against exact counts on the second engine."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerstar.operators import approx
from ledgerstar.plans import spans
from ledgerstar.sources.tables import star_tables
from tests.compare import duck_connection

CONSUMER_ROWS = """
SELECT DISTINCT CAST(strptime(date_id, '%Y%m%d') AS DATE) AS day, sender_id FROM ledger JOIN accounts ON sender_id = account_id
WHERE regexp_full_match(date_id, '[0-9]{8}') AND try_strptime(date_id, '%Y%m%d') IS NOT NULL AND lower(strip_accents(kind)) = 'consumer'
"""


def check_errors(pairs, most=0.05, ever=0.15):
    errors = [abs(estimate - exact) / exact for estimate, exact in pairs]
    assert errors and max(errors) <= ever and sum(e <= most for e in errors) >= 0.95 * len(errors)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return star_tables(spark, sf001)


def exact(sf001, sql):
    rows = duck_connection(sf001).execute(sql).fetchall()
    return {row[:-1]: row[-1] for row in rows}


def test_active_consumers_in_any_span(tables, sf001, tmp_path):
    late = F.col("loaded_at") >= F.lit("2025-06-01").cast("timestamp")
    for part in (~late, late, late):                                            # the last delivery comes twice
        sketches = spans.extend_daily_sketches(tables.with_tables(ledger=tables.ledger.where(part)), str(tmp_path))
    active = {}
    for day, sender in duck_connection(sf001).execute(CONSUMER_ROWS).fetchall():
        active.setdefault(day, set()).add(sender)
    rows = spans.active_in_spans(sketches, (1, 7, 8, 30, 100, 365)).collect()
    assert {r["full_date"] for r in rows} == active.keys()
    for span in (1, 7, 8, 30, 100, 365):
        check_errors([(r[f"active_{span}"], len(set().union(*(active.get(r["full_date"] - dt.timedelta(i), ()) for i in range(span))))) for r in rows])


def test_no_active_consumers(tables, tmp_path):
    empty = tables.with_tables(ledger=tables.ledger.limit(0))
    assert spans.active_in_spans(spans.extend_daily_sketches(empty, str(tmp_path))).collect() == []


def test_estimated_counts(tables, sf001):
    daily = exact(sf001, f"SELECT day, count(*) FROM ({CONSUMER_ROWS}) GROUP BY day")
    rows = approx.approx_daily_active(tables).collect()
    assert {(r["full_date"],) for r in rows} == daily.keys()
    check_errors([(r["n_active_est"], daily[r["full_date"],]) for r in rows])
    monthly = exact(sf001, """SELECT substr(date_id, 1, 6), count(DISTINCT sender_id) FROM ledger
                              WHERE regexp_full_match(date_id, '[0-9]{8}') AND try_strptime(date_id, '%Y%m%d') IS NOT NULL AND sender_id IS NOT NULL GROUP BY 1""")
    rows = approx.approx_monthly_distinct_senders(tables).collect()
    assert {(r["month"],) for r in rows} == monthly.keys()
    check_errors([(r["n_senders_est"], monthly[r["month"],]) for r in rows])


def test_estimated_flow_transactions(tables):
    from ledgerstar.plans.flows import totals_by_flow_type

    key = ("yr", "mo", "flow_type")
    want = {tuple(r[c] for c in key): (r["n_tx"], r["total"]) for r in totals_by_flow_type(tables).collect()}
    rows = {tuple(r[c] for c in key): r for r in approx.approx_totals_by_flow_type(tables).collect()}
    assert rows.keys() == want.keys() and all(rows[k]["total"] == pytest.approx(total) for k, (_, total) in want.items())
    check_errors([(rows[k]["n_tx_est"], n) for k, (n, _) in want.items()])


def test_estimated_ticket_quantiles(tables):
    """The share of purchases below an estimate is within one percent of the asked one."""
    from ledgerstar.operators.ledger import purchases

    amounts = {}
    for r in purchases(tables).where("amount is not null").select("op_id", F.substring("date_id", 1, 6), "amount").collect():
        amounts.setdefault((r[0], r[1]), []).append(float(r[2]))
    for r in approx.approx_ticket_quantiles(tables).collect():
        own = amounts[r["op_id"], r["month"]]
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert sum(x < value for x in own) / len(own) <= share + 0.01 and sum(x <= value for x in own) / len(own) >= share - 0.01
