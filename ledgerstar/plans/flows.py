"""Money-flow queries: cash flow, flow-type totals and ledger totals per year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar import schema as S
from ledgerstar.functions import flow_type
from ledgerstar.operators.ledger import ledger_rows
from ledgerstar.plans.sql_common import BASE_CTES


def _cash_rows(tables, year: int, cash_in, cash_out) -> DataFrame:
    rows = ledger_rows(tables, calendar=True, days=F.col("yr") == year)
    return rows.filter((F.col("yr") == year) & F.col("op_id").isin(*(tuple(cash_in) + tuple(cash_out))))


def cash_flow_monthly(tables, year: int = 2024, cash_in=S.CASH_IN_OPS, cash_out=S.CASH_OUT_OPS) -> DataFrame:
    """Money in and out of members' balances per month of a year, and the balance."""
    rows = _cash_rows(tables, year, cash_in, cash_out)
    agg = rows.groupBy("mo").agg(
        F.sum(F.when(F.col("op_id").isin(*cash_in), F.col("amount"))).alias("i"),
        F.sum(F.when(F.col("op_id").isin(*cash_out), F.col("amount"))).alias("o"))
    inflow = F.coalesce(F.round("i", 2), F.lit(0))
    outflow = F.coalesce(F.round("o", 2), F.lit(0))
    return agg.select("mo", inflow.cast("double").alias("inflow"), outflow.cast("double").alias("outflow"),
                      (inflow - outflow).cast("double").alias("balance"))


CASH_FLOW_MONTHLY_SQL = f"""
WITH {BASE_CTES},
r AS (SELECT dl.op_id, dl.amount, cal.mo FROM dl JOIN cal ON dl.date_id = cal.date_id
      WHERE cal.yr = 2024 AND dl.op_id IN (6, 4, 2, 5, 10)),
g AS (SELECT mo, coalesce(round(sum(amount) FILTER (WHERE op_id IN (6, 4)), 2), 0) AS i,
             coalesce(round(sum(amount) FILTER (WHERE op_id IN (2, 5, 10)), 2), 0) AS o FROM r GROUP BY mo)
SELECT mo, CAST(i AS DOUBLE) AS inflow, CAST(o AS DOUBLE) AS outflow, CAST(i - o AS DOUBLE) AS balance FROM g
"""


def cash_flow_totals(tables, year: int = 2024, cash_in=S.CASH_IN_OPS, cash_out=S.CASH_OUT_OPS) -> DataFrame:
    """Yearly money in and out and the net (always one row; nulls without rows)."""
    rows = _cash_rows(tables, year, cash_in, cash_out)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("op_id").isin(*cash_in), F.col("amount"))).alias("i"),
        F.sum(F.when(F.col("op_id").isin(*cash_out), F.col("amount"))).alias("o"))
    i = F.coalesce(F.col("i"), F.lit(0))
    o = F.coalesce(F.col("o"), F.lit(0))
    some = F.col("n") > 0
    return agg.select(
        F.when(some, F.round(i, 2)).cast("double").alias("total_in"),
        F.when(some, F.round(o, 2)).cast("double").alias("total_out"),
        F.when(some, F.round(i - o, 2)).cast("double").alias("net"))


CASH_FLOW_TOTALS_SQL = f"""
WITH {BASE_CTES},
r AS (SELECT dl.op_id, dl.amount FROM dl JOIN cal ON dl.date_id = cal.date_id
      WHERE cal.yr = 2024 AND dl.op_id IN (6, 4, 2, 5, 10)),
g AS (SELECT count(*) AS n, coalesce(sum(amount) FILTER (WHERE op_id IN (6, 4)), 0) AS i,
             coalesce(sum(amount) FILTER (WHERE op_id IN (2, 5, 10)), 0) AS o FROM r)
SELECT CAST(CASE WHEN n > 0 THEN round(i, 2) END AS DOUBLE) AS total_in,
       CAST(CASE WHEN n > 0 THEN round(o, 2) END AS DOUBLE) AS total_out,
       CAST(CASE WHEN n > 0 THEN round(i - o, 2) END AS DOUBLE) AS net FROM g
"""


def flow_rows(tables) -> DataFrame:
    """Deduplicated non-internal rows of known operations, with year, month and flow type."""
    rows = ledger_rows(tables, calendar=True, operations=True, sender=True, receiver=True)
    rows = rows.filter(F.col("op_name").isNotNull() & (F.col("op_id") != S.INTERNAL))
    return rows.withColumn("flow_type", flow_type("op_id", "sender_kind", "receiver_kind"))


def totals_by_flow_type(tables) -> DataFrame:
    """Distinct transactions and totals per year, month and money-flow type."""
    return flow_rows(tables).groupBy("yr", "mo", "flow_type").agg(
        F.count_distinct("tx_id").alias("n_tx"), F.sum("amount").cast("double").alias("total"))


FLOW_TYPE_SQL = """CASE
  WHEN op_id IN (1, 7) AND s_cls = 'consumer' AND r_cls IN ('company','freelancer') THEN 'shop_payment'
  WHEN op_id = 1 AND s_cls = 'consumer' AND r_cls = 'consumer' THEN 'user_transfer'
  WHEN op_id IN (1, 7) AND s_cls IN ('company','freelancer') AND r_cls IN ('company','freelancer') THEN 'business_transfer'
  WHEN op_id = 6 THEN 'app_topup'
  WHEN op_id = 1 AND s_cls IN ('company','freelancer') AND r_cls = 'consumer' THEN 'shop_topup'
  WHEN op_id = 4 THEN 'council_cashback' WHEN op_id = 0 THEN 'shop_cashback' WHEN op_id = 11 THEN 'donation'
  WHEN op_id = 8 THEN 'member_fee' WHEN op_id = 5 THEN 'monthly_fee' WHEN op_id = 10 THEN 'variable_fee'
  WHEN op_id = 12 THEN 'bank_withdrawal' WHEN op_id = 3 THEN 'withdrawal_fee' WHEN op_id = 2 THEN 'euro_conversion'
  ELSE 'other' END"""

TOTALS_BY_FLOW_TYPE_SQL = f"""
WITH {BASE_CTES}
SELECT yr, mo, {FLOW_TYPE_SQL} AS flow_type, count(DISTINCT tx_id) AS n_tx, CAST(sum(amount) AS DOUBLE) AS total
FROM (SELECT pr.*, cal.yr, cal.mo FROM pr JOIN operations o ON pr.op_id = o.op_id
      LEFT JOIN cal ON pr.date_id = cal.date_id WHERE pr.op_id <> 9) x
GROUP BY 1, 2, 3
"""


def ledger_by_year(tables) -> DataFrame:
    """Rows and amounts per calendar year; dates outside the calendar form a null group."""
    rows = ledger_rows(tables, calendar=True)
    return rows.groupBy("yr").agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.round(F.sum("amount"), 2).cast("double").alias("total"))


LEDGER_BY_YEAR_SQL = f"""
WITH {BASE_CTES}
SELECT cal.yr, count(*) AS n_rows, CAST(round(sum(dl.amount), 2) AS DOUBLE) AS total
FROM dl LEFT JOIN cal ON dl.date_id = cal.date_id GROUP BY cal.yr
"""
