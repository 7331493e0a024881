"""What single accounts and transactions add up to: monthly statements, how businesses reuse their income, and
whether cash-back was paid for real purchases.

A busy account or a much repeated transaction never lands whole in one task: rows are first added up by account
and transaction (or customer), and only these sums by account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar import schema as S
from ledgerstar.functions import is_business, parse_date_id, valid_date_id
from ledgerstar.operators.ledger import ledger_rows, purchase_filter
from ledgerstar.plans.sql_common import BASE_CTES, DATE_ID_SQL, DEDUP_CTE
from ledgerstar.plans.store import ResultStore

MONEY = "decimal(18,2)"


def sure(condition: Column) -> Column:
    """The condition with unknown taken as false."""
    return F.coalesce(condition, F.lit(False))


def total(amount: Column | str) -> Column:
    """Sum of an amount; 0 if there is none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def account_statements(tables) -> DataFrame:
    """Per account and month: opening position, money in, money out, closing position and transactions.

    A transfer to oneself counts on both sides, except that a top-up only brings money in and a conversion or
    withdrawal only takes it out. Rows without an amount or a real date are left out.
    """
    rows = ledger_rows(tables).filter(F.col("amount").isNotNull() & valid_date_id("date_id"))
    own, none = F.col("sender_id") == F.col("receiver_id"), F.lit(0).cast("decimal(12,2)")
    debit = F.struct(F.col("sender_id").alias("account_id"), none.alias("credit"), F.col("amount").alias("debit"))
    credit = F.struct(F.col("receiver_id").alias("account_id"), F.col("amount").alias("credit"), none.alias("debit"))
    sides = F.array(F.when(~sure(own & (F.col("op_id") == S.CARD_TOPUP)), debit),
                    F.when(~sure(own & F.col("op_id").isin(*S.OUTFLOW_OPS)), credit))
    entries = rows.select("tx_id", F.substring("date_id", 1, 6).alias("month"), F.explode(sides).alias("side")).select(
        "tx_id", "month", "side.*").filter(F.col("account_id").isNotNull())
    by_tx = entries.groupBy("account_id", "month", "tx_id").agg(F.sum("credit").alias("credit"), F.sum("debit").alias("debit"))
    by_month = by_tx.groupBy("account_id", "month").agg(
        total("credit").alias("credits"), total("debit").alias("debits"), F.count("tx_id").alias("n_tx"))
    so_far = F.sum(F.col("credits") - F.col("debits")).over(
        Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return by_month.withColumn("closing", so_far.cast(MONEY)).select(
        "account_id", "month", (F.col("closing") - F.col("credits") + F.col("debits")).cast(MONEY).alias("opening"),
        "credits", "debits", "closing", "n_tx")


ACCOUNT_STATEMENTS_SQL = f"""
WITH {DEDUP_CTE}, v AS (
  SELECT *, substr(date_id, 1, 6) AS month FROM dl WHERE amount IS NOT NULL AND {DATE_ID_SQL.format(c='date_id')} IS NOT NULL
), e AS (
  SELECT sender_id AS account_id, month, tx_id, 0 AS credit, amount AS debit FROM v
   WHERE NOT coalesce(sender_id = receiver_id AND op_id = 6, false)
  UNION ALL
  SELECT receiver_id, month, tx_id, amount, 0 FROM v WHERE NOT coalesce(sender_id = receiver_id AND op_id IN (2, 12), false)
), m AS (
  SELECT account_id, month, sum(credit) AS credits, sum(debit) AS debits, count(DISTINCT tx_id) AS n_tx
  FROM e WHERE account_id IS NOT NULL GROUP BY account_id, month
)
SELECT account_id, month,
       coalesce(sum(credits - debits) OVER (PARTITION BY account_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening,
       credits, debits, sum(credits - debits) OVER (PARTITION BY account_id ORDER BY month) AS closing, n_tx
FROM m
"""


def business_recirculation(tables) -> DataFrame:
    """Per business and year: sales to consumers and their number, what it spent within the scheme, what it turned back
    into euros, and the part of both that stayed in the scheme."""
    rows = ledger_rows(tables, sender=True, receiver=True).withColumn("yr", F.year(parse_date_id("date_id"))).filter("yr is not null")
    op, sent = F.col("op_id"), is_business("sender_kind")
    none = F.lit(None).cast("decimal(12,2)")

    def entry(account: str, use: str) -> Column:
        amounts = [(F.col("amount") if name == use else none).alias(name) for name in ("sales", "reused", "cashed_out")]
        customer = F.col("sender_id") if use == "sales" else F.lit(None).cast("string")
        return F.struct(F.col(account).alias("account_id"), customer.alias("customer"), *amounts)

    uses = F.array(F.when(sure(purchase_filter()), entry("receiver_id", "sales")),
                   F.when(sure(sent & op.isin(*S.PAYMENT_OPS) & (F.col("receiver_id") != F.col("sender_id"))), entry("sender_id", "reused")),
                   F.when(sure(sent & op.isin(*S.OUTFLOW_OPS)), entry("sender_id", "cashed_out")))
    entries = rows.select("yr", F.explode(uses).alias("use")).filter("use is not null").select("yr", "use.*")
    by_customer = entries.groupBy("account_id", "yr", "customer").agg(
        *(F.sum(name).alias(name) for name in ("sales", "reused", "cashed_out")))
    sums = by_customer.groupBy("account_id", "yr").agg(
        total("sales").alias("sales"), F.count("customer").alias("n_customers"), total("reused").alias("reused"),
        total("cashed_out").alias("cashed_out"))
    spent = F.col("reused") + F.col("cashed_out")
    share = F.when((F.col("reused") >= 0) & (F.col("cashed_out") >= 0) & (spent > 0), F.col("reused").cast("double") / spent.cast("double"))
    return sums.withColumn("reuse_share", share)


BUSINESS_RECIRCULATION_SQL = f"""
WITH {BASE_CTES}, d AS (SELECT *, year({DATE_ID_SQL.format(c='date_id')}) AS yr FROM pr), e AS (
  SELECT receiver_id AS account_id, yr, sender_id AS customer, amount AS sales, NULL AS reused, NULL AS cashed_out FROM d
   WHERE op_id IN (1, 7) AND s_cls = 'consumer' AND r_cls IN ('company', 'freelancer')
  UNION ALL SELECT sender_id, yr, NULL, NULL, amount, NULL FROM d
   WHERE op_id IN (1, 7) AND s_cls IN ('company', 'freelancer') AND receiver_id <> sender_id
  UNION ALL SELECT sender_id, yr, NULL, NULL, NULL, amount FROM d WHERE op_id IN (2, 12) AND s_cls IN ('company', 'freelancer')
), s AS (
  SELECT account_id, yr, coalesce(sum(sales), 0) AS sales, count(DISTINCT customer) AS n_customers,
         coalesce(sum(reused), 0) AS reused, coalesce(sum(cashed_out), 0) AS cashed_out
  FROM e WHERE yr IS NOT NULL GROUP BY account_id, yr
)
SELECT *, CASE WHEN reused >= 0 AND cashed_out >= 0 AND reused + cashed_out > 0
               THEN CAST(reused AS DOUBLE) / CAST(reused + cashed_out AS DOUBLE) END AS reuse_share FROM s
"""


def rewarded_transactions(tables) -> DataFrame:
    """Every transaction with a purchase or cash-back: its month, whether it has both, and its sums."""
    purchase, op = sure(purchase_filter()), F.col("op_id")
    rows = ledger_rows(tables, sender=True, receiver=True).filter(purchase | op.isin(*S.CASHBACK_OPS))
    found = rows.groupBy("tx_id").agg(
        F.min(F.when(valid_date_id("date_id"), F.substring("date_id", 1, 6))).alias("month"),
        F.bool_or(purchase).alias("bought"), F.bool_or(op.isin(*S.CASHBACK_OPS)).alias("paid_back"),
        total(F.when(purchase, F.col("amount"))).alias("spend"),
        total(F.when(op == S.AUTO_DISCOUNT, F.col("amount"))).alias("discount"),
        total(F.when(op == S.PURCHASE_BONUS, F.col("amount"))).alias("bonus"))
    status = F.when(~F.col("bought"), "no_purchase").when(F.col("paid_back"), "rewarded").otherwise("unrewarded")
    return found.select("tx_id", "month", status.alias("status"), "spend", "discount", "bonus")


def cashback_reconciliation(tables, review_dir: str) -> DataFrame:
    """Per month and status: transactions, spend and cash-back. Those without a purchase are stored for review as
    ``no_purchase`` below ``review_dir``."""
    store = ResultStore(tables.spark, review_dir)
    run_id = store.new_run()
    # Both results need every transaction, so they are found once and stored.
    transactions = rewarded_transactions(tables)
    store.write(run_id, "_transactions", transactions)
    found = store.written(run_id, "_transactions", transactions)
    store.commit(run_id, {"no_purchase": store.write(run_id, "no_purchase", found.filter("status = 'no_purchase'"))})
    return found.groupBy("month", "status").agg(
        F.count(F.lit(1)).alias("n_tx"), total("spend").alias("spend"), total("discount").alias("discount"), total("bonus").alias("bonus"))


CASHBACK_RECONCILIATION_SQL = f"""
WITH {BASE_CTES}, c AS (
  SELECT *, coalesce(op_id IN (1, 7) AND s_cls = 'consumer' AND r_cls IN ('company', 'freelancer'), false) AS purchase FROM pr
), t AS (
  SELECT tx_id, min(CASE WHEN {DATE_ID_SQL.format(c='date_id')} IS NOT NULL THEN substr(date_id, 1, 6) END) AS month,
         bool_or(purchase) AS bought, bool_or(op_id IN (0, 4)) AS paid_back, sum(amount) FILTER (purchase) AS spend,
         sum(amount) FILTER (op_id = 0) AS discount, sum(amount) FILTER (op_id = 4) AS bonus
  FROM c WHERE purchase OR op_id IN (0, 4) GROUP BY tx_id
)
SELECT month, CASE WHEN NOT bought THEN 'no_purchase' WHEN paid_back THEN 'rewarded' ELSE 'unrewarded' END AS status,
       count(*) AS n_tx, coalesce(sum(spend), 0) AS spend, coalesce(sum(discount), 0) AS discount, coalesce(sum(bonus), 0) AS bonus
FROM t GROUP BY ALL
"""
