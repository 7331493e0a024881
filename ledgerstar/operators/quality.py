"""Data-quality reports over the raw ledger: failed checks, calendar gaps and
months whose stored results went stale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions import parse_date_id, valid_date_id, valid_time
from ledgerstar.operators.ledger import dedup_ledger, full_ids, ledger_rows, short_ids
from ledgerstar.plans.sql_common import DATE_ID_SQL
from ledgerstar.schema import LEDGER_KEY

# The ledger checks in report order.
LEDGER_CHECKS = ["bad_date", "date_not_in_calendar", "bad_time", "unknown_op", "null_sender", "null_receiver",
                 "unknown_sender", "unknown_receiver", "null_amount", "nonpositive_amount", "repeated_row"]


def checked_rows(ledger: DataFrame, accounts: DataFrame, operations: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct ledger rows with one boolean column per check and the number of copies."""
    rows = short_ids(ledger).groupBy(*LEDGER_KEY).agg(F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("copies"))
    cal = F.broadcast(dates.select("date_id", F.lit(True).alias("in_calendar")))
    ops = F.broadcast(operations.select("op_id", F.lit(True).alias("known_op")))
    senders = accounts.select(F.col("account_id").alias("sender_id"), F.lit(True).alias("known_sender"))
    receivers = accounts.select(F.col("account_id").alias("receiver_id"), F.lit(True).alias("known_receiver"))
    rows = full_ids(rows.join(short_ids(senders), "sender_id", "left").join(short_ids(receivers), "receiver_id", "left")
                    .join(cal, "date_id", "left").join(ops, "op_id", "left"))
    good_date = valid_date_id("date_id")
    return rows.select(
        *LEDGER_KEY, "loaded_at", "copies",
        (~good_date).alias("bad_date"),
        (good_date & F.col("in_calendar").isNull()).alias("date_not_in_calendar"),
        (~valid_time("tx_time")).alias("bad_time"),
        F.col("known_op").isNull().alias("unknown_op"),
        F.col("sender_id").isNull().alias("null_sender"),
        F.col("receiver_id").isNull().alias("null_receiver"),
        (F.col("sender_id").isNotNull() & F.col("known_sender").isNull()).alias("unknown_sender"),
        (F.col("receiver_id").isNotNull() & F.col("known_receiver").isNull()).alias("unknown_receiver"),
        F.col("amount").isNull().alias("null_amount"),
        F.coalesce(F.col("amount") <= 0, F.lit(False)).alias("nonpositive_amount"),
    )


def validate_ledger(tables) -> DataFrame:
    """Distinct ledger rows failing each check (all eleven checks reported)."""
    rows = checked_rows(tables.ledger, tables.accounts, tables.operations, tables.dates)
    sums = rows.agg(
        *[F.count(F.when(F.col(c), 1)).alias(c) for c in LEDGER_CHECKS[:-1]],
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).alias("repeated_row"))
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("n_rows"))
                                  for c in LEDGER_CHECKS]))
    return sums.select(stacked.alias("c")).select("c.check", "c.n_rows")


VALIDATE_LEDGER_SQL = f"""
WITH d AS (
  SELECT tx_id, date_id, tx_time, op_id, sender_id, receiver_id, amount, count(*) AS copies
  FROM ledger GROUP BY tx_id, date_id, tx_time, op_id, sender_id, receiver_id, amount
), f AS (
  SELECT d.*, {DATE_ID_SQL.format(c='d.date_id')} AS pd, c.date_id AS cal_id, o.op_id AS known_op,
         s.account_id AS known_sender, r.account_id AS known_receiver
  FROM d LEFT JOIN dates c ON d.date_id = c.date_id LEFT JOIN operations o ON d.op_id = o.op_id
  LEFT JOIN accounts s ON d.sender_id = s.account_id LEFT JOIN accounts r ON d.receiver_id = r.account_id
)
SELECT 'bad_date' AS "check", count(*) FILTER (WHERE pd IS NULL) AS n_rows FROM f
UNION ALL SELECT 'date_not_in_calendar', count(*) FILTER (WHERE pd IS NOT NULL AND cal_id IS NULL) FROM f
UNION ALL SELECT 'bad_time', count(*) FILTER (WHERE tx_time IS NULL OR NOT regexp_full_match(tx_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')) FROM f
UNION ALL SELECT 'unknown_op', count(*) FILTER (WHERE known_op IS NULL) FROM f
UNION ALL SELECT 'null_sender', count(*) FILTER (WHERE sender_id IS NULL) FROM f
UNION ALL SELECT 'null_receiver', count(*) FILTER (WHERE receiver_id IS NULL) FROM f
UNION ALL SELECT 'unknown_sender', count(*) FILTER (WHERE sender_id IS NOT NULL AND known_sender IS NULL) FROM f
UNION ALL SELECT 'unknown_receiver', count(*) FILTER (WHERE receiver_id IS NOT NULL AND known_receiver IS NULL) FROM f
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM f
UNION ALL SELECT 'nonpositive_amount', count(*) FILTER (WHERE amount <= 0) FROM f
UNION ALL SELECT 'repeated_row', coalesce(sum(copies), 0) - count(*) FROM f
"""


def calendar_gaps(tables) -> DataFrame:
    """Valid ledger value dates missing from the calendar, with the rows using each."""
    rows = ledger_rows(tables).select("date_id").filter(valid_date_id("date_id"))
    missing = rows.join(F.broadcast(tables.dates.select("date_id")), "date_id", "left_anti")
    return missing.groupBy("date_id").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "date_id", parse_date_id("date_id").alias("full_date"), "n_rows")


CALENDAR_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT tx_id, date_id, tx_time, op_id, sender_id, receiver_id, amount FROM ledger)
SELECT date_id, {DATE_ID_SQL.format(c='date_id')} AS full_date, count(*) AS n_rows
FROM d WHERE {DATE_ID_SQL.format(c='date_id')} IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dates)
GROUP BY date_id
"""


def months_to_refresh(tables, since: str = "2025-12-01 00:00:00") -> DataFrame:
    """Value months with rows first loaded after ``since`` (their stored results are stale)."""
    rows = dedup_ledger(tables.ledger).filter(F.col("loaded_at") > F.lit(since).cast("timestamp"))
    month = F.when(valid_date_id("date_id"), F.substring("date_id", 1, 6))
    return rows.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("loaded_at").alias("last_loaded_at"))


MONTHS_TO_REFRESH_SQL = f"""
WITH d AS (SELECT tx_id, date_id, tx_time, op_id, sender_id, receiver_id, amount, min(loaded_at) AS loaded_at
           FROM ledger GROUP BY ALL)
SELECT CASE WHEN {DATE_ID_SQL.format(c='date_id')} IS NOT NULL THEN substr(date_id, 1, 6) END AS month,
       count(*) AS n_rows, max(loaded_at) AS last_loaded_at
FROM d WHERE loaded_at > TIMESTAMP '2025-12-01 00:00:00' GROUP BY 1
"""


def load_lag(tables, accuracy: int = 10_000) -> DataFrame:
    """How late rows reach the store: per load day, deliveries, valid-dated ones,
    and the lag in days from value date to load (mean, p50, p90, p99, max).

    Every delivery counts (redeliveries included): this sizes late-data handling
    such as the streaming months to revisit.
    """
    lag = F.datediff(F.to_date("loaded_at"), parse_date_id("date_id"))
    rows = tables.ledger.select(F.to_date("loaded_at").alias("load_date"), lag.alias("lag_days"))
    agg = rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("lag_days").alias("n_dated"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("lag_days").alias("max_lag_days"))
    return agg.select("load_date", "n_rows", "n_dated", "mean_lag_days",
                      F.col("q")[0].alias("p50_lag_days"), F.col("q")[1].alias("p90_lag_days"),
                      F.col("q")[2].alias("p99_lag_days"), "max_lag_days")
