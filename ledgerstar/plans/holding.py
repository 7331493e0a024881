"""How long money rests with members before they spend it or turn it back into euros.

An account spends its oldest money first. Lay all money it has received on a line, in order of time, and all money it has
used on a second one: the piece at any place is received and used money matched. So each piece between two neighbouring
ends on either line belongs to one receipt and one use, and no pair has to be searched for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar import schema as S
from ledgerstar.functions import fold_kind, parse_date_id
from ledgerstar.operators.ledger import ledger_rows
from ledgerstar.plans.sql_common import DATE_ID_SQL, DEDUP_CTE, KIND_CLASS_SQL
from ledgerstar.plans.statements import MONEY, sure, total

RECEIVED, SPENT, CASHED_OUT = 0, 1, 2


def daily_moves(tables) -> DataFrame:
    """Money that each account received, spent and cashed out on each day: at most three rows, also for a busy account."""
    rows = ledger_rows(tables).withColumn("day", parse_date_id("date_id")).where("amount > 0 and day is not null")
    own = F.col("sender_id") == F.col("receiver_id")
    use = F.when(sure(F.col("op_id").isin(*S.OUTFLOW_OPS)), CASHED_OUT).otherwise(SPENT)
    sides = F.array(F.when(~sure(own & (F.col("op_id") == S.CARD_TOPUP)), F.struct(F.col("sender_id").alias("account_id"), use.alias("move"))),
                    F.when(~sure(own & F.col("op_id").isin(*S.OUTFLOW_OPS)), F.struct(F.col("receiver_id").alias("account_id"), F.lit(RECEIVED).alias("move"))))
    entries = rows.select("day", "amount", F.explode(sides).alias("side")).select("day", "amount", "side.*").where("account_id is not null")
    return entries.groupBy("account_id", "day", "move").agg(F.sum("amount").cast(MONEY).alias("amount"))


def matched_money(moves: DataFrame) -> DataFrame:
    """Pieces of money by the day received and, where it was used, the day and kind of use.

    On one day receipts come first and cash-outs last. What an account uses beyond its money is ignored.
    """
    so_far = Window.partitionBy("account_id").orderBy("day", "move").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    received, used = F.when(F.col("move") == RECEIVED, F.col("amount")).otherwise(0), F.when(F.col("move") != RECEIVED, F.col("amount")).otherwise(0)
    sums = moves.withColumns({"received": F.sum(received).over(so_far), "used": F.sum(used).over(so_far)})
    missing = F.greatest(F.max(F.col("used") - F.col("received")).over(so_far), F.lit(0))
    end = F.when(F.col("move") == RECEIVED, F.col("received")).otherwise(F.col("used") - missing)
    ends = sums.withColumn("end", end)
    along = Window.partitionBy("account_id").orderBy("end", "day", "move")
    # The money just before an end belongs to the first receipt and to the first use that end there or later.
    onwards = Window.partitionBy("account_id").orderBy(F.desc("end")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    receipt = F.min(F.when(F.col("move") == RECEIVED, F.struct("end", "day"))).over(onwards)
    use = F.min(F.when(F.col("move") != RECEIVED, F.struct("end", "day", "move"))).over(onwards)
    pieces = ends.select("account_id", (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).cast(MONEY).alias("amount"),
                         receipt["day"].alias("received_on"), use["day"].alias("used_on"), use["move"].alias("use"))
    return pieces.where("amount > 0")


def money_holding_time(tables) -> DataFrame:
    """Per month of receipt and present kind of account: money received, spent and cashed out, and the mean days it was held."""
    kinds = tables.accounts.select("account_id", fold_kind("kind").alias("kind"))
    days = F.date_diff("used_on", "received_on")
    pieces = matched_money(daily_moves(tables)).groupBy("account_id", F.date_format("received_on", "yyyyMM").alias("month")).agg(
        F.sum("amount").alias("received"), F.sum(F.when(F.col("use") == SPENT, F.col("amount"))).alias("spent"),
        F.sum(F.when(F.col("use") == CASHED_OUT, F.col("amount"))).alias("cashed_out"), F.sum(days * F.col("amount")).alias("money_days"))
    return pieces.join(kinds, "account_id", "left").groupBy("month", "kind").agg(
        total("received").alias("received"), total("spent").alias("spent"), total("cashed_out").alias("cashed_out"),
        F.sum("money_days").cast("double").alias("money_days")).select(
        "month", "kind", "received", "spent", "cashed_out",
        F.when(F.col("spent") + F.col("cashed_out") > 0, F.col("money_days") / (F.col("spent") + F.col("cashed_out")).cast("double")).alias("avg_days"))


# The same by comparing every receipt of an account with every use of it.
MONEY_HOLDING_TIME_SQL = f"""
WITH {DEDUP_CTE}, v AS (
  SELECT *, {DATE_ID_SQL.format(c='date_id')} AS day FROM dl WHERE amount > 0 AND {DATE_ID_SQL.format(c='date_id')} IS NOT NULL
), e AS (
  SELECT sender_id AS account_id, day, CASE WHEN op_id IN (2, 12) THEN 2 ELSE 1 END AS move, amount FROM v
   WHERE NOT coalesce(sender_id = receiver_id AND op_id = 6, false)
  UNION ALL SELECT receiver_id, day, 0, amount FROM v WHERE NOT coalesce(sender_id = receiver_id AND op_id IN (2, 12), false)
), m AS (SELECT account_id, day, move, sum(amount) AS amount FROM e WHERE account_id IS NOT NULL GROUP BY ALL
), c AS (
  SELECT *, coalesce(sum(amount) FILTER (move = 0) OVER w, 0) AS credits, coalesce(sum(amount) FILTER (move > 0) OVER w, 0) AS debits
  FROM m WINDOW w AS (PARTITION BY account_id ORDER BY day, move)
), u AS (
  SELECT *, CASE WHEN move = 0 THEN credits ELSE debits - greatest(0, max(debits - credits) OVER (PARTITION BY account_id ORDER BY day, move)) END AS high FROM c
), i AS (
  SELECT *, coalesce(lag(high) OVER (PARTITION BY account_id, move = 0 ORDER BY day, move), 0) AS low FROM u
), p AS (
  SELECT r.account_id, r.day, x.move, least(r.high, x.high) - greatest(r.low, x.low) AS amount, x.day - r.day AS days
  FROM i r JOIN i x ON r.account_id = x.account_id AND r.move = 0 AND x.move > 0 AND r.low < x.high AND x.low < r.high
), k AS (SELECT account_id, coalesce({KIND_CLASS_SQL.format(c='kind')}, kind) AS kind FROM accounts
), used AS (
  SELECT strftime(day, '%Y%m') AS month, kind, coalesce(sum(amount) FILTER (move = 1), 0) AS spent, coalesce(sum(amount) FILTER (move = 2), 0) AS cashed_out,
         CAST(sum(amount * days) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) AS avg_days
  FROM p LEFT JOIN k USING (account_id) GROUP BY ALL
), got AS (SELECT strftime(day, '%Y%m') AS month, kind, sum(amount) AS received FROM m LEFT JOIN k USING (account_id) WHERE move = 0 GROUP BY ALL)
SELECT got.month, got.kind, received, coalesce(spent, 0) AS spent, coalesce(cashed_out, 0) AS cashed_out, avg_days
FROM got LEFT JOIN used ON got.month = used.month AND got.kind IS NOT DISTINCT FROM used.kind
"""
