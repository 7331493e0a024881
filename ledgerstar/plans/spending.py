"""Spending queries: purchases, payment channels, tickets, cash-back and spend per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar import schema as S
from ledgerstar.functions import age_band, hour_of_day, is_business, is_consumer, kind_class
from ledgerstar.operators.ledger import (
    exact_mean, ledger_rows, payment_filter, purchases, with_operation_names,
)
from ledgerstar.plans.accounts import AGE_BAND_SQL, LAT_SQL, LON_SQL, streets
from ledgerstar.plans.sql_common import BASE_CTES


def _money(col, scale: int = 2):
    """Round half up on the exact decimal, then report as double."""
    return F.round(col, scale).cast("double")


def purchase_rows(tables) -> DataFrame:
    """Deduplicated shop purchases by consumers, with both parties' kind classes."""
    rows = purchases(tables)
    return rows.select(*S.LEDGER_COLUMNS, kind_class("sender_kind").alias("sender_kind"),
                       kind_class("receiver_kind").alias("receiver_kind"))


PURCHASE_ROWS_SQL = f"""
WITH {BASE_CTES}
SELECT tx_id, date_id, tx_time, op_id, sender_id, receiver_id, amount, loaded_at,
       s_cls AS sender_kind, r_cls AS receiver_kind FROM pu
"""


def monthly_avg_spend(tables, year: int = 2024) -> DataFrame:
    """Mean monthly spend per paying account (shop and business-to-business payments)."""
    rows = ledger_rows(tables, calendar=True, sender=True, receiver=True, days=F.col("yr") == year)
    rows = rows.filter((F.col("yr") == year) & payment_filter())
    per_sender = rows.groupBy("sender_id", "mo").agg(F.round(F.sum("amount"), 2).alias("spend"))
    return per_sender.groupBy("mo").agg(
        F.round(exact_mean("spend"), 2).alias("avg_spend"),
        F.count("sender_id").alias("n_users"))  # groups are unique per (sender, month)


MONTHLY_AVG_SPEND_SQL = f"""
WITH {BASE_CTES},
r AS (SELECT pr.*, cal.mo FROM pr JOIN cal ON pr.date_id = cal.date_id
      WHERE cal.yr = 2024 AND op_id IN (1, 7) AND r_cls IN ('company','freelancer')
        AND (s_cls = 'consumer' OR s_cls IN ('company','freelancer'))),
g AS (SELECT sender_id, mo, round(sum(amount), 2) AS spend FROM r GROUP BY sender_id, mo)
SELECT mo, CAST(round(avg(spend), 2) AS DOUBLE) AS avg_spend, count(DISTINCT sender_id) AS n_users
FROM g GROUP BY mo
"""


def monthly_avg_cashback(tables, year: int = 2024, ops=S.CASHBACK_OPS) -> DataFrame:
    """Mean monthly cash-back per receiving account, receivers and total paid.

    Accounts are not consulted: unknown receivers count, and a null receiver
    forms its own group in the mean but not in the receiver count.
    """
    rows = ledger_rows(tables, calendar=True, days=F.col("yr") == year)
    rows = rows.filter((F.col("yr") == year) & F.col("op_id").isin(*ops))
    per_receiver = rows.groupBy("receiver_id", "mo").agg(F.round(F.sum("amount"), 2).alias("saving"))
    return per_receiver.groupBy("mo").agg(
        F.round(exact_mean("saving"), 2).alias("avg_saving"),
        F.count("receiver_id").alias("n_users"),  # groups are unique per (receiver, month)
        _money(F.sum("saving")).alias("total"))


MONTHLY_AVG_CASHBACK_SQL = f"""
WITH {BASE_CTES},
g AS (SELECT dl.receiver_id, cal.mo, round(sum(dl.amount), 2) AS saving
      FROM dl JOIN cal ON dl.date_id = cal.date_id WHERE cal.yr = 2024 AND dl.op_id IN (0, 4)
      GROUP BY dl.receiver_id, cal.mo)
SELECT mo, CAST(round(avg(saving), 2) AS DOUBLE) AS avg_saving, count(DISTINCT receiver_id) AS n_users,
       CAST(round(sum(saving), 2) AS DOUBLE) AS total
FROM g GROUP BY mo
"""


def month_totals(tables, year: int = 2024, month: int = 12) -> DataFrame:
    """Distinct payment transactions and their total in one month (always one row)."""
    month_days = (F.col("yr") == year) & (F.col("mo") == month)
    rows = ledger_rows(tables, calendar=True, sender=True, receiver=True, days=month_days)
    rows = rows.filter(month_days & payment_filter())
    return rows.agg(F.count_distinct("tx_id").alias("n_ops"), _money(F.sum("amount")).alias("total"))


MONTH_TOTALS_SQL = f"""
WITH {BASE_CTES}
SELECT count(DISTINCT pr.tx_id) AS n_ops, CAST(round(sum(pr.amount), 2) AS DOUBLE) AS total
FROM pr JOIN cal ON pr.date_id = cal.date_id
WHERE cal.yr = 2024 AND cal.mo = 12 AND op_id IN (1, 7) AND r_cls IN ('company','freelancer')
  AND (s_cls = 'consumer' OR s_cls IN ('company','freelancer'))
"""


def channel_share(tables) -> DataFrame:
    """Purchases per payment channel and their share of all purchases."""
    counts = purchases(tables).groupBy("op_id").agg(F.count(F.lit(1)).alias("n_ops"))
    everything = Window.partitionBy()  # a handful of channel rows
    share = F.round(F.col("n_ops").cast("decimal(20,0)") * 100 / F.sum("n_ops").over(everything), 2)
    named = with_operation_names(counts, tables.operations)
    return named.select("op_id", "op_name", "n_ops", share.cast("double").alias("pct"))


CHANNEL_SHARE_SQL = f"""
WITH {BASE_CTES},
c AS (SELECT op_id, count(*) AS n_ops FROM pu GROUP BY op_id)
SELECT c.op_id, o.op_name, c.n_ops,
       CAST(round(CAST(c.n_ops AS DECIMAL(20,0)) * 100 / sum(c.n_ops) OVER (), 2) AS DOUBLE) AS pct
FROM c LEFT JOIN operations o ON c.op_id = o.op_id
"""


def tx_by_age_band_channel(tables) -> DataFrame:
    """Distinct purchase transactions per buyer age band and channel.

    Distinct counts ignore repeated rows, so the deduplication is skipped.
    """
    rows = purchases(tables, dedup=False)
    return rows.groupBy(age_band("sender_age").alias("age_band"), "op_id").agg(
        F.count_distinct("tx_id").alias("n_tx"))


TX_BY_AGE_BAND_CHANNEL_SQL = f"""
WITH {BASE_CTES}
SELECT {AGE_BAND_SQL.format(a='s_age')} AS age_band, op_id, count(DISTINCT tx_id) AS n_tx
FROM pu GROUP BY 1, 2
"""


def avg_ticket_by_channel(tables) -> DataFrame:
    """Mean purchase amount per payment channel (not rounded)."""
    means = purchases(tables).groupBy("op_id").agg(exact_mean("amount").alias("avg_ticket"))
    return with_operation_names(means, tables.operations).select("op_id", "op_name", "avg_ticket")


AVG_TICKET_BY_CHANNEL_SQL = f"""
WITH {BASE_CTES}
SELECT pu.op_id, o.op_name, CAST(avg(pu.amount) AS DOUBLE) AS avg_ticket
FROM pu LEFT JOIN operations o ON pu.op_id = o.op_id GROUP BY pu.op_id, o.op_name
"""


def hourly_spend(tables) -> DataFrame:
    """Purchase total per hour of day divided by the dates with purchases in that hour."""
    rows = purchases(tables).withColumn("hr", hour_of_day("tx_time"))
    agg = rows.groupBy("hr").agg(F.sum("amount").alias("s"), F.count_distinct("date_id").alias("d"))
    avg = F.when(F.col("d") > 0, F.round(F.col("s") / F.col("d"), 2))
    return agg.select("hr", avg.cast("double").alias("avg_amount"))


HOUR_SQL = ("CASE WHEN regexp_full_match({c}, '([0-9]{{1,2}}):([0-9]{{1,2}}):([0-9]{{1,2}})(\\.[0-9]+)?') "
            "AND CAST(split_part({c}, ':', 1) AS INTEGER) BETWEEN 0 AND 23 "
            "AND CAST(split_part({c}, ':', 2) AS INTEGER) BETWEEN 0 AND 59 "
            "AND CAST(split_part(split_part({c}, ':', 3), '.', 1) AS INTEGER) BETWEEN 0 AND 59 "
            "THEN CAST(split_part({c}, ':', 1) AS INTEGER) END")

HOURLY_SPEND_SQL = f"""
WITH {BASE_CTES},
h AS (SELECT {HOUR_SQL.format(c='tx_time')} AS hr, amount, date_id FROM pu)
SELECT hr, CAST(CASE WHEN count(DISTINCT date_id) > 0 THEN round(sum(amount) / count(DISTINCT date_id), 2) END
                AS DOUBLE) AS avg_amount
FROM h GROUP BY hr
"""


def spend_vs_cashback(tables) -> DataFrame:
    """Shop spending by consumers against cash-back paid."""
    rows = ledger_rows(tables, sender=True, receiver=True)
    rows = rows.filter(F.col("op_id").isin(*(S.PAYMENT_OPS + S.CASHBACK_OPS)))
    spend = F.col("op_id").isin(*S.PAYMENT_OPS) & is_consumer("sender_kind") & is_business("receiver_kind")
    category = F.when(spend, "spend").when(F.col("op_id").isin(*S.CASHBACK_OPS), "cashback")
    return (rows.select(category.alias("category"), "amount").filter(F.col("category").isNotNull())
            .groupBy("category").agg(F.sum("amount").cast("double").alias("total")))


SPEND_VS_CASHBACK_SQL = f"""
WITH {BASE_CTES},
c AS (SELECT CASE WHEN op_id IN (1, 7) AND s_cls = 'consumer' AND r_cls IN ('company','freelancer') THEN 'spend'
                  WHEN op_id IN (0, 4) THEN 'cashback' END AS category, amount
      FROM pr WHERE op_id IN (0, 1, 4, 7))
SELECT category, CAST(sum(amount) AS DOUBLE) AS total FROM c WHERE category IS NOT NULL GROUP BY category
"""


def weekday_weekend(tables) -> DataFrame:
    """Purchase totals per calendar month (years merged), weekdays against weekends."""
    rows = purchases(tables, calendar=True)
    day_type = F.when(F.col("dow").between(0, 4), "weekday").when(F.col("dow").between(5, 6), "weekend")
    return rows.groupBy("mo", day_type.alias("day_type")).agg(F.sum("amount").cast("double").alias("total"))


WEEKDAY_WEEKEND_SQL = f"""
WITH {BASE_CTES}
SELECT cal.mo, CASE WHEN cal.dow BETWEEN 0 AND 4 THEN 'weekday' WHEN cal.dow BETWEEN 5 AND 6 THEN 'weekend' END
       AS day_type, CAST(sum(pu.amount) AS DOUBLE) AS total
FROM pu LEFT JOIN cal ON pu.date_id = cal.date_id GROUP BY 1, 2
"""


def avg_ticket_by_zone(tables) -> DataFrame:
    """Mean purchase amount per street of the buyer, with coordinates."""
    rows = purchases(tables).select("amount", F.col("sender_address_id").alias("address_id"))
    joined = rows.join(F.broadcast(streets(tables.addresses)), "address_id")
    return joined.groupBy("street", "coords", "lat", "lon").agg(
        exact_mean("amount").alias("avg_ticket"))


AVG_TICKET_BY_ZONE_SQL = f"""
WITH {BASE_CTES}
SELECT ad.street, ad.coords, any_value({LAT_SQL.format(c='ad.coords')}) AS lat,
       any_value({LON_SQL.format(c='ad.coords')}) AS lon, CAST(avg(pu.amount) AS DOUBLE) AS avg_ticket
FROM pu JOIN addresses ad ON pu.s_address_id = ad.address_id
WHERE ad.coords IS NOT NULL GROUP BY ad.street, ad.coords
"""
