"""Activity queries: daily active consumers and buyers, their statistics and
profiles, and the rolling purchase sums.

The per-date series has one row per calendar day, so its order-only windows
(no PARTITION BY) run over a few thousand rows whatever the ledger's size;
all heavy work happens in the aggregations before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar import schema as S
from ledgerstar.functions import is_business, is_consumer, kind_class, parse_date_id
from ledgerstar.operators.ledger import ledger_rows
from ledgerstar.plans.sql_common import BASE_CTES, DATE_ID_SQL

WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def consumer_sends(tables, dedup: bool = False) -> DataFrame:
    rows = ledger_rows(tables, dedup=dedup, sender=True, receiver=True)
    return (rows.withColumn("full_date", parse_date_id("date_id"))
            .filter(F.col("full_date").isNotNull() & is_consumer("sender_kind")))


def daily_active(tables) -> DataFrame:
    """Per date: distinct consumers who sent money, and those who bought in a shop.

    Two-level aggregation instead of two COUNT DISTINCTs: first one row per
    (date, sender) with a buyer flag, then counts per date. Repeated rows
    cannot change distinct counts, so no deduplication is needed.
    """
    rows = consumer_sends(tables)
    buy = F.coalesce(F.col("op_id").isin(*S.PAYMENT_OPS), F.lit(False)) & is_business("receiver_kind")
    pairs = rows.groupBy("date_id", "full_date", "sender_id").agg(F.max(buy.cast("int")).alias("buyer"))
    return pairs.groupBy("date_id", "full_date").agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("buyer").cast("bigint").alias("n_buyers"))


DAILY_ACTIVE_SQL = f"""
WITH {BASE_CTES},
r AS (SELECT date_id, {DATE_ID_SQL.format(c='date_id')} AS full_date, sender_id, op_id, r_cls FROM pr
      WHERE s_cls = 'consumer')
SELECT date_id, full_date, count(DISTINCT sender_id) AS n_active,
       count(DISTINCT CASE WHEN op_id IN (1, 7) AND r_cls IN ('company','freelancer') THEN sender_id END) AS n_buyers
FROM r WHERE full_date IS NOT NULL GROUP BY date_id, full_date
"""


def daily_active_stats(tables) -> DataFrame:
    """Mean, median, maximum and minimum daily active consumers (one row)."""
    daily = daily_active(tables)
    return daily.agg(
        F.avg("n_active").cast("double").alias("mean_active"),
        F.median("n_active").cast("double").alias("median_active"),
        F.max("n_active").alias("max_active"),
        F.min("n_active").alias("min_active"))


DAILY_ACTIVE_STATS_SQL = f"""
WITH d AS ({DAILY_ACTIVE_SQL})
SELECT CAST(avg(n_active) AS DOUBLE) AS mean_active, CAST(median(n_active) AS DOUBLE) AS median_active,
       max(n_active) AS max_active, min(n_active) AS min_active FROM d
"""


def _centred_mean(col: str, before: int, after: int) -> F.Column:
    w = Window.orderBy("full_date").rowsBetween(-before, after)
    size = before + after + 1
    return F.when(F.count(col).over(w) == size, F.avg(col).over(w))


def daily_active_moving_avg(tables) -> DataFrame:
    """Centred 14- and 28-row moving averages of daily active consumers."""
    daily = daily_active(tables).select("full_date", "n_active")
    return daily.select(
        "full_date", "n_active",
        _centred_mean("n_active", 7, 6).cast("double").alias("ma_14"),
        _centred_mean("n_active", 14, 13).cast("double").alias("ma_28"))


DAILY_ACTIVE_MOVING_AVG_SQL = f"""
WITH d AS ({DAILY_ACTIVE_SQL})
SELECT full_date, n_active,
  CASE WHEN count(n_active) OVER (ORDER BY full_date ROWS BETWEEN 7 PRECEDING AND 6 FOLLOWING) = 14
       THEN CAST(avg(n_active) OVER (ORDER BY full_date ROWS BETWEEN 7 PRECEDING AND 6 FOLLOWING) AS DOUBLE) END AS ma_14,
  CASE WHEN count(n_active) OVER (ORDER BY full_date ROWS BETWEEN 14 PRECEDING AND 13 FOLLOWING) = 28
       THEN CAST(avg(n_active) OVER (ORDER BY full_date ROWS BETWEEN 14 PRECEDING AND 13 FOLLOWING) AS DOUBLE) END AS ma_28
FROM d
"""


def _fixed_keys(spark, name: str, labels) -> DataFrame:
    """A small fixed key list (weekdays, months) to report every key, gaps included."""
    names = F.array(*[F.lit(v) for v in labels])
    return spark.range(len(labels)).select(F.col("id").cast("int").alias(name),
                                           F.element_at(names, F.col("id").cast("int") + 1).alias("label"))


def active_by_weekday(tables) -> DataFrame:
    """Mean daily active consumers per weekday, all seven weekdays."""
    daily = daily_active(tables)
    means = daily.groupBy(F.weekday("full_date").alias("weekday")).agg(
        F.avg("n_active").cast("double").alias("mean_active"))
    days = _fixed_keys(tables.spark, "weekday", WEEKDAY_NAMES)
    return days.join(means, "weekday", "left").select(
        "weekday", F.col("label").alias("weekday_name"), "mean_active")


ACTIVE_BY_WEEKDAY_SQL = f"""
WITH d AS ({DAILY_ACTIVE_SQL}),
m AS (SELECT isodow(full_date) - 1 AS weekday, CAST(avg(n_active) AS DOUBLE) AS mean_active FROM d GROUP BY 1),
w AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
                            (5, 'Saturday'), (6, 'Sunday')) t(weekday, weekday_name))
SELECT w.weekday, w.weekday_name, m.mean_active FROM w LEFT JOIN m ON w.weekday = m.weekday
"""


def active_by_month(tables, year: int = 2024) -> DataFrame:
    """Distinct active consumers in each month of a year, all twelve months."""
    rows = consumer_sends(tables).filter(F.year("full_date") == year)
    counts = rows.groupBy(F.month("full_date").alias("mo")).agg(F.count_distinct("sender_id").alias("n_active"))
    months = tables.spark.range(1, 13).select(F.col("id").cast("int").alias("mo"))
    return months.join(counts, "mo", "left").select("mo", "n_active")


ACTIVE_BY_MONTH_SQL = f"""
WITH {BASE_CTES},
r AS (SELECT {DATE_ID_SQL.format(c='date_id')} AS full_date, sender_id FROM pr WHERE s_cls = 'consumer'),
c AS (SELECT CAST(month(full_date) AS INTEGER) AS mo, count(DISTINCT sender_id) AS n_active FROM r
      WHERE full_date IS NOT NULL AND year(full_date) = 2024 GROUP BY 1)
SELECT m.mo, c.n_active FROM (SELECT CAST(range AS INTEGER) AS mo FROM range(1, 13)) m LEFT JOIN c ON m.mo = c.mo
"""


def rolling_purchase_filter() -> F.Column:
    """QR charges from anyone, or app payments from consumers and businesses to a business."""
    known = kind_class("sender_kind").isin(S.CONSUMER, *S.BUSINESS_KINDS)
    app = (F.col("op_id") == S.PAY_USER) & F.coalesce(known, F.lit(False)) & is_business("receiver_kind")
    return (F.col("op_id") == S.QR_CHARGE) | app


def daily_purchase_totals(rows: DataFrame) -> DataFrame:
    """Sum of deduplicated purchase amounts per valid value date."""
    rows = rows.withColumn("full_date", parse_date_id("date_id")).filter(
        F.col("full_date").isNotNull() & rolling_purchase_filter())
    return rows.groupBy("full_date").agg(F.sum("amount").cast("double").alias("day_total"))


def with_trailing_sums(daily: DataFrame, rows: int = 14) -> DataFrame:
    """Trailing sum over this and the previous rows-1 dated rows, and the same sum
    ``rows`` rows earlier; null until the window holds ``rows`` non-null totals."""
    w = Window.orderBy("full_date").rowsBetween(-(rows - 1), 0)
    trailing = F.when(F.count("day_total").over(w) == rows, F.sum("day_total").over(w))
    out = daily.withColumn("sum_14", trailing)
    return out.withColumn("sum_14_lag", F.lag("sum_14", rows).over(Window.orderBy("full_date")))


def rolling_14d(tables) -> DataFrame:
    """Daily purchase totals with trailing 14-row sums and the same sums 14 rows earlier."""
    rows = ledger_rows(tables, sender=True, receiver=True)
    return with_trailing_sums(daily_purchase_totals(rows)).select("full_date", "day_total", "sum_14", "sum_14_lag")


ROLLING_14D_SQL = f"""
WITH {BASE_CTES},
r AS (SELECT {DATE_ID_SQL.format(c='date_id')} AS full_date, amount FROM pr
      WHERE op_id = 7 OR (op_id = 1 AND s_cls IN ('consumer','company','freelancer') AND r_cls IN ('company','freelancer'))),
d AS (SELECT full_date, CAST(sum(amount) AS DOUBLE) AS day_total FROM r WHERE full_date IS NOT NULL GROUP BY full_date),
s AS (SELECT full_date, day_total,
        CASE WHEN count(day_total) OVER (ORDER BY full_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
             THEN sum(day_total) OVER (ORDER BY full_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS sum_14
      FROM d)
SELECT full_date, day_total, sum_14, lag(sum_14, 14) OVER (ORDER BY full_date) AS sum_14_lag FROM s
"""


def consumer_retention(tables) -> DataFrame:
    """Per value month: active consumers, how many are active again the next
    calendar month, and that share in per cent (null for the last month with data).

    Distinct (consumer, month) pairs are joined to themselves shifted by one
    month: an equi-join on unique keys, so no pair fans out and no key is hot.
    """
    rows = consumer_sends(tables)
    pairs = rows.select("sender_id", F.trunc("full_date", "month").alias("m")).distinct()
    following = pairs.select("sender_id", F.add_months("m", -1).alias("m"), F.lit(1).alias("again"))
    joined = pairs.join(following, ["sender_id", "m"], "left")
    per_month = joined.groupBy("m").agg(F.count(F.lit(1)).alias("n_active"),
                                        F.count("again").alias("n_retained"))
    out = per_month.withColumn("last_m", F.max("m").over(Window.partitionBy()))  # one row per month
    pct = F.round(F.col("n_retained").cast("decimal(20,0)") * 100 / F.col("n_active"), 2).cast("double")
    return out.select(F.date_format("m", "yyyyMM").alias("month"), "n_active", "n_retained",
                      F.when(F.col("m") < F.col("last_m"), pct).alias("retention_pct"))


CONSUMER_RETENTION_SQL = f"""
WITH {BASE_CTES},
r AS (SELECT DISTINCT sender_id, date_trunc('month', {DATE_ID_SQL.format(c='date_id')}) AS m FROM pr
      WHERE s_cls = 'consumer' AND {DATE_ID_SQL.format(c='date_id')} IS NOT NULL),
g AS (SELECT r.m, count(*) AS n_active, count(n.sender_id) AS n_retained
      FROM r LEFT JOIN r n ON n.sender_id = r.sender_id AND n.m = r.m + INTERVAL 1 MONTH GROUP BY r.m)
SELECT strftime(m, '%Y%m') AS month, n_active, n_retained,
       CASE WHEN m < (SELECT max(m) FROM g)
            THEN CAST(round(CAST(n_retained AS DECIMAL(20,0)) * 100 / n_active, 2) AS DOUBLE) END AS retention_pct
FROM g
"""
