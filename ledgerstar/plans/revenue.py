"""Fee revenue of the scheme: revenue rows, operation directions, month
summaries, last year's statistics per operation and payer kind, the model's
training set and the reconciliation of two ledger sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar import schema as S
from ledgerstar.operators.ledger import exact_mean, account_lookup, ledger_rows
from ledgerstar.plans.sql_common import BASE_CTES, KIND_CLASS_SQL


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First and last day of a ``yyyy-MM`` month."""
    first = dt.date.fromisoformat(f"{month}-01")
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def forecast_months(as_of: str) -> tuple[str, str]:
    """Target month (the month after ``as_of``) and history month (a year before it)."""
    day = dt.date.fromisoformat(as_of)
    target = dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)
    history = dt.date(target.year - 1, target.month, 1)
    return target.strftime("%Y-%m"), history.strftime("%Y-%m")


def revenue_base(tables, start: str, end: str, ops=S.REVENUE_OPS) -> DataFrame:
    """Deduplicated fee rows dated in [start, end] with operation name and folded payer kind.

    Keeps the exact decimal ``amount`` for sums; ``revenue_rows`` reports it as double.
    """
    days = F.col("full_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    rows = ledger_rows(tables, calendar=True, operations=True, sender=True, days=days)
    rows = rows.filter(F.col("op_id").isin(*ops) & days)
    return rows.select("full_date", "op_name", F.col("sender_kind").alias("kind"), "amount")


def revenue_rows(tables, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Fee revenue rows in a date range with date, operation, payer kind and amount."""
    return revenue_base(tables, start, end).select(
        "full_date", "op_name", "kind", F.col("amount").cast("double").alias("amount"),
        F.lit("revenue").alias("flow"))


REVENUE_CTE = f"""rv AS (
  SELECT cal.full_date, o.op_name,
         CASE WHEN s.account_id IS NULL THEN NULL ELSE coalesce({KIND_CLASS_SQL.format(c='s.kind')}, s.kind) END AS kind,
         dl.amount
  FROM dl JOIN cal ON dl.date_id = cal.date_id LEFT JOIN operations o ON dl.op_id = o.op_id
  LEFT JOIN accounts s ON dl.sender_id = s.account_id
  WHERE dl.op_id IN (3, 5, 8, 10) AND cal.full_date BETWEEN DATE '{{start}}' AND DATE '{{end}}'
)"""

REVENUE_ROWS_SQL = f"""
WITH {BASE_CTES}, {REVENUE_CTE.format(start='2024-01-01', end='2024-12-31')}
SELECT full_date, op_name, kind, CAST(amount AS DOUBLE) AS amount, 'revenue' AS flow FROM rv
"""


def flow_direction(tables) -> DataFrame:
    """Each operation classed as revenue, outflow or internal movement."""
    op = F.col("op_id")
    direction = (F.when(op.isin(*S.REVENUE_OPS), "revenue").when(op.isin(*S.OUTFLOW_OPS), "outflow")
                 .otherwise("movement"))
    return tables.operations.select("op_id", "op_name", direction.alias("direction"))


FLOW_DIRECTION_SQL = """
SELECT op_id, op_name, CASE WHEN op_id IN (3, 5, 8, 10) THEN 'revenue' WHEN op_id IN (2, 12) THEN 'outflow'
                            ELSE 'movement' END AS direction FROM operations
"""


def day_summary(daily: DataFrame, days_in_period: int | None, amount: str = "amount",
                fail_on_zero: bool | None = True, scale: int | None = None) -> DataFrame:
    """Total, mean per day, best and worst day (earliest on ties) of a daily series.

    The mean divides by ``days_in_period`` calendar days, or by the number of
    rows when it is None. Days without a known amount are neither best nor
    worst. The job fails at run time when the series is empty, and with
    ``fail_on_zero`` also when it sums to zero, instead of reporting a zero
    month; None allows both. Amounts are rounded to ``scale`` places if given.
    """
    a = F.col(amount)

    def reported(column):
        return (column if scale is None else F.round(column, scale)).cast("double")

    agg = daily.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum(a).alias("s"),
        F.max_by(F.struct(F.col("full_date"), a), F.when(a.isNotNull(), F.struct(a, F.negative(F.unix_date("full_date"))))).alias("best"),
        F.min_by(F.struct(F.col("full_date"), a), F.when(a.isNotNull(), F.struct(a, F.unix_date("full_date")))).alias("worst"),
    )
    divisor = F.lit(days_in_period) if days_in_period is not None else F.col("n_days")
    if fail_on_zero is not None:
        ok = F.col("n_days") > 0
        if fail_on_zero:
            ok &= F.coalesce(F.col("s") != 0, F.lit(False))
        guard = F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit("no revenue in the period: refusing a zero report")))
        agg = agg.filter(guard)
    return agg.select(
        reported(F.col("s")).alias("total"),
        reported(F.col("s").cast("double") / divisor).alias("mean_daily"),
        F.col("best.full_date").alias("best_day"),
        reported(F.col("best." + amount)).alias("best_amount"),
        F.col("worst.full_date").alias("worst_day"),
        reported(F.col("worst." + amount)).alias("worst_amount"),
    )


def revenue_day_summary(tables, month: str = "2024-12", fail_on_zero: bool = False) -> DataFrame:
    """One month's fee revenue: total, mean per calendar day, best and worst day."""
    first, last = month_bounds(month)
    daily = revenue_base(tables, first.isoformat(), last.isoformat()).groupBy("full_date").agg(
        F.sum("amount").alias("amount"))
    return day_summary(daily, (last - first).days + 1, fail_on_zero=fail_on_zero, scale=2).withColumnRenamed("mean_daily", "mean_per_day")


REVENUE_DAY_SUMMARY_SQL = f"""
WITH {BASE_CTES}, {REVENUE_CTE.format(start='2024-12-01', end='2024-12-31')},
d AS (SELECT full_date, sum(amount) AS amount FROM rv GROUP BY full_date)
SELECT CAST(round(sum(amount), 2) AS DOUBLE) AS total, CAST(round(sum(amount) / 31, 2) AS DOUBLE) AS mean_per_day,
       arg_max(full_date, (amount, -epoch(full_date))) AS best_day,
       CAST(round(max(amount), 2) AS DOUBLE) AS best_amount,
       arg_min(full_date, (amount, full_date)) AS worst_day,
       CAST(round(min(amount), 2) AS DOUBLE) AS worst_amount
FROM d
"""


def revenue_stats(tables, as_of: str = "2025-11-15") -> DataFrame:
    """Last year's same-month fee revenue per operation and payer kind."""
    _, history = forecast_months(as_of)
    first, last = month_bounds(history)
    rows = revenue_base(tables, first.isoformat(), last.isoformat()).filter(
        F.col("op_name").isNotNull() & F.col("kind").isNotNull())
    agg = rows.groupBy("op_name", "kind").agg(F.sum("amount").alias("t"), F.count(F.lit(1)).alias("n_ops"))
    return agg.select("op_name", "kind", F.col("t").cast("double").alias("total"), "n_ops",
                      (F.col("t") / F.col("n_ops")).cast("double").alias("mean_amount"))


REVENUE_STATS_SQL = f"""
WITH {BASE_CTES}, {REVENUE_CTE.format(start='2024-12-01', end='2024-12-31')}
SELECT op_name, kind, CAST(sum(amount) AS DOUBLE) AS total, count(*) AS n_ops,
       CAST(sum(amount) / count(*) AS DOUBLE) AS mean_amount
FROM rv WHERE op_name IS NOT NULL AND kind IS NOT NULL GROUP BY op_name, kind
"""


def calendar_features(day: F.Column) -> list[F.Column]:
    """Model features of a date: month, weekday (Monday 0), day, weekend flag, week of month."""
    return [
        F.month(day).alias("month"),
        F.weekday(day).alias("weekday"),
        F.dayofmonth(day).alias("day"),
        F.weekday(day).isin(5, 6).cast("int").alias("weekend"),
        (F.floor((F.dayofmonth(day) - 1) / 7) + 1).cast("int").alias("week_of_month"),
    ]


def revenue_by_day(tables, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Fee revenue per (day, operation, payer kind), rows without an operation name or kind included."""
    return revenue_base(tables, start, end).groupBy("full_date", "op_name", "kind").agg(
        F.count(F.lit(1)).alias("n_ops"), F.sum("amount").alias("t"), exact_mean("amount").alias("avg_amount"))


def with_features(by_day: DataFrame) -> DataFrame:
    """The training set from the result of ``revenue_by_day``."""
    return by_day.filter(F.col("op_name").isNotNull() & F.col("kind").isNotNull()).select(
        "full_date", "op_name", "kind", *calendar_features(F.col("full_date")), "n_ops", "avg_amount",
        F.col("t").cast("double").alias("label"))


def training_set(tables, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Fee revenue per (day, operation, payer kind) with calendar features and the label."""
    return with_features(revenue_by_day(tables, start, end))


TRAINING_SET_SQL = f"""
WITH {BASE_CTES}, {REVENUE_CTE.format(start='2024-01-01', end='2024-12-31')}
SELECT full_date, op_name, kind, CAST(month(full_date) AS INTEGER) AS month,
       CAST(isodow(full_date) - 1 AS INTEGER) AS weekday, CAST(day(full_date) AS INTEGER) AS day,
       CAST(CASE WHEN isodow(full_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS weekend,
       CAST((day(full_date) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
       count(*) AS n_ops, CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount, CAST(sum(amount) AS DOUBLE) AS label
FROM rv WHERE op_name IS NOT NULL AND kind IS NOT NULL GROUP BY full_date, op_name, kind
"""


def _revenue_scopes(ledger: DataFrame, tables, ops) -> DataFrame:
    rows = ledger.filter(F.col("op_id").isin(*ops)).select("op_id", "sender_id", "amount")
    rows = rows.join(F.broadcast(tables.operations.select("op_id", "op_name")), "op_id", "left")
    rows = rows.join(account_lookup(tables.accounts, "sender", with_details=False), "sender_id", "left")
    scopes = F.filter(F.array(F.lit("total"), F.concat(F.lit("op:"), "op_name"), F.concat(F.lit("kind:"), "sender_kind")),
                      lambda s: s.isNotNull())
    exploded = rows.select(F.explode(scopes).alias("scope"), "amount")
    return exploded.groupBy("scope").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"), exact_mean("amount").alias("mean"))


def reconcile_sources(tables, secondary_ledger: DataFrame, ops=S.REVENUE_OPS) -> DataFrame:
    """Fee revenue of the primary ledger beside a second copy (e.g. a text extract).

    Each source is aggregated on its own (repeated rows kept) by scope:
    'total', 'op:<name>' and 'kind:<kind>'; then the two are joined on scope.
    """
    p = _revenue_scopes(tables.ledger, tables, ops).select(
        "scope", F.col("n").alias("n_primary"), F.col("total").alias("tp"), F.col("mean").alias("mp"))
    s = _revenue_scopes(secondary_ledger, tables, ops).select(
        "scope", F.col("n").alias("n_secondary"), F.col("total").alias("ts"), F.col("mean").alias("ms"))
    joined = p.join(s, "scope", "full")
    return joined.select(
        "scope", "n_primary", F.col("tp").cast("double").alias("total_primary"),
        F.col("mp").cast("double").alias("mean_primary"), "n_secondary",
        F.col("ts").cast("double").alias("total_secondary"), F.col("ms").cast("double").alias("mean_secondary"),
        (F.col("n_primary") - F.col("n_secondary")).alias("n_diff"),
        (F.col("tp") - F.col("ts")).cast("double").alias("total_diff"))
