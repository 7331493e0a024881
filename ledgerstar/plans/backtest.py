"""Forecast a past month from what was known before it, and compare with what happened."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.plans.forecast import MODEL_PARAMS, build_grid, calibrate, predict_raw, train_revenue_model
from ledgerstar.plans.revenue import REVENUE_CTE, month_bounds, revenue_base, revenue_stats
from ledgerstar.plans.sql_common import ACCOUNTS_CTE, CALENDAR_CTE, DEDUP_CTE


def known_before(tables, day: dt.date):
    """The tables as they were before a day: only ledger rows loaded by then."""
    known = tables.with_tables(ledger=tables.ledger.where(F.col("loaded_at") < F.lit(dt.datetime.combine(day, dt.time()))))
    known.unique_ledger = tables.unique_ledger
    return known


def forecast_backtest(tables, month: str = "2025-11", params: dict = MODEL_PARAMS) -> DataFrame:
    """Forecast and actual fee revenue of a month, per operation and payer kind, and the same month a year earlier.

    The model is trained for this call alone, on the twelve months before; the current version stays as it is. Rows loaded
    later than the month's first day, whatever their value date, count only as what happened.
    """
    first, last = month_bounds(month)
    known = known_before(tables, first)
    as_of = (first - dt.timedelta(days=1)).isoformat()
    history = revenue_stats(known, as_of).select("op_name", "kind", F.coalesce("total", F.lit(0.0)).alias("history"), "total")
    start = dt.date(first.year - 1, first.month, 1).isoformat()
    actual = revenue_base(tables, first.isoformat(), last.isoformat()).where("op_name is not null and kind is not null").groupBy(
        "op_name", "kind").agg(F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("actual"))
    forecast = tables.spark.createDataFrame([], "op_name string, kind string, history double, forecast double")
    model, found, _ = train_revenue_model(known, start, as_of, params)
    if model is not None:
        grid = build_grid(known, found["op_categories"], found["kind_categories"], as_of)
        sums = calibrate(predict_raw(model, grid), history).groupBy("op_name", "kind").agg(F.sum("amount").alias("forecast"))
        pair = ["op_name", "kind"]
        forecast = grid.select(pair).distinct().join(F.broadcast(history.drop("total")), pair, "left").join(sums, pair, "left")
    return forecast.join(actual, ["op_name", "kind"], "full").select(
        "op_name", "kind", "history", F.coalesce("forecast", F.lit(0.0)).alias("forecast"), F.coalesce("actual", F.lit(0.0)).alias("actual"),
        (F.coalesce("forecast", F.lit(0.0)) - F.coalesce("actual", F.lit(0.0))).alias("error"))


# What the forecast of 2025-11 is compared with: history as known before that month, and the actual amounts.
BACKTEST_AMOUNTS_SQL = f"""
WITH {DEDUP_CTE}, {CALENDAR_CTE}, {ACCOUNTS_CTE},
{REVENUE_CTE.format(start='2024-11-01', end='2025-11-30').replace('dl.amount', 'dl.amount, dl.loaded_at')},
h AS (SELECT op_name, kind, coalesce(sum(amount), 0) AS history FROM rv
      WHERE full_date <= DATE '2024-11-30' AND loaded_at < TIMESTAMP '2025-11-01' GROUP BY ALL),
a AS (SELECT op_name, kind, coalesce(sum(amount), 0) AS actual FROM rv WHERE full_date >= DATE '2025-11-01' GROUP BY ALL)
SELECT op_name, kind, CAST(history AS DOUBLE) AS history, CAST(coalesce(actual, 0) AS DOUBLE) AS actual
FROM h FULL JOIN a USING (op_name, kind) WHERE op_name IS NOT NULL AND kind IS NOT NULL
"""
