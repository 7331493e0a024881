"""Approximate aggregates for cheap refreshes at scale.

Distinct counts use HyperLogLog sketches of 2^12 registers: a standard error
of 1.6 %, so almost every group lands within five per cent of the exact
count and small groups are exact, with no second shuffle and bounded memory;
quantiles use the Greenwald-Khanna summary of ``percentile_approx`` with a
rank error of 1 / accuracy. Group sets and exact totals are unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar import schema as S
from ledgerstar.functions import is_business, valid_date_id
from ledgerstar.operators.ledger import purchases
from ledgerstar.plans.activity import consumer_sends
from ledgerstar.plans.flows import flow_rows

SKETCH_PRECISION = 12
QUANTILE_ACCURACY = 10_000


def estimated_distinct(column: Column | str, precision: int) -> Column:
    """Estimated number of different values; nulls don't count."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(precision)))


def approx_daily_active(tables, precision: int = SKETCH_PRECISION) -> DataFrame:
    """Estimated distinct active consumers and buyers per date (exact set of dates)."""
    rows = consumer_sends(tables)
    buy = F.coalesce(F.col("op_id").isin(*S.PAYMENT_OPS), F.lit(False)) & is_business("receiver_kind")
    return rows.groupBy("date_id", "full_date").agg(
        estimated_distinct("sender_id", precision).alias("n_active_est"),
        estimated_distinct(F.when(buy, F.col("sender_id")), precision).alias("n_buyers_est"))


def approx_monthly_distinct_senders(tables, precision: int = SKETCH_PRECISION) -> DataFrame:
    """Estimated distinct senders per value month over the whole ledger."""
    rows = tables.ledger.filter(valid_date_id("date_id") & F.col("sender_id").isNotNull())
    return rows.groupBy(F.substring("date_id", 1, 6).alias("month")).agg(
        estimated_distinct("sender_id", precision).alias("n_senders_est"))


def approx_ticket_quantiles(tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of purchase amounts per channel and value month."""
    rows = purchases(tables).filter(valid_date_id("date_id") & F.col("amount").isNotNull())
    agg = rows.groupBy("op_id", F.substring("date_id", 1, 6).alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy).alias("q"))
    return agg.select("op_id", "month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_totals_by_flow_type(tables, precision: int = SKETCH_PRECISION) -> DataFrame:
    """Flow-type totals per month with estimated distinct transactions (exact totals)."""
    return flow_rows(tables).groupBy("yr", "mo", "flow_type").agg(
        estimated_distinct("tx_id", precision).alias("n_tx_est"),
        F.sum("amount").cast("double").alias("total"))
