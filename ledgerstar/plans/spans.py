"""Different active consumers in any span of days, estimated from one small stored sketch for each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions import parse_date_id
from ledgerstar.plans.activity import consumer_sends
from ledgerstar.plans.store import ResultStore

SPANS = (7, 30, 365)
#: 2^12 counters of one byte: a standard error of about 1.6 %.
PRECISION = 12


def daily_sketches(tables) -> DataFrame:
    """A sketch of the active consumers of every date. Repeated rows leave it as it is."""
    rows = consumer_sends(tables).select(parse_date_id("date_id").alias("full_date"), "sender_id")
    return rows.groupBy("full_date").agg(F.hll_sketch_agg("sender_id", F.lit(PRECISION)).alias("sketch"))


def extend_daily_sketches(tables, base_dir: str) -> DataFrame:
    """Add a delivery of ledger rows to the sketches stored below ``base_dir``; only its own dates change."""
    store, sketches = ResultStore(tables.spark, base_dir), daily_sketches(tables)
    if store.latest() is not None:
        sketches = store.read("sketches").unionByName(sketches).groupBy("full_date").agg(F.hll_union_agg("sketch").alias("sketch"))
    run_id = store.new_run()
    store.commit(run_id, {"sketches": store.write(run_id, "sketches", sketches)})
    return store.written(run_id, "sketches", sketches)


def active_in_spans(sketches: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """For every stored date the estimated number of consumers active in the days up to it, for each span of days.

    Two spans of 2^k days that may overlap cover any span, and each of them is two half as long. So a date takes a few
    unions whatever the span. There is one row for each calendar day, so the window in one task stays small.
    """
    bounds = sketches.agg(F.min("full_date").alias("low"), F.max("full_date").alias("high")).where("low is not null")
    days = bounds.select(F.explode(F.sequence("low", "high")).alias("full_date")).join(sketches, "full_date", "left")
    in_time = Window.orderBy("full_date")

    def united(column: str, shift: int) -> Column:
        earlier = F.lag(column, shift).over(in_time)
        return F.coalesce(F.hll_union(column, earlier), F.col(column), earlier)

    days = days.withColumn("days_1", F.col("sketch"))
    size = 1
    while size * 2 <= max(spans):
        days = days.withColumn(f"days_{size * 2}", united(f"days_{size}", size))
        size *= 2
    for span in spans:
        size = 2 ** (span.bit_length() - 1)
        whole = united(f"days_{size}", span - size) if span > size else F.col(f"days_{size}")
        days = days.withColumn(f"active_{span}", F.hll_sketch_estimate(whole))
    return days.where("sketch is not null").select("full_date", *(f"active_{span}" for span in spans))
