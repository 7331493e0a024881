"""Account queries: growth, age bands, sign-ups, streets and the account profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar import schema as S
from ledgerstar.functions import age_band, fold_text, is_consumer, kind_class, parse_lat, parse_lon
from ledgerstar.operators.ledger import calendar
from ledgerstar.plans.sql_common import ACCOUNTS_CTE, CALENDAR_CTE, KIND_CLASS_SQL


def account_growth(tables, cut1: str = "20241130", cut2: str = "20241231",
                   excluded=S.EXCLUDED_KINDS, business=S.BUSINESS_KINDS) -> DataFrame:
    """Accounts per category signed up by two cut-off dates, and the growth between them.

    Association and operator accounts are left out; company and freelancer
    merge into 'business'; other kinds form categories of their folded text.
    Sign-up keys compare as ``yyyyMMdd`` text.
    """
    acc = tables.accounts.filter(F.col("kind").isNotNull())
    cls = kind_class("kind")
    acc = acc.filter(~F.coalesce(cls.isin(*excluded), F.lit(False)))
    category = F.when(F.coalesce(cls.isin(*business), F.lit(False)), F.lit("business")).otherwise(fold_text("kind"))
    grouped = acc.groupBy(category.alias("category")).agg(
        F.count(F.when(F.col("signup_id") <= cut1, 1)).alias("total_prev"),
        F.count(F.when(F.col("signup_id") <= cut2, 1)).alias("total_curr"),
    )
    change = F.col("total_curr") - F.col("total_prev")
    pct = F.round(change.cast("decimal(20,0)") * 100 / F.col("total_prev").cast("decimal(20,0)"), 1)
    return grouped.select(
        "category", "total_prev", "total_curr", change.alias("abs_change"),
        F.when(F.col("total_prev") > 0, pct).otherwise(F.lit(0)).cast("double").alias("pct_change"),
    )


ACCOUNT_GROWTH_SQL = f"""
WITH a AS (
  SELECT signup_id, {KIND_CLASS_SQL.format(c='kind')} AS cls, kind FROM accounts WHERE kind IS NOT NULL
), c AS (
  SELECT CASE WHEN cls IN ('company','freelancer') THEN 'business' ELSE lower(strip_accents(kind)) END AS category,
         signup_id
  FROM a WHERE cls IS NULL OR cls NOT IN ('association','operator')
), g AS (
  SELECT category, count(*) FILTER (WHERE signup_id <= '20241130') AS total_prev,
         count(*) FILTER (WHERE signup_id <= '20241231') AS total_curr
  FROM c GROUP BY category
)
SELECT category, total_prev, total_curr, total_curr - total_prev AS abs_change,
       CAST(CASE WHEN total_prev > 0
            THEN round(CAST(total_curr - total_prev AS DECIMAL(20,0)) * 100 / CAST(total_prev AS DECIMAL(20,0)), 1)
            ELSE 0 END AS DOUBLE) AS pct_change
FROM g
"""


def accounts_by_age_band(tables) -> DataFrame:
    """Consumer accounts of known age per closed integer age band."""
    acc = tables.accounts.filter(is_consumer("kind") & F.col("age").isNotNull())
    return acc.groupBy(age_band("age").alias("age_band")).agg(F.count(F.lit(1)).alias("n_accounts"))


AGE_BAND_SQL = """CASE WHEN {a} >= 18 AND {a} <= 25 THEN '18-25' WHEN {a} >= 26 AND {a} <= 35 THEN '26-35'
  WHEN {a} >= 36 AND {a} <= 45 THEN '36-45' WHEN {a} >= 46 AND {a} <= 55 THEN '46-55'
  WHEN {a} >= 56 AND {a} <= 65 THEN '56-65' WHEN {a} > 65 THEN '66+' ELSE 'Unknown' END"""

ACCOUNTS_BY_AGE_BAND_SQL = f"""
WITH {ACCOUNTS_CTE}
SELECT {AGE_BAND_SQL.format(a='age')} AS age_band, count(*) AS n_accounts
FROM acc WHERE cls = 'consumer' AND age IS NOT NULL GROUP BY 1
"""


def signups_by_month(tables) -> DataFrame:
    """Consumer sign-ups per calendar year and month; unmatched sign-ups form a null group."""
    acc = tables.accounts.filter(is_consumer("kind")).select("account_id", F.col("signup_id").alias("date_id"))
    joined = acc.join(F.broadcast(calendar(tables.dates).select("date_id", "yr", "mo")), "date_id", "left")
    return joined.groupBy("yr", "mo").agg(F.count_distinct("account_id").alias("n_accounts"))


SIGNUPS_BY_MONTH_SQL = f"""
WITH {ACCOUNTS_CTE}, {CALENDAR_CTE}
SELECT cal.yr, cal.mo, count(DISTINCT acc.account_id) AS n_accounts
FROM acc LEFT JOIN cal ON acc.signup_id = cal.date_id
WHERE acc.cls = 'consumer' GROUP BY cal.yr, cal.mo
"""


def address_coordinates(tables) -> DataFrame:
    """Each street's coordinate text parsed to latitude and longitude (range-checked)."""
    return tables.addresses.select(
        "address_id", "street", "coords",
        parse_lat("coords", checked=True).alias("lat"),
        parse_lon("coords", checked=True).alias("lon"),
    )


LAT_SQL = ("CASE WHEN regexp_full_match(trim(split_part({c}, ',', 1)), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
           "THEN CAST(trim(split_part({c}, ',', 1)) AS DOUBLE) END")
LON_SQL = ("CASE WHEN regexp_full_match(trim(CASE WHEN contains({c}, ',') THEN regexp_extract({c}, ',([^,]*)$', 1) "
           "ELSE {c} END), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
           "THEN CAST(trim(CASE WHEN contains({c}, ',') THEN regexp_extract({c}, ',([^,]*)$', 1) ELSE {c} END) AS DOUBLE) END")

ADDRESS_COORDINATES_SQL = f"""
WITH p AS (SELECT address_id, street, coords, {LAT_SQL.format(c='coords')} AS lat, {LON_SQL.format(c='coords')} AS lon
           FROM addresses)
SELECT address_id, street, coords,
       CASE WHEN lat BETWEEN -90 AND 90 THEN lat END AS lat,
       CASE WHEN lon BETWEEN -180 AND 180 THEN lon END AS lon
FROM p
"""


def streets(addresses: DataFrame) -> DataFrame:
    """Streets with coordinates, parsed (not range-checked), for map queries."""
    return addresses.filter(F.col("coords").isNotNull()).select(
        "address_id", "street", "coords", parse_lat("coords").alias("lat"), parse_lon("coords").alias("lon"))


def accounts_by_zone(tables) -> DataFrame:
    """Consumer accounts per street (with coordinates), for a map."""
    acc = tables.accounts.filter(is_consumer("kind")).select("account_id", "address_id")
    joined = acc.join(F.broadcast(streets(tables.addresses)), "address_id")
    return joined.groupBy("street", "coords", "lat", "lon").agg(F.count_distinct("account_id").alias("n_accounts"))


ACCOUNTS_BY_ZONE_SQL = f"""
WITH {ACCOUNTS_CTE}
SELECT ad.street, ad.coords, any_value({LAT_SQL.format(c='ad.coords')}) AS lat,
       any_value({LON_SQL.format(c='ad.coords')}) AS lon, count(DISTINCT acc.account_id) AS n_accounts
FROM acc JOIN addresses ad ON acc.address_id = ad.address_id
WHERE acc.cls = 'consumer' AND ad.coords IS NOT NULL
GROUP BY ad.street, ad.coords
"""


# Fixed measures of the account profile, always reported (0 when none).
PROFILE_MEASURES = ["kind_null", "age_null", "address_null", "address_unknown", "signup_null",
                    "signup_not_in_calendar"]


def account_profile(tables) -> DataFrame:
    """Counts per stored kind and of missing or unmatched account attributes.

    One pass over the accounts grouped by stored kind; the fixed measures are
    sums over those (few) groups, and the exchange feeding both is reused.
    """
    addr = F.broadcast(tables.addresses.select(F.col("address_id").alias("known_address")).distinct())
    cal = F.broadcast(tables.dates.select(F.col("date_id").alias("known_signup")).distinct())
    acc = (tables.accounts.select("kind", "age", "address_id", "signup_id")
           .join(addr, F.col("address_id") == F.col("known_address"), "left")
           .join(cal, F.col("signup_id") == F.col("known_signup"), "left"))
    flags = {
        "kind_null": F.col("kind").isNull(),
        "age_null": F.col("age").isNull(),
        "address_null": F.col("address_id").isNull(),
        "address_unknown": F.col("address_id").isNotNull() & F.col("known_address").isNull(),
        "signup_null": F.col("signup_id").isNull(),
        "signup_not_in_calendar": F.col("signup_id").isNotNull() & F.col("known_signup").isNull(),
    }
    per_kind = acc.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in flags.items()])
    kinds = per_kind.filter(F.col("kind").isNotNull()).select(
        F.concat(F.lit("kind:"), F.col("kind")).alias("measure"), F.col("n"))
    totals = per_kind.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in PROFILE_MEASURES])
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(name).cast("bigint").alias("n"))
        for name in ["total"] + PROFILE_MEASURES])).alias("m")).select("m.measure", "m.n")
    return stacked.unionByName(kinds.select("measure", F.col("n").cast("bigint").alias("n")))


ACCOUNT_PROFILE_SQL = """
WITH a AS (
  SELECT a.*, ad.address_id AS known_address, d.date_id AS known_signup
  FROM accounts a LEFT JOIN addresses ad ON a.address_id = ad.address_id
  LEFT JOIN dates d ON a.signup_id = d.date_id
)
SELECT 'total' AS measure, count(*) AS n FROM a
UNION ALL SELECT 'kind_null', count(*) FILTER (WHERE kind IS NULL) FROM a
UNION ALL SELECT 'age_null', count(*) FILTER (WHERE age IS NULL) FROM a
UNION ALL SELECT 'address_null', count(*) FILTER (WHERE address_id IS NULL) FROM a
UNION ALL SELECT 'address_unknown', count(*) FILTER (WHERE address_id IS NOT NULL AND known_address IS NULL) FROM a
UNION ALL SELECT 'signup_null', count(*) FILTER (WHERE signup_id IS NULL) FROM a
UNION ALL SELECT 'signup_not_in_calendar', count(*) FILTER (WHERE signup_id IS NOT NULL AND known_signup IS NULL) FROM a
UNION ALL SELECT 'kind:' || kind, count(*) FROM a WHERE kind IS NOT NULL GROUP BY kind
"""
