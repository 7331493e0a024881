"""Column expressions on small hand-built rows, odd values included."""

import datetime as dt
import decimal

from ledgerstar.functions import (
    age_band, flow_type, fold_kind, hour_of_day, kind_class, parse_date_id, parse_lat, parse_lon, valid_time,
)


def test_kind_folding(spark):
    rows = [("consumer",), ("CONSUMER",), ("Cónsumer",), (" consumer",), ("consumer ",), (None,), ("Freelancer",),
            ("ASSOCIATION",), ("operator",), ("shop",)]
    df = spark.createDataFrame(rows, "kind string")
    got = df.select("kind", kind_class("kind").alias("c"), fold_kind("kind").alias("f")).collect()
    by_kind = {r["kind"]: (r["c"], r["f"]) for r in got}
    assert by_kind["CONSUMER"] == ("consumer", "consumer")
    assert by_kind["Cónsumer"] == ("consumer", "consumer")
    assert by_kind[" consumer"] == (None, " consumer")
    assert by_kind["consumer "] == (None, "consumer ")
    assert by_kind[None] == (None, None)
    assert by_kind["Freelancer"] == ("freelancer", "freelancer")
    assert by_kind["shop"] == (None, "shop")


def test_date_ids(spark):
    rows = [("20240229",), ("20230229",), ("20240230",), ("2024x",), ("2024-05-06",), ("",), (None,), ("202405061",)]
    got = dict(spark.createDataFrame(rows, "d string").select("d", parse_date_id("d").alias("p")).collect())
    assert got["20240229"] == dt.date(2024, 2, 29)
    assert all(got[k] is None for k in ["20230229", "20240230", "2024x", "2024-05-06", "", None, "202405061"])


def test_times(spark):
    rows = [("07:05:03",), ("7:5:3",), ("24:10:00",), ("12:00:00.5",), ("23:59:59",), ("12:60:00",), (None,), ("noon",)]
    df = spark.createDataFrame(rows, "t string")
    got = {r["t"]: (r["h"], r["v"]) for r in df.select("t", hour_of_day("t").alias("h"), valid_time("t").alias("v")).collect()}
    assert got["07:05:03"] == (7, True)
    assert got["7:5:3"] == (7, False)
    assert got["24:10:00"] == (None, False)
    assert got["12:00:00.5"] == (12, False)
    assert got["23:59:59"] == (23, True)
    assert got["12:60:00"] == (None, False)
    assert got[None] == (None, False)
    assert got["noon"] == (None, False)


def test_coordinates(spark):
    rows = [("43.2, -2.5",), ("43.2,-2.5",), ("43.2 -2.5",), ("n/a",), (None,), ("95.0, 10.0",), ("1,2,3",), ("NaN, 1",)]
    df = spark.createDataFrame(rows, "c string")
    got = {r["c"]: (r["lat"], r["lon"], r["clat"]) for r in df.select(
        "c", parse_lat("c").alias("lat"), parse_lon("c").alias("lon"), parse_lat("c", checked=True).alias("clat")).collect()}
    assert got["43.2, -2.5"] == (43.2, -2.5, 43.2)
    assert got["43.2,-2.5"] == (43.2, -2.5, 43.2)
    assert got["43.2 -2.5"] == (None, None, None)
    assert got["n/a"] == (None, None, None)
    assert got[None] == (None, None, None)
    assert got["95.0, 10.0"] == (95.0, 10.0, None)
    assert got["1,2,3"] == (1.0, 3.0, 1.0)
    assert got["NaN, 1"] == (None, 1.0, None)


def test_age_bands(spark):
    ages = ["17", "18", "25", "25.5", "26", "65", "65.5", "66", None]
    df = spark.createDataFrame([(decimal.Decimal(a) if a else None,) for a in ages], "age decimal(5,2)")
    got = [r[0] for r in df.select(age_band("age")).collect()]
    assert got == ["Unknown", "18-25", "18-25", "Unknown", "26-35", "56-65", "66+", "66+", "Unknown"]


def test_flow_types_first_rule_wins(spark):
    rows = [
        (1, "consumer", "company", "shop_payment"), (7, "Cónsumer", "freelancer", "shop_payment"),
        (1, "consumer", "consumer", "user_transfer"), (7, "consumer", "consumer", "other"),
        (1, "company", "freelancer", "business_transfer"), (6, None, None, "app_topup"),
        (1, "company", "consumer", "shop_topup"), (7, "company", "consumer", "other"),
        (4, None, None, "council_cashback"), (0, None, None, "shop_cashback"), (11, None, None, "donation"),
        (8, None, None, "member_fee"), (5, None, None, "monthly_fee"), (10, None, None, "variable_fee"),
        (12, None, None, "bank_withdrawal"), (3, None, None, "withdrawal_fee"), (2, None, None, "euro_conversion"),
        (1, " consumer", "company", "other"), (1, None, "company", "other"), (13, "consumer", "company", "other"),
    ]
    df = spark.createDataFrame(rows, "op int, s string, r string, want string")
    got = df.select(flow_type("op", "s", "r").alias("got"), "want").collect()
    assert all(r["got"] == r["want"] for r in got), [tuple(r) for r in got if r["got"] != r["want"]]


def test_kinds_match_whatever_the_accents(spark):
    """Accented letters in one piece or as a letter and a combining mark; blanks still count."""
    kinds = ["consumeŕ", "FREEĽANCER", "co\u0301mpany", "ǍSSOCIATIO\u0303N", "consumer ", "ĉonsumer", None]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(kinds)], "i int, kind string")
    found = [r[0] for r in rows.orderBy("i").select(kind_class("kind")).collect()]
    assert found == ["consumer", "freelancer", "company", "association", None, "consumer", None]
