"""Laws the queries must satisfy on the test tables, plus brute-force checks."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerstar import catalog
from ledgerstar.operators.ledger import dedup_ledger
from ledgerstar.sources.tables import star_tables

WHICH = ["sf0.01", "odd"]


@pytest.fixture(params=WHICH)
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_dedup_keeps_the_row_set_and_earliest_load(spark, tables_dir):
    ledger = star_tables(spark, tables_dir).ledger
    out = dedup_ledger(ledger)
    key = [c for c in ledger.columns if c != "loaded_at"]
    assert out.count() == ledger.select(*key).distinct().count()
    assert out.select(*key).exceptAll(ledger.select(*key).distinct()).count() == 0
    earliest = ledger.groupBy(*key).agg(F.min("loaded_at").alias("loaded_at"))
    assert out.exceptAll(earliest.select(*out.columns)).count() == 0


def test_enriched_has_one_row_per_distinct_row(spark, tables_dir):
    enriched = catalog.enriched_ledger(spark, tables_dir)
    assert enriched.count() == catalog.dedup_ledger(spark, tables_dir).count()


def test_channel_share_sums_to_100(spark, tables_dir):
    rows = catalog.channel_share(spark, tables_dir).collect()
    assert abs(sum(r["pct"] for r in rows) - 100) <= 0.01 * len(rows)


def test_cash_flow_monthly_sums_to_totals(spark, tables_dir):
    monthly = catalog.cash_flow_monthly(spark, tables_dir).collect()
    total = catalog.cash_flow_totals(spark, tables_dir).first()
    assert abs(sum(r["inflow"] for r in monthly) - total["total_in"]) <= 0.01 * max(len(monthly), 1)
    assert abs(sum(r["outflow"] for r in monthly) - total["total_out"]) <= 0.01 * max(len(monthly), 1)


def test_flow_totals_cover_every_kept_row(spark, tables_dir):
    got = sum(r["total"] or 0 for r in catalog.totals_by_flow_type(spark, tables_dir).collect())
    t = star_tables(spark, tables_dir)
    kept = dedup_ledger(t.ledger).join(t.operations.select("op_id"), "op_id").filter(F.col("op_id") != 9)
    want = float(kept.agg(F.sum("amount")).first()[0] or 0)
    assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-6)


def test_daily_buyers_never_exceed_active(spark, tables_dir):
    assert catalog.daily_active(spark, tables_dir).filter(F.col("n_buyers") > F.col("n_active")).count() == 0


def test_calendar_gaps_count_the_rows_an_inner_join_drops(spark, tables_dir):
    gaps = sum(r["n_rows"] for r in catalog.calendar_gaps(spark, tables_dir).collect())
    dl = catalog.dedup_ledger(spark, tables_dir)
    t = star_tables(spark, tables_dir)
    from ledgerstar.functions import valid_date_id
    valid = dl.filter(valid_date_id("date_id"))
    assert gaps == valid.count() - valid.join(t.dates.select("date_id"), "date_id").count()


def test_rolling_sums_match_brute_force(spark, tables_dir):
    rows = catalog.rolling_14d(spark, tables_dir).orderBy("full_date").collect()
    totals = [r["day_total"] for r in rows]
    sums = []
    for i in range(len(rows)):
        window = totals[max(0, i - 13): i + 1]
        ok = len(window) == 14 and all(v is not None for v in window)
        sums.append(sum(window) if ok else None)
    for i, r in enumerate(rows):
        assert (r["sum_14"] is None) == (sums[i] is None)
        if sums[i] is not None:
            assert math.isclose(r["sum_14"], sums[i], rel_tol=1e-9)
        lag = sums[i - 14] if i >= 14 else None
        assert (r["sum_14_lag"] is None) == (lag is None)


def test_moving_averages_match_brute_force(spark, tables_dir):
    rows = catalog.daily_active_moving_avg(spark, tables_dir).orderBy("full_date").collect()
    values = [r["n_active"] for r in rows]
    for i, r in enumerate(rows):
        for col, before, after in (("ma_14", 7, 6), ("ma_28", 14, 13)):
            if i - before < 0 or i + after >= len(values):
                assert r[col] is None
            else:
                w = values[i - before: i + after + 1]
                assert math.isclose(r[col], sum(w) / len(w), rel_tol=1e-9)


def test_fixed_key_reports(spark, tables_dir):
    assert [r["weekday"] for r in catalog.active_by_weekday(spark, tables_dir).orderBy("weekday").collect()] == list(range(7))
    assert [r["mo"] for r in catalog.active_by_month(spark, tables_dir).orderBy("mo").collect()] == list(range(1, 13))


def test_validate_ledger_reports_all_checks(spark, tables_dir):
    checks = {r["check"]: r["n_rows"] for r in catalog.validate_ledger(spark, tables_dir).collect()}
    assert len(checks) == 11 and all(v >= 0 for v in checks.values())
    t = star_tables(spark, tables_dir)
    assert checks["repeated_row"] == t.ledger.count() - catalog.dedup_ledger(spark, tables_dir).count()


def test_load_report_balances(spark, tables_dir):
    report = catalog.load_star_tables(spark, tables_dir).collect()
    assert sorted(r["table_name"] for r in report) == ["accounts", "addresses", "dates", "ledger", "operations"]
    for r in report:
        assert r["rows_read"] == r["rows_repeated"] + r["rows_quarantined"] + r["rows_written"]
    ledger = [r for r in report if r["table_name"] == "ledger"][0]
    checks = {r["check"]: r["n_rows"] for r in catalog.validate_ledger(spark, tables_dir).collect()}
    assert ledger["rows_repeated"] == checks["repeated_row"]


def test_load_lag_exact_parts(spark, tables_dir):
    from tests.compare import duck_connection
    got = {r["load_date"]: (r["n_rows"], r["n_dated"], r["max_lag_days"])
           for r in catalog.load_lag(spark, tables_dir).collect()}
    want = duck_connection(tables_dir).execute("""
        SELECT CAST(loaded_at AS DATE), count(*),
               count(CASE WHEN regexp_full_match(date_id, '[0-9]{8}') THEN try_strptime(date_id, '%Y%m%d') END),
               max(date_diff('day', CASE WHEN regexp_full_match(date_id, '[0-9]{8}')
                                         THEN CAST(try_strptime(date_id, '%Y%m%d') AS DATE) END,
                             CAST(loaded_at AS DATE)))
        FROM ledger GROUP BY 1""").fetchall()
    assert got == {r[0]: (r[1], r[2], r[3]) for r in want}


def test_stored_unique_ledger_gives_the_same_results(spark, tables_dir, tmp_path):
    from ledgerstar.operators.ledger import store_unique_ledger
    from ledgerstar.plans import flows, spending
    from tests.compare import diff_rows
    raw = star_tables(spark, tables_dir)
    unique = store_unique_ledger(raw, str(tmp_path / "unique"))
    assert unique.unique_ledger and unique.ledger.count() == dedup_ledger(raw.ledger).count()
    for query in (spending.monthly_avg_spend, spending.hourly_spend, flows.totals_by_flow_type,
                  flows.cash_flow_totals, flows.ledger_by_year):
        assert diff_rows([tuple(r) for r in query(unique).collect()], [tuple(r) for r in query(raw).collect()]) == []


def test_load_quarantine_rules_agree_with_validation(spark, tables_dir):
    from ledgerstar.plans.store import ResultStore
    from ledgerstar.session import job_folder
    catalog.load_star_tables(spark, tables_dir)
    store = ResultStore(spark, job_folder(spark, tables_dir, "star"))
    quarantine = store.read("ledger_quarantine")
    checks = {r["check"]: r["n_rows"] for r in catalog.validate_ledger(spark, tables_dir).collect()}
    for rule in ["bad_date", "bad_time", "unknown_op", "null_sender", "null_receiver", "null_amount"]:
        assert quarantine.filter(F.array_contains("failed_rules", rule)).count() == checks[rule]
    loaded = store.read("ledger")
    assert loaded.filter(F.col("month").isNull()).count() == 0
    dates = store.read("dates")
    assert dict(dates.dtypes)["yr"] == "int" and dict(dates.dtypes)["dow"] == "int"


def test_sql_over_registered_views(spark, tables_dir):
    t = star_tables(spark, tables_dir)
    t.register_views()
    sql = catalog.REFERENCE_SQL["flow_direction"]
    got = sorted(tuple(r) for r in spark.sql(sql).collect())
    want = sorted(tuple(r) for r in catalog.flow_direction(spark, tables_dir).collect())
    assert got == want
