"""Model registry listings and the forecast's calibration steps, without training."""

import datetime as dt

import pytest

from ledgerstar.plans import forecast as FC
from ledgerstar.plans import registry as R
from ledgerstar.plans import saved_trees as ST
from ledgerstar.schema import MODEL_RUNS, MODEL_TREES
from ledgerstar.sources.tables import star_tables


def run(version, trained, n_rows, status="ok", params=True):
    p = {"n_trees": 100, "learning_rate": 0.1, "max_depth": 6, "seed": 42} if params else None
    at = dt.datetime.fromisoformat(trained) if trained else None
    return (version, at, dt.date(2024, 1, 1), dt.date(2024, 12, 31), n_rows, 1.0, ["A"], ["consumer"], p, status,
            "message", f"models/{version}")


def test_list_versions_skips_unreadable_records(spark):
    records = [run("20250101_000000", "2025-01-01 00:00:00", 10), run("20250101_000000", "2025-01-01 00:00:00", 10),
               run("20250301_000000", "2025-03-01 00:00:00", 30), run("20250301_000000", "2025-03-01 00:00:00", 31),
               run(None, "2025-04-01 00:00:00", 40), run("20250501_000000", None, 50),
               run("20250601_000000", "2025-06-01 00:00:00", 60, params=False),
               run("20250701_000000", "2025-07-01 00:00:00", 70, status="failed")]
    listed = R.list_model_versions(spark.createDataFrame(records, MODEL_RUNS)).collect()
    assert [r["version"] for r in listed] == ["20250301_000000", "20250101_000000"]
    assert listed[0]["n_rows"] in (30, 31)


def tree(number, nodes, path="m1", weight=0.5):
    return (path, number, weight, nodes)


STUMP = [(0, "day", 10.5, 1, 2, None), (1, None, None, None, None, 4.0), (2, "kind_code", 0.0, 5, 3, None), (5, None, None, None, None, 6.0),
         (3, None, None, None, None, 8.0)]
LEAF = [(0, None, None, None, None, 1.0)]


def saved_run(version, path, n_trees):
    row = list(run(version, "2025-01-01 00:00:00", 10))
    row[8], row[11] = None if n_trees is None else {"n_trees": n_trees, "learning_rate": 0.1, "max_depth": 6, "seed": 42}, path
    return tuple(row)


BROKEN = {
    "missing tree": [tree(0, STUMP)],
    "wrong number": [tree(0, STUMP), tree(2, LEAF)],
    "two versions of a tree": [tree(0, STUMP), tree(1, LEAF), tree(1, STUMP)],
    "duplicate node": [tree(0, STUMP), tree(1, LEAF + LEAF)],
    "dangling child": [tree(0, STUMP), tree(1, STUMP[:3])],
    "no root": [tree(0, STUMP), tree(1, [(1, None, None, None, None, 1.0)])],
    "leaf without value": [tree(0, STUMP), tree(1, [(0, None, None, None, None, None)])],
    "no nodes": [tree(0, STUMP), tree(1, None)],
    "empty tree": [tree(0, STUMP), tree(1, [])],
    "null node": [tree(0, STUMP), tree(1, [*LEAF, None])],
}


@pytest.mark.parametrize("fault", BROKEN)
def test_a_damaged_model_is_not_loaded(spark, fault):
    runs = spark.createDataFrame([saved_run("1", "m1", 2)], MODEL_RUNS)
    assert ST.loadable_records(runs, spark.createDataFrame(BROKEN[fault], MODEL_TREES)).count() == 0


def test_revert_makes_a_saved_version_current(spark, tmp_path):
    folder = str(tmp_path / "registry")
    good = [tree(0, STUMP), tree(1, LEAF), tree(1, LEAF)]
    trees = spark.createDataFrame(good + [tree(0, LEAF, "m3"), tree(0, LEAF, "zero")], MODEL_TREES)
    runs = spark.createDataFrame([saved_run("1", "m1", 2), saved_run("2", "absent", 2), saved_run("25", "zero", 0), saved_run("3", "m3", 1)], MODEL_RUNS)

    def revert(version=None):
        return ST.revert_to_saved_version(spark, folder, runs, trees, version).first()

    assert tuple(revert("9")) == tuple(revert("25")) == ("error", None, None, None, None)
    assert R.current_version(spark, folder) is None
    assert revert("3")["status"] == "ok" and R.current_version(spark, folder) == "3"
    assert revert("2")["status"] == "error" and R.current_version(spark, folder) == "3"
    assert tuple(revert()) == ("ok", "1", dt.datetime(2025, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    record, model = R.load_model(spark, folder, R.current_version(spark, folder))
    assert record["version"] == "1"
    rows = spark.createDataFrame([(10, -1), (11, 0), (11, 1)], "day int, kind_code int")
    assert [r["prediction"] for r in model.transform(rows).orderBy("day", "kind_code").collect()] == [2.5, 3.5, 4.5]
    assert model.feature_weights(["day", "month", "kind_code"]) == [0.5, 0.0, 0.5]


def test_forecast_uses_the_reverted_version(spark, sf001, tmp_path):
    tables = star_tables(spark, sf001)
    done = ST.revert_to_saved_version(spark, str(tmp_path), tables.model_runs, tables.table("model_trees")).first()
    forecast = FC.ForecastRun(tables, str(tmp_path))
    assert forecast.record["version"] == done["version"]
    key = ["forecast_date", "op_name", "kind"]
    raw = forecast.raw
    assert raw.select(key).exceptAll(FC.forecast_grid(tables).select(key)).isEmpty()
    assert raw.where("raw is null or raw < 0").isEmpty() and not raw.where("raw > 0").isEmpty()


def test_calibration_laws(spark):
    raw = spark.createDataFrame([
        (dt.date(2025, 12, 1), "FEE", "consumer", 1.0), (dt.date(2025, 12, 2), "FEE", "consumer", 3.0),
        (dt.date(2025, 12, 1), "FEE", "company", 0.0), (dt.date(2025, 12, 2), "FEE", "company", 0.0),
        (dt.date(2025, 12, 1), "FEE", "freelancer", 2.0), (dt.date(2025, 12, 2), "FEE", "freelancer", 0.0),
    ], "forecast_date date, op_name string, kind string, raw double")
    stats = spark.createDataFrame([("FEE", "consumer", 100.0), ("FEE", "company", 50.0)],
                                  "op_name string, kind string, total double")
    cal = {(r["forecast_date"].day, r["kind"]): r["amount"] for r in FC.calibrate(raw, stats).collect()}
    assert cal == {(1, "consumer"): 25.0, (2, "consumer"): 75.0, (1, "freelancer"): 2.0}
    daily = {r["forecast_date"].day: r["amount"] for r in FC.daily_totals(FC.calibrate(raw, stats)).collect()}
    assert daily == {1: 27.0, 2: 75.0}
    empty = FC.daily_totals(FC.calibrate(raw.limit(0), stats)).collect()
    assert len(empty) == 31 and all(r["amount"] == 0.0 for r in empty)


def test_summary_ties_take_the_earliest_day(spark):
    daily = spark.createDataFrame([(dt.date(2025, 12, d), a) for d, a in [(1, 5.0), (2, 9.0), (3, 9.0), (4, 1.0), (5, 1.0)]],
                                  "forecast_date date, amount double")
    row = FC.summary(daily).first()
    assert row["best_day"] == dt.date(2025, 12, 2) and row["worst_day"] == dt.date(2025, 12, 4)
    assert row["total"] == 25.0 and row["mean_daily"] == 5.0
    assert row["period_start"] == dt.date(2025, 12, 1) and row["period_end"] == dt.date(2025, 12, 31)


def test_zero_report_fails(spark):
    daily = spark.createDataFrame([(dt.date(2025, 12, 1), 0.0)], "forecast_date date, amount double")
    with pytest.raises(Exception):
        FC.summary(daily, fail_on_zero=True).collect()
