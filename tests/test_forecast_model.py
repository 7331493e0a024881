"""End to end: train a model version, forecast with it, store the predictions dashboard."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerstar.plans import dashboards as D
from ledgerstar.plans import forecast as FC
from ledgerstar.plans import registry as R
from ledgerstar.plans.revenue import revenue_stats
from ledgerstar.sources.tables import star_tables


@pytest.fixture(scope="module")
def trained(spark, data_root, tmp_path_factory):
    tables = star_tables(spark, f"{data_root}/sf0.01")
    registry = str(tmp_path_factory.mktemp("registry"))
    meta = FC.retrain_revenue_model(tables, registry).first()
    return tables, registry, meta


def test_retrain_registers_a_current_version(spark, trained):
    tables, registry, meta = trained
    assert R.current_version(spark, registry) == meta["version"]
    assert (meta["n_trees"], meta["learning_rate"], meta["max_depth"]) == (100, 0.1, 6)
    assert meta["op_categories"] == sorted(meta["op_categories"]) and meta["duration_s"] >= 0
    listed = R.list_model_versions(R.run_records(spark, registry)).collect()
    assert [r["version"] for r in listed] == [meta["version"]]
    assert R.revert_model_version(spark, registry, meta["version"]).first()["status"] == "current"


def test_forecast_laws(spark, trained):
    tables, registry, _ = trained
    run = FC.ForecastRun(tables, registry)
    raw = run.raw.collect()
    assert len(raw) == run.grid.count() and all(r["raw"] >= 0 for r in raw)
    stats = {(r["op_name"], r["kind"]): r["total"] for r in revenue_stats(tables).collect()}
    raw_sum = {}
    for r in raw:
        raw_sum[(r["op_name"], r["kind"])] = raw_sum.get((r["op_name"], r["kind"]), 0.0) + r["raw"]
    cal = run.calibrated.groupBy("op_name", "kind").agg(F.sum("amount").alias("s")).collect()
    got = {(r["op_name"], r["kind"]): r["s"] for r in cal}
    for pair, total in stats.items():
        if raw_sum.get(pair, 0) > 0:
            assert math.isclose(got[pair], total, rel_tol=1e-9)
    for pair, s in raw_sum.items():
        if pair not in stats and s > 0:
            assert math.isclose(got[pair], s, rel_tol=1e-9)
    daily = run.daily().collect()
    assert all(r["forecast_date"].month == 12 and r["forecast_date"].year == 2025 for r in daily)
    report = {r["section"]: r for r in run.report().collect()}
    assert set(report) == {"history", "forecast"}
    assert math.isclose(report["forecast"]["total"], sum(r["amount"] for r in daily), abs_tol=0.01)


def test_predictions_dashboard_stores_one_run(spark, trained, tmp_path):
    tables, registry, _ = trained
    out = str(tmp_path / "predictions")
    counts = {r["result"]: r["n_rows"] for r in D.run_predictions_dashboard(tables, out, registry).collect()}
    assert counts["forecast_report"] == 2
    from ledgerstar.plans.store import ResultStore
    store = ResultStore(spark, out)
    report = store.read("forecast_report").filter(F.col("section") == "forecast").first()
    daily_total = store.read("forecast_daily").agg(F.sum("amount")).first()[0]
    assert math.isclose(report["total"], daily_total, abs_tol=0.01)


def test_training_goes_back_to_the_ledger_only_once(spark, data_root, monkeypatch):
    plans = []

    class Trainer:
        def fit(self, rows):
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())

    monkeypatch.setattr(FC, "revenue_pipeline", lambda params: Trainer())
    _, meta, _ = FC.train_revenue_model(star_tables(spark, f"{data_root}/sf0.001"))
    assert meta["n_rows"] > 0
    assert len(plans) == 1 and "InMemoryRelation" in plans[0]


def test_model_beats_the_mean_on_held_out_months(spark, data_root):
    tables = star_tables(spark, f"{data_root}/sf0.01")
    row = FC.holdout_scores(tables, "2024-01-01", "2024-09-30", "2024-10-01", "2024-12-31").first()
    assert row["n_train"] > 0 and row["n_test"] > 0
    assert row["rmse_model"] < row["rmse_mean"]
