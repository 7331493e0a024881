"""Circulation scores, consumer segments and the forecast backtest against plain versions of their definitions."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerstar.plans import registry as R
from ledgerstar.plans.backtest import BACKTEST_AMOUNTS_SQL, forecast_backtest, known_before
from ledgerstar.plans.circulation import circulation_rank
from ledgerstar.plans.segments import consumer_segments
from ledgerstar.schema import ACCOUNTS, LEDGER
from ledgerstar.sources.tables import StarTables, star_tables
from tests.compare import diff_rows, duck_connection

DAY = dt.datetime(2025, 1, 1)


def payments(spark, pairs, op=1):
    rows = [(i, "20250101", "10:00:00", op, a, b, Decimal(str(amount)), DAY) for i, (a, b, amount) in enumerate(pairs)]
    return spark.createDataFrame(rows, LEDGER)


def dense_scores(pairs):
    """Solve the equations of all scores at once."""
    paid, received = defaultdict(float), defaultdict(float)
    for a, b, amount in pairs:
        if a and b and a != b and amount > 0:
            paid[a, b] += amount
            received[b] += amount
    names = sorted({x for pair in paid for x in pair})
    n = len(names)
    moves = np.zeros((n, n))
    for (a, b), amount in paid.items():
        moves[names.index(b), names.index(a)] = amount
    sums = moves.sum(axis=0)
    moves = np.where(sums > 0, moves / np.where(sums > 0, sums, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    return {name: (score, received[name]) for name, score in zip(names, scores, strict=True)}


GRAPHS = {
    "circle": [("a", "b", 5), ("b", "c", 5), ("c", "a", 5)],
    "two by turns": [("a", "b", 5), ("b", "a", 1), ("c", "a", 1)],
    "star": [(f"c{i}", "shop", i + 1) for i in range(40)] + [("shop", "supplier", 10), ("c1", "c1", 99), ("c2", None, 5), ("c2", "other", -3)],
    "chain": [("a", "b", 1), ("b", "c", 1), ("c", "d", 1), ("b", "d", 0.01)],
    "nobody": [("a", "a", 1)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_scores_equal_the_dense_solution(spark, tmp_path, name):
    ledger = payments(spark, GRAPHS[name])
    tables = StarTables(spark, None, {"ledger": ledger.unionByName(ledger)})  # each payment is delivered twice
    got = {r["account_id"]: (r["score"], r["received"]) for r in circulation_rank(tables, str(tmp_path / "work")).collect()}
    want = dense_scores(GRAPHS[name]) if name != "nobody" else {}
    assert got.keys() == want.keys()
    for account, (score, received) in want.items():
        assert got[account] == (pytest.approx(score, rel=0.01), pytest.approx(received))


def test_rounds_move_numbers_instead_of_account_ids(spark, tmp_path):
    tables = StarTables(spark, None, {"ledger": payments(spark, [("a", "b", 1), ("b", "c", 2), ("c", "a", 3)])})
    circulation_rank(tables, str(tmp_path / "rounds"))
    assert dict(spark.read.parquet(str(tmp_path / "rounds" / "shares")).dtypes) == {"payer": "bigint", "payee": "bigint", "share": "double"}


def test_scores_of_a_whole_ledger(spark, sf001, tmp_path):
    tables = star_tables(spark, sf001)
    rows = tables.ledger.where("op_id in (1, 7)").drop("loaded_at").distinct().collect()
    want = dense_scores([(r["sender_id"], r["receiver_id"], float(r["amount"] or 0)) for r in rows])
    got = {r["account_id"]: (r["score"], r["received"]) for r in circulation_rank(tables, str(tmp_path / "work")).collect()}
    assert got.keys() == want.keys() and sum(score for score, _ in got.values()) == pytest.approx(1, rel=0.01)
    for account, (score, received) in want.items():
        assert got[account] == (pytest.approx(score, rel=0.01), pytest.approx(received))
    least = min(score for score, _ in got.values())
    assert all(score == pytest.approx(least) for score, received in got.values() if received == 0)


def check_segments(rows, complete=True):
    """The segments are all used, in order of spend, tight and next to their own centres."""
    segment = np.array([r["segment"] for r in rows])
    if complete:
        assert set(segment) == {1, 2, 3, 4, 5}
    means = [np.mean([r["spend"] for r in rows if r["segment"] == s]) for s in sorted(set(segment))]
    assert means == sorted(means, reverse=True)
    points = np.log1p([[r["recency_days"], r["n_purchases"], max(r["spend"], 0)] for r in rows])
    spread = points.std(axis=0)
    points = (points - points.mean(axis=0)) / np.where(spread > 1e-9, spread, 1)
    centres = np.array([points[segment == s].mean(axis=0) for s in sorted(set(segment))])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    own = distances[np.arange(len(rows)), np.searchsorted(sorted(set(segment)), segment)]
    assert (own <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert own.sum() <= 0.35 * (points**2).sum() + 1e-9


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_segments_of_all_buyers(spark, data_root, tmp_path, which):
    check_segments(consumer_segments(star_tables(spark, f"{data_root}/{which}"), str(tmp_path / "work")).collect())


@pytest.mark.parametrize("kinds", [0, 1, 2, 4, 7])
def test_segments_of_many_equal_buyers(spark, tmp_path, kinds):
    """Thirty buyers for each of a few amounts; the last amount belongs to one buyer alone."""
    pairs = [(f"c{kind}-{i}", "shop", 10.0**kind) for kind in range(kinds) for i in range(30 if kind < kinds - 1 or kinds == 1 else 1)]
    accounts = [(name, None, "consumer" if name != "shop" else "company", *[None] * (len(ACCOUNTS) - 3)) for name in {x for p in pairs for x in p[:2]} | {"shop"}]
    tables = StarTables(spark, None, {"ledger": payments(spark, pairs), "accounts": spark.createDataFrame(accounts, ACCOUNTS)})
    rows = consumer_segments(tables, str(tmp_path / "work")).collect()
    assert len(rows) == len(pairs)
    if rows:
        check_segments(rows)


def test_backtest_knows_only_what_was_loaded_before(spark, sf001, tmp_path):
    tables = star_tables(spark, sf001)
    params = {"n_trees": 2, "learning_rate": 0.1, "max_depth": 3, "seed": 42}
    rows = forecast_backtest(tables, params=params).collect()
    want = {(op, kind): (history, actual) for op, kind, history, actual in duck_connection(sf001).execute(BACKTEST_AMOUNTS_SQL).fetchall()}
    assert want.keys() <= {(r["op_name"], r["kind"]) for r in rows}
    for r in rows:
        history, actual = want.get((r["op_name"], r["kind"]), (None, 0.0))
        assert r["history"] == (None if history is None else pytest.approx(history)) and r["actual"] == pytest.approx(actual)
        assert r["forecast"] >= 0 and r["error"] == pytest.approx(r["forecast"] - r["actual"])
        assert history is None or r["forecast"] == 0 or r["forecast"] == pytest.approx(history)
    # Rows loaded later, whatever their value date, don't change the forecast.
    late = F.col("loaded_at") >= F.lit("2025-11-01").cast("timestamp")
    more = tables.with_tables(ledger=tables.ledger.withColumn("amount", F.when(late, F.col("amount") * 3 + 1).otherwise(F.col("amount")).cast("decimal(12,2)")))
    key = ["op_name", "kind", "history", "forecast"]
    again = forecast_backtest(more, params=params)
    assert diff_rows([tuple(r) for r in again.select(key).collect()], [tuple(r[c] for c in key) for r in rows]) == []
    assert R.current_version(spark, str(tmp_path)) is None


def test_backtest_without_earlier_rows(spark, sf001):
    tables = star_tables(spark, sf001)
    assert known_before(tables, dt.date(2010, 1, 1)).ledger.isEmpty()
    new = tables.with_tables(ledger=tables.ledger.where("date_id >= '20251101'").withColumn("loaded_at", F.lit(dt.datetime(2025, 12, 1))))
    rows = forecast_backtest(new).collect()
    assert rows and all(r["history"] is None and r["forecast"] == 0 for r in rows)
