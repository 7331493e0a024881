"""Dashboard jobs store exactly what each member query returns, as one run."""

import pytest

from ledgerstar.plans import dashboards as D
from ledgerstar.plans.store import ResultStore
from ledgerstar.sources.tables import star_tables
from tests.compare import diff_rows


@pytest.mark.parametrize("name", ["landing", "clients", "transactions"])
def test_stored_members_equal_the_queries(spark, data_root, tmp_path, name):
    tables = star_tables(spark, f"{data_root}/sf0.01")
    out = str(tmp_path / name)
    counts = {r["result"]: r["n_rows"] for r in D.run_dashboard(tables, name, out).collect()}
    assert set(counts) == set(D.DASHBOARDS[name])
    store = ResultStore(spark, out)
    first_run = store.latest()["run_id"]
    for member, query in D.DASHBOARDS[name].items():
        stored = [tuple(r) for r in store.read(member).collect()]
        assert len(stored) == counts[member]
        assert diff_rows(stored, [tuple(r) for r in query(tables).collect()]) == []
    # Within the result lifetime nothing is recomputed; a forced run stores identical rows.
    D.run_dashboard(tables, name, out)
    assert store.latest()["run_id"] == first_run
    D.run_dashboard(tables, name, out, force=True, json_copy=True)
    assert store.latest()["run_id"] != first_run
    for member in D.DASHBOARDS[name]:
        as_json = spark.read.json(store.result_folder(store.latest()["run_id"], f"{member}.json"))
        assert as_json.count() == counts[member]
    member = next(iter(D.DASHBOARDS[name]))
    again = [tuple(r) for r in store.read(member).collect()]
    assert diff_rows(again, [tuple(r) for r in D.DASHBOARDS[name][member](tables).collect()]) == []


def test_the_shared_ledger_is_stored_without_another_shuffle(spark, data_root, tmp_path):
    tables = star_tables(spark, f"{data_root}/sf0.001")
    tables = tables.with_tables(ledger=tables.ledger.repartition(3))
    tables.unique_ledger = True
    D.shared_enriched(tables, ResultStore(spark, str(tmp_path)), "run")
    # Every task writes its own rows of a year.
    assert len(list((tmp_path / "runs" / "run" / "_enriched" / "yr=2024").glob("*.parquet"))) == 3


@pytest.mark.parametrize("name", ["landing", "clients", "transactions"])
def test_the_shared_ledger_leaves_out_what_no_member_reads(spark, data_root, tmp_path, name):
    D.run_dashboard(star_tables(spark, f"{data_root}/sf0.001"), name, str(tmp_path))
    store = ResultStore(spark, str(tmp_path))
    types = dict(spark.read.parquet(store.result_folder(store.latest()["run_id"], "_enriched")).dtypes)
    assert "loaded_at" not in types and not set(types) & set(D.UNREAD[name])
    assert types.get("sender_id") == types.get("receiver_id") == ("binary" if name == "landing" else None)
