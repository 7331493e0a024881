"""Dashboard jobs: compute every result of a dashboard and store each in its
own folder, replacing the previous results as a whole.

The deduplicated enriched ledger is built once per run and written to the
run folder (cutting the lineage, so a lost executor never recomputes the
deduplication and joins for every member); all members then read it.
Results live 36,000 seconds; a run within that age returns the stored
counts unless forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerstar.operators.ledger import build_enriched
from ledgerstar.plans import accounts as A
from ledgerstar.plans import activity as V
from ledgerstar.plans import flows as W
from ledgerstar.plans import spending as P
from ledgerstar.plans.forecast import DEFAULT_AS_OF, ForecastRun
from ledgerstar.plans.store import ResultStore

RESULT_LIFETIME_S = 36_000

LANDING = {
    "account_growth": A.account_growth,
    "monthly_avg_spend": P.monthly_avg_spend,
    "monthly_avg_cashback": P.monthly_avg_cashback,
    "month_totals": P.month_totals,
    "cash_flow_monthly": W.cash_flow_monthly,
    "cash_flow_totals": W.cash_flow_totals,
}
CLIENTS = {
    "accounts_by_age_band": A.accounts_by_age_band,
    "signups_by_month": A.signups_by_month,
    "channel_share": P.channel_share,
    "tx_by_age_band_channel": P.tx_by_age_band_channel,
    "avg_ticket_by_channel": P.avg_ticket_by_channel,
    "hourly_spend": P.hourly_spend,
    "accounts_by_zone": A.accounts_by_zone,
}
TRANSACTIONS = {
    "totals_by_flow_type": W.totals_by_flow_type,
    "spend_vs_cashback": P.spend_vs_cashback,
    "rolling_14d": V.rolling_14d,
    "weekday_weekend": P.weekday_weekend,
    "hourly_spend": P.hourly_spend,
    "avg_ticket_by_zone": P.avg_ticket_by_zone,
}
DASHBOARDS = {"landing": LANDING, "clients": CLIENTS, "transactions": TRANSACTIONS}
# What no member reads of the enriched ledger is neither shuffled nor stored.
UNREAD = {
    "landing": ("loaded_at", "tx_time", "sender_address_id", "sender_age"),
    "clients": ("loaded_at", "sender_id", "receiver_id"),
    "transactions": ("loaded_at", "sender_id", "receiver_id"),
}


def shared_enriched(tables, store: ResultStore, run_id: str, unread: tuple = ()):
    """Tables with the run's stored enriched ledger attached, without the columns ``unread``.

    Members only compare and count account ids, so these stay short.
    """
    enriched = build_enriched(tables, short=True).drop(*unread)
    store.write(run_id, "_enriched", enriched, partition_by=["yr"], rebalance=False)
    shared = tables.with_tables()
    shared.enriched = store.written(run_id, "_enriched", enriched)
    return shared


def run_dashboard(tables, name: str, out_dir: str, force: bool = False,
                  max_age_s: float = RESULT_LIFETIME_S, json_copy: bool = False) -> DataFrame:
    """Compute and store one dashboard; returns (result, n_rows) per member.

    With ``json_copy`` every member is also stored as JSON lines beside its
    Parquet folder, the record format web clients read.
    """
    store = ResultStore(tables.spark, out_dir)
    if not force and store.fresh(max_age_s):
        return store.summary()
    members = DASHBOARDS[name]
    run_id = store.new_run()
    shared = shared_enriched(tables, store, run_id, UNREAD[name])
    counts = {member: store.write(run_id, member, query(shared)) for member, query in members.items()}
    if json_copy:
        for member in members:
            store.write_json(run_id, member)
    store.commit(run_id, counts)
    return store.summary()


def run_predictions_dashboard(tables, out_dir: str, registry_dir: str, as_of: str = DEFAULT_AS_OF,
                              source: str = "primary", force: bool = False,
                              max_age_s: float = RESULT_LIFETIME_S) -> DataFrame:
    """Forecast report, daily forecast and breakdowns of one forecast run, stored together.

    Only fee rows of a few months matter here, so no enriched ledger is stored.
    """
    store = ResultStore(tables.spark, out_dir)
    if not force and store.fresh(max_age_s):
        return store.summary()
    run_id = store.new_run()
    run = ForecastRun(tables, registry_dir, as_of, source)
    store.write(run_id, "_calibrated", run.calibrated)
    run.use_calibrated(tables.spark.read.parquet(store.result_folder(run_id, "_calibrated")))
    counts = {
        "forecast_report": store.write(run_id, "forecast_report", run.report()),
        "forecast_by_operation": store.write(run_id, "forecast_by_operation", run.by_operation()),
        "forecast_by_kind": store.write(run_id, "forecast_by_kind", run.by_kind()),
        "forecast_daily": store.write(run_id, "forecast_daily", run.daily()),
    }
    store.commit(run_id, counts)
    return store.summary()
