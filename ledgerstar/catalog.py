"""Runnable form of every query: ``name(spark, tables_dir) -> DataFrame``.

Each function reads the star tables stored as ``<tables_dir>/<table>.parquet``
and returns the query's lazy DataFrame with its default parameters. Jobs that
store results (dashboards, loads, model training, streams) write below the
session's workspace (``spark.checkpoint.dir``), in a folder per input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.operators import approx as _approx
from ledgerstar.operators import ledger as _ledger
from ledgerstar.operators import quality as _quality
from ledgerstar.plans import accounts as _accounts
from ledgerstar.plans import activity as _activity
from ledgerstar.plans import backtest as _backtest
from ledgerstar.plans import circulation as _circulation
from ledgerstar.plans import dashboards as _dashboards
from ledgerstar.plans import flows as _flows
from ledgerstar.plans import forecast as _forecast
from ledgerstar.plans import holding as _holding
from ledgerstar.plans import past_kinds as _past_kinds
from ledgerstar.plans import registry as _registry
from ledgerstar.plans import revenue as _revenue
from ledgerstar.plans import saved_trees as _saved_trees
from ledgerstar.plans import segments as _segments
from ledgerstar.plans import spans as _spans
from ledgerstar.plans import spending as _spending
from ledgerstar.plans import statements as _statements
from ledgerstar.session import job_folder
from ledgerstar.sources import accounts_history as _history
from ledgerstar.sources import accounts_merge as _merge
from ledgerstar.sources import load as _load
from ledgerstar.sources.fallback import read_ledger_with_source
from ledgerstar.sources.tables import star_tables


def _t(spark: SparkSession, tables_dir: str):
    return star_tables(spark, tables_dir)


# Ledger preparation.
def dedup_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ledger.dedup_ledger(_t(spark, tables_dir).ledger)


def enriched_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ledger.enriched_ledger(_t(spark, tables_dir))


def purchase_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _spending.purchase_rows(_t(spark, tables_dir))


# Data quality.
def validate_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.validate_ledger(_t(spark, tables_dir))


def calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.calendar_gaps(_t(spark, tables_dir))


def months_to_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.months_to_refresh(_t(spark, tables_dir))


def load_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.load_lag(_t(spark, tables_dir))


def account_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _accounts.account_profile(_t(spark, tables_dir))


def ledger_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flows.ledger_by_year(_t(spark, tables_dir))


# Accounts and streets.
def account_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _accounts.account_growth(_t(spark, tables_dir))


def accounts_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _accounts.accounts_by_age_band(_t(spark, tables_dir))


def signups_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _accounts.signups_by_month(_t(spark, tables_dir))


def accounts_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _accounts.accounts_by_zone(_t(spark, tables_dir))


def address_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _accounts.address_coordinates(_t(spark, tables_dir))


# Spending.
def monthly_avg_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _spending.monthly_avg_spend(_t(spark, tables_dir))


def monthly_avg_cashback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _spending.monthly_avg_cashback(_t(spark, tables_dir))


def month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _spending.month_totals(_t(spark, tables_dir))


def channel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _spending.channel_share(_t(spark, tables_dir))


def tx_by_age_band_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _spending.tx_by_age_band_channel(_t(spark, tables_dir))


def avg_ticket_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _spending.avg_ticket_by_channel(_t(spark, tables_dir))


def hourly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _spending.hourly_spend(_t(spark, tables_dir))


def spend_vs_cashback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _spending.spend_vs_cashback(_t(spark, tables_dir))


def weekday_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _spending.weekday_weekend(_t(spark, tables_dir))


def avg_ticket_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _spending.avg_ticket_by_zone(_t(spark, tables_dir))


# Money flows.
def cash_flow_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flows.cash_flow_monthly(_t(spark, tables_dir))


def cash_flow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flows.cash_flow_totals(_t(spark, tables_dir))


def totals_by_flow_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flows.totals_by_flow_type(_t(spark, tables_dir))


# Activity.
def daily_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity.daily_active(_t(spark, tables_dir))


def daily_active_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity.daily_active_stats(_t(spark, tables_dir))


def daily_active_moving_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity.daily_active_moving_avg(_t(spark, tables_dir))


def active_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity.active_by_weekday(_t(spark, tables_dir))


def active_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity.active_by_month(_t(spark, tables_dir))


def consumer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity.consumer_retention(_t(spark, tables_dir))


def rolling_14d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity.rolling_14d(_t(spark, tables_dir))


# Revenue.
def revenue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _revenue.revenue_rows(_t(spark, tables_dir))


def flow_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _revenue.flow_direction(_t(spark, tables_dir))


def revenue_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _revenue.revenue_day_summary(_t(spark, tables_dir))


def revenue_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _revenue.revenue_stats(_t(spark, tables_dir))


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _revenue.training_set(_t(spark, tables_dir))


# Reference SQL of each query, for checking the Spark plans on a second engine.
REFERENCE_SQL = {
    "dedup_ledger": _ledger.DEDUP_LEDGER_SQL,
    "enriched_ledger": _ledger.ENRICHED_LEDGER_SQL,
    "purchase_rows": _spending.PURCHASE_ROWS_SQL,
    "validate_ledger": _quality.VALIDATE_LEDGER_SQL,
    "calendar_gaps": _quality.CALENDAR_GAPS_SQL,
    "months_to_refresh": _quality.MONTHS_TO_REFRESH_SQL,
    "account_profile": _accounts.ACCOUNT_PROFILE_SQL,
    "ledger_by_year": _flows.LEDGER_BY_YEAR_SQL,
    "account_growth": _accounts.ACCOUNT_GROWTH_SQL,
    "accounts_by_age_band": _accounts.ACCOUNTS_BY_AGE_BAND_SQL,
    "signups_by_month": _accounts.SIGNUPS_BY_MONTH_SQL,
    "accounts_by_zone": _accounts.ACCOUNTS_BY_ZONE_SQL,
    "address_coordinates": _accounts.ADDRESS_COORDINATES_SQL,
    "monthly_avg_spend": _spending.MONTHLY_AVG_SPEND_SQL,
    "monthly_avg_cashback": _spending.MONTHLY_AVG_CASHBACK_SQL,
    "month_totals": _spending.MONTH_TOTALS_SQL,
    "channel_share": _spending.CHANNEL_SHARE_SQL,
    "tx_by_age_band_channel": _spending.TX_BY_AGE_BAND_CHANNEL_SQL,
    "avg_ticket_by_channel": _spending.AVG_TICKET_BY_CHANNEL_SQL,
    "hourly_spend": _spending.HOURLY_SPEND_SQL,
    "spend_vs_cashback": _spending.SPEND_VS_CASHBACK_SQL,
    "weekday_weekend": _spending.WEEKDAY_WEEKEND_SQL,
    "avg_ticket_by_zone": _spending.AVG_TICKET_BY_ZONE_SQL,
    "cash_flow_monthly": _flows.CASH_FLOW_MONTHLY_SQL,
    "cash_flow_totals": _flows.CASH_FLOW_TOTALS_SQL,
    "totals_by_flow_type": _flows.TOTALS_BY_FLOW_TYPE_SQL,
    "daily_active": _activity.DAILY_ACTIVE_SQL,
    "daily_active_stats": _activity.DAILY_ACTIVE_STATS_SQL,
    "daily_active_moving_avg": _activity.DAILY_ACTIVE_MOVING_AVG_SQL,
    "active_by_weekday": _activity.ACTIVE_BY_WEEKDAY_SQL,
    "active_by_month": _activity.ACTIVE_BY_MONTH_SQL,
    "rolling_14d": _activity.ROLLING_14D_SQL,
    "consumer_retention": _activity.CONSUMER_RETENTION_SQL,
    "revenue_rows": _revenue.REVENUE_ROWS_SQL,
    "flow_direction": _revenue.FLOW_DIRECTION_SQL,
    "revenue_day_summary": _revenue.REVENUE_DAY_SUMMARY_SQL,
    "revenue_stats": _revenue.REVENUE_STATS_SQL,
    "training_set": _revenue.TRAINING_SET_SQL,
}


# Revenue model and forecast. Model versions live in a registry per input folder.


def registry_folder(spark: SparkSession, tables_dir: str) -> str:
    return job_folder(spark, tables_dir, "models")


def forecast_tables(spark: SparkSession, tables_dir: str):
    """The tables to forecast from and where the ledger came from: the primary table, or the text extract
    ``ledger_csv`` beside it when the primary is unreadable."""
    ledger, source = read_ledger_with_source(spark, f"{tables_dir}/ledger.parquet", f"{tables_dir}/ledger_csv")
    return _t(spark, tables_dir).with_tables(ledger=ledger), source


def forecast_run(spark: SparkSession, tables_dir: str):
    tables, source = forecast_tables(spark, tables_dir)
    return _forecast.ForecastRun(tables, registry_folder(spark, tables_dir), source=source)


def forecast_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecast.forecast_grid(_t(spark, tables_dir))


def train_revenue_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecast.fitted_training_set(_t(spark, tables_dir))


def model_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecast.feature_importance(_t(spark, tables_dir), registry_folder(spark, tables_dir))


def model_holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on January-September of the training year, score on October-December."""
    return _forecast.holdout_scores(_t(spark, tables_dir), "2024-01-01", "2024-09-30", "2024-10-01", "2024-12-31")


def retrain_revenue_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecast.retrain_revenue_model(_t(spark, tables_dir), registry_folder(spark, tables_dir))


def list_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _registry.list_model_versions(_t(spark, tables_dir).model_runs)


def revert_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make the newest saved version before the latest one current, for all later forecasts over this folder."""
    tables = _t(spark, tables_dir)
    return _saved_trees.revert_to_saved_version(spark, registry_folder(spark, tables_dir), tables.model_runs, tables.table("model_trees"))


def forecast_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_run(spark, tables_dir).raw


def forecast_calibrated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_run(spark, tables_dir).calibrated


def forecast_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_run(spark, tables_dir).daily()


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_run(spark, tables_dir).daily()


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_run(spark, tables_dir).summary()


def forecast_by_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_run(spark, tables_dir).by_operation()


def forecast_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_run(spark, tables_dir).by_kind()


def forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_run(spark, tables_dir).report()


REFERENCE_SQL["list_model_versions"] = _registry.LIST_MODEL_VERSIONS_SQL
REFERENCE_SQL["revert_model_version"] = _saved_trees.REVERT_MODEL_VERSION_SQL
REFERENCE_SQL["key_checks"] = _load.KEY_CHECKS_SQL


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backtest.forecast_backtest(_t(spark, tables_dir))


# Members: how money moves between them, and groups of buyers. Both work in several rounds over stored tables.
def _new_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    return job_folder(spark, tables_dir, name, uuid.uuid4().hex[:12])


def circulation_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _circulation.circulation_rank(_t(spark, tables_dir), _new_folder(spark, tables_dir, "circulation"))


def consumer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segments.consumer_segments(_t(spark, tables_dir), _new_folder(spark, tables_dir, "segments"))


# Dashboards: each stores its member results below the workspace, per input folder.
def _dashboard(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return _dashboards.run_dashboard(_t(spark, tables_dir), name, job_folder(spark, tables_dir, "dashboards", name))


def landing_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir, "landing")


def clients_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir, "clients")


def transactions_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir, "transactions")


def predictions_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, source = forecast_tables(spark, tables_dir)
    return _dashboards.run_predictions_dashboard(
        tables, job_folder(spark, tables_dir, "dashboards", "predictions"), registry_folder(spark, tables_dir), source=source)


# Load and merge jobs.
def load_star_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load.load_star_tables(_t(spark, tables_dir), job_folder(spark, tables_dir, "star"))


def key_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load.key_checks(_t(spark, tables_dir))


def account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extend the stored history by the accounts and all extracts of this folder."""
    tables = _t(spark, tables_dir)
    return _history.extend_stored_history(job_folder(spark, tables_dir, "account_history"), tables.accounts, tables.account_extracts)


def ledger_with_past_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _past_kinds.ledger_with_past_kinds(_t(spark, tables_dir), account_history(spark, tables_dir))


# Statements.
def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _statements.account_statements(_t(spark, tables_dir))


def money_holding_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _holding.money_holding_time(_t(spark, tables_dir))


def business_recirculation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _statements.business_recirculation(_t(spark, tables_dir))


def cashback_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _statements.cashback_reconciliation(_t(spark, tables_dir), job_folder(spark, tables_dir, "cashback_review"))


REFERENCE_SQL["account_history"] = _history.ACCOUNT_HISTORY_SQL
REFERENCE_SQL["ledger_with_past_kinds"] = _past_kinds.LEDGER_WITH_PAST_KINDS_SQL
REFERENCE_SQL["money_holding_time"] = _holding.MONEY_HOLDING_TIME_SQL
REFERENCE_SQL["account_statements"] = _statements.ACCOUNT_STATEMENTS_SQL
REFERENCE_SQL["business_recirculation"] = _statements.BUSINESS_RECIRCULATION_SQL
REFERENCE_SQL["cashback_reconciliation"] = _statements.CASHBACK_RECONCILIATION_SQL


def merge_account_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the extracts into the accounts, store the merged table and read it back."""
    tables = _t(spark, tables_dir)
    merged = _merge.merge_account_extracts(tables.accounts, tables.account_extracts)
    return _merge.store_merged_accounts(merged, job_folder(spark, tables_dir, "accounts_merged"))


# Approximate aggregates.
def approx_daily_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _approx.approx_daily_active(_t(spark, tables_dir))


def active_consumers_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily sketches of this folder's ledger and answer the usual spans from them."""
    sketches = _spans.extend_daily_sketches(_t(spark, tables_dir), _new_folder(spark, tables_dir, "active_sketches"))
    return _spans.active_in_spans(sketches)


def approx_monthly_distinct_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _approx.approx_monthly_distinct_senders(_t(spark, tables_dir))


def approx_ticket_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _approx.approx_ticket_quantiles(_t(spark, tables_dir))


def approx_totals_by_flow_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _approx.approx_totals_by_flow_type(_t(spark, tables_dir))
