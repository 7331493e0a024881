"""Payments with the kinds and streets that their parties had at the time, so that past figures stay as they were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions import fold_kind, parse_date_id
from ledgerstar.operators.ledger import full_ids, merge_copies, short_ids
from ledgerstar.plans.sql_common import DATE_ID_SQL, DEDUP_CTE, KIND_CLASS_SQL
from ledgerstar.schema import LEDGER_COLUMNS
from ledgerstar.sources.accounts_history import ACCOUNT_HISTORY_SQL


def state_at(states: Column, moment: Column) -> Column:
    """Of an account's states in order of time the last one begun by ``moment``, else the first."""
    begun = F.filter(states, lambda s: s["valid_from"].isNull() | (s["valid_from"] <= moment))
    return F.when(moment.isNotNull(), F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at(states, F.lit(1))))


def ledger_with_past_kinds(tables, history: DataFrame) -> DataFrame:
    """The deduplicated ledger with both parties' folded kind and address at the start of the value date.

    ``history`` has the columns of ``dated_history``. An account changes a few times in its life, so its history is one short
    list. The join then finds one row for each party, and a busy account multiplies nothing.
    """
    states = history.groupBy("account_id").agg(
        F.array_sort(F.collect_list(F.struct("valid_from", fold_kind("kind").alias("kind"), "address_id")), by_time).alias("states"))
    rows = short_ids(tables.ledger)
    rows = rows if tables.unique_ledger else merge_copies(rows)
    moment = parse_date_id("date_id").cast("timestamp")
    for party in ("sender", "receiver"):
        own = states.select(F.col("account_id").alias(f"{party}_id"), F.col("states").alias(f"{party}_states"))
        # Only the one state goes on, not the whole history.
        rows = rows.join(short_ids(own), f"{party}_id", "left").withColumn(party, state_at(F.col(f"{party}_states"), moment)).drop(f"{party}_states")
    return full_ids(rows).select(*LEDGER_COLUMNS, *(F.col(f"{party}.{c}").alias(f"{party}_{c}") for party in ("sender", "receiver") for c in ("kind", "address_id")))


def by_time(a: Column, b: Column) -> Column:
    """Order of two states: by their start, an unknown one first."""
    first, second = (F.coalesce(F.unix_micros(x["valid_from"]), F.lit(-2**63)) for x in (a, b))
    return F.when(first < second, -1).when(first > second, 1).otherwise(0)


LEDGER_WITH_PAST_KINDS_SQL = f"""
WITH {DEDUP_CTE}, h AS ({ACCOUNT_HISTORY_SQL}),
s AS (
  SELECT account_id, coalesce({KIND_CLASS_SQL.format(c='kind')}, kind) AS kind, address_id,
         CASE WHEN row_number() OVER (PARTITION BY account_id ORDER BY valid_from NULLS FIRST) > 1 THEN valid_from ELSE '-infinity'::TIMESTAMP END AS low,
         coalesce(valid_to, 'infinity'::TIMESTAMP) AS high FROM h
), d AS (SELECT *, CAST({DATE_ID_SQL.format(c='date_id')} AS TIMESTAMP) AS moment FROM dl)
SELECT d.* EXCLUDE (moment), a.kind AS sender_kind, a.address_id AS sender_address_id, b.kind AS receiver_kind, b.address_id AS receiver_address_id
FROM d LEFT JOIN s a ON d.sender_id = a.account_id AND a.low <= moment AND moment < a.high
LEFT JOIN s b ON d.receiver_id = b.account_id AND b.low <= moment AND moment < b.high
"""
