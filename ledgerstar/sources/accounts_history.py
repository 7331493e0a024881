"""Dated history of each account's kind and address, so that past payments can be classed as the accounts were then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.plans.store import ResultStore

STATE = ["account_id", "kind", "address_id", "seen"]


def first_states(accounts: DataFrame) -> DataFrame:
    """The account table as the first known states, seen at no certain time."""
    return accounts.select("account_id", "kind", "address_id", F.lit(None).cast("timestamp").alias("seen"))


def added_states(states: DataFrame, extracts: DataFrame) -> DataFrame:
    """All states seen so far, one for each account and time; extracts may come repeatedly and in any order.

    Of different rows of one account and time, the greatest kind counts, then the greatest address.
    """
    later = extracts.select("account_id", "kind", "address_id", F.col("extracted_at").alias("seen"))
    seen = states.select(*STATE).unionByName(later).groupBy("account_id", "seen").agg(F.max(F.struct("kind", "address_id")).alias("state"))
    return seen.select("account_id", "state.*", "seen")


def dated_history(states: DataFrame) -> DataFrame:
    """A row for each unbroken run of equal kind and address, with the times it was valid from and to."""
    in_time = Window.partitionBy("account_id").orderBy(F.asc_nulls_first("valid_from"))
    rows = states.select("account_id", F.struct("kind", "address_id").alias("state"), F.col("seen").alias("valid_from"))
    changes = rows.withColumn("before", F.lag("state").over(in_time)).filter(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select("account_id", "state.kind", "state.address_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def extend_stored_history(base_dir: str, accounts: DataFrame, extracts: DataFrame) -> DataFrame:
    """Add accounts and extracts to the history stored below ``base_dir`` and return it.

    The states themselves are stored too: a late extract can split a run that later ones seemed to continue.
    """
    store = ResultStore(accounts.sparkSession, base_dir)
    states = first_states(accounts)
    if store.latest() is not None:
        states = states.unionByName(store.read("states"))
    run_id, states = store.new_run(), added_states(states, extracts)
    counts = {"states": store.write(run_id, "states", states)}
    history = dated_history(store.written(run_id, "states", states))
    counts["account_history"] = store.write(run_id, "account_history", history)
    store.commit(run_id, counts)
    return store.written(run_id, "account_history", history)


ACCOUNT_HISTORY_SQL = """
WITH s AS (
  SELECT account_id, NULL::TIMESTAMP AS seen, kind, address_id FROM accounts
  UNION ALL SELECT account_id, extracted_at::TIMESTAMP, kind, address_id FROM account_extracts
), one AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY account_id, seen ORDER BY kind DESC NULLS LAST, address_id DESC NULLS LAST) = 1
), marked AS (
  SELECT *, lag(kind) OVER w AS old_kind, lag(address_id) OVER w AS old_address, row_number() OVER w AS place
  FROM one WINDOW w AS (PARTITION BY account_id ORDER BY seen NULLS FIRST)
)
SELECT account_id, kind, address_id, seen AS valid_from, lead(seen) OVER (PARTITION BY account_id ORDER BY seen NULLS FIRST) AS valid_to
FROM marked WHERE place = 1 OR kind IS DISTINCT FROM old_kind OR address_id IS DISTINCT FROM old_address
"""
