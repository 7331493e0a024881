"""Upsert of later account extracts into the account table.

The newest extract row wins per account (all its columns, nulls included);
accounts never extracted keep their row with ``updated_at`` null; accounts
seen only in extracts are inserted. Rows of one account sharing the newest
``extracted_at`` but differing are resolved by a fixed order of their
contents, so re-running or merging in ``extracted_at``-ordered batches gives
the same table. One aggregation keyed by account: partial aggregation keeps
an account with many extract rows from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.plans.store import ResultStore

from ledgerstar.schema import ACCOUNTS

ACCOUNT_COLUMNS = [f.name for f in ACCOUNTS.fields]
MERGED_COLUMNS = ACCOUNT_COLUMNS + ["updated_at"]


def merge_account_extracts(accounts: DataFrame, extracts: DataFrame) -> DataFrame:
    """One row per account in either input; the newest extract row wins."""
    if "updated_at" not in accounts.columns:
        accounts = accounts.withColumn("updated_at", F.lit(None).cast("timestamp"))
    base = accounts.select(*MERGED_COLUMNS)
    newer = extracts.select(*ACCOUNT_COLUMNS, F.col("extracted_at").alias("updated_at"))
    candidates = base.unionByName(newer)
    rank = F.struct(F.col("updated_at").isNotNull().alias("dated"), F.col("updated_at").alias("at"),
                    F.struct(*[F.col(c) for c in ACCOUNT_COLUMNS]).alias("content"))
    best = candidates.groupBy("account_id").agg(
        F.max(F.struct(rank.alias("rank"), F.struct(*[F.col(c) for c in MERGED_COLUMNS]).alias("row"))).alias("w"))
    return best.select(*[F.col(f"w.row.{c}").alias(c) for c in MERGED_COLUMNS])


def store_merged_accounts(merged: DataFrame, base_dir: str) -> DataFrame:
    """Store the merged table as a new committed version below ``base_dir`` and read it back.

    Earlier versions stay in place; readers follow the latest commit.
    """
    store = ResultStore(merged.sparkSession, base_dir)
    run_id = store.new_run()
    store.commit(run_id, {"accounts": store.write(run_id, "accounts", merged)})
    return store.read("accounts")
