"""Keep the stored dashboards up to date from new deliveries alone.

A run takes the ledger rows and account extracts that have arrived since the last one. It adds the rows not seen before,
merges the extracts into the accounts, and computes the results that this makes stale; all others stay as they are. One
appended record then publishes ledger, accounts and results together, so readers see the old state or the new one and
nothing between, also when a run dies.

The ledger is stored by value month, each month in a few pieces: a run adds a piece to the months it has rows for, and
writes a month anew once it has too many. So storing a delivery takes work in proportion to it, not to the history. Results
over all months read the stored ledger once, in a shared copy with its lookups.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.operators.ledger import build_enriched, dedup_ledger, full_ids, short_ids
from ledgerstar.plans.dashboards import DASHBOARDS
from ledgerstar.plans.store import ResultStore, path_exists, remove_folder, utc_now
from ledgerstar.schema import LEDGER, LEDGER_COLUMNS, LEDGER_KEY
from ledgerstar.sources.accounts_merge import MERGED_COLUMNS, merge_account_extracts
from ledgerstar.streaming.ledger_stream import value_month

PUBLISHED = ("run_id string, published_at timestamp, pieces map<string, array<string>>, accounts string, "
             "results map<string, struct<folder: string, n_rows: bigint>>")
RESULTS: dict[str, Callable] = {name: query for members in DASHBOARDS.values() for name, query in members.items()}
#: Results that read only the months beginning so; the others read the whole ledger.
MONTHS_READ = {"monthly_avg_spend": "2024", "monthly_avg_cashback": "2024", "month_totals": "202412",
               "cash_flow_monthly": "2024", "cash_flow_totals": "2024"}
WITHOUT_LEDGER = {"account_growth", "accounts_by_age_band", "signups_by_month", "accounts_by_zone"}
WITHOUT_ACCOUNTS = {"cash_flow_monthly", "cash_flow_totals", "monthly_avg_cashback"}


class DashboardRefresh:
    """The stored state below ``base`` and the job that brings it up to date.

    ``tables`` supplies the fixed dimensions. Deliveries may overlap, repeat and come in any order: the published results
    are those of all rows delivered so far. Run one refresh at a time for each ``base``.
    """

    def __init__(self, tables, base: str, most_pieces: int = 4):
        self.tables, self.spark, self.base = tables, tables.spark, base.rstrip("/")
        self.most_pieces = most_pieces
        self.made: set[str] = set()

    # What readers see.
    def published(self):
        """The latest published record, or None before the first run."""
        if not path_exists(self.spark, f"{self.base}/published"):
            return None
        return self.spark.read.schema(PUBLISHED).parquet(f"{self.base}/published").orderBy(F.desc("published_at"), F.desc("run_id")).first()

    def result(self, name: str) -> DataFrame:
        """A published result."""
        return self.spark.read.parquet(self.published()["results"][name]["folder"])

    def ledger(self, months: str = "") -> DataFrame:
        """The published ledger, each transfer once; only months that begin with ``months``."""
        return self._read_pieces(self.published()["pieces"], months)

    def summary(self) -> DataFrame:
        """Name and number of rows of every published result."""
        state = self.published()
        rows = [(name, x["n_rows"]) for name, x in sorted(state["results"].items())] if state else []
        return self.spark.createDataFrame(rows, "result string, n_rows bigint")

    # The job.
    def run(self, ledger: DataFrame | None = None, accounts: DataFrame | None = None, extracts: DataFrame | None = None) -> DataFrame:
        """Take in one delivery and publish what follows from it; returns ``summary()``.

        A delivery that holds nothing new publishes nothing. When a run fails, what it has written is removed and the
        results published before stay.
        """
        state, folder = self.published(), f"{self.base}/runs/{ResultStore(self.spark, self.base).new_run()}"
        try:
            pieces, changed = self._add_rows(ledger, dict(state["pieces"]) if state else {}, folder)
            account_folder, new_accounts = self._merge_accounts(accounts, extracts, state and state["accounts"], folder)
            stale = [name for name in RESULTS if state is None or name not in state["results"]
                     or new_accounts and name not in WITHOUT_ACCOUNTS
                     or name not in WITHOUT_LEDGER and any(m.startswith(MONTHS_READ.get(name, "")) for m in changed)]
            if stale or state["pieces"] != pieces:
                results = {name: tuple(x) for name, x in state["results"].items()} if state else {}
                results |= self._compute(stale, pieces, account_folder, folder)
                record = [(os.path.basename(folder), utc_now(), pieces, account_folder, results)]
                self.spark.createDataFrame(record, PUBLISHED).coalesce(1).write.mode("append").parquet(f"{self.base}/published")
        except BaseException:
            remove_folder(self.spark, folder)
            self.made = {path for path in self.made if not path.startswith(folder)}
            raise
        self._clear()
        return self.summary()

    def _made(self, path: str) -> str:
        self.made.add(path)
        return path

    def _clear(self) -> None:
        """Remove what this object has written and the published state doesn't use.

        Folders of earlier processes stay. ``superseded`` lists them for whoever looks after the storage.
        """
        for path in self.made - self._used():
            remove_folder(self.spark, path)
            self.made.discard(path)

    def _used(self) -> set[str]:
        state = self.published()
        if state is None:
            return set()
        return {state["accounts"], *(p for some in state["pieces"].values() for p in some), *(x["folder"] for x in state["results"].values())}

    def _read_pieces(self, pieces: dict[str, list[str]], months: str = "") -> DataFrame:
        paths = [path for month, some in sorted(pieces.items()) if month.startswith(months) for path in some]
        return self.spark.read.schema(LEDGER).parquet(*paths) if paths else self.spark.createDataFrame([], LEDGER)

    def _write_months(self, rows: DataFrame, path: str) -> dict[str, str]:
        """Write rows by value month, few files each; returns every month's folder."""
        full_ids(short_ids(rows).hint("rebalance", "month")).write.partitionBy("month").parquet(path)
        if not path_exists(self.spark, path):
            return {}
        months = self.spark.read.schema(f"{LEDGER.toDDL()}, month string").parquet(path).select("month").distinct().collect()
        return {row["month"]: self._made(f"{path}/month={row['month']}") for row in months}

    def _add_rows(self, delivery: DataFrame | None, pieces: dict[str, list[str]], folder: str) -> tuple[dict[str, list[str]], set[str]]:
        """Store the rows not delivered before; returns the pieces of every month and the months with new rows.

        A copy with an earlier load time than the stored one is added too, and its month is merged at once.
        """
        if delivery is None:
            return pieces, set()
        delivered = self._write_months(dedup_ledger(delivery).withColumn("month", value_month()), f"{folder}/delivered")
        known = {m: pieces[m] for m in delivered if m in pieces}
        if not known:
            return pieces | {m: [path] for m, path in delivered.items()}, set(delivered)
        incoming = short_ids(self._read_pieces({m: [path] for m, path in delivered.items()})).withColumn("month", value_month())
        # Few stored rows share a transaction with the delivery, so only these are compared in full.
        same = self._read_pieces(known).join(incoming.select("tx_id").distinct(), "tx_id", "left_semi")
        stored = short_ids(same).select(*(F.col(c).alias(f"stored_{c}") for c in LEDGER_COLUMNS))
        equal = [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in LEDGER_KEY]
        news = full_ids(incoming.join(stored, equal, "left").where("stored_tx_id is null or loaded_at < stored_loaded_at"))
        added = self._write_months(news.withColumn("copy", F.col("stored_tx_id").isNotNull()).select(*LEDGER_COLUMNS, "copy", "month"), f"{folder}/added")
        pieces = pieces | {m: [*pieces.get(m, []), path] for m, path in added.items()}
        if not added:
            return pieces, set()
        rows = self.spark.read.schema(f"{LEDGER.toDDL()}, copy boolean, month string").parquet(f"{folder}/added")
        counts = {r["month"]: r for r in rows.groupBy("month").agg(F.count_if("copy").alias("copies"), F.count_if(~F.col("copy")).alias("new")).collect()}
        crowded = {m: some for m, some in pieces.items() if len(some) > self.most_pieces or m in counts and counts[m]["copies"]}
        if crowded:
            merged = dedup_ledger(self._read_pieces(crowded)).withColumn("month", value_month())
            pieces |= {m: [path] for m, path in self._write_months(merged, f"{folder}/merged").items()}
        return pieces, {m for m, row in counts.items() if row["new"]}

    def _merge_accounts(self, accounts: DataFrame | None, extracts: DataFrame | None, stored: str | None, folder: str) -> tuple[str, bool]:
        """Upsert accounts and extracts; returns the folder of the accounts and whether any differs."""
        if stored and accounts is None and extracts is None:
            return stored, False
        old = self.spark.read.parquet(stored) if stored else None
        base = [x if "updated_at" in x.columns else x.withColumn("updated_at", F.lit(None).cast("timestamp"))
                for x in (old, self.tables.accounts.limit(0) if accounts is None else accounts) if x is not None]
        both = base[0].select(*MERGED_COLUMNS)
        for more in base[1:]:
            both = both.unionByName(more.select(*MERGED_COLUMNS))
        nothing = self.tables.account_extracts.limit(0)
        path = self._made(f"{folder}/accounts")
        merge_account_extracts(both, nothing if extracts is None else extracts).write.parquet(path)
        if old is not None and self.spark.read.parquet(path).exceptAll(old).isEmpty():
            return stored, False
        return path, True

    def _compute(self, names: list[str], pieces: dict[str, list[str]], accounts: str, folder: str) -> dict[str, tuple[str, int]]:
        """Compute and write results; all that read the ledger share one stored copy with its lookups."""
        shared = self.tables.with_tables(accounts=self.spark.read.parquet(accounts))
        readers = [MONTHS_READ.get(name, "") for name in names if name not in WITHOUT_LEDGER]
        if readers:
            source = shared.with_tables(ledger=self._read_pieces(pieces, os.path.commonprefix(readers)))
            source.unique_ledger = True
            enriched, path = build_enriched(source), self._made(f"{folder}/enriched")
            enriched.write.parquet(path)
            shared.enriched = self.spark.read.schema(enriched.schema).parquet(path)
        done = {}
        for name in names:
            path = self._made(f"{folder}/results/{name}")
            RESULTS[name](shared).write.parquet(path)
            done[name] = (path, self.spark.read.parquet(path).count())
        return done

    def superseded(self) -> list[str]:
        """Folders of finished runs, of whatever process, that the published state no longer uses."""
        used = self._used()
        return sorted(path for path in self._written() if path not in used)

    def _written(self) -> set[str]:
        """Every folder that a published record has ever named."""
        if not path_exists(self.spark, f"{self.base}/published"):
            return set()
        log = self.spark.read.schema(PUBLISHED).parquet(f"{self.base}/published")
        named = log.select(F.explode(F.concat(F.array("accounts"), F.flatten(F.map_values("pieces")), F.transform(F.map_values("results"), lambda x: x["folder"]))).alias("path"))
        return {row["path"] for row in named.distinct().collect() if path_exists(self.spark, row["path"])}
