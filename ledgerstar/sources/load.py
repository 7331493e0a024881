"""Load job: raw tables -> typed, checked star tables.

Each run writes below its own run folder and becomes visible through one
commit record, so a re-run replaces the previous load as a whole:

* ``ledger``            - valid distinct ledger rows (repeats merged, earliest
  ``loaded_at`` kept), Parquet partitioned by value month ``yyyyMM``;
* ``ledger_quarantine`` - invalid distinct rows with the rules they fail;
* ``accounts``, ``operations``, ``dates`` (integer date parts), ``addresses``
  - distinct rows with their declared types;
* ``key_checks``        - duplicate primary keys and orphan foreign keys.

A ledger row is invalid when its date is not a real ``yyyyMMdd`` date, its
time is not ``HH:mm:ss``, its operation is null or unknown, a party is null,
or the amount is null. Unknown accounts are reported but not invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.operators.ledger import full_ids, short_ids
from ledgerstar.operators.quality import checked_rows
from ledgerstar.plans.store import ResultStore
from ledgerstar.schema import LEDGER_COLUMNS

# Rules that send a ledger row to quarantine, with the checks behind them.
QUARANTINE_RULES = {
    "bad_date": "bad_date",
    "bad_time": "bad_time",
    "unknown_op": "unknown_op",
    "null_sender": "null_sender",
    "null_receiver": "null_receiver",
    "null_amount": "null_amount",
}
PRIMARY_KEYS = {"accounts": "account_id", "operations": "op_id", "dates": "date_id", "addresses": "address_id"}
DIMENSIONS = ["accounts", "operations", "dates", "addresses"]


def typed_dimension(tables, name: str) -> DataFrame:
    df = tables.table(name)
    if name == "dates":
        df = df.select("date_id", "full_date", *[F.col(c).cast("int").alias(c) for c in ("yr", "mo", "dy", "dow")])
    return df


def key_checks(tables) -> DataFrame:
    """Duplicate primary keys per dimension and orphan foreign keys (distinct keys).

    One row per check: ``duplicate_key:<table>.<key>`` counts key values held
    by more than one row; ``orphan_key:<child>-><parent>`` counts distinct
    non-null child values missing from the parent table.
    """
    parts = []
    for name, key in PRIMARY_KEYS.items():
        dup = tables.table(name).groupBy(key).count().filter(F.col("count") > 1)
        parts.append(dup.agg(F.count(F.lit(1)).alias("n")).select(F.lit(f"duplicate_key:{name}.{key}").alias("check"), "n"))
    led = tables.ledger
    refs = [
        ("ledger.op_id->operations", led.select(F.col("op_id").alias("k")), tables.operations.select(F.col("op_id").alias("k"))),
        ("ledger.date_id->dates", led.select(F.col("date_id").alias("k")), tables.dates.select(F.col("date_id").alias("k"))),
        ("ledger.sender_id->accounts", led.select(F.col("sender_id").alias("k")), tables.accounts.select(F.col("account_id").alias("k"))),
        ("ledger.receiver_id->accounts", led.select(F.col("receiver_id").alias("k")), tables.accounts.select(F.col("account_id").alias("k"))),
        ("accounts.address_id->addresses", tables.accounts.select(F.col("address_id").alias("k")), tables.addresses.select(F.col("address_id").alias("k"))),
        ("accounts.signup_id->dates", tables.accounts.select(F.col("signup_id").alias("k")), tables.dates.select(F.col("date_id").alias("k"))),
    ]
    for label, child, parent in refs:
        orphans = child.filter(F.col("k").isNotNull()).distinct().join(parent, "k", "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("n")).select(F.lit(f"orphan_key:{label}").alias("check"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_star_tables(tables, out_dir: str) -> DataFrame:
    """Load, check and store the star tables; one count row per table."""
    spark = tables.spark
    store = ResultStore(spark, out_dir)
    run_id = store.new_run()
    checked = checked_rows(tables.ledger, tables.accounts, tables.operations, tables.dates)
    failed = F.filter(F.array(*[F.when(F.col(c), F.lit(rule)) for rule, c in QUARANTINE_RULES.items()]),
                      lambda r: r.isNotNull())
    checked = checked.select(*LEDGER_COLUMNS, "copies", failed.alias("failed_rules"))
    store.write(run_id, "_checked", checked)
    checked = spark.read.parquet(store.result_folder(run_id, "_checked"))
    valid = checked.filter(F.size("failed_rules") == 0).select(
        *LEDGER_COLUMNS, F.substring("date_id", 1, 6).alias("month"))
    invalid = checked.filter(F.size("failed_rules") > 0).select(*LEDGER_COLUMNS, "failed_rules")
    valid = full_ids(short_ids(valid).hint("rebalance", "month"))
    written = store.write(run_id, "ledger", valid, partition_by=["month"], rebalance=False)
    quarantined = store.write(run_id, "ledger_quarantine", invalid)
    ledger_counts = checked.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("read"),
                                F.count(F.lit(1)).alias("distinct")).first()
    counts = {"ledger": written + quarantined}
    rows = [("ledger", int(ledger_counts["read"]), int(ledger_counts["read"] - ledger_counts["distinct"]),
             quarantined, written)]
    for name in DIMENSIONS:
        df = typed_dimension(tables, name)
        n_read = df.count()
        n_written = store.write(run_id, name, df.dropDuplicates())
        rows.append((name, n_read, n_read - n_written, 0, n_written))
        counts[name] = n_written
    counts["key_checks"] = store.write(run_id, "key_checks", key_checks(tables))
    report = spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_repeated bigint, "
                                         "rows_quarantined bigint, rows_written bigint")
    counts["load_report"] = store.write(run_id, "load_report", report)
    store.commit(run_id, counts)
    return spark.read.parquet(store.result_folder(run_id, "load_report"))


KEY_CHECKS_SQL = """
SELECT 'duplicate_key:accounts.account_id' AS "check", count(*) AS n
  FROM (SELECT account_id FROM accounts GROUP BY account_id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_key:operations.op_id', count(*)
  FROM (SELECT op_id FROM operations GROUP BY op_id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_key:dates.date_id', count(*)
  FROM (SELECT date_id FROM dates GROUP BY date_id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_key:addresses.address_id', count(*)
  FROM (SELECT address_id FROM addresses GROUP BY address_id HAVING count(*) > 1)
UNION ALL SELECT 'orphan_key:ledger.op_id->operations', count(DISTINCT op_id)
  FROM ledger WHERE op_id IS NOT NULL AND op_id NOT IN (SELECT op_id FROM operations)
UNION ALL SELECT 'orphan_key:ledger.date_id->dates', count(DISTINCT date_id)
  FROM ledger WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dates)
UNION ALL SELECT 'orphan_key:ledger.sender_id->accounts', count(DISTINCT sender_id)
  FROM ledger WHERE sender_id IS NOT NULL AND sender_id NOT IN (SELECT account_id FROM accounts)
UNION ALL SELECT 'orphan_key:ledger.receiver_id->accounts', count(DISTINCT receiver_id)
  FROM ledger WHERE receiver_id IS NOT NULL AND receiver_id NOT IN (SELECT account_id FROM accounts)
UNION ALL SELECT 'orphan_key:accounts.address_id->addresses', count(DISTINCT address_id)
  FROM accounts WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM addresses)
UNION ALL SELECT 'orphan_key:accounts.signup_id->dates', count(DISTINCT signup_id)
  FROM accounts WHERE signup_id IS NOT NULL AND signup_id NOT IN (SELECT date_id FROM dates)
"""
