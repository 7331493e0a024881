"""Deduplication and dimension lookups of the ledger.

Rows equal in every column except ``loaded_at`` are one transfer delivered
more than once; they are merged keeping the earliest ``loaded_at`` (nulls are
equal for this purpose, as in any GROUP BY). The merge is one hash aggregate
keyed by all seven columns, so the shuffle is spread by ``tx_id`` and cannot
be skewed by a busy account; the partial aggregate drops exact copies before
the shuffle. Filters on ledger columns commute with it and are pushed below
it by Catalyst, down to the Parquet scan.

Lookups: ``dates``, ``operations`` and ``addresses`` are fixed-size
dimensions (a calendar, 13 operations, a street list) and are broadcast
explicitly. ``accounts`` grows with the data, so it is never forced into a
broadcast: Spark broadcasts it only while its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merge joins it,
with adaptive skew-join splitting for the hot receiver of shop payments.

Account ids are most of a ledger row. They are hashes written in hexadecimal
digits, so shuffles carry them as the bytes they stand for, half as long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions import fold_kind, is_business, is_consumer
from ledgerstar.plans.store import ResultStore
from ledgerstar.schema import LEDGER_COLUMNS, LEDGER_KEY, PAYMENT_OPS


def short_id(account_id: Column | str) -> Column:
    """An account id as 32 bytes if it is 64 lower-case hexadecimal digits; any other text is kept and made longer than that."""
    text = F.col(account_id) if isinstance(account_id, str) else account_id
    packed = F.unhex(text)
    is_hash = (F.octet_length(text) == 64) & (F.lower(F.hex(packed)) == text)
    return F.when(is_hash, packed).otherwise(F.concat(text.cast("binary"), F.lit(bytes(33))))


def full_id(short: Column | str) -> Column:
    """The account id that ``short_id`` has shortened."""
    col = F.col(short) if isinstance(short, str) else short
    text = F.substring(col, F.lit(1), F.octet_length(col) - 33).cast("string")
    return F.when(F.octet_length(col) == 32, F.lower(F.hex(col))).otherwise(text)


def short_ids(rows: DataFrame) -> DataFrame:
    """Rows with ``sender_id`` and ``receiver_id``, where present, as ``short_id`` gives them."""
    return rows.withColumns({c: short_id(c) for c in ("sender_id", "receiver_id") if c in rows.columns})


def full_ids(rows: DataFrame) -> DataFrame:
    """The rows that ``short_ids`` was given."""
    return rows.withColumns({c: full_id(c) for c in ("sender_id", "receiver_id") if c in rows.columns})


def merge_copies(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(*LEDGER_KEY).agg(F.min("loaded_at").alias("loaded_at")).select(*LEDGER_COLUMNS)


def dedup_ledger(ledger: DataFrame) -> DataFrame:
    """One row per group of rows equal in all columns but ``loaded_at`` (earliest kept)."""
    return full_ids(merge_copies(short_ids(ledger)))


def calendar(dates: DataFrame) -> DataFrame:
    """The calendar dimension with integer date parts (dow: Monday 0)."""
    return dates.select(
        "date_id", "full_date",
        F.col("yr").cast("int").alias("yr"),
        F.col("mo").cast("int").alias("mo"),
        F.col("dy").cast("int").alias("dy"),
        F.col("dow").cast("int").alias("dow"),
    )


def account_lookup(accounts: DataFrame, prefix: str, with_details: bool = True) -> DataFrame:
    """Accounts keyed for one role (sender or receiver) with the folded kind.

    Folding happens here, once per account, instead of once per ledger row.
    """
    cols = [F.col("account_id").alias(f"{prefix}_id"), fold_kind("kind").alias(f"{prefix}_kind")]
    if with_details:
        cols += [F.col("address_id").alias(f"{prefix}_address_id"), F.col("age").alias(f"{prefix}_age")]
    return accounts.select(*cols)


_calendar = calendar  # ``ledger_rows`` has a parameter of that name


def exact_mean(amount: str) -> Column:
    """Mean of the amounts that are not null; a decimal average would be cut to six places."""
    return F.sum(amount).cast("double") / F.count(amount)


def with_calendar(rows: DataFrame, dates: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(calendar(dates)), "date_id", "left")


def with_operation_names(rows: DataFrame, operations: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(operations.select("op_id", "op_name")), "op_id", "left")


def with_sender(rows: DataFrame, accounts: DataFrame, with_details: bool = True) -> DataFrame:
    """Look up the senders of rows with ``short_ids``."""
    return rows.join(short_ids(account_lookup(accounts, "sender", with_details)), "sender_id", "left")


def with_receiver(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Look up the receivers of rows with ``short_ids``."""
    return rows.join(short_ids(account_lookup(accounts, "receiver", with_details=False)), "receiver_id", "left")


ENRICHED_COLUMNS = LEDGER_COLUMNS + [
    "full_date", "yr", "mo", "dow", "op_name", "sender_kind", "sender_address_id", "receiver_kind",
]
# Kept in stored enriched ledgers beyond the published columns: the buyer's age.
ENRICHED_EXTRA = ["sender_age"]


def build_enriched(tables, short: bool = False) -> DataFrame:
    """Deduplicated ledger with calendar, operation name and both parties' kinds; if ``short``, with ``short_ids``."""
    rows = short_ids(tables.ledger)
    if not tables.unique_ledger:
        rows = merge_copies(rows)
    # What the small dimensions add comes last, so that no shuffle carries it.
    rows = with_sender(rows, tables.accounts)
    rows = with_receiver(rows, tables.accounts)
    rows = with_calendar(rows, tables.dates)
    rows = with_operation_names(rows, tables.operations)
    return (rows if short else full_ids(rows)).select(*ENRICHED_COLUMNS, *ENRICHED_EXTRA)


def store_unique_ledger(tables, base_dir: str):
    """Deduplicate the ledger once, store it (partitioned by value month) and return
    tables that read it with ``unique_ledger`` set, so later queries skip the shuffle.

    The stored copy is a new committed run below ``base_dir``; earlier runs stay.
    """
    store = ResultStore(tables.spark, base_dir)
    run_id = store.new_run()
    rows = dedup_ledger(tables.ledger).withColumn("month", F.substring("date_id", 1, 6))
    n = store.write(run_id, "ledger", rows, partition_by=["month"])
    store.commit(run_id, {"ledger": n})
    stored = tables.spark.read.parquet(store.result_folder(run_id, "ledger")).select(*LEDGER_COLUMNS)
    unique = tables.with_tables(ledger=stored)
    unique.unique_ledger = True
    return unique


def enriched_ledger(tables) -> DataFrame:
    """Each deduplicated ledger row with date parts, operation name and party kinds."""
    return build_enriched(tables).select(*ENRICHED_COLUMNS)


def ledger_rows(tables, *, dedup: bool = True, calendar: bool = False, operations: bool = False,
                sender: bool = False, receiver: bool = False, days: Column | None = None) -> DataFrame:
    """Ledger rows with only the lookups a query needs.

    ``days`` is a condition on the calendar. It picks the value dates before
    deduplication, so a query for one month doesn't shuffle all others.

    When a stored enriched ledger is attached to ``tables`` (a dashboard run)
    it already holds every lookup and is returned as it is. Distinct-count
    queries pass ``dedup=False``: repeated rows cannot change them, so they
    skip the deduplication shuffle.
    """
    if tables.enriched is not None:
        return tables.enriched
    rows = tables.ledger
    if days is not None:
        wanted = _calendar(tables.dates).filter(days).select("date_id")
        rows = rows.join(F.broadcast(wanted), "date_id", "left_semi")
    dedup = dedup and not tables.unique_ledger
    shuffled = dedup or sender or receiver
    if shuffled:
        rows = short_ids(rows)
    if dedup:
        rows = merge_copies(rows)
    if calendar:
        rows = with_calendar(rows, tables.dates)
    if operations:
        rows = with_operation_names(rows, tables.operations)
    if sender:
        rows = with_sender(rows, tables.accounts)
    if receiver:
        rows = with_receiver(rows, tables.accounts)
    return full_ids(rows) if shuffled else rows


def purchase_filter(op_col: str = "op_id", sender_kind: str = "sender_kind",
                    receiver_kind: str = "receiver_kind") -> F.Column:
    """Shop purchase: a payment (app or QR) by a consumer to a business."""
    return F.col(op_col).isin(*PAYMENT_OPS) & is_consumer(sender_kind) & is_business(receiver_kind)


def payment_filter() -> F.Column:
    """Shop payments and business-to-business payments (both parties known)."""
    bus_s = is_business("sender_kind")
    return F.col("op_id").isin(*PAYMENT_OPS) & is_business("receiver_kind") & (is_consumer("sender_kind") | bus_s)


def purchases(tables, *, dedup: bool = True, calendar: bool = False) -> DataFrame:
    """The shop purchases most catalogue queries share."""
    rows = ledger_rows(tables, dedup=dedup, calendar=calendar, sender=True, receiver=True)
    return rows.filter(purchase_filter())


DEDUP_LEDGER_SQL = """
SELECT tx_id, date_id, tx_time, op_id, sender_id, receiver_id, amount, min(loaded_at) AS loaded_at
FROM ledger GROUP BY tx_id, date_id, tx_time, op_id, sender_id, receiver_id, amount
"""

ENRICHED_LEDGER_SQL = """
WITH dl AS (
  SELECT tx_id, date_id, tx_time, op_id, sender_id, receiver_id, amount, min(loaded_at) AS loaded_at
  FROM ledger GROUP BY tx_id, date_id, tx_time, op_id, sender_id, receiver_id, amount
), acc AS (
  SELECT account_id, address_id,
         coalesce(CASE WHEN lower(strip_accents(kind)) IN ('consumer','company','freelancer','association','operator')
                       THEN lower(strip_accents(kind)) END, kind) AS kind
  FROM accounts
)
SELECT dl.*, c.full_date, CAST(c.yr AS INTEGER) AS yr, CAST(c.mo AS INTEGER) AS mo, CAST(c.dow AS INTEGER) AS dow,
       o.op_name, s.kind AS sender_kind, s.address_id AS sender_address_id, r.kind AS receiver_kind
FROM dl LEFT JOIN dates c ON dl.date_id = c.date_id LEFT JOIN operations o ON dl.op_id = o.op_id
LEFT JOIN acc s ON dl.sender_id = s.account_id LEFT JOIN acc r ON dl.receiver_id = r.account_id
"""
