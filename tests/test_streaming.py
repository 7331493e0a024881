"""The ledger stream gives the batch results whatever the batches, restarts and redeliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerstar.operators.ledger import dedup_ledger
from ledgerstar.plans import activity as V
from ledgerstar.plans import flows as W
from ledgerstar.schema import ACCOUNTS, DATES, LEDGER, OPERATIONS
from ledgerstar.sources.tables import star_tables
from ledgerstar.streaming import LedgerStream, MissingCashbackStream
from ledgerstar.streaming.missing_cashback import CASHBACK, MISSING_CASHBACK_SQL, WAITING
from tests.compare import diff_rows, duck_connection


def test_stream_equals_batch(spark, data_root, tmp_path):
    tables = star_tables(spark, f"{data_root}/sf0.001")
    landing = tmp_path / "landing"
    stream = LedgerStream(spark, f"{landing}/*", str(tmp_path / "state"), tables.accounts, tables.operations,
                          tables.dates, max_files_per_trigger=1)
    ledger = tables.ledger
    cut1, cut2 = "2024-06-01", "2025-03-01"
    parts = [ledger.filter(F.col("loaded_at") < cut1),
             ledger.filter((F.col("loaded_at") >= cut1) & (F.col("loaded_at") < cut2)),
             ledger.filter(F.col("loaded_at") >= cut2)]
    for i, part in enumerate(parts):
        part.repartition(2).write.parquet(str(landing / f"part_{i}"))
        if i == 1:
            parts[0].write.parquet(str(landing / "part_0_again"))  # a redelivery
        stream.run_available()
    stream.run_available()  # a restart with nothing new
    assert diff_rows([tuple(r) for r in stream.ingested().drop("month").collect()],
                     [tuple(r) for r in dedup_ledger(ledger).collect()]) == []
    assert diff_rows([tuple(r) for r in stream.daily_active().collect()],
                     [tuple(r) for r in V.daily_active(tables).collect()]) == []
    assert diff_rows([tuple(r) for r in stream.daily_totals().collect()],
                     [tuple(r) for r in V.rolling_14d(tables).collect()]) == []
    assert diff_rows([tuple(r) for r in stream.flow_totals().collect()],
                     [tuple(r) for r in W.totals_by_flow_type(tables).collect()]) == []
    # Catalogue queries over the ingested table skip deduplication and agree with the raw ledger.
    ingested = stream.star_tables()
    assert ingested.unique_ledger
    for query in (W.cash_flow_monthly, W.ledger_by_year, V.rolling_14d):
        assert diff_rows([tuple(r) for r in query(ingested.with_tables(dates=tables.dates)).collect()],
                         [tuple(r) for r in query(tables).collect()]) == []


def test_copies_out_of_order_keep_the_earliest_load(spark, tmp_path):
    stream = LedgerStream(spark, "", str(tmp_path / "state"), spark.createDataFrame([], ACCOUNTS),
                          spark.createDataFrame([], OPERATIONS), spark.createDataFrame([], DATES))
    rows = [(1, "20240501", None, 1, "a", "b", None, dt.datetime(2024, 5, day)) for day in (9, 3)]
    rows.append((2, "2024x", None, 1, "a", "b", None, dt.datetime(2024, 5, 9)))
    for batch_id, row in enumerate(rows):
        stream.process_batch(spark.createDataFrame([row], LEDGER), batch_id)
    found = {r["tx_id"]: r for r in stream.ingested().collect()}
    assert len(found) == 2
    assert found[1]["loaded_at"].day == 3 and found[1]["month"] == "202405" and found[2]["month"] == "invalid"


def test_replayed_and_unfinished_batches_count_once(spark, data_root, tmp_path):
    tables = star_tables(spark, f"{data_root}/sf0.001")
    stream = LedgerStream(spark, str(tmp_path / "unused"), str(tmp_path / "state"), tables.accounts,
                          tables.operations, tables.dates)
    ledger = tables.ledger
    stream.process_batch(ledger, 0)
    stream.process_batch(ledger, 0)  # the same micro-batch replayed after a failure
    # A later batch that wrote its rows but failed before its commit record.
    stream._append(ledger.limit(5).withColumn("month", F.lit("202401")), stream.table_path, 1, "unfinished",
                   ("month",))
    assert diff_rows([tuple(r) for r in stream.ingested().drop("month").collect()],
                     [tuple(r) for r in dedup_ledger(ledger).collect()]) == []
    assert diff_rows([tuple(r) for r in stream.daily_active().collect()],
                     [tuple(r) for r in V.daily_active(tables).collect()]) == []
    assert diff_rows([tuple(r) for r in stream.flow_totals().collect()],
                     [tuple(r) for r in W.totals_by_flow_type(tables).collect()]) == []


def test_small_batches_leave_one_file_per_month(spark, data_root, tmp_path):
    tables = star_tables(spark, f"{data_root}/sf0.001")
    landing = tmp_path / "landing"
    tables.ledger.repartition(2).write.parquet(str(landing))
    stream = LedgerStream(spark, str(landing), str(tmp_path / "state"), tables.accounts, tables.operations, tables.dates)
    stream.run_available()
    months = list((tmp_path / "state" / "ledger").glob("month=*"))
    assert len(months) > 12 and all(len(list(month.rglob("*.parquet"))) == 1 for month in months)


def test_a_batch_writes_all_results_at_once(spark, data_root, tmp_path):
    tables = star_tables(spark, f"{data_root}/sf0.001")
    stream = LedgerStream(spark, "", str(tmp_path / "state"), tables.accounts, tables.operations, tables.dates)
    stream.process_batch(tables.ledger, 0)
    assert len(list((tmp_path / "state" / "state").rglob("_SUCCESS"))) == 1
    assert len(list((tmp_path / "state" / "state").rglob("*.parquet"))) == 3


def test_rows_that_differ_in_the_place_of_a_null_are_both_kept(spark, tmp_path):
    stream = LedgerStream(spark, "", str(tmp_path / "state"), spark.createDataFrame([], ACCOUNTS),
                          spark.createDataFrame([], OPERATIONS), spark.createDataFrame([], DATES))
    at = dt.datetime(2024, 5, 3)
    rows = [(1, "20240501", None, 1, "a", None, None, at), (1, "20240501", None, 1, None, "a", None, at)]
    for batch_id, row in enumerate([*rows, *rows]):
        stream.process_batch(spark.createDataFrame([row], LEDGER), batch_id)
    assert sorted(map(str, stream.ingested().select("sender_id", "receiver_id").collect())) == sorted(
        ["Row(sender_id='a', receiver_id=None)", "Row(sender_id=None, receiver_id='a')"])


@pytest.mark.parametrize("cuts", [["2025-03-01"], ["2024-03-10", "2024-03-12", "2025-11-20"]])
def test_missing_cashback_in_any_batches(spark, data_root, tmp_path, cuts):
    tables_dir = f"{data_root}/sf0.001"
    tables = star_tables(spark, tables_dir)
    want = duck_connection(tables_dir).execute(MISSING_CASHBACK_SQL).fetchall()
    landing, bounds = tmp_path / "landing", ["1900-01-01", *cuts, "2200-01-01"]
    for i, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
        part = tables.ledger.filter((F.col("loaded_at") >= F.lit(low).cast("timestamp")) & (F.col("loaded_at") < F.lit(high).cast("timestamp")))
        part.write.parquet(str(landing / f"part_{i}"))
        # Each delivery starts the stream anew from its checkpoint.
        stream = MissingCashbackStream(spark, f"{landing}/*", str(tmp_path / "state"), tables.accounts, tables.operations, tables.dates)
        stream.run_available()
    tables.ledger.filter(F.col("loaded_at") < "2024-06-01").write.parquet(str(landing / "again"))
    stream.run_available()
    assert want and diff_rows([tuple(r) for r in stream.missing().collect()], want) == []
    # Nothing waits longer than it can still be matched.
    now = tables.ledger.agg(F.max("loaded_at")).first()[0]
    last = stream.committed().agg(F.max("batch_id")).first()[0]
    assert stream._left_before("waiting", WAITING, last + 1).where(F.col("due_at") < now).isEmpty()
    assert stream._left_before("cashback", CASHBACK, last + 1).where(F.col("loaded_at") < now - dt.timedelta(days=120)).isEmpty()


def test_a_batch_with_earlier_copies_is_read_once(spark, tmp_path):
    """New rows and earlier copies of stored ones go to the table in one write."""
    stream = LedgerStream(spark, "", str(tmp_path / "state"), spark.createDataFrame([], ACCOUNTS),
                          spark.createDataFrame([], OPERATIONS), spark.createDataFrame([], DATES))
    rows = [(i, "20240501", None, 1, "a", "b", None, dt.datetime(2024, 5, day)) for i, day in [(1, 9), (1, 3), (2, 4)]]
    appended = []
    append = stream._append
    stream._append = lambda df, path, *args: (appended.append(path), append(df, path, *args))
    stream.process_batch(spark.createDataFrame(rows[:1], LEDGER), 0)
    stream.process_batch(spark.createDataFrame(rows[1:], LEDGER), 1)
    assert appended == [stream.table_path, stream.state_path("facts")] * 2
    assert sorted((r["tx_id"], r["loaded_at"].day, r["month"]) for r in stream.ingested().collect()) == [(1, 3, "202405"), (2, 4, "202405")]
    assert stream.read_table().count() == 2
