"""Streaming ingestion of ledger files with exactly-once results.

Ledger files arrive in a landing folder (in ``loaded_at`` order, in any
number of batches; a transfer may be delivered again later, and value dates
may lie up to 120 days before ``loaded_at``). A file-source stream with a
checkpoint hands each micro-batch to ``foreachBatch``, which

1. merges repeats inside the batch (earliest ``loaded_at``);
2. drops rows already ingested by earlier batches: each row's hash is looked up
   among those of the stored rows, restricted to the months the batch
   touches so only those partitions are read. Rows are dealt by hash
   once, for both steps, and stored rows move as hashes only;
3. appends the new rows to the ingested table, partitioned by value month
   (``yyyyMM``, or ``invalid``), batch id and attempt. The same write puts copies
   loaded before the stored ones into a partition of their own;
4. appends compact per-batch state derived from the new rows only: distinct
   (date, consumer) activity facts, daily purchase sums, and the flow sums of
   each transaction and date. One aggregate over the rows gives all three;
5. appends a commit record ``(batch_id, attempt)``.

Readers only see committed attempts, one per batch id. A batch replayed after
a failure writes a new attempt and commits it, so it never counts twice and
nothing is deleted or overwritten; a restart resumes from the checkpoint.
Late rows simply land in their own month or date; the results aggregate the
per-batch state, so they do not depend on how the input was cut into
batches. Static dimensions are joined to each batch.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar import schema as S
from ledgerstar.functions import flow_type, is_business, is_consumer, parse_date_id, valid_date_id
from ledgerstar.operators.ledger import calendar, full_ids, short_ids, with_receiver, with_sender
from ledgerstar.plans.activity import rolling_purchase_filter, with_trailing_sums
from ledgerstar.plans.store import path_exists
from ledgerstar.sources.tables import StarTables

INVALID_MONTH = "invalid"
# In place of a month: copies of stored transfers that were loaded earlier.
EARLIER_COPIES = "earlier"
# Stored tables, read back with their partition columns' types declared.
INGESTED = T.StructType(S.LEDGER.fields + [T.StructField("month", T.StringType())])
INGESTED_FILES = T.StructType(INGESTED.fields + [T.StructField("batch_id", T.LongType()),
                                                 T.StructField("attempt", T.StringType())])
ACTIVE_PAIRS = T.StructType([T.StructField("date_id", T.StringType()), T.StructField("sender_id", T.StringType()),
                             T.StructField("buyer", T.IntegerType())])
DAILY_PURCHASES = T.StructType([T.StructField("full_date", T.DateType()),
                                T.StructField("amount", T.DecimalType(22, 2))])
FLOWS = T.StructType([T.StructField("date_id", T.StringType()), T.StructField("flow_type", T.StringType()),
                      T.StructField("tx_id", T.LongType()), T.StructField("amount", T.DecimalType(22, 2))])
# One table holds the rows of these three, each with its own columns and nulls in the others.
FACTS = T.StructType([*{f.name: f for t in (ACTIVE_PAIRS, DAILY_PURCHASES, FLOWS) for f in t.fields}.values(),
                      T.StructField("result", T.StringType())])
COMMITS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType()),
                        T.StructField("committed_at", T.TimestampType())])


def value_month(date_id: str = "date_id") -> F.Column:
    return F.when(valid_date_id(date_id), F.substring(date_id, 1, 6)).otherwise(F.lit(INVALID_MONTH))


def row_hash() -> F.Column:
    """Hash of all key columns. Nulls leave a hash as it is, so it also takes in which columns are null."""
    return F.xxhash64(*S.LEDGER_KEY, *[F.isnull(c) for c in S.LEDGER_KEY])


def fact(result: str, given: F.Column, **values: F.Column) -> F.Column:
    """What a transfer with ``short_ids`` adds to a result: a row of ``FACTS``, or null unless ``given``."""
    values["result"] = F.lit(result)
    types = {f.name: f.dataType for f in FACTS.fields} | {"sender_id": T.BinaryType()}
    return F.when(given, F.struct(*(values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in types.items())))


class LedgerStream:
    """Ingest ledger files from ``landing`` into tables below ``state_dir``."""

    def __init__(self, spark: SparkSession, landing: str, state_dir: str, accounts: DataFrame,
                 operations: DataFrame, dates: DataFrame, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.landing = landing
        self.state_dir = state_dir.rstrip("/")
        self.accounts = accounts
        self.operations = operations
        self.dates = dates
        self.max_files_per_trigger = max_files_per_trigger

    # Locations.
    @property
    def table_path(self) -> str:
        return f"{self.state_dir}/ledger"

    @property
    def checkpoint(self) -> str:
        return f"{self.state_dir}/_checkpoint"

    @property
    def commit_path(self) -> str:
        return f"{self.state_dir}/_batches"

    def state_path(self, name: str) -> str:
        return f"{self.state_dir}/state/{name}"

    # The stream.
    def source(self) -> DataFrame:
        reader = self.spark.readStream.schema(S.LEDGER)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.landing)

    def run_available(self, timeout_s: float | None = None) -> None:
        """Process every file that has arrived, then stop (a restartable run)."""
        query = (self.source().writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()

    def _append(self, df: DataFrame, path: str, batch_id: int, attempt: str, partitions: tuple = ()) -> None:
        # As text, the number is no part of the compiled code, which then serves all batches.
        out = df.withColumn("batch_id", F.lit(str(batch_id))).withColumn("attempt", F.lit(attempt))
        out.write.mode("append").partitionBy(*partitions, "batch_id", "attempt").parquet(path)

    def committed(self) -> DataFrame:
        """(batch_id, attempt) of the committed attempt of every processed batch."""
        if not path_exists(self.spark, self.commit_path):
            return self.spark.createDataFrame([], "batch_id bigint, attempt string")
        log = self.spark.read.schema(COMMITS).parquet(self.commit_path)
        return log.groupBy("batch_id").agg(F.max_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))

    def _read(self, path: str, schema: T.StructType, folders: list[str] | None = None) -> DataFrame:
        """Rows of committed attempts only; with ``folders``, only those below these partitions are listed and read."""
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType()),
                                             T.StructField("attempt", T.StringType())])
        return self._files(path, full, folders).join(self.committed(), ["batch_id", "attempt"], "left_semi")

    def _files(self, path: str, schema: T.StructType, folders: list[str] | None = None) -> DataFrame:
        paths = [path] if folders is None else [f"{path}/{folder}" for folder in folders]
        found = [p for p in paths if path_exists(self.spark, p)]
        if not found:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(*found)

    def read_table(self) -> DataFrame:
        return self._read(self.table_path, INGESTED).filter(F.col("month") != EARLIER_COPIES)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        # A stream's own session plans without adaptive execution: every shuffle partition would write a file per month.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        # Months are few and known here, so the folders of all others are not even listed.
        months = [row["month"] for row in batch.select(value_month().alias("month")).distinct().collect()]
        stored = (self._read(self.table_path, INGESTED, [f"month={month}" for month in months]).filter(F.col("batch_id") != batch_id)
                  .groupBy(row_hash().alias("hash")).agg(F.min("loaded_at").alias("stored_loaded_at")))
        incoming = full_ids(short_ids(batch.withColumn("hash", row_hash())).repartition("hash")
                            .groupBy("hash", *S.LEDGER_KEY).agg(F.min("loaded_at").alias("loaded_at")).join(stored, "hash", "left"))
        # One pass writes both the new rows and the rare copies delivered after a later-loaded one.
        is_new, is_earlier = F.col("stored_loaded_at").isNull(), F.col("loaded_at") < F.col("stored_loaded_at")
        kept = incoming.filter(is_new | is_earlier).select(
            *S.LEDGER_COLUMNS, F.when(is_new, value_month()).otherwise(EARLIER_COPIES).alias("month"))
        self._append(kept, self.table_path, batch_id, attempt, ("month",))
        fresh = self._files(self.table_path, INGESTED_FILES, [f"month={month}/batch_id={batch_id}/attempt={attempt}" for month in months])
        self._write_state(fresh, batch_id, attempt)
        record = [(int(batch_id), attempt, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(record, COMMITS).coalesce(1).write.mode("append").parquet(self.commit_path)

    def _write_state(self, rows: DataFrame, batch_id: int, attempt: str) -> None:
        # Every result needs the kinds of both parties, so they are looked up once.
        known = with_receiver(short_ids(rows.select("tx_id", "date_id", "op_id", "amount", "sender_id", "receiver_id")), self.accounts)
        parties = with_sender(known.drop("receiver_id"), self.accounts, with_details=False)
        listed = self.operations.select("op_id").distinct().withColumn("listed", F.lit(True))
        day, amount = F.col("full_date"), F.col("amount")
        buy = F.coalesce(F.col("op_id").isin(*S.PAYMENT_OPS), F.lit(False)) & is_business("receiver_kind")
        facts = F.array(
            fact("active_pairs", day.isNotNull() & is_consumer("sender_kind"), date_id=F.col("date_id"),
                 sender_id=F.col("sender_id"), buyer=buy),
            fact("daily_purchases", day.isNotNull() & rolling_purchase_filter(), full_date=day, amount=amount),
            fact("flows", F.col("listed") & (F.col("op_id") != S.INTERNAL), date_id=F.col("date_id"), tx_id=F.col("tx_id"),
                 flow_type=flow_type("op_id", "sender_kind", "receiver_kind"), amount=amount))
        added = (parties.join(F.broadcast(listed), "op_id", "left").withColumn("full_date", parse_date_id("date_id"))
                 .select(F.inline(facts)).filter(F.col("result").isNotNull()))
        keys = [name for name in FACTS.names if name not in ("buyer", "amount")]
        sums = added.groupBy(*keys).agg(F.max("buyer").alias("buyer"), F.sum("amount").cast("decimal(22,2)").alias("amount"))
        self._append(full_ids(sums), self.state_path("facts"), batch_id, attempt, ("result",))

    def _facts(self, result: str, schema: T.StructType) -> DataFrame:
        return self._read(self.state_path("facts"), FACTS, [f"result={result}"]).select(schema.names)

    # Results after any number of batches.
    def ingested(self) -> DataFrame:
        """The ingested table: one row per distinct transfer, earliest loaded_at, value month.

        Copies that arrived after a later-loaded copy of the same transfer (out
        of ``loaded_at`` order) lower the stored ``loaded_at``; they are few, so
        they are kept aside and applied here with a small join.
        """
        table = self.read_table().select(*S.LEDGER_COLUMNS, "month")
        earlier = self._read(self.table_path, INGESTED, [f"month={EARLIER_COPIES}"])
        earlier = earlier.groupBy(*S.LEDGER_KEY).agg(F.min("loaded_at").alias("earlier_loaded_at"))
        cond = [table[c].eqNullSafe(earlier[c]) for c in S.LEDGER_KEY]
        joined = table.join(earlier, cond, "left")
        return joined.select(*[table[c] for c in S.LEDGER_KEY],
                             F.least(table["loaded_at"], earlier["earlier_loaded_at"]).alias("loaded_at"), table["month"])

    def star_tables(self):
        """The ingested ledger with the stream's dimensions, for any catalogue query.

        The ingested table holds each transfer once, so queries over it skip
        the deduplication shuffle.
        """
        ledger = self.ingested().drop("month")
        frames = {"ledger": ledger, "accounts": self.accounts, "operations": self.operations, "dates": self.dates}
        return StarTables(self.spark, None, frames, unique_ledger=True)

    def daily_active(self) -> DataFrame:
        pairs = short_ids(self._facts("active_pairs", ACTIVE_PAIRS))
        per_pair = pairs.groupBy("date_id", "sender_id").agg(F.max("buyer").alias("buyer"))
        return per_pair.groupBy("date_id").agg(
            F.count(F.lit(1)).alias("n_active"), F.sum("buyer").cast("bigint").alias("n_buyers")).select(
            "date_id", parse_date_id("date_id").alias("full_date"), "n_active", "n_buyers")

    def daily_totals(self) -> DataFrame:
        parts = self._facts("daily_purchases", DAILY_PURCHASES)
        daily = parts.groupBy("full_date").agg(F.sum("amount").cast("double").alias("day_total"))
        return with_trailing_sums(daily).select("full_date", "day_total", "sum_14", "sum_14_lag")

    def flow_totals(self) -> DataFrame:
        dates = F.broadcast(calendar(self.dates).select("date_id", "yr", "mo"))
        keys = ["yr", "mo", "flow_type"]
        # A transaction may come in several batches, but counts once.
        per_tx = self._facts("flows", FLOWS).join(dates, "date_id", "left").groupBy(*keys, "tx_id").agg(F.sum("amount").alias("amount"))
        return per_tx.groupBy(*keys).agg(F.count("tx_id").alias("n_tx"), F.sum("amount").cast("double").alias("total"))
